"""The repair of one conversation stated plainly: the least (cost, edits) from each turn to the end."""

from __future__ import annotations

import hashlib

WHITE = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}
# What may follow nothing, a system, a user's and an assistant's turn.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
NEVER = (10**9, "", ())


def repaired(rows: list[tuple[int | None, str, str]]) -> tuple:
    """What ``repair_summary`` says of the turns ``(turn, role, text)``, given in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else "truncated" if end not in ".!?" else None)
        seen.add((role, text))

    def inserted(best):
        for _ in range(4):
            for state in range(4):
                role = "a" if state == 2 else "u"
                cost, edits, lines = best[NEXT[state][role]]
                best[state] = min(best[state], (cost + 2, "I" + edits, (NAMES[role] + ":", lines)))
        return best

    best = inserted([(0, "", ()), NEVER, NEVER, (0, "", ())])
    for (_, role, text), fault in zip(reversed(rows), reversed(faults)):
        before = []
        for state in range(4):
            cost, edits, lines = best[state]
            ways = [(cost + 3, "D" + edits, lines)]
            if fault not in ("blank", "duplicate"):
                added = fault == "truncated"
                if role[:1] in NEXT[state]:
                    cost, edits, lines = best[NEXT[state][role[:1]]]
                    ways.append((cost + added, "K" + edits, (f"{role}:{text}", lines)))
                other = "a" if state == 2 else "u"
                cost, edits, lines = best[NEXT[state][other]]
                ways.append((cost + 2 + added, "R" + edits, (f"{NAMES[other]}:{text}", lines)))
            before.append(min(ways))
        best = inserted(before)
    cost, edits, rest = best[0]
    lines = []
    while rest:
        line, rest = rest
        lines.append(line)
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def in_order(rows):
    """Turns without a number first, then by number, role and text."""
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
