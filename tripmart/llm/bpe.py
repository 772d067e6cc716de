"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

The last token of the encoding of every prefix of a word is unique. An
automaton finds all vocabulary tokens that end at a position; the one that may
stand after the last token of the prefix before it is stored, and following
the stored tokens back from the end gives the ids. No merge loop runs, so a
word of any length takes time in proportion to its length.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from tripmart.llm.common import read_documents

# How the byte-level pre-tokenizer cuts a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space before another kind of character always begins a new word.
BREAK = regex.compile(r" (?=\S)")
# Bytes that each of an encoder's two memories may take, the longest text they keep, and about what
# an entry takes besides its text and ids. Token pairs are kept in the given number.
REMEMBERED_BYTES = 120_000_000
REMEMBERED_LENGTH = 48
ENTRY_BYTES = 200
REMEMBERED_PAIRS = 500_000
# Stands before the first token of a word.
START = (-1, 0, b"")
# Documents that are encoded before their ids leave the worker.
ROWS = 500


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class ByteDecoder:
    """Decodes with a byte-level BPE vocabulary in the tokenizers library's JSON."""

    def __init__(self, spec: dict):
        as_byte = {c: b for b, c in enumerate(byte_alphabet())}
        self.bytes = {token: bytes(as_byte[c] for c in text)
                      for text, token in spec["model"]["vocab"].items()}
        self.bytes |= {added["id"]: added["content"].encode() for added in spec["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        found = map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(found).decode("utf-8", "replace")


class BytePairEncoder:
    """Encodes with a byte-level BPE vocabulary in the tokenizers library's JSON."""

    def __init__(self, spec: dict):
        if spec["normalizer"] or spec["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True,
                "use_regex": True}:
            raise ValueError("only plain byte-level vocabularies are supported")
        vocab = spec["model"]["vocab"]
        as_byte = {c: chr(b) for b, c in enumerate(byte_alphabet())}
        self.merges: dict[tuple[int, int], int] = {}
        self.rank = dict.fromkeys(vocab.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.merges[pair] = rank
            if whole not in self.parts:
                self.rank[whole], self.parts[whole] = rank, pair
        self.automaton = ahocorasick.Automaton()
        for text, token in vocab.items():
            parts = self.parts.get(token)
            if parts is None and len(text) == 1 or parts and self.apart(*parts, self.rank[token]):
                self.automaton.add_word("".join(map(as_byte.get, text)),
                                        (token, len(text), struct.pack("<I", token)))
        self.automaton.make_automaton()
        self.special = {}
        for added in spec["added_tokens"]:
            if added["single_word"] or added["lstrip"] or added["rstrip"]:
                raise ValueError(f"unsupported added token {added['content']!r}")
            self.special[added["content"]] = added["id"]
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.forget()

    def forget(self) -> None:
        """Frees what the encoder remembers of earlier texts."""
        self.pair_fits: dict[int, bool] = {}
        self.words = Remembered(self.encode_word)
        self.later = Remembered(self.encode_after_space)

    def apart(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """Whether no merge of a rank below ``limit`` joins text across two neighbouring tokens.

        The merges that made the two tokens are undone, the latest first. At
        each step the tokens at the border must not have had an earlier merge.
        Equal merges are made from left to right, so one on the left comes first.
        """
        while self.merges.get((left, right), limit) >= limit:
            if self.rank[left] > self.rank[right]:
                limit, left = self.rank[left], self.parts[left][1]
            elif right in self.parts:
                limit, right = self.rank[right] + 1, self.parts[right][0]
            else:
                return True
        return False

    def encode_word(self, word: str) -> bytes:
        text = word.encode().decode("latin-1")
        # The last token of each prefix, from the empty one on; None where no prefix ends.
        last: list[tuple[int, int, bytes] | None] = [None] * len(text)
        last.append(START)
        fits = self.pair_fits
        for end, match in self.automaton.iter(text):
            if last[end] is None:
                before = last[end - match[1]]
                if before is not START:
                    pair = before[0] << 32 | match[0]
                    fit = fits.get(pair)
                    if fit is None:
                        if len(fits) >= REMEMBERED_PAIRS:
                            fits.clear()
                        fit = fits[pair] = self.apart(before[0], match[0])
                    if not fit:
                        continue
                last[end] = match
        ids, at = [], len(text) - 1
        while at >= 0:
            _, length, packed = last[at]
            ids.append(packed)
            at -= length
        ids.reverse()
        return b"".join(ids)

    def encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(piece)))

    def encode_after_space(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise LongerSpace
        if piece.isascii() and piece.isalpha():
            return self.encode_word(" " + piece)
        words = WORDS.findall(" " + piece)
        # A single word is remembered as a piece already.
        return self.encode_word(words[0]) if len(words) == 1 else b"".join(
            map(self.words.__getitem__, words))

    def encode_plain(self, text: str) -> bytes:
        head, *rest = text.split(" ")
        try:
            return self.encode_piece(head) + b"".join(map(self.later.__getitem__, rest))
        except LongerSpace:
            head, *rest = BREAK.split(text)
            return b"".join([self.encode_piece(head), *(self.encode_piece(" " + p) for p in rest)])

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not any(special in text for special in self.special):
            return self.encode_plain(text)
        return b"".join(struct.pack("<I", self.special[part]) if part in self.special
                        else self.encode_plain(part) for part in self.split_special.split(text))


class LongerSpace(Exception):
    """A space is followed by more white space, so it may belong to a longer word."""


class Remembered(dict):
    """Results of ``work`` by text. Only short texts are kept, in a bounded number of bytes."""

    def __init__(self, work: Callable[[str], bytes]):
        super().__init__()
        self.work, self.room = work, REMEMBERED_BYTES

    def __missing__(self, text: str) -> bytes:
        found = self.work(text)
        if len(text) <= REMEMBERED_LENGTH:
            self.room -= ENTRY_BYTES + len(text) + len(found)
            if self.room < 0:
                self.clear()
                self.room = REMEMBERED_BYTES
            self[text] = found
        return found


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> BytePairEncoder:
    return BytePairEncoder(json.loads(vocabulary))


@lru_cache(maxsize=1)
def _decoder(vocabulary: str) -> ByteDecoder:
    return ByteDecoder(json.loads(vocabulary))


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as file:
        return file.read()


def decode_ids(ids: Column | str, vocabulary: str) -> Column:
    """The text of packed token ids; bytes that are not UTF-8 become replacement characters."""
    @arrow_udf(StringType())
    def decode(packed: pa.Array) -> pa.Array:
        decoder = _decoder(vocabulary)
        return pa.array([decoder.decode(p.as_py() or b"") for p in packed], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs``; other columns are ignored.

    ``ids`` are packed as little-endian unsigned 32-bit integers. A null text
    gives none, as an empty one does. Special tokens written out in a text
    become their ids. ``decoded`` is the text that the ids stand for.
    ``vocabulary`` is what ``read_vocabulary`` returns.
    """
    rows = docs.select("doc_id", "text")

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _encoder(vocabulary), _decoder(vocabulary)
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                ids = [encoder.encode(text.as_py() or "") for text in batch.column("text")]
                yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()),
                                       pa.array(map(decoder.decode, ids), pa.string())],
                                      ["doc_id", "ids", "decoded"])
        # The worker lives on and may run other work next.
        encoder.forget()

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(apply, f"doc_id {kind}, ids binary, decoded string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, one row per document."""
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_digests(read_documents(spark, data_dir), read_vocabulary())
