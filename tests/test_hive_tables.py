"""Result tables under the Hive catalog: Hive-format tables, appends and safe replaces.

The catalog is fixed when a Spark application starts, so this runs the jobs in a
separate Python process with an embedded Derby metastore in a scratch folder.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

from tests.compare import data_root

SCRIPT = r'''
import datetime as dt, json, sys
from tripmart.session import build_session
from tripmart.plans import warehouse as W
from tripmart.sinks import tables as T
from tripmart.sources.trips import curated_rows, raw_trips

scratch, data_dir = sys.argv[1], sys.argv[2]
spark = build_session("hive-tables", "local[2]", 4, {
    "spark.sql.catalogImplementation": "hive",
    "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    "spark.hadoop.javax.jdo.option.ConnectionURL":
        f"jdbc:derby:;databaseName={scratch}/metastore_db;create=true"})
spark.sparkContext.setLogLevel("ERROR")
T.create_database(spark, "local_db", f"{scratch}/local_db")
trips = curated_rows(raw_trips(spark, data_dir))
clock = dt.datetime(2024, 1, 16)
for _ in range(2):
    W.publish_daily_count(trips, "local_db.daily_transaction", "2024-01-16", clock)
    W.publish_top_zones(trips, "local_db.daily_topfive_taxi_zone", "2024-01-16", 5, clock)
out = {
    "format": T.result_format(spark),
    "series_provider": T.table_provider(spark, "local_db.daily_transaction"),
    "board_provider": T.table_provider(spark, "local_db.daily_topfive_taxi_zone"),
    "series": [list(r) for r in spark.table("local_db.daily_transaction").collect()],
    "board": sorted(list(r) for r in spark.table("local_db.daily_topfive_taxi_zone").collect()),
    "expected_board": sorted(list(r) for r in W.top_five_pickup_zones(
        trips, "2024-01-16", 5, clock).collect()),
}
print("RESULT " + json.dumps(out))
spark.stop()
'''


def test_result_tables_are_hive_tables_under_the_hive_catalog(scratch_dir):
    root = Path(__file__).resolve().parent.parent
    env = dict(os.environ, PYTHONPATH=os.pathsep.join(
        [str(root), os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, scratch_dir, str(data_root() / "sf0.001")],
        cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=900)
    lines = [x for x in done.stdout.splitlines() if x.startswith("RESULT ")]
    assert lines, done.stderr[-3000:]
    out = json.loads(lines[-1][len("RESULT "):])
    assert out["format"] == "hive"
    assert out["series_provider"] == "hive" and out["board_provider"] == "hive"
    # The daily append is not idempotent: a rerun adds the same row again.
    assert len(out["series"]) == 2 and out["series"][0] == out["series"][1]
    assert out["series"][0][0] == "2024-01-15"
    # The leaderboard is replaced, never appended.
    assert out["board"] == out["expected_board"]
