"""Jobs whose tasks keep their size while the tables grow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tripmart.plans import models as M, quality as Q
from tripmart.sources.trips import raw_trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_meet_in_one_of_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(Q, "RECORDS_PER_TASK", 10)
    rows = [(i, None if i % 2 else "x", zero) for i in range(200) for zero in (0.0, -0.0)]
    raw = spark.createDataFrame(rows, "id int, flag string, amount double").repartition(7)
    found = Q.dedupe_raw_trips(raw)
    assert found.rdd.getNumPartitions() == 40
    assert sorted((r.id, r.copies) for r in found.collect()) == [(i, 2) for i in range(200)]


def test_audit_compares_records_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(Q, "RECORDS_PER_TASK", 10)
    expected = spark.sql("SELECT CAST(id AS INT) AS id, TIMESTAMP_NTZ'2024-01-01 10:00:00' AS at, 0.0D AS v FROM range(200)")
    stored = expected.where("id > 0").withColumn("v", F.lit(-0.0))
    found = Q.audit_copy(expected, stored, "at")
    assert "REPARTITION_BY_NUM" in _plan(found) and ", 40)" in _plan(found)
    assert [tuple(r)[1:] for r in found.collect()] == [(200, 199, 1, 0)]


def test_fare_model_trains_on_many_small_tasks(spark, sf_small, monkeypatch, scratch_dir):
    class Seen(Exception):
        """Ends the run before the trees are grown."""

    class Trainer:
        def fit(self, train):
            raise Seen(train.rdd.getNumPartitions(), train.count())

    monkeypatch.setattr(M, "TRAINING_ROWS_PER_TASK", 20)
    monkeypatch.setattr(M, "fare_pipeline", Trainer)
    with pytest.raises(Seen) as seen:
        M.fare_amount_model(raw_trips(spark, sf_small), scratch_dir)
    tasks, rows = seen.value.args
    assert tasks == -(-rows // 20) > 8
