"""tripmart: a PySpark warehouse for timestamped taxi-trip records.

The library loads raw trip deliveries into curated catalog tables, computes the
daily trip-count series and the cumulative pick-up zone leaderboard, backfills
or safely reruns ranges of run dates in one Spark job, evolves tables, exports
CSV reports, and ingests the in-vehicle trip feed as a Structured Streaming job.

Everything is expressed with the DataFrame and Spark SQL APIs so that Catalyst
plans the work; Python only wires jobs together.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
