"""The in-vehicle trip message feed: declared schemas, validation and typing.

One row is one received message. The payload is a JSON object; version 2 adds
``cbd_congestion_fee``. A message is *good* when its payload is a JSON object,
``trip_uid`` and ``lpep_pickup_datetime`` are present and non-NULL, both trip
times (when present) are ``yyyy-MM-dd HH:mm:ss`` text, and every other known
field is a JSON number or null. Unknown fields are ignored. Each payload is
parsed once, into a variant from which all checks and columns read.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tripmart.operators.gaps import mark_runs

# Columns of the feed as it is delivered.
FEED_SCHEMA = StructType([
    StructField("message_id", LongType()),
    StructField("feed_partition", IntegerType()),
    StructField("received_at", TimestampNTZType()),
    StructField("vehicle_key", StringType()),
    StructField("event_type", StringType()),
    StructField("schema_version", IntegerType()),
    StructField("payload", StringType()),
])

# Known payload fields that must hold a JSON number (or null), of either version.
NUMERIC_FIELDS = {
    "PULocationID": "int", "DOLocationID": "int", "passenger_count": "bigint",
    "trip_distance": "double", "fare_amount": "double", "tip_amount": "double",
    "total_amount": "double", "payment_type": "bigint", "cbd_congestion_fee": "double",
    "VendorID": "int"}
TEXT_FIELDS = ("trip_uid", "lpep_pickup_datetime", "lpep_dropoff_datetime")
_FIELDS = ", ".join([f"{name}: string" for name in TEXT_FIELDS] + [f"{name}: variant" for name in NUMERIC_FIELDS])
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Columns of a typed trip message, in order.
TRIP_MESSAGE_COLUMNS = (
    "message_id", "received_at", "vehicle_key", "event_type", "schema_version", "trip_uid",
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
    "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "tip_amount",
    "total_amount", "payment_type", "cbd_congestion_fee")

# Reasons a message cannot be read as a trip, in the order they are checked.
BAD_REASONS = ("not_json", "missing_field", "bad_value")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed at ``path`` as a batch, with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of new files, with the declared schema.

    ``file_glob`` names the entries of ``folder`` that hold the feed: files, or
    folders of part files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def _time_ok(text: Column) -> Column:
    return text.rlike(_TIME_TEXT) & F.try_to_timestamp(text, F.lit(TIME_FORMAT)).isNotNull()


def _no_number(kind: Column) -> Column:
    """Whether a field's value is of another kind than a number or null; a missing field is not."""
    return F.coalesce(~(kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE", "VOID")), F.lit(False))


def message_field(name: str, kind: str = "string") -> Column:
    """A payload field of rows from ``with_reason``; NULL where it has no value of this type."""
    value = F.col("message").getField(name)
    return value if name in TEXT_FIELDS or kind == "variant" else F.try_variant_get(value, "$", kind)


def with_reason(feed: DataFrame) -> DataFrame:
    """``feed`` with the known fields of its ``message`` and the ``reason`` why it is no trip (NULL when good).

    The parser ignores what follows a value. So the payload is read as the first
    of two elements of an array, where its length must come next. Where an object
    repeats a field, the last value counts.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payload = F.col("payload")
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), F.length(payload), F.lit("]")))
    # As the output of a generator, a value is not computed again for each use. All fields are read in one
    # pass, since each search for a single one goes through the names of the others.
    parsed = feed.select("*", F.explode(F.array(pair)).alias("_pair"))
    parsed = parsed.select("*", F.explode(F.array(F.try_variant_get("_pair", "$[0]", f"struct<{_FIELDS}>")))
                           .alias("message"))
    whole = ((F.try_variant_get("_pair", "$[1]", "int") == F.length(payload))
             & F.try_variant_get("_pair", "$[2]", "variant").isNull())
    # The first character tells an object from other values; a schema would describe all of its fields.
    is_object = F.coalesce(whole & F.ltrim(payload, F.lit(" \t\r\n")).startswith("{"), F.lit(False))
    pickup, dropoff = (message_field(f"lpep_{end}_datetime", "string") for end in ("pickup", "dropoff"))
    bad_time = ~_time_ok(pickup) | (dropoff.isNotNull() & ~_time_ok(dropoff))
    no_number = reduce(or_, [_no_number(F.schema_of_variant(message_field(name, "variant")))
                             for name in NUMERIC_FIELDS])
    return parsed.withColumn("reason", F.when(~is_object, "not_json")
                             .when(message_field("trip_uid", "string").isNull() | pickup.isNull(),
                                   "missing_field")
                             .when(bad_time | no_number, "bad_value")).drop("_pair")


def typed_trip_messages(good: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed trip rows of good messages: feed columns as stored, payload fields by name.

    ``good`` comes from ``with_reason``. Columns named in ``keep`` are carried
    along after the trip columns.
    """
    fields = {"trip_uid": message_field("trip_uid", "string")}
    for name in ("lpep_pickup_datetime", "lpep_dropoff_datetime"):
        fields[name] = F.to_timestamp_ntz(message_field(name, "string"), F.lit(TIME_FORMAT))
    fields |= {name: message_field(name, kind) for name, kind in NUMERIC_FIELDS.items()}
    return good.select(*[fields[c].alias(c) if c in fields else F.col(c)
                         for c in TRIP_MESSAGE_COLUMNS], *keep)


def parse_trip_feed(feed: DataFrame) -> DataFrame:
    """Every good message as a typed trip row (re-sent copies included)."""
    return typed_trip_messages(with_reason(feed).where(F.col("reason").isNull()))


def bad_messages(feed: DataFrame) -> DataFrame:
    """Messages that are not good, with the first reason that applies and the payload unchanged."""
    return (with_reason(feed).where(F.col("reason").isNotNull())
            .select("message_id", "received_at", "reason", "payload"))


def feed_schema_versions(feed: DataFrame) -> DataFrame:
    """Messages, first and last arrival per (schema version, event type)."""
    return feed.groupBy("schema_version", "event_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


# A re-sent copy is a good message whose vehicle, event type and payload text equal
# those of a good message received at most this long before it.
COPY_WINDOW = "1 day"


def copy_key() -> list[Column]:
    """Columns that make two messages copies of each other (NULL vehicle equals NULL)."""
    return [F.col("vehicle_key"), F.col("event_type"), F.sha2(F.col("payload"), 256)]


def originals(good: DataFrame) -> DataFrame:
    """Good messages that are not re-sent copies.

    Copies chain: a message is a copy when a same-key message came at most
    one day before it, so originals are the first messages of runs split by
    gaps of more than a day. Messages are cut into (copy key, arrival day)
    chunks: every message after the first of a chunk is a copy, so a chunk
    reduces to its first message (kept whole) and its first and last arrival,
    and only chunk summaries are ordered per key (see ``operators.gaps``).
    Message ids grow with arrival, so the smallest id is the earliest.
    """
    keys = [c.alias(f"_k{i}") for i, c in enumerate(copy_key())]
    first = F.min_by(F.struct(*[F.col(c) for c in good.columns]), F.col("message_id"))
    chunks = (good.groupBy(*keys, F.to_date("received_at").alias("_day"))
              .agg(first.alias("_first"), F.min("received_at").alias("_from"),
                   F.max("received_at").alias("_to")))
    return (mark_runs(chunks, [f"_k{i}" for i in range(len(keys))], COPY_WINDOW)
            .where(F.col("_new")).select("_first.*"))
