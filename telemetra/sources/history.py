"""Sample history on shared storage: an append-safe, idempotent merge into a
table partitioned by UTC day, and a small current-values table.

Both are plain Parquet. A merge reads only the partitions the incoming batch
touches and reduces old and new rows to one row per key. The result is first
written beside the table, in a folder that readers skip, and then replaces the
touched partitions. A run that stops in between loses nothing: the next merge
finds the complete copy and puts it in place before its own work.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra import schemas
from telemetra.functions.labels import label_entries
from telemetra.functions.values import utc_day
from telemetra.session import ensure_utc, file_system, path_exists

# Finished merges wait here until they are in the table; Spark skips such names.
MERGES = "_merges"


def _exists(spark: SparkSession, path: str) -> bool:
    """A table exists once its folder holds data files or partition folders."""
    if not path_exists(spark, path):
        return False
    fs, folder = file_system(spark, path)
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(folder))


def as_history_rows(samples: DataFrame) -> DataFrame:
    """Conform any sample feed to the history schema (missing job, labels or
    seq become null / empty). ``response_id`` orders points of saved responses,
    which have no seq."""
    cols = samples.columns
    return samples.select(
        "metric", "resource_type",
        (F.col("job") if "job" in cols else F.lit(None).cast("string")).alias("job"), "instance",
        (F.col("labels") if "labels" in cols else F.create_map().cast(schemas.LABELS)).alias("labels"),
        "ts", F.col("value").cast("double").alias("value"),
        (F.col("seq") if "seq" in cols else F.lit(None).cast("long")).alias("seq"),
        (F.col("response_id") if "response_id" in cols else F.lit(None).cast("string")).alias("response_id"))


def label_set_text(labels) -> F.Column:
    """Canonical text of a label set (entries sorted by key); the empty set,
    the common case for collector feeds, short-cuts to ''."""
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.when(F.size(col) == 0, F.lit("")).otherwise(F.to_json(label_entries(col)))


def reduce_history(rows: DataFrame) -> DataFrame:
    """One row per (series, ts): highest seq wins, then greatest response_id,
    then greatest value (NaN greatest); labels compare as sets of entries. The label set is keyed by
    its canonical text, which is cheap to hash and shuffle."""
    keyed = rows.withColumn("_lt", label_set_text("labels"))
    best = keyed.groupBy("metric", "resource_type", "job", "instance", "_lt", "ts").agg(
        F.max(F.struct("seq", "response_id", "value")).alias("_w"), F.any_value("labels").alias("labels"))
    return best.select("metric", "resource_type", "job", "instance", "labels",
                       "ts", F.col("_w.value").alias("value"), F.col("_w.seq").alias("seq"), "_w.response_id")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*schemas.METRIC_SAMPLES.fields, T.StructField("response_id", T.StringType()),
                           T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def read_history(spark: SparkSession, path: str, origin: bool = False) -> DataFrame:
    """Scan a history table; filters on ``day`` and ``metric`` prune partitions.
    With ``origin``, ``response_id`` tells which saved response a sample came from."""
    ensure_utc(spark)
    rows = _stored(spark, path)
    return rows if origin else rows.drop("response_id")


MAX_RECORDS_PER_FILE = 5_000_000


def _spread(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by output partition with a rebalance hint: adaptive
    execution coalesces small output partitions into few files and splits a
    hot one (one family on one day across the fleet) over several tasks."""
    return df.hint("rebalance", *partition_by)


def _overwrite(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of the table that ``rows`` cover."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partition_by).parquet(path))


def _among(rows: DataFrame, new: DataFrame, column: str) -> DataFrame:
    """Rows whose partition value of ``column`` also occurs in ``new``."""
    values = [r[0] for r in new.select(column).distinct().collect()]
    hit = F.col(column).isin([v for v in values if v is not None])
    return rows.where(hit | F.col(column).isNull() if None in values else hit)


def stage_merge(rows: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Write the new content of the touched partitions beside the table."""
    copy = f"{path}/{MERGES}/{uuid.uuid4().hex}"
    _spread(rows, partition_by).write.partitionBy(*partition_by).parquet(f"{copy}/rows")
    return copy


def finish_merges(spark: SparkSession, path: str, partition_by: Sequence[str], read=_stored) -> None:
    """Put in place what an earlier, interrupted merge had written completely."""
    if not path_exists(spark, f"{path}/{MERGES}"):
        return
    fs, folder = file_system(spark, f"{path}/{MERGES}")
    for status in fs.listStatus(folder):
        copy = f"{path}/{MERGES}/{status.getPath().getName()}"
        if path_exists(spark, f"{copy}/rows/_SUCCESS") and not path_exists(spark, f"{copy}/_DONE"):
            _overwrite(read(spark, f"{copy}/rows"), path, partition_by)
            fs.create(file_system(spark, f"{copy}/_DONE")[1]).close()


def _replace(spark: SparkSession, rows: DataFrame, path: str, partition_by: Sequence[str], read=_stored) -> None:
    copy = stage_merge(rows, path, partition_by)
    _overwrite(read(spark, f"{copy}/rows"), path, partition_by)
    fs, folder = file_system(spark, copy)
    fs.delete(folder, True)


def merge_into_history(spark: SparkSession, samples: DataFrame, path: str,
                       partition_by: Sequence[str] = ("day",), unique: bool = False,
                       clustered: bool = False) -> None:
    """Upsert samples into the history table at ``path``. ``unique=True``
    declares the samples already hold one row per (series, ts), which saves
    the reduction when the table is new; ``clustered=True`` that each task's
    samples cover few days, which saves their shuffle then."""
    ensure_utc(spark)
    new = as_history_rows(samples).withColumn("day", utc_day("ts"))
    finish_merges(spark, path, partition_by)
    if _exists(spark, path):
        old = _stored(spark, path)
        for column in partition_by:  # other days and families stay untouched
            old = _among(old, new, column)
        merged = reduce_history(old.unionByName(new).drop("day")).withColumn("day", utc_day("ts"))
        _replace(spark, merged, path, partition_by)
    else:
        merged = new if unique else reduce_history(new.drop("day")).withColumn("day", utc_day("ts"))
        _overwrite(merged if clustered else _spread(merged, partition_by), path, partition_by)


def current_values(writes: DataFrame, keys: Sequence[str] = tuple(schemas.GAUGE_KEY)) -> DataFrame:
    """Per gauge, the write with the greatest ts, then seq, then value."""
    best = writes.groupBy(*keys).agg(F.max(F.struct("ts", "seq", "value")).alias("_w"))
    return best.select(*keys, F.col("_w.ts").alias("ts"), F.col("_w.value").alias("value"),
                       F.col("_w.seq").alias("seq"))


def upsert_current(spark: SparkSession, writes: DataFrame, path: str) -> None:
    """Upsert collector writes into the current-values table at ``path``. A
    losing write never replaces the stored row, so batch order and reruns do
    not matter."""
    ensure_utc(spark)
    new = writes.select(*schemas.GAUGE_KEY, "ts", "value", "seq")
    finish_merges(spark, path, ["metric"], read_current)
    if _exists(spark, path):
        old = _among(read_current(spark, path), new, "metric")
        _replace(spark, current_values(old.unionByName(new)), path, ["metric"], read_current)
    else:
        _overwrite(_spread(current_values(new), ["metric"]), path, ["metric"])


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Scan the current-values table."""
    ensure_utc(spark)
    return spark.read.schema(schemas.GAUGE_WRITES).parquet(path).select(*schemas.GAUGE_KEY, "ts", "value", "seq")


def store_samples(spark: SparkSession, samples: DataFrame, path: str) -> DataFrame:
    """Keep samples as history for later range queries (partitioned by UTC day
    and metric) and return the scan of the stored table."""
    merge_into_history(spark, samples, path, ("day", "metric"))
    return read_history(spark, path)
