"""Consecutive-reading logic (previous reading, runs, episodes) without ever
holding a whole host's history in one window partition.

Windows are partitioned by the entity key *and* a time bucket (a UTC day by
default), so a partition holds at most one entity-day however long the
history or however hot one entity is. What crosses a bucket edge — the last
reading of the previous non-empty bucket, or a running maximum — is carried
through a per-bucket summary (one row per entity and bucket, a tiny fraction
of the data) and joined back on the same keys the window is partitioned by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.rows import join_null_safe

DAY_SECONDS = 86400


def _bucket(ts: str, bucket_seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def with_previous(df: DataFrame, keys: Sequence[str], cols: Sequence[str] = (), ts: str = "ts",
                  prefix: str = "prev_", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Attach the previous row of the same ``keys`` (by ``ts``) as ``prev_ts``
    and ``prev_<col>``; null for the first row. ``ts`` must be unique per key."""
    keys = list(keys)
    payload = F.struct(F.col(ts).alias("ts"), *[F.col(c) for c in cols])
    b = df.withColumn("_bk", _bucket(ts, bucket_seconds))
    inner = b.withColumn("_prev", F.lag(payload).over(Window.partitionBy(*keys, "_bk").orderBy(ts)))
    last = b.groupBy(*keys, "_bk").agg(F.max(payload).alias("_last"))
    carry = last.select(*keys, "_bk", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bk")).alias("_carry"))
    out = join_null_safe(inner, carry, [*keys, "_bk"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return out.select(*df.columns, *[prev[f].alias(prefix + f) for f in ["ts", *cols]])


def with_next(df: DataFrame, keys: Sequence[str], cols: Sequence[str] = (), ts: str = "ts",
              prefix: str = "next_", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Attach the next row of the same ``keys`` (by ``ts``) as ``next_ts`` and
    ``next_<col>``; null for the last row. ``ts`` must be unique per key."""
    keys = list(keys)
    payload = F.struct(F.col(ts).alias("ts"), *[F.col(c) for c in cols])
    b = df.withColumn("_bk", _bucket(ts, bucket_seconds))
    inner = b.withColumn("_next", F.lead(payload).over(Window.partitionBy(*keys, "_bk").orderBy(ts)))
    first = b.groupBy(*keys, "_bk").agg(F.min(payload).alias("_first"))
    carry = first.select(*keys, "_bk", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_bk")).alias("_carry"))
    out = join_null_safe(inner, carry, [*keys, "_bk"], "left")
    following = F.coalesce(F.col("_next"), F.col("_carry"))
    return out.select(*df.columns, *[following[f].alias(prefix + f) for f in ["ts", *cols]])


def running_max(df: DataFrame, keys: Sequence[str], value: str | Sequence[str], out: str | Sequence[str], ts: str = "ts",
                bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """``out`` = maximum of ``value`` over all rows of the key up to and
    including this one (ordered by ``ts``); nulls are ignored. Several values
    share one pass."""
    keys = list(keys)
    values, outs = ([value], [out]) if isinstance(value, str) else (list(value), list(out))
    b = df.withColumn("_bk", _bucket(ts, bucket_seconds))
    upto = Window.partitionBy(*keys, "_bk").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = b.select("*", *[F.max(v).over(upto).alias(f"_local_{i}") for i, v in enumerate(values)])
    per_bucket = b.groupBy(*keys, "_bk").agg(*[F.max(v).alias(f"_bmax_{i}") for i, v in enumerate(values)])
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_bk", *[F.max(f"_bmax_{i}").over(before).alias(f"_carry_{i}") for i in range(len(values))])
    res = join_null_safe(inner, carry, [*keys, "_bk"], "left")
    return res.select(*df.columns, *[F.greatest(f"_local_{i}", f"_carry_{i}").alias(name) for i, name in enumerate(outs)])


def label_runs(df: DataFrame, keys: Sequence[str], starts, out: str = "run_start", ts: str = "ts",
               bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Gaps-and-islands: ``starts`` is a boolean column marking the first row of
    a run; every row gets the ``ts`` of the start of its run in ``out``."""
    flagged = df.withColumn("_start_ts", F.when(starts, F.col(ts)))
    res = running_max(flagged, keys, "_start_ts", out, ts=ts, bucket_seconds=bucket_seconds)
    return res.drop("_start_ts")


def number_rows(df: DataFrame, keys: Sequence[str], out: str = "ordinal", ts: str = "ts",
                bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """1-based position of each row within its key by ``ts`` (``ts`` unique per
    key): a row number inside the bucket plus the count of all earlier buckets."""
    keys = list(keys)
    b = df.withColumn("_bk", _bucket(ts, bucket_seconds))
    inner = b.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_bk").orderBy(ts)))
    counts = b.groupBy(*keys, "_bk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select(*keys, "_bk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    res = join_null_safe(inner, carry, [*keys, "_bk"], "left")
    return res.select(*df.columns, (F.col("_local") + F.col("_carry")).cast("long").alias(out))


def trailing_blocks(df: DataFrame, ordinal: str, size: int) -> DataFrame:
    """Prepare a trailing window of ``size`` rows without a whole-key partition.

    Rows are cut into blocks of ``size`` consecutive ordinals; each row also
    appears, flagged ``_halo``, in the next block. A window over
    ``(key, _blk)`` then sees every row's ``size`` predecessors, and each
    partition holds at most ``2 * size`` rows. Drop ``_halo`` rows after the
    window."""
    blk = F.floor((F.col(ordinal) - 1) / F.lit(size)).cast("long")
    out = df.withColumn("_own", blk).withColumn("_blk", F.explode(F.array(blk, blk + 1)))
    return out.withColumn("_halo", F.col("_blk") != F.col("_own")).drop("_own")
