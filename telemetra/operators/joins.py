"""Joins: scrape-target labels, the family catalogue, and the backward as-of
join of scrape ticks to gauge writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.ordered import DAY_SECONDS
from telemetra.schemas import GAUGE_KEY

BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 << 20
# Most ticks generated from one row at a time by the as-of resampler: Spark holds
# them all before it passes on the first.
TICKS_PER_CHUNK = 240


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the side's rows and their size as text;
    beyond either bound the join stays a shuffle join (and adaptive execution may
    still convert it)."""
    width = F.octet_length(F.to_json(F.struct("*")))
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def attach_target_labels(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Emit each sample once per distinct job listing its instance, with that
    job; instances listed nowhere drop out. Repeated target rows, or rows that
    differ only in scheme or path, count once per job."""
    jobs = targets.where(F.col("job").isNotNull() & F.col("instance").isNotNull()).select("job", "instance").distinct()
    base = samples.drop("job") if "job" in samples.columns else samples
    return base.join(broadcast_if_small(jobs), "instance", "inner")


def attach_catalog(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep declared families only, adding their help, type and label names."""
    cat = catalog.select("metric", "help", "type", "label_names").dropDuplicates(["metric"])
    return samples.join(broadcast_if_small(cat), "metric", "inner")


def keep_declared(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep samples whose metric is a declared family (no columns added)."""
    names = catalog.select("metric").distinct()
    return samples.join(broadcast_if_small(names), "metric", "left_semi")


def _micros(ts) -> F.Column:
    return F.unix_micros(F.lit(ts)) if isinstance(ts, dt.datetime) else F.unix_micros(ts)


def _with_until(writes: DataFrame) -> DataFrame:
    """Each write with ``until``, the time of the next write of its series (null
    for the last). Of writes at the same instant only the winner, the greatest
    by seq and then value, has an ``until`` after its own time.

    Writes are ordered within a series and day, so no task holds the whole
    history of a series; every day also gets the time of the first write after
    it, as a row that closes its last span."""
    day = F.floor(F.unix_micros("ts") / F.lit(DAY_SECONDS * 1_000_000))
    dated = writes.where(F.col("ts").isNotNull()).withColumn("_day", day)
    rows = dated.groupBy(*GAUGE_KEY, "_day", "ts", "seq").agg(F.max("value").alias("value")) \
        .withColumn("_closing", F.lit(False))
    firsts = dated.groupBy(*GAUGE_KEY, "_day").agg(F.min("ts").alias("_first"))
    following = F.lead("_first").over(Window.partitionBy(*GAUGE_KEY).orderBy("_day"))
    closing = firsts.select(*GAUGE_KEY, "_day", following.alias("ts"), F.lit(True).alias("_closing")) \
        .where(F.col("ts").isNotNull())
    in_day = Window.partitionBy(*GAUGE_KEY, "_day").orderBy("ts", "seq")
    return rows.unionByName(closing, allowMissingColumns=True) \
        .withColumn("until", F.lead("ts").over(in_day)).where(~F.col("_closing")) \
        .select(*GAUGE_KEY, "ts", "value", "until")


def scrape_asof(writes: DataFrame, start=None, end=None, step: dt.timedelta = dt.timedelta(seconds=15),
                max_age: dt.timedelta | None = None, partitions: int | None = None) -> DataFrame:
    """Backward as-of join of scrape ticks to gauge writes.

    Ticks are multiples of ``step`` since the epoch in ``[start, end]``. Each
    tick sees the last write at or before it (greatest ts, then seq, then
    value); nothing precedes a series' first write, and writes before
    ``start`` count. With ``max_age`` a tick needs ``tick - ts < max_age``.

    Instead of joining every tick against every write, each write is turned
    into the span of ticks it covers — up to the next write of its series —
    and that span is generated with ``sequence``.

    The output is usually hundreds of times larger than the writes, so the
    spans are spread over ``partitions`` tasks (default: the session's
    shuffle partitions) by an explicit repartition, which adaptive execution
    does not coalesce — otherwise the few small post-shuffle partitions of
    writes would generate every tick in one or two tasks. Each task makes its
    ticks in order of time, stretch by stretch: neighbouring rows then repeat
    few distinct ticks, which column files store faster and much smaller.
    """
    step_us = int(step.total_seconds() * 1_000_000)
    spans = _with_until(writes)
    ts_us = F.unix_micros("ts")
    lo = ts_us if start is None else F.greatest(ts_us, _micros(start))
    hi = F.coalesce(F.unix_micros("until") - 1, _micros(end) if end is not None else F.lit(None).cast("long"))
    if end is not None:
        hi = F.least(hi, _micros(end))
    if max_age is not None:
        hi = F.least(hi, ts_us + int(max_age.total_seconds() * 1_000_000) - 1)
    first = F.ceil(lo / F.lit(step_us)).cast("long")
    lastt = F.floor(hi / F.lit(step_us)).cast("long")
    with_ticks = spans.select(*GAUGE_KEY, "ts", "value", first.alias("_f"), lastt.alias("_l")) \
        .where(F.col("_l").isNotNull() & (F.col("_f") <= F.col("_l")))
    # A write silent for months covers millions of ticks. Cut its span into
    # chunks of at most TICKS_PER_CHUNK ticks first, so no generated array
    # outgrows one chunk and the rows spread over tasks after the explode.
    chunk = F.explode(F.sequence(F.floor(F.col("_f") / TICKS_PER_CHUNK).cast("long"),
                                 F.floor(F.col("_l") / TICKS_PER_CHUNK).cast("long"))).alias("_c")
    chunks = with_ticks.select(*GAUGE_KEY, "ts", "value", "_f", "_l", chunk)
    c_lo = F.greatest(F.col("_f"), F.col("_c") * TICKS_PER_CHUNK)
    c_hi = F.least(F.col("_l"), F.col("_c") * TICKS_PER_CHUNK + (TICKS_PER_CHUNK - 1))
    pieces = chunks.select(*GAUGE_KEY, "ts", "value", "_c", c_lo.alias("_lo"), c_hi.alias("_hi"))
    n = partitions or int(writes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.repartition(n, *GAUGE_KEY, "_lo").sortWithinPartitions("_c")
    ticks = pieces.select(*GAUGE_KEY, "ts", "value", F.explode(F.sequence("_lo", "_hi")).alias("_t"))
    return ticks.select(*GAUGE_KEY, F.timestamp_micros(F.col("_t") * step_us).alias("tick"), "ts", "value")
