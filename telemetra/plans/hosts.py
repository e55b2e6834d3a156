"""Host reading analytics: daily and per-minute rollups, counter rates,
collector runs, gaps, pressure episodes, CPU statistics and forecasts.

Most questions first reduce ``host_readings`` to one reading per
``(instance, ts)`` — repeated deliveries count once, and of differing rows for
the same instant the greatest seq, then greatest bytes_sent, wins — and then
look at consecutive readings with the bucketed helpers of
:mod:`telemetra.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.values import (counter_delta, epoch_seconds, memory_percent, seconds_between,
                                        utc_day, utc_hour, utc_minute)
from telemetra.operators.ordered import label_runs, number_rows, running_max, trailing_blocks, with_previous
from telemetra.operators.rows import distinct_rows, finite, latest_by, one_row_per
from telemetra.schemas import DISK_IO_FIELDS, HOST_COUNT_FIELDS, HOST_PERCENT_FIELDS, NETWORK_FIELDS
from telemetra.session import job_folder, written_once
from telemetra.sources.tables import read_table

RUN_GAP_SECONDS = 60


def readings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "host_readings")


def one_reading_per_instant(host: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One reading per (instance, ts): greatest seq, then greatest bytes_sent,
    then the remaining kept columns in table order. Passing the columns a
    question needs projects them first, so the scan reads only those."""
    if columns is not None:
        keep = {"instance", "ts", "seq", "bytes_sent", *columns}
        host = host.select(*[c for c in host.columns if c in keep])
    return one_row_per(host, ["instance", "ts"], ["seq", "bytes_sent"])


def _readings(spark, tables_dir, *columns) -> DataFrame:
    return one_reading_per_instant(readings_of(spark, tables_dir), list(columns))


def _stored_readings(spark, tables_dir, *columns) -> DataFrame:
    """The reduced readings from a table of their own: for reports that look at them in
    several steps, each of which would else scan and reduce the raw readings again."""
    return written_once(_readings(spark, tables_dir, *columns), "readings")


# ------------------------------------------------------------------ rollups
def daily_summary(readings: DataFrame) -> DataFrame:
    pairs = with_previous(readings.select("instance", "ts", "bytes_sent", "bytes_recv", "used_CPU_percent",
                                          "used_memory_percent"),
                          ["instance"], ["bytes_sent", "bytes_recv"])
    same_day = pairs.prev_ts.isNotNull() & (utc_day("prev_ts") == utc_day("ts"))
    sent = F.when(same_day, counter_delta("bytes_sent", "prev_bytes_sent"))
    recv = F.when(same_day, counter_delta("bytes_recv", "prev_bytes_recv"))
    return pairs.groupBy("instance", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg("used_CPU_percent").alias("avg_cpu"), F.max("used_memory_percent").alias("max_memory_percent"),
        F.coalesce(F.sum(sent), F.lit(0)).cast("long").alias("bytes_sent_increase"),
        F.coalesce(F.sum(recv), F.lit(0)).cast("long").alias("bytes_recv_increase"))


def hosts_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and UTC day: readings, active span, mean CPU, peak memory
    percent and network bytes sent/received (restart-aware)."""
    return daily_summary(_readings(spark, tables_dir, "bytes_recv", "used_CPU_percent", "used_memory_percent"))


def fleet_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC minute: reporting hosts, mean CPU, summed used and total memory."""
    rows = distinct_rows(readings_of(spark, tables_dir)).withColumn("minute", utc_minute("ts"))
    rest = [c for c in rows.columns if c not in ("instance", "minute", "ts", "seq", "bytes_sent")]
    last = latest_by(rows, ["minute", "instance"], ["ts", "seq", "bytes_sent", *rest],
                     payload=["used_CPU_percent", "used_memory", "total_memory"])
    agg = last.groupBy("minute").agg(
        F.count(F.lit(1)).alias("hosts"), F.avg("used_CPU_percent").alias("avg_cpu"),
        F.sum("used_memory").cast("long").alias("used_memory_sum"),
        F.sum("total_memory").cast("long").alias("total_memory_sum"))
    return agg.select("minute", "hosts", "avg_cpu", "used_memory_sum", "total_memory_sum",
                (F.try_divide(F.col("used_memory_sum"), F.col("total_memory_sum")) * 100.0).alias("memory_percent"))


def host_cpu_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and UTC hour: distinct readings and min/mean/max CPU percent."""
    rows = distinct_rows(readings_of(spark, tables_dir))
    return rows.groupBy("instance", utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("used_CPU_percent").alias("min_cpu"),
        F.avg("used_CPU_percent").alias("avg_cpu"), F.max("used_CPU_percent").alias("max_cpu"))


# -------------------------------------------------------------- percentiles
def nearest_rank(values: DataFrame, keys: list[str], value: str, percents: list[int]) -> DataFrame:
    """Exact nearest-rank percentiles per ``keys``: the smallest v such that at
    least P percent of the group's values are <= v.

    Values are first counted per distinct value (a combinable aggregate), so
    the cumulative window runs over distinct values only — bounded by the
    value domain, not by the number of readings."""
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    cum = counts.select(*keys, value, F.sum("_c").over(upto).alias("_cum"), F.sum("_c").over(whole).alias("_n"))
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(f"p{p}") for p in percents]
    return cum.groupBy(*keys).agg(F.max("_n").alias("readings"), *aggs)


def host_cpu_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and UTC day: exact nearest-rank median, 95th and 99th CPU percentile."""
    rows = distinct_rows(readings_of(spark, tables_dir)).select(
        "instance", utc_day("ts").alias("day"), "used_CPU_percent")
    out = nearest_rank(rows, ["instance", "day"], "used_CPU_percent", [50, 95, 99])
    return out.select("instance", "day", F.col("readings").cast("long"), "p50", "p95", "p99")


def approx_cpu_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per host and UTC day: approximate percentiles (rank error about
    1/accuracy, far inside 1 percent) from mergeable quantile sketches."""
    rows = distinct_rows(readings_of(spark, tables_dir))
    q = F.percentile_approx("used_CPU_percent", [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy("instance", utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("readings"),
                                                                   q.alias("_q"))
    return out.select("instance", "day", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def scrape_interval_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: intervals between consecutive readings of a run (<= 60 s):
    count, min, mean, max and nearest-rank 95th percentile in seconds."""
    inst = readings_of(spark, tables_dir).select("instance", "ts").distinct()
    pairs = with_previous(inst, ["instance"])
    iv = pairs.where(F.col("prev_ts").isNotNull()).select(
        "instance", seconds_between("ts", "prev_ts").alias("s")).where(F.col("s") <= RUN_GAP_SECONDS)
    basic = iv.groupBy("instance").agg(F.count(F.lit(1)).alias("intervals"), F.min("s").alias("min_s"),
                                       F.avg("s").alias("avg_s"), F.max("s").alias("max_s"))
    p95 = nearest_rank(iv, ["instance"], "s", [95]).select("instance", F.col("p95").alias("p95_s"))
    return basic.join(p95, "instance").select("instance", "intervals", "min_s", "avg_s", "max_s", "p95_s")


# ------------------------------------------------------------ counter rates
def network_throughput_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, bytes/s sent and received between consecutive readings at
    most 60 s apart; a counter that fell restarted from zero."""
    r = _readings(spark, tables_dir, "bytes_recv").select("instance", "ts", "bytes_sent", "bytes_recv")
    p = with_previous(r, ["instance"], ["bytes_sent", "bytes_recv"])
    secs = seconds_between("ts", "prev_ts")
    p = p.withColumn("seconds", secs).where((F.col("seconds") > 0) & (F.col("seconds") <= RUN_GAP_SECONDS))
    return p.select("instance", "ts", "prev_ts", "seconds",
                    (counter_delta("bytes_sent", "prev_bytes_sent") / F.col("seconds")).alias("sent_bytes_per_s"),
                    (counter_delta("bytes_recv", "prev_bytes_recv") / F.col("seconds")).alias("recv_bytes_per_s"))


def disk_io_hourly_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and UTC hour: disk bytes and operations from cumulative
    counters (restart-aware), over reading pairs at most 60 s apart."""
    counters = ["read_count", "write_count", "read_bytes", "write_bytes"]
    r = _readings(spark, tables_dir, *counters).select("instance", "ts", *counters)
    p = with_previous(r, ["instance"], counters).withColumn("seconds", seconds_between("ts", "prev_ts"))
    ok = (F.col("seconds") > 0) & (F.col("seconds") <= RUN_GAP_SECONDS)
    for c in counters:
        ok = ok & F.col(c).isNotNull() & F.col("prev_" + c).isNotNull()
    p = p.where(ok)
    d = {c: counter_delta(c, "prev_" + c) for c in counters}
    out = p.groupBy("instance", utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("seconds").alias("seconds"),
        F.sum(d["read_count"]).cast("long").alias("read_ops"), F.sum(d["write_count"]).cast("long").alias("write_ops"),
        F.sum(d["read_bytes"]).cast("long").alias("read_bytes"),
        F.sum(d["write_bytes"]).cast("long").alias("write_bytes"))
    return out.withColumn("read_bytes_per_s", F.col("read_bytes") / F.col("seconds")) \
        .withColumn("write_bytes_per_s", F.col("write_bytes") / F.col("seconds"))


FAULT_COUNTERS = ["packets_sent", "packets_recv", "errors_sent", "errors_recv", "drop_in", "drop_out", "read_count", "write_count", "read_time", "write_time"]


def host_fault_signs_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and UTC day, signs of failing links and disks: faulty and dropped
    packets per million, and milliseconds per disk operation, from the increases
    between readings at most 60 s apart (restart-aware)."""
    r = one_reading_per_instant(readings_of(spark, tables_dir)).select("instance", "ts", *FAULT_COUNTERS)
    p = with_previous(r, ["instance"], FAULT_COUNTERS).where(seconds_between("ts", "prev_ts") <= RUN_GAP_SECONDS)

    def increase(*counters, read=()):
        """Summed increases, over pairs in which the fields of ``read`` are there."""
        there = F.lit(True)
        for c in read:
            there = there & F.col(c).isNotNull() & F.col("prev_" + c).isNotNull()
        return sum((F.coalesce(F.sum(F.when(there, counter_delta(c, "prev_" + c))), F.lit(0)) for c in counters), F.lit(0)).cast("long")

    days = p.groupBy("instance", utc_day("ts").alias("day")).agg(
        increase("packets_sent", "packets_recv").alias("packets"), increase("errors_sent", "errors_recv").alias("errors"),
        increase("drop_in", "drop_out").alias("drops"),
        *[increase(c, read=(f"{kind}_time", f"{kind}_count")).alias(c) for kind in ("read", "write") for c in (f"{kind}_time", f"{kind}_count")])
    return days.select(
        "instance", "day", "packets", "errors", "drops", F.try_divide(F.col("errors") * 1e6, "packets").alias("errors_per_million"),
        F.try_divide(F.col("drops") * 1e6, "packets").alias("drops_per_million"), F.try_divide("read_time", "read_count").alias("ms_per_read"),
        F.try_divide("write_time", "write_count").alias("ms_per_write"))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings where a host's cumulative network counters fell (a reboot)."""
    r = _readings(spark, tables_dir, "bytes_recv").select("instance", "ts", "bytes_sent", "bytes_recv")
    p = with_previous(r, ["instance"], ["bytes_sent", "bytes_recv"])
    fell = (F.col("bytes_sent") < F.col("prev_bytes_sent")) | (F.col("bytes_recv") < F.col("prev_bytes_recv"))
    return p.where(F.col("prev_ts").isNotNull() & fell).select(
        "instance", "ts", "prev_ts", "prev_bytes_sent", "bytes_sent", "prev_bytes_recv", "bytes_recv")


def host_uptime_from_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, its boot segments: the stretches of readings between falls of
    the cumulative network counters (a fall means the host rebooted in
    between). One row per segment: ``boot_ts`` (its first reading),
    ``rebooted`` (true when a counter fall opens it; false for the host's
    first segment, whose boot is not observed), ``last_ts``, ``readings`` and
    ``uptime_seconds`` (from the first to the last reading of the segment)."""
    r = _stored_readings(spark, tables_dir, "bytes_recv").select("instance", "ts", "bytes_sent", "bytes_recv")
    p = with_previous(r, ["instance"], ["bytes_sent", "bytes_recv"])
    fell = (F.col("bytes_sent") < F.col("prev_bytes_sent")) | (F.col("bytes_recv") < F.col("prev_bytes_recv"))
    p = p.withColumn("_start", F.col("prev_ts").isNull() | fell)
    segs = label_runs(p, ["instance"], F.col("_start"), out="boot_ts")
    out = segs.groupBy("instance", "boot_ts").agg(
        F.max(F.when(F.col("_start"), F.col("prev_ts").isNotNull())).alias("rebooted"),
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("readings"))
    return out.select("instance", "boot_ts", "rebooted", "last_ts", "readings",
                      seconds_between("last_ts", "boot_ts").alias("uptime_seconds"))


# ------------------------------------------------------------ runs and gaps
def collector_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector runs (readings at most 60 s apart) and whether the host
    rebooted before each run (first bytes_sent below the previous run's last)."""
    r = _stored_readings(spark, tables_dir).select("instance", "ts", "bytes_sent")
    p = with_previous(r, ["instance"], ["bytes_sent"])
    start = F.col("prev_ts").isNull() | (seconds_between("ts", "prev_ts") > RUN_GAP_SECONDS)
    p = p.withColumn("_start", start)
    runs = label_runs(p, ["instance"], F.col("_start"))
    reboot = F.when(F.col("_start") & F.col("prev_ts").isNotNull(), F.col("bytes_sent") < F.col("prev_bytes_sent"))
    return runs.groupBy("instance", F.col("run_start")).agg(
        F.max("ts").alias("run_end"), F.count(F.lit(1)).alias("readings"),
        F.max(reboot).alias("rebooted")).select("instance", "run_start", "run_end", "readings", "rebooted")


def collection_gaps(spark: SparkSession, tables_dir: str, threshold_seconds: float = 30.0) -> DataFrame:
    """Silences longer than ``threshold_seconds`` between consecutive readings."""
    inst = readings_of(spark, tables_dir).select("instance", "ts").distinct()
    p = with_previous(inst, ["instance"]).withColumn("gap_seconds", seconds_between("ts", "prev_ts"))
    return p.where(F.col("gap_seconds") > threshold_seconds).select("instance", "prev_ts", "ts", "gap_seconds")


def memory_pressure_episodes(spark: SparkSession, tables_dir: str, threshold: float = 90.0,
                             min_readings: int = 4) -> DataFrame:
    """Stretches of at least ``min_readings`` consecutive readings (each at
    most 60 s after the previous) with used memory percent >= ``threshold``."""
    r = _stored_readings(spark, tables_dir, "used_memory_percent").select("instance", "ts", "used_memory_percent")
    p = with_previous(r, ["instance"], ["used_memory_percent"])

    def high(c):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) >= threshold)

    start = (F.col("prev_ts").isNull() | ~high("prev_used_memory_percent")
             | (seconds_between("ts", "prev_ts") > RUN_GAP_SECONDS))
    hot = p.where(high("used_memory_percent")).withColumn("_start", start)
    runs = label_runs(hot, ["instance"], F.col("_start"), out="start_ts")
    ep = runs.groupBy("instance", "start_ts").agg(F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("readings"),
                                                  F.max("used_memory_percent").alias("max_percent"))
    return ep.where(F.col("readings") >= min_readings)


# --------------------------------------------------------- CPU sequences
def cpu_zscore_anomalies(spark: SparkSession, tables_dir: str, history: int = 40, limit: float = 3.0) -> DataFrame:
    """Readings whose CPU lies more than ``limit`` population standard
    deviations from the mean of the host's previous ``history`` readings."""
    r = _readings(spark, tables_dir, "used_CPU_percent").select("instance", "ts", F.col("used_CPU_percent").alias("cpu"))
    blocks = trailing_blocks(number_rows(r, ["instance"]), "ordinal", history)
    prev = Window.partitionBy("instance", "_blk").orderBy("ordinal").rowsBetween(-history, -1)
    w = blocks.select("instance", "ts", "cpu", "_halo", F.count("cpu").over(prev).alias("_n"),
                      F.avg("cpu").over(prev).alias("mean"), F.stddev_pop("cpu").over(prev).alias("std"))
    w = w.where(~F.col("_halo") & (F.col("_n") == history) & (F.col("std") > 0))
    z = (F.col("cpu") - F.col("mean")) / F.col("std")
    scored = w.select("instance", "ts", "cpu", "mean", "std", z.alias("z"))
    return scored.where(~F.isnan("z") & (F.abs("z") > limit))  # Spark orders NaN above all numbers


def _chain(steps: DataFrame, keys: list[str]) -> DataFrame:
    """Compose linear steps ``s -> f * s + o`` in the order of ``at``.

    Per ``keys``: the whole composition (``f``, ``o``) and ``items``, in which each
    step has the composition of those up to and including it, and before it
    (``f0``, ``o0``)."""
    ordered = steps.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("at", "f", "o"))).alias("_steps"))
    none = F.expr("cast(array() as array<struct<at:bigint,f:double,o:double,f0:double,o0:double>>)")

    def step(done, x):
        f, o = done["f"] * x["f"], done["o"] * x["f"] + x["o"]
        item = F.struct(x["at"].alias("at"), f.alias("f"), o.alias("o"), done["f"].alias("f0"), done["o"].alias("o0"))
        return F.struct(f.alias("f"), o.alias("o"), F.array_append(done["items"], item).alias("items"))

    start = F.struct(F.lit(1.0).alias("f"), F.lit(0.0).alias("o"), none.alias("items"))
    return ordered.select(*keys, F.aggregate("_steps", start, step).alias("_c")).select(*keys, "_c.*")


def cpu_ewma(spark: SparkSession, tables_dir: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially weighted moving average of CPU percent per host:
    s_1 = x_1, s_k = alpha * x_k + (1 - alpha) * s_(k-1), over all readings.

    Each reading maps the average before it linearly to the next. These maps are
    composed within hours, hours within days and days within a host, so no task
    holds a host's readings at once and none is left out. Non-finite readings
    propagate as in the recurrence: NaN for ever after, an infinity until an
    opposite one makes NaN."""
    rows = _readings(spark, tables_dir, "used_CPU_percent").select("instance", "ts", F.col("used_CPU_percent").alias("cpu"))
    flags = rows.withColumn("_nan", F.when(F.isnan("cpu"), F.col("ts"))) \
        .withColumn("_pinf", F.when(F.col("cpu") == float("inf"), F.col("ts"))) \
        .withColumn("_ninf", F.when(F.col("cpu") == float("-inf"), F.col("ts")))
    seen = written_once(running_max(flags, ["instance"], ["_nan", "_pinf", "_ninf"], ["nan_seen", "pinf_seen", "ninf_seen"]), "cpu_readings")
    value = F.when(finite("cpu"), F.col("cpu")).otherwise(F.lit(0.0))
    at = F.unix_micros("ts")
    steps = seen.select("instance", at.alias("at"), F.floor(at / F.lit(3_600_000_000)).alias("hour"),
                        F.lit(1.0 - alpha).alias("f"), (F.lit(alpha) * value).alias("o"))
    hours = _chain(steps, ["instance", "hour"])
    days = _chain(hours.select("instance", F.col("hour").alias("at"), F.floor(F.col("hour") / 24).alias("day"), "f", "o"), ["instance", "day"])
    hosts = _chain(days.select("instance", F.col("day").alias("at"), "f", "o"), ["instance"])
    # the average before the first reading may be taken as that reading
    first = seen.groupBy("instance").agg(F.min(F.struct("ts", value.alias("x")))["x"].alias("s"))
    by_day = hosts.join(first, "instance").select("instance", "s", F.explode("items").alias("i")).select(
        "instance", F.col("i.at").alias("day"), (F.col("i.f0") * F.col("s") + F.col("i.o0")).alias("s"))
    by_hour = days.select("instance", "day", F.explode("items").alias("i")).join(by_day, ["instance", "day"]).select(
        "instance", F.col("i.at").alias("hour"), (F.col("i.f0") * F.col("s") + F.col("i.o0")).alias("s"))
    smooth = hours.select("instance", "hour", F.explode("items").alias("i")).join(by_hour, ["instance", "hour"]).select(
        "instance", F.timestamp_micros("i.at").alias("ts"), (F.col("i.f") * F.col("s") + F.col("i.o")).alias("_s"))
    nan = F.lit(float("nan"))
    ewma = (F.when(F.col("nan_seen").isNotNull() | (F.col("pinf_seen").isNotNull() & F.col("ninf_seen").isNotNull()),
                   nan)
            .when(F.col("pinf_seen").isNotNull(), F.lit(float("inf")))
            .when(F.col("ninf_seen").isNotNull(), F.lit(float("-inf")))
            .otherwise(F.col("_s")))
    return seen.join(smooth, ["instance", "ts"]).select("instance", "ts", "cpu", ewma.alias("ewma"))


# ---------------------------------------------------------------- forecasts
def disk_full_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, least-squares line of disk_used over time and the epoch second
    at which it reaches the latest disk_total (only for a growing disk).
    Uses Spark's numerically stable regression aggregates."""
    r = _readings(spark, tables_dir, "disk_used", "disk_total").withColumn("t", epoch_seconds("ts"))
    fit = r.groupBy("instance").agg(
        F.count(F.lit(1)).alias("readings"), F.regr_slope("disk_used", "t").alias("b"),
        F.regr_avgx("disk_used", "t").alias("tx"), F.regr_avgy("disk_used", "t").alias("ty"),
        F.max(F.struct("ts", "disk_used", "disk_total")).alias("_last"))
    full = F.when(F.col("b") > 0, F.col("tx") + (F.col("_last.disk_total") - F.col("ty")) / F.col("b"))
    return fit.where(F.col("readings") >= 2).select(
        "instance", "readings", F.col("b").alias("slope_bytes_per_s"), F.col("_last.disk_used").alias("latest_used"),
        F.col("_last.disk_total").alias("latest_total"), full.alias("full_at_epoch_s"))


def memory_percent_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed used-memory percent against the reported one, per reading."""
    rows = distinct_rows(readings_of(spark, tables_dir))
    computed = memory_percent("total_memory", "available_memory")
    return rows.select("instance", "ts", "seq", computed.alias("computed"),
                       F.col("used_memory_percent").alias("reported"),
                       (F.col("used_memory_percent") - computed).alias("diff"))


# ---------------------------------------------------------------- validation
NETWORK_AND_DISK_IO = NETWORK_FIELDS + DISK_IO_FIELDS


def host_rule_checks(rows: DataFrame) -> DataFrame:
    """Add ``rules``: the names of the limits each reading breaks."""
    def outside_pct(c):
        return F.isnan(c) | (F.col(c) < 0) | (F.col(c) > 100)

    def outside(c, total):
        return (F.col(c) < 0) | (F.col(c) > F.col(total))

    pct = outside_pct("used_CPU_percent") | outside_pct("used_disk_percent") | outside_pct("used_memory_percent")
    mem = outside("available_memory", "total_memory") | outside("used_memory", "total_memory") \
        | outside("free_memory", "total_memory")
    disk = outside("disk_used", "disk_total") | outside("disk_free", "disk_total")
    neg = F.lit(False)
    for c in NETWORK_AND_DISK_IO:
        neg = neg | (F.col(c) < 0)
    nulls = sum(F.col(c).isNull().cast("int") for c in DISK_IO_FIELDS)
    partial = (nulls > 0) & (nulls < len(DISK_IO_FIELDS))
    checks = [("percent_range", pct), ("memory_bounds", mem), ("disk_bounds", disk),
              ("negative_counter", neg), ("partial_disk_io", partial)]
    rules = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
                     lambda x: x.isNotNull())
    return rows.withColumn("rules", rules)


def validate_readings(host: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine, clean): distinct readings that break a rule, with their
    rules, and the other readings unchanged."""
    checked = written_once(host_rule_checks(distinct_rows(host)), "checked_host_readings")
    bad = checked.where(F.size("rules") > 0)
    clean = checked.where(F.size("rules") == 0).drop("rules")
    return bad, clean


def validate_host_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per distinct reading and broken rule; failing readings are
    quarantined and the rest written on unchanged under ``out_dir``."""
    bad, clean = validate_readings(readings_of(spark, tables_dir))
    out = out_dir or job_folder(spark, "validate_host_readings")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    clean.write.mode("errorifexists").parquet(f"{out}/clean")
    return bad.select("instance", "ts", "seq", F.explode("rules").alias("rule"))


# ---------------------------------------------------------------- DuckDB SQL
_DAY = "(ts AT TIME ZONE 'UTC')::DATE"
_HOUR = "date_trunc('hour', ts AT TIME ZONE 'UTC')"
_ONE_PER_TS = """
r AS (
  SELECT * FROM (SELECT DISTINCT * FROM host_readings)
  QUALIFY row_number() OVER (PARTITION BY instance, ts ORDER BY seq DESC, bytes_sent DESC, {rest}) = 1
)""".format(rest=", ".join(f"{c} DESC NULLS LAST" for c in HOST_COUNT_FIELDS[1:] + HOST_PERCENT_FIELDS))
_GAP = "((epoch_us(ts) - epoch_us(pts)) / 1e6)"


def _delta(c: str) -> str:
    return f"CASE WHEN {c} >= p_{c} THEN {c} - p_{c} ELSE {c} END"


HOSTS_DAILY_SUMMARY_SQL = "WITH " + _ONE_PER_TS + f""",
p AS (SELECT *, lag(ts) OVER w AS pts, lag(bytes_sent) OVER w AS p_bytes_sent, lag(bytes_recv) OVER w AS p_bytes_recv
      FROM r WINDOW w AS (PARTITION BY instance ORDER BY ts))
SELECT instance, {_DAY} AS day, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(used_CPU_percent) AS avg_cpu, max(used_memory_percent) AS max_memory_percent,
       coalesce(sum(CASE WHEN pts IS NOT NULL AND (pts AT TIME ZONE 'UTC')::DATE = {_DAY}
                         THEN {_delta('bytes_sent')} END), 0) AS bytes_sent_increase,
       coalesce(sum(CASE WHEN pts IS NOT NULL AND (pts AT TIME ZONE 'UTC')::DATE = {_DAY}
                         THEN {_delta('bytes_recv')} END), 0) AS bytes_recv_increase
FROM p GROUP BY instance, day
"""
FLEET_MINUTE_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT *, date_trunc('minute', ts AT TIME ZONE 'UTC') AS minute FROM host_readings),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY instance, minute
                                                 ORDER BY ts DESC, seq DESC, bytes_sent DESC) = 1)
SELECT minute, count(*) AS hosts, avg(used_CPU_percent) AS avg_cpu, sum(used_memory) AS used_memory_sum,
       sum(total_memory) AS total_memory_sum,
       CASE WHEN sum(total_memory) <> 0 THEN sum(used_memory) / sum(total_memory) * 100 END AS memory_percent
FROM l GROUP BY minute
"""
HOST_CPU_HOURLY_STATS_SQL = f"""
SELECT instance, {_HOUR} AS hour, count(*) AS readings, min(used_CPU_percent) AS min_cpu,
       avg(used_CPU_percent) AS avg_cpu, max(used_CPU_percent) AS max_cpu
FROM (SELECT DISTINCT * FROM host_readings) GROUP BY instance, hour
"""


def _nearest_rank_sql(source: str, keys: str, percents: list[int], names: list[str]) -> str:
    cols = ", ".join(f"min(CASE WHEN cum * 100 >= n * {p} THEN v END) AS {nm}" for p, nm in zip(percents, names))
    return f"""
c AS (SELECT {keys}, v, count(*) OVER (PARTITION BY {keys} ORDER BY v
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             count(*) OVER (PARTITION BY {keys}) AS n FROM {source}),
pct AS (SELECT {keys}, max(n) AS n, {cols} FROM c GROUP BY {keys})"""


HOST_CPU_PERCENTILES_SQL = f"""
WITH g AS (SELECT instance, {_DAY} AS day, used_CPU_percent AS v FROM (SELECT DISTINCT * FROM host_readings)),
""" + _nearest_rank_sql("g", "instance, day", [50, 95, 99], ["p50", "p95", "p99"]) + """
SELECT instance, day, n AS readings, p50, p95, p99 FROM pct
"""
SCRAPE_INTERVAL_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT instance, ts FROM host_readings),
p AS (SELECT instance, ts, lag(ts) OVER (PARTITION BY instance ORDER BY ts) AS pts FROM d),
iv AS (SELECT instance, {_GAP} AS v FROM p WHERE pts IS NOT NULL AND {_GAP} <= 60),
""" + _nearest_rank_sql("iv", "instance", [95], ["p95_s"]) + """
SELECT instance, count(*) AS intervals, min(v) AS min_s, avg(v) AS avg_s, max(v) AS max_s, any_value(p95_s) AS p95_s
FROM iv JOIN pct USING (instance) GROUP BY instance
"""
NETWORK_THROUGHPUT_RATES_SQL = "WITH " + _ONE_PER_TS + f""",
p AS (SELECT instance, ts, bytes_sent, bytes_recv, lag(ts) OVER w AS pts, lag(bytes_sent) OVER w AS p_bytes_sent,
             lag(bytes_recv) OVER w AS p_bytes_recv FROM r WINDOW w AS (PARTITION BY instance ORDER BY ts))
SELECT instance, ts, pts AS prev_ts, {_GAP} AS seconds, ({_delta('bytes_sent')}) / {_GAP} AS sent_bytes_per_s,
       ({_delta('bytes_recv')}) / {_GAP} AS recv_bytes_per_s
FROM p WHERE pts IS NOT NULL AND {_GAP} > 0 AND {_GAP} <= 60
"""
DISK_IO_HOURLY_RATES_SQL = "WITH " + _ONE_PER_TS + f""",
p AS (SELECT instance, ts, read_count, write_count, read_bytes, write_bytes, lag(ts) OVER w AS pts,
             lag(read_count) OVER w AS p_read_count, lag(write_count) OVER w AS p_write_count,
             lag(read_bytes) OVER w AS p_read_bytes, lag(write_bytes) OVER w AS p_write_bytes
      FROM r WINDOW w AS (PARTITION BY instance ORDER BY ts)),
q AS (SELECT * FROM p WHERE pts IS NOT NULL AND {_GAP} > 0 AND {_GAP} <= 60
        AND read_count IS NOT NULL AND write_count IS NOT NULL AND read_bytes IS NOT NULL AND write_bytes IS NOT NULL
        AND p_read_count IS NOT NULL AND p_write_count IS NOT NULL AND p_read_bytes IS NOT NULL
        AND p_write_bytes IS NOT NULL)
SELECT instance, {_HOUR} AS hour, count(*) AS pairs, sum({_GAP}) AS seconds,
       sum({_delta('read_count')}) AS read_ops, sum({_delta('write_count')}) AS write_ops,
       sum({_delta('read_bytes')}) AS read_bytes, sum({_delta('write_bytes')}) AS write_bytes,
       sum({_delta('read_bytes')}) / sum({_GAP}) AS read_bytes_per_s,
       sum({_delta('write_bytes')}) / sum({_GAP}) AS write_bytes_per_s
FROM q GROUP BY instance, hour
"""
COUNTER_RESETS_SQL = "WITH " + _ONE_PER_TS + """,
p AS (SELECT instance, ts, bytes_sent, bytes_recv, lag(ts) OVER w AS pts, lag(bytes_sent) OVER w AS pbs,
             lag(bytes_recv) OVER w AS pbr FROM r WINDOW w AS (PARTITION BY instance ORDER BY ts))
SELECT instance, ts, pts AS prev_ts, pbs AS prev_bytes_sent, bytes_sent, pbr AS prev_bytes_recv, bytes_recv
FROM p WHERE pts IS NOT NULL AND (bytes_sent < pbs OR bytes_recv < pbr)
"""
HOST_UPTIME_FROM_COUNTERS_SQL = "WITH " + _ONE_PER_TS + """,
p AS (SELECT instance, ts, lag(ts) OVER w AS pts,
             bytes_sent < lag(bytes_sent) OVER w OR bytes_recv < lag(bytes_recv) OVER w AS fell
      FROM r WINDOW w AS (PARTITION BY instance ORDER BY ts)),
s AS (SELECT *, (pts IS NULL OR fell) AS st FROM p),
g AS (SELECT *, sum(st::INTEGER) OVER (PARTITION BY instance ORDER BY ts) AS rn FROM s)
SELECT instance, min(ts) AS boot_ts, bool_or(CASE WHEN st THEN pts IS NOT NULL END) AS rebooted,
       max(ts) AS last_ts, count(*) AS readings, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS uptime_seconds
FROM g GROUP BY instance, rn
"""
COLLECTOR_RUNS_SQL = "WITH " + _ONE_PER_TS + f""",
p AS (SELECT instance, ts, bytes_sent, lag(ts) OVER w AS pts, lag(bytes_sent) OVER w AS pbs
      FROM r WINDOW w AS (PARTITION BY instance ORDER BY ts)),
s AS (SELECT *, (pts IS NULL OR {_GAP} > 60) AS st FROM p),
g AS (SELECT *, sum(st::INTEGER) OVER (PARTITION BY instance ORDER BY ts) AS rn FROM s)
SELECT instance, min(ts) AS run_start, max(ts) AS run_end, count(*) AS readings,
       bool_or(CASE WHEN st AND pts IS NOT NULL THEN bytes_sent < pbs END) AS rebooted
FROM g GROUP BY instance, rn
"""
COLLECTION_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT instance, ts FROM host_readings),
p AS (SELECT instance, ts, lag(ts) OVER (PARTITION BY instance ORDER BY ts) AS pts FROM d)
SELECT instance, pts AS prev_ts, ts, {_GAP} AS gap_seconds FROM p WHERE pts IS NOT NULL AND {_GAP} > 30
"""
MEMORY_PRESSURE_EPISODES_SQL = "WITH " + _ONE_PER_TS + f""",
p AS (SELECT instance, ts, used_memory_percent AS v, lag(ts) OVER w AS pts, lag(used_memory_percent) OVER w AS pv
      FROM r WINDOW w AS (PARTITION BY instance ORDER BY ts)),
h AS (SELECT *, (pts IS NULL OR pv IS NULL OR isnan(pv) OR pv < 90 OR {_GAP} > 60) AS st
      FROM p WHERE v >= 90 AND NOT isnan(v)),
g AS (SELECT *, sum(st::INTEGER) OVER (PARTITION BY instance ORDER BY ts) AS rn FROM h)
SELECT instance, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(v) AS max_percent
FROM g GROUP BY instance, rn HAVING count(*) >= 4
"""
CPU_ZSCORE_ANOMALIES_SQL = "WITH " + _ONE_PER_TS + """,
w AS (SELECT instance, ts, used_CPU_percent AS cpu, count(*) OVER w40 AS n, avg(used_CPU_percent) OVER w40 AS mean,
             stddev_pop(used_CPU_percent) OVER w40 AS std
      FROM r WINDOW w40 AS (PARTITION BY instance ORDER BY ts ROWS BETWEEN 40 PRECEDING AND 1 PRECEDING))
SELECT instance, ts, cpu, mean, std, (cpu - mean) / std AS z FROM w
WHERE n = 40 AND std > 0 AND abs((cpu - mean) / std) > 3
"""
CPU_EWMA_SQL = "WITH RECURSIVE " + _ONE_PER_TS + """,
o AS (SELECT instance, ts, used_CPU_percent AS cpu, row_number() OVER (PARTITION BY instance ORDER BY ts) AS k FROM r),
e AS (SELECT instance, ts, cpu, k, cpu AS ewma FROM o WHERE k = 1
      UNION ALL
      SELECT o.instance, o.ts, o.cpu, o.k, 0.2 * o.cpu + 0.8 * e.ewma FROM e JOIN o ON o.instance = e.instance AND o.k = e.k + 1)
SELECT instance, ts, cpu, ewma FROM e
"""
DISK_FULL_FORECAST_SQL = "WITH " + _ONE_PER_TS + """,
f AS (SELECT instance, count(*) AS readings, regr_slope(disk_used, epoch_ms(ts) / 1000.0) AS b,
             regr_avgx(disk_used, epoch_ms(ts) / 1000.0) AS tx, regr_avgy(disk_used, epoch_ms(ts) / 1000.0) AS ty,
             arg_max(disk_used, ts) AS latest_used, arg_max(disk_total, ts) AS latest_total FROM r GROUP BY instance)
SELECT instance, readings, b AS slope_bytes_per_s, latest_used, latest_total,
       CASE WHEN b > 0 THEN tx + (latest_total - ty) / b END AS full_at_epoch_s
FROM f WHERE readings >= 2
"""
MEMORY_PERCENT_CHECK_SQL = """
SELECT instance, ts, seq,
       CASE WHEN total_memory <> 0 THEN (total_memory - available_memory) / total_memory * 100 END AS computed,
       used_memory_percent AS reported,
       used_memory_percent - CASE WHEN total_memory <> 0
                                  THEN (total_memory - available_memory) / total_memory * 100 END AS diff
FROM (SELECT DISTINCT * FROM host_readings)
"""
VALIDATE_HOST_READINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM host_readings)
SELECT instance, ts, seq, 'percent_range' AS rule FROM d
WHERE isnan(used_CPU_percent) OR used_CPU_percent < 0 OR used_CPU_percent > 100
   OR isnan(used_disk_percent) OR used_disk_percent < 0 OR used_disk_percent > 100
   OR isnan(used_memory_percent) OR used_memory_percent < 0 OR used_memory_percent > 100
UNION ALL
SELECT instance, ts, seq, 'memory_bounds' FROM d
WHERE available_memory < 0 OR available_memory > total_memory OR used_memory < 0 OR used_memory > total_memory
   OR free_memory < 0 OR free_memory > total_memory
UNION ALL
SELECT instance, ts, seq, 'disk_bounds' FROM d
WHERE disk_used < 0 OR disk_used > disk_total OR disk_free < 0 OR disk_free > disk_total
UNION ALL
SELECT instance, ts, seq, 'negative_counter' FROM d
WHERE bytes_sent < 0 OR bytes_recv < 0 OR packets_sent < 0 OR packets_recv < 0 OR errors_sent < 0
   OR errors_recv < 0 OR drop_in < 0 OR drop_out < 0 OR read_count < 0 OR write_count < 0 OR read_bytes < 0
   OR write_bytes < 0 OR read_time < 0 OR write_time < 0
UNION ALL
SELECT instance, ts, seq, 'partial_disk_io' FROM d
WHERE ((read_count IS NULL)::INT + (write_count IS NULL)::INT + (read_bytes IS NULL)::INT
       + (write_bytes IS NULL)::INT + (read_time IS NULL)::INT + (write_time IS NULL)::INT) BETWEEN 1 AND 5
"""

def _increases(*counters: str) -> str:
    return " + ".join(f"coalesce(sum(CASE WHEN {c} >= p_{c} THEN {c} - p_{c} WHEN p_{c} IS NOT NULL THEN {c} END), 0)" for c in counters)


def _per_operation(kind: str) -> str:
    both = f"FILTER ({kind}_time + {kind}_count + p_{kind}_time + p_{kind}_count IS NOT NULL)"
    total = lambda c: f"sum(CASE WHEN {c} >= p_{c} THEN {c} - p_{c} ELSE {c} END) {both}"
    return f"{total(kind + '_time')} / nullif({total(kind + '_count')}, 0)"


HOST_FAULT_SIGNS_DAILY_SQL = f"""
WITH r AS (SELECT * FROM host_readings QUALIFY row_number() OVER (PARTITION BY instance, ts ORDER BY seq DESC,
             {', '.join(f'{c} DESC NULLS LAST' for c in HOST_COUNT_FIELDS + HOST_PERCENT_FIELDS)}) = 1),
p AS (SELECT *, lag(ts) OVER w AS pts, {', '.join(f'lag({c}) OVER w AS p_{c}' for c in FAULT_COUNTERS)}
      FROM r WINDOW w AS (PARTITION BY instance ORDER BY ts)),
d AS (SELECT instance, ts::DATE AS day, {_increases('packets_sent', 'packets_recv')} AS packets, {_increases('errors_sent', 'errors_recv')} AS errors,
             {_increases('drop_in', 'drop_out')} AS drops, {_per_operation('read')} AS ms_per_read, {_per_operation('write')} AS ms_per_write
      FROM p WHERE ts <= pts + INTERVAL 60 SECOND GROUP BY ALL)
SELECT instance, day, packets::BIGINT AS packets, errors::BIGINT AS errors, drops::BIGINT AS drops, 1e6 * errors / nullif(packets, 0) AS errors_per_million,
       1e6 * drops / nullif(packets, 0) AS drops_per_million, ms_per_read, ms_per_write FROM d
"""
