"""Process reading analytics: vanished processes, labels, top consumers,
lifetimes, PID reuse, memory growth, shares of host memory and churn.

A process is ``(instance, pid, create_time)``: PIDs are reused with a new
creation time. ``svc_dispatch.exe``-style hot names are handled by hash
aggregation with map-side combine; per-cycle windows are bounded by the
processes of one host at one instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.labels import parse_process_label, plain_decimal
from telemetra.functions.values import epoch_seconds, utc_day, utc_hour
from telemetra.operators.joins import broadcast_if_small
from telemetra.operators.rows import distinct_rows, distinct_rows_clustered
from telemetra.operators.snapshots import count_vanished, keep_partial_reads
from telemetra.plans.hosts import one_reading_per_instant
from telemetra.schemas import PROCESS_FAMILY_PREFIX, PROCESS_FIELDS
from telemetra.session import job_folder, written_once
from telemetra.sources.tables import read_table

PROCESS = ["instance", "pid", "create_time"]


def procs_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "process_readings")


def _any_null():
    c = F.lit(False)
    for f in PROCESS_FIELDS:
        c = c | F.col(f).isNull()
    return c


def _all_present():
    c = F.lit(True)
    for f in PROCESS_FIELDS:
        c = c & F.col(f).isNotNull()
    return c


def process_memory_by_name_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per process name and UTC day: how many processes ran under the name
    (told apart by instance, pid and creation time), their readings, and the
    mean and peak resident (rss) and private memory — to size services
    across the fleet. Rows repeated exactly count once; rows without a name
    are left out; a field that was not read is left out of its mean and peak.

    Readings are first reduced per process and day (a map-side combinable
    aggregate keyed by the process, so a name shared by thousands of
    processes never meets in one task until it is one row per process)."""
    rows = distinct_rows(procs_of(spark, tables_dir)).where(F.col("name").isNotNull())
    per_proc = rows.groupBy("name", utc_day("ts").alias("day"), *PROCESS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rss").cast("double")).alias("rss_sum"), F.count("rss").alias("rss_n"),
        F.max("rss").alias("rss_max"),
        F.sum(F.col("private").cast("double")).alias("private_sum"), F.count("private").alias("private_n"),
        F.max("private").alias("private_max"))
    return per_proc.groupBy("name", "day").agg(
        F.count(F.lit(1)).alias("processes"), F.sum("n").alias("readings"),
        F.try_divide(F.sum("rss_sum"), F.sum("rss_n")).alias("avg_rss"), F.max("rss_max").alias("max_rss"),
        F.try_divide(F.sum("private_sum"), F.sum("private_n")).alias("avg_private"),
        F.max("private_max").alias("max_private"))


def vanished_process_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance and cycle: number and ascending list of pids that vanished
    wholly or partly during the read."""
    return count_vanished(procs_of(spark, tables_dir))


def clean_partial_process_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with only the fields read before the process vanished."""
    return keep_partial_reads(procs_of(spark, tables_dir))


def series_labels(procs: DataFrame) -> DataFrame:
    """The twelve series labels of every distinct process seen."""
    p = procs.where(F.col("name").isNotNull() & F.col("create_time").isNotNull()) \
        .select("instance", "name", "pid", "create_time").distinct()
    p = p.withColumn("_prefix", F.concat("name", F.lit("_"), F.col("pid").cast("string"), F.lit("_"),
                                         plain_decimal("create_time")))
    fields = p.select("instance", "name", "pid", "create_time", "_prefix",
                      F.explode(F.array(*[F.lit(f) for f in PROCESS_FIELDS])).alias("field"))
    suffix = F.when(F.col("field") == "private", F.lit("_ private")).otherwise(F.concat(F.lit("_"), F.col("field")))
    return fields.select("instance", "name", "pid", "create_time", "field",
                         F.concat(F.lit(PROCESS_FAMILY_PREFIX), F.col("field")).alias("metric"),
                         F.concat("_prefix", suffix).alias("resource_type"))


def process_series_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``name_pid_createtime_field`` labels for every process and field."""
    return series_labels(procs_of(spark, tables_dir))


def process_label_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored process series labels split back into name, pid, creation time
    and memory field (null parts for labels of another form)."""
    s = read_table(spark, tables_dir, "metric_samples")
    labels = s.where(F.col("metric").startswith(PROCESS_FAMILY_PREFIX) & F.col("resource_type").isNotNull()) \
        .select("resource_type").distinct()
    p = parse_process_label("resource_type")
    return labels.select("resource_type", p["name"].alias("name"), p["pid"].alias("pid"),
                         p["create_time"].alias("create_time"), p["field"].alias("field"))


def top_processes_by_private_memory(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per host and cycle, the ``k`` processes with the most private memory
    among complete reads (ties: lower pid, then earlier creation)."""
    rows = distinct_rows_clustered(procs_of(spark, tables_dir), ["instance", "ts"]) \
        .where(_all_present() & F.col("create_time").isNotNull())
    per = rows.groupBy("instance", "ts", "pid", "create_time").agg(F.max(F.struct("private", "name")).alias("_m"))
    w = Window.partitionBy("instance", "ts").orderBy(F.col("_m.private").desc(), F.col("pid").asc(),
                                                      F.col("create_time").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("instance", "ts", F.col("rank").cast("int"), "pid", "create_time",
                         F.col("_m.name").alias("name"), F.col("_m.private").alias("private"))


def fleet_top_process_names(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per UTC hour, the ``k`` process names with the largest summed resident
    memory across the fleet, with how many processes carried the name."""
    rows = distinct_rows(procs_of(spark, tables_dir)).where(F.col("name").isNotNull() & F.col("rss").isNotNull())
    per = rows.groupBy(utc_hour("ts").alias("hour"), "name").agg(
        F.sum("rss").cast("long").alias("rss_sum"),
        F.count_distinct(F.struct(*PROCESS)).alias("processes"))
    w = Window.partitionBy("hour").orderBy(F.col("rss_sum").desc(), F.col("name").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("hour", F.col("rank").cast("int"), "name", "rss_sum", "processes")


def process_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per process: name, first and last seen, cycles, peak memory and
    partial reads."""
    rows = distinct_rows(procs_of(spark, tables_dir)).where(F.col("create_time").isNotNull())
    return rows.groupBy(*PROCESS).agg(
        F.max(F.struct("ts", "name")).getField("name").alias("name"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("ts").alias("cycles"), F.max("rss").alias("max_rss"), F.max("private").alias("max_private"),
        F.count(F.when(_any_null(), F.lit(1))).alias("partial_reads"))


def pid_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PIDs that a host gave to more than one process (distinct creation times)."""
    rows = procs_of(spark, tables_dir).where(F.col("create_time").isNotNull())
    per = rows.groupBy("instance", "pid").agg(F.sort_array(F.collect_set("create_time")).alias("create_times"),
                                              F.sort_array(F.collect_set("name")).alias("names"))
    return per.where(F.size("create_times") >= 2).select(
        "instance", "pid", F.size("create_times").cast("long").alias("processes"), "create_times", "names")


def memory_growth_suspects(spark: SparkSession, tables_dir: str, min_points: int = 20,
                           min_slope: float = 1024.0) -> DataFrame:
    """Processes whose private memory grows steadily: least-squares slope over
    time above ``min_slope`` bytes/s with at least ``min_points`` points."""
    rows = procs_of(spark, tables_dir).where(F.col("create_time").isNotNull())
    names = rows.groupBy(*PROCESS).agg(F.max(F.struct("ts", "name")).getField("name").alias("name"))
    pts = rows.where(F.col("private").isNotNull()).groupBy(*PROCESS, "ts").agg(F.max("private").alias("private"))
    fit = pts.withColumn("t", epoch_seconds("ts")).groupBy(*PROCESS).agg(
        F.count(F.lit(1)).alias("points"), F.regr_slope("private", "t").alias("slope_bytes_per_s"),
        F.min(F.struct("ts", "private")).getField("private").alias("first_private"),
        F.max(F.struct("ts", "private")).getField("private").alias("last_private"))
    hits = fit.where((F.col("points") >= min_points) & (F.col("slope_bytes_per_s") > min_slope))
    return hits.join(names, PROCESS, "left").select(*PROCESS, "name", "points", "slope_bytes_per_s",
                                                    "first_private", "last_private")


def process_memory_share_of_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each process reading's resident memory as a share of its host's physical
    memory in the same cycle."""
    rows = distinct_rows_clustered(procs_of(spark, tables_dir), ["instance", "ts"]).where(F.col("rss").isNotNull())
    host = one_reading_per_instant(read_table(spark, tables_dir, "host_readings"), ["total_memory"]).select(
        "instance", "ts", "total_memory")
    j = rows.join(host, ["instance", "ts"], "inner")
    return j.select("instance", "ts", "pid", "create_time", "name", "rss", "total_memory",
                    F.try_divide(F.col("rss"), F.col("total_memory")).alias("share"))


def host_process_memory_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cycle, summed process working sets against the host's used memory."""
    rows = distinct_rows_clustered(procs_of(spark, tables_dir), ["instance", "ts"])
    per = rows.groupBy("instance", "ts").agg(
        F.count_distinct(F.struct("pid", "create_time")).alias("processes"),
        F.coalesce(F.sum("wset"), F.lit(0)).cast("long").alias("wset_sum"))
    host = one_reading_per_instant(read_table(spark, tables_dir, "host_readings"), ["used_memory"]).select(
        "instance", "ts", "used_memory")
    j = per.join(host, ["instance", "ts"], "inner")
    return j.select("instance", "ts", "processes", "wset_sum", "used_memory",
                    F.try_divide(F.col("wset_sum"), F.col("used_memory")).alias("ratio"))


def process_churn_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and UTC hour, processes first seen and last seen."""
    rows = procs_of(spark, tables_dir).where(F.col("create_time").isNotNull())
    life = rows.groupBy(*PROCESS).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    events = life.select("instance", F.explode(F.array(
        F.struct(utc_hour("first_ts").alias("hour"), F.lit(1).alias("f"), F.lit(0).alias("l")),
        F.struct(utc_hour("last_ts").alias("hour"), F.lit(0).alias("f"), F.lit(1).alias("l")))).alias("e"))
    return events.groupBy("instance", F.col("e.hour").alias("hour")).agg(
        F.sum("e.f").cast("long").alias("first_seen"), F.sum("e.l").cast("long").alias("last_seen"))


def approx_distinct_processes(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per host and UTC day, an approximate count of distinct processes
    (HyperLogLog++, ``rsd`` relative standard deviation)."""
    rows = procs_of(spark, tables_dir).where(F.col("create_time").isNotNull())
    return rows.groupBy("instance", utc_day("ts").alias("day")).agg(
        F.approx_count_distinct(F.struct("pid", "create_time"), rsd).cast("long").alias("processes_estimate"))


PEAK_PAIRS = [("peak_wset", "wset"), ("peak_paged_pool", "paged_pool"), ("peak_nonpaged_pool", "nonpaged_pool"),
              ("peak_pagefile", "pagefile")]


def process_issue_checks(rows: DataFrame) -> DataFrame:
    """Add ``issues``: vanished, partial, gap, peak_below_current, name_missing."""
    nulls = [F.col(f).isNull() for f in PROCESS_FIELDS]
    n_null = sum(x.cast("int") for x in nulls)
    gap = F.lit(False)
    for i, f in enumerate(PROCESS_FIELDS[:-1]):
        later = F.lit(False)
        for g in PROCESS_FIELDS[i + 1:]:
            later = later | F.col(g).isNotNull()
        gap = gap | (F.col(f).isNull() & later)
    vanished = n_null == len(PROCESS_FIELDS)
    partial = (n_null > 0) & ~vanished & ~gap
    peak = F.lit(False)
    for p, c in PEAK_PAIRS:
        peak = peak | F.coalesce(F.col(p) < F.col(c), F.lit(False))
    name_missing = F.col("name").isNull() & (n_null < len(PROCESS_FIELDS))
    checks = [("vanished", vanished), ("partial", partial), ("gap", gap), ("peak_below_current", peak),
              ("name_missing", name_missing)]
    return rows.withColumn("issues", F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]),
                                              lambda x: x.isNotNull()))


def validate_process_readings(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """One row per distinct reading and issue; readings with an issue other
    than a plain partial read are quarantined."""
    # readings without an issue give no row, so only the others are compared with each other
    irregular = process_issue_checks(procs_of(spark, tables_dir)).where(F.size("issues") > 0)
    checked = written_once(distinct_rows(irregular), "checked_process_readings")
    bad = checked.where(F.exists("issues", lambda x: x != F.lit("partial")))
    bad.write.mode("errorifexists").parquet(quarantine_path or job_folder(spark, "process_quarantine"))
    return checked.select("instance", "ts", "pid", "create_time", F.explode("issues").alias("issue"))


def process_memory_outliers(spark: SparkSession, tables_dir: str, min_processes: int = 10,
                            fence: float = 3.0) -> DataFrame:
    """Processes whose peak private memory is unusual for their name.

    Per name, the quartiles of the peak private memory of its processes are
    estimated with mergeable quantile sketches; a process outside
    ``[q1 - fence * IQR, q3 + fence * IQR]`` is flagged. Names with fewer than
    ``min_processes`` processes tell too little about themselves and are judged
    by the quartiles of all processes. ``score`` is the distance from the median
    in IQRs."""
    rows = procs_of(spark, tables_dir).where(F.col("create_time").isNotNull() & F.col("name").isNotNull())
    peaks = rows.groupBy(*PROCESS, "name").agg(F.max("private").alias("peak_private")) \
        .where(F.col("peak_private").isNotNull())
    quartiles = F.percentile_approx("peak_private", [0.25, 0.5, 0.75], 10000)
    fleet = peaks.agg(quartiles.alias("_all"))
    q = peaks.groupBy("name").agg(F.count(F.lit(1)).alias("processes"), quartiles.alias("_own")).crossJoin(F.broadcast(fleet))
    q = q.withColumn("_q", F.when(F.col("processes") >= min_processes, F.col("_own")).otherwise(F.col("_all"))).select(
        "name", "processes", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    j = peaks.join(broadcast_if_small(q), "name")
    iqr = (F.col("q3") - F.col("q1")).cast("double")
    lo, hi = F.col("q1") - iqr * fence, F.col("q3") + iqr * fence
    score = F.try_divide(F.col("peak_private") - F.col("median"), iqr)
    return j.where((F.col("peak_private") < lo) | (F.col("peak_private") > hi)).select(
        *PROCESS, "name", "peak_private", F.col("median").alias("name_median"), F.col("q1").alias("name_q1"),
        F.col("q3").alias("name_q3"), F.col("processes").alias("name_processes"), score.alias("score"))


# ---------------------------------------------------------------- DuckDB SQL
_FIELDS = PROCESS_FIELDS
_ANY_NULL = " OR ".join(f"{f} IS NULL" for f in _FIELDS)
_ALL_SET = " AND ".join(f"{f} IS NOT NULL" for f in _FIELDS)
_HOUR = "date_trunc('hour', ts AT TIME ZONE 'UTC')"
_HOST_ONE = """(SELECT instance, ts, total_memory, used_memory FROM (SELECT DISTINCT * FROM host_readings)
  QUALIFY row_number() OVER (PARTITION BY instance, ts ORDER BY seq DESC, bytes_sent DESC, bytes_recv DESC NULLS LAST,
    packets_sent DESC NULLS LAST, packets_recv DESC NULLS LAST, errors_sent DESC NULLS LAST,
    errors_recv DESC NULLS LAST, drop_in DESC NULLS LAST, drop_out DESC NULLS LAST, total_memory DESC NULLS LAST,
    available_memory DESC NULLS LAST, used_memory DESC NULLS LAST) = 1)"""


def _plain_decimal_sql(x: str) -> str:
    # Python-style shortest repr of a double, plain notation with a fraction
    return (f"CASE WHEN {x} = trunc({x}) AND abs({x}) < 1e16 THEN printf('%.1f', {x}) "
            f"ELSE {x}::VARCHAR END")


PROCESS_MEMORY_BY_NAME_DAILY_SQL = """
WITH p AS (SELECT name, CAST(ts AS DATE) AS day, instance, pid, create_time, count(*) AS n,
                  sum(rss::DOUBLE) AS rs, count(rss) AS rn, max(rss) AS rm,
                  sum(private::DOUBLE) AS ps, count(private) AS pn, max(private) AS pm
           FROM (SELECT DISTINCT * FROM process_readings) WHERE name IS NOT NULL
           GROUP BY name, day, instance, pid, create_time)
SELECT name, day, count(*) AS processes, sum(n) AS readings, sum(rs) / nullif(sum(rn), 0) AS avg_rss,
       max(rm) AS max_rss, sum(ps) / nullif(sum(pn), 0) AS avg_private, max(pm) AS max_private
FROM p GROUP BY name, day
"""
VANISHED_PROCESS_REPORT_SQL = f"""
SELECT instance, ts, count(DISTINCT CASE WHEN {_ANY_NULL} THEN pid END) AS vanished,
       coalesce(list_sort(list(DISTINCT pid) FILTER (WHERE {_ANY_NULL})), []::BIGINT[]) AS pids
FROM (SELECT DISTINCT * FROM process_readings) GROUP BY instance, ts
"""
_KEPT = []
for _i, _f in enumerate(_FIELDS):
    _cond = " AND ".join(f"{g} IS NOT NULL" for g in _FIELDS[:_i + 1])
    _KEPT.append((f"CASE WHEN {_cond} THEN {_f} END AS {_f}", f"({_cond})::INTEGER"))
CLEAN_PARTIAL_PROCESS_READS_SQL = ("SELECT instance, ts, seq, name, pid, create_time, "
                                   + ", ".join(k for k, _ in _KEPT) + ", ("
                                   + " + ".join(n for _, n in _KEPT) + ")::INTEGER AS fields_read FROM process_readings")
PROCESS_SERIES_LABELS_SQL = f"""
WITH p AS (SELECT DISTINCT instance, name, pid, create_time FROM process_readings
           WHERE name IS NOT NULL AND create_time IS NOT NULL),
f AS (SELECT unnest({[f for f in _FIELDS]!r}) AS field)
SELECT instance, name, pid, create_time, field, 'ProcessesMemory_' || field AS metric,
       name || '_' || pid || '_' || ({_plain_decimal_sql('create_time')})
       || CASE WHEN field = 'private' THEN '_ private' ELSE '_' || field END AS resource_type
FROM p, f
"""
PROCESS_LABEL_PARTS_SQL = r"""
WITH l AS (SELECT DISTINCT resource_type FROM metric_samples
           WHERE starts_with(metric, 'ProcessesMemory_') AND resource_type IS NOT NULL),
m AS (SELECT resource_type, regexp_extract(resource_type,
        '^(.*)_(\d+)_(\d+\.\d+)_ ?(rss|vms|num_page_faults|peak_wset|wset|peak_paged_pool|paged_pool|peak_nonpaged_pool|nonpaged_pool|pagefile|peak_pagefile|private)$',
        ['name', 'pid', 'ct', 'field'], 's') AS g,
        regexp_full_match(resource_type,
        '(.*)_(\d+)_(\d+\.\d+)_ ?(rss|vms|num_page_faults|peak_wset|wset|peak_paged_pool|paged_pool|peak_nonpaged_pool|nonpaged_pool|pagefile|peak_pagefile|private)', 's') AS ok
      FROM l)
SELECT resource_type, CASE WHEN ok THEN g.name END AS name, CASE WHEN ok THEN try_cast(g.pid AS BIGINT) END AS pid,
       CASE WHEN ok THEN try_cast(g.ct AS DOUBLE) END AS create_time, CASE WHEN ok THEN g.field END AS field
FROM m
"""
TOP_PROCESSES_BY_PRIVATE_MEMORY_SQL = f"""
WITH c AS (SELECT instance, ts, pid, create_time, max(struct_pack(p := private, n := name)) AS m
           FROM (SELECT DISTINCT * FROM process_readings) WHERE {_ALL_SET} AND create_time IS NOT NULL
           GROUP BY instance, ts, pid, create_time)
SELECT instance, ts, rank::INTEGER AS rank, pid, create_time, m.n AS name, m.p AS private FROM (
  SELECT *, row_number() OVER (PARTITION BY instance, ts ORDER BY m.p DESC, pid, create_time) AS rank FROM c)
WHERE rank <= 5
"""
FLEET_TOP_PROCESS_NAMES_SQL = f"""
WITH h AS (SELECT {_HOUR} AS hour, name, sum(rss) AS rss_sum,
                  count(DISTINCT struct_pack(i := instance, p := pid, c := create_time)) AS processes
           FROM (SELECT DISTINCT * FROM process_readings) WHERE name IS NOT NULL AND rss IS NOT NULL
           GROUP BY hour, name)
SELECT hour, rank::INTEGER AS rank, name, rss_sum, processes FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY rss_sum DESC, name) AS rank FROM h) WHERE rank <= 10
"""
PROCESS_LIFETIMES_SQL = f"""
SELECT instance, pid, create_time, max(struct_pack(t := ts, n := name)).n AS name, min(ts) AS first_ts,
       max(ts) AS last_ts, count(DISTINCT ts) AS cycles, max(rss) AS max_rss, max(private) AS max_private,
       count(*) FILTER (WHERE {_ANY_NULL}) AS partial_reads
FROM (SELECT DISTINCT * FROM process_readings) WHERE create_time IS NOT NULL GROUP BY instance, pid, create_time
"""
PID_REUSE_SQL = """
SELECT instance, pid, count(DISTINCT create_time) AS processes, list_sort(list(DISTINCT create_time)) AS create_times,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []::VARCHAR[]) AS names
FROM process_readings WHERE create_time IS NOT NULL GROUP BY instance, pid HAVING count(DISTINCT create_time) >= 2
"""
MEMORY_GROWTH_SUSPECTS_SQL = """
WITH pts AS (SELECT instance, pid, create_time, ts, max(private) AS private FROM process_readings
             WHERE create_time IS NOT NULL AND private IS NOT NULL GROUP BY ALL),
f AS (SELECT instance, pid, create_time, count(*) AS points, regr_slope(private, epoch_ms(ts) / 1000.0) AS b,
             arg_min(private, ts) AS first_private, arg_max(private, ts) AS last_private FROM pts GROUP BY ALL),
n AS (SELECT instance, pid, create_time, max(struct_pack(t := ts, n := name)).n AS name FROM process_readings
      WHERE create_time IS NOT NULL GROUP BY ALL)
SELECT instance, pid, create_time, name, points, b AS slope_bytes_per_s, first_private, last_private
FROM f LEFT JOIN n USING (instance, pid, create_time) WHERE points >= 20 AND b > 1024
"""
PROCESS_MEMORY_SHARE_OF_HOST_SQL = f"""
SELECT p.instance, p.ts, pid, create_time, name, rss, total_memory,
       CASE WHEN total_memory <> 0 THEN rss / total_memory END AS share
FROM (SELECT DISTINCT * FROM process_readings) p JOIN {_HOST_ONE} h ON p.instance = h.instance AND p.ts = h.ts
WHERE rss IS NOT NULL
"""
HOST_PROCESS_MEMORY_RECONCILIATION_SQL = f"""
WITH c AS (SELECT instance, ts, count(DISTINCT struct_pack(p := pid, c := create_time)) AS processes,
                  coalesce(sum(wset), 0) AS wset_sum
           FROM (SELECT DISTINCT * FROM process_readings) GROUP BY instance, ts)
SELECT c.instance, c.ts, processes, wset_sum, used_memory,
       CASE WHEN used_memory <> 0 THEN wset_sum / used_memory END AS ratio
FROM c JOIN {_HOST_ONE} h ON c.instance = h.instance AND c.ts = h.ts
"""
PROCESS_CHURN_HOURLY_SQL = """
WITH l AS (SELECT instance, min(ts) AS f, max(ts) AS l FROM process_readings WHERE create_time IS NOT NULL
           GROUP BY instance, pid, create_time),
e AS (SELECT instance, date_trunc('hour', f AT TIME ZONE 'UTC') AS hour, 1 AS fs, 0 AS ls FROM l
      UNION ALL SELECT instance, date_trunc('hour', l AT TIME ZONE 'UTC'), 0, 1 FROM l)
SELECT instance, hour, sum(fs) AS first_seen, sum(ls) AS last_seen FROM e GROUP BY instance, hour
"""
APPROX_DISTINCT_PROCESSES_SQL = """
SELECT instance, (ts AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT (pid, create_time)) AS processes_estimate
FROM process_readings WHERE create_time IS NOT NULL GROUP BY ALL
"""
_GAP_SQL = " OR ".join(f"({f} IS NULL AND (" + " OR ".join(f"{g} IS NOT NULL" for g in _FIELDS[i + 1:]) + "))"
                       for i, f in enumerate(_FIELDS[:-1]))
_NNULL = "(" + " + ".join(f"({f} IS NULL)::INTEGER" for f in _FIELDS) + ")"
VALIDATE_PROCESS_READINGS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM process_readings)
SELECT instance, ts, pid, create_time, 'vanished' AS issue FROM d WHERE {_NNULL} = 12
UNION ALL SELECT instance, ts, pid, create_time, 'partial' FROM d
  WHERE {_NNULL} BETWEEN 1 AND 11 AND NOT ({_GAP_SQL})
UNION ALL SELECT instance, ts, pid, create_time, 'gap' FROM d WHERE {_GAP_SQL}
UNION ALL SELECT instance, ts, pid, create_time, 'peak_below_current' FROM d
  WHERE peak_wset < wset OR peak_paged_pool < paged_pool OR peak_nonpaged_pool < nonpaged_pool OR peak_pagefile < pagefile
UNION ALL SELECT instance, ts, pid, create_time, 'name_missing' FROM d WHERE name IS NULL AND {_NNULL} < 12
"""
