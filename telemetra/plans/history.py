"""Questions over stored sample history (``metric_samples``).

They are evaluated at the newest stored sample unless given ``at``. One
resource's history and the raw samples of a family look back three minutes by
default, other reports over all history (``span=None``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.labels import label_entries
from telemetra.functions.values import counter_delta, epoch_seconds, seconds_between, utc_day, utc_instant
from telemetra.operators import selection as S
from telemetra.operators import series as SR
from telemetra.operators.ordered import with_previous
from telemetra.operators.rows import distinct_rows, finite, latest_by, with_label_key
from telemetra.operators.snapshots import process_readings_from_samples, readings_from_samples
from telemetra.schemas import PROCESS_FIELDS
from telemetra.session import job_folder
from telemetra.sources.tables import read_table

HOST_METRIC = "MEMORY"
HOST_RESOURCE = "used_memory"
PROCESS_METRIC = "ProcessesMemory_private"
LOOKBACK = dt.timedelta(minutes=5)


def samples_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def newest_ts(df: DataFrame) -> dt.datetime | None:
    """Time of the newest row; the default evaluation time of a report."""
    return utc_instant(df.agg(F.max(F.unix_micros("ts"))).first()[0])


def _range(df: DataFrame, at, span, closed="right") -> DataFrame:
    at = at if at is not None else newest_ts(df)
    if at is None:  # nothing matches
        return df.limit(0)
    return S.select_range(df, at, span, closed)


def resource_history_from_store(spark: SparkSession, tables_dir: str, metric: str = HOST_METRIC,
                                resource: str = HOST_RESOURCE, at=None,
                                span: dt.timedelta | None = S.DEFAULT_SPAN) -> DataFrame:
    """History of one resource of one metric as ``(time, values)``; when the
    resource occurs on several series, the exporter keeps a single one."""
    rows = S.select_resource(S.select_metric(samples_of(spark, tables_dir), metric), resource)
    return SR.resource_frame(_range(rows, at, span)).select("time", "values")


def all_resource_histories(spark: SparkSession, tables_dir: str, metric: str = PROCESS_METRIC,
                           at=None, span=None) -> DataFrame:
    """Every resource's history of one metric, one series per resource label."""
    rows = S.select_metric(samples_of(spark, tables_dir), metric).where(F.col("resource_type").isNotNull())
    return SR.resource_frame(_range(rows, at, span), per=["resource_type"]).select("resource_type", "time", "values")


def resource_history_preview(spark: SparkSession, tables_dir: str, metric: str = HOST_METRIC,
                             resource: str = HOST_RESOURCE, at=None, span=None, n: int = 20) -> DataFrame:
    """The earliest ``n`` rows of one resource's stored history."""
    return SR.preview(resource_history_from_store(spark, tables_dir, metric, resource, at, span), n)


def select_metric_range(spark: SparkSession, tables_dir: str, metric: str = HOST_METRIC, at=None,
                        span: dt.timedelta | None = S.DEFAULT_SPAN, closed: str = "right") -> DataFrame:
    """Raw samples of one family within ``(at - span, at]``, repeats included."""
    return _range(S.select_metric(samples_of(spark, tables_dir), metric), at, span, closed)


DEFAULT_MATCHERS = [("__name__", "=", "MEMORY"), ("zone", "!=", "z-a"), ("instance", "=~", ".*:9099")]


def match_labels(spark: SparkSession, tables_dir: str, matchers=None) -> DataFrame:
    """Samples for which every label matcher holds."""
    return S.match_labels(samples_of(spark, tables_dir), matchers or DEFAULT_MATCHERS)


def extract_label(spark: SparkSession, tables_dir: str, name: str = "zone") -> DataFrame:
    """Each sample with one label of its map lifted into ``label_value``."""
    return S.extract_label(samples_of(spark, tables_dir), name)


def latest_gauge_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stored sample of every series."""
    return SR.latest_value(samples_of(spark, tables_dir))


def assemble_series_range(spark: SparkSession, tables_dir: str, metric: str = HOST_METRIC, at=None,
                          span=None) -> DataFrame:
    """One time-ordered point list per series of one metric in a range."""
    rows = _range(S.select_metric(samples_of(spark, tables_dir), metric), at, span)
    return SR.assemble_series(rows)


def instant_values_at(spark: SparkSession, tables_dir: str, at=None, lookback: dt.timedelta = LOOKBACK,
                      metric: str | None = None) -> DataFrame:
    """Value of every series at ``at``: its latest sample within the lookback."""
    rows = samples_of(spark, tables_dir)
    if metric is not None:
        rows = S.select_metric(rows, metric)
    return SR.latest_value(_range(rows, at, lookback))


def label_values(spark: SparkSession, tables_dir: str, label: str = "zone") -> DataFrame:
    """Distinct values of one label per metric, with how many series carry each."""
    keyed = with_label_key(samples_of(spark, tables_dir))
    series = keyed.select(*SR.SERIES_KEY, S.label_column(label).alias("label_value")).dropDuplicates(SR.SERIES_KEY)
    return (series.where(F.col("label_value").isNotNull())
            .groupBy("metric", "label_value").agg(F.count(F.lit(1)).alias("series")))


DEFAULT_SELECTORS = ['MEMORY{job="fleet",zone!="z-a,z-b"}[3m]', 'SYSTEM_percent{resource_type=~"used_(CPU|memory)_percent"}[1h]', "up[1d]"]


def run_range_selectors(spark: SparkSession, tables_dir: str, selectors: Sequence[str] = tuple(DEFAULT_SELECTORS), at=None) -> DataFrame:
    """What the query API would answer to each range selector at ``at``, taken from
    stored history. All selectors share one scan and one reduction of the samples."""
    samples = samples_of(spark, tables_dir)
    at = at if at is not None else newest_ts(samples)
    parsed = [S.parse_selector(text) for text in dict.fromkeys(selectors)]
    if at is None or not parsed:
        return samples.where("false").select(F.lit("").alias("selector"), *[c for c in samples.columns if c != "seq"])
    # a condition on metric and time alone reaches the Parquet scan
    near = samples.where(F.col("metric").isin([s.metric for s in parsed]) & (F.col("ts") > F.lit(at - max(s.span for s in parsed))) & (F.col("ts") <= F.lit(at)))
    selecting = F.array_compact(F.array(*[F.when(s.selects(at), F.lit(s.text)) for s in parsed]))
    hits = near.withColumn("_selectors", selecting).where(F.size("_selectors") > 0)
    best = latest_by(with_label_key(hits), [*SR.SERIES_KEY, "ts"], ["seq", "value"], payload=["seq", "value", "_selectors"])
    return best.select(F.explode("_selectors").alias("selector"), *SR.SERIES_COLS, F.map_from_entries("label_key").alias("labels"), "ts", "value")


def host_readings_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole host readings rebuilt from stored history: one row per scrape, each host
    field in its own column."""
    wide = readings_from_samples(with_label_key(samples_of(spark, tables_dir)), ["job", "instance", "label_key", "ts"])
    return wide.select("job", "instance", F.map_from_entries("label_key").alias("labels"), *wide.columns[3:])


def process_readings_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of process readings rebuilt from stored history, for fleets of which
    only the scraper's data was kept."""
    wide = process_readings_from_samples(with_label_key(samples_of(spark, tables_dir)), ["job", "instance", "label_key", "ts"])
    return wide.select("job", "instance", F.map_from_entries("label_key").alias("labels"), *wide.columns[3:])


def series_listing(spark: SparkSession, tables_dir: str, metric: str = HOST_METRIC, start=None,
                   end=None) -> DataFrame:
    """Series of one metric with samples in ``[start, end]``, first and last times."""
    rows = S.select_metric(samples_of(spark, tables_dir), metric)
    if start is not None:
        rows = rows.where(F.col("ts") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("ts") <= F.lit(end))
    keyed = with_label_key(distinct_rows(rows))
    out = keyed.groupBy(*SR.SERIES_KEY).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                            F.count(F.lit(1)).alias("samples"))
    return out.select(*SR.SERIES_COLS, F.map_from_entries("label_key").alias("labels"),
                      "first_ts", "last_ts", "samples")


def stale_series(spark: SparkSession, tables_dir: str, at=None, max_age: dt.timedelta = LOOKBACK) -> DataFrame:
    """Series whose last sample at or before ``at`` is older than ``max_age``."""
    rows = samples_of(spark, tables_dir)
    at = at if at is not None else newest_ts(rows) or dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc)
    last = SR.latest_value(S.select_range(rows, at, None))
    age = seconds_between(F.lit(at), F.col("ts"))
    return last.where(F.col("ts") < F.lit(at - max_age)).select(
        *SR.SERIES_COLS, "labels", F.col("ts").alias("last_ts"), F.col("value").alias("last_value"),
        age.alias("age_seconds"))


def series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct series per metric, instance and UTC day."""
    keyed = with_label_key(samples_of(spark, tables_dir)).withColumn("day", utc_day("ts"))
    per_day = keyed.select("day", *SR.SERIES_KEY).dropDuplicates()
    return per_day.groupBy("metric", "instance", "day").agg(F.count(F.lit(1)).alias("series"))


def approx_series_cardinality(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct series per metric (HyperLogLog++, ``rsd`` relative
    standard deviation; 0.02 keeps every row well inside 10 percent)."""
    keyed = with_label_key(samples_of(spark, tables_dir))
    sid = F.xxhash64(F.coalesce(F.col("resource_type"), F.lit("\u0000null")), "job", "instance",
                     F.to_json("label_key"))
    return keyed.groupBy("metric").agg(F.approx_count_distinct(sid, rsd).cast("long").alias("series_estimate"))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared families against stored history: which have series, which
    stored metrics were never declared."""
    catalog = read_table(spark, tables_dir, "metric_catalog").select("metric").distinct()
    rows = with_label_key(distinct_rows(samples_of(spark, tables_dir)))
    per_series = rows.groupBy(*SR.SERIES_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_metric = per_series.groupBy("metric").agg(F.count(F.lit(1)).alias("series"), F.sum("n").alias("samples"))
    inst = rows.select("metric", "instance").distinct().groupBy("metric").agg(F.count(F.lit(1)).alias("instances"))
    stats = per_metric.join(inst, "metric", "left")
    # both sides hold one row per metric (a full outer join cannot broadcast)
    out = catalog.withColumn("declared", F.lit(True)).join(stats, "metric", "full")
    return out.select("metric", F.coalesce("declared", F.lit(False)).alias("declared"),
                      F.coalesce("series", F.lit(0)).cast("long").alias("series"),
                      F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
                      F.coalesce("instances", F.lit(0)).cast("long").alias("instances"))


def summarise_series(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: distinct samples, first/last ts, min/max/mean over finite
    values only, and the last value (greatest ts, then seq, then value)."""
    fv = F.when(finite("value"), F.col("value"))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min(fv).alias("min_value"), F.max(fv).alias("max_value"), F.avg(fv).alias("avg_value"),
        F.max(F.struct("ts", "seq", "value")).getField("value").alias("last_value"))


def resource_across_instances(spark: SparkSession, tables_dir: str, metric: str = HOST_METRIC,
                              resource: str = HOST_RESOURCE, start=None, end=None) -> DataFrame:
    """One resource of one metric on every instance, job and label set."""
    rows = S.select_resource(S.select_metric(samples_of(spark, tables_dir), metric), resource)
    if start is not None:
        rows = rows.where(F.col("ts") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("ts") <= F.lit(end))
    keyed = with_label_key(distinct_rows(rows))
    out = summarise_series(keyed, ["job", "instance", "label_key"])
    return out.select("job", "instance", F.map_from_entries("label_key").alias("labels"), "samples", "first_ts",
                      "last_ts", "min_value", "max_value", "avg_value", "last_value")


def downsample(samples: DataFrame, minutes: int = 5) -> DataFrame:
    """Per series and ``[b, b + minutes)`` bucket (aligned to the epoch): count,
    finite min/max/mean and the last value."""
    width = minutes * 60 * 1_000_000
    keyed = with_label_key(distinct_rows(samples)).withColumn(
        "bucket", F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(width)).cast("long") * F.lit(width)))
    out = summarise_series(keyed, [*SR.SERIES_KEY, "bucket"])
    return out.select(*SR.SERIES_COLS, F.map_from_entries("label_key").alias("labels"), "bucket", "samples",
                      "min_value", "max_value", "avg_value", "last_value")


def write_downsampled(df: DataFrame, path: str) -> None:
    """Store a downsampled table partitioned by UTC day of its bucket."""
    df.withColumn("day", utc_day("bucket")).hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(path)


def downsample_5m(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Five-minute rollup of all stored history, written partitioned by UTC
    day; returns the written table."""
    path = out_path or job_folder(spark, "downsample_5m")
    write_downsampled(downsample(samples_of(spark, tables_dir), 5), path)
    return spark.read.parquet(path).drop("day")


def target_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape target and per job/instance seen in history: listed or not,
    distinct samples sent, last time, and the last value of ``up``."""
    targets = read_table(spark, tables_dir, "scrape_targets").select("job", "instance").distinct() \
        .withColumn("listed", F.lit(True))
    rows = distinct_rows(samples_of(spark, tables_dir))
    stats = rows.groupBy("job", "instance").agg(
        F.count(F.lit(1)).alias("samples"), F.max("ts").alias("last_ts"),
        F.max(F.when(F.col("metric") == "up", F.struct("ts", "seq", "value"))).getField("value").alias("up_last"))
    out = targets.join(stats, ["job", "instance"], "full")
    return out.select("job", "instance", F.coalesce("listed", F.lit(False)).alias("listed"),
                      F.coalesce("samples", F.lit(0)).cast("long").alias("samples"), "last_ts", "up_last")


COUNTER_FAMILIES = ["NETWORK_bytes", "NETWORK_packets", "NETWORK_errors", "NETWORK_drops",
                    "DISK_RW_count", "DISK_RW_bytes", "DISK_RW_time"]


def counter_rates(samples: DataFrame, families=None, max_gap: dt.timedelta | None = None) -> DataFrame:
    """Per stored series of a cumulative counter family, the increase and the
    per-second rate between consecutive samples; a fall means the counter
    restarted from zero. Per (series, ts) the highest seq, then greatest
    value, counts."""
    fams = list(families or COUNTER_FAMILIES)
    rows = samples.where(F.col("metric").isin(*fams) & F.col("resource_type").isNotNull())
    keyed = with_label_key(rows)
    one = latest_by(keyed, [*SR.SERIES_KEY, "ts"], ["seq", "value"], payload=["seq", "value"])
    pairs = with_previous(one.select(*SR.SERIES_KEY, "ts", "value"), SR.SERIES_KEY, ["value"])
    secs = seconds_between("ts", "prev_ts")
    pairs = pairs.where(F.col("prev_ts").isNotNull()).withColumn("seconds", secs).where(F.col("seconds") > 0)
    if max_gap is not None:
        pairs = pairs.where(F.col("seconds") <= max_gap.total_seconds())
    inc = counter_delta("value", "prev_value")
    return pairs.select(*SR.SERIES_COLS, F.map_from_entries("label_key").alias("labels"), "ts", "prev_ts",
                        "seconds", inc.alias("increase"), (inc / F.col("seconds")).alias("rate"))


def counter_rates_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart-aware per-second rates of every stored counter series."""
    return counter_rates(samples_of(spark, tables_dir))


# ---------------------------------------------------------------- DuckDB SQL
# ``lk`` is the canonical label set (entries sorted by key); ``lt`` its text.
_LK = "list_sort(map_entries(labels))"
_LT = f"array_to_string(list_transform({_LK}, lambda e: e.key || '=' || e.value), ',')"
_AT = "(SELECT max(ts) FROM metric_samples)"
_DISTINCT = f"SELECT DISTINCT metric, resource_type, job, instance, {_LK} AS lk, ts, value, seq FROM metric_samples"


def _resource_frame_sql(where: str, per: str) -> str:
    extra = f"{per}, " if per else ""
    return f"""
WITH r AS (SELECT *, {_LK} AS lk, {_LT} AS lt FROM metric_samples WHERE {where}),
chosen AS (SELECT metric, resource_type, arg_max(struct_pack(instance := instance, job := job, lk := lk),
                  struct_pack(i := instance, j := job, t := lt)) AS c FROM r GROUP BY ALL),
picked AS (SELECT r.* FROM r JOIN chosen c ON r.metric = c.metric AND r.resource_type = c.resource_type
           AND r.instance = c.c.instance AND r.job = c.c.job AND r.lk = c.c.lk)
SELECT {extra}epoch_ms(ts) / 1000.0 AS time, arg_max(value, struct_pack(s := seq, v := value)) AS "values"
FROM picked GROUP BY {extra}ts
"""


_USED_MEMORY = "metric = 'MEMORY' AND resource_type = 'used_memory'"


def _last_minutes_sql(where: str) -> str:
    return f"{where} AND ts > (SELECT max(ts) FROM metric_samples WHERE {where}) - INTERVAL 3 MINUTE"


RESOURCE_HISTORY_FROM_STORE_SQL = _resource_frame_sql(_last_minutes_sql(_USED_MEMORY), "")
ALL_RESOURCE_HISTORIES_SQL = _resource_frame_sql(
    f"metric = 'ProcessesMemory_private' AND resource_type IS NOT NULL AND ts <= {_AT}", "resource_type")
RESOURCE_HISTORY_PREVIEW_SQL = (
    "SELECT * FROM (" + _resource_frame_sql(_USED_MEMORY, "") + ") ORDER BY time, \"values\" LIMIT 20")
SELECT_METRIC_RANGE_SQL = "SELECT * FROM metric_samples WHERE " + _last_minutes_sql("metric = 'MEMORY'")
MATCH_LABELS_SQL = """
SELECT * FROM metric_samples
WHERE metric = 'MEMORY' AND coalesce(labels['zone'], '') <> 'z-a'
  AND regexp_full_match(coalesce(instance, ''), '.*:9099')
"""
EXTRACT_LABEL_SQL = """
SELECT metric, resource_type, job, instance, ts, value, seq, labels['zone'] AS label_value FROM metric_samples
"""
_LATEST_SQL = f"""
SELECT metric, resource_type, job, instance, map_from_entries(lk) AS labels,
       max(struct_pack(ts := ts, seq := seq, value := value)) AS w
FROM (SELECT *, {_LK} AS lk FROM metric_samples WHERE {{where}}) GROUP BY metric, resource_type, job, instance, lk
"""
LATEST_GAUGE_VALUES_SQL = ("SELECT metric, resource_type, job, instance, labels, w.ts AS ts, w.value AS value, "
                           "w.seq AS seq FROM (" + _LATEST_SQL.format(where="true") + ")")
INSTANT_VALUES_AT_SQL = ("SELECT metric, resource_type, job, instance, labels, w.ts AS ts, w.value AS value, "
                         "w.seq AS seq FROM (" + _LATEST_SQL.format(
                             where=f"ts <= {_AT} AND ts > {_AT} - INTERVAL 5 MINUTE") + ")")
STALE_SERIES_SQL = (f"SELECT metric, resource_type, job, instance, labels, w.ts AS last_ts, w.value AS last_value, "
                    f"(epoch_us({_AT}) - epoch_us(w.ts)) / 1e6 AS age_seconds FROM ("
                    + _LATEST_SQL.format(where=f"ts <= {_AT}") + f") WHERE w.ts < {_AT} - INTERVAL 5 MINUTE")
ASSEMBLE_SERIES_RANGE_SQL = f"""
SELECT metric, resource_type, job, instance, map_from_entries(lk) AS labels,
       list(struct_pack(ts := ts, value := value, seq := seq) ORDER BY ts, seq, value) AS points,
       count(*) AS n_points
FROM ({_DISTINCT} WHERE metric = 'MEMORY' AND ts <= {_AT})
GROUP BY metric, resource_type, job, instance, lk
"""
LABEL_VALUES_SQL = f"""
SELECT metric, labels['zone'] AS label_value, count(*) AS series
FROM (SELECT DISTINCT metric, resource_type, job, instance, {_LK} AS lk, map_from_entries({_LK}) AS labels
      FROM metric_samples)
WHERE labels['zone'] IS NOT NULL GROUP BY 1, 2
"""
SERIES_LISTING_SQL = f"""
SELECT metric, resource_type, job, instance, map_from_entries(lk) AS labels, min(ts) AS first_ts,
       max(ts) AS last_ts, count(*) AS samples
FROM ({_DISTINCT} WHERE metric = 'MEMORY') GROUP BY metric, resource_type, job, instance, lk
"""
SERIES_CARDINALITY_SQL = f"""
SELECT metric, instance, day, count(*) AS series FROM (
  SELECT DISTINCT metric, resource_type, job, instance, {_LK} AS lk, (ts AT TIME ZONE 'UTC')::DATE AS day
  FROM metric_samples) GROUP BY metric, instance, day
"""
APPROX_SERIES_CARDINALITY_SQL = f"""
SELECT metric, count(*) AS series_estimate FROM (
  SELECT DISTINCT metric, resource_type, job, instance, {_LK} AS lk FROM metric_samples) GROUP BY metric
"""
CATALOG_COVERAGE_SQL = f"""
WITH d AS ({_DISTINCT}),
s AS (SELECT metric, count(DISTINCT (resource_type, job, instance, lk)) AS series, count(*) AS samples,
             count(DISTINCT instance) AS instances FROM d GROUP BY metric),
c AS (SELECT DISTINCT metric FROM metric_catalog)
SELECT coalesce(c.metric, s.metric) AS metric, c.metric IS NOT NULL AS declared,
       coalesce(series, 0) AS series, coalesce(samples, 0) AS samples, coalesce(instances, 0) AS instances
FROM c FULL JOIN s ON c.metric = s.metric
"""
_FIN = "CASE WHEN isfinite(value) THEN value END"
_SUMMARY = f"""count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts, min({_FIN}) AS min_value,
       max({_FIN}) AS max_value, avg({_FIN}) AS avg_value,
       max(struct_pack(ts := ts, seq := seq, value := value)).value AS last_value"""
RESOURCE_ACROSS_INSTANCES_SQL = f"""
SELECT job, instance, map_from_entries(lk) AS labels, {_SUMMARY}
FROM ({_DISTINCT} WHERE metric = 'MEMORY' AND resource_type = 'used_memory') GROUP BY job, instance, lk
"""
DOWNSAMPLE_5M_SQL = f"""
SELECT metric, resource_type, job, instance, map_from_entries(lk) AS labels, bucket,
       count(*) AS samples, min({_FIN}) AS min_value, max({_FIN}) AS max_value, avg({_FIN}) AS avg_value,
       max(struct_pack(ts := ts, seq := seq, value := value)).value AS last_value
FROM (SELECT *, make_timestamp((epoch_us(ts) // 300000000) * 300000000) AS bucket FROM ({_DISTINCT}))
GROUP BY metric, resource_type, job, instance, lk, bucket
"""
TARGET_HEALTH_SQL = f"""
WITH t AS (SELECT DISTINCT job, instance FROM scrape_targets),
d AS ({_DISTINCT}),
s AS (SELECT job, instance, count(*) AS samples, max(ts) AS last_ts,
             max(CASE WHEN metric = 'up' THEN struct_pack(ts := ts, seq := seq, value := value) END).value AS up_last
      FROM d GROUP BY job, instance)
SELECT coalesce(t.job, s.job) AS job, coalesce(t.instance, s.instance) AS instance,
       t.job IS NOT NULL AS listed, coalesce(samples, 0) AS samples, last_ts, up_last
FROM t FULL JOIN s ON t.job = s.job AND t.instance = s.instance
"""
COUNTER_RATES_FROM_HISTORY_SQL = f"""
WITH o AS (SELECT metric, resource_type, job, instance, {_LK} AS lk, ts,
                  arg_max(value, struct_pack(s := seq, v := value)) AS value
           FROM metric_samples
           WHERE metric IN ('NETWORK_bytes', 'NETWORK_packets', 'NETWORK_errors', 'NETWORK_drops',
                            'DISK_RW_count', 'DISK_RW_bytes', 'DISK_RW_time') AND resource_type IS NOT NULL
           GROUP BY metric, resource_type, job, instance, lk, ts),
p AS (SELECT *, lag(ts) OVER w AS pts, lag(value) OVER w AS pv FROM o
      WINDOW w AS (PARTITION BY metric, resource_type, job, instance, lk ORDER BY ts))
SELECT metric, resource_type, job, instance, map_from_entries(lk) AS labels, ts, pts AS prev_ts,
       (epoch_us(ts) - epoch_us(pts)) / 1e6 AS seconds,
       CASE WHEN value >= pv THEN value - pv ELSE value END AS increase,
       (CASE WHEN value >= pv THEN value - pv ELSE value END) / ((epoch_us(ts) - epoch_us(pts)) / 1e6) AS rate
FROM p WHERE pts IS NOT NULL AND ts > pts
"""

PROCESS_READINGS_FROM_HISTORY_SQL = """
WITH l AS (SELECT job, instance, list_sort(map_entries(labels)) AS lk, ts, seq, value, substr(metric, 17) AS field,
                  regexp_extract(resource_type, '(?s)^(.*)_([0-9]+)_([0-9]+\\.[0-9]+)_ ?([a-z_]+)$', ['name', 'pid', 'created', 'field']) AS p
           FROM metric_samples WHERE metric IN (""" + ", ".join(f"'ProcessesMemory_{f}'" for f in PROCESS_FIELDS) + """)),
s AS (SELECT job, instance, lk, ts, p.name AS name, p.pid::BIGINT AS pid, p.created::DOUBLE AS create_time, field, value FROM l WHERE p.field = l.field
      QUALIFY row_number() OVER (PARTITION BY job, instance, lk, ts, p.name, p.pid::BIGINT, p.created::DOUBLE, l.field ORDER BY seq DESC, value DESC) = 1)
SELECT job, instance, map_from_entries(lk) AS labels, ts, name, pid, create_time, """ + ", ".join(
    f"max(value) FILTER (field = '{f}') AS {f}" for f in PROCESS_FIELDS) + """
FROM s GROUP BY job, instance, lk, ts, name, pid, create_time
"""
_HOST_CELLS = [("NETWORK_bytes", ["bytes_sent", "bytes_recv"]), ("NETWORK_packets", ["packets_sent", "packets_recv"]),
               ("NETWORK_errors", ["errors_sent", "errors_recv"]), ("NETWORK_drops", ["drop_in", "drop_out"]),
               ("MEMORY", ["total_memory", "available_memory", "used_memory", "free_memory"]),
               ("DISK_usage", ["disk_total", "disk_used", "disk_free"]), ("DISK_RW_count", ["read_count", "write_count"]),
               ("DISK_RW_bytes", ["read_bytes", "write_bytes"]), ("DISK_RW_time", ["read_time", "write_time"]),
               ("SYSTEM_percent", ["used_CPU_percent", "used_disk_percent", "used_memory_percent"])]
HOST_READINGS_FROM_HISTORY_SQL = """
WITH s AS (SELECT job, instance, list_sort(map_entries(labels)) AS lk, ts, metric, resource_type, value FROM metric_samples
           QUALIFY row_number() OVER (PARTITION BY job, instance, lk, ts, metric, resource_type ORDER BY seq DESC, value DESC) = 1)
SELECT job, instance, map_from_entries(lk) AS labels, ts, """ + ", ".join(
    f"max(value) FILTER (metric = '{m}' AND resource_type = '{f}') AS {f}" for m, fs in _HOST_CELLS for f in fs) + """
FROM s WHERE """ + " OR ".join(f"(metric = '{m}' AND resource_type IN ({', '.join(map(repr, fs))}))" for m, fs in _HOST_CELLS) + """
GROUP BY job, instance, lk, ts
"""
RUN_RANGE_SELECTORS_SQL = """
WITH newest AS (SELECT max(ts) AS m FROM metric_samples),
s AS (SELECT metric, resource_type, job, instance, list_sort(map_entries(labels)) AS lk, ts, value FROM metric_samples
      QUALIFY row_number() OVER (PARTITION BY metric, resource_type, job, instance, lk, ts ORDER BY seq DESC, value DESC) = 1),
hits AS (
  SELECT 'MEMORY{job="fleet",zone!="z-a,z-b"}[3m]' AS selector, * FROM s, newest
  WHERE metric = 'MEMORY' AND job = 'fleet' AND coalesce(map_from_entries(lk)['zone'], '') <> 'z-a,z-b' AND ts > m - INTERVAL 3 MINUTE
  UNION ALL SELECT 'SYSTEM_percent{resource_type=~"used_(CPU|memory)_percent"}[1h]', * FROM s, newest
  WHERE metric = 'SYSTEM_percent' AND resource_type IN ('used_CPU_percent', 'used_memory_percent') AND ts > m - INTERVAL 1 HOUR
  UNION ALL SELECT 'up[1d]', * FROM s, newest WHERE metric = 'up' AND ts > m - INTERVAL 1 DAY)
SELECT selector, metric, resource_type, job, instance, map_from_entries(lk) AS labels, ts, value FROM hits
"""
