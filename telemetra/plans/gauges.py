"""Gauge writes as the collector set them (``gauge_writes``): current values,
write ties, publishing as metrics-endpoint bodies, and resampling onto the
scrape grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.values import utc_instant
from telemetra.operators.joins import broadcast_if_small, scrape_asof
from telemetra.operators.rows import distinct_rows
from telemetra.schemas import GAUGE_KEY
from telemetra.session import job_folder
from telemetra.sources import exposition as X
from telemetra.sources.history import current_values, read_current, upsert_current
from telemetra.sources.tables import read_table

STEP = dt.timedelta(seconds=15)


def writes_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gauge_writes")


def gauge_write_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series written more than once at the same instant, the competing writes
    (by seq, then value, NaN last) and the winning value."""
    rows = distinct_rows(writes_of(spark, tables_dir))
    g = rows.groupBy(*GAUGE_KEY, "ts").agg(
        F.count(F.lit(1)).alias("writes"), F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("_w"))
    g = g.where(F.col("writes") >= 2)
    return g.select(*GAUGE_KEY, "ts", "writes", F.transform("_w", lambda x: x["seq"]).alias("seqs"),
                    F.transform("_w", lambda x: x["value"]).alias("values"),
                    F.element_at("_w", -1)["value"].alias("winning_value"))


def upsert_current_gauges(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert all collector writes into a persistent current-values table and
    return the table."""
    path = table_path or job_folder(spark, "current_gauges")
    upsert_current(spark, writes_of(spark, tables_dir), path)
    return read_current(spark, path)


def publish_exposition(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Render each instance's current gauge values as a metrics-endpoint body
    and write one text file per instance."""
    current = current_values(writes_of(spark, tables_dir))
    catalog = broadcast_if_small(read_table(spark, tables_dir, "metric_catalog").dropDuplicates(["metric"]))
    bodies = X.render_bodies(current, catalog)
    X.write_bodies(bodies, out_path or job_folder(spark, "exposition"))
    return bodies


def scrape_ticks_asof(spark: SparkSession, tables_dir: str, start=None, end=None, step: dt.timedelta = STEP,
                      max_age: dt.timedelta | None = None) -> DataFrame:
    """Resample writes onto the scrape grid: each tick sees the last write at or
    before it (only while it is younger than ``max_age`` when one is given, so
    by default a silent series repeats its last value to ``end``). ``end``
    defaults to the newest write."""
    writes = writes_of(spark, tables_dir)
    if end is None:
        end = utc_instant(writes.agg(F.max(F.unix_micros("ts"))).first()[0])
    return scrape_asof(writes, start, end, step, max_age)


GAUGE_WRITE_TIES_SQL = """
SELECT metric, resource_type, instance, ts, count(*) AS writes, list(seq ORDER BY seq, value) AS seqs,
       list(value ORDER BY seq, value) AS "values", max(struct_pack(s := seq, v := value)).v AS winning_value
FROM (SELECT DISTINCT * FROM gauge_writes) GROUP BY metric, resource_type, instance, ts HAVING count(*) >= 2
"""
UPSERT_CURRENT_GAUGES_SQL = """
SELECT metric, resource_type, instance, w.ts AS ts, w.value AS value, w.seq AS seq
FROM (SELECT metric, resource_type, instance, max(struct_pack(ts := ts, seq := seq, value := value)) AS w
      FROM gauge_writes GROUP BY ALL)
"""
SCRAPE_TICKS_ASOF_SQL = """
WITH w AS (SELECT metric, resource_type, instance, ts, arg_max(value, struct_pack(s := seq, v := value)) AS value
           FROM gauge_writes GROUP BY ALL),
e AS (SELECT max(ts) AS e FROM gauge_writes),
s AS (SELECT metric, resource_type, instance, min(ts) AS f FROM w GROUP BY ALL),
t AS (SELECT metric, resource_type, instance,
             unnest(generate_series(make_timestamp(((epoch_us(f) + 14999999) // 15000000) * 15000000),
                                    make_timestamp((epoch_us(e) // 15000000) * 15000000), INTERVAL 15 SECOND)) AS tick
      FROM s, e)
SELECT t.metric, t.resource_type, t.instance, t.tick, w.ts, w.value
FROM t ASOF JOIN w ON t.metric = w.metric AND t.resource_type = w.resource_type AND t.instance = w.instance
                   AND t.tick >= (w.ts AT TIME ZONE 'UTC')
"""
