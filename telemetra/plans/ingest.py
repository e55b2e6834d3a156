"""Ingest jobs: collector readings, captured metrics-endpoint bodies and saved
range-query responses become labelled samples in the day-partitioned sample
history; malformed input is quarantined, never fatal."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.labels import label_entries
from telemetra.operators.joins import attach_catalog, attach_target_labels, keep_declared
from telemetra.operators.rows import distinct_rows, distinct_rows_clustered, latest_by
from telemetra.operators.snapshots import (all_samples, host_history_samples, host_samples, process_history_samples,
                                          process_memory_samples, vanished_counts)
from telemetra.session import job_folder, written_once
from telemetra.sources import exposition as X
from telemetra.sources import responses as R
from telemetra.sources.history import as_history_rows, merge_into_history, read_history
from telemetra.sources.tables import read_table

# Process readings whose samples one task sorts by day and family in memory.
READINGS_PER_TASK = 150_000


def ingest_host_readings(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Turn host readings into samples scoped to listed targets and merge them
    into the sample history (partitioned by UTC day and metric)."""
    hosts = read_table(spark, tables_dir, "host_readings")
    targets = read_table(spark, tables_dir, "scrape_targets")
    samples = attach_target_labels(host_samples(distinct_rows(hosts)), targets).select(
        "metric", "resource_type", "job", "instance", "ts", "value", "seq")
    history = attach_target_labels(host_history_samples(hosts), targets)
    merge_into_history(spark, history, history_path or job_folder(spark, "history"), ("day", "metric"), unique=True)
    return samples


def ingest_process_readings(spark: SparkSession, tables_dir: str, history_path: str | None = None,
                            vanished_path: str | None = None) -> DataFrame:
    """Turn process readings into the twelve per-process memory samples (partial
    reads keep what was read) and report vanished processes per cycle."""
    # repeated readings are dropped once for all three outputs; spread by content, no task reads a whole file's worth
    raw = read_table(spark, tables_dir, "process_readings")
    procs = written_once(distinct_rows(raw.repartition(*raw.columns)), "process_readings")
    # the side table first: a refused folder stops the job before the merge
    vanished_counts(procs).write.mode("errorifexists").parquet(vanished_path or job_folder(spark, "vanished"))
    # readings are put in order of time before each becomes twelve samples, so the samples are written where they arise
    parts = procs.count() // READINGS_PER_TASK + 1
    merge_into_history(spark, process_history_samples(procs.repartitionByRange(parts, "ts", "instance")),
                       history_path or job_folder(spark, "history"), ("day", "metric"), unique=True, clustered=True)
    return process_memory_samples(procs)


def exposition_samples(lines: DataFrame, targets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sample lines of declared families, once per job listing the instance."""
    declared = keep_declared(X.parse_sample_lines(lines), catalog)
    out = attach_target_labels(declared, targets)
    return out.select("metric", "resource_type", "job", "instance", "labels", "ts", "value",
                      F.col("line_no").cast("long").alias("seq"))


def ingest_exposition_scrapes(spark: SparkSession, tables_dir: str, history_path: str | None = None,
                              quarantine_path: str | None = None) -> DataFrame:
    """Parse captured bodies into samples of declared families for listed
    targets; malformed lines go to quarantine with instance, ts, line number
    and text. Bodies are split into lines once for both outputs."""
    scrapes = distinct_rows_clustered(read_table(spark, tables_dir, "exposition_scrapes"), ["instance", "ts"],
                                      spread=True)
    lines = X.explode_lines(scrapes).persist(StorageLevel.MEMORY_AND_DISK)
    samples = written_once(exposition_samples(lines, read_table(spark, tables_dir, "scrape_targets"),
                                              read_table(spark, tables_dir, "metric_catalog")), "exposition_samples")
    lines.where(F.col("kind") == "error").select("instance", F.col("scrape_ts").alias("ts"), "line_no", "line") \
        .write.mode("errorifexists").parquet(quarantine_path or job_folder(spark, "exposition_quarantine"))
    merge_into_history(spark, samples, history_path or job_folder(spark, "history"), ("day", "metric"))
    lines.unpersist()
    return samples


def response_history_samples(bodies: DataFrame, readable: bool = False) -> DataFrame:
    """Every point of every usable response once per (series, ts): the one from
    the greatest response_id, then the latest position in that body. With
    ``readable``, points whose value isn't a number are left out first."""
    pts = R.response_samples(bodies).withColumn("label_key", label_entries("labels"))
    if readable:
        pts = pts.where("value is not null")
    best = latest_by(pts, ["metric", "resource_type", "job", "instance", "label_key", "ts"],
                     ["response_id", "series_pos", "point_pos"], payload=["value", "value_text", "response_id"])
    return best.select("metric", "resource_type", "job", "instance", F.map_from_entries("label_key").alias("labels"),
                       "ts", "value", "value_text", "response_id")


def ingest_query_responses(spark: SparkSession, tables_dir: str, history_path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """Decode every saved response into samples, keep points repeated across
    responses once, quarantine bad bodies and store the samples."""
    bodies = read_table(spark, tables_dir, "query_responses")
    R.unusable_bodies(bodies).write.mode("errorifexists").parquet(
        quarantine_path or job_folder(spark, "response_quarantine"))
    samples = written_once(response_history_samples(bodies), "response_samples")
    merge_into_history(spark, samples.drop("value_text"),
                       history_path or job_folder(spark, "history"), ("day", "metric"))
    return samples


def merge_samples_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Upsert metric_samples into a persistent history keeping one value per
    series and time; returns the history after the merge."""
    path = history_path or job_folder(spark, "history")
    merge_into_history(spark, read_table(spark, tables_dir, "metric_samples"), path)
    return read_history(spark, path).drop("day")


def collect_all_families(spark: SparkSession, tables_dir: str, vanished_path: str | None = None) -> DataFrame:
    """The whole collector as one feed: every host and process sample of the listed
    targets, each with its family's help, type and label names.

    Processes that vanished wholly or partly are counted per cycle in a table of
    their own at ``vanished_path``."""
    hosts, procs = (read_table(spark, tables_dir, t) for t in ("host_readings", "process_readings"))
    vanished_counts(procs).write.mode("errorifexists").parquet(vanished_path or job_folder(spark, "vanished"))
    samples = all_samples(distinct_rows(hosts), distinct_rows(procs.where("name is not null and create_time is not null")))
    listed = attach_target_labels(samples, read_table(spark, tables_dir, "scrape_targets"))
    return attach_catalog(listed, read_table(spark, tables_dir, "metric_catalog")).select(
        "metric", "resource_type", "job", "instance", "ts", "value", "seq", "help", "type", "label_names")


def backfill_history_from_responses(spark: SparkSession, tables_dir: str, history_path: str | None = None,
                                    quarantine_path: str | None = None) -> DataFrame:
    """Stored history with its holes filled by points that saved responses still hold.

    A stored sample is never replaced, as it has a ``seq`` and a response's point has
    none. The completed history is written to ``history_path``; running the job again
    leaves it as it is. Unusable bodies are written to ``quarantine_path``. Returns the
    history, with ``source`` telling 'stored' from 'response'."""
    bodies = read_table(spark, tables_dir, "query_responses")
    R.unusable_bodies(bodies).write.mode("errorifexists").parquet(quarantine_path or job_folder(spark, "response_quarantine"))
    stored = read_table(spark, tables_dir, "metric_samples")
    points = response_history_samples(bodies, readable=True)
    path = history_path or job_folder(spark, "history")
    merge_into_history(spark, as_history_rows(stored).unionByName(as_history_rows(points)), path)
    source = F.when(F.col("response_id").isNull(), "stored").otherwise("response")
    return read_history(spark, path, origin=True).select("metric", "resource_type", "job", "instance", "labels", "ts", "value", source.alias("source"))


_TARGET_JOBS = "(SELECT DISTINCT job, instance FROM scrape_targets WHERE job IS NOT NULL AND instance IS NOT NULL)"
INGEST_HOST_READINGS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM host_readings),
u AS (UNPIVOT d ON COLUMNS(* EXCLUDE (instance, ts, seq)) INTO NAME resource_type VALUE value)
SELECT CASE WHEN resource_type IN ('bytes_sent', 'bytes_recv') THEN 'NETWORK_bytes'
            WHEN resource_type IN ('packets_sent', 'packets_recv') THEN 'NETWORK_packets'
            WHEN resource_type IN ('errors_sent', 'errors_recv') THEN 'NETWORK_errors'
            WHEN resource_type IN ('drop_in', 'drop_out') THEN 'NETWORK_drops'
            WHEN resource_type IN ('total_memory', 'available_memory', 'used_memory', 'free_memory') THEN 'MEMORY'
            WHEN resource_type IN ('disk_total', 'disk_used', 'disk_free') THEN 'DISK_usage'
            WHEN resource_type IN ('read_count', 'write_count') THEN 'DISK_RW_count'
            WHEN resource_type IN ('read_bytes', 'write_bytes') THEN 'DISK_RW_bytes'
            WHEN resource_type IN ('read_time', 'write_time') THEN 'DISK_RW_time'
            ELSE 'SYSTEM_percent' END AS metric,
       resource_type, t.job, u.instance, ts, value::DOUBLE AS value, seq
FROM u JOIN {_TARGET_JOBS} t ON t.instance = u.instance
"""

from telemetra.plans.exposition import PARSE_EXPOSITION_SQL
from telemetra.plans.responses import DECODED_POINTS_SQL
_PROC_FIELDS = ["rss", "vms", "num_page_faults", "peak_wset", "wset", "peak_paged_pool", "paged_pool",
                "peak_nonpaged_pool", "nonpaged_pool", "pagefile", "peak_pagefile", "private"]
INGEST_PROCESS_READINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM process_readings),
f AS (SELECT unnest(range(1, 13)) AS i, unnest(?) AS field)
""".replace("?", repr(_PROC_FIELDS)) + """
SELECT 'ProcessesMemory_' || field AS metric,
       name || '_' || pid || '_' ||
       (CASE WHEN create_time = trunc(create_time) AND abs(create_time) < 1e16 THEN printf('%.1f', create_time)
             ELSE create_time::VARCHAR END)
       || CASE WHEN field = 'private' THEN '_ private' ELSE '_' || field END AS resource_type,
       instance, ts, list_extract([rss, vms, num_page_faults, peak_wset, wset, peak_paged_pool, paged_pool,
                                   peak_nonpaged_pool, nonpaged_pool, pagefile, peak_pagefile, private], i)::DOUBLE AS value,
       seq
FROM d, f
WHERE list_bool_and(list_transform(list_slice([rss, vms, num_page_faults, peak_wset, wset, peak_paged_pool,
        paged_pool, peak_nonpaged_pool, nonpaged_pool, pagefile, peak_pagefile, private], 1, i),
        lambda x: x IS NOT NULL))
"""

INGEST_EXPOSITION_SCRAPES_SQL = """
SELECT p.metric, resource_type, t.job, p.instance, labels, ts, value, line_no::BIGINT AS seq
FROM (""" + PARSE_EXPOSITION_SQL + """) p
JOIN """ + _TARGET_JOBS + """ t ON t.instance = p.instance
WHERE p.metric IN (SELECT metric FROM metric_catalog)
"""
MERGE_SAMPLES_HISTORY_SQL = """
SELECT metric, resource_type, job, instance, map_from_entries(lk) AS labels, ts, w.value AS value, w.seq AS seq
FROM (SELECT metric, resource_type, job, instance, list_sort(map_entries(labels)) AS lk, ts,
             max(struct_pack(seq := seq, value := value)) AS w
      FROM metric_samples GROUP BY metric, resource_type, job, instance, lk, ts)
"""
INGEST_QUERY_RESPONSES_SQL = "WITH " + DECODED_POINTS_SQL + """,
lab AS (SELECT response_id, series_pos,
               list_sort(list_filter(map_entries(json_transform(json_extract(item, '$.metric'), '"MAP(VARCHAR, VARCHAR)"')),
                                     lambda e: e.key NOT IN ('__name__', 'resource_type', 'job', 'instance'))) AS lk
        FROM series),
c AS (SELECT p.*, lk, make_timestamp((p.t_text::DECIMAL(24, 3) * 1000)::BIGINT * 1000) AS ts
      FROM points p JOIN lab USING (response_id, series_pos))
SELECT metric, resource_type, job, instance, map_from_entries(lk) AS labels, ts, try_cast(v_text AS DOUBLE) AS value,
       v_text AS value_text, response_id
FROM c
QUALIFY row_number() OVER (PARTITION BY metric, resource_type, job, instance, lk, ts
                           ORDER BY response_id DESC, series_pos DESC, point_pos DESC) = 1
"""
COLLECT_ALL_FAMILIES_SQL = """
SELECT s.metric, resource_type, job, instance, ts, value, seq, help, type, label_names
FROM (SELECT * FROM (""" + INGEST_HOST_READINGS_SQL + """)
      UNION ALL
      SELECT p.metric, p.resource_type, t.job, p.instance, p.ts, p.value, p.seq
      FROM (""" + INGEST_PROCESS_READINGS_SQL + """) p JOIN """ + _TARGET_JOBS + """ t ON t.instance = p.instance
      WHERE p.resource_type IS NOT NULL) s
JOIN metric_catalog c ON c.metric = s.metric
"""
BACKFILL_HISTORY_FROM_RESPONSES_SQL = """
WITH stored AS (
  SELECT metric, resource_type, job, instance, list_sort(map_entries(labels)) AS lk, ts, value, 'stored' AS source FROM metric_samples
  QUALIFY row_number() OVER (PARTITION BY metric, resource_type, job, instance, lk, ts ORDER BY seq DESC, value DESC) = 1),
points AS (
  SELECT metric, resource_type, job, instance, list_sort(map_entries(labels)) AS lk, ts, value, 'response' AS source
  FROM (""" + INGEST_QUERY_RESPONSES_SQL + """) WHERE value IS NOT NULL)
SELECT metric, resource_type, job, instance, map_from_entries(lk) AS labels, ts, value, source
FROM (SELECT * FROM stored UNION ALL SELECT * FROM points)
QUALIFY row_number() OVER (PARTITION BY metric, resource_type, job, instance, lk, ts ORDER BY source DESC) = 1
"""
