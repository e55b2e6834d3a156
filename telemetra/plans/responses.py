"""Jobs over saved range-query responses (``query_responses``).

The flagship is the exporter's one real question — "show the recent history
of this resource for this metric" — answered for every saved body at once.
Invalid or error bodies are quarantined with their reason, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import job_folder, written_once
from telemetra.sources import responses as R
from telemetra.sources.tables import read_table

DEFAULT_METRIC = "ProcessesMemory_private"


def choose_resource(bodies: DataFrame, metric: str, parsed: DataFrame | None = None) -> str | None:
    """A resource of ``metric`` present in the bodies (the greatest label), used
    as the demonstration parameter of the registered flagship run."""
    series = R.decode_query_response(bodies, parsed).where(F.col("metric") == metric)
    row = series.agg(F.max("resource_type").alias("r")).first()
    return row["r"] if row else None


def quarantine_bodies(bodies: DataFrame, path: str, parsed: DataFrame | None = None) -> None:
    """Write unparsable and error bodies with their reason to ``path``."""
    R.unusable_bodies(bodies, parsed).write.mode("errorifexists").parquet(path)


def resource_history(bodies: DataFrame, metric: str, resource: str) -> DataFrame:
    """``response_id, time, values`` for one resource of one metric."""
    return R.resource_frame_from_bodies(bodies, metric, resource)


def resource_history_from_responses(spark: SparkSession, tables_dir: str, metric: str = DEFAULT_METRIC,
                                    resource: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Flagship: history of one resource of one metric from saved responses.

    Every body is parsed once, and stored for the three uses;
    bad bodies are written to ``quarantine_path`` (a fresh folder below the
    checkpoint root by default) with response_id and reason."""
    bodies = read_table(spark, tables_dir, "query_responses")
    parsed = written_once(R.parse_bodies(bodies), "parsed_responses")
    if resource is None:
        resource = choose_resource(bodies, metric, parsed) or ""
    quarantine_bodies(bodies, quarantine_path or job_folder(spark, "response_quarantine"), parsed)
    return R.resource_frame_from_bodies(bodies, metric, resource, parsed=parsed)


def resource_history_raw_text(spark: SparkSession, tables_dir: str, metric: str = DEFAULT_METRIC,
                              resource: str | None = None) -> DataFrame:
    """The flagship with each value kept as the original text (``'NaN'``, ``'1e+09'``)."""
    bodies = read_table(spark, tables_dir, "query_responses")
    if resource is None:
        resource = choose_resource(bodies, metric) or ""
    return R.resource_frame_from_bodies(bodies, metric, resource, raw=True)


def decode_query_response(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """One row per series of every usable body, with its points in body order."""
    bodies = read_table(spark, tables_dir, "query_responses")
    quarantine_bodies(bodies, quarantine_path or job_folder(spark, "response_quarantine"))
    return R.decode_query_response(bodies)


def index_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per body, the last series of each resource label, as the exporter indexes them."""
    return R.index_by_resource(read_table(spark, tables_dir, "query_responses"))


def response_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved responses that cannot deliver series, with reason and error text."""
    return R.response_problems(read_table(spark, tables_dir, "query_responses"))


# DuckDB reference SQL. ``decoded_points`` expands every usable body into one
# row per point with the series position and the point position.
DECODED_POINTS_SQL = """
usable AS (
  SELECT response_id, json_extract(body, '$.data.result') AS res
  FROM query_responses
  WHERE json_valid(body) AND json_extract_string(body, '$.status') = 'success'
    AND json_type(json_extract(body, '$.data.result')) = 'ARRAY'
),
items AS (
  SELECT response_id, pos, json_extract(res, '$[' || pos || ']') AS item
  FROM (SELECT response_id, res, unnest(range(json_array_length(res)::BIGINT)) AS pos FROM usable)
),
series AS (
  SELECT response_id, pos::INTEGER AS series_pos,
         json_extract_string(item, '$.metric.__name__') AS metric,
         json_extract_string(item, '$.metric.resource_type') AS resource_type,
         json_extract_string(item, '$.metric.job') AS job,
         json_extract_string(item, '$.metric.instance') AS instance,
         json_extract(item, '$.values') AS vals, item
  FROM items
),
points AS (
  SELECT response_id, series_pos, metric, resource_type, job, instance, k AS point_pos,
         json_extract(vals, '$[' || k || '][0]')::VARCHAR AS t_text,
         json_extract_string(vals, '$[' || k || '][1]') AS v_text
  FROM (SELECT *, unnest(range(json_array_length(vals)::BIGINT)) AS k FROM series)
)"""

CHOSEN_RESOURCE_SQL = """
chosen AS (
  SELECT max(resource_type) AS r FROM series WHERE metric = 'ProcessesMemory_private'
),
last_series AS (
  SELECT response_id, max(series_pos) AS series_pos FROM series, chosen
  WHERE metric = 'ProcessesMemory_private' AND resource_type = chosen.r
  GROUP BY response_id
)"""

RESOURCE_HISTORY_FROM_RESPONSES_SQL = "WITH " + DECODED_POINTS_SQL + "," + CHOSEN_RESOURCE_SQL + """
SELECT p.response_id, p.t_text::DOUBLE AS time, try_cast(p.v_text AS DOUBLE) AS "values"
FROM points p JOIN last_series l USING (response_id, series_pos)
"""

RESOURCE_HISTORY_RAW_TEXT_SQL = "WITH " + DECODED_POINTS_SQL + "," + CHOSEN_RESOURCE_SQL + """
SELECT p.response_id, p.t_text::DOUBLE AS time, p.v_text AS "values"
FROM points p JOIN last_series l USING (response_id, series_pos)
"""

INDEX_BY_RESOURCE_SQL = "WITH " + DECODED_POINTS_SQL + """
SELECT response_id, metric, resource_type, instance, job, series_pos,
       json_array_length(vals)::INTEGER AS n_points
FROM series
WHERE resource_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_id, resource_type ORDER BY series_pos DESC) = 1
"""

RESPONSE_ERROR_REPORT_SQL = """
SELECT response_id,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN coalesce(json_extract_string(body, '$.status'), '') <> 'success' THEN 'status_error'
            WHEN json_type(json_extract(body, '$.data.result')) IS DISTINCT FROM 'ARRAY' THEN 'missing_data'
            ELSE 'empty_result' END AS reason,
       CASE WHEN json_valid(body) AND coalesce(json_extract_string(body, '$.status'), '') <> 'success'
            THEN json_extract_string(body, '$.error') END AS error
FROM query_responses
WHERE NOT json_valid(body)
   OR coalesce(json_extract_string(body, '$.status'), '') <> 'success'
   OR json_type(json_extract(body, '$.data.result')) IS DISTINCT FROM 'ARRAY'
   OR json_array_length(json_extract(body, '$.data.result')) = 0
"""


def fetch_metric_range(spark: SparkSession, tables_dir: str, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Raw samples of every series of one metric as the query API returned
    them. Against a live API use :func:`telemetra.sources.query_api.fetch_samples`;
    here the API's captured answers (``query_responses``) are decoded with the
    same code path."""
    from telemetra.sources.query_api import samples_from_bodies
    return samples_from_bodies(read_table(spark, tables_dir, "query_responses"), metric)


FETCH_METRIC_RANGE_SQL = "WITH " + DECODED_POINTS_SQL + """,
lab AS (SELECT response_id, series_pos,
               list_filter(map_entries(json_transform(json_extract(item, '$.metric'), '"MAP(VARCHAR, VARCHAR)"')),
                           lambda e: e.key NOT IN ('__name__', 'resource_type', 'job', 'instance')) AS lk
        FROM series)
SELECT metric, resource_type, job, instance, map_from_entries(lk) AS labels,
       make_timestamp((t_text::DECIMAL(24, 3) * 1000)::BIGINT * 1000) AS ts, try_cast(v_text AS DOUBLE) AS value,
       v_text AS value_text, response_id
FROM points JOIN lab USING (response_id, series_pos)
WHERE metric = 'ProcessesMemory_private'
"""
