"""Saved range-query responses: JSON bodies -> series and points.

A body is ``{"status": "success", "data": {"resultType": "matrix", "result":
[{"metric": {labels}, "values": [[epoch seconds, "value"], ...]}, ...]}}``.
Bodies are parsed once with ``try_parse_json`` into a variant, so invalid or
cut-off JSON becomes null instead of failing the job, and numbers keep their
original text (exact millisecond times).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.values import epoch_text_to_ts, sample_value

RESULT_TYPE = "array<struct<metric:map<string,string>,values:array<array<string>>>>"
# Labels that get columns of their own; the rest stay in the labels map.
KEY_LABELS = ["__name__", "resource_type", "job", "instance"]


def parse_bodies(bodies: DataFrame) -> DataFrame:
    """Add ``status``, ``error``, ``result`` and ``reason`` (null for a usable
    body) to a table of ``response_id, body``.

    reason is the first that applies: ``invalid_json`` (not one complete JSON
    value), ``status_error`` (status other than success), ``missing_data`` (no
    ``data.result`` array), ``empty_result``.
    """
    # In brackets, a body that isn't one complete JSON value gives no array of one element.
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    objects = F.from_json(wrapped, f"array<struct<status:string,error:string,data:struct<result:{RESULT_TYPE}>>>")
    parsed = bodies.select("response_id", objects.alias("_v"), wrapped.alias("_w"))
    # texts, numbers and null are JSON too, but no answer
    other = F.size(F.from_json("_w", "array<string>")) == 1
    valid = F.coalesce(F.size("_v") == 1, F.lit(False)) | F.coalesce(other, F.lit(False))
    value = F.get("_v", 0)
    status, error, result = value["status"], value["error"], value["data"]["result"]
    reason = (F.when(~valid, "invalid_json")
              .when(F.coalesce(status, F.lit("")) != "success", "status_error")
              .when(result.isNull(), "missing_data")
              .when(F.size(result) == 0, "empty_result"))
    return parsed.select("response_id", status.alias("status"), error.alias("error"),
                         result.alias("result"), reason.alias("reason"))


def response_problems(bodies: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Responses that cannot deliver series: ``response_id, reason, error``.
    ``error`` carries the server's error text for a status error."""
    p = parsed if parsed is not None else parse_bodies(bodies)
    return p.where(F.col("reason").isNotNull()).select(
        "response_id", "reason",
        F.when(F.col("reason") == "status_error", F.col("error")).alias("error"))


def unusable_bodies(bodies: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Quarantine rows: bodies that are not valid JSON or whose status is not
    success (empty results are valid, they just hold no series)."""
    return response_problems(bodies, parsed).where(F.col("reason").isin("invalid_json", "status_error"))


def usable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull() | (F.col("reason") == "empty_result"))


def _points(values: Column) -> Column:
    return F.transform(values, lambda p: F.struct(
        epoch_text_to_ts(p[0]).alias("ts"),
        sample_value(p[1]).alias("value"),
        p[1].alias("value_text")))


def decode_query_response(bodies: DataFrame, parsed: DataFrame | None = None, on_error: str = "drop") -> DataFrame:
    """One row per item of ``data.result`` of every usable body: response_id,
    0-based series_pos, metric (``__name__``), resource_type, job, instance,
    the other labels, and the points in body order.

    ``on_error='drop'`` leaves invalid and error bodies out (quarantine them
    with :func:`unusable_bodies`); ``'fail'`` makes the job fail on the first
    such body, when it is evaluated."""
    parsed = parsed if parsed is not None else parse_bodies(bodies)
    if on_error == "fail":
        # The raise sits in the reason column itself, so the usable-body
        # filter below has to evaluate it for every unusable body.
        bad = F.col("reason").isin("invalid_json", "status_error")
        parsed = parsed.withColumn("reason", F.when(bad, F.raise_error(
            F.concat(F.lit("unusable response "), F.col("response_id").cast("string"), F.lit(": "), F.col("reason"))))
            .otherwise(F.col("reason")))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    parsed = usable(parsed)
    items = parsed.select("response_id", F.posexplode("result").alias("series_pos", "item"))
    m = F.col("item.metric")
    return items.select(
        "response_id",
        F.col("series_pos").cast("int").alias("series_pos"),
        F.try_element_at(m, F.lit("__name__")).alias("metric"),
        F.try_element_at(m, F.lit("resource_type")).alias("resource_type"),
        F.try_element_at(m, F.lit("job")).alias("job"),
        F.try_element_at(m, F.lit("instance")).alias("instance"),
        F.map_filter(m, lambda k, _v: ~k.isin(*KEY_LABELS)).alias("labels"),
        _points(F.col("item.values")).alias("points"),
    )


def last_matching_series(result: Column, metric: str, resource: str) -> Column:
    """Within one body, the series placed last among those with ``__name__`` =
    metric and ``resource_type`` = resource (earlier ones are replaced whole)."""
    hits = F.filter(result, lambda s: (F.try_element_at(s["metric"], F.lit("__name__")) == F.lit(metric))
                    & (F.try_element_at(s["metric"], F.lit("resource_type")) == F.lit(resource)))
    return F.try_element_at(hits, F.lit(-1))


def resource_frame_from_bodies(bodies: DataFrame, metric: str, resource: str, raw: bool = False,
                               parsed: DataFrame | None = None) -> DataFrame:
    """The exporter's resource frame: one row per point of the chosen series per
    body, ``response_id, time, values``; ``time`` is epoch seconds as a double,
    ``values`` the value as double (or the original text with ``raw=True``).

    Each body is handled on its own inside its row — no shuffle."""
    parsed = usable(parsed if parsed is not None else parse_bodies(bodies))
    chosen = parsed.select("response_id", last_matching_series(F.col("result"), metric, resource).alias("s"))
    pts = chosen.where(F.col("s").isNotNull()).select(
        "response_id", F.posexplode("s.values").alias("pos", "p"))
    value = F.col("p")[1] if raw else sample_value(F.col("p")[1])
    return pts.select("response_id", F.col("p")[0].try_cast("double").alias("time"), value.alias("values"))


def index_by_resource(bodies: DataFrame) -> DataFrame:
    """Per body, one series per ``resource_type`` value: the one placed last in
    the result array; series without the label are skipped."""
    series = decode_query_response(bodies).where(F.col("resource_type").isNotNull())
    from telemetra.operators.rows import latest_by
    latest = latest_by(series.select("response_id", "resource_type", "series_pos", "metric", "instance", "job",
                                     F.size("points").cast("int").alias("n_points")),
                       ["response_id", "resource_type"], ["series_pos"])
    return latest.select("response_id", "metric", "resource_type", "instance", "job", "series_pos", "n_points")


def response_samples(bodies: DataFrame, on_error: str = "drop") -> DataFrame:
    """Every point of every usable body as a sample candidate, with its
    response_id and its position in the body (series_pos, point_pos)."""
    series = decode_query_response(bodies, on_error=on_error)
    pts = series.select("response_id", "series_pos", "metric", "resource_type", "job", "instance", "labels",
                        F.posexplode("points").alias("point_pos", "p"))
    return pts.select("metric", "resource_type", "job", "instance", "labels",
                      F.col("p.ts").alias("ts"), F.col("p.value").alias("value"),
                      F.col("p.value_text").alias("value_text"), "response_id", "series_pos", "point_pos")
