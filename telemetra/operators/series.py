"""Series-level operators over the long ``samples`` table.

A series is ``(metric, resource_type, job, instance, labels)``; the label map
is keyed through its sorted entries (``label_key``) so that maps that differ
only in entry order are one series, and so that Spark can hash and sort it.
A null resource_type is a value of its own (grouping keeps nulls together).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.labels import label_text
from telemetra.functions.values import epoch_seconds
from telemetra.operators.rows import distinct_rows, join_null_safe, latest_by, with_label_key

SERIES_COLS = ["metric", "resource_type", "job", "instance"]
SERIES_KEY = [*SERIES_COLS, "label_key"]
LATEST_ORDER = ["ts", "seq", "value"]


def _restore_labels(df: DataFrame) -> DataFrame:
    return df.withColumn("labels", F.map_from_entries("label_key"))


def latest_value(samples: DataFrame) -> DataFrame:
    """Gauge semantics: per series the sample with the greatest ts, then seq,
    then value (NaN greatest) wins."""
    keyed = with_label_key(samples)
    out = latest_by(keyed, SERIES_KEY, LATEST_ORDER, payload=["ts", "value", "seq"])
    return _restore_labels(out).select(*SERIES_COLS[:4], "labels", "ts", "value", "seq")


def assemble_series(samples: DataFrame) -> DataFrame:
    """One time-ordered point list per series (ts, then seq, then value); exact
    repeats count once, samples sharing a ts all stay."""
    keyed = with_label_key(distinct_rows(samples))
    grouped = keyed.groupBy(*SERIES_KEY).agg(
        F.array_sort(F.collect_list(F.struct("ts", "seq", "value"))).alias("_pts"))
    out = grouped.select(
        *SERIES_KEY,
        F.transform("_pts", lambda p: F.struct(p["ts"].alias("ts"), p["value"].alias("value"),
                                               p["seq"].alias("seq"))).alias("points"),
        F.size("_pts").cast("long").alias("n_points"))
    return _restore_labels(out).select(*SERIES_COLS, "labels", "points", "n_points")


def explode_points(series: DataFrame, points: str = "points") -> DataFrame:
    """The inverse of :func:`assemble_series`: one row per point, the point's
    position becoming ``seq`` when the point has none."""
    cols = [c for c in series.columns if c != points]
    exploded = series.select(*cols, F.posexplode(points).alias("_pos", "_p"))
    fields = [f.name for f in series.schema[points].dataType.elementType.fields]
    extra = [F.col(f"_p.{f}").alias(f) for f in fields]
    if "seq" not in fields:
        extra.append(F.col("_pos").cast("long").alias("seq"))
    return exploded.select(*cols, *extra)


def one_series_per_resource(samples: DataFrame, per: list[str] | None = None) -> DataFrame:
    """When several series (job, instance, labels) carry the same resource
    label, keep one: the greatest instance, then job, then labels as sorted
    ``key=value`` text — the exporter's index keeps a single series per label.

    The choice is a small aggregate (one row per resource) joined back."""
    per = per if per is not None else ["metric", "resource_type"]
    keyed = with_label_key(samples)
    rank = F.struct("instance", "job", label_text("labels").alias("lt"), "label_key")
    chosen = keyed.groupBy(*per).agg(F.max(rank).alias("_c")).select(
        *per, F.col("_c.instance").alias("instance"), F.col("_c.job").alias("job"),
        F.col("_c.label_key").alias("label_key"))
    return join_null_safe(keyed, chosen, [*per, "instance", "job", "label_key"])


def resource_frame(samples: DataFrame, per: list[str] | None = None) -> DataFrame:
    """``(time, values)`` history: one series per resource, exact repeats once,
    per ts the highest seq (then greatest value) wins; time in epoch seconds."""
    per = per if per is not None else []
    keys = list(dict.fromkeys([*per, "metric", "resource_type"]))
    chosen = one_series_per_resource(samples, per=keys)
    per_ts = latest_by(chosen, [*keys, "ts"], ["seq", "value"], payload=["seq", "value"])
    return per_ts.select(*per, epoch_seconds("ts").alias("time"), F.col("value").alias("values"))


def preview(frame: DataFrame, n: int = 20) -> DataFrame:
    """The earliest ``n`` rows of a resource frame (smaller value first on a
    tie) — a top-k, planned as TakeOrderedAndProject."""
    return frame.orderBy("time", "values").limit(n)
