"""Row-level building blocks: exact de-duplication and "latest write wins".

Both are hash aggregations, so Spark combines map-side before the shuffle and a
hot key (one host, one process name) costs one partial row per task, not a
skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.labels import label_entries


def _map_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows repeated exactly count once (null equals null, NaN equals NaN,
    maps equal as sets of entries). Map columns are compared through their
    sorted entries, since Spark cannot group by a map directly."""
    maps = _map_columns(df)
    if not maps:
        return df.dropDuplicates()
    tmp = df.select(*[label_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns])
    return tmp.dropDuplicates().select(
        *[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns])


def distinct_rows_clustered(df: DataFrame, keys: Sequence[str], spread: bool = False) -> DataFrame:
    """:func:`distinct_rows`, then hash-partitioned by ``keys``.

    Rows are first spread by their whole content and the task that read them.
    Copies read by one task meet there and collapse, so a cycle delivered a
    thousand times never reaches one task a thousand times, and no task holds
    all the rows of a large piece of a file at once. The one repartition by
    ``keys`` that follows brings the remaining copies together and then serves
    every later aggregate, window or join whose grouping includes ``keys``
    (per reading, per cycle).
    ``keys`` should be fine-grained (instance and ts), never a single hot
    column.

    ``spread=True`` fixes the partition count to the session's shuffle
    partitions, which adaptive execution does not coalesce: for rows that are
    few but expensive downstream (whole scrape bodies split into lines and
    parsed), so the work is not packed into one or two tasks."""
    plain = [c for c in df.columns if c not in _map_columns(df)]
    apart = df.withColumn("_task", F.spark_partition_id()).repartition(*plain, "_task")
    once = distinct_rows(apart).drop("_task")
    if spread:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return distinct_rows(once.repartition(n, *keys))
    return distinct_rows(once.repartition(*keys))


def with_label_key(df: DataFrame, labels: str = "labels", key: str = "label_key") -> DataFrame:
    """Add a canonical, hashable form of the label map for grouping and joins."""
    return df.withColumn(key, label_entries(labels))


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              payload: Sequence[str] | None = None, name: str = "_w") -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Implemented as ``max(struct(order..., payload...))`` — a map-side combinable
    aggregate — rather than a ranking window that would sort every row.
    Doubles order NaN above every number, so "NaN greatest" holds.
    """
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    fields = list(dict.fromkeys([*order, *payload]))
    win = F.max(F.struct(*[F.col(c) for c in fields])).alias(name)
    return df.groupBy(*keys).agg(win).select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in payload])


def one_row_per(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order``, then by the whole row.

    Used for "of differing rows sharing instance and ts, the greatest seq, then
    greatest bytes_sent" style rules; the remaining columns break any further
    tie so results never depend on input order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    out = latest_by(df, keys, [*order, *rest], payload=[*order, *rest])
    return out.select(*df.columns)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null; the keys appear once, from ``left``."""
    other = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    same = [left[c].eqNullSafe(other[f"_r_{c}"]) for c in keys]
    return left.join(other, same, how).drop(*[f"_r_{c}" for c in keys])


def finite(c) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
