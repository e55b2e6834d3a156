"""Collector readings -> labelled samples.

The collector publishes each host field as a series of its gauge family and
each process memory field as a series labelled ``<name>_<pid>_<T><suffix>``.
The mapping is held as data (:mod:`telemetra.schemas`), so one ``stack``
(unpivot) per input serves every family. Fields are selected before the
unpivot, so the Parquet scan reads only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.labels import parse_process_label, plain_decimal
from telemetra.operators.rows import distinct_rows
from telemetra.schemas import (DISK_IO_FIELDS, DISK_USAGE_FIELDS, HOST_FIELD_FAMILIES, HOST_PERCENT_FIELDS,
                               MEMORY_FIELDS, NETWORK_FIELDS, PROCESS_FAMILY_PREFIX, PROCESS_FIELDS)

SAMPLE_COLUMNS = ["metric", "resource_type", "instance", "ts", "value", "seq"]
_FAMILY = dict(HOST_FIELD_FAMILIES)


def _stack(df: DataFrame, keep: Sequence[str], pairs: Sequence[tuple[str, Column]]) -> DataFrame:
    """Unpivot ``(resource_type, value)`` pairs; rows with a null value are dropped
    (``stack`` keeps them)."""
    arr = F.array(*[F.struct(F.lit(name).alias("resource_type"), val.cast("double").alias("value"))
                    for name, val in pairs])
    out = df.select(*keep, F.inline(arr))
    return out.where(F.col("value").isNotNull())


def host_samples(hosts: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One sample per non-null host field: metric = the field's family,
    resource_type = the field name."""
    fields = list(fields or _FAMILY)
    s = _stack(hosts, ["instance", "ts", "seq"], [(f, F.col(f)) for f in fields])
    family = F.create_map(*[x for f in fields for x in (F.lit(f), F.lit(_FAMILY[f]))])
    return s.select(family[F.col("resource_type")].alias("metric"), "resource_type", "instance", "ts", "value", "seq")


def network_samples(hosts: DataFrame) -> DataFrame:
    """Bytes, packets, errors and drops, each in both directions."""
    return host_samples(hosts, NETWORK_FIELDS)


def memory_samples(hosts: DataFrame) -> DataFrame:
    return host_samples(hosts, MEMORY_FIELDS)


def disk_usage_samples(hosts: DataFrame) -> DataFrame:
    return host_samples(hosts, DISK_USAGE_FIELDS)


def disk_io_samples(hosts: DataFrame) -> DataFrame:
    return host_samples(hosts, DISK_IO_FIELDS)


def system_percent_samples(hosts: DataFrame) -> DataFrame:
    return host_samples(hosts, HOST_PERCENT_FIELDS)


def read_prefix_ok(fields: Sequence[str] = PROCESS_FIELDS) -> list[Column]:
    """Per field, true when it and every earlier field were read (non-null)."""
    out, ok = [], F.lit(True)
    for f in fields:
        ok = ok & F.col(f).isNotNull()
        out.append(ok)
    return out


def keep_partial_reads(procs: DataFrame, fields: Sequence[str] = PROCESS_FIELDS) -> DataFrame:
    """A process that exits mid-read keeps the fields read before it vanished:
    a field keeps its value only if it and all earlier fields are non-null.
    Adds ``fields_read``."""
    oks = read_prefix_ok(fields)
    kept = {f: F.when(ok, F.col(f)) for f, ok in zip(fields, oks)}
    n = sum(ok.cast("int") for ok in oks)
    return procs.select(*[kept.get(c, F.col(c)).alias(c) for c in procs.columns], n.cast("int").alias("fields_read"))


def process_memory_samples(procs: DataFrame, fields: Sequence[str] = PROCESS_FIELDS) -> DataFrame:
    """Per process reading, one sample per field read before any failure:
    metric ``ProcessesMemory_<field>``, resource_type the process label."""
    oks = read_prefix_ok(fields)
    # the label prefix "<name>_<pid>_<T>" is built once per reading, not per field
    base = procs.select("instance", "ts", "seq", F.concat(F.col("name"), F.lit("_"), F.col("pid").cast("string"),
                                                          F.lit("_"), plain_decimal("create_time")).alias("_prefix"),
                        *[F.when(ok, F.col(f)).alias(f) for f, ok in zip(fields, oks)])
    arr = F.array(*[F.struct(F.lit(PROCESS_FAMILY_PREFIX + f).alias("metric"),
                             F.lit("_ private" if f == "private" else "_" + f).alias("suffix"),
                             F.col(f).cast("double").alias("value")) for f in fields])
    s = base.select("instance", "ts", "seq", "_prefix", F.inline(arr)).where(F.col("value").isNotNull())
    return s.select("metric", F.concat("_prefix", "suffix").alias("resource_type"), "instance", "ts", "value", "seq")


def _best_per_field(df: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Per reading key and field, the (seq, value) of the row with the highest
    seq, then greatest value, among rows where the field is present."""
    aggs = [F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("seq").alias("seq"),
                                                         F.col(f).cast("double").alias("value")))).alias(f)
            for f in fields]
    return df.groupBy(*keys).agg(*aggs)


def host_history_samples(hosts: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Host samples reduced to one per (series, ts) — highest seq, then
    greatest value — by reducing readings before the unpivot, so the shuffle
    carries readings rather than 24 times as many samples."""
    fields = list(fields or _FAMILY)
    best = _best_per_field(hosts, ["instance", "ts"], fields)
    arr = F.array(*[F.struct(F.lit(_FAMILY[f]).alias("metric"), F.lit(f).alias("resource_type"),
                             F.col(f)["value"].alias("value"), F.col(f)["seq"].alias("seq")) for f in fields])
    out = best.select("instance", "ts", F.inline(arr)).where(F.col("value").isNotNull())
    return out.select(*SAMPLE_COLUMNS)


def process_history_samples(procs: DataFrame, fields: Sequence[str] = PROCESS_FIELDS) -> DataFrame:
    """Process samples reduced to one per (series, ts), reducing readings of
    the same process label and instant per field before the unpivot. The
    label prefix is the grouping key, so readings whose label is null (no
    name) form one series, as their samples do."""
    oks = read_prefix_ok(fields)
    prefix = F.concat(F.col("name"), F.lit("_"), F.col("pid").cast("string"), F.lit("_"), plain_decimal("create_time"))
    kept = procs.select("instance", "ts", "seq", prefix.alias("_prefix"),
                        *[F.when(ok, F.col(f)).alias(f) for f, ok in zip(fields, oks)])
    best = _best_per_field(kept, ["instance", "ts", "_prefix"], fields)
    arr = F.array(*[F.struct(F.lit(PROCESS_FAMILY_PREFIX + f).alias("metric"),
                             F.lit("_ private" if f == "private" else "_" + f).alias("suffix"),
                             F.col(f)["value"].alias("value"), F.col(f)["seq"].alias("seq")) for f in fields])
    out = best.select("instance", "ts", "_prefix", F.inline(arr)).where(F.col("value").isNotNull())
    return out.select("metric", F.concat("_prefix", "suffix").alias("resource_type"), "instance", "ts", "value", "seq")


def all_samples(hosts: DataFrame, procs: DataFrame) -> DataFrame:
    """Every family in one feed (UNION ALL of host and process samples)."""
    return host_samples(hosts).unionByName(process_memory_samples(procs))


def readings_from_samples(samples: DataFrame, keys: Sequence[str], fields: Sequence[str] | None = None) -> DataFrame:
    """The inverse of :func:`host_samples`: one row per ``keys``, with each host
    field in its own column (null where it has no sample).

    Of several samples for one place, the highest seq wins, then the greatest value
    (NaN greatest). Samples of other metrics or resources give no rows."""
    fields = list(fields or _FAMILY)
    wanted = F.lit(False)
    for metric in dict.fromkeys(_FAMILY[f] for f in fields):
        wanted = wanted | ((F.col("metric") == metric) & F.col("resource_type").isin([f for f in fields if _FAMILY[f] == metric]))
    best = [F.max(F.when(F.col("resource_type") == f, F.struct("seq", "value"))).alias(f) for f in fields]
    return samples.where(wanted).groupBy(*keys).agg(*best).select(*keys, *[F.col(f)["value"].alias(f) for f in fields])


def process_readings_from_samples(samples: DataFrame, keys: Sequence[str], fields: Sequence[str] = PROCESS_FIELDS) -> DataFrame:
    """The inverse of :func:`process_memory_samples`: one row per ``keys`` and process,
    with each memory field in its own column (null where it has no sample).

    Name, pid and creation time are read from the series' label; samples whose label
    isn't a process label of their own metric give no rows."""
    metrics = [PROCESS_FAMILY_PREFIX + f for f in fields]
    named = samples.where(F.col("metric").isin(metrics)).withColumn("_p", parse_process_label("resource_type"))
    own = named.where((F.concat(F.lit(PROCESS_FAMILY_PREFIX), "_p.field") == F.col("metric")) & F.col("_p.pid").isNotNull())
    process = ["name", "pid", "create_time"]
    best = [F.max(F.when(F.col("field") == f, F.struct("seq", "value"))).alias(f) for f in fields]
    wide = own.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in [*process, "field"]], "seq", "value").groupBy(*keys, *process).agg(*best)
    return wide.select(*keys, *process, *[F.col(f)["value"].alias(f) for f in fields])


def vanished_counts(procs: DataFrame) -> DataFrame:
    """Per (instance, ts) cycle: how many distinct pids vanished wholly or
    partly (any memory field null), and which, ascending. Cycles without any
    report 0 and an empty list."""
    any_null = F.lit(False)
    for f in PROCESS_FIELDS:
        any_null = any_null | F.col(f).isNull()
    # whole readings are one row per cycle from here on, so that the counting holds few rows
    seen = distinct_rows(procs.select("instance", "ts", F.when(any_null, F.col("pid")).alias("pid")))
    per = seen.groupBy("instance", "ts").agg(F.sort_array(F.collect_set("pid")).alias("pids"))
    return per.select("instance", "ts", F.size("pids").cast("long").alias("vanished"), "pids")


def count_vanished(procs: DataFrame) -> DataFrame:
    """Per instance and cycle, the processes that vanished wholly or partly
    (exact repeats of a reading count once)."""
    return vanished_counts(procs)
