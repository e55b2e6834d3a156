"""Label expressions: process series labels and canonical label-set keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetra.schemas import PROCESS_FIELDS, process_suffix


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(x) -> Column:
    """A double as the shortest decimal text that reads back as the same double,
    always with a fraction and never with an exponent: ``1603520705.0``,
    ``1700000000.25``, ``0.0``.

    The JVM prints doubles in shortest form but switches to scientific notation
    outside [1e-3, 1e7). Read back as a decimal, that text is the same number
    exactly, and the decimal's own text is plain; trailing zeros are then
    trimmed down to one fractional digit. Magnitudes below 1e-21, beyond what a
    38-digit decimal holds, have their mantissa digits shifted right instead.
    (From 1e16 upwards the JVM's shortest form may carry one digit more than
    strictly needed; epoch times are far below that.)
    """
    s = _col(x).cast("string")
    exp = F.substring_index(s, "E", -1).try_cast("int")
    # below 1e-21: "-d.dddE-n" -> "-0." + (n - 1) zeros + "dddd"
    mantissa = F.substring_index(s, "E", 1)
    tiny = F.concat(F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit("")), F.lit("0."),
                    F.repeat(F.lit("0"), -exp - 1), F.regexp_replace(mantissa, r"^-|\.", ""))
    plain = (F.when(~s.contains("E"), s)
             .when(exp >= 0, s.try_cast("decimal(38,16)").cast("string"))
             .when(exp >= -21, s.try_cast("decimal(38,37)").cast("string"))
             .otherwise(tiny))
    trimmed = F.regexp_replace(plain, "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def process_label(name, pid, create_time, field: str) -> Column:
    """Series label of one process memory field: ``<name>_<pid>_<T><suffix>``.

    The creation time tells reused PIDs apart; the suffix of ``private`` is
    ``"_ private"`` with a space, as the collector publishes it.
    """
    return F.concat(_col(name), F.lit("_"), _col(pid).cast("string"), F.lit("_"),
                    plain_decimal(create_time), F.lit(process_suffix(field)))


# Parsed from the right: name (greedy, may hold underscores), pid, creation
# time, then "_" or "_ " and one of the twelve field names.
PROCESS_LABEL_PATTERN = (r"(?s)^(.*)_(\d+)_(\d+\.\d+)_ ?("
                         + "|".join(PROCESS_FIELDS) + r")\z")


def parse_process_label(label) -> Column:
    """Split a process series label into ``struct(name, pid, create_time, field)``;
    every part is null when the label is not of that form."""
    lab = _col(label)
    ok = lab.rlike(PROCESS_LABEL_PATTERN)

    def part(i):
        return F.when(ok, F.regexp_extract(lab, PROCESS_LABEL_PATTERN, i))

    return F.struct(
        part(1).alias("name"),
        F.when(ok, part(2).try_cast("bigint")).alias("pid"),
        F.when(ok, part(3).try_cast("double")).alias("create_time"),
        part(4).alias("field"),
    )


def label_entries(labels) -> Column:
    """A label map as its entries sorted by key: a canonical, orderable,
    hashable key (maps themselves cannot be compared or joined on)."""
    return F.sort_array(F.map_entries(_col(labels)))


def label_text(labels) -> Column:
    """A label map as ``k1=v1,k2=v2`` text in key order, for ordering label sets."""
    return F.array_join(F.transform(label_entries(labels),
                                    lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")


def label_value(labels, name: str) -> Column:
    """Value stored under ``name`` in a label map, null when absent."""
    return F.try_element_at(_col(labels), F.lit(name))
