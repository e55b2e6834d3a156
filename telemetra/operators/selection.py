"""Selecting samples: metric, time range, label matchers, one resource."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.labels import label_value

DEFAULT_SPAN = dt.timedelta(minutes=3)
KEY_COLUMNS = {"__name__": "metric", "resource_type": "resource_type", "job": "job", "instance": "instance"}


def select_metric(df: DataFrame, metric: str) -> DataFrame:
    """Keep one family by exact name (pushed to the Parquet scan)."""
    return df.where(F.col("metric") == F.lit(metric))


def select_range(df: DataFrame, at, span: dt.timedelta | None = DEFAULT_SPAN, closed: str = "right",
                 ts: str = "ts") -> DataFrame:
    """Raw samples with ``at - span < ts <= at`` (``closed='both'`` also keeps
    ``ts = at - span``); no resampling. ``span=None`` keeps all history up to
    ``at``. Bounds are literals, so Parquet row groups are skipped by statistics."""
    if closed not in ("right", "both"):
        raise ValueError("closed must be 'right' or 'both'")
    cond = F.col(ts) <= F.lit(at)
    if span is not None:
        lo = F.lit(at - span)
        cond = cond & ((F.col(ts) >= lo) if closed == "both" else (F.col(ts) > lo))
    return df.where(cond)


def select_resource(df: DataFrame, resource_type: str) -> DataFrame:
    """One resource by exact label (case, spaces and Unicode count)."""
    return df.where(F.col("resource_type") == F.lit(resource_type))


def label_column(name: str) -> Column:
    """A label as a column: ``__name__`` is the metric, resource_type, job and
    instance have columns of their own, anything else lives in ``labels``."""
    if name in KEY_COLUMNS:
        return F.col(KEY_COLUMNS[name])
    return label_value("labels", name)


def matcher(label: str, op: str, operand: str) -> Column:
    """One label matcher; an absent or null label counts as the empty string and
    regular expressions must match the whole value."""
    v = F.coalesce(label_column(label), F.lit(""))
    if op == "=":
        return v == F.lit(operand)
    if op == "!=":
        return v != F.lit(operand)
    anchored = rf"(?s)^(?:{operand})\z"
    if op == "=~":
        return v.rlike(anchored)
    if op == "!~":
        return ~v.rlike(anchored)
    raise ValueError(f"unknown matcher op {op!r}")


UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
_METRIC = re.compile(r"\s*([A-Za-z_:][A-Za-z0-9_:]*)\s*")
_MATCHER = re.compile(r'\s*([A-Za-z_][A-Za-z0-9_]*)\s*(=~|!~|!=|=)\s*"((?:[^"\\]|\\.)*)"\s*(,|(?=\}))', re.DOTALL)
_RANGE = re.compile(r"\s*\[([0-9]+)([smhd])\]\s*")


@dataclass(frozen=True)
class RangeSelector:
    """A metric, matchers that must all hold, and how far to look back."""

    text: str
    metric: str
    matchers: tuple[tuple[str, str, str], ...]
    span: dt.timedelta

    def selects(self, at: dt.datetime) -> Column:
        """True for samples that the selector gives when evaluated at ``at``."""
        cond = (F.col("metric") == self.metric) & (F.col("ts") > F.lit(at - self.span)) & (F.col("ts") <= F.lit(at))
        for label, op, operand in self.matchers:
            cond = cond & matcher(label, op, operand)
        return cond


def parse_selector(text: str) -> RangeSelector:
    """Read a range selector as written for the query API, such as
    ``MEMORY{job="fleet",zone!="a,b"}[3m]``. In quoted values, ``\\\\``, ``\\"`` and
    ``\\n`` stand for a backslash, a quote and a line break."""
    matchers, metric = [], _METRIC.match(text)
    at = metric.end() if metric else 0
    if metric and text[at:at + 1] == "{":
        at += 1
        while found := _MATCHER.match(text, at):
            label, op, value, _ = found.groups()
            matchers.append((label, op, re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], value, flags=re.DOTALL)))
            at = found.end()
        at = text.index("}", at) + 1 if text[at:].lstrip().startswith("}") else len(text)
    span = _RANGE.fullmatch(text, at)
    if not metric or not span:
        raise ValueError(f"not a range selector: {text!r}")
    return RangeSelector(text, metric[1], tuple(matchers), dt.timedelta(**{UNITS[span[2]]: int(span[1])}))


def match_labels(df: DataFrame, matchers: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Keep rows for which every ``(label, op, operand)`` matcher holds."""
    cond = F.lit(True)
    for label, op, operand in matchers:
        cond = cond & matcher(label, op, operand)
    return df.where(cond)


def extract_label(df: DataFrame, name: str, out: str = "label_value") -> DataFrame:
    """Lift one label out of the label map into a column (null when absent)."""
    return df.select(*[c for c in df.columns if c != "labels"], label_value("labels", name).alias(out))
