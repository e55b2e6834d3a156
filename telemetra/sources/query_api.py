"""Range queries against a live metrics query API, sliced across executors.

``spark.read.format("metrics_range")`` is a Python data source: the time range
is cut into slices and every (endpoint, slice) pair is one input partition, so
executors fetch in parallel and a failed task re-fetches only its slice. Each
request asks for ``<metric>[<slice>s]`` evaluated at the slice end with a fixed
``time`` parameter, so a retried task sees the same answer. Bodies come back
as rows ``(response_id, url, lo, hi, body)`` and are decoded with the same
Spark expressions as saved responses; samples are trimmed to ``(lo, hi]`` so
adjacent slices never duplicate a sample. A slice that can't be fetched fails
its task, which Spark retries, and in the end the job; ``on_error='drop'`` leaves
such slices out instead.

A ``file://`` endpoint replays captured bodies from a folder instead
(``<metric>_<hi epoch ms>.json``, the metric percent-encoded), which every
executor must see.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import os
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from telemetra.sources import responses as R

FORMAT = "metrics_range"
BODY_SCHEMA = "response_id string, url string, lo timestamp, hi timestamp, body string"


class SlicePartition(InputPartition):
    def __init__(self, url: str, metric: str, lo_ms: int, hi_ms: int):
        super().__init__((url, metric, lo_ms, hi_ms))
        self.url, self.metric, self.lo_ms, self.hi_ms = url, metric, lo_ms, hi_ms


def fetch_body(url: str, metric: str, lo_ms: int, hi_ms: int, timeout: float) -> str:
    """One range query for the slice ``(lo, hi]``."""
    span_s = max(1, (hi_ms - lo_ms + 999) // 1000)
    if url.startswith("file://"):
        name = f"{urllib.parse.quote(metric, safe='')}_{hi_ms}.json"
        with open(os.path.join(url[len("file://"):], name), encoding="utf-8") as fh:
            return fh.read()
    query = urllib.parse.urlencode({"query": f"{metric}[{span_s}s]", "time": f"{hi_ms / 1000:.3f}"})
    req = urllib.request.Request(f"{url.rstrip('/')}/api/v1/query?{query}", headers={"Accept": "application/json"})
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.read().decode("utf-8")


class RangeReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = json.loads(options["urls"])
        self.metrics = json.loads(options["metrics"])
        self.start_ms = int(options["start_ms"])
        self.end_ms = int(options["end_ms"])
        self.slice_ms = int(options.get("slice_ms", 180_000))
        self.timeout = float(options.get("timeout", 30))
        self.drop_failed = options.get("on_error", "fail") == "drop"

    def partitions(self):
        parts, lo = [], self.start_ms
        while lo < self.end_ms:
            hi = min(lo + self.slice_ms, self.end_ms)
            parts.extend(SlicePartition(u, m, lo, hi) for u in self.urls for m in self.metrics)
            lo = hi
        return parts

    def read(self, partition: SlicePartition):
        try:
            body = fetch_body(partition.url, partition.metric, partition.lo_ms, partition.hi_ms, self.timeout)
        except (OSError, http.client.HTTPException) as exc:
            if not self.drop_failed:
                raise
            body = json.dumps({"status": "error", "errorType": "fetch", "error": str(exc)})
        rid = f"{partition.url}|{partition.metric}|{partition.lo_ms}|{partition.hi_ms}"
        lo = dt.datetime.fromtimestamp(partition.lo_ms / 1000, dt.timezone.utc)
        hi = dt.datetime.fromtimestamp(partition.hi_ms / 1000, dt.timezone.utc)
        yield (rid, partition.url, lo, hi, body)


class RangeSource(DataSource):
    """Options: urls and metrics (JSON arrays; a metric may carry label matchers),
    start_ms, end_ms, slice_ms (default 3 minutes), timeout (seconds), on_error
    ('fail' or 'drop')."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return BODY_SCHEMA

    def reader(self, schema):
        return RangeReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(RangeSource)


def _ms(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def fetch_bodies(spark: SparkSession, urls: list[str], metric: str | list[str], start: dt.datetime,
                 end: dt.datetime, slice_span: dt.timedelta = dt.timedelta(minutes=3),
                 timeout: float = 30.0, on_error: str = "fail") -> DataFrame:
    """Raw response bodies of every (endpoint, metric, slice); with
    ``on_error='drop'`` a failed request leaves an error body."""
    register(spark)
    metrics = [metric] if isinstance(metric, str) else list(metric)
    return (spark.read.format(FORMAT).option("urls", json.dumps(urls)).option("metrics", json.dumps(metrics))
            .option("on_error", on_error)
            .option("start_ms", str(_ms(start))).option("end_ms", str(_ms(end)))
            .option("slice_ms", str(int(slice_span.total_seconds() * 1000))).option("timeout", str(timeout)).load())


def samples_from_bodies(bodies: DataFrame, metric: str | None = None, on_error: str = "drop") -> DataFrame:
    """Decode bodies into one sample per point; when the bodies carry slice
    bounds ``lo``/``hi``, points outside ``(lo, hi]`` are trimmed."""
    if {"lo", "hi"} <= set(bodies.columns):
        # the bounds travel with the id, so that bodies are read (and fetched) once
        sliced = bodies.select(F.struct("response_id", "lo", "hi").alias("response_id"), "body")
        pts = R.response_samples(sliced, on_error).where("ts > response_id.lo AND ts <= response_id.hi") \
            .withColumn("response_id", F.col("response_id.response_id"))
    else:
        pts = R.response_samples(bodies.select("response_id", "body"), on_error)
    if metric is not None:
        pts = pts.where(F.col("metric") == metric)
    return pts.select("metric", "resource_type", "job", "instance", "labels", "ts", "value", "value_text",
                      "response_id")


def fetch_samples(spark: SparkSession, urls: list[str], metric: str, start: dt.datetime, end: dt.datetime,
                  slice_span: dt.timedelta = dt.timedelta(minutes=3), on_error: str = "fail") -> DataFrame:
    """Raw samples of every series of ``metric`` (a name, with label matchers if
    wanted) in ``(start, end]`` from live endpoints."""
    return samples_from_bodies(fetch_bodies(spark, urls, metric, start, end, slice_span, on_error=on_error), on_error=on_error)


def read_metric_api(spark: SparkSession, urls: list[str], metrics: list[str], at: dt.datetime,
                    span: dt.timedelta = dt.timedelta(minutes=3), slice: dt.timedelta | None = None,
                    on_error: str = "fail") -> DataFrame:
    """Raw samples of every series of each metric in ``(at - span, at]``,
    fetched by executors in parallel — one request per endpoint, metric and
    time slice (one slice covering the span unless ``slice`` is given)."""
    bodies = fetch_bodies(spark, urls, metrics, at - span, at, slice or span, on_error=on_error)
    return samples_from_bodies(bodies, on_error=on_error)
