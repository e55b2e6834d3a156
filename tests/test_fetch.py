"""The sliced range fetch: one partition per endpoint and slice, samples
trimmed to each slice so adjacent slices never repeat a sample. The captured
bodies below are made up for the test and served from files."""

import datetime as dt
import json
import os
import urllib.parse

import pytest

from telemetra.sources import query_api as Q

UTC = dt.timezone.utc


def test_slices_trim_shared_edges(spark, scratch):
    start = dt.datetime(2026, 2, 2, tzinfo=UTC)
    start_ms = int(start.timestamp() * 1000)
    for k in range(3):
        hi = start_ms + (k + 1) * 180_000
        pts = [[(hi - 180_000 + i * 15_000) / 1000, str(k * 100 + i)] for i in range(13)]
        body = {"status": "success", "data": {"resultType": "matrix", "result": [
            {"metric": {"__name__": "M", "instance": "a", "resource_type": "r"}, "values": pts}]}}
        with open(os.path.join(scratch, f"M_{hi}.json"), "w") as fh:
            json.dump(body, fh)
    bodies = Q.fetch_bodies(spark, ["file://" + scratch], "M", start, start + dt.timedelta(minutes=9))
    assert bodies.rdd.getNumPartitions() == 3
    s = Q.samples_from_bodies(bodies, "M")
    ts = [r.ts for r in s.collect()]
    assert len(ts) == 36 == len(set(ts))
    assert min(ts) == dt.datetime(2026, 2, 2, 0, 0, 15)


def test_failed_slices_fail_the_job_unless_dropped(spark, scratch):
    at = dt.datetime(2026, 2, 2, 0, 6, tzinfo=UTC)
    selector = 'M{a="x",b="y"}'
    name = urllib.parse.quote(selector, safe="")
    body = {"status": "success", "data": {"resultType": "matrix", "result": [
        {"metric": {"__name__": "M", "a": "x", "b": "y"}, "values": [[at.timestamp(), "1"]]}]}}
    with open(os.path.join(scratch, f"{name}_{int(at.timestamp() * 1000)}.json"), "w") as fh:
        json.dump(body, fh)

    def read(span, **options):
        return Q.read_metric_api(spark, ["file://" + scratch], [selector], at, span, dt.timedelta(minutes=3), **options)

    whole = read(dt.timedelta(minutes=3))
    assert [r.value for r in whole.collect()] == [1.0]
    assert whole._jdf.queryExecution().executedPlan().toString().count("BatchScan") == 1  # each slice is requested once
    with pytest.raises(Exception, match="No such file"):
        read(dt.timedelta(minutes=6)).collect()
    assert read(dt.timedelta(minutes=6), on_error="drop").count() == 1


def test_error_answers_fail_the_job(spark, scratch):
    at = dt.datetime(2026, 2, 2, tzinfo=UTC)
    with open(os.path.join(scratch, f"M_{int(at.timestamp() * 1000)}.json"), "w") as fh:
        fh.write('{"status": "error", "error": "too many samples"}')
    with pytest.raises(Exception, match="status_error"):
        Q.read_metric_api(spark, ["file://" + scratch], ["M"], at).collect()
