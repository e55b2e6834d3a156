"""Exact readings of texts, keys and recurrences that shortcuts would get wrong."""

import os

import pytest
from telemetra.functions.values import sample_value
from telemetra.operators.selection import match_labels
from telemetra.operators.series import resource_frame
from telemetra.plans import history, hosts
from telemetra.sources.responses import parse_bodies


def test_bodies_are_one_complete_json_value(spark):
    good = '{"status":"success","data":{"result":[{"metric":{"a":"b"},"values":[[1,"2"]]}]}}'
    bodies = {"good": good, "joined": good + good, "list": good + "," + good, "closed": good + "}", "cut": good[:-1], "none": "",
              "text": '"text"', "number": "12", "failed": '{"status":"error","error":"x"}'}
    reasons = {r.response_id: r.reason for r in parse_bodies(spark.createDataFrame(list(bodies.items()), "response_id string, body string")).collect()}
    bad = {k: "invalid_json" for k in ("joined", "list", "closed", "cut", "none")}
    assert reasons == {"good": None, "text": "status_error", "number": "status_error", "failed": "status_error"} | bad


def test_values_have_the_form_of_numbers(spark):
    texts = ["1d", "0x1p3", "1.5e3", "-.5", "+Inf", " 1", "1f", "7"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(sample_value("t")).collect()]
    assert got == [None, None, 1500.0, -0.5, float("inf"), None, None, 7.0]


def test_history_without_job_is_found(spark):
    rows = spark.sql("select 'M' metric, 'r' resource_type, cast(null as string) job, 'i' instance, map('a','b') labels, "
                     "timestamp_seconds(id) ts, cast(id as double) value, id seq from range(3)")
    assert [r["values"] for r in resource_frame(rows).orderBy("time").collect()] == [0.0, 1.0, 2.0]


def test_unknown_metric_has_no_values(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert history.instant_values_at(spark, folder, metric="no such metric").count() == 0


@pytest.mark.parametrize("alpha", [0.01, 0.2, 0.9])
def test_ewma_is_the_plain_recurrence(spark, alpha):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    last = {}
    for r in hosts.cpu_ewma(spark, folder, alpha).orderBy("instance", "ts").collect():
        s = last[r.instance] = alpha * r.cpu + (1 - alpha) * last.get(r.instance, r.cpu)
        assert r.ewma == pytest.approx(s, rel=1e-9, abs=1e-9)
