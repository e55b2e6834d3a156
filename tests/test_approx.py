"""Approximate queries against their stated error bounds."""

import math

from pyspark.sql import functions as F

from compare import data_dir, duck
from telemetra.plans import history, hosts, processes


def test_approx_cpu_percentiles_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {(r.instance, str(r.day)): r for r in hosts.approx_cpu_percentiles(spark, folder).collect()}
    con = duck(folder)
    vals = con.execute("SELECT instance, (ts AT TIME ZONE 'UTC')::DATE::VARCHAR, list(used_CPU_percent) "
                       "FROM (SELECT DISTINCT * FROM host_readings) GROUP BY ALL").fetchall()
    assert len(vals) == len(got)
    for inst, day, xs in vals:
        r = got[(inst, day)]
        assert r.readings == len(xs)
        for p, v in ((50, r.p50), (95, r.p95), (99, r.p99)):
            le = sum(1 for x in xs if x <= v) / len(xs)
            lt = sum(1 for x in xs if x < v) / len(xs)
            assert le >= p / 100 - 0.01 and lt <= p / 100 + 0.01


def _within(est, exact):
    return abs(est - exact) <= 0.1 * exact


def test_approx_distinct_processes(spark):
    folder = data_dir("sf0.01")
    got = {(r.instance, str(r.day)): r.processes_estimate for r in processes.approx_distinct_processes(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT instance, (ts AT TIME ZONE 'UTC')::DATE::VARCHAR, count(DISTINCT (pid, create_time)) "
        "FROM process_readings WHERE create_time IS NOT NULL GROUP BY ALL").fetchall()
    assert len(exact) == len(got)
    assert all(_within(got[(i, d)], n) for i, d, n in exact)


def test_approx_series_cardinality(spark):
    folder = data_dir("sf0.01")
    got = {r.metric: r.series_estimate for r in history.approx_series_cardinality(spark, folder).collect()}
    con = duck(folder)
    exact = con.execute("SELECT metric, count(*) FROM (SELECT DISTINCT metric, resource_type, job, instance, "
                        "list_sort(map_entries(labels)) FROM metric_samples) GROUP BY metric").fetchall()
    assert {m for m, _ in exact} == set(got)
    assert all(_within(got[m], n) for m, n in exact)
    assert not math.isnan(sum(got.values()))
