"""Hand-worked cases for the edges: response decoding, labels, vanished
processes, range edges, as-of ticks, exposition text and host samples.
All inputs are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from telemetra.functions.labels import parse_process_label, process_label
from telemetra.functions.values import memory_percent
from telemetra.operators import selection as S
from telemetra.operators import series as SR
from telemetra.operators.joins import scrape_asof
from telemetra.operators.snapshots import all_samples, host_samples, process_memory_samples, vanished_counts
from telemetra import schemas
from telemetra.sources import responses as R

UTC = dt.timezone.utc

BODY = {"status": "success", "data": {"resultType": "matrix", "result": [
    {"metric": {"__name__": "MEMORY", "job": "hosts", "instance": "b", "resource_type": "used_memory"},
     "values": [[1700000000.123, "10"], [1700000015.123, "11"]]},
    {"metric": {"__name__": "MEMORY", "job": "hosts", "instance": "a", "resource_type": "free_memory"},
     "values": [[1700000000, "NaN"], [1700000015.5, "+Inf"], [1700000030, "1e+09"]]},
    {"metric": {"__name__": "MEMORY", "job": "hosts", "instance": "a", "resource_type": "used_memory"},
     "values": [[1700000001, "20"]]},
    {"metric": {"__name__": "MEMORY", "job": "hosts", "instance": "a", "zone": "z1"},
     "values": [[1700000002, "1"]]},
]}}


def bodies(spark, *pairs):
    return spark.createDataFrame(list(pairs), schemas.QUERY_RESPONSES)


def test_decode_and_index(spark):
    b = bodies(spark, ("r1", json.dumps(BODY)))
    series = R.decode_query_response(b)
    assert series.count() == 4
    assert series.select(F.explode("points")).count() == 7
    idx = R.index_by_resource(b).collect()
    assert sorted((r.resource_type, r.series_pos) for r in idx) == [("free_memory", 1), ("used_memory", 2)]
    first = series.where("series_pos = 0").select(F.col("points")[0]["ts"].alias("ts")).first().ts
    assert first == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)


def test_resource_frame_position_decides(spark):
    b = bodies(spark, ("r1", json.dumps(BODY)))
    rows = R.resource_frame_from_bodies(b, "MEMORY", "used_memory").collect()
    assert [(r.time, r["values"]) for r in rows] == [(1700000001.0, 20.0)]
    free = R.resource_frame_from_bodies(b, "MEMORY", "free_memory").orderBy("time").collect()
    v = [r["values"] for r in free]
    assert v[0] != v[0] and v[1] == float("inf") and v[2] == 1e9
    raw = R.resource_frame_from_bodies(b, "MEMORY", "free_memory", raw=True).orderBy("time").collect()
    assert [r["values"] for r in raw] == ["NaN", "+Inf", "1e+09"]
    assert R.resource_frame_from_bodies(b, "MEMORY", "nope").count() == 0


def test_bad_bodies_are_quarantined(spark):
    b = bodies(spark, ("ok", json.dumps(BODY)), ("err", '{"status": "error", "error": "bad query"}'),
               ("cut", json.dumps(BODY)[:40]), ("empty", '{"status":"success","data":{"result":[]}}'))
    probs = {r.response_id: (r.reason, r.error) for r in R.response_problems(b).collect()}
    assert probs == {"err": ("status_error", "bad query"), "cut": ("invalid_json", None),
                     "empty": ("empty_result", None)}
    assert R.decode_query_response(b).select("response_id").distinct().collect()[0].response_id == "ok"


def test_matchers_on_decoded_series(spark):
    b = bodies(spark, ("r1", json.dumps(BODY)))
    s = R.decode_query_response(b)
    assert S.match_labels(s, [("zone", "!=", "z1")]).count() == 3
    assert S.match_labels(s, [("resource_type", "=~", "used")]).count() == 0
    assert S.match_labels(s, [("resource_type", "=~", "used.*")]).count() == 2


def test_process_labels_round_trip(spark):
    rows = [("tile_renderer.exe", 4120, 1770000000.0, "private",
             "tile_renderer.exe_4120_1770000000.0_ private"),
            ("my_app_7", 42, 1700000000.25, "peak_paged_pool", "my_app_7_42_1700000000.25_peak_paged_pool"),
            ("my_app_7", 42, 1700000900.0, "peak_paged_pool", "my_app_7_42_1700000900.0_peak_paged_pool"),
            ("Idle Process", 0, 0.0, "rss", "Idle Process_0_0.0_rss"),
            ("Служба.exe", 7, 1700000000.123456, "vms", "Служба.exe_7_1700000000.123456_vms")]
    for name, pid, ct, field, label in rows:
        df = spark.createDataFrame([(name, pid, ct)], "name string, pid long, ct double")
        got = df.select(process_label("name", "pid", "ct", field).alias("l")).first().l
        assert got == label
        p = df.select(parse_process_label(F.lit(label)).alias("p")).first().p
        assert (p.name, p.pid, p.create_time, p.field) == (name, pid, ct, field)
    assert spark.range(1).select(parse_process_label(F.lit("bytes_sent")).alias("p")).first().p.name is None


def _procs(spark):
    t = dt.datetime(2026, 2, 3, tzinfo=UTC)
    full = [1000 + i for i in range(12)]
    rows = [
        ("h", t, 1, "a.exe", 10, 1.0, *full),
        ("h", t, 1, "b.exe", 11, 2.0, *full[:3], *[None] * 9),
        ("h", t, 1, None, 12, None, *[None] * 12),
        ("h", t, 1, "d.exe", 13, 3.0, full[0], None, *full[2:]),
        ("h", t + dt.timedelta(seconds=15), 2, "a.exe", 10, 1.0, *full),
    ]
    return spark.createDataFrame(rows, schemas.PROCESS_READINGS)


def test_vanished_processes_and_partial_reads(spark):
    procs = _procs(spark)
    samples = process_memory_samples(procs)
    per_pid = {r.pid: r.n for r in samples.withColumn("pid", F.regexp_extract("resource_type", r"_(\d+)_", 1))
               .groupBy("pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_pid == {"10": 24, "11": 3, "13": 1}
    v = {r.ts.second: (r.vanished, list(r.pids)) for r in vanished_counts(procs).collect()}
    assert v == {0: (3, [11, 12, 13]), 15: (0, [])}


def test_range_edges_and_preview(spark):
    base = dt.datetime(2026, 2, 3, tzinfo=UTC)
    rows = [("M", "r", "j", "i", {}, base + dt.timedelta(seconds=15 * k), float(k), k) for k in range(25)]
    df = spark.createDataFrame(rows, schemas.METRIC_SAMPLES)
    at = base + dt.timedelta(seconds=300)
    assert S.select_range(df, at).count() == 12
    assert S.select_range(df, at, closed="both").count() == 13
    prev = SR.preview(SR.resource_frame(df), 20).collect()
    assert len(prev) == 20 and prev[-1].time == base.timestamp() + 285


def test_asof_ticks(spark):
    base = dt.datetime(2026, 2, 3, tzinfo=UTC)
    w = [("M", "r", "i", base + dt.timedelta(seconds=s), float(v), q)
         for s, q, v in [(1, 0, 1), (15, 1, 2), (16, 2, 3), (16, 3, 4), (61, 4, 5)]]
    df = spark.createDataFrame(w, schemas.GAUGE_WRITES)
    end = base + dt.timedelta(seconds=75)

    def ticks(max_age):
        out = scrape_asof(df, base, end, max_age=max_age).collect()
        return {int((r.tick - base.replace(tzinfo=None)).total_seconds()): r.value for r in out}

    assert ticks(None) == {15: 2.0, 30: 4.0, 45: 4.0, 60: 4.0, 75: 5.0}
    assert ticks(dt.timedelta(seconds=15)) == {15: 2.0, 30: 4.0, 75: 5.0}
    assert SR.latest_value(df.withColumn("job", F.lit("j")).withColumn("labels", F.create_map())).first().value == 5.0


def test_scrape_asof_makes_ticks_in_order_of_time(spark):
    """Series silent for days: a task goes through them together, hour by hour,
    and each write still covers every tick up to the next one."""
    t0 = dt.datetime(2026, 2, 3, tzinfo=UTC)
    days = [0, 2, 2, 3]
    rows = [("M", "r", f"h{i}", t0 + dt.timedelta(days=d), float(n), n) for i in range(3) for n, d in enumerate(days)]
    df = spark.createDataFrame(rows, schemas.GAUGE_WRITES)
    out = scrape_asof(df, None, t0 + dt.timedelta(days=4), partitions=1).collect()
    seconds = [int((r.tick - t0.replace(tzinfo=None)).total_seconds()) for r in out]
    assert sorted((r.instance, s, r.value) for r, s in zip(out, seconds)) == [
        (f"h{i}", s, 0.0 if s < 2 * 86400 else 2.0 if s < 3 * 86400 else 3.0)
        for i in range(3) for s in range(0, 4 * 86400 + 1, 15)]
    hours = [s // 3600 for s in seconds]
    assert hours == sorted(hours)


EXPOSITION = "\n".join([
    "# HELP MEMORY Hold current system resource usage",
    "# TYPE MEMORY gauge",
    'MEMORY{resource_type="total_memory"} 1.6e+10',
    "# TYPE PIDMemory gauge",
    "",
    'ProcessesMemory_private{resource_type="a.exe_1_2.0_ private"} 4096.0',
    'odd{resource_type="a\\"b},\\\\n",zone="z1"} NaN 1700000000000',
    "bare 3",
    "cut{resource_type=\"x",
]) + "\n"


def test_host_snapshot(spark):
    t = dt.datetime(2026, 2, 3, tzinfo=UTC)
    vals = list(range(1, 22)) + [22.0, 23.0, 24.0]
    hosts = spark.createDataFrame([("h", t, 0, *vals)], schemas.HOST_READINGS)
    s = {r.resource_type: (r.metric, r.value) for r in host_samples(hosts).collect()}
    assert len(s) == 24
    for i, (field, family) in enumerate(schemas.HOST_FIELD_FAMILIES, start=1):
        assert s[field] == (family, float(i))
    assert all_samples(hosts, _procs(spark).where("ts = '2026-02-03 00:00:00'")).count() == 24 + 16
    mp = spark.createDataFrame([(16, 4), (0, 0)], "t long, a long").select(memory_percent("t", "a").alias("m"))
    assert [r.m for r in mp.collect()] == [75.0, None]
