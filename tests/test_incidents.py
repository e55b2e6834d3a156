"""Incident reports, alert rules and selectors on hand-worked rows."""

import datetime as dt

import pytest

from telemetra import schemas
from telemetra.operators.selection import parse_selector
from telemetra.plans import alerts, incidents
from telemetra.plans.ingest import backfill_history_from_responses
from telemetra.sources.history import read_history
from compare import data_dir, spark_rows

T0 = dt.datetime(2026, 2, 3, 12, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def process_rows(spark, rows):
    """(seconds, name, pid, create_time, private) of one host."""
    return spark.createDataFrame([("h", at(s), name, pid, created, private) for s, name, pid, created, private in rows],
                                 "instance string, ts timestamp, name string, pid long, create_time double, private long")


def plain(t):
    return t and int((t.astimezone(dt.timezone.utc) - T0).total_seconds())


def test_growth_counts_from_an_hour_before_the_episode(spark):
    old, new = T0.timestamp() - 9999, T0.timestamp() - 100
    episodes = spark.createDataFrame([("h", at(0), at(60))], "instance string, start_ts timestamp, end_ts timestamp")
    procs = process_rows(spark, [
        (-3601, "grows", 1, old, 1), (-3600, "grows", 1, old, 100), (30, "grows", 1, old, 300), (61, "grows", 1, old, 900),
        (-90, "born since", 2, new, 50), (0, "born since", 2, new, 250), (60, "renamed", 2, new, 200),
        (-10, "gone before", 3, old, 1), (-10, "shrinks", 4, old, 9), (10, "shrinks", 4, old, 8),
        (5, "no time", 5, None, 5), (5, "unread", 6, new, None), (-3500, "twice", 7, old, 7), (20, "twice", 7, old, 100), (20, "twice", 7, old, 207)])
    found = incidents.rank_memory_growth(episodes, procs).orderBy("rank", "pid").select("rank", "pid", "name", "first_private", "last_private", "growth")
    assert [tuple(r) for r in found.collect()] == [(1, 1, "grows", 100, 300, 200), (1, 2, "renamed", 0, 200, 200), (1, 7, "twice", 7, 207, 200)]


def test_programs_come_back_until_the_next_reboot(spark):
    reboots = spark.createDataFrame([("h", at(100), at(90)), ("h", at(200), at(190)), ("h", at(300), at(210))], "instance string, ts timestamp, prev_ts timestamp")
    procs = process_rows(spark, [
        (50, "old", 1, 1.0, 0), (80, "db", 2, 1.0, 0), (80, "db", 3, None, 0), (80, "db", 3, None, 0), (80, "web", 4, 1.0, 0), (80, None, 5, None, 0), (95, "late", 6, 1.0, 0),
        (100, "db", 7, 2.0, 0), (150, "db", 7, 2.0, 0), (250, "web", 8, 3.0, 0), (86_400 * 3, "web", 9, 4.0, 0)])
    found = incidents.match_programs_across(reboots, procs).orderBy("reboot_ts", "name").collect()
    assert [(plain(r.reboot_ts), r.name, plain(r.last_ts), r.processes, plain(r.back_ts)) for r in found] == [
        (100, "db", 80, 2, 100), (100, "web", 80, 1, None), (200, "db", 150, 1, None)]


def test_a_crash_loop_needs_three_young_deaths_in_a_row(spark):
    t = T0.timestamp()
    crash = [(s, "crashy", 10 + i, t + s - 5, 1) for i, s in enumerate((0, 300, 900, 1800))]  # the last one comes 15 minutes after the third
    lives = [(s, "crashy", 99, t - 50, 1) for s in (0, 900)]  # lives on between them
    rest = [(s + 15, "steady", 1, t - 9999, 1) for s in (0, 300, 900, 1800)]  # the host's readings go on
    silent = [(5000 + 61 * i, "silent", i, t + 5000 + 61 * i, 1) for i in range(5)]  # nothing follows within a minute
    found = incidents.find_crash_loops(process_rows(spark, crash + crash + lives + rest + silent)).collect()
    assert [(r.name, r.first_start - t, r.last_start - t, r.starts, round(r.mean_life_seconds, 6)) for r in found] == [("crashy", -5, 895, 3, 5)]


def test_availability_counts_every_tick_of_every_target(spark):
    midnight = 43_200
    up = sample_rows(spark, [(midnight - 31, 1, 1), (midnight - 31, 0, 0), (midnight + 29, 0, 1), (midnight + 600, 1, 1)])
    targets = spark.createDataFrame([("j", "never"), ("j", "h"), ("j", "h")], "job string, instance string")
    found = alerts.daily_availability(up, targets).orderBy("instance", "day").collect()
    # ticks -30 and -15 before midnight; 0 and 15 up, 30 to 315 down, 600 up
    assert [(r.instance, r.day.day, r.up_ticks, r.down_ticks, r.unknown_ticks, r.availability) for r in found] == [
        ("h", 3, 2, 0, 0, 1.0), ("h", 4, 3, 20, 18, 3 / 23), ("never", 3, 0, 0, 2, None), ("never", 4, 0, 0, 41, None)]
    assert alerts.daily_availability(up.where("false"), targets).count() == 0


def sample_rows(spark, rows, metric="up"):
    return spark.createDataFrame([(metric, None, "j", "h", {}, at(s), float(v), q) for s, v, q in rows], schemas.METRIC_SAMPLES)


def test_alerts_follow_the_ticks(spark):
    rule = alerts.AlertRule("down", "up", None, "==", 0, dt.timedelta(seconds=31))
    rows = [(1, 0, 1), (16, 0, 2), (31, 1, 3), (31, 0, 4), (46, 0, 5), (62, 1, 6), (76, 0, 7), (77, 1, 8),  # down from tick 15 to 60
            (1000, 0, 9), (1000, float("nan"), 9), (2000, 0, 10)]  # silent: goes stale 5 minutes later
    found = alerts.find_alerts(sample_rows(spark, rows), [rule], at(2100)).orderBy("start_ts").collect()
    assert [(plain(r.start_ts), plain(r.fired_ts), plain(r.end_ts)) for r in found] == [(15, 60, 75), (2010, 2055, None)]
    later = alerts.find_alerts(sample_rows(spark, rows), [rule], at(2400)).orderBy("start_ts").collect()
    assert plain(later[-1].end_ts) == 2310


def test_a_series_goes_stale_on_the_first_tick_after_the_lookback(spark):
    found = alerts.staleness_markers(sample_rows(spark, [(0, 1, 1), (0, 2, 2), (315, 1, 3), (631, 1, 4), (86_400 * 2, 1, 5)]), at(86_400 * 2 + 314)).orderBy("tick").collect()
    assert [(plain(r.tick), plain(r.last_ts), plain(r.next_ts)) for r in found] == [(630, 315, 631), (945, 631, 172_800)]


def test_selectors_keep_quoted_text():
    s = parse_selector(r'up{job="a,b}",x!~"q\"\\\n", }[2h]')
    assert (s.metric, s.matchers, s.span) == ("up", (("job", "=", "a,b}"), ("x", "!~", 'q"\\\n')), dt.timedelta(hours=2))
    for wrong in ("up", "up[5]", "up{a=b}[5m]", 'up{a="1"b="2"}[5m]', 'up{a="1"[5m]', "sum(up[5m])", 'up{a="1"}[5m] > 3'):
        with pytest.raises(ValueError):
            parse_selector(wrong)


def test_backfill_can_run_again(spark, scratch):
    path = f"{scratch}/history"
    first = spark_rows(backfill_history_from_responses(spark, data_dir("sf0.001"), path))
    again = spark_rows(backfill_history_from_responses(spark, data_dir("sf0.001"), path))
    assert sorted(map(repr, first)) == sorted(map(repr, again)) and {r[-1] for r in first} == {"stored", "response"}
    assert read_history(spark, path).count() == len(first)


def host_memory(spark, levels, start=0):
    """Readings every 15 seconds, made up for the test."""
    return spark.createDataFrame([("h", at(start + 15 * i), i, 0, float(v)) for i, v in enumerate(levels)],
                                 "instance string, ts timestamp, seq long, bytes_sent long, used_memory_percent double")
