"""Work on process readings stays small: rows are narrowed, filtered or spread
before tasks hold or shuffle them."""

import datetime as dt
import os

import pytest

from telemetra import schemas
from telemetra.plans import ingest, processes
from telemetra.sources import history


@pytest.fixture()
def folder(spark, scratch):
    """Made-up readings: two processes in 20 cycles, each delivered twice; one vanishes while it is read."""
    start = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)
    full = [1000] * 12
    rows = [("h", start + dt.timedelta(seconds=15 * i), i, name, pid, 1.0, *fields) for i in range(20)
            for name, pid, fields in (("a.exe", 10, full), ("b.exe", 11, full[:3] + [None] * 9 if i == 7 else full))]
    spark.createDataFrame(rows * 2, schemas.PROCESS_READINGS).write.parquet(f"{scratch}/process_readings.parquet")
    host = {"instance": "h", "ts": start, "seq": 0, "total_memory": 4000}
    spark.createDataFrame([tuple(host.get(f) for f in schemas.HOST_READINGS.names)], schemas.HOST_READINGS).write.parquet(f"{scratch}/host_readings.parquet")
    return scratch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_vanished_report_compares_no_whole_readings(spark, folder):
    df = processes.vanished_process_report(spark, folder)
    assert sorted((r.ts.minute * 60 + r.ts.second, r.vanished, r.pids) for r in df.collect()) == [
        (15 * i, int(i == 7), [11] if i == 7 else []) for i in range(20)]
    assert not any("rss" in line for line in plan(df).splitlines() if "Aggregate" in line or "Exchange" in line)


def test_validation_stores_only_readings_with_an_issue(spark, folder):
    df = processes.validate_process_readings(spark, folder)
    assert [(r.pid, r.issue) for r in df.collect()] == [(11, "partial")]
    assert spark.read.parquet(*df.inputFiles()).count() == 1


def test_memory_share_spreads_readings_before_comparing_them(spark, folder):
    df = processes.process_memory_share_of_host(spark, folder)
    assert sorted((r.pid, r.share) for r in df.collect()) == [(10, 0.25), (11, 0.25)]
    lines = plan(processes.distinct_rows_clustered(processes.procs_of(spark, folder), ["instance", "ts"])).splitlines()
    first_exchange = max(i for i, line in enumerate(lines) if "Exchange" in line)
    assert not any("Aggregate" in line for line in lines[first_exchange:])


def test_process_samples_are_stored_without_a_shuffle(spark, folder, monkeypatch):
    monkeypatch.setattr(history, "_spread", lambda *_: pytest.fail("samples were shuffled"))
    path = os.path.join(folder, "history")
    samples = ingest.ingest_process_readings(spark, folder, history_path=path)
    assert samples.count() == history.read_history(spark, path).count() == 40 * 12 - 9
