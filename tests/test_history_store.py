"""The history merge and the current-values upsert are idempotent and
independent of how the input is split into batches."""

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from telemetra.sources import history as H
from telemetra.sources.history import merge_into_history, read_current, read_history, upsert_current
from telemetra.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.select("metric", "resource_type", "job", "instance",
                                      F.to_json(F.array_sort(F.map_entries("labels"))).alias("l"),
                                      "ts", "value", "seq").collect()))


def test_merge_is_order_free_and_idempotent(spark, scratch):
    s = read_table(spark, data_dir("odd"), "metric_samples")
    a, b = s.where(F.col("seq") % 2 == 0), s.where(F.col("seq") % 2 == 1)
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    merge_into_history(spark, s, one)
    merge_into_history(spark, b, two)
    merge_into_history(spark, a, two)
    assert _rows(read_history(spark, one)) == _rows(read_history(spark, two))
    merge_into_history(spark, s, two)
    assert _rows(read_history(spark, one)) == _rows(read_history(spark, two))
    key = ["metric", "resource_type", "job", "instance", "ts"]
    h = read_history(spark, one)
    assert h.groupBy(*key, F.to_json(F.array_sort(F.map_entries("labels")))).count().where("count > 1").count() == 0


def test_upsert_current_is_order_free(spark, scratch):
    w = read_table(spark, data_dir("odd"), "gauge_writes")
    late, early = w.where(F.col("ts") >= "2026-02-05"), w.where(F.col("ts") < "2026-02-05")
    p1, p2 = os.path.join(scratch, "c1"), os.path.join(scratch, "c2")
    upsert_current(spark, early, p1)
    upsert_current(spark, late, p1)
    upsert_current(spark, late, p2)
    upsert_current(spark, early, p2)
    cols = ["metric", "resource_type", "instance", "ts", "value", "seq"]
    a = sorted(map(repr, read_current(spark, p1).select(cols).collect()))
    b = sorted(map(repr, read_current(spark, p2).select(cols).collect()))
    assert a == b
    upsert_current(spark, w, p2)
    assert a == sorted(map(repr, read_current(spark, p2).select(cols).collect()))


def test_merge_survives_a_stop_while_partitions_are_replaced(spark, scratch, monkeypatch):
    s = read_table(spark, data_dir("odd"), "metric_samples")
    a, b = s.where(F.col("seq") % 2 == 0), s.where(F.col("seq") % 2 == 1)
    whole, stopped = os.path.join(scratch, "whole"), os.path.join(scratch, "stopped")
    merge_into_history(spark, s, whole)
    merge_into_history(spark, a, stopped)

    def lose_partitions(rows, path, partition_by):
        for r in rows.select("day").distinct().collect():
            os.rename(os.path.join(path, f"day={r.day}"), os.path.join(scratch, f"gone-{r.day}"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(H, "_overwrite", lose_partitions)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_into_history(spark, b, stopped)
    merge_into_history(spark, b, stopped)
    assert _rows(read_history(spark, whole)) == _rows(read_history(spark, stopped))


def test_merge_leaves_other_families_alone(spark, scratch):
    s = read_table(spark, data_dir("odd"), "metric_samples")
    path = os.path.join(scratch, "h")
    H.store_samples(spark, s, path)

    def files(memory):
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names
                if f.endswith(".parquet") and ("metric=MEMORY" in d) == memory}

    others, memory = files(False), files(True)
    H.store_samples(spark, s.where("metric = 'MEMORY'"), path)
    assert others and files(False) == others
    assert not files(True) & memory


def test_points_of_later_responses_win(spark, scratch):
    point = spark.sql("SELECT 'M' AS metric, 'r' AS resource_type, 'j' AS job, 'i' AS instance, "
                      "timestamp'2026-02-02 00:00:00' AS ts")
    first = point.withColumn("value", F.lit(10.0)).withColumn("response_id", F.lit("r1"))
    second = point.withColumn("value", F.lit(5.0)).withColumn("response_id", F.lit("r2"))
    for k, order in enumerate([(first, second), (second, first)]):
        path = os.path.join(scratch, str(k))
        for batch in order:
            H.store_samples(spark, batch, path)
        assert [r.value for r in read_history(spark, path).collect()] == [5.0]
