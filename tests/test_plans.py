"""Physical plans: filters and projections reach the Parquet scan, small
sides are broadcast, and batch transforms stay inside the JVM."""

import datetime as dt

from compare import data_dir
from telemetra.plans import history, hosts, processes, responses
from telemetra.sources.tables import read_table
from telemetra.operators.joins import attach_target_labels
from telemetra.operators.snapshots import host_samples


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_and_time_filters_are_pushed(spark):
    at = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)
    df = history.select_metric_range(spark, data_dir("sf0.001"), "MEMORY", at, dt.timedelta(hours=1))
    p = plan(df)
    assert "PushedFilters" in p and "EqualTo(metric,MEMORY)" in p and "LessThanOrEqual(ts" in p


def test_projection_prunes_columns(spark):
    df = hosts.network_throughput_rates(spark, data_dir("sf0.001"))
    schemas = [part.split("\n")[0] for part in plan(df).split("ReadSchema")[1:]]
    assert schemas and all("used_memory_percent" not in r and "disk_total" not in r for r in schemas)


def test_targets_are_broadcast(spark):
    folder = data_dir("sf0.001")
    df = attach_target_labels(host_samples(read_table(spark, folder, "host_readings")),
                              read_table(spark, folder, "scrape_targets"))
    assert "BroadcastHashJoin" in plan(df) or "BroadcastExchange" in plan(df)


def test_batch_queries_use_no_python_udfs(spark):
    folder = data_dir("sf0.001")
    for df in [responses.resource_history_raw_text(spark, folder), hosts.cpu_ewma(spark, folder),
               hosts.collector_runs(spark, folder), processes.fleet_top_process_names(spark, folder),
               history.downsample_5m(spark, folder)]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_latest_value_is_a_partial_aggregate(spark):
    p = plan(history.latest_gauge_values(spark, data_dir("sf0.001")))
    assert "partial_max" in p and "Window" not in p


def test_tick_generation_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from telemetra.plans import gauges
    df = gauges.scrape_ticks_asof(spark, data_dir("sf0.001"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert df.rdd.getNumPartitions() == n
    sizes = [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 0.9 * sum(sizes)


def test_process_ingest_shares_one_cycle_partitioning(spark):
    from telemetra.operators.rows import distinct_rows_clustered
    from telemetra.operators.snapshots import process_history_samples, vanished_counts
    spark.catalog.clearCache()  # earlier tests may have cached the same readings
    procs = distinct_rows_clustered(read_table(spark, data_dir("sf0.001"), "process_readings"), ["instance", "ts"])
    for df in (process_history_samples(procs), vanished_counts(procs)):
        df.write.format("noop").mode("overwrite").save()
        # the de-duplication (partial aggregate first) and one repartition by
        # (instance, ts); the per-cycle work adds no exchange of its own
        assert plan(df).count("Exchange") == 2
