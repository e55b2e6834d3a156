"""Every query against DuckDB SQL that states what it returns, on the small
scale and on the odd tables (nulls, repeated rows, repeated keys)."""

import importlib

import pytest

from compare import data_dir, diff, duck

CASES = [
    ("responses", "resource_history_from_responses", "RESOURCE_HISTORY_FROM_RESPONSES_SQL"),
    ("responses", "resource_history_raw_text", "RESOURCE_HISTORY_RAW_TEXT_SQL"),
    ("responses", "index_by_resource", "INDEX_BY_RESOURCE_SQL"),
    ("responses", "response_error_report", "RESPONSE_ERROR_REPORT_SQL"),
    ("responses", "fetch_metric_range", "FETCH_METRIC_RANGE_SQL"),
    ("history", "resource_history_from_store", "RESOURCE_HISTORY_FROM_STORE_SQL"),
    ("history", "all_resource_histories", "ALL_RESOURCE_HISTORIES_SQL"),
    ("history", "resource_history_preview", "RESOURCE_HISTORY_PREVIEW_SQL"),
    ("history", "select_metric_range", "SELECT_METRIC_RANGE_SQL"),
    ("history", "match_labels", "MATCH_LABELS_SQL"),
    ("history", "extract_label", "EXTRACT_LABEL_SQL"),
    ("history", "latest_gauge_values", "LATEST_GAUGE_VALUES_SQL"),
    ("history", "assemble_series_range", "ASSEMBLE_SERIES_RANGE_SQL"),
    ("history", "instant_values_at", "INSTANT_VALUES_AT_SQL"),
    ("history", "label_values", "LABEL_VALUES_SQL"),
    ("history", "series_listing", "SERIES_LISTING_SQL"),
    ("history", "stale_series", "STALE_SERIES_SQL"),
    ("history", "series_cardinality", "SERIES_CARDINALITY_SQL"),
    ("history", "catalog_coverage", "CATALOG_COVERAGE_SQL"),
    ("history", "resource_across_instances", "RESOURCE_ACROSS_INSTANCES_SQL"),
    ("history", "downsample_5m", "DOWNSAMPLE_5M_SQL"),
    ("history", "target_health", "TARGET_HEALTH_SQL"),
    ("history", "counter_rates_from_history", "COUNTER_RATES_FROM_HISTORY_SQL"),
    ("hosts", "hosts_daily_summary", "HOSTS_DAILY_SUMMARY_SQL"),
    ("hosts", "fleet_minute_rollup", "FLEET_MINUTE_ROLLUP_SQL"),
    ("hosts", "host_cpu_hourly_stats", "HOST_CPU_HOURLY_STATS_SQL"),
    ("hosts", "host_cpu_percentiles", "HOST_CPU_PERCENTILES_SQL"),
    ("hosts", "scrape_interval_stats", "SCRAPE_INTERVAL_STATS_SQL"),
    ("hosts", "network_throughput_rates", "NETWORK_THROUGHPUT_RATES_SQL"),
    ("hosts", "disk_io_hourly_rates", "DISK_IO_HOURLY_RATES_SQL"),
    ("hosts", "counter_resets", "COUNTER_RESETS_SQL"),
    ("hosts", "collector_runs", "COLLECTOR_RUNS_SQL"),
    ("hosts", "host_uptime_from_counters", "HOST_UPTIME_FROM_COUNTERS_SQL"),
    ("hosts", "collection_gaps", "COLLECTION_GAPS_SQL"),
    ("hosts", "memory_pressure_episodes", "MEMORY_PRESSURE_EPISODES_SQL"),
    ("hosts", "cpu_zscore_anomalies", "CPU_ZSCORE_ANOMALIES_SQL"),
    ("hosts", "cpu_ewma", "CPU_EWMA_SQL"),
    ("hosts", "disk_full_forecast", "DISK_FULL_FORECAST_SQL"),
    ("hosts", "memory_percent_check", "MEMORY_PERCENT_CHECK_SQL"),
    ("hosts", "validate_host_readings", "VALIDATE_HOST_READINGS_SQL"),
    ("processes", "vanished_process_report", "VANISHED_PROCESS_REPORT_SQL"),
    ("processes", "clean_partial_process_reads", "CLEAN_PARTIAL_PROCESS_READS_SQL"),
    ("processes", "process_series_labels", "PROCESS_SERIES_LABELS_SQL"),
    ("processes", "process_label_parts", "PROCESS_LABEL_PARTS_SQL"),
    ("processes", "top_processes_by_private_memory", "TOP_PROCESSES_BY_PRIVATE_MEMORY_SQL"),
    ("processes", "fleet_top_process_names", "FLEET_TOP_PROCESS_NAMES_SQL"),
    ("processes", "process_lifetimes", "PROCESS_LIFETIMES_SQL"),
    ("processes", "process_memory_by_name_daily", "PROCESS_MEMORY_BY_NAME_DAILY_SQL"),
    ("processes", "pid_reuse", "PID_REUSE_SQL"),
    ("processes", "memory_growth_suspects", "MEMORY_GROWTH_SUSPECTS_SQL"),
    ("processes", "process_memory_share_of_host", "PROCESS_MEMORY_SHARE_OF_HOST_SQL"),
    ("processes", "host_process_memory_reconciliation", "HOST_PROCESS_MEMORY_RECONCILIATION_SQL"),
    ("processes", "process_churn_hourly", "PROCESS_CHURN_HOURLY_SQL"),
    ("processes", "validate_process_readings", "VALIDATE_PROCESS_READINGS_SQL"),
    ("exposition", "parse_exposition", "PARSE_EXPOSITION_SQL"),
    ("exposition", "exposition_line_errors", "EXPOSITION_LINE_ERRORS_SQL"),
    ("exposition", "samples_per_scrape", "SAMPLES_PER_SCRAPE_SQL"),
    ("ingest", "ingest_host_readings", "INGEST_HOST_READINGS_SQL"),
    ("ingest", "ingest_process_readings", "INGEST_PROCESS_READINGS_SQL"),
    ("ingest", "ingest_exposition_scrapes", "INGEST_EXPOSITION_SCRAPES_SQL"),
    ("ingest", "ingest_query_responses", "INGEST_QUERY_RESPONSES_SQL"),
    ("ingest", "merge_samples_history", "MERGE_SAMPLES_HISTORY_SQL"),
    ("gauges", "gauge_write_ties", "GAUGE_WRITE_TIES_SQL"),
    ("gauges", "upsert_current_gauges", "UPSERT_CURRENT_GAUGES_SQL"),
    ("gauges", "scrape_ticks_asof", "SCRAPE_TICKS_ASOF_SQL"),
    ("incidents", "memory_pressure_culprits", "MEMORY_PRESSURE_CULPRITS_SQL"),
    ("incidents", "program_recovery_after_reboots", "PROGRAM_RECOVERY_AFTER_REBOOTS_SQL"),
    ("alerts", "backtest_alert_rules", "BACKTEST_ALERT_RULES_SQL"),
    ("alerts", "scrape_staleness_markers", "SCRAPE_STALENESS_MARKERS_SQL"),
    ("history", "host_readings_from_history", "HOST_READINGS_FROM_HISTORY_SQL"),
    ("history", "run_range_selectors", "RUN_RANGE_SELECTORS_SQL"),
    ("ingest", "collect_all_families", "COLLECT_ALL_FAMILIES_SQL"),
    ("ingest", "backfill_history_from_responses", "BACKFILL_HISTORY_FROM_RESPONSES_SQL"),
    ("alerts", "target_availability_daily", "TARGET_AVAILABILITY_DAILY_SQL"),
    ("hosts", "host_fault_signs_daily", "HOST_FAULT_SIGNS_DAILY_SQL"),
    ("history", "process_readings_from_history", "PROCESS_READINGS_FROM_HISTORY_SQL"),
    ("incidents", "crash_loops", "CRASH_LOOPS_SQL"),
    ("quality", "duplicate_rows_report", "DUPLICATE_ROWS_REPORT_SQL"),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,func,sql", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, dataset, module, func, sql):
    mod = importlib.import_module(f"telemetra.plans.{module}")
    folder = data_dir(dataset)
    problem = diff(getattr(mod, func)(spark, folder), duck(folder), getattr(mod, sql))
    assert problem is None, problem
