"""Declared schemas and the collector's published naming.

Every table is read with an explicit schema; nothing is inferred. The
family/field tables below are the names the collector publishes and must match
exactly, so they are written out plainly in the collector's order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Host reading fields in collector order, with the gauge family each is
# published under (the field name is the series' resource_type).
HOST_FIELD_FAMILIES = [
    ("bytes_sent", "NETWORK_bytes"),
    ("bytes_recv", "NETWORK_bytes"),
    ("packets_sent", "NETWORK_packets"),
    ("packets_recv", "NETWORK_packets"),
    ("errors_sent", "NETWORK_errors"),
    ("errors_recv", "NETWORK_errors"),
    ("drop_in", "NETWORK_drops"),
    ("drop_out", "NETWORK_drops"),
    ("total_memory", "MEMORY"),
    ("available_memory", "MEMORY"),
    ("used_memory", "MEMORY"),
    ("free_memory", "MEMORY"),
    ("disk_total", "DISK_usage"),
    ("disk_used", "DISK_usage"),
    ("disk_free", "DISK_usage"),
    ("read_count", "DISK_RW_count"),
    ("write_count", "DISK_RW_count"),
    ("read_bytes", "DISK_RW_bytes"),
    ("write_bytes", "DISK_RW_bytes"),
    ("read_time", "DISK_RW_time"),
    ("write_time", "DISK_RW_time"),
    ("used_CPU_percent", "SYSTEM_percent"),
    ("used_disk_percent", "SYSTEM_percent"),
    ("used_memory_percent", "SYSTEM_percent"),
]
HOST_FIELDS = [f for f, _ in HOST_FIELD_FAMILIES]
HOST_PERCENT_FIELDS = ["used_CPU_percent", "used_disk_percent", "used_memory_percent"]
HOST_COUNT_FIELDS = [f for f in HOST_FIELDS if f not in HOST_PERCENT_FIELDS]
NETWORK_FIELDS = HOST_FIELDS[0:8]
MEMORY_FIELDS = HOST_FIELDS[8:12]
DISK_USAGE_FIELDS = HOST_FIELDS[12:15]
DISK_IO_FIELDS = HOST_FIELDS[15:21]

# Process memory fields in the order the collector reads them. The series
# label ends in "_<field>", except private, whose suffix has a space: "_ private".
PROCESS_FIELDS = [
    "rss", "vms", "num_page_faults", "peak_wset", "wset", "peak_paged_pool",
    "paged_pool", "peak_nonpaged_pool", "nonpaged_pool", "pagefile",
    "peak_pagefile", "private",
]
PROCESS_FAMILY_PREFIX = "ProcessesMemory_"
PRIVATE_SUFFIX = "_ private"


def process_suffix(field: str) -> str:
    """Label suffix of a process memory field."""
    return PRIVATE_SUFFIX if field == "private" else "_" + field


LABELS = T.MapType(T.StringType(), T.StringType(), True)

METRIC_CATALOG = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("help", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("label_names", T.ArrayType(T.StringType())),
])

SCRAPE_TARGETS = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("scheme", T.StringType()),
    T.StructField("metrics_path", T.StringType()),
])

HOST_READINGS = T.StructType(
    [T.StructField("instance", T.StringType()),
     T.StructField("ts", T.TimestampType()),
     T.StructField("seq", T.LongType())]
    + [T.StructField(f, T.LongType()) for f in HOST_COUNT_FIELDS]
    + [T.StructField(f, T.DoubleType()) for f in HOST_PERCENT_FIELDS]
)

PROCESS_READINGS = T.StructType(
    [T.StructField("instance", T.StringType()),
     T.StructField("ts", T.TimestampType()),
     T.StructField("seq", T.LongType()),
     T.StructField("name", T.StringType()),
     T.StructField("pid", T.LongType()),
     T.StructField("create_time", T.DoubleType())]
    + [T.StructField(f, T.LongType()) for f in PROCESS_FIELDS]
)

GAUGE_WRITES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("labels", LABELS),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

EXPOSITION_SCRAPES = T.StructType([
    T.StructField("instance", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

QUERY_RESPONSES = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

POINT = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("value_text", T.StringType()),
])

TABLES = {
    "metric_catalog": METRIC_CATALOG,
    "scrape_targets": SCRAPE_TARGETS,
    "host_readings": HOST_READINGS,
    "process_readings": PROCESS_READINGS,
    "gauge_writes": GAUGE_WRITES,
    "metric_samples": METRIC_SAMPLES,
    "exposition_scrapes": EXPOSITION_SCRAPES,
    "query_responses": QUERY_RESPONSES,
}

SERIES_KEY = ["metric", "resource_type", "job", "instance", "labels"]
GAUGE_KEY = ["metric", "resource_type", "instance"]
