"""Data-quality reports over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.labels import label_entries
from telemetra.sources.tables import read_table

RAW_TABLES = ["scrape_targets", "host_readings", "process_readings", "gauge_writes", "metric_samples",
              "exposition_scrapes"]


def duplicate_counts(df: DataFrame, name: str) -> DataFrame:
    """rows, distinct rows (null = null, NaN = NaN, maps as sets) and extra copies.

    One aggregation: group by the whole row and sum the group sizes, so the
    total and the distinct count come from the same pass."""
    cols = [label_entries(f.name).alias(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name)
            for f in df.schema.fields]
    groups = df.select(*cols).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")) \
        .select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                "distinct_rows", (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("extra_copies"))


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries per raw table."""
    parts = [duplicate_counts(read_table(spark, tables_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {t})) AS extra_copies"
    for t, cols in [("scrape_targets", "*"), ("host_readings", "*"), ("process_readings", "*"),
                    ("gauge_writes", "*"),
                    ("metric_samples", "metric, resource_type, job, instance, list_sort(map_entries(labels)), ts, "
                                       "value, seq"),
                    ("exposition_scrapes", "*")])
