"""Reading the raw tables of a telemetry folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra import schemas
from telemetra.session import ensure_utc


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; filters and projections applied
    later are pushed into the Parquet scan by Catalyst."""
    ensure_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of ``folder`` as a file stream with its declared schema.

    New Parquet files matching ``<name>*.parquet`` that land in the folder are
    picked up by later triggers.
    """
    ensure_utc(spark)
    reader = (spark.readStream.schema(schemas.TABLES[name])
              .option("pathGlobFilter", f"{name}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder.rstrip("/"))
