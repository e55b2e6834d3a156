"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.session import checkpoint_root
from telemetra.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, with the schema its files declare.

    Makes sure that the session has a checkpoint folder, which the operators use
    to cut lineage.
    """
    checkpoint_root(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")
