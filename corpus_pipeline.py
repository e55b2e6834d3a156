"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before left, and the
folder of tables. ``run`` applies them in order, writing each stage's result to
the shared folder and reading it again, so that a lost executor costs one stage's
work at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import benchmark_decontamination, line_dedup, near_duplicates, packing, quality_rules
from telemetra.llm.tables import read_documents, read_table
from telemetra.session import checkpoint_root, job_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    checkpoint_root(spark)
    return quality_rules.keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    checkpoint_root(spark)
    clean = line_dedup.drop_boilerplate(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    checkpoint_root(spark)
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return benchmark_decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, placed in sequences of 2048."""
    return packing.training_sequences(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; the result is the packed pieces."""
    docs = read_documents(spark, tables_dir)
    folder = job_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
