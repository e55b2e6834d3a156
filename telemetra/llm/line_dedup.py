"""Removing the boilerplate lines of a site.

A line is boilerplate for a site when it stands on more than a given share of
that site's distinct pages: menus, notices, footers. Other sites may keep the same
line. A page counts once however many copies it has, so that a document copied
often keeps its text.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import read_documents

# A line needs this many pages besides the share, so that small sites keep theirs.
MIN_PAGES = 5
MAX_SHARE = 0.1
# The boilerplate of all sites together is broadcast up to this many lines.
BROADCAST_LINES = 100_000
# Beyond that, each site's pages meet its lines in this many separate groups.
SITE_SALTS = 64


def _line_key(line: Column) -> Column:
    """128 bits of a line without the white space around it; null for blank lines."""
    bare = F.btrim(line, F.lit(" \t\r\x0b\f"))
    return F.when(bare != "", F.struct(F.xxhash64(bare).alias("a"), F.xxhash64(F.lit("line"), bare).alias("b")))


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text",
                      max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Lines on over ``max_share`` of a site's pages: (site, line, n_pages, site_pages).

    Pages with the same lines count as one page, so that a document with many
    copies isn't taken for boilerplate. A line counts once a page. All pages
    without text count as one. Pages without a site form one site. ``line`` is a
    128-bit hash. A site has at most (mean lines on a page) / ``max_share`` such lines.
    """
    keys = F.array_compact(F.array_distinct(F.transform(F.split(text, "\n"), _line_key)))
    pages = docs.select(F.col(site).alias("site"), F.coalesce(keys, F.array().cast("array<struct<a:bigint,b:bigint>>")).alias("lines"))
    pages = pages.groupBy("site", F.xxhash64("lines").alias("a"), F.xxhash64(F.lit("page"), "lines").alias("b")).agg(F.first("lines").alias("lines"))
    # one row more for each page, without a line, counts the pages
    counted = pages.select("site", F.explode(F.concat(F.array(F.lit(None)), "lines")).alias("line")).groupBy("site", "line").agg(
        F.count("*").alias("n_pages")).where((F.col("n_pages") >= min_pages) | F.col("line").isNull()).checkpoint()
    totals = counted.where("line is null").select(F.col("site").alias("_site"), F.col("n_pages").alias("site_pages"))
    return counted.where("line is not null").join(totals, F.col("site").eqNullSafe(F.col("_site"))).where(
        F.col("n_pages") > max_share * F.col("site_pages")).drop("_site")


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", **limits) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and ``n_dropped``.

    Other columns pass through. Null texts stay null; a text of boilerplate only
    becomes empty. Blank lines stay. An existing ``n_dropped`` is replaced.
    """
    found = boilerplate_lines(docs, site, text, **limits).groupBy("site").agg(
        F.collect_set("line").alias("_lines"), F.count("*").alias("_n")).checkpoint()
    total = found.agg(F.sum("_n")).first()[0] or 0
    found = found.select(F.col("site").alias("_site"), "_lines")
    if total <= BROADCAST_LINES:
        joined = docs.join(F.broadcast(found), F.col(site).eqNullSafe(F.col("_site")), "left")
    else:
        salted = found.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SITE_SALTS - 1))))
        joined = docs.withColumn("_own", F.pmod(F.xxhash64(text), F.lit(SITE_SALTS)).cast("int")).join(
            salted, F.col(site).eqNullSafe(F.col("_site")) & (F.col("_own") == F.col("_salt")), "left").drop("_own", "_salt")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_lines", _line_key(line)), F.lit(False)))
    clean = joined.withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
    return (clean.withColumn("n_dropped", F.coalesce(F.array_size(lines) - F.array_size("_kept"), F.lit(0)).cast("long"))
            .withColumn(text, F.when(F.col("n_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col(text)))
            .drop("_site", "_lines", "_kept"))


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its site's boilerplate: doc_id, source, text, n_dropped."""
    return drop_boilerplate(read_documents(spark, tables_dir).select("doc_id", "source", "text"))
