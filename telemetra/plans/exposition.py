"""Queries over captured metrics-endpoint bodies (``exposition_scrapes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators.rows import distinct_rows_clustered
from telemetra.sources import exposition as X
from telemetra.sources.tables import read_table


def scrapes_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured scrapes, repeated deliveries counted once, spread over the
    session's shuffle partitions for the per-line parsing that follows."""
    return distinct_rows_clustered(read_table(spark, tables_dir, "exposition_scrapes"), ["instance", "ts"],
                                   spread=True)


def parse_exposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid sample line of every captured body as a raw sample."""
    return X.parse_exposition(scrapes_of(spark, tables_dir))


def exposition_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are neither comments, blank, nor valid sample lines."""
    return X.line_errors(scrapes_of(spark, tables_dir))


def samples_per_scrape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per captured scrape: lines of each kind, families reported, body size."""
    return X.scrape_line_counts(scrapes_of(spark, tables_dir))


# DuckDB reference SQL, using the same line grammar.
LINES_SQL = r"""
s AS (SELECT instance, ts, body, row_number() OVER () AS sid
      FROM (SELECT DISTINCT instance, ts, body FROM exposition_scrapes)),
parts AS (SELECT sid, instance, ts, string_split(body, chr(10)) AS p FROM s),
trimmed AS (SELECT sid, instance, ts, CASE WHEN len(p) > 0 AND p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS p
            FROM parts),
numbered AS (SELECT sid, instance, ts, p, unnest(range(1, len(p) + 1)) AS line_no FROM trimmed),
l AS (SELECT sid, instance, ts AS scrape_ts, line_no::INTEGER AS line_no,
             regexp_replace(p[line_no], '\r$', '') AS line FROM numbered),
k AS (SELECT *, CASE WHEN line = '' THEN 'blank' WHEN starts_with(line, '#') THEN 'comment'
                     WHEN regexp_matches(line, '""" + X.SAMPLE_LINE + r"""') THEN 'sample' ELSE 'error' END AS kind
      FROM l)"""



def _g(i: int) -> str:
    return "regexp_extract(line, '" + X.SAMPLE_LINE + "', " + str(i) + ")"


_PAIR = X.LABEL_PAIR
PARSE_EXPOSITION_SQL = "WITH " + LINES_SQL + f""",
g AS (SELECT instance, scrape_ts, line_no, {_g(1)} AS metric, {_g(2)} AS lp, {_g(3)} AS v,
             {_g(4)} AS own FROM k WHERE kind = 'sample'),
m AS (SELECT *, map(regexp_extract_all(lp, '{_PAIR}', 1),
                    list_transform(regexp_extract_all(lp, '{_PAIR}', 2),
                                   lambda x: array_to_string(list_transform(string_split(x, '\\\\'),
                                       lambda q: replace(replace(q, '\\"', '"'), '\\n', chr(10))), '\\'))) AS lab
      FROM g)
SELECT instance, scrape_ts, line_no, metric, lab['resource_type'] AS resource_type,
       map_from_entries(list_filter(map_entries(lab), lambda e: e.key <> 'resource_type')) AS labels,
       CASE WHEN own <> '' THEN epoch_ms(own::BIGINT) ELSE scrape_ts AT TIME ZONE 'UTC' END AS ts,
       try_cast(v AS DOUBLE) AS value
FROM m
"""
EXPOSITION_LINE_ERRORS_SQL = "WITH " + LINES_SQL + """
SELECT instance, scrape_ts AS ts, line_no, line FROM k WHERE kind = 'error'
"""
SAMPLES_PER_SCRAPE_SQL = "WITH " + LINES_SQL + f""",
c AS (SELECT sid, count(*) AS lines, count(*) FILTER (WHERE kind = 'comment') AS comment_lines,
             count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
             count(*) FILTER (WHERE kind = 'sample') AS sample_lines,
             count(*) FILTER (WHERE kind = 'error') AS error_lines,
             count(DISTINCT CASE WHEN kind = 'sample' THEN {_g(1)} END) AS families
      FROM k GROUP BY sid)
SELECT instance, ts, coalesce(lines, 0) AS lines, coalesce(comment_lines, 0) AS comment_lines,
       coalesce(blank_lines, 0) AS blank_lines, coalesce(sample_lines, 0) AS sample_lines,
       coalesce(error_lines, 0) AS error_lines, coalesce(families, 0) AS families,
       octet_length(encode(body)) AS body_bytes
FROM s LEFT JOIN c USING (sid)
"""
