"""Quality rules whose cutoffs carry a guarantee.

Every rule compares one share of a text (symbols, capitals, repeated lines,
repeated phrases) with a cutoff. The cutoffs are chosen per language from
labelled documents so that, with confidence ``1 - delta`` over all rules and
languages together, at most ``max_false_rejection`` of a language's good
documents are rejected, of those that pass the fixed base rules. Everything runs
as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.joins import broadcast_if_small
from telemetra.llm.tables import read_documents, read_table
from telemetra.session import written_once

WHITE_SPACE = r"[ \t-\r]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RULES = ("symbols", "capitals", "repeated_lines", "repeated_phrases")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def measure_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Counts of each text, beside the columns in ``keep`` (default: all others).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal
    to an earlier line) and ``n_repeat_words`` (words inside three-word phrases
    that the text holds at least twice). A null text counts as empty. Phrases are
    compared by a 64-bit hash. Columns that have a count's name are replaced.
    """
    kept = [F.col(f"`{c}`") for c in (keep if keep is not None else docs.columns) if c != text and c not in COUNTS]
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.struct(*kept).alias("kept"),
        F.array_remove(F.split(body, WHITE_SPACE), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    words, lines = F.col("words"), F.col("lines")
    return split.select(
        "kept.*",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        "n_symbols", "n_capitals",
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _bind(_bind(words, _repeated_phrases), _covered_words).cast("long").alias("n_repeat_words"),
    )


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_phrases(words: Column) -> Column:
    """Ordered places of the three-word phrases that occur at least twice.

    Sorting the phrases by hash and place brings equal ones together.
    """
    hashes = F.sort_array(F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))

    def among_equals(found: Column) -> Column:
        return F.filter(found, lambda p, k: F.coalesce(p["h"] == F.get(found, k - 1)["h"], F.lit(False))
                        | F.coalesce(p["h"] == F.get(found, k + 1)["h"], F.lit(False)))

    return F.sort_array(F.transform(_bind(hashes, among_equals), lambda p: p["i"]))


def _covered_words(starts: Column) -> Column:
    """How many words the three-word phrases at these places cover together."""
    own = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(3)), F.lit(3)))
    return F.aggregate(own, F.lit(0), lambda total, n: total + n)


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _percent(rule: str) -> Column:
    """A text's share under a rule in whole percent, rounded up, 0 to 100."""
    part, whole = {
        "symbols": ("n_symbols", "word_chars"), "capitals": ("n_capitals", "word_chars"),
        "repeated_lines": ("n_dup_lines", "n_lines"), "repeated_phrases": ("n_repeat_words", "n_words"),
    }[rule]
    return F.coalesce(F.ceil(F.try_divide(100 * F.col(part), F.col(whole))), F.lit(0)).cast("int")


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series at n + 8 (error below 1e-10)."""
    x = n + F.lit(8.0)
    series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return series - sum((F.log(n + F.lit(float(i))) for i in range(1, 9)), F.lit(0.0))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) of a binomial(n, p) for k below n * p; 1 for larger k.

    The terms fall away from k downwards, so the sum ends twelve standard
    deviations on, where what is left is far below double precision.
    """
    n, k = n.cast("double"), k.cast("double")
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    reach = F.least(k, F.ceil(12 * F.sqrt(n * p)) + 60).cast("int")
    terms = F.aggregate(
        F.sequence(F.lit(0), reach),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda a, i: F.struct(
            (a["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term"),
            (a["total"] + a["term"]).alias("total")),
        lambda a: a["total"],
    )
    return F.when(k < n * p, F.least(top * terms, F.lit(1.0))).otherwise(F.lit(1.0))


def choose_cutoffs(labelled: DataFrame, stratum: str = "lang", good: str = "quality",
                   max_false_rejection: float = 0.05, delta: float = 0.05) -> DataFrame:
    """The cutoff of each rule and stratum: (stratum, one column for each rule).

    ``labelled`` holds measured documents with a 0/1 label. A text is rejected
    when its percentage exceeds the cutoff. Cutoffs are tested from the mildest
    down, each by the exact binomial probability of so few good documents being
    rejected were the true rate over the limit. That fixed order needs no
    correction of its own; rules and strata share ``delta`` and rules share the
    rate (Bonferroni). Of the cutoffs that pass, the one that best separates bad
    from good is taken, the mildest among equals. A rule has cutoff 100, which
    rejects nothing, where no milder one passes or none rejects more bad than good.
    """
    rate = max_false_rejection / len(RULES)
    seen = labelled.select(
        F.col(stratum).alias("stratum"), F.when(~_base_failed(), F.col(good) == 1).alias("good"),
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _percent(r).alias("percent")) for r in RULES])).alias("m"),
    )
    counts = seen.groupBy("stratum", "m.rule", "m.percent").agg(
        F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad"))
    # a row of the (at most 101) percentages for each rule and stratum
    chains = counts.groupBy("stratum", "rule").agg(
        F.sum("n_good").alias("good"), F.sum("n_bad").alias("bad"),
        F.collect_list(F.struct("percent", "n_good", "n_bad")).alias("found"))
    
    def above(field: str) -> Column:
        return F.aggregate(F.filter("found", lambda x: x["percent"] > F.col("cutoff")),
                           F.lit(0).cast("long"), lambda total, x: total + x[field])

    tests = chains.select("*", F.explode(F.sequence(F.lit(0), F.lit(99))).alias("cutoff")).select(
        "stratum", "rule", "cutoff", "good", "bad", above("n_good").alias("good_lost"), above("n_bad").alias("bad_lost"),
    ).checkpoint()  # a few hundred rows; else each use of a sum below would be computed anew
    n_tests = max(tests.select("stratum", "rule").distinct().count(), 1)
    gain = F.coalesce(F.try_divide(F.col("bad_lost"), F.col("bad")), F.lit(0.0)) - F.try_divide(F.col("good_lost"), F.col("good"))
    passed = tests.where(
        (F.col("good") > 0) & (binomial_tail(F.col("good"), F.col("good_lost"), rate) <= delta / n_tests) & (gain > 0))
    best = passed.groupBy("stratum", "rule").agg(F.max(F.struct(gain.alias("gain"), "cutoff"))["cutoff"].alias("cutoff"))
    return best.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))


def judge_texts(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    ``base_failed``: under 50 words, or over half of the words in repeated
    phrases. ``kept`` is false for those, and for documents over one of their
    stratum's cutoffs. A stratum without labels, null included, has no cutoffs.
    """
    limits = broadcast_if_small(cutoffs.select(
        F.col("stratum").alias("_stratum"), *[F.col(r).alias(f"_cut_{r}") for r in RULES]))
    over = [F.coalesce(_percent(r) > F.col(f"_cut_{r}"), F.lit(False)) for r in RULES]
    any_over = over[0]
    for rule in over[1:]:
        any_over = any_over | rule
    joined = measured.join(limits, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return (joined.withColumn("base_failed", _base_failed())
            .withColumn("kept", F.when(any_over, F.lit(False)).otherwise(~F.col("base_failed")))
            .drop("_stratum", *[f"_cut_{r}" for r in RULES]))


def corpus_cutoffs(measured: DataFrame, labels: DataFrame, **limits) -> DataFrame:
    """Cutoffs from the measured documents that ``labels`` (doc_id, quality) covers.

    Repeated labels count once; a document with contradicting labels counts as
    good. The result has a row for each language.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return choose_cutoffs(measured.join(known, "doc_id"), **limits).checkpoint()


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    docs = read_documents(spark, tables_dir)
    # the counts are small beside the texts and serve both the cutoffs and the verdicts
    measured = measure_texts(docs.select("doc_id", "lang", "text")).checkpoint()
    judged = judge_texts(measured, corpus_cutoffs(measured, read_table(spark, tables_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_capitals", "n_lines")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their own columns.

    Extra columns of any name pass through unchanged. Texts are measured once and
    stored with their counts, which serve both the cutoffs and the verdicts.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "lang", "text")
    measured = written_once(measure_texts(whole), "measured-texts")
    return judge_texts(measured, corpus_cutoffs(measured.drop("row"), labels)).where("kept").select("row.*")
