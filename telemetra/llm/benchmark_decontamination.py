"""Finding benchmark questions in documents, also with other numbers or names.

Numbers, names and units become typed placeholders, so that a question and its
copies with other parameters share one template. Runs of template words are
joined by hash. Words put in or left out shift the runs behind them, so runs at
neighbouring shifts count together. A match holds only if equal values of the
question have equal values in the document. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import read_documents, read_table
from telemetra.operators.joins import broadcast_if_small

WINDOW_WORDS = 8
# Words in a window that must not be placeholders.
MIN_LITERALS = 5
# Share of a question's windows that a document must hold.
MIN_COVERAGE = 0.5
# Words that edits may put in or leave out between a question's first and last window.
MAX_DRIFT = 8
# A question with fewer words of its own than this is found with its own values only.
MIN_OWN_WORDS = 3
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "ft", "miles", "mg", "g", "kg", "lb", "pounds", "ml", "l", "litres", "liters",
         "seconds", "minutes", "hours", "days", "weeks", "years", "percent", "dollars", "euros", "cents", "degrees")
# Marks a capital letter inside a sentence, which begins a name.
NAME = "\x01"
# Stands for a point or comma inside a number.
POINT = "\x02"


def raw_words(text: Column) -> Column:
    """A text's runs of letters and its numbers; names carry a mark in front.

    A name is a capitalised word inside a sentence: behind another word on its line, but
    not behind a colon, where a question may begin. Words in capitals only are none.
    A number with points or commas inside is one word. Of a name of several words the first stands for all.
    """
    marked = F.regexp_replace(text, r"([\p{L}\p{N},;][\x20\t]+)(?=\p{Lu}\p{M}*\p{Ll})", "$1" + NAME)
    # "++" repeats in a loop; "+" would recurse for each name and overflow the stack on thousands in a row
    short = F.regexp_replace(marked, r"(\x01[\p{L}\p{M}\p{N}]+)(?:\s+\x01[\p{L}\p{M}\p{N}]+)++", "$1")
    whole = F.regexp_replace(short, r"[.,](?<=\p{N}.)(?=\p{N})", POINT)
    return F.array_remove(F.split(whole, r"[^\p{L}\p{M}\p{N}\x01\x02]+|(?<=\p{N})(?=\p{L})"), "")


def template(words: Column) -> Column:
    """``words`` in small letters with ``<number>``, ``<name>`` and ``<unit>`` in place of such words.

    A unit counts as one only behind a number.
    """
    def typed(word: Column, i: Column) -> Column:
        small = F.lower(word)
        return (F.when(word.startswith(NAME), F.lit("<name>")).when(word.between("0", "9￿"), F.lit("<number>"))
                .when(small.isin(*UNITS) & F.coalesce(F.get(words, i - 1).between("0", "9￿"), F.lit(False)), F.lit("<unit>"))
                .otherwise(small))

    return F.transform(words, typed)


def _windows(words: Column, size: int = WINDOW_WORDS) -> Column:
    """The hash of every run of ``size`` words; a shorter text has none."""
    return F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)]))


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _own_words(words: Column) -> Column:
    return F.size(F.filter(words, lambda w: ~w.startswith("<")))


def _placed_windows(words: Column, sizes: list[int]) -> Column:
    """The windows of all ``sizes``, each with the place where it begins."""
    return F.flatten(F.array(*[F.transform(_windows(words, n), lambda h, i: F.struct(i.alias("spot"), h.alias("window"))) for n in sizes]))


def _question_windows(benchmark: DataFrame) -> DataFrame:
    """The windows to look for: item_id, at, window, length, n_windows, whole, own_words.

    These are a question's windows with enough words of their own. A question
    without any must be found ``whole``: by all its windows that aren't only
    placeholders, or by one of its own length if it is shorter than a window.
    """
    typed = benchmark.where("text is not null").select("item_id", _bind(raw_words(F.col("text")), template).alias("words"))
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    hashes = F.when(F.size("words") >= WINDOW_WORDS, _windows(F.col("words")))
    for size in range(1, WINDOW_WORDS):
        hashes = hashes.when(F.size("words") == size, _windows(F.col("words"), size))
    spots = typed.select("item_id", "words", length.alias("length"), F.posexplode(hashes).alias("at", "window"))
    spots = spots.withColumn("own", _own_words(F.slice("words", F.col("at") + 1, F.col("length")))).where("own > 0")
    items = spots.groupBy("item_id").agg((F.max("own") < MIN_LITERALS).alias("whole"), F.count("*").alias("n_all"),
                                         F.count_if(F.col("own") >= MIN_LITERALS).alias("n_rich"))
    return spots.join(items, "item_id").where(F.col("whole") | (F.col("own") >= MIN_LITERALS)).select(
        "item_id", "at", "window", "length", F.when(F.col("whole"), F.col("n_all")).otherwise(F.col("n_rich")).alias("n_windows"),
        "whole", _own_words(F.col("words")).alias("own_words"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Questions in documents: doc_id, item_id, first_word, coverage.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A question
    counts when the document holds ``min_coverage`` of its windows, up to
    ``MAX_DRIFT`` words nearer or further apart, and equal values in the
    question's placeholders are equal there too. Short questions must be there
    as a whole; those of placeholders only can't be found. Null texts hold
    nothing. Rows that share a doc_id count as one document.
    """
    questions = _question_windows(benchmark).checkpoint()
    texts = docs.where("text is not null and doc_id is not null").select("doc_id", "text")
    sizes = sorted({WINDOW_WORDS, *[r.length for r in questions.select("length").distinct().collect()]})
    spots = texts.select("doc_id", F.explode(_bind(
        _bind(raw_words(F.col("text")), template), lambda words: _placed_windows(words, sizes))).alias("found")).select("doc_id", "found.*")
    runs = (spots.join(broadcast_if_small(questions), "window")
            .groupBy("doc_id", "item_id", (F.col("spot") - F.col("at")).alias("shift"))
            .agg(F.collect_set("at").alias("ats"), *[F.first(c).alias(c) for c in ("length", "n_windows", "whole", "own_words")]))
    near = Window.partitionBy("doc_id", "item_id").orderBy("shift").rangeBetween(0, MAX_DRIFT)
    found = (runs.withColumn("runs", F.collect_list(F.struct("shift", "ats")).over(near))
             .withColumn("coverage", F.size(F.array_distinct(F.flatten("runs.ats"))) / F.col("n_windows"))
             .where(F.col("coverage") >= F.when(F.col("whole"), 1.0).otherwise(min_coverage))
             .select("doc_id", "item_id", "coverage", "runs", "length", "own_words").checkpoint())
    # the values in the placeholders, of the documents found only
    asked = benchmark.where("text is not null").select("item_id", raw_words(F.col("text")).alias("asked"))
    both = texts.join(broadcast_if_small(found.join(asked, "item_id")), "doc_id")

    def values(run: Column, words: Column) -> Column:
        # a window that repeats itself nearby counts where it stands first
        before = F.flatten(F.transform(F.filter("runs", lambda r: r["shift"] < run["shift"]), lambda r: r["ats"]))
        places = F.array_distinct(F.flatten(F.transform(F.array_except(run["ats"], before), lambda at: F.sequence(at, at + F.col("length") - 1))))
        return F.transform(places, lambda i: F.struct(F.get("asked", i).alias("asked"), F.get(words, i + run["shift"]).alias("given")))

    slots = both.select(
        "doc_id", "item_id", "coverage", "own_words", F.array_min(F.transform("runs", lambda r: F.array_min(r["ats"]) + r["shift"])).alias("first_word"),
        F.array_distinct(F.filter(_bind(raw_words(F.col("text")), lambda words: F.flatten(F.transform("runs", lambda run: values(run, words)))),
                                  lambda p: p["asked"].startswith(NAME) | p["asked"].between("0", "9￿"))).alias("slots"))
    consistent = F.size(F.array_distinct("slots.asked")) == F.size("slots")
    same = F.forall("slots", lambda p: p["asked"] == p["given"])
    return slots.where(consistent & (same | (F.col("own_words") >= MIN_OWN_WORDS))).groupBy("doc_id", "item_id").agg(
        F.max("coverage").alias("coverage"), F.min("first_word").alias("first_word"))


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark question, with the question and how much of it."""
    return find_leaks(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark question; those without doc_id stay."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(leaked), "doc_id", "left_anti")
