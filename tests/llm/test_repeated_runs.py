"""Runs of repeated words against a search of all stretches, on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from telemetra.llm import repeated_runs
from telemetra.session import checkpoint_root


def brute_runs(words, min_words):
    """All maximal stretches with a period, each with its least one."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        at = 0
        while at + p < len(words):
            end = at
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end - at >= p:
                found.setdefault((at, end + p - at), p)
            at = max(end, at) + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= min_words)


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


TEXTS = [list("aaaaaaaaaaaaaaaaaaaa"), fibonacci(300), list("abcabcabcabcabx" * 4), [], ["a"], list("ab")] + [
    random.Random(i).choices("ab" if i % 2 else "abc", k=5 + 9 * i) for i in range(24)]


@pytest.mark.parametrize("step", [1, 7, 10_000])
def test_runs_while_appending(step):
    for words in TEXTS:
        codes = np.array([ord(w) for w in words], np.int64)
        catcher = repeated_runs.SquareCatcher(len(codes))
        for at in range(0, len(codes), step):
            catcher.append(codes[at:at + step])
        assert [tuple(r) for r in catcher.runs().tolist()] == brute_runs(words, 2)


def test_whole_documents(spark):
    checkpoint_root(spark)
    long = [f"w{i}" for i in range(30_000)]
    texts = [" ".join(t) for t in TEXTS] + [None, " \t\n", "A a " * 9, "x" * 100_000, " ".join(long[:20_000] + long[5_000:20_000]), " y  " * 12]
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)] + [(None, "a b " * 7, "x", "x"), (3, texts[3], "x", "x")]
    found = repeated_runs.describe_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_runs string").repartition(2)).collect()

    def expected(i, text):
        words = text.split() if text and text.isascii() else (text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = brute_runs(words, 12) if len(words) < 1000 else [(5_000, 30_000, 15_000)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        s, n, p = max(runs, key=lambda r: (r[1], -r[0], -r[2])) if runs else (None,) * 3
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        return (i, len(runs), s, n, p, 1000 * n // p if n else None, sha("".join(f"{a},{b},{c}\n" for a, b, c in sorted(runs, key=lambda r: (r[0], r[2])))),
                sha(" ".join(w for k, w in enumerate(words) if k not in gone)))

    assert sorted(map(tuple, found), key=repr) == sorted((expected(i, t) for i, t, *_ in rows), key=repr)
    assert repeated_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
