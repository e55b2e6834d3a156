"""Finding credentials in texts.

Fixed patterns find the known forms. Every other long run of key-like characters
is a candidate, which a small convolutional network judges by the kinds of
characters in it and around it; a long candidate is seen through a sliding view.

The network has to find keys that no pattern announces. It learns them from the
keys of the known forms, put where the corpus has harmless candidates: alone, behind
other names, or at the end of a path. The harmless candidates themselves, also joined
to longer names and paths, are its other label. Its threshold is the highest that
still finds the wanted share of held-out secrets.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import read_documents
from telemetra.llm.words import text_slices

# Kind, a quick test whether a text can have it, the pattern, and the group and length it needs.
KNOWN = (
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)",
     re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    ("access", "AKIA", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", "[0-9a-f]{24}", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LEARNED = "learned"
# Characters of a candidate that the network sees at once, and of the text on either side.
INSIDE, AROUND = 40, 16
# What keys are made of, besides those that the corpus shows.
KEY_LETTERS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits,
               string.ascii_uppercase + string.digits, "0123456789abcdef", string.ascii_letters + string.digits + "_-")
KEY_LENGTHS = (20, 44)
# Labelled findings of each label that are used for training, at most.
TRAINING_FINDINGS = 4000
# Characters of a harmless candidate that are used for training, at most.
TRAINING_CHARACTERS = 200
# Documents in which the training findings are looked for, about.
TRAINING_DOCUMENTS = 20_000
MIN_RECALL = 0.98

# The kinds of characters that the network tells apart; 0 is no character.
_GROUPS = ("aeiou", "bcdf", "ghjklmnpqrstvwxyz", "AEIOU", "BCDF", "GHJKLMNPQRSTVWXYZ", "0123456789", "=:", "\"'`", "+/", "_-", ".,;!?", " \t\r\n")
_KIND = np.full(256, len(_GROUPS) + 1, np.uint8)
for _i, _group in enumerate(_GROUPS):
    _KIND[[ord(c) for c in _group]] = _i + 1
N_KINDS = len(_GROUPS) + 2


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the known forms, by start and then by kind as listed."""
    found = []
    for order, (kind, _, pattern, group, least) in enumerate(KNOWN):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def view(text: str, start: int, end: int) -> str:
    """What the network sees of a candidate: text before it, its beginning, and text behind it."""
    return text[max(0, start - AROUND):start].rjust(AROUND, "\0") + text[start:min(end, start + INSIDE)].ljust(INSIDE, "\0") + text[end:end + AROUND].ljust(AROUND, "\0")


def views(text: str, start: int, end: int) -> list[str]:
    """The views that cover a candidate, each half over the next; the last one ends with it."""
    last = max(start, end - INSIDE)
    return [view(text, a, min(end, a + INSIDE)) for a in [*range(start, last, INSIDE // 2), last]]


def _kinds(views: list[str]) -> np.ndarray:
    """A row of character kinds for each view; characters beyond Latin-1 count as letters do."""
    codes = np.frombuffer("".join(views).encode("utf-32-le"), "<u4").reshape(len(views), -1)
    return np.where(codes == 0, 0, _KIND[np.minimum(codes, 255)])


@dataclass
class SecretModel:
    """One convolution over character kinds, the maximum over places, one logistic unit."""

    filters: np.ndarray  # width x kinds x filters
    shift: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    threshold: float = 1.0

    def _features(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = kinds.shape[1] - len(self.filters) + 1
        total = np.zeros((len(kinds), places, len(self.shift)), np.float32) + self.shift
        for i, table in enumerate(self.filters):
            total += table[kinds[:, i:i + places]]
        best = total.argmax(axis=1)
        return np.maximum(np.take_along_axis(total, best[:, None], 1)[:, 0], 0), best

    def scores(self, views: list[str]) -> np.ndarray:
        """The calibrated probability that each candidate is a secret."""
        parts = [self._features(_kinds(views[i:i + 2048]))[0] @ self.weights + self.bias for i in range(0, len(views), 2048)]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate(parts), -30, 30))) if parts else np.empty(0)


def train_model(views: list[str], secret: np.ndarray, min_recall: float = MIN_RECALL, seed: int = 0,
                n_filters: int = 24, width: int = 5, epochs: int = 20) -> SecretModel:
    """A network fitted on four fifths of the findings, calibrated on the rest.

    Without at least ten findings of either label it accepts nothing.
    """
    rng = np.random.default_rng(seed)
    model = SecretModel(rng.normal(0, 0.3, (width, N_KINDS, n_filters)).astype(np.float32), np.zeros(n_filters, np.float32),
                        rng.normal(0, 0.3, n_filters).astype(np.float32), threshold=np.inf)
    secret = np.asarray(secret, np.float32)
    if min(secret.sum(), len(secret) - secret.sum()) < 10:
        return model
    kinds, order = _kinds(views), rng.permutation(len(views))
    held, fit = order[::5], np.setdiff1d(order, order[::5])
    share = secret[fit].mean()
    importance = np.where(secret > 0, 0.5 / share, 0.5 / (1 - share))
    for epoch in range(epochs):
        rate = 0.3 / (1 + epoch / 4)
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // 64)):
            features, best = model._features(kinds[rows])
            error = (1 / (1 + np.exp(-np.clip(features @ model.weights + model.bias, -30, 30))) - secret[rows]) * importance[rows] / len(rows)
            back = error[:, None] * model.weights * (features > 0)
            model.weights -= rate * error @ features
            model.bias -= rate * float(error.sum())
            model.shift -= rate * back.sum(axis=0)
            for i in range(width):
                np.subtract.at(model.filters[i], (kinds[rows[:, None], best + i], np.arange(n_filters)), rate * back)
    # calibration: the slope that makes held-out probabilities fit best
    logits = model._features(kinds[held])[0] @ model.weights + model.bias
    losses = {s: np.logaddexp(0, -s * np.where(secret[held] > 0, logits, -logits)).mean() for s in np.geomspace(0.1, 10, 41)}
    model.slope = float(min(losses, key=losses.get))
    right = np.sort(model.scores([views[i] for i in held if secret[i] > 0]))
    if len(right):
        model.threshold = float(right[int((1 - min_recall) * len(right))])
    return model


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Keys of the known forms, and all candidates outside them: (before, found, after, secret)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                text = text or ""
                spans = known_spans(text)
                rows += [("", m[group], "", True) for _, _, pattern, group, least in KNOWN for m in pattern.finditer(text) if len(m[group]) >= least]
                for m in CANDIDATE.finditer(text):
                    if not any(a < m.end() and m.start() < b for a, b, _ in spans):
                        end = min(m.end(), m.start() + TRAINING_CHARACTERS)
                        rows.append((text[max(0, m.start() - AROUND):m.start()], text[m.start():end], text[end:end + AROUND], False))
            yield pa.RecordBatch.from_pylist([dict(zip(FINDING.names, row)) for row in rows], FINDING)

    return docs.select("text").mapInArrow(find, "before string, found string, after string, secret boolean")


FINDING = pa.schema([("before", pa.string()), ("found", pa.string()), ("after", pa.string()), ("secret", pa.bool_())])


def training_views(keys: list[str], harmless: list[tuple[str, str, str]], seed: int = 0) -> tuple[list[str], np.ndarray]:
    """What the network learns from: views, and whether each shows a key.

    ``harmless`` has candidates with the text before and behind them. For each key, one
    of its own letters or of :data:`KEY_LETTERS` takes the place of a harmless
    candidate, or stands behind it as behind a folder or a name.
    """
    rng, seen, labels = random.Random(seed), [], []

    def show(before: str, found: str, after: str, secret: bool) -> None:
        text, start = before + found + after, len(before)
        own = views(text, start, start + len(found))
        seen.extend(own[-1:] if secret else own)
        labels.extend([secret] * (1 if secret else len(own)))

    for before, found, after in harmless:
        show(before, found, after, False)
        others = [rng.choice(harmless)[1] for _ in range(rng.randint(1, 3))]
        longer = rng.choice("/_-").join([found[:rng.randint(3, 12)], *[other[:rng.randint(3, 12)] for other in others], found])[:TRAINING_CHARACTERS]
        show(before, longer.upper() if rng.random() < 0.2 else longer, after, False)
    places = harmless or [("", "", "")]
    for i in range(max(len(keys), len(harmless)) if keys else 0):
        key = keys[i % len(keys)]
        if i % 3:
            key = "".join(rng.choices(rng.choice(KEY_LETTERS), k=rng.randint(*KEY_LENGTHS)))
        before, found, after = rng.choice(places)
        lead = rng.choice(["", "", f"{found}/", f"/{found[:3]}/{found[3:6]}/{found[6:13]}/", f"/{found[:6]}/{found[6:12]}/", f"{found[:9]}="])
        assign = rng.choice(["", "", f"{found[:8]} = ", f'{found[:8]}_key: "'])
        show((before + assign)[-AROUND:], lead + key, after, True)
    return seen, np.array(labels, bool)


def fit_on_corpus(docs: DataFrame) -> SecretModel:
    """A model from at most ``TRAINING_FINDINGS`` findings of each label.

    They come from an even sample of about ``TRAINING_DOCUMENTS`` documents. Without
    any known secret or any harmless candidate there, the model accepts nothing.
    """
    every = max(1, docs.count() // TRAINING_DOCUMENTS)
    found = labelled_findings(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)).distinct()
    keys, harmless = ([tuple(r)[:3] for r in found.where(F.col("secret") == label).orderBy(F.xxhash64("found"), "found", "before", "after")
                       .limit(TRAINING_FINDINGS).collect()] for label in (True, False))
    return train_model(*training_views([key for _, key, _ in keys], harmless))


def scan_texts(docs: DataFrame, model: SecretModel) -> DataFrame:
    """doc_id and ``found``: (kind, start, end) of every secret, in code points, end exclusive.

    Known forms are always found. The model adds candidates that touch none of
    them. Null texts hold nothing.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            column = pc.fill_null(part.column("text"), "")
            texts = column.to_pylist()
            spans: list[list[tuple[int, int, int, str]]] = [[] for _ in texts]
            for order, (kind, quick, pattern, group, least) in enumerate(KNOWN):
                for i in np.flatnonzero(pc.match_substring_regex(column, quick).to_numpy(zero_copy_only=False)).tolist():
                    spans[i] += [(m.start(), order, m.end(), kind) for m in pattern.finditer(texts[i]) if len(m[group]) >= least]
            places, starts, seen = [], [], []
            for i, text in enumerate(texts):
                for m in CANDIDATE.finditer(text):
                    if not any(a < m.end() and m.start() < b for a, _, b, _ in spans[i]):
                        places.append((i, m.start(), m.end()))
                        starts.append(len(seen))
                        seen += views(text, *m.span())
            best = np.maximum.reduceat(model.scores(seen), starts) if starts else np.empty(0)
            for k in np.flatnonzero(best >= model.threshold).tolist():
                i, start, end = places[k]
                spans[i].append((start, len(KNOWN), end, LEARNED))
            found = [[{"kind": kind, "start": a, "end": b} for a, _, b, kind in sorted(own)] for own in spans]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, found array<struct<kind:string,start:int,end:int>>")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how many secrets of each known form it has, and where all are."""
    docs = read_documents(spark, tables_dir)
    found = scan_texts(docs, fit_on_corpus(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"), number("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != LEARNED)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
