"""Token ids of Arrow texts, encoding each distinct word once."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from telemetra.llm.words import split_words

# The vocabulary file used where none is named, in the folder TOKENIZER_DIR.
VOCABULARY = "word_bpe_49k.json"
# Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 400_000
# ASCII punctuation from a letter or digit to the end of the word.
PUNCTUATION_BEHIND = r"([a-z0-9\x{df}-\x{f6}\x{f8}-\x{ff}])([!-/:-@\[-`{-~]+(?:[ \t-\r]|$))"
# Words of these letters only are one piece for the vocabulary and need no normalising.
PLAIN_WORD = re.compile("[a-z\xdf-\xf6\xf8-\xff]+")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space and ignores case.

    White space never joins two tokens in such a vocabulary, and ASCII punctuation
    after a letter starts a new one, so words can be encoded apart, without the
    punctuation behind them, and remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.greatest_id = max(self.tokenizer.get_vocab().values())
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}  # an array for each word would take three times the memory

    def _encode(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word):
            piece = word if word.isascii() else "".join(self.letters[b] for b in word.encode())
            return np.array([t.id for t in self.tokenizer.model.tokenize(piece)], np.uint32).tobytes()
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def _ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and how many each has."""
        coded = words.dictionary_encode()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, found = self.known, []
        for word in coded.dictionary.to_pylist():
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._encode(word)
            found.append(ids)
        if not found:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        sizes = np.array([len(x) for x in found], np.int64) // 4
        first = np.cumsum(sizes) - sizes
        which = coded.indices.to_numpy()
        counts = sizes[which]
        # each word's ids lie in a row in the table of distinct words
        shift = np.repeat(first[which] - (np.cumsum(counts) - counts), counts)
        return np.frombuffer(b"".join(found), np.uint32)[np.arange(len(shift)) + shift], counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's ids start (one entry more).

        Null texts have no ids.
        """
        texts = pc.fill_null(texts, "")
        if any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            # special tokens written out in a text, whose case matters, are rare
            each = [e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            return (np.fromiter((i for ids in each for i in ids), np.uint32),
                    np.concatenate([[0], np.cumsum([len(ids) for ids in each], dtype=np.int64)]))
        words, starts = split_words(pc.replace_substring_regex(pc.ascii_lower(texts), PUNCTUATION_BEHIND, r"\1 \2"))
        ids, counts = self._ids(words)
        return ids, np.concatenate([[0], np.cumsum(counts)])[starts]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, kept by each Python worker between tasks."""
    return WordEncoder(path)
