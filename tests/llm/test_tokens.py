"""Word-wise encoding gives the ids that the tokenizer gives for whole texts."""

import pyarrow as pa
from tokenizers import Tokenizer

from telemetra.llm.tokens import WordEncoder, vocabulary_path

TEXTS = [
    "It's a Test, isn't it? *** don't!! 12.5kg", "", None, "  lead and trail  ", "É é ÀÉÎ ß ſ İ straße,",
    "caf́é. x'S y'll ' s", "日本語。テスト", "a b c d\x1ce", "word. word, (word) word's's 'tis",
    "tabs\tand\r\nlines\x0b\x0c.", "<|x|> |a|b| @user #tag_1 a_b-c 'd.", "ÿ. þ! ÷, a÷. ×2", "πΣΑΣ. ΑΣ", "😀😀! ok😀.", "'s 't 're've",
]


def test_ids_equal_the_tokenizers():
    path = vocabulary_path()
    plain = Tokenizer.from_file(path)
    for texts in (TEXTS, [*TEXTS, "an <|endoftext|> inside <|ENDOFTEXT|>"]):
        ids, starts = WordEncoder(path).encode(pa.array(texts, pa.string()))
        for text, a, b in zip(texts, starts[:-1], starts[1:]):
            assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids, text
