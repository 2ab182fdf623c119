"""Ids of words with unusual letters, marks and punctuation."""

import os
import random
from unicodedata import normalize

from rivulet.llm.token_files import WordEncoder


def test_ids_of_odd_words_equal_the_library(tokenizers):
    with open(os.path.join(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    points = [chr(c) for c in range(128, 0x110000) if not 0xD800 <= c < 0xE000]
    odd = [c for c in points if c.lower()[-1].isalpha() != c.isalpha() or normalize("NFC", c) != c]
    texts = [f"WORD{c}{tail} x" for c in odd for tail in (".", ",!", "'s")]
    rng = random.Random(1)
    letters = [*"aZ9 \n.,'!İŞßΣ́̇ͅǅ한日‍°²ⅷ\xa0 -_\"", *odd[:200]]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(10000)]
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == want
