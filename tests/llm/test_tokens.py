"""Token ids equal those of the tokenizer for any text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tillroll.llm.tokens import TextEncoder

PIECES = ["TARİHİ, x", "ΟΔΟΣ.", "ΣΑΣ σας", "don't", "dogs'", "Étude", "Étude,", "é", "x1,", "²x", "ﬁn.", "ǅ", "한국어.", "한", "<|endoftext|>", "a_b", "'s,", "word***", "((a))", " b", "\x1c", "ß", "K", "naïve...", "é̸<", "İ"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], request.param), limit=500)


def test_ids_equal_the_tokenizers_own(encoder):
    rng = random.Random(12)
    letters = [chr(c) for c in (*range(32, 127), *range(0xA0, 0x250), *range(0x300, 0x310), *range(0x370, 0x400), 0x130, 0x1E9E, 0x2126, 0x212B, 0xAC00)]
    texts = [" ".join(PIECES), "", "\n", " a  b ", *PIECES, *(p.upper() for p in PIECES)]
    for _ in range(3000):
        texts.append("".join(rng.choices([*letters, " ", " ", "\n", ",", "."], k=rng.randint(1, 30))))
        texts.append(" ".join(rng.choices(PIECES, k=4)) + rng.choice(",. \n\t"))
    for text in texts:
        want = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode(text) == want, text
    assert len(encoder) <= 501 and len(encoder.earlier) <= 501
