"""Cached token ids against the whole tokenizer."""

import random

import numpy as np
import pytest

from paddock.llm.token_ids import TokenIds, vocabulary_path

# Made-up pieces: letters that lower-case unusually, other scripts, control characters and all kinds of white space.
PIECES = [*"aAzZéÉßÄİıɏȺƁǅ'’\"-_.,:;!?#0 19\t\n\r\x0b\x0c\x00\x85\xa0　​中日кП😀́", *" " * 20,
          "the", "The", "can't", "word,", " a", "\n\n", "Straße"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizers(name):
    encoder, draw = TokenIds(vocabulary_path(name)), random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choice(PIECES) for _ in range(draw.randint(0, 40)))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == np.array(ids, "<u4").tobytes(), repr(text)
