import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtoll.llm import blocks
from roadtoll.llm.texts import Texts
from tests.llm.brute_force import words


def make_texts(*texts: str | None) -> Texts:
    return Texts.from_arrow(pa.array(texts, pa.string()))


def sliding_windows(text: str, width: int, offset: int = 0) -> list:
    tokens = words(text)
    return [
        (offset + start, tokens[start : start + width])
        for start in range(len(tokens) - width + 1)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("ab é😀\n", max_size=120), st.integers(0, 4), st.integers(1, 30))
def test_each_word_window_is_in_exactly_one_block(text, overlap, block_bytes):
    word_blocks = blocks.split_word_blocks(make_texts(text), overlap, block_bytes)
    block_texts = {
        offset: block.data.tobytes().decode() for offset, block in word_blocks
    }
    assert [
        window
        for offset, part in block_texts.items()
        for window in sliding_windows(part, overlap + 1, offset)
    ] == sliding_windows(text, overlap + 1)
    assert overlap or "".join(block_texts.values()) == text
