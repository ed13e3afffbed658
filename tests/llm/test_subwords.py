"""Subword ids equal those of the library that the tokenizer file belongs to."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.subwords import SubwordEncoder, tokenizer_path

PIECES = [" ", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "　", "a", "it's", "'ll", "Word", "12", "½", "!?", "_", "日本", "é",
          "é", "x" * 60, "<|endoftext|>", "<|endoftext", "|>"]


@pytest.fixture(scope="module")
def both():
    path = tokenizer_path("byte_bpe_50k.json")
    return SubwordEncoder(path), Tokenizer.from_file(path)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=4))
def test_ids_equal_those_of_the_library(both, texts):
    own, library = both
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(b, "<u4").tolist() for b in own.encode(texts)] == expected


def test_null_is_empty(both):
    assert both[0].encode([None, ""]) == [b"", b""]


@pytest.mark.parametrize("text", [" " * 1_200_000 + "a", "b" + "\n" * 1_200_000, "\t" * 1_200_000 + " <|endoftext|>  c", "x" * 300_000, "=-" * 150_000])
def test_very_long_runs(both, text):
    assert np.frombuffer(both[0].encode([text])[0], "<u4").tolist() == both[1].encode(text, add_special_tokens=False).ids
