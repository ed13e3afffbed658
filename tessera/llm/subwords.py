"""Subword ids of whole texts from a public tokenizer file.

The file's table of byte sequences is given to the tiktoken library, which encodes whole texts several times faster than
the file's own library and gives the same ids: in these files ids ascend in the order of merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE files of this family split text before merging.
WORDS = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|"""
         r"""\s++$|\s+(?!\S)|\s""")

#: White space up to the character that belongs to the next word, where it is too long for the library's pattern.
LONG_SPACE = regex.compile(r"(\p{White_Space}{10000,}(?!\P{White_Space}))")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def special_strings(tokenizer: Tokenizer) -> tuple[regex.Pattern | None, dict[str, int]]:
    """The strings that the file turns into one id wherever they occur, and a pattern that splits at them."""
    added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    return (regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None), added


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable ones for themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class SubwordEncoder:
    """Encodes texts with the byte-level BPE file at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        _, added = special_strings(Tokenizer.from_file(path))
        byte = byte_letters()
        ranks = {bytes(byte[c] for c in letters): i for letters, i in vocabulary.items() if letters not in added}
        self.library = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)

    def ids(self, text: str) -> bytes:
        try:
            return self.library.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
        except ValueError:
            parts = LONG_SPACE.split(text)
            if len(parts) == 1:
                raise
            return b"".join(map(self.ids, parts))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers; null is empty."""
        return [self.ids(text) if text else b"" for text in texts]


@lru_cache(1)
def encoder(path: str) -> SubwordEncoder:
    """The encoder of a file, one per worker process."""
    return SubwordEncoder(path)
