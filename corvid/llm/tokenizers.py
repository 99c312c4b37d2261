"""Byte-level BPE vocabularies in rank files, and the pre-tokens they are applied to."""

from __future__ import annotations

import base64
import os
from functools import cached_property

import regex
import tiktoken

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokens of the rank files: contractions, words, numbers, other characters, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairs:
    """A vocabulary that travels to the workers as its ranks and is built there once per process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __reduce__(self):
        return _built, (tuple(self.ranks),) if list(self.ranks.values()) == list(range(len(self.ranks))) else (self.ranks,)

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of every token id."""
        table = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            table[rank] = token
        return table

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        # A pattern that takes a whole string: pre-tokens are split before.
        return tiktoken.Encoding("ranks", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, word: str) -> list[int]:
        """The ids of one pre-token."""
        return self._encoding.encode_ordinary(word)


_cache: dict[object, BytePairs] = {}


def _built(ranks) -> BytePairs:
    key = (len(ranks), hash(ranks if isinstance(ranks, tuple) else frozenset(ranks.items())))
    if key not in _cache:
        _cache.clear()
        _cache[key] = BytePairs(ranks if isinstance(ranks, dict) else {t: i for i, t in enumerate(ranks)})
    return _cache[key]


def read_vocabulary(path: str | None = None) -> BytePairs:
    """A rank file, one base64 token and its rank to a line; the default lies in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


# The vocabularies' own library takes white space by its Unicode property.
_words = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
split_words = _words.findall


def next_word(text: str, start: int) -> str:
    """The pre-token that starts at ``start``; it depends on nothing before."""
    return _words.match(text, start)[0]
