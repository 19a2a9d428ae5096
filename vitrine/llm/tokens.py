"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import os

import tiktoken
from tokenizers import Tokenizer

# The split pattern that belongs to the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


# The fast encoder fails on white space of about a million characters in a row.
FAST_CHARACTERS = 500_000


@functools.cache
def _fast(ranks_path: str) -> tiktoken.Encoding:
    """The encoding whose file has a token in base 64 and its id on each line."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@functools.cache
def _any_length(ranks_path: str) -> Tokenizer:
    """The same vocabulary from the ``.json`` file beside the ranks."""
    return Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json")


def token_ids(ranks_path: str, text: str) -> list[int]:
    """The text's ids; the name of a special token in it becomes that token.

    Texts of any length work: very long ones take a slower encoder that gives the same ids.
    """
    if len(text) > FAST_CHARACTERS:
        return _any_length(ranks_path).encode(text, add_special_tokens=False).ids
    if any(name in text for name in SPECIAL):
        return _fast(ranks_path).encode(text, allowed_special="all")
    return _fast(ranks_path).encode_ordinary(text)
