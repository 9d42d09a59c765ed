"""Byte-level BPE ids of whole texts, at the speed of a dictionary lookup per word.

The vocabulary comes from a ``tokenizers`` JSON file. A text is split into words, and each distinct word is
encoded once per worker process, so frequent words cost one lookup.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from struct import pack

import tiktoken

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space and the word after it. The pattern above never joins a character to white space after it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"

#: Distinct words remembered by a worker process; the memory is emptied when it is full.
REMEMBERED = 1_000_000


def _bytes_by_character() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TextIds(dict):
    """``encode(text)`` gives the ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocabulary, added = file["model"]["vocab"], {token["content"]: token["id"] for token in file.get("added_tokens") or []}
        of = _bytes_by_character()
        ranks = {bytes(of[c] for c in token): i for token, i in vocabulary.items() if token not in added and all(c in of for c in token)}
        encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode_ordinary = encoding.encode_ordinary
        self.split = re.compile(WORD).findall
        # Added tokens have their own ids wherever they stand in a text.
        self.added = {token: pack("<I", i) for token, i in added.items()}
        self.parts = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})").split if added else lambda text: [text]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = pack(f"<{len(ids := self.encode_ordinary(word))}I", *ids)
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        plain = lambda part: b"".join(map(self.__getitem__, self.split(part)))
        return b"".join(self.added[part] if k % 2 else plain(part) for k, part in enumerate(self.parts(text)))


@lru_cache(maxsize=1)
def text_ids(path: str) -> TextIds:
    """The process's encoder for the vocabulary at ``path``."""
    return TextIds(path)
