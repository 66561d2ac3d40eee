"""Fast byte-level BPE of whole texts with a published vocabulary."""

from __future__ import annotations

import base64
import os

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's authors split text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NAME = "byte_bpe_50k"


class TextEncoder:
    """Token ids of texts, equal to those of the tokenizer file ``byte_bpe_50k.json``.

    A space before a visible character always starts a new piece, so a text can be cut there (but
    not at a space before other white space) and each stretch looked up in a table of those seen
    before. The table stops growing at ``room`` entries. Texts that spell out a special token go
    through the tokenizer file itself.
    """

    def __init__(self, folder: str, room: int = 400_000):
        self._folder, self._room, self._full = folder, room, None
        with open(os.path.join(folder, f"{NAME}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._special = "<|endoftext|>"
        self._bpe = tiktoken.Encoding(NAME, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}
        self._cut, self._loose = regex.compile(r" (?=\S)"), regex.compile(r" (?!\S)")

    def _ids(self, stretch: str) -> bytes:
        found = np.array(self._bpe.encode_ordinary(stretch), "<u2").tobytes()
        if len(self._known) < self._room and len(stretch) < 40:
            self._known[stretch] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 16-bit integers."""
        if self._special in text:
            self._full = self._full or Tokenizer.from_file(os.path.join(self._folder, f"{NAME}.json"))
            return np.array(self._full.encode(text, add_special_tokens=False).ids, "<u2").tobytes()
        first, *rest = self._cut.split(text) if self._loose.search(text) else text.split(" ")
        known, ids = self._known.get, self._ids
        return b"".join([ids(first), *[known(s) or ids(s) for s in [" " + r for r in rest]]])
