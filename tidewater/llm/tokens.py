"""Byte-level BPE token ids of whole texts, with the ids of frequent words kept."""

from __future__ import annotations

import base64
import os
import sys
from array import array
from functools import lru_cache

# The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# The vocabulary's one special token; its id follows those of the file.
END_OF_TEXT = "<|endoftext|>"
# Words whose ids one process keeps: about 70 MB.
KEPT_WORDS = 400_000


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class _OtherSpace(Exception):
    """A text has more than single blanks and line ends between its words."""


class _WordIds(dict):
    """The ids, as bytes, of words that follow ``before``; all of ``kept`` are emptied when they hold KEPT_WORDS."""

    def __init__(self, encode, before: str, kept: list[_WordIds]) -> None:
        super().__init__()
        self.encode, self.before, self.kept = encode, before, kept
        kept.append(self)

    def __missing__(self, word: str) -> bytes:
        if word.split() != [word]:
            raise _OtherSpace
        if sum(map(len, self.kept)) >= KEPT_WORDS:
            for words in self.kept:
                words.clear()
        ids = self[word] = packed(self.encode(self.before + word))
        return ids


class TokenIds:
    """Encodes texts with the vocabulary file in ``tokenizer_dir``; END_OF_TEXT in a text is its one token."""

    def __init__(self, tokenizer_dir: str) -> None:
        import tiktoken

        with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as f:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, f)}
        self.encode = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        kept: list[_WordIds] = []
        self.first, self.later = _WordIds(self.encode, "", kept), _WordIds(self.encode, " ", kept)
        self.line_end = packed(self.encode("\n"))
        self.end_of_text = packed([len(ranks)])

    def __call__(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers.

        A token never spans the blank or line end between two words, so the
        ids are those of each word with the blank before it. Texts with any
        other white space are encoded in one piece.
        """
        if not text:
            return b""
        if END_OF_TEXT in text:
            return self.end_of_text.join(map(self, text.split(END_OF_TEXT)))
        try:
            lines = []
            for line in text.split("\n"):
                start, *rest = line.split(" ")
                lines.append(self.first[start] + b"".join(map(self.later.__getitem__, rest)))
            return self.line_end.join(lines)
        except _OtherSpace:
            return packed(self.encode(text))


@lru_cache(maxsize=2)
def token_ids(tokenizer_dir: str) -> TokenIds:
    """One encoder per process and folder."""
    return TokenIds(tokenizer_dir)
