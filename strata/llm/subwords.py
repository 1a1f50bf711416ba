"""Subword ids of whole texts for byte-level BPE vocabularies.

Byte-level BPE first splits a text into letter runs, digit runs, other runs
and white space, each with the one space before it, and never merges across
them.  ``Encoder`` cuts a block of texts at places that are such borders
whatever follows, hashes the pieces with numpy, and has the tokenizer encode
each different piece once.  The ids equal those of encoding whole texts.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from strata.llm.words import ALL_CODES, Texts, WHITE, grouped, span_hashes

KEPT_PIECES = 400_000

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
# ASCII signs that always part from letters: not the apostrophe (contractions)
# and not the bar (special tokens such as <|endoftext|>).
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"]] = True
# First bytes of characters that may be white space outside ASCII.
_MAYBE_WHITE = np.zeros(256, bool)
_MAYBE_WHITE[[0xC2, 0xE1, 0xE2, 0xE3]] = True

_tokenizers: dict[str, "Encoder"] = {}


def tokenizer_path(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "Encoder":
    """One encoder for each vocabulary and process, as it keeps what it learns."""
    if path not in _tokenizers:
        _tokenizers[path] = Encoder(path)
    return _tokenizers[path]


def piece_starts(texts: Texts) -> np.ndarray:
    """Where texts can be cut so that each piece is encoded on its own.

    That is at the start of a text; before a single white-space character
    between two others; between an ASCII letter and a sign."""
    data = texts.data
    n = len(data)
    cut = np.zeros(n, bool)
    if n > 3:
        white, high = WHITE[data], data >= 0x80
        lead = _MAYBE_WHITE[data]
        odd_after = np.zeros(n, bool)  # the character that ends before may be white space
        odd_after[2:] |= lead[:-2] & high[1:-1]
        odd_after[3:] |= lead[:-3] & high[2:-1] & high[1:-2]
        cut[1:-1] = white[1:-1] & ~white[:-2] & ~white[2:] & ~lead[2:] & ~odd_after[1:-1]
        letter, sign = _LETTER[data], _SIGN[data]
        cut[1:] |= letter[:-1] & sign[1:] | sign[:-1] & letter[1:]
        inner = texts.offsets[1:-1]
        # a white-space character beside a text's border is not between two others
        for at in (inner[inner < n], inner[(inner > 0) & (inner <= n)] - 1):
            cut[at[white[at]]] = False
    starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    cut[starts] = True
    return np.flatnonzero(cut)


class Encoder:
    """Ids by ``tokenizers`` without added begin or end tokens; special strings
    inside a text become their special token, as is the library's default."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]
        ends = self.ends[-1] + np.cumsum([len(x) for x in found])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.ends[-1]:ends[-1]] = np.fromiter((i for x in found for i in x), np.uint32, int(ends[-1] - self.ends[-1]))
        self.known.update(zip(hashes, range(len(self.ends) - 1, len(self.ends) - 1 + len(found))))
        self.ends = np.concatenate([self.ends, ends])

    def pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The start of every piece and its number in this encoder's store."""
        starts = piece_starts(texts)
        if not len(starts):
            return starts, np.empty(0, np.int64)
        if len(self.known) > KEPT_PIECES:
            self._forget()
        hashes = span_hashes(texts.data, starts, ALL_CODES)
        first, which = grouped(hashes)
        keys = hashes[first].tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if new:
            ends = np.append(starts[1:], len(texts.data))
            raw = texts.data.tobytes()
            at = first[new]
            self._learn([keys[i] for i in new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        return starts, np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and for each text where its ids start."""
        return self.ids_of(texts, *self.pieces(texts))

    def ids_of(self, texts: Texts, starts: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same from the block's pieces.  Numbers hold until pieces are
        looked up again, as the store may then be emptied."""
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        total = np.concatenate([[0], np.cumsum(sizes)])
        take = np.arange(total[-1]) + np.repeat(self.ends[numbers] - total[:-1], sizes)
        return self.ids[take], total[np.searchsorted(starts, texts.offsets)]
