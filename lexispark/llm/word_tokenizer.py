"""Fast encoding of many texts with a ``tokenizers`` file.

The tokenizers used here never join the end of a word to the white space after
it, nor an ASCII letter to a full stop or comma.  So a text can be cut there and
encoded piece by piece with the same result.  Pieces recur all the time; each
worker remembers their ids, by a 64-bit hash, and puts texts together from them
with array operations.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np

from lexispark.llm.text_arrays import WHITE_BYTES, span_hashes

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_STOPS = np.zeros(256, bool)
_STOPS[[ord("."), ord(",")]] = True


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer itself does without adding special tokens."""

    def __init__(self, path: str, max_pieces: int = 1 << 20) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_pieces = max_pieces
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self._forget(max_pieces)

    def _forget(self, room: int) -> None:
        """Start anew with room for so many pieces, in the same arrays if they have the right size.

        Arrays that are made again for every batch would leave a worker with
        far more memory than it uses.
        """
        slots = 1 << (2 * max(room, self.max_pieces) - 1).bit_length()
        if len(self.hashes) == slots and len(self.ids) == 4 * slots:
            self.hashes.fill(0)
        else:
            self.hashes = np.zeros(slots, np.uint64)  # a piece is in the first free slot from its hash on; 0 is free
            self.starts, self.sizes = np.zeros(slots, np.int64), np.zeros(slots, np.int32)  # of each piece's ids in self.ids
            self.ids = np.empty(4 * slots, "<u4")
        self.n_pieces = self.n_ids = 0

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens; a null text has none."""
        data = [(t or "").encode("utf-8", "replace") for t in texts]
        ends = np.cumsum([len(d) for d in data])
        joined = b"".join(data)
        if not joined:
            return [b""] * len(texts)
        raw = np.frombuffer(joined, np.uint8)
        white = WHITE_BYTES[raw]
        cut = np.ones(len(raw) + 1, bool)
        cut[1:-1] = (white[1:] & ~white[:-1]) | (_STOPS[raw[1:]] & _LETTERS[raw[:-1]])
        cut[ends] = True
        bounds = np.flatnonzero(cut)
        hashes = np.maximum(span_hashes(raw, bounds), np.uint64(1))
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        at = self._find(distinct, first, bounds, joined)
        starts, sizes = self.starts[at][place], self.sizes[at][place]
        after = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - after + sizes, sizes) + np.arange(after[-1])]
        text_ends = np.append(0, after)[np.searchsorted(bounds, np.append(0, ends))]
        return [ids[a:b].tobytes() for a, b in zip(text_ends, text_ends[1:])]

    def _find(self, distinct: np.ndarray, first: np.ndarray, bounds: np.ndarray, joined: bytes) -> np.ndarray:
        """The slot of each distinct piece; new pieces are encoded first."""
        if self.n_pieces + len(distinct) > self.max_pieces:
            self._forget(len(distinct))
        slots = self._slots(distinct)
        new = np.flatnonzero(self.hashes[slots] == 0)
        left = new
        while len(left):  # of new pieces that want the same slot one gets it, and the others look on
            self.hashes[slots[left]] = distinct[left]
            left = left[self.hashes[slots[left]] != distinct[left]]
            slots[left] = self._slots(distinct[left])
        for part in np.split(new, range(5_000, len(new), 5_000)):
            pieces = [joined[a:b].decode() for a, b in zip(bounds[first[part]].tolist(), bounds[first[part] + 1].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ends = self.n_ids + np.cumsum(sizes)
            self._append(np.fromiter(chain.from_iterable(found), "<u4", int(sizes.sum())))
            self.starts[slots[part]], self.sizes[slots[part]] = ends - sizes, sizes
        self.n_pieces += len(new)
        return slots

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or the free one where it belongs."""
        last = len(self.hashes) - 1
        slots, left = (hashes & np.uint64(last)).astype(np.int64), np.arange(len(hashes))
        while len(left):
            held = self.hashes[slots[left]]
            left = left[(held != 0) & (held != hashes[left])]
            slots[left] = (slots[left] + 1) & last
        return slots

    def _append(self, ids: np.ndarray) -> None:
        after = self.n_ids + len(ids)
        if after > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.n_ids], np.empty(after, "<u4")])
        self.ids[self.n_ids : after] = ids
        self.n_ids = after


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and worker process, kept between tasks."""
    return WordTokenizer(path)
