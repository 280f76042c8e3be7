"""Sets of word shingles as 64-bit hashes, and groups of table rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class ShingleHasher(dict):
    """Hashes the shingles of texts; remembers the hashes of words it has met.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    """

    def __init__(self, width: int = 5, remembered: int = 500_000):
        super().__init__()
        self.width, self._remembered = width, remembered

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self._remembered:
            self[word] = value
        return value

    def distinct(self, text: bytes) -> np.ndarray:
        """The text's distinct shingles in ascending order; a shorter text is one shingle."""
        words = text.lower().split()
        n = len(words) - self.width + 1
        if n < 1:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)] if words else [], np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        mixed = np.zeros(n, np.uint64)
        for i in range(self.width):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * _FACTORS[i % len(_FACTORS)] + hashes[i : i + n]
        return np.unique(mixed ^ (mixed >> np.uint64(32)))


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Whole groups of rows that are equal in the first column, by which the rows are sorted.

    Gives tables with the first and last row of each of their groups, so that columns can be
    converted once for many small groups.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        begins = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        last = int(begins[-1]) if len(begins) else 0
        if waiting and waiting[0].column(0)[0].as_py() != keys[0]:
            yield _split(waiting)
            waiting = []
        if last:
            yield _split([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield _split(waiting)


def _split(batches: list[pa.RecordBatch]) -> tuple[pa.Table, list[tuple[int, int]]]:
    table = pa.Table.from_batches(batches)
    keys = table.column(0).to_numpy()
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return table, list(zip(cuts, cuts[1:]))
