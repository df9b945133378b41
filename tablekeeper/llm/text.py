"""Whole-column views of texts inside a task: bytes, words and fingerprints as numpy arrays.

A task's batches are cut into slices of bounded size, so memory does not follow the batch. A fingerprint is a
64-bit polynomial over random byte values; equal words and equal windows always have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19


def byte_set(keep) -> np.ndarray:
    """A table over the 256 byte values of those for which ``keep`` is true."""
    return np.array([bool(keep(b)) for b in range(256)])


#: Bytes of words divided by ASCII white space only.
NOT_SPACE = byte_set(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: The same bytes with A-Z lower-cased.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@dataclass
class Texts:
    """Consecutive texts: all their bytes, and where each text begins (one bound more than texts)."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of consecutive texts: byte positions, and the number of each text's first word (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def texts_of(column: pa.Array) -> Texts:
    """View a string column; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


#: A large helper that a worker keeps from one task to the next, by what it was made from.
_KEPT: dict = {}


def kept(source: str, make: Callable):
    """``make(source)``, made once for consecutive tasks of a worker and forgotten when it turns to other texts."""
    if source not in _KEPT:
        _KEPT.clear()
        _KEPT[source] = make(source)
    return _KEPT[source]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES, use_kept: bool = False) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches so that each piece holds about ``limit`` bytes of text, or one longer text.

    After the last one, the worker returns the memory of past batches, which it would hold until its next task.
    What an earlier task kept goes first, unless ``use_kept``.
    """
    if not use_kept:
        _KEPT.clear()
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = texts_of(batch.column(column)).bounds
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + limit, side="right")) - 1)
            part = batch.slice(low, high - low)
            yield part, texts_of(part.column(column))
            low = high
    pa.default_memory_pool().release_unused()


def words_of(texts: Texts, inside: np.ndarray = NOT_SPACE) -> Words:
    """Find the runs of bytes in ``inside``; a word never crosses from one text into the next."""
    n = len(texts.data)
    mask = inside[texts.data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = mask[:-1], mask[1:]
    before[texts.bounds[texts.bounds < n]] = False
    after[texts.bounds[texts.bounds > 0] - 1] = False
    starts = np.flatnonzero(mask & ~before)
    return Words(starts, np.flatnonzero(mask & ~after) + 1, np.searchsorted(starts, texts.bounds))


def _odd(seed: int) -> int:
    return int(np.random.default_rng(seed).integers(1 << 62, dtype=np.int64)) * 8 + 5 & (1 << 64) - 1


#: Powers of each base so far needed in this process.
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < size:
        powers = np.full(1 << max(10, size.bit_length()), base, dtype=np.uint64)
        powers[0] = 1
        _POWERS[base] = np.cumprod(powers, dtype=np.uint64)
    return _POWERS[base]


@lru_cache(maxsize=16)
def _byte_values(seed: int, lower: bool) -> np.ndarray:
    values = np.random.default_rng(seed + 1000).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return values[LOWER] if lower else values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """The polynomial of each range of ``values``, wherever the range stands."""
    base, size = _odd(seed), len(values) + 1
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, size)[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), size)[starts])


def range_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, seed: int = 1, lower: bool = False) -> np.ndarray:
    """A fingerprint of the bytes of each range, A-Z lower-cased first if ``lower``."""
    return _ranges(_byte_values(seed, lower)[texts.data], starts, ends, seed)


def window_hashes(words: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """A fingerprint of each run of ``size`` word fingerprints; entry i is the run that starts at word i."""
    starts = np.arange(max(0, len(words) - size + 1))
    return _ranges(words, starts, starts + size, seed + 50)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """The numbers of the words at which a window of ``size`` words of one text starts."""
    room = np.repeat(words.first[1:], words.counts) - np.arange(len(words.starts))
    return np.flatnonzero(room >= size)


def map_texts(docs: DataFrame, text_col: str, make: Callable, fields: str, keep: list[str], **also: Column) -> DataFrame:
    """Add columns computed from each whole text: the columns ``keep`` as they are, then ``fields`` (a DDL string).

    ``make()`` runs once in each task and returns a function of (batch, texts) that gives one array per field. The
    batch also has the columns ``also``. No other column of ``docs`` is read.
    """
    added, kept = StructType.fromDDL(fields), len(keep)
    rows = docs.select(*(F.col(c).alias(f"_{n}") for n, c in enumerate(keep)), F.col(text_col).alias("text"), *(c.alias(n) for n, c in also.items()))

    names = [*rows.columns[:kept], *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch, texts in slices(batches):
            new = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(batch, texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *new], names=names)

    found = rows.mapInArrow(run, StructType([*rows.schema.fields[:kept], *added.fields]))
    return found.toDF(*keep, *added.names)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers in each range of ``lengths[i]`` from ``starts[i]``, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def spaced(texts: Texts, words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's words that ``keep`` marks, joined by one space."""
    starts, lengths = words.starts[keep], (words.ends - words.starts)[keep] + 1
    data = texts.data[np.minimum(spread(starts, lengths), max(0, len(texts.data) - 1))]
    ends = np.cumsum(lengths)
    data[ends - 1] = 0x20
    kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
    bounds = np.concatenate([[0], ends])[kept]
    # The space after a text's last word goes.
    last = bounds[1:][np.diff(kept) > 0] - 1
    data = np.delete(data, last)
    bounds = bounds - np.concatenate([[0], np.cumsum(np.diff(kept) > 0)])
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
