"""Removal of passages that an earlier document holds too, word by word.

A window is a run of words; it is repeated if it also starts in a document with a smaller id. Most windows occur
once, so a sketch of all windows comes first and only those it takes to be repeated are grouped. The sketch counts a
window by the smallest fingerprint among its shorter runs. Neighbouring windows mostly share that run, so there are
few to count, and equal windows always share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekeeper.llm import sketch
from tablekeeper.llm.text import Texts, Words, range_hashes, slices, spaced, whole_windows, window_hashes, words_of

WINDOW = 50
#: Windows that a task holds to settle repeats among its own documents before anything moves.
HELD_WINDOWS = 1_000_000
#: Neighbouring windows share the run they are counted by for about half a run; words of prose have some six bytes.
BYTES_A_WORD = 6


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    least, done = values, 1
    while done < width:
        step = min(done, width - done)
        least, done = np.minimum(least[:-step], least[step:]), done + step
    return least


def _windows(texts: Texts, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their fingerprints, the words where windows start, and the run that each window is counted by."""
    words = words_of(texts)
    hashes, at = range_hashes(texts, words.starts, words.ends), whole_windows(words, window)
    run = window // 2
    keys = _least_of(window_hashes(hashes, run), window - run + 1)[at] if len(at) else np.zeros(0, np.uint64)
    return words, hashes, at, keys


def _sketch_width(docs: DataFrame, window: int) -> int:
    """Counters for as many runs as texts of this size count."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return sketch.width_for(4 * size // (BYTES_A_WORD * window))


def _count_windows(docs: DataFrame, window: int, width: int) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            words, _, at, keys = _windows(texts, window)
            owner = words.text_of_word()[at]
            new = np.ones(len(at), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            cell, n = np.unique(sketch.cells(keys[new], width), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], names=["cell", "n"])

    return docs.select("text").mapInArrow(work, "cell long, n long")


def _maybe_repeated_windows(docs: DataFrame, bits: np.ndarray, window: int) -> DataFrame:
    """Windows to compare between tasks, and runs of windows already known to be repeated.

    Of equal windows in one task only that of the smallest id is sent on, so a passage in very many documents makes
    as many rows as there are tasks. The others have ``settled`` set and a key of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def settle(held: list[np.ndarray]) -> pa.RecordBatch:
        a, b, doc, word = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((doc, b, a))
        a, b, doc, word = a[order], b[order], doc[order], word[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        first = doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(a) else doc
        known = doc > first
        order = np.flatnonzero(known)[np.lexsort((word[known], doc[known]))]
        d, w = doc[order], word[order]
        start = np.ones(len(d), bool)
        start[1:] = (d[1:] != d[:-1]) | (w[1:] != w[:-1] + 1)
        start = np.flatnonzero(start)
        length = np.diff(np.append(start, len(d)))
        # A document that holds a window twice sends it once for each place.
        rest = ~known
        columns = [
            np.concatenate([a[rest].view(np.int64), d[start]]), np.concatenate([b[rest].view(np.int64), w[start]]),
            np.concatenate([doc[rest], d[start]]), np.concatenate([word[rest], w[start]]).astype(np.int32),
            np.concatenate([np.ones(rest.sum(), np.int32), length.astype(np.int32)]), np.arange(rest.sum() + len(start)) >= rest.sum(),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "id", "word", "n", "settled"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch, texts in slices(batches):
            words, hashes, at, keys = _windows(texts, window)
            at = at[sketch.maybe_repeated(shared.value, keys)]
            if not len(at):
                continue
            owner = words.text_of_word()[at]
            doc = batch.column("id").to_numpy(zero_copy_only=False)[owner]
            held.append([window_hashes(hashes, window, 3)[at], window_hashes(hashes, window, 4)[at], doc, at - words.first[owner]])
            size += len(at)
            if size > HELD_WINDOWS:
                yield settle(held)
                held, size = [], 0
        if held:
            yield settle(held)

    return docs.mapInArrow(work, "a long, b long, id long, word int, n int, settled boolean")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Take out every word that lies in a window of ``window`` words which a document with a smaller id has too.

    Words are divided by ASCII white space and compared as they are. Windows are judged on the input, not on what is
    left. Columns: ``id_col`` (an integer, unique), ``n_words``, ``n_removed`` and ``text``, the words left, joined by
    one space. A null text has no words. Windows are told apart by 128 bits of fingerprint.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    width = _sketch_width(rows, window)
    bits = sketch.repeated(_count_windows(rows, window, width), width)
    found = _maybe_repeated_windows(rows, bits, window)
    first = F.min("id").over(Window.partitionBy("a", "b", "settled"))
    runs = found.withColumn("first", first).where(F.col("settled") | (F.col("id") > F.col("first")))
    removed = runs.groupBy("id").agg(F.collect_list("word").alias("word"), F.collect_list("n").alias("n"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            words = words_of(texts)
            column, sizes = batch.column("word"), batch.column("n").flatten().to_numpy()
            counts = np.array([len(x) if x.is_valid else 0 for x in column], np.int64)
            at = column.flatten().to_numpy() + np.repeat(words.first[:-1], counts)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + sizes + window - 1, -1)
            keep = np.cumsum(change[:-1]) == 0
            removed = np.diff(np.concatenate([[0], np.cumsum(~keep)])[words.first])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words.counts), pa.array(removed), spaced(texts, words, keep)], names=["id", "n_words", "n_removed", "text"])

    return rows.join(removed, "id", "left").mapInArrow(cut, "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)


def run_drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Clean every document of passages of 50 words or more that an earlier one has; the words left come as a digest."""
    left = drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
