"""Benchmark decontamination with a positional inverted index of the training texts.

The index is divided by document: each row holds the postings of some consecutive texts, so a search reads it where
it lies and moves no postings. A phrase is looked up from its rarest term: that term's postings, moved back by its
place in the phrase, are the possible starts, and each further term in order of frequency strikes out those where it
does not follow. A proximity search asks instead that every term stands within a reach of the rarest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper import runtime
from tablekeeper.llm.text import byte_set, map_texts, range_hashes, slices, words_of

WINDOW = 13
#: Words of benchmark text searched for in one pass; a larger benchmark takes several.
PASS_WORDS = 2_000_000
#: Letters, digits and every byte of a character beyond ASCII.
IN_WORD = byte_set(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)


class Phrases:
    """The windows of some items as rows of term numbers, -1 where a short item's only window has ended."""

    def __init__(self, items: list[list[int]], window: int):
        words = [np.array(x, np.int64) for x in items]
        self.terms = np.unique(np.concatenate(words)) if words else np.zeros(0, np.int64)
        rows, self.item = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
        for n, hashes in enumerate(words):
            known = np.searchsorted(self.terms, hashes)
            if 0 < len(known) < window:
                known = np.append(known, np.full(window - len(known), -1))
            if len(known):
                rows.append(np.lib.stride_tricks.sliding_window_view(known, window))
                self.item.append(np.full(len(rows[-1]), n))
        self.rows, self.item = np.concatenate(rows), np.concatenate(self.item)
        self.length = (self.rows >= 0).sum(axis=1)


def build_index(docs: DataFrame, terms: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of every text for the sorted term fingerprints ``terms``, all that a search can ask for.

    A row holds consecutive texts: their ids, where each one's words begin, and for each term that occurs its
    positions, counted through all the row's words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch, texts in slices(batches):
            words = words_of(texts, IN_WORD)
            hashes = range_hashes(texts, words.starts, words.ends, lower=True).view(np.int64)
            term = np.searchsorted(terms, hashes)
            at = np.flatnonzero(terms[np.minimum(term, len(terms) - 1)] == hashes) if len(terms) else np.zeros(0, np.int64)
            order = np.argsort(term[at], kind="stable")
            found, counts = np.unique(term[at], return_counts=True)
            ids = batch.column("id")
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *(pa.array([x.astype(np.int32).tobytes()]) for x in (words.first, found, counts, at[order]))],
                names=["ids", "first", "terms", "counts", "positions"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(work, f"ids array<{kind}>, first binary, terms binary, counts binary, positions binary")


def term_frequencies(index: DataFrame, n_terms: int) -> np.ndarray:
    """How often each term occurs in all texts; tasks add up their rows before anything moves."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms, counts in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total[np.frombuffer(terms, np.int32)] += np.frombuffer(counts, np.int32)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    found = index.select("terms", "counts").mapInArrow(work, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(n_terms, np.int64)
    frequency[found["term"]] = found["n"]
    return frequency


def _search(phrases: Phrases, order: np.ndarray, reach: int | None, first: np.ndarray, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrases found among one index row's words, and where: the first word, or the rarest for a reach."""
    size = int(first[-1]) + 1
    keys = np.repeat(terms, counts).astype(np.int64) * size + positions
    bounds = np.searchsorted(keys, np.arange(len(phrases.terms) + 1) * size)
    rarest = phrases.rows[np.arange(len(order)), order[:, 0]]
    n = bounds[rarest + 1] - bounds[rarest]
    phrase = np.repeat(np.arange(len(order)), n)
    at = keys[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(bounds[rarest], n)] % size
    start = at - (order[phrase, 0] if reach is None else 0)
    text = np.searchsorted(first, at, side="right") - 1
    last = start + phrases.length[phrase] if reach is None else at
    inside = (start >= first[text]) & (last <= first[text + 1])
    phrase, start, text = phrase[inside], start[inside], text[inside]
    for k in range(1, order.shape[1]):
        term = phrases.rows[phrase, order[phrase, k]]
        if reach is None:
            wanted = term * size + start + order[phrase, k]
            near = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted if len(keys) else np.zeros(len(term), bool)
        else:
            low = term * size + np.maximum(first[text], start - reach)
            near = np.searchsorted(keys, low) < np.searchsorted(keys, term * size + np.minimum(first[text + 1], start + reach + 1))
        keep = near | (term < 0)
        phrase, start, text = phrase[keep], start[keep], text[keep]
    return phrase, start


def find(index: DataFrame, items: list, phrases: Phrases, reach: int | None = None) -> DataFrame:
    """Each text with an occurrence of an item's phrase: ``id``, ``item_id`` and ``hit``, the numbers of the words hit.

    With ``reach``, a phrase's terms may stand in any order within that many words of its rarest, which is what
    ``hit`` then names.
    """
    frequency = np.append(term_frequencies(index, len(phrases.terms)), np.iinfo(np.int64).max)
    order = np.argsort(frequency[phrases.rows], axis=1, kind="stable")
    shared = index.sparkSession.sparkContext.broadcast((items, phrases, order))
    kind = index.schema["ids"].dataType.elementType

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, phrases, order = shared.value
        for batch in batches:
            for n in range(batch.num_rows):
                first, *postings = (np.frombuffer(batch.column(c)[n].as_py(), np.int32).astype(np.int64) for c in ("first", "terms", "counts", "positions"))
                phrase, start = _search(phrases, order, reach, first, *postings)
                length = phrases.length[phrase] if reach is None else np.ones(len(phrase), np.int64)
                word = np.repeat(start, length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                hits = np.unique(np.column_stack([np.repeat(phrases.item[phrase], length), word]), axis=0)
                text = np.searchsorted(first, hits[:, 1], side="right") - 1
                hits, text = hits[np.lexsort((hits[:, 1], hits[:, 0], text))], np.sort(text)
                new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(hits[:, 0], prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("ids")[n].values.take(pa.array(text[new])),
                        pa.array([items[i] for i in hits[new, 0]], pa.string()),
                        pa.ListArray.from_arrays(pa.array(np.append(new, len(hits)).astype(np.int32)), pa.array((hits[:, 1] - first[text]).astype(np.int32))),
                    ],
                    names=["id", "item_id", "hit"],
                )

    return index.select("ids", "first", "terms", "counts", "positions").mapInArrow(work, f"id {kind.simpleString()}, item_id string, hit array<int>")


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, reach: int | None = None
) -> DataFrame:
    """How much of each document occurs in benchmark items; one row per row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits, A-Z lower-cased. A word is hit
    if it lies in any occurrence of ``window`` consecutive words of an item; a shorter item is one window. Columns:
    ``id_col``, ``n_words``, ``n_hit`` and ``items``, the sorted ids, as strings, of the items that occur. A null
    text has no words, nor has an item without any. The benchmark is collected in passes of bounded size.
    """

    def count():
        return lambda _, texts: [words_of(texts, IN_WORD).counts.astype(np.int64)]

    def hashes():
        def work(_: pa.RecordBatch, texts) -> list:
            words = words_of(texts, IN_WORD)
            found = range_hashes(texts, words.starts, words.ends, lower=True).view(np.int64)
            return [pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), pa.array(found))]

        return work

    folder = runtime.new_work_dir(docs.sparkSession, "contamination")
    items = runtime.materialize(map_texts(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"), "text", hashes, "words array<long>", ["item_id"]), f"{folder}/items")
    passes = max(1, -(-(items.agg(F.sum(F.size("words"))).first()[0] or 0) // PASS_WORDS))
    found = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(passes)) == k).collect()
        phrases = Phrases([r["words"] for r in part], window)
        index = runtime.materialize(build_index(docs, phrases.terms, id_col, text_col), f"{folder}/index-{k}")
        found.append(find(index, [r["item_id"] for r in part], phrases, reach))
    hits = reduce(DataFrame.unionByName, found).groupBy("id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items")
    )
    words = map_texts(docs, text_col, count, "n_words long", [id_col])
    none = F.array().cast("array<string>")
    return words.join(hits.withColumnRenamed("id", id_col), id_col, "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def is_contaminated() -> F.Column:
    """At least a twentieth of the words, and not none, are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def run_find_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document against every benchmark item."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), is_contaminated().alias("contaminated"))
