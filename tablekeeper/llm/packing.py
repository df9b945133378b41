"""Packing of documents into training sequences of a fixed length: best-fit decreasing, certified by lower bounds.

Pieces are dealt over partitions, each packed on its own. Dual feasible functions give a number of sequences that
no packing of a partition can go below. Where that is reached, the partition is done; the others exchange their
pieces and are packed again, for as long as that saves sequences.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator
from functools import reduce
from itertools import count
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekeeper import runtime
from tablekeeper.llm.text import Texts, byte_set, kept, range_hashes, slices, spread, words_of

LENGTH = 4096
END_OF_DOCUMENT = 1
#: Pieces that one task packs.
PART_PIECES = 100_000
#: Distinct words whose ids a worker keeps; when so many are held, it starts anew.
KEPT_WORDS = 1_000_000


class WordTokenizer:
    """Ids of whole texts for a tokenizer that treats what stands between white space on its own.

    Each distinct word is tokenized once, so that time follows the vocabulary and not the text.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.encode = tokenizer.encode_batch_fast
        self.forget()
        # Where the tokenizer ignores case, a word counts as one however it is written. Its special tokens don't, so
        # words with a character that starts one are taken as written.
        self.lower = self._ids([ascii_uppercase]) == self._ids([ascii_lowercase])
        starts = {t.content.encode()[0] for t in tokenizer.get_added_tokens_decoder().values() if t.content}
        self.special = byte_set(starts.__contains__)

    def forget(self) -> None:
        """Start anew with no known word."""
        self.hashes, self.start, self.size, self.pool = (np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int32, np.uint32))

    def _ids(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.encode(words, add_special_tokens=False)]

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of consecutive texts, and where each text's begin (one bound more than texts)."""
        words = words_of(texts)
        written = range_hashes(texts, words.starts, words.ends, lower=self.lower)
        marks = np.concatenate([[0], np.cumsum(self.special[texts.data])])
        special = marks[words.ends] > marks[words.starts]
        written[special] = range_hashes(texts, words.starts[special], words.ends[special], 2)
        hashes, at, which = np.unique(written, return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        found = []
        for low in range(0, len(new), 5000):
            found += self._ids([texts.data[words.starts[k] : words.ends[k]].tobytes().decode() for k in at[new[low : low + 5000]]])
        size = np.fromiter(map(len, found), np.int32, len(found)) // 4
        place = np.searchsorted(self.hashes, hashes[new])
        self.start = np.insert(self.start, place, len(self.pool) + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.hashes = np.insert(self.hashes, place, hashes[new])
        self.pool = np.concatenate([self.pool, np.frombuffer(b"".join(found), np.uint32)])
        known = np.searchsorted(self.hashes, hashes)[which]
        length = self.size[known].astype(np.int64)
        return self.pool[spread(self.start[known], length)], np.concatenate([[0], np.cumsum(length)])[words.first]


def tokenize(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Tokenize each document and cut it into pieces of at most ``length`` tokens.

    Columns: ``id_col``, ``piece`` from 0, ``start`` (tokens of the document before it), ``length``, and ``ids``, the
    tokens as little-endian unsigned 32-bit numbers. A document ends with the token 1, so a null or empty text has it
    alone. Texts shorter than a sequence are never cut.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = kept(shared.value, WordTokenizer)
        for batch, texts in slices(batches, use_kept=True):
            ids, bounds = tokens(texts)
            ids = np.insert(ids, bounds[1:], END_OF_DOCUMENT).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            cut = -(-np.diff(bounds) // length)
            row = np.repeat(np.arange(len(texts)), cut)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(cut) - cut, cut)
            cuts = np.append(bounds[row] + piece * length, bounds[-1])
            blobs = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * length), pa.array(np.diff(cuts)), blobs],
                names=["id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(work, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below, from two families of dual feasible functions."""
    number = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    upto, total = np.cumsum(number), np.cumsum(number * size)
    best = -(-int(total[-1]) // capacity)
    # Sizes over capacity - t count as a whole bin, sizes under t as nothing.
    t = np.arange(1, capacity // 2 + 1)
    best = max(best, int(np.max(-(-((upto[-1] - upto[capacity - t]) * capacity + total[capacity - t] - total[t - 1]) // capacity))))
    for k in range(1, 21):
        # A size is rounded down to a multiple of 1/k once it is scaled by k + 1, unless it is one exactly.
        scaled = (k + 1) * size
        worth = np.where(scaled % capacity == 0, scaled * k, scaled // capacity * (k + 1) * capacity)
        best = max(best, -(-int((number * worth).sum()) // (k * (k + 1) * capacity)))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The bin and the offset of each size, and the number of bins: each goes where it leaves the least room."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    rooms: list[deque[int]] = [deque() for _ in range(capacity + 1)]
    open_rooms = used = 0
    for n in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[n])
        fits = open_rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = rooms[room].popleft()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, at, used = capacity, used, used + 1
        bins[n], offsets[n] = at, capacity - room
        if room > size:
            rooms[room - size].append(at)
            open_rooms |= 1 << (room - size)
    return bins, offsets, used


def pack(pieces: DataFrame, keys: list[str], length_col: str = "length", capacity: int = LENGTH, part_pieces: int = PART_PIECES) -> DataFrame:
    """Give each piece a sequence and a place in it: ``keys``, ``length_col``, ``sequence_id``, ``offset``.

    ``keys`` tell pieces apart. Lengths lie between 1 and ``capacity``. Each round's result is a written table.
    """
    folder = runtime.new_work_dir(pieces.sparkSession, "packing")
    rest = pieces.select(*keys, length_col)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest.schema) + ", bin long, offset long, part long, bins long, bound long"
    names = [part.split()[0] for part in schema.split(", ")]

    def pack_part(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows[length_col].to_numpy()
        bins, offsets, used = best_fit_decreasing(sizes, capacity)
        return rows.assign(bin=bins, offset=offsets, bins=used, bound=fewest_bins(sizes, capacity))[names]

    def parts_and_bins(packed: DataFrame) -> tuple[int, int]:
        found = packed.groupBy("part").agg(F.first("bins").alias("bins")).agg(F.count("*"), F.sum("bins")).first()
        return found[0], found[1] or 0

    done, before, bins_before = [], None, 0
    for nth in count():
        parts = max(1, -(-rest.count() // part_pieces))
        dealt = rest.withColumn("part", F.pmod(F.xxhash64(*keys, F.lit(nth)), F.lit(parts)))
        packed = runtime.materialize(dealt.groupBy("part").applyInPandas(pack_part, schema), f"{folder}/round-{nth}")
        packed = packed.withColumn("round", F.lit(nth).cast("long"))
        if before is not None and parts_and_bins(packed)[1] >= bins_before:
            done.append(before)
            break
        gaps = packed.where("bins > bound")
        done.append(packed.where("bins = bound"))
        gap_parts, bins_before = parts_and_bins(gaps)
        if gap_parts < 2:
            done.append(gaps)
            break
        before, rest = gaps, gaps.select(*keys, length_col)
    number = F.shiftleft(F.shiftleft(F.col("round"), 36) + F.col("part"), 20) + F.col("bin")
    return reduce(DataFrame.unionByName, done).select(*keys, length_col, number.alias("sequence_id"), "offset")


def run_pack_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize every document and pack all pieces; each piece's tokens are returned as their checksum."""
    return pack_documents(spark, spark.read.parquet(f"{root}/documents.parquet"), tokenizer)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = runtime.materialize(tokenize(docs, Path(path).read_text(encoding="utf-8")), f"{runtime.new_work_dir(spark, 'tokens')}/pieces")
    placed = pack(pieces, ["doc_id", "piece"]).drop("length")
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).join(placed, ["doc_id", "piece"])
