"""Spelling variants: words one letter apart, each led to the form that most texts use.

All words go into a trie and, reversed, into a second one, and the nodes of both are numbered. Cutting a word at a
position leaves a pair of numbers, one for the way to it from the front and one from the back. Skipping a letter leaves
another such pair. Words that differ by a replaced letter have the pair around that letter in common, and where one has
a letter more, its pair around the letter is the other's pair at the cut. So equal pairs give exactly the neighbours.

Sorted words walk a trie in order, so each task numbers its own branches with only the way to the last word in memory.
Nodes that a single word passes can't be in two words' pairs; they are left out, and with them most pairs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper import runtime
from tablekeeper.llm.text import LOWER, Texts, byte_set, slices, spread, words_of

LETTERS = 7
LEAST = 2
RATIO = 10
NOISE = 31
#: Words are split among tasks by so many letters; the numbers of shorter ways spell them out.
STEM = 3
LETTER = byte_set(lambda b: chr(b).isascii() and chr(b).isalpha())
#: The first byte of U+00C0 to U+00FF; with any byte after it, it is one of these letters.
ACCENTED = 0xC3
#: Words gathered before a task counts and hands them on.
HELD_WORDS = 2_000_000
#: Longer words are checksummed one by one.
SHORT_WORD = 64

_CRC = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
_CRC_STEP = _CRC ^ _CRC[0]


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes with A-Z lower-cased, and each run of letters (A-Z, U+00C0 to U+00FF): start, end, text."""
    shown = texts.data.copy()
    accented = texts.data == ACCENTED
    shown[accented] = ord("a")
    shown[np.flatnonzero(accented[:-1]) + 1] = ord("a")
    runs = words_of(Texts(shown, texts.bounds), LETTER)
    return LOWER[texts.data], runs.starts, runs.ends, runs.text_of_word()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, begun: np.ndarray) -> np.ndarray:
    """The CRC-32 of each range of bytes, continuing the checksums ``begun``."""
    out = np.empty(len(starts), np.uint32)
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    long = int(np.searchsorted(-lengths[order], -SHORT_WORD))
    for n in order[:long]:
        out[n] = zlib.crc32(data[starts[n] : ends[n]].tobytes(), int(begun[n]))
    order = order[long:]
    state, left = ~begun[order], -lengths[order]
    for k in range(-int(left[0]) if len(left) else 0):
        still = int(np.searchsorted(left, -k))
        part = state[:still]
        state[:still] = _CRC_STEP[(part ^ data[starts[order[:still]] + k]) & 0xFF] ^ (part >> np.uint32(8))
    out[order] = ~state
    return out


def _words(texts: Texts, ids: list[str], letters: int, noise: int) -> pa.Array:
    """All words of ``letters`` letters or more; where ``noise`` divides a run's checksum, the run has lost a letter."""
    data, starts, ends, owner = letter_runs(texts)
    behind = np.concatenate([[0], np.cumsum((data & 0xC0) == 0x80)])
    size = ends - starts - (behind[ends] - behind[starts])
    enough = size >= letters
    starts, ends, owner, size = starts[enough], ends[enough], owner[enough], size[enough]
    begun = np.array([zlib.crc32(f"{n}:".encode()) for n in ids], np.uint32)
    sums = checksums(data, starts, ends, begun[owner])
    cut = (sums % noise == 0) if noise else np.zeros(len(starts), bool)
    changed = []
    for a, b, h, n in zip(starts[cut], ends[cut], sums[cut], size[cut], strict=True):
        if n > letters:
            word = data[a:b].tobytes().decode()
            changed.append(word[: h % n] + word[h % n + 1 :])
    starts, lengths = starts[~cut], (ends - starts)[~cut]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    whole = pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[spread(starts, lengths)])])
    return pa.concat_arrays([whole, pa.array(changed, pa.large_string())])


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", letters: int = LETTERS, noise: int = NOISE) -> DataFrame:
    """(word, n): how often each word of ``letters`` letters or more occurs in all texts.

    A word is a run of the letters A-Z and U+00C0 to U+00FF with A-Z lower-cased. To try variants out on clean text,
    every run whose CRC-32 (of ``<id>:<run>``) ``noise`` divides loses one letter in that document; 0 turns this off.
    Null texts have no words; a null id is an empty one.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count(held: list[pa.Array]) -> pa.RecordBatch:
            found = pa.chunked_array(held).value_counts()
            return pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], names=["word", "n"])

        held: list[pa.Array] = []
        for batch, texts in slices(batches):
            held.append(_words(texts, batch.column("id").to_pylist(), letters, noise))
            if sum(map(len, held)) > HELD_WORDS:
                yield count(held)
                held = []
        if held:
            yield count(held)

    rows = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _common(a: str, b: str) -> int:
    """How many letters two words share from the start."""
    for n, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return n
    return min(len(a), len(b))


def number_ways(words: Iterator[str], task: int) -> Iterator[list[int]]:
    """For sorted words, the numbers of the trie nodes on the way to each that another word passes too.

    Entry i is the node after i letters. All words with the same first ``STEM`` letters must come to one task.
    """
    way, last, shared, made = [0], None, 0, task << 40 | 1 << 32
    for word in words:
        common = 0 if last is None else _common(last, word)
        if last is not None:
            yield way[: max(shared, common, STEM - 1) + 1]
        del way[common + 1 :]
        for depth in range(common, len(word)):
            if depth < STEM - 1:
                way.append(way[-1] << 8 | ord(word[depth]))
            else:
                made += 1
                way.append(made)
        last, shared = word, common
    if last is not None:
        yield way[: max(shared, STEM - 1) + 1]


def _with_ways(words: DataFrame, name: str, backward: bool) -> DataFrame:
    """Add the numbers of the shared nodes on each word's way through the trie, or through that of reversed words."""
    key = F.reverse("word") if backward else F.col("word")
    names = [*words.columns, name]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def keys() -> Iterator[str]:
            for batch in batches:
                if batch.num_rows:
                    held.append(batch)
                    yield from batch.column("_key").to_pylist()

        ways: list[list[int]] = []
        # A word's way is known once the next word is, which may be in the next batch.
        for way in number_ways(keys(), TaskContext.get().partitionId()):
            ways.append(way)
            if len(ways) == held[0].num_rows:
                batch = held.pop(0)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ways, pa.list_(pa.int64()))], names=names)
                ways = []

    sorted_words = words.withColumn("_key", key).repartition(F.substring("_key", 1, STEM)).sortWithinPartitions("_key")
    return sorted_words.mapInArrow(work, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in words.schema)}, {name} array<long>")


def _pairs(ways: DataFrame) -> DataFrame:
    """Each word's pairs of nodes: ``front``, ``back``, and ``letter``, the skipped letter's number, or -1 at a cut.

    Skipping either of two equal neighbouring letters leaves the same word; ``first`` is true for the first of them.
    """
    size, ahead, behind = F.length("word"), F.size("ahead") - 1, F.size("behind") - 1
    skips = F.transform(
        F.sequence(F.greatest(F.lit(0), size - 1 - behind), F.least(ahead, size - 1)),
        lambda i: F.struct(
            F.get("ahead", i).alias("front"), F.get("behind", size - 1 - i).alias("back"), F.lit(True).alias("skip"),
            ((i == 0) | (F.col("word").substr(i, F.lit(1)) != F.col("word").substr(i + 1, F.lit(1)))).alias("first"),
        ),
    )
    cuts = F.transform(
        F.sequence(F.greatest(F.lit(0), size - behind), F.least(ahead, size)),
        lambda i: F.struct(F.get("ahead", i).alias("front"), F.get("behind", size - i).alias("back"), F.lit(False).alias("skip"), F.lit(False).alias("first")),
    )
    none = F.array().cast("array<struct<front: long, back: long, skip: boolean, first: boolean>>")
    skips = F.when(size - 1 - behind <= ahead, skips).otherwise(none)
    cuts = F.when(size - behind <= ahead, cuts).otherwise(none)
    return ways.select("word", "n", F.inline(F.concat(skips, cuts)))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, near): how many words are one letter away, and the best of them as (-n, word).

    ``words`` has distinct words in ``word``, of ``STEM`` letters or more, and their counts in ``n``. Words without a
    neighbour are left out. At most one word is cut at a pair, and those that skip a letter there differ in it alone, so
    a pair has no more words than the alphabet has letters, and one.
    """
    pairs = _pairs(_with_ways(_with_ways(words, "ahead", False), "behind", True))
    rank = F.struct((-F.col("n")).alias("rank"), "word")
    groups = pairs.groupBy("front", "back").agg(
        F.sort_array(F.collect_list(F.when(F.col("skip"), F.struct(*(rank[c].alias(c) for c in ("rank", "word")), "first")))).alias("skips"),
        F.min(F.when(~F.col("skip"), rank)).alias("cut"),
    ).where(F.size("skips") + F.col("cut").isNotNull().cast("int") > 1)
    plain = lambda x: F.when(x.isNotNull(), F.struct(x["rank"].alias("rank"), x["word"].alias("word")))
    best, second = plain(F.get("skips", F.lit(0))), plain(F.get("skips", F.lit(1)))
    firsts = F.filter("skips", lambda s: s["first"])
    of_skips = F.transform("skips", lambda s: F.struct(
        s["word"].alias("word"),
        (F.size("skips") - 1 + (s["first"] & F.col("cut").isNotNull()).cast("int")).alias("n_near"),
        F.least(F.when(s["word"] == best["word"], second).otherwise(best), F.when(s["first"], F.col("cut"))).alias("near"),
    ))
    of_cut = F.struct(F.col("cut.word").alias("word"), F.size(firsts).alias("n_near"), plain(F.get(firsts, F.lit(0))).alias("near"))
    found = groups.select(F.inline(F.when(F.col("cut").isNotNull(), F.array_append(of_skips, of_cut)).otherwise(of_skips)))
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def _roots(forms: DataFrame, most: int, ratio: int, folder: str) -> DataFrame:
    """(word, root): where each word's forms end. ``most`` is the largest count of a word.

    Each form occurs ``ratio`` times as often as the word before it, so chains are short, and a round doubles the steps taken.
    """
    steps = max(1, math.ceil(math.log(max(most, 2), ratio))) if ratio > 1 else most
    roots = forms.select("word", F.col("form").alias("root"))
    for nth in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = runtime.materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"{folder}/roots-{nth}")
    return roots


def group_variants(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", letters: int = LETTERS, least: int = LEAST, ratio: int = RATIO,
    noise: int = NOISE,
) -> DataFrame:
    """Find the usual form of every word of all texts (see ``count_words``) that occurs ``least`` times or more.

    Two words are near if one inserted, deleted or replaced letter makes one the other. A word's form is its most
    frequent near word (of equals, the first in code-point order) if that occurs at least ``ratio`` times as often.
    Columns: ``word``, ``form`` (or null), ``root`` (the last of the word, its form, that one's form and so on), ``n``,
    ``n_near`` and ``form_n``. No texts, or none with such words, give no rows.
    """
    folder = runtime.new_work_dir(docs.sparkSession, "variants")
    words = runtime.materialize(count_words(docs, id_col, text_col, letters, noise).where(F.col("n") >= least), f"{folder}/words")
    near = words.join(neighbours(words), "word", "left")
    usual = -F.col("near.rank") >= ratio * F.col("n")
    found = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near.word")).alias("form"), F.when(usual, -F.col("near.rank")).alias("form_n"),
    )
    found = runtime.materialize(found, f"{folder}/forms")
    most = found.agg(F.max("form_n")).first()[0]
    roots = _roots(found.where("form IS NOT NULL"), most or 0, ratio, folder)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_group_variants(spark: SparkSession, root: str) -> DataFrame:
    """Lead the words of all documents to their usual forms."""
    return group_variants(spark.read.parquet(f"{root}/documents.parquet"))
