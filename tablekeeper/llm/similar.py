"""Exact similarity join of texts by the Jaccard similarity of their shingles.

Texts as alike as asked for differ in few shingles. So in a common order of all shingles, rarest first, two such
texts share one among their first few. For shingles that very many texts have, sharing one says little: those are
indexed as pairs, and the prefix is extended until texts that are alike must share a rare shingle or such a pair.

What shares an index entry is compared by a histogram of its shingles first, which bounds how much two sets differ
from below. What passes is linked into clusters, and within a cluster all sets are compared exactly. Equal sets are
one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper import runtime
from tablekeeper.llm import sketch
from tablekeeper.llm.graph import components
from tablekeeper.llm.text import Texts, mix, range_hashes, slices, window_hashes, words_of

SHINGLE = 3
PERCENT = 90
#: A shingle is frequent if so many texts among those one task holds have it; so many frequent ones are kept at most,
#: the most frequent. Any choice gives the same links.
FREQUENT_TEXTS = 12
FREQUENT_KEPT = 1 << 20
HELD_SHINGLES = 2_000_000
#: A histogram has a place for about so many shingles, 32 places at least. With fewer, long texts that have little in
#: common would pass. Each place counts up to 255.
BUCKET_SHINGLES = 8
#: Shingles of a cluster that make a block; a larger cluster is compared block by block, two at a time.
BLOCK_SHINGLES = 1_000_000
#: Sets with one index entry that make a block; more of them are compared block by block, two at a time.
BLOCK_SETS = 10_000


def shingle_sets(texts: Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin.

    Words are divided by ASCII white space, A-Z lower-cased. A text with fewer words than a shingle is one itself.
    """
    words = words_of(texts)
    hashes = range_hashes(texts, words.starts, words.ends, lower=True)
    owner, place = words.text_of_word(), np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
    whole = np.flatnonzero(place + size <= words.counts[owner])
    found, owners = [window_hashes(hashes, size)[whole] if len(whole) else np.zeros(0, np.uint64)], [owner[whole]]
    for short in range(1, size):
        at = words.first[:-1][words.counts == short]
        found.append(window_hashes(hashes, short)[at] if len(at) else np.zeros(0, np.uint64))
        owners.append(np.flatnonzero(words.counts == short))
    found, owners = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def _frequent(rows: DataFrame, size: int) -> np.ndarray:
    """Frequent shingles, sorted by value, with how many texts have them at least."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count(held: list[np.ndarray]) -> pa.RecordBatch:
            value, n = np.unique(np.concatenate(held), return_counts=True)
            many = n >= FREQUENT_TEXTS
            return pa.RecordBatch.from_arrays([pa.array(value[many].view(np.int64)), pa.array(n[many])], names=["shingle", "n"])

        held = []
        for _, texts in slices(batches):
            held.append(shingle_sets(texts, size)[0])
            if sum(map(len, held)) > HELD_SHINGLES:
                yield count(held)
                held = []
        if held:
            yield count(held)

    found = rows.select("text").mapInArrow(work, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    most = found.orderBy(F.desc("n"), "shingle").limit(FREQUENT_KEPT).toPandas()
    table = np.stack([most["shingle"].to_numpy(np.int64).view(np.uint64), most["n"].to_numpy(np.int64).astype(np.uint64)])
    return table[:, np.argsort(table[0])]


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set; sets at least ``percent`` alike and not equal share one.

    Entries belong to a band of set sizes, and a set also takes part in the band that its largest match may be in.
    In each band the frequent shingles fall into classes by their value, more of them for larger sets, and pairs are
    formed within a class. A prefix with r rare shingles and f frequent ones in c classes must share an entry once
    r + f - c exceeds the number of shingles that may differ.
    """
    n = len(shingles)
    differ = n - -(-percent * n // 100)
    at = np.minimum(np.searchsorted(frequent[0], shingles), max(0, frequent.shape[1] - 1))
    often = frequent[0][at] == shingles if frequent.shape[1] else np.zeros(n, bool)
    mixed = mix(shingles)
    rare = np.sort(mixed[~often])[: differ + 1]
    out = []
    for band in {n.bit_length(), (100 * n // percent).bit_length()}:
        salt = np.uint64(band * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        out.append(mix(rare ^ salt))
        if len(rare) > differ:
            continue
        classes = max(1, (1 << band) // 256)
        order = np.lexsort((mixed[often], frequent[1][at[often]]))
        values = mixed[often][order]
        kind = (values % np.uint64(classes)).astype(np.int64)
        first = np.zeros(len(kind), bool)
        first[np.unique(kind, return_index=True)[1]] = True
        enough = len(rare) + np.cumsum(~first) > differ
        end = int(np.argmax(enough)) + 1 if enough.any() else len(values)
        values, kind = values[:end], kind[:end]
        for c in np.unique(kind):
            own = np.sort(values[kind == c])
            i, j = np.triu_indices(len(own), 1)
            out.append(mix(mix(own[i] ^ salt) + own[j]))
    return np.unique(np.concatenate(out))


def histograms(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """How many shingles of each set fall into each place; the number of places, a power of two, follows the set's size."""
    places = np.array([1 << max(5, int(n // BUCKET_SHINGLES).bit_length()) for n in np.diff(bounds)], np.int64)
    first = np.concatenate([[0], np.cumsum(places)])
    owner = np.repeat(np.arange(len(places)), np.diff(bounds))
    at = first[owner] + (mix(values) & (places[owner] - 1).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(at, minlength=first[-1]), 255).astype(np.uint8)
    return [counts[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]


def folded(found: list[bytes]) -> np.ndarray:
    """Histograms side by side, each with as many places as the smallest of them has: the others' places are added up."""
    sizes = np.array([len(x) for x in found])
    least = sizes.min()
    out = np.empty((len(found), least), np.int32)
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        out[same] = np.frombuffer(b"".join(found[k] for k in same), np.uint8).reshape(len(same), -1, least).sum(axis=1)
    return out


def _describe(rows: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per text: set size, two fingerprints of the whole set, a histogram of it, and its index entries."""
    shared = rows.sparkSession.sparkContext.broadcast(frequent)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            values, bounds = shingle_sets(texts, size)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(s)))]) for s in (1, 2)]
            entries = [signatures(values[a:b], shared.value, percent).view(np.int64) if b > a else np.zeros(0, np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(np.diff(bounds)), *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                    pa.array(histograms(values, bounds), pa.binary()), pa.array([e.tobytes() for e in entries], pa.binary()),
                ],
                names=["id", "n", "k1", "k2", "buckets", "entries"],
            )

    return rows.mapInArrow(work, "id long, n long, k1 long, k2 long, buckets binary, entries binary")


def _shared_entries(sets: DataFrame) -> DataFrame:
    """One row for each index entry that another set may have too."""
    width = sketch.width_for((sets.agg(F.sum(F.octet_length("entries"))).first()[0] or 0) // 8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, n = np.unique(sketch.cells(np.frombuffer(b"".join(batch.column("entries").to_pylist()), np.int64), width), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], names=["cell", "n"])

    bits = sketch.repeated(sets.select("entries").mapInArrow(count, "cell long, n long"), width)
    shared = sets.sparkSession.sparkContext.broadcast(bits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column("entries").to_pylist()
            owner = np.repeat(np.arange(len(entries)), [len(e) // 8 for e in entries])
            found = np.frombuffer(b"".join(entries), np.int64)
            kept = np.flatnonzero(sketch.maybe_repeated(shared.value, found))
            yield pa.RecordBatch.from_arrays([pa.array(found[kept]), batch.column("id").take(pa.array(owner[kept]))], names=["entry", "id"])
        pa.default_memory_pool().release_unused()

    return sets.select("id", "entries").mapInArrow(keep, "entry long, id long")


def _once_for_equal_groups(entries: DataFrame) -> DataFrame:
    """``entries`` without those that the same sets share as another one: near copies have very many of them in common.

    Two fingerprints and the count tell groups of sets apart. ``sets`` says how many share the entry; entries of a
    single set go.
    """
    group = [F.bit_xor(F.xxhash64("id")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("b"), F.count("*").alias("sets")]
    groups = entries.groupBy("entry").agg(*group).where("sets > 1")
    return entries.join(groups.groupBy("a", "b", "sets").agg(F.min("entry").alias("entry")).select("entry", "sets"), "entry")


def _forest(n: int, linked) -> list[tuple[int, int]]:
    """Edges that connect whatever ``linked`` connects; it takes a node and others, and says which have a link."""
    rest, edges = np.arange(n), []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            node = waiting.pop()
            near = linked(node, rest)
            edges += [(node, other) for other in rest[near]]
            waiting += list(rest[near])
            rest = rest[~near]
    return edges


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with one key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if held and held[0].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
    pa.default_memory_pool().release_unused()


_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=_EDGES)


def _pairs_of_blocks(entries: DataFrame) -> DataFrame:
    """The ids to compare in each ``task``: one for each entry, or for each two blocks of sets that share a large one."""
    blocks = F.ceil(F.col("sets") / BLOCK_SETS)
    block = F.pmod(F.xxhash64("id"), blocks)
    pair = F.xxhash64("entry", F.least("block", "other"), F.greatest("block", "other"))
    return (
        entries.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select(F.when(blocks == 1, F.col("entry")).otherwise(pair).alias("task"), "id")
    )


def _candidates(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all sets with a common entry whose histograms allow them to be alike enough."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int]] = []
        for group in _groups(batches, "task"):
            if len(group) < 2:
                continue
            ids, n = group["id"].to_numpy(), group["n"].to_numpy()
            buckets = folded(group["buckets"].to_pylist())
            # Alike means that at most (100 - percent) / (100 + percent) of both sizes' sum differs.
            near = lambda x, rest: np.abs(buckets[rest] - buckets[x]).sum(axis=1) * (100 + percent) <= (n[rest] + n[x]) * (100 - percent)
            out += [(ids[a], ids[b]) for a, b in _forest(len(ids), near)]
            if len(out) > 50_000:
                yield _edge_batch(out)
                out = []
        yield _edge_batch(out)

    tasks = _pairs_of_blocks(_once_for_equal_groups(entries)).join(sets.select("id", "n", "buckets"), "id")
    return tasks.select("task", "id", "n", "buckets").repartition("task").sortWithinPartitions("task").mapInArrow(work, "a long, b long").distinct()


def _links(rows: DataFrame, sets: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges that connect all sets of a cluster that are alike enough, found by comparing them exactly."""
    clusters = clusters.select(F.col("node").alias("id"), "component")
    sizes = clusters.join(sets.select("id", "n"), "id").groupBy("component")
    count = sizes.agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    other = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = (
        clusters.join(count, "component").withColumn("block", block).withColumn("other", F.explode(other))
        .select("id", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("task"))
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "task"):
            if len(group) < 2:
                continue
            ids, sets = group["id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
            n = np.array([len(s) for s in sets])
            value, token = np.unique(np.concatenate(sets), return_inverse=True)
            bounds = np.concatenate([[0], np.cumsum(n)])
            order = np.argsort(token, kind="stable")
            holder = np.repeat(np.arange(len(sets)), n)[order]
            start = np.searchsorted(token[order], np.arange(len(value) + 1))

            def alike(x: int, rest: np.ndarray) -> np.ndarray:
                own = token[bounds[x] : bounds[x + 1]]
                lengths = start[own + 1] - start[own]
                ends = np.cumsum(lengths)
                common = np.bincount(holder[np.arange(ends[-1]) + np.repeat(start[own] - ends + lengths, lengths)], minlength=len(sets))[rest]
                return 100 * common >= percent * (n[x] + n[rest] - common)

            yield _edge_batch([(ids[a], ids[b]) for a, b in _forest(len(ids), alike)])

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            values, bounds = shingle_sets(texts, size)
            sets = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    members = rows.join(clusters, "id", "left_semi").mapInArrow(to_sets, "id long, shingles binary")
    return members.join(placed, "id").select("task", "id", "shingles").repartition("task").sortWithinPartitions("task").mapInArrow(work, "a long, b long")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """Group texts whose shingle sets have at least ``percent`` of their union in common, directly or by a chain.

    Columns: ``id_col`` (an integer, unique), ``n_shingles``, ``component_id``, the smallest id in the group. A text
    without words is alone, as is a null text. No link is missed, whatever the size of a group of near copies.
    """
    folder = runtime.new_work_dir(docs.sparkSession, "similar")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = runtime.materialize(_describe(rows, _frequent(rows, size), size, percent), f"{folder}/described")
    worded = described.where("n > 0")
    # Equal sets have equal entries, so any of them can stand for all; the smallest id does.
    sets = worded.groupBy("n", "k1", "k2").agg(F.min("id").alias("id"), F.first("buckets").alias("buckets"), F.first("entries").alias("entries"))
    sets = runtime.materialize(sets, f"{folder}/sets")
    entries = runtime.materialize(_shared_entries(sets), f"{folder}/entries")
    clusters = components(_candidates(entries, sets, percent), f"{folder}/candidates")
    groups = components(_links(rows, sets, clusters, size, percent), f"{folder}/links")
    known = sets.select("n", "k1", "k2", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    found = known.select("n", "k1", "k2", F.coalesce("component", "id").alias("component"))
    return described.select("id", "n", "k1", "k2").join(found, ["n", "k1", "k2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def run_link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that are copies or near copies of each other."""
    return link_similar(spark.read.parquet(f"{root}/documents.parquet"))
