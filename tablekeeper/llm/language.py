"""Language identification by cross-parsing: the language whose sample text explains a text in the fewest phrases.

For each language, a suffix automaton of a bounded sample of labelled text gives the longest match at any place.
A text is parsed into longest matches; a phrase ends where the sample holds no longer match. The count of phrases,
times the logarithm of the sample's size and over the text's bytes, estimates the cross entropy between the two.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper.llm.sampling import held_out, per_group
from tablekeeper.llm.text import LOWER, Texts, map_texts

#: Bytes of labelled text per language that the automaton holds, and labelled texts per language they come from.
SAMPLE_BYTES = 60_000
SAMPLE_TEXTS = 60
#: Texts are parsed in blocks of this many bytes; a phrase ends with its block.
BLOCK = 256
UNDETERMINED = "und"
#: A text reads as random letters if its best language needs more than this part of the phrases that those need. Of
#: held-out texts of four languages, none came above 0.6; random letters are at 0.92 and more from 256 bytes on.
RANDOM_FROM = 0.93
#: Shorter texts, and those with more than this part of their bytes in no sample (another script), can't be told.
LEAST_TOLD = 40
UNSEEN = 0.1
#: Letters keep their byte; every other ASCII character reads as a space.
READ_AS = np.array([LOWER[b] if b >= 128 or 97 <= LOWER[b] <= 122 else 32 for b in range(256)], dtype=np.uint8)


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that reads every substring of ``data``."""
    follow, link, length, last = [{}], [-1], [0], 0
    for c in data:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[q] > length[p] + 1:
                copy = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return follow


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_bytes: int = SAMPLE_BYTES) -> dict:
    """Learn each language's automaton from a bounded sample of its labelled texts, one task per language."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        texts = [t.encode() for t in rows.sort_values("nth")["text"]]
        share = max(1, sample_bytes // len(texts))
        data = READ_AS[np.frombuffer(b"\n".join(t[:share] for t in texts), np.uint8)].tobytes()
        edges = np.array([(s, c, t) for s, row in enumerate(suffix_automaton(data)) for c, t in row.items()], dtype=np.int32)
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "size": [len(data)], "edges": [edges.tobytes()]})

    rows = labelled.where(F.col(text_col).rlike(r"\p{L}")).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    found = per_group(rows, "lang", "id", SAMPLE_TEXTS).groupBy("lang").applyInPandas(build, "lang string, size long, edges binary")
    return {r["lang"]: (r["size"], bytes(r["edges"])) for r in found.sort("lang").collect()}


class CrossParser:
    """Counts phrases of many texts at once: every block of text advances by one byte in each step."""

    def __init__(self, model: dict):
        self.langs = sorted(model)
        edges = [np.frombuffer(model[x][1], np.int32).reshape(-1, 3) for x in self.langs]
        seen = np.unique(np.concatenate([e[:, 1] for e in edges])) if edges else np.zeros(0, np.int32)
        column = np.zeros(256, np.int32)
        column[seen] = np.arange(1, len(seen) + 1)
        self.column, width = column[READ_AS], len(seen) + 1
        self.weight = np.array([np.log2(max(2, model[x][0])) for x in self.langs])
        self.tables = []
        for e in edges:
            root = np.zeros(width, np.int32)
            at_root = e[e[:, 0] == 0]
            root[column[at_root[:, 1]]] = at_root[:, 2] * width
            # An entry is the next state's row; the complement says that a new phrase starts with this byte.
            table = np.tile(~root, (int(e[:, [0, 2]].max()) + 1, 1))
            table[e[:, 0], column[e[:, 1]]] = e[:, 2] * width
            self.tables.append(table.ravel())
        self.at_random = self._at_random()

    def _at_random(self) -> np.ndarray:
        """Mean phrases of random words, by language and by bytes up to a block."""
        letters = np.random.default_rng(0).choice(np.frombuffer(b"abcdefghijklmnopqrstuvwxyz     ", np.uint8), (BLOCK, 512))
        out = np.zeros((len(self.tables), BLOCK + 1))
        for k, table in enumerate(self.tables):
            state, count = np.zeros(letters.shape[1], np.int32), np.ones(letters.shape[1], np.int32)
            for j, code in enumerate(self.column[letters], 1):
                found = table[state + code]
                new = found >> 31
                count -= new
                state = found ^ new
                out[k, j] = count.mean()
        return out

    def reads_as_random(self, texts: Texts, cost: np.ndarray) -> np.ndarray:
        """Whether even the best language explains a text no better than random letters; ``cost`` is from ``phrases``."""
        sizes, best = np.diff(texts.bounds), cost.argmin(axis=1)
        random = (sizes // BLOCK * self.at_random[best, BLOCK] + self.at_random[best, sizes % BLOCK]) * self.weight[best]
        unseen = np.diff(np.concatenate([[0], np.cumsum(self.column[texts.data] == 0)])[texts.bounds])
        return (cost.min(axis=1) * sizes > RANDOM_FROM * random) & (sizes >= LEAST_TOLD) & (unseen <= UNSEEN * sizes)

    def phrases(self, texts: Texts) -> np.ndarray:
        """Normalised phrases per text and language."""
        sizes = np.diff(texts.bounds)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        length = np.minimum(BLOCK, sizes[owner] - nth * BLOCK)
        order = np.argsort(-length, kind="stable")
        start, owner, length = (texts.bounds[owner] + nth * BLOCK)[order], owner[order], length[order]
        codes = self.column[texts.data]
        out = np.zeros((len(texts), len(self.langs)))
        live = np.searchsorted(-length, -np.arange(BLOCK), side="left")
        steps = [codes[start[:n] + j] for j, n in enumerate(live) if n]
        for k, table in enumerate(self.tables):
            state, count = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for code in steps:
                n = len(code)
                found = table[state[:n] + code]
                new = found >> 31
                count[:n] -= new
                state[:n] = found ^ new
            out[:, k] = np.bincount(owner, count, len(texts))
        return out * self.weight / np.maximum(sizes, 1)[:, None]


def identify(docs: DataFrame, model: dict, text_col: str = "text", keep: list[str] = ["doc_id"]) -> DataFrame:
    """Predict the language of each text: the columns ``keep``, then ``lang_pred``, ``score`` and ``readable``.

    A null text and a text without a letter get ``und`` and 0. The score is the share of phrases that the best
    language saves against the second: 0 is a tie, which the first name in order wins. A text is readable if it has a
    letter and does not read as random letters; without any language learned, a letter is enough.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        parser = CrossParser(shared.value)
        names = np.array([*parser.langs, UNDETERMINED], dtype=object)

        def predict(batch: pa.RecordBatch, texts: Texts) -> list:
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            if not parser.langs:
                return [pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts)), letters]
            cost = parser.phrases(texts)
            low = np.sort(cost, axis=1)
            score = 1 - low[:, 0] / np.maximum(low[:, 1], 1e-9) if len(parser.langs) > 1 else np.ones(len(texts))
            best = np.where(letters, cost.argmin(axis=1), len(parser.langs))
            return [pa.array(names[best], pa.string()), np.where(letters, score, 0.0).clip(0, 1), letters & ~parser.reads_as_random(texts, cost)]

        return predict

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return map_texts(docs, text_col, make, "lang_pred string, score double, readable boolean", keep, letters=letters)


def run_identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document with a model learned from documents that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
