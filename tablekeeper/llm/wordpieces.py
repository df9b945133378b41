"""Word-piece counts without building pieces: a trie of the vocabulary with failure links and popped counts.

Greedy longest-match splitting of a word normally tries ever shorter pieces from each place. Here a failed match
follows a link to the state that greedy splitting would reach, and adds the number of pieces popped on the way,
which is computed once per state. Each byte is read once.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablekeeper.llm.text import Texts, map_texts

#: Words whose counts a worker keeps; when so many are held, it starts anew.
KEPT_WORDS = 400_000


class PieceCounter:
    """Greedy longest-match piece counts for a vocabulary of first pieces and of pieces that continue a word.

    An empty first piece stands for a mark before each word that is a piece by itself where no longer one fits.
    """

    def __init__(self, first: Iterable[bytes], more: Iterable[bytes]):
        # State 0 starts a word, state 1 stands where a continuing piece may start.
        self.follow: list[dict[int, int]] = [{}, {}]
        self.fail, self.popped = [-1, -1], [0, 0]
        ends = set()
        for root, pieces in ((0, first), (1, more)):
            for piece in pieces:
                if root == 0 and not piece:
                    self.fail[0], self.popped[0] = 1, 1
                state = root
                for byte in piece:
                    if byte not in self.follow[state]:
                        self.follow[state][byte] = len(self.follow)
                        self.follow.append({})
                        self.fail.append(-1)
                        self.popped.append(0)
                    state = self.follow[state][byte]
                if piece:
                    ends.add(state)
        waiting = deque([0, 1])
        while waiting:
            parent = waiting.popleft()
            for byte, state in self.follow[parent].items():
                waiting.append(state)
                if state in ends:
                    self.fail[state], self.popped[state] = 1, 1
                    continue
                # Drop the parent's longest pieces until the rest can read this byte.
                at, count = self.fail[parent], self.popped[parent]
                while at >= 0 and byte not in self.follow[at]:
                    count += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[state], self.popped[state] = self.follow[at][byte], count

    def count(self, word: bytes) -> int:
        """Pieces of a word; 1 for a word that cannot be split, as it becomes one unknown piece."""
        follow, fail, popped = self.follow, self.fail, self.popped
        state = count = 0
        for byte in word:
            while byte not in follow[state]:
                count += popped[state]
                state = fail[state]
                if state < 0:
                    return 1
            state = follow[state][byte]
        while state != 1:
            count += popped[state]
            state = fail[state]
            if state < 0:
                return 1
        return count


def byte_level_vocabulary(tokenizer_json: str) -> tuple[list[bytes], list[bytes]]:
    """First and continuing pieces from a byte-level vocabulary, where a leading space marks the start of a word.

    Such files write each byte as one printable character: printable Latin-1 characters stand for themselves, and
    the other bytes, in order, for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    pieces = [bytes(byte_of[c] for c in p) for p in json.loads(tokenizer_json)["model"]["vocab"] if all(c in byte_of for c in p)]
    return [p[1:] for p in pieces if p[:1] == b" "], [p for p in pieces if p[:1] != b" "]


def count_pieces(docs: DataFrame, first: list[bytes], more: list[bytes], text_col: str = "text", keep: list[str] = ["doc_id"]) -> DataFrame:
    """Count the word pieces of each text: the columns ``keep``, then ``n_words`` and ``n_tokens``.

    Words are divided by white space. A word that no pieces spell counts as one. A null text has no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, more))

    def make():
        count, known = PieceCounter(*shared.value).count, {}

        def look(_: pa.RecordBatch, texts: Texts) -> list:
            split = [texts.data[a:b].tobytes().split() for a, b in zip(texts.bounds[:-1], texts.bounds[1:], strict=True)]
            if len(known) > KEPT_WORDS:
                known.clear()
            for word in set(chain.from_iterable(split)).difference(known):
                known[word] = count(word)
            return [[len(words) for words in split], [sum(map(known.__getitem__, words)) for words in split]]

        return look

    return map_texts(docs, text_col, make, "n_words long, n_tokens long", keep)


def run_count_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Count every document's word pieces with the vocabulary of a byte-level tokenizer file."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    first, more = byte_level_vocabulary(Path(path).read_text(encoding="utf-8"))
    return count_pieces(spark.read.parquet(f"{root}/documents.parquet"), first, more)
