"""Licenses and rights notices in texts, by ordered signature rules.

A text is read as its words in lower case with one space between them, so punctuation and line breaks don't matter. One
pass over the words finds which rules' keywords occur, and only those rules are tried. Matches are intervals of words.
A match within that of a rule of at least the same weight says nothing of its own and goes, as does the later of two
rules with one interval: "lesser general public license" isn't also a mention of the "general public license".
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper.llm.license_rules import RULES
from tablekeeper.llm.text import Texts, map_texts

#: Phrases of which every place counts, whatever other rules say of it.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: How sure matches of each weight make a license.
SURE = {0: 0.0, 1: 0.5, 2: 0.8, 3: 1.0}
#: A-Z in lower case, letters, digits and all bytes above ASCII as they are, everything else a space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: One byte is one character below, also of letters that take two: positions in a text then count bytes alike.
_BYTES = "latin-1"


@dataclass(frozen=True)
class Rule:
    """A signature: what it stands for, how much weight it has, and the keyword without which it can't match."""

    label: str
    weight: int
    keyword: str
    pattern: str


def parse_rules(lines: str = RULES) -> list[Rule]:
    """Read rules of the form ``label | weight | keyword | pattern``; the pattern may hold further bars."""
    parts = [[p.strip() for p in line.split(" | ", 3)] for line in lines.strip().splitlines()]
    return [Rule(label, int(weight), keyword, pattern) for label, weight, keyword, pattern in parts]


def outermost(starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """Which intervals no interval of at least the same weight contains; of equal ones, the first rule's stays."""
    keep = np.zeros(len(starts), bool)
    order = np.lexsort((rules, -weights, -ends, starts))
    for weight in np.unique(weights):
        pool = order[weights[order] >= weight]
        reach = np.concatenate([[-1], np.maximum.accumulate(ends[pool])[:-1]])
        alone = pool[(ends[pool] > reach) & (weights[pool] == weight)]
        keep[alone] = True
    return keep


class Scanner:
    """Finds phrases and rules in one text at a time."""

    def __init__(self, rules: list[Rule], phrases: dict[str, str]):
        self.rules, self.phrases = rules, phrases
        self.patterns = [re.compile(f"(?<= )(?:{r.pattern})(?= )".encode().decode(_BYTES)) for r in rules]
        self.keywords = ahocorasick.Automaton()
        gated: dict[str, list[int]] = {}
        for n, rule in enumerate(rules):
            gated.setdefault(f" {rule.keyword} ".encode().decode(_BYTES), []).append(n)
        for keyword, numbers in gated.items():
            self.keywords.add_word(keyword, numbers)
        if gated:
            self.keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, str]], list[dict]]:
        """(number of words, (first word, label) of each place of a phrase, matches that stay)."""
        words = text.translate(_WORDS).split()
        line = f" {b' '.join(words).decode(_BYTES)} "
        places = []
        for phrase, label in self.phrases.items():
            at = line.find(f" {phrase} ")
            while at >= 0:
                places.append((at, label))
                at = line.find(f" {phrase} ", at + 1)
        tried = {n for _, numbers in self.keywords.iter(line) for n in numbers} if self.rules else set()
        found = [(m.start() - 1, m.end(), n) for n in sorted(tried) for m in self.patterns[n].finditer(line)]
        if not places and not found:
            return len(words), [], []
        # The space before a word has the word's number.
        spaces = np.flatnonzero(np.frombuffer(line.encode(_BYTES), np.uint8) == 32)
        places = [(int(np.searchsorted(spaces, at)), label) for at, label in sorted(places)]
        if not found:
            return len(words), places, []
        starts, ends, rules = np.array(found, np.int64).T
        starts, ends = np.searchsorted(spaces, starts), np.searchsorted(spaces, ends)
        keep = np.flatnonzero(outermost(starts, ends, np.array([self.rules[n].weight for n in rules]), rules))
        keep = keep[np.lexsort((ends[keep], starts[keep]))]
        return len(words), places, [
            {"label": self.rules[rules[k]].label, "weight": self.rules[rules[k]].weight, "first_word": int(starts[k]), "end_word": int(ends[k])} for k in keep
        ]


def scan_licenses(
    docs: DataFrame, keep: list[str] = ["doc_id"], text_col: str = "text", rules: list[Rule] | None = None, phrases: dict[str, str] = PHRASES,
) -> DataFrame:
    """Find license phrases and signatures in each whole text; one row per row of ``docs``.

    The columns ``keep``, then ``n_words``, ``places`` (each place of a phrase: first_word, label) and ``matches`` (each
    match that stays: label, weight, first_word, end_word, the word after it). Words are runs of letters, digits and
    characters beyond ASCII, numbered from 0. A null text has no words.
    """
    rules = parse_rules() if rules is None else rules

    def make():
        scanner = Scanner(rules, phrases)

        def look(_: pa.RecordBatch, texts: Texts) -> list:
            data = texts.data.tobytes()
            found = [scanner.scan(data[a:b]) for a, b in zip(texts.bounds[:-1], texts.bounds[1:], strict=True)]
            words, places, matches = zip(*found, strict=True)
            places = [[{"first_word": at, "label": label} for at, label in p] for p in places]
            return [
                pa.array(words, pa.int64()),
                pa.array(places, pa.list_(pa.struct([("first_word", pa.int64()), ("label", pa.string())]))),
                pa.array(matches, pa.list_(pa.struct([("label", pa.string()), ("weight", pa.int32()), ("first_word", pa.int64()), ("end_word", pa.int64())]))),
            ]

        return look

    place, match = "first_word: long, label: string", "label: string, weight: int, first_word: long, end_word: long"
    return map_texts(docs, text_col, make, f"n_words long, places array<struct<{place}>>, matches array<struct<{match}>>", keep)


def summarize(found: DataFrame, keep: list[str] = ["doc_id"]) -> DataFrame:
    """One line per text: places of phrases, their labels, all labels, and how sure a license is (0 to 1)."""
    listed = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    phrases, matched = F.col("places.label"), F.col("matches.label")
    sure = F.create_map(*(F.lit(x) for pair in SURE.items() for x in pair))
    weight = F.greatest(F.coalesce(F.array_max("matches.weight"), F.lit(0)), F.when(F.size("places") > 0, 1).otherwise(0))
    return found.select(
        *keep, "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.first_word").alias("first_word"),
        F.array_max("places.first_word").alias("last_word"), listed(phrases).alias("base_labels"),
        listed(F.concat(phrases, matched)).alias("labels"), sure[weight].alias("score"),
    )


def run_scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Scan every document for licenses and rights notices."""
    return summarize(scan_licenses(spark.read.parquet(f"{root}/documents.parquet")))
