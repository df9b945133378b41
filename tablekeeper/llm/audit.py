"""How a corpus's filters interact: what each removes in every order in which they could run.

A document matters only through the set of filters it fails, so the corpus shrinks to counts per part and set of
failed filters. All subsets of filters are then visited in Gray-code order, one filter switched on or off at a time.
Each cell of the counts keeps the number of switched-on filters it fails; when that leaves or reaches zero, the cell's
documents leave or join the survivors. With the survivors of every subset stored, a step of any order is a difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper import runtime

#: Characters between words.
SPACE = r"[ \t-\r]+"
REPEATED = "E"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column) -> dict[str, Column]:
    """Filters on one text, each true where the text fails it.

    A: under 50 words. B: under 65 in 100 words are distinct. C: over 5 in 100 characters are A-Z. D: holds one of
    ``#$%&*|``. Words are case-sensitive and divided by ASCII white space.
    """
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def survivors(failed: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left of ``counts`` under each of the ``2 ** filters`` subsets of filters, by the subset's bits.

    Cell i of ``counts`` (one row each) holds documents that fail the filters in the bits of ``failed[i]``.
    """
    left = np.zeros((1 << filters, counts.shape[1]), np.int64)
    active, running, subset = np.zeros(len(failed), np.int64), counts.sum(axis=0), 0
    left[0] = running
    for step in range(1, 1 << filters):
        switched = step & -step
        subset ^= switched
        hit = (failed & switched) > 0
        if subset & switched:
            running = running - counts[hit & (active == 0)].sum(axis=0)
            active[hit] += 1
        else:
            active[hit] -= 1
            running = running + counts[hit & (active == 0)].sum(axis=0)
        left[subset] = running
    return left


def steps(left: np.ndarray, filters: str) -> Iterator[tuple]:
    """(order, step, the numbers in ``COUNTS``) for every order of ``filters``; ``left`` counts all, good and toxic rows."""
    full = (1 << len(filters)) - 1
    bit = {name: 1 << n for n, name in enumerate(filters)}
    shapley = {}
    for name, own in bit.items():
        others = [s for s in range(full + 1) if not s & own]
        weight = lambda s: factorial(s.bit_count()) * factorial(len(filters) - 1 - s.bit_count())
        shapley[name] = sum(weight(s) * (left[s, 0] - left[s | own, 0]) for s in others)
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            after = before | bit[name]
            removed, good, toxic = left[before] - left[after]
            failing = left[0, 0] - left[bit[name], 0]
            alone = left[full ^ bit[name], 0] - left[full, 0]
            yield "".join(order), step, left[after, 0], removed, failing - removed, alone, good, toxic, shapley[name]
            before = after


def audit_filters(
    docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
    filters=text_filters,
) -> DataFrame:
    """Per part, order of the filters and step: the documents kept, removed and lost there.

    ``filters`` maps a text to named conditions, true where the text fails; ``E`` is added: the text equals that of a
    row with a smaller id, in any part, removed or not. Columns: ``part``, ``filter_order``, ``step`` and ``COUNTS``:
    kept after the step, removed by it, failing its filter but removed earlier, failing its filter only, removed with
    label quality 1 and with label toxic 1, and the filter's removals summed over all orders.

    A null text is empty, a null part is the empty string. Ids should be unique: of equal texts one row is the first,
    also if its id is null or repeated, in which case any of the smallest ids is. Labels without a document and null
    labels don't count; of repeated labels the largest do. No documents give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    failing = filters(text)
    names = "".join(failing) + REPEATED
    mask = sum((F.when(c, F.lit(1 << n)).otherwise(F.lit(0)) for n, c in enumerate(failing.values())), F.lit(0))
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        mask.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        *(F.coalesce(F.max(F.when(F.col(c) == 1, 1)), F.lit(0)).alias(c) for c in ("quality", "toxic"))
    )
    cell = ["part", "failed", "quality", "toxic"]
    rows = rows.join(marks, "id", "left").fillna(0, ["quality", "toxic"])
    rows = runtime.materialize(rows, f"{runtime.new_work_dir(docs.sparkSession, 'audit')}/rows")

    # Equal texts fail the same filters on text, so each text's first row is told apart by counting, not by a join:
    # the copies of a cell are its rows less the first ones among them.
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", *cell)).alias("first"))
    counted = rows.groupBy(*cell).agg(F.count("*").alias("n"), F.lit(0).cast("long").alias("firsts"))
    counted = counted.unionByName(first.select("first.*").groupBy(*cell).agg(F.lit(0).cast("long").alias("n"), F.count("*").alias("firsts")))
    cells = counted.groupBy(*cell).agg(F.sum("n").alias("n"), F.sum("firsts").alias("firsts"))

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        failed = rows["failed"].to_numpy()
        failed = np.concatenate([failed, failed | 1 << len(names) - 1])
        n = np.concatenate([rows["firsts"], rows["n"] - rows["firsts"]])
        good, toxic = (np.tile(rows[c], 2) * n for c in ("quality", "toxic"))
        found = steps(survivors(failed, np.stack([n, good, toxic], axis=1), len(names)), names)
        out = pd.DataFrame(found, columns=["filter_order", "step", *COUNTS])
        out.insert(0, "part", rows["part"].iloc[0])
        return out

    fields = ", ".join(f"{c} long" for c in COUNTS)
    return cells.groupBy("part").applyInPandas(walk, f"part string, filter_order string, step int, {fields}")


def run_audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """Audit the five filters over all documents, source by source."""
    return audit_filters(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
