"""The filter audit against filters run one after the other, on rows made up for the test."""

import random
import re
from itertools import permutations

from tablekeeper.llm import audit

DOCS = "doc_id long, text string, source string, quality int, part string, failed int"


def made_up_rows():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "word", "ONE TWO", "a # b", "x" * 100_000, "é " * 60, "Same words " * 40]
    texts += [" ".join(rng.choice(["alpha", "beta", "Gamma", "D", "#", f"w{rng.random()}"]) for _ in range(rng.choice([20, 49, 50, 70]))) for _ in range(40)]
    docs = [(n, rng.choice(texts), rng.choice([None, "", "s", "t"]), 9, "clash", 7) for n in range(160)]
    return docs, [(n, rng.choice([0, 1, None]), rng.choice([0, 1])) for n in range(0, 180, 2)]


def fails(docs):
    seen, out = set(), {}
    for key, text, *_ in sorted(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        out[key] = {name for name, failed in tests.items() if failed}
    return out


def run_filters(docs, labels):
    failed, marks, out = fails(docs), {k: (q, t) for k, q, t in labels}, {}
    for part in {d[2] or "" for d in docs}:
        ids = [d[0] for d in docs if (d[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in failed[d]]
                left = [d for d in left if name not in failed[d]]
                total[name] += len(gone)
                mark = lambda which: sum(marks.get(d, (0, 0))[which] == 1 for d in gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(name in failed[d] for d in ids) - len(gone),
                                                   sum(failed[d] == {name} for d in ids), mark(0), mark(1)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_every_order_equals_running_the_filters(spark):
    docs, labels = made_up_rows()
    found = audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    got = {(r.part, r.filter_order, r.step): [r[c] for c in audit.COUNTS] for r in found}
    assert len(found) == len(got) == 3 * 600
    assert got == run_filters(docs, labels)


def test_odd_ids_and_empty_tables(spark):
    labels = spark.createDataFrame([(None, 1, 1), (1, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "a", "s"), (1, "a", "s"), (1, "a", "s")], "doc_id long, text string, source string")
    first = audit.audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed) == (1, 2)
    assert audit.audit_filters(docs.limit(0), labels).count() == 0
