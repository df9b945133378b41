"""Spelling variants against a comparison of all words with all, on texts made up for the test."""

import random
import re
import zlib
from collections import Counter

import pytest

from tablekeeper.llm import variants

DOCS = "doc_id long, text string, word string, n int"


def words_in(docs, letters, noise):
    found = Counter()
    for key, text, *_ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            if noise and h % noise == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= letters:
                found[run] += 1
    return found


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def compare_all(docs, letters=7, least=2, noise=31):
    counts = {w: n for w, n in words_in(docs, letters, noise).items() if n >= least}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_docs():
    rng = random.Random(8)
    words = ["".join(rng.choice("abéÉ") for _ in range(rng.randint(7, 10))) for _ in range(60)]
    docs = []
    for n in range(150):
        text = []
        for _ in range(60):
            word = words[min(int(rng.paretovariate(0.7)) - 1, 59)]
            i = rng.randrange(len(word))
            text.append(rng.choice([word] * 12 + [word[:i] + word[i + 1 :], word[:i] + "b" + word[i:], word[:i] + "c" + word[i + 1 :], word.title()]))
        docs.append((n, rng.choice([" ", "\n", "1", "ł", "-"]).join(text), "clash", 1))
    chain = ["chained"] * 2 + ["chainedd"] * 20 + ["chaineddd"] * 200 + ["chainedddd"] * 2000
    long = "a" * 3000
    return [*docs, (900, " ".join(chain), "", 0), (901, f"{long} {long} {long}b {long}b", "", 0), (902, None, "", 0), (903, "", "", 0), (None, "nullified nullified", "", 0)]


@pytest.mark.parametrize("noise", [31, 3, 0])
def test_forms_equal_comparing_all_words(spark, noise):
    docs = made_up_docs()
    found = variants.group_variants(spark.createDataFrame(docs, DOCS), noise=noise).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}
    want = compare_all(docs, noise=noise)
    assert len(found) == len(got)
    assert got == want
    assert any(v[0] != v[1] and v[0] for v in got.values())


def test_no_texts(spark):
    empty = spark.createDataFrame([], DOCS)
    assert variants.group_variants(empty).count() == 0
    assert variants.group_variants(spark.createDataFrame([(1, "short", "", 0)], DOCS)).count() == 0
