"""License scans against a plain search for phrases, on texts made up for the test."""

import random
import re
import string

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablekeeper.llm import licenses

DOCS = "doc_id long, text string, labels string, n_words int"


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in hits]
    return len(words), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in hits}))


def made_up_texts():
    rng = random.Random(4)
    parts = ["CC", "by", "cc-by", "General", "public\nlicense", "All rights", "reserved.", "é", " ", "x1", "--", "\x00", "MIT", "License", "apache 2.0"]
    texts = [None, "", " .\n", "cc by cc by", "CC BY!", "ccby", "all rights reserved " * 3000]
    return texts + [rng.choice([" ", "\n", "/"]).join(rng.choices(parts, k=60)) for _ in range(60)]


def test_phrases_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(n, t, "clash", 3) for n, t in enumerate(texts)], DOCS)
    for r in licenses.summarize(licenses.scan_licenses(docs)).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(texts[r.doc_id])
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""}
        assert (r.score > 0) == (r.labels != "") and 0 <= r.score <= 1
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
    ("This library is under the GNU Lesser General Public License, version 2.1.", ["lgpl-2.1"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
    ("// SPDX-License-Identifier: MIT", ["mit"]),
    ("Tous droits réservés", ["reserved"]),
    ("Sie kam mit einer Lizenz und ging. We commit, permit and submit.", []),
    ("MIT License, or Apache-2.0 license", ["mit", "apache-2.0"]),
])
def test_the_most_specific_rule_speaks(text, labels):
    found = licenses.Scanner(licenses.parse_rules(), {}).scan(text.encode())[2]
    assert [m["label"] for m in found] == labels


RULES = licenses.parse_rules()
MATCHES = st.sampled_from(RULES).flatmap(lambda r: st.tuples(st.just(r), st.from_regex(r.pattern, fullmatch=True, alphabet=st.sampled_from(string.ascii_lowercase + string.digits + ' é'))))


@settings(max_examples=1500, deadline=None, suppress_health_check=list(HealthCheck))
@given(MATCHES)
def test_whatever_a_rule_matches_holds_its_keyword(match):
    rule, text = match
    text = " ".join(text.split())
    assert f" {rule.keyword} " in f" {text} "


def test_there_are_hundreds_of_rules():
    assert len({(r.label, r.pattern) for r in RULES}) == len(RULES) > 200


def test_containment_equals_comparing_all_intervals():
    rng = np.random.default_rng(2)
    for _ in range(200):
        n = int(rng.integers(1, 12))
        starts = rng.integers(0, 10, n)
        ends, weights, rules = starts + rng.integers(1, 6, n), rng.integers(1, 4, n), np.arange(n)
        got = licenses.outermost(starts, ends, weights, rules)
        for i in range(n):
            inside = [j for j in range(n) if j != i and starts[j] <= starts[i] and ends[j] >= ends[i] and weights[j] >= weights[i]]
            same = lambda j: (starts[j], ends[j], weights[j]) == (starts[i], ends[i], weights[i])
            assert got[i] == (not [j for j in inside if not same(j) or j < i])
