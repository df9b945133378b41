"""Corpus operations against plain versions of themselves, on rows made up for the tests."""

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablekeeper.llm import chat, decontamination, language, lines, packing, passages, quality, sampling, similar, sketch, toxicity, wordpieces
from tablekeeper.llm.text import texts_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def made_up_texts():
    """Null, empty, blank and very long texts, copies, near copies and shared passages."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 3)))
    long = [word() for _ in range(300)]
    near = [[*long[:k], "new", *long[k + 1 :]] for k in (3, 150, 299)]
    texts = [None, "", " \n\t ", "one", "one two", "One two", "a b c", "x" * 5000, " ".join(long), " ".join(long), *(" ".join(n) for n in near)]
    texts += [" ".join([*[word() for _ in range(60)], *long[40 : 40 + n], *[word() for _ in range(30)]]) for n in (49, 50, 51, 120)]
    texts += ["same words " * 80, "line\nline\n\nother # line\nline", " ".join(word() for _ in range(4000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, t, "xx", "s", None, 0.5) for n, t in enumerate(made_up_texts())], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(docs, empty):
    for row in quality.judge(docs).collect():
        text = made_up_texts()[row.doc_id] or ""
        words = split(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        hit = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        told = [line for line in text.split("\n") if split(line)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(told) - len(set(told)), len(hit)
        assert tuple(row[c] for c in quality.COUNTS) == want
        assert row.base_failed == (len(words) < 10 or 100 * len(hit) > 20 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality.judge(empty).count() == 0


def test_quality_bands_reject_repetition_and_noise():
    compress = __import__("zstandard").ZstdCompressor(level=3).compress
    noise = memoryview(random.Random(1).randbytes(5000))
    assert not quality.compression(noise, compress)[1]
    assert not quality.compression(memoryview(b"buy now " * 700), compress)[1]


def test_repeated_passages(docs, empty):
    seen, want = {}, {}
    for n, text in enumerate(made_up_texts()):
        words, gone = split(text), set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), n) < n:
                gone.update(range(k, k + 50))
        want[n] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.drop_repeated_passages(docs).collect()}
    assert got == want
    assert any(removed for _, removed, _ in want.values())
    assert passages.drop_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("frequent_from", [2, 12])
def test_similar_texts(docs, empty, monkeypatch, frequent_from):
    monkeypatch.setattr(similar, "FREQUENT_TEXTS", frequent_from)
    sets = []
    for text in made_up_texts():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(text)]
        sets.append({tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    least[i] = min(least[i], least[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.link_similar(docs).collect()}
    assert got == {n: (len(s), least[n]) for n, s in enumerate(sets)}
    assert similar.link_similar(empty).count() == 0


def test_entries_are_shared_when_all_shingles_are_frequent():
    rng = np.random.default_rng(2)
    for n in (9, 10, 30, 400, 3000):
        a = np.unique(rng.integers(1 << 62, size=n).astype(np.uint64))
        b = np.sort(np.concatenate([a[max(1, n // 25) :], rng.integers(1 << 62, size=n // 25).astype(np.uint64)]))
        table = np.stack([np.unique(np.concatenate([a, b])), np.ones(len(np.union1d(a, b)), np.uint64)])
        assert len(np.intersect1d(similar.signatures(a, table, 90), similar.signatures(b, table, 90)))


def test_contamination_phrases_and_reach(spark, empty):
    item = "One, two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    benchmark = spark.createDataFrame([("b", item), ("a", "short item"), ("n", None), ("e", "?!")], "item_id string, text string")
    texts = [f"zero {item.upper()} end", item.replace("seven", "7"), "a short, item and short items", "item short", None, "twelve " + item.rpartition(" ")[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = lambda **k: {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(docs, benchmark, **k).collect()}
    assert found() == {0: (16, 14, ["b"]), 1: (14, 0, []), 2: (6, 2, ["a"]), 3: (2, 0, []), 4: (0, 0, []), 5: (14, 13, ["b"])}
    assert found(reach=1)[3][2] == ["a"]
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = open(path, encoding="utf-8").read()
    pieces = packing.tokenize(docs, text).cache()
    whole = packing.Tokenizer.from_str(text)
    for n, told in enumerate(made_up_texts()):
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces.where(F.col("doc_id") == n).orderBy("piece").collect()])
        assert ids.tolist() == [*whole.encode(told or "", add_special_tokens=False).ids, 1]
    placed = packing.pack(pieces, ["doc_id", "piece"], part_pieces=8).collect()
    assert len(placed) == pieces.count()
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in by_sequence.values():
        ends = 0
        for offset, length in sorted(found):
            assert offset == ends
            ends += length
        assert ends <= packing.LENGTH
    assert packing.pack(packing.tokenize(empty, text), ["doc_id", "piece"]).count() == 0


def test_no_packing_beats_the_bound():
    rng = np.random.default_rng(3)
    for _ in range(200):
        sizes = rng.integers(1, 21, rng.integers(1, 40))
        bins, _, used = packing.best_fit_decreasing(sizes, 20)
        assert np.bincount(bins, sizes).max() <= 20
        assert -(-sizes.sum() // 20) <= packing.fewest_bins(sizes, 20) <= used
    assert packing.fewest_bins(np.full(5, 11), 20) == 5


def test_chat_spans_and_rewriting(spark):
    said = ["\\### Assistant: </turn> ok", "", None, "\\h<#:\\", "a\nb"]
    turns = spark.createDataFrame([(c, n, "assistant" if n % 2 else "user", t) for c in (1, 2) for n, t in enumerate(said * 5)], "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(turns).collect():
        want = said[r.nth % 5] or ""
        assert chat.read_turn(r.formatted) == (r.role, want) and not r.rewrites
        assert r.role == "user" or chat.unescape(r.formatted[r.loss_start : r.loss_end]) == want
    last_only = lambda turns: "".join(f"[{role}]{text if n == len(turns) - 1 else ''}" for n, (role, text) in enumerate(turns))
    assert chat.format_conversations(turns, last_only).where("rewrites").count() > 0
    digest = chat.read_back(chat.format_conversations(turns))
    assert [tuple(r) for r in digest.select("conv_id", "n_turns").orderBy("conv_id").collect()] == [(1, 25), (2, 25)]
    assert chat.read_back(chat.format_conversations(turns.limit(0))).count() == 0


def test_piece_counts_equal_greedy_splitting():
    rng = random.Random(4)
    text = lambda most: bytes(rng.choice(b"abc") for _ in range(rng.randint(1, most)))
    for _ in range(500):
        first, more = [text(4) for _ in range(5)], [text(4) for _ in range(5)]
        count = wordpieces.PieceCounter(first, more).count
        for word in (text(12) for _ in range(10)):
            at = pieces = 0
            while at < len(word):
                end = next((e for e in range(len(word), at, -1) if word[at:e] in (more if at else first)), None)
                at, pieces = (end, pieces + 1) if end else (len(word), None)
                if pieces is None:
                    break
            assert count(word) == (pieces or 1)


def test_boilerplate_lines(spark, empty):
    rows = [("big", f"Menu\nstory {n}\n Menu \n\nend {n}") for n in range(20)] + [("small", "Menu\nstory"), (None, None), ("big", "Menu")]
    pages = spark.createDataFrame([(n, *r, "x") for n, r in enumerate(rows)], "page long, site string, text string, line string")
    got = {r.page: r for r in lines.drop_boilerplate(pages, "site").collect()}
    assert got[3].text == "story 3\n\nend 3" and got[3].n_dropped == 2 and got[3].line == "x"
    assert got[20].text == "Menu\nstory" and got[21].text is None and got[22].text == ""
    assert lines.drop_boilerplate(empty, "source").count() == 0


def test_models_hold_on_texts_they_never_saw(spark, data_dir, empty):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language.fit(docs.where(~sampling.held_out()))
    found = language.identify(docs.where(sampling.held_out() & F.col("lang").isNotNull()), model, keep=["doc_id", "lang"]).where("lang_pred != 'und'")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.95
    odd = {r.doc_id: r for r in language.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!"), (4, "die und der")], "doc_id long, text string"), model).collect()}
    assert [odd[n].lang_pred for n in (1, 2, 3)] == ["und"] * 3 and odd[4].lang_pred == "de"
    assert language.identify(docs.limit(3), language.fit(empty)).where("lang_pred != 'und'").count() == 0

    known = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet")).join(spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet")), "doc_id")
    scored = toxicity.score(known.where(sampling.held_out()), toxicity.fit(known.where(~sampling.held_out())), keep=["doc_id", "toxic"]).collect()
    toxic, clean = ([r.score for r in scored if r.toxic == k] for k in (1, 0))
    assert np.mean([t > c for t in toxic for c in clean]) > 0.95
    assert toxicity.score(docs.limit(3), toxicity.fit(empty.withColumn("toxic", F.lit(1)))).where("score between 0 and 1").count() == 3


def test_pipeline_drops_random_letters_and_keeps_unlabelled_text(spark, data_dir):
    rng = random.Random(6)
    # Made up for the test: random letters in words.
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(200)) for _ in range(20)]
    known = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select(corpus_pipeline.COLUMNS)
    odd = spark.createDataFrame([(-1 - n, t, None, "s", len(t)) for n, t in enumerate([*noise, "12 ?!", "Все люди рождаются свободными и равными"])], known.schema)
    left = {r.doc_id for r in corpus_pipeline.identify_language(spark, known.unionByName(odd), "").select("doc_id").collect()}
    assert {n for n in left if n < 0} == {-22}
    assert left >= {r.doc_id for r in known.where(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}
    unlabelled = corpus_pipeline.identify_language(spark, odd, "")
    assert {r.doc_id for r in unlabelled.select("doc_id").collect()} == {*range(-20, 0), -22}


def test_pipeline_compares_runs_of_five_words(spark):
    words = [f"w{n}" for n in range(100)]
    texts = [words, [*words[:30], "new", *words[31:60], "new", *words[61:]], [*words[:20], "a", *words[21:40], "b", *words[41:60], "c", *words[61:]]]
    docs = spark.createDataFrame([(n, " ".join(t), "xx", "s", 0) for n, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_pipeline_finds_near_copies_that_fill_a_third_of_a_source(spark):
    rng = random.Random(7)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(12))
    copied = [line() for _ in range(30)]
    texts = [[*copied[:n], line(), *copied[n + 1 :]] for n in range(15)] + [["Shared licence", *(line() for _ in range(5))] for _ in range(30)]
    docs = spark.createDataFrame([(n, "\n".join(t), "xx", "s", 0) for n, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    cleaned = corpus_pipeline.drop_boilerplate_lines(spark, docs, "")
    assert {r.doc_id: r.text for r in cleaned.collect()} == {n: "\n".join(t if n < 15 else t[1:]) for n, t in enumerate(texts)}
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, cleaned, "").collect()} == {0, *range(15, 45)}


def test_small_sites_lose_boilerplate_too(spark):
    rows = [(n, "small", f"story {n}\n© small" if n else "story 0") for n in range(4)]
    got = lines.drop_boilerplate(spark.createDataFrame(rows, "page long, site string, text string"), "site").collect()
    assert {r.page: r.text for r in got} == {n: f"story {n}" for n in range(4)}


def test_quality_bands_reject_encoded_text_of_any_length():
    compress = __import__("zstandard").ZstdCompressor(level=3, write_content_size=False).compress
    # Made up for the test: random bytes in base64.
    encoded = base64.encodebytes(random.Random(8).randbytes(30_000))
    assert not [n for n in range(256, 20_000, 61) if quality.compression(memoryview(encoded[:n]), compress)[1]]


def test_chat_templates_see_all_turns(spark):
    def numbered(turns):
        system = turns[0][1] if turns else ""
        return "".join(f"{n} {system} {role}: {text}\n" for n, (role, text) in enumerate(turns))

    said = [("system", "be kind"), *(("assistant" if n % 2 else "user", f"turn {n}") for n in range(30))]
    turns = spark.createDataFrame([(1, n, *t) for n, t in enumerate(said)], "conv_id long, turn long, role string, text string")
    assert "".join(r.formatted for r in chat.format_conversations(turns, numbered).orderBy("nth").collect()) == numbered(said)
    local, whole = (chat.format_conversations(turns, look_back=k).orderBy("nth").collect() for k in (0, None))
    assert local == whole


def test_large_index_entries_are_shared_out(spark, docs, monkeypatch):
    whole = similar.link_similar(docs).orderBy("doc_id").collect()
    monkeypatch.setattr(similar, "BLOCK_SETS", 2)
    assert similar.link_similar(docs).orderBy("doc_id").collect() == whole
    entries = spark.range(9).selectExpr("7L AS entry", "id", "9L AS sets")
    tasks = similar._pairs_of_blocks(entries).groupBy("task").agg(F.collect_set("id").alias("ids")).collect()
    assert len(tasks) > 1 and max(len(t.ids) for t in tasks) < 9
    assert all(any({a, b} <= {*t.ids} for t in tasks) for a in range(9) for b in range(9))


@pytest.mark.parametrize("size", [300, 2000, 5000, 20_000])
def test_histograms_tell_unrelated_long_texts_apart(size):
    rng = np.random.default_rng(size)
    draw = lambda n: rng.integers(1 << 62, size=n).astype(np.uint64)
    base = np.unique(draw(size))
    near = np.concatenate([base[size // 12 :], draw(size // 12)])
    sets = [near, base, *(draw(size + k * size // 50) for k in range(6))]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
    found = similar.folded(similar.histograms(np.concatenate(sets), bounds))
    passes = lambda a, b: np.abs(found[a] - found[b]).sum() * 180 <= (len(sets[a]) + len(sets[b])) * 20
    assert passes(0, 1)
    assert not [(a, b) for a in range(len(sets)) for b in range(max(2, a + 1), len(sets)) if passes(a, b)]


def test_entries_of_the_same_sets_are_compared_once(spark):
    entries = spark.createDataFrame([(e, i) for e, ids in {1: [1, 2], 2: [1, 2], 3: [1, 2, 3], 4: [9]}.items() for i in ids], "entry long, id long")
    kept = similar._once_for_equal_groups(entries).collect()
    assert sorted((r.entry, r.id, r.sets) for r in kept) == [(1, 1, 2), (1, 2, 2), (3, 1, 3), (3, 2, 3), (3, 3, 3)]


def test_special_tokens_match_case():
    text = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    told = ["<|ENDOFTEXT|> <|endoftext|> Word word", "<|endoftext|> WORD<|endoftext|>", "x<|EndOfText|>"]
    whole, tokens = packing.Tokenizer.from_str(text), packing.WordTokenizer(text)
    for order in (told, told[::-1]):
        ids, bounds = tokens(texts_of(pa.array(order)))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [whole.encode(t, add_special_tokens=False).ids for t in order]


def split_greedily(word, first, more):
    """Number of pieces of a word when the longest piece that fits is taken each time."""
    n, rest, pieces = 0, b" " + word, {b" " + p for p in first}
    while rest:
        size = next((k for k in range(len(rest), 0, -1) if rest[:k] in pieces), 0)
        if not size:
            return 1
        n, rest, pieces = n + 1, rest[size:], more
    return n


def test_piece_counts_of_whole_texts_in_any_script(spark, empty):
    text = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    first, more = wordpieces.byte_level_vocabulary(text)
    told = [None, "", " \t", "你好世界 ภาษาไทย", "plain Words, and émigré", "x" * 3000, "a " * 5000, "same", "same"]
    docs = spark.createDataFrame([(n, t, 5) for n, t in enumerate(told)], "doc_id long, text string, n_tokens int")
    pieces = {*first}, {*more}
    want = {n: (len(split(t)), sum(split_greedily(w.encode(), *pieces) for w in split(t))) for n, t in enumerate(told)}
    assert {r.doc_id: (r.n_words, r.n_tokens) for r in wordpieces.count_pieces(docs, first, more).collect()} == want
    assert want[3][1] > 2
    assert wordpieces.count_pieces(empty, first, more).count() == 0


def test_every_line_above_the_ratio_goes(spark, empty):
    rng = random.Random(6)
    told = ["Menu\nContact us today", None, "", " \n ", "only here", "long " * 4000 + "\nMenu"]
    told += ["\n".join(rng.choice(["Menu", " Menu ", "Contact us today", f"news {n}", "", "Terms"]) for _ in range(6)) for n in range(40)]
    pages = [(n % 45, rng.choice(["a", "b", None]), text, "clash", 1) for n, text in enumerate(told)]
    on = Counter((site or "", line) for _, site, text, *_ in pages for line in {x.strip(" ") for x in (text or "").split("\n")})
    size = Counter(site or "" for _, site, *_ in pages)
    want = []
    for key, site, text, *_ in pages:
        lines_in = [] if text is None else text.split("\n")
        bad = lambda line: line.strip(" ") and on[site or "", line.strip(" ")] >= 3 and 10 * on[site or "", line.strip(" ")] > size[site or ""]
        left = [line for line in lines_in if not bad(line)]
        want.append((key, None if text is None else "\n".join(left), len(lines_in), len(lines_in) - len(left)))
    df = spark.createDataFrame(pages, "page long, site string, text string, _site string, n_lines long")
    found = lines.drop_boilerplate(df, "site")
    assert found.columns == ["page", "site", "text", "_site", "n_lines", "n_dropped"]
    assert sorted(map(str, want)) == sorted(str((r.page, r.text, r.n_lines, r.n_dropped)) for r in found.collect())
    assert lines.drop_boilerplate(df.limit(0), "site").count() == 0


def test_sketch_grows_with_its_keys(spark, monkeypatch):
    monkeypatch.setattr(sketch, "LEAST_WIDTH", 1 << 15)
    assert [sketch.width_for(n) for n in (0, 1 << 14, 1 << 40)] == [1 << 15, 1 << 18, sketch.MOST_WIDTH]
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 60_000)
    once, twice = keys[:50_000], keys[50_000:]

    def passing(width):
        cell, n = np.unique(sketch.cells(np.concatenate([once, twice, twice]), width), return_counts=True)
        bits = sketch.repeated(spark.createDataFrame(list(zip(cell.tolist(), n.tolist())), "cell long, n long"), width)
        assert sketch.maybe_repeated(bits, twice).all()
        return sketch.maybe_repeated(bits, once).mean()

    assert passing(sketch.width_for(len(keys))) < 0.03
    assert passing(1 << 15) > 0.5


def test_a_full_sketch_changes_no_result(docs, monkeypatch):
    whole = [sorted(f(docs).collect()) for f in (passages.drop_repeated_passages, similar.link_similar)]
    monkeypatch.setattr(sketch, "width_for", lambda keys: 1 << 15)
    assert [sorted(f(docs).collect()) for f in (passages.drop_repeated_passages, similar.link_similar)] == whole
