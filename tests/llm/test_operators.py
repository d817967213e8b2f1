"""The corpus operators on small rows made up for these tests, against brute-force versions."""

import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, node string, score double"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeinorst") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    a, b, shared = prose(1, 300), prose(2, 200), prose(3, 70)
    words = a.split()
    words[150] = "changed"
    texts = [a, a, " ".join(words), b, f"{prose(4, 80)} {shared} {prose(5, 90)}", f"{prose(6, 60)} {shared} {prose(7, 40)}", "", None, "one", "one", "  \n ", "x" * 50_000]
    rows = [(i, t, "clash", 1.0) for i, t in enumerate(texts)] + [(None, b, None, None), (3, b, "clash", 1.0)]
    return spark.createDataFrame(rows, DOCS)


def shingled(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words)} if 0 < len(words) < n else set(zip(*(words[i:] for i in range(n))))


def test_near_duplicates(docs, spark):
    from courtside.llm.near_duplicates import near_duplicates

    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 2).collect()}
    groups = {1: 0, 2: 0, 9: 8}
    for r in docs.where("doc_id IS NOT NULL").collect():
        first = groups.get(r.doc_id, r.doc_id)
        assert got[r.doc_id] == (len(shingled(r.text, 2)), first, first == r.doc_id)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_leave_their_first_place_only(docs, spark):
    from courtside.llm.repeated_passages import repeated_passages, without_repeats

    pairs = {(r.doc_id, r.first_doc_id, r.end - r.start) for r in repeated_passages(docs.where("doc_id IN (4, 5)")).collect()}
    assert pairs == {(5, 4, 70)}
    kept = without_repeats(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert prose(3, 70) in texts[4] and prose(3, 70) not in texts[5]
    assert texts[5].split() == (prose(6, 60) + " " + prose(7, 40)).split()
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_are_found_where_earlier_documents_hold_their_parts(spark):
    from courtside.llm.repeated_passages import repeated_passages

    shared = prose(20, 60).split()
    parts = [shared[:36], shared[24:], shared, shared, shared]
    rows = [(i, f"{prose(30 + i, 60)} {' '.join(p)} {prose(50 + i, 60)}") for i, p in enumerate(parts)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(3, 2, 60, 120), (4, 2, 60, 120)}


def test_only_documents_with_a_stretch_to_compare_are_moved(spark):
    from courtside.llm.repeated_passages import with_stretches

    docs = spark.range(-500, 500).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    wanted = spark.createDataFrame([(-7,), (3,), (3,), (499,)], "doc_id long")
    assert sorted(r.doc_id for r in with_stretches(wanted, docs).collect()) == [-7, 3, 499]
    assert with_stretches(wanted.limit(0), docs).count() == 0


def test_passages_are_joined_across_changed_words(spark):
    from courtside.llm.repeated_passages import repeated_passages

    words = prose(22, 80).split()
    changed = [words, words[:40] + ["new"] + words[40:], words[:40] + words[41:], words[:39] + ["two", "new"] + words[41:], words[:35] + ["x"] * 12 + words[47:]]
    rows = spark.createDataFrame([(i, f"{prose(90 + i, 30)} {' '.join(w)} {prose(100 + i, 30)}") for i, w in enumerate(changed)], "doc_id long, text string")
    found = {(r.doc_id, r.start, r.end) for r in repeated_passages(rows).where("first_doc_id = 0").collect()}
    assert found == {(1, 30, 111), (2, 30, 109), (3, 30, 110)}


def test_compact_windows_match_every_stretch():
    from courtside.llm.repeated_passages import compact_windows

    values = np.random.default_rng(1).permutation(60).astype(np.uint64)
    doc = np.repeat([0, 1], [25, 35])
    found = {tuple(map(int, w)) for w in zip(*compact_windows(values, doc, 7))}
    wanted = set()
    for low, high in ((0, 25), (25, 60)):
        for c in range(low, high):
            a, b = c, c
            while a > low and values[a - 1] > values[c]:
                a -= 1
            while b < high - 1 and values[b + 1] > values[c]:
                b += 1
            if b - a + 1 >= 7:
                wanted.add((max(a, c - 6), c, min(b, c + 6)))
    assert found == wanted


def test_byte_pairs_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    from courtside.llm.byte_pair import encode_and_decode

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    coder = Tokenizer.from_file(path)
    odd = docs.sparkSession.createDataFrame([(50, "ΑΣ ΣΑ's don't 3.50 <|endoftext|>É é́ ½ 日本!?."), (51, "a" * 500)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionAll(odd)
    text = {r.doc_id: r.text or "" for r in rows.collect()}
    for r in encode_and_decode(rows, path).collect():
        ids = coder.encode(text[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == coder.decode(ids, skip_special_tokens=False)


def test_packing_holds_each_token_once(docs):
    from tokenizers import Tokenizer

    from courtside.llm.packing import pack_documents

    coder = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = pack_documents(rows, os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")).collect()
    for r in rows.collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == coder.encode(r.text or "", add_special_tokens=False).ids + [1]
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        at = 0
        for p in own:
            assert p.offset == at
            at += p.length
        assert at <= 2048


def test_languages_of_held_out_texts(spark):
    from courtside.llm.language import language_of, language_profiles

    letters = {"xx": "abcdef ", "yy": "mnopqr "}
    r = random.Random(5)
    rows = [(lang, "".join(r.choice(letters[lang]) for _ in range(200)), i % 3) for i in range(60) for lang in letters]
    texts = spark.createDataFrame(rows, "lang string, text string, fold int")
    profiles = language_profiles(texts.where("fold <> 1"))
    found = texts.where("fold = 1").select("lang", language_of(F.col("text"), profiles).alias("f")).collect()
    assert all(x.lang == x.f.lang and 0 <= x.f.score <= 1 for x in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {x.f.lang for x in odd.select(language_of(F.col("text"), profiles).alias("f")).collect()} == {"und"}


def test_personal_data(spark):
    """All addresses and numbers here are made up."""
    from courtside.llm.personal_data import base_spans, personal_spans, train_tagger, without_personal_data

    text = "Write to a.b@mail.example.com or +1 (555) 555-0100, from 10.0.0.1 or 999.1.1.1, card 4111 1111 1111 1111."
    kinds = [(text[s:e], k) for s, e, k in base_spans(text)]
    assert kinds == [("a.b@mail.example.com", 0), ("+1 (555) 555-0100", 3), ("10.0.0.1", 1), ("4111 1111 1111 1111", 2)]
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    weights = train_tagger(rows)
    found = {r.doc_id: r.f for r in rows.select("doc_id", personal_spans(F.col("text"), weights).alias("f")).collect()}
    assert len(found[1].base) == 4 and set(found[1].base) <= set(found[1].all) and found[2].all == [] == found[3].all
    hidden = {r.doc_id: r.t for r in rows.select("doc_id", without_personal_data(F.col("text"), None).alias("t")).collect()}
    assert hidden[1] == "Write to [email] or [phone], from [ip] or 999.1.1.1, card [card]." and hidden[2] is None
    assert train_tagger(rows.limit(0)) is None


def test_token_counts_match_every_segmentation():
    from courtside.llm.token_counts import UNKNOWN_COST, UnigramCounter

    costs = {"a": 5, "b": 6, "ab": 8, "ba": 9, "aba": 13, "bb": 30}
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("abz", repeat=n)]
    counts = UnigramCounter(costs).learn(words)
    for word in words:
        best = (math.inf, 0)
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
            parts = [word[a:b] for a, b in zip(at, at[1:])]
            if all(p in costs or len(p) == 1 for p in parts):
                best = min(best, (sum(costs.get(p, UNKNOWN_COST) for p in parts), len(parts)))
        assert counts[word] == best[1], word


def test_nearest_neighbours(spark):
    from courtside.llm.nearest import nearest_neighbours

    x = np.random.default_rng(2).standard_normal((400, 8)).astype(np.float32)
    x[10:40] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] + [0.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), k=5, share=1.0).collect()
    for q in range(0, 400, 10):
        scores = (x[q].astype(float) * x).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)] == best
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_repeated_vectors_take_one_place(spark):
    from courtside.llm.nearest import nearest_neighbours

    rows = [(i, [1.0, i / 10]) for i in range(6)] + [(5, [1.0, 0.5])] * 4
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 1"), k=3, share=1.0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [5, 4, 3]


def test_fingerprints(docs, spark):
    from courtside.llm.fingerprints import fingerprint, similar_documents, with_signatures

    text = "the quick fox and of a lazy dog sat on mats in warm rooms by old doors"
    rows = spark.createDataFrame([(1, text), (2, text), (3, text + " at last it rains hard"), (4, ""), (5, None), (6, "fox")], "doc_id long, text string")
    signed = with_signatures(rows, "text", "s").select("doc_id", F.size("s").alias("n"), fingerprint(F.col("s")).alias("f")).collect()
    by = {r.doc_id: r for r in signed}
    assert by[1].f == by[2].f != by[3].f and by[4].f == by[5].f != by[6].f and by[1].n == 5
    assert [(r.a, r.b) for r in similar_documents(rows, 0.6).collect()] == [(1, 3)]


def test_url_rules(spark):
    from courtside.llm.url_filter import judge_urls

    rules = spark.createDataFrame([("a.org", "/", "block"), ("a.org", "/x", "allow")], "host string, path string, verdict string")
    urls = ["http://W.A.org/xy?q", "http://a.org/y#f", "http://ba.org/", "a.org/", None, "", "http://a.org"]
    pages = spark.createDataFrame([(u, "other") for u in [*urls, urls[0]]], "url string, n string")
    got = [(r.url, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()]
    wanted = {urls[0]: ("a.org/x", "allow"), urls[1]: ("a.org/", "block")}
    assert len(got) == 8 and all((rule, verdict) == wanted.get(u, (None, "allow")) for u, rule, verdict in got)


def test_every_link_among_texts_of_one_template(spark):
    """3,000 different texts of one template, half of them changed so little from another that they must be linked."""
    from courtside.llm.near_duplicates import near_duplicates

    r = random.Random(8)
    template, texts = prose(9, 170).split(), []
    for i in range(1500):
        own = list(template)
        own[60:90] = prose(1000 + i, 30).split()
        near = list(own)
        for k in range(r.randint(1, 9)):
            near[r.randrange(170)] = f"changed{i}x{k}"
        texts += [" ".join(own), " ".join(near)]
    sets = [shingled(t, 2) for t in texts]
    pairs = [(2 * i, 2 * i + 1) for i in range(1500) if len(sets[2 * i] & sets[2 * i + 1]) * 100 >= 80 * len(sets[2 * i] | sets[2 * i + 1])]
    assert len(pairs) > 1000 and len(sets[0] & sets[2]) * 100 < 75 * len(sets[0] | sets[2])
    found = {x.doc_id: x.component_id for x in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).collect()}
    assert [found[a] == found[b] for a, b in pairs] == [True] * len(pairs)
    assert all(found[2 * i] == 2 * i and found[2 * i + 1] in (2 * i, 2 * i + 1) for i in range(1500))


def test_columns_named_like_those_of_the_joins(spark):
    from courtside.llm.repeated_passages import without_repeats
    from courtside.llm.url_filter import judge_urls

    shared = prose(70, 60)
    docs = spark.createDataFrame([(1, shared, "a", 1), (2, f"{shared} end", "b", 2)], "doc_id long, text string, spans string, found_in int")
    assert sorted(map(tuple, without_repeats(docs).collect())) == [(1, shared, "a", 1), (2, " end", "b", 2)]
    pages = spark.createDataFrame([("http://a.org/x", "p", 5), (None, "q", 6)], "url string, judged string, best int")
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    assert {(r.judged, r.best, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == {("p", 5, "org/", "block"), ("q", 6, None, "allow")}
