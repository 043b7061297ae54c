"""Ranked search, hard negatives and toxicity on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import hard_negatives, lexical_search, toxicity
from tests.llm.corpus import lower

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(docs: list[tuple], items: list[tuple], best: int = 10) -> list[tuple]:
    """The same search, scored document by document."""
    terms = [(d, Counter(TERM.findall(lower(t)))) for d, t in docs]
    terms = [(d, c) for d, c in terms if c]
    length, holders = sum(c.total() for _, c in terms), Counter(w for _, c in terms for w in c)
    weight = lambda w: math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * holders[w] + 1)))
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(TERM.findall(lower(text)))
    out = []
    for item, wanted in asked.items():
        scores = []
        for d, c in terms:
            m = 10 + 90 * c.total() * len(terms) // length
            scores.append((-sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in wanted if w in c), d is None, d))
        found = sorted(s for s in scores if s[0] < 0)[:best]
        out += [(item, k + 1, d, -s) for k, (s, _, d) in enumerate(found)]
    return sorted(out, key=str)


@pytest.mark.parametrize("limits", [{}, {"portion_items": 3, "best": 4}])
def test_search_finds_the_best_documents(spark, documents, texts, limits):
    rows = [(d, t) for d, t in texts.items()]
    items = [(d % 15, " ".join(t.split()[:40])) for d, t in rows[8:50]] + [(None, "word a"), (90, None), (91, "?!"), (92, rows[60][1])]
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit("x"))
    got = lexical_search.search(documents, table, **limits)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == ranked(rows, items, limits.get("best", 10))


def test_search_among_copies_and_documents_without_an_id(spark):
    rng = random.Random(3)
    docs = [(k, rng.choice(["red fox", "Red  FOX!", "red fox and hound", "blue\nfox", ""])) for k in range(300)] + [(None, "red red fox"), (7, "red fox"), (8, None)]
    rng.shuffle(docs)
    items = [(1, "fox"), (2, "red hound"), (3, "absent")]
    got = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == ranked(docs, items)


def test_search_in_empty_tables(spark, documents, no_documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.search(no_documents, items).collect() == []
    assert lexical_search.search(documents, items.limit(0)).collect() == []


def mined(rows: list[tuple], anchors: set[int], share: int = 80, k: int = 5) -> set[tuple]:
    """The same search over all pairs."""
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows]
    out = set()
    for a, label, v in whole:
        if a not in anchors:
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), i, other) for i, other, w in whole if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            near = [s for s in scored if s[2] != label and share * -p <= 100 * -s[0] <= 100 * -p][:k]
            out |= {(a, positive, rank + 1, n, -p, -s) for rank, (s, n, _) in enumerate(near)}
    return out


@pytest.mark.parametrize("portion", [20_000, 9])
def test_hard_negatives_equal_those_of_all_pairs(spark, portion):
    rng = np.random.default_rng(7)
    vectors = np.round(rng.normal(size=(2600, 5)) + 1, 1)  # coarse, so that scores tie
    vectors[:400] = vectors[0]  # a large group of equal vectors
    rows = [(k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(vectors, rng.integers(0, 3, len(vectors))))]
    odd = [(5000, None, 1), (5100, [1.0, None, 1.0, 1.0, 1.0], 1), (5200, [1.0, float("nan"), 0.0, 0.0, 0.0], 2), (5300, [float("inf")] * 5, 1), (5400, [1.0] * 5, None), (None, [9.0] * 5, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<float>, label int").withColumn("score", F.lit("x")).repartition(4)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 100 == 0, portion=portion)
    exact = [(i, np.float32(v).tolist(), label) for i, v, label in rows]
    assert Counter(map(tuple, got.collect())) == Counter(mined(exact, set(range(0, 2600, 100))))


def test_hard_negatives_without_rows(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<float>, label int")
    assert hard_negatives.hard_negatives(none, F.col("vec_id") % 100 == 0).collect() == []


def test_tiles_keep_every_row_once():
    vectors = np.random.default_rng(1).normal(size=(5000, 3))
    assert sorted(hard_negatives.tiled(vectors, 64)) == list(range(5000))


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(11)
    common = ["".join(rng.choices("aeioubdlmnrst", k=rng.randint(2, 8))) for _ in range(300)]
    insults = ["vrogash", "zwikkel", "plomphead"]  # made up for the test; only toxic texts use them
    docs, labels = [], []
    for k in range(1500):
        toxic = int(k % 6 == 0)
        own = rng.choices(common, k=rng.randint(20, 120)) + ([rng.choice(insults) + rng.choice(["", "s", "ry"]) for _ in range(3)] if toxic else [])
        rng.shuffle(own)
        docs.append((k, " ".join(own).title(), "x"))
        labels.append((k, toxic))
    docs += [(None, None, "x"), (2000, "", "x"), (2001, "?!", "x"), (2002, "zwikkel " * 50_000, "x"), (0, docs[0][1], "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, toxic string").repartition(4)
    labels = spark.createDataFrame(labels + [(3, None), (None, 1)], "doc_id long, toxic int")
    held = toxicity.held_out(F.col("doc_id"))
    model = toxicity.learn(docs, labels.where(~held))
    got = toxicity.score(docs, model).withColumn("held", held).collect()
    assert len(got) == 1505 and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r.score for r in got}
    assert by_id[None] == by_id[2000] == by_id[2001] == 0 and by_id[2002] > 0.9
    tested = [(r.doc_id % 6 == 0, r.score >= 0.5) for r in got if r.held and r.doc_id is not None and r.doc_id < 1500]
    assert len(tested) > 200 and sum(a == b for a, b in tested) >= 0.98 * len(tested)


def test_toxicity_without_examples(spark, documents):
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score(documents, toxicity.learn(documents, labels)).collect()} == {0.0}
