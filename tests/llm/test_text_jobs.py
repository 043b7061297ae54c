"""Rules, mixing, secrets, decontamination, language model, sampling and chat formatting on small rows."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import chat, decontaminate, importance, language_model, mixing, quality_rules, secrets
from tests.llm.corpus import lower, words


def test_quality_measures_and_filter(documents, texts):
    got = {r.doc_id: r for r in quality_rules.rate(documents).collect()}
    for doc_id, text in texts.items():
        own = words(text)
        places: dict[tuple, list[int]] = {}
        for k in range(len(own) - 4):
            places.setdefault(tuple(own[k : k + 5]), []).append(k)
        repeated = {i for p in places.values() if len(p) > 1 for k in p for i in range(k, k + 5)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert r.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
    kept = quality_rules.keep_good(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, r in got.items() if r.kept}


def test_mix_reaches_targets(documents, texts):
    rows = mixing.mix(documents, shard_words=2000).collect()
    again = mixing.mix(documents.repartition(7), shard_words=2000).collect()
    assert sorted(rows) == sorted(again)
    source = {r.doc_id: r.source for r in documents.collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == len(words(texts[r.doc_id])) and 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    for name, words_ in target.items():
        assert abs(taken[name] - words_) <= 50


@pytest.mark.parametrize("sizes, targets", [([10, 20], [10, 20]), ([10, 20, 0], [10, 20, 0]), ([20, 40, 600], [60, 120, 480])])
def test_targets_of_sources_with_equal_ratios(spark, sizes, targets):
    rows = spark.createDataFrame(list(zip("abc", sizes)), "source string, source_size long")
    assert {r.source: r.target for r in mixing.source_targets(rows).collect()} == dict(zip("abc", targets))


def test_mixed_documents_need_no_id_of_their_own(spark):
    text = lambda k: f"word{k} " * 20
    rows = [(None, text(k), None) for k in range(20)] + [(None, text(0), None)] * 3 + [(5, text(k), "web") for k in range(20)] + [(6, text(1), "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter((r.doc_id, r.taken) for r in mixing.mix(docs).where("taken > 0").collect())
    got = mixing.mixed_documents(docs).collect()
    assert Counter((r.doc_id, r.taken_words) for r in got) == taken
    assert not Counter((r.doc_id, r.text, r.source) for r in got) - Counter(rows)


def test_seats_by_highest_quotients(spark):
    votes = {"a": 5300, "b": 2400, "c": 2300, "d": 0}
    parties = spark.createDataFrame(list(votes.items()), "party string, votes long")
    got = {r.party: r.seats for r in mixing.apportion(parties, "votes", F.lit(15), "seats", [], ["party"]).collect()}
    quotients = sorted(((-v / (2 * k + 1), p) for p, v in votes.items() if v for k in range(15)))[:15]
    assert got == {p: sum(q[1] == p for q in quotients) for p in votes}


# The credentials below are made up for the test.
def test_secrets_are_found_once_and_redacted(spark, scratch):
    rows = [(1, 'say password = "hunter22" now'), (2, "AKIA" + "Q" * 16), (3, "token: abc"), (4, None), (5, 'say password = "hunter22" now')]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secrets.report(secrets.scan(docs, f"{scratch}/ledger")).collect()}
    assert got == {1: "assign:4:24", 2: "access:0:20", 3: "", 4: "", 5: "assign:4:24"}
    ledger = spark.read.parquet(f"{scratch}/ledger")
    assert ledger.count() == 4
    secrets.scan(docs.union(spark.createDataFrame([(6, "new")], docs.schema)), f"{scratch}/ledger")
    assert spark.read.parquet(f"{scratch}/ledger").count() == 5
    clean = {r.doc_id: r.text for r in secrets.redact(docs, f"{scratch}/ledger").collect()}
    assert clean[1] == 'say [SECRET]" now' and clean[3] == "token: abc" and clean[4] is None


@pytest.mark.parametrize("portion", [decontaminate.PORTION_CHARS, 40])
def test_benchmark_passages(spark, portion):
    item = " ".join(f"w{k}" for k in range(20))
    benchmark = spark.createDataFrame([(1, item), (2, "short Item"), (3, None), (3, "!?")], "item_id long, text string")
    rows = [(1, f"Before, {item.upper()} after"), (2, "a short item b"), (3, " ".join(item.split()[:12])), (4, None), (5, "short. x item")]
    got = decontaminate.judged(decontaminate.contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark, portion))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()} == {
        1: (22, 20, ["1"], True), 2: (4, 2, ["2"], True), 3: (12, 0, [], False), 4: (0, 0, [], False), 5: (3, 0, [], False),
    }


@pytest.mark.parametrize("portion", [decontaminate.PORTION_CHARS, 40])
def test_benchmark_passages_in_documents_without_an_id_of_their_own(spark, portion):
    benchmark = spark.createDataFrame([(1, "a short item"), (2, "some other longer item of text")], "item_id long, text string")
    rows = [(None, "a short item"), (None, "clean"), (None, "clean"), (None, None), (7, "a short item"), (7, "clean"), (7, "a short item")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = decontaminate.judged(decontaminate.contamination(docs, benchmark, portion)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit) for r in got) == {(None, 3, 3): 1, (None, 1, 0): 2, (None, 0, 0): 1, (7, 3, 3): 2, (7, 1, 0): 1}
    clean = decontaminate.drop_contaminated(docs, benchmark).collect()
    assert Counter(map(tuple, clean)) == {(None, "clean"): 2, (None, None): 1, (7, "clean"): 1}


def test_language_model(documents, texts, scratch):
    about = language_model.train(documents, f"{scratch}/model", shards=3)
    got = {r.doc_id: r for r in language_model.score(documents, about).collect()}
    tokens = {d: [*words(lower(t)), None] for d, t in texts.items()}
    counts = Counter(w for own in tokens.values() for w in own)
    total = sum(counts.values())
    for doc_id, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert got[doc_id].n_tokens == got[doc_id].n_known == len(own)
        assert got[doc_id].base_score == pytest.approx(base)
    pairs = Counter(pair for own in tokens.values() for pair in zip([None, *own], own))
    before, freed = Counter(b for _, b in pairs), Counter()
    off, word_off = about["pair_discounts"], about["word_discounts"]
    for (a, _), n in pairs.items():
        freed[a] += off[min(n, 3)]
    spare = sum(word_off[min(n, 3)] for n in before.values()) / len(pairs) / (len(counts) + 1)
    lower_order = {w: (n - word_off[min(n, 3)]) / len(pairs) + spare for w, n in before.items()}
    chance = {(a, b): (n - off[min(n, 3)] + freed[a] * lower_order[b]) / counts[a] for (a, b), n in pairs.items()}
    for doc_id, own in tokens.items():
        assert got[doc_id].score == pytest.approx(sum(math.log10(chance[pair]) for pair in zip([None, *own], own)))
    # The probabilities of all words after one context, and of an unknown word, add up to one.
    model = language_model.Model(about)
    vocabulary = np.concatenate([np.load(f"{scratch}/model/word-{s}.npy") for s in range(3)])
    context = vocabulary[len(vocabulary) // 2]
    pairs = np.stack([np.full(len(vocabulary) + 1, context), np.append(vocabulary, np.uint64(12345))], axis=1).ravel()
    assert (10 ** model.score(pairs)[2][1::2]).sum() == pytest.approx(1, abs=1e-6)


def test_importance_sample_prefers_the_target(spark):
    rows = [(k, ("good plain words here " if k % 4 else "awful spam offer ") * 30) for k in range(1, 200)] + [(200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(1, 100)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in importance.resample(docs, labels).where("kept").collect()}
    assert sum(k % 4 > 0 for k in kept) >= 0.95 * len(kept) and len(kept) == round(75 / 99 * 200)


def test_importance_draws_in_proportion_to_the_weights():
    weights = np.array([8.0, 4.0, 2.0, 1.0, 1.0, 0.5, 0.1])
    ids, draws, rng = np.arange(1, 8) * 100, 20_000, np.random.default_rng(5)
    kept, drawn = np.zeros(7), np.zeros(7)
    for seed in range(draws):
        kept[np.argsort(np.log(weights) + importance.gumbel(ids, seed))[-3:]] += 1
        drawn[rng.choice(7, 3, replace=False, p=weights / weights.sum())] += 1
    assert kept / draws == pytest.approx(drawn / draws, abs=0.02)


def test_importance_sample_changes_with_the_seed(spark):
    rows = [(k if k % 2 else None, f"good plain words here {k} " * 5) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    top = lambda seed: {(r.doc_id, r.draw) for r in importance.weigh(docs, np.zeros(importance.BUCKETS), seed).orderBy("draw").tail(200)}
    assert top(1) == top(1) and len({d for d, _ in top(1)} & {d for d, _ in top(2)}) < 90
    assert len({r.draw for r in importance.weigh(docs, np.zeros(importance.BUCKETS)).where("doc_id is null").collect()}) > 190


def test_quality_rules_are_ordered_alike_on_every_run(spark):
    rows = [(k, "# " * 40 + "some words of text " * 10 if k % 3 else "good words in a row " * (k % 2) + f"a{k} b c d e f g h i j k") for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    orders = {tuple(r.name for r in quality_rules.by_yield(d)) for d in (docs, docs.repartition(5), docs.orderBy("text"))}
    assert len(orders) == 1 and orders.pop()[0] == "many_symbols"


# The chat turns below are made up for the test.
def test_chat_round_trip(spark):
    image = {"type": "image", "text": None, "uri": "cat.png", "width": 56, "height": 30, "seconds": None, "pages": None}
    text = lambda t: {"type": "text", "text": t, "uri": None, "width": None, "height": None, "seconds": None, "pages": None}
    rows = [(1, 2, "assistant", [text("a <|end|> \\l b"), text("<")]), (1, 1, "user", [text("see "), image, text("\\")]), (2, 1, None, None)]
    schema = f"conv_id long, turn int, role string, parts array<{chat.PART}>"
    got = {r.conv_id: r for r in chat.format_turns(spark.createDataFrame(rows, schema)).collect()}
    assert chat.parse(got[1].formatted) == [("user", "see \\"), ("assistant", "a <|end|> \\l b<")]
    assert "".join(chat.unescape(got[1].formatted[s.start : s.end]) for s in got[1].loss) == "a <|end|> \\l b<"
    [cat] = got[1].attachments
    assert (cat.uri, cat.tokens) == ("cat.png", 4) and got[1].formatted[cat.position :].startswith("<|image|>")
    assert chat.parse(got[2].formatted) == [("", "")]


def test_empty_tables(spark, no_documents, scratch):
    assert quality_rules.rate(no_documents).collect() == []
    assert mixing.mix(no_documents).collect() == []
    assert secrets.scan(no_documents, f"{scratch}/ledger").collect() == []
    assert language_model.score(no_documents, language_model.train(no_documents, f"{scratch}/model", shards=2)).collect() == []
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(no_documents, nothing).collect() == []
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert importance.resample(no_documents, labels).collect() == []


def test_columns_named_like_those_of_the_jobs_come_through(spark, tmp_path):
    # Made-up credentials.
    rows = [(k, f"word{k} password=abcdefgh{k} end", "web", 7, "own", ["a"], k) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, blob string, secrets array<string>, taken_words int")
    clean = secrets.redact(docs, f"{tmp_path}/ledger")
    assert clean.columns == docs.columns
    for r in clean.collect():
        assert r.text == f"word{r.doc_id} [SECRET] end" and r.n_chars == len(r.text)
        assert (r.source, r.blob, r.secrets, r.taken_words) == ("web", "own", ["a"], r.doc_id)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "taken_words_"]
    assert all(tuple(r)[:7] == rows[r.doc_id] and r.taken_words_ > 0 for r in mixed.collect())
