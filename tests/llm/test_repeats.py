"""Removal of repeated passages and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from paddock.llm import jaccard_join, repeated_bytes, repeated_words
from paddock.llm.bwt import repeated_intervals
from tests.llm.corpus import lower, words


def cover(length: int, window: int, starts) -> bytearray:
    marks = bytearray(length)
    for s in starts:
        marks[s : s + window] = b"\1" * window
    return marks


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_repeated_bytes(documents, texts, crowd):
    got = {r.doc_id: r for r in repeated_bytes.remove_repeats(documents, crowd=crowd).collect()}
    assert len(got) == len(texts)
    seen: set[bytes] = set()
    for doc_id in sorted(texts):
        raw, again = texts[doc_id].encode(), []
        for k in range(len(raw) - 99):
            (again.append(k) if raw[k : k + 100] in seen else seen.add(raw[k : k + 100]))
        marks = cover(len(raw), 100, again)
        kept = bytes(b for b, m in zip(raw, marks) if not m)
        r = got[doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(raw), sum(marks), len(re.findall(b"\1+", marks)), kept)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_words(documents, texts):
    got = {r.doc_id: r for r in repeated_words.remove_repeats(documents).collect()}
    seen: set[tuple] = set()
    for doc_id in sorted(texts):
        own = words(texts[doc_id])
        windows = [tuple(own[k : k + 50]) for k in range(len(own) - 49)]
        marks = cover(len(own), 50, [k for k, w in enumerate(windows) if w in seen])
        seen.update(windows)
        kept = " ".join(w for w, m in zip(own, marks) if not m)
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].kept) == (len(own), sum(marks), kept)


def brute_components(texts: dict) -> tuple[dict, dict, list]:
    """Shingle sets, smallest reachable ids and links, from all pairs of texts."""
    sets = {}
    for doc_id, text in texts.items():
        own = words(lower(text))
        sets[doc_id] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    root = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return sets, root, links


def test_near_duplicates(documents, texts):
    sets, root, links = brute_components(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents).collect()}
    assert links and got == {d: (len(s), root[d]) for d, s in sets.items()}
    kept = jaccard_join.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(root.values())


def test_a_large_group_of_drifting_copies(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_BLOCK", 16)
    rng = np.random.default_rng(9)
    copies = [[str(w) for w in rng.integers(1 << 40, size=150)]]
    for _ in range(250):  # each copy changes a few words of an earlier one
        text = list(copies[rng.integers(len(copies))])
        for k in rng.integers(len(text), size=rng.choice([1, 2, 7])):
            text[k] = str(rng.integers(1 << 40))
        copies.append(text)
    texts = {d: " ".join(t) for d, t in enumerate(copies)}
    _, root, links = brute_components(texts)
    assert len(links) > 500 and len(set(root.values())) > 1
    got = jaccard_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == root


def test_texts_and_their_longest_linked_extensions(spark):
    rng, rows = np.random.default_rng(7), []
    for short, long in [(7, 8), (10, 12), (11, 13), (16, 20), (19, 24), (35, 45)]:
        for _ in range(100):
            text = [str(w) for w in rng.integers(1 << 40, size=long)]
            rows += [(len(rows), " ".join(text[:short])), (len(rows) + 1, " ".join(text))]
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {d: d - d % 2 for d, _ in rows}


def test_merged_transforms_find_equal_prefixes():
    rng = np.random.default_rng(3)
    texts = [rng.integers(1, 3, n).astype(np.uint8) for n in (40, 1, 25, 60, 33)]
    place, interval = repeated_intervals(texts, 6, shards=3)
    joined = b"".join(t.tobytes() + b"\0" for t in texts)
    found: dict[int, set] = {}
    for p, i in zip(place.tolist(), interval.tolist()):
        found.setdefault(i, set()).add(p)
    expected: dict[bytes, set] = {}
    for p in range(len(joined) - 5):
        if b"\0" not in joined[p : p + 6]:
            expected.setdefault(joined[p : p + 6], set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(sorted(v) for v in expected.values() if len(v) > 1)


@pytest.mark.parametrize("job", [repeated_bytes.remove_repeats, repeated_words.remove_repeats, jaccard_join.near_duplicates])
def test_empty_table(no_documents, job):
    assert job(no_documents).collect() == []
