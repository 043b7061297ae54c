"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Signatures follow PartEnum.  Sets of similar size share a band; a band cuts
the shingle domain into parts.  Two linked sets differ in so few shingles that
they agree on many parts, and a set's signatures are the contents of its
fullest parts: enough of them that two linked sets always share one.  A set
that can be linked with larger ones of the next band signs there too.  Small
sets have too few shingles to fill parts; their signatures are the subsets they
can share with a linked set.  Sets that share a signature are candidates,
checked on their actual shingles.

Documents with the same set form one class, which takes part once.  To join
classes without comparing all pairs of a large group, each is first checked
against one leading class that shares most signatures with it.  After that
only pairs from groups that are still apart are compared, so no link between
two components is missed.

Words lose the case of A-Z.  A text of fewer than five words is one shingle;
without words, or NULL, it has none and is linked with nothing.  Documents that
share an id are one node; those without an id come back unlinked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.text import FOLD, SPACED, mix, ngram_hashes, range_hash, text_blocks, word_hashes, words
from paddock.session import run_folder

SHINGLE = 5
LEAST_BITS = 512
SMALL_BAND = 2  # sets up to this band, of at most 7 shingles, are found by their subsets
GROUP_BLOCK = 4096  # classes of one signature compared in one task
FIRST = 4  # signatures by which repeated pairs are known
LAST = np.iinfo(np.int64).max
SETS = "doc_id long, n_shingles long, content long, parity binary"


def _shingles(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, the distinct shingle hashes of each row)"""
    for row, data, offsets in text_blocks(column):
        data = FOLD[data]
        starts, ends, first = words(data, offsets, SPACED)
        hashes = word_hashes(data, starts, ends)
        grams = ngram_hashes(hashes, SHINGLE)
        sets = []
        for lo, hi in zip(first[:-1], first[1:]):
            if hi - lo >= SHINGLE:
                sets.append(np.unique(grams[lo : hi - SHINGLE + 1]))
            else:
                sets.append(range_hash(hashes, np.array([lo]), np.array([hi])) if hi > lo else hashes[:0])
        yield row, sets


def _content(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each whole set."""
    return np.array([mix(mix(s + np.uint64(len(s))).sum(keepdims=True))[0] if len(s) else 0 for s in sets], dtype=np.uint64)


def _subsets(sets: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(set, signature) of every subset that one of these small sets can have in common with a linked one."""
    size = np.array([len(s) for s in sets])
    for n in np.unique(size).tolist():
        of = np.flatnonzero(size == n)
        values = mix(np.stack([sets[k] for k in of]))
        # Linked sets share at least three quarters of each.
        for left_out in range(n // 4 + 1):
            for places in combinations(range(n), left_out):
                yield of, mix(values.sum(axis=1) - values[:, list(places)].sum(axis=1))


def _parts(sets: list[np.ndarray], band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set, signature) of non-empty sets as members of their ``band``: sizes from 2^band up to its double.

    A member may also be smaller than its band, as partner of a larger set.
    """
    size = np.array([len(s) for s in sets])
    top = (2 << band) - 1
    parts = np.maximum(2 * top // 5, top // 3) + 1
    # Most shingles in which the set and a linked one of the band can differ.
    differ = np.minimum((size + top) // 7, size // 3)
    base = np.concatenate(([0], np.cumsum(parts)))
    owner = np.repeat(np.arange(len(sets)), size)
    shingles = np.concatenate(sets)
    part = (((shingles >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)).astype(np.int64) + base[owner]
    count = np.bincount(part, minlength=base[-1])
    content = np.zeros(base[-1], dtype=np.uint64)
    np.add.at(content, part, mix(shingles))
    # Linked sets agree on all but `differ` parts.  Leaving out the smallest
    # parts - differ - 1 keeps the fullest part they agree on, in both sets.
    of = np.repeat(np.arange(len(sets)), parts)
    ordered = count[np.lexsort((count, of))]
    least = ordered[base[:-1] + parts - differ - 1]
    kept = np.flatnonzero(count >= least[of])
    place = (kept - base[of[kept]]).astype(np.uint64) + (band[of[kept]].astype(np.uint64) << np.uint64(40))
    return of[kept], mix(content[kept] + mix(place + np.uint64(1)))


def _signatures(sets: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(set, signature) of non-empty sets: any two linked ones share a signature."""
    size = np.array([len(s) for s in sets])
    band = np.floor(np.log2(size)).astype(np.int64)
    largest_small = (2 << SMALL_BAND) - 1
    # (sets, their bands): their own, and the next one where a linked set of 4/3 the size belongs to it.
    own = np.flatnonzero(band > SMALL_BAND)
    above = np.flatnonzero((band > SMALL_BAND) & (4 * size // 3 >= 2 << band))
    for chosen, level in ((own, band[own]), (above, band[above] + 1)):
        if len(chosen):
            owner, signature = _parts([sets[k] for k in chosen], level)
            yield chosen[owner], signature
    small = np.flatnonzero(3 * size <= 4 * largest_small)
    if len(small):
        owner, signature = map(np.concatenate, zip(*_subsets([sets[k] for k in small])))
        yield small[owner], signature


def _parity(shingles: np.ndarray) -> bytes:
    """A bitmap with 2 to 4 bits a shingle: whether an odd number of the set's shingles falls on a bit.

    Each shingle in only one of two sets changes one bit, so their bitmaps
    differ in no more bits than the sets do in shingles.
    """
    bits = max(LEAST_BITS, 1 << (2 * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def _folded(bitmaps: list[bytes], size: int) -> np.ndarray:
    """Bitmaps of at least ``size`` bytes, brought down to as many."""
    out = np.zeros((len(bitmaps), size // 8), dtype=np.uint64)
    for k, b in enumerate(bitmaps):
        np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, size // 8), axis=0, out=out[k])
    return out


def _describe(docs: DataFrame) -> DataFrame:
    """Size, content hash and parity bitmap of every document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, content, parity = [], [], []
            for _, sets in _shingles(batch.column(1)):
                n += [len(s) for s in sets]
                content.append(_content(sets).view(np.int64))
                parity += map(_parity, sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(np.concatenate(content) if content else [], pa.int64()), pa.array(parity, pa.binary())],
                names=["doc_id", "n_shingles", "content", "parity"],
            )

    return docs.mapInArrow(describe, SETS)


def _sign(docs: DataFrame) -> DataFrame:
    """``signature, content`` of every distinct set of each block of documents."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done: set[int] = set()
            for _, sets in _shingles(batch.column(1)):
                contents, one = np.unique(_content(sets), return_index=True)
                fresh = [(c, sets[k]) for c, k in zip(contents.tolist(), one) if len(sets[k]) and c not in done]
                done.update(c for c, _ in fresh)
                if not fresh:
                    continue
                ids, sets = np.array([c for c, _ in fresh], dtype=np.uint64), [s for _, s in fresh]
                for owner, signature in _signatures(sets):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signature.view(np.int64)), pa.array(ids[owner].view(np.int64))], names=["signature", "content"]
                    )

    return docs.select("doc_id", "text").mapInArrow(sign, "signature long, content long")


def _plausible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose bitmaps allow a link."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, one, other, n = batch.columns
            apart = [
                int(np.bitwise_count(np.bitwise_xor(*_folded([x, y], min(len(x), len(y))))).sum())
                for x, y in zip(one.to_pylist(), other.to_pylist())
            ]
            near = pa.array(7 * np.array(apart, dtype=np.int64) <= n.to_numpy())
            yield pa.RecordBatch.from_arrays([a.filter(near), b.filter(near)], names=["a", "b"])

    side = lambda name: classes.select(F.col("content").alias(name), F.col("n").alias(f"_n{name}"), F.col("parity").alias(f"_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "_a", "_b", F.col("_na") + F.col("_nb")).mapInArrow(judge, "a long, b long")


def _linked(pairs: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of sets that are similar enough, judged on their shingles."""
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "content")
    readers = classes.join(wanted, "content").select("content", "reader")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in _shingles(batch.column(1)):
                mine = batch.column(0).slice(row, len(found))
                # Of documents that share an id, only those with this very set.
                own = pa.array(_content(found).view(np.int64) == mine.to_numpy())
                made = pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([mine.filter(own), made.filter(own)], names=["content", "shingles"])

    texts = docs.join(readers, F.col("doc_id") == F.col("reader")).select("content", "text")
    shingles = texts.mapInArrow(features, "content long, shingles array<long>")
    side = lambda name: shingles.select(F.col("content").alias(name), F.col("shingles").alias(f"_{name}"))
    both = F.size(F.array_intersect("_a", "_b"))
    alike = 100 * both >= 75 * (F.size("_a") + F.size("_b") - both)
    return pairs.join(side("b"), "b").join(side("a"), "a").where(alike).select("a", "b").distinct()


def _described(apart: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of groups with what their comparison needs.

    Groups of more than ``GROUP_BLOCK`` classes are cut into blocks, and each
    two blocks are compared in a task of their own.  Every member names its
    class's first signatures, so that a pair can be listed once only.
    """
    whole = Window.partitionBy("content").orderBy("signature").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = [F.coalesce(F.nth_value("signature", k + 1).over(whole), F.first("signature").over(whole)).alias(f"first{k}") for k in range(FIRST)]
    members = apart.select("signature", "content", "root", "blocks", *first).join(classes.select("content", "n", "parity"), "content")
    block = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    split = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return split.select(
        "signature", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "content", "root", "n",
        *[f"first{k}" for k in range(FIRST)], "parity",
    )


def _still_apart(groups: DataFrame) -> DataFrame:
    """Pairs within a signature's group whose components differ and whose bitmaps allow a link.

    A pair that shares several signatures is listed at the first of them that both classes name.
    """

    def compare(rows: np.ndarray, parity: list[bytes]) -> Iterator[pa.RecordBatch]:
        signature, low, high = rows[0, :3]
        order = np.argsort(rows[:, 6], kind="stable")
        block, content, root, n = rows[order, 3:7].T
        first, parity = rows[order, 7:], [parity[k] for k in order]
        width = [len(p) for p in parity]  # rises with the size of the set
        levels: dict[int, np.ndarray] = {}
        for k in range(len(rows) - 1):
            near = np.flatnonzero(root[k + 1 : np.searchsorted(n, n[k] * 4 // 3, side="right")] != root[k]) + k + 1
            if low != high:
                near = near[block[near] != block[k]]
            if not len(near):
                continue
            if width[k] not in levels:
                levels[width[k]] = _folded(parity[k:], width[k])
            level = levels[width[k]]
            shift = len(parity) - len(level)
            differ = np.bitwise_count(level[near - shift] ^ level[k - shift]).sum(axis=1, dtype=np.int64)
            near = near[7 * differ <= n[near] + n[k]]
            if not len(near):
                continue
            common = (first[near][:, :, None] == first[k]).any(axis=2)
            earliest = np.where(common, first[near], LAST).min(axis=1)
            near = near[~common.any(axis=1) | (earliest == signature)]
            a, b = np.full(len(near), content[k]), content[near]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, parity = np.zeros((0, 7 + FIRST), np.int64), []
        for batch in batches:
            *numbers, bitmaps = batch.columns
            rows = np.concatenate((rows, np.stack([c.to_numpy().astype(np.int64) for c in numbers], axis=1)))
            parity += bitmaps.to_pylist()
            cuts = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
            begin = 0
            for end in cuts.tolist():
                if end - begin > 1:
                    yield from compare(rows[begin:end], parity[begin:end])
                begin = end
            rows, parity = rows[begin:], parity[begin:]  # the last group may go on in the next batch
        if len(rows) > 1:
            yield from compare(rows, parity)

    place = ["signature", "low", "high"]
    return groups.repartition(*place).sortWithinPartitions(*place).mapInArrow(pair, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document: the smallest id its links reach."""
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(_describe(docs), "sets")

    same = Window.partitionBy("signature")
    shared = F.min("content").over(same) != F.max("content").over(same)
    groups = stored(
        _sign(docs).select("signature", "content", shared.alias("_shared"), F.count(F.lit(1)).over(same).alias("size")).where("_shared").drop("_shared").distinct(),
        "groups",
    )
    classes = sets.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("reader"), F.first("n_shingles").alias("n"), F.first("parity").alias("parity"))

    # Edited copies agree with their original more than with each other, so the set with most company leads.
    company = groups.select("signature", "content", F.sum("size").over(Window.partitionBy("content")).alias("company"))
    led_by = company.select("content", F.max(F.struct("company", "content")).over(same)["content"].alias("lead"))
    leaders = led_by.where("lead != content").groupBy("content", "lead").count()
    leaders = leaders.groupBy("content").agg(F.max_by("lead", F.struct("count", "lead")).alias("lead"))
    led = stored(_plausible(leaders.select(F.col("lead").alias("a"), F.col("content").alias("b")), classes), "leaders")
    links = stored(_linked(led, docs, classes), "links-to-leaders")

    roots = components(links)
    placed = groups.select("signature", "content").join(roots, F.col("content") == F.col("node"), "left").select(
        "signature", "content", F.coalesce("root", "content").alias("root")
    )
    blocks = F.ceil(F.count(F.lit(1)).over(same) / GROUP_BLOCK).cast("int").alias("blocks")
    apart = placed.select("*", F.min("root").over(same).alias("_low"), F.max("root").over(same).alias("_high"), blocks).where("_low < _high")
    more = stored(_linked(stored(_still_apart(_described(apart, classes)), "apart"), docs, classes), "links-between")
    if more.limit(1).count():
        roots = components(links.unionByName(more))

    own = sets.join(roots, (F.col("content") == F.col("node")) & (F.col("n_shingles") > 0), "left")
    own = own.withColumn("_class", F.when(F.col("n_shingles") > 0, F.coalesce("root", "content")))
    smallest = own.where("_class is not null").groupBy(F.col("_class").alias("_c")).agg(F.min("doc_id").alias("_smallest"))
    return own.join(smallest, F.col("_class") == F.col("_c"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("_smallest", "doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all its columns."""
    others = near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(others, F.col("doc_id").cast("long") == F.col("_other"), "left_anti")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Size and component of every document of the corpus."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
