"""Ranked search by words: the documents that match each item of a query set best.

A word weighs more the fewer documents hold it, repetitions of it count less
and less, and long documents need more of them.  All arithmetic is on whole
numbers, so scores are the same everywhere.

Documents that look alike to the items are scored once: a document's bag, its
counts of the items' words together with its length factor, is hashed, grouped
and compared in full.  Classes of equal bags are scored, and the best ones are
expanded into their members by ascending id.

Items are searched in portions of bounded size, each against all documents.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
with A-Z lower-cased.  NULL and empty texts have none: such documents are never
found, such items find nothing.  Items that share an id, or have none, are one
item.  Equal scores are ordered by id, documents without an id last; repeated
documents are found each.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.text import ALPHANUMERIC, FOLD, text_blocks, word_hashes, words
from paddock.session import run_folder

BEST = 10
PORTION_ITEMS = 2_000
PORTION_WORDS = 1_000_000
CELLS = 1 << 20  # scores worked out at once
NO_ID = (1 << 63) - 1


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of all words, rows' offsets among them) of blocks of rows."""
    for row, data, offsets in text_blocks(column):
        data = FOLD[data]
        starts, ends, first = words(data, offsets, ALPHANUMERIC)
        yield row, word_hashes(data, starts, ends), first


def _item_words(items: DataFrame) -> DataFrame:
    """``item_id, word`` of all items, each once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, first in _words(batch.column(1)):
                of = np.repeat(np.arange(row, row + len(first) - 1), np.diff(first))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), pa.array(hashes.view(np.int64))], names=["item_id", "word"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", F.col("text").cast("string")).mapInArrow(split, f"item_id {kind}, word long").distinct()


def _bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, bag`` of every document: its number of words, and pairs of (place in the vocabulary, count)."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for row, hashes, first in _words(batch.column(1)):
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                of = np.repeat(np.arange(len(first) - 1), np.diff(first))
                wanted = known[place] == hashes
                pair, times = np.unique(of[wanted] * len(known) + place[wanted], return_counts=True)
                entries = np.stack((pair % len(known), times), axis=1).astype(np.int32)
                ends = 8 * np.searchsorted(pair, np.arange(len(first)) * len(known))
                bags = pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(entries.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(first) - 1), pa.array(np.diff(first).astype(np.int64)), bags.cast(pa.binary())], names=["doc_id", "n", "bag"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n long, bag binary")


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the vocabulary and count of all entries of a column of bags."""
    pairs = np.frombuffer(b"".join(bags.to_pylist()), np.int32).reshape(-1, 2)
    sizes = np.array([len(b) // 8 for b in bags.to_pylist()], dtype=np.int64)
    return np.repeat(np.arange(len(bags)), sizes), pairs[:, 0], pairs[:, 1].astype(np.int64)


def _holders(bags: DataFrame, size: int) -> np.ndarray:
    """In how many documents each word of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, dtype=np.int64)
        for batch in batches:
            seen += np.bincount(_entries(batch.column(0))[1], minlength=size)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(seen[held])], names=["place", "n"])

    found = bags.select("bag").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, dtype=np.int64)
    out[found["place"].to_numpy()] = found["n"].to_numpy()
    return out


def _score(classes: DataFrame, items: pa.Array, items_of: list[np.ndarray], weights: np.ndarray, best: int) -> DataFrame:
    """``item_id, score, members``: each task's best classes ``bag, m, members`` for every item."""
    sent = classes.sparkSession.sparkContext.broadcast((items, items_of, weights))
    kind = "long" if pa.types.is_integer(items.type) else "string"

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, items_of, weights = sent.value
        rows = max(1, CELLS // len(items))
        which, score, members = np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], pa.list_(pa.int64()))
        needed = np.ones(len(items), dtype=np.int64)
        for batch in batches:
            for k in range(0, batch.num_rows, rows):
                part = batch.slice(k, rows)
                of, place, times = _entries(part.column(0))
                m = part.column(1).to_numpy()[of]
                value = weights[place] * (1_000_000_000 * times // (1000 * times + 8 * m))
                scores = np.zeros((part.num_rows, len(items)), dtype=np.int64)
                by_word = np.argsort(place, kind="stable")
                for same in np.split(by_word, np.flatnonzero(np.diff(place[by_word])) + 1) if len(by_word) else ():
                    scores[np.ix_(of[same], items_of[place[same[0]]])] += value[same][:, None]
                row, item = np.nonzero(scores >= needed)
                which, score = np.concatenate((which, item)), np.concatenate((score, scores[row, item]))
                members = pa.concat_arrays([members, part.column(2).cast(members.type).take(pa.array(row))])
                # Keep each item's best: higher scores first, then smaller ids.
                lowest = members.flatten().to_numpy()[members.offsets.to_numpy()[:-1] - members.offsets[0].as_py()] if len(members) else which
                order = np.lexsort((lowest, -score, which))
                first = np.searchsorted(which[order], np.arange(len(items)))
                rank = np.arange(len(order)) - first[which[order]]
                order, full = order[rank < best], order[rank == best - 1]
                needed[which[full]] = score[full]
                which, score, members = which[order], score[order], members.take(pa.array(order))
        yield pa.RecordBatch.from_arrays([items.take(pa.array(which)), pa.array(score), members], names=["item_id", "score", "members"])

    return classes.select("bag", "m", "members").mapInArrow(rate, f"item_id {kind}, score long, members array<long>")


def search(docs: DataFrame, items: DataFrame, best: int = BEST, portion_items: int = PORTION_ITEMS, portion_words: int = PORTION_WORDS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents (``doc_id, text``) for each item (``item_id, text``)."""
    spark = docs.sparkSession
    folder = run_folder(spark, "lexical-search")
    _item_words(items).write.parquet(f"{folder}/item-words")
    asked = spark.read.parquet(f"{folder}/item-words")
    n_items, n_words = asked.agg(F.count_distinct(F.struct("item_id")), F.count(F.lit(1))).first()
    portions = 1 + max(n_items // portion_items, n_words // portion_words)
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    for p in range(portions):
        mine = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == p).toArrow()
        vocabulary, of_word = np.unique(mine["word"].to_numpy().view(np.uint64), return_inverse=True)
        ids = mine["item_id"].combine_chunks().dictionary_encode("encode")
        order = np.argsort(of_word, kind="stable")
        items_of = np.split(ids.indices.to_numpy()[order], np.cumsum(np.bincount(of_word, minlength=len(vocabulary)))[:-1]) if len(order) else []

        _bags(docs, vocabulary if len(vocabulary) else np.zeros(1, np.uint64)).write.parquet(f"{folder}/bags-{p}")
        bags = spark.read.parquet(f"{folder}/bags-{p}")
        n_docs, length = bags.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = _holders(bags, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], dtype=np.int64)

        m = F.expr(f"CAST(10 + (CAST(n AS DECIMAL(20, 0)) * {90 * n_docs}) DIV {max(length, 1)} AS LONG)")
        found = bags.where("length(bag) > 0").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "bag", m.alias("m"))
        alike = ["hash", "m", "bag"]  # compared in this order: bags in full only where their hashes agree
        hashed = found.withColumn("hash", F.xxhash64("bag", "m"))
        few = hashed.withColumn("_k", F.row_number().over(Window.partitionBy(*alike).orderBy("doc_id"))).where(F.col("_k") <= best)
        classes = few.groupBy(*alike).agg(F.array_sort(F.collect_list("doc_id")).alias("members"))
        if len(vocabulary):
            top = _score(classes, ids.dictionary, items_of, weights, best).select("item_id", "score", F.explode("members").alias("doc_id"))
            top = top.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)
        else:
            top = asked.select("item_id", F.lit(0).alias("score"), F.lit(0).alias("doc_id"), F.lit(0).alias("rank")).limit(0)
        top.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("score").cast("long").alias("score")).write.mode("append").parquet(
            f"{folder}/found"
        )
    return spark.read.parquet(f"{folder}/found")


def run_lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
