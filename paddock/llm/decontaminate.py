"""Find benchmark passages inside a training corpus.

A benchmark item gives one phrase for each 13 consecutive words (an item of
fewer words is one phrase).  Each shard of documents, an Arrow batch inside a
task, gets a full-text index of its own, which is searched backwards for all
phrases; the occurrences, located through sampled positions, are merged into
the spans to remove.  Only stretches of words that the benchmark also uses can
hold a phrase, so only they enter the index.

The benchmark is a query set, read in portions of bounded size: each portion
is sent to all tasks, and the corpus is read once per portion.  A portion's hits
are stored before the next one is read.

NULL or empty texts have no words: such a document is clean and such an item
has no phrase.  Items that share an id count once; an item without an id marks
words but is not listed.  Repeated documents are each judged, also when they
share an id or have none: a document is known by its id and its text together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.fm_index import FMIndex
from paddock.llm.text import ALPHANUMERIC, FOLD, covered, runs, text_blocks, word_hashes, words
from paddock.session import run_folder

PHRASE_WORDS = 13
PORTION_CHARS = 64_000_000  # benchmark text sent to the tasks at once

HITS_SCHEMA = ("doc_id long, text_key string, n_words long, spans array<struct<start: long, end: long>>, items array<string>")


class Phrases:
    """The distinct phrases of a portion of the benchmark, over ids of its own words."""

    def __init__(self, items: list[tuple[str | None, str | None]], length: int = PHRASE_WORDS):
        column = pa.array([t for _, t in items], pa.string())
        hashed, owner = [], []
        for row, data, offsets in text_blocks(column):
            data = FOLD[data]
            starts, ends, first = words(data, offsets, ALPHANUMERIC)
            hashes = word_hashes(data, starts, ends)
            for k in range(len(first) - 1):
                hashed.append(hashes[first[k] : first[k + 1]])
                owner.append(items[row + k][0])
        self.vocabulary = np.unique(np.concatenate(hashed)) if hashed else np.zeros(0, np.uint64)
        found: dict[bytes, set] = {}
        for name, hashes in zip(owner, hashed):
            ids = (np.searchsorted(self.vocabulary, hashes) + 1).astype(np.int64)
            size = min(length, len(ids))
            for at in range(len(ids) - size + 1 if size else 0):
                found.setdefault(ids[at : at + size].tobytes(), set()).add(name)
        self.items = [sorted(x for x in names if x is not None) for names in found.values()]
        self.lengths = np.array([len(k) // 8 for k in found], dtype=np.int64)
        self.ids = np.zeros((len(found), length), dtype=np.int64)
        for row, key in enumerate(found):
            self.ids[row, length - len(key) // 8 :] = np.frombuffer(key, np.int64)
        self.shortest = int(self.lengths.min()) if len(found) else length
        # A cheap first test of a word, by some bits of its hash.
        self.likely = np.zeros(1 << 20, dtype=bool)
        self.likely[self.vocabulary & np.uint64((1 << 20) - 1)] = True

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Word ids, 0 for words that the benchmark does not use."""
        out = np.zeros(len(hashes), dtype=np.int64)
        maybe = np.flatnonzero(self.likely[hashes & np.uint64((1 << 20) - 1)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
            out[maybe] = np.where(self.vocabulary[at] == hashes[maybe], at + 1, 0)
        return out


def text_key(text: str) -> Column:
    """Equal for equal texts only; NULL for NULL."""
    return F.sha2(F.col(text).cast("string").cast("binary"), 256)


def _scan(phrases: Phrases, ids: pa.Array, keys: pa.Array, column: pa.Array) -> pa.RecordBatch:
    """One shard: index the stretches of benchmark words, search, merge the spans."""
    n = len(ids)
    n_words = np.zeros(n, dtype=np.int64)
    pieces, piece_doc, piece_at = [], [], []
    for row, data, offsets in text_blocks(column):
        data = FOLD[data]
        starts, ends, first = words(data, offsets, ALPHANUMERIC)
        n_words[row : row + len(first) - 1] = np.diff(first)
        symbols = phrases.symbols(word_hashes(data, starts, ends))
        known = np.concatenate((symbols > 0, [False]))
        # Rows are kept apart by cutting the runs at their starts.
        lo, hi = runs(known[:-1])
        cuts = first[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(symbols))]
        cuts = np.unique(cuts[known[cuts] & known[cuts - 1]]) if len(cuts) else cuts
        lo, hi = np.sort(np.concatenate((lo, cuts))), np.sort(np.concatenate((hi, cuts)))
        long_enough = hi - lo >= phrases.shortest
        for a, b in zip(lo[long_enough], hi[long_enough]):
            doc = int(np.searchsorted(first, a, side="right")) - 1
            pieces.append(symbols[a:b])
            pieces.append(np.zeros(1, np.int64))
            piece_doc.append(row + doc)
            piece_at.append(a - first[doc])
    spans: list[list] = [[] for _ in range(n)]
    items: list[set] = [set() for _ in range(n)]
    if pieces and len(phrases.lengths):
        text = np.concatenate(pieces)
        index = FMIndex(text, len(phrases.vocabulary))
        lo, hi = index.search(phrases.ids, phrases.lengths)
        which = np.repeat(np.arange(len(lo)), hi - lo)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[which]
        at = index.locate(rows)
        begins = np.concatenate(([0], np.flatnonzero(text == 0) + 1))[:-1]
        piece = np.searchsorted(begins, at, side="right") - 1
        docs = np.asarray(piece_doc)[piece] if len(at) else np.zeros(0, np.int64)
        for doc, phrase in {*zip(docs.tolist(), which.tolist())}:
            items[doc].update(phrases.items[phrase])
        hit_from, hit_to = runs(covered(at, at + phrases.lengths[which], len(text)))
        piece = np.searchsorted(begins, hit_from, side="right") - 1
        for p, a, b in zip(piece.tolist(), hit_from.tolist(), hit_to.tolist()):
            shift = int(piece_at[p]) - int(begins[p])
            spans[piece_doc[p]].append({"start": a + shift, "end": b + shift})
    return pa.RecordBatch.from_arrays(
        [
            ids,
            keys,
            pa.array(n_words),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        ],
        names=["doc_id", "text_key", "n_words", "spans", "items"],
    )


def _portion(docs: DataFrame, sent: Broadcast) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _scan(sent.value, *batch.columns)

    return docs.select(F.col("doc_id").cast("long"), text_key("text"), F.col("text").cast("string")).mapInArrow(scan, HITS_SCHEMA)


def merged_spans(spans: list) -> list:
    """Union of word spans."""
    out: list = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, portion_chars: int = PORTION_CHARS) -> DataFrame:
    """Per document: its words, the merged spans that occur in the benchmark and the items they come from.

    Columns ``doc_id, text_key, n_words, spans, items``; positions count words from 0.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = 1 + total // portion_chars
    folder = run_folder(spark, "benchmark-hits")
    for k in range(portions):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(portions)) == k)
        sent = spark.sparkContext.broadcast(Phrases([tuple(r) for r in mine.toLocalIterator()]))
        hits = _portion(docs, sent)
        if portions == 1:
            return hits
        hits.write.mode("append").parquet(folder)
        sent.destroy()
    union = F.udf(merged_spans, "array<struct<start: long, end: long>>")
    merged = spark.read.parquet(folder).groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        union(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        # Every portion has a row for each copy of the document.
        (F.count(F.lit(1)) / portions).cast("int").alias("_copies"),
    )
    return merged.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copy", "_copies")


def contaminated(n_hit: Column) -> Column:
    """From 5 % of all words."""
    return (n_hit > 0) & (20 * n_hit >= F.col("n_words"))


def hit_words() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated_texts(hits: DataFrame) -> DataFrame:
    """The keys of the texts that are contaminated."""
    return hits.where(contaminated(hit_words())).select(F.col("text_key").alias("_contaminated")).distinct()


def judged(hits: DataFrame) -> DataFrame:
    """Add the hit words, the items' digest and the verdict: contaminated from 5 % of all words."""
    return hits.select("doc_id", "n_words", hit_words().alias("n_hit"), "spans", "items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit")).alias("contaminated"),
        "spans",
        "items",
    )


def run_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus, with the benchmark passages found in it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judged(contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged and with all their columns.

    The verdict depends on the text alone, so it also holds for documents without an id.
    """
    bad = contaminated_texts(contamination(docs, benchmark))
    return docs.join(bad, text_key("text") == F.col("_contaminated"), "left_anti")
