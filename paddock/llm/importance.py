"""Choose documents that look like trusted ones, by importance resampling.

Two generative models over hashed words and word pairs are counted: one from
all documents, one from the documents labelled good and not toxic.  The mean
log ratio of a text's features under the two, times ``EVIDENCE``, is its log
importance weight.  Adding Gumbel noise to the log weights and keeping the
largest draws without replacement in proportion to the weights.  As many
documents are kept as the labels say are good.

``EVIDENCE`` is the number of independent features a text is worth.  Summing
over all its words would count the same evidence many times, and the noise
would decide nothing.  At 100, documents of the same kind have similar weights
and are drawn by chance, while those unlike the good ones stay out.

The good examples are a bounded sample of the labels (``examples``); every
document counts towards the model of the whole corpus and is scored whole.

NULL or empty texts have no words and a log weight of 0.  The noise depends on
the id, or on the words where there is none, so copies under one id are kept
or left out together.  Documents with equal keys at the threshold are all kept.  Without labels every document is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import FOLD, SPACED, inner_starts, mix, ngram_hashes, text_blocks, word_hashes, words
from paddock.session import run_folder

BUCKETS = 1 << 18
SLICES = 32
EXAMPLES = 50_000
PRIOR = 1.0  # occurrences added to both models of a bucket
CERTAIN = 2.0  # standard errors from which a ratio counts
EVIDENCE = 100  # independent features that a text is worth


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """(first row, buckets, row of each bucket, rows) of the words and word pairs of blocks of rows."""
    for row, data, offsets in text_blocks(column):
        data = FOLD[data]
        starts, ends, first = words(data, offsets, SPACED)
        hashes = word_hashes(data, starts, ends)
        pairs = ngram_hashes(hashes, 2)
        inside = inner_starts(first, 2, len(pairs))
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        buckets = np.concatenate((hashes, pairs[inside])) % np.uint64(BUCKETS)
        yield row, buckets.astype(np.int64), np.concatenate((owner, owner[: len(pairs)][inside])), len(first) - 1


def log_ratios(docs: DataFrame, good_ids: np.ndarray) -> np.ndarray:
    """Per bucket: the log of its share among the good documents over its share in the corpus.

    Ratios are relative to the typical bucket and count as 0 while they are
    within sampling error.
    """
    sent = docs.sparkSession.sparkContext.broadcast(np.sort(good_ids))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            ids = batch.column(0).fill_null(-1).to_numpy()
            chosen = np.isin(ids, sent.value)
            for row, buckets, owner, _ in _features(batch.column(1)):
                seen[0] += np.bincount(buckets, minlength=BUCKETS)
                seen[1] += np.bincount(buckets[chosen[row + owner]], minlength=BUCKETS)
        parts = seen.reshape(2, SLICES, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()), pa.array([parts[:, k].tobytes() for k in range(SLICES)], pa.binary())],
            names=["slice", "counts"],
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[k] = total.get(k, 0) + np.frombuffer(counts.as_py(), np.int64)
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())], names=["slice", "counts"]
            )

    schema = "slice int, counts binary"
    sums = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, schema)
    seen = np.zeros((2, SLICES, BUCKETS // SLICES))
    for row in sums.repartitionById(SLICES, F.col("slice")).mapInArrow(add, schema).collect():
        seen[:, row.slice] = np.frombuffer(row.counts, np.int64).reshape(2, -1)
    corpus, good = seen.reshape(2, -1)
    if not good.sum():
        return np.zeros(BUCKETS)
    expected = corpus * (good.sum() / corpus.sum())
    ratios = np.log((good + PRIOR) / (expected + PRIOR))
    ratios -= np.median(ratios[good > 0])
    error = np.sqrt(1 / (good + PRIOR) + 1 / (expected + PRIOR))
    return np.where(np.abs(ratios) >= CERTAIN * error, ratios, 0.0)


def gumbel(keys: np.ndarray, seed: int) -> np.ndarray:
    """Noise of the standard Gumbel distribution, the same for equal keys and seeds."""
    uniform = (mix(mix(keys.astype(np.uint64)) + np.uint64(seed)) >> np.uint64(11)).astype(np.float64) + 0.5
    return -np.log(-np.log(uniform / 2.0**53))


def weigh(docs: DataFrame, ratios: np.ndarray, seed: int = 29) -> DataFrame:
    """``doc_id, n_features, log_weight, draw``: the weight and its noisy key."""
    sent = docs.sparkSession.sparkContext.broadcast(ratios)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, weight, content = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for row, buckets, owner, rows in _features(batch.column(1)):
                n[row : row + rows] = np.bincount(owner, minlength=rows)
                weight[row : row + rows] = np.bincount(owner, weights=sent.value[buckets], minlength=rows)
                content[row : row + rows] = np.bincount(owner, weights=buckets, minlength=rows)
            weight *= EVIDENCE / np.maximum(n, 1)
            unnamed = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            keys = np.where(unnamed, ~content.astype(np.int64), batch.column(0).fill_null(0).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(weight), pa.array(weight + gumbel(keys, seed))], names=["doc_id", "n_features", "log_weight", "draw"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rate, "doc_id long, n_features long, log_weight double, draw double"
    )


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest value, from counts in ever narrower ranges."""
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if k >= n:
        return low if n else 0.0
    inside = rows
    while n > few and low < high:
        width = (high - low) / 1024
        bin_ = F.least(F.floor((F.col(column) - low) / width), F.lit(1023))
        bins = inside.groupBy(bin_.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for b in sorted(bins, key=lambda b: -b.bin):
            if k <= b.n:
                break
            k -= b.n
        low, high, n = b.low, b.high, b.n
        inside = rows.where(F.col(column).between(low, high))
    if low == high:
        return low
    return sorted((r[0] for r in inside.select(column).collect()), reverse=True)[k - 1]


def resample(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Every document with its importance weight and whether the draw keeps it."""
    good = (F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    known = labels.where("doc_id is not null and quality is not null")
    share = known.agg(F.avg(good.cast("double"))).first()[0]
    chosen = known.where(good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    ids = np.array([r[0] for r in chosen.select(F.col("doc_id").cast("long")).collect()], dtype=np.int64)
    place = f"{run_folder(docs.sparkSession, 'importance')}/weights"
    weigh(docs, log_ratios(docs, ids)).write.parquet(place)
    weighed = docs.sparkSession.read.parquet(place)
    wanted = round((1.0 if share is None else share) * weighed.count())
    return weighed.withColumn("kept", F.lit(wanted > 0) & (F.col("draw") >= kth_largest(weighed, "draw", max(wanted, 1))))


def run_importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents of the corpus that resemble those labelled good."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return resample(docs, spark.read.parquet(f"{folder}/labels.parquet"))
