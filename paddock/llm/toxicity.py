"""Score how toxic texts are with two Kneser-Ney models, one of toxic and one of ordinary texts.

Each model predicts a word byte by byte from its beginning, so that it knows
whole words, stems and compounds alike.  Its counts are discounted, and what
that frees goes to counts shared by both classes: a beginning seen no more
than ``DISCOUNT`` times in a class is judged by the shared counts alone and
says nothing for or against a text.

A word's log-likelihood ratio compares the two models.  Ordinary words differ
a little by chance, so only what exceeds ``MARGIN`` counts; the sum over a text
is divided by its number of words.  Scores run from 0 to 1 and reach 0.5 where
the texts held back from a model are best told apart.

Models learn from a bounded sample of labelled texts (``examples`` of each
class); every text is scored whole.  NULL and empty texts score 0, as do all
texts when one class has no examples.  Only the text counts: repeated rows get
equal scores, and other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import ALPHANUMERIC, BYTE_VALUES, FOLD, mix, text_blocks, word_hashes, words
from paddock.session import run_folder

EXAMPLES = 10_000
LONGEST = 24  # bytes of a word that the models look at
DISCOUNT = 4.0
MARGIN = 2.0
FOLDS = 4
ROOT = np.uint64(0x243F6A8885A308D3)
END = np.uint64(0x13198A2E03707344)


@dataclass
class Ratios:
    """Known beginnings of words: the log ratio of each, and that of leaving it for an unknown longer one."""

    keys: np.ndarray
    values: np.ndarray
    leaving: np.ndarray


@dataclass
class ToxicityModel:
    ratios: Ratios | None
    threshold: float = 1.0


def _longer(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words' beginnings with byte ``n`` added, and which words ended before it."""
    at = starts + n
    ended = at == ends
    added = np.where(ended, END, BYTE_VALUES[data[np.minimum(at, len(data) - 1)]])
    return mix(mix(keys) + added), ended


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, bytes, word starts, word ends, rows' offsets among the words) of blocks of rows."""
    for row, data, offsets in text_blocks(column):
        data = FOLD[data]
        yield row, data, *words(data, offsets, ALPHANUMERIC)


def _count(examples: DataFrame) -> pa.Table:
    """How often each beginning of a word occurs, by class and fold, for those seen more than ``DISCOUNT`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(1).to_numpy()
            for row, data, starts, ends, first in _words(batch.column(0)):
                of_word = np.repeat(groups[row : row + len(first) - 1], np.diff(first))
                for group in np.unique(of_word):
                    s, e = starts[of_word == group], ends[of_word == group]
                    _, one, n = np.unique(word_hashes(data, s, e), return_index=True, return_counts=True)
                    s, e, keys = s[one], e[one], np.full(len(one), ROOT)
                    yield _counted(keys[:1], keys[:1], 0, group, n.sum(keepdims=True))
                    for depth in range(LONGEST):
                        longer, ended = _longer(data, s, e, depth, keys)
                        yield _counted(longer, keys, depth + 1, group, n)
                        s, e, n, keys = s[~ended], e[~ended], n[~ended], longer[~ended]
                        if not len(s):
                            break

    counts = examples.select("text", "group").mapInArrow(count, "key long, parent long, depth int, group int, n long")
    per_group = [F.coalesce(F.sum(F.when(F.col("group") == g, F.col("n"))), F.lit(0)).alias(f"n{g}") for g in range(2 * FOLDS)]
    known = counts.groupBy("key", "parent", "depth").agg(F.sum("n").alias("n"), *per_group)
    return known.where((F.col("n") > DISCOUNT) | (F.col("depth") == 0)).drop("n").toArrow()


def _counted(keys: np.ndarray, parents: np.ndarray, depth: int, group: int, n: np.ndarray) -> pa.RecordBatch:
    same = lambda value: pa.array(np.full(len(keys), value, dtype=np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(parents.view(np.int64)), same(depth), same(group), pa.array(n.astype(np.int64))],
        names=["key", "parent", "depth", "group", "n"],
    )


def _compare(keys: np.ndarray, parent: np.ndarray, depth: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> Ratios:
    """The two models' log ratio for every known beginning; ``parent`` is the place of the one a byte shorter."""
    below = depth > 0

    def counts(n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What remains of each count, its parent's count, and what its parent gives to the shared counts."""
        kept = np.maximum(n - DISCOUNT, 0.0)
        free = n - np.bincount(parent[below], weights=kept[below], minlength=len(n))
        return kept, n[parent], free

    kept, total, free = counts(toxic + ordinary)
    shared = np.where(total > 0, (kept + free[parent] / 256) / np.maximum(total, 1), 1 / 256)
    step, leaving = np.zeros(len(keys)), np.zeros(len(keys))
    for sign, n in ((1, toxic), (-1, ordinary)):
        kept, total, free = counts(n)
        likelihood = np.where(total > 0, (kept + free[parent] * shared) / np.maximum(total, 1), shared)
        step += sign * np.log(likelihood)
        leaving += sign * np.log(np.where(n > 0, free / np.maximum(n, 1), 1.0))
    values = np.zeros(len(keys))
    for level in range(1, int(depth.max(initial=0)) + 1):
        here = depth == level
        values[here] = values[parent[here]] + step[here]
    return Ratios(keys, values, leaving)


def _word_ratios(model: Ratios, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    ratios = np.zeros(len(starts))
    of, keys = np.arange(len(starts)), np.full(len(starts), ROOT)
    place = np.searchsorted(model.keys, keys)
    for depth in range(LONGEST):
        longer, ended = _longer(data, starts[of], ends[of], depth, keys)
        found = np.minimum(np.searchsorted(model.keys, longer), len(model.keys) - 1)
        known = model.keys[found] == longer
        left = place[~known]
        ratios[of[~known]] = model.values[left] + model.leaving[left]
        ratios[of[known]] = model.values[found[known]]
        onward = known & ~ended
        of, keys, place = of[onward], longer[onward], found[onward]
        if not len(of):
            break
    return ratios


def _excess(model: Ratios, column: pa.Array) -> np.ndarray:
    """Per text: the telling part of its words' ratios, for each word it has."""
    out = np.zeros(len(column))
    for row, data, starts, ends, first in _words(column):
        _, one, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        telling = np.maximum(_word_ratios(model, data, starts[one], ends[one]) - MARGIN, 0.0)[which]
        sums = np.concatenate(([0.0], np.cumsum(telling)))[first]
        # Running sums carry rounding errors; a text without a telling word has exactly 0.
        any_telling = np.diff(np.concatenate(([0], np.cumsum(telling > 0)))[first]) > 0
        out[row : row + len(first) - 1] = np.where(any_telling, np.diff(sums), 0.0) / np.maximum(np.diff(first), 1)
    return out


def _threshold(found: pa.Table, weights: dict[int, float]) -> float:
    """The value that tells toxic from ordinary texts with the best balance of precision and recall."""
    value, toxic = found["value"].to_numpy(), found["toxic"].to_numpy()
    order = np.argsort(-value, kind="stable")
    value, toxic = value[order], toxic[order]
    weight = np.where(toxic == 1, weights[1], weights[0])
    hits, chosen = np.cumsum(weight * toxic), np.cumsum(weight)
    last_of_value = np.append(value[1:] != value[:-1], True) & (value > 0)
    if not last_of_value.any():
        return 1.0
    best = int(np.argmax(np.where(last_of_value, 2 * hits / (chosen + hits[-1]), 0.0)))
    return float(value[best] + (value[best + 1] if best + 1 < len(value) else 0.0)) / 2


def learn(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from the documents ``doc_id, text`` that the labels ``doc_id, toxic`` mark 1 or 0."""
    spark = docs.sparkSession
    marked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
    present = marked.groupBy("toxic").count().collect()
    known = {r.toxic: r["count"] for r in present}
    if len(known) < 2:
        return ToxicityModel(None)
    pick = lambda c: marked.where(F.col("toxic") == c).orderBy(F.xxhash64("_id"), "_id").limit(examples)
    chosen = pick(0).union(pick(1))
    place = f"{run_folder(spark, 'toxicity')}/examples"
    fold = F.pmod(F.xxhash64("_id", F.lit("fold")), F.lit(FOLDS)).cast("int")
    # At most `examples` ids of each class are sent to the tasks.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    texts.select("text", "toxic", fold.alias("fold"), (2 * fold + F.col("toxic")).alias("group")).write.parquet(place)
    sample = spark.read.parquet(place)

    table = _count(sample)
    if not table.num_rows:
        return ToxicityModel(None)
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, depth = keys[order], table["depth"].to_numpy()[order]
    parent = np.searchsorted(keys, table["parent"].to_numpy().view(np.uint64)[order])
    n = np.stack([table[f"n{g}"].to_numpy()[order] for g in range(2 * FOLDS)]).astype(np.float64)
    ordinary, toxic = n[0::2], n[1::2]
    fit = lambda out: _compare(keys, parent, depth, toxic.sum(0) - out[0], ordinary.sum(0) - out[1])
    held_back = spark.sparkContext.broadcast([fit((toxic[f], ordinary[f])) for f in range(FOLDS)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch.column(1).to_numpy()
            for f in np.unique(folds):
                mine = pa.array(folds == f)
                values = _excess(held_back.value[f], batch.column(0).filter(mine))
                yield pa.RecordBatch.from_arrays([pa.array(values), batch.column(2).filter(mine)], names=["value", "toxic"])

    found = sample.select("text", "fold", F.col("toxic").cast("int")).mapInArrow(judge, "value double, toxic int").toArrow()
    weights = {c: known[c] / min(known[c], examples) for c in (0, 1)}
    return ToxicityModel(fit((0.0, 0.0)), _threshold(found, weights))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every document: from 0 to 1, 0.5 and more for toxic ones."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, threshold = sent.value.ratios, sent.value.threshold
        for batch in batches:
            value = _excess(ratios, batch.column(1)) if ratios else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(value / (value + threshold))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rate, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is kept for testing; so are those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the corpus with models learned from the labels of the others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score(docs, learn(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
