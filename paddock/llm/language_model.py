"""Score texts with a word-pair language model learned from the corpus itself.

The model is interpolated modified Kneser-Ney over pairs of neighbouring
words.  Pairs are counted in every task, sent to a shard by the hash of their
second word and merged there, so a frequent word costs one entry per task.
Each shard keeps its part as arrays sorted by hash, in files that the scoring
tasks map into memory; they read only the pages they look words up in.

The model folder must be a file system that all machines mount.  NULL text
counts as empty: it consists of its end alone.  A document without an id is
held out.  Repeated documents are learned and scored each time they occur.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import FOLD, SPACED, mix, text_blocks, word_hashes, words
from paddock.session import run_folder

END = np.uint64(0x5BD1E995_27D4EB2F)  # the token after a text's last word, and the context of its first
BLOCK_BYTES = 8 << 20
PAIRS = "shard int, first binary, second binary, times binary"
CONTEXTS = "shard int, word binary, once binary, twice binary, more binary"


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, token hashes, offsets of the rows) for blocks of rows; each row ends with END."""
    for row, data, offsets in text_blocks(column, BLOCK_BYTES):
        data = FOLD[data]
        starts, ends, first = words(data, offsets, SPACED)
        n = len(first) - 1
        out = np.full(len(starts) + n, END, dtype=np.uint64)
        at = np.ones(len(out), dtype=bool)
        places = first + np.arange(n + 1)
        at[places[1:] - 1] = False
        out[at] = word_hashes(data, starts, ends)
        yield row, out, places


def _context(tokens: np.ndarray) -> np.ndarray:
    """The token before each token; texts follow each other's ends."""
    return np.concatenate(([END], tokens[:-1]))


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _shard(word: np.ndarray, shards: int) -> np.ndarray:
    """Shard of a word: ranges of its hash."""
    return ((word >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the index of one row of each, and the sums of the values."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, bool))
    add = lambda v: np.add.reduceat(v[order], starts) if len(starts) else v[:0]
    return ordered[starts], order[starts], *map(add, values)


def _by_shard(word: np.ndarray, shards: int, *arrays: np.ndarray) -> Iterator[dict]:
    """The arrays cut by the shard of ``word``, as rows of bytes."""
    shard = _shard(word, shards).astype(np.uint16 if shards < 65536 else np.uint32)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    arrays = [a[order] for a in arrays]
    for s in np.flatnonzero(np.diff(cuts)):
        yield int(s), [a[cuts[s] : cuts[s + 1]].tobytes() for a in arrays]


def _rows(rows: list, names: list[str]) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.int32())]
    columns += [pa.array([r[1][k] for r in rows], pa.binary()) for k in range(len(names) - 1)]
    return pa.RecordBatch.from_arrays(columns, names=names)


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under its final name in one step, so that a repeated task does no harm."""
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, f"{folder}/{name}.npy")


def _received(batches: Iterator[pa.RecordBatch]) -> dict[int, list[list[bytes]]]:
    got: dict[int, list] = {}
    for batch in batches:
        for shard, *parts in zip(*[c.to_pylist() for c in batch.columns]):
            got.setdefault(shard, []).append(parts)
    return got


def _joined(rows: list, k: int, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(r[k] for r in rows), kind)


def train(docs: DataFrame, folder: str, shards: int | None = None) -> dict:
    """Learn from ``docs.text``; writes the model's arrays to ``folder`` and returns its totals."""
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    os.makedirs(folder, exist_ok=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, second, _ in _tokens(batch.column(0)):
                first = _context(second)
                _, one, times = _sums(_pair(first, second), np.ones(len(second), np.uint32))
                rows = list(_by_shard(second[one], shards, first[one], second[one], times.astype(np.uint32)))
                yield _rows(rows, ["shard", "first", "second", "times"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _received(batches).items():
            first, second, times = _joined(rows, 0, np.uint64), _joined(rows, 1, np.uint64), _joined(rows, 2, np.uint32)
            rows.clear()
            keys, one, times = _sums(_pair(first, second), times.astype(np.int64))
            first, second = first[one], second[one]
            word, _, seen, before = _sums(second, times, np.ones(len(times), np.int64))
            _save(folder, f"word-{shard}", word)
            _save(folder, f"seen-{shard}", seen)
            _save(folder, f"before-{shard}", before)
            _save(folder, f"rare-{shard}", np.bincount(np.minimum(times, 5), minlength=6)[1:5])
            _save(folder, f"pair-{shard}", keys)
            _save(folder, f"times-{shard}", times.astype(np.uint32))
            context, _, once, twice, more = _sums(first, *[kind.astype(np.int64) for kind in (times == 1, times == 2, times > 2)])
            out = [(shard, [b""] * 4), *_by_shard(context, shards, context, once, twice, more)]
            yield _rows(out, ["shard", "word", "once", "twice", "more"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _received(batches).items():
            word = np.load(f"{folder}/word-{shard}.npy")
            context, _, once, twice, more = _sums(_joined(rows, 0, np.uint64), *[_joined(rows, k, np.int64) for k in (1, 2, 3)])
            after = np.zeros((3, len(word)), dtype=np.int64)
            after[:, np.searchsorted(word, context)] = (once, twice, more)
            _save(folder, f"after-{shard}", after)
            seen, before = np.load(f"{folder}/seen-{shard}.npy"), np.load(f"{folder}/before-{shard}.npy")
            counts = [*np.load(f"{folder}/rare-{shard}.npy"), *np.bincount(np.minimum(before, 5), minlength=6)[1:5]]
            counts += [int(seen.sum()), len(word), int(before.sum()), int((before > 2).sum())]
            yield pa.RecordBatch.from_arrays([pa.array([[int(c) for c in counts]], pa.list_(pa.int64()))], names=["counts"])

    pairs = docs.select(F.col("text").cast("string")).mapInArrow(count, PAIRS)
    contexts = pairs.repartitionById(shards, F.col("shard")).mapInArrow(merge, CONTEXTS)
    totals = np.zeros(12, dtype=np.int64)
    for row in contexts.repartitionById(shards, F.col("shard")).mapInArrow(finish, "counts array<long>").collect():
        totals += np.array(row.counts)
    off = discounts(totals[4:8])
    freed = off[1] * totals[4] + off[2] * totals[5] + off[3] * totals[11]
    return {
        "folder": folder, "shards": shards, "pair_discounts": discounts(totals[:4]), "word_discounts": off,
        "tokens": int(totals[8]), "words": int(totals[9]), "pairs": int(totals[10]),
        # What the discounts of all words free is spread evenly over the known words and one unknown.
        "spare": float(freed / totals[10]) if totals[10] else 1.0,
    }


def discounts(rare: np.ndarray) -> list[float]:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n = [float(x) for x in rare]
    if not all(n):
        return [0.0, 0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), float(k)) for k in (1, 2, 3))]


class Model:
    """The trained arrays, mapped into memory."""

    def __init__(self, about: dict):
        self.about = about
        self.maps: dict[str, np.ndarray | None] = {}

    def _map(self, name: str) -> np.ndarray | None:
        if name not in self.maps:
            path = f"{self.about['folder']}/{name}.npy"
            self.maps[name] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return self.maps[name]

    def _look_up(self, shard: np.ndarray, keys: np.ndarray, index: str, *columns: str) -> np.ndarray:
        """Values of the keys in each column, 0 where unknown; ``shard`` is in ascending order."""
        out = np.zeros((len(columns), len(keys)))
        cuts = np.searchsorted(shard, np.arange(self.about["shards"] + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            known = self._map(f"{index}-{s}")
            if known is None or not len(known):
                continue
            mine = slice(cuts[s], cuts[s + 1])
            at = np.minimum(np.searchsorted(known, keys[mine]), len(known) - 1)
            hit = known[at] == keys[mine]
            for k, column in enumerate(columns):
                name, _, row = column.partition(".")
                values = self._map(f"{name}-{s}")
                out[k, mine] = np.where(hit, (values[int(row)] if row else values)[at], 0)
        return out

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its count, and log10 of its smoothed frequency and of its probability in context."""
        a, shards = self.about, self.about["shards"]
        word, index = np.unique(tokens, return_inverse=True)
        seen, before, once, twice, more = self._look_up(
            _shard(word, shards), word, "word", "seen", "before", "after.0", "after.1", "after.2"
        )
        base = np.log10((seen + 0.1) / (a["tokens"] + 0.1 * (a["words"] + 1)))

        d = np.array(a["word_discounts"])
        lower = (before - d[np.minimum(before, 3).astype(int)]) / max(a["pairs"], 1) + a["spare"] / (a["words"] + 1)

        d = np.array(a["pair_discounts"])
        left = np.where(seen > 0, (d[1] * once + d[2] * twice + d[3] * more) / np.maximum(seen, 1), 1.0)

        second, first = index, np.concatenate(([np.searchsorted(word, END)], index[:-1]))
        code, back = np.unique(first.astype(np.int64) + second.astype(np.int64) * len(word), return_inverse=True)
        first, second = code % len(word), code // len(word)
        keys = _pair(word[first], word[second])
        shard = _shard(word[second], shards)
        order = np.lexsort((keys, shard))
        times = np.empty(len(keys))
        times[order] = self._look_up(shard[order], keys[order], "pair", "times")[0]
        higher = (times - d[np.minimum(times, 3).astype(int)]) / np.maximum(seen[first], 1)
        probability = np.log10(higher + left[first] * lower[second])
        return seen[index], base[index], probability[back]


def score(docs: DataFrame, about: dict, *keep: Column) -> DataFrame:
    """``doc_id``, the columns of ``keep``, and the scores of every text under a trained model."""
    docs = docs.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc_id"), *keep)
    kept = docs.drop("text")
    names = [*kept.columns, "n_tokens", "n_known", "base_score", "score"]
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + ["n_tokens long, n_known long, base_score double, score double"])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(about)
        for batch in batches:
            out = [np.zeros(batch.num_rows, t) for t in (np.int64, np.int64, np.float64, np.float64)]
            for row, tokens, places in _tokens(batch.column(0)):
                rows = slice(row, row + len(places) - 1)
                seen, base, probability = model.score(tokens)
                out[0][rows] = np.diff(places)
                for k, values in ((1, (seen > 0).astype(np.int64)), (2, base), (3, probability)):
                    out[k][rows] = np.add.reduceat(values, places[:-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, out)], names=names)

    return docs.mapInArrow(rate, fields)


def model_folder(spark: SparkSession) -> str:
    """A new folder for a model, as a path that every machine can open."""
    place = urlparse(run_folder(spark, "language-model"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"the model needs a mounted folder, not {place.scheme}://; pass one to train()")
    return place.path


def run_language_model_scores(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Scores of every document under a model learned from nine tenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    about = train(docs.where(~held_out), models or model_folder(spark))
    return score(docs, about, held_out.alias("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(about["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"
    )
