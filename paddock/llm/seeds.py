"""Find passages of a fixed length that occur again, without comparing all of them.

Every window of ``window`` tokens is represented by the smallest hash among
its short n-grams, its seed.  Equal windows have equal seeds, and neighbouring
windows mostly share one, so a text of n tokens yields about 2 n / window
seeds.  A seed comes with its context: the stretch of text that its windows
cover.  Where two contexts are equal, all their windows are.  Only seeds that
occur in different contexts need a closer look at the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.text import inner_starts, ngram_hashes, range_hash
from paddock.session import run_folder

STEP = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
SEEDS = "doc_id long, at long, windows int, seed long, context long"

Tokens = Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :]) if width > have else values


def seeds(values: np.ndarray, offsets: np.ndarray, window: int, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, place of the first window in it, number of windows, seed, context hash) per run of windows."""
    for begin in range(0, len(values) - window + 1, STEP):
        part = values[begin : begin + STEP + window - 1]
        rows = np.clip(offsets - begin, 0, len(part))
        grams = ngram_hashes(part, size)
        # The place in the low bits tells the leftmost of equal hashes.
        least = _smallest((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), window - size + 1)
        new = np.ones(len(least), dtype=bool)
        new[1:] = least[1:] != least[:-1]
        new[rows[rows < len(least)]] = True
        new &= inner_starts(rows, window, len(least))
        start = np.flatnonzero(new)
        row = np.searchsorted(rows, start, side="right") - 1
        stop = np.minimum(np.append(start[1:], len(least)), rows[row + 1] - window + 1)
        seed = grams[(least[start] & _PLACE).astype(np.int64)]
        yield row, start + begin - offsets[row], stop - start, seed, range_hash(part, start, stop + window - 1)


def find_seeds(docs: DataFrame, tokens: Tokens, window: int, size: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, values, offsets in tokens(batch.column(1)):
                for row, at, windows, seed, context in seeds(values, offsets, window, size):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[first + row]), pa.array(at), pa.array(windows.astype(np.int32)), pa.array(seed.view(np.int64)), pa.array(context.view(np.int64))],
                        names=["doc_id", "at", "windows", "seed", "context"],
                    )

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return known.mapInArrow(find, SEEDS)


def marked(found: DataFrame, order: Sequence[str], label: str) -> DataFrame:
    """The seeds that tell something about repeats, kept in a table.

    ``repeated``: the same context occurs earlier in ``order``.  The others are
    first occurrences whose seed also stands in another context; ``crowd``
    counts the seed's occurrences.
    """
    order = F.struct(*order)
    same_seed, same_context = Window.partitionBy("seed"), Window.partitionBy("seed", "context")
    seen = found.select(
        "*",
        (order > F.min(order).over(same_context)).alias("repeated"),
        (F.min("context").over(same_seed) != F.max("context").over(same_seed)).alias("open"),
        F.count(F.lit(1)).over(same_seed).alias("crowd"),
    ).where("repeated or open")
    place = f"{run_folder(found.sparkSession, label)}/seeds"
    seen.write.parquet(place)
    return found.sparkSession.read.parquet(place)


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``doc_id, text, ranges``: each document with its rows of ``doc_id, start, end``, if any."""
    own = ranges.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(own, F.col("doc_id") == F.col("_id"), "left").drop("_id")


def extended(docs: DataFrame, seen: DataFrame, tokens: Tokens, window: int, order: Sequence[str]) -> DataFrame:
    """``doc_id, start, end`` of the windows around the seeds ``seen`` that also start earlier in ``order``.

    A match around a seed reaches as far as its windows agree with others.
    """
    places = seen.select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("windows")).alias("end"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ranges = batch.column(0).to_pylist(), batch.column(2)
            for row, values, first in tokens(batch.column(1)):
                for k in range(len(first) - 1):
                    own = values[first[k] : first[k + 1]]
                    at = np.unique(np.concatenate([np.arange(r["start"], r["end"]) for r in ranges[row + k].as_py()]))
                    at = at[at + window <= len(own)]
                    if len(at):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), ids[row + k])), pa.array(at), pa.array(range_hash(own, at, at + window).view(np.int64))],
                            names=["doc_id", "at", "content"],
                        )

    windows = with_ranges(docs, places).where("ranges is not null").mapInArrow(hashes, "doc_id long, at long, content long")
    place = F.struct(*order)
    first = windows.groupBy(F.col("content").alias("_content")).agg(F.min(place).alias("_first"), F.max(place).alias("_last")).where("_first < _last")
    return windows.join(first, (F.col("content") == F.col("_content")) & (place > F.col("_first"))).select(
        "doc_id", F.col("at").alias("start"), (F.col("at") + window).alias("end")
    )
