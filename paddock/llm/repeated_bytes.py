"""Remove every stretch of 100 bytes that also starts earlier in the corpus.

Seeds find the places where text may repeat.  Contexts that are equal are
settled at once.  The others go to the task of their seed, which sorts the
suffixes of small shards, merges the shards' Burrows-Wheeler transforms and
reads the repeated stretches off the intervals of equal 100-byte prefixes.
Seeds in very many different contexts, such as the edge of a line that a large
share of all documents contains, do not fit one task; their windows are
compared by hash in a distributed aggregation instead.

Texts are UTF-8 bytes; NULL counts as empty.  Stretches are judged on the text
as it came.  Documents that share an id count as one place; a document without
an id is left whole and not compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.bwt import repeated_intervals
from paddock.llm.seeds import extended, find_seeds, marked, with_ranges
from paddock.llm.text import BYTE_VALUES, covered, runs, text_blocks

LENGTH = 100
SEED_BYTES = 32  # long enough that unrelated texts rarely share one
CROWD = 20_000  # occurrences of a seed that one task settles
TASK_BYTES = 1 << 18  # text sorted at once
ORDER = ["doc_id", "at"]
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _bytes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in text_blocks(column):
        yield row, BYTE_VALUES[data], offsets


def _contexts(docs: DataFrame, seen: DataFrame, length: int) -> DataFrame:
    """The text around each seed: ``seed, doc_id, at, piece``."""
    places = seen.select("doc_id", F.struct("at", "seed").alias("start"), (F.col("at") + F.col("windows") + length - 1).alias("end"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text, ranges in zip(*batch.columns):
                raw = (text.as_py() or "").encode()
                out += [(r["start"]["seed"], doc_id.as_py(), r["start"]["at"], raw[r["start"]["at"] : r["end"]]) for r in ranges.as_py()]
            columns = [pa.array(list(c), t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if out:
                yield pa.RecordBatch.from_arrays(columns, names=["seed", "doc_id", "at", "piece"])

    return with_ranges(docs, places).where("ranges is not null").mapInArrow(cut, "seed long, doc_id long, at long, piece binary")


def _settle(ids: np.ndarray, at: np.ndarray, pieces: list[bytes], length: int) -> pa.RecordBatch | None:
    """Ranges of the pieces whose stretches also start earlier in another piece."""
    # Bytes above 0xF4 do not occur in UTF-8, which leaves room for the end symbol.
    texts = [np.frombuffer(p, np.uint8) + np.uint8(1) for p in pieces]
    place, interval = repeated_intervals(texts, length)
    if not len(place):
        return None
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    piece = np.searchsorted(begins, place, side="right") - 1
    doc, start = ids[piece], at[piece] + place - begins[piece]
    order = np.lexsort((start, doc, interval))
    first = np.concatenate(([True], interval[order][1:] != interval[order][:-1]))
    earliest = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
    later = (doc[order] != doc[earliest]) | (start[order] != start[earliest])
    again = np.zeros(begins[-1], dtype=bool)
    again[place[order][later]] = True
    lo, hi = runs(again)
    piece = np.searchsorted(begins, lo, side="right") - 1
    shift = at[piece] - begins[piece]
    return pa.RecordBatch.from_arrays([pa.array(ids[piece]), pa.array(lo + shift), pa.array(hi + shift + length - 1)], names=["doc_id", "start", "end"])


def _by_merging(docs: DataFrame, seen: DataFrame, length: int) -> DataFrame:
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(table: pa.Table) -> Iterator[pa.RecordBatch]:
            if table.num_rows > 1:
                done = _settle(table["doc_id"].to_numpy(), table["at"].to_numpy(), table["piece"].to_pylist(), length)
                if done is not None:
                    yield done

        # Rows come in order of seed; a group of seeds is settled once it is large enough.
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            while table.num_rows:
                size = np.cumsum([len(p) for p in table["piece"].to_pylist()])
                seed = table["seed"].to_numpy()
                new = np.flatnonzero(seed[1:] != seed[:-1]) + 1
                new = new[size[new - 1] >= TASK_BYTES]
                if not len(new):
                    break
                yield from flush(table.slice(0, new[0]))
                table = table.slice(new[0])
            held = table.to_batches()
        if held:
            yield from flush(pa.Table.from_batches(held))

    pieces = _contexts(docs, seen, length).repartition("seed").sortWithinPartitions("seed")
    return pieces.mapInArrow(settle, "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed_bytes: int = SEED_BYTES, crowd: int = CROWD) -> DataFrame:
    """Per document: its bytes, how many are removed in how many stretches, and the bytes kept with their digest."""
    seen = marked(find_seeds(docs, _bytes, length, seed_bytes), ORDER, "repeated-bytes")
    whole = seen.where("repeated").select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("windows") + length - 1).alias("end"))
    unsettled = seen.where("not repeated")
    repeats = whole.unionByName(_by_merging(docs, unsettled.where(F.col("crowd") <= crowd), length))
    if unsettled.where(F.col("crowd") > crowd).limit(1).count():
        repeats = repeats.unionByName(extended(docs, unsettled.where(F.col("crowd") > crowd), _bytes, length, ORDER))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                raw = (text.as_py() or "").encode()
                own, n = ranges.as_py(), len(raw)
                kept, gone, spans = raw, 0, 0
                if own:
                    limit = lambda side: np.minimum([r[side] for r in own], n)
                    removed = covered(limit("start"), limit("end"), n)
                    kept, gone, spans = np.frombuffer(raw, np.uint8)[~removed].tobytes(), int(removed.sum()), len(runs(removed)[0])
                out.append((n, gone, spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(list(c), t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return with_ranges(docs, repeats).mapInArrow(cut, RESULT)


def run_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of the corpus after removing repeated stretches of bytes."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
