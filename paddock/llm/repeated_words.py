"""Remove passages of 50 or more words that an earlier document already holds.

Documents are joined on winnowed seeds.  Where the text around a shared seed is
the same in both, the match covers it whole; where it differs, every 50-word
window around the seed is compared with those of earlier documents by its hash.
That finds the words a match would reach by growing to both sides, without
pairing the places of a frequent seed.  Overlapping matches merge into maximal
repeats.  Windows are judged on the text as it came, not on what is left.

NULL or empty texts have no words.  Documents that share an id do not remove
each other's passages; a document without an id is left whole and not compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.seeds import extended, find_seeds, marked, with_ranges
from paddock.llm.text import SPACED, covered, text_blocks, word_hashes, words

WINDOW_WORDS = 50
SEED_WORDS = 8
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in text_blocks(column):
        starts, ends, first = words(data, offsets, SPACED)
        yield row, word_hashes(data, starts, ends), first


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """Per document: its words, how many are removed, and the words kept, joined by spaces, with their digest."""
    seen = marked(find_seeds(docs, _words, window, seed_words), ["doc_id"], "repeated-words")
    whole = seen.where("repeated").select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("windows") + window - 1).alias("end"))
    repeats = whole.unionByName(extended(docs, seen.where("not repeated"), _words, window, ["doc_id"]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, digests, texts = [], [], [], []
            ranges = batch.column(2)
            for row, data, offsets in text_blocks(batch.column(1)):
                starts, ends, first = words(data, offsets, SPACED)
                raw = data.tobytes()
                for k in range(len(first) - 1):
                    lo, hi = first[k], first[k + 1]
                    keep = np.ones(hi - lo, dtype=bool)
                    own = ranges[row + k].as_py()
                    if own:
                        limit = lambda side: np.minimum([r[side] for r in own], hi - lo)
                        keep = ~covered(limit("start"), limit("end"), hi - lo)
                    kept = b" ".join([raw[a:b] for a, b in zip(starts[lo:hi][keep].tolist(), ends[lo:hi][keep].tolist())])
                    n.append(int(hi - lo))
                    removed.append(int(hi - lo - keep.sum()))
                    digests.append(hashlib.sha256(kept).hexdigest())
                    texts.append(kept.decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
            )

    return with_ranges(docs, repeats).mapInArrow(cut, RESULT)


def run_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of the corpus after removing repeated passages."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
