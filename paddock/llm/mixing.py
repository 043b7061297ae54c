"""Mix sources to target weights by highest-quotient (Sainte-Laguë) apportionment.

The mix is as large as the corpus, counted in words.  Sources share it by
weight, but none gets more than a fixed multiple of its own words; what it
cannot take goes to the others by weight.  Each source's share is dealt out in
blocks of equal size to its shards, and each shard takes its blocks from its
documents in seeded order: whole passes first, then one stretch of blocks from
a seeded starting block.  Everything is arithmetic on one row per document;
texts are never moved.

NULL or empty texts have no words and take none.  Documents without a source
form a source of their own, the last one.  Documents without an id take part
like all others, dealt out by their text.  Documents that share id, source and
text are interchangeable.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target`` to ``source, source_size`` (one row per source).

    Weights are assigned in order of source name, repeating.  Sources are
    filled in order of capacity per weight; a source is full when that ratio
    is below the level the remaining words would give everyone after it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    upto = by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.partitionBy()
    capacity = F.col("source_size") * max_repeats
    level = (F.sum("source_size").over(everyone) - F.sum("_capacity").over(upto) + F.col("_capacity")) / (
        F.sum("_weight").over(everyone) - F.sum("_weight").over(upto) + F.col("_weight")
    )
    filled = (
        sizes.withColumn("_weight", weight)
        .withColumn("_capacity", capacity)
        .withColumn("_ratio", F.col("_capacity") / F.col("_weight"))
        .withColumn("_level", level)
        # Of sources with equal ratios the first has the highest level: the one all of them share.
        .withColumn("_open", F.max(F.when(F.col("_ratio") > F.col("_level"), F.struct(-F.col("_ratio"), "_level"))).over(everyone))
    )
    # least() skips a NULL level: without words every source is full.
    target = F.least(F.col("_capacity"), F.col("_open._level") * F.col("_weight"))
    return filled.select(*sizes.columns, target.cast("double").alias("target"))


def apportion(parties: DataFrame, votes: str, seats: Column, name: str, within: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``name``: each party's seats by the highest quotients votes / 1, 3, 5, ...

    ``within`` names the columns of separate elections.  A divisor that is a
    little too large settles all seats but about one per party; only the
    quotients between it and one that is a little too small are ranked.
    """
    group = Window.partitionBy(*within)
    spread = F.count(F.lit(1)).over(group) / 2
    votes_all = F.sum(votes).over(group)
    rounds = lambda divisor: F.floor(F.col(votes) / divisor + 0.5)
    few = F.when(F.col("_seats") > F.col("_spread"), rounds(F.col("_all") / (F.col("_seats") - F.col("_spread"))))
    many = rounds(F.col("_all") / (F.col("_seats") + F.col("_spread"))) + 1
    bounded = (
        parties.withColumns({"_seats": seats.cast("double"), "_spread": spread, "_all": votes_all})
        .withColumn("_sure", F.when(F.col("_all") > 0, F.greatest(F.coalesce(few, F.lit(0)) - 1, F.lit(0))).otherwise(0).cast("long"))
        .withColumn("_most", F.when((F.col("_all") > 0) & (F.col(votes) > 0), many).otherwise(0).cast("long"))
        .withColumn("_left", F.col("_seats") - F.sum("_sure").over(group))
    )
    contested = F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most")))
    ranked = bounded.withColumn("_seat", F.explode_outer(contested)).withColumn(
        "_place",
        F.row_number().over(group.orderBy((F.col(votes) / (2 * F.col("_seat") - 1)).desc_nulls_last(), *order, "_seat")),
    )
    won = F.sum((F.col("_seat").isNotNull() & (F.col("_place") <= F.col("_left"))).cast("long"))
    return ranked.groupBy(*parties.columns).agg((F.first("_sure") + won).alias(name))


def _text_key() -> Column:
    return F.sha2(F.col("text").cast("string").cast("binary"), 256)


def mix(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document.

    ``taken`` counts the words the mix takes from the document, repeats
    included: at most ``max_repeats`` times its size.
    """
    return _mix(docs, weights, block_words, shard_words, max_repeats, seed).select("doc_id", "size", "source_size", "target", "taken")


def _mix(docs: DataFrame, weights: Sequence[int], block_words: int, shard_words: int, max_repeats: int, seed: int) -> DataFrame:
    """The mix with each document's source and the key of its text."""
    sized = docs.select(
        F.col("doc_id"),
        F.col("source").cast("string").alias("source"),
        _text_key().alias("_text"),
        F.when(F.col("doc_id").isNull(), _text_key()).alias("_nameless"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    # Documents without words count too, so that no shard holds too many rows.
    shards = F.ceil((F.col("source_size") + F.col("_docs")) / shard_words)
    targets = source_targets(totals, weights, max_repeats).withColumn("_shards", shards).drop("_docs")
    quotas = apportion(targets, "target", F.round(F.sum("target").over(Window.partitionBy()) / block_words), "_blocks", [], [F.col("source").asc_nulls_last()])

    same_source = F.col("source").eqNullSafe(F.col("_source"))
    dealt = sized.join(quotas.withColumnRenamed("source", "_source"), same_source).withColumn(
        "_shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "_nameless"), F.col("_shards"))
    )
    shard_keys = ["_source", "source_size", "target", "_blocks", "_shard"]
    shard_sizes = dealt.groupBy(*shard_keys).agg(F.sum("size").alias("_shard_size"))
    shard_quotas = apportion(shard_sizes, "_shard_size", F.col("_blocks"), "_quota", ["_source"], ["_shard"])

    place = Window.partitionBy("_source", "_shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "_nameless"), "doc_id", "size")
    placed = dealt.select("doc_id", "_nameless", "_text", "size", "_source", "_shard").withColumn("_end", F.sum("size").over(place.rowsBetween(Window.unboundedPreceding, 0)))
    quota = shard_quotas.select(
        F.col("_source").alias("_s"), F.col("_shard").alias("_h"), "source_size", "target", "_shard_size",
        F.least(F.col("_quota") * block_words, F.col("_shard_size") * max_repeats).alias("_words"),
    )
    quota = quota.withColumns({
        "_passes": F.when(F.col("_shard_size") > 0, F.floor(F.col("_words") / F.col("_shard_size"))).otherwise(0),
        "_from": F.when(
            F.col("_shard_size") > 0,
            F.pmod(F.xxhash64(F.lit(seed + 2), "_s", "_h"), F.ceil(F.col("_shard_size") / block_words)) * block_words,
        ).otherwise(0),
    }).withColumn("_to", F.col("_from") + F.col("_words") - F.col("_passes") * F.col("_shard_size"))
    start = F.col("_end") - F.col("size")
    # The stretch may run past the shard's end and go on at its beginning.
    overlap = lambda lo, hi: F.greatest(F.least(F.col("_end"), hi) - F.greatest(start, lo), F.lit(0))
    taken = (
        F.col("_passes") * F.col("size")
        + overlap(F.col("_from"), F.col("_to"))
        + overlap(F.lit(0), F.col("_to") - F.col("_shard_size"))
    )
    return placed.join(quota, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_h"))).select(
        "doc_id", "_source", "_text", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words to take from every document of the corpus for a mix of its own size."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """The documents the mix takes, with all their columns and the words taken from each.

    The count is the last column, ``taken_words``; where the documents have a
    column of that name, theirs stays and the new one's name gets a ``_``.
    Documents are told apart by id, source and text; copies that agree in all
    three are numbered, so that each gets the words of one of them.
    """
    number = lambda order: F.row_number().over(Window.partitionBy("_document").orderBy(order))
    taken = _mix(docs, weights, block_words, shard_words, max_repeats, seed).select(
        F.struct("doc_id", F.col("_source").alias("source"), F.col("_text").alias("text")).alias("_document"), F.col("taken").alias("taken_words")
    )
    taken = taken.withColumn("_number", number("taken_words")).where("taken_words > 0").withColumnRenamed("_document", "_taken")
    known = F.struct("doc_id", F.col("source").cast("string").alias("source"), _text_key().alias("text"))
    numbered = docs.withColumn("_document", known).withColumn("_copy", number("_document"))
    same = (F.col("_document") == F.col("_taken")) & (F.col("_copy") == F.col("_number"))
    name = "taken_words"
    while name in docs.columns:
        name += "_"
    taken = taken.withColumnRenamed("taken_words", "_words")
    return numbered.join(taken, same).select(*[numbered[c] for c in docs.columns], F.col("_words").alias(name))
