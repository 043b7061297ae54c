"""Quality rules for documents, applied as a short-circuit cascade.

Each rule rejects on measures of the whole text.  Rules differ in cost and in
how many documents they reject, so both are estimated on a small sample and
the rules are ordered by rejections per work: a document pays only for the
rules up to the first that rejects it.  The order changes the cost, and which
rule is named first, never the verdict.  Work is counted in characters and
words handled, not in seconds, so that reruns choose the same order.

NULL text counts as empty: it has no words and is rejected as too short.
Repeated documents are each judged; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SAMPLE_ROWS = 300

Measure = Callable[[str], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    """The runs of characters other than space and the control characters 9 to 13."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def _repeated_windows(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more.

    Windows are compared by hash.  Sorting them with their places brings equal
    ones together; the places of those, in order, give the words covered.
    """

    def covered(places: Column) -> Column:
        reach = lambda at, j: F.least(F.lit(WINDOW), F.coalesce(F.get(places, j + 1) - at, F.lit(WINDOW)))
        return F.aggregate(F.transform(places, reach), F.lit(0), lambda total, n: total + n)

    def places(ordered: Column) -> Column:
        repeated = lambda w, j: (w["h"] == F.get(ordered, j - 1)["h"]) | (w["h"] == F.get(ordered, j + 1)["h"])
        return F.array_sort(F.array_compact(F.transform(ordered, lambda w, j: F.when(repeated(w, j), w["i"]))))

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _let(_let(ordered, places), covered)
        )

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(hashes, lambda h: F.when(F.size(h) <= WINDOW, 0).otherwise(_let(windows(h), count)))


def measures(text: Column) -> dict[str, Column]:
    """What the rules look at, from the whole text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(_words(text)).cast("long"),
        "word_chars": without(SPACES).cast("long"),
        "n_symbols": (F.length(text) - without(SYMBOLS)).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_windows(_words(text)).cast("long"),
    }


def work(text: Column) -> dict[str, Column]:
    """About how much each measure has to handle, in characters; sorting and hashing a word counts as ten."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    chars, n = F.length(text).cast("double"), F.size(_words(text))
    return {
        "n_words": 2 * chars,
        "word_chars": chars,
        "n_symbols": chars,
        "n_lines": 2 * chars,
        "n_dup_lines": 3 * chars,
        "n_repeat_words": 2 * chars + 10 * n * (WINDOW + F.log2(n + F.lit(1))),
    }


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measure], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m("n_words") < 10),
    Rule("repeats_itself", lambda m: 100 * m("n_repeat_words") > 20 * m("n_words")),
)
RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("repeated_lines", lambda m: (m("n_dup_lines") > 0) & (10 * m("n_dup_lines") > 5 * m("n_lines"))),
    Rule("odd_word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 25 * m("n_words"))),
)


def spread_sample(docs: DataFrame, rows: int) -> DataFrame:
    """Texts of up to ``rows`` documents from all over the table, the same ones on every run.

    They are those whose ids have the lowest hashes; only ids are read to find the limit.
    """
    place = F.xxhash64("doc_id")
    last = docs.select(place.alias("place")).orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    return docs.where(place <= F.lit(last).cast("long")).select("text").limit(rows)


def by_yield(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules, most rejections per work first, judged on a sample."""
    measure, effort = measures(F.col("text")), work(F.col("text"))

    def cost(rule: Rule) -> Column:
        used = set()
        rule.rejects(lambda name: used.add(name) or F.lit(0))
        return F.sum(sum((effort[name] for name in sorted(used)), F.lit(0.0)))

    rated = spread_sample(docs, sample_rows).agg(
        *[F.struct(F.count_if(r.rejects(measure.__getitem__)), F.coalesce(cost(r), F.lit(0.0))) for r in rules]
    ).first()
    gain = {rule.name: (rejected / (1 + cost), -cost) for rule, (rejected, cost) in zip(rules, rated)}
    return sorted(rules, key=lambda rule: gain[rule.name], reverse=True)


def first_rejection(rules: Sequence[Rule], measure: Measure) -> Column:
    """Name of the first rule that rejects, NULL if none does; later rules are not evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(measure), F.lit(rule.name)).otherwise(verdict)
    return verdict


REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rate(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document with the reported measures, ``base_failed``, ``kept`` and the rule that rejected it.

    Measures that are not reported are only taken where no earlier rule has rejected the document.
    """
    measure = measures(F.col("text"))
    counted = _let(_words(F.coalesce(F.col("text").cast("string"), F.lit(""))), lambda w: F.struct(F.size(w).alias("n"), _repeated_windows(w).alias("r")))
    reported = measure | {"n_words": F.col("_words.n").cast("long"), "n_repeat_words": F.col("_words.r").cast("long")}
    measured = docs.select("doc_id", "text", counted.alias("_words")).select("doc_id", "text", *[reported[k].alias(k) for k in REPORTED])
    base = F.lit(False)
    for rule in BASE_RULES:
        base = base | rule.rejects(F.col)
    verdict = first_rejection(by_yield(docs, rules), lambda name: F.col(name) if name in REPORTED else measure[name])
    rejected = measured.select("doc_id", *REPORTED, base.alias("base_failed"), verdict.alias("rejected_by"))
    return rejected.select(
        "doc_id", *REPORTED, "base_failed", (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by"
    )


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents no rule rejects, unchanged and with all their columns; each text is split into words once."""
    order, measure = by_yield(docs, rules), measures(F.col("text"))

    def verdict(words: Column) -> Column:
        split = {"n_words": F.size(words).cast("long"), "n_repeat_words": _repeated_windows(words).cast("long")}
        return first_rejection(order, (measure | split).__getitem__)

    return docs.where(_let(_words(F.coalesce(F.col("text").cast("string"), F.lit(""))), verdict).isNull())


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document of the corpus."""
    return rate(spark.read.parquet(f"{folder}/documents.parquet"))
