"""Find secrets in every version of a text, scanning each content only once.

Texts are addressed by the SHA-256 of their content.  A ledger keeps, for each
content, which rule versions have scanned it and what they found; a run scans
only contents (or rules) the ledger does not know yet, appends the results,
and joins them back to every document that holds the content.  A run that
stops half way leaves the ledger as it was or complete, so it can be repeated.

NULL text counts as empty and holds nothing.  Positions count code points; the
end is exclusive.  Documents that share an id are reported each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import run_folder


@dataclass(frozen=True)
class SecretRule:
    """``pattern``'s non-overlapping matches whose ``value`` group is long enough.

    ``hint`` is a cheap condition that every text with a match meets.
    """

    kind: str
    version: int
    pattern: str
    hint: str
    least: int = 0
    value: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


KEYWORDS = "password|passwd|secret|token|api_?key"
BASE_KINDS = ("assign", "access", "hex")
RULES = (
    SecretRule("assign", 1, rf"""((?ai:{KEYWORDS}))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "[:=]", 6, 2),
    SecretRule("access", 1, "AKIA[A-Z0-9]+", "AKIA", 20),
    # Runs of hexadecimal digits from 24 on; shorter runs are never looked at.
    SecretRule("hex", 1, "(?<![0-9a-f])[0-9a-f]{24,}", "[0-9a-f]{24}"),
    SecretRule("private_key", 1, "-----BEGIN [A-Z ]*PRIVATE KEY-----", "PRIVATE KEY"),
    SecretRule("access_token", 1, "gh[pousr]_[A-Za-z0-9]{30,}", "gh[pousr]_"),
)

SPANS = "array<struct<start: long, end: long, kind: string, rule: string>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("rule", pa.string())]))


def find(text: str, rules: Sequence[SecretRule]) -> list[dict]:
    return [
        {"start": m.start(), "end": m.end(), "kind": rule.kind, "rule": rule.name}
        for rule in rules
        for m in re.finditer(rule.pattern, text)
        if len(m[rule.value]) >= rule.least
    ]


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    schema = f"blob string, rules array<string>, spans {SPANS}"
    try:
        return spark.read.schema(schema).parquet(ledger)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def scan(docs: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` plus ``blob`` and ``secrets``, the spans found in each text, in order.

    ``ledger`` is a folder that this function creates and adds to.
    """
    spark = docs.sparkSession
    by_name = {r.name: r for r in rules}
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hint = content.rlike("|".join(r.hint for r in rules))
    addressed = docs.select(F.col("doc_id").alias("_id"), content.alias("_text"), F.sha2(content, 256).alias("_blob"), hint.alias("_hint"))

    known = _read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("_done"))
    # One document stands for all that hold the same content.
    unseen = (
        addressed.groupBy("_blob").agg(F.min("_id").alias("_reader"), F.first("_hint").alias("_likely"))
        .join(known, F.col("_blob") == F.col("blob"), "left")
        .select(
            F.col("_blob").alias("blob"), "_reader", "_likely",
            F.array_except(F.array(*map(F.lit, by_name)), F.coalesce("_done", F.array().cast("array<string>"))).alias("rules"),
        )
        .where(F.size("rules") > 0)
    )
    texts = addressed.where("_hint").join(
        unseen.where("_likely"), (F.col("_blob") == F.col("blob")) & F.col("_id").eqNullSafe(F.col("_reader"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            todo = batch.column(1).to_pylist()
            found = [find(text.as_py(), [by_name[n] for n in names]) for text, names in zip(batch.column(2), todo)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, _SPAN_TYPE)], names=["blob", "rules", "spans"])

    found = texts.select("blob", "rules", "_text").mapInArrow(search, f"blob string, rules array<string>, spans {SPANS}")
    nothing = unseen.where("not _likely").select("blob", "rules", F.array().cast(SPANS).alias("spans"))
    found.unionByName(nothing).write.mode("append").parquet(ledger)

    current = F.filter(F.flatten(F.collect_set("spans")), lambda s: s["rule"].isin(list(by_name)))
    results = _read_ledger(spark, ledger).groupBy("blob").agg(current.alias("_spans"))
    listed = F.array(*[F.lit(r.kind) for r in rules])
    ordered = F.array_sort(
        F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), F.array_position(listed, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    hits = results.where(F.size("_spans") > 0).select(F.col("blob").alias("_found_in"), ordered.alias("secrets"))
    return docs.withColumn("blob", F.sha2(content, 256)).join(hits, F.col("blob") == F.col("_found_in"), "left").drop("_found_in")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report(scanned: DataFrame) -> DataFrame:
    """Per document: matches by kind, a digest of the base kinds' spans, and all spans as text."""
    spans = F.coalesce("secrets", F.array())
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return scanned.select("doc_id", spans.alias("secrets"), "blob").select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"), "blob"
    )


def run_secret_scan(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document of the corpus; a new ledger is begun unless one is named."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return report(scan(docs, ledger or f"{run_folder(spark, 'secrets')}/ledger"))


def redact(docs: DataFrame, ledger: str, mark: str = "[SECRET]") -> DataFrame:
    """The documents with each secret replaced by ``mark``; other texts stay as they are."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    text = F.col("text").cast("string")

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        new = span["start"] >= done["at"]
        return F.struct(
            F.when(new, F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    clean = F.aggregate("secrets", start, cut, lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    # The documents travel as one column, so their own columns never meet the scan's.
    scanned = scan(docs.select("doc_id", "text", F.struct("*").alias("_row")), ledger)
    found = F.size("secrets") > 0
    scanned = scanned.withColumn("text", F.when(found, clean).otherwise(F.col("_row.text")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(found, F.length("text").cast(kind)).otherwise(F.col("_row.n_chars")).alias("n_chars")
    return scanned.select(*[changed.get(c, F.col(f"_row.`{c}`").alias(c)) for c in docs.columns])
