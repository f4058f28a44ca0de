"""Secrets in every version of every text, scanned once per content.

A version's text is addressed by its SHA-256 digest, the blob.  A ledger of
blobs and rule versions remembers what has been scanned and what was found, so a
later run scans only new blobs, and all blobs again for a changed rule.
Findings are then joined back to every path that holds the blob."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import read_text_table
from farelens.workspace import new_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the fewest characters of ``group``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Changes whenever the rule does."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        found = re.compile(self.pattern).finditer(text)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.least]


BASE_RULES = (
    Rule("assign", r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_password", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]+:[^\s:/@]+@"),
)
RULES = BASE_RULES + MORE_RULES
FINDINGS = "blob binary, rule string, spans array<struct<start:long,end:long>>"


def update_ledger(versions: DataFrame, ledger: str | None, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scans what ``ledger`` lacks, writes it to the new ``folder`` and returns
    all findings: ``blob``, ``rule`` (a rule version) and ``spans``.

    ``versions`` holds ``blob`` and ``text``.  ``ledger`` is the path, or pattern
    of paths, of earlier runs' folders; None starts afresh.  A pair without
    findings is kept too, with no spans, for it needs no second scan."""
    spark = versions.sparkSession
    known = spark.read.schema(FINDINGS).parquet(ledger) if ledger else None
    if known is not None:
        current = known.where(F.col("rule").isin([rule.version for rule in rules]))
        scanned = current.groupBy("blob").agg(F.collect_set("rule").alias("scanned"))
        versions = versions.join(scanned, "blob", "left").where(
            F.col("scanned").isNull() | (F.size("scanned") < len(rules))
        )
    else:
        versions = versions.withColumn("scanned", F.array().cast("array<string>"))
    unseen = versions.groupBy("blob").agg(F.first("text").alias("text"), F.first("scanned").alias("scanned"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for blob, text, done in zip(batch["blob"], batch["text"], batch["scanned"]):
                done = () if done is None else set(done)
                for rule in rules:
                    if rule.version not in done:
                        rows.append((blob, rule.version, [{"start": a, "end": b} for a, b in rule.spans(text)]))
            yield pd.DataFrame(rows, columns=["blob", "rule", "spans"])

    unseen.mapInPandas(scan, FINDINGS).write.parquet(folder)
    new = spark.read.schema(FINDINGS).parquet(folder)
    return new if known is None else known.union(new)


def secret_spans(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``found`` for every row of ``docs``: an array of ``start,
    end`` (characters, end exclusive) and ``kind``, the rule's number.

    A null text is empty.  Repeated rows and rows without a ``doc_id`` are paths
    like any other; columns but ``doc_id`` and ``text`` are ignored."""
    text = F.coalesce("text", F.lit(""))
    paths = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    findings = update_ledger(paths.select("blob", "text"), ledger, new_folder(docs.sparkSession, "secret-ledger"), rules)
    kind = F.coalesce(*(F.when(F.col("rule") == rule.version, F.lit(number)) for number, rule in enumerate(rules)))
    found = findings.where(F.size("spans") > 0).withColumn("kind", kind).where("kind is not null")
    found = found.select("blob", "kind", F.explode("spans").alias("span")).distinct()
    by_blob = found.groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct("span.start", "kind", "span.end"))).alias("found")
    )
    return paths.select("doc_id", "blob").join(by_blob, "blob", "left").select(
        "doc_id", F.coalesce("found", F.array().cast("array<struct<start:long,kind:int,end:long>>")).alias("found")
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of base secrets per document, a digest of their spans, and all
    spans as ``kind:start:end``, comma-joined in text order."""
    names = F.array(*(F.lit(rule.kind) for rule in RULES))
    written = lambda found: F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda number: F.size(F.filter("found", lambda s: s["kind"] == number)).cast("long")
    base = F.filter("found", lambda s: s["kind"] < len(BASE_RULES))
    return secret_spans(docs).select(
        "doc_id",
        *(count(number).alias(f"n_{rule.kind}") for number, rule in enumerate(BASE_RULES)),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def run_secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(read_text_table(spark, tables_dir, "documents"))
