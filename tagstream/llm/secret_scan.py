"""Scan document versions for secrets, each distinct text once per set of rules.

A ledger keeps, for every text scanned so far (addressed by its SHA-256) and every
version of the rules, the spans found. A run scans only what the ledger lacks and
then joins the findings back to all documents with that text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, functions as F

from tagstream.llm.tables import written


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group whose length counts, and the least length.

    Matches run from left to right without overlap; those that are too short are
    dropped. `hints` are lower-case strings of which a text with a match has one.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    hints: tuple[str, ...] = field(default=())


ASSIGNMENT = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                  8, 2, ("passw", "secret", "token", "api"))
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", 16, 0, ("akia",))
HEX_RUN = Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 32)
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 40, 0, ("private key",))
WEB_TOKEN = Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++", 40, 0, ("eyj",))
RULES = (ASSIGNMENT, ACCESS_KEY, HEX_RUN, PRIVATE_KEY, WEB_TOKEN)

SPANS = "array<struct<kind: string, start: int, end: int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def rules_version(rules: Iterable[Rule]) -> str:
    return hashlib.sha256(repr(tuple(rules)).encode()).hexdigest()[:16]


def secret_spans(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[dict]:
    """Spans in code points, by start and then in the order of the rules."""
    found, folded = [], text.lower()
    for order, (rule, pattern) in enumerate(rules):
        if not rule.hints or any(h in folded for h in rule.hints):
            for m in pattern.finditer(text):
                if len(m[rule.group]) >= rule.least:
                    found.append((m.start(), order, m.end()))
    return [{"kind": rules[order][0].kind, "start": a, "end": b} for a, order, b in sorted(found)]


def content_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new_texts(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts that the ledger folder lacks for these rules; return its (blob, spans).

    The ledger keeps one folder for each version of the rules, which runs add to. Runs at the same
    time may both add a text; it is read once.
    """
    spark, path = docs.sparkSession, f"{ledger}/rules={rules_version(rules)}"
    texts = docs.select(content_address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    schema = f"blob string, spans {SPANS}"
    try:
        texts = texts.join(spark.read.schema(schema).parquet(path).select("blob"), "blob", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                spans = [secret_spans(t, compiled) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, SPANS_ARROW)], ["blob", "spans"])

    (texts.groupBy("blob").agg(F.first("text").alias("text")).mapInArrow(scan, schema)
     .write.mode("append").parquet(path))
    # Written before it is joined, so that Spark can split a text that very many documents share.
    return written(spark.read.schema(schema).parquet(path).dropDuplicates(["blob"]), "secret-findings")


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans): the secrets of every document, by way of the ledger folder.

    A null text counts as empty and has no spans; repeated rows come back as often as
    they occur; an empty table gives no rows; other columns are ignored.
    """
    found = scan_new_texts(docs, ledger, rules)
    return (docs.select("doc_id", content_address(F.col("text")).alias("blob"))
            .join(found, "blob").select("doc_id", "spans"))


def redact_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """docs with every secret in `text` replaced by its kind in brackets; all columns and rows stay."""
    found = scan_new_texts(docs, ledger, rules).where(F.size("spans") > 0)
    keyed = docs.select(F.struct("*").alias("row"), content_address(F.col("text")).alias("blob"))

    @F.udf("string", useArrow=True)
    def redacted(text, spans):
        out, done = [], 0
        for span in spans or ():
            if span["start"] >= done:
                out += [text[done:span["start"]], f"[{span['kind']}]"]
            done = max(done, span["end"])
        return "".join(out) + text[done:]

    text = F.when(F.col("spans").isNotNull(), redacted("row.text", "spans")).otherwise(F.col("row.text"))
    return keyed.join(found, "blob", "left").select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
