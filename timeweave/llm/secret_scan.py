"""Secrets in every version of every text, each different text scanned once.

A text is a blob, named by its SHA-256 digest.  A ledger on shared storage holds what was
found in each blob by each version of the rules.  A run scans only the blobs that its rules
have not seen, adds them to the ledger, and joins the findings back to all rows that hold the
blob.  A run that dies leaves its ledger as it was or complete, so it can be run again.

A null text counts as empty.  Ids may be null or repeated, and other columns may have any
name.  Spans are reported as in ``reports``, in code points.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeweave.llm.reports import REPORT, as_text, counts
from timeweave.llm.scratch import Scratch
from timeweave.sources.sinks import path_exists
from timeweave.sources.tables import table_path

#: Characters that a rule's group, if it has one, must hold.  A shorter match is dropped as a whole.
LEAST = 6

#: Rules that are counted one by one: values assigned to a telling name, cloud access keys, and long hexadecimal strings.
BASE = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
#: Further public formats of credentials.
RULES = BASE | {
    "private_key": r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----",
    "web_token": r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    "forge_token": r"gh[opsur]_[A-Za-z0-9]{36,}",
    "chat_token": r"xox[abprs]-[0-9A-Za-z-]{10,}",
}


def rules_version(rules: Mapping[str, str]) -> str:
    """Names a set of rules by its content, so that a changed rule is a new version."""
    return hashlib.sha256(repr(list(rules.items())).encode()).hexdigest()[:16]


def scan_text(text: str, rules: list[re.Pattern]) -> list[tuple[int, int, int]]:
    """Start, place of the rule, and end of each match, in order."""
    found = ((kind, m) for kind, rule in enumerate(rules) for m in rule.finditer(text))
    return sorted((m.start(), kind, m.end()) for kind, m in found if len(m[m.re.groups]) >= LEAST)


def _blob():
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _ledger(spark: SparkSession, location: str) -> DataFrame:
    schema = f"blob binary, found {REPORT}"
    return spark.read.schema(schema).parquet(location) if path_exists(spark, f"{location}/_SUCCESS") else spark.createDataFrame([], schema)


def scan(docs: DataFrame, ledger: str, scratch: Scratch, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Brings the ledger up to date with ``docs``; returns ``doc_id, found`` of every row."""
    spark = docs.sparkSession
    location = f"{ledger}/rules-{rules_version(rules)}"
    patterns = dict(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(p, re.ASCII) for p in patterns.values()]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [
                [{"start": a, "kind": k, "end": b} for a, k, b in scan_text(text or "", compiled)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.record_batch([batch.column("blob"), pa.array(found, kind)], ["blob", "found"])

    # One row stands for each unseen blob.  Ids spread the copies of a text, so no task gets them all.
    unseen = docs.select(_blob().alias("_blob"), F.col("doc_id").alias("_id")).groupBy("_blob").agg(F.min("_id").alias("_id"))
    unseen = scratch.save(unseen.join(_ledger(spark, location), F.col("_blob") == F.col("blob"), "left_anti"))
    rows = docs.select(_blob().alias("blob"), "doc_id", "text")
    rows = rows.join(unseen, (F.col("blob") == F.col("_blob")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    rows.select("blob", "text").mapInArrow(run, f"blob binary, found {REPORT}").dropDuplicates(["blob"]).write.mode("append").parquet(location)
    return docs.select("doc_id", _blob().alias("_blob")).join(_ledger(spark, location), F.col("_blob") == F.col("blob"), "left").select("doc_id", "found")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts and digest of the base rules, and the spans of all rules."""
    scratch = Scratch(spark, "secret-scan")
    found = scan(spark.read.parquet(table_path(tables_dir, "documents")), f"{scratch.path}/ledger", scratch)
    base = F.filter("found", lambda s: s["kind"] < len(BASE))
    digest = F.sha2(as_text(base, list(RULES)), 256).alias("base_sha256")
    return found.select("doc_id", *counts(base, list(BASE)), digest, as_text(F.col("found"), list(RULES)).alias("spans"))
