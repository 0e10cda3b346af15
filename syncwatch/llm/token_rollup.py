"""Token totals by source, language and tokenizer, kept up to date from changes.

Each committed batch adds signed rows: +1 document and +n tokens for what a change
brings, -1 and -n for what it replaces or removes. Totals are plain sums over batches, so
neither a revision nor a deletion needs the old texts or a recount. A batch counts from the
moment its totals are written completely; committing the same batch again changes nothing.
Tokenizer versions stand side by side: each counts its own batches, and ``totals`` has them all.

Null text counts as empty (a document of 0 tokens), null source and language are groups of
their own, a document repeated in a batch counts once (a deletion wins, then the greatest
number of tokens), deleting an unknown document changes nothing, and other columns are ignored. Each row
without an id is a document of its own, which no later change can revise or delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.llm import tokens
from syncwatch.sources import stores

GROUP = ["source", "lang", "tokenizer"]
ENTRY_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_docs long, n_tokens long"
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, source, lang, n_tokens`` of documents with these columns and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [len(tokens.token_ids(t.as_py() or "", vocabulary)) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], batch["lang"], pa.array(n, pa.int64())],
                ["doc_id", "source", "lang", "n_tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text", "source", "lang")
    return rows.mapInArrow(count, "doc_id long, source string, lang string, n_tokens long")


class TokenRollup:
    """Token totals stored under ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, tokenizer: str, vocabulary: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.tokenizer, self.vocabulary = tokenizer, vocabulary

    def _committed(self, version: str) -> dict[str, str]:
        """Batch name to the write that counts for it, under one tokenizer version."""
        found: dict[str, str] = {}
        folder = f"{self.path}/totals/{version}"
        for name in sorted(stores._list_names(self.spark, folder)):
            if stores.exists(self.spark, f"{folder}/{name}/_SUCCESS"):
                found.setdefault(name.rsplit("-", 1)[0], name)
        return found

    def _read(self, kind: str, schema: str, versions: list[str]) -> DataFrame:
        paths = [f"{self.path}/{kind}/{v}/{name}" for v in versions for name in self._committed(v).values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, n_docs, n_tokens``; groups without documents are left out."""
        versions = stores._list_names(self.spark, f"{self.path}/totals")
        sums = self._read("totals", TOTALS_SCHEMA, versions).groupBy(*GROUP)
        return sums.agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs > 0")

    def commit(self, changes: DataFrame, batch: str) -> bool:
        """Apply ``changes`` (``doc_id, text, source, lang, deleted``); false if ``batch`` was committed before.

        A row that is not deleted adds its document or replaces what was counted for it.
        """
        version = quote(self.tokenizer, safe="")
        if batch in self._committed(version):
            return False
        attempt = f"{version}/{batch}-{uuid.uuid4().hex}"
        changes = changes.select("doc_id", "text", "source", "lang", F.coalesce("deleted", F.lit(False)).alias("deleted"))
        unnamed = count_tokens(changes.where("doc_id IS NULL AND NOT deleted"), self.vocabulary)
        changes = changes.where("doc_id IS NOT NULL")
        counted = count_tokens(changes.where("NOT deleted"), self.vocabulary)
        removed = changes.where("deleted").select("doc_id", "source", "lang", F.lit(None).cast("long").alias("n_tokens"))
        # One row per document: a deletion (null count) wins over any count.
        last = counted.unionByName(removed).groupBy("doc_id").agg(
            F.max(F.struct(F.col("n_tokens").isNull().alias("deleted"), "n_tokens", "source", "lang")).alias("new")
        )
        added = last.where("NOT new.deleted").select("doc_id", "new.source", "new.lang", "new.n_tokens").unionByName(unnamed)
        added = added.select(
            "doc_id", "source", "lang", F.lit(self.tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("n_docs"), "n_tokens"
        )
        entries = added
        if self._committed(version):
            before = self._read("entries", ENTRY_SCHEMA, [version]).join(changes.select("doc_id").distinct(), "doc_id", "left_semi")
            undone = before.groupBy("doc_id", *GROUP).agg(
                (-F.sum("n_docs")).alias("n_docs"), (-F.sum("n_tokens")).alias("n_tokens")
            )
            entries = added.unionByName(undone.where("n_docs <> 0"))
        entries.write.parquet(f"{self.path}/entries/{attempt}")
        written = self.spark.read.schema(ENTRY_SCHEMA).parquet(f"{self.path}/entries/{attempt}")
        deltas = written.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        deltas.write.parquet(f"{self.path}/totals/{attempt}")
        return True
