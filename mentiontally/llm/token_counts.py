"""Token totals that follow a changing corpus without counting it again.

Every batch of changes is turned into signed entries: what is inserted
counts up, what is deleted or revised takes back what stood before. Totals by
source, language and tokenizer are sums of these, so they only ever need the new
batch. A batch counts once its commit is written, and never twice.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.llm.storage import documents, stored
from mentiontally.llm.text import default_tokenizer, word_tokenizer
from mentiontally.session import new_run_dir, ship_package

_GROUP = ["source", "lang", "tokenizer"]
_ENTRIES = "doc_id string, source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
_TOTALS = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``text`` by ``n_tokens``, the number of ids of the whole text; a null text has none."""
    ship_package(docs.sparkSession)

    def count(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                yield part.drop_columns("text").append_column("n_tokens", pa.array(tokenizer.counts(part.column("text"))))

    kept = docs.select(*[c for c in docs.columns if c not in ("text", "n_tokens")], "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(count, f"{fields}, n_tokens bigint")


class TokenTotals:
    """A folder of committed batches, shared by all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _commits(self) -> dict[str, str]:
        """The folder of each committed batch."""
        try:
            rows = self.spark.read.schema("batch string, part string").parquet(f"{self.folder}/commits/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["batch"]: r["part"] for r in rows}

    def _read(self, table: str, schema: str) -> DataFrame:
        parts = [f"{self.folder}/{table}/{part}" for part in self._commits().values()]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    def apply(self, batch: str, changes: DataFrame, tokenizer_path: str) -> bool:
        """Commit one batch of changes; False if ``batch`` has been committed before.

        ``changes`` has ``doc_id, change, source, lang, text``, where
        ``change`` is insert, revise or delete. A revised document may move
        to another source or language. Deletes and revisions of an unknown
        or null id take nothing back.

        A column ``position`` gives the order of a document's changes within
        the batch, and the totals are those of applying them one by one.
        Without it, inserts come first, and a revision outdoes a delete.
        """
        if batch in self._commits():
            return False
        if "position" not in changes.columns:
            changes = changes.withColumn("position", F.lit(0))
        text = F.when(F.col("change") != "delete", F.col("text")).alias("text")
        changes = changes.select(F.col("doc_id").cast("string").alias("doc_id"), "change", "position", "source", "lang", text)
        name = os.path.splitext(os.path.basename(tokenizer_path))[0]
        adds = (F.col("change") == "insert") | (F.col("doc_id").isNull() & (F.col("change") == "revise"))
        # Only the last revision or delete of a document matters, and inserts after it.
        last = stored(with_token_counts(changes.filter(~adds & F.col("doc_id").isNotNull()), tokenizer_path)
                      .groupBy("doc_id").agg(F.max(F.struct("position", "change", "source", "lang", "n_tokens")).alias("last")),
                      "token-totals")
        inserted = (with_token_counts(changes.filter(adds), tokenizer_path).join(last, "doc_id", "left")
                    .filter(F.col("last").isNull() | (F.col("position") > F.col("last.position"))))
        revised = last.filter("last.change = 'revise'").select("doc_id", "last.source", "last.lang", "last.n_tokens")
        added = (inserted.select(*revised.columns).unionByName(revised)
                 .withColumn("tokenizer", F.lit(name)).withColumn("n_docs", F.lit(1).cast("bigint")))
        taken = (self._read("entries", _ENTRIES).join(last, "doc_id", "left_semi").groupBy("doc_id", *_GROUP)
                 .agg(*[(-F.sum(c)).alias(c) for c in ("n_docs", "n_tokens")]).filter("n_docs != 0 or n_tokens != 0"))
        part = uuid.uuid4().hex
        added.unionByName(taken).write.parquet(f"{self.folder}/entries/{part}")
        entries = self.spark.read.schema(_ENTRIES).parquet(f"{self.folder}/entries/{part}")
        _summed(entries).write.parquet(f"{self.folder}/totals/{part}")
        commit = self.spark.createDataFrame([(batch, part)], "batch string, part string").coalesce(1)
        commit.write.parquet(f"{self.folder}/commits/{uuid.uuid5(uuid.NAMESPACE_OID, batch).hex}")
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, n_docs, n_tokens`` over all committed batches."""
        return _summed(self._read("totals", _TOTALS)).filter("n_docs != 0 or n_tokens != 0")


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))


def corpus_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of all documents, some of which only reach their present text by later changes.

    One document in 16 is first loaded as a draft with half its text. The
    second batch revises each draft twice, and the third deletes it and
    inserts the document as it stands.
    """
    docs, store = documents(spark, tables_dir), TokenTotals(spark, new_run_dir(spark, "token-totals"))
    drafted = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(16)) == 3, F.lit(False))
    half = F.substring("text", F.lit(1), F.length("text") / 2)

    def changes(*steps):
        each = [F.struct(F.lit(i).alias("position"), F.lit(change).alias("change"), text.alias("text"))
                for i, (change, text) in enumerate(steps)]
        return docs.filter(drafted).select("doc_id", "source", "lang", F.explode(F.array(*each)).alias("c")).select(
            "doc_id", "source", "lang", "c.*")

    load = docs.withColumn("text", F.when(drafted, half).otherwise(F.col("text"))).withColumn("change", F.lit("insert"))
    text, none = F.col("text"), F.lit(None).cast("string")
    for name, batch in (("load", load), ("revisions", changes(("revise", F.upper(half)), ("revise", text))),
                        ("replacements", changes(("delete", none), ("insert", text)))):
        store.apply(name, batch, default_tokenizer())
    return store.totals()
