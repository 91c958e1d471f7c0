"""Stored totals that follow a growing term list without tagging every message again.

Next to the totals lie the term list they were counted with and an index from words to messages.
When the list has changed, only messages with the first word of a changed term can
give other counts. Each correction is a new version of the totals; its number and the place
identify the message that tells consumers, so one that is sent again counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.operators import counts as C
from mentiontally.operators import mentions as M
from mentiontally.operators import term_index as X
from mentiontally.operators.gazetteer import gazetteer_terms, load_terms
from mentiontally.streaming import tables as TB
from mentiontally.streaming.pipelines import PipelineConfig, publish_counts

CORRECTIONS = "place string, old_total bigint, new_total bigint, correction bigint"


def _counted(messages: DataFrame, terms: DataFrame) -> DataFrame:
    """``place, total``; none for a list without terms."""
    if terms.isEmpty():
        return terms.sparkSession.createDataFrame([], "place string, total bigint")
    tagged = M.tagged_messages(messages, load_terms(terms.sparkSession, terms), keep=())
    return C.location_counts(tagged).withColumnRenamed("occurrences", "total")


def _version(spark: SparkSession, root: str, table: str, number: int) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}/batch_id={number}")


def store_totals(spark: SparkSession, messages: DataFrame, gazetteer: DataFrame, root: str) -> None:
    """Count the places of ``messages`` and store the totals under ``root`` as version 0, with list and index."""
    TB.write_batch(gazetteer_terms(gazetteer), f"{root}/terms", 0)
    TB.write_batch(X.word_index(M.message_texts(messages)), f"{root}/words", 0)
    TB.write_batch(_counted(messages, _version(spark, root, "terms", 0)), f"{root}/totals", 0)
    TB.commit_batch(spark, root, 0)


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """``place, total`` of the last complete version."""
    return _version(spark, root, "totals", TB.last_committed(spark, root)).select("place", "total")


def correct_totals(spark: SparkSession, messages: DataFrame, gazetteer: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Bring the totals under ``cfg.root`` to the present term list, tell consumers, and return what changed.

    ``messages`` are those that were counted; only the ones that may hold a changed term are read by the taggers.
    Places that fall to 0 leave the totals. Each correction is published as a count message, to the
    output topic or folder. The version is committed last: a run that was cut short is repeated
    with the same message ids, and a run without changes in the list publishes nothing and
    returns no rows.
    """
    last = TB.last_committed(spark, cfg.root)
    old = _version(spark, cfg.root, "terms", last).select("term", "label")
    TB.write_batch(gazetteer_terms(gazetteer), f"{cfg.root}/terms", last + 1)
    new = _version(spark, cfg.root, "terms", last + 1).select("term", "label")
    changed = X.changed_terms(old, new)
    if changed.isEmpty():
        return spark.createDataFrame([], CORRECTIONS)

    TB.write_batch(X.texts_that_may_hold(changed, _version(spark, cfg.root, "words", 0)), f"{cfg.root}/reread", last + 1)
    reread = messages.join(_version(spark, cfg.root, "reread", last + 1), "msg_id", "left_semi")
    moved = C.total_corrections(_counted(reread, old), _counted(reread, new)).select("place", "correction")
    before = stored_totals(spark, cfg.root)
    total = F.coalesce("total", F.lit(0))
    corrected = moved.join(before, "place", "left").select(
        "place", total.alias("old_total"), (total + F.col("correction")).alias("new_total"), "correction")
    TB.write_batch(corrected, f"{cfg.root}/corrections", last + 1)
    corrections = spark.read.schema(CORRECTIONS).parquet(f"{cfg.root}/corrections/batch_id={last + 1}")

    publish_counts(corrections.select("place", F.col("correction").alias("occurrences")), cfg, last + 1)
    changes = before.unionByName(corrections.select("place", F.col("correction").alias("total")))
    TB.write_batch(changes.groupBy("place").agg(F.sum("total").alias("total")).where("total != 0"), f"{cfg.root}/totals", last + 1)
    TB.commit_batch(spark, cfg.root, last + 1)
    return corrections
