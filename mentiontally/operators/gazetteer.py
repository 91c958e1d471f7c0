"""The term list (gazetteer): validation, usable terms and the broadcast model.

A row is valid when its term is not null, starts and ends with a Unicode
letter or digit, and its label is exactly one of the three classes. A term is
usable when all of its valid rows carry one label; exact repeats count once.
Terms compare exactly: case, inner white space and accents all count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ENTITY_LABELS = ("PERSON", "LOCATION", "ORGANIZATION")

# A term must start and end on a letter or digit so that its occurrences can
# be anchored on word edges.
_EDGE_PATTERN = r"(?s)\A[\p{L}\p{N}](.*[\p{L}\p{N}])?\z"

# Most terms and characters of one broadcast. A longer list is broadcast in
# several pieces, which the tagger searches one after the other in each text.
MAX_BROADCAST_TERMS = 2_000_000
MAX_BROADCAST_CHARS = 64 * 1024 * 1024


def _row_reason(term: Column, label: Column) -> Column:
    return (F.when(term.isNull(), F.lit("null_term"))
            .when(term == F.lit(""), F.lit("empty_term"))
            .when(~term.rlike(_EDGE_PATTERN), F.lit("edge_not_alnum"))
            .when(label.isNull() | ~label.isin(*ENTITY_LABELS), F.lit("bad_label")))


def _with_row_checks(gazetteer: DataFrame) -> DataFrame:
    """Adds ``reason`` (row-level) and ``n_labels`` (labels over valid rows of the term)."""
    checked = gazetteer.withColumn("reason", _row_reason(F.col("term"), F.col("label")))
    valid_label = F.when(F.col("reason").isNull(), F.col("label"))
    per_term = Window.partitionBy("term")
    return checked.withColumn("n_labels", F.size(F.collect_set(valid_label).over(per_term)))


def validate_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Every row the term list cannot use, with the first reason that applies.

    A term listed under two labels has all of its valid rows reported as
    ``label_conflict``. Exact repeats of a usable row are not errors.
    """
    checked = _with_row_checks(gazetteer.select("term_id", "term", "label"))
    reason = F.coalesce(F.col("reason"),
                        F.when(F.col("n_labels") > 1, F.lit("label_conflict")))
    return (checked.select("term_id", "term", "label", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def gazetteer_terms(gazetteer: DataFrame) -> DataFrame:
    """The usable (term, label) pairs, one row per term.

    Valid rows have a non-null label, so a term carries one label exactly
    when its smallest and largest labels agree: one hash aggregate.
    """
    valid = (gazetteer.select("term", "label")
             .where(_row_reason(F.col("term"), F.col("label")).isNull()))
    return (valid.groupBy("term")
            .agg(F.min("label").alias("low"), F.max("label").alias("label"))
            .where(F.col("low") == F.col("label"))
            .select("term", "label"))


@dataclass(frozen=True)
class TermList:
    """Usable terms, measured on the cluster, split into broadcastable pieces.

    ``pieces`` is 1 when the whole list fits the broadcast bounds. A larger
    list is split by a hash of the term and collected and broadcast one
    bounded piece at a time, so the driver never holds more than one piece.
    """

    terms: DataFrame
    n_terms: int
    n_chars: int
    pieces: int

    def piece(self, index: int) -> tuple[tuple[str, str], ...]:
        """The (term, label) pairs of one piece, collected for broadcast."""
        rows = self.terms
        if self.pieces > 1:
            rows = rows.where(F.pmod(F.xxhash64("term"), F.lit(self.pieces)) == index)
        return tuple((r["term"], r["label"]) for r in rows.collect())


def term_list_size(terms: DataFrame) -> tuple[int, int]:
    """(number of terms, total characters), computed on the cluster."""
    row = terms.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.length("term")), F.lit(0)).alias("chars")).first()
    return int(row["n"]), int(row["chars"])


def load_terms(spark: SparkSession, gazetteer: DataFrame,
               max_terms: int = MAX_BROADCAST_TERMS,
               max_chars: int = MAX_BROADCAST_CHARS) -> TermList:
    """Load and size-check the usable terms before any tagging starts.

    Fails when the list has no usable term, so a job never starts, runs and
    counts nothing. The size is measured on the cluster; the number of
    broadcast pieces follows from it.
    """
    terms = gazetteer_terms(gazetteer)
    n_terms, n_chars = term_list_size(terms)
    if n_terms == 0:
        raise ValueError("the term list has no usable term")
    pieces = max(-(-n_terms // max_terms), -(-n_chars // max_chars), 1)
    return TermList(terms=terms, n_terms=n_terms, n_chars=n_chars, pieces=pieces)


def load_terms_from_table(spark: SparkSession, tables_dir: str, **kwargs) -> TermList:
    """Load the term list of ``<tables_dir>/gazetteer.parquet``.

    A missing table fails here, before any query starts.
    """
    from mentiontally.sources.tables import read_table

    return load_terms(spark, read_table(spark, tables_dir, "gazetteer"), **kwargs)
