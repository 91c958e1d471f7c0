"""Token-per-line labelled files, landed one physical line per row.

A line is ``token<TAB>label``. After dropping one trailing CR, a line that is
empty or only white space ends a sequence (several in a row end one). Other
lines are split on runs of tabs or spaces: exactly two fields give the token
and label, anything else is malformed, set aside, and does not end the
sequence. A sequence is a maximal run of non-break lines of one file holding
at least one well-formed line; its id is the line_id of its first line and
``pos`` numbers its well-formed lines from 0.

Sequence boundaries and positions are running values along each file. They
are computed with bucketed running aggregates, so a bulk file holding a
large share of all lines is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiontally.operators.running import exclusive_running_many

LINES_PER_BUCKET = 100_000


def _parsed(lines: DataFrame) -> DataFrame:
    body = F.regexp_replace("line", r"\r\z", "")
    fields = F.split(F.regexp_replace(body, r"^[ \t]+|[ \t]+\z", ""), r"[ \t]+")
    is_break = body.rlike(r"\A\s*\z")
    return (lines
            .withColumn("is_break", is_break)
            .withColumn("fields", F.when(~is_break, fields))
            .withColumn("n_fields", F.when(~is_break, F.size("fields")))
            .withColumn("well_formed", F.coalesce(F.col("n_fields") == 2, F.lit(False))))


def corpus_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither a break nor well formed, with their field count."""
    return (_parsed(lines)
            .where(~F.col("is_break") & ~F.col("well_formed"))
            .select("line_id", "file_name", "line_no", "line", F.col("n_fields").cast("int")))


def labelled_corpus_scan(lines: DataFrame, bucket_width: int = LINES_PER_BUCKET) -> DataFrame:
    """(seq_id, pos, token, label, file_name), one row per well-formed line."""
    parsed = _parsed(lines.select("line_id", "file_name", "line_no", "line"))
    # Per line: the last break line before it, and the well-formed lines before it.
    with_count = exclusive_running_many(
        parsed, ["file_name"], "line_no",
        [(F.when(F.col("is_break"), F.col("line_no")), "max", "last_break"),
         (F.col("well_formed").cast("long"), "sum", "wf_before")], bucket_width)
    # A run is keyed by the break line before it (0 when none: line_no is 1-based).
    body = (with_count.where(~F.col("is_break"))
            .withColumn("run", F.coalesce("last_break", F.lit(0)))
            .withColumn("wf_before", F.coalesce("wf_before", F.lit(0))))
    firsts = (body.groupBy("file_name", "run")
              .agg(F.min_by("line_id", "line_no").alias("seq_id"),
                   F.min_by("wf_before", "line_no").alias("wf_at_start")))
    tokens = body.where("well_formed").join(firsts, ["file_name", "run"])
    return tokens.select(
        "seq_id",
        (F.col("wf_before") - F.col("wf_at_start")).cast("int").alias("pos"),
        F.element_at("fields", 1).alias("token"),
        F.element_at("fields", 2).alias("label"),
        "file_name")
