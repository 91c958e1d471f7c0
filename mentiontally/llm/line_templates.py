"""Drop boilerplate lines: those whose template recurs across documents.

Lines are parsed into a tree of fixed depth, as log parsers do: first by
their number of tokens, then by their leading tokens. Tokens with a digit are
variable fields from the start. Inside a leaf, positions where the lines
differ become variable too, if the lines agree on most of the others. All
work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.llm.storage import documents, stored

#: Leading tokens that lead to a leaf of the tree.
DEPTH = 3
VARIABLE = "<*>"
#: Lines with so many fixed tokens do not coincide: two documents are enough.
LONG = 10
#: A short line recurs if it is in more documents than this, and in so many times more than chance explains.
SHORT_DOCUMENTS, SHORT_EXCESS = 20, 10


def _line_template(line: Column) -> Column:
    """The line with every token that holds a digit made variable."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, "[^ ]*[0-9][^ ]*", VARIABLE)).otherwise(line)


def _tokens(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _template_lines(docs: DataFrame, min_documents: int, min_tokens: int) -> DataFrame:
    """``doc_id, key, leaf, needed, short, template`` of every line that is not empty.

    ``needed`` is the number of documents from which on the line recurs.
    ``short`` is the template of a line of fewer than ``min_tokens`` tokens, else null.
    """
    template = F.col("template")
    fixed = F.col("tokens") - (F.octet_length(template) - F.octet_length(F.replace(template, F.lit(VARIABLE), F.lit("")))) / len(VARIABLE)
    return (docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).filter("line != ''")
            .select("doc_id", _tokens(F.col("line")).alias("tokens"), _line_template(F.col("line")).alias("template"))
            .select("doc_id", F.xxhash64("template").alias("key"),
                    F.xxhash64("tokens", F.substring_index("template", " ", DEPTH)).alias("leaf"),
                    F.when(fixed >= LONG, min(2, min_documents)).otherwise(min_documents).alias("needed"),
                    F.when(F.col("tokens") < min_tokens, template).alias("short"), "template"))


def _plain_words(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.lower(F.regexp_replace(t, r"\p{P}+", "")))


def _short_recurring(docs: DataFrame, lines: DataFrame, min_documents: int, min_tokens: int) -> DataFrame:
    """``key, first_id`` of short lines in far more documents than chance explains.

    By chance, a line holds each of its words as often as the first words of
    longer lines do.
    """
    tokens = F.split("short", " ")
    short = lines.filter("short is not null").withColumn("size", F.size(tokens))
    often = stored(short.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"),
                                            F.any_value("short").alias("short"), F.any_value("size").alias("size"))
                   .filter(F.col("n") > max(SHORT_DOCUMENTS, min_documents - 1)), "line-templates")
    places = often.select("key", F.posexplode(_plain_words(tokens)).alias("place", "word"))
    words = (_template_lines(docs, min_documents, min_tokens).filter("short is null")
             .select(F.explode(_plain_words(F.split(F.substring_index("template", " ", DEPTH), " "))).alias("word"))
             .groupBy("word").agg(F.count("*").alias("c")))
    words = stored(words, "line-templates")
    total = words.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0] + 1
    chance = (places.join(words, "word", "left").groupBy("key")
              .agg(F.exp(F.sum(F.log((F.coalesce("c", F.lit(0)) + 1) / total))).alias("chance")))
    sizes = short.groupBy("size").agg(F.count("*").alias("lines"))
    return (often.join(chance, "key").join(sizes, "size")
            .filter(F.col("n") > SHORT_EXCESS * F.col("chance") * F.col("lines")).select("key", "first_id"))


def _generalised(docs: DataFrame, lines: DataFrame, known: DataFrame, min_documents: int, min_tokens: int,
                 similarity: float) -> DataFrame:
    """``key, first_id`` of templates that recur only once further positions are variable.

    In a leaf with enough documents, each position is held by its most
    common token. A line belongs to the leaf's template if it agrees with
    that in a share ``similarity`` of its positions.
    """
    open_lines = lines.filter("short is null").join(known, "key", "left_anti")
    leaves = (open_lines.groupBy("leaf").agg(F.count_distinct("doc_id").alias("n"), F.min("key").alias("a"),
                                             F.max("key").alias("b"), F.min("needed").alias("needed"))
              .filter((F.col("n") >= F.col("needed")) & (F.col("a") != F.col("b"))).select("leaf"))
    texts = (_template_lines(docs, min_documents, min_tokens).join(leaves, "leaf", "left_semi").join(known, "key", "left_anti")
             .groupBy("leaf", "key").agg(F.any_value("template").alias("template")))
    tokens = stored(texts.select("leaf", "key", F.posexplode(F.split("template", " ")).alias("place", "token")),
                    "line-templates")
    common = (tokens.groupBy("leaf", "place", "token").agg(F.count("*").alias("n")).groupBy("leaf", "place")
              .agg(F.max_by("token", F.struct("n", "token")).alias("common"), F.max("n").alias("n")))
    members = (tokens.join(common, ["leaf", "place"]).groupBy("leaf", "key")
               .agg(F.avg(((F.col("token") == F.col("common")) & (F.col("n") > 1)).cast("int")).alias("agreed"))
               .filter(F.col("agreed") >= similarity).select("leaf", "key"))
    recurring = (members.join(lines.select("key", "doc_id", "needed"), "key").groupBy("leaf")
                 .agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first_id"), F.max("needed").alias("needed"))
                 .filter("n >= needed"))
    return members.join(recurring, "leaf").select("key", "first_id")


def without_recurring_lines(docs: DataFrame, min_documents: int = 3, min_tokens: int = 3,
                            similarity: float = 0.8) -> DataFrame:
    """Drop from ``text`` the lines whose template stands in ``min_documents`` documents or more.

    The document with the smallest id keeps them, so no text is lost
    altogether and a copied document survives once. Long lines recur from two
    documents on. Short lines of prose coincide, so lines of fewer than ``min_tokens`` tokens
    are dropped only if they stand in far more documents than chance explains. All rows and columns of ``docs`` are returned, with the column
    ``n_dropped`` added (replaced, if there is one). Rows with a null id or a
    null text stay as they are and count for nothing.
    """
    named = docs.filter("doc_id is not null and text is not null")
    lines = stored(_template_lines(named, min_documents, min_tokens).drop("template").distinct(),
                   "line-templates")
    exact = stored(lines.filter("short is null").groupBy("key", "needed")
                   .agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
                   .filter("n >= needed").select("key", "first_id"), "line-templates")
    recurring = exact.unionByName(
        _generalised(named, lines, exact.select("key"), min_documents, min_tokens, similarity)).unionByName(
        _short_recurring(named, lines, min_documents, min_tokens))
    # Longer than every column of the documents, so no name can clash.
    dropped, left = (name + "_" * max(map(len, docs.columns)) for name in ("dropped", "left"))
    drops = (lines.join(recurring, "key").filter("doc_id != first_id")
             .groupBy("doc_id").agg(F.collect_set("key").alias(dropped)))
    parts, some = F.split("text", "\n"), F.col(dropped).isNotNull()
    stay = F.filter(parts, lambda line: ~F.array_contains(dropped, F.xxhash64(_line_template(line))))
    return (docs.drop("n_dropped").join(drops, "doc_id", "left").withColumn(left, F.when(some, stay))
            .withColumn("n_dropped", F.when(some, F.size(parts) - F.size(left)).otherwise(0))
            .withColumn("text", F.when(some, F.array_join(left, "\n")).otherwise(F.col("text")))
            .select(*[c for c in docs.columns if c != "n_dropped"], "n_dropped"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return without_recurring_lines(documents(spark, tables_dir)).select("doc_id", "n_dropped", "text")
