"""Batch jobs over the landed topic, one function per named query.

Each function takes a session and the folder holding the input tables
(``<name>.parquet``) and returns a DataFrame. Functions whose job is to
produce a table (the counts table, the clean text table, the spans table)
write it under the run folder first and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.functions.formats import keyed_messages
from mentiontally.operators import candidates as N
from mentiontally.operators import counts as C
from mentiontally.operators import ingest_stats as I
from mentiontally.operators import lookups as L
from mentiontally.operators import mentions as M
from mentiontally.operators import misses as X
from mentiontally.operators.gazetteer import (gazetteer_terms as usable_terms, load_terms_from_table,
                                              validate_gazetteer as gazetteer_problems)
from mentiontally.operators.tagging import spread_for_tagging
from mentiontally.operators.tokens import token_table as split_tokens
from mentiontally.session import new_run_dir
from mentiontally.sources import messages as S
from mentiontally.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def _tagged(spark: SparkSession, tables_dir: str, keep=("feed", "record_ts"), fail_when=None) -> DataFrame:
    terms = load_terms_from_table(spark, tables_dir)
    return M.tagged_messages(_messages(spark, tables_dir), terms, keep, fail_when)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet (replacing what is there) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# -- term list ---------------------------------------------------------------

def gazetteer_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable (term, label) pairs every tagger uses."""
    return usable_terms(read_table(spark, tables_dir, "gazetteer"))


def validate_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer rows the term list cannot use, with why."""
    return gazetteer_problems(read_table(spark, tables_dir, "gazetteer"))


# -- landing the topic -------------------------------------------------------

def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_id, text) per delivered row, bodies decoded as repaired UTF-8."""
    return S.decode_messages(_messages(spark, tables_dir))


def non_empty_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows whose decoded text is neither null nor empty."""
    return S.non_empty_text(S.decode_messages(_messages(spark, tables_dir)))


def distinct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per msg_id: replayed deliveries collapsed."""
    return S.distinct_messages(_messages(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with a null or empty body, with the reason."""
    return S.message_rejects(_messages(spark, tables_dir))


def ingest_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the topic as a clean text table plus a quarantine table.

    Writes ``<out_dir>/messages_clean`` and ``<out_dir>/messages_quarantine``
    with overwrite, so a rerun gives the same tables. Returns the clean table.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest_messages")
    raw = _messages(spark, tables_dir)
    write_table(S.message_rejects(raw), f"{out_dir}/messages_quarantine")
    return write_table(S.clean_messages(raw), f"{out_dir}/messages_clean")


# -- tagging -----------------------------------------------------------------

def entity_spans(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every message and write the spans table (msg_id, label, span_begin, span_end, mention).

    The term list is loaded and checked first: a missing or unusable list
    fails before any message is read.
    """
    out_dir = out_dir or new_run_dir(spark, "entity_spans")
    return write_table(M.entity_spans(_tagged(spark, tables_dir, keep=())), f"{out_dir}/spans")


def span_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, the exact slices and labels of its spans, in text order."""
    terms = load_terms_from_table(spark, tables_dir)
    return M.span_text_lists(_messages(spark, tables_dir), terms)


def term_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names in the messages that the term list lacks, with their mentions and requests."""
    texts = M.tag_texts(M.message_texts(_messages(spark, tables_dir)), load_terms_from_table(spark, tables_dir))
    return N.term_candidates(N.message_names(texts), read_table(spark, tables_dir, "lookups"))


def filter_entity_class(spark: SparkSession, tables_dir: str, label: str = "ORGANIZATION") -> DataFrame:
    """Spans of one class, chosen after tagging all classes."""
    return M.filter_entity_class(_tagged(spark, tables_dir, keep=()), label)


def extract_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, its LOCATION strings in text order, repeats kept (empty list when none)."""
    return M.extract_class(_tagged(spark, tables_dir, keep=()), "LOCATION", "locations")


def extract_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, its PERSON strings in text order, repeats kept (empty list when none)."""
    return M.extract_class(_tagged(spark, tables_dir, keep=()), "PERSON", "persons")


def extract_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, its ORGANIZATION strings in text order, repeats kept (empty list when none)."""
    return M.extract_class(_tagged(spark, tables_dir, keep=()), "ORGANIZATION", "organizations")


def location_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (place, 1) row per LOCATION mention."""
    return M.location_mentions(_tagged(spark, tables_dir, keep=()))


def skip_failed_records(spark: SparkSession, tables_dir: str, fail_when=None) -> DataFrame:
    """Tag record by record; a record whose tagging raises is kept as a reject.

    One row per distinct message: ``n_spans`` for the tagged ones, null and
    the error text for the refused ones. ``fail_when`` (a predicate on the
    text) can make the tagger refuse records on purpose.
    """
    tagged = _tagged(spark, tables_dir, keep=(), fail_when=fail_when)
    return tagged.select("msg_id", F.when(F.col("spans").isNotNull(), F.size("spans")).alias("n_spans"),
                         F.col("tag_error").alias("error"))


# -- counts ------------------------------------------------------------------

def location_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill: LOCATION mentions per exact place over the whole topic, written as a table."""
    out_dir = out_dir or new_run_dir(spark, "location_counts")
    return write_table(C.location_counts(_tagged(spark, tables_dir, keep=())), f"{out_dir}/counts")


def location_counts_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location counts as a lazy DataFrame (no table written)."""
    return C.location_counts(_tagged(spark, tables_dir, keep=()))


def entity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per class and exact text, over spans of every class."""
    return C.entity_counts(_tagged(spark, tables_dir, keep=()))


def entity_counts_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per producer feed, class and exact text; a null feed is its own group."""
    return C.entity_counts(_tagged(spark, tables_dir, keep=("feed",)), by=("feed",))


def keyed_count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location counts as keyed messages with a JSON body {place, count}."""
    return keyed_messages(location_counts_frame(spark, tables_dir))


def legacy_count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location counts in the original producer's message text, byte for byte."""
    return keyed_messages(location_counts_frame(spark, tables_dir), legacy=True)


def top_places(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most mentioned places, ranked, ties by place in code point order."""
    return C.top_places(location_counts_frame(spark, tables_dir), k)


def unmentioned_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOCATION terms of the term list that no message mentions."""
    terms = usable_terms(read_table(spark, tables_dir, "gazetteer"))
    return C.unmentioned_terms(terms, location_counts_frame(spark, tables_dir))


def daily_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOCATION mentions per place and UTC day of the record time."""
    return C.daily_location_counts(_tagged(spark, tables_dir, keep=("record_ts",)))


def trending_places(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each day, the k places that rose most above their level of the week before."""
    return C.trending_places(daily_location_counts(spark, tables_dir), k)


def sum_count_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-batched deltas of the location counts, regrouped into totals."""
    deltas = (C.daily_location_counts(_tagged(spark, tables_dir, keep=("record_ts",)))
              .withColumnRenamed("record_date", "batch"))
    return C.sum_count_deltas(deltas)


def hourly_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOCATION mentions per place in one-hour windows of record time, late records included."""
    return C.hourly_location_counts(_tagged(spark, tables_dir, keep=("record_ts",)))


def place_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place: messages, mentions, distinct feeds, first and last record time."""
    return C.place_activity(_tagged(spark, tables_dir))


def cooccurring_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per unordered pair of distinct places mentioned together."""
    return C.cooccurring_places(_tagged(spark, tables_dir, keep=()))


def approx_distinct_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct places per feed (HyperLogLog++)."""
    return C.approx_distinct_places(_tagged(spark, tables_dir, keep=("feed",)))


def approx_heavy_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places holding at least one percent of all LOCATION mentions."""
    return C.heavy_places(location_counts_frame(spark, tables_dir))


def approx_mention_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9 and 0.99 of LOCATION mentions per message."""
    return C.mention_quantiles(_tagged(spark, tables_dir, keep=()))


# -- lookups -----------------------------------------------------------------

def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = load_terms_from_table(spark, tables_dir)
    totals = C.location_counts(M.tagged_messages(_messages(spark, tables_dir), terms, keep=()))
    totals = totals.withColumnRenamed("occurrences", "total")
    return L.lookup_totals(read_table(spark, tables_dir, "lookups"), totals, max_places=terms.n_terms)


def lookup_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the total of the place it names, null on a miss."""
    return _replies(spark, tables_dir).select("request_id", "args", "individual_count")


def lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that found no total, grouped by the exact key asked."""
    return L.lookup_misses(_replies(spark, tables_dir))


def explain_lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each missed key with how the messages use it and the counted place that was probably meant.

    Texts are tagged and searched in one pass. Totals and uses both come from what it wrote.
    """
    terms, requests = load_terms_from_table(spark, tables_dir), read_table(spark, tables_dir, "lookups")
    tagged = M.tag_texts(M.message_texts(_messages(spark, tables_dir)), terms)
    found = write_table(X.with_key_uses(tagged, requests.select("args").distinct()), new_run_dir(spark, "key-uses"))
    totals = C.location_counts(found)
    replies = L.lookup_totals(requests, totals.withColumnRenamed("occurrences", "total"), max_places=terms.n_terms)
    return X.explained_misses(L.lookup_misses(replies), found, totals)


def client_lookup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: requests, hits, distinct keys asked, first and last request time."""
    return L.client_lookup_stats(_replies(spark, tables_dir))


def lookup_totals_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request answered with the mentions stamped no later than it."""
    mentions = M.location_mentions(_tagged(spark, tables_dir, keep=("record_ts",)), ("record_ts",))
    return L.lookup_totals_as_of(read_table(spark, tables_dir, "lookups"), mentions)


# -- tokens and delivery -----------------------------------------------------

def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of every distinct message, with code point offsets."""
    return split_tokens(spread_for_tagging(M.message_texts(S.without_repeats(_messages(spark, tables_dir)))))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stamped more than an hour before the latest earlier record of their partition."""
    return I.late_messages(_messages(spark, tables_dir))


def feed_ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: delivered rows, messages, replays, rejects, invalid bodies and spans found."""
    return I.feed_ingest_stats(_messages(spark, tables_dir), _tagged(spark, tables_dir, keep=()))


# -- reference SQL (DuckDB, over views named after the tables) ----------------

# Usable terms: valid rows (letter or digit at both ends, one of the three
# labels), terms whose valid rows agree on one label.
USABLE_TERMS_SQL = r"""
WITH valid AS (
  SELECT term, label FROM gazetteer
  WHERE term IS NOT NULL AND term <> ''
    AND regexp_matches(term, '(?s)^[\p{L}\p{N}](.*[\p{L}\p{N}])?$')
    AND label IN ('PERSON', 'LOCATION', 'ORGANIZATION'))
SELECT term, min(label) AS label FROM valid GROUP BY term HAVING count(DISTINCT label) = 1
"""

# Gazetteer rows the term list cannot use, with the first reason that applies.
UNUSABLE_TERM_ROWS_SQL = r"""
WITH checked AS (
  SELECT term_id, term, label,
    CASE WHEN term IS NULL THEN 'null_term'
         WHEN term = '' THEN 'empty_term'
         WHEN NOT regexp_matches(term, '(?s)^[\p{L}\p{N}](.*[\p{L}\p{N}])?$') THEN 'edge_not_alnum'
         WHEN label IS NULL OR label NOT IN ('PERSON', 'LOCATION', 'ORGANIZATION') THEN 'bad_label'
    END AS reason
  FROM gazetteer),
conflicts AS (
  SELECT term FROM checked WHERE reason IS NULL GROUP BY term HAVING count(DISTINCT label) > 1)
SELECT term_id, term, label,
  coalesce(reason, CASE WHEN term IN (SELECT term FROM conflicts) THEN 'label_conflict' END) AS reason
FROM checked
WHERE reason IS NOT NULL OR term IN (SELECT term FROM conflicts)
"""

# Replayed deliveries collapsed.
DISTINCT_MESSAGES_SQL = "SELECT DISTINCT * FROM messages"

# Messages with a null or zero-length body.
REJECTED_MESSAGES_SQL = """
SELECT DISTINCT msg_id, topic_partition, topic_offset,
  CASE WHEN value IS NULL THEN 'null_value' ELSE 'empty_value' END AS reason
FROM messages WHERE value IS NULL OR octet_length(value) = 0
"""

# Records stamped more than an hour before the latest earlier record of their partition.
LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT msg_id, topic_partition, topic_offset, record_ts FROM messages),
p AS (
  SELECT *, max(record_ts) OVER (PARTITION BY topic_partition ORDER BY topic_offset
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM m)
SELECT msg_id, topic_partition, topic_offset, record_ts, prior_max_ts,
  CAST(floor((epoch_us(prior_max_ts) - epoch_us(record_ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM p WHERE epoch_us(prior_max_ts) - epoch_us(record_ts) > 3600000000
"""
