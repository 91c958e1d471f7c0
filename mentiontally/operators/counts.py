"""Mention counts and the reports built on them.

Counting groups by the exact mention text. Every aggregate here is
two-phase (partial per map task, final after the exchange), so a place that
holds a large share of all mentions is folded map-side and reaches the
shuffle once per task. The set of places is a subset of the usable terms,
so every per-place result is bounded by the size of the term list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentiontally.operators.mentions import location_mentions
from mentiontally.operators.tagging import spans_of_class


def location_counts(tagged: DataFrame) -> DataFrame:
    """(place, occurrences): LOCATION mentions per exact place text."""
    return (location_mentions(tagged).groupBy("place")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def entity_counts(tagged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(*by, label, mention, occurrences) over spans of every class."""
    spans = tagged.select(*by, F.explode("spans").alias("s"))
    return (spans.groupBy(*by, F.col("s.label").alias("label"), F.col("s.mention").alias("mention"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_location_counts(tagged: DataFrame) -> DataFrame:
    """(record_date, place, occurrences) by the UTC day of record_ts."""
    return (location_mentions(tagged, ("record_ts",))
            .groupBy(utc_date("record_ts").alias("record_date"), "place")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def trending_places(daily: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """(record_date, rank, place, occurrences, week_before, rise): each day's steepest risers.

    ``rise`` compares a day with the mean of the ``days`` before it, in whole
    numbers; days without a mention count 0. Every daily count is sent to the
    days that look back on it, so no window runs over a place's history.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("ahead")
    sent = daily.select("record_date", "place", "occurrences", ahead)
    own = F.col("ahead") == 0
    risen = (sent.groupBy(F.date_add("record_date", F.col("ahead")).alias("record_date"), "place")
             .agg(F.sum(F.when(own, F.col("occurrences"))).alias("occurrences"),
                  F.coalesce(F.sum(F.when(~own, F.col("occurrences"))), F.lit(0)).alias("week_before"))
             .withColumn("rise", days * F.col("occurrences") - F.col("week_before"))
             .where(F.col("rise") > 0))
    order = Window.partitionBy("record_date").orderBy(F.col("rise").desc(), "place")
    return (risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("record_date", "rank", "place", "occurrences", "week_before", "rise"))


def total_corrections(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """(place, old_total, new_total, correction) of every place whose (place, total) differ; an absent place has 0."""
    old, new = F.coalesce("old_total", F.lit(0)), F.coalesce("new_total", F.lit(0))
    return (stored.withColumnRenamed("total", "old_total")
            .join(recounted.withColumnRenamed("total", "new_total"), "place", "full")
            .select("place", old.alias("old_total"), new.alias("new_total"), (new - old).alias("correction"))
            .where(F.col("correction") != 0))


def sum_count_deltas(deltas: DataFrame) -> DataFrame:
    """Regroup per-batch (batch, place, occurrences) deltas into (place, total)."""
    return deltas.groupBy("place").agg(F.sum("occurrences").cast("bigint").alias("total"))


def hourly_location_counts(tagged: DataFrame, width: str = "1 hour") -> DataFrame:
    """(window_start, window_end, place, occurrences) in tumbling windows of
    record time aligned to UTC; late records count in the window they carry."""
    w = F.window("record_ts", width)
    return (location_mentions(tagged, ("record_ts",))
            .groupBy(w.alias("w"), "place").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "place", "occurrences"))


def top_places(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most mentioned places, ties by place in code point order.

    ``orderBy().limit()`` runs as a per-partition top-k merged once, so only
    k rows per partition move; the rank is numbered over those k rows.
    """
    top = counts.orderBy(F.col("occurrences").desc(), F.col("place").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("place").asc()))
    return top.select(rank.cast("int").alias("rank"), "place", "occurrences")


def place_activity(tagged: DataFrame) -> DataFrame:
    """Per place: messages mentioning it, mentions, distinct feeds, first and
    last record time. Mentions are first folded per (place, message)."""
    per_msg = (location_mentions(tagged, ("feed", "record_ts"))
               .groupBy("place", "msg_id")
               .agg(F.count(F.lit(1)).alias("n"), F.first("feed").alias("feed"),
                    F.first("record_ts").alias("record_ts")))
    return per_msg.groupBy("place").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").cast("bigint").alias("occurrences"),
        F.countDistinct("feed").alias("feeds"),
        F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"))


def cooccurring_places(tagged: DataFrame) -> DataFrame:
    """(place_a, place_b, messages) for unordered pairs of distinct places
    mentioned in one message, place_a first in code point order.

    Each place of a message's sorted distinct places is followed by the rest
    of that list, so no row ever holds all pairs of a long text.
    """
    places = F.array_sort(F.array_distinct(F.transform(
        spans_of_class("spans", "LOCATION"), lambda s: s["mention"])))
    first = (tagged.select(places.alias("p")).where(F.size("p") >= 2)
             .select("p", F.posexplode("p").alias("at", "place_a")))
    rest = F.slice("p", F.col("at") + 2, F.size("p"))
    return (first.select("place_a", F.explode(rest).alias("place_b"))
            .groupBy("place_a", "place_b").agg(F.count(F.lit(1)).alias("messages")))


def approx_distinct_places(tagged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(feed, places): HyperLogLog++ estimate of distinct places per feed.

    With ``rsd`` 0.01 the estimate is within a few percent; small counts are
    almost exact (linear counting). Sketches merge map-side, so a hot feed
    costs one sketch per task.
    """
    return (location_mentions(tagged, ("feed",))
            .groupBy("feed").agg(F.approx_count_distinct("place", rsd).alias("places")))


def heavy_places(counts: DataFrame, share: float = 0.01) -> DataFrame:
    """(place, est_occurrences) for places holding at least ``share`` of all
    LOCATION mentions.

    The per-place counts are exact and bounded by the term list, so the
    threshold is applied to exact counts (error 0). The grand total is one
    scalar, computed first and applied as a literal filter; the counts (one
    row per place) are kept so the text is tagged once.
    """
    counts = counts.persist()
    n_total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return (counts.where(F.col("occurrences") >= F.lit(share * n_total))
            .select("place", F.col("occurrences").alias("est_occurrences")))


def mention_quantiles(tagged: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                      accuracy: int = 10_000) -> DataFrame:
    """(q, value): approximate quantiles of LOCATION mentions per message.

    Every distinct message counts, those without a location as 0. The
    Greenwald-Khanna summary has rank error about 1/accuracy.
    """
    m = tagged.select(F.when(F.col("spans").isNull(), F.lit(0))
                      .otherwise(F.size(spans_of_class("spans", "LOCATION"))).alias("m"))
    pct = m.agg(F.percentile_approx("m", list(qs), accuracy).alias("v"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return (pct.select(F.arrays_zip(q_arr.alias("q"), F.col("v").alias("value")).alias("z"))
            .select(F.explode("z").alias("z"))
            .select(F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value")))


def unmentioned_terms(terms: DataFrame, counts: DataFrame) -> DataFrame:
    """LOCATION terms of the term list that are no counted place."""
    return (terms.where(F.col("label") == "LOCATION").select("term")
            .join(counts.select(F.col("place").alias("term")), "term", "left_anti"))
