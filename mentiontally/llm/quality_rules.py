"""Quality rules for texts, learned as an ordered list of threshold conditions.

Statistics of each text are computed by built-in functions, row by row. From texts that
people have labelled, sequential covering learns rules such as "symbols a word at least
0.31 and words a line below 9": a rule grows one condition at a time by information gain,
loses the conditions that do not hold up on texts set aside, and the next rule is learned
from what it leaves. The list becomes one Spark conditional expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiontally.llm.storage import documents, stored

#: A character of a word: anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]"


class Condition(NamedTuple):
    """``feature >= threshold`` or, if not ``at_least``, ``feature < threshold``."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:g}"


#: Conditions that must all hold.
Rule = tuple[Condition, ...]


def _let(value: Column, use) -> Column:
    """``use(value)``, evaluating ``value`` once even where ``use`` reads it for every array element."""
    return F.transform(F.array(value), use)[0]


def _words_in_repeats(words: Column, width: int = 3) -> Column:
    """How many words lie in runs of ``width`` words that the array holds twice or more, the first included.

    Runs are compared by 64-bit hashes. Sorting brings equal ones together, so the work grows
    with n log n for a text of n words.
    """
    def hashed(w):
        return F.transform(F.sequence(F.lit(0), F.size(w) - width),
                           lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(width)]).alias("h"), i.alias("at")))

    def repeated(runs):
        same = lambda run, i: F.get(runs, i)["h"] == run["h"]
        starts = F.filter(runs, lambda run, i: F.coalesce(same(run, i - 1), F.lit(False)) | F.coalesce(same(run, i + 1), F.lit(False)))
        return F.sort_array(F.transform(starts, lambda run: run["at"]))

    def covered(starts):
        first = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        return F.aggregate(starts, first, lambda done, at: F.struct(
            (done["n"] + F.least(F.lit(width), at - done["last"])).alias("n"), at.alias("last")), lambda done: done["n"])

    return F.when(F.size(words) <= width, 0).otherwise(
        _let(words, lambda w: _let(F.sort_array(hashed(w)), lambda runs: _let(repeated(runs), covered))))


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and counts over each whole ``text``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in runs of three that occur twice or more), ``n_lines`` (lines
    with a word), ``n_upper`` (upper-case letters) and ``n_marks`` (``!`` and ``?``). Words stand between ASCII
    white space. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    occurring = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return docs.select(
        *keep, F.regexp_extract_all(text, F.lit(WORD + "+"), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        occurring(r"[#*$%&|<>]").alias("n_symbols"), occurring(r"\p{Lu}").alias("n_upper"), occurring("[!?]").alias("n_marks"),
    ).select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _words_in_repeats(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_upper", "n_marks")


#: What the rules may test: shares, so that long and short texts are judged alike.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_a_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "words_a_line": ("n_words", "n_lines"),
    "upper_case": ("n_upper", "word_chars"),
    "marks_a_word": ("n_marks", "n_words"),
}


def with_features(statistics: DataFrame) -> DataFrame:
    """Add ``FEATURES``; a share of nothing is 0."""
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return statistics.withColumns({name: share(*parts) for name, parts in FEATURES.items()})


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """Information that narrowing a rule to ``bad`` and ``good`` rows wins for the bad ones."""
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good))) if bad else 0.0


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition that wins most over ``rows``, and how many good rows it lets through.

    One job counts good and bad rows between the cuts of every feature.
    """
    between = F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.size(F.filter(F.lit(values), lambda cut: cut <= F.col(name))).alias("place"))
        for name, values in cuts.items()])).alias("cell")
    counts = rows.select("bad", between).groupBy("cell").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    cells = {(r.cell.feature, r.cell.place): (r.bad, r.good) for r in counts.collect()}
    best, best_gain, left = None, 1e-9, 0
    for name, values in cuts.items():
        column = [cells.get((name, place), (0, 0)) for place in range(len(values) + 1)]
        total = [sum(c[i] for c in column) for i in (0, 1)]
        below = [0, 0]
        for place, cut in enumerate(values):
            below = [below[i] + column[place][i] for i in (0, 1)]
            for at_least, part in ((False, below), (True, [total[i] - below[i] for i in (0, 1)])):
                gain = _gain(*part, *total)
                if gain > best_gain:
                    best, best_gain, left = Condition(name, at_least, cut), gain, part[1]
    return best, left


def _holds(rule: Rule) -> Column:
    return F.lit(True) if not rule else _holds(rule[:-1]) & rule[-1].column()


def learned_rules(labelled: DataFrame, features: list[str], cuts: int = 40, max_rules: int = 12, max_conditions: int = 4,
                  precision: float = 0.95, support: int = 3) -> list[Rule]:
    """Rules that find the ``bad`` rows of ``labelled``, the first learned first.

    ``labelled`` has ``bad`` (boolean), ``grows`` (boolean: used to grow rules, else to prune
    them) and the ``features``. Candidate thresholds are ``cuts`` quantiles a feature. A rule is kept while, among the rows
    set aside that earlier rules leave, it finds at least ``support`` rows of which a share of ``precision`` is bad;
    the first rule that fails ends the list. All labelled rows are used. Only counts a feature and threshold reach the driver.
    """
    shares = [i / cuts for i in range(1, cuts)]
    quantiles = labelled.filter("bad").agg(*[F.percentile_approx(f, shares, 1000).alias(f) for f in features]).first()
    others = labelled.filter("not bad").agg(*[F.percentile_approx(f, [0.0, *shares, 1.0], 1000).alias(f) for f in features]).first()
    thresholds = {f: sorted({*(quantiles[f] or []), *(others[f] or [])}) for f in features}
    rules: list[Rule] = []
    left = labelled
    while len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions:
            condition, good = _best_condition(left.filter("grows").filter(_holds(rule)), thresholds)
            if condition is None:
                break
            rule += (condition,)
            if not good:
                break
        if not rule:
            break
        heads = [rule[:n] for n in range(1, len(rule) + 1)]
        found = left.filter("not grows").agg(*[
            F.struct(F.count_if(_holds(h) & F.col("bad")), F.count_if(_holds(h))).alias(f"head_{len(h)}") for h in heads]).first()
        worth = lambda pair: (2 * pair[0] - pair[1]) / pair[1] if pair[1] else -1.0
        length = max(range(len(heads)), key=lambda n: (worth(found[n]), -n))
        bad, all_found = found[length]
        if all_found < support or bad < precision * all_found:
            break
        rules.append(heads[length])
        left = left.filter(~_holds(heads[length]))
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1, or null: one ordered conditional expression."""
    verdict = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        verdict = F.when(_holds(rules[number - 1]), number).otherwise(verdict)
    return verdict


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text_statistics`` of each row with ``base_failed``, ``rule`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0: bad, 1: good);
    other columns are ignored. ``base_failed``: fewer than 50 words, or more than half of them in repeated runs. ``rule`` is
    the learned rule that rejects the text, else null. Texts that neither rejects are ``kept``.
    Rules are learned from what ``base_failed`` leaves.

    Null and unlabelled ids are judged but not learned from, nor are null labels; an id labelled both ways counts as bad.
    Repeated rows are each judged. Without any bad labels there are no rules. Each text is handled in one
    row, with memory for about 20 times its size.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(with_features(text_statistics(docs, "doc_id")).withColumn("base_failed", failed), "quality-rules")
    known = labels.filter("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    labelled = stored(rows.filter("not base_failed").join(known, "doc_id").select(
        "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows"), *FEATURES), "quality-rules")
    rules = learned_rules(labelled, list(FEATURES)) if not labelled.filter("bad").isEmpty() else []
    return rows.withColumn("rule", first_rule(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the learned rules keep it."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judged(documents(spark, tables_dir), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
