"""Bucketed running values against plain Python, with many small buckets."""

import random


from mentiontally.operators.running import exclusive_running_many


def test_running_values_cross_bucket_edges(spark):
    rng = random.Random(3)
    # Made-up rows: three partitions, gaps in the order column, nulls in the value.
    rows = []
    for part in ("a", "b", "c"):
        for order in sorted(rng.sample(range(60), 25)):
            rows.append((part, order, rng.choice([None, rng.randint(-5, 20)])))
    df = spark.createDataFrame(rows, "part string, ord long, v long")
    got = exclusive_running_many(df, ["part"], "ord",
                                 [("v", "max", "run_max"), ("v", "sum", "run_sum"), ("v", "min", "run_min")],
                                 bucket_width=3).collect()
    by_key = {(r["part"], r["ord"]): r for r in got}
    assert len(by_key) == len(rows)
    for part, order, _ in rows:
        before = [v for p, o, v in rows if p == part and o < order and v is not None]
        r = by_key[(part, order)]
        assert r["run_max"] == (max(before) if before else None)
        assert r["run_sum"] == (sum(before) if before else None)
        assert r["run_min"] == (min(before) if before else None)


def test_corpus_sequences_across_buckets(spark):
    from mentiontally.sources.corpus import labelled_corpus_scan

    # Made-up file long enough to span many buckets of 4 lines.
    lines = []
    for s in range(9):
        lines += [f"w{s}x{i}\tO" for i in range(s % 4 + 1)] + [""]
    df = spark.createDataFrame([(1000 + i, "train-z.tsv", i + 1, line) for i, line in enumerate(lines)],
                               "line_id long, file_name string, line_no int, line string")
    got = sorted((r["seq_id"], r["pos"], r["token"]) for r in labelled_corpus_scan(df, bucket_width=4).collect())
    expected, line_id = [], 1000
    for s in range(9):
        n = s % 4 + 1
        expected += [(line_id, i, f"w{s}x{i}") for i in range(n)]
        line_id += n + 1
    assert got == sorted(expected)


def test_late_messages_with_small_offset_buckets(spark, odd_dir):
    from helpers import as_multiset, duckdb_query
    from mentiontally.operators.ingest_stats import late_messages
    from mentiontally.plans import batch as B
    from mentiontally.sources.tables import read_table

    got = late_messages(read_table(spark, odd_dir, "messages"), offsets_per_bucket=10).collect()
    expected = duckdb_query(odd_dir, B.LATE_MESSAGES_SQL)
    assert as_multiset(got) == as_multiset(expected) and expected
