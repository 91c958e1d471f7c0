"""Token feature expressions and neighbour features against plain Python."""

from pyspark.sql import functions as F
from mentiontally.functions.text import prefixes, suffixes, word_shape
from mentiontally.operators import features as X


def test_shape_and_affixes(spark):
    words = ["Tarnby", "U.S.", "1984", "éLondon", "x", "ÅB-12c", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    rows = df.select("w", word_shape("w").alias("shape"), prefixes("w").alias("p"),
                     suffixes("w").alias("s")).collect()
    shapes = {r["w"]: r["shape"] for r in rows}
    assert shapes["Tarnby"] == "Xx" and shapes["U.S."] == "X.X." and shapes["1984"] == "d"
    assert shapes["éLondon"] == "xXx" and shapes["ÅB-12c"] == "X-dx"
    for r in rows:
        n = min(6, len(r["w"]))
        assert r["p"] == [r["w"][:k] for k in range(1, n + 1)]
        assert r["s"] == [r["w"][-k:] for k in range(1, n + 1)]


def test_token_features_use_american_spelling(spark):
    tokens = spark.createDataFrame([(1, 0, "colour"), (1, 1, "Colour"), (1, 2, "dual")],
                                   "seq_id long, pos int, token string")
    # Made-up spelling rows: a repeat, and one variant with two words (ignored).
    spell = spark.createDataFrame([("colour", "color"), ("colour", "color"), ("dual", "a"), ("dual", "b")],
                                  "variant string, word string")
    got = {r["pos"]: r["norm"] for r in X.normalize_tokens(tokens, spell).collect()}
    assert got == {0: "color", 1: "Colour", 2: "dual"}
    assert X.token_features(X.normalize_tokens(tokens, spell)).where(F.col("pos") == 0) \
        .first()["prefixes"][:3] == ["c", "co", "col"]


def test_shape_and_affixes_agree_between_spark_and_python(spark):
    import random

    from mentiontally.operators.trained import _shape

    rng = random.Random(7)
    # Made-up alphabet: upper, lower and title case letters, non-ASCII digits,
    # combining marks, emoji and punctuation.
    alphabet = list("AbcXYZxyzÉéǅǆ٣3½²-'.,") + ["́", "\U0001F600", "ß", "İ"]
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9))) for _ in range(400)]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    rows = df.select("w", word_shape("w").alias("shape"), prefixes("w").alias("p"),
                     suffixes("w").alias("s")).collect()
    for r in rows:
        assert r["shape"] == _shape(r["w"]), r["w"]
        n = min(6, len(r["w"]))
        assert r["p"] == [r["w"][:k] for k in range(1, n + 1)]
        assert r["s"] == [r["w"][-k:] for k in range(1, n + 1)]


def test_labelled_corpus_rules_on_hand_built_lines(spark):
    from mentiontally.sources.corpus import corpus_line_rejects, labelled_corpus_scan

    # Made-up labelled file: CR line ends, doubled blank lines, a space instead of a
    # tab, a third column and a missing label inside a sequence.
    lines = ["Harlow\tPERSON", "left\tO", "the\tO", "United\tLOCATION\r", "States LOCATION", ".\tO",
             "", "", "Scotland\tORGANIZATION", "Bank\tORGANIZATION", "waited\tO\tNNP", "oops",
             ".\tO", "   "]
    df = spark.createDataFrame([(100 + i, "train-a.tsv", i + 1, line) for i, line in enumerate(lines)],
                               "line_id long, file_name string, line_no int, line string")
    got = sorted((r["seq_id"], r["pos"], r["token"], r["label"]) for r in labelled_corpus_scan(df).collect())
    assert got == [(100, 0, "Harlow", "PERSON"), (100, 1, "left", "O"), (100, 2, "the", "O"),
                   (100, 3, "United", "LOCATION"), (100, 4, "States", "LOCATION"), (100, 5, ".", "O"),
                   (108, 0, "Scotland", "ORGANIZATION"), (108, 1, "Bank", "ORGANIZATION"), (108, 2, ".", "O")]
    rejects = {r["line_no"]: r["n_fields"] for r in corpus_line_rejects(df).collect()}
    assert rejects == {11: 3, 12: 1}
    tokens = labelled_corpus_scan(df)
    transitions = {(r["prev_label"], r["label"]): r["transitions"]
                   for r in X.label_transitions(tokens).collect()}
    assert transitions == {("PERSON", "O"): 1, ("O", "O"): 1, ("O", "LOCATION"): 1,
                           ("LOCATION", "LOCATION"): 1, ("LOCATION", "O"): 1,
                           ("ORGANIZATION", "ORGANIZATION"): 1, ("ORGANIZATION", "O"): 1}
