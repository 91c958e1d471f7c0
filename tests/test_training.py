"""The trained tagger: held-out quality, saved model round trip, feature agreement."""

import random

import pytest
from pyspark.sql import functions as F

from mentiontally.operators import trained as TR
from mentiontally.plans import training as TP
from mentiontally.operators.tokens import TAGGER_PATTERN, token_places, token_strings, word_tokens
from mentiontally.sources.tables import read_table


@pytest.fixture(scope="module")
def model_and_predictions(spark, tables_dir):
    import uuid

    path = f"{spark.sparkContext.getCheckpointDir()}/model-{uuid.uuid4().hex}"
    model = TP.fit_and_save(spark, tables_dir, path)
    pred = TP.predict_held_out(spark, tables_dir, model).persist()
    return model, pred, path


def test_held_out_quality(spark, tables_dir, model_and_predictions):
    _, pred, _ = model_and_predictions
    r = pred.agg(
        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc"),
        F.sum(((F.col("label") != "O") & (F.col("label") == F.col("predicted"))).cast("int")).alias("hit"),
        F.sum((F.col("label") != "O").cast("int")).alias("gold"),
        F.sum((F.col("predicted") != "O").cast("int")).alias("pred"),
        F.sum(((F.col("predicted") != "O") & (F.col("label") == F.col("predicted"))).cast("int")).alias("ok"),
    ).first()
    assert r["acc"] >= 0.95
    assert r["hit"] / r["gold"] >= 0.80
    assert r["ok"] / max(r["pred"], 1) >= 0.80
    seen = TP.corpus_split(spark, tables_dir, "train").select("token").distinct()
    unseen = pred.where(F.col("label") != "O").join(seen, "token", "left_anti")
    u = unseen.agg(F.count(F.lit(1)).alias("n"),
                   F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc")).first()
    if u["n"] >= 20:
        assert u["acc"] >= 0.50


def test_saved_model_reloads_and_tags_the_same(spark, tables_dir, model_and_predictions):
    _, pred, path = model_and_predictions
    again = TP.predict_held_out(spark, tables_dir, TR.TaggerModel.load(spark, path))
    a = {(r["seq_id"], r["pos"]): r["predicted"] for r in pred.collect()}
    b = {(r["seq_id"], r["pos"]): r["predicted"] for r in again.collect()}
    assert a == b


def test_features_agree_between_training_and_tagging(spark, tables_dir):
    """A held-out sequence tagged as message text gets the features it has as corpus tokens."""
    from mentiontally.operators.tokens import TAGGER_PATTERN, token_table

    held = TP.corpus_split(spark, tables_dir, "test")
    spell, lex = read_table(spark, tables_dir, "spellings"), read_table(spark, tables_dir, "word_clusters")
    corpus_feats = TR.sequence_features(held, spell, lex)
    texts = (held.groupBy("seq_id").agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("t"))
             .select(F.col("seq_id").alias("msg_id"),
                     F.array_join(F.transform("t", lambda x: x["token"]), " ").alias("text")))
    toks = token_table(texts, pattern=TAGGER_PATTERN).withColumnRenamed("msg_id", "seq_id")
    same_split = (toks.groupBy("seq_id").agg(F.count(F.lit(1)).alias("n"))
                  .join(held.groupBy("seq_id").agg(F.count(F.lit(1)).alias("n")), ["seq_id", "n"]))
    message_feats = TR.sequence_features(toks.join(same_split.select("seq_id"), "seq_id"), spell, lex)
    a = {(r["seq_id"], r["pos"]): sorted(r["features"])
         for r in corpus_feats.join(same_split.select("seq_id"), "seq_id").collect()}
    b = {(r["seq_id"], r["pos"]): sorted(r["features"]) for r in message_feats.collect()}
    assert a and a == b


def test_label_runs_and_scores(spark):
    rows = [(1, 0, "LOCATION", "LOCATION"), (1, 1, "LOCATION", "LOCATION"), (1, 2, "O", "PERSON"),
            (1, 3, "PERSON", "PERSON"), (2, 0, "ORGANIZATION", "O")]
    df = spark.createDataFrame(rows, "seq_id long, pos int, label string, predicted string")
    gold = TR.spans_from_labels(df, "label")
    pred = TR.spans_from_labels(df, "predicted")
    got = {r["label"]: r for r in TR.score_spans(gold, pred).collect()}
    assert (got["LOCATION"]["gold"], got["LOCATION"]["correct"], got["LOCATION"]["f1"]) == (1, 1, 1.0)
    assert (got["PERSON"]["gold"], got["PERSON"]["predicted"], got["PERSON"]["correct"]) == (1, 1, 0)
    assert got["ORGANIZATION"]["precision"] is None and got["ORGANIZATION"]["recall"] == 0.0


def test_python_features_equal_spark_features(spark, tables_dir):
    """Row-local features (used to tag messages) equal the Spark features (used to train)."""
    held = TP.corpus_split(spark, tables_dir, "test")
    spell, lex = read_table(spark, tables_dir, "spellings"), read_table(spark, tables_dir, "word_clusters")
    spark_feats = {(r["seq_id"], r["pos"]): sorted(r["features"])
                   for r in TR.sequence_features(held, spell, lex).collect()}
    from mentiontally.operators import features as X

    spell_map = {r["variant"]: r["word"] for r in X.spelling_map(spell).collect()}
    clusters = {r["word"]: r["cluster"] for r in X.word_clusters(lex).collect()}
    seqs = {}
    for r in held.collect():
        seqs.setdefault(r["seq_id"], {})[r["pos"]] = r["token"]
    py_feats = {}
    for sid, toks in seqs.items():
        words = [toks[i] for i in range(len(toks))]
        for pos, f in enumerate(TR.token_feature_lists(words, spell_map, clusters)):
            py_feats[(sid, pos)] = sorted(f)
    assert py_feats and py_feats == spark_feats


def test_row_local_tagging_finds_held_out_spans(spark, tables_dir, model_and_predictions):
    """Tagging the held-out sentences as texts gives the spans decoded from the table path."""
    from mentiontally.operators.tokens import TAGGER_PATTERN, word_tokens

    model, pred, _ = model_and_predictions
    held = TP.corpus_split(spark, tables_dir, "test")
    texts = (held.groupBy("seq_id").agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("t"))
             .select(F.col("seq_id").alias("msg_id"),
                     F.array_join(F.transform("t", lambda x: x["token"]), " ").alias("text")))
    tagged = TR.tag_texts_with_model(texts, model, read_table(spark, tables_dir, "spellings"),
                                     read_table(spark, tables_dir, "word_clusters")).collect()
    labels = {}
    for r in pred.collect():
        labels.setdefault(r["seq_id"], {})[r["pos"]] = r["predicted"]
    agree = total = 0
    for r in tagged:
        seq = labels[r["msg_id"]]
        runs = TR.label_runs([seq[i] for i in range(len(seq))])
        words = r["text"].split(" ")
        if len(words) != len(seq) or any(word_tokens(w, TAGGER_PATTERN) != [(w, 0, len(w))] for w in words):
            continue
        starts = [sum(len(w) + 1 for w in words[:i]) for i in range(len(words))]
        expected = [(lab, starts[a], starts[b] + len(words[b])) for lab, a, b in runs]
        got = [(s["label"], s["span_begin"], s["span_end"]) for s in r["spans"]]
        total += 1
        agree += expected == got
    assert total > 0 and agree == total


def test_training_rows_keep_neighbours_with_other_labels(spark, tables_dir):
    """Made-up tokens; the middle one has a label that is not learned but still shapes its neighbours' features."""
    tokens = spark.createDataFrame([(1, 0, "Mr", "O"), (1, 1, "X", "TITLE"), (1, 2, "Harlow", "PERSON")],
                                   "seq_id long, pos int, token string, label string")
    spell, lex = read_table(spark, tables_dir, "spellings"), read_table(spark, tables_dir, "word_clusters")
    found = {r["label"]: r["features"] for r in TR.training_rows(tokens, spell, lex).collect()}
    assert set(found) == {"O", "PERSON"}
    assert {"NW=X", "PL=START"} <= set(found["O"]) and {"PW=X", "PL=TITLE"} <= set(found["PERSON"])


def test_decoding_in_pieces_equals_decoding_whole_texts(spark, tables_dir):
    """The model's labels for a sequence are those that tagging its tokens in one row gives."""
    held = TP.corpus_split(spark, tables_dir, "test").persist()
    spell, lex = read_table(spark, tables_dir, "spellings"), read_table(spark, tables_dir, "word_clusters")
    model = TR.TaggerModel(read_table(spark, tables_dir, "model_weights").where("not isnan(weight)").groupBy("feature", "label").agg({"weight": "max"})
                           .toDF("feature", "label", "weight"))
    decoder = TR.Decoder(TR._weights_for_broadcast(model, 1_000_000))
    spellings = {r["variant"]: r["word"] for r in TR.X.spelling_map(spell).collect()}
    clusters = {r["word"]: r["cluster"] for r in TR.X.word_clusters(lex).collect()}
    sequences = {}
    for r in held.orderBy("pos").collect():
        sequences.setdefault(r["seq_id"], []).append(r["token"])
    expected = {(i, pos): label for i, words in sequences.items()
                for pos, label in enumerate(decoder.viterbi(TR.token_feature_lists(words, spellings, clusters)))}
    found = {(r["seq_id"], r["pos"]): r["predicted"] for r in TR.decode(held, model, spell, lex).collect()}
    assert found == expected and len(set(found.values())) > 1


@pytest.mark.parametrize("long_text, most_words", [(2_000, 200_000), (10, 5)])
def test_weights_per_word_equal_plain_features(monkeypatch, long_text, most_words):
    """Made-up words and random weights; texts of no, one and many tokens, with repeats and spelling variants."""
    rng = random.Random(5)
    words = ["Harlow", "harlow", "grey", "gray", "of", ".", "1984", "Éa", "N.", "Tarnby"]
    texts = [rng.choices(words, k=rng.choice([0, 1, 2, 3, 7, 40])) for _ in range(300)]
    spellings, clusters = {"grey": "gray"}, {"of": 3, "grey": 4}
    features = {f for t in texts for one in TR.token_feature_lists(t, spellings, clusters) for f in one}
    names = sorted(features)[::2] + ["REC", "BIAS", *(f"PL={p}" for p in (TR.START, *TR.LABELS))]
    decoder = TR.Decoder({f: [rng.gauss(0, 1) for _ in TR.LABELS] for f in names})
    monkeypatch.setattr(TR, "LONG_TEXT", long_text)
    monkeypatch.setattr(TR.WordWeights, "MOST_WORDS", most_words)
    monkeypatch.setattr(TR.WordWeights, "TOKENS_AT_ONCE", 100)
    expected = [decoder.viterbi(TR.token_feature_lists(t, spellings, clusters)) for t in texts]
    assert list(TR.WordWeights(decoder, spellings, clusters).labels(iter(texts))) == expected
    assert len({label for t in expected for label in t}) == len(TR.LABELS)


def test_runs_of_many_texts_equal_those_of_each(monkeypatch):
    """Made-up words and random weights; runs may touch the edges of texts and of pieces."""
    rng = random.Random(7)
    texts = [rng.choices(["Harlow", "of", "N.", "Tarnby"], k=k) for k in (0, 1, 90, 0, 3, 200, 64)]
    features = {f for t in texts for one in TR.token_feature_lists(t, {}, {}) for f in one} | {f"PL={p}" for p in (TR.START, *TR.LABELS)}
    decoder = TR.Decoder({f: [rng.gauss(0, 1) for _ in TR.LABELS] for f in sorted(features)})
    expected = [TR.label_runs(decoder.viterbi(TR.token_feature_lists(t, {}, {}))) for t in texts]
    assert list(TR.WordWeights(decoder, {}, {}).runs(iter(texts))) == expected and sum(map(len, expected)) > 20


def test_places_of_tokens_equal_those_of_the_full_search():
    text = "　Æa 12, x\x1c\x85\U0001f600é   'y'\r\n​z "
    tokens = word_tokens(text, TAGGER_PATTERN)
    strings = token_strings(text, TAGGER_PATTERN)
    assert strings == [t for t, _, _ in tokens]
    assert token_places(text, strings, [*range(len(tokens))]) == [(begin, end) for _, begin, end in tokens]
    assert token_places("", [], []) == []
