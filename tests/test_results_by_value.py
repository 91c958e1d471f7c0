"""Results of tagging, feature and evaluation jobs against plain Python."""

from helpers import brute_message_spans
from mentiontally.operators import trained as TR
from mentiontally.plans import batch as B
from mentiontally.plans import training as TP
from mentiontally.sources.tables import read_table


def test_persons_and_organizations(spark, odd_dir):
    spans = brute_message_spans(odd_dir)
    for job, label, column in ((B.extract_persons, "PERSON", "persons"), (B.extract_organizations, "ORGANIZATION", "organizations")):
        found = job(spark, odd_dir).collect()
        assert {r["msg_id"]: r[column] for r in found} == {i: [m for lab, _, _, m in s if lab == label] for i, s in spans.items()}
        assert len(found) == len(spans) and any(r[column] for r in found)


def test_tagging_texts_with_a_saved_model(spark, scratch):
    """Made-up weights that know two names; a name of two words is one span."""
    weights = [("BIAS", "O", 2.0), ("W=Ada", "PERSON", 9.0), ("W=Berg", "PERSON", 9.0), ("W=Tarnby", "LOCATION", 9.0), ("W=Tarnby", "PERSON", float("nan"))]
    TR.TaggerModel(spark.createDataFrame(weights, "feature string, label string, weight double")).save(scratch)
    texts = spark.createDataFrame([(1, "Ada Berg left Tarnby, and Ada came."), (2, ""), (3, None), (4, "Nobody")], "msg_id long, text string")
    none = spark.createDataFrame([], "variant string, word string"), spark.createDataFrame([], "word string, cluster int")
    found = {r["msg_id"]: [tuple(s) for s in r["spans"]]
             for r in TR.tag_texts_with_model(texts, TR.TaggerModel.load(spark, scratch), *none).collect()}
    assert found == {1: [("PERSON", 0, 8, "Ada Berg"), ("LOCATION", 14, 20, "Tarnby"), ("PERSON", 26, 29, "Ada")], 2: [], 3: [], 4: []}


def test_evaluation_of_the_saved_tagger(spark, tables_dir):
    """Counts of exact spans, from the same predictions."""
    model = TR.TaggerModel(read_table(spark, tables_dir, "model_weights"))
    sequences = {}
    for r in TP.predict_held_out(spark, tables_dir, model).orderBy("pos").collect():
        sequences.setdefault(r["seq_id"], []).append((r["label"], r["predicted"]))
    spans = [{(i, *run) for i, labels in sequences.items() for run in TR.label_runs([pair[side] for pair in labels])} for side in (0, 1)]
    rows = TP.evaluate_tagger(spark, tables_dir).collect()
    assert {r["label"] for r in rows} == {"PERSON", "LOCATION", "ORGANIZATION"}
    for r in rows:
        gold, predicted = ({s for s in side if s[1] == r["label"]} for side in spans)
        correct = len(gold & predicted)
        assert (r["gold"], r["predicted"], r["correct"]) == (len(gold), len(predicted), correct)
        assert r["recall"] == correct / len(gold) and r["precision"] == (correct / len(predicted) if predicted else None)
