"""Jobs of the trained tagger and of tagger evaluation.

Training uses files whose name starts with 'train'; files starting with
'test' are held out. Scores are exact-span precision, recall and F1 per
label, where a span is a maximal run of one non-O label over tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentiontally.operators import features as X
from mentiontally.operators import sequences as SQ
from mentiontally.operators import trained as TR
from mentiontally.operators.gazetteer import TermList, load_terms_from_table
from mentiontally.operators.mentions import message_texts
from mentiontally.operators.tagging import broadcast_terms, cached_automata, find_spans, spread_for_tagging
from mentiontally.session import new_run_dir, ship_package
from mentiontally.sources.corpus import labelled_corpus_scan
from mentiontally.sources.tables import read_table


def corpus_split(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    """Labelled tokens of the files whose name starts with ``prefix``."""
    tokens = labelled_corpus_scan(read_table(spark, tables_dir, "corpus_lines"))
    return tokens.where(F.col("file_name").startswith(prefix))


def fit(spark: SparkSession, tables_dir: str) -> TR.TaggerModel:
    """Train on the training files, with the spelling map and word clusters."""
    return TR.train_tagger(corpus_split(spark, tables_dir, "train"),
                           read_table(spark, tables_dir, "spellings"),
                           read_table(spark, tables_dir, "word_clusters"))


def fit_and_save(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> TR.TaggerModel:
    """Train, write the weights table, and reload it: taggers use the saved model."""
    model_dir = model_dir or f"{new_run_dir(spark, 'tagger')}/weights"
    fit(spark, tables_dir).save(model_dir)
    return TR.TaggerModel.load(spark, model_dir)


def predict_held_out(spark: SparkSession, tables_dir: str, model: TR.TaggerModel) -> DataFrame:
    """(seq_id, pos, token, label, predicted) for every held-out token."""
    held = corpus_split(spark, tables_dir, "test").persist()
    predicted = TR.decode(held, model, read_table(spark, tables_dir, "spellings"),
                          read_table(spark, tables_dir, "word_clusters"))
    return held.join(predicted, ["seq_id", "pos"]).select("seq_id", "pos", "token", "label", "predicted")


def train_tagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training files, save and reload the model, and tag every held-out token."""
    model = fit_and_save(spark, tables_dir)
    return predict_held_out(spark, tables_dir, model).select("seq_id", "pos", "token", "predicted")


def tag_with_observed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag the held-out files with the caller's saved tagger, allowing only neighbouring labels seen together in the training files.

    A sequence that no allowed labelling fits gets null labels.
    """
    labels = list(TR.LABELS)
    weights = read_table(spark, tables_dir, "model_weights")
    held = corpus_split(spark, tables_dir, "test")
    featured = X.token_features(X.normalize_tokens(held, read_table(spark, tables_dir, "spellings")))
    scores = SQ.token_weights(X.feature_strings(featured, X.context_features(featured)), weights, labels)
    links, start = SQ.link_weights(weights, labels)
    allowed = SQ.observed_links(X.label_transitions(corpus_split(spark, tables_dir, "train")), labels)
    predicted = SQ.best_labels(scores, labels, SQ.Chain(links + allowed, start))
    return held.join(predicted, ["seq_id", "pos"]).select("seq_id", "pos", "token", "predicted")


def _score(predictions: DataFrame) -> DataFrame:
    # Spans are built twice from the decoded tokens; decode once.
    predictions = predictions.persist()
    gold = TR.spans_from_labels(predictions, "label")
    pred = TR.spans_from_labels(predictions, "predicted")
    return TR.score_spans(gold, pred)


def evaluate_tagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the caller's saved tagger (the model_weights table) on the held-out files."""
    model = TR.TaggerModel(read_table(spark, tables_dir, "model_weights"))
    return _score(predict_held_out(spark, tables_dir, model))


def evaluate_trained_tagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score a freshly trained tagger on the held-out files."""
    return _score(predict_held_out(spark, tables_dir, fit_and_save(spark, tables_dir)))


def _tag_token_sequences(sequences: DataFrame, terms: TermList) -> DataFrame:
    """Tag each sequence's text (tokens joined by single spaces) with the term
    list; map spans to the tokens they cover. A span whose edges are not
    token edges is kept with null token positions (a wrong prediction)."""
    spark = sequences.sparkSession
    ship_package(spark)
    import uuid

    broadcasts = broadcast_terms(spark, terms)
    token = uuid.uuid4().hex

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        automata = cached_automata(broadcasts, token)
        for batch in batches:
            sids = batch.column(0).to_pylist()
            toks = batch.column(1).to_pylist()
            o_sid, o_lab, o_first, o_last = [], [], [], []
            for sid, words in zip(sids, toks):
                starts, ends, at = {}, {}, 0
                for i, w in enumerate(words):
                    starts[at] = i
                    ends[at + len(w)] = i
                    at += len(w) + 1
                for label, b, e in find_spans(" ".join(words), *automata):
                    first, last = starts.get(b), ends.get(e)
                    o_sid.append(sid)
                    o_lab.append(label)
                    o_first.append(first if last is not None else None)
                    o_last.append(last if first is not None else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(o_sid, pa.int64()), pa.array(o_lab, pa.string()),
                 pa.array(o_first, pa.int32()), pa.array(o_last, pa.int32())],
                names=["seq_id", "label", "first", "last"])

    schema = T.StructType([T.StructField("seq_id", T.LongType()), T.StructField("label", T.StringType()),
                           T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())])
    return sequences.mapInArrow(run, schema)


def evaluate_gazetteer_tagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the term-list tagger on the held-out files."""
    terms = load_terms_from_table(spark, tables_dir)
    held = corpus_split(spark, tables_dir, "test")
    sequences = (held.groupBy("seq_id")
                 .agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("t"))
                 .select("seq_id", F.transform("t", lambda x: x["token"]).alias("tokens")))
    predicted = _tag_token_sequences(sequences, terms)
    return TR.score_spans(TR.spans_from_labels(held, "label"), predicted)


def tag_messages(spark: SparkSession, tables_dir: str, model: TR.TaggerModel) -> DataFrame:
    """(msg_id, label, span_begin, span_end, mention) found by the model in every message.

    Each delivered row is tagged where it lies; replayed deliveries are
    collapsed afterwards on the compact (msg_id, spans) rows.
    """
    texts = spread_for_tagging(message_texts(read_table(spark, tables_dir, "messages")))
    tagged = TR.tag_texts_with_model(texts, model, read_table(spark, tables_dir, "spellings"),
                                     read_table(spark, tables_dir, "word_clusters"))
    return (tagged.select("msg_id", "spans").distinct()
            .select("msg_id", F.explode("spans").alias("s"))
            .select("msg_id", "s.label", "s.span_begin", "s.span_end", "s.mention"))


def tag_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans in every message from the caller's saved tagger (model_weights)."""
    return tag_messages(spark, tables_dir, TR.TaggerModel(read_table(spark, tables_dir, "model_weights")))


def tag_with_trained_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled files, then list the spans found in every message."""
    return tag_messages(spark, tables_dir, fit_and_save(spark, tables_dir))


def trained_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOCATION mentions per place, with spans from a freshly trained tagger."""
    spans = tag_with_trained_model(spark, tables_dir)
    return (spans.where(F.col("label") == "LOCATION").groupBy(F.col("mention").alias("place"))
            .agg(F.count(F.lit(1)).alias("occurrences")))
