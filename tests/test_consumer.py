"""A consumer of published counts, on made-up messages that arrive several times."""

import random

import pytest

from mentiontally.streaming import consumer
from mentiontally.streaming import tables as TB
from mentiontally.streaming.pipelines import PipelineConfig

SENT = [("a", 0, "Tarnby", '{"place":"Tarnby","count":3}'), ("a", 1, "Tarnby", '{"place":"Tarnby","count":3}'),
        ("a", 1, "tarnby", "{ 'place':'tarnby', 'count':12'}"), ("b", 1, "Tarnby", '{"place":"Tarnby","count":-1}'),
        ("a", 2, "Mill 7", '{"place":"Mill 7","count":40}')]
TOTALS = {"Tarnby": 5, "tarnby": 12, "Mill 7": 40}


@pytest.mark.parametrize("seed", [1, 2])
def test_each_message_counts_once_in_any_order(spark, scratch, seed):
    rng = random.Random(seed)
    delivered = SENT * 3
    rng.shuffle(delivered)
    cuts = sorted(rng.sample(range(1, len(delivered)), 3))
    for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(delivered)])):
        spark.createDataFrame(delivered[a:b], consumer.PUBLISHED).coalesce(1).write.parquet(f"{scratch}/in/d{n}")
    cfg = PipelineConfig("consumer", f"{scratch}/out", merge_every=2)
    published = lambda: consumer.read_published(spark, f"{scratch}/in/d*")
    consumer.apply_published_counts(published(), cfg, stop_after_batches=2)
    consumer.apply_published_counts(published(), cfg)
    assert {r["place"]: r["total"] for r in TB.read_totals(spark, cfg.root).collect()} == TOTALS
