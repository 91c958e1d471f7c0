"""Plan shapes that the jobs rely on at scale, read from the formatted plans."""

import contextlib
import io
import re

from mentiontally.plans import batch as B


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _nodes(plan: str) -> dict[str, str]:
    """Node details of a formatted plan, keyed by '(id) Name'."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan.split("\n\n", 1)[1] if "\n\n" in plan else plan)
    return {b.splitlines()[0].strip(): b for b in blocks if re.match(r"\(\d+\) ", b)}


def test_text_is_not_shuffled_after_tagging(spark, tables_dir):
    plan = _plan(B.location_counts_frame(spark, tables_dir))
    checked = 0
    for name, block in _nodes(plan).items():
        if name.endswith(" Exchange") and "RoundRobinPartitioning" not in block:
            assert not re.search(r"Input \[.*\btext#", block), block
            checked += 1
    assert checked >= 2


def test_splitting_into_tokens_does_not_shuffle_bodies(spark, tables_dir):
    exchanges = [b for n, b in _nodes(_plan(B.token_table(spark, tables_dir))).items() if n.endswith(" Exchange")
                 and "RoundRobinPartitioning" not in b]
    assert exchanges and not any(re.search(r"Input \[.*\b(value|text)#", b) for b in exchanges)


def test_scan_reads_only_needed_columns_with_pushed_filter(spark, tables_dir):
    plan = _plan(B.location_counts_frame(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(value)]" in plan
    assert "ReadSchema: struct<msg_id:bigint,value:binary>" in plan


def test_lookups_join_totals_by_broadcast(spark, tables_dir):
    plan = _plan(B.lookup_totals(spark, tables_dir))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_counts_aggregate_partially_before_the_shuffle(spark, tables_dir):
    plan = _plan(B.location_counts_frame(spark, tables_dir))
    assert "partial_count" in plan


def test_running_value_windows_are_bucketed(spark, tables_dir):
    for df in (B.late_messages(spark, tables_dir), B.lookup_totals_as_of(spark, tables_dir)):
        windows = [b for n, b in _nodes(_plan(df)).items() if n.endswith(" Window")]
        assert windows
        for block in windows:
            spec = re.search(r"Arguments: \[.*\], \[(.*?)\], \[(.*?)\]\s*$", block, re.M)
            assert spec, block
            keys, order = spec.group(1), spec.group(2)
            # Split by a bucket column, or carried over rows of one bucket each.
            assert "bucket" in keys or order.startswith("bucket"), block
