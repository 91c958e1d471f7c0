"""Property tests of the span finder against the brute-force scan (no Spark)."""

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import brute_spans, word_char
from mentiontally.operators.tagging import build_automaton, find_spans

# Made-up terms: nested, overlapping, accented, and one with an apostrophe.
TERMS = {"Ana": "LOCATION", "Ana Bel": "PERSON", "Bel": "LOCATION", "Bel Cor Dun": "ORGANIZATION",
         "Cor": "LOCATION", "Élan": "LOCATION", "O'Dun": "PERSON", "Dun": "LOCATION"}
PIECES = list(TERMS) + [" ", "  ", ", ", "x", "é", "'s", "er", "\n", "😀", "1", "-", "."]
AUTOMATON = build_automaton(TERMS.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=30))
def test_spans_equal_brute_force(parts):
    text = "".join(parts)
    assert find_spans(text, AUTOMATON) == brute_spans(text, TERMS)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=30))
def test_spans_are_ordered_disjoint_exact_and_edge_anchored(parts):
    text = "".join(parts)
    last = 0
    for label, b, e in find_spans(text, AUTOMATON):
        assert last <= b < e
        assert TERMS[text[b:e]] == label
        assert b == 0 or not word_char(text[b - 1])
        assert e == len(text) or not word_char(text[e])
        last = e
