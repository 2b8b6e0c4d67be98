"""Patience alignment of lines, and the removal of shared blocks."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from prose import prose

from clickweave.llm import linedup

SCHEMA = "doc_id long, text string, lines string"
lists = st.lists(st.integers(0, 9), max_size=25)


@settings(max_examples=300, deadline=None)
@given(lists, lists)
def test_alignment_pairs_equal_lines_in_order(a, b):
    pairs = linedup.patience_diff(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(i < k and j < l for (i, j), (k, l) in zip(pairs, pairs[1:]))


@given(lists)
def test_equal_documents_align_in_full(a):
    assert linedup.patience_diff(a, a) == [(i, i) for i in range(len(a))]


def test_unique_lines_align_over_inserted_ones():
    assert linedup.patience_diff([1, 2, 9, 9, 3, 4], [7, 1, 2, 8, 3, 4]) == [(0, 1), (1, 2), (4, 4), (5, 5)]


def in_shared_run(later, earlier, words, least):
    """Lines in any run of enough words that the earlier document holds too, by trying all."""
    n, out = len(later), set()
    for i in range(n):
        for k in range(i + 1, n + 1):
            if sum(words[i:k]) >= least and any(earlier[j : j + k - i] == later[i:k] for j in range(len(earlier))):
                out |= set(range(i, k))
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=12))
def test_blocks_cover_every_shared_run(later, earlier):
    words = [(0, 3, 4, 6, 11)[x] for x in later]
    found = linedup.common_blocks(later, earlier, words, 10)
    assert {x for i, k in found for x in range(i, k + 1)} == in_shared_run(later, earlier, words, 10)


def removed(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    return [(r.doc_id, r.text, r.n_removed) for r in linedup.remove_shared_lines(docs).collect()]


def test_shared_block_goes_from_the_later_document(spark):
    rng = random.Random(8)
    shared, own, other = prose(rng, 48), prose(rng, 36), prose(rng, 36)
    padded = shared.replace("\n", " \n\t")
    rows = [(1, f"{own}\n{shared}"), (2, f"{shared}\n{other}"), (3, f"{padded}\n"), (4, prose(rng, 40))]
    assert sorted(removed(spark, rows)) == [(1, rows[0][1], 0), (2, other, 4), (3, "", 4), (4, rows[3][1], 0)]


def test_short_common_lines_stay(spark):
    rng = random.Random(9)
    rows = [(i, f"Read more\n{prose(rng, 30)}\nAll rights reserved") for i in range(20)]
    assert sorted(removed(spark, rows)) == [(i, t, 0) for i, t in rows]


def test_a_line_in_every_document_goes_from_all_but_the_first(spark):
    rng = random.Random(10)
    line = prose(rng, 12)
    rows = [(i, f"{prose(rng, 24)}\n{line}\n{prose(rng, 24)}") for i in range(60)]
    assert [n for _, _, n in sorted(removed(spark, rows))] == [0] + [1] * 59


def test_a_copy_of_any_earlier_document_goes(spark):
    rng = random.Random(12)
    a, b = prose(rng, 11), prose(rng, 11)
    rows = [(1, f"{b}\n{a}"), (2, f"{a}\n{b}"), (3, f"{a}\n{b}")]
    assert [n for _, _, n in sorted(removed(spark, rows))] == [0, 2, 2]


def test_short_lines_first_held_apart_go_as_a_block(spark):
    rng = random.Random(15)
    a, b = prose(rng, 6), prose(rng, 6)
    rows = [(1, f"{a}\n{prose(rng, 12)}"), (2, f"{b}\n{prose(rng, 12)}"), (3, f"{a}\n{b}"), (4, f"{prose(rng, 12)}\n{a}\n{b}")]
    assert [n for _, _, n in sorted(removed(spark, rows))] == [0, 0, 0, 2]


def test_odd_rows(spark):
    text = prose(random.Random(11), 40)
    rows = [(None, text), (5, text), (5, text), (6, None), (7, ""), (8, "\n\n")]
    assert sorted(removed(spark, rows), key=str) == sorted([(i, t, 0) for i, t in rows], key=str)
    assert removed(spark, []) == []
