"""Repeated passages against a table of every substring."""

import random
from collections import defaultdict

import numpy as np
import pytest
from prose import prose

from clickweave.llm import repeats

LENGTH = 128


def plain_removal(rows, keep_first):
    """Removed byte positions per row, from the places of every string. Rows without an id come last."""
    places = defaultdict(list)
    for i, (doc_id, text) in enumerate(rows):
        data = (text or "").encode()
        for at in range(len(data) - LENGTH + 1):
            places[data[at : at + LENGTH]].append((doc_id is None, doc_id, at, i))
    gone = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for *_, at, i in sorted(found)[keep_first:]:
                gone[i].update(range(at, at + LENGTH))
    return gone


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    shared = [prose(rng, n) for n in (30, 60, 200)]
    texts = [" ".join([prose(rng, rng.randrange(40)), rng.choice(shared), prose(rng, rng.randrange(40))]) for _ in range(30)]
    texts += [shared[0] + shared[0], "a" * 500, "ab" * 200, "é" * 150, prose(rng, 20), None, "", "x" * (LENGTH - 1), shared[2], shared[2]]
    return list(enumerate(texts))


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowd", [2000, 2])
def test_removal_equals_a_table_of_all_substrings(spark, rows, keep_first, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int")
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, length=LENGTH, keep_first=keep_first).collect()}
    gone = plain_removal(rows, keep_first)
    assert len(found) == len(rows)
    for i, text in rows:
        data = (text or "").encode()
        row = found[i]
        spans = sum(1 for k in gone[i] if k - 1 not in gone[i])
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(gone[i]), spans), i
        assert bytes(row.kept) == bytes(b for k, b in enumerate(data) if k not in gone[i])


def test_texts_longer_than_a_piece(monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 1000)
    data = prose(random.Random(5), 2000).encode()
    start, number, _, _ = repeats.stretches(data, 200)
    assert start[0] == 0 and (start[1:] == (start + number)[:-1]).all() and number.sum() == len(data) - 199


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowd", [2000, 1])
def test_texts_that_share_an_id_or_have_none_are_judged_apart(spark, keep_first, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(6)
    shared = prose(rng, 60)
    own = [prose(rng, n) for n in (5, 70, 70, 70, 70)]
    # Only one text without an id, as nothing orders several of them but a hash.
    rows = [(2, own[0]), (1, own[1] + shared), (2, shared + own[2]), (None, own[3] + shared[9:] + "!"), (3, own[4]), (3, "short")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=LENGTH, keep_first=keep_first).collect()
    gone = plain_removal(rows, keep_first)
    expected = [(i, bytes(b for k, b in enumerate(text.encode()) if k not in gone[n])) for n, (i, text) in enumerate(rows)]
    assert sorted(((r.doc_id, bytes(r.kept)) for r in found), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("keep_first, removed", [(True, 0), (False, 1)])
def test_rows_given_twice(spark, keep_first, removed):
    rng = random.Random(7)
    text, other = prose(rng, 60), prose(rng, 60)
    # The third row shares only a part, so the first two are also compared string by string.
    docs = spark.createDataFrame([(1, text), (1, text), (4, text[20:] + other)], "doc_id long, text string")
    found = [(r.doc_id, r.n_removed) for r in repeats.remove_repeats(docs, keep_first=keep_first).collect()]
    assert sorted(found) == [(1, removed * len(text))] * 2 + [(4, len(text) - 20)]


@pytest.mark.parametrize("length", [8, 13, 200])
def test_previous_factors_equal_a_plain_search(length):
    rng = random.Random(length)
    data = "".join(rng.choice(["ab", "ba", "abab" * 20, "c", "\0"]) for _ in range(60)).encode()
    starts = np.arange(0, len(data) - length + 1)
    order = repeats.SuffixOrder(data, length)

    def match(i, j):
        return next((k for k in range(length) if data[i + k] != data[j + k]), length)

    assert order.sort(starts).tolist() == sorted(starts.tolist(), key=lambda i: data[i : i + length])
    assert repeats.previous_factors(order, starts).tolist() == [max((match(i, j) for j in range(i)), default=0) for i in starts]
    assert repeats.previous_factors(order, starts, later=True).tolist() == [max((match(i, j) for j in range(i + 1, len(starts))), default=0) for i in starts]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
