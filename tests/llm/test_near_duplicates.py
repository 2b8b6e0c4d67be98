"""Near duplicates against all pairs compared in a plain loop."""

import random

import pytest
from prose import WORD, changed, lower_ascii, prose

from clickweave.llm import components, neardup

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, n):
    words = WORD.findall(lower_ascii(text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def least_reachable(sets, linked):
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and linked(sets[a], sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = []
    for size in (5, 30, 60, 200, 900):
        base = prose(rng, size)
        texts += [base, base.upper(), base + " "] + [changed(rng, base, n) for n in range(1, 1 + size // 12)]
        chain = base
        for _ in range(6):
            chain = changed(rng, chain, max(size // 60, 1))
            texts.append(chain)
    texts += [None, None, "", " \n\t", "one", "ONE", "one two", "É é", "é É", "a b c d e", "a b c d e"]
    rng.shuffle(texts)
    return list(enumerate(texts, -3))


@pytest.mark.parametrize("words", [4, 5])
@pytest.mark.parametrize("tile", [256, 3])
def test_groups_equal_a_comparison_of_all_pairs(spark, rows, words, tile, monkeypatch):
    monkeypatch.setattr(neardup, "TILE", tile)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, words=words).collect()}
    sets = {i: shingles(t, words) for i, t in rows}
    roots = least_reachable(sets, lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b))
    assert found == {i: (len(sets[i]), roots[i]) for i, _ in rows}


def test_one_document_of_each_group_stays_with_its_columns(spark):
    rng = random.Random(2)
    text = prose(rng, 80)
    rows = [(7, text, "a"), (None, text, "c"), (3, text, "b"), (3, text, "b"), (9, prose(rng, 80), None), (11, None, "d"), (12, None, "e")]
    # Other texts under the ids of copies, or under none, are documents of their own.
    rows += [(7, prose(rng, 80), "f"), (None, prose(rng, 80), "g"), (None, None, "h")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, rows[2:]))


def test_texts_that_share_an_id_keep_their_own_links(spark):
    rng = random.Random(4)
    one, other = prose(rng, 80), prose(rng, 80)
    rows = [(5, one, "a"), (5, other, "b"), (8, changed(rng, one, 1), "c"), (2, changed(rng, other, 1), "d"), (None, one, "e")]
    found = neardup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda pair: (pair[0] or 0, pair[1] or 0)
    assert sorted(((r.doc_id, r.component_id) for r in found), key=key) == [(None, None), (2, 2), (5, 2), (5, 5), (8, 5)]


def test_empty_table(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(300, 340)] + [(None, 4), (5, 5)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a is not None and a != b]
    nodes = {x for e in real for x in e}
    links = {frozenset(e) for e in real}
    assert found == least_reachable({n: n for n in nodes}, lambda a, b: frozenset((a, b)) in links)
