"""Mixing sources: targets against a plain loop, and what the sampled copies add up to."""

import random
from collections import Counter, defaultdict

import pytest
from prose import WORD, prose
from pyspark.sql import functions as F

from clickweave.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string"


def plain_targets(sizes, weights, most=3):
    """Share all sizes by weight, fix sources above their cap, and share the rest again."""
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in full]
        total = sum(weights[s] for s in open_)
        share = {s: left * weights[s] / total for s in open_}
        above = [s for s in open_ if share[s] > most * sizes[s]]
        if not above:
            return full | share
        for s in above:
            full[s] = most * sizes[s]
            left -= full[s]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    out = []
    for source, n in (("web", 600), ("books", 40), ("code", 200), ("É", 100), (None, 80), ("tiny", 3), ("z", 300)):
        out += [(source, prose(rng, rng.randrange(1, 60))) for _ in range(n)]
    out += [("silent", None), ("silent", ""), ("web", None), ("web", " \n")]
    rng.shuffle(out)
    return [(i, s, t, "x") for i, (s, t) in enumerate(out)]


def test_targets_and_copies(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.copies_per_document(docs, F.col("rank") % 3 + 1).collect()
    assert len(found) == len(rows)
    size, taken, documents = defaultdict(int), defaultdict(int), {i: (s, len(WORD.findall(t or ""))) for i, s, t, _ in rows}
    for r in found:
        assert (r.source, r.size) == documents[r.doc_id]
        assert 0 <= r.copies <= 3
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
    order = sorted(size, key=lambda s: (s is None, s or ""))
    targets = plain_targets(size, {s: i % 3 + 1 for i, s in enumerate(order)})
    for r in found:
        assert (r.source_size, r.target) == (size[r.source], pytest.approx(targets[r.source]))
    largest = max(n for _, n in documents.values())
    assert all(abs(taken[s] - targets[s]) <= largest for s in size)
    again = mixing.copies_per_document(docs.repartition(5), F.col("rank") % 3 + 1).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_mix_repeats_whole_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    copies = {r.doc_id: r.copies for r in mixing.copies_per_document(docs).collect()}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in copies.items() if n})


def test_tables_without_words(spark):
    assert mixing.copies_per_document(spark.createDataFrame([], SCHEMA)).collect() == []
    silent = spark.createDataFrame([(1, "a", None, "x"), (None, None, "", "x")], SCHEMA)
    assert {(r.doc_id, r.target, r.copies) for r in mixing.copies_per_document(silent).collect()} == {(1, 0.0, 0), (None, 0.0, 0)}
