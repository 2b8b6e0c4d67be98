"""SimHash groups against all pairs of fingerprints compared in a plain loop."""

import random

import pytest
from prose import WORD, changed, lower_ascii, prose
from xxhash import xxh64_intdigest

from clickweave.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = WORD.findall(lower_ascii(text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    return group


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = []
    for size in (4, 40, 300, 1500):
        base = prose(rng, size)
        texts += [base, base.upper(), f" {base}\n"] + [changed(rng, base, n) for n in range(1, 12)]
    texts += [None, "", " \n\t", "one", "ONE", "one two", "One  two", "É é x", "é é x", prose(rng, 70_000)]
    rng.shuffle(texts)
    ids = list(range(-3, len(texts) - 3))
    return [*zip(ids, texts), (ids[4], texts[9]), (None, texts[3]), (None, prose(rng, 50))]


def test_groups_equal_a_comparison_of_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    found = sorted(map(repr, map(tuple, simhash.similar_documents(docs).collect())))
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = plain_groups(set(prints))
    least = lambda p: min((i for (i, _), q in zip(rows, prints) if i is not None and q in groups[p]), default=None)
    assert found == sorted(repr((i, f"{p:016x}", least(p))) for (i, _), p in zip(rows, prints))


@pytest.mark.parametrize("most", [4096, 3])
def test_crowded_fingerprints_are_all_connected(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "MOST_IN_BUCKET", most)
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for centre in list(prints)[:6]:
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 8))) for _ in range(60)}
    rows = spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_fingerprints(rows).collect()]
    assert all(0 < (a ^ b).bit_count() <= 3 for a, b in links)
    joined = {p: {p} for p in prints}
    for a, b in links:
        if joined[a] is not joined[b]:
            joined[a] |= joined[b]
            for x in joined[b]:
                joined[x] = joined[a]
    assert joined == plain_groups(prints)


def test_empty_table(spark):
    assert simhash.similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
