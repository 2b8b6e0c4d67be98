"""The manifest against a plain tree built level by level."""

import random
from hashlib import sha256

import numpy as np
import pytest
from prose import prose
from pyspark.sql import functions as F

from clickweave.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, digest string"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    text = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]]
    return h(*text)


def climb(level):
    """The root, and per leaf the (side, digest) pairs beside its way."""
    ways, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for way, i in zip(ways, at):
            if i ^ 1 < len(level):
                way.append((i & 1, level[i ^ 1]))
            else:
                way.append((None, ""))
        level, at = [h(*level[i : i + 2]) for i in range(0, len(level), 2)], [i >> 1 for i in at]
    return level[0], ways


def expected(rows, changed):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in order:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[lang] = climb([leaf(r) for r in groups[lang]])
    root, tops = climb([trees[x][0] for x in order])
    out = []
    for lang, top in zip(order, tops):
        for row, way in zip(groups[lang], trees[lang][1]):
            digest = leaf(changed(row))
            for side, other in way + top:
                digest = h(other, digest) if side else h(digest, other)
            out.append((row[0], leaf(row), trees[lang][0], root, h(*(d for _, d in way + top)), digest, digest == root))
    return sorted(map(repr, out))


@pytest.mark.parametrize("height", [2, 12])
def test_proofs_equal_a_plain_tree(spark, height):
    rng = random.Random(3)
    langs = ["en"] * 40 + ["de"] * 17 + [None] * 5 + ["é"] * 4 + ["Z", "", "zz", "zz"]
    rows = [(i * 37 - 200, rng.choice(["web", None, ""]), lang, rng.choice([None, 5, 900]), rng.choice([None, "", "é\n", prose(rng, 40)]), "x", "y") for i, lang in enumerate(langs)]
    rows += [rows[3], (rows[4][0], "web", "en", 1, "another", "x", "y"), (None, None, "en", None, None, None, None), (7, "web", "de", 1, "word " * 300_000, "x", "y")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    # Made-up tampering: every row with an odd number of characters gains one.
    received = {"n_chars": F.when(F.col("n_chars") % 2 == 1, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    tampered = lambda r: (*r[:3], r[3] + 1 if r[3] and r[3] % 2 else r[3], *r[4:])
    found = manifest.verify_documents(docs, FIELDS, received, height=height)
    assert sorted(repr(tuple(r)) for r in found.collect()) == expected(rows, tampered)


def test_untouched_rows_pass_and_one_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(5, "web", "en", 3, "abc", None, None)], SCHEMA)
    only = manifest.verify_documents(docs, FIELDS).collect()[0]
    assert only.verified and only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == h()


def test_empty_table(spark):
    assert manifest.verify_documents(spark.createDataFrame([], SCHEMA), FIELDS).collect() == []


@pytest.mark.parametrize("levels", [1, 2, 3, 5, 8])
def test_subtrees_lie_together(levels):
    places = manifest.addresses(levels)
    assert sorted(np.concatenate(places)) == list(range((1 << levels) - 1))
    upper = levels // 2
    for top in range(1 << upper if levels > 1 else 0):
        below = [p for d in range(upper, levels) for p in places[d][top << d - upper : (top + 1) << d - upper]]
        assert max(below) - min(below) == len(below) - 1
