"""Resampling against a plain computation over all documents, and the cutoff against a sort."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from prose import lower_ascii, prose

from clickweave.llm import resample

SCHEMA = "doc_id long, text string, score string, rank string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(rows, target):
    found = [(i, *features(t)) for i, t in rows]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    out, able = [], []
    for i, words, f in found:
        weight = sum(gain[b] for b in f)
        h = int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
        able += [out[-1]] if words >= 20 else []
    able.sort(key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(able[: 5 * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(repr, out))


def test_draw_equals_a_plain_computation(spark):
    rng = random.Random(4)
    target = [prose(rng, 60) for _ in range(12)] + [None, ""]
    rows = [(i * 31 - 900, rng.choice(["", target[i % 12] + " "]) + prose(rng, rng.randrange(1, 90))) for i in range(400)]
    rows += [(7, None), (8, ""), (9, "one-TWO_3 É"), (11, prose(rng, 140_000)), rows[3], (rows[4][0], "another text " * 12), (None, target[0]), (None, target[1])]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(7)
    found = resample.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"))
    assert sorted(repr(list(r)) for r in found.collect()) == expected(rows, target)


@pytest.mark.parametrize("scores", [10**6, 3, 1])
def test_cutoff_is_exact(spark, scores):
    rng = random.Random(scores)
    rows = [(rng.randrange(scores), rng.randrange(150)) for _ in range(300)]
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    keys = spark.createDataFrame(rows, "score long, id long").repartition(5)
    for place in (1, 2, 77, 299, 300):
        assert resample.cutoff(keys, place) == ordered[place - 1]


def test_tables_without_rows_or_long_texts(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample.resample(none, none).collect() == []
    few = spark.createDataFrame([(1, "word " * 30, "", "")], SCHEMA)
    assert [r.rank for r in resample.resample(few, none).collect()] == [None]
