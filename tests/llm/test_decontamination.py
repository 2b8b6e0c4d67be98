"""Benchmark items inside documents, against exact containment of every pair."""

import random

from prose import WORD, changed, prose

from clickweave.llm import decontaminate

DOCS, ITEMS = "doc_id long, text string, item_id string, hash int", "item_id long, text string, doc_id string"


def shingles(text, size=5):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def item_size(text):
    return max(1, min(5, len(WORD.findall(text or ""))))


def test_found_items_equal_exact_containment(spark):
    rng = random.Random(18)
    items = [(i, prose(rng, rng.choice([5, 8, 15, 40, 120]))) for i in range(40)] + [(90, None), (91, ""), (92, "too short here"), (93, "Single"), (94, "ba de"), (95, "not in any text")]
    docs = []
    for i in range(80):
        text = items[i % 40][1]
        body = [prose(rng, rng.randrange(400)), changed(rng, text, rng.randrange(3)) if i % 4 else text.upper(), prose(rng, rng.randrange(400))]
        docs.append((i, "\n".join(body) if i % 5 else prose(rng, 300)))
    docs += [(200, None), (201, ""), (202, items[0][1]), (203, " ".join(t for i, t in items if t and i != 95)), (204, "single"), (205, "here TOO\nshort  here"), (206, "too short")]
    found = decontaminate.contained_items(
        spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS), spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS)
    )
    expected = {
        (d, i, len(shingles(t, n) & shingles(x, n)), len(shingles(x, n)))
        for d, t in docs for i, x in items for n in [item_size(x)] if shingles(x, n) and 100 * len(shingles(t, n) & shingles(x, n)) >= 80 * len(shingles(x, n))
    }
    assert {(203, 92, 1, 1), (204, 93, 1, 1), (205, 92, 1, 1)} <= expected
    assert len(expected) > 50
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_clean_documents_stay_with_their_columns(spark):
    rng = random.Random(19)
    item = prose(rng, 20)
    docs = spark.createDataFrame([(1, f"{prose(rng, 90)}\n{item}", "a", 1), (2, prose(rng, 90), "b", None), (None, item, "c", 3), (4, None, None, 4)], DOCS)
    items = spark.createDataFrame([(1, item, "x"), (1, item, "x"), (None, prose(rng, 30), "x")], ITEMS)
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r.item_id for r in kept.collect()} == {"b", None}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, prose(random.Random(20), 30), "x", 1)], DOCS), spark.createDataFrame([], ITEMS)
    assert decontaminate.contained_items(docs, items).collect() == []
    assert decontaminate.drop_contaminated(docs, items).count() == 1
    assert decontaminate.contained_items(docs.limit(0), items).collect() == []
