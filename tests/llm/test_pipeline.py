"""The corpus pipeline over the smallest tables, stage by stage."""

import random

import pytest

import corpus_pipeline
from clickweave.llm import decontaminate, neardup


WORDS = """the a small old river town market people children morning light water house garden road winter summer story
letter music table window teacher friend doctor bread and of in to with from under after before walked saw found opened carried
spoke waited slowly often never again they she he it was were had said went came bright quiet long green heavy""".split()


def english(rng):
    """Made-up English text that passes the quality rules; it always has the word "the"."""
    return "the " + " ".join(rng.sample(WORDS, 50))


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_each_stage_works_on_what_the_last_one_kept(spark, vocabularies, folder):
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        kept[name] = docs
    assert all(kept[n].columns == source.columns for n in list(kept)[:-1])
    assert docs.columns == [*source.columns, "shard"]

    ids = {n: [r.doc_id for r in d.select("doc_id").collect()] for n, d in kept.items()}
    steps = [{r.doc_id for r in source.select("doc_id").collect()}, *map(set, ids.values())]
    assert all(later <= earlier for earlier, later in zip(steps, steps[1:]))
    assert len(ids["quality"]) > 0.8 * source.count()
    assert neardup.near_duplicates(kept["near-duplicates"]).where("component_id != doc_id").count() == 0
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert decontaminate.contained_items(kept["decontamination"], items).count() == 0
    assert sorted(ids["sharding"]) == sorted(ids["mixing"])


def test_rows_are_judged_by_their_own_text_not_by_their_id(spark, vocabularies, tmp_path):
    rng = random.Random(8)
    item = " ".join(f"question{i}" for i in range(20))
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    good = [english(rng) for _ in range(6)]
    rows = [(1, good[0]), (1, "x x x x"), (1, good[1]), (None, good[2]), (None, ""), (None, None), (2, good[3]), (2, f"{english(rng)} {item}"), (None, f"{english(rng)} {item}")]
    rows += [(3, good[4]), (4, good[4]), (4, good[5]), (None, good[4])]
    write([(i, t, "en", "web", 1) for i, t in rows], schema, "documents")
    write([(1, item), (2, "the")], "item_id long, text string", "benchmark")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    kept = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert kept == sorted([(1, good[0]), (1, good[1]), (0, good[2]), (2, good[3]), (3, good[4]), (4, good[5])])
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.text for r in final.collect()} <= set(good)


def test_empty_tables(spark, vocabularies, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
