"""Packed token ids and token counts, against the tokenizer run on whole texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from prose import prose
from pyspark.sql import functions as F

from clickweave.llm import tokencount, tokenfile
from clickweave.llm.tokens import byte_level_encoder

ODD_TEXTS = [None, "", " ", "\n", "a ", " a", "a\n", "\na\nb c", "a  b", "a\tb", "a \n b", "a b c", "\r", "12 34567\n89", "it's \U0001f600 é", "<|endoftext|> x"]


@pytest.fixture(scope="module")
def vocabulary(vocabularies):
    return f"{vocabularies}/{tokenfile.VOCABULARY}"


@pytest.fixture(scope="module")
def whole(vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=300), max_size=6))
def test_packing_round_trip(lists):
    sizes = np.array([len(x) for x in lists], np.int64)
    ids = np.array([i for x in lists for i in x], np.uint64)
    words, offsets, blocks = tokenfile.pack(ids, sizes)
    assert blocks.tolist() == [-(-n // tokenfile.BLOCK) for n in sizes]
    assert (tokenfile.unpack(words, offsets, sizes) == ids).all()


def test_small_ids_share_words():
    words, _, _ = tokenfile.pack(np.ones(120, np.uint64), np.array([120]))
    assert len(words) == 2


def test_words_encode_as_in_the_whole_text(vocabulary, whole):
    rng = random.Random(15)
    texts = [prose(rng, 200) for _ in range(5)] + [t or "" for t in ODD_TEXTS]
    assert [x.tolist() for x in byte_level_encoder(vocabulary)(texts)] == [whole(t) for t in texts]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text("abZé×ßɏɐ日 's'tll_-^`~{}[]<|>\n.,%019²ª\xad\x7f", max_size=40), min_size=1))
def test_punctuation_and_letters_encode_as_in_the_whole_text(vocabulary, whole, texts):
    assert [x.tolist() for x in byte_level_encoder(vocabulary)(texts)] == [whole(t) for t in texts]


def test_files_hold_all_ids_in_order(spark, scratch, vocabulary, whole):
    rng = random.Random(16)
    texts = ODD_TEXTS + [prose(rng, rng.randrange(1, 400)) for _ in range(60)]
    rows = list(enumerate(texts, -5))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, part int").repartition(4)
    tokenfile.write_tokens(docs, f"{scratch}/tokens", vocabulary)
    index = {r.doc_id: r for r in tokenfile.token_index(spark, f"{scratch}/tokens").collect()}
    read = {r.doc_id: r.ids for r in tokenfile.read_tokens(spark, f"{scratch}/tokens").collect()}
    start = 0
    for i, text in sorted(rows):
        ids = [*whole(text), tokenfile.END]
        assert read[i] == ids
        assert (index[i].start, index[i].n_tokens, index[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table(spark, scratch, vocabulary):
    tokenfile.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/tokens", vocabulary)
    assert tokenfile.token_index(spark, f"{scratch}/tokens").collect() == []


@settings(max_examples=150, deadline=None)
@given(st.data())
def test_an_edit_updates_the_count(vocabulary, whole, data):
    text = prose(random.Random(data.draw(st.integers(0, 50))), data.draw(st.integers(0, 400)))
    encoder = byte_level_encoder(vocabulary)
    parts = tokencount.leaves(text)
    tree = tokencount.Tree.over([len(p) for p in parts], [len(x) for x in encoder(parts)])
    for _ in range(3):
        start = data.draw(st.integers(0, len(text)))
        length, insert = data.draw(st.integers(0, 700)), data.draw(st.text("ab 1\n'.é", max_size=12))
        text, _ = tokencount.edit(text, tree, start, length, insert, encoder)
        assert (tree.chars[1], tree.tokens[1]) == (len(text), len(whole(text)))


def test_recounting_rows(spark, vocabulary, whole):
    text = prose(random.Random(17), 3000)
    kind = f"text string, edits {tokencount.EDITS}"
    rows = [
        (text, [(50, 5, "new words"), (9000, 0, " x")]), (text, None), (text, []), (None, None), (None, [(0, 0, "first")]),
        ("", [(9, 9, None)]), ("short", [(2, 99, "")]), (text, [(None, None, None), None]),
    ]
    docs = spark.createDataFrame(rows, kind)
    tree = tokencount.count_tokens(F.col("text"), vocabulary)
    found = docs.withColumn("tree", tree).select("text", tokencount.recount(F.col("text"), F.col("tree"), F.col("edits"), vocabulary).alias("new")).collect()
    assert len(found) == len(rows)
    assert all(r.new.n_tokens == len(whole(r.new.text)) for r in found)
    edited = next(r.new for r in found if r.new.text and "new words" in r.new.text)
    assert 0 < edited.encoded_chars < len(text) / 5


def test_segments_of_few_texts_are_held_at_a_time(monkeypatch):
    calls = []
    monkeypatch.setattr(tokencount.F, "arrow_udf", lambda kind: lambda function: lambda column: function)
    monkeypatch.setattr(tokencount, "byte_level_encoder", lambda path: lambda parts: calls.append(len(parts)) or [[0]] * len(parts))
    trees = tokencount.count_tokens("text", "")(pa.array(["a short text"] * 2500))
    assert len(trees) == 2500 and sum(calls) == 2500 and max(calls) <= 1000
