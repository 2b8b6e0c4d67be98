"""Token counts that follow edits without encoding the whole text again.

A text is cut into leaves of at least ``LEAF`` characters at places where the tokenizer always
starts a new pre-token: a single space between two visible characters. A segment tree holds
the characters and tokens of every leaf and their sums. An edit re-encodes the leaves it
touches, and their neighbours where it changed the characters around such a place, and then
updates the sums above them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.llm.tables import portions
from clickweave.llm.tokens import ByteLevelEncoder, byte_level_encoder

LEAF = 300
#: Texts whose segments are held at a time; more would only save repeats of rare words.
TEXTS = 1000
_PLACE = re.compile(r"\S(?= \S)")
TREE = "struct<chars:array<int>,tokens:array<int>>"
#: Code points ``start`` to ``start + length`` are replaced by ``insert``. Edits don't overlap.
EDITS = "array<struct<start:int,length:int,insert:string>>"
RECOUNT = f"struct<text:string,tree:{TREE},n_tokens:bigint,encoded_chars:bigint>"


def leaves(text: str) -> list[str]:
    """Cut a text where pre-tokens always begin."""
    out, start = [], 0
    while found := _PLACE.search(text, start + LEAF - 1):
        out.append(text[start : found.end()])
        start = found.end()
    return [*out, text[start:]]


class Tree:
    """Sums of characters and tokens over leaves; node k has the children 2k and 2k + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> Tree:
        width = 1 << (len(chars) - 1).bit_length()
        sums = []
        for leaf in (chars, tokens):
            nodes = [0] * width + leaf + [0] * (width - len(leaf))
            for k in range(width - 1, 0, -1):
                nodes[k] = nodes[2 * k] + nodes[2 * k + 1]
            sums.append(nodes)
        return cls(*sums)

    def find(self, position: int) -> tuple[int, int]:
        """The node of the leaf that holds a character, and the characters before that leaf."""
        node, before, width = 1, 0, len(self.chars) // 2
        position = min(position, self.chars[1] - 1)
        while node < width:
            node *= 2
            if position >= before + self.chars[node]:
                before += self.chars[node]
                node += 1
        return node, before

    def put(self, node: int, chars: int, tokens: int) -> None:
        chars, tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += chars
            self.tokens[node] += tokens
            node //= 2


def _starts_pretoken(text: str, at: int) -> bool:
    return at in (0, len(text)) or (text[at] == " " and not text[at - 1].isspace() and at + 1 < len(text) and not text[at + 1].isspace())


def edit(text: str, tree: Tree, start: int, length: int, insert: str, encoder: ByteLevelEncoder) -> tuple[str, int]:
    """Apply one edit to the text and its tree; returns the new text and the characters encoded."""
    start = max(0, min(start, len(text)))
    length = max(0, min(length, len(text) - start))
    new = text[:start] + insert + text[start + length :]
    if not text:
        low = high = len(tree.chars) // 2
        begin = end = 0
    else:
        low, begin = tree.find(start)
        high, before = tree.find(max(start, start + length - 1))
        end = before + tree.chars[high]
    grown = len(insert) - length
    first, last = len(tree.chars) // 2, len(tree.chars) - 1
    while low > first and not _starts_pretoken(new, begin):
        low -= 1
        begin -= tree.chars[low]
    while high < last and not _starts_pretoken(new, end + grown):
        high += 1
        end += tree.chars[high]
    part = new[begin : end + grown]
    tree.put(low, len(part), len(next(encoder.whole([part]))))
    for node in range(low + 1, high + 1):
        tree.put(node, 0, 0)
    return new, len(part)


def _trees(texts: pa.Array, encoder: ByteLevelEncoder) -> pa.StructArray:
    # Segments are counted for many rows at once, as each distinct word is encoded once.
    parts = [leaves(x or "") for x in texts.to_pylist()]
    counts = iter(map(len, encoder([p for x in parts for p in x])))
    found = [Tree.over([len(p) for p in x], [next(counts) for _ in x]) for x in parts]
    integers = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array([t.chars for t in found], integers), pa.array([t.tokens for t in found], integers)], ["chars", "tokens"])


def count_tokens(text: Column, vocabulary: str) -> Column:
    """The segment tree of a text's token counts; ``tokens[1]`` is the total. No text counts as empty.

    ``vocabulary`` is the path of a byte-level BPE tokenizer.
    """
    @F.arrow_udf(TREE)
    def trees(texts: pa.Array) -> pa.Array:
        encoder = byte_level_encoder(vocabulary)
        return pa.concat_arrays([_trees(texts.slice(i, TEXTS), encoder) for i in range(0, max(len(texts), 1), TEXTS)])

    return trees(text)


def _recounted(rows: pa.RecordBatch, encoder: ByteLevelEncoder) -> list[dict]:
    out = []
    for text, sums, changes in zip(*(x.to_pylist() for x in rows.columns)):
        new, known, encoded = text or "", Tree(sums["chars"], sums["tokens"]), 0
        for e in sorted((e for e in changes or () if e), key=lambda e: e["start"] or 0, reverse=True):
            new, n = edit(new, known, e["start"] or 0, e["length"] or 0, e["insert"] or "", encoder)
            encoded += n
        out.append({"text": new if changes else text, "tree": {"chars": known.chars, "tokens": known.tokens}, "n_tokens": known.tokens[1], "encoded_chars": encoded})
    return out


def recount(text: Column, tree: Column, edits: Column, vocabulary: str) -> Column:
    """Apply edits to a text and its tree: a struct of ``text, tree, n_tokens, encoded_chars``.

    Positions refer to the text as it was; positions beyond its end mean the end. No edits
    change nothing, and null insertions delete.
    """
    kind = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
    kind = pa.struct([("text", pa.string()), ("tree", kind), ("n_tokens", pa.int64()), ("encoded_chars", pa.int64())])

    @F.arrow_udf(RECOUNT)
    def apply(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        encoder, done = byte_level_encoder(vocabulary), []
        for rows in portions([pa.RecordBatch.from_arrays([texts, trees, edits], ["text", "tree", "edits"])], 256):
            done.append(pa.array(_recounted(rows, encoder), kind))
        return pa.concat_arrays(done) if done else pa.array([], kind)

    return apply(text, tree, edits)
