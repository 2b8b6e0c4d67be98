"""Quality rules on how a text fares under a public tokenizer, within fixed bands per script."""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.tables import portions
from clickweave.llm.tokens import piece_encoder
from clickweave.llm.words import hash_words, split_words, windows

VOCABULARY = "piece_bpe_32k.model"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: Per script: least characters per token, most tokens per word, and the most bits of token
#: entropy asked of a text. The vocabulary has whole words of Latin and Cyrillic but little more
#: than letters of most other scripts, which gives these more tokens and less entropy. Scripts
#: written without spaces have no limit per word.
BANDS = {
    "latin": (1.05, 3.5, 6.2), "cyrillic": (1.2, 4.5, 5.5), "greek": (0.6, 10, 3.0), "hebrew": (0.6, 10, 3.0), "arabic": (0.6, 10, 3.0),
    "indic": (0.5, 16, 3.0), "hangul": (0.5, 10, 3.5), "southeast": (0.5, inf, 3.0), "kana": (0.5, inf, 3.5), "han": (0.5, inf, 3.5), "other": (0.5, inf, 3.0),
}
#: Numbers, names and links take many tokens; so many are free, which matters in short texts only.
FREE_TOKENS = 10
#: A text's token entropy grows with its length: this much at one word, and about so many bits per doubling.
LEAST_ENTROPY, ENTROPY_GROWTH = 2.3, 0.45
#: Entropy can't exceed that of all different tokens, of which short texts need this share.
ENTROPY_SHARE = 0.85
MOST_BYTE_SHARE = 0.2

#: First code points of the ranges that tell scripts apart.
_SCRIPTS = ((0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "other"), (0x590, "hebrew"), (0x600, "arabic"),
            (0x900, "indic"), (0xE00, "southeast"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
            (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"))
_SCHEMA = """doc_id long, language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_tokens long, byte_tokens long, entropy double, in_band boolean"""


def script(text: str) -> str:
    """The script of the middle one of a text's characters, by code point."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    points = points[points > 0x40]
    middle = int(np.median(points)) if len(points) else 0
    return [name for start, name in _SCRIPTS if start <= middle][-1]


def in_band(script: str, n_words: int, word_chars: int, n_tokens: int, byte_tokens: int, entropy: float) -> bool:
    """Whether a text's tokens are as those of prose in its script."""
    if not n_tokens:
        return False
    least_chars, most_tokens, most_entropy = BANDS[script]
    least_entropy = min(LEAST_ENTROPY + ENTROPY_GROWTH * log2(max(n_words, 1)), most_entropy, ENTROPY_SHARE * log2(n_tokens))
    return (
        word_chars >= least_chars * n_tokens and n_tokens <= most_tokens * max(n_words, 1) + FREE_TOKENS
        and entropy >= least_entropy and byte_tokens <= MOST_BYTE_SHARE * n_tokens
    )


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of ``REPEAT_WINDOW`` words found more than once."""
    if len(hashes) < REPEAT_WINDOW:
        return 0
    runs = windows(hashes, REPEAT_WINDOW)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    covered = np.zeros(len(hashes), bool)
    for i in range(REPEAT_WINDOW):
        covered[starts + i] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _measures(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in portions(batches, 256):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            words = [split_words(x) for x in texts]
            rows = []
            for doc_id, language, text, own, ids in zip(
                batch.column("doc_id").to_pylist(), batch.column("language").to_pylist(), texts, words, encoder(words)
            ):
                shares = np.unique(ids, return_counts=True)[1] / max(len(ids), 1)
                written = script(text)
                chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
                tokens = len(ids), int(encoder.is_byte[ids].sum()), float(-(shares * np.log2(shares)).sum())
                rows.append((
                    doc_id, language or written, len(own), chars, sum(map(text.count, "#*$%&|<>")), repeated_lines(text), repeated_words(hash_words(own)),
                    *tokens, in_band(written, len(own), chars, *tokens),
                ))
            names = [x.split()[0] for x in _SCHEMA.split(",")]
            types = [pa.int64(), pa.string(), *[pa.int64()] * 7, pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 11, types)], names)

    return run


def rate_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang"
) -> DataFrame:
    """Measure every text and say whether it is kept.

    ``vocabulary`` is the path of a sentence-piece model with byte fallback. The base rule
    fails texts with fewer than ``LEAST_WORDS`` words or more than ``MOST_REPEATED_PERCENT`` of
    their words in repeated windows. Of the others, those are rejected that have too few
    characters per token, too many tokens per word or too little token entropy for prose in
    their script (``BANDS``), or more than ``MOST_BYTE_SHARE`` of their tokens in bytes, as any
    text has in a script that the vocabulary lacks. The verdict depends on the text alone, not
    on its language label or the other rows. ``language`` is the script where none is given.

    Returns ``doc_id``, the counts ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, then ``base_failed, kept, language, chars_per_token, tokens_per_word,
    byte_share, entropy``. No text counts as empty and fails the base rule. One row per row.
    """
    language = F.nullif(docs[lang_col].cast("string"), F.lit("")) if lang_col else F.lit(None).cast("string")
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"), language.alias("language"))
    measured = rows.mapInArrow(_measures(vocabulary), _SCHEMA).withColumns({
        "chars_per_token": F.coalesce(F.try_divide("word_chars", "n_tokens"), F.lit(0.0)),
        "tokens_per_word": F.coalesce(F.try_divide("n_tokens", "n_words"), F.lit(0.0)),
        "byte_share": F.coalesce(F.try_divide("byte_tokens", "n_tokens"), F.lit(0.0)),
    })
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"),
        "language", "chars_per_token", "tokens_per_word", "byte_share", "entropy",
    )


def _keep_good(path: str, text: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = _measures(path)
        for batch in portions(batches, 256):
            nulls = pa.nulls(len(batch), pa.int64()), pa.nulls(len(batch), pa.string())
            rows = pa.RecordBatch.from_arrays([nulls[0], batch.column(text), nulls[1]], ["doc_id", "text", "language"])
            for found in measure(iter([rows])):
                words, repeated = (found.column(x).to_numpy() for x in ("n_words", "n_repeat_words"))
                good = found.column("in_band").to_numpy(zero_copy_only=False).astype(bool) & (words >= LEAST_WORDS)
                yield batch.filter(pa.array(good & (100 * repeated <= MOST_REPEATED_PERCENT * words)))

    return run


def drop_poor_documents(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Only the documents that :func:`rate_documents` keeps, with all their columns.

    Every row is judged by its own text as it passes, so rows don't move, and missing or
    repeated ids make no difference. The text column must hold strings.
    """
    return docs.mapInArrow(_keep_good(vocabulary, docs.columns.index(text_col)), docs.schema)
