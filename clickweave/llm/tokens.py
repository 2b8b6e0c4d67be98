"""Token ids of texts from public tokenizers, with the ids of frequent words kept at hand."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered per Python worker before it starts afresh, some 150 MB.
REMEMBERED = 500_000
#: Words put together at a time, some 30 MB of arrays.
RUN = 1_000_000
#: White space that is not one plain space or line break between two words.
_SPACE = r"\t-\r\x1C-\x20\x{85}\p{Z}"
_ODD_SPACE = rf"[{_SPACE}][{_SPACE}]|[\t\x0B-\r\x1C-\x1F\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]"
#: A Latin word and the ASCII punctuation behind it: two pre-tokens. An apostrophe may belong to either.
_WORD = r"^(?P<start>\r?)(?P<letters>[A-Za-zÀ-ÖØ-öø-ɏ]+)(?P<end>[!-&(-/:-@\[-`{-~]*)$"
#: Byte-level vocabularies write visible Latin-1 bytes as themselves, and the others from code point 256 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SIGNS = np.arange(256, dtype="<u4")
_BYTE_SIGNS[_HIDDEN] = 256 + np.arange(len(_HIDDEN))
_BREAK = chr(_BYTE_SIGNS[0x0A])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return f"{folder.rstrip('/')}/{name}"


class Remembered:
    """Encodes many short strings, each distinct one once."""

    def __init__(self, encode: Callable[[list], Iterable[Sequence[int]]]):
        self.encode, self.known = encode, {}

    def lookup(self, lists: list[list]) -> dict:
        """A mapping from every string in the lists to its ids as 32-bit integers."""
        known = self.known
        wanted = set().union(*lists)
        new = list(wanted.difference(known))
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(wanted)
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            known.update(zip(part, (array("I", ids).tobytes() for ids in self.encode(part))))
        return known


class Lists:
    """Lists of ids laid end to end."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes = ids, sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def of(cls, lists: Iterable[Sequence[int]]) -> Lists:
        lists = [np.array(x, np.uint32) for x in lists]
        return cls(np.concatenate([np.empty(0, np.uint32), *lists]), np.array([len(x) for x in lists], np.int64))

    def take(self, which: np.ndarray) -> np.ndarray:
        """The ids of the lists with these numbers, end to end."""
        sizes = self.sizes[which]
        shift = self.starts[which] - (np.cumsum(sizes) - sizes)
        return self.ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]

    def __add__(self, other: Lists) -> Lists:
        return Lists(np.concatenate([self.ids, other.ids]), np.concatenate([self.sizes, other.sizes]))


class ByteLevelEncoder:
    """Byte-level BPE ids of whole texts.

    The tokenizer first splits a text into pre-tokens and never merges across them. A single
    space or line break between two visible characters always starts a new one, so the words
    between such places can be encoded apart, each distinct one once; other texts are encoded
    whole. Plain words are split from their punctuation here and go straight to the tokenizer's
    model. Words stay in Arrow and numpy arrays all the way, never one Python object each.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Split

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = Split(_BREAK, "isolated")
        self.line_break = self.tokenizer.token_to_id(_BREAK)

    def whole(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text by the tokenizer alone, which is quickest for a few short ones."""
        return (x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _pretokens(self, parts: pa.StringArray) -> Lists:
        # Each goes to the model with a line break behind it, whose id then ends its own ids.
        ids, ends, done = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)], 0
        for i in range(0, len(parts), 50_000):
            some = parts[i : i + 50_000]
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some), "\n")[0].as_py() + "\n"
            signs = _BYTE_SIGNS[np.frombuffer(joined.encode(), np.uint8)].tobytes().decode("utf-32-le")
            found = np.array(self.model.encode_batch_fast([signs], add_special_tokens=False)[0].ids, np.uint32)
            breaks = np.flatnonzero(found == self.line_break)
            ids.append(np.delete(found, breaks))
            ends.append(breaks - np.arange(len(breaks)) + done)
            done += len(ids[-1])
        return Lists(np.concatenate(ids), np.diff(np.concatenate(ends)))

    def _words(self, words: pa.StringArray) -> Lists:
        """Ids of distinct words: one stands for " word", or for itself if marked by a carriage return."""
        parts = pc.extract_regex(words, _WORD)
        plain = parts.is_valid()
        others = [w[1:] if w[:1] == "\r" else w if w == "\n" else " " + w for w in words.filter(pc.invert(plain)).to_pylist()]
        start, letters, end = parts.filter(plain).flatten()
        stems = pc.binary_join_element_wise(pc.if_else(pc.equal(start, ""), " ", ""), letters, "")
        coded = pa.concat_arrays([stems, end]).dictionary_encode()
        pretokens, which = self._pretokens(coded.dictionary), coded.indices.to_numpy().reshape(2, -1)
        found = Lists(pretokens.take(which.T.ravel()), pretokens.sizes[which].sum(axis=0)) + Lists.of(self.whole(others))
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(plain, np.cumsum(plain) - 1, len(stems) + np.cumsum(~plain) - 1)
        found.starts, found.sizes = found.starts[place], found.sizes[place]
        return found

    def runs(self, texts: pa.StringArray) -> Iterator[tuple[int, Lists]]:
        """The ids of all texts, in runs of neighbours: the first one's number, and a list for each."""
        odd = pc.match_substring_regex(texts, _ODD_SPACE)
        marked = pc.replace_substring(texts.filter(pc.invert(odd)), "\n", " \n \r")
        split = pc.split_pattern(pc.binary_join_element_wise("\r", marked, ""), " ")
        coded = split.flatten().dictionary_encode()
        # A text with odd white space counts as one word of its own.
        known = self._words(coded.dictionary)
        whole = Lists.of(self.whole(texts.filter(odd).to_pylist()))
        starts = np.concatenate([known.starts, whole.starts + len(known.ids)])
        n_words = len(known.sizes)
        known = known + whole
        known.starts = starts
        odd = odd.to_numpy(zero_copy_only=False)
        sizes = np.ones(len(texts), np.int64)
        sizes[~odd] = pc.list_value_length(split).to_numpy()
        which = np.empty(sizes.sum(), np.int32)
        alone = np.repeat(odd, sizes)
        which[alone] = n_words + np.arange(odd.sum())
        which[~alone] = coded.indices.to_numpy()
        ends = np.cumsum(sizes)
        first = 0
        while first < len(texts):
            begin = ends[first] - sizes[first]
            last = max(first + 1, int(np.searchsorted(ends, begin + RUN, side="right")))
            mine = which[begin : ends[last - 1]]
            counts = np.add.reduceat(known.sizes[mine], ends[first:last] - sizes[first:last] - begin)
            yield first, Lists(known.take(mine), counts)
            first = last

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        runs = (run for _, run in self.runs(pa.array(texts, pa.string())))
        return [ids for run in runs for ids in np.split(run.ids, run.starts[1:])]


class PieceEncoder:
    """Ids of a sentence-piece vocabulary with byte fallback, word by word."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        self.words = Remembered(lambda words: model.encode([w.decode("utf-8", "replace") for w in words], num_threads=1))

    def __call__(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        known = self.words.lookup(texts)
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32) for words in texts]


@cache
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder per Python worker, kept between tasks."""
    return ByteLevelEncoder(path)


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, kept between tasks."""
    return PieceEncoder(path)
