"""Made-up texts for the corpus tests, and the word rule they are judged by."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve wi zo".split()
VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n")]


def prose(rng: random.Random, words: int, line: int = 12) -> str:
    """Random words in lines."""
    out = [rng.choice(VOCABULARY) for _ in range(words)]
    return "\n".join(" ".join(out[i : i + line]) for i in range(0, words, line))


def changed(rng: random.Random, text: str, words: int) -> str:
    """The text with some words replaced."""
    out = text.split(" ")
    for _ in range(words):
        out[rng.randrange(len(out))] = rng.choice(VOCABULARY)
    return " ".join(out)


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)
