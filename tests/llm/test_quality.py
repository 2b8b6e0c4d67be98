"""Quality counts against plain Python, and texts that fall outside their script's band."""

import random
import re

import pytest
from prose import WORD, prose

from clickweave.llm import quality

SCHEMA = "doc_id long, text string, lang string, kept string"


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    texts = [prose(rng, rng.randrange(5, 90)) for _ in range(80)]
    line = prose(rng, 12)
    texts += [None, "", " \n\t", "one", f"{line}\n{line}\n{line}", "a b c d e " * 4, "# * $ % & | < > x y z w", "é ü \x0b 字 字\x1fx", f"{line}\r\n{line}\n \n \n"]
    return list(enumerate(texts))


def test_counts_equal_plain_python(spark, vocabularies, rows):
    docs = spark.createDataFrame([(i, t, "xx", "x") for i, t in rows], SCHEMA)
    found = {r.doc_id: r for r in quality.rate_documents(docs, f"{vocabularies}/{quality.VOCABULARY}").collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        r, counts = found[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, text
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.base_failed and r.kept)


def test_noise_leaves_the_band_and_prose_stays(spark, vocabularies):
    rng = random.Random(14)
    good = [(i, prose(rng, 120), "xx", "x") for i in range(200)]
    # Made-up noise: characters without any order.
    noise = [(1000 + i, " ".join("".join(rng.choices("qxzjkvwy0123456789^~@", k=9)) for _ in range(120)), "xx", "x") for i in range(10)]
    docs = spark.createDataFrame([*good, *noise, (None, prose(rng, 50), None, None)], SCHEMA)
    kept = quality.drop_poor_documents(docs, f"{vocabularies}/{quality.VOCABULARY}")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert not {i for i, *_ in noise} & set(ids)
    assert len(ids) >= 0.97 * len(good)


def test_noise_goes_from_a_table_of_any_size(spark, vocabularies):
    rng = random.Random(16)
    # Made-up noise: characters without order, words with signs behind them, and characters that are spelled in bytes.
    noise = [
        " ".join("".join(rng.choices("qxzjkvwy0123456789^~@", k=9)) for _ in range(120)),
        " ".join(w + rng.choice("%&$*") * 3 + rng.choice("#^~") * 2 for w in prose(rng, 120).split()),
        " ".join("".join(chr(rng.randrange(0x1200, 0x1240)) for _ in range(5)) for _ in range(60)),
    ]
    docs = spark.createDataFrame([(1, prose(rng, 120), "rare", "x"), *[(i, t, "rare", "x") for i, t in enumerate(noise, 2)]], SCHEMA)
    for rows in (docs, *[docs.where(f"doc_id = {i}") for i in (1, 2)]):
        found = {r.doc_id: r.kept for r in quality.rate_documents(rows, f"{vocabularies}/{quality.VOCABULARY}").collect()}
        assert found == {i: i == 1 for i in found} and found


@pytest.mark.parametrize("text", [
    "All human beings are born free and equal in dignity and rights.",
    "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler ve birbirlerine karşı kardeşlik zihniyeti ile hareket etmelidirler.",
    "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
    "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα.",
    "يولد جميع الناس أحرارا متساوين في الكرامة والحقوق. وقد وهبوا عقلا وضميرا",
    "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है।",
    "மனிதப் பிறவியினர் சகலரும் சுதந்திரமாகவே பிறக்கின்றனர்; அவர்கள் மதிப்பிலும், உரிமைகளிலும் சமமானவர்கள், அவர்கள் நியாயத்தையும் மனச்சாட்சியையும் இயற்பண்பாகப் பெற்றவர்கள்.",
    "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았으며",
])
def test_prose_of_many_languages_stays(spark, vocabularies, text):
    [row] = quality.rate_documents(spark.createDataFrame([(1, text, None, "x")], SCHEMA), f"{vocabularies}/{quality.VOCABULARY}").collect()
    assert row.kept


def test_scripts_without_a_language():
    assert [quality.script(x) for x in ("plain words", "обычные слова", "普通的字", "123", "")] == ["latin", "cyrillic", "han", "latin", "latin"]


def test_empty_table(spark, vocabularies):
    assert quality.rate_documents(spark.createDataFrame([], SCHEMA), f"{vocabularies}/{quality.VOCABULARY}").collect() == []
