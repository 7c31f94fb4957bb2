"""Spelling variants against a comparison of all pairs.  The words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyhouse.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    counts = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in RUN.findall(t or "")
    )
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    best = {w: min(near[w], key=lambda o: (-words[o], o)) for w in words if near[w]}
    form = {w: o for w, o in best.items() if words[o] >= 5 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {
        w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w)))
        for w, n in words.items()
    }


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(8)
    words = ["colour", "Crème-brûlée", "listening", "aaaaaaaaa", "banana", "×÷×÷×÷", "ab" * 150]
    words += ["".join(rng.choices("abcé", k=rng.randint(6, 8))) for _ in range(300)]
    texts: list[str | None] = [None, "", " 12 ", "short words"]
    for number, word in enumerate(words):
        times = rng.choice([4, 5, 6, 30, 160])
        texts.append(" ".join([word] * times))
        place = rng.randrange(len(word))
        texts.append(" ".join([word[:place] + "x" + word[place + number % 2 :]] * (times // 5)))
    # Frequencies that grow fivefold from word to word make a chain of forms.
    for k, word in enumerate(["zzzzzz", "zzzzzy", "zzzzyy", "zzzyyy"]):
        texts.append(f"{word}, " * 5 ** (k + 1))
    return texts


def rows(table) -> dict[str, tuple]:
    found = table.collect()
    assert len({r.word for r in found}) == len(found)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}


@pytest.mark.parametrize("cell", [20_000, 40])
def test_variants_equal_all_pairs(spark, texts, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "PORTION", 500)
    docs = spark.createDataFrame([(t, 1, "n") for t in texts], "text string, n int, word string")
    got = rows(spelling.group_spellings(docs.repartition(3)))
    assert got == expected(texts)
    assert got["zzzzzz"][:2] == ("zzzzzy", "zzzyyy")


def test_lengths_that_the_sample_lacks(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "SAMPLE", 8)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert rows(spelling.group_spellings(docs)) == expected(texts)


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "text string")).count() == 0
    rare = spark.createDataFrame([("rarely seen wordss",), (None,)], "text string")
    assert spelling.group_spellings(rare).count() == 0
