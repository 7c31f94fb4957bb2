"""Corpus steps on repeated rows and unclear ids.  All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from tallyhouse.llm import near_copies, repeated_text

SCHEMA = "doc_id bigint, text string, lang string, source string, ranges int, of string, row string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(3, 9))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 1, "o", "r") for i, t in rows], SCHEMA).repartition(3)


def kept(docs) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)


def test_one_row_of_each_text_stays(spark):
    one, two, other = prose(1, 80), prose(2, 80), prose(3, 80)
    near = one + " more"
    rows = [(5, one), (5, one), (5, two), (7, near), (None, one), (None, other), (None, other), (8, ""),
            (9, None)]
    docs = table(spark, rows * 2)
    dropped = near_copies.drop_near_copies(docs)
    assert dropped.columns == docs.columns
    # the empty text and NULL have no copies but themselves
    assert kept(dropped) == sorted(
        [(5, one), (5, two), (None, other), (8, ""), (9, None)], key=repr)


def test_cuts_meet_the_right_text(spark):
    passage, first, second, third = prose(4, 40), prose(5, 90), prose(6, 90), prose(7, 90)
    rows = [(1, passage), (2, first), (2, f"{passage} {second}"), (None, third), (None, f"{third} end"), (4, "")]
    docs = table(spark, rows + rows[:1])
    cut = repeated_text.cut_repeats(docs)
    assert cut.columns == docs.columns
    texts = [text for _, text in kept(cut)]
    assert texts.count(passage) == 2 and first in texts
    assert any(text.endswith(second) and len(text) < len(second) + 5 for text in texts)
    # of the two texts without an id, one is whole and the other one's passage is gone
    assert sum(text.startswith(third) for text in texts) == 1
    assert len(texts) in (5, 6)


def test_doubled_input_gives_the_same_corpus(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    results = []
    for given in (docs, docs.union(docs)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            given = stage(spark, given, sf0001)
            given = near_copies.stored(given, "test-stage")
        results.append(kept(given))
        assert given.columns == docs.columns
    assert results[0] == results[1] and len(results[0]) > 50


def test_only_texts_with_repeats_are_cut(spark):
    passage = prose(8, 40)
    docs = table(spark, [(1, f"{passage} one"), (2, f"{passage} two"), (3, prose(9, 40))])
    plan = repeated_text.cut_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    # The plan lists a step above its inputs: cutting belongs to one input of the union.
    assert plan.count("ArrowEvalPython [cut(") == 1
    assert plan.index("Union") < plan.index("ArrowEvalPython [cut(")
