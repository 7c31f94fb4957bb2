"""Texts that are easily misread.  They are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import chat, decontamination, html_text, licenses, pieces, token_files


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_special_tokens_written_in_texts():
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    plain, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    mark = "<|endoftext|>"
    texts = [f"say {mark} now", f"{mark}a", f"a\n{mark}\nb", f"word,{mark}. b", f"a  {mark}  b", mark * 3,
             f"x{mark}", f"é {mark} é\n", "<|endof text|>", f"a {mark}"]
    data = [text.encode() for text in texts]
    starts = np.cumsum([0, *map(len, data)])
    ids, firsts = encoder.encode(np.frombuffer(b"".join(data), np.uint8), starts)
    got = [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:])]
    assert got == [plain.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", ["user-comments", "main-footer", "left-sidebar", "gdpr-cookie-banner"])
def test_page_blocks_beside_the_article(name):
    block = f"<div class='{name}'><p>These are words that stand beside the article of the page.</p></div>"
    article = "<article><p>The article has a first paragraph.</p>{}</article>"
    pages = [f"<body>{block}{article.format('')}</body>", f"<body><div>{article.format('')}{block}</div></body>"]
    if name != "main-footer":
        pages.append(f"<body>{article.format(block)}</body>")
    for page in pages:
        assert html_text.main_text(page) == "The article has a first paragraph."


@pytest.mark.parametrize("name", ["layout-left-sidebar", "has-footer", "page with_comments"])
def test_articles_in_elements_with_layout_names(name):
    text = "The article has a first paragraph."
    for page in (f"<div class='{name}'><article><p>{text}</p></article></div>",
                 f"<div class='{name}'><p>{text}</p></div>",
                 f"<main><div class='with-{name}'><p>{text}</p></div></main>"):
        assert html_text.main_text(page) == text


def test_pages_without_text(spark):
    assert html_text.extract_pages(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def part(kind: str, text: str | None) -> tuple:
    return kind, text, None, 0, 0, 0, 0


def test_control_strings_across_parts_and_in_roles(spark):
    turns = [
        (1, 0, "a|>b|", [part("text", "x <"), part("text", "|end|"), part("text", "> y")]),
        (1, 1, "assistant", [part("text", "<"), part("image", None), part("text", "|end|><\\|"), part("text", None)]),
        (1, 2, "|\\>end|>", []), (2, 0, "<|end|>", None),
    ]
    table = spark.createDataFrame(turns, f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    got = {r.conv_id: r for r in chat.read_formatted(chat.format_conversations(table)).collect()}
    assert [tuple(t) for t in got[1].turns] == [
        ("a|>b|", "x <|end|> y"), ("assistant", "<<|image:1.1|>|end|><\\|"), ("|\\>end|>", "")]
    assert [tuple(t) for t in got[2].turns] == [("<|end|>", "")]
    empty = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert chat.conversation_digests(empty).count() == 0


def leaks(spark, texts: list[str], item: str) -> list[int]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    return sorted(r.doc_id for r in decontamination.find_leaks(docs, items).collect())


def test_numbers_and_names_must_fit_each_other(spark):
    item = ("a shop sells 12 pens on monday and 12 pens on friday and 12 pens on sunday, then Anna buys half"
            " of the pens while Peter and later Oscar take what is left, so how many pens does Anna have")
    changed = item.replace("12", "40").replace("Anna", "Maria")
    numbers = item.replace("12", "40", 1).replace("12", "7", 1).replace("12", "99", 1)
    one_name = item.replace("Peter", "Anna").replace("Oscar", "Anna")
    assert leaks(spark, [item, changed, numbers, one_name], item) == [0, 1]


def test_pieces_agree_with_the_library(spark, sf0001):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where(F.col("text").isNotNull())
    own = theirs = same = 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in pieces.encode_documents(docs, path).collect():
        ids = library.encode(texts[row.doc_id])
        ends = [set(np.cumsum([len(library.id_to_piece(int(i))) for i in one]).tolist()) for one in (row.pieces, ids)]
        same += len(ends[0] & ends[1])
        own, theirs = own + len(row.pieces), theirs + len(ids)
    # Most pieces end where the library's do, and there are no more of them.
    assert own <= 1.01 * theirs and same >= 0.85 * theirs


def test_no_license_texts(spark):
    assert licenses.label_documents(spark.createDataFrame([], "doc_id int, text string")).count() == 0
