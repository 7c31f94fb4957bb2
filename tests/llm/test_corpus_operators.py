"""Corpus operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tallyhouse.llm import (
    arrays,
    chat,
    components,
    decontamination,
    html_text,
    licenses,
    mixing,
    near_copies,
    pieces,
    quality,
    repeated_text,
    token_files,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, kept string"
VOCABULARY = ["".join(p) for p in zip("abcdefghijklmnopqrst" * 3, "aeioué" * 10, "nrstlm" * 10)]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts with copies, near copies, shared passages, odd ones, and a very long one."""
    rng = random.Random(5)
    own = [sentence(rng, rng.randint(20, 120)) for _ in range(40)]
    passage = sentence(rng, 40)
    near = own[0].split()
    near[5] = "changed"
    texts = own + [own[1]] * 3 + [" ".join(near), own[2] + " " + passage, passage + own[3]]
    texts += [None, "", " \n\t ", "one", "two words", "x" * 5000, "a  b\n\n c\n", "日本語 text 😀",
              "ABC " * 30, sentence(rng, 20_000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", 0, "?") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_measures(docs, empty, texts):
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = got[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality.keep_good_documents(docs).columns == docs.columns
    assert quality.judge_documents(empty).count() == 0


def test_outliers_of_a_group_are_dropped(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 50), "en", "s") for i in range(300)]
    rows.append((300, sentence(rng, 50).replace(" ", "### "), "en", "s"))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    assert [r.doc_id for r in quality.judge_documents(table).where("not kept").collect()] == [300]


def test_near_copies(docs, empty, texts):
    sets = []
    for text in texts:
        words = WORD.findall(lowered(text))
        shingles = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
        sets.append(shingles or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = {r.doc_id: r for r in near_copies.group_near_copies(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_copies.group_near_copies(empty).count() == 0


def test_near_copies_in_a_crowd(spark):
    """Texts of one template are all alike, but only few of them are alike enough."""
    rng = random.Random(8)

    def own(words: int) -> list[str]:
        return [f"{rng.getrandbits(40):x}" for _ in range(words)]

    template = own(400)
    texts = [template + own(42) for _ in range(1500)]
    for i in range(0, 120, 2):  # a pair shares some more words than the template
        texts[i + 1][400:412] = texts[i][400:412]
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]

    def similarity(i: int, j: int) -> float:
        return len(sets[i] & sets[j]) / len(sets[i] | sets[j])

    assert similarity(0, 2) < 0.85 < similarity(0, 1) < 0.88
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8)
    got = {r.doc_id: r.component_id for r in near_copies.group_near_copies(docs).collect()}
    assert got == {i: i - 1 if i < 120 and i % 2 else i for i in range(1500)}


def test_corpus_drops_copies_from_80_percent(spark):
    words = [f"w{i}" for i in range(204)]
    near = words[:180] + [f"v{i}" for i in range(24)]  # 176 of 224 shingles are common: 79 %
    nearer = words[:185] + [f"u{i}" for i in range(19)]  # 181 of 219: 83 %
    rows = [(i, " ".join(text)) for i, text in enumerate([words, nearer, near[::-1], words[::-1]])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert near_copies.drop_near_copies(docs, 85).count() == 4
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, 2), (7, 2)]
    got = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    want = {i: 100 for i in range(100, 161)} | {1: 1, 2: 1, 7: 1}
    assert {r.node: r.label for r in got.collect()} == want


def test_repeated_passages(docs, empty, texts):
    got = {r.doc_id: r for r in repeated_text.measure_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"x" * 100
            seen.add(string)
        rest = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"x+", bytes(gone)))
        row = got[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(data) - len(rest), spans)
        assert row.kept_sha256 == hashlib.sha256(rest).hexdigest()
    assert repeated_text.cut_repeats(docs).columns == docs.columns
    assert repeated_text.measure_repeats(empty).count() == 0


def test_filters_of_repeated_places_stay_selective(spark, docs, monkeypatch):
    want = sorted(repeated_text.measure_repeats(docs).collect())
    filled, make = [], repeated_text.key_filter

    def counted(keys, key):
        if keys.columns == ["place"]:
            filled.append(keys.count())
        return make(keys, key)

    monkeypatch.setattr(repeated_text, "key_filter", counted)
    monkeypatch.setattr(repeated_text, "PLACES_IN_FILTER", 5)
    assert sorted(repeated_text.measure_repeats(docs).collect()) == want
    assert len(filled) == -(-sum(filled) // 5) > 1


def test_texts_that_share_a_short_phrase_are_not_compared():
    phrase = "a phrase of some fifty bytes that many texts share"
    rng = random.Random(8)
    rows = [f"{rng.randbytes(90).hex()} {phrase} {rng.randbytes(90).hex()}" for _ in range(200)]
    docs = pa.RecordBatch.from_pydict({"doc_id": range(200), "text": rows})
    (found,) = repeated_text._sorted_bucket(repeated_text._suffixes(iter([docs])))
    # only the bucket's two ends
    assert found.num_rows == 2


def test_multikey_order():
    rng = np.random.default_rng(3)
    keys = [rng.integers(0, 4, 500) for _ in range(3)] + [np.arange(500)]
    assert (repeated_text.multikey_order(keys) == np.lexsort(keys[::-1])).all()


def test_leaks_with_other_numbers_and_names(spark, empty):
    item = ("If Anna has 12 apples and gives 5 kg of them to Peter how many apples will Anna have"
            " left after she eats the rest of them today")
    other = item.replace("Anna", "Maria").replace("12", "30").replace("Peter", "Oscar")
    mixed = other.replace("will Maria", "will Tim")
    rows = [(0, f"Once. {item}. Then"), (1, f"Q: {other}!"), (2, mixed), (3, None), (4, "apples")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(9, item), (8, None)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.exact) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 9, True), (1, 9, False)}
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, items).collect()) == [2, 3, 4]
    assert decontamination.find_leaks(empty, items).count() == 0


def test_leaks_are_judged_by_occurrence(spark):
    item = ("a box holds 6 red pens and 6 blue pens while the other box holds 4 green pens so how"
            " many pens does Anna find in both of the boxes")
    other = item.replace("6 red", "8 red").replace("6 blue", "9 blue").replace("Anna", "Maria")
    third = item.replace("6 red", "2 red").replace("6 blue", "3 blue").replace("4", "7")
    third = third.replace("Anna", "Oscar")
    texts = [other, f"{item}. {other}.", f"{other}. Now, {third}."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(9, item)], "item_id bigint, text string")
    found = {r.doc_id: r.exact for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {0: False, 1: True, 2: False}


def test_leaks_of_short_and_number_heavy_items(spark):
    items = ["What is 15 percent of 80 dollars plus 20 percent of 50 dollars?", "What is 7 times 8?",
             "Anna buys ten red apples. Anna eats three of them. Anna sells two more. How many are left?"]
    texts = [items[0], items[0].replace("80", "90"), f"Now: {items[1].lower()} Yes", "What is 7 times 9?",
             items[2].replace("Anna", "Maria"), "What is left?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = decontamination.find_leaks(docs, table).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in rows} == {
        (0, 0, True), (1, 0, False), (2, 1, True), (4, 2, False)}


def test_pieces_are_the_best_path_and_decode(docs, empty, texts):
    model = tokenizer("piece_bpe_32k.model")
    vocabulary = pieces.Pieces(model)
    scores = {piece: (i, score) for piece, i, score in vocabulary.rows}

    def best_score(word: str) -> float:
        best = [0.0]
        for end in range(1, len(word) + 1):
            options = [best[b] + scores[word[b:end]][1]
                       for b in range(max(0, end - vocabulary.longest), end) if word[b:end] in scores]
            best.append(max(options or [best[-1] + vocabulary.unknown_score]))
        return best[-1]

    encoded = pieces.encode_documents(docs, model).cache()
    by_id = {i: score for i, score in scores.values()}
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(r.restored for r in rows.values())
    for i in range(20):
        total = sum(by_id[piece] for piece in rows[i].pieces)
        assert math.isclose(total, best_score(" " + texts[i]))
    back = {r.doc_id: r.text for r in pieces.decode_documents(encoded, model).collect()}
    assert back == {i: text or "" for i, text in enumerate(texts)}
    assert pieces.encode_documents(empty, model).count() == 0


def test_token_files(spark, docs, empty, texts, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"file://{tmp_path}/t", path, 2)
    rows = token_files.read_token_files(spark, f"file://{tmp_path}/t").orderBy("start").collect()
    start = 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(row) == (i, start, len(ids), crc)
        start += len(ids)


def test_license_templates(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this"
             " software and associated documentation files (the Software), to deal in the Software"
             " without restriction")
    terms = (", including without limitation the rights to use, copy, modify, merge, publish, distribute,"
             " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
             " furnished to do so, subject to the following conditions: The above copyright notice and this"
             " permission notice shall be included in all copies or substantial portions of the Software. ")
    warranty = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,"
                " INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR"
                " PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE"
                " FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR"
                " OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER"
                " DEALINGS IN THE SOFTWARE.")
    opening, grant = grant, grant + terms + warranty
    added = opening + terms + "The Software shall be used for Good, not Evil. " + warranty
    changed = notice + " (the License); you may not use this file except on Sundays."
    free = ("free software: you can redistribute it and/or modify it under the terms of the GNU General"
            " Public License as published by the Free Software Foundation, either version 3 of the License,"
            " or (at your option) any later version.")
    hope = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
            " without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See"
            " the GNU General Public License for more details.")
    rows = [(6, opening), (7, added), (8, changed), (9, f"{notice}. The license is short."),
            (10, free + hope), (11, free + " It was written by two friends in a small town, long ago."),
            (12, free + hope.replace("PARTICULAR", "SPECIAL")), (0, f"a {notice}."), (1, "the apache license"), (2, grant), (3, None),
            (4, grant.replace("without", "with")), (5, "Released under the MIT License, cc by 4")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.n_base, r.first_word, r.labels, r.score)
           for r in licenses.label_documents(table).collect()}
    assert got == {
        0: (1, 4, "apache,apache-2.0", 1.0), 1: (1, 1, "apache", 0.5),
        2: (0, None, "mit-notice", 1.0), 3: (0, None, "", 0.0), 4: (0, None, "", 0.0),
        5: (2, 3, "cc-by,mit,mit-notice", 1.0), 6: (0, None, "", 0.0), 7: (0, None, "", 0.0),
        8: (1, 3, "apache", 0.5), 9: (1, 3, "apache,apache-2.0", 1.0), 10: (2, 15, "gpl,gpl-3.0", 1.0),
        11: (1, 15, "gpl,gpl-3.0", 1.0), 12: (2, 15, "gpl", 0.5)}


def test_page_text():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div id="cookie-notice">We use cookies</div><article><header><h1>Head&amp;line</h1></header>
    <p>First   paragraph of the article, with <b>some</b> words<br>in it.<p>Short.
    <aside>Aside</aside><form>Form</form><script>var a = "<p>no</p>";</script>
    <section class="comments"><p>A reader's comment that is quite long, too</p></section></article>
    <div class="sidebar"><ul><li>Links</li></ul></div><footer>Foot</footer></body></html>"""
    want = "Head&line\n\nFirst paragraph of the article, with some words in it.\n\nShort."
    assert html_text.main_text(page) == want
    assert html_text.main_text(None) == html_text.main_text("") == ""


@pytest.mark.parametrize("around", [
    "<main class='content no-sidebar'>", "<div class='post with-comments'>",
    "<div class='sidebar'><article>", "<form id='form'><main class='widget'>"])
def test_page_text_in_elements_with_layout_names(around):
    page = f"""<body>{around}<p>The article has a first paragraph.</p><div class='ad-box'>Buy this</div>
    <section class='comments'><article class='comment'>A comment</article></section>"""
    assert html_text.main_text(page) == "The article has a first paragraph."


def test_chat_round_trip(spark):
    # made-up turns that hold control strings
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]<|end|>"), (1, 1, "assistant", "<\\|end|> <"),
            (2, 0, None, None), (1, 2, "assistant", "|>b")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    turns = turns.withColumn("parts", chat.text_parts(turns["text"]))
    formatted = chat.format_conversations(turns)
    back = {r.conv_id: r for r in chat.read_formatted(formatted).collect()}
    assert [tuple(t) for t in back[1].turns] == [tuple(r[2:]) for r in rows if r[0] == 1]
    assert back[1].loss_text == "<\\|end|> <|>b"
    assert [tuple(t) for t in back[2].turns] == [("", "")]


def test_chat_attachments(spark):
    part = "array(named_struct('type','text','text','see','uri',null,'width',0,'height',0,'duration_ms',0L," \
           "'pages',0), named_struct('type','image','text',null,'uri','u','width',56,'height',29," \
           "'duration_ms',0L,'pages',0))"
    turns = spark.range(1).selectExpr("id conv_id", "0 turn", "'user' role", f"{part} parts")
    row = chat.format_conversations(turns).first()
    assert row.formatted == "<|user|>see<|image:0.1|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "u", 4)]


def test_scores(docs, empty, texts):
    got = {r.doc_id: r for r in mixing.score_documents(docs).collect()}
    tokens = [[*WORD.findall(lowered(text)), "\n"] for text in texts]
    counts = Counter(t for i, ts in enumerate(tokens) if zlib.crc32(str(i).encode()) % 7 != 2 for t in ts)
    total = sum(counts.values())
    for i, ts in enumerate(tokens):
        want = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts)
        row = got[i]
        assert (row.n_tokens, row.train_tokens) == (len(ts), total)
        assert row.n_known == sum(t in counts for t in ts)
        assert math.isclose(row.base_score, want, rel_tol=1e-9)
        assert row.score < 0
    held_out = [r for r in got.values() if r.held_out and r.n_tokens > 15]
    # far below the 8 bits of a byte on texts that the model has not learned from
    assert sum(r.bits_per_byte for r in held_out) / len(held_out) < 4
    assert mixing.score_documents(empty).count() == 0


def test_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    code = mixing.PrefixCode(rng.integers(0, 1000, 257))
    odds = rng.normal(0, 2, (mixing.CONTEXTS, 1 << mixing.TABLE_BITS)).astype(np.float32)
    empty = 2.0 ** -mixing.text_bits(np.zeros(0, np.uint8), np.array([0, 0]), code, odds)[0]
    which, node, bit = mixing._decisions(code, np.arange(257))
    assert 0 < empty < 1
    assert math.isclose(sum(2.0 ** -code.length.astype(float)), 1.0)


def test_symbols_after_equal_contexts_are_counted_together(monkeypatch):
    texts = ["to be or not to be " * 500, "", "été " * 300, None]
    column = pa.array(texts, pa.string())
    code = mixing.PrefixCode(np.bincount(np.frombuffer("".join(filter(None, texts)).encode(), np.uint8), minlength=257))
    want = np.zeros((mixing.CONTEXTS, 2 << mixing.TABLE_BITS), np.uint32)
    decisions = 0
    for _, data, starts in arrays.text_blocks(column):
        symbols, _, contexts = mixing._symbols(data, starts)
        length, node, bit = mixing._decisions(code, symbols)
        decisions += len(node)
        for row, context in zip(want, contexts):
            np.add.at(row, mixing._slots(context, length, node) * np.uint32(2) + bit, 1)
    looked_up = []
    slots = mixing._slots
    monkeypatch.setattr(mixing, "_slots", lambda *args: looked_up.append(len(args[2])) or slots(*args))
    slices = mixing._counted(code)(iter([pa.RecordBatch.from_arrays([column], ["text"])]))
    got = np.concatenate([np.frombuffer(s.column("counts")[0].as_py(), np.uint32) for s in slices])
    assert (got == want.reshape(-1)).all()
    assert sum(looked_up) < decisions / 10


def test_score_does_not_depend_on_texts_beside_it():
    rng = np.random.default_rng(1)
    code = mixing.PrefixCode(rng.integers(0, 1000, 257))
    odds = rng.normal(0, 2, (mixing.CONTEXTS, 1 << mixing.TABLE_BITS)).astype(np.float32)
    sizes = [0, 700, 511, 5000, 512, 0, 1024, 3, 1023]
    texts = [rng.integers(97, 110, size).astype(np.uint8) for size in sizes]
    together = mixing.text_bits(np.concatenate(texts), np.cumsum([0, *sizes]), code, odds)
    alone = [mixing.text_bits(text, np.array([0, len(text)]), code, odds)[0] for text in texts]
    assert np.allclose(together, alone, rtol=1e-6)
