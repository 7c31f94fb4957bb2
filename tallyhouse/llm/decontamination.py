"""Benchmark items that occur in documents, also with other numbers, names and units.

Texts are brought to a template form: numbers, names (capitalised words, also those that
begin a sentence) and units (after a number) become typed placeholders, other words are
lower case.  Windows of template words are joined by their fingerprints; a window grows
until it has enough words besides names and numbers.  An item too short for any window is
searched for as a whole, with its own words and numbers.  A document holds
an item when one place in it has enough of the item's windows, and when each name, unit and
number of the item corresponds to one value there, and each name there to one of the item.
An item may use the same number for different things, so numbers are told apart by the word
that follows them, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    LOWER,
    NOT_ALPHANUMERIC,
    Fingerprints,
    byte_set,
    mixed,
    runs,
    text_blocks,
    tidy,
)
from tallyhouse.llm.keyfilter import key_filter, may_contain, without
from tallyhouse.llm.tables import stored

# A window has at least this many words ...
WINDOW_WORDS = 8
# ... and this many that are no names or numbers; fewer say nothing about its source.
MIN_FIXED_WORDS = 5
# A document holds an item when it has this share of the item's windows ...
MIN_SHARE = 0.5
# ... and this share of the pairs of placeholder values fit each other.
MIN_CONSISTENT = 0.9
# Windows belong to one occurrence when the beginnings of the item that they point to are no
# further apart than this, so that a name may be replaced by a longer one.
MAX_SHIFT = 3

UNITS = (
    "c cm days dollars euros f feet ft g gb grams hours hz inches kb kg kilograms kilometers km kw l"
    " lb liters m mb meters mg miles minutes ml mm months mph percent pounds seconds tons volts watts"
    " weeks years"
).split()

_DIGITS, _CAPITALS = byte_set((0x30, 0x39)), byte_set((0x41, 0x5A))
_NUMBER, _NAME, _UNIT = np.array([1, 2, 3], np.uint64)
_SCHEMA = "at int, template bigint, slots array<bigint>, roles array<bigint>, whole int"


def _prints(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    begins, ends, _ = runs(data, np.array([0, len(data)]), NOT_ALPHANUMERIC)
    return np.sort(Fingerprints(data).of(begins, ends))


_UNIT_PRINTS = _prints(UNITS)


def _templates(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template windows of a block: first word, end, fingerprint; and of all words: the value,
    whether it is a placeholder, its role; and the index of each text's first word."""
    begins, ends, firsts = runs(data, starts, NOT_ALPHANUMERIC)
    values = Fingerprints(LOWER[data]).of(begins, ends)
    follows = np.ones(len(begins), bool)  # another word of the same text, after a single space
    follows[firsts[:-1][firsts[:-1] < len(begins)]] = False
    follows[1:] &= (begins[1:] - ends[:-1] == 1) & (data[begins[1:] - 1] == 0x20)
    number = _DIGITS[data[begins]]
    name = _CAPITALS[data[begins]]
    unit = np.zeros(len(begins), bool)
    unit[1:] = number[:-1] & follows[1:]
    at = np.minimum(np.searchsorted(_UNIT_PRINTS, values[unit]), len(_UNIT_PRINTS) - 1)
    unit[unit] = _UNIT_PRINTS[at] == values[unit]
    words = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, values)))
    slot = number | name | unit
    # The window of a word ends where both minimums are reached, if its text goes on so far.
    fixed = np.flatnonzero(~(number | name))
    fifth = np.searchsorted(fixed, np.arange(len(words))) + MIN_FIXED_WORDS - 1
    first = np.flatnonzero(fifth < len(fixed))
    end = np.maximum(first + WINDOW_WORDS, fixed[fifth[first]] + 1)
    within = end <= np.repeat(firsts[1:], np.diff(firsts))[first]
    first, end = first[within], end[within]
    windows = Fingerprints(words).of(first, end).view(np.int64)
    # A number's role is its value with the word that follows.  Roles of names are odd.
    following = np.append(words[1:], np.zeros(1, np.uint64))[: len(words)]
    following[firsts[1:][firsts[1:] > 0] - 1] = 0
    roles = np.where(number, mixed(values + mixed(following)), values) & ~np.uint64(1)
    roles = (roles | (name & ~number & ~unit)).view(np.int64)
    values = values.view(np.int64)
    return first, end, windows, values, slot, roles, firsts


def _whole_texts(
    values: np.ndarray, firsts: np.ndarray, found: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and fingerprint of the texts that have words but no window in ``found``."""
    has_window = np.zeros(len(firsts) - 1, bool)
    has_window[np.searchsorted(firsts, found, "right") - 1] = True
    short = np.flatnonzero(~has_window & (np.diff(firsts) > 0))
    first, end = firsts[short], firsts[short + 1]
    return first, end, Fingerprints(values.view(np.uint64)).of(first, end).view(np.int64)


def template_windows(
    texts: DataFrame, key: str, only: np.ndarray | None = None, lengths: tuple[int, ...] = ()
) -> DataFrame:
    """Rows of ``key``, at (first word), template (the window's fingerprint), slots (the values
    behind its placeholders), roles (what each one stands for: a name or unit, or a number
    and the word after it) and whole (the number of words of a text that is compared as a whole, else 0).

    With a key filter ``only``, just the windows that may be in it, and instead of whole texts
    all stretches of the given ``lengths`` in words.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            for rows, data, starts in text_blocks(batch.column("text")):
                first, end, prints, values, slot, roles, firsts = _templates(data, starts)
                if only is None:
                    parts = [(first, end, prints), _whole_texts(values, firsts, first)]
                else:
                    parts = [(first, end, prints)]
                    sums = Fingerprints(values.view(np.uint64))
                    last = np.repeat(firsts[1:], np.diff(firsts))
                    for length in lengths:
                        begin = np.flatnonzero(np.arange(len(values)) + length <= last)
                        found = sums.of(begin, begin + length).view(np.int64)
                        parts.append((begin, begin + length, found))
                    parts = [[a[may_contain(only, part[2])] for a in part] for part in parts]
                templates = len(parts[0][0])
                first, end, prints = (np.concatenate(arrays) for arrays in zip(*parts))
                if not len(first):
                    continue
                text = np.searchsorted(firsts, first, "right") - 1
                whole = np.where(np.arange(len(first)) < templates, 0, end - first)
                spans = [
                    a + np.flatnonzero(slot[a:b]) if not w else np.zeros(0, np.int64)
                    for a, b, w in zip(first, end, whole)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(text + rows.start)),
                        pa.array((first - firsts[text]).astype(np.int32)),
                        pa.array(prints),
                        pa.array([values[span] for span in spans], pa.list_(pa.int64())),
                        pa.array([roles[span] for span in spans], pa.list_(pa.int64())),
                        pa.array(whole.astype(np.int32)),
                    ],
                    [key, "at", "template", "slots", "roles", "whole"],
                )

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(tidy(windows), f"{key} {kind}, {_SCHEMA}")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    Returns doc_id, item_id, and of the fullest occurrence n_windows (distinct windows of the
    item found), share (of the item's windows) and exact (every placeholder stands for the
    item's own value).  NULL and empty texts hold nothing.  Items of fewer than
    8 words, or of 5 besides names and numbers, are found only word for word.  Rows that repeat an id count as one text.
    """
    wanted = stored(template_windows(items, "item_id"), "benchmark-windows")
    lengths = tuple(r["whole"] for r in wanted.select("whole").where("whole > 0").distinct().collect())
    found = template_windows(docs, "doc_id", key_filter(wanted, F.col("template")), lengths)
    total = wanted.groupBy(F.col("item_id").alias("item")).agg(
        F.count_distinct("at").alias("total")
    )
    of_pair = Window.partitionBy("doc_id", "item_id").orderBy("start")
    moved = F.col("start") - F.lag("start").over(of_pair) > MAX_SHIFT
    matches = (
        found.select("doc_id", "template", F.col("at").alias("own_at"), F.col("slots").alias("own"))
        .join(wanted, "template")
        .withColumn("start", F.col("own_at") - F.col("at"))
        .withColumn("moved", F.coalesce(moved, F.lit(False)).cast("int"))
        .withColumn("occurrence", F.sum("moved").over(of_pair))
    )
    # The whole document counts as one more occurrence, for an item with text put in between.
    occurrences = (
        matches.withColumn("occurrence", F.explode(F.array("occurrence", F.lit(-1))))
        .groupBy("doc_id", "item_id", "occurrence", "at")
        .agg(F.flatten(F.collect_set(F.arrays_zip("roles", "slots", "own"))).alias("slots"))
        .groupBy("doc_id", "item_id", "occurrence")
        .agg(
            F.count("*").alias("n_windows"),
            F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"),
        )
    )
    names = F.filter("slots", lambda s: s["roles"] % 2 != 0)
    one_to_one = (F.size(F.array_distinct("slots.roles")) >= MIN_CONSISTENT * F.size("slots")) & (
        F.size(F.array_distinct(F.transform(names, lambda s: s["own"]))) >= MIN_CONSISTENT * F.size(names)
    )
    exact = F.forall("slots", lambda s: s["slots"] == s["own"])
    return (
        occurrences.join(total, F.col("item_id").eqNullSafe(F.col("item")))
        .withColumn("share", F.col("n_windows") / F.col("total"))
        .where((F.col("share") >= MIN_SHARE) & one_to_one)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("n_windows", "share", exact.alias("exact"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns.

    Texts are told apart by their fingerprints, so missing or repeated ids do not matter.
    """
    prints = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = stored(find_leaks(prints, items).select("doc_id").distinct(), "leaking-texts")
    return without(docs, F.xxhash64(docs["text"]), leaks)
