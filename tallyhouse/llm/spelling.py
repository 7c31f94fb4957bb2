"""Spelling variants: words of a corpus that differ from a much more frequent one by a letter.

Words are points whose coordinates count their letters.  One edit moves a point by one step
up, one down, or both, so a word's neighbours are found by range searches in k-d trees:
one among words of its own length, one each among words a letter longer and shorter.
Boxes that lie too far away are left out, and what remains is compared letter by letter.

A tree grown from a sample of the words cuts the space into cells.  Each word lies in one
cell and is looked for in all cells it can reach, so cells are searched independently,
each with a tree of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import portions
from tallyhouse.llm.tables import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
_BETWEEN = re.compile("[^A-Za-zÀ-ÿ]")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

# Texts are read in portions of about this many characters, and a task passes its counts on
# when it has met this many different words.
PORTION = 1 << 20
COUNTED = 300_000
# Words of the sample that shapes the cells, and words in a cell.  A cell is halved while
# the sample has enough words of it.
SAMPLE = 100_000
CELL = 20_000
FEWEST_SAMPLED = 16
# Words in a leaf of a cell's own tree.
LEAF = 24
# Each letter from a to z has a coordinate, the others share six.
DIMENSIONS = 32
_COORDINATE = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])
# What a word is looked for in a cell: the difference between the cell's length and its own.
# The steps that a coordinate may rise and fall follow from it.
STEPS = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}
_INDEXED = 9


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word and n.  Only A to Z are lower-cased."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def total() -> pa.RecordBatch:
            words = [word.translate(_LOWER) for word in found]
            arrays = [pa.array(words, pa.string()), pa.array(found.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(arrays, ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                for portion in portions(text.as_py() or "", PORTION, _BETWEEN):
                    found.update(WORD.findall(portion))
                if len(found) > COUNTED:
                    yield total()
                    found.clear()
        yield total()

    counts = docs.select("text").mapInArrow(counted, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of Latin-1 codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _points(words: list[str]) -> np.ndarray:
    """Letter counts of words; very high counts are cut off, which brings no two words apart."""
    sizes = np.array([len(word) for word in words], np.int64)
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    at = np.repeat(np.arange(len(words)), sizes) * DIMENSIONS + _COORDINATE[letters]
    counts = np.bincount(at, minlength=len(words) * DIMENSIONS)
    return np.minimum(counts, 100).astype(np.int8).reshape(len(words), DIMENSIONS)


@dataclass
class Box:
    """A node of a k-d tree: its corners, and its halves or the points in it."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    halves: tuple[Box, ...] = ()
    name: int = 0

    def leaves(self) -> Iterator[Box]:
        if not self.halves:
            yield self
        for half in self.halves:
            yield from half.leaves()

    def reached(
        self, points: np.ndarray, rows: np.ndarray, up: int, down: int
    ) -> Iterator[tuple[Box, np.ndarray]]:
        """Leaves that points reach with some steps up and down, with those points."""
        near = points[rows]
        above = np.maximum(self.low - near, 0).sum(1, dtype=np.int16)
        below = np.maximum(near - self.high, 0).sum(1, dtype=np.int16)
        rows = rows[(above <= up) & (below <= down)]
        if len(rows) and not self.halves:
            yield self, rows
        elif len(rows):
            for half in self.halves:
                yield from half.reached(points, rows, up, down)


def _grown(
    points: np.ndarray, rows: np.ndarray, most: int, corners: tuple[np.ndarray, np.ndarray] | None
) -> Box:
    """A tree over points with at most ``most`` in a leaf, except for equal ones.

    Boxes are as small as their points allow, or with ``corners`` fill all the space.
    """
    inside = points[rows]
    low, high = corners or (inside.min(0), inside.max(0))
    box = Box(low, high, rows)
    if len(rows) <= most:
        return box
    at = int(inside.var(0).argmax())
    values = inside[:, at]
    cut = int(np.median(values))
    if cut == values.max():
        cut -= 1
    if cut < values.min():
        return box
    below, above = high.copy(), low.copy()
    below[at], above[at] = cut, cut + 1
    box.halves = tuple(
        _grown(points, rows[side], most, corners and bounds)
        for side, bounds in ((values <= cut, (low, below)), (values > cut, (above, high)))
    )
    return box


def _cells(words: DataFrame) -> dict[int, Box]:
    """For each length, the tree whose leaves are the cells."""
    total = words.count()
    share = total // SAMPLE + 1
    sampled = words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").collect()
    by_length: dict[int, list[str]] = {}
    for row in sampled:
        by_length.setdefault(len(row["word"]), []).append(row["word"])
    everywhere = np.zeros(DIMENSIONS, np.int8), np.full(DIMENSIONS, 100, np.int8)
    most = max(FEWEST_SAMPLED, CELL // share)
    trees = {
        length: _grown(_points(some), np.arange(len(some)), most, everywhere)
        for length, some in sorted(by_length.items())
    }
    name = 0
    for tree in trees.values():
        for leaf in tree.leaves():
            leaf.rows, leaf.name = leaf.rows[:0], name
            name += 1
    return trees


def _edited(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether row pairs of letters differ by one replaced letter or one inserted in ``long``."""
    size = short.shape[1]
    differs = short != long[:, :size]
    if size == long.shape[1]:
        return differs.sum(1) == 1
    # Equal up to some place, and from there on equal but for one letter more.
    head = np.where(differs.any(1), differs.argmax(1), size)
    moved = (short != long[:, 1:])[:, ::-1]
    tail = np.where(moved.any(1), moved.argmax(1), size)
    return head + tail >= size


def _search(cell: pa.Table) -> pa.Table:
    """For each word looked for in a cell, its neighbours there: their number and the first
    by falling n, then by letters.
    """
    kinds = cell.column("kind").to_numpy()
    indexed = cell.filter(pa.array(kinds == _INDEXED)).sort_by([("n", "descending"), ("word", "ascending")])
    known, counts = indexed.column("word").to_pylist(), indexed.column("n").to_pylist()
    found: dict[str, list] = {"word": [], "n_near": [], "near": [], "near_n": []}
    if known:
        points, letters = _points(known), _letters(known)
        tree = _grown(points, np.arange(len(known)), LEAF, None)
        for kind, (up, down) in STEPS.items():
            words = cell.filter(pa.array(kinds == kind)).column("word").to_pylist()
            if not words:
                continue
            sought, spelled = _points(words), _letters(words)
            number, first = np.zeros(len(words), np.int64), np.full(len(words), len(known))
            for leaf, rows in tree.reached(sought, np.arange(len(words)), up, down):
                away = points[leaf.rows][None] - sought[rows][:, None]
                risen = np.maximum(away, 0).sum(2, dtype=np.int16) <= up
                fallen = np.maximum(-away, 0).sum(2, dtype=np.int16) <= down
                a, b = np.nonzero(risen & fallen)
                a, b = rows[a], leaf.rows[b]
                pair = (spelled[a], letters[b]) if kind >= 0 else (letters[b], spelled[a])
                near = _edited(*pair)
                np.add.at(number, a[near], 1)
                np.minimum.at(first, a[near], b[near])
            for at in np.flatnonzero(number).tolist():
                found["word"].append(words[at])
                found["n_near"].append(int(number[at]))
                found["near"].append(known[first[at]])
                found["near_n"].append(counts[first[at]])
    types = {"word": pa.string(), "n_near": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
    return pa.table({name: pa.array(found[name], kind) for name, kind in types.items()})


def near_words(words: DataFrame) -> DataFrame:
    """The neighbours of each of the distinct ``words`` (word, n) that has any.

    Returns word, n_near (how many words differ from it by one letter inserted, deleted or
    replaced), near and near_n (the most frequent of them, the first one of several).
    """
    trees = _cells(words)
    # Lengths that the sample lacks get one cell each, below 0.
    deal_types = "cell bigint, kind int, word string, n bigint"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            points, sizes = _points(words), np.array([len(word) for word in words])
            cells, kinds, rows = [], [], []
            for size in np.unique(sizes).tolist():
                some = np.flatnonzero(sizes == size)
                for kind, (up, down) in (*STEPS.items(), (_INDEXED, (0, 0))):
                    length = size if kind == _INDEXED else size + kind
                    reached = [(-length, some)]
                    if length in trees:
                        leaves = trees[length].reached(points, some, up, down)
                        reached = [(leaf.name, those) for leaf, those in leaves]
                    for cell, those in reached:
                        cells.append(np.full(len(those), cell))
                        kinds.append(np.full(len(those), kind, np.int32))
                        rows.append(those)
            rows = np.concatenate(rows or [np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(cells or [rows])),
                    pa.array(np.concatenate(kinds or [rows.astype(np.int32)])),
                    batch.column("word").take(pa.array(rows)),
                    pa.array(counts[rows]),
                ],
                ["cell", "kind", "word", "n"],
            )

    found = (
        words.mapInArrow(deal, deal_types)
        .groupBy("cell")
        .applyInArrow(_search, "word string, n_near bigint, near string, near_n bigint")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", "best.near", (-F.col("best.n")).alias("near_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of each word of ``forms`` (word, form): word and root.

    Each step doubles how far a word looks ahead.  A form is several times as frequent as
    its word, so there are few steps.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = ahead.select(F.col("word").alias("at"), F.col("root").alias("next"))
        joined = stored(ahead.join(further, F.col("root") == F.col("at"), "left"), "word-forms")
        ahead = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return ahead


def group_spellings(
    docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """Every word of the texts with the spelling that it is a variant of.

    ``docs`` has text; other columns are ignored, and a NULL text has no words.  Words have
    at least ``least_length`` letters and ``least_count`` occurrences.  The form of a word is
    the most frequent one that differs from it by one letter (the first one of several), if
    it is at least ``times`` as frequent; else NULL.

    Returns word, form, root (the form of its form and so on; the word itself without a
    form), n (occurrences), n_near (words that differ by one letter) and form_n.
    """
    enough = (F.length("word") >= least_length) & (F.col("n") >= least_count)
    words = stored(count_words(docs).where(enough), "corpus-words")
    is_form = F.col("near_n") >= times * F.col("n")
    judged = stored(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near")).alias("form"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
