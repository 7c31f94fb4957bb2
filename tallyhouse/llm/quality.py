"""Quality rules whose limits come from the corpus itself.

Every text is measured by word and line counts.  Fixed rules drop texts that
are too short or repeat themselves.  For the rest, the limits are read from
quantile sketches kept per language and source: a text is dropped when one of
its ratios lies far outside what is usual for its group.

A sketch counts values in logarithmic bins.  Two sketches merge by adding their
counts, so groups with few texts borrow the sketch of their language, or that
of the whole corpus, and the result does not depend on how rows are dealt out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    NEW_LINE,
    WHITE_SPACE,
    Fingerprints,
    give_back_memory,
    mixed,
    owners,
    repeats,
    runs,
    text_blocks,
    word_windows,
)
from tallyhouse.llm.tables import stored

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

# Sketch bins grow by this factor, so a quantile is off by at most 2 percent.
BIN_GROWTH = 1.02
SMALLEST = 1e-4
# Groups with fewer texts than this use the sketch of their language, then of all.
MIN_GROUP = 200
# A limit lies this many interquartile ranges beyond the upper (lower) quartile.
RANGES_BEYOND = 4.0

# Ratio -> least interquartile range that counts; a group of near-equal texts
# would otherwise drop every text that differs at all.
RATIOS = {"symbols_per_char": 0.02, "repeated_lines": 0.05, "chars_per_word": 1.0}

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[starts[1:]] - sums[starts[:-1]]


def measure_texts(column: pa.Array) -> pa.StructArray:
    """The ``MEASURES`` of every text.

    n_words: runs without white space; word_chars: their code points; n_symbols:
    characters of ``#*$%&|<>``; n_lines: lines with a word; n_dup_lines: those equal
    to an earlier line; n_repeat_words: words in any 5-word window that occurs
    more than once in the text.
    """
    out = {name: [np.zeros(0, np.int64)] for name in MEASURES}
    for _, data, starts in text_blocks(column):
        inside = ~WHITE_SPACE[data]
        words, ends, firsts = runs(data, starts, WHITE_SPACE)
        prints = Fingerprints(data)
        lines, line_ends, first_lines = runs(data, starts, NEW_LINE)
        filled = np.searchsorted(words, line_ends) > np.searchsorted(words, lines)
        text_of_line = owners(first_lines).astype(np.uint64)
        again, _ = repeats(prints.of(lines, line_ends) + mixed(text_of_line))
        at, windows = word_windows(prints.of(words, ends), firsts, WINDOW_WORDS)
        _, shared = repeats(windows + mixed(owners(firsts)[at].astype(np.uint64)))
        covered = np.zeros(len(words) + WINDOW_WORDS + 1, np.int64)
        np.add.at(covered, at[shared], 1)
        np.add.at(covered, at[shared] + WINDOW_WORDS, -1)
        covered = np.cumsum(covered)[: len(words)] > 0
        out["n_words"].append(np.diff(firsts))
        out["word_chars"].append(_per_text(inside & ((data & 0xC0) != 0x80), starts))
        out["n_symbols"].append(_per_text(SYMBOLS[data], starts))
        out["n_lines"].append(_per_text(filled, first_lines))
        out["n_dup_lines"].append(_per_text(again & filled, first_lines))
        out["n_repeat_words"].append(_per_text(covered, firsts))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(out[name]).astype(np.int64)) for name in MEASURES],
        names=list(MEASURES),
    )


_SCHEMA = "struct<" + ", ".join(f"{name}: bigint" for name in MEASURES) + ">"


def text_measures(text: Column) -> Column:
    """``measure_texts`` of a string column, as a struct column."""

    def measured(column: pa.Array) -> pa.Array:
        found = measure_texts(column)
        give_back_memory()
        return found

    return F.arrow_udf(measured, _SCHEMA)(text)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def _ratios(table: DataFrame) -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "symbols_per_char": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "chars_per_word": share("word_chars", "n_words"),
    }


def _bin(value: Column) -> Column:
    log = F.log(F.greatest(value, F.lit(SMALLEST)) / SMALLEST) / math.log(BIN_GROWTH)
    return F.ceil(F.round(log, 6)).cast("int")


def _limits(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """Upper and lower limit of each ratio from the merged sketches of ``keys``."""
    merged = sketch.groupBy(*keys, "ratio", "bin").agg(F.sum("n").alias("n"))
    # A sketch has at most a few hundred bins, whatever the size of its group.
    bins = merged.groupBy(*keys, "ratio").agg(
        F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct("bin", "n"))).alias("bins")
    )

    def quantile(q: float) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("int").alias("bin"))
        found = F.aggregate(
            "bins",
            start,
            lambda acc, b: F.struct(
                (acc["seen"] + b["n"]).alias("seen"),
                F.coalesce(
                    acc["bin"], F.when(acc["seen"] + b["n"] >= q * F.col("total"), b["bin"])
                ).alias("bin"),
            ),
        )["bin"]
        return F.when(found == 0, 0.0).otherwise(SMALLEST * F.pow(F.lit(BIN_GROWTH), found))

    spread = F.create_map(*[F.lit(x) for pair in RATIOS.items() for x in pair])
    return (
        bins.select(
            *keys, "ratio", "total", quantile(0.25).alias("low"), quantile(0.75).alias("high")
        )
        .withColumn("range", F.greatest(F.col("high") - F.col("low"), spread[F.col("ratio")]))
        .select(
            *keys,
            "ratio",
            F.struct(
                "total",
                (F.col("low") - RANGES_BEYOND * F.col("range")).alias("least"),
                (F.col("high") + RANGES_BEYOND * F.col("range")).alias("most"),
            ).alias("limit"),
        )
    )


def group_limits(measured: DataFrame) -> DataFrame:
    """One row per language and source with a map of ratio -> least and most value.

    ``measured`` has lang, source and the ``MEASURES``.  Texts that the fixed rules
    drop do not count.  NULL languages and sources are groups of their own.
    """
    passed = measured.where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
    pairs = [
        F.struct(F.lit(name).alias("ratio"), _bin(value).alias("bin"))
        for name, value in _ratios(passed).items()
    ]
    sketch = (
        passed.select("lang", "source", F.explode(F.array(*pairs)).alias("x"))
        .groupBy("lang", "source", "x.ratio", "x.bin")
        .agg(F.count("*").alias("n"))
    )
    own = _limits(sketch, ["lang", "source"]).alias("own")
    language = _limits(sketch, ["lang"]).alias("language")
    corpus = _limits(sketch, []).alias("corpus")
    return (
        own.join(
            language,
            F.col("own.lang").eqNullSafe(F.col("language.lang"))
            & (F.col("own.ratio") == F.col("language.ratio")),
            "left",
        )
        .join(corpus, F.col("own.ratio") == F.col("corpus.ratio"), "left")
        .select(
            "own.lang",
            "own.source",
            "own.ratio",
            F.when(F.col("own.limit.total") >= MIN_GROUP, F.col("own.limit"))
            .when(F.col("language.limit.total") >= MIN_GROUP, F.col("language.limit"))
            .otherwise(F.col("corpus.limit"))
            .alias("limit"),
        )
        .groupBy("lang", "source")
        .agg(F.map_from_entries(F.collect_list(F.struct("ratio", "limit"))).alias("limits"))
    )


def _within(measured: DataFrame) -> Column:
    """True where every ratio lies within the limits of the joined ``limits`` map."""
    inside = F.lit(True)
    for name, value in _ratios(measured).items():
        limit = F.col("limits")[name]
        inside &= value.between(limit["least"], limit["most"])
    return F.coalesce(inside, F.lit(False))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    Returns doc_id, the ``MEASURES``, base_failed and kept.  Rows are judged one by
    one, so repeated ids give repeated rows.  A NULL or empty text has no words and
    fails.  Columns other than doc_id, text, lang and source are ignored.
    """
    measured = stored(
        docs.select("doc_id", "lang", "source", text_measures(F.col("text")).alias("m")).select(
            "doc_id", "lang", "source", "m.*"
        ),
        "text-measures",
    )
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    limits = group_limits(measured)
    limits = limits.withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    return measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("limit_lang"))
        & F.col("source").eqNullSafe(F.col("limit_source")),
        "left",
    ).select(
        "doc_id",
        *MEASURES,
        failed.alias("base_failed"),
        (~failed & _within(measured)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their columns."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    measured = docs.select(row, text_measures(F.col("text")).alias("m"))
    limits = stored(
        group_limits(
            docs.select("lang", "source", text_measures(F.col("text")).alias("m")).select(
                "lang", "source", "m.*"
            )
        ),
        "quality-limits",
    )
    flat = measured.select("row", "m.*")
    return (
        flat.join(
            limits,
            F.col("row.lang").eqNullSafe(limits["lang"])
            & F.col("row.source").eqNullSafe(limits["source"]),
            "left",
        )
        .where(~base_failed(F.col("n_words"), F.col("n_repeat_words")) & _within(flat))
        .select("row.*")
    )
