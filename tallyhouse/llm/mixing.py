"""Probability of texts under a model that mixes bit predictions of several contexts.

A text is coded symbol by symbol (its bytes, and an end), and each symbol as a few yes or
no decisions along a prefix code.  Every context (the last two bytes, the last four, the
word so far) predicts a decision from how often it went either way in the training
documents; contexts are hashed into tables of fixed size.  The predictions are added on
the logistic scale with weights chosen by a gate, which tells how sure the contexts are.
The weights follow the text: after each segment they move to where they would have
predicted it better.  Every document starts from the same weights, so its score depends
on nothing but its text and the training documents.

The training documents are counted where they lie; tasks add up their tables, slice by
slice.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import LOWER, WHITE_SPACE, Fingerprints, runs, text_blocks
from tallyhouse.llm.tables import stored

FOLDS, HELD_OUT_FOLD = 7, 2

END = 256
CONTEXTS = 3
TABLE_BITS = 20
SLICES = 64
SEGMENT = 512
FIRST_WEIGHT = 0.45
LEARNING_RATE = 1.0
GATE_STEPS = (0.7, 2.5)
GATES = (len(GATE_STEPS) + 1) ** 2

# Known words whose counts every task holds; the counts of all others are joined.
COMMON_WORDS = 500_000
END_WORD = 0x5851F42D4C957F2D

# Texts that are scored side by side, at most.
TOGETHER = 128


class PrefixCode:
    """A prefix code for symbols, from how often they occur: frequent ones take few decisions."""

    def __init__(self, counts: np.ndarray):
        heap = [(int(n) + 1, symbol, symbol) for symbol, n in enumerate(counts)]
        heapq.heapify(heap)
        parent: dict[int, tuple[int, int]] = {}
        joint = len(counts)
        while len(heap) > 1:
            (a, _, one), (b, _, two) = heapq.heappop(heap), heapq.heappop(heap)
            parent[one], parent[two] = (joint, 0), (joint, 1)
            heapq.heappush(heap, (a + b, joint, joint))
            joint += 1
        paths = []
        for symbol in range(len(counts)):
            path, node = [], symbol
            while node in parent:
                node, bit = parent[node]
                path.append((node - len(counts), bit))
            paths.append(path[::-1])
        self.length = np.array([len(path) for path in paths])
        self.first = np.cumsum(self.length) - self.length
        self.node = np.array([node for path in paths for node, _ in path], np.uint32)
        self.bit = np.array([bit for path in paths for _, bit in path], np.uint8)


def _symbols(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Symbols of a block, where each text starts among them, and the hashed contexts of each."""
    symbols = np.insert(data.astype(np.int64), starts[1:], END)
    firsts = starts + np.arange(len(starts))
    begins = firsts[:-1]
    past = []
    last = symbols
    for _ in range(4):
        last = np.concatenate([[END], last[:-1]])
        last[begins] = END
        past.append(last.astype(np.uint32))
    two = past[0] | past[1] << np.uint32(9) | past[2] << np.uint32(18)
    four = two * np.uint32(0x9E3779B1) ^ (past[2] | past[3] << np.uint32(9)) * np.uint32(0x85EBCA6B)
    at = np.arange(len(symbols))
    new = np.zeros(len(symbols), bool)
    new[begins] = True
    new[1:] |= (past[0] < END)[1:] & WHITE_SPACE[past[0].astype(np.uint8)][1:]
    word = np.maximum.accumulate(np.where(new, at, 0))
    prefix = Fingerprints(np.minimum(symbols, 255).astype(np.uint8)).of(word, at)
    return symbols, firsts, [two, four, (prefix >> np.uint64(32)).astype(np.uint32)]


def _decisions(code: PrefixCode, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many decisions each symbol takes, and the node and the outcome of each decision."""
    length = code.length[symbols]
    path = np.repeat(code.first[symbols] - np.cumsum(length) + length, length)
    path += np.arange(len(path))
    return length, code.node.take(path), code.bit.take(path)


def _slots(context: np.ndarray, length: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Where a context keeps each decision of its symbols."""
    keys = np.repeat(context, length)
    keys += node * np.uint32(0xC2B2AE35)
    keys *= np.uint32(0x27D4EB2F)
    keys ^= keys >> np.uint32(15)
    keys *= np.uint32(0x165667B1)
    keys >>= np.uint32(32 - TABLE_BITS)
    return keys


def _sureness(odds: np.ndarray) -> np.ndarray:
    """How many of the steps each prediction passes."""
    size = np.abs(odds)
    return sum((size > step).view(np.uint8) for step in GATE_STEPS)


def _counted(code: PrefixCode):
    """Counts the decisions of a task's texts by context, and yields the table in slices."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((CONTEXTS, 1 << (TABLE_BITS + 1)), np.uint32)
        filled = False
        for batch in batches:
            for _, data, starts in text_blocks(batch.column("text")):
                symbols, _, contexts = _symbols(LOWER[data], starts)
                for row, context in zip(table, contexts):
                    # Symbols often follow the same context again: such pairs are counted first.
                    pairs = context.astype(np.uint64) << np.uint64(9) | symbols.astype(np.uint64)
                    pairs.sort()
                    new = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
                    times = np.diff(np.append(new, len(pairs))).astype(np.uint32)
                    pairs = pairs[new]
                    length, node, bit = _decisions(code, (pairs & np.uint64(511)).astype(np.int64))
                    context = (pairs >> np.uint64(9)).astype(np.uint32)
                    slots = _slots(context, length, node) * np.uint32(2) + bit
                    np.add.at(row, slots, np.repeat(times, length))
                filled = True
        if filled:
            for number, part in enumerate(np.split(table.reshape(-1), SLICES)):
                yield pa.RecordBatch.from_pydict({"slice": [number], "counts": [part.tobytes()]})

    return count


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the tables of all tasks, slice by slice."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            part = np.frombuffer(counts.as_buffer(), np.uint32)
            sums[number] = sums.get(number, np.zeros(len(part), np.uint64)) + part
    for number, total in sums.items():
        # What a context predicts: the logarithm of the odds of its counts.
        zero, one = total.reshape(-1, 2).T + 0.4
        odds = np.log(one / zero).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"slice": [number], "odds": [odds.tobytes()]})


def train(texts: DataFrame, code: PrefixCode) -> np.ndarray:
    """What each context predicts, from all ``texts``: a table of fixed size (12 MB)."""
    odds = np.zeros((SLICES, CONTEXTS * (1 << TABLE_BITS) // SLICES), np.float32)
    tables = texts.select("text").mapInArrow(_counted(code), "slice bigint, counts binary")
    summed = tables.repartition("slice").mapInArrow(_added, "slice bigint, odds binary")
    for row in summed.collect():
        odds[row["slice"]] = np.frombuffer(row["odds"], np.float32)
    return odds.reshape(CONTEXTS, -1)


def text_bits(
    data: np.ndarray, starts: np.ndarray, code: PrefixCode, odds: np.ndarray
) -> np.ndarray:
    """The bits that each text of a block takes."""
    symbols, firsts, contexts = _symbols(data, starts)
    # Longer texts come first, so the texts that go on after a segment are its first ones.
    size = np.diff(firsts)
    texts = np.argsort(-size, kind="stable")
    size, begins = size[texts], firsts[:-1][texts]
    weights = np.full((CONTEXTS, len(texts) * GATES), FIRST_WEIGHT, np.float32)
    total = np.zeros(len(texts))
    here = len(texts)
    for passed in range(0, int(size[0]), SEGMENT):
        part = np.minimum(size[:here] - passed, SEGMENT)
        ends = np.cumsum(part)
        at = np.repeat(begins[:here] + passed - ends + part, part)
        at += np.arange(len(at))
        length, node, bit = _decisions(code, symbols[at])
        said = [
            row.take(_slots(c[at], length, node), mode="clip") for row, c in zip(odds, contexts)
        ]
        # The decisions of a text lie together, as its symbols do.
        first = np.append(0, np.cumsum(length)[ends - 1])
        gate = np.repeat(np.arange(here) * GATES, np.diff(first))
        gate += _sureness(said[1]) + _sureness(said[2]) * np.uint8(len(GATE_STEPS) + 1)
        mix = sum(w.take(gate, mode="clip") * s for w, s in zip(weights, said))
        np.clip(mix, -12, 12, out=mix)
        sign = 1 - 2 * bit.astype(np.float32)
        mix *= sign
        likely = np.exp(mix, out=mix)  # odds against what happened
        total[:here] += np.add.reduceat(np.log1p(likely), first[:-1], dtype=np.float64)
        here = int(np.searchsorted(-size, -passed - SEGMENT))
        if here:
            gate, sign, likely = (values[: first[here]] for values in (gate, sign, likely))
            wrong = -sign * likely / (1 + likely)
            seen = np.bincount(gate, minlength=here * GATES) + 30.0
            for row, s in zip(weights, said):
                moved = np.bincount(gate, wrong * s[: first[here]], here * GATES)
                row[: here * GATES] += LEARNING_RATE * moved / seen
    bits = np.empty(len(texts))
    bits[texts] = total / math.log(2)
    return bits


def in_training(doc_id: Column) -> Column:
    """True for documents that the model learns from; a missing id counts as empty text."""
    fold = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS
    return fold != HELD_OUT_FOLD


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begins, ends, firsts = runs(data, starts, WHITE_SPACE)
    return Fingerprints(data).of(begins, ends).view(np.int64), firsts


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each batch with their counts; bytes count under -1 - their value."""
    for batch in batches:
        found = []
        letters = np.zeros(256, np.int64)
        for _, data, starts in text_blocks(batch.column("text")):
            data = LOWER[data]
            letters += np.bincount(data, minlength=256)
            found.append(_words(data, starts)[0])
        words = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
        new = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])[: len(words)])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([False] * len(new) + [True] * 257),
                pa.array(np.concatenate([words[new], np.arange(256), [END]])),
                pa.array(
                    np.concatenate([np.diff(np.append(new, len(words))), letters, [len(batch)]])
                ),
            ],
            ["letter", "word", "n"],
        )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch in portions of similar length, which have as many segments."""
    for batch in batches:
        batch = batch.take(pc.sort_indices(pc.binary_length(batch.column("text"))))
        for row in range(0, len(batch), TOGETHER):
            yield batch.slice(row, TOGETHER)


def _scored(code, odds, common, logs):
    """Scores texts; words outside ``common`` are left to be joined with their counts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _alike(batches):
            for rows, data, starts in text_blocks(batch.column("text")):
                data = LOWER[data]
                words, firsts = _words(data, starts)
                text = np.repeat(np.arange(len(starts) - 1), np.diff(firsts))
                at = np.minimum(np.searchsorted(common, words), max(0, len(common) - 1))
                known = common[at] == words if len(common) else np.zeros(len(words), bool)
                rest = np.flatnonzero(~known)
                offsets = np.searchsorted(rest, firsts).astype(np.int32)
                bits = text_bits(data, starts, code, odds)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(rows.start, len(starts) - 1),
                        batch.column("held_out").slice(rows.start, len(starts) - 1),
                        pa.array(np.diff(starts)),
                        pa.array(np.diff(firsts) + 1),
                        pa.array(np.bincount(text[known], minlength=len(starts) - 1)),
                        pa.array(np.bincount(text[known], logs[at[known]], len(starts) - 1)),
                        pa.array(-bits * math.log10(2)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(words[rest])),
                    ],
                    ["doc_id", "held_out", "n_bytes", "n_tokens", "n_known", "logs", "score", "rest"],
                )

    return score


def _common_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, ``COMMON_WORDS`` at most, and the logarithms of their counts + 1."""
    size = F.floor(8 * F.log2("n")).cast("int")
    sizes = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    least, total = math.inf, 0
    for row in sizes:
        total += row["count"]
        if total > COMMON_WORDS:
            break
        least = row["size"]
    table = counts.where(size >= least).select("word", "n").toArrow() if sizes and least < math.inf else None
    if table is None:
        return np.zeros(0, np.int64), np.zeros(0)
    words, n = table.column("word").to_numpy(), table.column("n").to_numpy()
    order = np.argsort(words)
    return words[order], np.log10(n[order] + 1.0)


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document, under word counts and under the mixing model.

    ``docs`` has doc_id and text; other columns are ignored.  A-Z are lower-cased.  Returns
    doc_id; held_out (the models learn from the other documents); n_tokens (words, and one
    end); n_known (tokens met in training); train_tokens; base_score (every token by its
    count with one added); score (the mixing model's, of the bytes and the end); and
    bits_per_byte.  A NULL text is empty and still has its end.  Rows are scored one by
    one, so repeated ids give repeated rows.
    """
    marked = docs.select("doc_id", "text", (~in_training(F.col("doc_id"))).alias("held_out"))
    texts = marked.where(~F.col("held_out"))
    counts = stored(
        texts.select("text")
        .mapInArrow(_word_counts, "letter boolean, word bigint, n bigint")
        .groupBy("letter", "word")
        .agg(F.sum("n").alias("n")),
        "word-counts",
    )
    letters = np.zeros(257, np.int64)
    for row in counts.where("letter").collect():
        letters[row["word"]] = row["n"]
    words = counts.where(~F.col("letter")).select("word", "n")
    sums = words.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    ends = int(letters[END])
    total, distinct = sums["n"] + ends, sums["v"] + (ends > 0)
    code = PrefixCode(letters)
    odds = train(texts, code)
    common, logs = _common_words(words)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(
        marked.mapInArrow(
            _scored(code, odds, common, logs),
            f"doc_id {kind}, held_out boolean, n_bytes bigint, n_tokens bigint, n_known bigint,"
            " logs double, score double, rest array<bigint>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "scored-documents",
    )
    rare = (
        scored.select("row", F.explode("rest").alias("word"))
        .join(words, "word")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    known_end = int(ends > 0)
    return scored.drop("rest").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0)) + known_end).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (
            F.col("logs")
            + F.coalesce("more_logs", F.lit(0.0))
            + math.log10(ends + 1)
            - F.col("n_tokens") * math.log10(total + distinct + 1)
        ).alias("base_score"),
        "score",
        (-F.col("score") / math.log10(2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
