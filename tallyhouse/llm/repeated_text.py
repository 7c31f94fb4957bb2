"""Removal of long passages that already occurred earlier in the corpus.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier, in a
document with a smaller id or further up in the same one.  The search is a sparse suffix
array.  Of all suffixes it keeps those that start at anchors, places chosen by content
alone: every string of ``LENGTH`` bytes has exactly one, and equal strings have it at
the same place.  A suffix is known by leading tokens: a fingerprint of its first bytes,
then one of the whole span of text whose strings share the anchor.

Spark samples splitters and deals the suffixes out by ranges of these tokens and of
their places, so that even one passage in every document spreads over many buckets.
Each bucket is sorted by multikey quicksort.  Equal neighbours are spans that occurred
before.  Where only parts of spans may be equal, their single strings are compared across
the whole corpus.  That concerns spans which also agree in the bytes on one side of the
anchor, and all suffixes that meet a bucket's boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Fingerprints,
    give_back_memory,
    mixed,
    repeats,
    text_blocks,
    tidy,
)
from tallyhouse.llm.keyfilter import key_filter, may_contain, may_match
from tallyhouse.llm.tables import stored

LENGTH = 100
ANCHOR_BYTES = 32
# Every string holds at least this many bytes before its anchor's head, or after it.
SIDE_BYTES = (LENGTH - ANCHOR_BYTES) // 2

# Equal strings are combined among about this many, before they are shuffled.
COMBINED_STRINGS = 800_000

# A key filter of more places would let over 0.4% of all others through.
PLACES_IN_FILTER = 4_000_000

_PLACE_BITS = np.uint64(31)
_PLACE = np.uint64((1 << 31) - 1)

# The number of a span's strings and the short fingerprints of its two sides share one value.
_COUNT_BITS, _SIDE_BITS = 8, 16


def _anchored_spans(
    data: np.ndarray, starts: np.ndarray, prints: Fingerprints
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of string starts that share an anchor: first and last start, and the anchor."""
    none = np.zeros(0, np.int64)
    size = len(data) - LENGTH + 1
    if size < 1:
        return none, none, none
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    heads = prints.of(at, at + ANCHOR_BYTES)
    # The anchor is the leftmost place with the least fingerprint: place in the low bits.
    least = (heads >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    reach, width = LENGTH - ANCHOR_BYTES + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchors = (np.minimum(least[:size], least[reach - width :][:size]) & _PLACE).astype(np.int64)
    # Strings that would run into the next text have no anchor.
    inside = np.zeros(size + 1, np.int64)
    full = np.flatnonzero(np.diff(starts) >= LENGTH)
    inside[starts[full]] += 1
    inside[starts[full + 1] - LENGTH + 1] -= 1
    inside = np.cumsum(inside)[:size] > 0
    first = inside.copy()
    first[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= (anchors[1:] != anchors[:-1]) | ~inside[1:]
    first[starts[full]] = True
    ends = starts[full + 1] - LENGTH
    last[ends] = True
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    return first, last, anchors[first]


def _tokens(
    first: np.ndarray, last: np.ndarray, anchor: np.ndarray, prints: Fingerprints
) -> tuple[np.ndarray, np.ndarray]:
    """The two leading tokens of each span: of the anchor's first bytes, and of the span."""
    heads = prints.of(anchor, anchor + ANCHOR_BYTES)
    spans = mixed(prints.of(first, last + LENGTH) + (anchor - first).astype(np.uint64))
    return heads.view(np.int64), spans.view(np.int64)


def _sizes(
    first: np.ndarray, last: np.ndarray, anchor: np.ndarray, prints: Fingerprints
) -> np.ndarray:
    """Each span's number of strings, and short fingerprints of the bytes on both sides.

    A side is 0 where no string of the span holds all of its bytes.
    """
    size, shift = last - first + 1, _COUNT_BITS
    head_end = anchor + ANCHOR_BYTES
    for begin, end in (anchor - SIDE_BYTES, anchor), (head_end, head_end + SIDE_BYTES):
        held = np.flatnonzero((begin >= first) & (end <= last + LENGTH))
        side = prints.of(begin[held], end[held]) % np.uint64((1 << _SIDE_BITS) - 1)
        size[held] |= (side.astype(np.int64) + 1) << shift
        shift += _SIDE_BITS
    return size


def _share_a_side(size: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Spans that agree on one side with another of their group; others share no string."""
    shared = np.zeros(len(size), bool)
    for shift in _COUNT_BITS, _COUNT_BITS + _SIDE_BITS:
        side = (size >> shift) & ((1 << _SIDE_BITS) - 1)
        held = np.flatnonzero(side)
        shared[held] |= repeats((group[held] << _SIDE_BITS) | side[held])[1]
    return shared


def _place_keys(doc_ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mixed(mixed(doc_ids.view(np.uint64)) + at.astype(np.uint64)).view(np.int64)


def _ids(batch: pa.RecordBatch, rows: slice) -> np.ndarray:
    return batch.column("doc_id").slice(rows.start, rows.stop - rows.start).to_numpy()


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, starts in text_blocks(batch.column("text")):
            prints = Fingerprints(data)
            spans = _anchored_spans(data, starts, prints)
            first, (head, span) = spans[0], _tokens(*spans, prints)
            text = np.searchsorted(starts, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(head),
                    pa.array(span),
                    pa.array(_ids(batch, rows)[text]),
                    pa.array((first - starts[text]).astype(np.int32)),
                    pa.array(_sizes(*spans, prints)),
                ],
                ["head", "span", "doc_id", "at", "size"],
            )


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order that sorts rows by several keys; a later key is only looked at within ties."""
    order = np.argsort(keys[0])
    group = np.zeros(len(order), np.int64)
    for depth, key in enumerate(keys[1:]):
        before = keys[depth][order]
        group[1:] += np.cumsum(before[1:] != before[:-1])
        tied = np.zeros(len(order), bool)
        same = group[1:] == group[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        if not tied.any():
            break
        rows = order[tied]
        order[tied] = rows[np.lexsort((key[rows], group[tied]))]
    return order


def _sorted_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of one bucket that occurred before, and those to be compared string by string."""
    table = list(batches)
    if not table:
        return
    table = pa.Table.from_batches(table)
    names = "head", "span", "doc_id", "at"
    keys = [table.column(name).to_numpy() for name in names]
    order = multikey_order(keys)
    head, span, doc_id, at = (key[order] for key in keys)
    new_head = np.ones(len(order), bool)
    new_head[1:] = head[1:] != head[:-1]
    new_span = new_head.copy()
    new_span[1:] |= span[1:] != span[:-1]
    lead = np.flatnonzero(new_span)[np.cumsum(new_span) - 1]
    again = (doc_id != doc_id[lead]) | (at != at[lead])
    size = table.column("size").to_numpy()[order]
    # Different spans with one head that may have strings in common, and all whose head may
    # go on in the next bucket.
    group = np.cumsum(new_head) - 1
    different = np.flatnonzero(new_span)
    unsure = new_span & ((group == 0) | (group == group[-1]))
    unsure[different] |= _share_a_side(size[different], group[different])
    chosen = again | unsure
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(doc_id[chosen]),
            pa.array(at[chosen]),
            pa.array((size[chosen] & ((1 << _COUNT_BITS) - 1)).astype(np.int32)),
            pa.array(again[chosen]),
        ],
        ["doc_id", "at", "n", "again"],
    )


def _combined(found: list[list[np.ndarray]]) -> pa.RecordBatch:
    """Strings with their places, each string once; places of the others as ranges.

    Empties ``found``, so that its arrays don't stay beside the sorted ones.
    """
    string, doc_id, at = map(np.concatenate, found)
    for parts in found:
        parts.clear()
    order = multikey_order([string, doc_id, at])
    new = np.ones(len(order), bool)
    new[1:] = string[order][1:] != string[order][:-1]
    lead = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    again = np.zeros(len(order), bool)
    again[order] = (doc_id[order] != doc_id[lead]) | (at[order] != at[lead])
    # Places of one text follow each other, so neighbours join into ranges.
    gone = np.flatnonzero(again)
    joined = (np.diff(gone) == 1) & (np.diff(at[gone]) == 1) & (np.diff(doc_id[gone]) == 0)
    begin = gone[np.concatenate([[True], ~joined])[: len(gone)]]
    end = gone[np.concatenate([~joined, [True]])[: len(gone)]]
    once = order[new]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([string[once], begin]),
                     mask=np.arange(len(once) + len(begin)) >= len(once)),
            pa.array(np.concatenate([doc_id[once], doc_id[begin]])),
            pa.array(np.concatenate([at[once], at[begin]]).astype(np.int32)),
            pa.array(np.concatenate([at[once], at[end]]).astype(np.int32)),
        ],
        ["string", "doc_id", "at", "to"],
    )


def _strings_of(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All strings in the spans whose places are in the key filter ``wanted``.

    Of equal strings close together only the first is passed on; the others are known to be
    repeated, and come as ranges of places without a string.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[], [], []]
            for rows, data, starts in text_blocks(batch.column("text")):
                prints = Fingerprints(data)
                first, last, _ = _anchored_spans(data, starts, prints)
                text = np.searchsorted(starts, first, "right") - 1
                ids = _ids(batch, rows)[text]
                chosen = may_contain(wanted, _place_keys(ids, first - starts[text]))
                size = (last - first + 1)[chosen]
                before = np.cumsum(size) - size
                at = np.repeat(first[chosen] - before, size) + np.arange(size.sum())
                found[0].append(prints.of(at, at + LENGTH).view(np.int64))
                found[1].append(np.repeat(ids[chosen], size))
                found[2].append((at - np.repeat(starts[text][chosen], size)).astype(np.int32))
                if sum(map(len, found[0])) >= COMBINED_STRINGS:
                    yield _combined(found)
                    give_back_memory()
            if found[0]:
                yield _combined(found)
            give_back_memory()

    return strings


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of strings that occur earlier in the bucket, and the bucket's two ends."""
    table = list(batches)
    if not table:
        return
    table = pa.Table.from_batches(table)
    keys = [table.column(name).to_numpy() for name in ("string", "doc_id", "at")]
    order = multikey_order(keys)
    string, doc_id, at = (key[order] for key in keys)
    new = np.ones(len(order), bool)
    new[1:] = string[1:] != string[:-1]
    lead = np.flatnonzero(new)[np.cumsum(new) - 1]
    again = (doc_id != doc_id[lead]) | (at != at[lead])
    end = np.zeros(len(order), bool)
    end[[0, -1]] = True
    chosen = again | end
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(string[chosen], mask=~end[chosen]),
            pa.array(doc_id[chosen]),
            pa.array(at[chosen]),
            pa.array(again[chosen]),
        ],
        ["string", "doc_id", "at", "again"],
    )


def _keyed(docs: DataFrame) -> DataFrame:
    lowest = F.lit(-(1 << 63)).cast("bigint")
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), lowest).alias("doc_id"), "text")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges that occurred earlier: doc_id and an array of begin and end, not merged."""
    texts = _keyed(docs)
    place = "head", "span", "doc_id", "at"
    spans = stored(
        texts.mapInArrow(
            tidy(_suffixes), "head bigint, span bigint, doc_id bigint, at int, size bigint"
        )
        .repartitionByRange(*place)
        .mapInArrow(tidy(_sorted_bucket), "doc_id bigint, at int, n int, again boolean"),
        "repeated-spans",
    )

    def place_key(ids: pa.Array, at: pa.Array) -> pa.Array:
        return pa.array(_place_keys(ids.to_numpy(), at.to_numpy()))

    key = F.arrow_udf(place_key, "bigint")("doc_id", "at")
    unsure = spans.where(~F.col("again"))
    # With very many places, the texts are read in portions that have a filter each.
    portions = max(1, -(-unsure.count() // PLACES_IN_FILTER))
    strings = []
    for number in range(portions):
        here = F.pmod(F.xxhash64("doc_id"), F.lit(portions)) == number
        places = key_filter(unsure.where(here).select(key.alias("place")), F.col("place"))
        strings.append(
            texts.where(here).mapInArrow(
                tidy(_strings_of(places)), "string bigint, doc_id bigint, at int, to int"
            )
        )
    strings = stored(reduce(DataFrame.union, strings), "unsure-strings")
    kind = "string bigint, doc_id bigint, at int, again boolean"
    found = stored(
        strings.where("string is not null")
        .select("string", "doc_id", "at")
        .repartitionByRange("string", "doc_id", "at")
        .mapInArrow(tidy(_repeated_strings), kind),
        "repeated-strings",
    )
    # A bucket's first string may have occurred in the bucket before.  Two rows of each
    # bucket tell, so one task can hold them.
    ends = found.where("string is not null").select("string", "doc_id", "at").coalesce(1)
    again = found.union(ends.mapInArrow(_repeated_strings, kind)).where("again")
    ranges = spans.where("again").select("doc_id", "at", (F.col("at") + F.col("n") - 1).alias("to"))
    return (
        ranges.union(again.select("doc_id", "at", F.col("at").alias("to")))
        .union(strings.where("string is null").select("doc_id", "at", "to"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("at", (F.col("to") + LENGTH).alias("end"))).alias("ranges"))
    )


def _kept_bytes(data: np.ndarray, ranges: list[dict] | None) -> tuple[np.ndarray, int]:
    """True for the bytes outside the ranges, and the number of maximal removed runs."""
    cover = np.zeros(len(data) + 1, np.int64)
    if ranges:
        begin, end = (np.array([r[k] for r in ranges]) for k in ("at", "end"))
        np.add.at(cover, np.minimum(begin, len(data)), 1)
        np.add.at(cover, np.minimum(end, len(data)), -1)
    gone = np.cumsum(cover)[:-1] > 0
    return ~gone, int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def _by_ranges(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` (doc_id, text and others) that may have ranges, with the column ranges; the rest.

    Only the first are shuffled.
    """
    ranges = stored(repeated_ranges(texts), "repeated-ranges").withColumnRenamed("doc_id", "of")
    key = F.coalesce(texts["doc_id"].cast("bigint"), F.lit(-(1 << 63)).cast("bigint"))
    found = may_match(key_filter(ranges, F.col("of")), key)
    joined = texts.where(found).join(ranges, key == ranges["of"], "left").drop("of")
    return joined, texts.where(~found)


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """Rows of doc_id, text and row (all columns but text), where no id stands for several texts.

    Missing ids, and ids that rows with different texts share, give way to fingerprints of id
    and text beyond all usual ids, so these documents come last.
    """
    text_print = F.xxhash64("text")
    shared = stored(
        docs.where("doc_id is not null")
        .groupBy(F.col("doc_id").cast("bigint").alias("shared"))
        .agg(F.min(text_print).alias("least"), F.max(text_print).alias("most"))
        .where("least != most")
        .select("shared"),
        "shared-ids",
    )
    own = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1).bitwiseOR(F.lit(1 << 62))
    doc_id = F.col("doc_id").cast("bigint")
    unclear = doc_id.isNull()
    if not shared.isEmpty():
        # A few other ids may give way, too, which changes no more than their order.
        unclear |= may_match(key_filter(shared, F.col("shared")), doc_id)
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("row")
    return docs.select(F.when(unclear, own).otherwise(doc_id).alias("doc_id"), "text", row)


def measure_repeats(docs: DataFrame) -> DataFrame:
    """What stays of every document once repeated passages are removed.

    ``docs`` has doc_id and text; other columns are ignored.  Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs) and kept_sha256 (of the remaining bytes).  A
    NULL text is empty.  Rows that share an id, or have none, are versions of one
    document: they do not count as earlier text for each other at the same place.
    """

    def measured(text: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for one, gone in zip(text, ranges):
            data = np.frombuffer((one.as_py() or "").encode(), np.uint8)
            kept, spans = _kept_bytes(data, gone.as_py())
            rest = data[kept]
            rows.append(
                {
                    "n_bytes": len(data),
                    "n_removed": len(data) - len(rest),
                    "n_spans": spans,
                    "kept_sha256": hashlib.sha256(rest.tobytes()).hexdigest(),
                }
            )
        give_back_memory()
        return pa.array(rows, pa.struct(list(zip(names, kinds))))

    names = "n_bytes", "n_removed", "n_spans", "kept_sha256"
    kinds = pa.int64(), pa.int64(), pa.int64(), pa.string()
    kind = "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>"
    found = F.arrow_udf(measured, kind)("text", "ranges")
    ranged, others = _by_ranges(docs.select("doc_id", "text"))
    none = F.lit(None).cast(ranged.schema["ranges"].dataType).alias("ranges")
    texts = ranged.union(others.select("*", none))
    return texts.select("doc_id", found.alias("m")).select("doc_id", "m.*")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages in its texts, with the same columns.

    A character goes when any of its bytes does.  Documents of which nothing is left go.
    Rows with equal id and text are one document.  Rows without an id, or with different
    texts under one id, are documents of their own that come after the others.
    """

    def cut(text: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for one, gone in zip(text, ranges):
            one = one.as_py()
            if one and gone.is_valid:
                data = np.frombuffer(one.encode(), np.uint8)
                one = data[_kept_bytes(data, gone.as_py())[0]].tobytes().decode(errors="ignore")
            rows.append(one)
        give_back_memory()
        return pa.array(rows, pa.string())

    # If Spark took it for deterministic, the filter on empty texts below would cut them once more.
    rest = F.arrow_udf(cut, "string").asNondeterministic()("text", "ranges")
    # Most texts stay as they are, so only those with ranges are passed to Python.
    ranged, others = _by_ranges(_with_own_ids(docs))
    left = ranged.select("row", rest.alias("text")).union(others.select("row", "text"))
    columns = [
        F.col("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns
    ]
    return left.where("text is null or text != ''").select(*columns)
