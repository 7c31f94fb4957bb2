"""Near copies among documents, found with an LSH forest.

A document is its set of 5-word shingles.  Equal sets are one node.  MinHash values of
the sets, taken in several different orders, are the trees of the forest: in each tree
the nodes are sorted by their values, and those next to each other share the longest
prefix.  Neighbours are candidates, so each region of a tree is searched as deep as its
nodes lie close together.  The sorted rows are dealt out by range; the neighbours on
both sides of a boundary are compared, too.  Candidates become links only when their
full sets are similar enough.

Where many texts share long parts, such as pages made from one template, more nodes lie
together than each one is compared with.  These crowds are searched a second time with
an exact join on their rare shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    LOWER,
    WHITE_SPACE,
    Fingerprints,
    mixed,
    owners,
    runs,
    text_blocks,
    tidy,
    word_windows,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.keyfilter import key_filter, may_contain, may_match
from tallyhouse.llm.tables import stored

SHINGLE_WORDS = 5

TREES = 16
DEPTH = 8
# Each node is compared with this many of its next ones in a tree ...
NEIGHBOURS = 3
# ... as far as they share this many values.
MIN_PREFIX = 2

_SALTS = mixed(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in ascending order, and where each text's begin."""
    data = LOWER[data]
    begins, ends, firsts = runs(data, starts, WHITE_SPACE)
    words = Fingerprints(data).of(begins, ends)
    at, shingles = word_windows(words, firsts, SHINGLE_WORDS)
    text = owners(firsts)[at]
    short = np.flatnonzero((np.diff(firsts) > 0) & (np.diff(firsts) < SHINGLE_WORDS))
    if len(short):
        whole = [mixed(_folded(words[firsts[t] : firsts[t + 1]])) for t in short]
        shingles = np.concatenate([shingles, np.concatenate(whole)])
        text = np.concatenate([text, short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    shingles, text = shingles[new], text[new]
    return shingles, np.searchsorted(text, np.arange(len(starts)))


def _folded(words: np.ndarray) -> np.ndarray:
    total = np.array([len(words)], np.uint64)
    for word in words:
        total = mixed(total + word)
    return total


def _set_prints(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One value for each set (that of the empty set is 0)."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles))])
    size = np.diff(firsts).astype(np.uint64)
    return np.where(size > 0, mixed(sums[firsts[1:]] - sums[firsts[:-1]] + size), np.uint64(0))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, starts in text_blocks(batch.column("text"), 1 << 17):
            shingles, firsts = _sets(data, starts)
            size = np.diff(firsts)
            filled = np.flatnonzero(size)
            least = np.zeros((len(size), TREES * DEPTH), np.uint32)
            if len(filled):
                for k, salt in enumerate(_SALTS):
                    values = ((shingles ^ salt) * salt) >> np.uint64(32)
                    least[filled, k] = np.minimum.reduceat(values, firsts[filled])
            # The lowest bits of the values are the sketch, the next 16 the tree's order.
            bits = np.packbits((least & 1).astype(np.uint8), axis=1)
            orders = ((least >> 1) & 0xFFFF).astype(">u2")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(rows.start, len(size)),
                    pa.array(size.astype(np.int64)),
                    batch.column("text_print").slice(rows.start, len(size)),
                    pa.array(_set_prints(shingles, firsts).view(np.int64)),
                    pa.array([row.tobytes() for row in orders], pa.binary()),
                    pa.array([row.tobytes() for row in bits], pa.binary()),
                ],
                ["doc_id", "n_shingles", "text_print", "node", "orders", "sketch"],
            )


def min_equal_bits(similar_percent: int) -> int:
    """How many bits of two sketches, one bit for each value, agree at least.

    This is 5 standard deviations below the average of sets that are just similar enough.
    """
    bits, agree = TREES * DEPTH, (100 + similar_percent) / 200
    return math.floor(bits * agree - 5 * math.sqrt(bits * agree * (1 - agree)))


def _neighbours(rows: list[tuple], reach: int, equal_bits: int) -> list[tuple]:
    """Candidate pairs among rows (tree, order, sketch, node, ...) in sorted order."""
    pairs = []
    for k in range(1, reach + 1):
        for one, two in zip(rows[:-k], rows[k:]):
            if (
                one[0] == two[0]
                and one[1][: 2 * MIN_PREFIX] == two[1][: 2 * MIN_PREFIX]
                and one[3] != two[3]
                and 128 - (one[2] ^ two[2]).bit_count() >= equal_bits
            ):
                pairs.append((min(one[3], two[3]), max(one[3], two[3])))
    return pairs


def _crowded(rows: list[tuple]) -> set[int]:
    """Nodes among sorted rows that share their prefix with more rows than are compared."""
    crowded: set[int] = set()
    for at, (one, two) in enumerate(zip(rows, rows[NEIGHBOURS + 1 :])):
        if one[0] == two[0] and one[1][: 2 * MIN_PREFIX] == two[1][: 2 * MIN_PREFIX]:
            crowded.update(row[3] for row in rows[at : at + NEIGHBOURS + 2])
    return crowded


def _search(batches: Iterator[pa.RecordBatch], equal_bits: int) -> Iterator[pa.RecordBatch]:
    """Pairs within a range of sorted rows, and the rows at its two ends.

    A node of a crowd is paired with itself.
    """
    reach = NEIGHBOURS + 1
    last: list[tuple] = []
    edges: list[tuple] = []

    def batch_of(pairs: list[tuple], edge: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array([a for a, _ in pairs] + [None] * len(edge), pa.int64()),
                pa.array([b for _, b in pairs] + [None] * len(edge), pa.int64()),
                pa.array([None] * len(pairs) + [row[0] for row in edge], pa.int32()),
                pa.array([None] * len(pairs) + [row[1] for row in edge], pa.binary()),
                pa.array(
                    [None] * len(pairs) + [row[2].to_bytes(16, "big") for row in edge], pa.binary()
                ),
                pa.array([None] * len(pairs) + [row[3] for row in edge], pa.int64()),
            ],
            ["a", "b", "tree", "order", "sketch", "node"],
        )

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("tree", "order", "sketch", "node")]
        columns[2] = [int.from_bytes(sketch, "big") for sketch in columns[2]]
        rows = last + list(zip(*columns))
        if len(edges) < reach:
            edges = rows[:reach]
        crowded = {(node, node) for node in _crowded(rows)}
        yield batch_of(sorted(crowded.union(_neighbours(rows, NEIGHBOURS, equal_bits))), [])
        last = rows[-reach:]
    if last:
        yield batch_of([], edges + [row for row in last if row not in edges])


def candidate_pairs(nodes: DataFrame, similar_percent: int) -> DataFrame:
    """Distinct pairs (a < b) of nodes that lie next to each other in a tree of the forest.

    Nodes of crowds, which may have more partners than these, are also paired with themselves.
    """
    trees = F.posexplode(
        F.transform(
            F.sequence(F.lit(0), F.lit(TREES - 1)),
            lambda t: F.substring("orders", t * (2 * DEPTH) + 1, F.lit(2 * DEPTH)),
        )
    ).alias("tree", "order")
    equal_bits = min_equal_bits(similar_percent)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search(batches, equal_bits)

    kind = "a bigint, b bigint, tree int, order binary, sketch binary, node bigint"
    order = "tree", "order", "node"
    found = stored(
        nodes.select(trees, "sketch", "node")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(tidy(search), kind),
        "forest-neighbours",
    )
    # At most eight rows of each range, so one task holds them whatever the corpus.
    across = (
        found.where("node is not null")
        .select("tree", "order", "sketch", "node")
        .coalesce(1)
        .sortWithinPartitions(*order)
        .mapInArrow(tidy(search), kind)
    )
    return found.union(across).where("a is not null").select("a", "b").distinct()


def candidate_sets(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The full shingle sets (node, shingles) of all nodes in ``pairs``.

    ``nodes`` has node and text_print, the fingerprint of a text with that set.
    """
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = key_filter(ends.join(nodes, "node"), F.col("text_print"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            prints = batch.column("text_print").to_numpy()
            batch = batch.filter(pa.array(may_contain(wanted, prints)))
            for _, data, starts in text_blocks(batch.column("text")):
                shingles, firsts = _sets(data, starts)
                for text, node in enumerate(_set_prints(shingles, firsts).view(np.int64).tolist()):
                    if node not in seen:
                        seen.add(node)
                        values = shingles[firsts[text] : firsts[text + 1]].view(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([node]), pa.array([values], pa.list_(pa.int64()))],
                            ["node", "shingles"],
                        )

    full = (
        docs.select(F.xxhash64("text").alias("text_print"), "text")
        .mapInArrow(tidy(sets), "node bigint, shingles array<bigint>")
        .join(ends, "node", "left_semi")
        .dropDuplicates(["node"])
    )
    return stored(full, "candidate-sets")


def confirmed_links(pairs: DataFrame, sets: DataFrame, similar_percent: int) -> DataFrame:
    """The pairs of nodes whose full shingle sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("two"))
    common = F.size(F.array_intersect("one", "two"))
    union = F.size("one") + F.size("two") - common
    similar = 100 * common >= similar_percent * union
    return pairs.join(one, "a").join(two, "b").where(similar).select("a", "b")


def crowd_pairs(crowd: DataFrame, groups: DataFrame, similar_percent: int) -> DataFrame:
    """All pairs (a < b) of sets that may be similar enough and are in different groups.

    ``crowd`` has node and shingles; ``groups`` has node and label, and a node that it lacks
    is a group of its own.  The shingles of every set are put in one order, those of the
    fewest groups first.  Similar sets have so much in common that their first common shingle
    stands near the beginning of both, where shingles of a template do not come.  Only those
    beginnings are joined.
    """
    rows = crowd.join(groups, "node", "left").select(
        "node",
        F.coalesce("label", "node").alias("label"),
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    spread = (
        rows.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(F.count("*").alias("labels"), F.max_by("label", "count").alias("largest"))
        .where("labels > 1")
    )
    # Shingles of a single group come first and match nothing, so only their number matters.
    shared = rows.join(spread, "shingle")
    of_node = Window.partitionBy("node")
    place = (
        F.col("size")
        - F.count("*").over(of_node)
        + F.row_number().over(of_node.orderBy("labels", "shingle"))
    )
    # With a set of at most its own size, a set has at least similar_percent of its shingles in
    # common; with one of at least its own size, the larger share 2 s / (1 + s).
    rest = F.col("size") - F.col("place") + 1
    begins = stored(
        shared.withColumn("place", place)
        .where(100 * rest >= similar_percent * F.col("size"))
        .select(
            "shingle",
            "node",
            "label",
            "size",
            rest.alias("rest"),
            (F.col("label") != F.col("largest")).alias("other"),
            ((100 + similar_percent) * rest >= 2 * similar_percent * F.col("size")).alias("early"),
        ),
        "crowd-beginnings",
    )
    small, large = begins.where("early").alias("x"), begins.alias("y")
    fits = F.expr(
        "x.shingle = y.shingle and x.label != y.label and (x.size, x.node) < (y.size, y.node)"
        f" and {100 + similar_percent} * least(x.rest, y.rest)"
        f" >= {similar_percent} * (x.size + y.size)"
    )
    # One of two groups is not the shingle's largest, so that one is never joined with itself.
    found = small.where("x.other").join(large, fits).union(
        small.where("not x.other").join(large.where("y.other"), fits)
    )
    ends = found.toDF(*[f"{c}_{end}" for end in "xy" for c in begins.columns])
    return ends.select(
        F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")
    ).distinct()


def _grouped(docs: DataFrame, similar_percent: int) -> tuple[DataFrame, DataFrame]:
    """The sketches of all documents, and the smallest doc_id (component_id) and smallest node
    (label) of the group of each node.
    """
    sketched = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_print"), "text").mapInArrow(
            tidy(_sketches),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint,"
            " text_print bigint, node bigint, orders binary, sketch binary",
        ),
        "document-sketches",
    )
    filled = sketched.where("n_shingles > 0")
    nodes = stored(
        filled.groupBy("node").agg(
            F.min("doc_id").alias("first_doc"),
            F.any_value("text_print").alias("text_print"),
            F.any_value("orders").alias("orders"),
            F.any_value("sketch").alias("sketch"),
        ),
        "document-nodes",
    )
    pairs = stored(candidate_pairs(nodes, similar_percent), "candidate-pairs")
    sets = candidate_sets(docs, nodes, pairs)
    links = stored(confirmed_links(pairs.where("a < b"), sets, similar_percent), "near-copy-links")
    groups = connected_components(links)
    crowd = sets.join(pairs.where("a = b").select(F.col("a").alias("node")), "node", "left_semi")
    more = crowd_pairs(crowd, groups, similar_percent)
    missed = stored(confirmed_links(more, sets, similar_percent), "near-copy-links")
    if not missed.isEmpty():
        groups = connected_components(links.union(missed))
    smallest = (
        groups.join(nodes, "node")
        .groupBy("label")
        .agg(F.min("first_doc").alias("component_id"))
        .join(groups, "label")
        .select(F.col("node").alias("of"), "component_id", "label")
    )
    component = stored(
        nodes.join(smallest, F.col("node") == F.col("of"), "left").select(
            "node",
            F.coalesce("component_id", "first_doc").alias("component_id"),
            F.coalesce("label", "node").alias("label"),
        ),
        "near-copy-groups",
    )
    return sketched, component


def group_near_copies(docs: DataFrame, similar_percent: int = 85) -> DataFrame:
    """The group of near copies that every document belongs to.

    Documents are linked when intersection / union of their sets is at least
    ``similar_percent``.  ``docs`` has doc_id and text; other columns are ignored.  Returns
    doc_id, n_shingles, component_id (the smallest doc_id that links reach) and kept (doc_id
    is component_id).  A text without words, or a NULL one, has no shingles and is a group of
    its own.  Rows without an id take part in links but never give a group its id; a
    group of only such rows has none, and they are kept.  Rows that repeat an id are judged
    one by one.
    """
    sketched, component = _grouped(docs, similar_percent)
    return (
        sketched.select("doc_id", "n_shingles", "node")
        .join(component, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_copies(docs: DataFrame, similar_percent: int = 85) -> DataFrame:
    """One row of ``docs`` for each group of near copies, with its columns.

    The text with the smallest doc_id of a group stays (without ids, any one of them), in one
    row however often it is repeated.  Texts are told apart by fingerprints, so it doesn't
    matter whether ids are missing or stand for several texts.  Texts without words, and
    NULL, are only copies of themselves.
    """
    sketched, component = _grouped(docs, similar_percent)
    # Equal texts are combined before their groups meet, so a large group is no burden.
    texts = (
        sketched.join(component, "node", "left")
        .groupBy(F.coalesce("label", "text_print").alias("label"), "text_print")
        .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("rows"))
    )
    place = F.struct(F.col("first_doc").isNull().alias("unnamed"), "first_doc", "text_print")
    best = texts.groupBy(F.col("label").alias("of")).agg(F.min(place).alias("best"))
    stays = F.col("text_print") == F.col("best.text_print")
    copies = stored(
        texts.join(best, F.col("label") == F.col("of"))
        .where(~stays | (F.col("rows") > 1))
        .select("text_print", stays.alias("stays")),
        "near-copies",
    )
    # Rows without copies stay where they are.
    print_of_text = F.xxhash64(docs["text"])
    suspect = may_match(key_filter(copies, F.col("text_print")), print_of_text)
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    once = (
        docs.where(suspect)
        .select(print_of_text.alias("print"), F.col("doc_id").alias("id"), row.alias("row"))
        .join(copies.where("not stays"), F.col("print") == F.col("text_print"), "left_anti")
        .groupBy("print")
        .agg(F.min_by("row", F.struct(F.col("id").isNull(), "id")).alias("row"))
        .select("row.*")
    )
    return docs.where(~suspect).union(once)
