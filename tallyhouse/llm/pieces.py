"""SentencePiece encoding and decoding of a corpus with a relational lattice.

The distinct words of the corpus are encoded once, as a query: every substring of a
word, up to the longest piece, joins the table of pieces; the matches are the edges of
the word's lattice, grouped by word; and a fold over the word's positions keeps the best
path to each one (Viterbi).  Characters outside the vocabulary become byte pieces.

The encoded words are written as a dictionary, cut into ranges of their fingerprints.
Tasks look up the words of their texts in these files, which they map into memory, so
neither texts nor the dictionary are shuffled or broadcast whole.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Fingerprints, text_blocks, tidy
from tallyhouse.llm.token_files import certain_cuts, opened_folder
from tallyhouse.sources.workspace import new_folder

# Longer words are cut after this many bytes, and the parts encoded one by one.
LONGEST_WORD = 192
# A piece whose rank is r is taken to have a probability in proportion to 1 / (r + this).
RANKS_BEFORE = 1000
# A character without a piece costs this much more than the rarest piece.
UNKNOWN_COST = 10.0
# The lattices of a few words take much more room than the words, so they are dealt out
# over this many times as many tasks as Spark's other shuffles.
LATTICE_SPREAD = 8
_BLOCK = 1 << 19


class Pieces:
    """The vocabulary of a SentencePiece model file with byte pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no piece for every byte")
        self.first_byte = byte_ids[0]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = [model.get_score(i) for i in plain]
        if all(score == int(score) for score in scores):
            # Ranks of merges, which can't be added up.  The pieces of a language are about
            # as frequent as these.
            scores = [-math.log(RANKS_BEFORE - score) for score in scores]
        texts = [model.id_to_piece(i).replace("\u2581", " ") for i in plain]
        self.rows = list(zip(texts, plain, scores))
        self.longest = max(len(piece) for piece, _, _ in self.rows)
        self.unknown_score = min(score for _, _, score in self.rows) - UNKNOWN_COST
        texts = [b""] * len(ids)
        for piece, i, _ in self.rows:
            texts[i] = piece.encode()
        for i in byte_ids:
            texts[i] = bytes([i - self.first_byte])
        self.dtype = np.dtype("<u2" if len(ids) <= 1 << 16 else "<u4")
        self.sizes = np.array([len(text) for text in texts])
        self.data = np.frombuffer(b"".join(texts), np.uint8)


def _gathered(pool: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``pool`` one after another, and where each one starts."""
    until = np.concatenate([[0], np.cumsum(sizes)])
    return pool[np.repeat(offsets - until[:-1], sizes) + np.arange(until[-1])], until


def _word_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where words begin.  No piece of a vocabulary crosses these places."""
    begin = np.zeros(len(data) + 1, bool)
    begin[starts[:-1]] = True
    begin[certain_cuts(data)] = True
    begin[-1] = True
    begins = np.flatnonzero(begin)
    for word in np.flatnonzero(np.diff(begins) > LONGEST_WORD).tolist():
        at = int(begins[word])
        while begins[word + 1] - at > LONGEST_WORD:
            at += LONGEST_WORD
            while data[at] & 0xC0 == 0x80:
                at -= 1
            begin[at] = True
    begin[-1] = False
    return np.flatnonzero(begin)


def _prefixed(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A space before each text that is not empty."""
    filled = np.diff(starts) > 0
    return (
        np.insert(data, starts[:-1][filled], 0x20),
        starts + np.concatenate([[0], np.cumsum(filled)]),
    )


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: dict[int, str] = {}
        for _, data, starts in text_blocks(batch.column("text"), _BLOCK):
            data, starts = _prefixed(data, starts)
            if not len(data):
                continue
            begins = _word_starts(data, starts)
            ends = np.append(begins[1:], len(data))
            prints, first = np.unique(Fingerprints(data).of(begins, ends), return_index=True)
            text = data.tobytes()
            for key, begin, end in zip(prints.tolist(), begins[first].tolist(), ends[first].tolist()):
                if key not in words:
                    words[key] = text[begin:end].decode()
        yield pa.RecordBatch.from_arrays([pa.array(words.values(), pa.string())], ["word"])


def _best_path(edges: Column, size: Column) -> Column:
    """Piece ids of the best path through a lattice, from its edges (end, begin, id, score)."""
    start = F.array(
        F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids"))
    )

    def extended(best: Column, end: Column) -> Column:
        arriving = F.filter(edges, lambda edge: edge["end"] == end)
        options = F.transform(
            arriving,
            lambda edge: F.struct(
                (F.get(best, edge["begin"])["score"] + edge["score"]).alias("score"),
                edge["begin"].alias("begin"),
                edge["id"].alias("id"),
            ),
        )
        chosen = F.transform(
            F.array(F.array_max(options)),
            lambda edge: F.struct(
                edge["score"].alias("score"),
                F.concat(F.get(best, edge["begin"])["ids"], F.array(edge["id"])).alias("ids"),
            ),
        )
        return F.concat(best, chosen)

    return F.element_at(F.aggregate(F.sequence(F.lit(1), size), start, extended), -1)["ids"]


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """The best pieces of every distinct ``word``: word and ids.

    A character without a piece has the id -1 - its code point.
    """
    spark = words.sparkSession
    table = spark.createDataFrame(pieces.rows, "piece string, id int, score double")
    length = F.length("word")
    tasks = LATTICE_SPREAD * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Edges leave the join in order of these numbers, so grouping by them first needs hardly any
    # sorting.
    distinct = words.repartition(tasks, "word").distinct().withColumn(
        "number", F.monotonically_increasing_id())
    begun = distinct.select("number", "word", F.explode(F.sequence(F.lit(0), length - 1)).alias("begin"))
    size = F.explode(F.sequence(F.lit(1), F.least(F.lit(pieces.longest), length - F.col("begin"))))
    substrings = begun.select("number", "word", "begin", size.alias("size")).withColumn(
        "piece", F.substring("word", F.col("begin") + 1, F.col("size"))
    )
    # The table has one row for each piece of the vocabulary file, so it is small.
    edges = substrings.join(F.broadcast(table), "piece", "left").where(
        "id is not null or size = 1"
    )
    edge = F.struct(
        (F.col("begin") + F.col("size")).alias("end"),
        "begin",
        F.coalesce("id", -1 - F.ascii("piece")).alias("id"),
        F.coalesce("score", F.lit(pieces.unknown_score)).alias("score"),
    )
    return (
        edges.groupBy("number", "word")
        .agg(F.collect_list(edge).alias("edges"))
        .select("word", _best_path(F.col("edges"), length).alias("ids"))
    )


def write_dictionary(encoded: DataFrame, folder: str, pieces: Pieces, ranges: int) -> None:
    """Writes encoded words to a new ``folder``, sorted, in ``ranges`` of their fingerprints."""
    first_byte, dtype = pieces.first_byte, pieces.dtype

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts in text_blocks(batch.column("word")):
                prints = Fingerprints(data).of(starts[:-1], starts[1:])
                ids = []
                for word in batch.column("ids").slice(rows.start, len(prints)).to_pylist():
                    if min(word) < 0:
                        word = [
                            i
                            for one in word
                            for i in (
                                [one] if one >= 0 else [first_byte + b for b in chr(-1 - one).encode()]
                            )
                        ]
                    ids.append(np.array(word, dtype).tobytes())
                part = (prints >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.view(np.int64)), pa.array(prints.view(np.int64)), pa.array(ids, pa.binary())],
                    ["part", "print", "ids"],
                )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = list(batches)
        if not table:
            return
        table = pa.Table.from_batches(table)
        parts = table.column("part").to_numpy()
        store, path = opened_folder(folder)
        store.create_dir(path)
        for part in np.unique(parts).tolist():
            rows = table.filter(pa.array(parts == part))
            prints = rows.column("print").to_numpy().view(np.uint64)
            order = np.argsort(prints)
            ids = rows.column("ids").take(pa.array(order)).to_pylist()
            name = uuid.uuid4().hex
            starts = np.cumsum([0] + [len(one) // dtype.itemsize for one in ids])
            for kind, data in (
                ("words", prints[order].tobytes()),
                ("starts", starts.astype("<i8").tobytes()),
                ("ids", b"".join(ids)),
            ):
                with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                    out.write(data)
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name]})

    encoded.mapInArrow(tidy(keyed), "part bigint, print bigint, ids binary").repartition(
        ranges, "part"
    ).mapInArrow(tidy(write), "part bigint, name string").write.parquet(f"{folder}/parts")


class Dictionary:
    """Looks words up in a dictionary folder."""

    def __init__(self, folder: str, names: dict[int, str], ranges: int, dtype: np.dtype):
        self._store, self._path = opened_folder(folder)
        self._names, self._ranges, self._dtype = names, ranges, dtype
        self._open: dict[int, list[np.ndarray]] = {}

    def _part(self, part: int) -> list[np.ndarray]:
        if part not in self._open:
            found = []
            for kind, dtype in (("words", "<u8"), ("starts", "<i8"), ("ids", self._dtype)):
                with self._store.open_input_file(f"{self._path}/{self._names[part]}.{kind}") as file:
                    found.append(np.frombuffer(file.read_buffer(), dtype))
            self._open[part] = found
        return self._open[part]

    def ids(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given by ascending fingerprints, and where each word's start."""
        parts = (prints >> np.uint64(32)) * np.uint64(self._ranges) >> np.uint64(32)
        ids, sizes = [np.zeros(0, self._dtype)], [np.zeros(0, np.int64)]
        bounds = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])[: len(parts)])
        for begin, end in zip(bounds.tolist(), [*bounds[1:].tolist(), len(parts)]):
            words, starts, pool = self._part(int(parts[begin]))
            at = np.searchsorted(words, prints[begin:end])
            size = starts[at + 1] - starts[at]
            ids.append(_gathered(pool, starts[at], size)[0])
            sizes.append(size)
        return np.concatenate(ids), np.concatenate(sizes)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """The pieces of every document, and whether they decode to the same text.

    ``docs`` has doc_id and text; other columns are ignored.  ``model`` is a SentencePiece
    model file with byte pieces.  Returns doc_id, n_pieces, pieces (ids, without begin or end
    marks) and restored.  A NULL or empty text has no pieces.  Rows are encoded one by one,
    so repeated ids give repeated rows.
    """
    spark = docs.sparkSession
    pieces = Pieces(model)
    folder = new_folder(spark, "piece-dictionary")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = docs.select("text").mapInArrow(tidy(_distinct_words), "word string")
    write_dictionary(encode_words(words, pieces), folder, pieces, ranges)
    names = {row["part"]: row["name"] for row in spark.read.parquet(f"{folder}/parts").collect()}
    sizes, letters, dtype = pieces.sizes, pieces.data, pieces.dtype
    offsets = np.cumsum(sizes) - sizes

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = Dictionary(folder, names, ranges, dtype)
        for batch in batches:
            for rows, data, starts in text_blocks(batch.column("text"), _BLOCK):
                data, starts = _prefixed(data, starts)
                begins = _word_starts(data, starts) if len(data) else np.zeros(0, np.int64)
                ends = np.append(begins[1:], len(data))[: len(begins)]
                prints, which = np.unique(Fingerprints(data).of(begins, ends), return_inverse=True)
                pool, size = dictionary.ids(prints)
                ids, until = _gathered(pool, (np.cumsum(size) - size)[which], size[which])
                firsts = until[np.searchsorted(begins, starts)]
                text, at = _gathered(letters, offsets[ids], sizes[ids])
                same = np.concatenate([[0], np.cumsum(text != data)]) if len(text) == len(data) else None
                restored = (
                    (same[starts[1:]] == same[starts[:-1]]) & (at[firsts[1:]] == starts[1:])
                    if same is not None
                    else np.zeros(len(starts) - 1, bool)
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(rows.start, len(starts) - 1),
                        pa.array(np.diff(firsts)),
                        pa.ListArray.from_arrays(
                            pa.array(firsts.astype(np.int32)), pa.array(ids.astype(np.int32))
                        ),
                        pa.array(restored),
                    ],
                    ["doc_id", "n_pieces", "pieces", "restored"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tidy(encode), f"doc_id {kind}, n_pieces bigint, pieces array<int>, restored boolean"
    )


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id, pieces) with the text that the pieces stand for."""
    pieces = Pieces(model)
    sizes, letters = pieces.sizes, pieces.data
    offsets = np.cumsum(sizes) - sizes

    def decoded(column: pa.Array) -> pa.Array:
        texts = []
        for ids in column:
            at = np.array(ids.as_py() or [], np.int64)
            texts.append(_gathered(letters, offsets[at], sizes[at])[0].tobytes()[1:].decode())
        return pa.array(texts, pa.string())

    return encoded.select("doc_id", F.arrow_udf(decoded, "string")("pieces").alias("text"))
