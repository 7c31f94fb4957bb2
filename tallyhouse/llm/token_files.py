"""Token ids of a corpus as flat binary files.

A folder holds, for each part of the corpus,

    <part>.ids     token ids of all its documents, unsigned, little-endian; 16 bits
                   each if the vocabulary fits, else 32
    <part>.starts  where each document starts among them, 64-bit, one entry more
                   than documents
    <part>.docs    the documents' ids, an Arrow file

and ``parts``, a Parquet table that names the files of the finished parts.  Parts
follow each other in ascending document order.  A part's first position in the
corpus is the sum of the sizes of the parts before it, so parts are written
independently; files of repeated or abandoned tasks are never named in ``parts``.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import Fingerprints, byte_set, text_blocks

# Encoded words that a worker remembers; it starts anew when they are full.
REMEMBERED = 1_000_000

# Byte-level vocabularies write each byte as a letter: printable Latin-1 characters
# stand for themselves, the others for the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {
    byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)
}

SPACE_LETTER = chr(BYTE_LETTERS[0x20])

# Bytes that begin a character which is surely not white space, and of those the
# ones that begin characters of two, three and four bytes.
_VISIBLE = byte_set((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))
_TWO, _THREE, _FOUR = (
    byte_set((0xC3, 0xDF)),
    byte_set((0xE0, 0xE0), (0xE4, 0xEF)),
    byte_set((0xF0, 0xF4)),
)
_MARKS, _LETTERS = np.zeros(256, bool), byte_set((0x41, 0x5A), (0x61, 0x7A))
_MARKS[list(b".,;:!?")] = True
# Words are looked up in blocks of about this many bytes.
ENCODED_BYTES = 1 << 21


def certain_cuts(data: np.ndarray) -> np.ndarray:
    """Places where a byte-level tokenizer always cuts.

    They are single spaces and line ends between other characters, and punctuation
    after an English letter.
    """
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[(at > 0) & (at + 1 < len(data))]
    at = at[_VISIBLE[data[at + 1]]]
    one, two, three, four = (data[np.maximum(at - k, 0)] for k in (1, 2, 3, 4))
    plain = (one > 0x20) & (one < 0x7F)
    at = at[plain | (one >= 0x80) & (_TWO[two] | _THREE[three] | _FOUR[four])]
    after_line = at[data[at] == 0x0A] + 1
    marks = np.flatnonzero(_MARKS[data[1:]] & _LETTERS[data[:-1]]) + 1
    return np.concatenate([at, after_line, marks])


class WordEncoder(dict):
    """Token ids of texts, with those of words that it has met, by fingerprint.

    A byte-level tokenizer never joins characters across a space that begins a word, so
    a text can be cut there.  With another kind of tokenizer, whole texts are encoded.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        parts = json.loads(self.tokenizer.to_str())
        before = parts["pre_tokenizer"] or {}
        self._by_word = (
            not parts["normalizer"]
            and before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
        )

    def _ids(self, text: str) -> bytes:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype
        ).tobytes()

    def _word(self, piece: str) -> bytes:
        """The ids of a piece of text that may begin with a space."""
        if not self._by_word:
            return self._ids(piece)
        if piece.removeprefix(" ").isalpha():
            # One pre-token: the model can take it directly.
            letters = piece.replace(" ", SPACE_LETTER)
            if not piece.isascii():
                letters = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
            found = self.tokenizer.model.tokenize(letters)
            return np.array([token.id for token in found], self.dtype).tobytes()
        return self._ids(piece)

    def _known(self, prints: np.ndarray, begins: np.ndarray, ends: np.ndarray, data: np.ndarray):
        """The ids of each word as bytes; ``prints`` are the words' fingerprints."""
        for key, begin, end in zip(prints.tolist(), begins.tolist(), ends.tolist()):
            ids = self.get(key)
            if ids is None:
                if len(self) >= REMEMBERED:
                    self.clear()
                ids = self[key] = self._word(data[begin:end].tobytes().decode())
            yield ids

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts in one buffer, and where each text starts among them.

        ``starts`` says where each text starts in ``data``, with its end as last entry.
        """
        begin = np.zeros(len(data), bool)
        begin[starts[:-1][np.diff(starts) > 0]] = True
        if self._by_word:
            begin[certain_cuts(data)] = True
        begins = np.flatnonzero(begin)
        ends = np.append(begins[1:], len(data))[: len(begins)]
        prints, first, which = np.unique(
            Fingerprints(data).of(begins, ends), return_index=True, return_inverse=True
        )
        words = list(self._known(prints, begins[first], ends[first], data))
        sizes = np.array([len(ids) for ids in words], np.int64) // self.dtype.itemsize
        pool = np.frombuffer(b"".join(words), self.dtype)
        sizes, offsets = sizes[which], (np.cumsum(sizes) - sizes)[which]
        until = np.concatenate([[0], np.cumsum(sizes)])
        ids = pool[np.repeat(offsets - until[:-1], sizes) + np.arange(until[-1])]
        return ids, until[np.searchsorted(begins, starts)]


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """The worker's encoder; it outlives a task, and so do its remembered words."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def opened_folder(folder: str) -> tuple[fs.FileSystem, str]:
    store, path = fs.FileSystem.from_uri(folder if "://" in folder or ":/" in folder else f"file://{folder}")
    if isinstance(store, fs.LocalFileSystem):
        store = fs.LocalFileSystem(use_mmap=True)
    return store, path


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encodes every text of ``docs`` into a new ``folder`` that all executors reach.

    Documents follow each other by ascending doc_id (NULL first), those of one id by
    text.  ``end_id`` closes each one; a NULL text is empty.  ``tokenizer`` is a file
    of the tokenizers library.  Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, path = opened_folder(folder)
        store.create_dir(path)
        number = TaskContext.get().partitionId()
        name = f"{number:06d}-{uuid.uuid4().hex}"
        lengths, ids = [0], []
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                for _, data, starts in text_blocks(batch.column("text"), ENCODED_BYTES):
                    tokens, firsts = encoder.encode(data, starts)
                    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
                        out.write(tokens[first:last].tobytes() + end)
                        lengths.append(last - first + 1)
                ids.append(batch.select(["doc_id"]))
        if not ids:
            return
        starts = np.cumsum(lengths).astype("<i8")
        with store.open_output_stream(f"{path}/{name}.starts") as out:
            out.write(starts.tobytes())
        with store.open_output_stream(f"{path}/{name}.docs") as out:
            with pa.ipc.new_file(out, ids[0].schema) as table:
                for batch in ids:
                    table.write_batch(batch)
        yield pa.RecordBatch.from_pydict(
            {
                "part": [number],
                "name": [name],
                "n_documents": [len(lengths) - 1],
                "n_tokens": [int(starts[-1])],
                "bits": [8 * encoder.dtype.itemsize],
            }
        )

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    ).mapInArrow(
        write, "part bigint, name string, n_documents bigint, n_tokens bigint, bits bigint"
    ).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder of token files.

    Returns doc_id, start (its first position in the corpus), n_tokens, and ids_crc32
    (of its ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened_folder(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{path}/{part['name']}.ids") as file:
                ids = np.frombuffer(file.read_buffer(), f"<u{part['bits'] // 8}")
                with store.open_input_file(f"{path}/{part['name']}.starts") as offsets:
                    starts = np.frombuffer(offsets.read_buffer(), "<i8")
                with store.open_input_file(f"{path}/{part['name']}.docs") as table:
                    names = pa.ipc.open_file(table).read_all().column("doc_id").combine_chunks()
                checks = [
                    zlib.crc32(ids[a:b].astype("<u4"))
                    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        names.cast(pa.int64()),
                        pa.array(starts[:-1] + part["base"]),
                        pa.array(np.diff(starts)),
                        pa.array(checks, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    parts = spark.read.parquet(f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return based.repartition(max(1, parts.count()), "part").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
