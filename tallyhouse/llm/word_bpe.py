"""Byte-pair encoding with word ends: texts to token ids and back.

The vocabulary is a file of the tokenizers library whose model merges pairs of parts
inside words.  A short word is a row of parts, with the rank of each boundary between two
of them beside it.  The lowest rank is looked for again and again, its boundary deleted,
and the ranks on both sides refreshed, until no boundary has a rank.  Many words go
through these steps together.

Words never cross white space, so texts are cut there, and a task remembers the ids of
the stretches that it has met.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import portions
from tallyhouse.llm.token_files import BYTE_LETTERS

# Once a task remembers this many stretches, only those of its present texts stay.
REMEMBERED = 200_000
# Words of more bytes are merged with a queue, since scanning takes quadratic time.
SHORT_WORD = 64
# Words that go through the merging steps together.
TOGETHER = 4096
# Texts are encoded in portions of about this many characters.
PORTION = 1 << 19

# White space as vocabularies see it, and what only Python takes for white space.
_SPACE = regex.compile(r"\s+")
_NOT_SPACE = regex.compile("[\x1c-\x1f]")
_NO_RANK = np.iinfo(np.int32).max


def packed(ids: list[int] | np.ndarray) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return np.asarray(ids, "<i4").tobytes()


class WordVocabulary:
    """A vocabulary file: its parts, merges and special tokens, and how texts become words."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        content = json.loads(file)
        model, self._normal = content["model"], Tokenizer.from_str(file).normalizer
        splits = (content["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        end = model.get("end_of_word_suffix")
        if not end or [s.get("behavior") for s in splits] != ["Removed", None] or content["decoder"]:
            raise ValueError("not a vocabulary of words with word ends")
        self._word = regex.compile(splits[0]["pattern"]["Regex"])
        ids = model["vocab"]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        every = {**ids, **self.special}
        self.texts = [""] * (1 + max(every.values()))
        for text, i in every.items():
            self.texts[i] = text
        letters = [chr(BYTE_LETTERS.get(byte, byte)) for byte in range(256)]
        self._inner = np.array([ids[letter] for letter in letters], np.int64)
        self._last = np.array([ids[letter + end] for letter in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] * len(self.texts) + ids[b] for a, b in pairs])
        self._merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self._rank = np.argsort(keys).astype(np.int32)
        self._pairs = keys[self._rank]
        self._rank_of = dict(zip(keys.tolist(), range(len(keys))))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the boundaries between parts; a part below 0 is none."""
        pair = left * len(self.texts) + right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        found = (self._pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(found, self._rank[at], _NO_RANK)

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of words of at most ``SHORT_WORD`` bytes."""
        sizes = np.array([len(word) for word in words])
        width = int(sizes.max()) + 2
        # Each row has an empty place on both sides, so that every part has neighbours.
        data = np.frombuffer(b"".join(word.ljust(width - 2, b"\0") for word in words), np.uint8)
        parts = np.full((len(words), width), -1)
        parts[:, 1:-1] = self._inner[data.reshape(len(words), width - 2)]
        parts[np.arange(width) > sizes[:, None]] = -1
        rows = np.arange(len(words))
        parts[rows, sizes] = self._last[data.reshape(len(words), -1)[rows, sizes - 1]]
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        done = [b""] * len(words)
        while len(rows):
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(rows)), at]
            final = lowest == _NO_RANK
            used = parts[final] >= 0
            ids, ends = packed(parts[final][used]), 4 * np.cumsum(used.sum(1))
            for row, begin, end in zip(rows[final].tolist(), [0, *ends.tolist()], ends.tolist()):
                done[row] = ids[begin:end]
            rows, at, lowest = rows[~final], at[~final], lowest[~final]
            # Without the boundary at ``at``, all that follows moves one place to the left.
            places = np.arange(parts.shape[1] - 1)
            places = places + (places > at[:, None])
            parts = np.take_along_axis(parts[~final], places, 1)
            ranks = np.take_along_axis(ranks[~final], places[:, :-1], 1)
            every = np.arange(len(rows))
            parts[every, at] = part = self._merged[lowest]
            ranks[every, at - 1] = self._ranks(parts[every, at - 1], part)
            ranks[every, at] = self._ranks(part, parts[every, at + 1])
        return done

    def _merge_long(self, word: bytes) -> bytes:
        """Packed ids of one word: its boundaries wait in a queue, and outdated ones are skipped."""
        data = np.frombuffer(word, np.uint8)
        parts = [*self._inner[data[:-1]].tolist(), int(self._last[data[-1]])]
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue: list[tuple[int, int, int]] = []

        def wait(at: int) -> None:
            if at >= 0 and after[at] < end:
                pair = parts[at] * len(self.texts) + parts[after[at]]
                if pair in self._rank_of:
                    heapq.heappush(queue, (self._rank_of[pair], at, pair))

        for at in range(end - 1):
            wait(at)
        while queue:
            lowest, at, pair = heapq.heappop(queue)
            gone = after[at]
            if gone == end or parts[at] * len(self.texts) + parts[gone] != pair:
                continue
            parts[at], parts[gone] = int(self._merged[lowest]), -1
            after[at], after[gone] = after[gone], end
            if after[at] < end:
                before[after[at]] = at
            wait(before[at])
            wait(at)
        return packed([i for i in parts if i >= 0])

    def _merge(self, words: Iterable[str]) -> dict[str, bytes]:
        """The packed ids of each word."""
        coded = sorted([(word.encode(), word) for word in words], key=lambda pair: len(pair[0]))
        data = [word for word, _ in coded]
        short = sum(len(word) <= SHORT_WORD for word in data)
        ids = []
        for begin in range(0, short, TOGETHER):
            ids += self._merge_short(data[begin : min(short, begin + TOGETHER)])
        ids += map(self._merge_long, data[short:])
        return {word: found for (_, word), found in zip(coded, ids)}

    def encode(self, stretches: list[str]) -> list[bytes]:
        """The packed ids of each stretch of text, none of which holds white space."""
        if not stretches:
            return []
        normal = self._normal.normalize_str(" ".join(stretches)).split(" ")
        words = [self._word.findall(stretch) for stretch in normal]
        ids = self._merge({word for of_stretch in words for word in of_stretch})
        return [b"".join([ids[word] for word in of_stretch]) for of_stretch in words]


class TextEncoder:
    """Encodes texts and remembers the ids of their stretches, packed as 32-bit integers."""

    def __init__(self, vocabulary: WordVocabulary):
        self._vocabulary = vocabulary
        self._special = {name: packed([i]) for name, i in vocabulary.special.items()}
        names = sorted(self._special, key=len, reverse=True)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, names)) + ")")
        self._known = dict(self._special)

    def _stretches(self, text: str) -> list[str]:
        """``text`` cut at white space, and before and after special tokens."""
        if any(name in text for name in self._special):
            return [one for part in self._cut.split(text) for one in self._stretches_of_plain(part)]
        return self._stretches_of_plain(text)

    def _stretches_of_plain(self, text: str) -> list[str]:
        if _NOT_SPACE.search(text):
            return [stretch for stretch in _SPACE.split(text) if stretch]
        return text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        stretches = [self._stretches(text) for text in texts]
        needed = set().union(*stretches)
        if len(self._known) > REMEMBERED:
            kept = {one: self._known[one] for one in needed if one in self._known}
            self._known = self._special | kept
        new = [stretch for stretch in needed if stretch not in self._known]
        self._known.update(zip(new, self._vocabulary.encode(new)))
        return [b"".join(map(self._known.__getitem__, of_text)) for of_text in stretches]


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Successive texts, together about a portion; a longer text is a block of its own."""
    block, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if block and size + len(text) > PORTION:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encoded(content: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id and ids, for batches with doc_id and text."""
    encoder = TextEncoder(WordVocabulary(content))
    for batch in batches:
        row = 0
        for texts in _blocks(batch.column("text")):
            if len(texts) == 1:
                parts = [encoder.encode([one])[0] for one in portions(texts[0], PORTION, _SPACE)]
                found = [b"".join(parts)]
            else:
                found = encoder.encode(texts)
            starts = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, len(texts)),
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), ids),
                ],
                ["doc_id", "ids"],
            )
            row += len(texts)


def _decoded(texts: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id and ids, with their text."""
    tokens = pa.array(texts, pa.string())
    for batch in batches:
        ends = np.append(0, np.cumsum(pc.list_value_length(batch.column("ids")).fill_null(0)))
        row = 0
        while row < len(batch):
            until = int(np.searchsorted(ends, ends[row] + PORTION, "right")) - 1
            some = batch.slice(row, max(1, until - row))
            ids = some.column("ids")
            starts = pa.array(ends[row : row + len(some) + 1] - ends[row], pa.int32())
            words = pa.ListArray.from_arrays(starts, tokens.take(ids.flatten()))
            yield pa.RecordBatch.from_arrays(
                [*some.columns, pc.binary_join(words, " ")], [*some.schema.names, "text"]
            )
            row += len(some)


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """The token ids of every document: doc_id and ids.

    ``docs`` has doc_id and text; other columns are ignored.  Rows are encoded one by one,
    whatever their ids.  A NULL or empty text has no ids.  Special tokens written out in a
    text become their ids, as the tokenizers library does by default.  Letters newer than
    version 15 of Unicode may be cut from their words otherwise than by the library.
    """
    content = _read(vocabulary_file)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encoded(content, batches), f"doc_id {kind}, ids array<int>"
    )


def decode_documents(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text of its tokens, special ones included.

    The vocabulary names no decoder, so tokens are written as they are, word ends included,
    with a space between them.
    """
    texts = WordVocabulary(_read(vocabulary_file)).texts
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(texts, batches), f"doc_id {kind}, ids array<int>, text string"
    )


def digest_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Digests by which two encodings of a corpus can be compared, one row per document.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (of the decoded text as UTF-8), both in lower-case hex.
    Texts are encoded and decoded by one worker, so neither ids nor texts travel.
    """
    content = _read(vocabulary_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = WordVocabulary(content).texts
        for batch in _decoded(texts, _encoded(content, batches)):
            ids = batch.column("ids")
            data, sizes = packed(ids.flatten().to_numpy()), pc.list_value_length(ids)
            ends = (4 * np.cumsum(sizes)).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    sizes.cast(pa.int64()),
                    pa.array([sha256(data[a:b]).hexdigest() for a, b in zip([0, *ends], ends)]),
                    pa.array([sha256(text.as_py().encode()).hexdigest() for text in batch.column("text")]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
