"""License notices in texts, found with template markup.

A template is a license notice in which some parts may be missing and others
may be replaced, written as

    ((optional words))        may be left out
    {{0-12}}                  any words, at least 0 and at most 12

Each template compiles into an automaton over words.  A text holds the license
where the automaton accepts: all other words must match exactly and in order.
Case and punctuation do not count.  Templates go on to the end of the notice, so one
with changed or added terms is refused.  That also holds for an optional part at the
end: a text that begins it must have all of it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import LOWER, NOT_ALPHANUMERIC, Fingerprints, runs, text_blocks

# Phrases that name a license, with the label each one gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GPL_TERMS = (
    "free software you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License as published by the Free Software Foundation ((either)) version {version}"
    " ((of the License)) ((or (at your option) any later version))"
    " (({{1-6}} distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without"
    " even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU"
    " General Public License for more details))"
)


def _gnu_terms(version: str, kind: str = "") -> str:
    """The notice of a GNU license; its kind is Lesser or Affero, if any."""
    named = _GPL_TERMS.replace("GNU General", f"GNU {kind} General") if kind else _GPL_TERMS
    return named.replace("{version}", version)


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: ((1)) Redistributions of source code must"
    " retain the above copyright notice, this list of conditions and the following disclaimer. ((2))"
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_NAMES = (
    " ((3)) Neither the name of {{1-12}} nor the names of ((its)) {{0-6}} contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_BSD_WARRANTY = (
    " THIS SOFTWARE IS PROVIDED BY {{1-12}} AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT"
    " NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE"
    " ARE DISCLAIMED. IN NO EVENT SHALL {{1-12}} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,"
    " SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF"
    " SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER"
    " CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING"
    " NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF"
    " THE POSSIBILITY OF SUCH DAMAGE"
)

# Label -> notices.  Every template begins with at least two fixed words.
TEMPLATES = {
    "agpl-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        _gnu_terms("3", "Affero"),
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0 ((the License; you may not use {{1-3}} except"
        " in compliance with the License. You may obtain a copy of the License at {{1-12}} Unless"
        " required by applicable law or agreed to in writing, software distributed under the License"
        " is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either"
        " express or implied. See the License for the specific language governing permissions and"
        " limitations under the License))",
    ],
    "bsd-2-clause": [_BSD_CONDITIONS + _BSD_WARRANTY],
    "bsd-3-clause": [_BSD_CONDITIONS + _BSD_NAMES + _BSD_WARRANTY],
    "cc-by-4.0": [
        "licensed under ((a)) Creative Commons Attribution 4.0 ((International)) ((License))",
        "licensed under ((the)) CC BY 4.0 ((license))",
    ],
    "gpl-2.0": [
        "licensed under the GNU General Public License, version 2",
        _gnu_terms("2"),
    ],
    "gpl-3.0": [
        "licensed under the GNU General Public License, version 3",
        _gnu_terms("3"),
    ],
    "isc": [
        "Permission to use, copy, modify, ((and)) ((or)) distribute this software for any purpose with"
        " or without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies. THE SOFTWARE IS PROVIDED AS IS AND {{1-12}} DISCLAIMS"
        " ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF"
        " MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {{1-12}} BE LIABLE FOR ANY SPECIAL, DIRECT,"
        " INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA"
        " OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING"
        " OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE",
    ],
    "lgpl-2.1": [
        "licensed under the GNU Lesser General Public License, version 2.1",
        _gnu_terms("2.1", "Lesser"),
    ],
    "lgpl-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        _gnu_terms("3", "Lesser"),
    ],
    "mit-notice": [
        "released under the MIT License",
        "licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files {{0-6}}, to deal in {{1-4}} without"
        " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
        " distribute, sublicense, and/or sell copies of {{1-4}}, and to permit persons to whom"
        " {{1-4}} is furnished to do so, subject to the following conditions: The above copyright"
        " notice and this permission notice ((including the next paragraph)) shall be included in all"
        " copies or substantial portions of {{1-4}}. {{1-4}} IS PROVIDED AS IS, WITHOUT WARRANTY OF"
        " ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF"
        " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND ((NONINFRINGEMENT)) ((NON"
        " INFRINGEMENT)). IN NO EVENT SHALL {{1-12}} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER"
        " LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN"
        " CONNECTION WITH {{1-4}} OR THE USE OR OTHER DEALINGS IN {{1-4}}",
    ],
    "mpl-2.0": [
        "subject to the terms of the Mozilla Public License, v. 2.0 ((If a copy of the MPL was not"
        " distributed with this file, You can obtain one at {{1-8}}))",
    ],
}

# A text has begun an optional end when more than this many words of it match.
BEGUN_WORDS = 2

MARKUP = re.compile(r"\(\(|\)\)|\{\{(\d+)-(\d+)\}\}|[^\W_]+")


def _word_prints(words: list[str]) -> list[int]:
    data = np.frombuffer(" ".join(words).lower().encode(), np.uint8)
    begins, ends, _ = runs(data, np.array([0, len(data)]), NOT_ALPHANUMERIC)
    return Fingerprints(data).of(begins, ends).tolist()


class Automaton:
    """The automaton of one template, over word fingerprints."""

    def __init__(self, template: str):
        self.steps: list[dict[int | None, int]] = [{}]  # word (None: any) -> next state
        self.skips: list[set[int]] = [set()]  # states reached without a word
        opened: list[int] = []
        fixed: list[int] = []
        for token in MARKUP.finditer(template):
            if token[0] == "((":
                opened.append(self._last)
            elif token[0] == "))":
                self.skips[opened.pop()].add(self._last)
            elif token[1]:
                least, most = int(token[1]), int(token[2])
                states = [self._last] + [self._add(None) for _ in range(most)]
                for state in states[least:-1]:
                    self.skips[state].add(states[-1])
            else:
                for word in _word_prints([token[0]]):
                    self._add(word)
                    if len(self.steps) == len(fixed) + 2 and not opened:
                        fixed.append(word)
        if len(fixed) < 2 or opened:
            raise ValueError(f"a template begins with two fixed words and closes its parts: {template}")
        self.first_words = fixed[0], fixed[1]
        self.longest = len(self.steps)

    @property
    def _last(self) -> int:
        return len(self.steps) - 1

    def _add(self, word: int | None) -> int:
        self.steps[-1][word] = len(self.steps)
        self.steps.append({})
        self.skips.append(set())
        return self._last

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips[todo.pop()] - states:
                states.add(state)
                todo.append(state)
        return states

    def accepts(self, words: list[int]) -> bool:
        """True if the words begin with a text of the template."""
        states = self._closed({0})
        matched = None  # fixed words of an optional end since the template could last end
        for word in words:
            if self._last in states:
                if states == {self._last}:
                    return True
                matched = 0
                states = states - {self._last}
            fixed = {self.steps[s][word] for s in states if word in self.steps[s]}
            free = {self.steps[s][None] for s in states if None in self.steps[s]}
            states = self._closed(fixed | free)
            if not states:
                break
            if matched is not None:
                matched += bool(fixed)
        return self._last in states or (matched is not None and matched <= BEGUN_WORDS)


Templates = tuple[tuple[str, str], ...]


@lru_cache(maxsize=1)
def _compiled(templates: Templates) -> tuple[list[tuple[str, list[int]]], list[tuple[str, Automaton]]]:
    phrases = [(label, _word_prints(phrase.split())) for phrase, label in PHRASES.items()]
    return phrases, [(label, Automaton(template)) for label, template in templates]


def _places(words: np.ndarray, text_ends: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of ``phrase`` stand one after another in one text."""
    at = np.flatnonzero(words == np.uint64(phrase[0]))
    at = at[at + len(phrase) <= text_ends[at]]
    for k, word in enumerate(phrase[1:], 1):
        at = at[words[at + k] == np.uint64(word)]
    return at


def scan_texts(column: pa.Array, templates: Templates) -> pa.Array:
    """Phrase places and template matches of every text, as a struct array.

    ``templates`` are pairs of a label and a notice.
    """
    phrases, automata = _compiled(templates)
    rows = []
    for _, data, starts in text_blocks(column):
        data = LOWER[data]
        begins, ends, firsts = runs(data, starts, NOT_ALPHANUMERIC)
        words = Fingerprints(data).of(begins, ends)
        text_ends = np.repeat(firsts[1:], np.diff(firsts))
        found: dict[int, tuple[list[int], set[str], set[str]]] = {}

        def entry(at: int) -> tuple[list[int], set[str], set[str]]:
            text = int(np.searchsorted(firsts, at, "right")) - 1
            return found.setdefault(text, ([], set(), set()))

        for label, phrase in phrases:
            for at in _places(words, text_ends, phrase).tolist():
                places, base, _ = entry(at)
                places.append(at)
                base.add(label)
        for label, automaton in automata:
            for at in _places(words, text_ends, list(automaton.first_words)).tolist():
                until = min(int(text_ends[at]), at + automaton.longest)
                if automaton.accepts(words[at:until].tolist()):
                    entry(at)[2].add(label)
        for text, count in enumerate(np.diff(firsts).tolist()):
            places, base, own = found.get(text, ([], set(), set()))
            first = int(firsts[text])
            rows.append(
                {
                    "n_words": count,
                    "n_base": len(places),
                    "first_word": min(places) - first if places else None,
                    "last_word": max(places) - first if places else None,
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | own)),
                    "score": 1.0 if own else 0.5 if base else 0.0,
                }
            )
    return pa.array(rows, _ARROW)


_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
    ]
)
_SCHEMA = (
    "n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint,"
    " base_labels: string, labels: string, score: double"
)


def license_scan(text: Column, templates: dict[str, list[str]] = TEMPLATES) -> Column:
    """``scan_texts`` of a string column, as a struct column."""
    pairs = tuple((label, notice) for label, notices in templates.items() for notice in notices)
    _compiled(pairs)  # a wrong template fails here, not in a task

    def scanned(column: pa.Array) -> pa.Array:
        return scan_texts(column, pairs)

    return F.arrow_udf(scanned, f"struct<{_SCHEMA}>")(text)


def label_documents(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """License labels of every document.

    ``templates`` gives the notices of each label; callers may add their own.

    Returns doc_id, n_words, n_base (places of the ``PHRASES``), first_word and
    last_word (the smallest and largest word index of a place, else NULL),
    base_labels, labels (with those of accepted templates; sorted and joined
    by commas, empty if none) and score: 1 where a template accepts, 0.5 where a
    text only names a license, else 0.  A NULL text is empty.  Repeated ids give
    repeated rows; other columns are ignored.
    """
    return docs.select("doc_id", license_scan(F.col("text"), templates).alias("found")).select(
        "doc_id", "found.*"
    )
