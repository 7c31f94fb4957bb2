"""Every license notice is accepted as it stands and refused with a changed clause.

Each text is written from its template: optional parts stay, replaced parts get made-up words.
"""

from __future__ import annotations

import re

import pytest

from tallyhouse.llm import licenses

CHANGES = {  # a label's clause, and what the test makes of it
    "agpl-3.0": ("any later version", "no later version"), "lgpl-2.1": ("even the implied", "even an implied"),
    "lgpl-3.0": ("WITHOUT ANY WARRANTY", "with some warranty"), "bsd-2-clause": ("must retain", "should retain"),
    "bsd-3-clause": ("without specific prior", "without prior"), "isc": ("with or without fee", "without fee"),
    "mpl-2.0": ("was not distributed", "was distributed"), "apache-2.0": ("agreed to in writing", "agreed to"),
    "gpl-3.0": ("GNU General Public License for more", "GNU license for more"),
    "mit-notice": ("publish, distribute", "distribute"),
}


def written(template: str) -> str:
    text = re.sub(r"\{\{\d+-\d+\}\}", "Some Name", template)
    return "Copyright. " + text.replace("((", "").replace("))", "") + ". The end of it all, written long ago."


@pytest.fixture(scope="module")
def labels(spark):
    texts = {}
    for label, (clause, other) in CHANGES.items():
        text = written(licenses.TEMPLATES[label][-1])
        assert clause in text
        texts[label], texts[f"{label} changed"] = text, text.replace(clause, other)
    table = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    return {r.doc_id: r.labels.split(",") for r in licenses.label_documents(table).collect()}


@pytest.mark.parametrize("label", CHANGES)
def test_notice_and_changed_notice(labels, label):
    assert label in labels[label] and label not in labels[f"{label} changed"]
    assert not ({"bsd-2-clause", "bsd-3-clause"} - {label}) & set(labels[label])


def test_own_templates(spark):
    own = {**licenses.TEMPLATES, "house": ["House License, ((second)) edition of {{1-2}}"]}
    rows = [(1, "the HOUSE license second edition of May 2020"), (2, "house license third edition of May")]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: r.labels for r in licenses.label_documents(table, own).collect()}
    assert found == {1: "house", 2: ""}
    with pytest.raises(ValueError):
        licenses.label_documents(table, {"bad": ["((all)) optional"]})
