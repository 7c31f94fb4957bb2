"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, tables_dir)`` and returns
the next step's documents; the last one returns the encoded corpus.

Documents have doc_id, text, lang and source, and any other columns.  Rows that repeat a
text, with the same id or another, count once.  A NULL or empty text is dropped by the quality
rules.  Missing ids, and ids that stand for several texts, are kept as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination, near_copies, pieces, quality, repeated_text
from tallyhouse.llm.tables import read_corpus_table, stored

# Documents are near copies when they have this percentage of their 5-word passages in common.
SIMILAR_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs, SIMILAR_PERCENT)


def cut_repeated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that occur earlier in the corpus; n_chars follows, if given."""
    cut = repeated_text.cut_repeats(docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = read_corpus_table(spark, tables_dir, "benchmark")
    return decontamination.drop_leaks(docs, items)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(docs, model)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_copies),
    ("repeated passages", cut_repeated),
    ("benchmark leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents; each one's result is written before the next."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
