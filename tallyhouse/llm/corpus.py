"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    html_text,
    licenses,
    mixing,
    near_copies,
    pieces,
    quality,
    repeated_text,
    token_files,
    whitening,
    word_bpe,
)
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.sources.workspace import new_folder

# Closes each document in the token files.
END_OF_DOCUMENT = 2


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(read_corpus_table(spark, tables_dir, "pages"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line measures of every document, and whether it is good enough to keep."""
    return quality.judge_documents(read_corpus_table(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or carries."""
    return licenses.label_documents(read_corpus_table(spark, tables_dir, "documents"))


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the token files written from the documents."""
    folder = new_folder(spark, "token-files")
    docs = read_corpus_table(spark, tables_dir, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, folder, tokenizer, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_leaks(
        read_corpus_table(spark, tables_dir, "documents"),
        read_corpus_table(spark, tables_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages that occurred earlier are removed."""
    return repeated_text.measure_repeats(read_corpus_table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies."""
    return near_copies.group_near_copies(read_corpus_table(spark, tables_dir, "documents"), 85)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(read_corpus_table(spark, tables_dir, "documents"), model)


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under models trained on six sevenths of them."""
    return mixing.score_documents(read_corpus_table(spark, tables_dir, "documents"))


def word_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids in a vocabulary of words, and of their text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_bpe.digest_documents(read_corpus_table(spark, tables_dir, "documents"), vocabulary)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    return whitening.whiten(embeddings, "vec_id", whitening.fixed_point(F.col("embedding")))
