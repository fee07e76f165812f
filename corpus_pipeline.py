"""Turns a folder of raw documents into token ids for training.

Stages run in order, each on all that its predecessor kept; their outputs are
Parquet tables in the shared folder, so a stage starts from files and not from
the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metergrid.llm import exact_dedup, languages, mixing, pieces, similarity_join
from metergrid.llm.queries import vocabulary
from metergrid.sources.tables import read_table
from metergrid.workspace import run_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear.  Texts without letters and ambiguous ones go."""
    return languages.keep_identified(docs, languages.train(docs))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the first, for every distinct text."""
    return exact_dedup.keep_first(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the first, of every group that shares four fifths of its five-word shingles."""
    return similarity_join.keep_one(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which rare sources, languages and topics weigh more than in the whole."""
    return mixing.mix(docs).where("sampled").select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, ids, n_tokens and exact: the documents as SentencePiece ids."""
    return pieces.encode_pieces(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a dataset folder after all stages."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
