"""The corpus operations applied to the tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metergrid.llm import exact_dedup, languages, licenses, mixing, near_vectors, pieces, quality, secrets, similarity_join, token_counts, vector_search
from metergrid.llm.samples import fold
from metergrid.sources.tables import read_table


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, to remove them before training."""
    return secrets.scan_secrets(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = languages.identify(docs, languages.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance to be in a mix with evened-out sources, languages and topics, the draw, and the share of tokens kept."""
    return mixing.mix(read_table(spark, tables_dir, "documents")).select(F.col("row.doc_id").alias("doc_id"), "source", "lang", "topic", "tokens", "probability", "sampled", "kept_share")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, and where it has to be cut to fit 2048 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners, by inner product, of every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a third of the documents is held out from learning."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 3) == 1
    found = quality.score(docs, quality.train(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return similarity_join.similar_documents(read_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    return pieces.encode_pieces(read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors that nearly repeat each other, and which vector of each group stays."""
    return near_vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"))


#: What `document_copies` returns, for DuckDB.
DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""

#: What `nearest_vectors` returns, for DuckDB.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
), ranked AS (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score FROM scores
)
SELECT * FROM ranked WHERE rank <= 5
"""
