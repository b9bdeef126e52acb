"""Named jobs over a folder of tables: each takes a session and the folder and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import (credentials, divergence, grammar, language, manifest, mixing, neighbours, personal, pieces, repeats,
                            simhash, toxicity, vectors)
from pedalflow.sources.tables import read_table


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its text."""
    return pieces.encode_documents(read_table(spark, data_dir, "documents"), pieces.load_model())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    return repeats.repeats_report(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors at a cosine of 0.9 or more."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and check each document's ids."""
    docs = read_table(spark, data_dir, "documents")
    folder = grammar.write_token_files(docs, grammar.read_vocabulary())
    return grammar.read_token_files(spark, folder, checksum=True)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return credentials.secret_report(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector among all others."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out of the learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.learn_languages(docs.where(~held_out), language.public_pieces())
    found = docs.select("doc_id", held_out.alias("held_out"), language.identified(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal.personal_report(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to temperature weights of their sources."""
    return mixing.mixture(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three fourths of the labelled ones."""
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of each language, and the terms typical of each source."""
    return divergence.divergences(read_table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy with altered rows."""
    return manifest.tamper_report(read_table(spark, data_dir, "documents"))
