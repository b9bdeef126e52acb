"""Corpus preparation: from raw documents to mixed, encoded training text.

`STAGES` lists the stages in order. Each takes (spark, docs, folder) and returns documents; `run` writes
every stage's result as Parquet to the shared store and reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import language, mixing, personal, pieces, simhash
from pedalflow.llm.spans import replaced
from pedalflow.sources.storage import cut_lineage, shared_root, stored
from pedalflow.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the model knows; texts without letters go."""
    model = language.learn_languages(docs, language.public_pieces())
    found = docs.withColumn("found", language.identified(F.col("text"), model))
    return found.where(F.col("found.lang_pred") != language.UNKNOWN).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Documents without an id come last, so one of them stays only if its whole group has none. Of documents
    that share an id, one text stays, and of rows with the same id and text, one row.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.md5(text).alias("digest"))
    groups = simhash.linked(docs.select(row.alias("doc_id"), simhash.fingerprint(F.col("text")).alias("print")))
    first = cut_lineage(groups.where("doc_id = component_id").groupBy("doc_id").count().select("doc_id.*", "count"))
    docs = docs.select(*COLUMNS, row.alias("row")).select(*COLUMNS, "row.*")
    keys = ["unnamed", "id", "digest"]
    alone = docs.join(first.where("count = 1"), keys, "left_semi")
    repeated = docs.join(stored(first.where("count > 1")), keys, "left_semi").dropDuplicates(keys)
    return alone.union(repeated).select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = personal.find_personal_data(docs)
    text = replaced(F.col("text"), F.col("spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, in the mixture's order; every document stays at least once."""
    mixed = mixing.mixed(docs, mixing.mixing_plan(docs))
    # The hash orders a block's documents and spreads those without an id, which share one block.
    return mixed.orderBy("epoch", "place", F.xxhash64("doc_id", "text")).select(*COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return pieces.encode_documents(docs, pieces.load_model())


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mixture", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    folder = f"{shared_root(spark)}/pedalflow/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
