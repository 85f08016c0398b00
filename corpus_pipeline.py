"""Cleaning a corpus for training: each stage reads what the stage before it kept.

``STAGES`` lists the stages as (name, function of spark, docs and the source folder). All but the
last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlink.llm.common import broadcast_small, keep, read_texts
from slowlink.llm.decontaminate import find_benchmark_passages
from slowlink.llm.language_id import identify_languages, learn_dictionaries
from slowlink.llm.personal_data import redact
from slowlink.llm.pieces import encode_texts
from slowlink.llm.shingle_join import similar_groups
from slowlink.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; if no document names one, all stay."""
    dictionaries = learn_dictionaries(docs)
    if not dictionaries:
        return docs
    return identify_languages(docs, dictionaries).where("accepted").select(*docs.columns)


def _with_own_id(docs: DataFrame) -> DataFrame:
    """Add _id: the doc_id or, for documents without one, a later number by a hash of the text."""
    late = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("_id", F.coalesce("doc_id", late))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of exact and near copies.

    Documents without an id come after all others, ordered by a hash of their text. Of several rows
    with the same id and text one is kept.
    """
    rows = _with_own_id(docs)
    others = (similar_groups(rows.select(F.col("_id").alias("doc_id"), "text"))
              .where("doc_id <> component_id").select(F.col("doc_id").alias("_id")).distinct())
    rows = rows.join(broadcast_small(keep(others)), "_id", "left_anti")
    # only texts of repeated rows are dealt out to find the equal ones
    repeated = broadcast_small(keep(rows.groupBy("_id").count().where("count > 1").select("_id")))
    return (rows.join(repeated, "_id", "left_anti")
            .union(rows.join(repeated, "_id", "left_semi").dropDuplicates(["_id", "text"]))
            .select(*docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = _with_own_id(docs)
    found = find_benchmark_passages(rows.select(F.col("_id").alias("doc_id"), "text"),
                                    read_texts(spark, source_dir, "benchmark"))
    found = broadcast_small(keep(found.select(F.col("doc_id").alias("_id")).distinct()))
    return rows.join(found, "_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the encoding of every text, with the piece model in TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark", drop_benchmark_passages),
    ("personal_data", hide_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder."""
    docs = read_texts(spark, source_dir)
    work = shared_dir(spark, "corpus", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
