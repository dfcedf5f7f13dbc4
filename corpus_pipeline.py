"""Clean a raw document table for language-model training, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table with the columns of ``documents``,
which the next stage reads; the last returns each remaining document's token count and digests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.llm import bpe, decontamination, language, line_dedup, simhash
from keystone.llm.storage import free_name, with_row_key
from keystone.session import shared_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without any letter go."""
    model = language.train(docs.where(~language.held_out()))
    named = language.predict(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return named.select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each line only where it first appears; every document stays, if only with an empty text."""
    return line_dedup.drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, or one without an id if no other has one."""
    key, place = free_name(docs, "_row_key"), free_name(docs, "_place")
    keyed = with_row_key(docs, key)
    placed = keyed.withColumn(place, F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"), F.col(key).alias("key")))
    groups = simhash.near_duplicates(placed, id_col=place)
    return keyed.join(groups.where("id <=> component_id").select(F.col("id.key").alias(key)), key, "left_semi").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that share no passage with the benchmark."""
    hits = decontamination.passage_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(hits.where("contaminated").select(F.col("id").alias("doc_id")), "doc_id", "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token count and digests of every remaining document."""
    return bpe.token_digests(docs, bpe.tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is stored in the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/keystone/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
