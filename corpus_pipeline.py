"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data folder) and sees all that the
stage before it kept. ``run`` writes every stage's result as Parquet to the
session's shared folder and reads it back, so a lost executor repeats part of
one stage and not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvium.llm.exact_dedup import drop_exact_duplicates
from pluvium.llm.language import UNKNOWN, identify_language, learn_profiles
from pluvium.llm.mixing import draw_mix
from pluvium.llm.near_duplicates import drop_near_duplicates
from pluvium.llm.packing import pack
from pluvium.llm.tokens import TokenEncoder, tokenizer_path
from pluvium.runtime import fresh_dir, write_and_read

END_ID = 2


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without letters go."""
    named = identify_language(docs.select(F.struct("*").alias("row"), "text"), learn_profiles(docs))
    return named.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, size=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return draw_mix(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences of 4096."""
    encode = TokenEncoder(spark, tokenizer_path("word_bpe_49k.json"), END_ID)
    return pack(docs, "doc_id", "text", encode, max_tokens=4096)


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
