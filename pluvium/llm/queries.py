"""Jobs of the training-data operators: each runs over a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvium.llm.exact_dedup import exact_duplicates
from pluvium.llm.fill_in_middle import round_trip
from pluvium.llm.importance import resample
from pluvium.llm.language import identify_language, learn_profiles
from pluvium.llm.line_dedup import drop_repeated_lines
from pluvium.llm.mixing import mix_sources
from pluvium.llm.near_duplicates import near_duplicate_groups
from pluvium.llm.packing import pack
from pluvium.llm.quality import learn_quality, score_quality
from pluvium.llm.token_counts import count_tokens
from pluvium.llm.token_files import read_token_files, write_token_files
from pluvium.llm.tokens import TokenEncoder, tokenizer_path
from pluvium.llm.vector_search import exact_top_k
from pluvium.runtime import fresh_dir

END_ID = 2
SEQUENCE_TOKENS = 4096


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, by a checksum of its id; about a third are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the languages of those not held out."""
    docs = _documents(spark, root)
    profiles = learn_profiles(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).drop("text")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents, packed into training sequences."""
    docs = _documents(spark, root)
    encode = TokenEncoder(spark, tokenizer_path("word_bpe_49k.json"), END_ID)
    pieces = pack(docs, "doc_id", "text", encode, max_tokens=SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "padded_length",
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence."""
    docs = _documents(spark, root).select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("piece_bpe_32k.model"), SEQUENCE_TOKENS).drop("text")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one of the same text that stays: the latest, by id."""
    return exact_duplicates(_documents(spark, root), keep_largest=True)


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to files and report every document as read back."""
    docs = _documents(spark, root)
    encode = TokenEncoder(spark, tokenizer_path("byte_bpe_50k.json"), END_ID)
    back = read_token_files(write_token_files(docs, encode, fresh_dir(spark, "token-files")))
    tokens = (F.octet_length("ids") / 4).cast("long")
    return back.select("doc_id", "start", tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of sources takes from every document."""
    docs = _documents(spark, root).select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(_documents(spark, root), size=3, percent=90)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in integer arithmetic."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )
    found = exact_top_k(rows, rows.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    docs = _documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    scored = score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), learn_quality(docs, labels))
    return scored.drop("text")


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of all longer documents that look most like the benchmark texts, drawn with noise and ranked."""
    return resample(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), percent=10, min_words=20)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document had and lost, and a digest of what stays."""
    short = drop_repeated_lines(_documents(spark, root).select("doc_id", "text"), min_chars=10)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return short.select("row.doc_id", "n_lines", "n_dropped", digest)


def fill_in_middle_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored, as digests."""
    return round_trip(_documents(spark, root))
