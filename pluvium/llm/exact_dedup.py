"""Exact de-duplication by 128-bit content hash, with a byte comparison inside each group.

Everything runs in built-in DataFrame operations. Groups are aggregated on
the map side before any shuffle, and rows learn their group's choice from a
broadcast table if the group is large, so a text with any number of copies
never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvium.runtime import fresh_dir, write_and_read


def content_hash(text: Column) -> Column:
    """The 128-bit hash that texts are grouped by."""
    return F.unhex(F.md5(text))


_LARGE_SHARE = 1000  # a group of more than this part of all rows is large; there are fewer such groups than this


def _with_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join each row to its group: large groups, fewer than a thousand, by broadcast and all others by shuffle."""
    large = F.broadcast(groups.where(F.col("group_size") * _LARGE_SHARE > rows.count()))
    small = rows.join(large.select(*keys), keys, "left_anti").join(groups, keys)
    return rows.join(large, keys).unionByName(small)


def _settle(rows: DataFrame, keys: list[str], keep_largest: bool, folder: str) -> DataFrame:
    """Choose the row that stays among the rows that agree on ``keys``; ``folder`` takes the groups."""
    if keep_largest:
        choice = F.max(F.struct("doc_id", (-F.col("row")).alias("row")))
    else:
        choice = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"), choice.alias("choice"))
    return _with_groups(rows, write_and_read(groups, folder), keys).select(
        "doc_id",
        F.col("choice.doc_id").alias("keep_id"),
        "group_size",
        (F.abs("choice.row") == F.col("row")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(docs: DataFrame, keep_largest: bool = False, hashed=content_hash) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), telling which row of its equal texts stays.

    Columns: doc_id, keep_id (doc_id of the row that stays: the smallest, or
    the largest with ``keep_largest``), group_size (rows with this text), kept
    and text_sha256 (lower-case hex of the UTF-8 text). A null text counts as
    empty. Exactly one row of each text stays, also where rows repeat a
    doc_id; a null doc_id stays only if its text has no other.

    Texts with the same hash are compared byte by byte: a group holds one text
    only if its smallest and its largest text are equal. Groups that hold
    several are settled by the texts themselves.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "exact-duplicates")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text")).withColumn("hash", hashed(F.col("text")))
    digest = F.sha2("text", 256).alias("text_sha256")
    rows = write_and_read(
        texts.select("doc_id", "hash", F.monotonically_increasing_id().alias("row"), digest), f"{folder}/rows"
    )
    mixed = texts.groupBy("hash").agg(F.min("text").alias("least"), F.max("text").alias("most")).where("least != most")
    mixed = write_and_read(mixed.select("hash"), f"{folder}/collisions")
    if mixed.isEmpty():
        return _settle(rows, ["hash"], keep_largest, f"{folder}/groups")
    collided = texts.join(mixed, "hash", "left_semi").select(
        "doc_id", "hash", "text", F.monotonically_increasing_id().alias("row"), digest
    )
    collided = write_and_read(collided, f"{folder}/collided")
    apart = _settle(rows.join(mixed, "hash", "left_anti"), ["hash"], keep_largest, f"{folder}/groups")
    return apart.unionByName(_settle(collided, ["hash", "text"], keep_largest, f"{folder}/collided-groups"))


def drop_exact_duplicates(docs: DataFrame, keep_largest: bool = False, hashed=content_hash) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) that stay, one per text, with all their columns.

    Chooses as ``exact_duplicates`` does; of rows that share id and text any
    one stays. Grouping by hash and text compares bytes within each hash.
    """
    others = [c for c in docs.columns if c != "text"]
    row = F.struct(F.col("text").isNull().alias("was_null"), F.struct(*others).alias("others"))
    id_order = F.struct(F.col("doc_id").isNotNull(), "doc_id") if keep_largest else F.struct(F.col("doc_id").isNull(), "doc_id")
    chosen = (F.max_by if keep_largest else F.min_by)(row, id_order)
    key = F.coalesce("text", F.lit(""))
    groups = docs.groupBy(hashed(key).alias("_hash"), key.alias("_text")).agg(chosen.alias("_row"))
    text = F.when(~F.col("_row.was_null"), F.col("_text")).alias("text")
    return groups.select(*(text if c == "text" else F.col("_row.others").getField(c).alias(c) for c in docs.columns))
