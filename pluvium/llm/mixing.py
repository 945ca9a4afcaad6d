"""Mixing sources to target weights by whole copies and Pareto order sampling.

A source whose target is f times its size gives every document floor(f) whole
copies. The rest of the target is a sample of the documents: each draws random
odds u / (1 - u), divides them by its inclusion odds p / (1 - p), and the
smallest quotients win until the words are used up.

The cut-off quotient of each source is found from word totals per interval of
quotients, then from the rows of the one interval it falls in, so no source is
ever ranked in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvium.runtime import fresh_dir, write_and_read

_INTERVALS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sizes: Sequence[int], weights: Sequence[float], max_copies: float) -> list[float]:
    """Share out the sum of ``sizes`` by weight, at most ``max_copies`` times each size.

    What a full source cannot take goes to the others by weight, until none is above its limit.
    """
    targets = [0.0] * len(sizes)
    still_open = set(range(len(sizes)))
    left = float(sum(sizes))
    while still_open:
        unit = left / sum(weights[i] for i in still_open)
        full = {i for i in still_open if unit * weights[i] >= max_copies * sizes[i]}
        for i in full or still_open:
            targets[i] = float(max_copies * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        still_open = still_open - full if full else set()
    return targets


def _quotient(u: Column, share: Column) -> Column:
    """Random odds divided by inclusion odds, brought from 0..infinity to 0..1."""
    against = u * (1 - share)
    return against / (against + share * (1 - u))


def _chance(size: Column) -> Column:
    """A document's inclusion odds: its source's share, up to twice that for documents much longer than the mean."""
    return F.least(F.col("_share") * 2 * size / (size + F.col("_mean")), F.lit(1 - 1e-9))


def _mixed(docs: DataFrame, weights: Sequence[float], max_copies: int, seed: int) -> DataFrame:
    """Every row of ``docs`` as ``row``, with size, source_size, target and taken."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "mix")
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.xxhash64("row.text")), 11)
    sized = docs.select(F.struct("*").alias("row")).withColumns({
        "source": F.col("row.source"),
        "size": word_count(F.col("row.text")),
        "_u": (random_bits.cast("double") + 0.5) / float(1 << 53),
    })
    rows = write_and_read(sized.select("source", "size", "_u"), f"{folder}/sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.avg("size").alias("mean")).collect()  # one row per source
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = fill_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_copies)
    copies = [target / size if size else 0.0 for size, target in zip(sizes, targets)]
    plan = [(r["source"], r["size"], t, int(c), c - int(c), r["mean"]) for r, t, c in zip(totals, targets, copies)]
    fields = "source string, source_size long, target double, _copies int, _share double, _mean double"
    cuts = _cut_offs(rows, spark.createDataFrame(plan, fields))
    joined = _by_source(sized, cuts)
    quotient = _quotient(F.col("_u"), _chance(F.col("size")))
    extra = F.when(quotient < F.col("_cut"), F.col("size")).when(quotient == F.col("_cut"), F.least("size", "_part"))
    taken = F.col("_copies") * F.col("size") + F.coalesce(extra, F.lit(0))
    return joined.select(
        "row",
        "size",
        F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce(taken, F.lit(0)).cast("long").alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_copies: int = 3,
    seed: int = 20240607,
) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with size, source_size, target and taken added.

    Sizes count words. Sources in code point order, null last, get the
    ``weights`` in turn and share as many words as there are; no target
    exceeds ``max_copies`` times its source. ``taken`` is how many words the
    mix takes from a document, repeats counted: whole copies, and for the one
    document at a source's cut-off (or its exact repeats, in equal parts) the
    words still missing. Beyond whole copies, longer documents are likelier to
    be drawn. The draw depends only on seed, doc_id and text, so
    reruns agree. A null or empty text has size 0 and is never taken. Columns
    of the added names are replaced.
    """
    added = ["size", "source_size", "target", "taken"]
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in added]
    return _mixed(docs, weights, max_copies, seed).select(*own, *added)


def draw_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3, seed: int = 20240607) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, with all columns of ``docs`` as they were.

    The document at a source's cut-off ends after the words that are taken from it.
    """
    mixed = _mixed(docs, weights, max_copies, seed).where("taken > 0")
    whole, part = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    copies = F.sequence(F.lit(1), (whole + (part > 0).cast("int")).cast("int"))
    repeated = mixed.select("row", whole.alias("whole"), part.alias("part"), F.explode(copies).alias("copy"))
    words = F.regexp_extract_all("row.text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"))
    cut = F.array_join(F.slice(words, 1, F.col("part").cast("int")), "")
    text = F.when(F.col("copy") > F.col("whole"), cut).otherwise(F.col("row.text")).alias("text")
    return repeated.select(*(text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def _by_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join a table that has one row per source; it came through the driver, so it can be broadcast."""
    table = F.broadcast(per_source.withColumnRenamed("source", "_source"))
    return rows.join(table, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _cut_offs(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each source's cut-off quotient and the words taken from the document at it."""
    spark = rows.sparkSession
    fields = f"{plan.schema.simpleString()[7:-1].replace(':', ' ')}, _cut double, _part long"
    drawn = _by_source(rows, plan).where("_share > 0 and size > 0")
    drawn = drawn.select(
        "source", "size", _quotient(F.col("_u"), _chance(F.col("size"))).alias("q"),
        F.round(F.col("target") - F.col("_copies") * F.col("source_size")).alias("wanted"),
    ).withColumn("interval", F.floor(F.col("q") * _INTERVALS))
    upto = Window.partitionBy("source").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    totals = drawn.groupBy("source", "interval", "wanted").agg(F.sum("size").alias("words"))
    totals = totals.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    crossed = totals.where("before < wanted and before + words >= wanted").select("source", "interval", "before")
    crossed = crossed.withColumnsRenamed({"source": "_source", "interval": "_interval"})
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("interval") == F.col("_interval"))
    last = drawn.join(F.broadcast(crossed), same).groupBy("source", "q", "wanted", "before")
    last = last.agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    upto = Window.partitionBy("source").orderBy("q").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(upto), F.lit(0)))
    last = last.where("before < wanted and before + words >= wanted")
    found = {r["source"]: (r["q"], int((r["wanted"] - r["before"]) / r["rows"])) for r in last.collect()}
    table = [(*r, *found.get(r["source"], (-1.0, 0))) for r in plan.collect()]  # one row per source
    return spark.createDataFrame(table, fields)
