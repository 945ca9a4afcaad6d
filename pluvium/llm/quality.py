"""Text quality by compression: which labelled texts does a document resemble more?

Two zstandard dictionaries are built, one from good texts and one from bad
ones. A text is compressed piece by piece with either; the difference of the
two sizes divided by their sum tells which dictionary knows its patterns
better, and a logistic curve turns that into the chance that it is good.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 512  # short pieces, so that the dictionary matters all through a long text
_LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve that turns a size difference into a chance."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def compressors(self) -> list:
        from zstandard import ZstdCompressionDict, ZstdCompressor

        frame = {"write_content_size": False, "write_dict_id": False}
        return [ZstdCompressor(_LEVEL, dict_data=ZstdCompressionDict(d), **frame) if d else ZstdCompressor(_LEVEL, **frame) for d in (self.good, self.bad)]


def size_difference(text: str | None, good, bad) -> float:
    """(size with the bad dictionary - size with the good one) / their sum, over the whole text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    with_good = sum(len(good.compress(p)) for p in pieces)
    with_bad = sum(len(bad.compress(p)) for p in pieces)
    return (with_bad - with_good) / max(1, with_good + with_bad)


def _differences(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the size difference of every row as column ``_difference``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = shared.value.compressors()
        for texts in batches:
            yield pd.Series([size_difference(t, good, bad) for t in texts], dtype="float64")

    return docs.withColumn("_difference", measure(F.col("text")))


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of pieces, or their plain content when they are too few to train on."""
    from zstandard import ZstdError, train_dictionary

    try:
        return train_dictionary(size, pieces, level=_LEVEL).as_bytes()
    except ZstdError:
        content = b"".join(pieces)[-size:]
        return content if len(content) >= 8 else b""


def fit_curve(differences: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through labelled differences, by Newton steps.

    A small penalty on the slope keeps it finite when the classes do not overlap.
    """
    x = np.column_stack([differences * 100, np.ones(len(differences))])
    weights = np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ (labels - chance) - np.array([0.01, 1e-6]) * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag([0.01, 1e-6])
        step = np.linalg.solve(bend, slope)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0] * 100), float(weights[1])


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 4000,
    pieces_per_text: int = 8,
    dictionary_bytes: int = 65536,
) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    The model is fitted on a bounded sample: at most ``sample_per_class``
    labelled documents of either class, chosen by a hash of their id. Half of
    them give the dictionaries up to ``pieces_per_text`` pieces each, spread
    over the whole text; the other half fit the curve, which is then shifted
    to the share of good documents among all labels. Labels that are null or
    contradict each other are left out. With one class only, every text gets
    the same score.
    """
    agreed = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
    agreed = agreed.agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    known = docs.where("text is not null").select("doc_id", "text")
    labelled = agreed.join(known.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "quality")
    shares = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    good, bad = shares.get(1, 0), shares.get(0, 0)
    if not good or not bad:
        return QualityModel(b"", b"", 0.0, math.log((good + 1) / (bad + 1)))
    draw = F.xxhash64(F.lit(7), "doc_id")
    chosen = [labelled.where(F.col("quality") == q).orderBy(draw, "doc_id").limit(sample_per_class) for q in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).withColumn("for_curve", draw % 2 == 0)
    sample = known.join(F.broadcast(chosen), "doc_id")  # at most twice sample_per_class rows
    pieces = F.octet_length("text") / PIECE_BYTES
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(pieces_per_text - 1)),
        lambda i: (F.floor(i * F.greatest(pieces, F.lit(1)) / pieces_per_text) * PIECE_BYTES).cast("int"),
    )
    cut = F.transform(F.array_distinct(starts), lambda s: F.substring(F.encode("text", "UTF-8"), s + 1, F.lit(PIECE_BYTES)))
    parts = sample.where("not for_curve").select("quality", F.explode(cut).alias("piece")).where("octet_length(piece) > 0").collect()
    by_class = [_dictionary([bytes(r["piece"]) for r in parts if r["quality"] == q], dictionary_bytes) for q in (1, 0)]
    model = QualityModel(*by_class)
    curve = _differences(sample.where("for_curve"), model).select("_difference", "quality").collect()
    seen = np.array([r["quality"] for r in curve], dtype=np.float64)
    if not 0 < seen.sum() < len(seen):
        return QualityModel(*by_class, 0.0, math.log(good / bad))
    slope, intercept = fit_curve(np.array([r["_difference"] for r in curve]), seen)
    shift = math.log(good / bad) - math.log(seen.sum() / (len(seen) - seen.sum()))
    return QualityModel(*by_class, slope, intercept + shift)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add score (0 to 1, higher: likelier good) and predicted (1 from 0.5 on, else 0) to every row.

    Whole texts are scored. Null and empty texts show no difference and get
    the score of that. Columns of the two names are replaced.
    """
    chance = 1 / (1 + F.exp(-(F.col("_difference") * model.slope + model.intercept)))
    scored = _differences(docs, model).withColumn("score", chance)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("_difference")
