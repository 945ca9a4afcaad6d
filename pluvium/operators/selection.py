"""Exact order statistics of large columns, found by narrowing value intervals.

A bounded-memory quantile sketch brackets each wanted position between two
values; the rows at and between these are counted, and what lies between them
is bracketed again until few values are left. Every round is one partially
aggregated pass, so no task ever holds all values or all distinct values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEW = 1000  # values that are fetched and sorted at once


@dataclass
class _Search:
    """One wanted position: its values lie strictly between ``low`` and ``high``; ``rank`` of ``rows`` counts from there."""

    value: Column
    rank: int
    rows: int
    low: float | None = None
    high: float | None = None
    found: float | None = None

    def inside(self) -> Column:
        bounds = [self.value > F.lit(self.low)] if self.low is not None else []
        bounds += [self.value < F.lit(self.high)] if self.high is not None else []
        held = self.value
        for bound in bounds:
            held = F.when(bound, held)
        return held

    def bracket(self, accuracy: int) -> Column:
        """All remaining values if they are few, else one value at or before the position and one at or after it."""
        if self.rows <= FEW:
            return F.sort_array(F.collect_list(self.inside()))
        error = 2 / accuracy
        shares = [max(self.rank / self.rows - error, 0.0), min((self.rank + 1) / self.rows + error, 1.0)]
        return F.percentile_approx(self.inside(), F.array(*map(F.lit, shares)), accuracy)

    def narrow(self, low: float, high: float, below: int, at_low: int, between: int, at_high: int) -> None:
        """Go on in the one of five ranges that holds the position; it is found if that range is a single value."""
        at_high = at_high if high > low else 0
        edges = [0, below, below + at_low, below + at_low + between, below + at_low + between + at_high, self.rows]
        ranges = [(self.low, low), low, (low, high), high, (high, self.high)]
        part = next(i for i in range(5) if self.rank < edges[i + 1])
        if part in (1, 3):
            self.found = ranges[part]
        else:
            (self.low, self.high), self.rank, self.rows = ranges[part], self.rank - edges[part], edges[part + 1] - edges[part]


def order_statistics(df: DataFrame, wanted: dict[str, tuple[Column, int, list[int]]], accuracy: int = 10_000) -> dict[str, list[float]]:
    """The values at some positions (from 0) of sorted columns.

    ``wanted`` maps a name to a numeric column without NaN, how many values it
    has besides NULL, and the positions, each below that number.
    """
    searches = {(name, k): _Search(value, k, n) for name, (value, n, places) in wanted.items() for k in places}
    while open_ := {key: s for key, s in searches.items() if s.found is None}:
        columns = [s.bracket(accuracy).alias(str(i)) for i, s in enumerate(open_.values())]
        brackets = dict(zip(open_, df.agg(*columns).first()))
        for key, s in list(open_.items()):
            if s.rows <= FEW:
                s.found = brackets.pop(key)[s.rank]
                del open_[key]
        if not open_:
            break
        counts = []
        for i, (key, s) in enumerate(open_.items()):
            (low, high), held = brackets[key], s.inside()
            marks = {"below": held < low, "low": held == low, "between": (held > low) & (held < high), "high": held == high}
            counts += [F.count_if(mark).alias(f"{name}{i}") for name, mark in marks.items()]
        counted = df.agg(*counts).first()
        for i, (key, s) in enumerate(open_.items()):
            s.narrow(*brackets[key], *(counted[f"{name}{i}"] for name in ("below", "low", "between", "high")))
    return {name: [searches[name, k].found for k in places] for name, (_, _, places) in wanted.items()}


def exact_quantiles(df: DataFrame, values: dict[str, tuple[Column, int]], shares: list[float]) -> dict[str, list[float | None]]:
    """Quantiles of each named column (with its number of values), interpolated linearly between neighbours."""
    places = {name: [share * (n - 1) for share in shares] for name, (_, n) in values.items() if n}
    wanted = {
        name: (*values[name], sorted({k for at in own for k in (math.floor(at), math.ceil(at))})) for name, own in places.items()
    }
    found = order_statistics(df, wanted) if wanted else {}
    out: dict[str, list[float | None]] = {name: [None] * len(shares) for name in values}
    for name, own in places.items():
        at_place = dict(zip(wanted[name][2], found[name]))
        out[name] = [
            at_place[math.floor(at)] + (at - math.floor(at)) * (at_place[math.ceil(at)] - at_place[math.floor(at)]) for at in own
        ]
    return out
