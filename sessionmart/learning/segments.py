"""Engagement segments learnt from hosts' usage by k-means, as an alternative to fixed tier cuts.

Several starts are seeded and refined side by side, so each step is one pass over all hosts. The passes return a few
rows per start, and none depends on how the hosts are partitioned.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.analytics.engagement import RECENT_DAYS
from sessionmart.clock import Clock
from sessionmart.functions.dates import within_last_days
from sessionmart.functions.numbers import amount
from sessionmart.session import materialize

SCORES = ["recent_score", "sessions_score", "minutes_score"]

_STARTS = 6
# A start is settled once moving its centres would take less than this share off the squared distances.
_TOLERANCE = 0.005
# Sums over decimals do not depend on the order of the rows.
_EXACT = "decimal(28,18)"


def usage_scores(users: DataFrame, fact: DataFrame, clock: Clock) -> DataFrame:
    """For each known host, the logarithms of 1 plus their recent sessions, lifetime sessions and lifetime minutes."""
    minutes = F.greatest(amount(F.sum("duration_minutes"), 1), F.lit(0))
    hosts = fact.groupBy(F.col("host_user_sk").alias("user_sk")).agg(
        F.log1p(
            F.count_if(within_last_days("started_at", clock.today, RECENT_DAYS))
        ).alias("recent_score"),
        F.log1p(F.count("*")).alias("sessions_score"),
        F.log1p(minutes).alias("minutes_score"),
    )
    return hosts.join(users.select("user_sk"), "user_sk")


def with_segments(scores: DataFrame, segments: int = 4) -> DataFrame:
    """Add `segment`, numbered from 1 by ascending mean `sessions_score`. No segment is empty.

    Lloyd's passes go on until every start has settled, which must happen since each pass lowers the squared distances
    by a fixed share. A start also stops short of a pass that would empty a segment. The tightest result wins.
    """
    scores = materialize(scores)
    starts = _seed(scores, segments)
    if not starts.size:
        return scores.withColumn("segment", F.lit(1))
    splits = _split(scores, list(starts))
    moving = range(_STARTS)
    while moving := [start for start in moving if not splits[start].is_settled]:
        refined = dict(
            zip(
                moving,
                _split(scores, [splits[start].means for start in moving]),
                strict=True,
            )
        )
        moving = [
            start
            for start in moving
            if len(refined[start].means) == len(splits[start].means)
        ]
        for start in moving:
            splits[start] = refined[start]
    best = min(splits, key=lambda split: split.squares)
    numbers = best.means[:, SCORES.index("sessions_score")].argsort().argsort() + 1
    return scores.withColumn(
        "segment",
        F.get(F.lit(numbers.tolist()), F.expr(_nearest(best.centres))["number"]),
    )


@dataclass(frozen=True)
class _Split:
    """The hosts divided among `centres`: the size and mean of each non-empty share, and all squared distances."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    squares: float

    @property
    def is_settled(self) -> bool:
        gain = self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1)
        return not self.squares or gain <= _TOLERANCE * self.squares


def _nearest(centres: np.ndarray) -> str:
    """SQL for the squared `distance` to the nearest centre, and its `number`."""

    def distance(centre: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(SCORES, centre, strict=True)
        )

    options = [
        f"struct({distance(centre)} AS distance, {n} AS number)"
        for n, centre in enumerate(centres.tolist())
    ]
    return f"array_min(array({', '.join(options)}))"


def _seed(scores: DataFrame, count: int) -> np.ndarray:
    """For each start, the scores of up to `count` hosts that all differ.

    Each further centre is drawn with odds that grow with its squared distance from the earlier ones (k-means++), by
    taking the host with the greatest distance over an exponential draw. The first start simply takes the farthest host,
    so that even a very small, remote group gets its chance.
    """

    def draw(start: int, centres: np.ndarray) -> Column:
        distance = F.expr(_nearest(centres))["distance"] if len(centres) else F.lit(1.0)
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(start), F.lit(len(centres)), "*"), 12)
            + 0.5
        ) / 2.0**52
        odds = distance / -F.log(uniform) if start else distance
        return F.max(F.when(distance > 0, F.array(odds, *SCORES)))

    starts = np.zeros((_STARTS, 0, len(SCORES)))
    for _ in range(count):
        drawn = scores.agg(
            *(draw(start, centres) for start, centres in enumerate(starts))
        ).first()
        if None in tuple(drawn):
            break
        starts = np.concatenate([starts, np.array(drawn)[:, None, 1:]], axis=1)
    return starts


def _split(scores: DataFrame, starts: list[np.ndarray]) -> list[_Split]:
    placed = scores.selectExpr(
        *SCORES,
        f"posexplode(array({', '.join(map(_nearest, starts))})) AS (start, nearest)",
    )
    sums = [F.sum(F.col(name).cast(_EXACT)) for name in ("nearest.distance", *SCORES)]
    shares = np.array(
        sorted(
            placed.groupBy("start", "nearest.number").agg(F.count("*"), *sums).collect()
        ),
        dtype=float,
    )
    splits = []
    for start, centres in enumerate(starts):
        _, _, sizes, squares, *totals = shares[shares[:, 0] == start].T
        splits.append(_Split(centres, sizes, (totals / sizes).T, squares.sum()))
    return splits
