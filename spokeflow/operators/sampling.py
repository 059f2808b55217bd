"""Repeatable samples, splits and folds.

Every choice is a function of the seed and of ``key``, the columns that identify a row, so it
survives repartitioning and lost executors. None of these operators shuffles the rows.
"""

import logging
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, shiftright, when

from spokeflow.functions.draws import random_bits, uniform

log = logging.getLogger(__name__)

DEFAULT_SEED = 33
SAMPLE_SEED = 333
TRAIN = "train"
HOLDOUT = "holdout"

_SORT_KEY_BITS = 60
_BITS_PER_PASS = 12
_MAX_FETCHED_TICKETS = 50_000


def is_sampled(
    key: Sequence[str], share: float = 0.5, seed: int = SAMPLE_SEED
) -> Column:
    """True for each row independently with probability ``share``."""
    _validate_fraction(share)
    return uniform(key, "sample", seed) < share


def bernoulli_sample(
    rows: DataFrame, key: Sequence[str], share: float = 0.5, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Keep each row independently with probability ``share``."""
    return rows.where(is_sampled(key, share, seed))


def sample_estimates(
    rides: DataFrame,
    key: Sequence[str],
    by: Sequence[str],
    share: float = 0.5,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Set each group's true size beside the size that ``bernoulli_sample`` would suggest."""
    estimate = F.round(col("n_sampled") / share).cast("bigint")
    return (
        rides.groupBy(*by)
        .agg(
            count("*").alias("n_rides"),
            count_if(is_sampled(key, share, seed)).alias("n_sampled"),
        )
        .withColumn("n_estimated", estimate)
        .withColumn("relative_error", (estimate - col("n_rides")) / col("n_rides"))
    )


def random_split(
    rows: DataFrame,
    key: Sequence[str],
    train_share: float = 0.7,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: ``train`` with probability ``train_share``, else ``holdout``."""
    _validate_fraction(train_share)
    in_train = uniform(key, "split", seed) < train_share
    return rows.withColumn("split", when(in_train, TRAIN).otherwise(HOLDOUT))


def split_exact_holdout(
    rows: DataFrame, key: Sequence[str], share: float = 0.33, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``, with exactly ``share`` of the rows (rounded half to even) in the holdout."""
    _validate_fraction(share)
    order = _RandomOrder(rows, key, "holdout", seed)
    n_holdout = round(Fraction(str(share)) * order.n_rows)
    log.info(
        "%d rows: %d train, %d holdout",
        order.n_rows,
        order.n_rows - n_holdout,
        n_holdout,
    )
    return rows.withColumn(
        "split", when(order.part([n_holdout]) == 0, HOLDOUT).otherwise(TRAIN)
    )


def get_train_rows(rows: DataFrame) -> DataFrame:
    """The side of a split that models learn from."""
    return rows.where(col("split") == TRAIN)


def get_holdout_rows(rows: DataFrame) -> DataFrame:
    """The side of a split that models are tested on."""
    return rows.where(col("split") == HOLDOUT)


def assign_random_folds(
    rows: DataFrame, key: Sequence[str], n_folds: int = 7, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold`` at no cost; the folds are equal in size only on average."""
    return rows.withColumn(
        "fold", (random_bits(key, "fold", seed) % n_folds).cast("int")
    )


def assign_balanced_folds(
    rows: DataFrame, key: Sequence[str], n_folds: int = 7, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold`` so that sizes differ by at most one, the first folds taking the remainder."""
    order = _RandomOrder(rows, key, "fold", seed)
    size, remainder = divmod(order.n_rows, n_folds)
    starts = [fold * size + min(fold, remainder) for fold in range(1, n_folds)]
    return rows.withColumn("fold", order.part(starts))


def _validate_fraction(share: float) -> None:
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")


class _RandomOrder:
    """A shuffled order of rows that can be cut at exact places without sorting them.

    Each row draws a ticket. Counting tickets by their leading bits shows which narrow range
    holds the ticket at a given place. Tickets are uniform, so every pass narrows the range
    4096-fold, and three passes are enough for a hundred trillion rows.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], purpose: str, seed: int):
        self._ticket = random_bits(key, purpose, seed, _SORT_KEY_BITS)
        self._tie_break = random_bits(key, f"{purpose} tie", seed)
        self._tickets = rows.select(
            self._ticket.alias("ticket"), self._tie_break.alias("tie")
        )
        self._first_counts = self._count(self._tickets, _SORT_KEY_BITS - _BITS_PER_PASS)
        self.n_rows = int(self._first_counts[1].sum())

    def part(self, starts: Sequence[int]) -> Column:
        """Number the stretches of the order from 0; a new one begins at each 0-based start."""
        part = lit(0)
        for ticket, tie in self._tickets_at(
            [start for start in starts if start < self.n_rows]
        ):
            wins_tie = (self._ticket == ticket) & (self._tie_break >= tie)
            part += ((self._ticket > ticket) | wins_tie).cast("int")
        return part

    def _tickets_at(self, places: Sequence[int]) -> list[tuple[int, int]]:
        if not places:
            return []
        tickets = self._tickets
        shift = _SORT_KEY_BITS - _BITS_PER_PASS
        prefixes, sizes = self._first_counts
        while True:
            holders = np.searchsorted(sizes.cumsum(), places, side="right")
            kept = np.isin(np.arange(len(sizes)), holders)
            places = places - np.where(kept, 0, sizes).cumsum()[holders]
            tickets = tickets.where(
                shiftright("ticket", shift).isin(prefixes[kept].tolist())
            )
            if sizes[kept].sum() <= _MAX_FETCHED_TICKETS:
                nearby = sorted(tickets.collect())
                return [nearby[place] for place in places]
            if shift == 0:
                raise ValueError("the key columns do not identify single rows")
            shift -= _BITS_PER_PASS
            prefixes, sizes = self._count(tickets, shift)

    @staticmethod
    def _count(tickets: DataFrame, shift: int) -> tuple[np.ndarray, np.ndarray]:
        counts = tickets.groupBy(shiftright("ticket", shift).alias("prefix")).count()
        table = counts.toArrow().sort_by("prefix")
        return table["prefix"].to_numpy(), table["count"].to_numpy()
