"""Deterministic pseudorandom column expressions.

`rand()` depends on partitioning. These values are hashed from a seed, a label and the row number instead, so the same
seed produces the same rows on any cluster and across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    get,
    lit,
    shiftrightunsigned,
    try_mod,
    xxhash64,
)


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generate uniform values keyed on the row number column `draw`, independent across labels and topics."""

    seed: int
    topic: str

    def below(self, label: str, bound: Column | int) -> Column:
        """Return a random integer in `[0, bound)`, or null if `bound` is 0."""
        row_hash = xxhash64(lit(f"{self.seed}/{self.topic}/{label}"), "draw")
        return try_mod(shiftrightunsigned(row_hash, 1), lit(bound))

    def between(self, label: str, low: int, high: int) -> Column:
        """Return a random `int` between `low` and `high`, inclusive."""
        return (self.below(label, high - low + 1) + low).cast("int")

    def one_of(self, label: str, values: Sequence[str]) -> Column:
        return get(lit(list(values)), self.between(label, 0, len(values) - 1))

    def day_between(self, label: str, start_date: Column, end_date: Column) -> Column:
        """Return a random date between `start_date` and `end_date`, inclusive."""
        return date_add(
            start_date,
            self.below(label, datediff(end_date, start_date) + 1).cast("int"),
        )
