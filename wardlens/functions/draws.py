"""Deterministic random draws that depend only on a seed, a draw name and the row key.

`rand` depends on how rows are partitioned and ordered, so a retried task may produce different
values. Hashing the key instead makes the values reproducible across clusters and runs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from wardlens.functions.columns import Value, literal

DEFAULT_SEED = 42


@dataclass(frozen=True)
class RandomDraws:
    """Expression builder for independent draws. `key` lists the columns that identify a row."""

    seed: int
    key: str

    def bits(self, name: str) -> str:
        """Generate 64 pseudorandom bits."""
        return f"xxhash64(xxhash64({self.seed}L, {literal(name)}), {self.key})"

    def uniform(self, name: str) -> str:
        """Sample uniformly from the open interval (0, 1)."""
        return f"((shiftrightunsigned({self.bits(name)}, 12) + 0.5D) / {2**52}D)"

    def below(self, name: str, upper_bound: int) -> str:
        """Sample an integer from [0, upper_bound)."""
        return f"pmod({self.bits(name)}, {upper_bound}L)"

    def flag(self, name: str, probability: str) -> str:
        """Sample from a Bernoulli distribution: 1 with the given probability, otherwise 0."""
        return f"int({self.uniform(name)} < {probability})"

    def normal(self, name: str, mean: str, stddev: float) -> str:
        """Sample from a normal distribution using Box-Muller. `mean` is a SQL expression."""
        radius = f"sqrt(-2 * ln({self.uniform(name + '.radius')}))"
        angle = f"2 * pi() * {self.uniform(name + '.angle')}"
        return f"({mean} + {stddev}D * {radius} * cos({angle}))"

    def choice(
        self,
        name: str,
        values: Sequence[Value],
        probabilities: Sequence[float] | None = None,
    ) -> str:
        """Sample one of the values, uniformly unless probabilities are given."""
        probabilities = probabilities or [1 / len(values)] * len(values)
        cases = " ".join(
            f"WHEN {self.uniform(name)} < {literal(cumulative_prob)} THEN {literal(value)}"
            for value, cumulative_prob in zip(values[:-1], accumulate(probabilities))
        )
        return f"CASE {cases} ELSE {literal(values[-1])} END"

    def poisson(self, name: str, mean: float, max_count: int) -> str:
        """Sample from a Poisson distribution, capping the result at `max_count`."""
        counts = range(max_count + 1)
        probabilities = [
            math.exp(-mean) * mean**count / math.factorial(count) for count in counts
        ]
        return self.choice(name, counts, probabilities)
