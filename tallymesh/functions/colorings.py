"""Vertex colourings, each defined by a family of hash functions indexed by run."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallymesh.arguments import (
    INT_MAX,
    require_at_most,
    require_integer,
    require_positive,
)
from tallymesh.functions.arithmetic import long_array
from tallymesh.functions.hashing import DEFAULT_SEED, affine_hash, hash_key, seeded_hash

# Prime modulus typically used with recorded colouring coefficients.
DEFAULT_MODULUS = 8191


@dataclass(frozen=True)
class RandomColoring:
    """Assigns each vertex one of ``colors`` colours, independently for each run and graph."""

    colors: int
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_positive(colors=self.colors)
        require_at_most(INT_MAX, colors=self.colors)
        require_integer(seed=self.seed)

    def require_run(self, run: int) -> None:
        """Raise ``ValueError`` if the run index is negative."""
        if run < 0:
            raise ValueError(f"runs are numbered from 0, got {run}")

    def color(self, vertex: Column, run: Column, by: Sequence[str] = ()) -> Column:
        """Return the colour of ``vertex`` in ``run`` for the graph keyed by the ``by`` columns."""
        hash_inputs = [run.cast("long"), *map(col, by), vertex.cast("long")]
        vertex_hash = seeded_hash(self.seed, f"{self.colors} colors", *hash_inputs)
        return pmod(vertex_hash, lit(self.colors)).cast("int")

    def color_among(self, vertex: Column, num_colors: Column) -> Column:
        """Return the colour of ``vertex`` in run 0 using only ``num_colors`` colours."""
        hash_keys = long_array(
            hash_key(self.seed, f"{n} colors") for n in range(1, self.colors + 1)
        )
        vertex_hash = xxhash64(
            hash_keys[num_colors - 1], lit(0).cast("long"), vertex.cast("long")
        )
        return pmod(vertex_hash, num_colors).cast("int")


@dataclass(frozen=True)
class AffineColoring:
    """The colouring ``((a * v + b) mod modulus) mod colors``, with one ``(a, b)`` per run.

    Use it to reproduce runs from recorded coefficients. It is only pairwise independent,
    so evenly spaced vertex ids bias its estimates; prefer ``RandomColoring`` for new runs.
    """

    colors: int
    coefficients: Sequence[tuple[int, int]]
    modulus: int = DEFAULT_MODULUS

    def __post_init__(self) -> None:
        require_positive(colors=self.colors, modulus=self.modulus)
        require_at_most(INT_MAX, colors=self.colors, modulus=self.modulus)
        for a, b in self.coefficients:
            require_integer(a=a, b=b)

    def require_run(self, run: int) -> None:
        """Raise ``ValueError`` if the run index is out of range."""
        if not 0 <= run < len(self.coefficients):
            raise ValueError(f"there are no coefficients for run {run}")

    def color(self, vertex: Column, run: Column, by: Sequence[str] = ()) -> Column:
        """Return the colour of ``vertex`` in ``run``, using the same formula for every graph."""
        a, b = (
            long_array(value % self.modulus for value in values)[run]
            for values in zip(*self.coefficients)
        )
        return (affine_hash(vertex, a, b, self.modulus) % self.colors).cast("int")

    def color_among(self, vertex: Column, num_colors: Column) -> Column:
        """Return the colour of ``vertex`` in run 0 using only ``num_colors`` colours."""
        self.require_run(0)
        a, b = (lit(value % self.modulus) for value in self.coefficients[0])
        return affine_hash(vertex, a, b, self.modulus).cast("int") % num_colors


Coloring = RandomColoring | AffineColoring
