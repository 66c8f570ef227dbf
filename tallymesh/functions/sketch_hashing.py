"""Hash families that map an item to a bucket and sign in each row of a Count Sketch.

Two sketches can be added or subtracted if and only if their hashing configurations are equal.
"""

from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned

from tallymesh.arguments import (
    INT_MAX,
    require_at_most,
    require_integer,
    require_positive,
)
from tallymesh.functions.arithmetic import long_array
from tallymesh.functions.hashing import DEFAULT_SEED, affine_hash, seeded_hash

AFFINE_PRIME = 2147483647
MAX_TABLE_DEPTH = 1024


class Cell(NamedTuple):
    """An item's bucket and sign (+1 or -1) in one sketch row."""

    row_id: Column
    bucket: Column
    sign: Column


def _seeded_cell(seed: int, width: Column, item: Column, row_index: Column) -> Cell:
    row_id = row_index.cast("long")
    item_hash = seeded_hash(seed, "sketch", row_id, item.cast("long"))
    return _cell(row_id, shiftrightunsigned(item_hash, 1) % width, item_hash)


def _cell(row_id: Column, bucket: Column, sign_hash: Column) -> Cell:
    sign = sign_hash.bitwiseAND(1) * 2 - 1
    return Cell(row_id.cast("long"), bucket.cast("int"), sign.cast("int"))


@dataclass(frozen=True)
class SeededHashing:
    """Hash family with ``depth`` independent rows of ``width`` buckets, derived from one seed."""

    depth: int
    width: int
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_positive(depth=self.depth, width=self.width)
        require_at_most(INT_MAX, depth=self.depth, width=self.width)
        require_integer(seed=self.seed)

    @property
    def row_ids(self) -> list[int]:
        """Sketch row ids, in row order."""
        return list(range(self.depth))

    def cell(self, item: Column, row_index: Column) -> Cell:
        """Return the cell for ``item`` at the zero-based ``row_index``."""
        return _seeded_cell(self.seed, lit(self.width), item, row_index)


@dataclass(frozen=True, eq=False)
class ColumnSizedHashing:
    """Like ``SeededHashing``, but each group reads its depth and width from key columns."""

    depth: Column
    width: Column
    seed: int = DEFAULT_SEED

    def cell(self, item: Column, row_index: Column) -> Cell:
        """Return the cell for ``item`` at the zero-based ``row_index``."""
        return _seeded_cell(self.seed, self.width, item, row_index)


class AffineRow(NamedTuple):
    """Hash coefficients for one sketch row: ``a, b`` for the bucket and ``c, d`` for the sign."""

    row_id: int
    a: int
    b: int
    c: int
    d: int


@dataclass(frozen=True)
class AffineHashing:
    """Hash family with shared coefficients, so sketches from other systems can be merged.

    Item ``x`` maps to bucket ``((a*x + b) mod P) mod width``. Its sign is +1 if
    ``(c*x + d) mod P`` is odd and -1 otherwise, with ``P = AFFINE_PRIME``.
    """

    rows: tuple[AffineRow, ...]
    width: int

    def __post_init__(self) -> None:
        require_positive(depth=self.depth, width=self.width)
        require_at_most(INT_MAX, depth=self.depth, width=self.width)
        if len(set(self.row_ids)) < self.depth:
            raise ValueError("every sketch row needs a row_id of its own")

    @classmethod
    def from_table(cls, coefficients_df: DataFrame, width: int) -> "AffineHashing":
        """Load coefficients from a DataFrame with columns ``row_id, a, b, c, d``."""
        rows = coefficients_df.select(*AffineRow._fields).take(MAX_TABLE_DEPTH + 1)
        if len(rows) > MAX_TABLE_DEPTH:
            raise ValueError(
                f"a coefficient table may hold at most {MAX_TABLE_DEPTH} rows"
            )
        return cls(tuple(sorted(AffineRow(*row) for row in rows)), width)

    @property
    def depth(self) -> int:
        """The number of sketch rows."""
        return len(self.rows)

    @property
    def row_ids(self) -> list[int]:
        """Sketch row ids, in row order."""
        return [row.row_id for row in self.rows]

    def cell(self, item: Column, row_index: Column) -> Cell:
        """Return the cell for ``item`` at the zero-based ``row_index``."""
        _, *coefficients = zip(*self.rows)
        a, b, c, d = (
            long_array(value % AFFINE_PRIME for value in values)[row_index]
            for values in coefficients
        )
        bucket = affine_hash(item, a, b, AFFINE_PRIME) % self.width
        return _cell(
            long_array(self.row_ids)[row_index],
            bucket,
            affine_hash(item, c, d, AFFINE_PRIME),
        )


Hashing = SeededHashing | AffineHashing


def describe_hashing(hashing: Hashing) -> dict[str, Any]:
    """Serialize a hashing configuration to a dict for storage alongside a sketch."""
    return asdict(hashing)


def restore_hashing(config: dict[str, Any]) -> Hashing:
    """Deserialize a hashing configuration produced by ``describe_hashing``."""
    if "rows" in config:
        rows = tuple(AffineRow(*row) for row in config["rows"])
        return AffineHashing(rows, config["width"])
    return SeededHashing(**config)
