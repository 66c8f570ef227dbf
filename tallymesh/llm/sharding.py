"""Deal records into weighted shards by rendezvous hashing, in built-in expressions only.

Every shard draws a waiting time for every key, exponential with its weight as the rate, and the
first to arrive takes the record. A shard so gets its share of the total weight. Its draw depends on
nothing but the key and its own number, so a new shard takes records only into itself, and a shard
that is retired gives up only its own. See Schindelhauer and Schomaker, "Weighted Distributed Hash
Tables", 2005.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    col,
    floor,
    lit,
    log,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import AtomicType

from tallymesh.arguments import require_positive
from tallymesh.llm.frames import running_totals, hash_uniform, unwrap, wrap

# A number of equal shards, counted from 0, or the weight of each shard by its number.
Shards = int | Mapping[int, float]


def _resolve_shard_weights(shards: Shards) -> Mapping[int, float]:
    if not isinstance(shards, Mapping):
        require_positive(shards=shards)
        return dict.fromkeys(range(shards), 1.0)
    if not shards or not all(0 < weight < math.inf for weight in shards.values()):
        raise ValueError(f"shards need positive, finite weights, got {dict(shards)}")
    return shards


def shard_for_key(key: Column | str, shards: Shards, seed: int = 0) -> Column:
    """The shard of a record key. A null key is a key like any other."""
    weights = _resolve_shard_weights(shards)

    def arrival(shard: Column, weight: Column) -> Column:
        return -log(hash_uniform(lit(seed), key, shard)) / weight

    numbers = lit(sorted(weights))
    times = zip_with(
        numbers, lit([float(weights[n]) for n in sorted(weights)]), arrival
    )
    return array_min(arrays_zip(times.alias("time"), numbers.alias("shard")))["shard"]


def assign_shards(
    rows: DataFrame, shards: Shards, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard``, and ``slot``: the row's place in its shard, gapless from 0.

    Slots follow a seeded hash of the row's scalar columns, so they shuffle a shard in the same way
    on every run. No task numbers a whole shard, nor all rows of a frequent key.

    Rows with the same key, null included, share a shard; repeated rows get a slot each. Other
    columns pass through whatever they hold, except that ``shard`` and ``slot`` are replaced. An
    empty table stays empty.
    """
    wrapped = wrap(rows, shard=shard_for_key(key, shards, seed), key=col(key))
    scalars = [
        col("row")[f.name] for f in rows.schema if isinstance(f.dataType, AtomicType)
    ]
    shuffled = wrapped.withColumn(
        "draw", xxhash64(lit("slot"), lit(seed), "key", *scalars)
    )
    numbered = running_totals(shuffled, ["shard"], "draw", lit(1))
    return unwrap(numbered, shard=col("shard"), slot=col("before"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of ``assign_shards`` as a folder for each shard.

    Each file holds ``rows_per_file`` consecutive slots in order, so many tasks write one shard.
    """
    require_positive(rows_per_file=rows_per_file)
    in_order = sharded.repartition("shard", floor(col("slot") / rows_per_file))
    writer = in_order.sortWithinPartitions("shard", "slot").write
    writer.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)
