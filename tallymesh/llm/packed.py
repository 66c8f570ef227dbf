"""Aggregate and look up 64-bit keys at scale, shuffling compressed arrays instead of a row per key.

A *block* is a single row representing a bounded amount of input. Its keys are deduplicated, sorted
and range-partitioned into equal-width *buckets*, so even a hot key costs only one entry per block.
A *table* has one row per bucket, holding its ``keys`` and a ``values`` matrix.

A *packet* holds one block's keys for one bucket. Larger corpora have more buckets and therefore
smaller packets, so small packets are split and concatenated with vectorized column operations to
avoid per-packet Python overhead.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallymesh.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges

Record = dict[str, Any]

PACKET_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)

# Parts with fewer rows than this do not benefit from compression.
_MIN_COMPRESS_SIZE = 48

# One-byte header that identifies how a part is encoded.
_PLAIN, _COMPRESSED = b"p", b"c"


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values, splitting them into byte planes so low-entropy bytes compress well."""
    planes = np.ascontiguousarray(values.T).reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of ``pack`` into a flat array, in column-major order for matrices."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view(dtype).ravel()


def unpack_matrix(data: bytes, dtype: type, width: int) -> np.ndarray:
    """Decompress the output of ``pack`` into a matrix with ``width`` columns."""
    return unpack(data, dtype).reshape(width, -1).T


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress keys sorted in ascending order."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    """Decode keys serialized by ``pack_keys``."""
    return np.cumsum(unpack(data, np.uint64))


def pack_parts(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split 64-bit values (or matrix rows) by ``lengths`` and pack each part as a binary cell."""
    offsets, values = lengths_to_offsets(lengths), np.ascontiguousarray(values)
    buffers = [
        None,
        pa.py_buffer(offsets * values[:1].nbytes),
        pa.py_buffer(values.ravel()),
    ]
    plain = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    should_compress = lengths >= _MIN_COMPRESS_SIZE
    large_parts = map(
        slice, offsets[:-1][should_compress], offsets[1:][should_compress]
    )
    compressed = pa.array(
        [_COMPRESSED + pack(values[part]) for part in large_parts], pa.binary()
    )
    encoded = pc.binary_join_element_wise(_PLAIN, plain, b"")
    return pc.replace_with_mask(encoded, pa.array(should_compress), compressed)


def unpack_parts(
    cells: pa.ChunkedArray, dtype: type, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode cells from any ``pack_parts`` calls into concatenated rows and per-cell row counts."""
    encoded = cells.cast(pa.binary()).combine_chunks()
    is_compressed = pc.starts_with(encoded, _COMPRESSED)
    payloads = pc.binary_replace_slice(encoded, 0, 1, b"")
    large_parts = (
        unpack_matrix(p.as_py(), dtype, width) for p in payloads.filter(is_compressed)
    )
    decompressed = pa.array([part.tobytes() for part in large_parts], pa.binary())
    plain = pc.replace_with_mask(payloads, is_compressed, decompressed)
    (concatenated,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(plain)], plain), b""
    )
    lengths = pc.binary_length(plain).to_numpy() // (8 * width)
    return np.frombuffer(concatenated.as_buffer(), dtype).reshape(-1, width), lengths


def _pack_key_parts(keys: np.ndarray, lengths: np.ndarray) -> pa.Array:
    starts = lengths_to_offsets(lengths)[:-1]
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    return pack_parts(deltas, lengths)


def _unpack_key_parts(cells: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, lengths = unpack_parts(cells, np.uint64, 1)
    sums = np.cumsum(deltas)
    starts = lengths_to_offsets(lengths)[:-1]
    return sums - np.repeat(sums[starts] - deltas[starts, 0], lengths), lengths


def records(rows: pa.Table | pa.RecordBatch) -> Iterator[Record]:
    """Yield rows as dicts, converting one at a time because each row may be large."""
    for i in range(len(rows)):
        yield rows.slice(i, 1).to_pylist()[0]


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the ``values`` rows per key."""
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    sums = [np.add.reduceat(column[order], starts) for column in values.T]
    return keys[order[starts]], np.stack(sums, axis=1)


def _assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    shift = np.uint64(32)
    return ((keys >> shift) * np.uint64(buckets) >> shift).view(np.int64)


def build_packets(
    block: int, keys: np.ndarray, buckets: int, values: np.ndarray | None
) -> pa.Table:
    """Partition a block's sorted, distinct keys and optional values into one row per bucket."""
    bucket_ids = _assign_buckets(keys, buckets)
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    lengths = np.diff(starts, append=len(keys))
    columns = {
        "block": np.full(len(starts), block),
        "bucket": bucket_ids[starts],
        "keys": _pack_key_parts(keys, lengths),
        "values": (
            pa.nulls(len(starts)) if values is None else pack_parts(values, lengths)
        ),
    }
    return pa.table(columns, schema=PACKET_SCHEMA)


def map_blocks_to_packets(
    blocks: DataFrame, to_packets: Callable[[Record], pa.Table]
) -> DataFrame:
    """Apply ``to_packets`` to each block and return the packets as a DataFrame."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in records(batch):
                yield from to_packets(block).to_batches()

    return blocks.mapInArrow(map_partition, from_arrow_schema(PACKET_SCHEMA))


def sum_packets(
    packets: pa.Table, dtype: type, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate one bucket's packets into distinct keys and their summed values."""
    keys, _ = _unpack_key_parts(packets["keys"])
    values, _ = unpack_parts(packets["values"], dtype, width)
    return sum_by_key(keys, values)


def look_up(
    blocks: DataFrame,
    keys_of: Callable[[Record], np.ndarray],
    table: DataFrame,
    buckets: int,
    replicas: int = 1,
) -> DataFrame:
    """Look up each block's keys in ``table``, defaulting to zeros for missing keys.

    Requests are salted across ``replicas`` copies of each bucket, so a small table can serve any
    number of blocks while keeping group sizes bounded.
    """

    def build_requests(block: Record) -> pa.Table:
        keys = np.sort(keys_of(block))
        return build_packets(block["block"], keys[run_start_mask(keys)], buckets, None)

    def probe_bucket(packets: pa.Table, bucket_rows: pa.Table) -> pa.Table:
        results = pa.nulls(len(packets), pa.binary())
        for entry in records(bucket_rows):
            keys = unpack_keys(entry["keys"])
            values = unpack(entry["values"]).reshape(-1, len(keys))
            query_keys, lengths = _unpack_key_parts(packets["keys"])
            idx = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
            results = pack_parts(
                np.where(keys[idx] == query_keys, values[:, idx], 0).T, lengths
            )
        return (
            packets.select(["block", "bucket"])
            .append_column("values", results)
            .drop_null()
        )

    salt = pmod(xxhash64("block", "bucket"), lit(replicas)).alias("replica")
    all_salts = expr(f"explode(sequence(0L, {replicas - 1}L)) AS replica")
    group_cols = ["bucket", "replica"]
    requests = (
        map_blocks_to_packets(blocks, build_requests)
        .select("block", "bucket", "keys", salt)
        .groupBy(*group_cols)
    )
    entries = table.select("bucket", "keys", "values", all_salts).groupBy(*group_cols)
    return requests.cogroup(entries).applyInArrow(
        probe_bucket, "block long, bucket long, values binary"
    )


def unpack_lookup_results(
    keys: np.ndarray, results: pa.Table, buckets: int, dtype: type, width: int
) -> np.ndarray:
    """Decode a block's ``look_up`` results into one row of values per input key."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    starts = np.searchsorted(
        _assign_buckets(unique_keys, buckets), results["bucket"].to_numpy()
    )
    values = np.zeros((len(unique_keys), width), dtype)
    result_values, lengths = unpack_parts(results["values"], dtype, width)
    values[concat_ranges(starts, lengths)] = result_values
    return values.take(inverse, axis=0)


def map_blocks_with_lookups(
    blocks: DataFrame,
    lookups: Mapping[str, DataFrame],
    kernel: Callable[[Record, dict[str, pa.Table]], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``kernel`` to each block and its results from each of the named ``lookups``."""
    names = list(lookups)
    tagged_dfs = (df.withColumn("name", lit(name)) for name, df in lookups.items())

    def apply_kernel(block: pa.Table, results: pa.Table) -> pa.Table:
        sources = results["name"].to_numpy()
        by_name = {
            name: results.filter(pa.array(sources == name, pa.bool_()))
            for name in names
        }
        return kernel(next(records(block)), by_name)

    grouped_results = reduce(DataFrame.unionByName, tagged_dfs).groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(grouped_results)
        .applyInArrow(apply_kernel, from_arrow_schema(schema))
    )
