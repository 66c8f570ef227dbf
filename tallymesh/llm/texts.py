"""Helpers for passing complete texts to NumPy as UTF-8 bytes in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from tallymesh.llm.arrays import slices

# Matches the seed of Spark's xxhash64, so hashes can be reproduced in SQL.
HASH_SEED = 42

# Matches ``bytes.split`` tokenization: a word is a run of anything but ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 20

# Chunk size for multi-pass kernels, small enough to stay in the CPU cache.
SMALL_CHUNK_BYTES = 1 << 17


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, strings, repeat(HASH_SEED)), np.uint64
    )


def text_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split a text array into row slices of about ``chunk_bytes`` each."""
    return slices(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def map_texts(
    text: Column | str,
    kernel: Callable[[list[bytes]], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column in chunks. The kernel must return one value per text."""

    @arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        chunks = (texts[rows].to_pylist() for rows in text_slices(texts, chunk_bytes))
        return pa.concat_arrays([kernel(chunk) for chunk in chunks])

    return apply_kernel(utf8(text))
