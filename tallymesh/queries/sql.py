"""Shared SQL fragments for the ``*_SQL`` reference statements that accompany the queries.

The statements use the DuckDB dialect. Each defines its query's expected result as simply as
possible, so that an independent engine can verify it.
"""

from tallymesh.functions.sketch_hashing import AFFINE_PRIME
from tallymesh.queries.inputs import COLORING_COEFFICIENTS, ITEM_RANGE, SHARED_WIDTH

IN_RANGE = "item BETWEEN {} AND {}".format(*ITEM_RANGE)

EDGES = """
edges AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges WHERE src <> dst
)"""

GRAPH = f"""{EDGES},
neighbors AS (
    SELECT src AS vertex, dst AS neighbor FROM edges UNION ALL SELECT dst, src FROM edges
),
degrees AS (SELECT vertex, count(*) AS degree FROM neighbors GROUP BY vertex)"""

KEYED_GRAPHS = """
edges AS (
    SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst
    FROM keyed_edges WHERE src <> dst AND graph_id IS NOT NULL
),
degrees AS (
    SELECT graph_id, vertex, count(*) AS degree
    FROM (SELECT graph_id, unnest([src, dst]) AS vertex FROM edges) GROUP BY ALL
),
triangles AS (
    SELECT a.graph_id, a.src AS v1, a.dst AS v2, b.dst AS v3
    FROM edges a
    JOIN edges b ON b.graph_id = a.graph_id AND b.src = a.dst
    JOIN edges c ON c.graph_id = a.graph_id AND c.src = a.src AND c.dst = b.dst
),
corners AS (
    SELECT graph_id, vertex, count(*) AS triangles
    FROM (SELECT graph_id, unnest([v1, v2, v3]) AS vertex FROM triangles) GROUP BY ALL
)"""


def triangles_of(edges: str) -> str:
    """Return SQL listing the triangles in a simple graph's edge table as ``v1 < v2 < v3``."""
    return f"""
    SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
    FROM {edges} a
    JOIN {edges} b ON b.src = a.dst
    JOIN {edges} c ON c.src = a.src AND c.dst = b.dst"""


TRIANGLES = f"{GRAPH}, triangles AS ({triangles_of('edges')})"


def affine_hash(value: str, a: object, b: object, modulus: int) -> str:
    """Return SQL for the non-negative remainder of ``a * value + b``, in 128-bit arithmetic."""
    return f"((({a} * {value}::HUGEINT + {b}) % {modulus} + {modulus}) % {modulus})"


def color(vertex: str, colors: int, run: int = 0) -> str:
    """Return SQL for a vertex's colour, using the recorded coefficients for ``run``."""
    return f"({affine_hash(vertex, *COLORING_COEFFICIENTS[run], 8191)} % {colors})::INT"


def parse_long(text: str) -> str:
    """Return SQL that parses ``text`` as a 64-bit integer, yielding null if it is malformed."""
    is_number = rf"regexp_full_match({text}, '[ \t]*[+-]?[0-9]+[ \t]*')"
    digits = f"regexp_extract({text}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_number} THEN try_cast({digits} AS BIGINT) END"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def ranked_items(keys: str = "", source: str = "item_arrivals") -> str:
    """Return SQL ranking all items by frequency, with columns ``keys, item, freq, item_rank``.

    ``keys`` must be empty or end with a comma.
    """
    partition_by = f"PARTITION BY {keys.rstrip(',')}" if keys else ""
    return f"""
    SELECT {keys} item, count(*) AS freq, row_number() OVER (
        {partition_by} ORDER BY count(*) DESC, min([epoch_us(received_at), arrival_id]) DESC
    )::INT AS item_rank
    FROM {source} WHERE item IS NOT NULL GROUP BY {keys} item"""


def sketch_cells(items: str, width: object = SHARED_WIDTH) -> str:
    """Return SQL that cross joins ``items`` with ``sketch_hashes`` and adds bucket and sign."""
    return f"""
    SELECT i.*, row_id,
        ({affine_hash("item", "a", "b", AFFINE_PRIME)} % {width})::INT AS bucket,
        ({affine_hash("item", "c", "d", AFFINE_PRIME)} % 2 * 2 - 1)::INT AS sign
    FROM ({items}) i, sketch_hashes"""


def sketch(items: str, keys: str = "", width: object = SHARED_WIDTH) -> str:
    """Return SQL for the non-zero cells of each key's sketch.

    ``keys`` must be empty or end with a comma.
    """
    return f"""
    SELECT {keys} row_id, bucket, sum(sign)::BIGINT AS counter
    FROM ({sketch_cells(items, width)}) WHERE item IS NOT NULL
    GROUP BY ALL HAVING sum(sign) <> 0"""


def estimates(
    wanted: str, items: str, keys: str = "", width: object = SHARED_WIDTH
) -> str:
    """Return SQL adding ``est_freq`` to distinct ``wanted`` rows, using a sketch of ``items``."""
    return f"""
    SELECT * EXCLUDE (row_id, bucket, sign, counter),
        trunc(median(sign * coalesce(counter, 0)))::BIGINT AS est_freq
    FROM ({sketch_cells(wanted, width)})
    LEFT JOIN ({sketch(items, keys, width)}) USING ({keys} row_id, bucket)
    GROUP BY ALL"""
