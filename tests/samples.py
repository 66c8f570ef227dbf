"""Small test datasets covering edge cases. All data, including malformed text, is synthetic."""

import random
from datetime import timedelta
from itertools import combinations

import pyarrow.parquet as pq

from tallymesh.arguments import LONG_MAX, LONG_MIN
from tests.helpers import arrow_table, timestamp_at

NULL_AND_SELF_LOOP_EDGES = [(None, 1), (2, None), (None, None), (5, 5), (999, 999)]
EXTREME_TRIANGLE = [(LONG_MIN, LONG_MAX), (LONG_MAX, -1), (-1, LONG_MIN)]

VALID_LONG_STRINGS = {
    "7": 7,
    " \t+7\t ": 7,
    "-0": 0,
    "0" * 40 + "150": 150,
    str(LONG_MAX): LONG_MAX,
    str(LONG_MIN): LONG_MIN,
}

# Synthetic, intentionally malformed values.
INVALID_LONG_STRINGS = [
    *(
        "",
        " \t",
        "+",
        "--1",
        "+ 1",
        "1 2",
        "1.0",
        "1.",
        "1e3",
        "1_000",
        "0x1F",
        "1L",
        '"1"',
        "x",
    ),
    *("٤٢", "１２", "1 ", "1 ", "\x0b1", "1\x00", str(LONG_MAX + 1), str(LONG_MIN - 1)),
]


def clique(vertices):
    return list(combinations(vertices, 2))


def band_graph(vertices, reach):
    """Connect each vertex to the next ``reach`` vertices, so peeling proceeds from both ends."""
    return [
        (u, v) for i, u in enumerate(vertices) for v in vertices[i + 1 : i + 1 + reach]
    ]


def random_records(num_vertices, num_records, seed):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(num_records)
    ]


def dirty_graph(seed=0):
    """Build a random graph with connected hubs, a clique, a heavily duplicated edge and edge cases."""
    hubs = [
        (hub, v) for hub, step in ((0, 1), (30, 1), (-7, 2)) for v in range(0, 70, step)
    ]
    duplicates = [(3, 4), (4, 3)] * 20
    return [
        *random_records(70, 170, seed),
        *hubs,
        *clique(range(65, 72)),
        *duplicates,
        *EXTREME_TRIANGLE,
        *NULL_AND_SELF_LOOP_EDGES,
        (200, 201),
    ]


def keyed_graphs():
    graphs = {
        0: dirty_graph(),
        1: clique(range(6)),
        2: band_graph(range(12), 3),
        3: [(1, 2), (2, 3), (3, 4), (4, 1)],
        4: [(1, 1)],
        -5: [(1, 2)],
        6: random_records(12, 60, seed=6),
        None: clique(range(4)),
    }
    return [(graph, *record) for graph, records in graphs.items() for record in records]


def edge_changes(count=160):
    """Build a log of frequent changes to a few edges, with timestamp ties, late rows and duplicates."""
    rng = random.Random(1)
    log = []
    for change_id, edge in enumerate(
        random_records(9, count, seed=2) + NULL_AND_SELF_LOOP_EDGES + [(0, 30)]
    ):
        changed_at = timestamp_at(hours=rng.randrange(12) * 11)
        received_at = changed_at + timedelta(days=rng.choice([0, 0, 0, 3]))
        is_added = rng.choice([True] * 5 + [False] * 4 + [None])
        log.append((change_id, *edge, is_added, changed_at, received_at))
    return log + log[::10]


def skewed_items(count, seed=0):
    """Generate about 1/3 hot-key items; the rest are on, inside or outside the bounds 100 to 50000."""
    rng = random.Random(seed)
    rare = [99, 100, 50_000, 50_001, -3, LONG_MIN, LONG_MAX, *range(1000, 1060)]
    return [27183 if rng.random() < 1 / 3 else rng.choice(rare) for _ in range(count)]


def arrivals():
    rng = random.Random(3)
    log = []
    for arrival_id, item in enumerate([*skewed_items(400), None, None]):
        received_at = timestamp_at(hours=rng.randrange(20) * 19)
        delay = rng.choice([0, 0, 0, -5, 3600, 3601, 200_000, None])
        sent_at = None if delay is None else received_at - timedelta(seconds=delay)
        log.append((arrival_id, rng.choice([1, 1, 2]), item, sent_at, received_at))
    singletons = [
        (500, 3, 5, timestamp_at(), timestamp_at()),
        (501, 4, None, timestamp_at(), timestamp_at()),
    ]
    uniform = [
        (510 + item, 5, item, timestamp_at(), timestamp_at(days=item * 8))
        for item in range(3)
    ]
    return log + log[::9] + log[:1] * 30 + singletons + uniform


def item_lines():
    """Build lines with a burst in the third batch, a malformed-only batch and gaps in the ids."""
    rng = random.Random(4)
    texts = [
        *map(str, skewed_items(300)),
        *VALID_LONG_STRINGS,
        *INVALID_LONG_STRINGS,
        "1,2",
    ]
    lines = [
        (3 * i, timestamp_at(rng.choice([0, 1, 2, 2, 2, 5, 6, 9])), t)
        for i, t in enumerate(texts)
    ]
    return [*lines, (-1, timestamp_at(3), "ping")]


def edge_lines():
    valid = [f"{u},{v}" for u, v in dirty_graph() if None not in (u, v)]
    padded = [f"{text},{text} ,x,y" for text in VALID_LONG_STRINGS]
    malformed = [
        line
        for text in INVALID_LONG_STRINGS
        for line in (text, f"{text},1", f"1,{text}")
    ]
    files = {
        "a.txt": valid,
        "007": padded,
        "größe 1+1=2%/.txt": [*malformed, "1,2"],
        "": ["7", "3,4,"],
    }
    return [(name, line) for name, lines in files.items() for line in lines]


def order_lines():
    rng = random.Random(5)
    lines = [(rng.randrange(40), rng.randrange(30), None) for _ in range(150)]
    return [*lines, *lines[:9], (1, None, None), (77, 99, None)]


def vertex_labels():
    return [
        (v, [True, False, None][v % 3], timestamp_at(days=v % 14).date())
        for v in range(80)
    ]


def candidate_pairs():
    rng = random.Random(6)
    pairs = [
        *random_records(80, 90, seed=7),
        *NULL_AND_SELF_LOOP_EDGES,
        *[(0, 30), (30, 0)] * 9,
    ]
    pairs += [(u, v) for u in (0, 3) for v in range(40)]
    return [
        (
            pair_id,
            *pair,
            timestamp_at(days=rng.randrange(14)).date(),
            rng.choice([True, False, None]),
        )
        for pair_id, pair in enumerate(pairs)
    ]


def standard_tables():
    return {
        "edge_lines": edge_lines(),
        "graph_edges": dirty_graph(),
        "keyed_edges": keyed_graphs(),
        "edge_changes": edge_changes(),
        "vertex_labels": vertex_labels(),
        "candidate_pairs": candidate_pairs(),
        "item_lines": item_lines(),
        "item_arrivals": arrivals(),
        "item_probes": list(enumerate([*skewed_items(60, seed=8), None, 123_456])),
        "sketch_settings": [
            (1, 3, 8, 100, 50_000, 5, 1),
            (2, 4, 5, LONG_MIN, LONG_MAX, 500, 1),
            (3, 1, 1, 27183, 27183, 1, 2),
            (4, 3, 8, 7, 8, 5, 2),
            (5, 3, 8, 100, 50_000, 5, 99),
            (6, 0, 8, 100, 50_000, 5, 1),
            (7, 3, None, 100, 50_000, 5, 1),
            (8, 3, 8, 2, 1, 5, 1),
            (9, 3, 8, 100, 50_000, 5, None),
        ],
        "sketch_hashes": [
            (40, 2147483646, 2147483646, 1, 1),
            (-2, 1071119232, 385813496, 206795715, 1750208868),
            (7, 349635450, 1766127825, 547935250, 1957663696),
            (8, 553360828, 1949207729, 769824152, 1199098617),
        ],
        "lineitem": order_lines(),
    }


def empty_tables():
    """Return the standard tables, all empty except for the sketch configuration tables."""
    tables = standard_tables().items()
    return {
        name: records if name.startswith("sketch_") else [] for name, records in tables
    }


def write_tables(output_dir, tables):
    for name, records in tables.items():
        pq.write_table(arrow_table(records, name), output_dir / f"{name}.parquet")
    return output_dir
