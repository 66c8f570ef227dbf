"""Naive pure-Python reference implementations of the library's algorithms."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import xxhash

from tallymesh.functions.hashing import DEFAULT_SEED, hash_key


def canonicalize_edges(records):
    return {(min(u, v), max(u, v)) for u, v in records if None not in (u, v) and u != v}


def group_edges_by_graph(records):
    grouped = defaultdict(list)
    for graph, u, v in records:
        if graph is not None:
            grouped[graph].append((u, v))
    return {graph: canonicalize_edges(rows) for graph, rows in grouped.items()}


def neighbors(edges):
    adjacency = defaultdict(set)
    for u, v in edges:
        adjacency[u].add(v)
        adjacency[v].add(u)
    return adjacency


def triangles(edges):
    adjacency = neighbors(edges)
    return {
        tuple(sorted((u, v, w))) for u, v in edges for w in adjacency[u] & adjacency[v]
    }


def edge_support(edges):
    adjacency = neighbors(edges)
    return {(u, v): len(adjacency[u] & adjacency[v]) for u, v in edges}


def core(edges, k):
    while low_degree := {
        v for v, adjacent in neighbors(edges).items() if len(adjacent) < k
    }:
        edges = {edge for edge in edges if low_degree.isdisjoint(edge)}
    return {v: len(adjacent) for v, adjacent in neighbors(edges).items()}


def truss(edges, k):
    while low_support := {
        edge for edge, count in edge_support(edges).items() if count < k - 2
    }:
        edges = set(edges) - low_support
    return edge_support(edges)


def truss_numbers(edges):
    trussness, k = {}, 2
    while edges := truss(edges, k):
        trussness.update(dict.fromkeys(edges, k))
        k += 1
    return trussness


def components(edges):
    adjacency, result = neighbors(edges), []
    unvisited = set(adjacency)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := set().union(*(adjacency[node] for node in frontier)) - component
        ):
            component = component | frontier
        unvisited -= component
        result.append(component)
    return result


def communities(edges):
    links = [
        link for t in triangles(edges) for link in combinations(combinations(t, 2), 2)
    ]
    groups_by_label = {min(group): group for group in components(links)}
    return [
        (*edge, *label, len(group))
        for label, group in groups_by_label.items()
        for edge in group
    ]


def seeded_hash(seed, purpose, *values):
    state = 42
    for value in (hash_key(seed, purpose), *values):
        state = xxhash.xxh64_intdigest(value.to_bytes(8, "little", signed=True), state)
    return state - 2**64 if state >= 2**63 else state


def monochromatic_edges(edges, num_colors, run, seed=DEFAULT_SEED, keys=()):
    def get_color(vertex):
        return (
            seeded_hash(seed, f"{num_colors} colors", run, *keys, vertex) % num_colors
        )

    return {(u, v) for u, v in edges if get_color(u) == get_color(v)}


def color_estimates(edges, num_colors, num_runs, seed=DEFAULT_SEED, keys=()):
    samples = (
        monochromatic_edges(edges, num_colors, run, seed, keys)
        for run in range(num_runs)
    )
    return [num_colors**2 * len(triangles(sample)) for sample in samples]


def edge_part(edge, num_partitions, run=0, seed=DEFAULT_SEED):
    return seeded_hash(seed, "edge part", run, *edge) % num_partitions


def partition_estimate(edges, num_partitions, run=0, seed=DEFAULT_SEED):
    partition_ids = {edge: edge_part(edge, num_partitions, run, seed) for edge in edges}
    triangle_partitions = (
        {partition_ids[edge] for edge in combinations(triangle, 2)}
        for triangle in triangles(edges)
    )
    return num_partitions**2 * sum(
        len(partitions) == 1 for partitions in triangle_partitions
    )


def median(values):
    return math.trunc(statistics.median(values))


def f2(freqs):
    return sum(freq**2 for freq in freqs.values()) / sum(freqs.values()) ** 2


def top_items(items, k):
    """Return the top ``k`` (item, count) pairs, breaking ties by latest first occurrence."""
    newest_first = reversed(Counter(items).items())
    return sorted(newest_first, key=lambda entry: -entry[1])[:k]


class Sketch:
    """A seeded Count Sketch of a mapping from items to frequencies."""

    def __init__(self, freqs, hashing):
        self.hashing = hashing
        self.items = 0
        self.rows = [Counter() for _ in range(hashing.depth)]
        self.add(freqs)

    def add(self, freqs):
        self.items += sum(freqs.values())
        for item, freq in freqs.items():
            for counters, bucket, sign in self._cells(item):
                counters[bucket] += sign * freq

    def _cells(self, item):
        for row, counters in enumerate(self.rows):
            bits = seeded_hash(self.hashing.seed, "sketch", row, item) % 2**64
            yield counters, (bits >> 1) % self.hashing.width, 1 if bits & 1 else -1

    def counters(self):
        cells = (
            (row, *cell)
            for row, counts in enumerate(self.rows)
            for cell in counts.items()
        )
        return sorted(cell for cell in cells if cell[2])

    def estimate(self, item):
        return median(
            [sign * counters[bucket] for counters, bucket, sign in self._cells(item)]
        )

    def inner_product(self, other):
        pairs = zip(self.rows, other.rows)
        return statistics.median(
            sum(a[bucket] * b[bucket] for bucket in a) for a, b in pairs
        )

    def f2(self):
        return self.inner_product(self) / self.items**2 if self.items else None


def sketch_report(items, hashing, left, right, k):
    """Return total, in-range and distinct counts, exact and estimated F2, and mean top-``k`` error."""
    in_range = [item for item in items if left <= item <= right]
    freqs = Counter(in_range)
    counts = (len(items), len(in_range), len(freqs))
    if not in_range:
        return (*counts, None, None, None)
    sketch = Sketch(freqs, hashing)
    errors = [
        abs(sketch.estimate(item) - freq) / freq
        for item, freq in top_items(in_range, k)
    ]
    return (*counts, f2(freqs), sketch.f2(), statistics.fmean(errors))
