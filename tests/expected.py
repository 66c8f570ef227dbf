"""Expected results, computed in plain Python, for the standard queries with no reference SQL.

Random choices are reproduced with the same hash function, so even estimates must match exactly.
"""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cached_property
from itertools import chain, combinations

import duckdb
import pyarrow as pa

from tallymesh.functions.sketch_hashing import SeededHashing
from tallymesh.queries.edges import EDGE_RECORDS_SQL
from tallymesh.queries.streams import PARSED_ITEMS_SQL
from tallymesh.sources.tables import SCHEMAS
from tests import naive
from tests.helpers import timestamp_at

LEFT, RIGHT = 100, 50_000
NARROW = SeededHashing(7, 1024)
STANDARD = SeededHashing(7, 4096)
WIDE = SeededHashing(9, 65536)
SECOND_WEEK = timestamp_at(days=7)
HOUR = timedelta(hours=1)


def _count_by(records):
    counts = defaultdict(Counter)
    for key, item in records:
        counts[key][item] += 1
    return counts


def _report_row(items):
    report = naive.sketch_report(items, STANDARD, LEFT, RIGHT, k=20)
    return [(*report[:3], RIGHT - LEFT + 1, *report[3:])]


class ExpectedResults:
    """Computes expected results from the tables in ``data_dir``, with one method per query."""

    def __init__(self, data_dir):
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        self.edges = naive.canonicalize_edges(self._fetch("FROM graph_edges"))
        self.neighbors = dict(naive.neighbors(self.edges))
        self.graphs = naive.group_edges_by_graph(self._fetch("FROM keyed_edges"))
        self.text_records = self._fetch(f"SELECT src, dst FROM ({EDGE_RECORDS_SQL})")
        self.arrivals = self._fetch(
            "SELECT port, item, sent_at, received_at FROM item_arrivals "
            "WHERE item IS NOT NULL ORDER BY received_at, arrival_id"
        )
        self.items = [item for _, item, _, _ in self.arrivals]
        self.lines = self._fetch(
            f"SELECT batch_time, item FROM ({PARSED_ITEMS_SQL}) ORDER BY batch_time, line_id"
        )
        self.ranged_lines = [
            (time, item) for time, item in self.lines if LEFT <= item <= RIGHT
        ]

    def sql(self, statement):
        return pa.table(self._database.sql(statement))

    def _fetch(self, statement):
        return list(
            zip(*(column.to_pylist() for column in self.sql(statement).columns))
        )

    def partition_edges(self):
        return [(*edge, naive.edge_part(edge, 4)) for edge in self.edges]

    def median_triangle_estimate(self):
        return [(naive.median(naive.color_estimates(self.edges, 8, 5)),)]

    def median_triangle_estimate_by_graph(self):
        return [
            (
                graph,
                len(edges),
                naive.median(naive.color_estimates(edges, 3, 4, keys=[graph])),
            )
            for graph, edges in self.graphs.items()
        ]

    def approx_triangles_by_partitions(self):
        edges = self.edges
        return [
            (run, len(edges), naive.partition_estimate(edges, 8, run))
            for run in range(3)
        ]

    def adaptive_triangle_estimate(self):
        estimates = naive.color_estimates(self.edges, 4, 30)
        for runs in range(5, 31, 5):
            values = estimates[:runs]
            mean = statistics.mean(values)
            std_error = statistics.stdev(values) / math.sqrt(runs)
            if std_error <= 0.005 * mean:
                break
        return [
            (len(self.edges), runs, values, mean, std_error, std_error <= 0.005 * mean)
        ]

    def triangle_accuracy_by_colors(self):
        exact = len(naive.triangles(self.edges))
        for colors in (1, 2, 4, 8, 16):
            low, _, median, _, high = sorted(
                naive.color_estimates(self.edges, colors, 5)
            )
            yield colors, exact, low, median, high, (
                abs(median - exact) / exact if exact else None
            )

    def approx_vertex_triangles(self):
        samples = (
            naive.triangles(naive.monochromatic_edges(self.edges, 4, run))
            for run in range(5)
        )
        counts = Counter(vertex for triangle in chain(*samples) for vertex in triangle)
        return [
            (v, len(neighbors), 16 * counts[v] / 5)
            for v, neighbors in self.neighbors.items()
        ]

    def approx_transitivity(self):
        triangles = naive.median(naive.color_estimates(self.edges, 4, 5))
        sketch = naive.Sketch(Counter(chain(*self.edges)), STANDARD)
        degree_f2 = sketch.inner_product(sketch)
        num_edges = len(self.edges)
        wedges = degree_f2 / 2 - num_edges
        return [
            (
                num_edges,
                triangles,
                degree_f2,
                3 * triangles / wedges if wedges > 0 else None,
            )
        ]

    def k_core(self):
        return [
            (v, len(self.neighbors[v]), n) for v, n in naive.core(self.edges, 5).items()
        ]

    def k_truss(self):
        return [(*edge, count) for edge, count in naive.truss(self.edges, 5).items()]

    def truss_numbers(self):
        for graph, edges in self.graphs.items():
            yield from (
                (graph, *edge, k) for edge, k in naive.truss_numbers(edges).items()
            )

    def triangle_communities(self):
        return naive.communities(self.edges)

    def stream_triangle_estimate(self):
        num_records = sum(
            None not in record for record in self._fetch("FROM graph_edges")
        )
        return [(num_records, naive.median(naive.color_estimates(self.edges, 8, 3)))]

    def spam_vertex_model(self):
        triangle_counts = Counter(chain(*naive.triangles(self.edges)))
        vertices = {
            *self.neighbors,
            *chain(*self._fetch("SELECT vertex FROM vertex_labels")),
        }
        return [
            (v, len(self.neighbors.get(v, ())), triangle_counts[v]) for v in vertices
        ]

    def triangle_closure_model(self):
        neighbors = naive.neighbors(self.edges)
        pairs = self._fetch(
            "SELECT pair_id, src, dst FROM candidate_pairs WHERE src <> dst"
        )
        return [(pair_id, len(neighbors[u] & neighbors[v])) for pair_id, u, v in pairs]

    def sketch_hub_vertices(self):
        endpoint_counts = Counter(
            chain(*self._fetch("FROM graph_edges WHERE src <> dst"))
        )
        sketch = naive.Sketch(endpoint_counts, WIDE)
        hubs = sorted(
            endpoint_counts, key=lambda vertex: (-sketch.estimate(vertex), vertex)
        )[:20]
        return [
            (vertex, rank, sketch.estimate(vertex))
            for rank, vertex in enumerate(hubs, 1)
        ]

    def compare_triangle_estimators(self):
        edges = naive.canonicalize_edges(self.text_records)
        color_estimate = naive.median(naive.color_estimates(edges, 4, 5))
        return [
            (
                len(self.text_records),
                4,
                5,
                color_estimate,
                naive.partition_estimate(edges, 4),
            )
        ]

    def triangle_report_approx(self):
        estimate = naive.median(
            naive.color_estimates(naive.canonicalize_edges(self.text_records), 8, 5)
        )
        return [(len(self.text_records), 8, 5, "approximate", estimate)]

    @cached_property
    def _daily(self):
        return _count_by(
            ((port, time.date()), item) for port, item, _, time in self.arrivals
        )

    def _window(self, port, day, days):
        by_age = (
            ((day - d).days, freqs)
            for (p, d), freqs in self._daily.items()
            if p == port
        )
        return sum((freqs for age, freqs in by_age if 0 <= age < days), Counter())

    def _port_sketches(self):
        by_port = _count_by(row[:2] for row in self.arrivals)
        return [
            (port, naive.Sketch(freqs, STANDARD))
            for port, freqs in sorted(by_port.items())
        ]

    def _weeks(self):
        by_week = _count_by(
            (time >= SECOND_WEEK, item) for _, item, _, time in self.arrivals
        )
        return by_week[False], by_week[True]

    def approx_distinct_items(self):
        """Yield exact counts, since the sketches retain every hash at this low cardinality."""
        for key, freqs in self._daily.items():
            yield *key, freqs.total(), len(freqs), len(self._window(*key, math.inf))

    def trailing_week_f2(self):
        for key in self._daily:
            sketch = naive.Sketch(self._window(*key, 7), STANDARD)
            yield *key, sketch.items, sketch.f2()

    def probe_frequency_estimates(self):
        sketch = naive.Sketch(Counter(self.items), STANDARD)
        for probe_id, item in self._fetch("FROM item_probes"):
            yield probe_id, item, None if item is None else sketch.estimate(item)

    def estimate_f2(self):
        return [
            (port, sketch.items, sketch.f2()) for port, sketch in self._port_sketches()
        ]

    def sketch_join_sizes(self):
        for (port_a, a), (port_b, b) in combinations(self._port_sketches(), 2):
            yield port_a, port_b, a.items, b.items, a.inner_product(b)

    def key_skew_profile(self):
        for name in ("l_orderkey", "l_partkey", "l_suppkey"):
            freqs = Counter(chain(*self._fetch(f"SELECT {name} FROM lineitem")))
            del freqs[None]
            exact_f2 = naive.f2(freqs) if freqs else None
            counts = freqs.total(), len(freqs), max(freqs.values(), default=0)
            yield name, *counts, exact_f2, naive.Sketch(freqs, STANDARD).f2()

    def sketch_frequency_changes(self):
        earlier, later = self._weeks()
        sketch = naive.Sketch(
            {item: later[item] - earlier[item] for item in self.items}, WIDE
        )
        estimates = (
            (item, sketch.estimate(item), len(self.items)) for item in set(self.items)
        )
        return [row for row in estimates if abs(row[1]) >= 0.001 * len(self.items)]

    def history_guided_sketch(self):
        history, live = self._weeks()
        reserved = set(sorted(history, key=lambda item: (-history[item], item))[:1000])
        sketch = naive.Sketch(
            {item: live[item] for item in live.keys() - reserved}, NARROW
        )
        for item, freq in live.items():
            yield item, freq, item in reserved, (
                freq if item in reserved else sketch.estimate(item)
            )

    def sketch_report(self):
        return _report_row(self.items)

    def sketch_settings_report(self):
        for setting_id, *fields in self._fetch("FROM sketch_settings"):
            depth, width, left, right, k, port = fields
            if None in fields or min(depth, width, k) < 1 or left > right:
                yield setting_id, False, *[None] * 6
            else:
                items = [
                    item for item_port, item, _, _ in self.arrivals if item_port == port
                ]
                hashing = SeededHashing(depth, width)
                yield setting_id, True, *naive.sketch_report(
                    items, hashing, left, right, k
                )

    def stream_heavy_hitters(self):
        """Return exact counts, which are recoverable with fewer distinct items than counters."""
        total = len(self.items)
        return [
            (*entry, total)
            for entry in Counter(self.items).items()
            if entry[1] >= total / 500
        ]

    def stream_hourly_f2(self):
        hourly_freqs = _count_by(
            (
                (
                    sent.replace(minute=0, second=0, microsecond=0),
                    received - sent > HOUR,
                ),
                item,
            )
            for _, item, sent, received in self.arrivals
            if sent is not None
        )
        for hour in {hour for hour, _ in hourly_freqs}:
            on_time_sketch = naive.Sketch(hourly_freqs[hour, False], NARROW)
            yield hour, on_time_sketch.items, hourly_freqs[
                hour, True
            ].total(), on_time_sketch.f2()

    def stream_running_f2(self):
        sketch = naive.Sketch({}, STANDARD)
        for batch_time, freqs in _count_by(self.ranged_lines).items():
            sketch.add(freqs)
            yield batch_time, sketch.items, sketch.f2()

    def stream_summary_restart(self):
        freqs = Counter(item for _, item in self.ranged_lines)
        sketch = naive.Sketch(freqs, STANDARD)
        return [(item, freq, sketch.estimate(item)) for item, freq in freqs.items()]

    def stream_sketch_report(self):
        return _report_row([item for _, item in self.lines])

    def stream_top_k_report(self):
        items = [item for _, item in self.ranged_lines]
        sketch = naive.Sketch(Counter(items), STANDARD)
        for rank, (item, freq) in enumerate(naive.top_items(items, 20), 1):
            yield item, rank, freq, sketch.estimate(item)

    def text_files_sketch_report(self):
        top_rows = list(self.stream_top_k_report())[::-1]
        array_columns = ([row[field] for row in top_rows] for field in (0, 2, 3))
        return [(*self.stream_sketch_report()[0], *array_columns)]

    def sketch_range_counts(self):
        for setting_id, _, _, left, right, _, port in self._fetch(
            "FROM sketch_settings"
        ):
            is_valid = None not in (left, right, port) and left <= right
            yield setting_id, (
                sum(row[0] == port for row in self.arrivals) if is_valid else None
            )

    def subgraph_budget_report(self):
        def color_triple(vertices, *extra):
            return tuple(
                sorted([*((1237 * v + 567) % 8191 % colors for v in vertices), *extra])
            )

        edges = naive.canonicalize_edges(self.text_records)
        for colors in range(1, 33):
            sizes = Counter(
                color_triple(edge, color) for edge in edges for color in range(colors)
            )
            if in_budget := max(sizes.values(), default=0) <= -(-len(edges) // 10):
                break
        counts = Counter(map(color_triple, naive.triangles(edges)))
        return [
            (*key, size, counts[key], colors, in_budget, counts.total())
            for key, size in sizes.items()
        ]
