"""Peeling and connected components on the graph shapes that converge most slowly."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import tallymesh as tm
from tallymesh.functions import kernels
from tallymesh.operators import peeling
from tallymesh.operators.components import connected_components
from tallymesh.plans import limits
from tests import naive, samples
from tests.helpers import frame, rows

EDGES = (
    st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)))
    .map(naive.canonicalize_edges)
    .filter(len)
)


def group_by_label(labelled_nodes):
    groups = {}
    for node, label in labelled_nodes:
        groups.setdefault(label, []).append(node)
    return sorted(map(sorted, groups.values()))


def test_k_core_removes_dangling_chain(spark):
    records = samples.clique(range(40)) + samples.band_graph(range(38, 52), reach=2)
    expected = [(vertex, {38: 40, 39: 41}.get(vertex, 39), 39) for vertex in range(40)]
    assert rows(tm.k_core(frame(spark, records), k=3)) == expected


@pytest.fixture
def rounds(monkeypatch):
    """Return a list that records one entry each time the level bounds are computed."""
    calls, original_bounds = [], peeling._bounds
    monkeypatch.setattr(
        peeling, "_bounds", lambda *args: calls.append(1) or original_bounds(*args)
    )
    return calls


def test_long_chain_converges_in_few_rounds(spark, rounds):
    session = spark.newSession()
    session.conf.set(limits.TASK_ROWS, 4000)
    records = samples.clique(range(5)) + samples.band_graph(range(3, 5000), reach=2)
    assert [row[0] for row in rows(tm.k_core(frame(session, records), k=3))] == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert len(rounds) <= 14


def test_chain_converges_in_few_rounds_with_small_blocks(strained, rounds):
    records = samples.clique(range(10)) + samples.band_graph(range(8, 50), reach=2)
    assert [row[0] for row in rows(tm.k_core(frame(strained, records), k=3))] == list(
        range(10)
    )
    assert len(rounds) <= 10


def test_k_core_can_be_empty(spark):
    assert (
        rows(tm.k_core(frame(spark, samples.band_graph(range(8), reach=2)), k=3)) == []
    )


def test_k_truss_grouped_by_graph(any_session):
    records = samples.keyed_graphs()
    expected = [
        (graph_id, *edge, support)
        for graph_id, edges in naive.group_edges_by_graph(records).items()
        for edge, support in naive.truss(edges, 6).items()
    ]
    truss_df = tm.k_truss(
        frame(any_session, records, "keyed_edges"), k=6, by=["graph_id"]
    )
    assert rows(truss_df) == sorted(expected)


def test_truss_numbers_for_single_graph(spark):
    records = samples.random_records(20, 110, seed=1) + samples.clique(range(15, 27))
    expected = [
        (*edge, k)
        for edge, k in naive.truss_numbers(naive.canonicalize_edges(records)).items()
    ]
    assert rows(tm.truss_numbers(frame(spark, records))) == sorted(expected)


def test_truss_numbers_for_component_spanning_many_blocks(spark):
    session = spark.newSession()
    session.conf.set(limits.TASK_ROWS, 20)
    records = samples.random_records(14, 70, seed=2) + samples.clique(range(20, 31))
    expected = [
        (*edge, k)
        for edge, k in naive.truss_numbers(naive.canonicalize_edges(records)).items()
    ]
    assert rows(tm.truss_numbers(frame(session, records))) == sorted(expected)


def test_triangles_sharing_only_a_vertex_are_separate_communities(spark):
    records = samples.clique([1, 2, 3]) + samples.band_graph([3, 4, 5, 6], reach=2)
    communities = {
        row[2:] for row in rows(tm.triangle_communities(frame(spark, records)))
    }
    assert communities == {(1, 2, 3), (3, 4, 5)}


def test_connected_components_of_long_path_and_star_across_partitions(strained):
    path = random.Random(0).sample(range(1000), 400)
    edges = (
        samples.band_graph(path, reach=1)
        + [(-1, leaf) for leaf in range(2000, 2200)]
        + [(-5, -6)]
    )
    components = connected_components(
        frame(strained, edges, "a long, b long").repartition("a")
    )
    assert group_by_label(rows(components.frame)) == sorted(
        map(sorted, naive.components(edges))
    )


@settings(deadline=None, derandomize=True)
@given(EDGES)
def test_local_roots_match_connected_components(edges):
    ranked_edges = [{"a": a, "b": b, "a_rank": -a, "b_rank": -b} for a, b in edges]
    (roots,) = kernels.find_local_roots(
        iter([pa.RecordBatch.from_pylist(ranked_edges)]), rows=len(ranked_edges)
    )
    expected = [
        (node, max(component))
        for component in naive.components(edges)
        for node in component
    ]
    assert rows(pa.table(roots)) == sorted(expected)


@settings(deadline=None, derandomize=True)
@given(EDGES)
def test_peeling_edges_yields_core_numbers(edges):
    table = pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges])
    degrees = {
        vertex: len(neighbors) for vertex, neighbors in naive.neighbors(edges).items()
    }
    bound_columns = dict.fromkeys(
        ["level", "support", "groups"], list(degrees.values())
    )
    bounds = pa.table({"member": list(degrees), **bound_columns})
    expected = {vertex: k for k in range(1, 20) for vertex in naive.core(edges, k)}
    assert {
        v: level for v, level, _ in rows(kernels.peel(table, "ab", bounds, 1, 99))
    } == expected
    core_degrees = {
        v: support for v, _, support in rows(kernels.peel(table, "ab", bounds, 2, 2))
    }
    assert core_degrees == naive.core(edges, 2)
