"""End-to-end CLI tests, from text input to written reports. Malformed lines are synthetic."""

import json
from pathlib import Path

import pytest

from tallymesh.cli import main
from tallymesh.queries.catalog import standard_queries
from tests import samples
from tests.helpers import rows, write_batches

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path, capsys):
    def run_report(*args):
        main([*map(str, args), "--output", str(tmp_path / "out")])
        stdout_report = json.loads(capsys.readouterr().out)
        (report_path,) = (tmp_path / "out" / "report").glob("*.json")
        assert json.loads(report_path.read_text()) == stdout_report
        return stdout_report

    return run_report


@pytest.fixture
def edge_file(tmp_path):
    path = tmp_path / "edges.txt"
    path.write_text(
        "".join(f"{u},{v}\n" for u, v in [*samples.clique(range(5)), (1, 0), (2, 2)])
    )
    return path


def test_compare(run, edge_file):
    report = run("compare", 1, 3, edge_file)
    assert report["input_path"] == str(edge_file) and report["edge_records"] == 12
    assert report["color_estimate"] == report["partition_estimate"] == 10
    assert report["color_ms_per_run"] > 0 and report["partition_ms"] > 0


def test_malformed_lines_raise_unless_quarantined(spark, run, edge_file, tmp_path):
    edge_file.write_text(edge_file.read_text() + "u,v\n")
    with pytest.raises(Exception, match="malformed line in edges.txt: 'u,v'"):
        run("triangles", 3, 2, 1, edge_file)
    report = run("triangles", 3, 2, 1, edge_file, "--on-error", "quarantine")
    assert (report["edge_records"], report["method"], report["triangles"]) == (
        12,
        "exact",
        10,
    )
    assert rows(spark.read.parquet(str(tmp_path / "out" / "quarantine"))) == [
        ("edges.txt", "u,v")
    ]
    with pytest.raises(SystemExit):
        run("triangles", 3, 2, 1, edge_file, "--on-error", "quarantine")


def test_sketch_reports_top_items_for_small_k(run, tmp_path):
    input_dir = write_batches(tmp_path / "in", [[3, 1, 3, 9, 2, 3, 1, 2, 0, 5]])
    report = run("sketch", 5, 1024, 1, 5, 2, input_dir, "--follow", "--threshold", 10)
    assert [report[f"{kind}_items"] for kind in ("total", "range", "distinct")] == [
        10,
        8,
        4,
    ]
    assert (report["depth"], report["width"], report["domain_size"]) == (5, 1024, 5)
    assert (report["f2"], report["f2_estimate"], report["avg_rel_error"]) == (
        18 / 64,
        18 / 64,
        0,
    )
    assert report["top_items"] == [
        {"item_rank": 1, "item": 3, "freq": 3, "est_freq": 3},
        {"item_rank": 2, "item": 2, "freq": 2, "est_freq": 2},
    ]


def test_idle_stream_times_out_and_large_k_omits_top_items(run, tmp_path):
    input_dir = write_batches(tmp_path / "in", [])
    report = run("sketch", 5, 64, -5, 5, 21, input_dir, "--follow", "--timeout", 1)
    assert (
        report["total_items"] == 0
        and report["f2"] is None
        and "top_items" not in report
    )


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("compare 0 1 x", "must be positive"),
        ("compare 2 1.5 x", "invalid positive_integer"),
        ("compare 2 1 missing.txt", "no edge file"),
        ("triangles 2 1 2 x", "invalid choice"),
        ("sketch 3 8 5 1 2 x", "left must not be above right"),
        ("sketch 3 8 1 5 0 x", "must be positive"),
    ],
)
def test_invalid_arguments_fail_fast(run, command, complaint, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(*command.split())
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_every_standard_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [
        name for name in standard_queries() if f"| `{name}` |" not in query_docs
    ] == []


def test_standard_queries_are_listed_and_run_by_name(
    spark, data_root, tmp_path, capsys
):
    main(["query"])
    assert "k_core: Prune the graph" in capsys.readouterr().out
    main(
        [
            "query",
            "count_edges",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().edges > 0


def test_exact_count_by_subgraph(run, edge_file):
    assert run("triangles", 3, 1, 1, edge_file, "--by-subgraph")["triangles"] == 10


def test_subgraphs_uses_one_color_when_graph_fits_budget(run, edge_file):
    report = run("subgraphs", edge_file, "--budget", 10)
    assert [
        report[name] for name in ("colors", "fits", "edges", "total_triangles")
    ] == [1, True, 10, 10]
    assert report["input_path"] == str(edge_file) and report["ms"] > 0
