"""Test the corpus pipeline stages on synthetic documents with injected spam and duplicates."""

import random
import string

import pytest

import corpus_pipeline
from tallymesh.llm.pieces import decode_pieces, load_piece_model
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, JUNK = range(60), range(100, 120)


def write_tables(spark, folder, texts):
    rows = [
        (i, text, "en" if i else None, f"src{(i or 0) % 2}", text and len(text))
        for i, text in texts
    ]
    rows = [(*row[:4], row[4] or None) for row in rows]
    documents(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in CLEAN)) for i in (*CLEAN[::2], *JUNK[::2])]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    passage = f"{generate_text(rng, 150)} é"
    clean_texts = {i: generate_text(rng, 200) for i in CLEAN}
    original = generate_text(rng, 30_000)
    duplicate_texts = {
        200: clean_texts[5],
        201: original,
        202: f"{original} more",
        203: f"{generate_text(rng, 200)} x{passage}y {generate_text(rng, 50)}",
        204: f"{generate_text(rng, 100)} z{passage}",
        205: passage,
    }
    return (
        clean_texts
        | {i: "BUY!!! NOW!!! " * rng.randrange(20, 90) for i in JUNK}
        | duplicate_texts
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("corpus")


@pytest.fixture(scope="module")
def stages(spark, texts, folder):
    write_tables(spark, folder, [*texts.items(), (7, texts[7]), *EDGE_CASE_ROWS])
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    return [
        spark.read.parquet(f"{folder}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def ids(df):
    return sorted(row.doc_id for row in df.collect() if row.doc_id in range(300))


def test_quality_filter_drops_spam_and_keeps_clean_documents(stages):
    assert ids(stages[0]) == sorted([*CLEAN, 7, *range(200, 206)])


def test_deduplication_keeps_one_document_per_cluster(stages):
    assert ids(stages[1]) == [*CLEAN, 201, 203, 204, 205]
    assert [
        row.doc_id for row in stages[1].filter("doc_id BETWEEN 900 AND 902").collect()
    ] == [900]


def test_removes_only_repeated_passages(stages, texts):
    rows_by_id = {row.doc_id: row for row in stages[2].collect()}
    assert ids(stages[2]) == [*CLEAN, 201, 203, 204]
    assert all(rows_by_id[i].text == texts[i] for i in [*CLEAN, 201])
    for i in (203, 204):
        assert rows_by_id[i].text == texts[i].replace(texts[205], "")
        assert rows_by_id[i].n_chars == len(rows_by_id[i].text)
    assert rows_by_id[900].text is None


def test_repeated_passage_threshold_is_51_words_even_for_short_words(spark):
    rng = random.Random(2)
    removed_passages = [generate_text(rng, 51), " ".join(string.ascii_letters[:51])]
    retained_passage = generate_text(rng, 50)
    rows, expected = [], {}
    for i, passage in enumerate([*removed_passages, retained_passage] * 2):
        text = f"{generate_text(rng, 30)} before{i} {passage} after{i} {generate_text(rng, 30)}"
        expected_text = (
            text.replace(passage, "") if passage in removed_passages else text
        )
        rows.append((i, text, "en", "src0", len(text)))
        expected[i] = (expected_text, len(expected_text))
    deduplicated_df = corpus_pipeline.remove_repeated_passages(
        spark, documents(spark, rows, SCHEMA), ""
    )
    assert {
        row.doc_id: (row.text, row.n_chars) for row in deduplicated_df.collect()
    } == expected


def test_mixture_is_tokenized_and_extra_columns_are_preserved(stages):
    sampled_ids = ids(stages[3])
    assert len(sampled_ids) == len(set(sampled_ids))
    assert set(sampled_ids) <= set(ids(stages[2]))
    decoded_rows = decode_pieces(stages[4], load_piece_model()).collect()
    assert sorted(row.decoded for row in decoded_rows) == sorted(
        row.text for row in stages[3].collect()
    )
    for stage_df in stages[:4]:
        assert stage_df.dtypes == stages[0].dtypes
        assert {value for row in stage_df.collect() for value in row[5:]} == {"extra"}


def test_mixture_samples_expected_proportion_of_each_source(spark, stages):
    clean_df = stages[2].filter("doc_id BETWEEN 1 AND 50")
    sampled_ids = ids(corpus_pipeline.sample_mixture(spark, clean_df, ""))
    assert sorted(doc_id % 2 for doc_id in sampled_ids) == [0] * 20 + [1] * 20


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, stages, folder, tmp_path
):
    *completed_stages, final_stage = (name for name, _ in corpus_pipeline.STAGES)
    # Write fewer documents than a fresh run would, to verify that these stage outputs are reused.
    for name in completed_stages:
        stages[2].filter("doc_id IN (1, 2)").write.parquet(f"{tmp_path}/{name}")
    (tmp_path / final_stage).mkdir()
    (tmp_path / final_stage / "part-0.parquet").write_text(
        "made up: a write that broke off"
    )

    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(folder), str(tmp_path))
    for _ in range(2):
        assert ids(
            corpus_pipeline.run(spark, str(folder), str(tmp_path), resume=True)
        ) == [1, 2]
    assert sorted(path.name for path in tmp_path.glob(f"{final_stage}*")) == [
        final_stage,
        f"{final_stage}.1",
    ]


def test_cli_reports_document_and_token_counts(stages, folder, capsys):
    corpus_pipeline.main([str(folder), f"{folder}/out", "--resume"])
    token_counts = [len(row.ids) for row in stages[4].collect()]
    assert (
        capsys.readouterr().out
        == f"{len(token_counts)} documents, {sum(token_counts)} tokens\n"
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
