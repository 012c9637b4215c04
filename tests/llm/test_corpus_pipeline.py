"""Tests that each pipeline stage drops exactly the expected documents. All text is synthetic."""

import pytest

import corpus_pipeline
from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "statistics",
    "document",
    "fingerprint",
    "spans",
    "length",
)

CLEAN_DOCS = {doc_id: generate_prose(60 + 20 * doc_id, doc_id) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    100 + seed: generate_prose(80, -seed).upper().replace(" ", "!! ")
    for seed in range(20)
}
FOREIGN_LANGUAGE_DOCS = {
    200: generate_prose(300, 200).translate(
        str.maketrans("adeghinlorstw", "бджзийлпфцчшы")
    )
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[7], 301: CLEAN_DOCS[59] + " more"}
BENCHMARK_QUESTION = generate_prose(40, "question")
CONTAMINATED_DOCS = {400: f"{generate_prose(200, 400)} {BENCHMARK_QUESTION}"}


def data_folder(spark, data_dir, docs, labels, benchmark_items) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | FOREIGN_LANGUAGE_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
    )
    rows = [
        (doc_id, text, None if doc_id in FOREIGN_LANGUAGE_DOCS else "en", None, 1)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), *CONFLICTING_COLUMNS
    )
    labels = [
        *(
            (doc_id, int(doc_id in CLEAN_DOCS))
            for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        ),
        (1, 1),
        (None, 0),
        (300, None),
    ]
    return data_folder(
        spark,
        tmp_path_factory.mktemp("planted"),
        docs,
        labels,
        [(1, BENCHMARK_QUESTION)],
    )


def test_each_stage_drops_only_expected_documents(spark, planted, tmp_path):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    expected_drops = [
        LOW_QUALITY_DOCS,
        FOREIGN_LANGUAGE_DOCS,
        DUPLICATE_DOCS,
        CONTAMINATED_DOCS,
    ]
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, expected_drops):
        stage(spark, docs, planted).write.parquet(str(tmp_path / name))
        result_df = spark.read.parquet(str(tmp_path / name))
        assert result_df.schema == docs.schema
        assert collect_sorted_rows(result_df) == [
            row for row in collect_sorted_rows(docs) if row[0] not in dropped
        ], name
        docs = result_df


def test_full_run_packs_exactly_the_clean_documents(spark, planted):
    layout_df = corpus_pipeline.run(spark, planted)
    assert collect_sorted_rows(layout_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in CLEAN_DOCS
    ]


def test_cli_resumes_from_failed_stage(planted, tmp_path, monkeypatch, capsys):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 30) is null")

    def run_command(*failing_stage_names: str) -> None:
        with monkeypatch.context() as patch:
            stages = dict(corpus_pipeline.STAGES) | dict.fromkeys(
                failing_stage_names, failing_stage
            )
            patch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
            corpus_pipeline.main([planted, str(tmp_path)])

    with pytest.raises(Exception, match="is not true"):
        run_command("near_duplicates")
    assert not (tmp_path / "near_duplicates").exists()
    run_command("quality", "language")
    *filter_lines, packing_line = capsys.readouterr().out.splitlines()
    assert [int(line.split()[1]) - len(CLEAN_DOCS) for line in filter_lines] == [
        4,
        3,
        1,
        0,
    ]
    assert (
        packing_line.startswith("packing")
        and (tmp_path / "packing" / "_SUCCESS").exists()
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality", []),
        ("language", [0, 1, 2, 3, 5, 11]),
        ("near_duplicates", [1, 2, 3, 7, 11, None]),
        ("decontamination", []),
        ("packing", []),
    ],
)
def test_edge_case_rows_without_labels_or_benchmark(spark, tmp_path, name, dropped):
    # A held-out document would not match its language, so add null-ID copies as training data.
    rows = [
        (doc_id, text, f"l{doc_id}", None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, *rows[i][1:]) for i in (4, 6, 8, 9, 10)]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), *CONFLICTING_COLUMNS
    )
    data_dir = data_folder(spark, tmp_path, docs, [], [])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert {doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")} == {
        r[0] for r in rows
    } - set(dropped)


def test_keeps_all_documents_without_language_labels(spark, planted):
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, "word", None, None, 4)])
    assert corpus_pipeline.keep_known_languages(spark, docs, planted).count() == 1


def test_empty_tables(spark, tmp_path):
    data_dir = data_folder(spark, tmp_path, table(spark, DOCUMENTS_SCHEMA, []), [], [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
