"""End-to-end tests for the corpus pipeline on synthetic data. The email address is fictitious."""

import hashlib

import numpy as np

import corpus_pipeline
from strainloom.llm.corpus import stage
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    write_table,
)

ITEM_SCHEMA = "item_id long, text string"


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path, byte_library):
    data_dir = write_table(
        tmp_path, "benchmark", ITEM_SCHEMA, [(1, generate_text("item", 30))]
    )
    rows = [
        (1, generate_text(1, 100).upper()),
        (2, generate_text(1, 100)),
        (3, generate_text(1, 104)),
        (4, f"{generate_text(4, 80)} {generate_text('item', 30)}"),
        (5, f"{generate_text(5, 80)} ann@mail.example"),
        *make_edge_case_rows(),
    ]
    docs_df, doc_ids_by_stage = make_documents_df(spark, rows), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, stage(
            transform(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [row[0] for row in collect_sorted(docs_df.select("doc_id"))]
        )
    assert doc_ids_by_stage == [
        [None, 2, 3, 4, 5, 9004, 9006, 9006, 9007, 9007],
        [None, 2, 4, 5, 9004, 9006, 9007],
        *[[None, 2, 5, 9004, 9006, 9007]] * 2,
    ]
    cleaned_rows = collect_sorted(docs_df.select("doc_id", "text"))
    assert set(cleaned_rows) - set(rows) == {(5, f"{generate_text(5, 80)} [EMAIL]")}
    encoded_rows = corpus_pipeline.encode(spark, docs_df, data_dir).collect()
    assert (
        sort_rows(
            (row.doc_id, byte_library.decode(np.frombuffer(row.ids, "<u4")))
            for row in encoded_rows
        )
        == cleaned_rows
    )
    assert {row.decoded_sha256 for row in encoded_rows} == {
        hashlib.sha256(text.encode()).hexdigest() for _, text in cleaned_rows
    }


def test_empty_input_returns_no_tokens(spark, tmp_path):
    write_table(tmp_path, "benchmark", ITEM_SCHEMA, [(1, generate_text("item", 30))])
    data_dir = write_table(
        tmp_path, "documents", "doc_id long, text string, n_chars long", []
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_downstream_stages_preserve_null_and_empty_texts(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "benchmark", ITEM_SCHEMA, [(1, generate_text("item", 30))]
    )
    rows = [(None, None, None), (1, None, None), (2, "", 0), (3, "", 0)]
    for _, transform in corpus_pipeline.STAGES[1:-1]:
        result_df = transform(
            spark,
            make_documents_df(spark, rows, "doc_id long, text string, n_chars long"),
            data_dir,
        )
        assert collect_sorted(result_df.select("doc_id", "text", "n_chars")) == rows
