import pytest

import corpus_pipeline
from daybreak.llm.workspace import Workspace
from tests.llm.corpora import (
    write_data_dir,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

# The insults are synthetic test data.
TOXIC_DOCS = {
    doc_id: f"{generate_text(30, doc_id)} idiot {generate_text(5, -doc_id)} moron"
    for doc_id in range(100, 130)
}
CLEAN_DOCS = {doc_id: generate_text(100, doc_id) for doc_id in range(60)} | {
    60: generate_text(50_000, 60),
    61: None,
}
EXACT_DUPLICATES = {70: CLEAN_DOCS[1].upper(), 71: ""}
NEAR_DUPLICATES = {80: f"{CLEAN_DOCS[2]} thing", 81: f"there {CLEAN_DOCS[2]} thing"}
NO_ID = 1000


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, tmp_path):
    texts = TOXIC_DOCS | CLEAN_DOCS | EXACT_DUPLICATES | NEAR_DUPLICATES
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    rows += [*rows[40:42], (None, generate_text(100, 999), None, "b")]
    docs_df = input_df = with_clashing_columns(
        make_documents_df(spark, rows), "score", "kept", "size", "copies"
    )
    data_dir = write_data_dir(
        tmp_path,
        labels=make_labels_df(
            spark, [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts]
        ),
    )
    stage_ids = []
    with Workspace(spark) as workspace:
        for _, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_df.dtypes
            docs_df = workspace.stage(stage(spark, docs_df, data_dir))
            stage_ids.append(
                sorted(
                    row.doc_id
                    for row in docs_df.select("doc_id").fillna(NO_ID).collect()
                )
            )
        assert docs_df.filter("NOT round_trip").isEmpty()

    assert set(stage_ids[0]) == {NO_ID, *texts} - TOXIC_DOCS.keys()
    assert stage_ids[1] == sorted(set(stage_ids[0]) - {1, 61})
    assert stage_ids[2] == sorted(set(stage_ids[1]) - NEAR_DUPLICATES.keys())
    # Source "a" contains the long document, so the other two sources are upsampled to their cap.
    assert [doc_id for doc_id in stage_ids[3] if doc_id % 3] == sorted(
        [doc_id for doc_id in stage_ids[2] if doc_id % 3] * 3
    )
    assert stage_ids[4] == stage_ids[3]


@pytest.mark.parametrize("rows", [[], [(1, "one text")]])
def test_empty_and_single_document_corpora_pass_through(spark, tmp_path, rows):
    data_dir = write_data_dir(
        tmp_path,
        documents=make_documents_df(spark, rows),
        labels=make_labels_df(spark, []),
    )
    assert [row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()] == [
        row[0] for row in rows
    ]
