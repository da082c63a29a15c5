import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfwork.operators.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_prose
from tests.support import make_arrow_table, collect_sorted_rows

CLEAN_DOC_IDS = list(range(100, 200))


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        make_arrow_table("item_id long, text string", [(1, generate_prose(1, 30))]),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_removes_only_its_injected_bad_data(spark, folder):
    bad_docs = [
        (300 + i, generate_prose(300 + i).upper().replace(" ", "!! "))
        for i in range(10)
    ]
    bad_docs += [
        (400, generate_prose(100)),
        (401, generate_prose(101) + " Posted today."),
        (500, f"{generate_prose(500)} {generate_prose(1, 30)}"),
    ]
    # The password is a dummy value for this test.
    bad_docs += [(600, f"{generate_prose(600, 30_000)} password = made-up-for-a-test")]
    docs = raw_df = documents(
        spark,
        [*((i, generate_prose(i)) for i in CLEAN_DOC_IDS), *bad_docs, *EDGE_CASE_DOCS],
    )
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_input_df, docs = docs, materialize(stage(spark, docs, str(folder)))
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]
        assert (
            name == "packing" or docs.columns[: len(raw_df.columns)] == raw_df.columns
        )

    assert doc_ids_by_stage["quality"] == [
        None,
        *CLEAN_DOC_IDS,
        400,
        401,
        500,
        600,
        9004,
        9004,
    ]
    assert doc_ids_by_stage["near_duplicates"] == [None, *CLEAN_DOC_IDS, 500, 600, 9004]
    assert (
        doc_ids_by_stage["decontamination"]
        == doc_ids_by_stage["secrets"]
        == [None, *CLEAN_DOC_IDS, 600, 9004]
    )
    assert set(doc_ids_by_stage["packing"]) == set(doc_ids_by_stage["secrets"])
    redacted = f"{generate_prose(600, 30_000)} [REDACTED]"
    assert collect_sorted_rows(
        stage_input_df.filter("doc_id = 600"), "text", "n_chars"
    ) == [(redacted, len(redacted))]


def test_empty_corpus_returns_no_rows(spark, folder):
    pq.write_table(
        make_arrow_table("doc_id long, text string, n_chars long", []),
        folder / "documents.parquet",
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(folder))) == []


def test_missing_tokenizer_raises_before_reading_documents(spark, folder, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, str(folder))
