"""Tests that pipeline stages chain correctly. The email address in the test data is fictitious."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import count_row_values, documents, generate_text, words

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        "key": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def run_pipeline_on_rows(
    spark, data_dir, monkeypatch, rows, trusted
) -> dict[str, pa.Table]:
    records = [
        {"doc_id": doc_id, "text": text, "key": "extra"} for doc_id, text in rows
    ]
    labels = [{"doc_id": doc_id, "quality": 1} for doc_id in trusted]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    monkeypatch.setattr(
        corpus_pipeline, "new_work_folder", lambda *_: str(data_dir / "stages")
    )
    result_df = corpus_pipeline.run(spark, str(data_dir))
    outputs = {
        name: pq.read_table(data_dir / "stages" / name)
        for name, _ in corpus_pipeline.STAGES
    }
    assert result_df.count() == outputs["packing"].num_rows
    assert all(
        table.column_names == DOCUMENTS_SCHEMA.names
        for table in list(outputs.values())[:-1]
    )
    return outputs


def test_pipeline_filters_deduplicates_and_redacts_documents(
    spark, tmp_path, monkeypatch
):
    clean_texts = {n: generate_text(150 + n, n) for n in range(200)}
    rows = [
        *clean_texts.items(),
        *((n, " | ".join(words(80, n))) for n in range(300, 340)),
        *[
            (400, None),
            (401, ""),
            (500, clean_texts[1]),
            (501, clean_texts[2] + " One more."),
            (3, clean_texts[3]),
        ],
        (502, f"{generate_text(200, 502)} Write to someone@example.org today."),
        (None, generate_text(200, 503)),
    ]
    outputs = run_pipeline_on_rows(
        spark, tmp_path, monkeypatch, rows, trusted=range(0, 200, 2)
    )

    def get_doc_ids(stage: str) -> list:
        return sorted(outputs[stage]["doc_id"].fill_null(-1).to_pylist())

    assert get_doc_ids("quality") == sorted([-1, *clean_texts, 3, 500, 501, 502])
    assert get_doc_ids("exact_dedup") == [-1, 0, *range(2, 200), 500, 501, 502]
    assert (
        get_doc_ids("near_dedup")
        == get_doc_ids("pii")
        == get_doc_ids("packing")
        == [-1, 0, *range(2, 200), 500, 502]
    )
    redacted_by_id = {row["doc_id"]: row for row in outputs["pii"].to_pylist()}
    assert (
        redacted_by_id[502]["text"]
        == f"{generate_text(200, 502)} Write to [EMAIL] today."
    )
    assert all(redacted_by_id[n]["text"] == clean_texts[n] for n in range(2, 200))
    for row in redacted_by_id.values():
        assert (row["n_chars"], row["key"]) == (len(row["text"]), "extra")


def test_empty_input_produces_empty_output_at_every_stage(spark, tmp_path, monkeypatch):
    outputs = run_pipeline_on_rows(spark, tmp_path, monkeypatch, rows=[], trusted=[])
    assert [table.num_rows for table in outputs.values()] == [0] * 5


LONG_TEXT = generate_text(60_000, 7)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT),
    (4, f"{LONG_TEXT} Write to someone@example.org"),
    *[(5, generate_text(150, 5))] * 2,
    (None, generate_text(150, 6)),
]


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("exact_dedup", [*EDGE_CASE_ROWS[1:5], EDGE_CASE_ROWS[6]]),
        ("near_dedup", [*EDGE_CASE_ROWS[:3], *EDGE_CASE_ROWS[5:]]),
        (
            "pii",
            [
                *EDGE_CASE_ROWS[:3],
                (4, f"{LONG_TEXT} Write to [EMAIL]"),
                *EDGE_CASE_ROWS[4:],
            ],
        ),
    ],
    ids=["exact_dedup", "near_dedup", "pii"],
)
def test_cleaning_stage_handles_edge_cases_in_isolation(spark, stage, expected):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, "")
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert count_row_values(result_df, "doc_id", "text") == Counter(expected)


def test_quality_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    trusted_rows = [(n, generate_text(150 + n, n)) for n in range(100, 200)]
    labels = [{"doc_id": doc_id, "quality": 1} for doc_id, _ in trusted_rows]
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), tmp_path / "labels.parquet"
    )
    docs_df = documents(spark, EDGE_CASE_ROWS + trusted_rows)
    result_df = corpus_pipeline.filter_by_quality(spark, docs_df, str(tmp_path))
    assert result_df.columns == docs_df.columns
    assert count_row_values(result_df, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS[2:] + trusted_rows
    )


def test_packing_stage_handles_edge_cases_in_isolation(spark):
    chunks = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_ROWS), ""
    ).collect()
    counts = Counter(chunk.doc_id for chunk in chunks)
    assert [chunk.length for chunk in chunks if chunk.doc_id in (1, 2)] == [1, 1]
    assert counts[5] == 2 and counts[None] == 1 and counts[3] > 60_000 / 2_048
