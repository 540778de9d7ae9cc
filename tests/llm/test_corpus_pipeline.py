"""Test that each pipeline stage handles its injected cases and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from fundlake.llm.piece_codec import load_model
from fundlake.storage import HadoopPath
from tests.llm.support import prose, table
from tests.support import assert_rows_equal, read_dicts

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)

# Fake credential for testing.
SECRET = 'token = "9f2c47e1b8a05d36c4e7f1902b6d8a35"'


def document(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, None, "web", None if text is None else len(text), "clash"


def test_pipeline_cleans_sample_and_retains_most_documents(spark, sample_dir):
    input_texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_dicts(f"{sample_dir}/documents.parquet")
    }
    decoder = load_model().decoder()
    tokenized_rows = (
        corpus_pipeline.run(spark, sample_dir).select("doc_id", "ids").collect()
    )
    output_texts = {row.doc_id: decoder.decode(row.ids) for row in tokenized_rows}
    assert (
        len(set(output_texts.values())) == len(output_texts) > 0.65 * len(input_texts)
    )
    assert all(
        text == input_texts[doc_id] or "[REDACTED]" in text
        for doc_id, text in output_texts.items()
    )
    benchmark_items = [
        item["text"] for item in read_dicts(f"{sample_dir}/benchmark.parquet")
    ]
    assert not any(
        item in text for item in benchmark_items for text in output_texts.values()
    )
    low_quality_ids = [
        label["doc_id"]
        for label in read_dicts(f"{sample_dir}/labels.parquet")
        if label["quality"] == 0
    ]
    assert sum(doc_id in output_texts for doc_id in low_quality_ids) <= 0.1 * len(
        low_quality_ids
    )


def test_stages_deduplicate_decontaminate_and_redact(spark, small_dir):
    benchmark_item = read_dicts(f"{small_dir}/benchmark.parquet")[0]["text"]
    clean = [
        document(1, prose(1, 100)),
        document(None, prose(2, 100)),
        document(3, None),
        document(4, ""),
    ]
    duplicates = [
        document(1, prose(1, 100)),
        document(5, prose(1, 100)),
        document(6, prose(1, 95)),
    ]
    contaminated = document(7, f"{prose(3, 50)} {benchmark_item}")
    secret = document(8, f"{prose(4, 50)} {SECRET}")
    docs_df = table(
        spark, [*clean, *duplicates, contaminated, secret], DOCUMENTS_SCHEMA
    )
    assert_rows_equal(
        corpus_pipeline.keep_one_of_each_group(spark, docs_df, small_dir),
        [*clean, contaminated, secret],
    )
    assert_rows_equal(
        corpus_pipeline.drop_contaminated(spark, docs_df, small_dir),
        [*clean, *duplicates, secret],
    )
    redacted = document(8, f'{prose(4, 50)} token = "[REDACTED]"')
    assert_rows_equal(
        corpus_pipeline.redact(spark, docs_df, small_dir),
        [*clean, *duplicates, contaminated, redacted],
    )


def test_run_deletes_intermediate_tables(spark, small_dir, monkeypatch):
    input_paths = []

    def record_input_path(spark, docs_df, sf_dir):
        input_paths.append(docs_df.inputFiles()[0])
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, record_input_path) for name in "abc"]
    )
    assert corpus_pipeline.run(spark, small_dir).count() == len(
        read_dicts(f"{small_dir}/documents.parquet")
    )
    assert [HadoopPath(spark, path).exists() for path in input_paths] == [
        True,
        False,
        False,
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, out_dir, monkeypatch
):
    def run_pipeline(**conditions: str):
        stages = [
            (
                name,
                lambda _, docs_df, __, condition=condition: docs_df.filter(condition),
            )
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_resumable(spark, small_dir, out_dir).select("doc_id")

    error_condition = "raise_error(concat('stopped at ', doc_id)) IS NULL"
    with pytest.raises(Exception, match="stopped at"):
        run_pipeline(first="doc_id % 2 = 0", second=error_condition)
    expected_ids = [
        (doc["doc_id"],)
        for doc in read_dicts(f"{small_dir}/documents.parquet")
        if doc["doc_id"] % 6 == 0
    ]
    assert_rows_equal(
        run_pipeline(first=error_condition, second="doc_id % 3 = 0"), expected_ids
    )
    assert_rows_equal(
        run_pipeline(first=error_condition, second=error_condition), expected_ids
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_schema_on_empty_input(spark, small_dir, name, stage):
    docs_df = table(spark, [], DOCUMENTS_SCHEMA)
    result_df = stage(spark, docs_df, small_dir)
    assert result_df.isEmpty()
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
