"""Test the classifier's accuracy and calibration on held-out data, and its handling of low-quality labels."""

import zlib

import pytest
from pyspark.sql import functions as F

from fundlake.llm import queries
from fundlake.llm.compression_classifier import (
    CompressionModel,
    classify,
    train_classifier,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    prose,
    table,
)
from tests.support import read_dicts

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, n_words: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(seed, n_words).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark) -> CompressionModel:
    texts = [(junk, prose)[seed % 2](seed, 100 + seed) for seed in range(120)]
    edge_case_labels = [(None, 1), (0, None), (1, 1), (2, 1), (999, 0), (120, 0)]
    labels_df = table(
        spark,
        [(seed, seed % 2) for seed in range(120)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    return train_classifier(
        create_documents_df(spark, [*texts, None]).withColumn("good", F.lit("clash")),
        labels_df,
    )


def test_held_out_scores_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = collect_sorted(queries.quality_scores(spark, sample_dir))
    assert [row.held_out for row in scores] == [
        zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in scores
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_dicts(f"{sample_dir}/labels.parquet")
    }
    held_out = [
        (row, labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    for quality, min_recall in ((0, 0.85), (1, 0.97)):
        is_correct = [
            row.predicted == quality for row, label in held_out if label == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
    assert (
        sum((row.score - label) ** 2 for row, label in held_out) / len(held_out) < 0.03
    )

    flipped_labels = [
        (row.doc_id, labels[row.doc_id] ^ row.held_out)
        for row in scores
        if row.doc_id in labels
    ]
    table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted(queries.quality_scores(spark, str(tmp_path))) == scores


def test_prediction_uses_full_text(spark, model):
    texts = [
        prose(500, 80),
        junk(500, 80),
        f"{junk(501, 2000)} {LONG_TEXT}",
        f"{prose(501, 2000)} {junk(502, 50_000)}",
    ]
    assert [
        row.predicted
        for row in collect_sorted(
            classify(create_documents_df(spark, texts), model).drop("text")
        )
    ] == [1, 0, 1, 0]


def test_scores_edge_cases_and_treats_null_as_empty(spark, model):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "score", F.lit("clash")
    )
    scores = [row.score for row in collect_sorted(classify(docs_df, model))]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and scores[-1] == scores[-2]
    assert classify(docs_df.limit(0), model).isEmpty()


def test_dictionary_training_respects_max_chunks(spark):
    docs_df = create_documents_df(
        spark, [(junk, prose)[seed % 2](seed, 1000) for seed in range(20)]
    )
    capped_model = train_classifier(
        docs_df,
        table(spark, [(seed, seed % 2) for seed in range(20)], LABELS_SCHEMA),
        max_chunks=2,
    )
    assert 0 < len(capped_model.bad) <= 2048 and 0 < len(capped_model.good) <= 2048


def test_model_round_trips_through_json(model):
    assert CompressionModel.from_json(model.to_json()) == model


def test_empty_or_single_class_labels_keep_all_documents(spark):
    docs_df = create_documents_df(spark, [prose(seed, 30) for seed in range(12)])
    unlabelled_model = train_classifier(docs_df, table(spark, [], LABELS_SCHEMA))
    assert {row.score for row in classify(docs_df, unlabelled_model).collect()} == {0.5}
    single_class_model = train_classifier(
        docs_df,
        table(spark, [(seed, 1) for seed in range(12)], LABELS_SCHEMA),
        max_rows=10,
    )
    assert {
        row.predicted for row in classify(docs_df, single_class_model).collect()
    } == {1}
