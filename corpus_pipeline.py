"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and ``sf_dir``
contains the ``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve the columns of ``docs``.
Empty input produces empty output, and extra columns pass through unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.columns import make_temp_column_name
from fundlake.llm.compression_classifier import train_classifier
from fundlake.llm.decontamination import decontaminate
from fundlake.llm.jaccard_join import SimilarityThreshold, drop_near_duplicates
from fundlake.llm.piece_codec import encode, load_model
from fundlake.llm.queries import read_corpus_table
from fundlake.llm.secret_scan import redact_secrets
from fundlake.llm.staging import load_or_build
from fundlake.storage import Scratch, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents that score below 0.5.

    Null text is scored as an empty string. If no documents are labelled, all rows are kept.
    """
    model = train_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= 0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest id in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Duplicate rows are
    reduced to one. Null and empty texts never match, so they are kept.
    """
    return drop_near_duplicates(docs, SimilarityThreshold(words=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item; keep null texts."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for redacted documents only."""
    original_text_col = make_temp_column_name()
    redacted_df = redact_secrets(docs.withColumn(original_text_col, F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.col("text") != F.col(original_text_col), F.length("text")
        ).otherwise(F.col("n_chars"))
        redacted_df = redacted_df.withColumn("n_chars", n_chars)
    return redacted_df.drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, their byte offsets (``starts`` and ``ends``) and ``n_tokens``.

    Null or empty text produces only the BOS and EOS ids.
    """
    encoded_df = encode(docs, load_model())
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_redaction", redact),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory for the next stage.

    Only the final stage's table is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (name, final_stage) = STAGES
    with Scratch(spark) as staging:
        for _, stage in intermediate_stages:
            docs = staging.stage(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), name)


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint every stage in ``work_dir`` and skip completed stages.

    An interrupted run loses at most one stage. Use a new ``work_dir`` if the input changes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_build(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
