"""Queries that run each operator over a full input table with its production settings.

``data_dir`` contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``{name}.parquet``. Each query returns
one compact record per input row, with large outputs replaced by digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import piece_codec, quality_rules
from fundlake.llm.columns import null_to_empty
from fundlake.llm.compression_classifier import classify, train_classifier
from fundlake.llm.decontamination import find_contamination
from fundlake.llm.html_extraction import extract_main_text
from fundlake.llm.jaccard_join import SimilarityThreshold, similar_groups
from fundlake.llm.licence_scan import scan_licences
from fundlake.llm.secret_scan import find_secret_spans
from fundlake.llm.sharding import assign_shards, compute_shard
from fundlake.llm.warc_pages import parse_archived_pages, write_warc
from fundlake.llm.warc_reader import read_warc
from fundlake.storage import make_unique_path

NUM_SHARDS = 40

# Bytes used by each record's id and length fields in a shard, in addition to its text.
_RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    warc_dir = make_unique_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    pages = parse_archived_pages(read_warc(spark, warc_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the minimal policy and whether it passes the standard one."""
    results = quality_rules.apply_policy(
        quality_rules.build_ledger(_read_document_texts(spark, data_dir))
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.MINIMAL_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        *("kept", "policy", "failures"),
        quality_rules.decode_rule_names(F.col("failures")).alias("failed_rules"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, with a count and digest of the matched items."""
    return find_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's effective licence, if any, and all passages that match a licence."""
    return scan_licences(_read_document_texts(spark, data_dir)).select(
        "doc_id", "licence", "terms", "dice", "matches"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the known-format matches."""
    known_formats = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    findings = _read_document_texts(spark, data_dir).select(
        "doc_id", find_secret_spans("text").alias("found")
    )
    return findings.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_formats
        ],
        F.sha2(format_spans(filter_spans(*known_formats)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return similar_groups(
        _read_document_texts(spark, data_dir), SimilarityThreshold(words=4, percent=85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the ``held_out`` third of the labels."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    docs = _read_document_texts(spark, data_dir)
    model = train_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard if the shard count grew by one."""
    text_bytes = null_to_empty("text").cast("binary")
    records = _read_document_texts(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", compute_shard("doc_id", NUM_SHARDS + 1)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def token_digests(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded text, and the number of bytes spanned."""
    model = piece_codec.load_model(model_file)
    encoded = piece_codec.encode(
        _read_document_texts(spark, data_dir),
        model,
        outputs=("packed_ids", "starts", "ends", "decoded"),
    )
    return encoded.select(
        "doc_id",
        F.size("starts").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.greatest(F.element_at("ends", -2) - F.element_at("starts", 2), F.lit(0))
        .cast("long")
        .alias("spanned_bytes"),
    )
