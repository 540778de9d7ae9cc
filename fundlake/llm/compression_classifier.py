"""A text quality classifier based on two zstandard dictionaries.

One dictionary is trained on good text and one on bad. A text compresses better with the dictionary trained
on similar text, and a logistic regression fitted on held-out labelled rows converts the difference in compressed
size to a probability. The classifier needs no tokenizer or vocabulary, so it is language-agnostic.
"""

import base64
import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import let, map_texts, null_to_empty
from fundlake.storage import Scratch

MAX_TRAINING_ROWS = 8000
MAX_TRAINING_CHUNKS = 4096

# Compress in chunks of this size, because back-references within a long text soon outweigh the dictionary.
_CHUNK_BYTES = 1024
_DICTIONARY_BYTES = 1 << 16
_COMPRESSION_LEVEL = 3

# Added to the text length so that a one-byte difference has little effect on very short texts.
_SMOOTHING_BYTES = 32
_N_FEATURES = 3
_RIDGE_PENALTY = 0.1


def _train_dictionary(chunks: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"".join(chunks)[:_DICTIONARY_BYTES]


def _compute_features(
    slices: Iterator[pa.Array], bad_dict: bytes, good_dict: bytes
) -> Iterator[np.ndarray]:
    """Compute each text's normalised compressed size difference, best compression ratio and inverse length.

    The last two explain a near-zero difference: neither dictionary helps with highly repetitive or very short text.
    """
    dictionaries = [
        zstandard.ZstdCompressionDict(content) if content else None
        for content in (bad_dict, good_dict)
    ]
    options = {
        "level": _COMPRESSION_LEVEL,
        "write_content_size": False,
        "write_dict_id": False,
    }
    compressors = [
        zstandard.ZstdCompressor(dict_data=dictionary, **options)
        for dictionary in dictionaries
    ]

    def compute_sizes(text: bytes) -> list[int]:
        chunks = [
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        ]
        return [
            len(text),
            *(
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ),
        ]

    for texts in slices:
        raw_sizes, bad_sizes, good_sizes = np.array(
            [compute_sizes(text) for text in texts.cast(pa.large_binary()).to_pylist()]
        ).T
        features = (
            bad_sizes - good_sizes,
            np.minimum(bad_sizes, good_sizes),
            np.full(len(raw_sizes), _SMOOTHING_BYTES),
        )
        yield np.column_stack(features) / (raw_sizes + _SMOOTHING_BYTES)[:, None]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a ridge logistic regression with Newton's method and return its intercept and coefficients."""
    if not len(labels):
        return (0.0,) * (_N_FEATURES + 1)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    weights = np.zeros(_N_FEATURES + 1)
    for _ in range(50):
        probs = _sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probs - labels) + _RIDGE_PENALTY * weights
        )
    coefficients = weights[1:] / scale
    return float(weights[0] - coefficients @ mean), *coefficients.tolist()


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries and the calibration weights; about 130 kB regardless of training set size."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, based solely on its full content. Null is scored as empty."""

        def score_texts(slices: Iterator[pa.Array]) -> Iterator[np.ndarray]:
            intercept, *coefficients = self.weights
            for features in _compute_features(slices, self.bad, self.good):
                yield _sigmoid(intercept + (features * coefficients).sum(axis=1))

        return map_texts(score_texts, "double", text)

    def to_json(self) -> str:
        """Serialise the model to a JSON string that :meth:`from_json` can load."""
        dictionaries = {
            name: base64.b64encode(getattr(self, name)).decode()
            for name in ("bad", "good")
        }
        return json.dumps(dictionaries | {"weights": self.weights})

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Load a model serialised by :meth:`to_json`."""
        payload = json.loads(text)
        return cls(
            base64.b64decode(payload["bad"]),
            base64.b64decode(payload["good"]),
            tuple(payload["weights"]),
        )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    votes = (
        labels.filter(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("share"))
    )
    majority_labels = votes.filter("share != 0.5").select(
        "doc_id", (F.col("share") > 0.5).alias("good")
    )
    matched_labels = majority_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "good").agg(F.max("text").alias("text"))


def _sample_training_chunks(sample: DataFrame, max_chunks: int) -> list[bytes]:
    """Sample up to ``max_chunks`` chunks uniformly across the full length of the texts."""

    def split_into_chunks(encoded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(encoded), F.lit(_CHUNK_BYTES))
        return F.transform(
            starts, lambda start: F.substr(encoded, start, F.lit(_CHUNK_BYTES))
        )

    chunks = sample.filter("text != ''").select(
        F.explode(let(F.col("text").cast("binary"), split_into_chunks)).alias("chunk")
    )
    return [
        bytes(row.chunk) for row in chunks.orderBy(F.xxhash64("chunk")).take(max_chunks)
    ]


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    max_chunks: int = MAX_TRAINING_CHUNKS,
) -> CompressionModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    Up to ``max_rows`` labelled documents are sampled by id hash: half to train the dictionaries and half
    for calibration. Each dictionary is trained on up to ``max_chunks`` 1 kB chunks sampled across the full
    length of those texts, which bounds training memory regardless of document length.

    Null labels and labels with no matching document are ignored. Duplicate ids are reduced to their lexicographically
    greatest text and majority label, or dropped if the labels are tied. With no labels, every text scores 0.5.
    """
    with Scratch(docs.sparkSession) as staging:
        sample = staging.stage(_sample_training_docs(docs, labels, label, max_rows))
        is_calibration = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
        train_docs = sample.filter(~is_calibration)
        is_good = F.col("good")
        bad_dict, good_dict = (
            _train_dictionary(
                _sample_training_chunks(train_docs.filter(condition), max_chunks)
            )
            for condition in (~is_good, is_good)
        )

        def extract_features(slices: Iterator[pa.Array]) -> Iterator[list]:
            return (
                batch.tolist()
                for batch in _compute_features(slices, bad_dict, good_dict)
            )

        rows = sorted(
            sample.filter(is_calibration)
            .select("good", map_texts(extract_features, "array<double>", "text"))
            .collect()
        )
    targets = np.array([row[0] for row in rows])
    features = np.array([row[1] for row in rows])
    return CompressionModel(bad_dict, good_dict, _fit_calibration(features, targets))


def classify(
    docs: DataFrame, model: CompressionModel, *, text: str = "text"
) -> DataFrame:
    """Add the model's ``score`` and a ``predicted`` label, which is 1 if the score is at least 0.5 and 0 otherwise."""
    return docs.withColumn("score", model.score(text)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
