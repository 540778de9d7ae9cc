"""Tests that token IDs, spans and decoded text match SentencePiece, with and without a normalization character map."""

import hashlib
import random
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from fundlake.llm import queries
from fundlake.llm.piece_codec import decode, encode, load_model
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    table,
)
from tests.support import assert_rows_equal, read_dicts

PARTS = [
    "the",
    "ing",
    " ",
    " ",
    "   ",
    "\n",
    "\t",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "ﬁ",
    "Ａ",
    "½",
    "㍿",
    "ｶﾞ",
    "ｶ",
]
PARTS += [
    "\N{IDEOGRAPHIC SPACE}",
    "\xa0",
    "¨",
    "▁",
    "👍",
    "𒀀𒀁",
    "\x01",
    "<s>",
    "12",
    "\N{REPLACEMENT CHARACTER}",
]


@pytest.fixture(scope="module")
def model():
    return load_model()


def variant(
    model,
    folder,
    rule_name: str | None,
    remove_extra_whitespaces: bool,
    add_dummy_prefix: bool,
    use_unigram: bool,
) -> str:
    """Write a copy of the model with the given settings and return its path. Unigram variants omit the byte pieces."""
    proto = ModelProto.FromString(model.whole)
    if rule_name:
        normalizer_spec = NormalizerSpec.FromString(
            SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
        )
        proto.normalizer_spec.precompiled_charsmap = (
            normalizer_spec.precompiled_charsmap
        )
    (
        proto.normalizer_spec.remove_extra_whitespaces,
        proto.normalizer_spec.add_dummy_prefix,
    ) = (remove_extra_whitespaces, add_dummy_prefix)
    if use_unigram:
        proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
            TrainerSpec.UNIGRAM,
            False,
        )
        del proto.pieces[3:259]
    (folder / "variant.model").write_bytes(proto.SerializeToString())
    return str(folder / "variant.model")


def test_token_digests_match_sentencepiece_on_sample(spark, sample_dir, model):
    processor = model.decoder()

    def build_expected_row(doc: dict) -> tuple:
        ids = processor.encode(doc["text"], add_bos=True, add_eos=True)
        outputs = struct.pack(f"<{len(ids)}I", *ids), processor.decode(ids).encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(output).hexdigest() for output in outputs),
            len(doc["text"].encode()),
        )

    assert_rows_equal(
        queries.token_digests(spark, sample_dir),
        map(build_expected_row, read_dicts(f"{sample_dir}/documents.parquet")),
    )


@pytest.mark.parametrize(
    "settings",
    [
        (None, False, True, False),
        ("nmt_nfkc", True, True, False),
        ("nmt_nfkc_cf", False, True, True),
        ("nfkc", True, False, False),
    ],
    ids=str,
)
def test_ids_spans_and_decoded_text_match_sentencepiece(
    spark, model, tmp_path, settings
):
    rng = random.Random(7)
    model_file = variant(model, tmp_path, *settings)
    texts = [
        *EDGE_CASE_TEXTS,
        *PARTS,
        *("".join(rng.choices(PARTS, k=size % 20)) for size in range(600)),
    ]
    processor = SentencePieceProcessor(model_file=model_file)
    variant_model = load_model(model_file)
    encoded_df = encode(
        create_documents_df(spark, texts),
        variant_model,
        framed=False,
        outputs=("ids", "starts", "ends", "decoded"),
    )
    for row in collect_sorted(
        encoded_df.withColumn("again", decode("ids", variant_model))
    ):
        pieces = processor.encode_as_proto(row.text or "").pieces
        assert list(zip(row.ids, row.starts, row.ends)) == [
            (piece.id, piece.begin, piece.end) for piece in pieces
        ], row.text
        assert (
            row.decoded == row.again == (processor.decode(row.ids) if row.ids else "")
        )


def test_spans_map_to_source_text_using_longest_normalization_match(
    spark, model, tmp_path
):
    text = "  ﬁne   ｶﾞ "
    variant_model = load_model(variant(model, tmp_path, "nmt_nfkc", True, True, False))
    row = encode(create_documents_df(spark, [text]), variant_model).first()
    source_texts = [
        text.encode()[start:end].decode() for start, end in zip(row.starts, row.ends)
    ]
    pieces = variant_model.decoder().id_to_piece(row.ids)
    assert list(zip(pieces, source_texts)) == [
        ("<s>", ""),
        ("▁fine", "ﬁne"),
        ("▁", "   "),
        ("ガ", "ｶﾞ"),
        ("</s>", ""),
    ]


def test_handles_long_texts_edge_cases_and_empty_input(spark, model):
    texts = [LONG_TEXT, "x" * 50_000, None, None]
    docs_df = table(
        spark,
        [(None, text, "clash") for text in texts],
        "doc_id long, text string, ids string",
    )
    encoded_df = encode(docs_df, model)
    result_df = encoded_df.select(
        decode("ids", model),
        encoded_df.ids[0],
        F.element_at("ids", -1),
        F.element_at("ends", -1),
    )
    assert_rows_equal(
        result_df, [(text or "", 1, 2, len(text or "")) for text in texts]
    )
    assert encode(docs_df.limit(0), model).isEmpty()
    ids_df = table(spark, [(None,), ([],), ([None, 272],)], "ids array<int>")
    assert_rows_equal(ids_df.select(decode("ids", model)), [("",), ("",), ("the",)])
