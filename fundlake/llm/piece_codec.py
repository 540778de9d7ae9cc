"""SentencePiece encoding that tracks each token's byte offsets in the original text.

Normalisation is done here, using the model's precompiled character map, because that step determines
the alignment with the source text. The model then only tokenises the normalised text, and token lengths
are mapped back to byte spans through the alignment. Token ids match the sentencepiece library exactly.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fundlake.llm.columns import map_texts, expand_struct
from fundlake.llm.piece_normaliser import (
    SPACE,
    SPACE_MARK,
    AlignedTexts,
    CharacterMap,
    Normaliser,
)
from fundlake.llm.words import (
    lengths_to_bounds,
    dictionary_encode_pieces,
    expand_ranges,
    get_text_bytes,
)

_OUTPUT_TYPES = {
    "ids": "array<int>",
    "starts": "array<int>",
    "ends": "array<int>",
    "packed_ids": "binary",
    "decoded": "string",
}


@dataclass(frozen=True)
class PieceModel:
    """A model split into normaliser and tokeniser. It is serialised with tasks, so executors don't need the file."""

    normaliser: Normaliser
    whole: bytes
    without_normaliser: bytes
    piece_bytes: (
        np.ndarray
    )  # byte length of each piece in the normalised text, indexed by token id
    cuts_words_alone: bool  # merges never cross word boundaries, so each distinct word is tokenised only once

    def cutter(self) -> SentencePieceProcessor:
        """Create a processor that tokenises already normalised text."""
        return SentencePieceProcessor(
            model_proto=self.without_normaliser, num_threads=1
        )

    def decoder(self) -> SentencePieceProcessor:
        """Create a processor from the full model, for decoding."""
        return SentencePieceProcessor(model_proto=self.whole, num_threads=1)


def _rewrites_any_symbol(
    character_map: CharacterMap | None, symbols: list[str]
) -> bool:
    data, bounds = get_text_bytes(pa.array(symbols, pa.string()))
    return not np.array_equal(
        Normaliser(character_map, False, False).align(data, bounds).data, data
    )


def load_model(model_file: str | None = None) -> PieceModel:
    """Load a SentencePiece model, defaulting to the 32,000-piece model in ``TOKENIZER_DIR``."""
    model_bytes = Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ).read_bytes()
    model = ModelProto.FromString(model_bytes)
    spec = model.normalizer_spec
    kinds = ModelProto.SentencePiece
    pieces = [
        (piece.type, piece.piece.replace(SPACE_MARK, " ")) for piece in model.pieces
    ]
    character_map = (
        CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
    )
    if model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
        raise ValueError("only models that mark the space before a word are supported")
    if _rewrites_any_symbol(
        character_map, [text for kind, text in pieces if kind == kinds.USER_DEFINED]
    ):
        raise ValueError(
            "models whose character map would rewrite a user-defined symbol are not supported"
        )

    normaliser = Normaliser(
        character_map, spec.add_dummy_prefix, spec.remove_extra_whitespaces
    )
    piece_bytes = np.array(
        [1 if kind == kinds.BYTE else len(text.encode()) for kind, text in pieces],
        np.int32,
    )
    spans_words = model.trainer_spec.model_type != TrainerSpec.BPE or any(
        " " in text.lstrip(" ") for _, text in pieces
    )
    spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = (
        b"",
        False,
        False,
    )
    return PieceModel(
        normaliser, model_bytes, model.SerializeToString(), piece_bytes, not spans_words
    )


def _segment_texts(
    aligned: AlignedTexts, model: PieceModel, encoder: SentencePieceProcessor
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise a batch and return the flattened token ids and token boundaries in the normalised bytes."""
    is_segment_start = np.zeros(len(aligned.data) + 1, bool)
    if model.cuts_words_alone:
        is_segment_start[1:-1] = (aligned.data[1:] == SPACE) & (
            aligned.data[:-1] != SPACE
        )
    is_segment_start[aligned.bounds] = True
    segments, codes = dictionary_encode_pieces(
        aligned.data, np.flatnonzero(is_segment_start)
    )
    encoded = pa.array(encoder.encode(segments.to_pylist()), pa.large_list(pa.int32()))
    ids = encoded.values.to_numpy()
    bounds = encoded.offsets.to_numpy()
    lengths = model.piece_bytes[ids]
    for i in np.unique(
        np.searchsorted(bounds, np.flatnonzero(ids == encoder.unk_id()), side="right")
        - 1
    ):
        pieces = encoder.encode_as_pieces(segments[i].as_py().decode())
        lengths[bounds[i] : bounds[i + 1]] = [
            len(piece.replace(SPACE_MARK, " ").encode()) for piece in pieces
        ]
    token_indices = expand_ranges(bounds[codes], np.diff(bounds)[codes])
    return ids[token_indices], lengths_to_bounds(lengths[token_indices])


def _encode_batch(
    texts: pa.Array, model: PieceModel, encoder: SentencePieceProcessor, framed: bool
) -> dict[str, pa.Array]:
    data, text_bounds = get_text_bytes(texts)
    aligned = model.normaliser.align(data, text_bounds)
    ids, token_bounds = _segment_texts(aligned, model, encoder)
    bounds = np.searchsorted(token_bounds, aligned.bounds)
    n_tokens = np.diff(bounds)
    text_starts = text_bounds[:-1].astype(np.int32)

    starts = aligned.source[token_bounds[:-1]] - np.repeat(text_starts, n_tokens)
    ends = np.roll(starts, -1)
    ends[bounds[1:][n_tokens > 0] - 1] = (aligned.source_ends - text_starts)[
        n_tokens > 0
    ]
    if framed:
        insert_indices = np.column_stack([bounds[:-1], bounds[1:]]).ravel()
        offsets = np.column_stack(
            [np.zeros_like(text_starts), np.diff(text_bounds)]
        ).ravel()
        ids = np.insert(
            ids,
            insert_indices,
            np.tile([encoder.bos_id(), encoder.eos_id()], len(texts)),
        )
        starts = np.insert(starts, insert_indices, offsets)
        ends = np.insert(ends, insert_indices, offsets)
        bounds = lengths_to_bounds(n_tokens + 2)

    list_values = {"ids": ids, "starts": starts, "ends": ends}
    buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.astype("<u4"))]
    columns = {
        name: pa.ListArray.from_arrays(bounds, values)
        for name, values in list_values.items()
    }
    return columns | {
        "packed_ids": pa.Array.from_buffers(
            pa.large_binary(), len(texts), buffers
        ).cast(pa.binary())
    }


def _decode_batch(ids: pa.Array, decoder: SentencePieceProcessor) -> pa.Array:
    values = ids.values.to_numpy()
    bounds = ids.offsets.to_pylist()
    texts = [
        decoder.decode(values[start:end]) if start < end else ""
        for start, end in pairwise(bounds)
    ]
    return pa.array(texts, pa.string())


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    text: str = "text",
    framed: bool = True,
    outputs: Sequence[str] = ("ids", "starts", "ends"),
) -> DataFrame:
    """Tokenise each text and add the requested ``outputs`` as columns. ``framed`` adds BOS and EOS tokens.

    - ``ids``: the token ids. ``packed_ids`` holds the same ids as little-endian unsigned 32-bit integers.
    - ``starts`` and ``ends``: each token's UTF-8 byte span in the original text, end exclusive. Spans are
      contiguous. If one character produces several tokens, the last gets its span and the others get empty
      spans. The dummy prefix space and the BOS and EOS tokens also have empty spans.
    - ``decoded``: the text decoded from the ids, which shows what normalisation changed.

    An empty or null text produces no tokens other than BOS and EOS.
    """
    if unknown := set(outputs) - set(_OUTPUT_TYPES):
        raise ValueError(f"unknown outputs: {', '.join(sorted(unknown))}")
    if framed and min((processor := model.cutter()).bos_id(), processor.eos_id()) < 0:
        raise ValueError("the model has no begin and end ids")

    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = model.cutter()
        decoder = model.decoder() if "decoded" in outputs else None
        for texts in batches:
            columns = _encode_batch(texts, model, encoder, framed)
            if decoder is not None:
                columns["decoded"] = _decode_batch(columns["ids"], decoder)
            yield pa.StructArray.from_arrays(
                [columns[name] for name in outputs], outputs
            )

    fields = ", ".join(f"{name}: {_OUTPUT_TYPES[name]}" for name in outputs)
    return expand_struct(docs, map_texts(encode_pieces, f"struct<{fields}>", text))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text.

    Null ids are skipped, a null array decodes to an empty string, and out-of-range ids raise an error.
    """

    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = model.decoder()
        return (_decode_batch(batch, decoder) for batch in batches)

    return F.arrow_udf(decode_pieces, "string")(
        F.coalesce(F.array_compact(ids), F.array()).cast("array<int>")
    )
