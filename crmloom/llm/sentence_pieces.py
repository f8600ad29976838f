"""Encode and decode text with a SentencePiece BPE model.

Each task splits a block of texts at positions that no piece can span, fills one prefix table per
distinct segment, and gathers the token IDs with Arrow. No shuffle is needed, and only the model
is broadcast.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from crmloom.functions.columns import make_names_unique
from crmloom.llm.cluster import Batches, map_batches, prepare_workers
from crmloom.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, column, select_texts
from crmloom.llm.prefix_table import NO_TOKEN, PrefixTable
from crmloom.llm.words import (
    BLOCK_BYTES,
    to_list_array,
    to_string_array,
    blocks,
    append_columns,
)
from crmloom.sources.files import Location

_PieceType = ModelProto.SentencePiece
# The character SentencePiece uses to represent a space.
_BLANK_MARK = "▁"
# A typical block is encoded in one pass; one with a very long text is split into chunks this size.
STRETCH_BYTES = BLOCK_BYTES * 3 // 2
_SEARCHED_BYTES = 1 << 12


def load_piece_model(spark: SparkSession, model_file: str) -> Broadcast:
    """Validate a ``.model`` file and broadcast it to the executors.

    It must be a BPE model with byte fallback that does not normalise text.
    """
    content = Location(spark, model_file).read_bytes()
    _check_supported(ModelProto.FromString(content))
    return spark.sparkContext.broadcast(content)


def encode_pieces(
    docs: DataFrame, model: Broadcast, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the SentencePiece token ``ids`` for every row.

    No BOS or EOS token is added. Null or empty text yields no IDs, and duplicate rows are encoded
    identically. Very long texts are encoded in 3 MB chunks, split where no piece can span the
    boundary, so only the text and its IDs are held in memory in full.
    """

    def encode(batches: Batches) -> Batches:
        codec = _load_codec(model.value)
        for block in blocks(batches):
            yield append_columns(
                block.select(DOC_KEY), ids=codec.encode(block["text"].to_pylist())
            )

    texts = select_texts(docs, id_col, text_col)
    return map_batches(texts, encode, f"{DOC_KEY_SCHEMA}, ids array<int>")


def decode_pieces(df: DataFrame, model: Broadcast, ids_col: str = "ids") -> DataFrame:
    """Decode each row's token IDs into a ``decoded`` column, or ``decoded_2`` if that exists.

    As in sentencepiece, control tokens produce no output and each invalid UTF-8 byte becomes
    U+FFFD. A null or empty list decodes to an empty string. Null and out-of-vocabulary IDs are
    treated as the unknown piece.
    """
    prepare_workers(df.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _load_codec(model.value).decode(ids)

    output_col = make_names_unique([*df.columns, "decoded"])[-1]
    return df.select("*", decode(column(ids_col)).alias(output_col))


class _Codec:
    """Encoding and decoding lookup tables for one model, built once per worker."""

    def __init__(self, model: ModelProto) -> None:
        self._adds_blank = model.normalizer_spec.add_dummy_prefix
        self._byte_ids = np.zeros(256, np.int32)
        token_ids = [NO_TOKEN]
        scores = {}
        surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            token, surface = entry.piece.replace(_BLANK_MARK, " "), b""
            if entry.type == _PieceType.NORMAL:
                scores[token], surface = entry.score, token.encode()
                token_ids.append(piece_id)
            elif entry.type == _PieceType.BYTE:
                surface = bytes([int(token.strip("<>"), 16)])
                self._byte_ids[surface[0]] = piece_id
            elif entry.type == _PieceType.UNKNOWN:
                self._unknown_id, surface = (
                    piece_id,
                    model.trainer_spec.unk_surface.encode(),
                )
            surfaces.append(surface)
        # Each ID has a second surface form for the start of a text. The last entry replaces
        # invalid UTF-8 bytes.
        start_surfaces = (
            surface.removeprefix(
                b" " * (self._adds_blank and entry.type == _PieceType.NORMAL)
            )
            for entry, surface in zip(model.pieces, surfaces)
        )
        self._surfaces = pa.array([*surfaces, *start_surfaces, "�".encode()])
        self._is_visible = np.array(list(map(bool, surfaces)))
        self._byte_of = np.zeros(len(surfaces), np.uint8)
        self._byte_of[self._byte_ids] = np.arange(256)
        self._table = PrefixTable(scores)
        self._token_ids = np.int32(token_ids)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        content, text_offsets = self._spelled(texts)
        id_chunks = [np.zeros(0, np.int32)]
        bounds = np.zeros(len(text_offsets), np.int64)
        for start, end in self._stretches(content):
            ids, id_offsets = self._encode_stretch(
                content[start:end], text_offsets.clip(start, end) - start
            )
            id_chunks.append(ids)
            bounds += id_offsets
        return to_list_array(np.concatenate(id_chunks), bounds)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs into a string."""
        vocab_size = len(self._byte_of)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        bounds = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        visible = np.flatnonzero(self._is_visible[ids])
        is_invalid = self._stray_bytes(ids, bounds)
        first_visible = np.searchsorted(visible, bounds)
        ids[visible[first_visible[first_visible < len(visible)]]] += vocab_size
        ids[is_invalid] = 2 * vocab_size
        return pc.binary_join(
            to_list_array(self._surfaces.take(ids), bounds), b""
        ).cast(pa.string())

    def _spelled(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated UTF-8 bytes to tokenize and the offsets of the text boundaries."""
        prefix = " " * self._adds_blank
        encoded = [
            (text and prefix + text.replace(_BLANK_MARK, " ")).encode()
            for text in texts
        ]
        return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum(
            [0, *map(len, encoded)]
        )

    def _stretches(self, content: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ranges of ``STRETCH_BYTES``, each extended to the next position no piece spans."""
        end = 0
        while (start := end) < len(content):
            end = min(start + STRETCH_BYTES, len(content))
            while len(
                can_split := self._table.can_cut(
                    content[end - 1 : end + _SEARCHED_BYTES]
                )
            ):
                if can_split.any():
                    end += can_split.argmax()
                    break
                end += len(can_split)
            yield start, end

    def _encode_stretch(
        self, stretch: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a chunk's token IDs and the number of IDs before each of ``text_offsets``."""
        is_split = np.pad(self._table.can_cut(stretch), 1, constant_values=True)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        segments = to_string_array(stretch, splits).dictionary_encode()
        bounds = np.append(0, np.cumsum(pc.binary_length(segments.dictionary)))
        content = np.frombuffer(segments.dictionary.buffers()[-1], np.uint8, bounds[-1])
        tokens, ends = self._table.tokens(content, bounds)
        ids = np.where(
            tokens == NO_TOKEN, self._byte_ids[content[ends]], self._token_ids[tokens]
        )
        ids_by_segment = to_list_array(ids, np.searchsorted(ends, bounds)).take(
            segments.indices
        )
        id_offsets = ids_by_segment.offsets.to_numpy()[
            np.searchsorted(splits, text_offsets)
        ]
        return ids_by_segment.values.to_numpy(), id_offsets

    def _stray_bytes(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the byte tokens that do not form valid UTF-8 within their text."""
        raw = np.insert(self._byte_of[ids], bounds, 0)
        sanitized = (
            raw.tobytes().decode(errors="surrogateescape").encode(errors="replace")
        )
        return np.delete(
            np.frombuffer(sanitized, np.uint8) != raw, bounds + np.arange(len(bounds))
        )


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> _Codec:
    return _Codec(ModelProto.FromString(content))


def _check_supported(model: ModelProto) -> None:
    normalizer = model.normalizer_spec
    types = {entry.type for entry in model.pieces}
    pieces = {entry.piece for entry in model.pieces if entry.type == _PieceType.NORMAL}
    checks = {
        "is not BPE": model.trainer_spec.model_type != TrainerSpec.BPE,
        "has no byte fallback": not model.trainer_spec.byte_fallback,
        "has user-defined or unused pieces": types
        & {_PieceType.USER_DEFINED, _PieceType.UNUSED},
        "lacks characters of its own pieces": set("".join(pieces)) - pieces,
        "normalises text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces
        or model.denormalizer_spec.precompiled_charsmap,
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"Unsupported SentencePiece model: it {', and '.join(errors)}")
