"""SentencePiece encoding and decoding backed by the ``tokenizers`` library.

The model file is converted to a tokenizer (see ``piece_model``) that encodes batches on multiple
threads. No piece spans two words, so a task encodes each distinct word in a slice once, checks the
result against the SentencePiece library, and assembles each text's ids from the per-word ids. The
tokenizer's per-input overhead exceeds the cost of encoding a word, so words are joined into lines
when the model allows it.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallywatch.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    list_sums,
    lengths_to_offsets,
    release_memory,
    slice_bounds,
    iter_text_slices,
)
from tallywatch.llm.piece_model import (
    SPACE_MARKER,
    PieceType,
    PieceModel,
    build_tokenizer,
    parse_model,
)
from tallywatch.llm.rows import sanitize_text, with_struct_fields

_SLICE_BYTES = 8 << 20
_SLICE_TOKENS = 1 << 18
_CALL_BYTES = 1 << 16
_LINE_WORDS = 128
_OUTPUT_FIELDS = ["token_ids", "n_tokens", "parity", "round_trip"]


@dataclass(frozen=True)
class PieceCodec:
    """A serializable form of a SentencePiece model that can be shipped to executors."""

    serialized: bytes
    tokenizer_json: str
    splits_at_spaces: bool
    joins_words: bool
    adds_marker: bool
    collapses_spaces: bool
    surfaces: list[bytes]
    """The decoded bytes for each token id."""
    threads: int

    @classmethod
    def from_bytes(cls, serialized: bytes, threads: int = 2) -> "PieceCodec":
        """Build a codec from a unigram or BPE model, encoding with ``threads`` threads per task."""
        model = parse_model(serialized)
        tokenizer_json = build_tokenizer(model).to_str()
        word_flags = model.splits_at_spaces, model.joins_words
        whitespace_flags = model.adds_marker, model.collapses_spaces
        return cls(
            serialized,
            tokenizer_json,
            *word_flags,
            *whitespace_flags,
            _surfaces(model),
            threads,
        )


def load_codec(model_path: str, threads: int = 2) -> PieceCodec:
    """Load a codec from a model file. It ships with the job, so executors do not need the file."""
    return PieceCodec.from_bytes(Path(model_path).read_bytes(), threads)


def encode_texts(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Tokenize each text in full, adding ``token_ids``, ``n_tokens`` and two validation columns.

    ``parity`` is true if the SentencePiece library gives the same ids for every word of the text.
    ``round_trip`` is true if decoding the ids reproduces the text; it is false if normalization
    changes the text or the text contains a literal space marker (U+2581). Special token names in
    the input are treated as ordinary text, and no special tokens are added. A null or empty text
    has no ids, and duplicate rows get the same ids.
    """

    @F.arrow_udf(
        "token_ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    )
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        runner = CodecRunner(codec)
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            ids, parity = runner.encode(texts)
            counts = pc.list_value_length(ids).cast(pa.int64())
            round_trip = pc.equal(runner.decode(ids), texts)
            yield pa.StructArray.from_arrays(
                [ids, counts, pa.array(parity), round_trip], _OUTPUT_FIELDS
            )
        # Free the tokenizer's memory explicitly, because the Python worker outlives the task.
        runner = texts = ids = None
        release_memory()

    return with_struct_fields(docs, encode(sanitize_text()), _OUTPUT_FIELDS)


def decode_ids(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    A null or empty list decodes to an empty string. Control tokens, nulls and out-of-vocabulary ids
    are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(CodecRunner(codec).decode, batches)

    valid_ids = F.filter(
        "token_ids", lambda token_id: token_id.between(0, len(codec.surfaces) - 1)
    )
    return encoded.withColumn(
        "text", decode(F.coalesce(valid_ids, F.array()).cast("array<int>"))
    )


class CodecRunner:
    """Per-task encoder and decoder built from a ``PieceCodec``."""

    def __init__(self, codec: PieceCodec) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ["RAYON_NUM_THREADS"] = str(codec.threads)
        self._codec = codec
        self._tokenizer = Tokenizer.from_str(codec.tokenizer_json)
        self._original = SentencePieceProcessor(model_proto=codec.serialized)
        self._surfaces = pa.array(codec.surfaces, pa.binary())
        self._opens_word = np.array(
            [surface.startswith(b" ") for surface in codec.surfaces]
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's token ids and whether they match SentencePiece for every word."""
        if self._codec.splits_at_spaces:
            words, offsets = _split_on_spaces(texts)
        else:
            words, offsets = texts, np.arange(len(texts) + 1)
        words = words.dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string())
        release_memory()
        ids, mismatches = self._encode_distinct(distinct_words)

        ids_by_word = ids.take(words.indices)
        ids_by_text = to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[offsets]
        )
        return ids_by_text, ~list_sums(mismatches[words.indices.to_numpy()], offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        bounds = slice_bounds(pc.list_value_length(ids).to_numpy(), _SLICE_TOKENS)
        return pa.concat_arrays(
            [self._decode_slice(ids[start:stop]) for start, stop in bounds]
        )

    def _decode_slice(self, ids: pa.Array) -> pa.Array:
        data, token_offsets = to_byte_buffer(self._surfaces.take(ids.flatten()))
        list_offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        texts = to_binary_array(data, token_offsets[list_offsets]).to_pylist()
        if self._codec.collapses_spaces:
            texts = [text.lstrip(b" ") for text in texts]
        elif self._codec.adds_marker:
            texts = [text.removeprefix(b" ") for text in texts]
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_distinct(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's token ids and whether they differ from SentencePiece's."""
        # The boundaries of these words would be ambiguous once joined into a line.
        is_ambiguous = pc.match_substring_regex(
            words, f"^$|[ {SPACE_MARKER}]"
        ).to_numpy(zero_copy_only=False)
        encode_separately = is_ambiguous | (not self._codec.joins_words)
        ids, mismatches = zip(
            *map(
                self._encode_in_lines,
                iter_text_slices([words.filter(~encode_separately)], _CALL_BYTES),
            ),
            *map(
                self._encode_each,
                iter_text_slices([words.filter(encode_separately)], _CALL_BYTES),
            ),
        )
        inverse_order = np.empty(len(words), np.int32)
        inverse_order[np.argsort(encode_separately, kind="stable")] = np.arange(
            len(words)
        )
        return (
            pa.concat_arrays(ids).take(inverse_order),
            np.concatenate(mismatches)[inverse_order],
        )

    def _encode_in_lines(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Encode words joined into lines, falling back to single words to locate any mismatch."""
        bounds = np.append(np.arange(0, len(words), _LINE_WORDS), len(words))
        ids, mismatches = self._encode_each(
            pc.binary_join(to_list_array(words, bounds), " ")
        )
        word_starts = np.flatnonzero(self._opens_word[ids.values.to_numpy()])
        if mismatches.any() or len(word_starts) != len(words):
            return self._encode_each(words)
        ids_by_word = to_list_array(ids.values, np.append(word_starts, len(ids.values)))
        return ids_by_word, np.zeros(len(words), bool)

    def _encode_each(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        inputs = texts.to_pylist()
        encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        expected_ids = self._original.encode(inputs, num_threads=1)
        mismatches = np.fromiter(map(list.__ne__, ids, expected_ids), bool, len(ids))
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return (
            to_list_array(
                flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), int))
            ),
            mismatches,
        )


def _split_on_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on spaces, returning the words and the per-text word offsets.

    Each split drops the first space of a run inside a text, since the marker that the model
    prepends to a word replaces it. Any further spaces stay at the start of the next word. A text
    that contains a literal marker is not split.
    """
    data, text_offsets = to_byte_buffer(texts)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
    split_mask[text_offsets] = split_mask[text_offsets - 1] = False
    for text_idx in pc.indices_nonzero(
        pc.match_substring(texts, SPACE_MARKER)
    ).to_pylist():
        split_mask[text_offsets[text_idx] : text_offsets[text_idx + 1]] = False
    splits = np.flatnonzero(split_mask)
    splits_before = np.searchsorted(splits, text_offsets)
    word_starts = np.insert(
        splits - np.arange(len(splits)), splits_before, text_offsets - splits_before
    )
    return to_binary_array(
        data[~split_mask[:-1]], word_starts
    ), splits_before + np.arange(len(text_offsets))


def _surfaces(model: PieceModel) -> list[bytes]:
    def decode_piece(text: str, piece_type: int) -> bytes:
        if piece_type == PieceType.BYTE:
            return bytes.fromhex(text[3:5])
        special_surfaces = {
            PieceType.CONTROL: "",
            PieceType.UNKNOWN: model.unknown_surface,
        }
        return special_surfaces.get(
            piece_type, text.replace(SPACE_MARKER, " ")
        ).encode()

    return [decode_piece(piece.text, piece.kind) for piece in model.pieces]
