"""Parse a SentencePiece model file and convert it to a Hugging Face ``tokenizers`` pipeline."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "\u2581"


class PieceType(IntEnum):
    """Piece types, with values matching the SentencePiece protobuf enum."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Algorithm(IntEnum):
    """Supported model types, with values matching the SentencePiece protobuf enum."""

    UNIGRAM = 1
    BPE = 2


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings parsed from a model file."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_marker: bool
    collapses_spaces: bool

    @property
    def splits_at_spaces(self) -> bool:
        """Whether encoding each word separately gives the same pieces as encoding the full text."""
        return self.adds_marker and all(
            SPACE_MARKER not in p.text.lstrip(SPACE_MARKER) for p in self.pieces
        )

    @property
    def joins_words(self) -> bool:
        """Whether words joined by single spaces encode to the same pieces, one marker per word.

        A character map can insert or delete spaces, and a unigram model breaks ties using a rounded
        cumulative score that depends on the preceding words.
        """
        has_marker = any(
            p.text == SPACE_MARKER and p.kind == PieceType.NORMAL for p in self.pieces
        )
        is_plain_bpe = self.algorithm == Algorithm.BPE and not self.character_map
        return self.splits_at_spaces and has_marker and is_plain_bpe

    @property
    def unknown_id(self) -> int:
        """The id of the unknown token, used for out-of-vocabulary input."""
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)


def parse_model(serialized: bytes) -> PieceModel:
    """Parse a ``ModelProto`` message, using the field numbers and defaults from its schema."""
    model = _parse_proto_fields(serialized)
    trainer = _parse_proto_fields(b"".join(model[2]))
    normalizer = _parse_proto_fields(b"".join(model[3]))
    if _last_field_value(trainer, 24, False) or not _last_field_value(
        normalizer, 5, True
    ):
        raise ValueError(
            "only models that put a space marker before each word are supported"
        )
    pieces = [
        Piece(
            _last_field_value(fields, 1, b"").decode(),
            _last_field_value(fields, 2, 0.0),
            _last_field_value(fields, 3, PieceType.NORMAL),
        )
        for fields in map(_parse_proto_fields, model[1])
    ]
    return PieceModel(
        pieces=pieces,
        algorithm=Algorithm(_last_field_value(trainer, 3, Algorithm.UNIGRAM)),
        byte_fallback=bool(_last_field_value(trainer, 35, False)),
        unknown_surface=_last_field_value(trainer, 44, " \u2047 ".encode()).decode(),
        character_map=_last_field_value(normalizer, 2, b""),
        adds_marker=bool(_last_field_value(normalizer, 3, True)),
        collapses_spaces=bool(_last_field_value(normalizer, 4, True)),
    )


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the model's normalizer, space marker, scores and byte fallback."""
    tokenizer = (
        _build_unigram_tokenizer(model)
        if model.algorithm == Algorithm.UNIGRAM
        else _build_bpe_tokenizer(model)
    )
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.collapses_spaces:
        steps.append(normalizers.Replace(Regex(r"\A +|(?<= ) +"), ""))
        steps.append(normalizers.Replace(Regex(rf"[ {SPACE_MARKER}]+\z"), ""))
    if model.adds_marker:
        # Unless spaces are collapsed, a text keeps its marker even if the character map empties it.
        steps.insert(
            len(steps) if model.collapses_spaces else 0, normalizers.Prepend(" ")
        )
    tokenizer.normalizer = normalizers.Sequence(
        [*steps, normalizers.Replace(" ", SPACE_MARKER)]
    )
    return tokenizer


def _build_unigram_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a unigram tokenizer whose special tokens never match literal input text.

    Special tokens are prefixed with a space, which normalized text never contains. Byte tokens must
    keep their names, so the pre-tokenizer splits any literal occurrence of one in the input.
    """
    unprefixed_types = (PieceType.NORMAL, PieceType.USER_DEFINED, PieceType.BYTE)
    scores = [
        (p.text if p.kind in unprefixed_types else f" {p.text}", p.score)
        for p in model.pieces
    ]
    tokenizer = Tokenizer(models.Unigram(scores, model.unknown_id, model.byte_fallback))
    byte_token_pattern = Regex("<(?=0x[0-9A-F]{2}>)")
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        byte_token_pattern, "merged_with_previous"
    )
    return tokenizer


def _build_bpe_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a BPE tokenizer, deriving the merges from the vocabulary.

    Any two pieces that concatenate to another piece form a merge, ranked by that piece's score.
    """
    if any(piece.kind == PieceType.USER_DEFINED for piece in model.pieces):
        raise ValueError("user-defined symbols are supported in unigram models only")
    scores = {p.text: p.score for p in model.pieces if p.kind == PieceType.NORMAL}
    splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    # SentencePiece breaks ties by taking the leftmost merge, which has the longest left piece.
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    backend = models.BPE(
        {piece.text: token_id for token_id, piece in enumerate(model.pieces)},
        merges,
        cache_capacity=0,
        unk_token=model.pieces[model.unknown_id].text,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )
    return Tokenizer(backend)


def _parse_proto_fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into lists of int, float or bytes values keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type == 2:
            length, offset = _read_varint(message, offset)
            value = message[offset : offset + length]
            offset = offset + length
        elif wire_type in (1, 5):
            float_format = struct.Struct("<d" if wire_type == 1 else "<f")
            value = float_format.unpack_from(message, offset)[0]
            offset = offset + float_format.size
        else:
            raise ValueError("this is not a SentencePiece model")
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("this is not a SentencePiece model")


def _last_field_value(fields: defaultdict[int, list], field_number: int, default):
    return fields[field_number][-1] if fields[field_number] else default
