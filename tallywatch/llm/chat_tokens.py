"""Convert the character-level loss spans of rendered conversations to token-level loss masks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.arrays import SLICE_BYTES, byte_lengths, slice_bounds
from tallywatch.llm.pieces import CodecRunner, PieceCodec
from tallywatch.llm.rows import with_struct_fields

_OUTPUT_FIELDS = ["token_ids", "loss_mask"]


def with_token_masks(rendered_df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add ``token_ids`` and a per-token ``loss_mask`` to the output of ``render_perspectives``.

    A token contributes to the loss if its last character falls in one of the ``loss_spans``. Token
    offsets are computed from character counts, so a tokenizer whose normalisation changes the text
    length raises an error.
    """
    token_lengths = np.array(
        [sum(byte >> 6 != 0b10 for byte in surface) for surface in codec.surfaces]
    )

    def build_loss_mask(
        token_ids: pa.ListScalar, spans: pa.ListScalar, text: pa.StringScalar
    ) -> np.ndarray:
        token_ends = (
            np.cumsum(token_lengths[token_ids.values.to_numpy()]) - codec.adds_marker
        )
        if token_ends[-1] != len(text.as_py()):
            raise ValueError("the tokenizer changes the length of the text")
        span_bounds = [
            bound for span in spans.as_py() for bound in (span["start"], span["stop"])
        ]
        return np.searchsorted(span_bounds, token_ends) % 2 == 1

    @F.arrow_udf("token_ids array<int>, loss_mask array<boolean>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = CodecRunner(codec)
        for texts, spans in batches:
            for start, stop in slice_bounds(byte_lengths(texts), SLICE_BYTES):
                token_ids, _ = tokenizer.encode(texts[start:stop])
                masks = list(
                    map(
                        build_loss_mask, token_ids, spans[start:stop], texts[start:stop]
                    )
                )
                yield pa.StructArray.from_arrays(
                    [token_ids, pa.array(masks)], _OUTPUT_FIELDS
                )

    return with_struct_fields(rendered_df, encode("text", "loss_spans"), _OUTPUT_FIELDS)
