"""Test encoding parity with the SentencePiece library and lossless round trips."""

import json
import random
import struct
from dataclasses import replace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallywatch.llm import queries
from tallywatch.llm.piece_model import PieceType, parse_model
from tallywatch.llm.pieces import CodecRunner, PieceCodec, decode_ids, encode_texts
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    documents_from_texts,
    with_conflicting_columns,
)
from tests.support import rows

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "\n",
    "\t",
    "\x00",
    "a",
    "ab",
    "the",
    "é",
    "Á",
    "語",
    "🙂",
    "▁",
]
FRAGMENTS += ["<s>", "</s>", "<unk>", "<0x41>", "12"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def make_synthetic_unigram_model(collapses_spaces, add_dummy_prefix=True):
    """Serialize a small unigram model with synthetic scores, one protobuf field at a time."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, piece_type, score=0.0):
        score_and_type = b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    rng = random.Random(5)
    normal_pieces = "▁ a b t h e s < > ▁a ab ba aba ▁ab th he the ▁the é".split()
    pieces = [
        encode_piece("<unk>", PieceType.UNKNOWN),
        encode_piece("<s>", PieceType.CONTROL),
    ]
    pieces += [encode_piece(f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256)]
    pieces += [
        encode_piece(text, PieceType.NORMAL, -rng.uniform(1, 9))
        for text in normal_pieces
    ]
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    normalizer = encode_field(
        3, bytes([0x18, add_dummy_prefix, 0x20, collapses_spaces])
    )
    return b"".join(pieces) + byte_fallback + normalizer


@pytest.fixture(scope="module")
def codec():
    return queries.load_default_codec()


@pytest.fixture(
    scope="module", params=["bpe", "unigram", "collapsing unigram", "bare unigram"]
)
def coders(request, codec):
    if request.param != "bpe":
        options = "collapsing" in request.param, "bare" not in request.param
        codec = PieceCodec.from_bytes(make_synthetic_unigram_model(*options))
    return CodecRunner(codec), SentencePieceProcessor(model_proto=codec.serialized)


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(coders, texts):
    runner, reference = coders
    ids, parity = runner.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference.encode(texts) and parity.all()
    assert runner.decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


@pytest.mark.parametrize("collapses_spaces", [False, True])
def test_character_map_normalization_matches_sentencepiece(collapses_spaces):
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    serialized = normalizer_proto + make_synthetic_unigram_model(collapses_spaces)
    rng = random.Random(7)
    fragments = [
        " ",
        "\t",
        "\u3000",
        "\u200b",
        "\x01",
        "ab",
        "ＴＨＥ",
        "ﬁ",
        "É",
        "e\u0301",
        "①",
        "語",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2000)]
    ids, parity = CodecRunner(PieceCodec.from_bytes(serialized)).encode(pa.array(texts))
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert [
        text for text, a, b in zip(texts, ids.to_pylist(), expected) if a != b
    ] == []
    assert parity.all()


def test_parity_fails_when_tokenizer_differs_from_model():
    base, collapsing = (
        PieceCodec.from_bytes(make_synthetic_unigram_model(flag))
        for flag in (False, True)
    )
    runner = CodecRunner(
        PieceCodec(**vars(base) | {"tokenizer_json": collapsing.tokenizer_json})
    )
    assert runner.encode(pa.array(["a b", "a   b"]))[1].tolist() == [True, False]


def test_distinct_words_are_batched_for_both_tokenizers(codec):
    words = [f"wörd{i}." for i in range(20_000)]
    texts = [" ".join(words), "", "  wörd1.   a▁b ", "x  \n y 語 "]
    runner = CodecRunner(codec)
    expected = runner._original.encode(texts)
    runner._tokenizer, runner._original = Mock(wraps=runner._tokenizer), Mock(
        wraps=runner._original
    )
    ids, parity = runner.encode(pa.array(texts))
    assert ids.to_pylist() == expected and parity.all()
    for encode_spy in (runner._tokenizer.encode_batch_fast, runner._original.encode):
        inputs = [text for call in encode_spy.call_args_list for text in call.args[0]]
        assert set(" ".join(inputs).split()) >= set(words)
        assert len(inputs) < len(words) / 50


def test_parity_fails_only_for_texts_containing_mismatched_word(codec):
    # Simulate a corrupted tokenizer by removing the merges that produce one piece.
    corrupted = json.loads(codec.tokenizer_json)
    merges = corrupted["model"]["merges"]
    merges[:] = [pair for pair in merges if "".join(pair) != "▁the"]
    runner = CodecRunner(replace(codec, tokenizer_json=json.dumps(corrupted)))
    assert runner.encode(pa.array(["a cat", "the cat", "a dog"]))[1].tolist() == [
        True,
        False,
        True,
    ]


def test_edge_case_rows_round_trip(spark, codec):
    input_rows = [
        (1, None),
        (2, ""),
        (None, " <s>\n🙂 "),
        (3, "a"),
        (3, "a"),
        (4, LONG_TEXT),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, input_rows)), codec
    )
    decoded_df = decode_ids(encoded_df.drop("text"), codec)
    expected = [(doc_id, text or "", True, True) for doc_id, text in input_rows]
    assert rows(decoded_df, "doc_id", "text", "parity", "round_trip") == expected
    assert (
        rows(decode_ids(encode_texts(documents_from_texts(spark, []), codec), codec))
        == []
    )


def test_decode_skips_invalid_ids_and_replaces_invalid_utf8(spark, codec):
    word_id = codec.surfaces.index(b" the")
    bad_byte_id = codec.surfaces.index(b"\xff")
    input_rows = [
        (None,),
        ([1, word_id, None, -1, 10**6, word_id, 2],),
        ([word_id, bad_byte_id],),
    ]
    decoded_df = decode_ids(
        spark.createDataFrame(input_rows, "token_ids array<int>"), codec
    )
    assert rows(decoded_df, "text") == [("",), ("the the",), ("the�",)]


def test_rejects_invalid_model_file():
    with pytest.raises(ValueError):
        parse_model(b"\xff" * 20)


def test_query_token_ids_match_sentencepiece(spark, sample_export, codec):
    reference = SentencePieceProcessor(model_proto=codec.serialized)
    docs = rows(queries.read_corpus(spark, sample_export), "doc_id", "text")
    actual = rows(
        queries.sentencepiece_ids(spark, sample_export), "doc_id", "token_ids"
    )
    assert dict(actual) == {doc_id: reference.encode(text) for doc_id, text in docs}
