"""Tests for chat perspective rotation, using synthetic conversations."""

from collections import defaultdict
from itertools import compress

from tallywatch.llm import queries
from tallywatch.llm.chat import ChatTemplate, render_perspectives
from tallywatch.llm.chat_tokens import with_token_masks
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.support import rows

SHORT_TEMPLATE = ChatTemplate(start="<[", end="]>")


def render(spark, turns, **options):
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    return render_perspectives(
        with_conflicting_columns(turns_df), SHORT_TEMPLATE, **options
    )


def collect_perspectives(result):
    """Map each (conversation, perspective) to its full text and the text of its loss spans."""
    perspectives = defaultdict(lambda: ("", []))
    ordered = result.orderBy(result.first_turn.asc_nulls_last(), "tie_part")
    for *key, text, spans in rows(
        ordered, "conv_id", "perspective", "text", "loss_spans"
    ):
        prefix, loss_texts = perspectives[tuple(key)]
        perspectives[tuple(key)] = prefix + text, loss_texts + [
            text[s["start"] : s["stop"]] for s in spans
        ]
    return dict(perspectives)


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "Be kind"),
        ("ann", "Hi 🙂"),
        ("bo b", "Hey"),
        ("cy", "Yo"),
        ("ann", "Bye"),
    ]
    actual = collect_perspectives(
        render(
            spark, [(7, turn, *message) for turn, message in enumerate(messages)][::-1]
        )
    )
    assert actual[7, "ann"] == (
        "<[system\nBe kind]>\n<[assistant\nHi 🙂]>\n<[user name=bo_b\nHey]>\n"
        "<[user name=cy\nYo]>\n<[assistant\nBye]>\n",
        ["Hi 🙂]>", "Bye]>"],
    )
    assert (actual[7, "bo b"][1], actual[7, "cy"][1], len(actual)) == (
        ["Hey]>"],
        ["Yo]>"],
        3,
    )


def test_loss_mask_selects_assistant_tokens(spark):
    codec = queries.load_default_codec()
    turns = [
        (1, 0, "ann", "𒀀 first ▁"),
        (1, 1, "bo", " second\nline"),
        (1, 2, "ann", "third"),
    ]
    encoded = with_token_masks(render(spark, turns), codec)
    loss_texts = {
        speaker: b"".join(
            codec.surfaces[token_id] for token_id in compress(ids, mask)
        ).decode()
        for speaker, ids, mask in rows(encoded, "perspective", "token_ids", "loss_mask")
    }
    assert loss_texts == {"ann": "𒀀 first  ]>third]>", "bo": " second\nline]>"}


def test_handles_nulls_duplicates_and_injected_markers(spark):
    turns = [
        (None, None, "a", "last"),
        (None, 0, None, None),
        *[(None, 1, "a", "x]><[y")] * 2,
    ]
    actual = collect_perspectives(
        render(spark, [*turns, (1, 0, "system", "alone"), (2, 0, "a", LONG_TEXT)])
    )
    assert actual[None, "a"] == (
        "<[user name=unknown\n]>\n<[assistant\nx] >< [y]>\n<[assistant\nlast]>\n",
        ["x] >< [y]>", "last]>"],
    )
    assert actual[1, None] == ("<[system\nalone]>\n", [])
    assert actual[2, "a"][1] == [f"{LONG_TEXT}]>"]
    assert collect_perspectives(render(spark, [])) == {}


def test_long_conversation_with_tied_turns_splits_losslessly_into_small_parts(spark):
    turn_numbers = [*range(-5, 100), *[40] * 200, *[None] * 100]
    turns = [
        (1, turn, "ab"[index % 2], f"m{index}")
        for index, turn in enumerate(turn_numbers)
    ]
    parts_df = render(spark, [*turns, (1, 500, "late", "hello")], part_turns=16)
    assert max(rows(parts_df, "n_messages")) < (40,)
    assert collect_perspectives(parts_df) == collect_perspectives(
        render(spark, [(1, 500, "late", "hello"), *turns[::-1]])
    )


def test_query_loss_spans_cover_each_sample_message_exactly_once(spark, sample_export):
    expected = defaultdict(list)
    turns = queries.read_corpus(spark, sample_export, "conversations").filter(
        "role != 'system'"
    )
    for conv_id, _, role, text in sorted(
        rows(turns, "conv_id", "turn", "role", "text")
    ):
        expected[conv_id, role].append(f"{text}<|im_end|>")
    actual = collect_perspectives(queries.chat_perspectives(spark, sample_export))
    assert {key: loss_texts for key, (_, loss_texts) in actual.items()} == expected
