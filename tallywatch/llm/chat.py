"""Render each conversation once from the perspective of each participant.

In each rendering, one speaker is the assistant, whose messages are the training targets. The others
are named users, whose messages are context. This yields one training example per participant.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.rows import uniform, sanitize_text
from tallywatch.operators.joins import lookup_join
from tallywatch.session import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, the role, a newline, the text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_roles: Sequence[str] = ("system",)
    """Roles that give instructions and are not participants."""

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so the text cannot inject a message."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) once per participant.

    Each output row has the ``conv_id``, the ``perspective`` (the role rendered as the assistant),
    the rendered ``text``, ``n_messages`` and the loss mask. ``loss_spans`` lists the ``start`` and
    ``stop`` of each assistant message's text and end marker as zero-based code point offsets, and
    ``loss_chars`` is the total length of those spans.

    Long conversations are chunked to bound task memory. A conversation is split into several rows
    if its turn numbers cross a multiple of ``part_turns``, or if more than ``part_turns`` messages
    fall between two such multiples. Concatenating the chunks in order of ``first_turn`` (nulls
    last) and ``tie_part`` gives the full text.

    Messages are ordered by turn (nulls last) with deterministic tie-breaking, and duplicate rows
    are dropped. A null role becomes the speaker ``unknown``, null text is treated as empty, and rows
    with a null ``conv_id`` form one conversation. A conversation without participants is rendered
    once, with a null perspective and no loss spans. Other columns are ignored.
    """
    messages_df = _chunk_turns(turns, part_turns)
    chunks_df = messages_df.groupBy("part").agg(
        F.sort_array(F.collect_set("message")).alias("messages")
    )
    perspectives_df = chunks_df.join(
        _collect_participants(messages_df, template), "part"
    ).select("part", "messages", F.explode_outer("cast").alias("perspective"))
    rendered = F.transform(
        "messages", lambda msg: _render_message(msg, F.col("perspective"), template)
    )
    rendered_df = perspectives_df.withColumn("rendered", rendered).withColumn(
        "spans", _loss_spans("rendered")
    )
    lines = F.transform(
        "rendered", lambda msg: F.concat(msg["head"], msg["body"], F.lit("\n"))
    )
    loss_chars = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return rendered_df.select(
        "part.dialogue.conv_id",
        "perspective",
        F.col("messages")[0]["turn"].alias("first_turn"),
        "part.tie_part",
        F.array_join(lines, "").alias("text"),
        F.size("messages").alias("n_messages"),
        F.col("spans").alias("loss_spans"),
        loss_chars.alias("loss_chars"),
    )


def _chunk_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Build a sortable ``message`` struct for each turn and assign it to a bounded chunk, ``part``."""
    turn = F.col("turn").cast("long")
    speaker = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_SPEAKER))
    messages_df = turns.select(
        F.struct(
            F.struct("conv_id").alias("dialogue"),
            F.floor(turn / part_turns).alias("number"),
        ).alias("stretch"),
        F.struct(
            turn.isNull().alias("unnumbered"),
            turn.alias("turn"),
            uniform(speaker, sanitize_text()).alias("lot"),
            speaker.alias("speaker"),
            sanitize_text().alias("text"),
        ).alias("message"),
    )
    oversized_df = materialize(
        messages_df.groupBy("stretch").count().filter(F.col("count") > part_turns)
    )
    tie_part = F.floor(F.col("message.lot") * F.ceil(F.col("count") / part_turns))
    chunk_key = F.struct(
        "stretch.dialogue",
        "stretch.number",
        F.when(F.col("count").isNotNull(), F.col("message.turn")).alias("turn"),
        F.coalesce(tie_part, F.lit(0)).alias("tie_part"),
    )
    return messages_df.join(oversized_df, "stretch", "left").select(
        chunk_key.alias("part"), "message"
    )


def _collect_participants(messages_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each chunk with its conversation's participants (``cast``), without shuffling any text."""
    speakers_df = messages_df.select(
        "part", "part.dialogue", "message.speaker"
    ).distinct()
    participant = F.when(
        ~F.col("speaker").isin(list(template.system_roles)), F.col("speaker")
    )
    participants_df = speakers_df.groupBy("dialogue").agg(
        F.collect_set(participant).alias("cast")
    )
    chunks_df = speakers_df.select("part", "dialogue").distinct()
    return lookup_join(chunks_df, participants_df, ["dialogue"]).select("part", "cast")


def _render_message(
    message: Column, perspective: Column, template: ChatTemplate
) -> Column:
    speaker = message["speaker"]
    is_assistant = speaker.eqNullSafe(perspective)
    name = template.defused(F.regexp_replace(speaker, r"\s+", "_"))
    role = (
        F.when(is_assistant, "assistant")
        .when(speaker.isin(list(template.system_roles)), "system")
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.struct(
        F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
        F.concat(template.defused(message["text"]), F.lit(template.end)).alias("body"),
        is_assistant.alias("learned"),
    )


def _loss_spans(rendered_col: str) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(message["head"])
        stop = start + F.length(message["body"])
        span = F.struct(start.alias("start"), stop.alias("stop"))
        spans = F.when(message["learned"], F.array_append(acc["spans"], span))
        return F.struct(
            (stop + 1).alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    initial_value = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(rendered_col, initial_value, accumulate_spans)["spans"]
