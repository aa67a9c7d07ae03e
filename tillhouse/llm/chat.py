"""Reconstruct chat transcripts for training from a chat service's event logs.

An event has `conv_id`, `turn`, `message_id`, `seq`, `kind`, `role` and `text`. The first three
identify a message, and its events are applied in `seq` order:

| `kind`       | Effect on the message                                 |
| ------------ | ----------------------------------------------------- |
| `message`    | Creates it with this text                             |
| `delta`      | Appends streamed text                                 |
| `edit`       | Replaces its text                                     |
| `regenerate` | Discards the current attempt and restarts with `text` |
| `delete`     | Deletes it, unless a later event recreates it         |

The log is shuffled once, and only built-in Spark functions are used.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tillhouse.folders import materialize
from tillhouse.llm.corpus import let, null_to_empty
from tillhouse.operators.skew import join_skewed_lookup

_EVENT_COLUMNS = ["turn", "message_id", "seq", "kind", "role", "text"]
_RESET_EVENT_KINDS = ["message", "edit", "regenerate", "delete"]


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as `start`, role, `body`, text, `end` and a line feed.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of any marker. User or model content thus never contains a marker, and `unescape` is lossless.
    """

    start: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self):
        markers = astuple(self)
        suffixes = "".join(marker[1:] for marker in markers)
        if any(
            len(marker) < 2 or "\\" in marker or marker[0] in suffixes
            for marker in markers
        ):
            raise ValueError(
                "a marker needs a first character that occurs nowhere else in markers"
            )

    def escape(self, text: Column) -> Column:
        marker_patterns = [
            f"(?<={re.escape(m[0])})(?={re.escape(m[1:])})" for m in astuple(self)
        ]
        return regexp_replace(text, "|".join([r"(?=\\)", *marker_patterns]), r"\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a transcript into an array with the `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            content = substring_index(turn, self.end, 1)
            role, text = (
                self.unescape(substring_index(content, self.body, n)) for n in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        segments = split(formatted, re.escape(self.start))
        return transform(F.filter(segments, lambda _, i: i > 0), parse_turn)

    def loss_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Concatenate and unescape the text spans selected by the loss mask."""
        spans = transform(
            loss_mask, lambda s: formatted.substr(s.start + 1, s.end - s.start)
        )
        return self.unescape(concat_ws("", spans))


def messages_to_events(messages_df: DataFrame) -> DataFrame:
    """Convert each complete message (`conv_id`, `turn`, `role`, `text`) to a `message` event."""
    # The ID is only used for uniqueness, not ordering, so it need not be stable across retries.
    return messages_df.select(
        "conv_id",
        "turn",
        monotonically_increasing_id().alias("message_id"),
        lit(0).alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    section_turns: int = 256,
) -> DataFrame:
    """Build transcripts: `conv_id`, `section`, `n_sections`, `n_turns`, `formatted`, `loss_mask`.

    Conversations are split by turn number into sections of `section_turns` turns, one row each.
    Sections are built in parallel and form the full transcript when concatenated in order. The loss
    mask has one span of code points (zero-based, end-exclusive) per `target_role` message.

    Null roles and texts are treated as empty, a null turn or `seq` sorts last, and events with a
    null `conv_id` form one conversation. Messages with the same turn are all kept, ordered by role
    and text. Redelivered events are deduplicated, and unknown event kinds are ignored. A section
    whose messages were all deleted is empty.
    """
    section = floor(col("turn") / section_turns).alias("section")
    log_df = events_df.filter(col("kind").isin("delta", *_RESET_EVENT_KINDS)).select(
        struct("conv_id").alias("chat"), section, *_EVENT_COLUMNS
    )
    messages_df = _resolve_final_messages(log_df.repartition("chat", "section"))
    sections_df = _render_sections(messages_df, template, target_role)

    section_counts_df = (
        log_df.select("chat", "section").distinct().groupBy("chat").count()
    )
    long_chats_df = materialize(section_counts_df.filter(col("count") > 1))
    return join_skewed_lookup(
        sections_df, long_chats_df, ["chat"], "section", "left"
    ).select(
        "chat.conv_id",
        "section",
        coalesce("count", lit(1)).alias("n_sections"),
        "n_turns",
        "formatted",
        "loss_mask",
    )


def compute_transcript_digests(
    transcripts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit checksums for each conversation by parsing the output of `format_chats`.

    `turns_sha256` covers the role and text of every turn, each followed by a line feed, and
    `loss_sha256` covers the text selected by the loss mask. SHA-256 needs its whole input in one
    task, so a long conversation's sections are shuffled together. Others are hashed map-side.
    """
    formatted = col("formatted")
    lines = transform(
        template.turns(formatted), lambda turn: array(turn.role, turn.text)
    )
    parsed_df = transcripts_df.select(
        "*",
        concat_ws("\n", flatten(lines), lit("")).alias("turns"),
        template.loss_text(formatted, col("loss_mask")).alias("loss"),
    )
    single_section = col("n_sections") == 1

    def compute_digest(column: str) -> Column:
        segment = when(
            ~single_section, struct(col("section").isNull(), "section", column)
        )
        joined = concat_ws("", sort_array(collect_list(segment))[column])
        return coalesce(
            F.max(when(single_section, sha2(column, 256))), sha2(joined, 256)
        )

    return parsed_df.groupBy("conv_id").agg(
        F.sum(regexp_count(formatted, lit(re.escape(template.start)))).alias("n_turns"),
        compute_digest("turns").alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        compute_digest("loss").alias("loss_sha256"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )


def _resolve_final_messages(events_df: DataFrame) -> DataFrame:
    """Replay each message's events to get its final `role` and `text`. Deleted text is null."""
    kind = col("kind")
    event = struct(col("seq").isNull(), "seq", kind == "delta", kind, "role", "text")

    def replay_events(events: Column) -> Column:
        reset_indices = transform(events, lambda e, i: when(e.kind != "delta", i))
        current = F.slice(
            events, zeroifnull(array_max(reset_indices)) + 1, size(events)
        )
        text = let(
            current, lambda arr: when(arr[0].kind != "delete", concat_ws("", arr.text))
        )
        role = try_element_at(array_compact(events.role), lit(-1))
        return struct(null_to_empty(role).alias("role"), text.alias("text"))

    return (
        events_df.groupBy("chat", "section", "turn", "message_id")
        .agg(let(sort_array(collect_set(event)), replay_events).alias("message"))
        .select("chat", "section", "turn", "message.*")
    )


def _render_sections(
    messages_df: DataFrame, template: ChatTemplate, target_role: str
) -> DataFrame:
    prefix = concat(
        lit(template.start), template.escape(col("role")), lit(template.body)
    )
    suffix = template.end + "\n"
    window = Window.partitionBy("chat", "section").orderBy("turn", "role", "text")
    turn_end = F.sum(length("rendered")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        messages_df.withColumn("body", template.escape(col("text")))
        .withColumn("rendered", concat(prefix, "body", lit(suffix)))
        .withColumn("end", (turn_end - len(suffix)).cast("int"))
        .withColumn("start", col("end") - length("body"))
    )
    turns = sort_array(collect_list(struct("end", "rendered")))["rendered"]
    is_target = (col("role") == target_role) & col("text").isNotNull()
    return offsets_df.groupBy("chat", "section").agg(
        count("text").alias("n_turns"),
        concat_ws("", turns).alias("formatted"),
        sort_array(collect_list(when(is_target, struct("start", "end")))).alias(
            "loss_mask"
        ),
    )
