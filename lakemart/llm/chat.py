r"""Chat formatting: conversations to training text through a declarative template.

A template lists the roles, the text around each role's turns, which roles are trained on,
and which role may follow which. The transitions form a finite-state machine whose state is
the role of the last turn; a conversation is valid if every turn is an allowed step and the
last one may end it.

Control strings start with ``<|``. Where a turn's own text holds ``<|`` (or ``<\|``,
``<\\|``, ...), one backslash is added after the ``<``, so no text can open or close a turn,
other text stays as it is, and removing one backslash restores it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The state before the first turn.
START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written. Every turn is ``open`` + role + line feed + text + ``close``;
    ``open`` and ``close`` start with ``<|``, which no escaped text contains."""

    open: str = "<|im_start|>"
    close: str = "<|im_end|>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    #: For each state, the roles that may speak next.
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    #: States in which a conversation may end.
    ends: frozenset[str] = frozenset({"user", "assistant"})

    def __post_init__(self):
        if not self.open.startswith("<|") or not self.close.startswith("<|"):
            raise ValueError("a template's control strings must start with <|")


DEFAULT = ChatTemplate()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``segments`` (array of ``text`` and ``loss``, in
    order), ``formatted`` (the segments' texts joined), and ``valid``.

    Turns are taken by turn number; rows without one come first, and rows that share one
    are ordered by role, then text, so repeated rows are repeated turns. A null role or text
    counts as empty, and an unknown role makes the conversation invalid; invalid
    conversations are formatted like others, for the caller to filter. Rows with a null
    conversation id form one conversation. Other columns are left out.

    A conversation becomes one training text and so must fit in a row.
    """
    spoken = turns.select(
        F.col(conversation).alias("_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        ).alias("_turn"),
    )
    chats = spoken.groupBy("_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))

    steps = F.lit([f"{state}\n{role}" for state, after in template.follows.items() for role in after])
    roles = F.transform("_turns", lambda t: t["role"])
    before = F.concat(F.array(F.lit(START)), F.slice(roles, F.lit(1), F.size(roles) - 1))
    taken = F.zip_with(before, roles, lambda state, role: F.concat(state, F.lit("\n"), role))
    valid = F.forall(taken, lambda s: F.array_contains(steps, s)) & F.element_at(roles, -1).isin(*template.ends)

    def segments(t: Column) -> Column:
        # A line feed would end the role early, so a role's own are written as an escaped control string.
        name = F.replace(escape(t["role"]), F.lit("\n"), F.lit("<|n|>"))
        return F.array(
            F.struct(F.concat(F.lit(template.open), name, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.trained).alias("loss")),
            F.struct(F.lit(template.close).alias("text"), F.lit(False).alias("loss")),
        )

    return chats.select(
        F.col("_id").alias(conversation),
        F.flatten(F.transform("_turns", segments)).alias("segments"),
        valid.alias("valid"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: str | Column, template: ChatTemplate = DEFAULT) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``: undoes the formatting."""
    parts = F.split(formatted, r"\Q" + template.open + r"\E")

    def turn(part: Column) -> Column:
        name = F.substring_index(part, "\n", 1)
        rest = F.substr(part, F.length(name) + 2)
        return F.struct(
            unescape(F.replace(name, F.lit("<|n|>"), F.lit("\n"))).alias("role"),
            unescape(F.substring_index(rest, template.close, 1)).alias("text"),
        )

    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def trained_text(segments: str | Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame, template: ChatTemplate = DEFAULT) -> DataFrame:
    """Per conversation, sizes and hashes of what its formatted text holds, read back from that
    text: for comparing two formatted corpora without their texts."""
    chats = format_chats(turns, template)
    spoken = F.transform(read_turns("formatted", template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.withColumns({"_spoken": spoken, "_trained": trained_text("segments")}).select(
        "conv_id",
        F.size("_spoken").cast("long").alias("n_turns"),
        F.sha2(F.array_join("_spoken", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("_trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("_trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
