"""Chat formatting: conversations as one training text, with the parts to learn from marked.

A declarative template says how a turn is written and whose text counts in the loss. A finite-state
machine over the roles checks the order of turns. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``start`` role ``separator`` text ``end``.

    Control strings begin with ``<|``. Inside texts, every ``<|`` gets a backslash between its two
    characters, and one that already has backslashes there gets one more, so texts can't imitate
    a control string and read back unchanged. ``follows`` maps each role to the roles it may come
    after; ``""`` is the beginning. A conversation may end after the roles in ``last``.
    """

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("",),
            "user": ("", "system", "assistant"),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def escaped(text: Column) -> Column:
    """``text`` with every possible control string broken up."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _valid_order(turns: Column, template: ChatTemplate) -> Column:
    """Run the state machine: the state is the role seen last, NULL once the order is broken."""

    def step(state: Column, turn: Column) -> Column:
        after = F.when(F.lit(False), F.lit(""))
        for role, before in template.follows.items():
            after = after.when((turn["role"] == role) & state.isin(*before), F.lit(role))
        return after

    return F.aggregate(
        turns, F.lit(""), step, lambda state: F.coalesce(state.isin(*template.last), F.lit(False))
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per conversation: (conv_id, valid, segments, formatted).

    ``segments`` lists the written text in order as (text, loss), where ``loss`` marks the texts of
    the template's learned roles; ``formatted`` is all of it in a row. ``valid`` tells whether the
    roles come in an order that the template allows; conversations in another order are formatted
    all the same. Turns stand by number, equal numbers by role and text, and repeated rows are
    repeated turns. A NULL text or role is empty, and turns with a NULL id form one conversation.
    Role names are written URL-encoded, which leaves plain words as they are. Other columns are
    ignored.
    """
    role = F.coalesce(F.col(role_column), F.lit(""))
    text = F.coalesce(F.col(text_column), F.lit(""))
    turn = F.struct(F.col(turn_column).alias("turn"), role.alias("role"), text.alias("text"))
    chats = turns.groupBy(F.col(id_column).alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def write(turn: Column) -> Column:
        head = F.concat(
            F.lit(template.start), F.url_encode(turn["role"]), F.lit(template.separator)
        )
        return F.array(
            segment(head, F.lit(False)),
            segment(escaped(turn["text"]), turn["role"].isin(*template.learned)),
            segment(F.lit(template.end), F.lit(False)),
        )

    written = chats.select(
        "conv_id",
        _valid_order(F.col("turns"), template).alias("valid"),
        F.flatten(F.transform("turns", write)).alias("segments"),
    )
    return written.withColumn("formatted", F.array_join("segments.text", ""))


def parsed_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns of a formatted conversation, read back as an array of (role, text)."""
    pieces = F.filter(
        F.split(formatted, "\\Q" + template.start + "\\E"), lambda piece: piece != ""
    )

    def read(piece: Column) -> Column:
        cut = F.instr(piece, template.separator)
        body = F.length(piece) - cut - F.lit(len(template.separator) - 1 + len(template.end))
        text = F.substring(piece, cut + F.lit(len(template.separator)), body)
        role = F.url_decode(F.substring(piece, F.lit(1), cut - F.lit(1)))
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    return F.transform(pieces, read)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was written."""
    texts = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(texts, lambda s: unescaped(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and fingerprint what reads back from the result."""
    chats = format_chats(turns).select(
        "conv_id",
        "valid",
        parsed_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )
