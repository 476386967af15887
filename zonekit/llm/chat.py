"""Chat formatting: conversations as text segments with loss flags, by a template.

A template says how a turn begins and ends, which roles' texts are learnt from,
and which role may follow which.  A conversation becomes three segments per turn:
the opening with the role, the text, and the closing; only the texts of learnt
roles carry the loss.

The template's control strings all begin with ``<|``.  In a text, a ``<`` before a
``|`` gets a backslash after it (and one more if it has some already), so no text
can open or close a turn, and taking one backslash away gives the text back.

Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class Template:
    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    #: Roles that may follow a role; those that may begin stand under "".
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


CHAT = Template()


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _in_order(roles: Column, template: Template) -> Column:
    """Run the roles through the template's state machine; a NULL state is a dead end."""
    pairs = [F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after]
    step = lambda state, role: F.when(F.array_contains(F.array(*pairs), F.concat(state, F.lit(">"), role)), role)
    return F.aggregate(roles, F.lit(START), step).isNotNull()


def format_chats(
    turns: DataFrame, template: Template = CHAT, id_col: str = "conv_id", turn_col: str = "turn"
) -> DataFrame:
    """``(id_col, in_order, segments)`` per conversation of ``turns(id, turn, role, text)``.

    ``segments`` are ``(text, loss)``; joined, their texts are the formatted
    conversation.  Turns are ordered by number, then by role and text; a turn
    without number comes first.  A NULL role or text is an empty one.  ``in_order``
    tells whether the template allows the order of roles; such conversations are
    formatted all the same.  A conversation is one row, so it must fit in a task.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), blank("role"), blank("text"))))
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(ordered.alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.transform(
        "turns",
        lambda t: F.array(
            segment(F.concat(F.lit(template.opening), escaped(t["role"]), F.lit(template.after_role)), F.lit(False)),
            segment(escaped(t["text"]), t["role"].isin(*template.learnt)),
            segment(F.lit(template.closing), F.lit(False)),
        ),
    )
    return chats.select(
        F.col("id").alias(id_col), _in_order(F.col("turns.role"), template).alias("in_order"), F.flatten(segments).alias("segments")
    )


def read_turns(segments: str | Column, template: Template = CHAT) -> Column:
    """The ``(role, text)`` of each turn, read back from a formatted conversation."""
    segments = F.col(segments) if isinstance(segments, str) else segments
    before, after = len(template.opening), len(template.after_role)
    role = lambda text: F.substring(text, F.lit(before + 1), F.length(text) - before - after)
    return F.transform(
        F.filter(segments, lambda s, k: k % 3 == 0),
        lambda s, k: F.struct(
            unescaped(role(s["text"])).alias("role"), unescaped(F.get(segments, 3 * k + 1)["text"]).alias("text")
        ),
    )


def chat_digests(chats: DataFrame, id_col: str = "conv_id", template: Template = CHAT) -> DataFrame:
    """Sizes and SHA-256 digests of what formatted conversations hold, to compare them
    with their sources: all turns, and all text under the loss flags."""
    turns = F.array_join(F.transform(read_turns("segments", template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    digest = lambda c: F.sha2(F.encode(c, "UTF-8"), 256)
    return chats.select(id_col, "in_order", "segments", turns.alias("turns"), learnt.alias("learnt")).select(
        id_col,
        (F.size("segments") / 3).cast("long").alias("n_turns"),
        digest("turns").alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        digest("learnt").alias("loss_sha256"),
        F.length(F.array_join("segments.text", "")).cast("long").alias("formatted_chars"),
        "in_order",
    )
