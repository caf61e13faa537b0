"""Chat formatting: conversations become text segments, each flagged for training loss.

A template declares the marks and which role may follow which. A state machine whose state is the last
role checks the order of turns. Marks that occur inside a text or role are escaped, and reading the
formatted text back gives the turns unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks must start with ``<|`` and end with ``|>``, since these are what escaping covers."""

    opening: str = "<|{role}|>\n"
    closing: str = "<|end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


def escaped(text: str) -> str:
    """Puts one more backslash into every ``<|`` and ``|>``, however many are inside already."""
    return re.sub(r"\|(\\*)>", r"|\1\\>", re.sub(r"<(\\*)\|", r"<\1\\|", text))


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", re.sub(r"\|(\\*)\\>", r"|\1>", text))


def first_misplaced(roles: list[str], template: Template) -> int | None:
    """Index of the first turn whose role may not follow the one before; None if all may."""
    state = None
    for i, role in enumerate(roles):
        if role not in template.follows.get(state, ()):
            return i
        state = role
    return None


def segments(turns: list[tuple[str, str]], template: Template) -> list[tuple[str, bool]]:
    """(text, loss) of each segment; only texts of trained roles carry loss, marks never do."""
    found = []
    for role, text in turns:
        found += [
            (template.opening.format(role=escaped(role)), False),
            (escaped(text), role in template.trained),
            (template.closing, False),
        ]
    return found


def read_turns(formatted: str, template: Template) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    before, after = map(re.escape, template.opening.split("{role}"))
    turn = re.compile(f"{before}(.*?){after}(.*?){re.escape(template.closing)}", re.DOTALL)
    return [(unescaped(role), unescaped(text)) for role, text in turn.findall(formatted)]


def formatted_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """conv_id, ``segments`` (array of text and loss) and ``misplaced`` of every conversation.

    Rows come in the order of ``turn``, then role and text; null turns come last, null roles and
    texts count as empty. Conversations with turns out of order are formatted too, and ``misplaced``
    says where the first such turn is. Other columns are not read. One conversation is one text, so
    its turns meet in one task.
    """

    @F.pandas_udf("segments array<struct<text: string, loss: boolean>>, misplaced int")
    def write(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        turns = [list(zip(r, t)) for r, t in zip(roles, texts)]
        return pd.DataFrame(
            {
                "segments": [[{"text": s, "loss": loss} for s, loss in segments(t, template)] for t in turns],
                "misplaced": pd.array([first_misplaced(list(r), template) for r in roles], "Int32"),
            }
        )

    turn = F.struct(F.isnull("turn"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    done = grouped.select("conv_id", write("turns.role", "turns.text").alias("done"))
    return done.select("conv_id", "done.segments", "done.misplaced")


def read_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """conv_id, ``formatted``, ``turns`` read back from it, and ``trained``: the text under loss."""

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def read(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"role": r, "text": t} for r, t in read_turns(text, template)] for text in texts])

    @F.pandas_udf("string")
    def plain(parts: pd.Series) -> pd.Series:
        return pd.Series(["".join(map(unescaped, p)) for p in parts])

    return formatted.select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), F.filter("segments", lambda s: s.loss).alias("kept")
    ).select("conv_id", "formatted", read("formatted").alias("turns"), plain("kept.text").alias("trained"))
