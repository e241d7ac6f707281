r"""Chats as training text, with marks for what a model learns to write.

A ``Template`` declares how turns are marked, which roles are learned and which role may follow which.
A state machine over the roles walks through each conversation, checks the order and emits its text in
segments, each under the loss mask or not.  Control strings inside texts are escaped with backslashes;
``parse_turns`` undoes that.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A turn is ``opening``, its role, ``colon``, its text and ``closing``.

    ``follows`` lists the roles that may come after a role, and after "" at the start.  ``ends`` are the
    roles with which a conversation may end.
    """

    opening: str = "### "
    colon: str = ": "
    closing: str = "</turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    ends: frozenset[str] = frozenset({"assistant"})

    def _first(self) -> str:
        """The characters that start a control string, and the backslash."""
        return re.escape("".join(sorted({"\\", self.opening[0], self.colon[0], self.closing[0]})))

    def escape(self, text: str) -> str:
        """``text`` with a backslash before each character that could start a control string."""
        return re.sub(f"[{self._first()}]", r"\\\g<0>", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The text of one turn in segments; True marks what the loss covers."""
        head = f"{self.opening}{self.escape(role)}{self.colon}"
        return [(head, False), (self.escape(text), role in self.learned), (self.closing, False)]

    def parse_turns(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of each turn in formatted text."""
        plain = rf"((?:[^{self._first()}]++|\\.)*+)"
        turn = re.compile(
            re.escape(self.opening) + plain + re.escape(self.colon) + plain + re.escape(self.closing), re.DOTALL
        )
        found, at = [], 0
        while at < len(formatted):
            if not (m := turn.match(formatted, at)):
                raise ValueError(f"no turn at character {at}")
            found.append((self.unescape(m[1]), self.unescape(m[2])))
            at = m.end()
        return found


def _format(template: Template):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state, in_order, position = None, "", True, 0
        for frame in frames:
            out = []
            for conv_id, role, text, last in zip(frame.conv_id, frame.role, frame.text, frame["last"]):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if position == 0 or conv_id != conv:
                    conv, state, in_order, position = conv_id, "", True, 0
                in_order &= role in template.follows.get(state, ()) and (not last or role in template.ends)
                marked = [{"text": t, "loss": loss} for t, loss in template.segments(role, text)]
                out.append((conv_id, position, role, in_order, marked))
                state, position = role, position + 1
            found = pd.DataFrame(out, columns=["conv_id", "position", "role", "in_order", "segments"])
            yield found.astype({"conv_id": "Int64"})

    return run


def format_chats(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Format conversations, a row per turn in order.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns go by number (nulls
    first), then role and text; repeated rows are turns of their own.  A null role or text counts as
    empty; rows with a null conv_id form one conversation.

    Returned: conv_id, position (from 0), role, in_order (false from the first turn on that the template
    doesn't allow there) and segments, an array of text and loss.  Rows of a conversation stay together
    and in order in one partition, and are read as a stream, however many they are.
    """
    order = ["turn", "role", "text"]
    rows = turns.select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    last = F.lead(F.lit(False), 1, True).over(Window.partitionBy("conv_id").orderBy(*order))
    ordered = rows.withColumn("last", last).sortWithinPartitions("conv_id", *order)
    return ordered.select("conv_id", "role", "text", "last").mapInPandas(
        _format(template or Template()),
        "conv_id bigint, position bigint, role string, in_order boolean, segments array<struct<text string, loss boolean>>",
    )


def _digest(template: Template):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv: tuple | None = None

        def row() -> tuple:
            return (conv[0], conv[1], conv[2].hexdigest(), conv[3], conv[4].hexdigest(), conv[5], conv[6])

        for frame in frames:
            out = []
            for conv_id, position, in_order, segments in zip(frame.conv_id, frame.position, frame.in_order, frame.segments):
                if position == 0:
                    if conv:
                        out.append(row())
                    conv = (None if pd.isna(conv_id) else int(conv_id), 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True)
                formatted = "".join(s["text"] for s in segments)
                learned = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                found = template.parse_turns(formatted)
                for role, text in found:
                    conv[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                conv[4].update(learned.encode("utf-8", "surrogatepass"))
                conv = (conv[0], conv[1] + len(found), conv[2], conv[3] + len(learned), conv[4], conv[5] + len(formatted), bool(in_order))
            yield _digests(out)
        if conv:
            yield _digests([row()])

    return run


def _digests(rows: list[tuple]) -> pd.DataFrame:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


def digest_chats(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """Read formatted conversations back and return a digest of each, to compare corpora by.

    ``formatted`` comes straight from ``format_chats``.  Returned: conv_id, n_turns, turns_sha256 (of
    role, line feed, text, line feed per turn), loss_chars and loss_sha256 (of the unescaped text under
    the loss mask), formatted_chars and in_order.
    """
    return formatted.mapInPandas(
        _digest(template or Template()),
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
        " formatted_chars bigint, in_order boolean",
    )
