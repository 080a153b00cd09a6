"""Render conversations as training text that can be parsed back exactly.

Each turn becomes ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. A deterministic parser reads the rendered
text again, and its turns are compared with the source. Turns that come back
changed hold something the format reads as its own; they are escaped and the
conversation is rendered again, until it comes back identical.

The parser takes every ``<|im_start|>`` and ``<|im_end|>`` for a mark, wherever
it stands, as a tokenizer does. So the rendered text holds one pair of marks for
each turn and no others.

Escaping puts a backslash between ``<`` and ``|``. Text that already has
backslashes there gets one more, and parsing takes one away.

Defined results: null roles and texts count as empty. Turns are ordered by
number, then role and text, so repeated numbers have a fixed order. Rows
without a conversation id form one conversation. A conversation is one row and
must fit one. Other columns are neither read nor returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
NO_MARK = r"<(?!\|im_(?:start|end)\|>)"
TURN = re.compile(
    rf"<\|im_start\|>([^<\n]*+(?:{NO_MARK}[^<\n]*+)*+)\n([^<]*+(?:{NO_MARK}[^<]*+)*+)<\|im_end\|>\n"
)
LEARNED_ROLE = "assistant"

Turns = list[tuple[str, str]]


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """As for texts, and without line breaks, which end a role."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(rendered: str) -> tuple[Turns, list[tuple[int, int]]]:
    """The turns of a rendered text, and where the text of each one stands."""
    turns, spans = [], []
    for m in TURN.finditer(rendered):
        turns.append((unescape_role(m[1]), unescape(m[2])))
        spans.append(m.span(2))
    return turns, spans


def render(turns: Turns) -> tuple[str, Turns, list[tuple[int, int]]]:
    """Rendered text that parses back to ``turns``, with the parsed turns and their places."""
    shown = list(turns)
    while True:
        rendered = "".join(f"{START}{role}\n{text}{END}\n" for role, text in shown)
        parsed, spans = parse(rendered)
        if parsed == turns:
            return rendered, parsed, spans
        # Judged turn by turn: a turn that holds marks of its own shifts all that follow.
        again = [
            (escape_role(role), escape(text))
            if parse(f"{START}{role}\n{text}{END}\n")[0] != [(role, text)]
            else (role, text)
            for role, text in turns
        ]
        if again == shown:
            raise ValueError("a conversation does not survive rendering")
        shown = again


def format_conversations(
    conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: the id, ``formatted``, the ``turns`` read back from it and ``loss_spans``.

    ``loss_spans`` are the ranges of characters, from and up to, that hold the
    assistant's texts: the only ones a model learns to write.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for source in batch.column("turns").to_pylist():
                formatted, turns, spans = render([(t["role"], t["text"]) for t in source])
                learned = [s for (role, _), s in zip(turns, spans) if role == LEARNED_ROLE]
                rows.append(
                    {
                        "formatted": formatted,
                        "turns": [{"role": r, "text": t} for r, t in turns],
                        "loss_spans": [{"from": a, "to": b} for a, b in learned],
                    }
                )
            made = pa.Array.from_pandas(rows, type=made_type) if rows else pa.array([], made_type)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *made.flatten()], ["id", *names])

    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    span_type = pa.struct([("from", pa.int32()), ("to", pa.int32())])
    made_type = pa.struct(
        [("formatted", pa.string()), ("turns", pa.list_(turn_type)), ("loss_spans", pa.list_(span_type))]
    )
    names = ["formatted", "turns", "loss_spans"]
    id_type = conversations.schema[id_col].dataType.simpleString()
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    grouped = conversations.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(
        each,
        f"id {id_type}, formatted string, turns array<struct<role:string,text:string>>, "
        "loss_spans array<struct<`from`:int,`to`:int>>",
    ).withColumnRenamed("id", id_col)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under the loss mask."""
    pieces = F.transform(
        loss_spans,
        lambda s: F.regexp_replace(
            F.substring(formatted, s["from"] + 1, s["to"] - s["from"]), r"<\\(\\*)\|", r"<$1|"
        ),
    )
    return F.array_join(pieces, "")
