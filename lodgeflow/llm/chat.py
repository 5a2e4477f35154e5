"""Conversations as training text, with the parts a model is to learn marked."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.llm.templates import compile_template

TURNS = """{% for turn in turns -%}
<|im_start|>{{ turn.role | one_line }}
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | plain }}{% endgeneration %}{% else %}{{ turn.text | plain }}{% endif %}<|im_end|>
{% endfor %}"""
ONE_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
LINE_BREAK = "<|n|>"


def escape(text: str | None) -> str:
    """`text` without any `<|`: a backslash more goes between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str | None) -> str:
    """As `escape`, on one line."""
    return escape(text).replace("\n", LINE_BREAK)


FILTERS = {"plain": escape, "one_line": escape_line}


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text formatted with `TURNS`."""
    turns, at = [], 0
    while at < len(text):
        m = ONE_TURN.match(text, at)
        if not m:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(m[1].replace(LINE_BREAK, "\n")), unescape(m[2])))
        at = m.end()
    return turns


def format_conversations(
    rows: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    template: str = TURNS,
) -> DataFrame:
    """One text per conversation: (`id`, `formatted`, `learned`).

    `learned` holds the spans, in code points, that the template marks as
    generated. Turns are in the order of `turn_column`, nulls first; equal turns
    by role, then text. Null roles and texts are empty. Control strings inside
    texts are escaped and can't end a turn. Rows without an id are one
    conversation. A conversation, being one text, must fit in a task's memory.
    """
    turn = F.struct(
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    whole = rows.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, FILTERS)
        for batch in batches:
            made = [render(turns=turns) for turns in batch.column("turns").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in made]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([t for t, _ in made], pa.string()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ],
                names=["id", "formatted", "learned"],
            )

    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType(
        [
            T.StructField("id", rows.schema[id_column].dataType),
            T.StructField("formatted", T.StringType()),
            T.StructField("learned", T.ArrayType(span)),
        ]
    )
    return whole.mapInArrow(run, schema)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts read back from `formatted` and `learned`, unescaped.

    Adds `turns` (role, text) and `learned_texts` to the columns given.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": r, "text": t} for r, t in read_turns(text)] for text in texts]
            spans = batch.column("learned").to_pylist()
            learned = [[unescape(t[s["start"] : s["end"]]) for s in ss] for t, ss in zip(texts, spans, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(turns, pair), pa.array(learned, pa.list_(pa.string()))],
                names=[*batch.schema.names, "turns", "learned_texts"],
            )

    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    added = [T.StructField("turns", T.ArrayType(turn)), T.StructField("learned_texts", T.ArrayType(T.StringType()))]
    return formatted.mapInArrow(run, T.StructType([*formatted.schema.fields, *added]))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats all conversations, reads them back, and returns digests of what they hold.

    `turns_sha256` is over role, line break, text and line break of every turn;
    `loss_chars` and `loss_sha256` are over all text that a model learns to write.
    """
    read = read_conversations(format_conversations(rows))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned_texts", "")
    return read.select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
