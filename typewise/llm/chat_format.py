"""Render conversations with typed content parts as training text, and read the text back.

A turn becomes ``<|turn|>role``, a new line, its content, ``<|end|>`` and a new
line.  Control strings inside a text get a backslash after their first
character, which can be undone, so no text can pose as a turn.  Each turn is
rendered on its own row with its place in the conversation: a conversation of
any length is never held whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
#: Control strings of this template and of other common ones start like this.
_CONTROL = r"\||/?s>|/?INST\]|</?SYS"
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*)<\|end\|>\n", re.S)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1\\$2")


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*)(?={_CONTROL})", r"\1\2", text)


def _placeholder(kind: str, tokens: Callable[[Column], Column]) -> Callable[[Column], tuple[Column, Column]]:
    return lambda part: (F.lit(f"<|{kind}|>"), F.greatest(F.lit(1), F.coalesce(F.ceil(tokens(part)).cast("long"), F.lit(1))))


def part_visitors(patch: int = 14, audio_rate: float = 25.0, page_tokens: int = 1024) -> dict[str, Callable]:
    """Per type of part: what stands for it in the text, and how many tokens that expands to."""
    return {
        "text": lambda part: (F.coalesce(part["text"], F.lit("")), F.lit(0).cast("long")),
        "image": _placeholder("image", lambda p: F.ceil(p["width"] / patch) * F.ceil(p["height"] / patch)),
        "audio": _placeholder("audio", lambda p: p["seconds"] * audio_rate),
        "document": _placeholder("document", lambda p: p["pages"] * page_tokens),
    }


def flatten_parts(parts: Column, visitors: dict[str, Callable]) -> tuple[Column, Column]:
    """Content of a turn, and its attachments (type, uri, tokens) in the order of their placeholders.

    A part of an unknown or null type, and a null part, adds nothing.  Texts that
    then meet are joined before they are escaped, so that no control string can
    be put together from several parts.
    """
    def visit(part: Column) -> Column:
        seen = F.lit(None).cast("struct<content:string,type:string,uri:string,tokens:bigint>")
        for kind, visitor in visitors.items():
            content, tokens = visitor(part)
            seen = F.when(part["type"] == kind, F.struct(content.alias("content"), part["type"].alias("type"),
                                                         part["uri"].alias("uri"), tokens.alias("tokens"))).otherwise(seen)
        return seen

    visited = F.filter(F.transform(F.coalesce(parts, F.array().cast(f"array<{PART}>")), visit), lambda v: v.isNotNull())
    attachments = F.transform(F.filter(visited, lambda v: v["type"] != "text"),
                              lambda v: F.struct(v["type"].alias("type"), v["uri"].alias("uri"), v["tokens"].alias("tokens")))
    def join(done: Column, part: Column) -> Column:
        last, now = F.get(done, F.size(done) - 1), F.struct((part["type"] == "text").alias("text"), part["content"].alias("content"))
        longer = F.struct(F.lit(True).alias("text"), F.concat(last["content"], part["content"]).alias("content"))
        return F.when(F.coalesce(last["text"], F.lit(False)) & now["text"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(now)))

    joined = F.aggregate(visited, F.array().cast("array<struct<text:boolean,content:string>>"), join)
    return F.array_join(F.transform(joined, lambda p: F.when(p["text"], escape(p["content"])).otherwise(p["content"])), ""), attachments


def text_part(text: Column) -> Column:
    """A plain text as the only part of a turn."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text"), text, nothing, nothing, nothing, nothing, nothing).cast(PART))


def format_turns(turns: DataFrame, visitors: dict[str, Callable] | None = None) -> DataFrame:
    """Rendered turns of ``turns`` (conv_id, turn, role, parts).

    Returns conv_id, position (from 1), start (where the turn begins in the
    conversation's text), formatted, loss_from and loss_to (the part of
    ``formatted`` that is learned from: the content of assistant turns, else
    empty) and attachments.  All counts are in characters.  Turns are ordered by
    turn, nulls first; ties by role and content.  Null roles are empty; a line
    break in a role becomes a space.  Rows repeated in the input are repeated turns; rows without a conv_id
    belong to no conversation and are left out.
    """
    content, attachments = flatten_parts(F.col("parts"), visitors or part_visitors())
    role = F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")
    rendered = (turns.where("conv_id is not null").select("conv_id", "turn", escape(role).alias("role"), content.alias("content"), attachments.alias("attachments"))
                .withColumn("head", F.concat(F.lit("<|turn|>"), "role", F.lit("\n")))
                .withColumn("formatted", F.concat("head", "content", F.lit("<|end|>\n"))))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "content")
    before = F.sum(F.length("formatted").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    learned = F.when(F.col("role") == "assistant", F.length("content")).otherwise(0)
    return rendered.select("conv_id", F.row_number().over(order).alias("position"), F.coalesce(before, F.lit(0)).alias("start"),
                           "formatted", F.length("head").alias("loss_from"), (F.length("head") + learned).alias("loss_to"), "attachments")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, content = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(content)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its learned text, read back from the rendered turns.

    Returns conv_id, n_turns, turns_sha256 (role, new line, text, new line per
    turn), loss_chars, loss_sha256 and formatted_chars.  Turns stream by in order,
    so memory does not grow with a conversation.
    """
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None
        finish = lambda: (current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        for frame in frames:
            done = []
            for row in frame.itertuples(index=False):
                if state is None or row.conv_id != current:
                    if state is not None:
                        done.append(finish())
                    current, state = row.conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(row.formatted)
                learned = unescape(row.formatted[row.loss_from:row.loss_to])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(row.formatted)
            yield pd.DataFrame(done, columns=names)
        if state is not None:
            yield pd.DataFrame([finish()], columns=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [c.split()[0] for c in schema.split(", ")]
    return (formatted.select("conv_id", "position", "formatted", "loss_from", "loss_to").repartition("conv_id")
            .sortWithinPartitions("conv_id", "position").mapInPandas(run, schema))
