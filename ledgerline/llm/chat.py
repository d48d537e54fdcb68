"""Chat formatting: conversations with typed content parts as one training text each.

A turn's content is a list of parts: text, images, audio and documents. A visitor per kind turns
each part into text: text is escaped, everything else becomes a placeholder. Attachments are
recorded in order, with the number of tokens their placeholder stands for once a model expands it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
PART = "struct<kind:string,text:string,ref:string,units:double>"
TURN = "struct<turn:bigint,role:string,parts:array<" + PART + ">>"

# Control strings all begin with "<", so a text without that character holds none, and none can arise
# where two parts meet.
_ESCAPES = (("\\", "\\b"), ("<", "\\c"), ("\n", "\\n"))


def escape(text: Column, *, line: bool = False) -> Column:
    """Disarm control strings, reversibly; ``line`` also keeps the text on one line."""
    for plain, safe in _ESCAPES if line else _ESCAPES[:2]:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column, *, line: bool = False) -> Column:
    """Undo ``escape``. A lone backslash is always followed by the letter of its escape."""
    for plain, safe in reversed(_ESCAPES if line else _ESCAPES[:2]):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def _visit_text(part: Column) -> Column:
    return escape(F.coalesce(part["text"], F.lit("")))


def _visit_attachment(kind: str) -> Callable[[Column], Column]:
    return lambda part: F.lit(f"<|{kind}|>")


VISITORS: dict[str, Callable[[Column], Column]] = {
    "text": _visit_text,
    **{kind: _visit_attachment(kind) for kind in TOKENS_PER_UNIT},
}


def _visit(part: Column) -> Column:
    """A part as text. Parts of an unknown kind are treated as text."""
    flat = F.when(F.lit(False), F.lit(""))
    for kind, visitor in VISITORS.items():
        flat = flat.when(part["kind"] == kind, visitor(part))
    return flat.otherwise(_visit_text(part))


def _tokens(part: Column) -> Column:
    """Tokens an attachment expands to, at least one; null for text."""
    tokens = F.when(F.lit(False), F.lit(0).cast("bigint"))
    for kind, each in TOKENS_PER_UNIT.items():
        tokens = tokens.when(part["kind"] == kind, F.greatest(F.ceil(F.coalesce(part["units"], F.lit(1.0)) * each), F.lit(1)))
    return tokens


def text_part(text: Column) -> Column:
    """The content of a turn that is plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))).cast(
        f"array<{PART}>"
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format turns ``(conv_id, turn, role, parts)`` as one row per conversation.

    ``segments`` is the training text in order, each ``(text, loss)``: segments under the loss mask
    hold what an assistant said, the others markers, roles and what everyone else said. Their
    concatenation is the formatted text. ``attachments`` lists ``(kind, ref, tokens)`` in the order
    of the placeholders.

    Turns are ordered by their number, turns with equal numbers (and repeated rows, which all stay)
    by role and content. A null role or text counts as empty, null parts as none.
    """
    ordered = F.transform(
        F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), "parts"))), lambda t: t
    )
    conversations = turns.groupBy("conv_id").agg(ordered.alias("turns"))

    def segments(turn: Column) -> Column:
        content = F.array_join(F.transform(F.coalesce(turn["parts"], F.array().cast(f"array<{PART}>")), _visit), "")
        head = F.concat(F.lit(START), escape(turn["role"], line=True), F.lit("\n"))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(head, F.lit(False)), part(content, turn["role"] == "assistant"), part(F.lit(END), F.lit(False)))

    parts = F.flatten(F.transform("turns", lambda t: F.coalesce(t["parts"], F.array().cast(f"array<{PART}>"))))
    attachments = F.transform(
        F.filter(parts, lambda p: _tokens(p).isNotNull()),
        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")),
    )
    return conversations.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), attachments.alias("attachments")
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Parse a formatted text back into an array of ``(role, text)``."""
    blocks = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda b: b != "")

    def turn(block: Column) -> Column:
        body = F.substr(block, F.lit(len(START) + 1))
        role = F.substring_index(body, "\n", 1)
        return F.struct(
            unescape(role, line=True).alias("role"), unescape(F.substr(body, F.length(role) + 2)).alias("text")
        )

    return F.transform(blocks, turn)
