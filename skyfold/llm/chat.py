"""Chat formatting: conversations to training text with a loss mask.

A template says, piece by piece, how a turn is written and which text the model
is trained on.  A finite-state machine over the roles checks the order of turns.
Everything is built-in column functions over one grouped row per conversation,
which is one training sample and therefore has to fit in a task.

Control strings start with ``<|``.  Inside roles and texts that pair of
characters and the escape character are rewritten, so a text that quotes a
control string cannot end its turn, and reading back restores it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT = "role", "text"
# What a text may not hold verbatim, and what stands for it.
ESCAPES = (("\\", "\\s"), ("<|", "\\m"))
START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: control strings and the places of its role and text."""

    turn: tuple[str, ...] = ("<|turn|>", ROLE, "<|text|>", TEXT, "<|end|>")
    loss_roles: tuple[str, ...] = ("assistant",)
    # state -> roles that may follow; a turn's role is the next state.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _order_fault(turns: Column, template: ChatTemplate) -> Column:
    """Position, from 1, of the first turn that the machine refuses; null if it accepts all."""
    allowed = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(role).alias("role"))
                        for state, roles in template.follows.items() for role in roles])

    def step(at: Column, turn: Column) -> Column:
        moves = F.array_contains(allowed, F.struct(at["state"].alias("state"), turn["role"].alias("role")))
        going = at["state"] != INVALID
        return F.struct(F.when(going & moves, turn["role"]).otherwise(F.lit(INVALID)).alias("state"),
                        F.when(going, at["turns"] + 1).otherwise(at["turns"]).alias("turns"))

    first = F.struct(F.lit(START).alias("state"), F.lit(0).alias("turns"))
    return F.aggregate(turns, first, step, lambda at: F.when(at["state"] == INVALID, at["turns"]))


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate(), conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its ``segments`` of text with loss flags and its ``order_fault``.

    Turns are put in order of ``turn``, equal ones by role and text; repeated
    rows are repeated turns.  Null roles and texts count as empty.  A
    conversation whose roles break the template's order is formatted like the
    others; ``order_fault`` holds the position of the first wrong turn, else
    null.  Rows with a null conversation id form one conversation.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    turns = (rows.groupBy(F.col(conversation).alias("conv_id"))
             .agg(F.sort_array(F.collect_list(said)).alias("turns")))

    def write(t: Column) -> Column:
        trained = t["role"].isin(*template.loss_roles)
        pieces = []
        for piece in template.turn:
            value = escape(t[piece]) if piece in (ROLE, TEXT) else F.lit(piece)
            loss = trained if piece == TEXT else F.lit(False)
            pieces.append(F.struct(value.alias("text"), loss.alias("loss")))
        return F.array(*pieces)

    return turns.select("conv_id", F.flatten(F.transform("turns", write)).alias("segments"),
                        _order_fault(F.col("turns"), template).alias("order_fault"))


def formatted_text(segments: Column) -> Column:
    """The training text: all segments joined."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) parsed from a formatted text by its control strings."""
    controls = [p for p in template.turn if p not in (ROLE, TEXT)]
    quote = "|".join(f"\\Q{c}\\E" for c in controls[:-1])
    places = [p for p in template.turn if p in (ROLE, TEXT)]
    turns = F.split(formatted, f"\\Q{controls[-1]}\\E")
    whole = F.slice(turns, 1, F.greatest(F.size(turns) - 1, F.lit(0)))
    return F.transform(whole, lambda t: F.struct(*[
        unescape(F.split(t, quote)[places.index(p) + 1]).alias(p) for p in (ROLE, TEXT)]))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and report what the formatted text says when it is read back.

    The digests let two runs, or this and another formatter, be compared
    without moving the texts.
    """
    formatted = format_conversations(rows).withColumn("formatted", formatted_text(F.col("segments")))
    read = formatted.withColumns({"turns": read_turns(F.col("formatted")), "loss": loss_text(F.col("segments"))})
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "order_fault")
