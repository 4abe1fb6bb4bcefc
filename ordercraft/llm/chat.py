"""Chat formatting: a role automaton and a declarative template.

A template states how a turn is marked, which roles carry the training loss and
which role may follow which. Control characters inside texts and role names are
escaped, so the formatted string can be read back without loss. Everything is a
DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each control character and its escape. The escape character comes first when
# escaping and last when reading back.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


@dataclass(frozen=True)
class Template:
    """``<role>text</turn>`` turns; ``follows`` maps each state to the roles it accepts.

    The automaton starts in ``start`` and enters the state named by each accepted
    role. A conversation is in order if every turn is accepted and it ends in one
    of ``final``.
    """

    close: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",),
        "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _in_order(turns: Column, template: Template) -> Column:
    """Run the automaton over the roles; a null state means a turn was refused."""
    edges = [(a, b) for a, roles in template.follows.items() for b in roles]

    def step(state: Column, turn: Column) -> Column:
        accepted = F.lit(False)
        for a, b in edges:
            accepted = accepted | ((state == a) & (turn["role"] == b))
        return F.when(accepted, turn["role"])

    end = F.aggregate(turns, F.lit(template.start), step)
    return F.coalesce(end.isin(*template.final), F.lit(False))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text and loss flag), ``formatted``, ``in_order``.

    Turns are sorted by ``turn``; rows that share a turn number follow by role,
    then text, and repeated rows count as turns of their own. Null roles and texts
    count as empty; a null ``conv_id`` is a conversation of its own. Conversations
    that break the turn order are formatted too and have ``in_order`` false. Other
    columns are ignored. An empty table gives an empty result.

    A conversation is one string in the result, so its turns meet in one task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    whole = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
        .alias("turns"))

    def parts(turn: Column) -> Column:
        def segment(value: Column, loss: Column) -> Column:
            return F.struct(value.alias("text"), loss.alias("loss"))
        return F.array(
            segment(F.concat(F.lit("<"), escape(turn["role"]), F.lit(">")), F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*template.loss_roles)),
            segment(F.lit(template.close), F.lit(False)))

    return (whole
            .select("conv_id", _in_order(F.col("turns"), template).alias("in_order"),
                    F.flatten(F.transform("turns", parts)).alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments")["text"], "")))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    pattern = "<([^<>]*)>([^<]*)" + template.close
    roles, texts = (F.regexp_extract_all(formatted, F.lit(pattern), F.lit(i)) for i in (1, 2))
    return F.transform(F.arrays_zip(roles.alias("role"), texts.alias("text")), lambda t: F.struct(
        unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format ``turns`` and summarise what can be read back from the output."""
    out = format_conversations(turns, template)
    out = out.select("*", read_turns(F.col("formatted"), template).alias("read"),
                     loss_text(F.col("segments")).alias("loss"))
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id", F.size("read").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "in_order")
