"""Rendering of conversations as one training text that can be read back exactly.

A turn is a role marker, the text and an end marker.  A deterministic parser
reads the rendered turn again; if it does not give back the source, the control
strings in the content are escaped, after which it does.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>"
#: Role markers of the two usual roles; any other role is written out.
MARKERS = {"user": "[INST] ", "assistant": "[/INST] "}
#: Characters that a written-out role must not hold, and what stands for them.
ROLE_CODES = {"%": "%25", "]": "%5D", "[": "%5B", "<": "%3C"}
#: What follows the first character of a control string.
_REST = r"(/s>|/?INST\]|ROLE )"
_PLAIN = rf"([<\[]){_REST}"
_ANY = rf"([<\[])(\\*){_REST}"
_ESCAPED = rf"([<\[])\\(\\*){_REST}"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, escaped ones included."""
    return F.regexp_replace(text, _ANY, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _render(role: Column, text: Column) -> Column:
    written = role
    for char, code in ROLE_CODES.items():
        written = F.replace(written, F.lit(char), F.lit(code))
    marker = F.concat(F.lit("[ROLE "), written, F.lit("] "))
    for name, known in MARKERS.items():
        marker = F.when(role == name, F.lit(known)).otherwise(marker)
    return F.concat(marker, text, F.lit(END))


def parse(rendered: Column) -> Column:
    """Turns of a rendered conversation: array of (role, text).

    A turn ends at the first end marker, and its text at the first control
    string that is not escaped.
    """
    def turn(part: Column) -> Column:
        marker = F.regexp_extract(part, r"^\[([^\]]*)\] ", 1)
        role = F.regexp_replace(marker, "^ROLE ", "")
        for char, code in reversed(ROLE_CODES.items()):
            role = F.replace(role, F.lit(code), F.lit(char))
        for name, known in MARKERS.items():
            role = F.when(marker == known.strip("[] "), F.lit(name)).otherwise(role)
        content = F.split(F.substr(part, F.length(marker) + 4), _PLAIN, 2)[0]
        return F.struct(role.alias("role"), unescape(content).alias("text"))

    turns = F.split(rendered, END)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def render_turns(turns: DataFrame) -> DataFrame:
    """Add ``rendered`` to each row (role, text), escaping only content that does not survive the round trip.

    A NULL role or text counts as empty.
    """
    clean = turns.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))})
    source = F.array(F.struct("role", "text"))
    plain = clean.withColumn("rendered", _render(F.col("role"), F.col("text")))
    survives = parse(F.col("rendered")) == source
    return plain.withColumn("rendered", F.when(survives, F.col("rendered")).otherwise(
        _render(F.col("role"), escape(F.col("text")))))


def format_conversations(turns: DataFrame, block: int = 64) -> DataFrame:
    """One row per conv_id: ``formatted`` text and ``loss_spans``, where training loss applies.

    ``turns`` has conv_id, turn, role, text.  Turns are ordered by ``turn``, NULL
    first, then role and text; repeated rows are repeated turns.  ``loss_spans``
    holds (start, length) in code points from 0 for each assistant text as
    written.  Turns are joined in blocks first, so that a long conversation meets
    in few rows.
    """
    rendered = render_turns(turns).select(
        "conv_id", F.floor(F.col("turn") / block).alias("block"),
        F.struct("turn", "role", "text", "rendered").alias("t"))
    lead, end = len(MARKERS["assistant"]), len(END)
    parts = F.transform("t", lambda t: F.struct(
        F.length(t["rendered"]).cast("long").alias("size"),
        F.when(t["role"] == "assistant", F.array(F.struct(
            F.lit(lead).cast("long").alias("start"),
            (F.length(t["rendered"]) - lead - end).cast("long").alias("length")))).otherwise(F.lit(None)).alias("spans")))
    blocks = rendered.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.struct("block", F.array_join("t.rendered", "").alias("text"), _joined(parts).alias("part")).alias("b"))
    return blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list("b")).alias("b")).select(
        "conv_id", F.array_join("b.text", "").alias("formatted"), _joined(F.col("b.part"))["spans"].alias("loss_spans"))


def _joined(parts: Column) -> Column:
    """One (size, spans) for consecutive ones, with every span moved to its place in the whole."""
    start = F.expr("struct(0L AS size, CAST(array() AS array<struct<start:bigint,length:bigint>>) AS spans)")
    return F.aggregate(parts, start, lambda done, part: F.struct(
        (done["size"] + part["size"]).alias("size"),
        F.when(part["spans"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.transform(
            part["spans"], lambda s: F.struct((s["start"] + done["size"]).alias("start"), s["length"].alias("length"))))).alias("spans")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
