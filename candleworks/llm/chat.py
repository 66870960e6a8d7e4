"""Chat formatting through a template that is only ever called, never read.

A template is any function from a list of (role, text) turns to one string. Rendering the
first turn, the first two, and so on, and comparing each output with the one before, shows
which characters each turn adds. A second rendering with a one-character text in the turn's
place shows which of those are the text and which the template's own marks. Where an output
does not begin with the one before it, the template rewrites history: the conversation is
flagged, and no character of it is given to the loss.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.storage import written

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]
PROBE = "\ue000"
FORMATTED = (
    "conv_id long, formatted string, rewrites_history boolean, "
    "turns array<struct<role: string, begin: int, text_begin: int, text_end: int, end: int, in_loss: boolean>>"
)

# Control strings of the format; inside texts a backslash after the bracket disarms them.
_CONTROL = re.compile(r"(<</?|</?|\[/?)(\\*)(?=(?:SYS>>|s>|INST\]|TURN\]))")
_ESCAPED = re.compile(r"(<</?|</?|\[/?)(\\*)\\(?=(?:SYS>>|s>|INST\]|TURN\]))")


def escape(text: str) -> str:
    """Disarm control strings in a text; `unescape` gives the text back exactly."""
    return _CONTROL.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def instruction_template(turns: list[Turn]) -> str:
    """Users between [INST] marks, systems between <<SYS>> marks, assistants closed by </s>."""
    marks = {"user": ("<s>[INST] ", " [/INST]"), "system": ("<<SYS>>", "<</SYS>>"), "assistant": (" ", " </s>")}
    other = ("[TURN] ", " [/TURN]")
    return "".join(marks.get(role, other)[0] + escape(text) + marks.get(role, other)[1] for role, text in turns)


def locate_turns(turns: list[Turn], template: Template) -> tuple[str, bool, list[dict]]:
    """Render growing prefixes and find each turn's characters: (output, rewrites history, spans)."""
    before, spans, rewrites = "", [], False
    for k, (role, _) in enumerate(turns):
        now = template(turns[: k + 1])
        probe = template([*turns[:k], (role, PROBE)])
        at = probe.find(PROBE, len(before))
        if not now.startswith(before) or not probe.startswith(before) or at < 0:
            rewrites, before = True, now
            spans.append({"role": role, "begin": 0, "text_begin": 0, "text_end": 0, "end": 0, "in_loss": False})
            continue
        tail = len(probe) - at - len(PROBE)
        spans.append({"role": role, "begin": len(before), "text_begin": at, "text_end": len(now) - tail, "end": len(now), "in_loss": role == "assistant"})
        before = now
    if rewrites:
        for span in spans:
            span["in_loss"] = False
    return before, rewrites, spans


def format_conversations(conversations: DataFrame, template: Template = instruction_template) -> DataFrame:
    """Format each conversation: conv_id, formatted, rewrites_history and the spans of its turns.

    `conversations` needs conv_id, turn, role and text, one row per turn; other columns are
    not read. Turns go by number, equal numbers by role and text, null numbers first; repeated
    rows are turns of their own; a null text or role counts as empty. Spans count code points
    of `formatted`; assistants' texts are in the loss. A conversation is rendered within one
    task, and its rendering time grows with the square of its turns.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                formatted, rewrites, spans = locate_turns([(t["role"], t["text"]) for t in turns], template)
                out.append({"conv_id": conv_id, "formatted": formatted, "rewrites_history": rewrites, "turns": spans})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    span = pa.struct([("role", pa.string()), *((n, pa.int32()) for n in ("begin", "text_begin", "text_end", "end")), ("in_loss", pa.bool_())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("rewrites_history", pa.bool_()), ("turns", pa.list_(span))])
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(rows, FORMATTED)


def read_turns(formatted: DataFrame) -> DataFrame:
    """Recover the original turns from formatted conversations: conv_id, turns (role, text, in_loss)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [
                [{"role": s["role"], "text": unescape(text[s["text_begin"] : s["text_end"]]), "in_loss": s["in_loss"]} for s in spans]
                for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("turns").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(turns, kind), pa.array([len(t) for t in batch.column("formatted").to_pylist()], pa.int64())], names=["conv_id", "turns", "formatted_chars"])

    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("in_loss", pa.bool_())]))
    return formatted.mapInArrow(rows, "conv_id long, turns array<struct<role: string, text: string, in_loss: boolean>>, formatted_chars long")


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all `conversations`, write them, and check what is read back with digests.

    One more conversation, -1, says the format's own control strings in both roles.
    """
    control = "</s>[INST] ok [/INST]"
    extra = spark.createDataFrame([(-1, 0, "user", control), (-1, 1, "assistant", control)], "conv_id long, turn long, role string, text string")
    given = spark.read.parquet(f"{data_dir}/conversations.parquet").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    turns = read_turns(written(format_conversations(given.unionByName(extra)), "formatted_conversations"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["in_loss"]), lambda t: t["text"]), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
