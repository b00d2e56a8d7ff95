"""Chat formatting with a loss mask found by incremental rendering.

A template is any function from a list of turns ``(role, text)`` to a string.
It is rendered on successive prefixes of a conversation: what a prefix adds to
the one before is the span of its last turn.  Where a render does not start
with the one before, the template rewrites history; such a conversation is
reported with ``rewritten_turn`` and without spans, since no fixed mask fits it.

Defined results: turns are ordered by ``turn`` (NULL first), then role and
text; a NULL text or role is an empty string; repeated rows are repeated turns;
an empty table gives an empty result.  Every prefix is rendered, but each turn is escaped
only once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.llm.shared import per_batch

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of common tokenizers.  A backslash after
# the first character makes each an ordinary string.
_CONTROL = re.compile(r"(<)(\\*)(?=\||/?s>)|(\[)(\\*)(?=/?INST\])")
_ESCAPED = re.compile(r"(?:(?<=<)\\(?=\\*(?:\||/?s>)))|(?:(?<=\[)\\(?=\\*/?INST\]))")
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END) + "\n", re.DOTALL)
# A stand-in whose place in a render shows where a turn's text begins.
_PROBE = "\ue000probe\ue001"


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _CONTROL.sub(lambda m: m.group(0) + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


@cache
def _marked(turn: Turn) -> str:
    role, text = turn
    return f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}\n"


def marked_turns(turns: list[Turn]) -> str:
    """The library's template: every turn between marks, its strings escaped."""
    return "".join(map(_marked, turns))


def render(template: Template, turns: list[Turn], learn_role: str = "assistant"
           ) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], int | None]:
    """The formatted conversation, the span of each turn, the spans of the texts
    to learn, and the first turn that rewrites what came before (else None)."""
    spans, learn, shown = [], [], template([])
    for k, (role, text) in enumerate(turns):
        before, shown = shown, template(turns[:k + 1])
        if not shown.startswith(before):
            return template(turns), [], [], k
        spans.append((len(before), len(shown)))
        if role == learn_role:
            probed = template([*turns[:k], (role, _PROBE)])
            start = probed.find(_PROBE, len(before))
            if start < 0:
                return template(turns), [], [], k
            learn.append((start, start + len(shown) - len(probed) + len(_PROBE)))
    return shown, spans, learn, None


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
FORMATTED = ("conv_id long, formatted string, turn_spans array<struct<start: long, end: long>>, "
             "learn_spans array<struct<start: long, end: long>>, rewritten_turn int")


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation: its formatted text, the span of every turn and
    the spans to learn, in code points, and ``rewritten_turn``."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for turns in batch.column("turns").to_pylist():
            out.append(render(template, [(t["role"], t["text"]) for t in turns]))
            _marked.cache_clear()  # turns are kept for one conversation only
        spans = [pa.array([[{"start": a, "end": b} for a, b in row[i]] for row in out], _SPANS) for i in (1, 2)]
        return pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array([r[0] for r in out], pa.string()), *spans,
             pa.array([r[3] for r in out], pa.int32())],
            names=["conv_id", "formatted", "turn_spans", "learn_spans", "rewritten_turn"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns")).mapInArrow(per_batch(run), FORMATTED))


def parse_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _read_back(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for conv, text, learn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "learn_spans"))):
        turns = parse_turns(text)
        masked = "".join(unescape(text[s["start"]:s["end"]]) for s in learn)
        rows.append((conv, len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                     len(masked), _sha256(masked), len(text)))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names=names)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the output:
    turns and the text under the loss mask, as lengths and digests."""
    return format_conversations(conversations).mapInArrow(
        per_batch(_read_back), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                               "loss_sha256 string, formatted_chars long")
