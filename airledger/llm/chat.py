"""Format conversations for training, with the spans to learn, and read them back.

The template marks every turn with ``<turn>`` and ``</turn>``. Where a text itself holds one of
these strings, its first character is replaced by a backslash; backslashes are doubled, so the
texts can be restored exactly.

Turns are sorted by conversation and pass through as a stream: a conversation is never held
whole, and its output is cut into parts of about ``PART_CHARS``. Defined cases: null texts and
roles are empty; equal turn numbers are ordered by role and text; null turn numbers come first;
turns without ``conv_id`` form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from .template import compile_template
from .words import small_batches

TEMPLATE = (
    "{% for m in messages %}<turn>{{ m.role | name }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}</turn>\n{% endfor %}")
PART_CHARS = 1_000_000
_TURN = re.compile(r"<turn>([^\n]*)\n(.*?)</turn>\n", re.S)
_RESTORED = {"\\\\": "\\", "\\turn>": "<turn>", "\\/turn>": "</turn>", "\\n": "\n"}


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<turn>", "\\turn>").replace("</turn>", "\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(?:\\|turn>|/turn>|n)", lambda m: _RESTORED[m[0]], text)


FILTERS = {"escape": escape, "name": lambda text: escape(text).replace("\n", "\\n"), "trim": str.strip, "upper": str.upper}


def _rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def formatted(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``(conv_id, part, text, learned)`` from ``turns (conv_id, turn, role, text)``.

    ``learned`` lists the spans ``[start, end)`` of a part's text that are marked as generated.
    The parts of a conversation follow each other in one partition.
    """
    small_batches(turns.sparkSession)

    def run(batches):
        render = compile_template(template, FILTERS)
        for conv_id, rows in groupby(_rows(batches, "conv_id", "role", "text"), key=lambda r: r[0]):
            part, texts, spans, size = 0, [], [], 0
            messages = ({"role": role or "", "text": text or ""} for _, role, text in rows)
            for text, marked in render({"messages": messages}):
                if size >= PART_CHARS:
                    yield _part(conv_id, part, texts, spans)
                    part, texts, spans, size = part + 1, [], [], 0
                if marked and text:
                    spans.append({"start": size, "end": size + len(text)})
                texts.append(text)
                size += len(text)
            yield _part(conv_id, part, texts, spans)

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, "conv_id long, part int, text string, learned array<struct<start:int,end:int>>"))


def _part(conv_id: int | None, part: int, texts: list[str], spans: list[dict]) -> pa.RecordBatch:
    return pa.record_batch({
        "conv_id": pa.array([conv_id], pa.int64()), "part": pa.array([part], pa.int32()),
        "text": pa.array(["".join(texts)], pa.string()),
        "learned": pa.array([spans], pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))})


def read_turns(parts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Roles and texts of a formatted conversation, given in parts."""
    rest = ""
    for part in parts:
        rest, at = rest + part, 0
        for m in _TURN.finditer(rest):
            yield unescape(m[1]), unescape(m[2])
            at = m.end()
        rest = rest[at:]


def digests(formatted_parts: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted parts: turns, learned text and length.

    ``turns_sha256`` is over role, line feed, text, line feed of each turn; ``loss_sha256`` over
    the learned text, restored.
    """
    def run(batches):
        for conv_id, rows in groupby(_rows(batches, "conv_id", "text", "learned"), key=lambda r: r[0]):
            turns, loss, counts = hashlib.sha256(), hashlib.sha256(), {"turns": 0, "loss": 0, "chars": 0}

            def texts():
                for _, text, learned in rows:
                    counts["chars"] += len(text)
                    for span in learned:
                        restored = unescape(text[span["start"]:span["end"]])
                        counts["loss"] += len(restored)
                        loss.update(restored.encode())
                    yield text

            for role, text in read_turns(texts()):
                counts["turns"] += 1
                turns.update(f"{role}\n{text}\n".encode())
            yield pa.record_batch({
                "conv_id": pa.array([conv_id], pa.int64()), "n_turns": pa.array([counts["turns"]], pa.int64()),
                "turns_sha256": [turns.hexdigest()], "loss_chars": pa.array([counts["loss"]], pa.int64()),
                "loss_sha256": [loss.hexdigest()], "formatted_chars": pa.array([counts["chars"]], pa.int64())})

    return formatted_parts.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                           "loss_sha256 string, formatted_chars long")
