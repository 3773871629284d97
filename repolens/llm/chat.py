"""Chat formatting by columnar byte assembly, with a loss mask and a reader.

A turn is written as ``### role: text</turn>`` and a line feed. Control strings
inside texts are broken up by a backslash, and backslashes are doubled, so every
text comes back exactly and no text can pose as another turn. Whole batches are
assembled at once: numpy computes where each header, text and end goes, and all
bytes are scattered into one preallocated Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.plans.workspace import RoundTables

TURN_END = b"</turn>\n"
SLICE_BYTES = 16 << 20
#: what is written differently inside a text: the backslash comes first, and no three # stay together in a run of any length
ESCAPES = (("\\", "\\\\"), ("##", "#\\#"), ("</turn>", "<\\/turn>"))
HEADER = re.compile(rb"### ((?:[^\\:]|\\.)*): ", re.DOTALL)
ESCAPED = re.compile(rb"\\(.)", re.DOTALL)


def _escape(texts: pa.Array, *more: tuple[str, str]) -> pa.Array:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    for plain, written in (*ESCAPES, *more):
        texts = pc.replace_substring(texts, plain, written)
    return texts


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray, np.ndarray]:
    """All turns written one after another: the bytes, the end of each turn, and start and end of each text."""
    heads, head_ends = _bytes_and_offsets(
        pc.binary_join_element_wise(pa.scalar("### ", pa.large_string()), _escape(roles, (":", "\\:")), pa.scalar(": ", pa.large_string()), pa.scalar("", pa.large_string()))
    )
    bodies, body_ends = _bytes_and_offsets(_escape(texts))
    head_sizes, body_sizes = np.diff(head_ends), np.diff(body_ends)
    turn_ends = np.cumsum(head_sizes + body_sizes + len(TURN_END))
    turn_starts = turn_ends - head_sizes - body_sizes - len(TURN_END)
    text_starts = turn_starts + head_sizes
    buffer = pa.allocate_buffer(int(turn_ends[-1]) if len(turn_ends) else 0)
    out = np.frombuffer(buffer, np.uint8)
    out.flags.writeable or out.setflags(write=True)
    out[np.arange(len(heads)) + np.repeat(turn_starts - head_ends[:-1], head_sizes)] = heads
    out[np.arange(len(bodies)) + np.repeat(text_starts - body_ends[:-1], body_sizes)] = bodies
    ends = (text_starts + body_sizes)[:, None] + np.arange(len(TURN_END))
    out[ends] = np.frombuffer(TURN_END, np.uint8)
    return buffer, turn_ends, text_starts, text_starts + body_sizes


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"].cast(pa.large_string())), 0).to_numpy(zero_copy_only=False)
        slices = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
        for start, stop in zip([0, *slices], [*slices, batch.num_rows], strict=True):
            rows = batch.slice(int(start), int(stop - start))
            if not rows.num_rows:
                continue
            buffer, turn_ends, text_starts, text_ends = assemble(rows["role"], rows["text"])
            runs = pc.run_end_encode(rows["conv_id"])
            run_ends = runs.run_ends.to_numpy()
            ends = np.concatenate([[0], turn_ends[run_ends - 1]])
            learnt = pc.fill_null(pc.equal(rows["role"], "assistant"), False).to_numpy(zero_copy_only=False)
            run_of = np.repeat(np.arange(len(run_ends)), np.diff(run_ends, prepend=0))[learnt]
            spans = np.concatenate([[0], np.cumsum(np.bincount(run_of, minlength=len(run_ends)))]).astype(np.int32)
            places = [pa.array(at[learnt] - ends[run_of]) for at in (text_starts, text_ends)]
            formatted = pa.Array.from_buffers(pa.large_binary(), len(run_ends), [None, pa.py_buffer(ends.astype(np.int64)), buffer])
            parts = pa.array(np.arange(part, part + len(run_ends)))
            part += len(run_ends)
            lists = [pa.ListArray.from_arrays(pa.array(spans), place) for place in places]
            yield pa.RecordBatch.from_arrays([runs.values, parts, formatted.cast(pa.binary()), *lists], ["conv_id", "part", "formatted", "loss_start", "loss_end"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write conversations (``conv_id``, ``turn``, ``role``, ``text``) in the chat template.

    Gives ``conv_id``, ``part``, ``formatted`` (UTF-8) and the loss mask:
    ``loss_start`` and ``loss_end``, the byte spans of assistant texts. A
    conversation is one row; a very long one is several, in order of ``part``,
    cut between turns. Turns go by number, then role and text, so ties and
    repeated rows have a fixed place and all are kept. Null roles and texts are
    empty, a null ``conv_id`` is a conversation of its own. Other columns are
    ignored.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(
        _format_batches, f"conv_id {kind}, part long, formatted binary, loss_start array<long>, loss_end array<long>"
    )


def read_turns(formatted: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Role and text of each turn in the template, in order, as they were before formatting."""
    for turn in formatted.split(TURN_END)[:-1]:
        head = HEADER.match(turn)
        yield ESCAPED.sub(rb"\1", head[1]), ESCAPED.sub(rb"\1", turn[head.end() :])


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    state, done = None, []

    def finish() -> None:
        if state:
            done.append([state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]])

    def flush(kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = [pa.array([row[k] for row in done], t) for k, t in enumerate(types)]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, names)

    kind = None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, text, starts, ends in zip(*[batch[n].to_pylist() for n in ("conv_id", "formatted", "loss_start", "loss_end")], strict=True):
            if state is None or state[0] != conv:
                finish()
                state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in read_turns(text):
                state[1] += 1
                state[2].update(role + b"\n" + said + b"\n")
            for start, end in zip(starts, ends, strict=True):
                learnt = ESCAPED.sub(rb"\1", text[start:end])
                state[3] += len(learnt.decode())
                state[4].update(learnt)
            state[5] += len(text.decode())
        yield flush(kind)
    finish()
    if done:
        yield flush(kind)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from the template: one row per conversation.

    Turn count and digest of all turns (role, line feed, text, line feed), and
    length and digest of the text under the loss mask, in code points.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    rows = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(_digest_batches, schema)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, store the result, and digest what is read back from it."""
    formatted, _ = RoundTables(turns.sparkSession, "chat").keep(format_conversations(turns), "formatted")
    return conversation_digests(formatted)
