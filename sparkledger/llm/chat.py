r"""Chat conversations as training text, proven to read back.

Each turn is rendered as ``<|im_start|>role``, a line feed, its text and
``<|im_end|>`` with a line feed.  A backslash before ``<``, ``[`` or another
backslash is an escape.  A text that holds control strings or such backslashes
itself would read back differently; so every rendered turn is parsed again, and
its text is escaped more strictly until the parser returns it unchanged: first
not at all, then where a control string or an escape begins, and at last at
every character that an escape can protect, which always reads back.

A conversation is a run of rows, one per turn, so its length has no bound; its
text is theirs put together.  ``loss_start`` and ``loss_end`` mark the part of
a turn that the loss counts: the text of an assistant.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.session import ship_package

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Strings that the template or common tokenizers give a meaning.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "<pad>",
           "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = "|".join(map(re.escape, CONTROL))
#: What needs an escape, from nothing to everything that can have one.
STRICTER = (None, re.compile(rf"\\(?=[\\<\[]|\Z)|(?={_CONTROL})[<\[]"), re.compile(r"[\\<\[]"))
_READ = re.compile(rf"\\([\\<\[])|({_CONTROL})")
LOSS_ROLE = "assistant"

TURN_SCHEMA = "conv_id long, turn long, role string, formatted string, loss_start int, loss_end int"


class Malformed(ValueError):
    """Rendered text that breaks the grammar."""


def _read_text(rendered: str, start: int) -> tuple[str, int]:
    """The text from ``start`` to the next control string, unescaped, and where that string is."""
    out, at = [], start
    while found := _READ.search(rendered, at):
        out.append(rendered[at:found.start()])
        if found[2]:
            return "".join(out), found.start()
        out.append(found[1])
        at = found.end()
    raise Malformed("a turn has no end")


def parse(rendered: str) -> list[tuple[str, str]]:
    """The turns ``(role, text)`` of rendered text; raises ``Malformed`` for anything else."""
    turns, at = [], 0
    while at < len(rendered):
        if not rendered.startswith(OPEN, at):
            raise Malformed("a turn begins with its mark")
        head, end = _read_text(rendered, at + len(OPEN))
        if not rendered.startswith(CLOSE, end):
            raise Malformed("a control string inside a turn")
        role, line, text = head.partition("\n")
        if not line:
            raise Malformed("a turn has a role and a text")
        turns.append((role, text))
        at = end + len(CLOSE)
    return turns


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A rendered turn and the place of its text in it."""
    for strict in STRICTER:
        escape = (lambda s: s) if strict is None else lambda s: strict.sub(lambda m: "\\" + m[0], s)
        head = f"{OPEN}{escape(role)}\n"
        body = escape(text)
        rendered = head + body + CLOSE
        try:
            if parse(rendered) == [(role, text)]:
                return rendered, len(head), len(head) + len(body)
        except Malformed:
            continue
    raise Malformed(f"the role {role!r} has a line feed")


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, formatted, loss_start, loss_end`` for each row of ``conv_id, turn, role, text``.

    A null text or role counts as empty; line feeds in a role become spaces.
    Extra columns are ignored.
    """
    ship_package(turns.sparkSession)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            done = [render_turn(r, t) for r, t in zip(roles, texts)]
            loss = [(a, b) if r == LOSS_ROLE else (None, None) for r, (_, a, b) in zip(roles, done)]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), batch.column("turn"), batch.column("role"), pa.array([d[0] for d in done], pa.string()),
                pa.array([a for a, _ in loss], pa.int32()), pa.array([b for _, b in loss], pa.int32())],
                names=["conv_id", "turn", "role", "formatted", "loss_start", "loss_end"])

    empty = F.lit("")
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.translate(F.coalesce("role", empty), "\n", " ").alias("role"),
                        F.coalesce("text", empty).alias("text")).mapInArrow(render, TURN_SCHEMA)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``, read from formatted turns.

    The turns of a conversation pass in order through one running hash, so a
    conversation of any length needs no more memory than a batch.  Turns with
    one number are in order of role and text; turns without one come last.
    """
    ship_package(formatted.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def result() -> pa.RecordBatch:
            n, turns, loss_chars, loss, chars = state
            return pa.RecordBatch.from_pydict({
                "conv_id": pa.array([now], pa.int64()), "n_turns": [n], "turns_sha256": [turns.hexdigest()],
                "loss_chars": [loss_chars], "loss_sha256": [loss.hexdigest()], "formatted_chars": [chars]})

        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != now:
                    if state is not None:
                        yield result()
                    now, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(row["formatted"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                if row["loss_start"] is not None:
                    masked, _ = _read_text(row["formatted"][:row["loss_end"]] + CLOSE, row["loss_start"])
                    state[2] += len(masked)
                    state[3].update(masked.encode())
                state[4] += len(row["formatted"])
        if state is not None:
            yield result()

    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "role", "formatted")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
