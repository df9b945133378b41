"""Chat formatting with any template: render ever longer conversations and see what each turn adds.

A template is a function from a list of (role, text) turns to one string; nothing else is known of it. What the
output for n turns adds to the output for n-1 is the nth turn's span. When the longer output does not begin with
the shorter one, the template rewrites history: spans found earlier no longer hold, and the turn is marked.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Characters of formatted text that a task gathers before it passes them on.
BATCH_CHARS = 1 << 21
#: A character from the private use area that stands in for a text while its place is sought.
PLACEHOLDER = "\ue000"

ESCAPED = {"\\": "\\\\", "<": "\\l", "#": "\\h", ":": "\\c"}
_ESCAPE, _PLAIN = str.maketrans(ESCAPED), {v[1]: k for k, v in ESCAPED.items()}
_TURN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Write a text without the characters that control strings are made of; ``unescape`` gives it back."""
    return text.translate(_ESCAPE)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", lambda m: _PLAIN[m[1]], text)


def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: ``### role: text</turn>`` for each turn, control strings inside texts escaped."""
    return "".join(f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns)


def read_turn(formatted: str) -> Turn:
    """The role and text of one turn in the library's own template."""
    found = _TURN.fullmatch(formatted)
    if not found:
        raise ValueError(f"not a formatted turn: {formatted[:80]!r}")
    return unescape(found[1]), unescape(found[2])


def _common(a: str, b: str) -> int:
    """How many characters two strings share at the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class Renderer:
    """Feeds one conversation's turns to a template and reports what each adds.

    The template sees all turns so far, or only the new one and ``look_back`` before it.
    """

    def __init__(self, template: Template, look_back: int | None = None):
        self.template, self.look_back = template, look_back
        self.turns: deque[Turn] = deque()
        self.before = template([])

    def add(self, turn: Turn) -> tuple[str, int, int, bool]:
        """The turn's formatted string, where its text begins and ends in it, and whether history was rewritten.

        Both places are -1 when the template does not show the text in one piece, if at all.
        """
        if self.look_back is not None and len(self.turns) > self.look_back:
            self.turns.popleft()
            self.before = self.template([*self.turns])
        earlier = [*self.turns]
        self.turns.append(turn)
        after, bare = self.template([*self.turns]), self.template([*earlier, (turn[0], PLACEHOLDER)])
        begins = _common(self.before, after)
        rewrites = begins < len(self.before)
        lead = bare.find(PLACEHOLDER, begins)
        end = len(after) - (len(bare) - lead - 1)
        self.before = after
        if lead < 0 or end < lead or after[:lead] != bare[:lead] or after[end:] != bare[lead + 1 :]:
            return after[begins:], -1, -1, rewrites
        return after[begins:], lead - begins, end - begins, rewrites


def in_order(rows: DataFrame, conv_col: str, *order: str) -> DataFrame:
    """Each conversation's rows together and in order, so that a task can stream through them."""
    return rows.repartition(F.col(conv_col)).sortWithinPartitions(conv_col, *order)


def format_conversations(
    turns: DataFrame, template: Template = marked_turns, conv_col: str = "conv_id", turn_col: str = "turn", learn: tuple[str, ...] = ("assistant",), look_back: int | None = None
) -> DataFrame:
    """Format every turn of every conversation; one row per turn.

    Columns: ``conv_col``; ``nth`` from 0; ``role``; ``formatted``, which joined in order is the conversation;
    ``loss_start`` and ``loss_end``, the characters of it that a model learns to write (null for roles not in
    ``learn``); ``rewrites``, true where the template changed what it had written for earlier turns. Turns are taken
    by ``turn_col``, nulls first, ties by role and text. A null role or text is empty.

    Each turn is rendered with all turns before it, which costs the square of a conversation's length. A template that
    writes a turn the same way whatever stands more than ``look_back`` turns before it can be given that number; tasks
    then hold so many turns at a time. For ``marked_turns`` it is 0.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    schema = f"conv {kind}, nth long, role string, formatted string, loss_start int, loss_end int, rewrites boolean"
    names = [part.split()[0] for part in schema.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renderer, current, nth, out, size = None, None, 0, [], 0
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "text")), strict=True):
                if renderer is None or conv != current:
                    renderer, current, nth = Renderer(template, look_back), conv, 0
                formatted, start, end, rewrites = renderer.add((role, text))
                masked = role in learn and start >= 0
                out.append((conv, nth, role, formatted, start if masked else None, end if masked else None, rewrites))
                nth, size = nth + 1, size + len(formatted)
                if size > BATCH_CHARS:
                    yield _batch(out, names, batch.schema.field("conv").type)
                    out, size = [], 0
            if out:
                yield _batch(out, names, batch.schema.field("conv").type)
                out, size = [], 0

    return in_order(rows, "conv", "turn", "role", "text").mapInArrow(work, schema).withColumnRenamed("conv", conv_col)


def _batch(rows: list[tuple], names: list[str], key: pa.DataType) -> pa.RecordBatch:
    kinds = [key, pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def read_back(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Digest each conversation from what ``format_conversations`` wrote with the library's own template.

    Columns: ``conv_col``; ``n_turns``; ``turns_sha256`` of role, newline, text, newline per turn; ``loss_chars`` and
    ``loss_sha256`` of all text under the loss mask; ``formatted_chars``. The hashes run on as turns stream by.
    """
    kind = formatted.schema[conv_col].dataType.simpleString()
    schema = f"conv {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [part.split()[0] for part in schema.split(", ")]
    columns = ["formatted", "loss_start", "loss_end"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, state = [], None
        finish = lambda s: (s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5])
        batch_of = lambda rows: pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], pa.schema(list(zip(names, kinds, strict=True))))
        for batch in batches:
            kinds = [batch.schema.field("conv").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for conv, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv", *columns)), strict=True):
                if state is None or conv != state[0]:
                    if state:
                        done.append(finish(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = read_turn(text)
                state[1] += 1
                state[2].update(f"{role}\n{said}\n".encode())
                state[5] += len(text)
                if start is not None:
                    learned = unescape(text[start:end])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
            if done:
                yield batch_of(done)
                done = []
        if state:
            yield batch_of([finish(state)])

    rows = formatted.select(F.col(conv_col).alias("conv"), "nth", *columns)
    return in_order(rows, "conv", "nth").mapInArrow(work, schema).withColumnRenamed("conv", conv_col)
