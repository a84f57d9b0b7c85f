"""Repair the turn structure of conversations at least cost.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with the assistant; or nothing at all. Turns may be
kept, given the role that fits, deleted, or inserted without text.

The cheapest edits come from a dynamic program over the turns, last to first.
It keeps its cost vectors only at checkpoints, whose distance grows with the
square root of a conversation's length. A second walk, first to last, works
out the vectors of one block at a time and applies the edits while the texts
stream by. So no task ever holds the texts of a conversation, however long.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns in the last block of a conversation; each earlier block has as many more.
BLOCK = 256

SPACE = " \t\n\x0b\f\r"
_ROLES = "sua"  # initials of system, user and assistant; anything else has code 3
_SOUND, _BLANK, _DUPLICATE, _TRUNCATED = range(4)

# What a conversation has reached: its start, or the role of its last turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {(_START, 0): _SYSTEM, (_START, 1): _USER, (_SYSTEM, 1): _USER, (_ASSISTANT, 1): _USER, (_USER, 2): _ASSISTANT}
_KEEP_TRUNCATED, _REROLE, _DELETE, _INSERT = 3, 3, 4, 3
#: Costs of finishing from each state.
_END = (0, 2 * _INSERT, _INSERT, 0)


def _extra(code: int) -> int:
    return _KEEP_TRUNCATED if code // 4 == _TRUNCATED else 0


@functools.cache
def _costs_before(after: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Least cost from each state through one turn and onwards, given the costs after it."""
    costs = [_DELETE + after[state] for state in range(4)]
    if code // 4 in (_SOUND, _TRUNCATED):
        for state in range(4):
            costs[state] = min(costs[state], _extra(code) + _REROLE + after[_NEXT[state]])
            if (state, code % 4) in _KEPT:
                costs[state] = min(costs[state], _extra(code) + after[_KEPT[state, code % 4]])
    for _ in range(2):  # more than two inserted turns in a row never pay
        costs = [min(costs[state], _INSERT + costs[_NEXT[state]]) for state in range(4)]
    return tuple(costs)


@functools.cache
def _scaled(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The same costs less their least, so that few different vectors occur."""
    return tuple(cost - min(costs) for cost in costs)


@functools.cache
def _edits(after: tuple[int, ...], code: int, state: int) -> tuple[tuple[tuple[str, int], ...], int]:
    """The first edits in ASCII order that keep to the least cost: ``((initial, state reached), ...), cost``."""
    left, edits, cost = _costs_before(after, code), [], 0
    while True:
        if left[state] == _DELETE + after[state]:
            return (*edits, ("D", state)), cost + _DELETE
        if left[state] == _INSERT + left[_NEXT[state]]:
            state, cost = _NEXT[state], cost + _INSERT
            edits.append(("I", state))
            continue
        kept = _KEPT.get((state, code % 4))
        if kept is not None and left[state] == _extra(code) + after[kept]:
            return (*edits, ("K", kept)), cost + _extra(code)
        return (*edits, ("R", _NEXT[state])), cost + _extra(code) + _REROLE


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk turns from last to first; one row per block: where it starts, its turns' codes, the costs after it."""
    block, size, after, costs, last = bytearray(), BLOCK, _END, _END, None
    out: list[tuple] = []

    def close() -> None:
        nonlocal block, size, after
        out.append((*last, bytes(reversed(block)), list(after)))
        block, size, after = bytearray(), size + BLOCK, costs

    for batch in batches:
        ids, codes = batch.column("conv_id").to_pylist(), batch.column("code").to_pylist()
        keys = zip(ids, *(batch.column(name).to_pylist() for name in ("turn", "role", "digest")), strict=True)
        for key, code in zip(keys, codes, strict=True):
            if last is not None and (key[0] != last[0] or len(block) == size):
                close()
                if key[0] != last[0]:
                    size, after, costs = BLOCK, _END, _END
            block.append(code)
            costs = _scaled(_costs_before(costs, code))
            last = key
        if out:
            yield _as_batch(out, batch.schema)
            out = []
    if last is not None:
        close()
        yield _as_batch(out, batch.schema)


def _as_batch(rows: list[tuple], like: pa.Schema) -> pa.RecordBatch:
    types = [like.field(n).type for n in ("conv_id", "turn", "role", "digest")] + [pa.binary(), pa.list_(pa.int64())]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "role", "digest", "codes", "costs"])


class _Walk:
    """One conversation on its way from first to last turn."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.state, self.cost, self.audit = _START, 0, bytearray()
        self.faults, self.illegal, self.role_before = [0, 0, 0, 0], 0, None
        self.first = self.latest = None
        self.turns = 0
        self._blocks: list[tuple[bytes, tuple[int, ...]]] = []
        self._steps: Iterator[tuple[int, tuple[int, ...]]] = iter(())

    def add_block(self, codes: bytes, costs: list[int]) -> None:
        self._blocks.append((codes, tuple(costs)))

    def _next_step(self) -> tuple[int, tuple[int, ...]]:
        step = next(self._steps, None)
        if step is None:
            codes, costs = self._blocks.pop(0)
            after = []
            for code in reversed(codes):
                after.append(costs)
                costs = _scaled(_costs_before(costs, code))
            self._steps = zip(codes, reversed(after), strict=True)
            step = next(self._steps)
        return step

    def take(self, turn: int | None, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """Edit one turn; gives ``(edit, role, text)`` for what stays or comes in."""
        code, after = self._next_step()
        fault, who = divmod(code, 4)
        self.faults[fault] += 1
        if self.role_before is not None and (self.role_before, who) not in ((0, 1), (1, 2), (2, 1)):
            self.illegal += 1
        self.role_before = who
        if turn is not None and turn != self.latest:
            self.turns += 1
            self.first = turn if self.first is None else self.first
            self.latest = turn
        edits, cost = _edits(after, code, self.state)
        self.cost += cost
        for edit, self.state in edits:
            self.audit += edit.encode()
            if edit == "K":
                yield edit, role, text
            elif edit != "D":
                yield edit, _NAMES[self.state], text if edit == "R" else ""

    def finish(self) -> Iterator[tuple[str, str, str]]:
        while _END[self.state]:
            self.state = _NEXT[self.state]
            self.cost += _INSERT
            self.audit += b"I"
            yield "I", _NAMES[self.state], ""

    def gaps(self) -> int:
        return self.latest - self.first + 1 - self.turns if self.turns else 0


def _walks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Walk, tuple[str, str, str] | None]]:
    """Every edited turn with its conversation, and each conversation once more, alone, at its end."""
    walk = None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            conv_id, turn, role, text, codes, costs = row
            if walk is None or walk.conv_id != conv_id:
                if walk is not None:
                    yield from ((walk, kept) for kept in walk.finish())
                    yield walk, None
                walk = _Walk(conv_id)
            if codes is not None:
                walk.add_block(codes, costs)
            else:
                yield from ((walk, kept) for kept in walk.take(turn, role, text))
    if walk is not None:
        yield from ((walk, kept) for kept in walk.finish())
        yield walk, None


def _prepared(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    def or_space(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(" "))

    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        or_space(role).alias("role"), or_space(text).alias("text"),
    )
    return rows.withColumn("digest", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))


def _walked(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns and checkpoints, each conversation in one partition and in order."""
    rows = _prepared(turns, conv_id, turn, role, text)
    trimmed = F.btrim("text", F.lit(SPACE))
    marked = rows.select(
        "conv_id", "turn", "role", "digest",
        (F.instr(F.lit(_ROLES), F.substring("role", 1, 1)) - 1).alias("_who"),
        (trimmed == "").alias("_blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("_open"),
    )
    seen = Window.partitionBy("conv_id", "digest").orderBy("turn")
    fault = (
        F.when(F.col("_blank"), _BLANK)
        .when(F.col("_copy") > 1, _DUPLICATE)
        .when(F.col("_open"), _TRUNCATED)
        .otherwise(_SOUND)
    )
    who = F.when((F.col("_who") < 0) | (F.col("role") == ""), 3).otherwise(F.col("_who"))
    coded = marked.repartition("conv_id").withColumn("_copy", F.row_number().over(seen)).withColumn("code", 4 * fault + who)
    id_type = rows.schema["conv_id"].dataType.simpleString()
    last_first = coded.sortWithinPartitions(*(F.desc(c) for c in ("conv_id", "turn", "role", "digest", "_copy")))
    blocks = last_first.select("conv_id", "turn", "role", "digest", "code").mapInArrow(
        _checkpoints, f"conv_id {id_type}, turn long, role string, digest binary, codes binary, costs array<long>"
    )
    # A block's checkpoint comes just before its first turn.
    both = rows.withColumn("_turn", F.lit(True)).unionByName(blocks.withColumn("_turn", F.lit(False)), allowMissingColumns=True)
    in_order = both.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "_turn")
    return in_order.select("conv_id", "turn", "role", "text", "codes", "costs")


def _batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``limit`` characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, str))
        if size > limit:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of all conversations after the cheapest repair: ``conv_id, position, edit, role, text``.

    ``edit`` is K for a turn kept as it was, R for one with a new role, I for an
    inserted one. Blank turns, and turns whose role and text came before, are
    always deleted. Keeping costs nothing (3 where the text has no end mark), a
    new role or an insertion 3, a deletion 4; among equal costs, the edits that
    come first in ASCII order win. Turns go by ``turn``, nulls first, ties by
    role and then by a hash of the text. A null role or text counts as a space.
    A conversation of which nothing stays gives no rows; nor does an empty table.
    """
    ids = pa.field("conv_id", _arrow_type(turns, conv_id))

    def rows(batches):
        position, of = 0, None
        for walk, kept in _walks(batches):
            position, of = (position if walk is of else 0), walk
            if kept:
                yield walk.conv_id, position, *kept
                position += 1

    schema = pa.schema([ids, ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    id_type = turns.schema[conv_id].dataType.simpleString()
    return _walked(turns, conv_id, turn, role, text).mapInArrow(
        lambda batches: _batches(rows(batches), schema), f"conv_id {id_type}, position long, edit string, role string, text string"
    )


def repair_reports(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """What ``repair_conversations`` finds and does, one row per conversation.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts
    neighbours whose roles don't follow each other. ``audit`` lists the edits'
    initials, deletions (D) included, and ``repaired_sha256`` is the hash of the
    repaired ``role:text`` lines.
    """
    ids = pa.field("conv_id", _arrow_type(turns, conv_id))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def rows(batches):
        digest, lines = hashlib.sha256(), 0
        for walk, kept in _walks(batches):
            if kept:
                digest.update(f"{chr(10) if lines else ''}{kept[1]}:{kept[2]}".encode())
                lines += 1
            else:
                yield walk.conv_id, walk.gaps(), *walk.faults[1:], walk.illegal, walk.cost, walk.audit.decode(), digest.hexdigest()
                digest, lines = hashlib.sha256(), 0

    schema = pa.schema([ids, *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    id_type = turns.schema[conv_id].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in counts)
    return _walked(turns, conv_id, turn, role, text).mapInArrow(
        lambda batches: _batches(rows(batches), schema), f"conv_id {id_type}, {longs}, audit string, repaired_sha256 string"
    )


def _arrow_type(rows: DataFrame, name: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema[name].dataType)
