"""Repair of conversations whose turns got lost, mixed up, emptied, repeated or cut off.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn. A table-driven parser with several stacks at once (generalised LR) reads
the turns in order. At every turn each stack may keep it, give it the role of user or
assistant, delete it, or first insert an empty turn; each edit has its cost. Stacks share
what lies below their tops, and of stacks with equal tops only the one with the least (cost,
edits) goes on, so a turn takes the same small time in a conversation of any length.

Turns with a fault: blank (no text but white space), duplicate (role and text of an earlier
turn) or truncated (no closing mark at the end). Blank and duplicate turns must be deleted;
a truncated turn that stays adds to the cost.

Conversations are sorted and streamed through tasks. A turn is let go once all stacks agree
on its edit; what a task remembers of a conversation is a short hash for each distinct turn.

Defined cases: turns come in order of their number, a null number first, equal numbers by
role and text; a null role counts as an unknown one, a null text as empty; rows without a
conversation id form one conversation; a conversation of no sound turns ends up empty; no
rows give no rows; extra columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# No stack is ever worth more than this above another: two inserted turns and a deleted one bring any stack in line with any other.
WORTH = 2 * COST[INSERT] + COST[DELETE]
WHITE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
PENDING = 32
REPAIRED = "conv_id long, place long, edit string, cost int, fault string, turn long, old_role string, role string, text string"

# The parser of: conversation = nothing | pairs;  pairs = u a | s u a | pairs u a.
SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 4}, 2: {"a": 6}, 3: {"u": 5}, 4: {"a": 7}, 5: {"a": 8}}
REDUCE = {6: 2, 7: 3, 8: 3}
AFTER_PAIRS = {0: 3}
COMPLETE = {0, 3}


class Stack(NamedTuple):
    """A parser state on top of the stack it was pushed on; stacks share what lies below."""

    state: int
    below: Stack | None = None

    def shifted(self, role: str) -> Stack | None:
        """The stack after a turn of ``role``, reduced where a rule is complete; None where the grammar has no such turn."""
        state = SHIFT[self.state].get(role)
        if state is None:
            return None
        stack = Stack(state, self)
        if state in REDUCE:
            for _ in range(REDUCE[state]):
                stack = stack.below
            stack = Stack(AFTER_PAIRS[stack.state], stack)
        return stack

    def assigned(self) -> str | None:
        """The role that a turn must have here if it is to be the user's or the assistant's."""
        return next((r for r in ROLES if r in SHIFT[self.state]), None)


class Turn(NamedTuple):
    number: int | None
    role: str | None
    text: str
    fault: str | None


def fault_of(role: str | None, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn, given hashes of the earlier ones."""
    last = text.rstrip(WHITE)[-1:]
    digest = blake2b(f"{role is None}{role}\0{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    known = digest in seen
    seen.add(digest)
    return "blank" if not last else "duplicate" if known else "truncated" if last not in ".!?" else None


class Repair:
    """The stacks that are left after the turns of a conversation so far, and the turns not yet decided."""

    def __init__(self):
        self.base, self.turns, self.seen, self.place = Stack(0), [], set(), 0
        self.tops = self._with_inserts({self.base: (0, "")})

    @staticmethod
    def _merge(tops: dict[Stack, tuple[int, str]], stack: Stack | None, cost: int, edits: str) -> bool:
        if stack is None or tops.get(stack, (cost + 1,)) <= (cost, edits):
            return False
        tops[stack] = cost, edits
        return True

    def _with_inserts(self, tops: dict[Stack, tuple[int, str]]) -> dict[Stack, tuple[int, str]]:
        """Add the stacks that inserted turns lead to."""
        open_ = list(tops)
        while open_:
            stack = open_.pop()
            cost, edits = tops[stack]
            after = stack.shifted(stack.assigned())
            if self._merge(tops, after, cost + COST[INSERT], edits + INSERT):
                open_.append(after)
        return tops

    def read(self, number: int | None, role: str | None, text: str | None) -> Iterator[tuple]:
        """Take the next turn; yield the edits that have become certain."""
        turn = Turn(number, role, text or "", fault_of(role, text or "", self.seen))
        self.turns.append(turn)
        tops, extra = {}, TRUNCATED_COST if turn.fault == "truncated" else 0
        for stack, (cost, edits) in self.tops.items():
            self._merge(tops, stack, cost + COST[DELETE], edits + DELETE)
            if turn.fault not in ("blank", "duplicate"):
                self._merge(tops, stack.shifted((role or " ")[:1]), cost + COST[KEEP] + extra, edits + KEEP)
                self._merge(tops, stack.shifted(stack.assigned()), cost + COST[REROLE] + extra, edits + REROLE)
        worth = min(cost for cost, _ in tops.values()) + WORTH
        self.tops = self._with_inserts({stack: top for stack, top in tops.items() if top[0] <= worth})
        if len(self.turns) >= PENDING:
            yield from self._settle(commonprefix([edits for _, edits in self.tops.values()]))

    def end(self) -> Iterator[tuple]:
        """Settle what is left by the cheapest complete conversation."""
        yield from self._settle(min(top for stack, top in self.tops.items() if stack.state in COMPLETE)[1])

    def _settle(self, edits: str) -> Iterator[tuple]:
        """Apply ``edits`` to the oldest undecided turns, and take them off all stacks."""
        used = 0
        for edit in edits:
            role, turn = self.base.assigned(), Turn(None, None, "", None)
            if edit != INSERT:
                turn, used = self.turns[used], used + 1
            if edit == KEEP:
                role = turn.role[:1]
            cost = COST[edit] + (TRUNCATED_COST if edit != DELETE and turn.fault == "truncated" else 0)
            if edit != DELETE:
                self.base = self.base.shifted(role)
            named = turn.role if edit == KEEP else None if edit == DELETE else ROLES[role]
            yield self.place, edit, cost, turn.fault, turn.number, turn.role, named, turn.text
            self.place += 1
        del self.turns[:used]
        self.tops = {stack: (cost, own[len(edits):]) for stack, (cost, own) in self.tops.items()}


def in_runs(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each edit, in order: conv_id, place, edit (K keep, R new role, D delete, I insert), cost, fault, turn and
    old_role (as they were), role (null for a deleted turn) and text. The repaired conversation is all rows but the deleted.
    """
    schema = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind])
                        for name, kind in (column.split() for column in REPAIRED.split(", "))])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            current, repair = None, None
            for conversation, *own in in_runs(batches, ["conv_id", "turn", "role", "text"]):
                if repair is None or conversation != current:
                    if repair is not None:
                        yield from ((current, *edit) for edit in repair.end())
                    current, repair = conversation, Repair()
                yield from ((current, *edit) for edit in repair.read(*own))
            if repair is not None:
                yield from ((current, *edit) for edit in repair.end())

        yield from in_batches(rows(), schema)

    ordered = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"),
                           F.col(text).alias("text")).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(repaired, REPAIRED)


class Report:
    """What was found in one conversation and what became of it."""

    def __init__(self, conversation: int | None):
        self.conversation, self.cost, self.audit, self.digest, self.empty = conversation, 0, [], sha256(), True
        self.faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.first = self.last = None
        self.numbers = self.illegal = 0
        self.before = None

    def add(self, edit: str, cost: int, fault: str | None, turn: int | None, old_role: str | None, role: str | None, text: str) -> None:
        self.cost += cost
        self.audit.append(edit)
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
            initial = (old_role or " ")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, which must come as that returns it: the missing turn numbers
    (gaps), its faults by kind, neighbouring roles out of order (illegal), the cost and the edits of its repair (audit), and
    a digest of the repaired ``role:text`` lines."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([*((n, pa.int64()) for n in names), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            report = None
            for conversation, *own in in_runs(batches, ["conv_id", "edit", "cost", "fault", "turn", "old_role", "role", "text"]):
                if report is None or conversation != report.conversation:
                    if report is not None:
                        yield report.row()
                    report = Report(conversation)
                report.add(*own)
            if report is not None:
                yield report.row()

        yield from in_batches(rows(), schema)

    return repaired.mapInArrow(reports, ", ".join(f"{n} long" for n in names) + ", audit string, repaired_sha256 string")
