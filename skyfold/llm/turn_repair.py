"""Conversation repair: the cheapest edits that give a conversation a legal order of roles.

A legal conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Four states say where an output conversation stands, so the
edits of one turn are a small table of moves between states.  The cheapest
script is rebuilt by divide and conquer: costs from the front and costs from the
back meet in the middle of the turns, which fixes the state there, and both
halves are solved alike.  That keeps four numbers at a time, not four per turn.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
USER, ASSISTANT = "user", "assistant"

# Where an output conversation stands: nothing written, after a system, a user or an assistant turn.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
# The role that an edit can write next in each state, and what completes a conversation that ends there.
NEXT_ROLE = (USER, USER, ASSISTANT, USER)
CLOSING = ("", INSERT * 2, INSERT, "")
# Rows of one conversation beyond this many bytes wait on the task's disk.
SPOOL_BYTES = 1 << 24
BATCH_ROWS = 2048

SCRIPT_SCHEMA = ("conv_id {}, step bigint, edit string, fault string, turn {}, role string, text string, "
                 "new_role string")


def _write(state: int) -> int:
    """The state after the next user or assistant turn."""
    return ANSWERED if state == ASKED else ASKED


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(from, to, cost, edits) of one turn.

    An insertion follows a deletion beside it, since both orders cost the same
    and the first reads smaller, so ``ID`` is never needed.
    """
    moves = [(s, s, DELETE_COST, DELETE) for s in range(4)]
    if fault in (BLANK, DUPLICATE):
        return moves
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for start in range(4):
        for at, cost, before in ((start, extra, ""), (_write(start), extra + INSERT_COST, INSERT)):
            if initial == "s" and at == EMPTY:
                moves.append((start, SYSTEM, cost, before + KEEP))
            if initial == NEXT_ROLE[at][0]:
                moves.append((start, _write(at), cost, before + KEEP))
            else:
                moves.append((start, _write(at), cost + REROLE_COST, before + REROLE))
    return moves


MOVES = {(initial, fault): _moves(initial, fault)
         for initial in ("s", "u", "a", "") for fault in (None, BLANK, DUPLICATE, TRUNCATED)}


def _forward(turns: list, first: int, last: int, start: int) -> dict[int, tuple[int, int]]:
    """Cost of reaching each state after turns ``first`` to ``last - 1``, and its rank.

    Ranks order the states by the smallest of their cheapest scripts.  No such
    script begins another one, so what follows never changes that order.
    """
    reached = {start: (0, 0)}
    for turn in turns[first:last]:
        best: dict[int, tuple[int, int, str]] = {}
        for origin, to, cost, edits in MOVES[turn]:
            if origin in reached:
                way = (reached[origin][0] + cost, reached[origin][1], edits)
                if to not in best or way < best[to]:
                    best[to] = way
        order = sorted(best, key=lambda s: best[s][1:])
        reached = {s: (best[s][0], rank) for rank, s in enumerate(order)}
    return reached


def _backward(turns: list, first: int, last: int, end: int) -> dict[int, int]:
    """Cost of going from each state before turn ``first`` to state ``end`` after turn ``last - 1``."""
    left = {end: 0}
    for turn in reversed(turns[first:last]):
        costs: dict[int, int] = {}
        for origin, to, cost, _ in MOVES[turn]:
            if to in left:
                costs[origin] = min(costs.get(origin, cost + left[to]), cost + left[to])
        left = costs
    return left


def _between(turns: list, first: int, last: int, start: int, end: int) -> list[str]:
    """Edits of each turn from ``first`` to ``last - 1`` on the cheapest way from state to state."""
    if last - first == 1:
        ways = [(cost, edits) for origin, to, cost, edits in MOVES[turns[first]] if (origin, to) == (start, end)]
        return [min(ways)[1]]
    middle = (first + last) // 2
    ahead, behind = _forward(turns, first, middle, start), _backward(turns, middle, last, end)
    meet = min(ahead.keys() & behind.keys(), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    return _between(turns, first, middle, start, meet) + _between(turns, middle, last, meet, end)


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, list[str]]:
    """Cost and edits of the cheapest script for turns given as (initial of the role, fault).

    There is one string of edits per turn and one for what is inserted at the
    end.  Of equally cheap scripts it is the one whose edits, joined, come
    first in ASCII order.  Initials other than s, u and a are given as ``""``.
    """
    ends = _forward(turns, 0, len(turns), EMPTY)
    total = {s: cost + INSERT_COST * len(CLOSING[s]) for s, (cost, _) in ends.items()}
    end = min(ends, key=lambda s: (total[s], ends[s][1]))
    edits = _between(turns, 0, len(turns), EMPTY, end) if turns else []
    return total[end], [*edits, CLOSING[end]]


def _fault(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn; ``seen`` holds digests of the turns before it and takes this one's."""
    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    again = digest in seen
    seen.add(digest)
    said = re.search(r"[^ \t-\r](?=[ \t-\r]*\Z)", text)
    if said is None:
        return BLANK
    if again:
        return DUPLICATE
    return None if said[0] in ".!?" else TRUNCATED


def _script(conv_id, spool, kinds: list) -> Iterator[tuple]:
    """The edit script of one conversation, row by row, from its spooled turns."""
    _, edits = cheapest_edits(kinds)
    spool.seek(0)
    state, step = EMPTY, 0
    for n, todo in enumerate(edits):
        for edit in todo:
            if edit == INSERT:
                yield conv_id, step, edit, None, None, None, None, NEXT_ROLE[state]
                state = _write(state)
            else:
                turn, role, text = pickle.load(spool)
                kept = {KEEP: role, REROLE: NEXT_ROLE[state], DELETE: None}[edit]
                yield conv_id, step, edit, kinds[n][1], turn, role, text, kept
                if edit != DELETE:
                    state = SYSTEM if edit == KEEP and kinds[n][0] == "s" else _write(state)
            step += 1


def _scripts(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Edit scripts of conversations whose turns (id, turn, role, text) come in order."""
    with tempfile.SpooledTemporaryFile(SPOOL_BYTES) as spool:
        current, kinds, seen = None, [], set()
        for conv_id, turn, role, text in rows:
            if kinds and conv_id != current:
                yield from _script(current, spool, kinds)
                spool.seek(0)
                spool.truncate()
                kinds, seen = [], set()
            current = conv_id
            kinds.append((role[:1] if role[:1] in ("s", "u", "a") else "", _fault(role, text, seen)))
            pickle.dump((turn, role, text), spool)
        if kinds:
            yield from _script(current, spool, kinds)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*[column.to_pylist() for column in batch.slice(start, BATCH_ROWS).columns])


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if size > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow_schema(frame_schema) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(frame_schema)


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The edit script of every conversation: one row per edit, in order of ``step`` from 0.

    ``edit`` is K (keep), R (give another role), D (delete) or I (insert an
    empty turn).  ``turn``, ``role`` and ``text`` are the turn as it came, null
    for an insertion; ``new_role`` is the role it has in the repaired
    conversation, null if it was deleted.  ``fault`` is the turn's first fault:
    ``blank`` (only white space), ``duplicate`` (role and text came before) or
    ``truncated`` (does not end with . ! or ?).  Blank and duplicate turns are
    always deleted.

    Turns are taken in order of ``turn``, nulls first, equal ones by role and
    text.  Null roles and texts count as empty.  Rows with a null conversation
    id form one conversation.  Other columns are left out, and an empty table
    gives no rows.  Each partition holds whole conversations in order and is read
    as a stream; a very long conversation waits on disk while its script is found.
    """
    said = rows.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
                       F.coalesce(F.col(role), F.lit("")).alias("role"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    types = dict(said.dtypes)
    script = said.sparkSession.createDataFrame([], SCRIPT_SCHEMA.format(types["conv_id"], types["turn"])).schema
    arrow = _arrow_schema(script)
    return ordered.mapInArrow(lambda batches: _batches(_scripts(_rows(batches)), arrow), script)


REPORT_SCHEMA = ("conv_id {}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                 "cost bigint, audit string, repaired_sha256 string")
LEGAL_PAIRS = ("su", "ua", "au")


class _Report:
    """What one edit script says about its conversation, added up edit by edit."""

    def __init__(self, conv_id):
        self.conv_id, self.faults, self.audit = conv_id, dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), []
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.before = None
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, edit, fault, turn, role, text, new_role) -> None:
        self.audit.append(edit)
        self.cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
        self.cost += TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            self.illegal += self.before is not None and self.before + role[:1] not in LEGAL_PAIRS
            self.before = role[:1]
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if new_role is not None:
            line = f"{new_role}:{text or ''}"
            self.digest.update(("\n" * (self.lines > 0) + line).encode("utf-8", "surrogatepass"))
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def _reports(rows: Iterable[tuple]) -> Iterator[tuple]:
    report = None
    for conv_id, step, *edit in rows:
        if step == 0:
            if report is not None:
                yield report.row()
            report = _Report(conv_id)
        report.add(*edit)
    if report is not None:
        yield report.row()


def repair_reports(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last one,
    ``illegal`` neighbouring turns whose roles may not follow each other, both
    before the repair.  ``repaired_sha256`` is the digest of the repaired turns
    as lines ``role:text``.  Odd rows are treated as in :func:`repair_conversations`.
    """
    script = repair_conversations(rows)
    schema = script.sparkSession.createDataFrame([], REPORT_SCHEMA.format(dict(script.dtypes)["conv_id"])).schema
    arrow = _arrow_schema(schema)
    # Scripts leave each task whole and in order, so the report reads them where they are.
    return script.mapInArrow(lambda batches: _batches(_reports(_rows(batches)), arrow), schema)
