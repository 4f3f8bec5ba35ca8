"""Repair of conversations that lost their order of speakers.

A clean conversation may begin with a system message and then alternates between
user and assistant, who speaks last.  Rows that are blank, repeated or cut off
are faults.  A repair edits rows one after another:

=====  ======================================================  ====
edit   meaning                                                 cost
=====  ======================================================  ====
K      keep the row                                            0
R      give the row to the speaker whose turn it is            2
D      delete the row; blank and repeated rows have to go      3
I      insert an empty message of the speaker whose turn it is 2
=====  ======================================================  ====

A cut-off row that stays costs 1 more.  The audit of a repair is the string of
its edits; of all cheapest repairs the one with the least audit is taken.

A dynamic programme finds the cost from every place and state to the end.  The
edits on cheapest paths are then ranked by the audits that they begin, of length
1, 2, 4 and so on, each from two ranks of half that length; every rank comes with
a pointer to the edit after those.  The least path is read off through these
doubled pointers, twice as far at each step.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Edits in ASCII order, and what each costs.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
COSTS = (3, 2, 0, 2)
#: More for a cut-off row that is kept or given to another speaker.
CUT_OFF_COST = 1

#: States are what was said last: nothing yet, system, user, assistant.  An answer leads to the next state.
ANSWER = np.array([2, 2, 3, 2])
SPEAKER = {2: "user", 3: "assistant"}
#: The state after keeping a row with role s, u, a or another one; -1 where its turn has not come.
KEPT = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
_NEVER = 1 << 40

#: Rows after which the conversations read so far are repaired together.
ROWS_AT_ONCE = 20_000
#: Bytes of text that a task holds in memory before it turns to its temporary folder.
TEXT_IN_MEMORY = 64 << 20

_WHITE = "\t\n\x0b\x0c\r "
_SOLID = re.compile(r"[^\x20\x09-\x0D]")


def _with_inserts(cost: np.ndarray) -> np.ndarray:
    """Costs by state when messages may also be inserted first."""
    user, assistant = cost[:, 2].copy(), cost[:, 3].copy()
    cost[:, 2] = np.minimum(user, COSTS[INSERT] + assistant)
    cost[:, 3] = np.minimum(assistant, COSTS[INSERT] + user)
    cost[:, :2] = np.minimum(cost[:, :2], COSTS[INSERT] + cost[:, 2:3])
    return cost


def _row_edits(role: np.ndarray, gone: np.ndarray, cut: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each edit of a row: its number, the state it leads to from each state, and its cost."""
    states = np.broadcast_to(np.arange(4), (len(role), 4))
    stays = np.where(gone, _NEVER, CUT_OFF_COST * cut)[:, None]
    kept = KEPT[role]
    return [
        (DELETE, states, np.full((len(role), 4), COSTS[DELETE])),
        (KEEP, np.maximum(kept, 0), np.where(kept < 0, _NEVER, stays + COSTS[KEEP])),
        (REROLE, np.broadcast_to(ANSWER, states.shape), np.broadcast_to(stays + COSTS[REROLE], states.shape)),
    ]


def cheapest_audits(role: np.ndarray, gone: np.ndarray, cut: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The cost and the least audit of the cheapest repair of each conversation.

    Rows of all conversations lie after one another, ``sizes`` of them in each:
    ``role`` is 0 to 3 for s, u, a and others, ``gone`` marks rows that have to
    be deleted and ``cut`` those cut off.
    """
    count = len(sizes)
    ends = np.cumsum(sizes)
    # Every conversation has a place for each row and one behind its last row.
    place = np.arange(len(role)) + np.repeat(np.arange(count), sizes)
    last = ends + np.arange(count)
    cost = np.zeros((len(role) + count, 4), np.int64)
    cost[last] = _with_inserts(np.tile([0, _NEVER, _NEVER, 0], (count, 1)))
    by_size = np.argsort(-sizes, kind="stable")
    longest_first = sizes[by_size]
    for back in range(1, int(sizes.max(initial=0)) + 1):
        # All conversations that have a row so far from their end.
        row = ends[by_size[: np.searchsorted(-longest_first, -back, side="right")]] - back
        after = cost[place[row] + 1]
        choices = [np.take_along_axis(after, to, 1) + price for _, to, price in _row_edits(role[row], gone[row], cut[row])]
        cost[place[row]] = _with_inserts(np.minimum.reduce(choices))

    # Edits on cheapest paths, as arcs from a place and state to the next.
    letters, tails, heads = [], [], []

    def add(letter: int, at: np.ndarray, to: np.ndarray, price: np.ndarray | int, step: int) -> None:
        cheapest = (cost[at] == price + cost[(at + step)[:, None], to]) & (cost[at] < _NEVER)
        where, state = np.nonzero(cheapest)
        letters.append(np.full(len(where), letter))
        tails.append(at[where] * 4 + state)
        heads.append((at[where] + step) * 4 + to[where, state])

    for letter, to, price in _row_edits(role, gone, cut):
        add(letter, place, to, price, 1)
    everywhere = np.arange(len(cost))
    add(INSERT, everywhere, np.broadcast_to(ANSWER, cost.shape), COSTS[INSERT], 0)
    # A last arc stands for the end of every path and leads to itself.
    letter = np.concatenate([*letters, [-1]])
    tail, head = np.concatenate(tails), np.concatenate(heads)
    end = len(letter) - 1

    rank = letter + 1
    least = np.full(cost.size, end)
    # Edits of one place and state differ in their letter, so the last one written is the least.
    order = np.argsort(-rank[:-1], kind="stable")
    least[tail[order]] = order
    pointer = np.append(least[head], end)
    path = least[(ends - sizes + np.arange(count)) * 4][:, None]
    audits = [""] * count
    names = np.frombuffer(EDITS.encode(), np.uint8)
    open_ = np.arange(count)
    while len(open_):
        finished = path[:, -1] == end
        for k, arcs in zip(open_[finished].tolist(), path[finished], strict=True):
            audits[k] = names[letter[arcs[arcs != end]]].tobytes().decode()
        open_, path = open_[~finished], path[~finished]
        # Ranks of twice the length; paths of equal rank go on alike, whichever pointer is followed.
        path = np.hstack([path, pointer[path]])
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    return cost[ends - sizes + np.arange(count), 0], audits


@dataclass
class _Conversation:
    """What is kept of a conversation while its texts are spooled."""

    key: object
    roles: list[str] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    faults: list[int] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)
    turns: list[int] = field(default_factory=list)

    def add(self, turn: int | None, role: str, text: str, raw: bytes) -> None:
        said = hashlib.blake2b(role.encode() + b"\0" + raw, digest_size=16).digest()
        # Fault numbers: 0 none, 1 blank, 2 duplicate, 3 truncated.
        if not _SOLID.search(text):
            fault = 1
        elif said in self.seen:
            fault = 2
        else:
            fault = 0 if text.rstrip(_WHITE)[-1] in ".!?" else 3
        self.seen.add(said)
        self.roles.append(role)
        self.lengths.append(len(raw))
        self.faults.append(fault)
        if turn is not None and turn not in self.turns[-1:]:
            self.turns.append(turn)

    def report(self) -> dict[str, int]:
        first = [r[:1] for r in self.roles]
        return {
            "gaps": self.turns[-1] - self.turns[0] + 1 - len(self.turns) if self.turns else 0,
            **{name: self.faults.count(k) for k, name in enumerate(("blank", "duplicate", "truncated"), 1)},
            "illegal": sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(first, first[1:], strict=False)),
        }


def _repaired_rows(talk: _Conversation, audit: str, texts) -> Iterator[tuple[str, str, bytes]]:
    """Edit, role and text of every row that a repair leaves; ``texts`` stands at the first text."""
    state, row = 0, 0
    for edit in audit:
        letter = EDITS.index(edit)
        role, text = SPEAKER.get(int(ANSWER[state])), b""
        if letter != INSERT:
            text = texts.read(talk.lengths[row])
            row += 1
        if letter == DELETE:
            continue
        if letter == KEEP:
            role = talk.roles[row - 1]
            state = int(KEPT["sua".index(role[0]), state])
        else:
            state = int(ANSWER[state])
        yield edit, role, text


def _repair(rows: Iterator[tuple]) -> Iterator[tuple[_Conversation, int, str, Iterator[tuple[str, str, bytes]]]]:
    """Each conversation of sorted rows with its cost, its audit and its repaired rows, to be read before the next."""
    talks: list[_Conversation] = []
    held = 0
    texts = tempfile.SpooledTemporaryFile(TEXT_IN_MEMORY)

    def repaired():
        codes = np.array([("sua".find(r[:1]) if r else 3) % 4 for t in talks for r in t.roles], np.int64)
        faults = np.array([f for t in talks for f in t.faults], np.int64)
        sizes = np.array([len(t.roles) for t in talks], np.int64)
        costs, audits = cheapest_audits(codes, (faults == 1) | (faults == 2), faults == 3, sizes)
        start = 0
        for talk, cost, audit in zip(talks, costs.tolist(), audits, strict=True):
            texts.seek(start)
            yield talk, cost, audit, _repaired_rows(talk, audit, texts)
            start += sum(talk.lengths)

    for key, turn, role, text in rows:
        if not talks or talks[-1].key != key:
            if held >= ROWS_AT_ONCE:
                yield from repaired()
                talks, held = [], 0
                texts.close()
                texts = tempfile.SpooledTemporaryFile(TEXT_IN_MEMORY)
            talks.append(_Conversation(key))
        raw = (text or "").encode()
        texts.write(raw)
        talks[-1].add(turn, role or "", text or "", raw)
        held += 1
    if talks:
        yield from repaired()
    texts.close()


def _by_conversation(turns: DataFrame, columns: list[str], make: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """Apply ``make`` to the rows of whole conversations in order."""
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held, size = [], 0
        for out, weight in make(rows):
            held.append(out)
            size += weight
            if size >= 1 << 22:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in held], kinds)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in held], kinds)

    kinds = to_arrow_schema(schema)
    key, turn, role, text = columns
    ordered = turns.select(*columns).repartition(key).sortWithinPartitions(key, F.asc_nulls_first(turn), role, text)
    return ordered.mapInArrow(run, schema)


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The rows of every conversation after its cheapest repair: id, ``place`` from 0 on, ``edit``, role and text.

    Rows are taken by turn, those without one first; rows of equal turn by role
    and text.  Null roles and texts count as empty; a row
    without a role can't be kept as it is.  A conversation of which
    nothing is left gives no rows, and neither does an empty table.  Other
    columns are ignored.

    A conversation is repaired as a whole in one task.  The task keeps some bytes
    for each of its rows, as the audit itself does; texts are only streamed.
    """

    def make(rows: Iterator[tuple]) -> Iterator[tuple]:
        for talk, _, _, repaired in _repair(rows):
            for place, (edit, role, text) in enumerate(repaired):
                yield (talk.key, place, edit, role, text.decode()), len(text) + 64

    fields = [StructField(id_col, turns.schema[id_col].dataType), *StructType.fromDDL("place long, edit string").fields]
    schema = StructType([*fields, StructField(role_col, turns.schema[role_col].dataType), StructField(text_col, turns.schema[text_col].dataType)])
    return _by_conversation(turns, [id_col, turn_col, role_col, text_col], make, schema)


_REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def repair_report(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults, cost, audit and a digest of the repaired ``role:text`` lines of every conversation.

    Each row counts for its first fault only: blank, said before with the same
    role, or cut off (its last visible character ends no sentence).  ``gaps`` are
    turns missing between the first and the last, ``illegal`` neighbours that may
    not follow each other.  Odd rows are treated as by ``repair_conversations``.
    """

    def make(rows: Iterator[tuple]) -> Iterator[tuple]:
        for talk, cost, audit, repaired in _repair(rows):
            digest = hashlib.sha256()
            for k, (_, role, text) in enumerate(repaired):
                digest.update(b"\n" * (k > 0) + role.encode() + b":" + text)
            yield (talk.key, *talk.report().values(), cost, audit, digest.hexdigest()), len(audit) + 256

    schema = StructType([StructField(id_col, turns.schema[id_col].dataType), *StructType.fromDDL(_REPORT).fields])
    return _by_conversation(turns, [id_col, turn_col, role_col, text_col], make, schema)
