"""Repair of chat conversations with the cheapest edits that give well-formed turns.

A well-formed conversation is empty, or has an optional system row and then pairs of user
and assistant rows; the first letter of a role tells its kind.  Blank rows and repeats must be
deleted, and rows whose text breaks off cost extra if they stay.

The edits of a conversation are a path through a lattice: a node is a row and what the
rows kept so far end with, an arc is an edit with its cost.  The auction algorithm finds
the shortest path.  Every node has a price, at first 0, and a path grows from the start.  If the
price of its last node is below the cheapest arc's cost plus the price behind it, the price
rises to that value and the path gives up the node; otherwise the path goes on along that
arc.  Prices never exceed the true cost to the end, so the arcs of the final path are tight, and as
the first in the alphabet is taken of equally cheap arcs, so is the first of the cheapest paths.

A conversation is solved from its end in blocks of ``BLOCK`` rows, each for every state it can be
entered in; a block needs only the four costs behind it.  Then the edits are applied from the
start.  So no task ever holds a whole conversation, however long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
EDIT_COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5

#: What the rows kept so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a row of each kind, by the state before it.
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: Cost of the rows to insert at the end of a conversation.
ENDS = (0, 2 * EDIT_COSTS[INSERT], EDIT_COSTS[INSERT], 0)

_ROLES = {"u": "user", "a": "assistant"}
_SCHEMA = "conv_id bigint, step bigint, edit string, turn bigint, role string, text string, fault string, old_role string"


def made_role(state: int) -> str:
    """The kind of row that an edit can put next: ``u`` or ``a``."""
    return "a" if state == USER else "u"


def arcs(state: int, kind: str) -> list[tuple[str, int, int, int]]:
    """``(edit, cost, rows used, next state)`` at a row, in order of the edits' letters.

    ``kind`` is the first letter of its role, a capital if its text breaks off, or ``-`` if
    it must be deleted.
    """
    made = NEXT[state][made_role(state)]
    found = [(DELETE, EDIT_COSTS[DELETE], 1, state), (INSERT, EDIT_COSTS[INSERT], 0, made)]
    if kind != "-":
        extra = TRUNCATED_COST if kind.isupper() else 0
        if kind.lower() in NEXT[state]:
            found.append((KEEP, EDIT_COSTS[KEEP] + extra, 1, NEXT[state][kind.lower()]))
        found.append((REROLE, EDIT_COSTS[REROLE] + extra, 1, made))
    return found


_ARCS = {(state, kind): arcs(state, kind) for state in range(4) for kind in "suaxSUAX-"}


@lru_cache(maxsize=1 << 16)
def block_edits(kinds: str, behind: tuple[int, ...], entries: int) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Cost and letters of the cheapest edits of a block, for each of its first ``entries`` entry states.

    ``behind`` holds the cost from each state at the block's end to that of the conversation.
    """
    prices = [0] * (4 * len(kinds)) + list(behind)
    last = 4 * len(kinds)
    costs, edits = [], []
    for entry in range(entries):
        path, letters = [entry], []
        while path[-1] < last:
            node = path[-1]
            row, state = divmod(node, 4)
            best = None
            for letter, cost, used, after in _ARCS[state, kinds[row]]:
                beyond = 4 * (row + used) + after
                if best is None or cost + prices[beyond] < best[0]:
                    best = cost + prices[beyond], letter, beyond
            if prices[node] < best[0]:
                prices[node] = best[0]
                if len(path) > 1:
                    path.pop()
                    letters.pop()
            else:
                path.append(best[2])
                letters.append(best[1])
        costs.append(prices[entry])
        edits.append("".join(letters))
    return tuple(costs), tuple(edits)


def with_faults(conversations: DataFrame) -> DataFrame:
    """Rows of ``conversations`` in order, with their ``place`` from 0 and first ``fault``.

    Order is by ``turn``, nulls first, then role and text.  A null role or text is a space.
    Faults: ``blank`` (nothing but white space), ``duplicate`` (role and text seen earlier in the
    conversation) and ``truncated`` (the last character is not ``.``, ``!`` or ``?``).
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")) - 1)
    content = placed.withColumn("content", F.md5(F.concat_ws(":", "role", "text")))
    times = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("place"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("times") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return content.withColumn("times", times).select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each block's edits to its first row; conversations arrive last row first."""
    behind, kinds = ENDS, []
    following = None
    for batch in batches:
        plans = [None] * len(batch)
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "place", "kind"))
        for i, (conversation, place, kind) in enumerate(zip(*columns)):
            if following != (conversation, place):
                behind, kinds = ENDS, []
            following = conversation, place - 1
            kinds.append(kind)
            if place % BLOCK == 0:
                least = min(behind)
                costs, edits = block_edits("".join(reversed(kinds)), tuple(c - least for c in behind), 4 if place else 1)
                behind, kinds = tuple(c + least for c in costs), []
                plans[i] = "|".join(edits)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, pa.string())], names=[*batch.schema.names, "plan"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies the planned edits; conversations arrive first row first."""
    names = ["conv_id", "step", "edit", "turn", "role", "text", "fault", "old_role"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 1, pa.int64(), *[pa.string()] * 4]
    state, step, conversation, letters = NOTHING, 0, None, iter("")
    out: list[tuple] = []

    def inserted() -> None:
        nonlocal state, step
        kind = made_role(state)
        out.append((conversation, step, INSERT, None, _ROLES[kind], "", None, None))
        state, step = NEXT[state][kind], step + 1

    def ended() -> None:
        while ENDS[state]:
            inserted()

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "place", "turn", "role", "text", "fault", "plan"))
        for conv_id, place, turn, role, text, fault, plan in zip(*columns):
            if place == 0:
                ended()
                state, step, conversation = NOTHING, 0, conv_id
            if plan is not None:
                letters = iter(plan.split("|")[state if place else 0])
            while (edit := next(letters)) == INSERT:
                inserted()
            new_role = role
            if edit == REROLE:
                new_role = _ROLES[made_role(state)]
            if edit != DELETE:
                state = NEXT[state][new_role[:1]]
            out.append((conv_id, step, edit, turn, new_role, text, fault, role))
            step += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], names=names)
        out.clear()
    ended()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def repaired(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation (``conv_id, turn, role, text``), row by row.

    ``edit`` tells what happened to a row: ``K`` kept, ``R`` given another role, ``D`` deleted
    or ``I`` inserted with an empty text.  Rows with ``D`` are no part of the repaired conversation.
    ``step`` is their order, ``old_role`` the role before, ``fault`` as in :func:`with_faults`.  Of
    equally cheap repairs the one whose edits come first in the alphabet is taken.  Rows without a
    ``conv_id`` form one conversation.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = with_faults(conversations).withColumn("kind", kind)
    backward = rows.sortWithinPartitions("conv_id", F.desc("place"))
    schema = "conv_id bigint, place int, turn bigint, role string, text string, fault string, kind string, plan string"
    planned = backward.mapInArrow(_plans, schema)
    return planned.sortWithinPartitions("conv_id", "place").mapInArrow(_edited, _SCHEMA)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [*[pa.int64()] * 7, pa.string(), pa.string()]
    done: list[tuple] = []
    counts: dict[str, int] = {}
    audit: list[str] = []
    conversation = first = turn_before = role_before = digest = None

    def finish() -> None:
        gaps = turn_before - first + 1 - counts["turns"] if first is not None else 0
        done.append((conversation, gaps, *[counts[n] for n in names[2:7]], "".join(audit), digest.hexdigest()))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "step", "edit", "turn", "role", "text", "fault", "old_role"))
        for conv_id, step, edit, turn, role, text, fault, old_role in zip(*columns):
            if step == 0:
                if digest:
                    finish()
                counts = dict.fromkeys([*names[2:7], "turns"], 0)
                conversation, first, turn_before, role_before = conv_id, None, None, None
                digest, separator = hashlib.sha256(), ""
                audit.clear()
            audit.append(edit)
            counts["cost"] += EDIT_COSTS[edit]
            if edit != DELETE:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
            if edit == INSERT:
                continue
            if fault:
                counts[fault] += 1
                if fault == "truncated" and edit != DELETE:
                    counts["cost"] += TRUNCATED_COST
            if role_before is not None and role_before[:1] + old_role[:1] not in ("su", "ua", "au"):
                counts["illegal"] += 1
            role_before = old_role
            if turn is not None and turn != turn_before:
                first = turn if first is None else first
                counts["turns"] += 1
                turn_before = turn
        yield batch_of(done)
        done.clear()
    if digest:
        finish()
        yield batch_of(done)


def repair_report(repairs: DataFrame) -> DataFrame:
    """One row per conversation from the result of :func:`repaired`, which must come as it is.

    ``gaps``: turn numbers missing between the first and the last; number of rows with each fault;
    ``illegal``: neighbours whose roles don't follow each other; ``cost`` and ``audit``: total
    cost and letters of the edits; ``repaired_sha256``: digest of the repaired ``role:text`` lines.
    """
    schema = (
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, repaired_sha256 string"
    )
    return repairs.mapInArrow(_reports, schema)
