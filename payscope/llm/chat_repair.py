"""Repair of conversations: the cheapest edits that restore the order of roles.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Turns can be kept, given another role, deleted or
inserted, each at a cost.  The costs are found backwards over states that say
which role is due.  Among the cheapest repairs, the one whose edits read first
in the alphabet is taken: the nodes of the cheapest edits are ranked by their
next 1, 2, 4, ... edits, each rank following from two ranks of half the length,
and the same doubled pointers then lead along the least path.

Conversations of any length are repaired in blocks of a fixed number of turns.
For those that reach over several blocks, each block first reports what it costs
to pass from state to state, which settles the costs at its borders.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.ordinal import rank_in_order
from payscope.llm.common import pieces, staged

BLOCK = 1 << 16
AT_ONCE = 1 << 16  # turns of short conversations that are solved together

KEEP, REROLE, DELETE, INSERT, TRUNCATED_COST = 0, 1, 2, 5, 5
LETTERS = "DIKR"  # delete, insert, keep, give another role
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
FAULTS = (None, BLANK, DUPLICATE, TRUNCATED)
INITIALS = "sua"
SPACE = " \t\n\v\f\r"

# States: nothing said yet, a system turn said, an assistant turn due, a user turn due.
START, SYSTEM, USER, ANSWERED = range(4)
NEXT = (USER, USER, ANSWERED, USER)  # the state after the role that is due
FAR = 1 << 40
AT_END = (0, FAR, FAR, 0)


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    start, system, user, answered = costs
    user, answered = min(user, INSERT + answered), min(answered, INSERT + user)
    return tuple(min(FAR, c) for c in (min(start, INSERT + user), min(system, INSERT + user), user, answered))


@lru_cache(maxsize=1 << 14)
def _step(code: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[int, ...], ...]]:
    """Costs before a turn, and for each state and letter the state that a cheapest edit leads to, or -1.

    ``code`` holds the initial of the turn's role and its fault, ``after`` the costs behind it.
    """
    initial, fault = INITIALS[code // 4:code // 4 + 1], FAULTS[code % 4]
    edits = []
    for state in range(4):
        found = {"D": (DELETE + after[state], state)}
        if fault not in (BLANK, DUPLICATE):
            more = TRUNCATED_COST if fault == TRUNCATED else 0
            found["R"] = REROLE + more + after[NEXT[state]], NEXT[state]
            if initial == ("a" if state == USER else "u"):
                found["K"] = KEEP + more + after[NEXT[state]], NEXT[state]
            elif initial == "s" and state == START:
                found["K"] = KEEP + more + after[SYSTEM], SYSTEM
        edits.append(found)
    costs = _with_inserts([min(cost for cost, _ in found.values()) for found in edits])
    for state, found in enumerate(edits):
        found["I"] = INSERT + costs[NEXT[state]], NEXT[state]
    best = tuple(tuple(found[x][1] if x in found and found[x][0] == costs[state] else -1 for x in LETTERS)
                 for state, found in enumerate(edits))
    return costs, best


def _backwards(codes: list[int], after: tuple[int, ...]) -> tuple[tuple[int, ...], list[tuple]]:
    """Costs before all turns, and the cheapest edits at each turn."""
    best, total = [], 0
    for code in reversed(codes):
        after, edits = _step(code, after)
        best.append(edits)
        if base := min(after):  # costs relative to the least repeat, so their steps are remembered
            total += base
            after = tuple(c if c == FAR else c - base for c in after)
    return tuple(min(FAR, c + total) for c in after), best[::-1]


def least_audits(segments: list[tuple[list[int], tuple[int, ...], int, bool]]) -> list[tuple[str, list[int]]]:
    """The edits of the least cheapest path through each segment, and the state after each edit.

    A segment has the codes of its turns, the costs behind it, the state before
    it, and whether the conversation ends with it.
    """
    tables, starts, base = [], [], 0
    for codes, after, state, ends in segments:
        starts.append(4 * base + state)
        closing = _step_at_end() if ends else ((-1,) * 4,) * 4
        _, best = _backwards(codes, _with_inserts(list(after)) if ends else after)
        tables += [*best, closing]
        base += len(codes) + 1
    arcs = np.array(tables, np.int64).reshape(-1, 4)  # a row for each node: four states a layer
    end = len(arcs)
    layer = np.arange(end)[:, None] // 4 + (np.array([1, 0, 1, 1])[None, :])  # an insert stays before its turn
    targets = np.vstack([np.where(arcs >= 0, 4 * layer + arcs, -1), np.full((1, 4), -1)])

    letter = np.where((targets >= 0).any(axis=1), (targets >= 0).argmax(axis=1), -1)
    jump = np.where(letter >= 0, targets[np.arange(end + 1), letter], end)
    jumps, rank = [jump], letter + 1
    while (jump[starts] != end).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]  # twice as many edits
        jump = jump[jump]
        jumps.append(jump)
    # Of a node's cheapest edits, the one that begins the least audit: by its letter, then by the rank behind it.
    key = np.where(targets >= 0, np.arange(4) * (rank.max() + 1) + rank[targets], np.iinfo(np.int64).max)
    letter = np.where(letter >= 0, key.argmin(axis=1), -1)

    last, length = np.array(starts), np.zeros(len(starts), np.int64)
    for power in range(len(jumps) - 1, -1, -1):
        further = jumps[power][last]
        length += np.where(further != end, 1 << power, 0)
        last = np.where(further != end, further, last)
    owner = np.repeat(np.arange(len(starts)), length)
    first = np.cumsum(length) - length
    step, node = np.arange(len(owner)) - first[owner], np.array(starts)[owner]
    for power, jump in enumerate(jumps):
        node = np.where(step >> power & 1, jump[node], node)
    letters = np.array([*LETTERS])[letter[node]].tolist()
    states = (jumps[0][node] % 4).tolist()
    return [("".join(letters[a:b]), states[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]


def _step_at_end() -> tuple[tuple[int, ...], ...]:
    """Behind the last turn only inserts are left, until no role is due."""
    return tuple(tuple(NEXT[state] if x == "I" and state in (SYSTEM, USER) else -1 for x in LETTERS) for state in range(4))


def mark_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
               text_col: str = "text") -> DataFrame:
    """Number all turns in order and name the first fault of each.

    ``at`` numbers the turns by conversation, turn (null first), role and text.
    ``fault`` is ``blank`` (no character but white space), ``duplicate`` (the
    conversation has had this role and text), ``truncated`` (does not end in
    ``.``, ``!`` or ``?``) or null.  Null roles and texts count as empty.
    """
    said = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    placed = rank_in_order(said, [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")], "at", start=0)
    # Joined by the place of a text's first turn and not by the text, which may be that of very many turns.
    first = (placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
             .select("at", F.lit(True).alias("is_first")))
    bare = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(bare == "", BLANK).when(F.col("is_first").isNull(), DUPLICATE)
             .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED))
    return staged(placed.join(first, "at", "left").select("conv_id", "at", "turn", "role", "text", fault.alias("fault")), "marked-turns")


def _by_segment(turns: DataFrame, columns: str, solve: Callable[[list[dict]], list[tuple]]) -> DataFrame:
    """Apply ``solve`` to lists of segments, the turns of one conversation in one block, in order."""
    names = [c.split(" ")[0] for c in columns.split(", ")]
    kinds = pa.schema([(n, k) for n, k in zip(names, [_ARROW[c.split(" ")[1]] for c in columns.split(", ")])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: list[dict] = []
        size = 0
        for part in pieces(batches, 4096):
            for segment, at, code, after, state, ends in zip(*(c.to_pylist() for c in part.columns)):
                if not segments or segments[-1]["segment"] != segment:
                    if size >= AT_ONCE:
                        yield pa.record_batch(list(map(list, zip(*solve(segments)))), schema=kinds)
                        segments, size = [], 0
                    segments.append({"segment": segment, "at": [], "codes": [], "after": tuple(after), "state": state, "ends": ends})
                segments[-1]["at"].append(at)
                segments[-1]["codes"].append(code)
                size += 1
        if segments:
            yield pa.record_batch(list(map(list, zip(*solve(segments)))), schema=kinds)

    return (turns.select("segment", "at", "code", "after", "state", "ends").repartition("segment")
            .sortWithinPartitions("segment", "at").mapInArrow(run, columns))


_ARROW = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}


def _passages(segments: list[dict]) -> list[tuple]:
    """What each way through a segment costs: 16 numbers, by the state before and the state behind it."""
    goals = [tuple(0 if s == goal else FAR for s in range(4)) for goal in range(4)]
    found = [(s["segment"], [_backwards(s["codes"], goal)[0] for goal in goals]) for s in segments]
    return [(i, [costs[goal][state] for state in range(4) for goal in range(4)]) for i, costs in found]


def _exits(segments: list[dict]) -> list[tuple]:
    """The state behind a segment for each state before it, on the least cheapest path."""
    ways = least_audits([(s["codes"], s["after"], state, False) for s in segments for state in range(4)])
    last = [states[-1] for _, states in ways]
    return [(s["segment"], last[4 * k:4 * k + 4]) for k, s in enumerate(segments)]


def _edits(segments: list[dict]) -> list[tuple]:
    """A row for each turn: its edits, with inserts before the turn or behind the last one, and the roles that they give."""
    rows = []
    ways = least_audits([(s["codes"], s["after"], s["state"], s["ends"]) for s in segments])
    for segment, (audit, states) in zip(segments, ways):
        parts = re.findall("I*[^I]", audit)
        parts[-1] += audit[sum(map(len, parts)):]
        done = 0
        for at, part in zip(segment["at"], parts, strict=True):
            roles = [("assistant" if state == ANSWERED else "user") if letter in "IR" else None
                     for letter, state in zip(part, states[done:done + len(part)])]
            rows.append((at, part, roles))
            done += len(part)
    return rows


def edit_turns(marked: DataFrame) -> DataFrame:
    """The cheapest edits of the result of ``mark_turns``, the least in the alphabet among equally cheap ones.

    Returns ``at``, ``edits`` (a letter of ``LETTERS`` for each edit) and
    ``roles`` (the role that an edit gives, null where it gives none).
    """
    initial = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    initial = F.when(F.col("role") == "", F.lit(3)).otherwise(initial)
    fault = F.coalesce(*(F.when(F.col("fault") == name, F.lit(k)) for k, name in enumerate(FAULTS) if name), F.lit(0))
    # A segment, the turns of one conversation in one block, is named by its first turn.
    block = Window.partitionBy("conv_id", F.floor(F.col("at") / BLOCK))
    coded = marked.select("conv_id", "at", (initial * 4 + fault).alias("code"), F.min("at").over(block).alias("segment"))
    free = [F.array(*map(F.lit, AT_END)).alias("after"), F.lit(START).alias("state"), F.lit(True).alias("ends")]
    parts = coded.groupBy("conv_id").agg(F.min("segment").alias("first"), F.max("segment").alias("last"))
    long = staged(parts.where("first < last").select(F.col("conv_id").alias("long_id"), "first", "last"), "long-conversations")
    if long.isEmpty():
        return _by_segment(coded.select("*", *free), "at long, edits string, roles array<string>", _edits)

    # A conversation reaches over several blocks only if it is at the end of one, so there are no more than blocks.
    coded = staged(coded, "coded-turns")
    of_long = coded.join(long, F.col("conv_id").eqNullSafe(F.col("long_id"))).drop("conv_id", "last")
    costs = _by_segment(of_long.select("*", *free), "segment long, costs array<long>", _passages)
    named = of_long.select("segment", F.col("first").alias("conversation")).distinct()
    borders = staged(costs.join(named, "segment").groupBy("conversation")
                     .applyInPandas(_costs_behind, "conversation long, segment long, after array<long>, ends boolean"), "borders")
    bounded = of_long.join(borders, "segment").withColumn("state", F.lit(START))
    exits = _by_segment(bounded, "segment long, exits array<long>", _exits)
    entered = borders.join(exits, "segment").groupBy("conversation").applyInPandas(_states_before, "segment long, state int")
    known = staged(borders.join(entered, "segment").select("segment", "after", "state", "ends"), "borders")
    either = lambda column: F.coalesce(F.col(f"k.{column}"), F.col(f"f.{column}")).alias(column)
    rows = (coded.select("*", *free).alias("f").join(known.alias("k"), "segment", "left")
            .select("segment", "at", "code", either("after"), either("state"), either("ends")))
    return _by_segment(rows, "at long, edits string, roles array<string>", _edits)


def _costs_behind(parts: pd.DataFrame) -> pd.DataFrame:
    """From the last segment of a conversation to its first: the costs behind each."""
    after, rows = _with_inserts(list(AT_END)), []
    for part in parts.sort_values("segment", ascending=False).itertuples():
        rows.append((part.conversation, part.segment, list(after), not rows))
        ways = (np.array(part.costs).reshape(4, 4) + np.array(after)).min(axis=1)
        after = (ways - ways.min()).tolist()
    return pd.DataFrame(rows, columns=["conversation", "segment", "after", "ends"])


def _states_before(parts: pd.DataFrame) -> pd.DataFrame:
    state, rows = START, []
    for part in parts.sort_values("segment").itertuples():
        rows.append((part.segment, state))
        state = int(part.exits[state])
    return pd.DataFrame(rows, columns=["segment", "state"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``place`` (ascending in a conversation), ``role``, ``text``.

    Inserted turns have an empty text.  A conversation without a turn worth
    keeping has no rows.  See ``mark_turns`` for nulls, ties and repeated rows.
    """
    marked = mark_turns(turns)
    edited = marked.join(edit_turns(marked), "at")
    each = edited.select("conv_id", "at", "role", "text", "roles", F.posexplode(F.split("edits", "")).alias("k", "edit"))
    return each.where("edit <> 'D'").select(
        "conv_id", F.struct("at", "k").alias("place"), F.coalesce(F.get("roles", F.col("k")), "role").alias("role"),
        F.when(F.col("edit") == "I", F.lit("")).otherwise(F.col("text")).alias("text"))


def repair_report(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """What is wrong in each conversation and what its repair changes.

    Returns ``conv_id``; ``gaps`` (turn numbers that are missing); the numbers
    of turns by first fault: ``blank``, ``duplicate``, ``truncated``;
    ``illegal`` (neighbouring roles that may not follow each other); ``cost``
    and ``audit`` (the edits in order) of the cheapest repair, and
    ``repaired_sha256`` of its ``role:text`` lines.  Conversations of the
    one-column table ``expected`` without a turn appear with zeros.

    A digest needs a conversation's turns one after another, so one task reads
    them, but it holds only a few at once.
    """
    marked = mark_turns(turns)
    rows = (marked.join(edit_turns(marked), "at").repartition("conv_id").sortWithinPartitions("conv_id", "at")
            .select("conv_id", "turn", "role", "text", "fault", "edits", "roles"))
    kind = marked.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", *FAULTS[1:], "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, report, ids, kept = object(), None, [], []
        for part in pieces(batches, 256):
            for conv, *turn in zip(*(c.to_pylist() for c in part.columns)):
                if report is None or conv != current:
                    if report:
                        kept.append(report.row())
                    current, report = conv, _Report()
                    ids.append(conv)
                report.add(*turn)
            if len(kept) > 1000:
                yield pa.record_batch([pa.array(ids[:-1], part.column(0).type), *map(pa.array, zip(*kept))], names)
                ids, kept = ids[-1:], []
            id_type = part.column(0).type
        if report:
            kept.append(report.row())
            yield pa.record_batch([pa.array(ids, id_type), *map(pa.array, zip(*kept))], names)

    numbers = [n for n in names[1:] if n not in ("audit", "repaired_sha256")]
    found = rows.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{n} long' for n in numbers)}, audit string, repaired_sha256 string")
    if expected is None:
        return found
    listed = expected.toDF("listed").distinct()
    nothing = {**dict.fromkeys(numbers, 0), "audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    return (listed.join(found, F.col("listed").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("listed").alias("conv_id"), *(F.coalesce(n, F.lit(value)).alias(n) for n, value in nothing.items())))


class _Report:
    """Figures of one conversation, gathered turn by turn."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(FAULTS, 0)
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.lines = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str, roles: list[str | None]) -> None:
        self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        self.audit.append(edits)
        for edit, new_role in zip(edits, roles):
            self.cost += {"D": DELETE, "I": INSERT, "K": KEEP, "R": REROLE}[edit]
            if edit in "KR" and fault == TRUNCATED:
                self.cost += TRUNCATED_COST
            if edit != "D":
                line = f"{new_role or role}:{'' if edit == 'I' else text}"
                self.digest.update(("\n" * (self.lines > 0) + line).encode())
                self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.turns
        return (gaps, *(self.faults[f] for f in FAULTS[1:]), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())
