"""Repair of conversations whose turns were lost, repeated, cut off or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. The cheapest edits that give one are found row by
row: for every state that the repaired conversation can be in, the best way there
survives. The survivors form a tree of edits; once they all share an ancestor,
the edits up to it are final and leave memory. Equally cheap ways are told apart
by their edits as text, compared from where they part.

Turns are dealt over tasks by conversation and turn, so a very long conversation
is cut into parts. Its parts are first measured from every state they may start
in, a small table then fixes the states at the cuts, and all parts are repaired
at the same time.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.common import WHITE_SPACE, stored

# What the repaired conversation holds so far: nothing, a system turn alone, or
# turns of which the last one is a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
COMPLETE = (START, ASSISTANT)

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

EDITS = ("conv_id {id}, place long, turn {turn}, role string, text string, fault string, edit string, new_role string, "
         "cost long")
# A row's place holds its part above these bits and its number in the part below.
PART_BITS = 33


def fitting_role(state: int) -> str:
    """The role that a made-up or relabelled turn must have after ``state``."""
    return "assistant" if state == USER else "user"


class Edit:
    """One edit in the tree of surviving ways; ``uses`` are the edits and the survivor built on it."""

    __slots__ = ("before", "edit", "row", "new_role", "cost", "depth", "uses")

    def __init__(self, before: Edit | None, edit: str, row: tuple | None, new_role: str | None, cost: int):
        self.before, self.edit, self.row, self.new_role, self.cost = before, edit, row, new_role, cost
        self.depth = before.depth + 1 if before else 0
        self.uses: list = []


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the edits up to ``a`` are less than those up to ``b``, as text.

    Both have handled the same rows, so neither text is the start of the other.
    """
    x = y = ""
    while a is not b:
        up, other = a.depth >= b.depth, b.depth >= a.depth
        if up:
            x, a = a.edit, a.before
        if other:
            y, b = b.edit, b.before
    return x < y


class Repair:
    """The surviving ways through one part of a conversation, starting in ``state``."""

    def __init__(self, state: int = START):
        self.root = Edit(None, "", None, None, 0)
        self.ways: dict[int, tuple[int, Edit]] = {state: (0, self.root)}
        self.root.uses.append(self)

    def _offer(self, ways: dict, state: int, cost: int, edit: Edit) -> None:
        old = ways.get(state)
        if old is None or cost < old[0] or cost == old[0] and comes_first(edit, old[1]):
            ways[state] = cost, edit

    def _insertions(self) -> dict[int, tuple[int, Edit]]:
        """The ways, with made-up turns added where that is the best way into a state."""
        ways = dict(self.ways)
        for _ in range(2):
            for state, (cost, edit) in list(ways.items()):
                role = fitting_role(state)
                self._offer(ways, AFTER[state, role[0]], cost + COSTS[INSERT],
                            Edit(edit, INSERT, None, role, COSTS[INSERT]))
        return ways

    def add(self, row: tuple, initial: str, useless: bool, truncated: bool) -> list[Edit]:
        """Take one more turn; returns the edits that have become final, in order."""
        ways: dict[int, tuple[int, Edit]] = {}
        extra = TRUNCATED_COST if truncated else 0
        for state, (cost, edit) in self._insertions().items():
            def offer(kind: str, to: int, price: int, role: str | None) -> None:
                self._offer(ways, to, cost + price, Edit(edit, kind, row, role, price))

            offer(DELETE, state, COSTS[DELETE], None)
            if not useless:
                if (state, initial) in AFTER:
                    offer(KEEP, AFTER[state, initial], COSTS[KEEP] + extra, None)
                role = fitting_role(state)
                offer(REROLE, AFTER[state, role[0]], COSTS[REROLE] + extra, role)
        return self._survive(ways)

    def _survive(self, ways: dict[int, tuple[int, Edit]]) -> list[Edit]:
        for _, edit in ways.values():
            edit.uses.append(self)
            while edit.before and edit not in edit.before.uses:
                edit.before.uses.append(edit)
                edit = edit.before
        for _, edit in self.ways.values():
            edit.uses.remove(self)
            while not edit.uses and edit.before:
                edit.before.uses.remove(edit)
                edit = edit.before
        self.ways = ways
        final = []
        while len(self.root.uses) == 1 and self.root.uses[0] is not self:
            self.root = self.root.uses[0]
            self.root.before = None
            final.append(self.root)
        return final

    def end(self, state: int | None = None) -> list[Edit]:
        """The edits still open: those into ``state``, or else into a sound conversation."""
        if state is None:
            ways = self._insertions()
            best = functools.reduce(lambda a, b: b if b[0] < a[0] or b[0] == a[0] and comes_first(b[1], a[1]) else a,
                                    [ways[s] for s in COMPLETE if s in ways])
            return self._survive({START: best})
        return self._survive({state: self.ways[state]})

    def moves(self) -> list[list[int]]:
        """``[state, cost, rank]`` of every way; ranks follow the edits as text."""
        by_text = functools.cmp_to_key(lambda a, b: -1 if comes_first(a[1][1], b[1][1]) else 1)
        return [[state, cost, rank] for rank, (state, (cost, _)) in enumerate(sorted(self.ways.items(), key=by_text))]


def closing_cost(state: int) -> int:
    """What it costs to complete a conversation that ends in ``state``."""
    cost = 0
    while state not in COMPLETE:
        state, cost = AFTER[state, fitting_role(state)[0]], cost + COSTS[INSERT]
    return cost


def states_at_cuts(parts: list[dict]) -> list[tuple[int, int | None]]:
    """The state before and after each part of one conversation; None after the last.

    ``parts`` are in order; ``moves`` holds, per state before a part, its :meth:`Repair.moves`.
    """
    ahead = [[closing_cost(state) for state in range(4)]]
    for part in reversed(parts):
        ahead.append([min((cost + ahead[-1][to] for to, cost, _ in moves)) for moves in part["moves"]])
    ahead.reverse()
    state, found = START, []
    for i, part in enumerate(parts):
        moves = part["moves"][state]
        least = min(cost + ahead[i + 1][to] for to, cost, _ in moves)
        following = min((rank, to) for to, cost, rank in moves if cost + ahead[i + 1][to] == least)[1]
        found.append((state, following if i < len(parts) - 1 else None))
        state = following
    return found


def turns_in_order(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the order of conversations, its ``fault`` and its role's ``initial``.

    Turns of a conversation follow ``turn`` (nulls first), then role and text.
    """
    text = F.col("text")
    same = [F.xxhash64(F.lit(seed), "conv_id", F.col("role").isNull(), "role", text.isNull(), "text").alias(f"_same{seed}")
            for seed in (0, 1)]
    when = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))
    rows = turns.select("conv_id", "turn", "role", "text", when.alias("_when"), *same)
    repeated = stored(rows.groupBy("_same0", "_same1").agg(F.min("_when").alias("_first"), F.count(F.lit(1)).alias("_n"))
                      .where("_n > 1").drop("_n"), "repeated-turns")
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(),
             F.col("text").asc_nulls_first()]
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    fault = (F.when(text.isNull() | (last == ""), "blank").when(F.col("_when") > F.col("_first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    # The sort reads its input twice, so the faults are found after it.
    placed = rows.join(repeated, ["_same0", "_same1"], "left").repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(placed.select(F.monotonically_increasing_id().alias("place"), "conv_id", "turn", "role", "text",
                                fault.alias("fault")), "turns-in-order")


def _rows(batches: Iterator) -> Iterator[tuple[tuple, str | None, bool]]:
    """``(row, fault, starts)`` of sorted turns; ``starts`` at a new conversation or part.

    Copies of a turn stand next to each other, so the turn before shows them.
    """
    last = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            place, conv_id, turn, role, text, fault = row[:6]
            own = (place >> PART_BITS, conv_id)
            starts = last is None or last[0] != own
            if not starts and fault != "blank" and last[1] == (turn, role, text):
                fault = "duplicate"
            last = own, (turn, role, text)
            yield row, fault, starts


def _take(repair: Repair, row: tuple, fault: str | None) -> list[Edit]:
    return repair.add((*row[:5], fault), (row[3] or "")[:1], fault in ("blank", "duplicate"), fault == "truncated")


def _measure(batches: Iterator) -> Iterator:
    """Per part of a conversation, its moves from every state."""
    import pyarrow as pa

    def result() -> pa.RecordBatch:
        return pa.record_batch({"conv_id": pa.array([own[1]], kind), "part": pa.array([own[0] >> PART_BITS], pa.int64()),
                                "moves": pa.array([[r.moves() for r in repairs]], pa.list_(pa.list_(pa.list_(pa.int64()))))})

    def typed() -> Iterator:
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field(1).type
            yield batch

    kind, own, repairs = None, None, []
    for row, fault, starts in _rows(typed()):
        if starts:
            if own:
                yield result()
            own, repairs = row[:2], [Repair(state) for state in range(4)]
        for repair in repairs:
            _take(repair, row, fault)
    if own:
        yield result()


def _fix_cuts(batches: Iterator) -> Iterator:
    """The states at the cuts of each conversation, from the moves of all its parts."""
    import pyarrow as pa

    for batch in batches:
        for i, parts in enumerate(batch.column(1).to_pylist()):
            cuts = states_at_cuts(parts)
            yield pa.record_batch({
                "conv_id": pa.array([batch.column(0)[i].as_py()] * len(parts), batch.schema.field(0).type),
                "part": pa.array([p["part"] for p in parts], pa.int64()),
                "before": pa.array([c[0] for c in cuts], pa.int32()), "after": pa.array([c[1] for c in cuts], pa.int32())})


def _repair(batches: Iterator) -> Iterator:
    """Edits of sorted turns; the last two columns are the states at a part's ends, if it is cut."""
    import pyarrow as pa

    names = [part.split(" ")[0] for part in EDITS.split(", ")]
    edits: list[tuple] = []
    repair, own, number, part, kinds = None, None, 0, None, []

    def keep(final: list[Edit]) -> None:
        nonlocal number
        for e in final:
            _, _, turn, role, text, fault = e.row or (None,) * 6
            edits.append((own[0], (part << PART_BITS) + number, turn, role, text, fault, e.edit, e.new_role, e.cost))
            number += 1

    def written() -> pa.RecordBatch:
        columns = list(zip(*edits)) or [()] * len(names)
        edits.clear()
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def flushed() -> Iterator:
        text = pa.string()
        for batch in batches:
            kinds[:] = [batch.schema.field(1).type, pa.int64(), batch.schema.field(2).type, *[text] * 5, pa.int64()]
            yield batch

    for row, fault, starts in _rows(flushed()):
        if starts:
            if repair:
                keep(repair.end(own[1]))
            if part != row[0] >> PART_BITS:
                part, number = row[0] >> PART_BITS, 0
            own, repair = (row[1], row[7]), Repair(row[6] or START)
        keep(_take(repair, row, fault))
        if len(edits) >= 1000:
            yield written()
    if repair:
        keep(repair.end(own[1]))
        yield written()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row per edit.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are
    ignored. Ordered by ``place``, the edits K (keep), R (give it ``new_role``), D
    (delete) and I (insert an empty turn of ``new_role``) of a conversation give the
    repaired one; of equally cheap repairs, the one whose edits come first as text.
    ``fault`` is the first that holds of blank, duplicate and truncated.

    Blank turns (null, empty or white space) and repeats of an earlier role and text
    are deleted. A null or unknown role is replaced or its turn deleted. Null
    ``turn`` values come first, equal ones follow role and text. Null ids make one
    conversation; an empty table gives no edits. Turns that are equal in all four
    columns stay in one task, where they are read one after another.
    """
    ordered = turns_in_order(turns)
    part = F.shiftright("place", PART_BITS)
    parts = ordered.select("conv_id", part.alias("part")).distinct().groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"))
    cut = stored(parts.where("n > 1").select(F.col("conv_id").alias("_cut")), "cut-conversations")
    in_order = lambda df: df.repartition(part).sortWithinPartitions("place")

    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    pieces = ordered.join(cut, F.col("conv_id").eqNullSafe(F.col("_cut")), "left_semi")
    moves = in_order(pieces).mapInArrow(_measure, f"conv_id {kinds['conv_id']}, part long, moves array<array<array<long>>>")
    gathered = moves.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "moves"))).alias("parts"))
    cuts = stored(gathered.mapInArrow(_fix_cuts, f"conv_id {kinds['conv_id']}, part long, before int, after int")
                  .withColumnsRenamed({"conv_id": "_cut", "part": "_part"}), "states-at-cuts")

    known = ordered.join(cuts, F.col("conv_id").eqNullSafe(F.col("_cut")) & (part == F.col("_part")), "left")
    return (in_order(known.select(*ordered.columns, "before", "after"))
            .mapInArrow(_repair, EDITS.format(id=kinds["conv_id"], turn=kinds["turn"])))


SUMMARY = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _summarize(batches: Iterator) -> Iterator:
    import collections
    import hashlib

    import pyarrow as pa

    def result() -> dict:
        known = last - first + 1 - distinct if distinct else 0
        return {"conv_id": own, "gaps": known, **{f: faults[f] for f in ("blank", "duplicate", "truncated")},
                "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    found, schema, started = [], None, False
    own = first = last = before = None
    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field(0).type), *[(n, pa.int64()) for n in
                            ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])
        for conv_id, _, turn, role, text, fault, edit, new_role, price in zip(*(c.to_pylist() for c in batch.columns)):
            if not started or conv_id != own:
                if started:
                    found.append(result())
                started, own, first, last, before = True, conv_id, None, None, None
                faults, distinct, illegal, cost, audit, digest = collections.Counter(), 0, 0, 0, [], hashlib.sha256()
                separator = ""
            audit.append(edit)
            cost += price
            if edit != INSERT:
                faults[fault] += 1
                initial = (role or "")[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            if edit != DELETE:
                digest.update(f"{separator}{new_role or role}:{text or ''}".encode())
                separator = "\n"
        if len(found) >= 1000:
            yield pa.RecordBatch.from_pylist(found, schema)
            found.clear()
    if started:
        yield pa.RecordBatch.from_pylist([*found, result()], schema)


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: its faults, the edits and a hash of the result.

    ``gaps`` are the missing numbers between its least and greatest ``turn``,
    ``illegal`` the neighbours in the input whose roles can't follow each other. A
    hash covers the whole conversation in order, so one task reads it, turn by turn.
    """
    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(_summarize, SUMMARY.format(id=edits.schema["conv_id"].dataType.simpleString())))
