"""Mending the structure of conversations with the fewest edits.

A sound conversation may open with a system message and then alternates between
user and assistant, who has the last word. Rows are kept, given another role, or
deleted, and empty turns are inserted; the cheapest edits win.

They come from a Viterbi search over the rows in order. Each state (what the last
message was) has one survivor: its cheapest edits so far. Survivors are leaves of a
tree of back pointers with reference counts. Branches that no survivor needs fall
away, and once all survivors share an ancestor, the edits up to there are final and
leave the tree. So memory follows the unresolved rows, not the conversation.

Equal costs are settled by the edits' letters. Survivors keep the order of their
whole unresolved letter sequences: each ends in the letter of the same row, so none
is the beginning of another, and order among parents decides before the next letters.

A conversation may be larger than a task. Rows are sorted over all tasks; where a
conversation goes on in the next task, a first pass gives the cost and the order of
each task's part from any state to any other. Joining these few figures tells each
task in which state its part begins and ends.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# States: nothing yet, or the role of the last message.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
# Whose turn it is, by state; also what an inserted or re-assigned message becomes.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# What is cheap from one state costs at most this much more from another: two inserts, or a system message deleted.
MAX_LEAD = 2 * INSERT_COST + DELETE_COST
CHARACTER, SENTENCE_END = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"
ROWS_PER_BATCH = 8192
# Places of the edits around one row: inserts before it, the row itself, inserts behind it.
PLACES = 4


class Move(NamedTuple):
    """One way to treat a row: from a state to another, by letters, at a cost."""

    before: int
    after: int
    letters: str
    cost: int


def moves(initial: str, fault: str | None) -> list[Move]:
    """All ways to treat a row whose role starts with ``initial``.

    ``fault`` is blank, duplicate, truncated or None; the first two must go.
    """
    found = [Move(s, s, "D", DELETE_COST) for s in STATES]
    if fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for state in STATES:
        for inserted in (0, 1):
            at = NEXT[state] if inserted else state
            cost, letters = extra + INSERT_COST * inserted, "I" * inserted
            if initial == {USER: "u", ASSISTANT: "a"}[NEXT[at]]:
                found.append(Move(state, NEXT[at], letters + "K", cost))
            if initial == "s" and at == START:
                found.append(Move(state, SYSTEM, letters + "K", cost))
            found.append(Move(state, NEXT[at], letters + "R", cost + REROLE_COST))
    return found


MOVES = {(i, f): moves(i, f) for i in ("s", "u", "a", "") for f in ("blank", "duplicate", "truncated", None)}


class Node:
    """A survivor's last edit, or an earlier one that survivors still need."""

    __slots__ = ("parent", "row", "move", "references")

    def __init__(self, parent: Node | None, row: object, move: Move) -> None:
        self.parent, self.row, self.move, self.references = parent, row, move, 0
        if parent:
            parent.references += 1


class Survivors:
    """The cheapest edits into each state, from one given state, row by row."""

    def __init__(self, state: int = START) -> None:
        # state: (cost, place among the survivors by letters, last edit)
        self.best: dict[int, tuple[int, int, Node | None]] = {state: (0, 0, None)}
        self.levels: deque[list[Node]] = deque()

    def add(self, row: object, initial: str, fault: str | None) -> Iterator[tuple[object, Move]]:
        """Take in the next row; yields the edits that became final."""
        ways: dict[int, tuple] = {}
        for move in MOVES[initial, fault]:
            if move.before in self.best:
                cost, place, node = self.best[move.before]
                way = (cost + move.cost, place, move.letters, node, move)
                if move.after not in ways or way[:3] < ways[move.after][:3]:
                    ways[move.after] = way
        limit = min(way[0] for way in ways.values()) + MAX_LEAD
        ways = {state: way for state, way in ways.items() if way[0] <= limit}
        order = sorted(ways, key=lambda state: ways[state][1:3])
        if fault in ("blank", "duplicate"):
            # every survivor deletes this row, whatever becomes of the rows before
            lost = [node for state, (_, _, node) in self.best.items() if state not in ways]
            self.best = {state: (ways[state][0], order.index(state), ways[state][3]) for state in ways}
            self._release(lost)
            yield row, ways[order[0]][4]
        else:
            old = [node for _, _, node in self.best.values()]
            # edits before the first level are final, and let go of
            level = [Node(ways[state][3] if self.levels else None, row, ways[state][4]) for state in order]
            self.best = {state: (ways[state][0], i, node) for i, (state, node) in enumerate(zip(order, level))}
            self.levels.append(level)
            for node in level:
                node.references += 1  # held by its state
            self._release(old)
        yield from self._settled()

    def _release(self, nodes: list[Node | None]) -> None:
        """Let go of survivors; edits that nobody needs fall away."""
        for node in nodes:
            while node:
                node.references -= 1
                if node.references:
                    break
                node = node.parent

    def _settled(self) -> Iterator[tuple[object, Move]]:
        while self.levels and len(alive := [n for n in self.levels[0] if n.references]) == 1 and (len(self.levels) > 1 or len(self.best) == 1):
            self.levels.popleft()
            yield alive[0].row, alive[0].move
            if self.levels:
                for node in self.levels[0]:
                    node.parent = None

    def finish(self, state: int) -> Iterator[tuple[object, Move]]:
        """The remaining edits of the survivor in ``state``."""
        self._release([node for s, (_, _, node) in self.best.items() if s != state])
        for level in self.levels:
            node = next(n for n in level if n.references)
            yield node.row, node.move


class Part(NamedTuple):
    """How a task has to treat its part of a conversation."""

    entry: int = START
    leaving: int | None = None  # None: the cheapest state to end in
    before: str | None = None  # the first letter of the last role before this part
    ends: bool = True


# Messages to append until a conversation may end in a state.
MISSING = {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}


def cheapest_end(best: dict[int, tuple]) -> int:
    """The state to end in. ``best`` has each state's cost and its place by letters."""
    return min(best, key=lambda s: (best[s][0] + INSERT_COST * MISSING[s], best[s][1]))


def join_parts(parts: list[dict]) -> list[Part]:
    """Where each part of one conversation begins and ends, from the parts' figures."""
    best, back = {START: (0, 0)}, []
    for part in parts:
        ways: dict[int, tuple] = {}
        for entry, leaving, cost, place in part["figures"]:
            if entry in best:
                way = (best[entry][0] + cost, best[entry][1], place, entry)
                ways[leaving] = min(way, ways.get(leaving, way))
        order = sorted(ways, key=lambda s: ways[s][1:3])
        best = {s: (ways[s][0], order.index(s)) for s in ways}
        back.append({s: ways[s][3] for s in ways})
    state, found = cheapest_end(best), []
    for i in reversed(range(len(parts))):
        found.append(Part(back[i][state], state, parts[i - 1]["last"] if i else None, i == len(parts) - 1))
        state = back[i][state]
    return found[::-1]


def _features(rows: DataFrame) -> DataFrame:
    """Distinct rows with what the search needs to know of them, in order over all tasks."""
    role, text = F.col("role"), F.coalesce("text", F.lit(""))
    known = rows.select(
        "conv_id", "turn", "row_key", F.md5(F.to_json(F.struct("role", "text"))).alias("message"),
        F.coalesce(F.substring(role, 1, 1), F.lit("")).alias("initial"), (~text.rlike(CHARACTER)).alias("blank"), (~text.rlike(SENTENCE_END)).alias("truncated"))
    keys = [c for c in known.columns if c != "row_key"]
    distinct = known.groupBy("row_key", *keys).agg(F.count("*").alias("copies"))
    # the same message in several turns: all but the first one are duplicates
    first = distinct.groupBy(F.xxhash64("conv_id").alias("h"), F.col("conv_id").alias("c"), F.col("message").alias("m")).agg(
        F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = distinct.join(first, (F.xxhash64("conv_id") == F.col("h")) & F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("message") == F.col("m")), "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn")), "duplicate").when(F.col("truncated"), "truncated")
    return marked.select("conv_id", "turn", "row_key", "initial", fault.alias("fault"), "copies").repartitionByRange(
        "conv_id", "turn", "initial", "row_key").sortWithinPartitions("conv_id", "turn", "initial", "row_key").withColumn("task", F.spark_partition_id())


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """The rows of a task, one conversation after another (each row also has its task)."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


FIGURES = "conv_id long, task int, last string, figures array<array<long>>"


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation, the cost and order of its rows here from any state to any other."""
    for conv_id, rows in _by_conversation(batches):
        searches = {state: Survivors(state) for state in STATES}
        for row in rows:
            for search in searches.values():
                for _ in search.add(None, *_kind(row)):
                    pass
        figures = [[entry, leaving, cost, place] for entry, s in searches.items() for leaving, (cost, place, _) in s.best.items()]
        yield pa.RecordBatch.from_arrays([
            pa.array([conv_id], pa.int64()), pa.array([row["task"]], pa.int32()), pa.array([row["initial"]]),
            pa.array([figures], pa.list_(pa.list_(pa.int64())))], ["conv_id", "task", "last", "figures"])


def _kind(row: dict) -> tuple[str, str | None]:
    return row["initial"] if row["initial"] in ("s", "u", "a") else "", row["fault"]


EDITS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("new_role", pa.string()), ("row_key", pa.string()),
                   ("fault", pa.string()), ("copies", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64())])


def _edit_part(conv_id: int | None, rows: Iterator[dict], part: Part, position: int) -> Iterator[dict]:
    """The edits of one conversation's rows in a task, each when it is final."""
    def inserts(state: int, n: int, at: int) -> Iterator[dict]:
        for i in range(n):
            state = NEXT[state]
            yield {"conv_id": conv_id, "position": at + i, "edit": "I", "new_role": ROLES[state], "copies": 1, "illegal": 0, "cost": INSERT_COST}

    def edits(final: Iterator[tuple[dict, Move]]) -> Iterator[dict]:
        for row, move in final:
            inserted = len(move.letters) - 1
            yield from inserts(move.before, inserted, row["position"] - inserted)
            again = row["copies"] - 1
            yield {**row, "edit": move.letters[-1], "new_role": ROLES[move.after] if move.letters[-1] == "R" else None,
                   "cost": move.cost - INSERT_COST * inserted + DELETE_COST * again}

    search, before = Survivors(part.entry), part.before
    for row in rows:
        position += PLACES
        legal = before is None or before + row["initial"] in ("su", "ua", "au")
        row |= {"position": position, "illegal": row["copies"] - legal}
        before = row["initial"]
        yield from edits(search.add(row, *_kind(row)))
    state = cheapest_end(search.best) if part.leaving is None else part.leaving
    yield from edits(search.finish(state))
    if part.ends:
        yield from inserts(state, MISSING[state], position + 1)


def cheapest_edits(rows: DataFrame) -> DataFrame:
    """The edits that mend each conversation, by conv_id and position.

    ``rows`` has conv_id, turn, role, text and a ``row_key``.
    """
    ordered = _features(rows).checkpoint()
    # conversations that go on in the next task
    edges = sorted(ordered.groupBy("task").agg(
        F.min(F.struct("conv_id")).alias("first"), F.max(F.struct("conv_id")).alias("last")).collect(), key=lambda r: r.task)
    split = {a.last.conv_id for a, b in zip(edges, edges[1:]) if a.last == b.first}
    parts: dict[tuple, Part] = {}
    if split:
        among = F.col("conv_id").isin([c for c in split if c is not None]) | (F.lit(None in split) & F.col("conv_id").isNull())
        measured = ordered.where(among).mapInArrow(_measure, FIGURES).collect()
        for conv_id in split:
            own = sorted((r.asDict() for r in measured if r.conv_id == conv_id), key=lambda r: r["task"])
            parts |= {(conv_id, r["task"]): part for r, part in zip(own, join_parts(own))}

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position, found = 0, []
        for conv_id, rows in _by_conversation(batches):
            first = next(rows)
            position = max(position, first["task"] << 40)
            for row in _edit_part(conv_id, chain([first], rows), parts.get((conv_id, first["task"]), Part()), position):
                found.append(row)
                position = max(position, row["position"])
                if len(found) == ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(found, EDITS)
                    found = []
            position += PLACES
        yield pa.RecordBatch.from_pylist(found, EDITS)

    return ordered.mapInArrow(edit, "conv_id long, position long, edit string, turn long, new_role string, row_key string, fault string, copies long, illegal long, cost long")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every edit with the message that it leaves, by conv_id and position.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted, with an
    empty text); the repaired conversation is what isn't deleted. ``fault`` is blank,
    duplicate (role and text stand earlier) or truncated (no sentence end); blank and
    duplicate messages go. ``copies`` counts rows repeated exactly: an edit applies to
    the first, and the others are deleted. ``illegal`` counts the pairs, each row with
    the one before, whose roles can't follow each other. ``cost`` is that of the edit.

    Rows of a conversation come by turn, nulls first, then by the role's first letter. Null texts
    are blank. Null and unknown roles can't be kept. Rows without conv_id count as one
    conversation. Other columns are left out.
    """
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    rows = rows.withColumn("row_key", F.md5(F.to_json(F.struct("conv_id", "turn", "role", "text"))))
    edits = cheapest_edits(rows).withColumn("kept_key", F.when(F.col("edit").isin("K", "R"), F.col("row_key")))
    texts = rows.select(F.col("row_key").alias("kept_key"), "role", "text").dropDuplicates(["kept_key"])
    left = edits.where("kept_key is not null").join(texts, "kept_key")
    gone = edits.where("kept_key is null").withColumns({"role": F.lit(None).cast("string"), "text": F.when(F.col("edit") == "I", "")})
    return left.unionByName(gone).select("conv_id", "position", "edit", "turn", F.coalesce("new_role", "role").alias("role"), "text", "fault", "copies", "illegal", "cost")


SUMMARY = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                     ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv_id, rows in _by_conversation(batches):
        counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        digest, letters, first, last, n_turns, joint = hashlib.sha256(), [], None, None, 0, ""
        for row in rows:
            letters.append(row["edit"] + "D" * (row["copies"] - 1))
            if row["fault"]:
                counts[row["fault"]] += 1 if row["fault"] == "truncated" else row["copies"]
            if row["fault"] in ("truncated", None):
                counts["duplicate"] += row["copies"] - 1
            counts["illegal"] += row["illegal"]
            counts["cost"] += row["cost"]
            if row["edit"] != "D":
                digest.update(f"{joint}{row['role']}:{row['text']}".encode())
                joint = "\n"
            if row["turn"] not in (None, last):
                first, last, n_turns = row["turn"] if first is None else first, row["turn"], n_turns + 1
        gaps = last - first + 1 - n_turns if n_turns else 0
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "gaps": gaps, **counts, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}], SUMMARY)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the edits' letters and a digest of the result.

    ``gaps`` counts the turns missing between the first and the last. A digest needs
    its conversation in one stream, which is sorted on disk and never held as a whole.
    """
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(_summarise, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
