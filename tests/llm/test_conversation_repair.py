"""Conversation repair against a search of all edits, on small made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from telemetra.llm import conversation_repair as repair
from telemetra.session import checkpoint_root

SCHEMA = "conv_id long, turn long, role string, text string, edit string, position string, copies string"
SPACE = re.compile(r"[\x20\x09-\x0D]*\Z")


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        end = SPACE.sub("", text or "")
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, found):
    """The cheapest edits, of equal ones the first by letters, and what they leave."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, at, last, kept = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, letters, kept
        if (at, last) in done:
            continue
        done.add((at, last))
        turn = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 2, letters + "I", at, turn[0], (*kept, f"{turn}:")))
        if at < len(rows):
            role, text = rows[at][1:]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, last, kept))
            if found[at] not in ("blank", "duplicate"):
                more = found[at] == "truncated"
                heapq.heappush(heap, (cost + 2 + more, letters + "R", at + 1, turn[0], (*kept, f"{turn}:{text}")))
                if role and (role[0] == turn[0] or role[0] == "s" and last == ""):
                    heapq.heappush(heap, (cost + more, letters + "K", at + 1, role[0], (*kept, f"{role}:{text}")))


def expected(conv_id, rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "")[:1], repair_key(conv_id, r)))
    found = faults(rows)
    cost, letters, kept = cheapest(rows, found)
    turns = {r[0] for r in rows} - {None}
    pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(rows, rows[1:])]
    return (conv_id, max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(found.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def repair_key(conv_id, row):
    """The order of rows that share a turn and a role."""
    fields = [("conv_id", conv_id), ("turn", row[0]), ("role", row[1]), ("text", row[2])]
    text = ",".join(f'"{k}":{v}' if isinstance(v, int) else f'"{k}":"{v}"' for k, v in fields if v is not None)
    return hashlib.md5(f"{{{text}}}".encode()).hexdigest()


def made_up(seed, n):
    """Turns made up for the test, with faults of every kind."""
    rng = random.Random(seed)
    rows = []
    for turn in range(n):
        role = rng.choice(["user", "assistant"] * 4 + ["system", "other", None]) if rng.random() < 0.5 else ("user", "assistant")[turn % 2]
        text = rng.choice([f"text {turn}.", f"text {turn}.", f"text {turn}", "same!", "same!", "", "  ", None])
        rows += [(turn if rng.random() < 0.95 else None, role, text)] * rng.choice([1, 1, 1, 1, 2, 3])
    return rows


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_all_conversations(spark, partitions):
    checkpoint_root(spark)
    talks = {i: made_up(i, 2 + i % 9) for i in range(120)} | {500: made_up(500, 900), None: made_up(7, 12)}
    rows = [(c, *r, "x", "x", "x") for c, rs in talks.items() for r in rs]
    random.Random(3).shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:  # with seven tasks, the long conversation goes over several
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = repair.summarise_repairs(repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert {r.conv_id: tuple(r) for r in found} == {c: expected(c, rs) for c, rs in talks.items()}
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_memory_follows_unresolved_rows():
    search, held, final = repair.Survivors(), 0, []
    for i in range(5000):
        final += search.add(i, "ua"[i % 2], "blank" if i % 7 == 0 else None)
        held = max(held, len(search.levels))
    final += search.finish(repair.cheapest_end(search.best))
    assert held < 60 and sorted(row for row, _ in final) == list(range(5000))
