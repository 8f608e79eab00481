"""Cheapest repair of damaged conversations by Hirschberg's divide and conquer.

A sound conversation is empty, or has turns of a user and an assistant by turns, perhaps after one
of the system. The state of a repaired conversation is therefore one of four: empty, after the
system, after the user, after the assistant. A turn can be kept, given another role or deleted, and
missing turns can be inserted. The cheapest edits are found without a table of all turns and states:
costs from the front and from the back meet in the middle of a conversation, the best state there is
fixed, and both halves are solved alone. Of equally cheap repairs, the one whose edits come first
in alphabetical order wins.

One conversation may hold any share of all rows. Rows are sorted into ranges, and a long
conversation spans several. Each range reports the costs from every state to every other for the
conversations at its two ends, and these few reports fix the states at the borders between ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (EMPTY, ASSISTANT)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Role of a turn by its first letter, and what may follow what.
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
AFTER = {SYSTEM: (EMPTY,), USER: (EMPTY, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # role of an inserted turn
NAMES = {USER: "user", ASSISTANT: "assistant"}
NONE = 10 ** 15  # cost of what cannot be
WHITE = r"[\x20\x09-\x0D]"
# A turn's code is three times its role's state (0: none of the three) plus its fault.
SOUND, DROPPED, CUT = range(3)


# ---------------------------------------------------------------------------- one block

def _moves(code: int) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) of the best way past a turn, inserts before it included."""
    role, fault = divmod(code, 3)
    extra = TRUNCATED if fault == CUT else 0
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, edits, cost = start, "", 0
        for _ in range(3):  # two inserts lead back to the same need
            ways = [(state, DELETE, "D")]
            if fault != DROPPED:
                ways += [(role, extra, "K")] if role and state in AFTER[role] else []
                ways += [(to, REROLE + extra, "R") for to in NAMES if to != role and state in AFTER[to]]
            for to, more, edit in ways:
                way = (cost + more, edits + edit)
                found[start, to] = min(found.get((start, to), way), way)
            state, edits, cost = NEXT[state], edits + "I", cost + INSERT
    return [(a, b, cost, edits) for (a, b), (cost, edits) in found.items()]


MOVES = [_moves(code) for code in range(12)]


def ending(state: int) -> tuple[int, str]:
    """Cost and edits that complete a conversation after its last turn."""
    edits = ""
    while state not in COMPLETE:
        state, edits = NEXT[state], edits + "I"
    return INSERT * len(edits), edits


def forward(codes: bytes, start: int) -> tuple[list[int], list[int]]:
    """Cost of each state after ``codes``, and the order of the edits that lead there.

    Of the edits for two states the lower rank is alphabetically first. All of them pass the same
    number of turns and end with one, so none is the beginning of another.
    """
    costs, ranks = [NONE] * 4, [0] * 4
    costs[start] = 0
    for code in codes:
        best = [(NONE, 0, "")] * 4
        for a, b, cost, edits in MOVES[code]:
            if costs[a] < NONE:
                best[b] = min(best[b], (costs[a] + cost, ranks[a], edits))
        order = {way: i for i, way in enumerate(sorted({b[1:] for b in best}))}
        costs, ranks = [b[0] for b in best], [order[b[1:]] for b in best]
    return costs, ranks


def backward(codes: bytes, end: int) -> list[int]:
    """Cost from each state before ``codes`` to ``end`` after them."""
    costs = [NONE] * 4
    costs[end] = 0
    for code in reversed(codes):
        before = [NONE] * 4
        for a, b, cost, _ in MOVES[code]:
            before[a] = min(before[a], costs[b] + cost)
        costs = before
    return costs


def edits_between(codes: bytes, start: int, end: int) -> str:
    """The cheapest, then alphabetically first edits that lead from ``start`` to ``end``."""
    found, open_ = [], [(0, len(codes), start, end)]
    while open_:
        low, high, a, b = open_.pop()
        if high - low == 0:
            continue
        if high - low == 1:
            found.append(min((cost, edits) for x, y, cost, edits in MOVES[codes[low]] if (x, y) == (a, b))[1])
            continue
        middle = (low + high) // 2
        costs, ranks = forward(codes[low:middle], a)
        rest = backward(codes[middle:high], b)
        cross = min(range(4), key=lambda q: (costs[q] + rest[q], ranks[q]))
        open_ += [(middle, high, cross, b), (low, middle, a, cross)]
    return "".join(found)


def best_end(costs: list[int], ranks: list[int]) -> int:
    """The state after the last turn from which completing the conversation is best overall."""
    return min(range(4), key=lambda q: (costs[q] + ending(q)[0], ranks[q], ending(q)[1]))


@lru_cache(maxsize=1 << 16)
def _short_repair(codes: bytes) -> str:
    return edits_between(codes, EMPTY, best_end(*forward(codes, EMPTY)))


def repair(codes: bytes) -> str:
    """Edits of a whole conversation, the inserts after its last turn left out."""
    return _short_repair(codes) if len(codes) <= 32 else _short_repair.__wrapped__(codes)


def border_states(reports: list[tuple]) -> dict[tuple, tuple[int, int]]:
    """(state before, state after) of each block of the conversations that span several ranges.

    ``reports`` holds (conversation, range, costs, ranks), the last two with a list for each state before.
    """
    blocks: dict = {}
    for conversation, part, costs, ranks in sorted(reports, key=lambda r: r[1]):
        blocks.setdefault(conversation, []).append((part, costs, ranks))
    states = {}
    for conversation, own in blocks.items():
        if len(own) == 1:
            continue
        reached, back = [(0, 0)] + [(NONE, 0)] * 3, []
        for _, costs, ranks in own:
            ways = [min((reached[a][0] + costs[a][b], reached[a][1], ranks[a][b], a) for a in range(4))
                    for b in range(4)]
            order = {way: i for i, way in enumerate(sorted({w[1:3] for w in ways}))}
            reached = [(min(w[0], NONE), order[w[1:3]]) for w in ways]
            back.append([w[3] for w in ways])
        end = best_end([r[0] for r in reached], [r[1] for r in reached])
        for (part, _, _), origin in zip(reversed(own), reversed(back)):
            states[conversation, part] = (origin[end], end)
            end = origin[end]
    return states


# ------------------------------------------------------------------------------- tables

def with_faults(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """(conversation, turn, role, text, fault): each turn's first fault, or null.

    ``blank`` has no visible character, ``duplicate`` repeats role and text of an earlier turn,
    ``truncated`` does not end with a full stop, question or exclamation mark.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"))
    content = F.unhex(F.sha2(F.concat_ws(":", "role", "text"), 256))
    earlier = Window.partitionBy("conversation", "_content").orderBy(F.col("turn").asc_nulls_first())
    ends = F.regexp_extract("text", rf"([^\x20\x09-\x0D]){WHITE}*\z", 1)
    return (rows.withColumn("_content", content).withColumn("_seen", F.row_number().over(earlier))
            .withColumn("fault", F.when(ends == "", "blank").when(F.col("_seen") > 1, "duplicate")
                        .when(~ends.isin(".", "?", "!"), "truncated"))
            .drop("_seen"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bytes, list[pa.RecordBatch]]]:
    """(conversation, codes, rows) of each conversation in a range."""
    current, codes, rows = None, [], []
    for batch in batches:
        ids = batch.column("conversation").to_pylist()
        own = batch.column("code").to_numpy().astype(np.uint8)
        cuts = [0, *[i for i in range(1, len(ids)) if ids[i] != ids[i - 1]], len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if rows and ids[a] != current:
                yield current, b"".join(codes), rows
                codes, rows = [], []
            current = ids[a]
            codes.append(own[a:b].tobytes())
            rows.append(batch.slice(a, b - a))
    if rows:
        yield current, b"".join(codes), rows


def repaired(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """Every turn with its edit, in the order of ``place`` within each conversation.

    Returns ``conversation``, ``place`` (increasing, with gaps), ``turn``, ``role`` and ``text`` as
    given, ``fault`` (see :func:`with_faults`), ``before`` (the roles of empty turns to insert before this
    one), ``edit`` (``K`` keep, ``R`` new role, ``D`` delete), ``new_role`` (null if deleted), ``after``
    (the roles of empty turns to insert after the conversation's last turn) and ``cost``.

    Turns are taken by number, null first, equal ones by role and a hash of role and text. A null role
    or text is one space. Repeated rows are duplicates, and an empty table gives an empty result. Roles
    count by their first letter s, u or a; any other must change.
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    faults = with_faults(turns, conversation, turn, role, text)
    state, fault = F.lit(0), F.lit(SOUND)
    for letter, number in ROLES.items():
        state = F.when(F.col("role").startswith(letter), number).otherwise(state)
    fault = F.when(F.col("fault") == "truncated", CUT).when(F.col("fault").isNotNull(), DROPPED).otherwise(SOUND)
    order = [F.col("conversation").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "_content"]
    ordered = cut_lineage(faults.withColumn("code", state * 3 + fault)
                          .repartitionByRange(parts, *order).sortWithinPartitions(*order)
                          .withColumn("part", F.spark_partition_id())
                          .withColumn("place", F.monotonically_increasing_id()).drop("_content"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for _, codes, rows in _blocks(batches):
            last = (codes, rows[0].slice(0, 1))
            first = first or last
        for codes, row in [] if first is None else [first] if first is last else [first, last]:
            tables = [forward(codes, a) for a in range(4)]
            yield pa.RecordBatch.from_arrays(
                [row.column("conversation"), row.column("part"), *[pa.array([[t[i] for t in tables]]) for i in (0, 1)]],
                ["conversation", "part", "costs", "ranks"])

    name_type = ordered.schema["conversation"].dataType.simpleString()
    # At most two rows for each range.
    reports = (ordered.select("conversation", "code", "part").mapInArrow(
        report, f"conversation {name_type}, part int, costs array<array<long>>, ranks array<array<long>>").collect())
    borders = border_states([tuple(r) for r in reports])
    last_part = {}
    for name, part in borders:
        last_part[name] = max(part, last_part.get(name, part))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, codes, rows in _blocks(batches):
            part = rows[0].column("part")[0].as_py()
            start, end = borders.get((name, part), (EMPTY, None))
            edits = repair(codes) if end is None else edits_between(codes, start, end)
            yield from _edited(rows, codes, edits, start, last_part.get(name, part) == part)

    return ordered.mapInArrow(run, f"conversation {name_type}, place long, turn long, role string, text string, "
                              "fault string, before array<string>, edit string, new_role string, after array<string>, "
                              "cost long")


def _edited(rows: list[pa.RecordBatch], codes: bytes, edits: str, state: int, closes: bool) -> Iterator[pa.RecordBatch]:
    """The turns of a block with their edits; ``closes`` if the conversation ends here."""
    before, kinds, roles, costs, inserted = [], [], [], [], []
    at = 0
    for edit in edits:
        if edit == "I":
            state = NEXT[state]
            inserted.append(NAMES[state])
            continue
        role, fault = divmod(codes[at], 3)
        cost = INSERT * len(inserted) + {"K": 0, "R": REROLE, "D": DELETE}[edit]
        if edit != "D":
            state = role if edit == "K" else NEXT[state]
            cost += TRUNCATED if fault == CUT else 0
        before.append(inserted)
        kinds.append(edit)
        roles.append(None if edit != "R" else NAMES[state])
        costs.append(cost)
        inserted, at = [], at + 1
    after = []
    while closes and state not in COMPLETE:
        state = NEXT[state]
        after.append(NAMES[state])
    costs[-1] += INSERT * len(after)
    at = 0
    for batch in rows:
        a, b, last = at, at + batch.num_rows, at + batch.num_rows == len(codes)
        given = batch.column("role").to_pylist()
        new = [None if k == "D" else r or g for k, r, g in zip(kinds[a:b], roles[a:b], given)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("conversation", "place", "turn", "role", "text", "fault")]
            + [pa.array(before[a:b], pa.list_(pa.string())), pa.array(kinds[a:b]), pa.array(new, pa.string()),
               pa.array([[]] * (b - a - 1) + [after if last else []], pa.list_(pa.string())), pa.array(costs[a:b])],
            ["conversation", "place", "turn", "role", "text", "fault", "before", "edit", "new_role", "after", "cost"])
        at = b
