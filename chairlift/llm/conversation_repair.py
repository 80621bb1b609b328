"""Repair the structure of conversations with the fewest edits.

A repaired conversation has an optional system turn and then turns of user and
assistant in alternation. Turns are kept, deleted or given the other role, and
empty turns are inserted. Only four states matter between two turns: nothing yet,
and the role of the last turn. The cheapest edits are found by divide and conquer:
the least costs from the start to the middle and from the end back to it meet in
the state through which the best repair passes, and both halves are solved alike,
so that no table of all turns and states is kept. Of equally cheap repairs the one whose
edits spell the least word wins; for that, the forward costs carry the order of
their words.

A long conversation is split into pieces. A piece is summed up by its costs from
each state to each other, and pieces are joined by the same divide and conquer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairlift.llm.text import cut, partitions

PIECE = 1024  # turns
SPACES = r" \t\n\u000B\f\r"
NONE = 1 << 50  # cost of what cannot be done
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
SPOKEN = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # next role and state
# Flags of a turn, beside the initial of its role.
BLANK, TRUNCATED, DUPLICATE = 1, 2, 4
INITIALS = {"s": 8, "u": 16, "a": 32}

# A step is (costs, words): for each state before it and after it, the least cost and the word of edits.
Step = tuple[list[list[int]], list[list]]
END: Step = ([[0, NONE, NONE, NONE], [4, NONE, NONE, NONE], [2, NONE, NONE, NONE], [0, NONE, NONE, NONE]],
             [["", "", "", ""], ["II", "", "", ""], ["I", "", "", ""], ["", "", "", ""]])


@lru_cache(maxsize=None)
def turn_step(turn: int) -> Step:
    """What a turn with these flags costs: words are any inserts (I), then delete (D), keep (K) or another role (R)."""
    costs, words = [[NONE] * 4 for _ in STATES], [[""] * 4 for _ in STATES]
    cut_short = turn & TRUNCATED > 0
    for before in STATES:
        state, inserts = before, ""
        for _ in range(3):
            ways = [(3, "D", state)]
            if not turn & (BLANK | DUPLICATE):
                ways.append((2 + cut_short, "R", FOLLOWS[state]))
                if turn & INITIALS["s"] and state == NOTHING:
                    ways.append((cut_short, "K", SYSTEM))
                if turn & INITIALS[SPOKEN[FOLLOWS[state]][0]]:
                    ways.append((cut_short, "K", FOLLOWS[state]))
            for cost, letter, after in ways:
                new = (cost + 2 * len(inserts), inserts + letter)
                if new < (costs[before][after], words[before][after]):
                    costs[before][after], words[before][after] = new
            state, inserts = FOLLOWS[state], inserts + "I"
    return costs, words


def forward(steps: list[Step], first: int, last: int, start: int) -> tuple[list[int], list[int]]:
    """Least cost to each state after steps[first:last], and the rank of its word among the four.

    No word of a step is the start of another, so words of equal numbers of steps
    compare by their first different step.
    """
    cost, rank = [NONE] * 4, [0] * 4
    cost[start] = 0
    for costs, words in steps[first:last]:
        ways = [min((cost[s] + costs[s][t], rank[s], s) for s in STATES) for t in STATES]
        order = sorted(STATES, key=lambda t: (ways[t][1], words[ways[t][2]][t]) if ways[t][0] < NONE else (9,))
        cost = [min(way[0], NONE) for way in ways]
        rank = [order.index(t) for t in STATES]
    return cost, rank


def backward(steps: list[Step], first: int, last: int, end: int) -> list[int]:
    """Least cost from each state through steps[first:last] to `end`."""
    cost = [NONE] * 4
    cost[end] = 0
    for costs, _ in reversed(steps[first:last]):
        cost = [min(NONE, *(costs[s][t] + cost[t] for t in STATES)) for s in STATES]
    return cost


def crossings(steps: list[Step], first: int, last: int, start: int, end: int) -> list[int]:
    """The states between steps[first:last] on the cheapest way, of equal ones that with the least word."""
    if last - first < 2:
        return []
    middle = (first + last) // 2
    (cost, rank), rest = forward(steps, first, middle, start), backward(steps, middle, last, end)
    state = min(STATES, key=lambda s: (cost[s] + rest[s], rank[s]))
    return crossings(steps, first, middle, start, state) + [state] + crossings(steps, middle, last, state, end)


@lru_cache(maxsize=1 << 14)
def piece_step(turns: bytes) -> Step:
    """A piece of a conversation as one step; its words are ranks."""
    ways = [forward([turn_step(t) for t in turns], 0, len(turns), s) for s in STATES]
    return [cost for cost, _ in ways], [rank for _, rank in ways]


@lru_cache(maxsize=1 << 14)
def piece_edits(turns: bytes, start: int, end: int, final: bool) -> str:
    """The word of edits that leads through a piece."""
    steps = [turn_step(t) for t in turns] + [END] * final
    end = NOTHING if final else end
    states = [start, *crossings(steps, 0, len(steps), start, end), end]
    return "".join(words[s][t] for (_, words), s, t in zip(steps, states, states[1:]))


ORDER = ["conv_id", "turn", "role", "head", "print"]
COUNTED = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
LEGAL = {"su", "ua", "au"}
_PIECE = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("head", pa.string()), ("print", pa.binary()),
    ("piece", pa.int64()), ("turns", pa.binary()), ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("distinct_turns", pa.int64()),
    ("first_initial", pa.string()), ("last_initial", pa.string()), ("illegal", pa.int64()), *((c, pa.int64()) for c in COUNTED),
    ("costs", pa.list_(pa.list_(pa.int64()))), ("ranks", pa.list_(pa.list_(pa.int64())))])
PIECE_COLUMNS = ("conv_id long, turn long, role string, head string, print binary, piece long, turns binary, first_turn long, last_turn long, "
                 "distinct_turns long, first_initial string, last_initial string, illegal long, blank long, duplicate long, truncated long, "
                 "costs array<array<long>>, ranks array<array<long>>")
FAULTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_WAYS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in FAULTS), ("ways", pa.list_(pa.struct(
    [("piece", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("final", pa.bool_())])))])
WAY_COLUMNS = f"conv_id long, {', '.join(f'{c} long' for c in FAULTS)}, ways array<struct<piece: long, start: int, end: int, final: boolean>>"
_TURN = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def _turns(conversations: DataFrame) -> DataFrame:
    """The rows with all that puts them in order. Null roles and texts count as one space."""
    role, text = (F.coalesce(conversations[c], F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select(conversations["conv_id"].cast("long").alias("conv_id"), conversations["turn"].cast("long").alias("turn"),
                                role.alias("role"), text.alias("text"))
    return rows.withColumns({"head": F.substring("text", 1, 32), "print": F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))})


def _flagged(turns: DataFrame) -> DataFrame:
    """Each turn's place and flags, without its text; a role and text seen at an earlier turn make a duplicate."""
    ended = F.expr(f"trim(TRAILING '{SPACES}' FROM text)")
    flags = F.when(ended == "", BLANK).when(F.right(ended, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    turns = turns.select(*ORDER, flags.alias("flags"))
    first = turns.groupBy("conv_id", "print").agg(F.min(F.struct(F.col("turn").isNotNull().alias("dated"), "turn")).alias("first"))
    first = first.select(F.col("conv_id").alias("c"), F.col("print").alias("p"), F.col("first.turn").alias("t"))
    # Joined on the turn as well, a text repeated throughout a long conversation does not meet in one task.
    same = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("turn").eqNullSafe(F.col("t")) & (F.col("print") == F.col("p"))
    return turns.join(first, same, "left").select(
        *ORDER, F.when(F.col("p").isNull() & (F.col("flags") != BLANK), DUPLICATE).otherwise(F.col("flags")).alias("flags"))


def _finished(piece: dict) -> dict:
    turns = bytes(piece["turns"])
    costs, ranks = piece_step(turns)
    return piece | {"turns": turns, "costs": costs, "ranks": ranks} | {c: sum(t & flag > 0 for t in turns) for c, flag in COUNTED.items()}


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order -> pieces of at most PIECE turns of one conversation."""
    made, before, piece, out = TaskContext.get().partitionId() << 40, None, None, []
    for batch in batches:
        for *place, flags in zip(*(column.to_pylist() for column in batch.columns)):
            if place == before and flags != BLANK:
                flags = DUPLICATE
            conv_id, turn, role = place[:3]
            if piece is None or conv_id != piece["conv_id"] or len(piece["turns"]) == PIECE:
                if piece:
                    out.append(_finished(piece))
                made += 1
                piece = dict(zip(ORDER, place)) | {"piece": made, "turns": bytearray(), "first_turn": None, "last_turn": None, "distinct_turns": 0,
                                                   "first_initial": role[:1], "last_initial": None, "illegal": 0}
            if turn is not None and turn != piece["last_turn"]:
                piece["first_turn"] = turn if piece["first_turn"] is None else piece["first_turn"]
                piece["distinct_turns"] += 1
                piece["last_turn"] = turn
            if piece["turns"]:
                piece["illegal"] += piece["last_initial"] + role[:1] not in LEGAL
            piece["turns"].append(flags | INITIALS.get(role[:1], 0))
            piece["last_initial"], before = role[:1], place
        if len(out) > 1000:
            yield pa.RecordBatch.from_pylist(out, _PIECE)
            out = []
    if piece:
        yield pa.RecordBatch.from_pylist([*out, _finished(piece)], _PIECE)


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pieces of each conversation -> its faults, its cost and the states between the pieces of its repair."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            pieces = row["pieces"]
            steps = [(p["costs"], p["ranks"]) for p in pieces] + [END]
            states = [NOTHING, *crossings(steps, 0, len(steps), NOTHING, NOTHING)]
            dated = [p for p in pieces if p["distinct_turns"]]
            distinct = sum(p["distinct_turns"] for p in dated) - sum(p["last_turn"] == q["first_turn"] for p, q in zip(dated, dated[1:]))
            meet = sum(p["last_initial"] + q["first_initial"] not in LEGAL for p, q in zip(pieces, pieces[1:]))
            out.append({"conv_id": row["conv_id"], "illegal": meet + sum(p["illegal"] for p in pieces),
                        "gaps": dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - distinct if dated else 0,
                        **{c: sum(p[c] for p in pieces) for c in COUNTED}, "cost": backward(steps, 0, len(steps), NOTHING)[NOTHING],
                        "ways": [{"piece": p["piece"], "start": s, "end": t, "final": p is pieces[-1]} for p, s, t in zip(pieces, states, states[1:])]})
        yield pa.RecordBatch.from_pylist(out, _WAYS)


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces with the states around them -> their edits."""
    for batch in batches:
        edits = [piece_edits(*way) for way in zip(*(batch[c].to_pylist() for c in ("turns", "start", "end", "final")))]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in [*ORDER, "piece"]), pa.array(edits, pa.string())], names=[*ORDER, "piece", "edits"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, each piece's edits before them -> repaired turns."""
    here, state, word, at, out = (), NOTHING, "", 0, []

    def inserts() -> None:
        nonlocal state, at
        while word[at:at + 1] == "I":
            state, at = FOLLOWS[state], at + 1
            out.append((*here, "I", SPOKEN[state], ""))

    for batch in batches:
        for conv_id, role, edits, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "edits", "text"))):
            if here != (conv_id,):
                inserts()
                here, state, word, at = (conv_id,), NOTHING, "", 0
            if edits is not None:
                word, at = word[at:] + edits, 0
                continue
            inserts()
            letter, at = word[at], at + 1
            if letter == "R":
                state = FOLLOWS[state]
                role = SPOKEN[state]
            elif letter == "K":
                state = SYSTEM if role[:1] == "s" else FOLLOWS[state]
            out.append((conv_id, letter, role, text))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _TURN.types)], schema=_TURN)
            out = []
    inserts()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _TURN.types)], schema=_TURN)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired turns, faults and cost per conversation) of ``conv_id, turn, role, text`` rows.

    Turns come in order of their number, nulls first; turns with the same number in order
    of role and text (its first 32 characters, then a digest). A blank turn has
    no text but white space, a duplicate repeats role and text of an earlier turn, a truncated
    one does not end in ``.``, ``!`` or ``?``; the first of these counts. Blank and
    duplicate turns are deleted. Deleting costs 3, the other role 2, an empty new turn 2,
    leaving a truncated turn in 1. Null roles and texts count as one space; a null identifier is a
    conversation of its own.

    Repaired turns are ``conv_id, edit, role, text`` with edit K (kept), R (other role), I
    (inserted) or D (deleted, with the old role and text). The turns of a conversation follow
    each other in order in one partition, through which they stream. Faults are ``conv_id``, the columns of
    FAULTS; `gaps` counts numbers without a turn, `illegal` neighbours whose roles do not alternate.
    """
    turns = _turns(conversations)
    n = partitions(conversations.sparkSession)
    pieces = cut(_flagged(turns).repartitionByRange(n, *ORDER).sortWithinPartitions(*ORDER).mapInArrow(_cut_pieces, PIECE_COLUMNS))
    parts = F.struct("piece", "first_turn", "last_turn", "distinct_turns", "first_initial", "last_initial", "illegal", *COUNTED, "costs", "ranks")
    ways = cut(pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(parts)).alias("pieces")).mapInArrow(_join_pieces, WAY_COLUMNS))
    edits = pieces.select(*ORDER, "piece", "turns").join(ways.select(F.explode("ways").alias("way")).select("way.*"), "piece").select(
        *ORDER, "piece", "turns", "start", "end", "final").mapInArrow(_spell, "conv_id long, turn long, role string, head string, print binary, piece long, edits string")
    both = turns.unionByName(edits, allowMissingColumns=True)
    return (both.repartition(n, "conv_id").sortWithinPartitions(*ORDER, F.col("edits").isNull(), "piece")
            .select("conv_id", "role", "edits", "text").mapInArrow(_edit, "conv_id long, edit string, role string, text string"), ways.drop("ways"))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns in order -> each conversation's edits as one word, and a digest of its turns."""
    here, letters, digest, empty = (), [], sha256(), True
    schema = pa.schema([("conv_id", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    for batch in batches:
        out = []
        for conv_id, edit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if here != (conv_id,):
                if here:
                    out.append((*here, "".join(letters), digest.hexdigest()))
                here, letters, digest, empty = (conv_id,), [], sha256(), True
            letters.append(edit)
            if edit != "D":
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else ([], [], []), schema.types)], schema=schema)
    if here:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*here, "".join(letters), digest.hexdigest())))], schema)


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` in `ids`: its faults, the edits that repair it and a digest of the result.

    The digest is SHA-256 over the repaired ``role:text`` turns, joined by line ends. A
    conversation without rows has no faults and no edits.
    """
    turns, faults = repair(conversations)
    signed = turns.mapInArrow(_sign, "conv_id long, audit string, repaired_sha256 string")
    every = ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    rows = every.unionByName(faults, allowMissingColumns=True).unionByName(signed, allowMissingColumns=True)
    rest = {"audit": "", "repaired_sha256": sha256().hexdigest()}
    return rows.groupBy("conv_id").agg(*(F.coalesce(F.max(c), F.lit(0).cast("long")).alias(c) for c in FAULTS),
                                       *(F.coalesce(F.max(c), F.lit(v)).alias(c) for c, v in rest.items()))
