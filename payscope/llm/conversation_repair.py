"""Repair of conversations: the cheapest edits that give alternating, whole turns.

A conversation is well formed if it is empty, or an optional system turn is
followed by pairs of a user and an assistant turn. Turns can be kept, deleted or
given another role, and empty ones inserted, each at a cost. The cheapest edits
are found by dynamic programming from the last turn to the first over the role
that came before. Only every so many turns is the vector of costs stored, about
the square root of their number; walking forward, the vectors between two stored
ones are computed again, and the alphabetically first of the cheapest edits taken.

Turns are sorted by range over all tasks and packed into pieces of one
conversation, so that texts of a very long conversation are never in one task.
Only one letter a turn is gathered for each conversation, as long as its list
of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import saved

KEEP, DELETE, REROLE, INSERT = "K", "D", "R", "I"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}
#: What came last: nothing, a system, a user or an assistant turn; and what must follow.
BEFORE = ("", "s", "u", "a")
FOLLOWING = (2, 2, 3, 2)
LEGAL_PAIRS = ("su", "ua", "au")
WHITE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."

PIECE_SCHEMA = (
    "conv_id {}, piece bigint, "
    "turns array<struct<turn: bigint, role: string, text: string, fault: string>>"
)
PLAN_SCHEMA = (
    "conv_id {}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, "
    "edits array<struct<piece: bigint, letters: string, roles: string>>"
)


class Repairs(NamedTuple):
    """``summary``: a row for each conversation, with its faults, the cost and the edits' letters.

    ``pieces``: the repaired turns (conv_id, piece, turns), in the order of ``piece``.
    """

    summary: DataFrame
    pieces: DataFrame


@lru_cache(maxsize=None)
def _edits(role: str, fault: str) -> tuple[tuple[tuple[str, int, int], ...], ...]:
    """For each role before a turn: the edits of that turn as (letter, cost, role after it)."""
    more = TRUNCATED_COST if fault == TRUNCATED else 0
    found = []
    for before, following in enumerate(FOLLOWING):
        edits = [(DELETE, DELETE_COST, before)]
        if fault not in (BLANK, DUPLICATE):
            own = BEFORE.index(role) if role in ("s", "u", "a") else -1
            if own == following or (own == 1 and before == 0):
                edits.append((KEEP, more, own))
            edits.append((REROLE, REROLE_COST + more, following))
        found.append(tuple(edits))
    return tuple(found)


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """``costs`` by the role before, if turns can be inserted first."""
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT_COST + assistant), min(assistant, INSERT_COST + user)
    return min(start, INSERT_COST + user), min(system, INSERT_COST + user), user, assistant


def _earlier(costs: tuple[int, ...], role: str, fault: str) -> tuple[int, ...]:
    """Least costs from before a turn on, given those from after it on."""
    return _with_inserts(
        [min(cost + costs[after] for _, cost, after in edits) for edits in _edits(role, fault)]
    )


def cheapest_edits(roles: str, faults: str) -> tuple[int, Iterator[tuple[str, str]]]:
    """(cost, edits) for turns given by their roles' initials and their faults.

    Each turn has the letters of its edits, inserts before it included, and as
    many roles: those of the resulting turns. One more entry holds the inserts
    after the last turn.
    """
    turns, step = len(roles), isqrt(len(roles)) + 1
    never = 10 * (turns + 1)
    costs = _with_inserts([0, never, never, 0])
    stored = {turns: costs}
    for i in range(turns - 1, -1, -1):
        costs = _earlier(costs, roles[i], faults[i])
        if i % step == 0:
            stored[i] = costs
    return costs[0], _walk(roles, faults, stored, step)


def _walk(
    roles: str, faults: str, stored: dict[int, tuple[int, ...]], step: int
) -> Iterator[tuple[str, str]]:
    """The alphabetically first of the cheapest edits, one turn after the other."""
    turns, before = len(roles), 0
    for start in range(0, turns, step):
        end = min(start + step, turns)
        block = [stored[end]]
        for i in range(end - 1, start, -1):
            block.append(_earlier(block[-1], roles[i], faults[i]))
        block.append(stored[start])
        for i in range(start, end):
            here, later = block[end - i], block[end - i - 1]
            letters, made = "", ""
            while not letters or letters[-1] == INSERT:
                follow = FOLLOWING[before]
                tight = {
                    letter: after
                    for letter, cost, after in _edits(roles[i], faults[i])[before]
                    if cost + later[after] == here[before]
                }
                if INSERT_COST + here[follow] == here[before]:
                    tight[INSERT] = follow
                letter = min(tight)
                before = tight[letter]
                letters += letter
                made += "-" if letter == DELETE else BEFORE[before]
            yield letters, made
    made = ""
    while stored[turns][before]:
        before = FOLLOWING[before]
        made += BEFORE[before]
    yield INSERT * len(made), made


def _packed(turns: DataFrame) -> DataFrame:
    """Turns in order, packed into pieces that each hold successive turns of one conversation.

    Turns without a number come first; those that share one are ordered by role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    end = F.expr(f"rtrim('{WHITE}', coalesce(text, ''))")
    fault = (
        F.when(end == "", BLANK)
        .when(~F.substring(end, -1, 1).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    ordered = (
        turns.select(
            "conv_id",
            F.col("turn").cast("bigint").alias("turn"),
            role.alias("role"),
            text.alias("text"),
            fault.alias("fault"),
        )
        .repartitionByRange("conv_id", "turn", "role")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 33
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = pc.run_end_encode(batch["conv_id"])
            starts = [0, *runs.run_ends.to_pylist()]
            fields = ["turn", "role", "text", "fault"]
            rows = pa.StructArray.from_arrays([batch[f] for f in fields], fields)
            yield pa.record_batch(
                {
                    "conv_id": runs.values,
                    "piece": pa.array([at + start for start in starts[:-1]], pa.int64()),
                    "turns": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), rows),
                }
            )
            at += batch.num_rows

    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(each, PIECE_SCHEMA.format(kind))


def _first_seen(pieces: DataFrame) -> DataFrame:
    """(piece, firsts): which turns of a piece are the first of their conversation with their text.

    A text counts together with its role; both are compared by an MD5 sum.
    """
    turns = pieces.select("conv_id", "piece", F.posexplode("turns").alias("at", "t"))
    key = F.unhex(F.md5(F.concat("t.role", F.lit("\0"), "t.text")))
    return (
        turns.groupBy("conv_id", key.alias("key"))
        .agg(F.min(F.struct("piece", "at")).alias("first"))
        .groupBy(F.col("first.piece").alias("piece"))
        .agg(F.collect_list("first.at").alias("firsts"))
    )


def _faults(faults: str, firsts: np.ndarray) -> str:
    """``faults`` with the turns that are no first ones marked, but for blank ones."""
    codes = np.frombuffer(faults.encode(), "S1").copy()
    later = np.ones(len(codes), bool)
    later[firsts] = False
    codes[later & (codes != BLANK.encode())] = DUPLICATE.encode()
    return codes.tobytes().decode()


def _gaps(pieces: list[dict]) -> int:
    """Numbers missing between the first and the last turn; ``pieces`` are in order."""
    numbered = [p for p in pieces if p["lowest"] is not None]
    if not numbered:
        return 0
    distinct = sum(p["distinct"] for p in numbered)
    shared = sum(a["highest"] == b["lowest"] for a, b in zip(numbered, numbered[1:]))
    return numbered[-1]["highest"] - numbered[0]["lowest"] + 1 - (distinct - shared)


def _plan(pieces: list[dict]) -> dict:
    """The faults and the cheapest edits of one conversation."""
    pieces = sorted(pieces, key=lambda p: p["piece"])
    roles = "".join(p["roles"] for p in pieces)
    faults = "".join(_faults(p["faults"], np.array(p["firsts"] or [], int)) for p in pieces)
    cost, edits = cheapest_edits(roles, faults)
    parts = []
    for piece in pieces:
        own = islice(edits, len(piece["roles"]) + (piece is pieces[-1]))
        letters, made = map("".join, zip(*own))
        parts.append({"piece": piece["piece"], "letters": letters, "roles": made})
    return {
        "gaps": _gaps(pieces),
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:])),
        "cost": cost,
        "audit": "".join(part["letters"] for part in parts),
        "edits": parts,
    }


def _plans(pieces: DataFrame) -> DataFrame:
    """The faults and edits of each conversation; a letter a turn is gathered, no texts."""
    initial = F.expr(
        "array_join(transform(turns, t -> if(left(t.role, 1) in ('s', 'u', 'a'), left(t.role, 1), '-')), '')"
    )
    numbers = "filter(turns.turn, t -> t is not null)"
    light = pieces.select(
        "conv_id",
        "piece",
        initial.alias("roles"),
        F.array_join("turns.fault", "").alias("faults"),
        F.expr(f"array_min({numbers})").alias("lowest"),
        F.expr(f"array_max({numbers})").alias("highest"),
        F.expr(f"size(array_distinct({numbers}))").alias("distinct"),
    )
    parts = ["piece", "roles", "faults", "lowest", "highest", "distinct", "firsts"]
    whole = (
        light.join(_first_seen(pieces), "piece", "left")
        .groupBy("conv_id")
        .agg(F.collect_list(F.struct(*parts)).alias("pieces"))
    )
    schema = PLAN_SCHEMA.format(pieces.schema["conv_id"].dataType.simpleString())

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = pa.array([_plan(c.as_py()) for c in batch["pieces"]], plan_type)
            columns = dict(zip((f.name for f in plan_type), plans.flatten()))
            yield pa.record_batch({"conv_id": batch["conv_id"], **columns})

    edits = pa.struct([("piece", pa.int64()), ("letters", pa.string()), ("roles", pa.string())])
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    plan_type = pa.struct(
        [*((c, pa.int64()) for c in counts), ("audit", pa.string()), ("edits", pa.list_(edits))]
    )
    return whole.mapInArrow(each, schema)


def _edited(pieces: DataFrame, plans: DataFrame) -> DataFrame:
    """The pieces with their edits made: (conv_id, piece, turns of role and text)."""
    edits = plans.select(F.explode("edits").alias("e")).select("e.piece", "e.letters", F.col("e.roles").alias("made"))
    kind = pieces.schema["conv_id"].dataType.simpleString()
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repaired = []
            for turns, letters, made in zip(batch["turns"], batch["letters"], batch["made"]):
                left, out = iter(turns.as_py()), []
                for letter, role in zip(letters.as_py(), made.as_py()):
                    turn = {"text": ""} if letter == INSERT else next(left)
                    if letter != DELETE:
                        own = turn["role"] if letter == KEEP else ROLES[role]
                        out.append({"role": own, "text": turn["text"]})
                repaired.append(out)
            yield pa.record_batch(
                {
                    "conv_id": batch["conv_id"],
                    "piece": batch["piece"],
                    "turns": pa.array(repaired, turn_type),
                }
            )

    return (
        pieces.select("conv_id", "piece", F.expr("transform(turns, t -> struct(t.role, t.text))").alias("turns"))
        .join(edits, "piece")
        .select("conv_id", "piece", "turns", "letters", "made")
        .mapInArrow(each, f"conv_id {kind}, piece bigint, turns array<struct<role: string, text: string>>")
    )


def repair_conversations(turns: DataFrame) -> Repairs:
    """Repair all conversations in ``turns`` (conv_id, turn, role, text); other columns are ignored.

    A turn's first fault counts: blank, a duplicate of an earlier turn's role
    and text, or truncated (it doesn't end in a full stop, exclamation or
    question mark). Blank turns and duplicates are deleted. Null roles and
    texts count as empty, so such turns can't be kept as they are; turns
    without a conv_id form one conversation. An empty table gives empty ones.
    """
    pieces = saved(_packed(turns), "conversation-pieces")
    plans = saved(_plans(pieces), "conversation-edits")
    return Repairs(plans.drop("edits"), _edited(pieces, plans))


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's turns, written ``role:text`` on lines of their own.

    Texts stream through the task in order; none is held but the current piece.
    """
    lines = F.expr("array_join(transform(turns, t -> concat(t.role, ':', t.text)), '\n')")
    ordered = (
        pieces.where("size(turns) > 0")
        .select("conv_id", "piece", lines.alias("lines"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        for batch in batches:
            kind = batch["conv_id"].type
            ids, sums = [], []
            for conv_id, text in zip(batch["conv_id"].to_pylist(), batch["lines"]):
                if digest and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest:
                        ids.append(current)
                        sums.append(digest.hexdigest())
                    current, digest = conv_id, hashlib.sha256()
                digest.update(text.as_buffer())
            yield pa.record_batch({"conv_id": pa.array(ids, kind), "sha256": pa.array(sums, pa.string())})
        if digest:
            yield pa.record_batch({"conv_id": pa.array([current], kind), "sha256": [digest.hexdigest()]})

    return ordered.mapInArrow(each, f"conv_id {pieces.schema['conv_id'].dataType.simpleString()}, sha256 string")
