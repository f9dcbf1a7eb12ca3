"""Repair of broken conversations with as few edits as possible.

A sound conversation may start with a system turn and then alternates between user and
assistant, the assistant last.  Crawled ones have turns that are missing, empty, repeated,
cut off or given to the wrong speaker.  Every turn is kept (K), given to the other speaker
(R), or deleted (D), and empty turns may be inserted (I); the cheapest such sequence is the
conversation's audit, and of equally cheap ones the first in alphabetical order.

The audit is found depth-first by branch and bound.  The bounds come from the end: what the
turns still to come must cost at least.  Conversations of any length are read turn by turn
in blocks; between blocks only the cheapest audit for each possible last speaker is carried
on, so a task never holds a conversation's turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cardmart.session import save_table

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# Who may speak after whom, by the initials of system, user and assistant; "" is the start.
FOLLOWERS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
ANSWERED = {"": "u", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
IMPOSSIBLE = 1 << 60
BLOCK = 256
# Passing from one last speaker to any other never costs more, so a dearer audit cannot win later on.
SLACK = 2 * INSERT + DELETE
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

Turn = tuple[str, int]


def edits(state: str, turn: Turn) -> Iterator[tuple[str, int, str]]:
    """What can be done with a turn after the speaker ``state``: (letter, cost, new last speaker), in alphabetical order."""
    initial, fault = turn
    yield "D", DELETE, state
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_OFF if fault == TRUNCATED else 0
        if initial in FOLLOWERS[state]:
            yield "K", extra, initial
        yield "R", REROLE + extra, ANSWERED[state]


def lower_bounds(turns: list[Turn], ends: Iterable[str]) -> list[dict[str, int]]:
    """For each number of turns done and last speaker, the least that the rest costs if it is to end with one of ``ends``."""
    ahead = {state: 0 if state in ends else IMPOSSIBLE for state in FOLLOWERS}
    bounds = []
    for turn in (None, *reversed(turns)):
        if turn is not None:
            ahead = {state: min(cost + ahead[new] for _, cost, new in edits(state, turn)) for state in FOLLOWERS}
        for state in ("a", "u", "a", "s", ""):
            ahead[state] = min(ahead[state], INSERT + ahead[ANSWERED[state]])
        bounds.append(ahead)
    return bounds[::-1]


def cheapest_audit(turns: list[Turn], starts: dict[str, tuple[int, str]], ends: Iterable[str]) -> tuple[int, str] | None:
    """The least (cost, audit) that leads from one of ``starts`` over all turns to one of ``ends``; None if none does.

    ``starts`` holds the cost and audit so far by last speaker.
    """
    bounds = lower_bounds(turns, ends)
    least = min(cost + bounds[0][state] for state, (cost, _) in starts.items())
    if least >= IMPOSSIBLE:
        return None
    # No audit is as late in the alphabet as this first incumbent.
    incumbent = (least, "~")
    seen: list[dict[str, tuple[int, str]]] = [{} for _ in bounds]
    stack = [(0, state, cost, audit) for state, (cost, audit) in starts.items()]
    while stack:
        done, state, cost, audit = stack.pop()
        if (cost + bounds[done][state], audit) >= incumbent or seen[done].get(state, incumbent) <= (cost, audit):
            continue
        seen[done][state] = cost, audit
        if done == len(turns) and state in ends:
            incumbent = min(incumbent, (cost, audit))
            continue
        insertion = (done, ANSWERED[state], cost + INSERT, audit + "I")
        branches = [(done + 1, new, cost + price, audit + letter) for letter, price, new in edits(state, turns[done])
                    ] if done < len(turns) else []
        stack += reversed([*branches[:1], insertion, *branches[1:]])
    return incumbent


def audit_turns(turns: Iterable[Turn]) -> tuple[int, str]:
    """The cost and audit of a conversation of any length."""
    settled, paths, block = [], {"": (0, "")}, []
    for turn in turns:
        block.append(turn)
        if len(block) == BLOCK:
            found = {end: cheapest_audit(block, paths, (end,)) for end in FOLLOWERS}
            least = min(path[0] for path in found.values() if path)
            paths = {end: path for end, path in found.items() if path and path[0] <= least + SLACK}
            common = commonprefix([audit for _, audit in paths.values()])
            settled.append(common)
            paths = {end: (cost, audit[len(common):]) for end, (cost, audit) in paths.items()}
            block = []
    cost, audit = cheapest_audit(block, paths, COMPLETE)
    return cost, "".join(settled) + audit


def marked(turns: DataFrame) -> DataFrame:
    """``turns`` with NULL roles and texts as one space, and a digest of the text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def described_turns(turns: DataFrame) -> DataFrame:
    """Conversation, turn, speaker's initial and first fault of every turn, in conversation order."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    short = (marked(turns).select("conv_id", "turn", "role", "digest", blank.alias("blank"), ended.alias("ended"))
             .repartition("conv_id"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) - 1
    fault = (F.when(F.col("blank"), BLANK).when(F.col("earlier") > 0, DUPLICATE)
             .when(~F.col("ended"), TRUNCATED).otherwise(SOUND))
    return (short.withColumn("earlier", earlier)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest", "earlier")
            .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault")))


class Findings:
    """Counts over one conversation's turns as they pass by."""

    def __init__(self) -> None:
        self.faults = [0, 0, 0, 0]
        self.illegal = self.missing = 0
        self.initial = self.turn = None

    def watch(self, rows: Iterable[tuple]) -> Iterator[Turn]:
        for _, turn, initial, fault in rows:
            self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + initial not in LEGAL_PAIRS
            if self.turn is not None and turn > self.turn:
                self.missing += turn - self.turn - 1
            self.initial, self.turn = initial, turn
            yield initial, fault


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part), schema.types)], schema=schema)


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    ``turns`` has columns conv_id, turn, role and text; a NULL role or text counts as
    one space.  Returns conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate and truncated (turns by their first fault), illegal
    (neighbours that may not follow one another), cost and audit.  Turns of one number
    are taken in the order of their roles and texts.
    """
    schema = StructType([turns.schema["conv_id"], *(StructField(name, LongType()) for name in COUNTS),
                         StructField("audit", StringType())])
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(batches), key=itemgetter(0)):
                findings = Findings()
                cost, audit = audit_turns(findings.watch(rows))
                yield conv_id, findings.missing, *findings.faults[1:], findings.illegal, cost, audit

        return in_batches(results(), arrow)

    return described_turns(turns).mapInArrow(repair, schema)


def replay(rows: Iterable[tuple]) -> Iterator[tuple[str, str, str]]:
    """(role, text, edit) of each turn that an audit leaves; the audit comes as the text of the first row."""
    rows = iter(rows)
    audit = next(rows)[-1]
    last = ""
    for letter in audit:
        role, text = next(rows)[-2:] if letter != "I" else ("", "")
        if letter != "D":
            last = role[:1] if letter == "K" else ANSWERED[last]
            yield role if letter == "K" else NAMES[last], text, letter


def audited_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a row that has its audit as text."""
    rows = marked(turns).withColumn("place", F.lit(1)).unionByName(
        repairs.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("place")), allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", F.asc_nulls_first("turn"), "role", "digest")
            .select("conv_id", "role", "text"))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role, text and edit (K, R or I).

    ``repairs`` is the result of :func:`conversation_repairs` for the same turns.
    """
    schema = StructType([turns.schema["conv_id"], StructField("position", LongType()), *(
        StructField(name, StringType()) for name in ("role", "text", "edit"))])
    arrow = to_arrow_schema(schema)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((conv_id, position, *turn) for conv_id, rows in groupby(rows_of(batches), key=itemgetter(0))
                           for position, turn in enumerate(replay(rows))), arrow)

    return audited_turns(turns, repairs).mapInArrow(rebuild, schema)


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, the digest of the repaired turns as "role:text" lines."""
    schema = StructType([turns.schema["conv_id"], StructField("repaired_sha256", StringType())])
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(batches), key=itemgetter(0)):
                lines = hashlib.sha256()
                for position, (role, text, _) in enumerate(replay(rows)):
                    lines.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield conv_id, lines.hexdigest()

        return in_batches(results(), arrow)

    return audited_turns(turns, repairs).mapInArrow(digest, schema)


def repair_summary(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """:func:`conversation_repairs` with the digests of the repaired turns, for every conv_id in ``expected``.

    A conversation that lost all of its turns has no faults, no cost and an empty audit.
    """
    repairs = save_table(conversation_repairs(turns), "repairs")
    digests = repaired_digests(turns, repairs).withColumnRenamed("conv_id", "digest_id")
    known = repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id"))).drop("digest_id")
    wanted = expected.select(F.col("conv_id").alias("wanted_id")).distinct()
    found = wanted.join(known, F.col("wanted_id").eqNullSafe(F.col("conv_id")), "left")
    return found.select(F.col("wanted_id").alias("conv_id"), *[F.coalesce(name, F.lit(0)).alias(name) for name in COUNTS],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
