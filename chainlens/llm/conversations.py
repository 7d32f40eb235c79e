"""Repair the structure of damaged conversations with the fewest and cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn. How cheaply the rest of a conversation can
be repaired depends only on what must come next, so a vector of four costs
describes it. Less its smallest entry, only a few dozen different vectors exist.

So the repair works by block tables: for every vector and every block of
``BLOCK`` turns, they hold the vector before the block and the cost that it adds.
A conversation is read from its end, one lookup a block. The edits are then
traced from its start: each block is expanded backward from the vector after it,
and of equally cheap edits the one whose letter comes first is taken.

Only one byte of each turn takes part in that. The texts are read once more,
in order, to apply the edits, and never gathered, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.workers import ship_package
from chainlens.session import materialize

#: What the turns so far end with: nothing yet, the system's, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Costs of a conversation that ends here, by what its turns end with.
AT_END = (0, 2 * INSERT, INSERT, 0)
INITIALS = "sua"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
#: A turn is a symbol: 0 if it must go, else 1 to 4 by its role, and 4 more if its text is cut off.
SYMBOLS = 9
BLOCK = 4
BATCH = 4096


def due(last: int) -> int:
    """What an inserted or renamed turn is after ``last``."""
    return ASSISTANT if last == USER else USER


def choices(after: tuple, symbol: int, last: int) -> dict[str, tuple[int, int]]:
    """The edits that use up a turn, each with its cost to the end and what then is last."""
    found = {"D": (DELETE + after[last], last)}
    if symbol:
        role, extra = (symbol - 1) % 4 + 1, CUT_OFF if symbol > 4 else 0
        if role == SYSTEM and last == NOTHING or role in (USER, ASSISTANT) and role == due(last):
            found["K"] = (extra + after[role], role)
        found["R"] = (REROLE + extra + after[due(last)], due(last))
    return found


def costs_before(after: tuple, symbol: int) -> tuple:
    """The costs to the end from before a turn, given those from after it."""
    costs = [min(cost for cost, _ in choices(after, symbol, last).values()) for last in range(4)]
    for _ in range(2):  # two turns at most are worth inserting at one place
        costs = [min(costs[last], INSERT + costs[due(last)]) for last in range(4)]
    return tuple(costs)


class BlockTables:
    """``vectors`` lists all normalised costs; ``step`` and ``block`` map one of them and a symbol or block to the one before."""

    def __init__(self):
        self.vectors = [AT_END]
        known, step = {AT_END: 0}, []
        for vector in self.vectors:  # grows while new ones are found
            for symbol in range(SYMBOLS):
                before = costs_before(vector, symbol)
                normal = tuple(cost - min(before) for cost in before)
                if normal not in known:
                    known[normal] = len(self.vectors)
                    self.vectors.append(normal)
                step.append((known[normal], min(before)))
        self.step, self.step_cost = np.array(step).reshape(-1, SYMBOLS, 2).transpose(2, 0, 1)
        self.block, self.block_cost = np.arange(len(self.vectors))[:, None], np.zeros((len(self.vectors), 1), np.int64)
        for _ in range(BLOCK):  # the turn in front of a block counts most in its number
            self.block_cost = np.concatenate([self.block_cost + self.step_cost[self.block, s] for s in range(SYMBOLS)], axis=1)
            self.block = np.concatenate([self.step[self.block, s] for s in range(SYMBOLS)], axis=1)
        self.traced = lru_cache(1 << 16)(self._trace)

    def repair(self, symbols: np.ndarray) -> tuple[int, str]:
        """The least cost and the letters of its edits: Delete, Insert, Keep and Rerole."""
        head = len(symbols) % BLOCK
        blocks = symbols[head:].reshape(-1, BLOCK).astype(np.int64) @ SYMBOLS ** np.arange(BLOCK)[::-1]
        vector, cost, after = 0, 0, []
        for number in blocks[::-1].tolist():
            after.append(vector)
            vector, cost = self.block[vector, number], cost + self.block_cost[vector, number]
        last, edits = NOTHING, []
        first = vector
        for symbol in symbols[:head][::-1].tolist():
            first, cost = self.step[first, symbol], cost + self.step_cost[first, symbol]
        told, last = self.traced(int(vector), tuple(symbols[:head].tolist()), last)
        edits.append(told)
        for at, vector in enumerate(reversed(after)):
            told, last = self.traced(int(vector), tuple(symbols[head + at * BLOCK:head + (at + 1) * BLOCK].tolist()), last)
            edits.append(told)
        edits.append("I" * (AT_END[last] // INSERT))
        return int(cost + self.vectors[first][NOTHING]), "".join(edits)

    def _trace(self, vector: int, symbols: tuple, last: int) -> tuple[str, int]:
        """The edits of some turns, the least of equally cheap ones, and what is last after them."""
        after = [vector]
        for symbol in symbols[:0:-1]:
            after.append(int(self.step[after[-1], symbol]))
        edits = ""
        for symbol in symbols:
            costs = self.vectors[after.pop()]
            best = costs_before(costs, symbol)
            while True:
                ways = {**choices(costs, symbol, last), "I": (INSERT + best[due(last)], due(last))}
                letter = min(letter for letter, (cost, _) in ways.items() if cost == best[last])
                edits, last = edits + letter, ways[letter][1]
                if letter != "I":
                    break
        return edits, last


@cache
def block_tables() -> BlockTables:
    return BlockTables()


def fault(text: Column, repeated: Column) -> Column:
    """A turn's first fault: blank, a repetition, cut off before its sentence ends; 0 if it has none."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(repeated, DUPLICATE)
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(0))


class Repair:
    """The repair of all conversations of ``turns(conv_id, turn, role, text)``, in the order of their turns, null first.

    Null roles and texts count as one blank. Turns of one number keep a fixed order that doesn't depend on where they are
    stored. Repeated rows are faults like any other repetition; other columns play no part, and an empty table has no
    conversations. A null ``conv_id`` names a conversation like any other.
    """

    def __init__(self, turns: DataFrame):
        ship_package(turns.sparkSession)
        blank = F.lit(" ")
        rows = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
        rows = rows.withColumns({"place": F.xxhash64("role", "text"), "row": F.monotonically_increasing_id()})
        same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
        rows = rows.withColumn("copy", F.row_number().over(same))
        self.rows = materialize(rows.withColumn("fault", fault(F.col("text"), F.col("copy") > 1)), "turns")
        self.order = ["conv_id", F.col("turn").asc_nulls_first(), "place", "copy"]
        self.edits = materialize(self._edits(), "edits")

    def _edits(self) -> DataFrame:
        kind = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
        role = F.when((kind > 0) & (F.length("role") > 0), kind).otherwise(4)
        marks = self.rows.select("conv_id", "turn", "place", "copy", (role + F.col("fault") * 8).cast("int").alias("mark"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = []
            for conversation, some in groupby(rows_of(batches), key=lambda row: row[0]):
                mark = np.frombuffer(bytes(row[1] for row in some), np.uint8)
                roles, faults = mark & 7, mark >> 3
                symbols = np.where((faults == BLANK) | (faults == DUPLICATE), 0, roles + 4 * (faults == TRUNCATED))
                steps = roles[:-1] * 8 + roles[1:]
                legal = np.isin(steps, [SYSTEM * 8 + USER, USER * 8 + ASSISTANT, ASSISTANT * 8 + USER])
                found.append((conversation, *(int((faults == kind).sum()) for kind in (BLANK, DUPLICATE, TRUNCATED)),
                              int((~legal).sum()), *block_tables().repair(symbols)))
                if len(found) == BATCH:
                    yield batch_of(found, names, kinds)
                    found = []
            yield batch_of(found, names, kinds)

        names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        kinds = [None, *[pa.int64()] * 5, pa.string()]
        return (marks.repartition("conv_id").sortWithinPartitions(*self.order).select("conv_id", "mark")
                .mapInArrow(run, f"{self._id()}, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"))

    def _id(self) -> str:
        return f"conv_id {self.rows.schema['conv_id'].dataType.simpleString()}"

    def reports(self) -> DataFrame:
        """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` of each conversation.

        ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours that may not follow each other.
        """
        numbers = self.rows.groupBy(F.col("conv_id").alias("of")).agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
        return (self.edits.join(numbers, F.col("conv_id").eqNullSafe(F.col("of")))
                .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    def _repaired(self, finish, schema: str) -> DataFrame:
        """``finish`` gets ``conv_id, position, role, text`` of all repaired turns in order; position 0 opens a conversation."""
        letters = self.edits.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast(self.rows.schema["turn"].dataType).alias("turn"),
                                    F.lit(0).cast("bigint").alias("place"), F.lit(0).alias("copy"), F.lit("").alias("role"),
                                    F.col("audit").alias("text"))
        rows = letters.union(self.rows.select("conv_id", F.lit(1), "turn", "place", "copy", "role", "text"))
        rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", *self.order[1:])
        return rows.select("conv_id", "part", "role", "text").mapInArrow(lambda batches: finish(applied(rows_of(batches))), schema)

    def turns(self) -> DataFrame:
        """``conv_id, position, role, text`` of the repaired conversations; positions count from 1."""
        def finish(rows) -> Iterator[pa.RecordBatch]:
            found = []
            for row in rows:
                if row[1]:
                    found.append(row)
                if len(found) == BATCH:
                    yield batch_of(found, names, kinds)
                    found = []
            yield batch_of(found, names, kinds)

        names, kinds = ["conv_id", "position", "role", "text"], [None, pa.int64(), pa.string(), pa.string()]
        return self._repaired(finish, f"{self._id()}, position bigint, role string, text string")

    def digests(self) -> DataFrame:
        """``conv_id, repaired_sha256``: of each repaired conversation's turns as ``role:text``, joined by line breaks."""
        def finish(rows) -> Iterator[pa.RecordBatch]:
            found = []
            for conversation, some in groupby(rows, key=lambda row: row[0]):
                digest = hashlib.sha256()
                for _, position, role, text in some:
                    if position:
                        digest.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
                found.append((conversation, digest.hexdigest()))
                if len(found) == BATCH:
                    yield batch_of(found, names, kinds)
                    found = []
            yield batch_of(found, names, kinds)

        names, kinds = ["conv_id", "repaired_sha256"], [None, pa.string()]
        return self._repaired(finish, f"{self._id()}, repaired_sha256 string")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), BATCH):
            yield from zip(*(column.slice(start, BATCH).to_pylist() for column in batch.columns))


def batch_of(rows: list[tuple], names: list[str], kinds: list) -> pa.RecordBatch:
    """The rows as a record batch; the type of a column without a kind follows from its values."""
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def applied(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired turns of ``rows(conv_id, part, role, text)``, where a row of part 0 brings the edits of those that follow."""
    conversation, edits, position, last = None, iter(()), 0, NOTHING
    names = {USER: "user", ASSISTANT: "assistant"}
    for owner, part, role, text in rows:
        if not part:
            for _ in edits:
                position, last = position + 1, due(last)
                yield conversation, position, names[last], ""
            conversation, edits, position, last = owner, iter(text), 0, NOTHING
            yield conversation, 0, "", ""
            continue
        while (edit := next(edits)) == "I":
            position, last = position + 1, due(last)
            yield conversation, position, names[last], ""
        if edit != "D":
            last = due(last) if edit == "R" else INITIALS.index(role[0]) + 1
            position += 1
            yield conversation, position, names[last] if edit == "R" else role, text
    for _ in edits:
        position, last = position + 1, due(last)
        yield conversation, position, names[last], ""
