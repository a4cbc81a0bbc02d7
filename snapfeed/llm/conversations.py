"""Repair conversations so that user and assistant take turns.

A conversation is read as one letter a turn: its role, or that it must go,
because it is blank or repeats an earlier turn. Many conversations end alike.
So the letters of all conversations are sorted from the last one backwards and
form an automaton in which equal endings are one node. Each node holds, for
each state of the grammar, what repairing the rest costs at least and the first
edits of the best repair; the node behind it holds those that follow. Both are
worked out once a node, from the node behind it.

The grammar allows nothing, or at most one system turn followed by pairs of a
user and an assistant turn.

Turns are streamed in order through the tasks, so a task holds one letter for
each turn of a conversation, but never its texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.llm.common import stored

BLANKS = " \t\n\x0b\f\r"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
ROWS_AT_ONCE = 1000

START, SYSTEM, USER, ASSISTANT = range(4)  # grammar states, named by the turn before
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEEDED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}  # the role an edit gives a turn
STEP = {state: AFTER[state][role[0]] for state, role in NEEDED.items()}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn is free, leaving one cut off isn't
MUST_GO = "x"


class Node:
    """One ending of conversations: its repair from each grammar state.

    ``cost[state]`` is the least cost of the whole ending, ``edits[state]`` the
    edits up to and including those of its first turn, ``to[state]`` the state
    behind them, and ``rest`` the ending without that turn. Of equally cheap
    repairs the one whose edits come first in ASCII order is best. Two ways to
    treat the first turn always differ within its own edits, so these decide.
    """

    __slots__ = ("cost", "edits", "to", "rest")

    def __init__(self, letter: str = "", rest: Node | None = None):
        self.rest = rest
        ways = [self._ways(state, letter) for state in AFTER]
        best = []
        for state in AFTER:
            found, at = [], state
            for inserted in range(3):  # after two insertions the state is one that was met before
                found += [(cost + INSERT * inserted, "I" * inserted + edit, to) for cost, edit, to in ways[at]]
                at = STEP[at]
            best.append(min(found))
        self.cost, self.edits, self.to = zip(*best, strict=True)

    def _ways(self, state: int, letter: str) -> list[tuple[int, str, int]]:
        """Edits of the first turn itself, with the cost of all that follows."""
        if self.rest is None:
            return [(0, "", state)] if state in (START, ASSISTANT) else []
        ways = [(DELETE, "D", state)]
        if letter != MUST_GO:
            late = TRUNCATED if letter.isupper() else 0
            ways.append((REROLE + late, "R", STEP[state]))
            if letter.lower() in AFTER[state]:
                ways.append((late, "K", AFTER[state][letter.lower()]))
        return [(cost + self.rest.cost[to], edit, to) for cost, edit, to in ways]

    def audit(self) -> str:
        """All edits of the best repair of a whole conversation."""
        out, node, state = [], self, START
        while node:
            out.append(node.edits[state])
            node, state = node.rest, node.to[state]
        return "".join(out)


def best_repairs(backwards: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Signature, cost and edits of each of these signatures, given backwards and in sorted order.

    Neighbours share the longest endings, so the nodes along the last one are
    all that has to be kept for every ending to be worked out once.
    """
    path, last = [Node()], ""
    for word in backwards:
        shared = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        del path[shared + 1:]
        for letter in word[shared:]:
            path.append(Node(letter, path[-1]))
        last = word
        yield word[::-1], path[-1].cost[START], path[-1].audit()


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part, strict=True), schema.types, strict=True)], schema=schema)


def signed(conv, turns: Iterable[tuple]) -> tuple:
    """One conversation's counts and signature; each turn is (conv, turn, initial, key, blank, cut off)."""
    seen, letters = set(), []
    first = latest = None
    numbers = 0
    blank = duplicate = truncated = illegal = 0
    before = None
    for _, turn, initial, key, empty, cut_off in turns:
        if turn != latest:  # nulls come first, then rising numbers
            first, latest, numbers = turn if first is None else first, turn, numbers + 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        letter = initial if initial in ("s", "u", "a") else "o"
        if empty or key in seen:
            blank, duplicate, letter = blank + empty, duplicate + (not empty), MUST_GO
        elif cut_off:
            truncated, letter = truncated + 1, letter.upper()
        seen.add(key)
        letters.append(letter)
    gaps = latest - first + 1 - numbers if numbers else 0
    return conv, gaps, blank, duplicate, truncated, illegal, "".join(letters)


def repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits leave."""
    state = START
    for edit in edits:
        role, text = (NEEDED[state], "") if edit == "I" else next(turns)
        if edit != "D":
            role = NEEDED[state] if edit == "R" else role
            state = AFTER[state][role[0]]
            yield role, text


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the turns of its cheapest repair.

    The first table has one row for each conversation: its id, ``gaps`` (turn
    numbers missing between its first and last), ``blank``, ``duplicate`` and
    ``truncated`` (turns with that as their first fault), ``illegal`` (turns
    that can't follow the one before), ``cost`` and ``audit`` (the edits in
    order: Keep, Delete, Rerole, Insert).

    The second has the id, ``place``, ``role`` and ``text`` of each turn after
    repair. The turns of a conversation follow each other there, in order.

    Turns are ordered by number, those without one first, then by role and
    text. A null role or text counts as one space, so the turn has no known
    role or is blank. Rows with a null id are one conversation. Repeated rows
    are duplicates. Other columns are ignored; no rows give two empty tables.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    # The length keeps role and text apart.
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("key"))
    conv = turns.schema[conv_col].dataType.simpleString()
    kind = pa.string() if conv == "string" else pa.int64()
    if conv != "string":
        rows, conv = rows.withColumn("conv", F.col("conv").cast("long")), "bigint"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (signed(c, group) for c, group in groupby(rows_of(batches), itemgetter(0)))
        yield from as_batches(found, pa.schema([("conv", kind), *((c, pa.int64()) for c in COUNTS), ("signature", pa.string())]))

    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    flags = rows.select("conv", "turn", F.substring("role", 1, 1).alias("initial"), "key",
                        (F.btrim("text", F.lit(BLANKS)) == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut_off"))
    signs = stored(flags.repartition("conv").sortWithinPartitions("conv", "turn", "initial", "key").mapInArrow(
        sign, f"conv {conv}, {', '.join(c + ' bigint' for c in COUNTS)}, signature string"), "signatures")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from as_batches(best_repairs(r[0] for r in rows_of(batches)),
                              pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))

    backwards = signs.select(F.reverse("signature").alias("backwards")).distinct()
    repairs = (backwards.repartitionByRange("backwards").sortWithinPartitions("backwards")
               .mapInArrow(solve, "signature string, cost bigint, audit string"))
    report = stored(signs.join(repairs, "signature").select("conv", *COUNTS, "cost", "audit"), "repairs")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for c, group in groupby(rows_of(batches), itemgetter(0)):
                edits = next(group)[1]
                for place, (role, text) in enumerate(repaired(edits, (r[2:] for r in group))):
                    yield c, place, role, text
        yield from as_batches(each(), pa.schema([("conv", kind), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]))

    # Each conversation's edits come ahead of its turns.
    nothing = F.lit(None).cast("string")
    heads = report.select("conv", "audit", nothing.alias("role"), nothing.alias("text"), F.lit(0).alias("part"),
                          F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("key"))
    bodies = rows.select("conv", nothing.alias("audit"), "role", "text", F.lit(1).alias("part"), "turn", "key")
    fixed = (heads.unionByName(bodies).repartition("conv")
             .sortWithinPartitions("conv", "part", "turn", F.substring("role", 1, 1), "key")
             .select("conv", "audit", "role", "text")
             .mapInArrow(apply, f"conv {conv}, place bigint, role string, text string"))
    return report.withColumnRenamed("conv", conv_col), fixed.withColumnRenamed("conv", conv_col)


def text_digests(fixed: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The SHA-256 of each repaired conversation, as lines of ``role:text``.

    Takes the second table of ``repair_conversations`` as it is, whose turns
    are in order, and reads it turn by turn.
    """
    kind = fixed.schema[conv_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for c, group in groupby(rows_of(batches), itemgetter(0)):
                text = sha256()
                for _, place, role, said in group:
                    text.update(f"{chr(10) * (place > 0)}{role}:{said}".encode())
                yield c, text.hexdigest()
        yield from as_batches(each(), pa.schema([(conv_col, pa.string() if kind == "string" else pa.int64()),
                                                 ("repaired_sha256", pa.string())]))

    return fixed.mapInArrow(digest, f"{conv_col} {kind}, repaired_sha256 string")
