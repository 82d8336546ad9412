"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn and then user and assistant by
turns.  A damaged one is mended by keeping, deleting, rerolling and inserting turns.
The cheapest edits come from a Viterbi recursion over four states: what the
last turn of the repaired conversation was.

Rows are sorted over all tasks, so a conversation of any length is cut into
chunks, one for each task that holds a part of it:

1. Every chunk starts at its end from a speculative vector of costs.
2. The driver puts the chunks' vectors in a row.  A chunk that was handed
   another vector than it had assumed runs again, only until its costs differ
   from the earlier ones by a constant.  This repeats until every vector fits.
3. The backward costs, now right up to a constant, tell for each chunk and first
   state where the cheapest edits lead, and so which edits are taken.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.session import checkpoint_root

REROLE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
ROLES = {2: "user", 3: "assistant"}
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: Where a turn leads whose role is free to choose.
FREE = (2, 2, 3, 2)
#: Costs to the end of the conversation from each state, after its last row: some inserts may be due.
END = (0, 2 * INSERT, INSERT, 0)
SPECULATIVE = (0, 0, 0, 0)
#: Adjacent roles that a sound conversation may have.
SOUND = {"su", "ua", "au"}
WHITE_SPACE = " \t\n\v\f\r"

TURNS = ("conv_id long, chunk int, place long, turn long, copies long, fault string, old_role string, edit string, "
         "role string, text string")
_PIECES = ("conv_id long, chunk int, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "text string, first string, last string, low long, high long, turns long")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


@lru_cache(maxsize=None)
def step(code: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Costs before a row from those after it, less their minimum, and the first edit in each state.

    ``code`` is the initial of the row's role, in upper case if its text is
    truncated, or "-" if the row has to go.  Of equally cheap edits the first
    in the alphabet is taken.
    """
    best = []
    for state in range(4):
        options = [(DELETE + after[state], "D", state)]
        if code != "-":
            extra = LEFT_TRUNCATED if code.isupper() else 0
            options.append((extra + REROLE + after[FREE[state]], "R", FREE[state]))
            if state in KEPT.get(code.lower(), {}):
                kept = KEPT[code.lower()][state]
                options.append((extra + after[kept], "K", kept))
        best.append(min(options))
    for _ in range(2):
        best = [min(best[s], (INSERT + best[FREE[s]][0], "I", FREE[s])) for s in range(4)]
    least = min(best)[0]
    return tuple(b[0] - least for b in best), tuple(b[1:] for b in best)


def backward(codes: str, after: tuple[int, ...], earlier: tuple | None = None) -> tuple[int, ...]:
    """Costs before the first of ``codes``.

    ``earlier`` is a pair of vectors from another run: at the end and at the
    start.  Once both runs differ by a constant only, the rest is known.
    """
    other = earlier[0] if earlier else None
    for code in reversed(codes):
        if other == after:
            return earlier[1]
        after = step(code, after)[0]
        if other:
            other = step(code, other)[0]
    return after


def trace(codes: str, after: tuple[int, ...], state: int, last: bool) -> tuple[list[list[tuple[str, int]]], int]:
    """The cheapest edits from ``state``: for each row, inserts before it and its own edit, each with the state after it.

    If the chunk is the ``last`` one, a further entry holds the inserts at the
    end.  The second result is the state reached.
    """
    choices = []
    for code in reversed(codes):
        after, choice = step(code, after)
        choices.append(choice)
    out = []
    for choice in reversed(choices):
        edits = []
        while not edits or edits[-1][0] == "I":
            letter, state = choice[state]
            edits.append((letter, state))
        out.append(edits)
    if last:
        out.append([])
        while END[state]:
            state = FREE[state]
            out[-1].append(("I", state))
    return out, state


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _batches(rows: Iterable[tuple], schema: str, size: int = 2000) -> Iterator[pa.RecordBatch]:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = pa.schema([(name, types[kind]) for name, kind in map(str.split, schema.split(", "))])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)


def _fault(text: Column) -> Column:
    """What is wrong with a text by itself: blank, truncated or nothing (null)."""
    end = F.substring(F.rtrim(text, F.lit(WHITE_SPACE)), -1, 1)
    return F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")


def _ordered(rows: DataFrame, chunks: int | None) -> DataFrame:
    """All rows in order, equal ones counted, with the text only where it is new to the conversation."""
    given = rows.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # ties within a turn: by role, then by text
    given = given.withColumns({"begins": F.substring("text", 1, 40), "digest": F.md5(F.col("text").cast("binary"))})
    place = ["conv_id", "turn", "role", "begins", "digest"]
    copies = given.groupBy(*place, _fault(F.col("text")).alias("fault")).agg(F.count(F.lit(1)).alias("copies"))
    new = given.groupBy("conv_id", "role", "begins", "digest").agg(
        F.bool_or(F.col("turn").isNull()).alias("unnumbered"), F.min("turn").alias("turn"), F.any_value("text").alias("text"))
    new = new.withColumn("turn", F.when(~F.col("unnumbered"), F.col("turn"))).drop("unnumbered")
    both = copies.unionByName(new, allowMissingColumns=True)
    parts = chunks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # a range of places is also a grouping by them, so this is one shuffle
    merged = both.repartitionByRange(parts, *place).groupBy(*place).agg(
        F.max("fault").alias("fault"), F.sum("copies").alias("copies"), F.max("text").alias("text"))
    return merged.sortWithinPartitions(*place).select(
        "conv_id", F.spark_partition_id().alias("chunk"), "turn", "role", "fault", "copies", "text").checkpoint()


def _codes(role: str, fault: str | None, copies: int, is_new: bool) -> str:
    """One character per copy of a row, as ``step`` reads them."""
    if fault == "blank" or not is_new:
        return "-" * copies
    initial = role[:1] if role[:1] in KEPT else "x"
    return (initial.upper() if fault == "truncated" else initial) + "-" * (copies - 1)


def _chunk_ends(ordered: DataFrame) -> dict:
    """For every chunk of a conversation that is spread over several: first state, costs at its end, whether it is the last.

    Such a conversation is the first or the last of each task that it
    touches.  So the driver holds at most two vectors per task.
    """
    chunks_of = defaultdict(list)
    for chunk, *ends in sorted(ordered.groupBy("chunk").agg(F.min("conv_id"), F.max("conv_id")).collect()):
        for conv in sorted(set(ends)):
            chunks_of[conv].append(chunk)
    chunks_of = {conv: chunks for conv, chunks in chunks_of.items() if len(chunks) > 1}
    if not chunks_of:
        return {}

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = groupby(_rows(batches), key=itemgetter(0, 1))
        yield from _batches(((*key, "".join(_codes(*r[2:]) for r in own)) for key, own in found),
                            "conv_id long, chunk int, codes string", 1)

    codes = ordered.where(F.col("conv_id").isin(list(chunks_of))).select(
        "conv_id", "chunk", "role", "fault", "copies", F.col("text").isNotNull().alias("is_new")).mapInArrow(
        joined, "conv_id long, chunk int, codes string").checkpoint()

    def run(wanted: dict, known: dict) -> dict:
        """Costs at the start of each chunk in ``wanted``, from those at its end."""

        def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for conv, chunk, own in _rows(batches):
                if (conv, chunk) in wanted:
                    earlier = next(iter(known[conv, chunk].items()), None)
                    costs = backward(own, wanted[conv, chunk], earlier)
                    yield pa.RecordBatch.from_pylist([{"conv_id": conv, "chunk": chunk, "costs": list(costs)}], pa.schema(
                        [("conv_id", pa.int64()), ("chunk", pa.int32()), ("costs", pa.list_(pa.int64()))]))

        found = codes.mapInArrow(one, "conv_id long, chunk int, costs array<long>").collect()
        return {(r.conv_id, r.chunk): tuple(r.costs) for r in found}

    known: dict = defaultdict(dict)
    wanted = {(conv, c): END if c == chunks[-1] else SPECULATIVE for conv, chunks in chunks_of.items() for c in chunks}
    while wanted:
        for key, costs in run(wanted, known).items():
            known[key][wanted[key]] = costs
        wanted, at_end = {}, {}
        for conv, chunks in chunks_of.items():
            after = END
            for c in reversed(chunks):
                at_end[conv, c] = after
                if after not in known[conv, c]:
                    wanted[conv, c] = after
                # an unknown chunk is passed with the costs of its latest run
                after = known[conv, c].get(after, list(known[conv, c].values())[-1])

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, chunk, own in _rows(batches):
            to = [trace(own, at_end[conv, chunk], state, False)[1] for state in range(4)]
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "chunk": chunk, "to": to}], pa.schema(
                [("conv_id", pa.int64()), ("chunk", pa.int32()), ("to", pa.list_(pa.int32()))]))

    to = {(r.conv_id, r.chunk): r.to for r in codes.mapInArrow(leads, "conv_id long, chunk int, to array<int>").collect()}
    starts = {}
    for conv, chunks in chunks_of.items():
        state = 0
        for c in chunks:
            starts[conv, c] = state, at_end[conv, c], c == chunks[-1]
            state = to[conv, c][state]
    return starts


def repaired(rows: DataFrame, chunks: int | None = None) -> DataFrame:
    """Every row of ``rows`` (conv_id, turn, role, text) with its fault and the edit that mends its conversation.

    A conversation's rows are taken by turn, null turns first; ties go by role,
    then text.  Rows without conv_id belong to no conversation and are left
    out.  A null role or text counts as empty.

    * fault: "blank" without a character other than white space, "duplicate"
      if the role and text came before, "truncated" if the text ends in none of
      ``. ! ?``, else null.
    * edit: K keeps a turn (free), R makes it a user's or assistant's (1), D
      deletes it (2), I inserts an empty one (5).  Blank and duplicate turns
      have to go; a truncated one that stays costs 5.  The edits are the
      cheapest ones, and of those the first in the alphabet.
    * role, text: the repaired turn, null if it was deleted.

    Deleted copies of a turn share a row, counted in ``copies``.  ``chunk`` and
    ``place`` give the order within a conversation.  ``chunks`` is the number
    of tasks to spread the rows over, by default that of any shuffle.
    """
    checkpoint_root(rows.sparkSession)
    ordered = _ordered(rows, chunks)
    starts = _chunk_ends(ordered)

    def edited(conv: int, chunk: int, own: list[tuple]) -> Iterator[tuple]:
        state, after, last = starts.get((conv, chunk), (0, END, True))
        codes = [_codes(role, fault, copies, text is not None) for _, _, _, role, fault, copies, text in own]
        edits, _ = trace("".join(codes), after, state, last)
        at = 0
        for (_, _, turn, role, fault, copies, text), code in zip(own, codes):
            *inserts, (letter, to) = edits[at]
            yield from ((None, 1, None, None, "I", ROLES[k], "") for _, k in inserts)
            if code[0] != "-":
                new_role = {"K": role, "R": ROLES.get(to), "D": None}[letter]
                yield turn, 1, fault, role, letter, new_role, None if letter == "D" else text
                copies -= 1
            if copies:
                yield turn, copies, "blank" if fault == "blank" else "duplicate", role, "D", None, None
            at += len(code)
        if last:
            yield from ((None, 1, None, None, "I", ROLES[k], "") for _, k in edits[at])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = groupby(_rows(batches), key=itemgetter(0, 1))
        yield from _batches(((*key, place, *row) for key, own in found for place, row in enumerate(edited(*key, list(own)))),
                            TURNS)

    return ordered.mapInArrow(run, TURNS)


def _piece(conv: int, chunk: int, own: Iterator[tuple]) -> tuple:
    """What a chunk tells about its conversation."""
    faults, illegal, cost, audit, texts = defaultdict(int), 0, 0, [], []
    roles, turns = [], []
    prices = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
    for _, _, _, turn, copies, fault, old_role, edit, role, text in own:
        audit.append(edit * copies)
        cost += prices[edit] * copies + (LEFT_TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            texts.append(f"{role}:{text}")
        if edit == "I":
            continue
        faults[fault] += copies
        initial = old_role[:1]
        illegal += copies - 1 + (bool(roles) and roles[-1] + initial not in SOUND)
        roles = [roles[0] if roles else initial, initial]
        if turn is not None and (not turns or turns[1] != turn):
            turns = [turns[0] if turns else turn, turn, turns[2] + 1 if turns else 1]
    return (conv, chunk, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit),
            "\n".join(texts) if texts else None, *(roles or (None, None)), *(turns or (None, None, 0)))


def _report(conv: int, pieces: Iterator[tuple]) -> tuple:
    counts, audit, digest, empty = [0] * 5, [], sha256(), True
    last = low = high = None
    distinct = 0
    for _, _, *numbers, edits, text, first, its_last, its_low, its_high, turns in pieces:
        counts = [a + b for a, b in zip(counts, numbers)]
        counts[3] += last is not None and first is not None and last + first not in SOUND
        last = its_last if its_last is not None else last
        if its_low is not None:
            distinct += turns - (its_low == high)
            low, high = its_low if low is None else low, its_high
        audit.append(edits)
        if text is not None:
            digest.update(("" if empty else "\n").encode() + text.encode())
            empty = False
    gaps = 0 if low is None else high - low + 1 - distinct
    return conv, gaps, *counts, "".join(audit), digest.hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation from what ``repaired`` returned, read as it was written.

    gaps (missing turn numbers between the first and the last), rows that are
    blank, duplicate and truncated, illegal (adjacent roles that no sound
    conversation has), cost, audit (the edits in order) and repaired_sha256, a
    digest of the repaired turns as ``role:text`` lines.  Each task sums up its
    part of a conversation; only the digest has to see all parts one after the other.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_piece(*key, own) for key, own in groupby(_rows(batches), key=itemgetter(0, 1))), _PIECES, 500)

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_report(conv, own) for conv, own in groupby(_rows(batches), key=itemgetter(0))), REPORT)

    parts = turns.mapInArrow(pieces, _PIECES)
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(reports, REPORT)
