"""Repair the structure of chat conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn.  Turns may be kept, given to another role, deleted or
inserted, each at a cost, and the cheapest edits are found by a dynamic
program over the role that spoke last.

The program sees a conversation as a text of one letter per turn, telling role
and fault.  Over all conversations of a batch, letter pairs that repeat are
replaced by new letters until none repeats (Re-Pair).  Each letter has a
min-plus transfer matrix: for every role before and after its turns, the least
cost and the edits that reach it, written as a rope of the matrices it was
made from.  Every rule is evaluated once, from the bottom up, for all
conversations that hold it.

Turns are spread by range, so a conversation of any length is marked by many
tasks.  Only its letters, its edits and the checksum of its text, which has to
follow the turns in order, are made in one place, the text as a stream.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.arrow import map_batches, slices

REROLE, DELETE, INSERT, FINISH = 3, 4, 3, 3
ROLES = ("system", "user", "assistant")
FAULTS = ("none", "truncated", "blank", "duplicate")
# One letter for each role (the last of four: any other) and fault.
LETTERS = "ABCDEFGHIJKLMNOP"
# States: nothing said yet, then the role that spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
WHITE = " \t\n\x0b\f\r"
FIRST_RULE = 0x10000

Rope = str | tuple  # a text, or two ropes one after the other
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def spell(rope: Rope) -> str:
    """The text of a rope."""
    out, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            left += (part[1], part[0])
    return "".join(out)


def joined(first: Matrix, second: Matrix) -> Matrix:
    """Min-plus product: the cheapest way through both, of equally cheap ones that with the least edits in ASCII order."""
    found: dict[tuple[int, int], list] = {}
    for (a, b), (cost, edits) in first.items():
        for c in range(4):
            if (b, c) in second:
                more, rest = second[b, c]
                found.setdefault((a, c), []).append((cost + more, (edits, rest)))
    out = {}
    for ends, ways in found.items():
        least = min(cost for cost, _ in ways)
        cheapest = [edits for cost, edits in ways if cost == least]
        out[ends] = (least, min(cheapest, key=spell) if len(cheapest) > 1 else cheapest[0])
    return out


def follows(state: int) -> int:
    """Who has to speak next."""
    return ASSISTANT if state == USER else USER


def inserted() -> Matrix:
    """No, one or two inserted turns; more never pay."""
    out: Matrix = {}
    for state in range(4):
        once = follows(state)
        out |= {(state, follows(once)): (2 * INSERT, "II"), (state, once): (INSERT, "I"), (state, state): (0, "")}
    return out


def turn_matrix(letter: str) -> Matrix:
    """Inserted turns and then one turn of the conversation."""
    role, fault = divmod(LETTERS.index(letter), len(FAULTS))
    ways: Matrix = {(state, state): (DELETE, "D") for state in range(4)}
    if FAULTS[fault] in ("none", "truncated"):
        extra = FINISH if FAULTS[fault] == "truncated" else 0
        for state in range(4):
            ways[state, follows(state)] = (REROLE + extra, "R")
            if role + 1 == follows(state) or (role + 1 == SYSTEM and state == START):
                ways[state, role + 1] = (extra, "K")
    return joined(inserted(), ways)


def shared_rules(texts: list[str]) -> tuple[list[str], dict[str, str]]:
    """Replace repeated letter pairs by new letters; returns the shorter texts and the pair of each new letter."""
    whole, rules = "\n".join(texts), {}
    while True:
        pairs = Counter(pair for pair in map("".join, zip(whole, whole[1:], strict=False)) if "\n" not in pair)
        before = len(rules)
        for pair, times in pairs.most_common():
            if times < 2 or FIRST_RULE + len(rules) > 0x10FFFF:
                break
            if whole.count(pair) > 1:
                new = chr(FIRST_RULE + len(rules))
                rules[new] = pair
                whole = whole.replace(pair, new)
        if len(rules) == before:
            return whole.split("\n"), rules


def cheapest_edits(texts: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Least cost and edits for each distinct text of turn letters."""
    distinct = sorted(set(texts))
    short, rules = shared_rules(distinct)
    matrices = {letter: turn_matrix(letter) for letter in LETTERS}
    for new, (left, right) in rules.items():
        matrices[new] = joined(matrices[left], matrices[right])
    out = {}
    for text, letters in zip(distinct, short, strict=True):
        settled: list[str] = []
        now: Matrix = {(START, START): (0, "")}
        for letter in letters:
            now = {ends: (cost, spell(edits)) for ends, (cost, edits) in joined(now, matrices[letter]).items()}
            # What all ways have in common is settled, so only their short ends are compared.
            same = len(commonprefix([edits for _, edits in now.values()]))
            settled.append(next(iter(now.values()))[1][:same])
            now = {ends: (cost, edits[same:]) for ends, (cost, edits) in now.items()}
        last = joined(now, inserted())
        cost, edits = min((last[START, end][0], spell(last[START, end][1])) for end in ENDS if (START, end) in last)
        out[text] = (cost, "".join(settled) + edits)
    return out


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns with ``mark`` (a checksum of role and text) and, but for duplicates, the fault; a null role or text is one space."""
    filled = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", FAULTS.index("blank")).when(last.isin(*".!?"), 0).otherwise(FAULTS.index("truncated"))
    return filled.withColumns({"mark": F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256), "fault": fault})


def turn_letters(marked: DataFrame) -> DataFrame:
    """Stretches of conversations, each marked by one task: ``part``, first and last turn, turns counted, and letters."""
    same = Window.partitionBy("conv_id", "mark").orderBy(F.asc_nulls_first("turn"))
    again = (F.row_number().over(same) > 1) & (F.col("fault") != FAULTS.index("blank"))
    fault = F.when(again, FAULTS.index("duplicate")).otherwise(F.col("fault"))
    initial = F.position(F.substring("role", 1, 1), F.lit("sua"))
    role = F.when((initial > 0) & (F.col("role") != ""), initial - 1).otherwise(len(ROLES))
    lettered = marked.select("conv_id", "turn", "role", "mark", F.substring(F.lit(LETTERS), role * len(FAULTS) + fault + 1, F.lit(1)).alias("letter"))
    order = [F.asc_nulls_first(name) for name in ("conv_id", "turn", "role", "mark")]
    ordered = lettered.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "letter")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for at, batch in enumerate(batches):
            rows = zip(*[column.to_pylist() for column in batch.columns], strict=True)
            out = []
            for conv_id, group in groupby(rows, itemgetter(0)):
                _, numbers, letters = zip(*group, strict=True)
                known = [n for n in numbers if n is not None]
                out.append((conv_id, part, at, min(known, default=None), max(known, default=None), len(set(known)), "".join(letters)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), PARTS, strict=True)], schema=PARTS)

    return map_batches(ordered, run, "conv_id long, part long, at long, first long, last long, turns long, letters string")


PARTS = pa.schema([(name, pa.int64()) for name in ("conv_id", "part", "at", "first", "last", "turns")] + [("letters", pa.string())])
PLAN = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_plans(stretches: DataFrame) -> DataFrame:
    """Counts and cheapest edits of every conversation, from its stretches."""
    parts = F.sort_array(F.collect_list(F.struct("part", "at", "first", "last", "turns", "letters"))).alias("parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = ["".join(part["letters"] for part in parts) for parts in batch.column("parts").to_pylist()]
            edits = cheapest_edits(whole)
            rows = [(*counts(text, parts), *edits[text]) for text, parts in zip(whole, batch.column("parts").to_pylist(), strict=True)]
            columns = [pa.array([row[i] for row in rows], pa.int64() if i < len(PLAN) else pa.string()) for i in range(len(PLAN) + 1)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *PLAN, "audit"])

    schema = "conv_id long, " + ", ".join(f"{name} long" for name in PLAN) + ", audit string"
    return map_batches(stretches.groupBy("conv_id").agg(parts), run, schema)


def counts(letters: str, parts: list[dict]) -> tuple[int, int, int, int, int]:
    """Missing turn numbers, blank, duplicate and truncated turns, and neighbours that may not follow each other."""
    known = [part for part in parts if part["turns"]]
    gaps = 0
    if known:
        shared = sum(a["last"] == b["first"] for a, b in zip(known, known[1:], strict=False))
        gaps = known[-1]["last"] - known[0]["first"] + 1 - sum(part["turns"] for part in known) + shared
    codes = [divmod(LETTERS.index(letter), len(FAULTS)) for letter in letters]
    illegal = sum((a, b) not in ((0, 1), (1, 2), (2, 1)) for (a, _), (b, _) in zip(codes, codes[1:], strict=False))
    faults = Counter(FAULTS[fault] for _, fault in codes)
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits leave or insert."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            state = "sua".index(role[0]) + 1
        else:
            state = follows(state)
            role = ROLES[state - 1]
        yield role, text


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find and repair the faults of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns count in the order of ``turn`` (nulls first), then role; a null role
    or text is one space, and other columns are left out.  A turn is blank, or
    a duplicate of an earlier one, or truncated if it does not end in ``.``,
    ``!`` or ``?``.  ``gaps`` counts missing turn numbers and ``illegal``
    neighbours whose roles may not follow each other.  ``audit`` names the
    cheapest edits in order (Keep, Rerole, Delete, Insert), ``cost`` what they
    cost with the completion of truncated turns, and ``repaired_sha256`` is
    the checksum of the repaired turns, one ``role:text`` a line.
    ``conversations`` (``conv_id``) names further ones to report: those
    without turns have no faults and an empty text.
    """
    marked = marked_turns(turns)
    empty = F.lit(None).cast("long")
    named = turns if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    markers = named.select(F.col("conv_id").cast("long")).distinct().select(
        "conv_id", F.lit(-1).cast("long").alias("part"), F.lit(0).cast("long").alias("at"), empty.alias("first"), empty.alias("last"),
        F.lit(0).cast("long").alias("turns"), F.lit("").alias("letters"),
    )
    plans = repair_plans(turn_letters(marked).unionByName(markers))
    # Each conversation's plan goes ahead of its turns, so that its text passes by only once.
    lines = plans.withColumn("is_turn", F.lit(False)).unionByName(marked.withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    order = ["is_turn", F.asc_nulls_first("turn"), "role", "mark"]
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", "is_turn", *PLAN, "audit", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch, texts in slices(batches):
                yield from zip(*[column.to_pylist() for column in batch.columns[:-1]], texts, strict=True)

        found = []
        for _, group in groupby(rows(), itemgetter(0)):
            plan = next(group)
            digest, first = hashlib.sha256(), True
            for role, text in repaired_turns(plan[-3], ((row[-2], row[-1]) for row in group)):
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
            found.append((plan[0], *plan[2:-2], digest.hexdigest()))
            if len(found) == 1024:
                yield pa.RecordBatch.from_pylist([dict(zip(OUT.names, row, strict=True)) for row in found], schema=OUT)
                found = []
        yield pa.RecordBatch.from_pylist([dict(zip(OUT.names, row, strict=True)) for row in found], schema=OUT)

    return map_batches(lines, run, "conv_id long, " + ", ".join(f"{name} long" for name in PLAN) + ", audit string, repaired_sha256 string")


OUT = pa.schema([(name, pa.int64()) for name in ("conv_id", *PLAN)] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
