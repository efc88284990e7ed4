"""Mending the structure of chat transcripts at the least cost.

A sound conversation may start with a system turn and then has user and assistant
turns in pairs. Turns may be kept, given the other role, deleted or inserted, and
each edit has a cost. A depth-first branch-and-bound search finds the cheapest
list of edits, and of equally cheap ones the first by the letters of its edits.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = b"KRDI"
EDIT_NAMES = {KEEP: "keep", REROLE: "rerole", DELETE: "delete", INSERT: "insert"}
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# What the conversation has so far: nothing, a system turn, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
# The turn that may follow, apart from a system turn at the start.
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

SOUND, TRUNCATED, LOST = range(3)
FAULTS = {"blank": LOST, "duplicate": LOST, "truncated": TRUNCATED, None: SOUND}
# Blanks and line breaks of ASCII.
LAST_CHARACTER = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
SPOOL_BYTES = 64 << 20
BATCH_BYTES = 16 << 20


def edits(state: int, initial: int, fault: int) -> list[tuple[int, int, int, int]]:
    """(letter, cost, next state, turns used) of every edit allowed at a turn, in order of the letters."""
    found = [(DELETE, DELETE_COST, state, 1), (INSERT, INSERT_COST, FOLLOWS[state], 0)]
    if fault != LOST:
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial == FOLLOWS[state] or (initial, state) == (SYSTEM, START):
            found.append((KEEP, more, initial, 1))
        found.append((REROLE, REROLE_COST + more, FOLLOWS[state], 1))
    return found


# A turn's kind is its role (START stands for any other) and its fault in one number.
EDITS = [[edits(state, kind // 3, kind % 3) for kind in range(12)] for state in range(4)]
AT_END = [[(INSERT, INSERT_COST, FOLLOWS[state], 0)] for state in range(4)]


def suffix_bounds(kinds: bytes) -> list[array]:
    """For each state and turn, at least how much the turns from there on cost.

    The bounds leave open how the conversation ends, so the true cost may be higher.
    """
    low = [array("q", bytes(8 * (len(kinds) + 1))) for _ in range(4)]
    for i in range(len(kinds) - 1, -1, -1):
        direct = [min(cost + low[after][i + 1] for _, cost, after, used in EDITS[state][kinds[i]] if used)
                  for state in range(4)]
        for state in range(4):
            low[state][i] = min(direct[state], INSERT_COST + direct[FOLLOWS[state]])
    return low


@lru_cache(maxsize=4096)
def cheapest_edits(kinds: bytes) -> tuple[int, bytes]:
    """The cost and the letters of the best list of edits.

    Edits are tried in order of their letters, so of two equally cheap ways to a
    node or to the end, the first one found is the one wanted.
    """
    turns, low = len(kinds), suffix_bounds(kinds)
    # Two turns added at the end complete whatever the bound stands for.
    best, audit = low[START][0] + 2 * INSERT_COST, None
    reached = [array("q", [best + 1]) * (turns + 1) for _ in range(4)]
    path, stack = bytearray(), [(0, START, 0, 0, 0)]
    while stack:
        turn, state, cost, depth, letter = stack.pop()
        bound = cost + low[state][turn]
        if bound > best or (bound == best and audit is not None) or cost >= reached[state][turn]:
            continue
        reached[state][turn] = cost
        del path[depth:]
        if letter:
            path.append(letter)
        if turn == turns and state in ENDS:
            best, audit = cost, bytes(path)
            continue
        for step, price, after, used in reversed(EDITS[state][kinds[turn]] if turn < turns else AT_END[state]):
            stack.append((turn + used, after, cost + price, len(path), step))
    return best, audit


def fault_of(role: str, text: str, seen: set) -> str | None:
    """The first fault of a turn; `seen` holds digests of the turns before it."""
    last = LAST_CHARACTER.search(text)
    key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    repeated = key in seen
    seen.add(key)
    if not last:
        return "blank"
    if repeated:
        return "duplicate"
    return None if last[1] in ".!?" else "truncated"


def repaired(conversation: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of `repaired_turns` for the (conv_id, turn, role, text) rows of one conversation, in order.

    Texts wait in a file that moves to disk when it grows; a few hundred bytes a turn stay in memory.
    """
    kinds, faults, seen, before = bytearray(), [], set(), ""
    with SpooledTemporaryFile(SPOOL_BYTES) as spool:
        for conv_id, turn, role, text in conversation:
            fault, initial = fault_of(role, text, seen), role[:1]
            kinds.append(3 * max(START, " sua".find(initial)) + FAULTS[fault])
            faults.append((turn, fault, bool(faults) and before + initial not in LEGAL_PAIRS))
            before = initial
            for value in (role, text):
                data = value.encode()
                spool.write(len(data).to_bytes(8, "big") + data)
        spool.seek(0)

        def value() -> str:
            return spool.read(int.from_bytes(spool.read(8), "big")).decode()

        state, row = START, 0
        for place, letter in enumerate(cheapest_edits(bytes(kinds))[1]):
            if letter == INSERT:
                state = FOLLOWS[state]
                yield conv_id, place, None, "insert", INSERT_COST, None, None, ROLES[state], ""
                continue
            (turn, fault, misplaced), role, text = faults[row], value(), value()
            cost, after = next((c, after) for step, c, after, _ in EDITS[state][kinds[row]] if step == letter)
            role = ROLES[after] if letter == REROLE else role
            yield conv_id, place, turn, EDIT_NAMES[letter], cost, fault, misplaced, role, text
            state, row = after, row + 1


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(schema: pa.Schema, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Record batches of a bounded size; a batch always holds its last row whole."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(value) for value in row if isinstance(value, str))
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def by_conversation(work: Callable, fields: list[tuple]) -> Callable:
    """An Arrow function that applies `work` to each run of rows with the same first column."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type), *fields])

        def every() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        yield from in_batches(schema, (row for _, run in groupby(rows_of(every()), itemgetter(0)) for row in work(run)))

    return apply


TURN_FIELDS = [("place", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
               ("fault", pa.string()), ("misplaced", pa.bool_()), ("role", pa.string()), ("text", pa.string())]
REPORT_FIELDS = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
REPORT_FIELDS += [("audit", pa.string()), ("repaired_sha256", pa.string())]


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, edit, cost, fault, misplaced, role, text): every edit of every conversation, in order.

    `turns` has conv_id, turn, role and text. Turns are taken by number, nulls
    first, and by role and text where numbers are equal. A null role or text
    counts as one blank, and a null conv_id is a conversation of its own. A turn's
    `fault` is the first of: blank, a duplicate of an earlier turn of the same role
    and text, truncated (it doesn't end in `.`, `!` or `?`). Blank turns and
    duplicates have to be deleted. `misplaced` tells that its role can't follow the
    turn before it. `text` is what a deleted turn had, and empty for an inserted one.

    Each conversation lies in one partition of the result, in order.
    """
    blank = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", blank).alias("role"),
                        F.coalesce("text", blank).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    key = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(by_conversation(repaired, TURN_FIELDS),
                           f"conv_id {key}, place bigint, turn bigint, edit string, cost bigint, fault string, "
                           "misplaced boolean, role string, text string")


def reported(rows: Iterator[tuple]) -> Iterator[tuple]:
    faults, illegal, total, audit = dict.fromkeys(FAULTS, 0), 0, 0, bytearray()
    least = most = None
    numbers, digest, separator = 0, hashlib.sha256(), b""
    for conv_id, _, turn, edit, cost, fault, misplaced, role, text in rows:
        audit += edit[:1].upper().encode()
        total += cost
        faults[fault] += 1
        illegal += bool(misplaced)
        if turn is not None and turn != most:
            least, most, numbers = turn if least is None else least, turn, numbers + 1
        if edit != "delete":
            digest.update(separator + f"{role}:{text}".encode())
            separator = b"\n"
    gaps = 0 if most is None else most - least + 1 - numbers
    yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, total, audit.decode(),
           digest.hexdigest())


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of `repaired_turns`: what was wrong, the cost, the edits and a digest of the result.

    `gaps` counts missing turn numbers, `illegal` turns whose role can't follow the
    one before. `audit` has the first letter of each edit, in capitals. The digest
    is SHA-256 over `role:text` of the repaired turns, with line breaks between.
    """
    key = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(by_conversation(reported, REPORT_FIELDS),
                               f"conv_id {key}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                               "illegal bigint, cost bigint, audit string, repaired_sha256 string")
