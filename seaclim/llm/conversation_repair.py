"""Repair of conversations whose rows are damaged, by the cheapest edits that give alternating roles.

The rows of a conversation meet in one task, sorted from the last turn to the first, and stream through it. The
task carries only the cheapest cost from each state of the role pattern to the end, across batches. For
each row it keeps one byte, the best edit from every state, and the row itself; both go to disk once a
conversation is large. Read backwards, they give the edits from the first turn on.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a conversation that are held in memory before they go to disk.
HELD = 16 << 20
#: Rows or characters that are handed on at a time.
BATCH_ROWS, BATCH_CHARS = 10_000, 8 << 20
WHITE = " \t\n\x0b\f\r"
FAULTS = ("blank", "duplicate", "truncated")

# The pattern (s?(ua)+)? as states: at the start, after s, after u, after a. Each entry is the role that
# comes next and the state after it.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: Cost of each edit; an undeleted truncated row costs as much again as an insertion.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
EDITS = "DIKR"
#: Costs from each state to the end of the pattern when no row is left: by inserting what it lacks.
AT_END = (0, 2 * INSERT, INSERT, 0)

REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def after_keep(state: int, initial: str) -> int | None:
    """The state after a row that keeps its role, if the pattern allows it."""
    if initial == "s":
        return SYSTEM if state == START else None
    role, then = NEXT[state]
    return then if initial == role[0] else None


@cache
def step(initial: str, fault: str | None, costs: tuple[int, ...]) -> tuple[tuple[int, ...], int, int]:
    """Costs before a row from those after it, less the smallest; the smallest; and the best edits.

    The best edits are two bits for each state: the place in ``EDITS`` of the first letter of the
    alphabetically least among the cheapest sequences of edits.
    """
    options: list[dict[str, int]] = []
    extra = TRUNCATED if fault == "truncated" else 0
    for state in range(4):
        own = {"D": DELETE + costs[state]}
        if fault not in ("blank", "duplicate"):
            if (kept := after_keep(state, initial)) is not None:
                own["K"] = KEEP + extra + costs[kept]
            own["R"] = REROLE + extra + costs[NEXT[state][1]]
        options.append(own)
    best = [min(own.values()) for own in options]
    for _ in range(3):
        best = [min(cost, INSERT + best[NEXT[state][1]]) for state, cost in enumerate(best)]
    edits = 0
    for state, own in enumerate(options):
        own["I"] = INSERT + best[NEXT[state][1]]
        edits |= EDITS.index(min(edit for edit, cost in own.items() if cost == best[state])) << 2 * state
    least = min(best)
    return tuple(cost - least for cost in best), least, edits


class Conversation:
    """One conversation's rows, added from the last to the first."""

    def __init__(self, key: str | None):
        self.key = key
        self.costs, self.cost = AT_END, 0
        self.edits = tempfile.SpooledTemporaryFile(HELD)
        self.rows = tempfile.SpooledTemporaryFile(HELD)
        self.blocks: list[int] = []
        self.held: list[tuple] = []
        self.size = 0
        self.count = dict.fromkeys((*FAULTS, "illegal"), 0)
        self.turns = 0
        self.first = self.last = self.later = None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        self.costs, least, edits = step(role[:1], fault, self.costs)
        self.cost += least
        self.edits.write(bytes((edits,)))
        if fault:
            self.count[fault] += 1
        if self.later is not None and role[:1] + self.later not in ("su", "ua", "au"):
            self.count["illegal"] += 1
        self.later = role[:1]
        if turn is not None:
            self.turns += turn != self.first
            self.first, self.last = turn, turn if self.last is None else self.last
        self.held.append((role, text))
        self.size += len(text)
        if self.size > BATCH_CHARS or len(self.held) >= BATCH_ROWS:
            self._put_by()

    def _put_by(self) -> None:
        self.blocks.append(self.rows.tell())
        pickle.dump(self.held, self.rows)
        self.held, self.size = [], 0

    def _forward(self) -> Iterator[tuple[int, str, str]]:
        """Best edits, role and text of each row, from the first to the last."""
        place = self.edits.tell()
        blocks = iter([self.held])
        while True:
            for block in blocks:
                place -= len(block)
                self.edits.seek(place)
                for edits, (role, text) in zip(reversed(self.edits.read(len(block))), reversed(block)):
                    yield edits, role, text
            if not self.blocks:
                return
            self.rows.seek(self.blocks.pop())
            blocks = iter([pickle.load(self.rows)])

    def repaired(self) -> Iterator[tuple]:
        """The repaired turns ``(place, role, text, edit)``, and at last the report."""
        state, place, audit = START, 0, bytearray()
        digest = hashlib.sha256()

        def turn(role: str, text: str, edit: str) -> tuple:
            nonlocal place
            digest.update(f"{'' if place == 0 else chr(10)}{role}:{text}".encode())
            place += 1
            return place - 1, role, text, edit, None

        for edits, role, text in self._forward():
            while (edit := EDITS[edits >> 2 * state & 3]) == "I":
                audit += b"I"
                added, state = NEXT[state]
                yield turn(added, "", edit)
            audit += edit.encode()
            if edit == "K":
                state = after_keep(state, role[:1])
                yield turn(role, text, edit)
            elif edit == "R":
                role, state = NEXT[state]
                yield turn(role, text, edit)
        while AT_END[state]:
            audit += b"I"
            added, state = NEXT[state]
            yield turn(added, "", "I")
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        yield None, None, None, None, (gaps, *self.count.values(), self.cost + self.costs[START], audit.decode(),
                                       digest.hexdigest())
        self.edits.close()
        self.rows.close()


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, size = [], 0
    now: Conversation | None = None

    def handed_on() -> pd.DataFrame:
        nonlocal rows, size
        out = pd.DataFrame(rows, columns=["key", "place", "role", "text", "edit", "report"])
        out["place"] = out["place"].astype("Int64")
        rows, size = [], 0
        return out

    def finished() -> Iterator[pd.DataFrame]:
        nonlocal size
        for row in now.repaired():
            rows.append((now.key, *row))
            size += len(row[2] or "")
            if size > BATCH_CHARS or len(rows) >= BATCH_ROWS:
                yield handed_on()

    for batch in batches:
        batch = batch.astype(object).where(batch.notna(), None)
        for key, turn, role, text, fault in batch.itertuples(index=False):
            if now is None or key != now.key:
                if now is not None:
                    yield from finished()
                now = Conversation(key)
            now.add(None if turn is None else int(turn), role, text, fault)
    if now is not None:
        yield from finished()
    if rows:
        yield handed_on()


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Conversations with roles in the order ``(system? (user assistant)+)?``, by the cheapest edits.

    Returns ``conv_id, place, role, text, edit, report``: one row for each turn of a repaired conversation, numbered from
    0, with the edit that made it (K kept, R given another role, I inserted with an empty text), and one row for each
    conversation whose ``place`` is NULL and whose ``report`` holds

    * ``gaps``: turn numbers missing between the smallest and the largest;
    * ``blank``, ``duplicate``, ``truncated``: rows whose first fault is that they hold white space only, repeat an
      earlier row's role and text, or end in no ``.``, ``!`` or ``?``;
    * ``illegal``: neighbouring rows whose roles can't follow each other;
    * ``cost`` and ``audit``: the edits' cost and their initials in order (D for deleted rows);
    * ``repaired_sha256``: a checksum of the lines ``role:text``.

    Keeping a row is free, another role costs 1, deleting 2, inserting 5; a truncated row that stays costs 5 more.
    Blank and duplicate rows are always deleted. Of equally cheap edits the alphabetically first are taken.

    Rows are taken by turn, those without a turn first; rows of one turn by role and text. A NULL role or text is
    empty. Rows without an id are one conversation. Repeated rows are duplicates.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    own = turns.select(F.col(id_col).cast("string").alias("key"), F.col(turn_col).cast("long").alias("turn"),
                       F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    ending = F.rtrim("text", F.lit(WHITE))
    same = Window.partitionBy("key", "role", "text").orderBy("turn")
    fault = (F.when(ending == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated"))
    # Later copies come first, as all rows do from here on.
    ordered = (own.repartition("key").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
               .sortWithinPartitions("key", F.desc("turn"), F.desc("role"), F.desc("text"), F.desc("copy"))
               .select("key", F.col("turn").cast("string").alias("turn"), "role", "text", "fault"))
    return (ordered.mapInPandas(_repair, f"key string, place long, role string, text string, edit string, report struct<{REPORT}>")
            .select(F.col("key").cast(kind).alias("conv_id"), "place", "role", "text", "edit", "report"))
