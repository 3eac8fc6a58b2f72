"""Repairs the turn structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation.  What is left to repair after some rows, and who spoke
last before them, is an item; an edit deduces an item from one with fewer rows to
repair.  Items leave an agenda in order of their weight, so the first derivation of the
whole conversation is the lightest (Knuth 1977).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.session import ship_code

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

#: Who spoke last: nobody, the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: (last speaker before, initial of the next role, last speaker after).
STEPS = [(START, "s", SYSTEM), (START, "u", USER), (SYSTEM, "u", USER), (ASSISTANT, "u", USER), (USER, "a", ASSISTANT)]
ROLES = {"u": "user", "a": "assistant"}
#: Marks a row that must go; a truncated row has its initial in upper case.
FAULTY = "x"


def lightest_repair(tape: str) -> tuple[int, list[tuple[str, int, str]]]:
    """(cost, edits) of the cheapest repair of a conversation with one sign per row.

    An edit is (letter, row, role): K keeps the row, R gives it ``role``, D deletes it and
    I puts in a turn of ``role`` (row -1).  Of equally cheap repairs the one whose letters
    come first in ASCII order wins.  An edit of an item leads to one fixed other item, so
    its letter alone settles a tie.
    """
    n = len(tape)
    into: dict[int, list[tuple[int, str]]] = {q: [] for q in range(4)}
    for before, initial, after in STEPS:
        into[after].append((before, initial))
    # An item is (rows already repaired, counted from the end; last speaker before them).
    done: dict[tuple[int, int], tuple[str, str, int]] = {}
    agenda = [(0, 0, "", START, "", START), (0, 0, "", ASSISTANT, "", ASSISTANT)]
    while True:
        cost, rows, letter, speaker, role, following = heapq.heappop(agenda)
        if (rows, speaker) in done:
            continue
        done[rows, speaker] = letter, role, following
        if rows == n and speaker == START:
            break
        for before, initial in into[speaker]:
            if initial in ROLES:
                heapq.heappush(agenda, (cost + INSERT, rows, "I", before, ROLES[initial], speaker))
        if rows == n:
            continue
        sign = tape[n - rows - 1]
        heapq.heappush(agenda, (cost + DELETE, rows + 1, "D", speaker, "", speaker))
        if sign == FAULTY:
            continue
        extra = TRUNCATED if sign.isupper() else 0
        for before, initial in into[speaker]:
            if initial == sign.lower():
                heapq.heappush(agenda, (cost + KEEP + extra, rows + 1, "K", before, "", speaker))
            if initial in ROLES:
                heapq.heappush(agenda, (cost + REROLE + extra, rows + 1, "R", before, ROLES[initial], speaker))
    edits, rows, speaker = [], n, START
    while done[rows, speaker][0]:
        letter, role, following = done[rows, speaker]
        edits.append((letter, -1 if letter == "I" else n - rows, role))
        rows, speaker = rows - (letter != "I"), following
    return cost, edits


def _derived(tapes: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    # Short conversations repeat few patterns; long ones are not worth remembering.
    known = lru_cache(maxsize=50_000)(lightest_repair)
    for batch in tapes:
        found = [known(t) if len(t) <= 64 else lightest_repair(t) for t in batch]
        yield pd.DataFrame({
            "cost": [cost for cost, _ in found],
            "audit": ["".join(letter for letter, _, _ in edits) for _, edits in found],
            "turns": [[(row, role) for letter, row, role in edits if letter != "D"] for _, edits in found],
        })


def _marked(turns: DataFrame) -> DataFrame:
    """``turns`` with ``fault`` (blank, duplicate, truncated or NULL) and ``place``
    among the rows of one turn."""
    visible = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    again = F.row_number().over(seen) > 1
    fault = (
        F.when(visible == "", "blank").when(again, "duplicate").when(~visible.rlike(r"[.!?]\z"), "truncated")
    )
    place = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    return turns.withColumn("fault", fault).withColumn("place", place)


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; rows are taken by turn (NULL first), then
    role and text.  NULL roles and texts count as empty.  A row is ``blank`` without a
    visible character, ``duplicate`` if role and text came earlier, ``truncated`` if it
    doesn't end in a full stop, exclamation or question mark; its first fault counts.
    Blank and duplicate rows are deleted.  ``gaps`` counts turn numbers that are missing
    between the first and the last, ``illegal`` neighbours whose roles may not follow one
    another.  ``repaired`` lists (role, text); a turn put in has an empty text.  An empty
    table gives no rows.

    Only rows that can stay carry their texts to their conversation, so thousands of
    copies of a turn weigh one byte each there.
    """
    ship_code()
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
    )
    rows = _marked(rows)
    initial = F.substring("role", 1, 1)
    legal = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    stays = ~F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    sign = F.when(~stays, FAULTY).when(F.col("fault") == "truncated", F.upper(legal)).otherwise(legal)
    # Sorted by the first three; false comes first.
    row = F.struct(
        F.col("turn").isNotNull(), "turn", "place", "role", initial.alias("initial"), sign.alias("sign"),
        F.when(stays, F.col("text")).alias("text"),
    )
    whole = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1).alias("span"),
        *(F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
        F.array_sort(F.collect_list(row)).alias("rows"),
    )
    initials = F.col("rows")["initial"]
    n = F.size("rows")
    pairs = F.zip_with(F.slice(initials, F.lit(1), n - 1), F.slice(initials, F.lit(2), n), lambda one, two: F.concat(one, two))
    numbers = F.array_distinct(F.array_compact(F.col("rows")["turn"]))
    derive = F.pandas_udf(_derived, "cost long, audit string, turns array<struct<row: int, role: string>>")

    def repaired(turn: Column) -> Column:
        old = F.get("rows", turn["row"])
        return F.struct(
            F.when(turn["role"] == "", old["role"]).otherwise(turn["role"]).alias("role"),
            F.when(turn["row"] < 0, "").otherwise(old["text"]).alias("text"),
        )

    return whole.withColumn("repair", derive(F.array_join(F.col("rows")["sign"], ""))).select(
        "conv_id", F.coalesce(F.col("span") - F.size(numbers), F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.col("repair.cost").alias("cost"), F.col("repair.audit").alias("audit"),
        F.transform("repair.turns", repaired).alias("repaired"),
    )
