"""Repair the order of roles in conversations, at the least cost, and say what was done.

A well-formed conversation may open with a system turn; after it, user and assistant
alternate and the assistant has the last word. Each conversation is aligned with this
pattern at every length that can pay off (Wagner and Fischer's table; patterns of all
lengths end alike, so they share one table). The cost of the best alignment known so far
bounds how far turns and pattern can drift apart, so only a band of the table is filled
(Ukkonen). Among equally cheap repairs the one whose list of edits sorts first is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
_NEVER = 1 << 40
_BLANKS = " \t\n\v\f\r"
_ROLES = {"u": "user", "a": "assistant"}


def repair_conversations(
    messages: DataFrame,
    conversations: DataFrame | None = None,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Find faulty turns in every conversation and repair it with the cheapest edits.

    Messages go by turn (NULLs first), then role, then text. A message's first fault counts:
    *blank* text, *duplicate* of an earlier role and text, or *truncated* text whose last
    character is no full stop, exclamation or question mark. Edits are K (keep, free), R (make
    it a user's or assistant's turn, 1), D (delete, 2) and I (insert an empty turn, 5). Blank
    and duplicate messages must go; a truncated one that stays costs 5 more.

    Returns one row per conversation: ``conversation_col``, ``gaps`` (turn numbers missing
    between the first and the last), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles cannot follow each other), ``cost``, ``audit`` (the edits'
    letters in order) and ``repaired`` (role and text of each turn). A NULL role or text
    reads as empty. Ids listed in ``conversations`` appear even without messages; messages
    without an id form one conversation. Other columns are ignored.

    A conversation's messages meet in one task, since its repair depends on all of them.
    """
    turns = messages.select(
        messages[conversation_col].alias("id"),
        F.struct(messages[turn_col].cast("bigint").alias("turn"),
                 F.coalesce(messages[role_col], F.lit("")).alias("role"),
                 F.coalesce(messages[text_col], F.lit("")).alias("text")).alias("message"))
    if conversations is not None:
        turns = turns.unionByName(
            conversations.select(conversations[conversation_col].alias("id")).distinct(), allowMissingColumns=True)
    kind = turns.schema["id"].dataType.simpleString()
    found = (
        turns.groupBy("id").agg(F.array_sort(F.collect_list("message")).alias("messages"))
        .mapInArrow(_repair_batches, f"id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                    "illegal bigint, cost bigint, audit string, repaired array<struct<role:string,text:string>>"))
    return found.withColumnRenamed("id", conversation_col)


def repair_digests(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair all conversations; the repaired turns are given as a digest of their lines ``role:text``."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repair_conversations(messages, conversations).withColumn(
        "repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    for batch in batches:
        lists = batch["messages"]
        ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        turn, role, text = (x.to_pylist() for x in lists.flatten().flatten())
        rows = [_repair(turn[a:b], role[a:b], text[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        *numbers, audit, repaired = zip(*rows) if rows else [()] * 8
        yield pa.record_batch(
            [batch["id"], *(pa.array(x, pa.int64()) for x in numbers), pa.array(audit, pa.string()),
             pa.array([[{"role": r, "text": t} for r, t in turns] for turns in repaired], pa.list_(turn_type))],
            ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])


def _repair(turns: list, roles: list[str], texts: list[str]) -> tuple:
    numbers = {t for t in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults, seen = [], set()
    for message in zip(roles, texts):
        last = message[1].rstrip(_BLANKS)[-1:]
        faults.append("blank" if not last else "duplicate" if message in seen
                      else "truncated" if last not in ".!?" else "")
        seen.add(message)
    initials = [role[:1] for role in roles]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))

    doomed = [f in ("blank", "duplicate") for f in faults]
    stays = [i for i, gone in enumerate(doomed) if not gone]
    cost, edits = cheapest_edits([initials[i] for i in stays], [faults[i] == "truncated" for i in stays])
    # A turn that must go is deleted before anything is inserted in its place.
    audit, repaired, i = [], [], 0
    for edit in [*edits, ""]:
        while i < len(roles) and doomed[i]:
            audit.append("D")
            i += 1
        audit.append(edit)
        if edit in ("K", "R", "I"):
            role = roles[i] if edit == "K" else _ROLES["a" if repaired and repaired[-1][0][:1] == "u" else "u"]
            repaired.append((role, "" if edit == "I" else texts[i]))
        i += edit in ("K", "R", "D")
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal,
            cost + DELETE * sum(doomed), "".join(audit), repaired)


def cheapest_edits(initials: list[str], truncated: list[bool]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that give the roles ``(s?(ua)+)?``."""
    limit = 2 * INSERT
    while True:
        table = _banded_table(initials, truncated, limit)
        cost, ends = _cheapest_patterns(table, initials, truncated, limit)
        if cost <= limit:  # whatever lies outside the band costs more than the limit
            break
        limit = min(cost, 4 * limit)
    return int(cost), min(_edits(table, initials, truncated, limit, *end) for end in ends)


def _banded_table(initials: list[str], truncated: list[bool], limit: int) -> np.ndarray:
    """Least cost of turning the messages from i on into the last r roles of ...uaua.

    Row i holds r from (messages left) - limit / DELETE to (messages left) + limit / INSERT:
    outside, the deletions or insertions still to come cost more than the limit.
    """
    n, n_less = len(initials), limit // DELETE
    drift = np.arange(-n_less, limit // INSERT + 1)
    table = np.full((n + 1, len(drift) + 1), _NEVER)  # the last column stays out of reach
    table[n, n_less:-1] = INSERT * drift[n_less:]
    for i in range(n - 1, -1, -1):
        left = n - i + drift
        stay = TRUNCATED * truncated[i] + np.where(
            left % 2 == 0, REROLE * (initials[i] != "u"), REROLE * (initials[i] != "a"))
        best = np.minimum(np.where(left > 0, table[i + 1, :-1] + stay, _NEVER), table[i + 1, 1:] + DELETE)
        best[left < 0] = _NEVER
        table[i, :-1] = np.minimum.accumulate(best - INSERT * drift) + INSERT * drift
        table[i, :-1][left < 0] = _NEVER
    return table


def _cheapest_patterns(table: np.ndarray, initials: list[str], truncated: list[bool],
                       limit: int) -> tuple[int, list[tuple[int, int]]]:
    """The least cost over all pattern lengths, and where the alignments that reach it begin.

    An alignment begins at (first message, roles to come); it begins after message i > 0 if
    that one is kept as the opening system turn and all before it are deleted.
    """
    n, n_less = len(initials), limit // DELETE
    best, ends = _NEVER, []
    for first in [0, *(i + 1 for i in range(n) if initials[i] == "s" and DELETE * i <= limit)]:
        before = DELETE * (first - 1) + TRUNCATED * truncated[first - 1] if first else 0
        roles = np.arange(table.shape[1] - 1) - n_less + n - first
        costs = np.where((roles % 2 == 0) & (roles >= (2 if first else 0)), table[first, :-1] + before, _NEVER)
        least = costs.min()
        if least < best:
            best, ends = least, []
        if least == best:
            ends += [(first, int(r)) for r in roles[costs == least]]
    return best, ends


def _edits(table: np.ndarray, initials: list[str], truncated: list[bool], limit: int, i: int, roles: int) -> str:
    """Trace the table back; of equally cheap edits the first in the order D, I, K, R is taken."""
    n, n_less = len(initials), limit // DELETE
    edits = ["D" * (i - 1) + "K"] if i else []
    while i < n or roles:
        at = roles - (n - i) + n_less
        cost = table[i, at]
        if i < n and table[i + 1, at + 1] + DELETE == cost:
            edits.append("D")
            i += 1
        elif roles and at and table[i, at - 1] + INSERT == cost:
            edits.append("I")
            roles -= 1
        else:
            edits.append("K" if initials[i] == "au"[roles % 2 == 0] else "R")
            i, roles = i + 1, roles - 1
    return "".join(edits)
