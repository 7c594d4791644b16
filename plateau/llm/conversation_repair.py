"""Cheapest repair of damaged conversations, solved once for all conversations that end alike.

A sound conversation is an optional system turn and then pairs of user and assistant turns, or nothing.  Each turn is
reduced to one character for its role and fault, each conversation to a string of them, its signature.  The distinct
signatures are sorted from their ends, so those with a common ending follow each other and share its nodes.  A node stands
for one ending; for each state of the role grammar it holds the cost to the end and the first edit of the best way there.
The edits of a whole signature are read off by following the nodes.

Faults, of which the first counts: blank (white space only), duplicate (role and text stood earlier), truncated (the last
visible character is no full stop, exclamation or question mark).  Edits are Keep, Rerole, Delete and Insert; of equally
cheap ways, the one whose letters come first in ASCII order is taken.

Turns are taken in order of `turn`, nulls first, then role and digest of the text.  Null roles and texts count as one space;
turns without a conv_id form one conversation.  Texts pass through in sorted order and are not held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateau.llm.common import map_rows, stored

WHITE_SPACE = " \t\n\x0b\f\r"
ROLES = "sua?"
# A turn as one character: for each role initial of ROLES (the last stands for all others) one letter per fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
SYMBOLS = "ABCDEFGHIJKLMNOP"
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 60

# States of the grammar: at the start, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
# The state after the one turn that may be inserted, or that another may become, in each state.
WANTED = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

Node = list[tuple[int, str]]


def turn_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, digest of the text, and the symbol for role and fault."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.sha2(text, 256).alias("digest"), F.substring(F.rtrim(text, F.lit(WHITE_SPACE)), -1, 1).alias("end"))
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = F.when(F.col("end") == "", BLANK).when(F.row_number().over(earlier) > 1, DUPLICATE).when(F.col("end").isin(*".!?"), SOUND).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return rows.select("conv_id", "turn", "role", "digest", F.substring(F.lit(SYMBOLS), place * 4 + fault + 1, F.lit(1)).alias("symbol"))


def in_order(turns: DataFrame, *before: str) -> DataFrame:
    """Whole conversations in one partition each, with their turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *before, F.asc_nulls_first("turn"), "role", "digest")


def signatures(turns: DataFrame) -> DataFrame:
    """Per conversation its signature, and how many turn numbers are missing between the first and the last."""

    def rows(rows):
        for conversation, found in groupby(rows, itemgetter(0)):
            symbols, gaps, before = bytearray(), 0, None
            for _, turn, symbol in found:
                symbols += symbol.encode()
                if turn is not None:
                    gaps += turn - before - 1 if before is not None and turn > before else 0
                    before = turn
            yield conversation, symbols.decode(), gaps

    return map_rows(in_order(turn_faults(turns)).select("conv_id", F.col("turn").cast("long"), "symbol"), rows, {"conv_id": "long", "signature": "string", "gaps": "long"})


def with_inserts(ways: Node) -> Node:
    """The best ways from a place, given the best that insert nothing there.

    A second insert never leads back to a state more cheaply, so user and assistant look at each other once.
    """
    found = list(ways)
    for state in (USER, ASSISTANT, START, SYSTEM):
        ahead = ways[ASSISTANT] if state == USER else ways[USER] if state == ASSISTANT else found[USER]
        found[state] = min(ways[state], (ahead[0] + INSERT, "I"))
    return found


END = with_inserts([(0, ""), (NEVER, ""), (NEVER, ""), (0, "")])


def node_before(symbol: str, after: Node) -> Node:
    """The node of an ending that is one turn longer."""
    place, fault = divmod(SYMBOLS.index(symbol), 4)
    ways = []
    for state in range(4):
        options = [(after[state][0] + DELETE, "D")]
        if fault in (SOUND, TRUNCATED):
            left = LEFT_TRUNCATED if fault == TRUNCATED else 0
            options.append((after[WANTED[state]][0] + REROLE + left, "R"))
            if (state, ROLES[place]) in KEPT:
                options.append((after[KEPT[state, ROLES[place]]][0] + left, "K"))
        ways.append(min(options))
    return with_inserts(ways)


def next_state(state: int, edit: str, initial: str) -> int:
    return state if edit == "D" else KEPT[state, initial] if edit == "K" else WANTED[state]


def edits(signature: str, nodes: list[Node]) -> str:
    """The letters of the best way; `nodes` starts with the node of the end."""
    letters, state, left = [], START, len(signature)
    while edit := nodes[left][state][1]:
        letters.append(edit)
        state = next_state(state, edit, ROLES[SYMBOLS.index(signature[-left]) // 4] if left else "")
        left -= edit != "I"
    return "".join(letters)


def solve(found: Iterator[tuple]) -> Iterator[tuple]:
    """Faults, cost and edits of signatures that come sorted from their ends; nodes of a common ending are kept."""
    nodes, before = [END], ""
    for backwards, in found:
        shared = 0
        while shared < min(len(before), len(backwards)) and before[shared] == backwards[shared]:
            shared += 1
        del nodes[shared + 1 :]
        for symbol in backwards[shared:]:
            nodes.append(node_before(symbol, nodes[-1]))
        before, signature = backwards, backwards[::-1]
        places = [divmod(SYMBOLS.index(symbol), 4) for symbol in signature]
        roles = "".join(ROLES[place] for place, _ in places)
        faults = [fault for _, fault in places]
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:], strict=False)))
        yield signature, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, nodes[-1][START][0], edits(signature, nodes)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost of the cheapest repair and the letters of its edits.

    `illegal` counts neighbours whose roles may not follow each other.
    """
    known = stored(signatures(turns))
    backwards = known.select(F.reverse("signature").alias("backwards")).distinct()
    solved = map_rows(backwards.repartitionByRange("backwards").sortWithinPartitions("backwards"), solve, {
        "signature": "string", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string"})
    return known.join(stored(solved), "signature").drop("signature")


def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(edit, role, text) of the turns that a conversation has after its repair.

    Its first row holds the edits, the others its turns in order.
    """
    audit = next(rows)[1]
    state = START
    for edit in audit:
        role, text = next(rows)[2:] if edit != "I" else ("", "")
        state = next_state(state, edit, role[:1])
        if edit != "D":
            yield edit, role if edit == "K" else ROLE_NAMES[state], text


def with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation in order, led by a row with its edits."""
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    rows = turns.select("conv_id", "turn", role, text).withColumn("digest", F.sha2("text", 256))
    return in_order(audits.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True), F.desc_nulls_last("audit")).select("conv_id", "audit", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position from 0, edit (K, R or I), role and text; deleted turns are gone."""

    def rows(rows):
        for conversation, found in groupby(rows, itemgetter(0)):
            for position, turn in enumerate(repaired(found)):
                yield conversation, position, *turn

    return map_rows(with_audits(turns, audit_conversations(turns)), rows, {"conv_id": "long", "position": "long", "edit": "string", "role": "string", "text": "string"})


def repair_digests(turns: DataFrame) -> DataFrame:
    """The audit of each conversation with the digest of its repaired `role:text`, joined by line breaks."""

    def rows(rows):
        for conversation, found in groupby(rows, itemgetter(0)):
            digest, between = hashlib.sha256(), ""
            for _, role, text in repaired(found):
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conversation, digest.hexdigest()

    audits = stored(audit_conversations(turns))
    digests = map_rows(with_audits(turns, audits), rows, {"conv_id": "long", "repaired_sha256": "string"}).withColumnRenamed("conv_id", "id")
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
