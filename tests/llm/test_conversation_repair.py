"""Conversation repair against a search over all edits of each conversation."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from plateau.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string"
SPACE = re.compile(r"[\x20\x09-\x0D]")


def _cheapest(turns):
    """Cost, letters and repaired turns, trying edits in order of cost and letters."""
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, roles, kept = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, kept
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        ways = [(5, "I", at, name, "") for name in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            ways.append((2, "D", at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                left = 5 * (fault == "truncated")
                ways += [(left, "K", at + 1, role, text)] + [(1 + left, "R", at + 1, name, text) for name in ("user", "assistant")]
        for more, letter, then, role, text in ways:
            if re.fullmatch("(s?(ua)*u?)", roles + role[:1]):
                heapq.heappush(waiting, (cost + more, letters + letter, then, roles + role[:1], kept if text is None else (*kept, (role, text))))


def _expected(rows):
    conversations = defaultdict(list)
    for conversation, turn, role, text in rows:
        conversations[conversation].append((turn, role or " ", " " if text is None else text))
    for conversation, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).hexdigest()))
        seen, found = set(), []
        for _, role, text in turns:
            visible = SPACE.sub("", text)
            found.append((role, text, "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""))
            seen.add((role, text))
        faults = Counter(fault for _, _, fault in found)
        numbers = {turn for turn, _, _ in turns if turn is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        yield conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *_cheapest(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns: nulls, repeated rows and turn numbers, unknown roles, blank and cut texts, one long conversation."""
    r = random.Random(2)
    roles, texts = ["user", "assistant", "system", "tool", None, "user", "assistant"], ["a.", "b!", "c", "", "a. \n", None, "d?", "e.", "f."]
    rows = [(c, r.choice([None, *range(9)]), r.choice(roles), r.choice(texts)) for c in range(600) for _ in range(r.randrange(1, 9))]
    rows += [(None, turn, "user", "x.") for turn in range(3)]
    return rows + [(-1, turn, r.choice(roles), f"{turn}{r.choice('.,')}") for turn in range(800)]


def test_repair(spark, rows):
    turns = spark.createDataFrame([(*row, "") for row in rows], SCHEMA + ", audit string")
    expected = list(_expected(rows))
    digests = {(*row[:-1], hashlib.sha256("\n".join(map(":".join, row[-1])).encode()).hexdigest()) for row in expected}
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert set(map(tuple, conversation_repair.repair_digests(turns).select(columns).collect())) == digests
    repaired = {(row.conv_id, row.position, row.role, row.text) for row in conversation_repair.repair_conversations(turns).collect()}
    assert repaired == {(row[0], at, *turn) for row in expected for at, turn in enumerate(row[-1])}


def test_no_turns(spark):
    assert conversation_repair.repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_common_endings_are_solved_once(monkeypatch):
    made = []
    monkeypatch.setattr(conversation_repair, "node_before", lambda *a, f=conversation_repair.node_before: made.append(a) or f(*a))
    assert [row[0] for row in conversation_repair.solve(iter([("IEIE",), ("IEIEA",), ("IEIF",)]))] == ["EIEI", "AEIEI", "FIEI"]
    assert len(made) == 6
