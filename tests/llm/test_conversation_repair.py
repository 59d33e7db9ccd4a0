"""Conversation repair against a search through all edits. All turns are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest
from gridledger.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"
LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best of all edits that cost no more than deleting every turn."""
    found = []

    def search(cost: int, letters: str, at: int, roles: str) -> None:
        if cost > 2 * len(turns) or not re.fullmatch(r"(s?(ua)*u?)?", roles):
            return
        if at == len(turns) and LEGAL.fullmatch(roles):
            found.append((cost, letters))
        for role in "ua":
            search(cost + 5, letters + "I", at, roles + role)
        if at < len(turns):
            role, fault = turns[at]
            search(cost + 2, letters + "D", at + 1, roles)
            if fault in ("none", "truncated"):
                extra = 5 * (fault == "truncated")
                search(cost + extra, letters + "K", at + 1, roles + role)
                for given in "ua":
                    search(cost + 1 + extra, letters + "R", at + 1, roles + given)

    search(0, "", 0, "")
    return min(found)


def code(role: str, fault: str) -> int:
    return ("sua".find(role) % 4) * 4 + repair.FAULTS.index(fault)


@pytest.mark.parametrize("seed", range(60))
def test_edits_equal_a_full_search(seed):
    rng = random.Random(seed)
    turns = [(rng.choice("suaax"), rng.choices(repair.FAULTS, (6, 1, 1, 2))[0]) for _ in range(rng.randrange(6))]
    edits = list(repair.cheapest_edits(bytes(code(*t) for t in turns)))
    assert (sum(e[3] for e in edits), "".join(e[1] for e in edits)) == cheapest(turns)


def test_a_very_long_conversation_is_repaired_block_by_block():
    codes = bytes(code(r, "none") for r in "s" + "ua" * 50_000 + "u")
    edits = list(repair.cheapest_edits(codes))
    assert "".join(e[1] for e in edits) == "K" * 100_001 + "D"


def test_repaired_turns_and_report(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "So?"), (2, None, None, None), (2, 3, "assistant", "cut o"),
            (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."), (3, 5, "user", " \n")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    fixed = sorted(repair.repair_conversations(turns).collect(), key=str)
    assert [tuple(r) for r in fixed] == [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "So?"), (None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")]
    report = {r.conv_id: r for r in repair.report_repairs(turns).collect()}
    assert {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in report.items()} == {
        1: (2, 0, 1, 0, 2, 3, "KKDR"), 2: (0, 1, 0, 1, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK"), 3: (0, 1, 0, 0, 0, 2, "D")}


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repair.repair_conversations(turns).collect() == [] and repair.report_repairs(turns).collect() == []
