"""Conversation repair against all edits of small conversations. All turns here are made up for the tests."""

import hashlib
import random
import re
from heapq import heappop, heappush

from sonicat.llm import conversation_repair
from sonicat.llm.conversation_repair import Conversation, apply_repairs, plan_repairs

SPACE = " \t\n\r\x0b\f"


def cheapest_by_price(rows):
    """All edits in the order of (cost, letters): the first that gives an allowed conversation."""
    seen, faults = set(), []
    for row in rows:
        shown = row[1].rstrip(SPACE)
        faults.append("blank" if not shown else "duplicate" if row in seen else
                      "truncated" if shown[-1] not in ".!?" else "")
        seen.add(row)
    heap = [(0, "", 0, ())]
    done = set()
    while heap:
        cost, letters, at, out = heappop(heap)
        roles = "".join(role[:1] or "?" for role, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, out, faults
        if not re.fullmatch("(s?(ua)*u?)?", roles) or (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heappush(heap, (cost + 3, letters + "I", at, (*out, (role, ""))))
        if at < len(rows):
            heappush(heap, (cost + 4, letters + "D", at + 1, out))
            if faults[at] in ("", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                heappush(heap, (cost + extra, letters + "K", at + 1, (*out, rows[at])))
                for role in ("user", "assistant"):
                    heappush(heap, (cost + extra + 3, letters + "R", at + 1, (*out, (role, rows[at][1]))))


def expected_plan(turns):
    rows = [(role if role is not None else " ", text if text is not None else " ") for _, role, text in turns]
    cost, letters, out, faults = cheapest_by_price(rows)
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest), out


def made_up_turns(rng, most):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Hi.", "Yes!", "Why?", "cut off", "é", "", " \n", None] + [f"Turn {k}." for k in range(20)]
    turns = [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(most))]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *(" " if v is None else v for v in t[1:])))


def plan_of(turns):
    conversation = Conversation()
    for number, role, text in turns:
        conversation.add(number, (" " if role is None else role).encode(), (" " if text is None else text).encode())
    return conversation.plan()


def test_plans_equal_the_first_of_all_edits_by_price(monkeypatch):
    rng = random.Random(11)
    for piece in (1024, 1, 3):
        monkeypatch.setattr(conversation_repair, "PIECE_ROWS", piece)
        for _ in range(1500):
            turns = made_up_turns(rng, 12)
            assert plan_of(turns) == expected_plan(turns)[0], turns


def test_a_long_conversation_is_the_same_in_pieces(monkeypatch):
    rng = random.Random(12)
    turns = [(k, rng.choice(["user", "assistant", "tool"]), rng.choice([f"Turn {k}.", "cut off", ""])) for k in range(3000)]
    whole = expected_plan(turns)[0]
    assert plan_of(turns) == whole
    monkeypatch.setattr(conversation_repair, "PIECE_ROWS", 10)
    assert plan_of(turns) == whole


def test_repairs_of_a_table(spark):
    rng = random.Random(13)
    made = {conv_id: made_up_turns(rng, 15) for conv_id in [None, *range(150)]}
    rows = [(conv_id, *turn, "x") for conv_id, turns in made.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, is_turn string")
    ids = spark.createDataFrame([(c,) for c in made] + [(1,)], "conv_id long")
    plans = plan_repairs(table.repartition(5), ids).cache()
    expected = {conv_id: expected_plan(turns) for conv_id, turns in made.items()}
    assert {r[0]: tuple(r[1:]) for r in plans.collect()} == {c: e[0] for c, e in expected.items()}
    assert plans.count() == len(made)
    assert plan_repairs(table).count() == sum(map(bool, made.values()))
    turns = sorted(map(tuple, apply_repairs(table, plans).collect()), key=lambda t: (t[0] or -1, t[0] is None, t[1]))
    assert turns == sorted(((c, k, *turn) for c, e in expected.items() for k, turn in enumerate(e[1])),
                           key=lambda t: (t[0] or -1, t[0] is None, t[1]))


def test_no_conversations_give_no_plans(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert plan_repairs(table).count() == 0 and apply_repairs(table, plan_repairs(table)).count() == 0
