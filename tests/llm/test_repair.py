"""Conversation repair, compared with a search over all edits."""

import hashlib
import heapq
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tsfleet.llm.repair import Repair, Turn, repair_reports, repaired_turns

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
TURNS = st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from([None, None, "blank", "duplicate", "truncated"])), max_size=12)
COLUMNS = "conv_id long, turn long, role string, text string, place string"


def cheapest(turns):
    """Cost and letters of the cheapest edits: the first complete ones that a queue ordered by both gives."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        if (i, last) in seen:
            continue
        seen.add((i, last))
        heapq.heappush(queue, (cost + 3, letters + "I", i, FOLLOWS[last]))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(queue, (cost + 4, letters + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + 3 + more, letters + "R", i + 1, FOLLOWS[last]))
                if role == FOLLOWS[last] or (role == "s" and last == ""):
                    heapq.heappush(queue, (cost + more, letters + "K", i + 1, role))


@settings(max_examples=300, deadline=None)
@given(TURNS)
def test_edits_are_the_cheapest(turns):
    repair, edits = Repair(), []
    for role, fault in turns:
        repair.add(Turn(None, role, "", fault))
        edits += repair.settled()
    edits += repair.finish()
    assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == cheapest(turns)
    assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in edits if e.role))


def test_long_sound_conversations_leave_memory():
    repair = Repair()
    for k in range(5000):
        repair.add(Turn(k, "ua"[k % 2], "", None))
        list(repair.settled())
    assert len(repair.finish()) < 5


def test_odd_rows_and_reports(spark):
    # Made-up turns: without roles, texts, numbers or ids, repeated, and in the wrong order.
    rows = [
        (1, 2, "assistant", "Fine."),
        (1, 1, "user", "How?"),
        (1, None, "system", "Be kind."),
        (2, 5, "user", "One"),
        (2, 9, "user", "Two."),
        (2, 9, "user", "Two."),
        (3, 1, None, None),
        (None, 1, "assistant", "Alone."),
        ((1 << 60) + 1, (1 << 60) + 1, "user", "Big."),
    ]
    made = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS)
    found = {r["conv_id"]: r for r in repair_reports(made).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:How?\nassistant:Fine."))
    assert tuple(found[2])[1:] == (3, 0, 1, 1, 2, 10, "KRD", digest("user:One\nassistant:Two."))
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 0, 4, "D", digest(""))
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 3, "IK", digest("user:\nassistant:Alone."))
    assert found[(1 << 60) + 1]["audit"] == "KI"
    edits = repaired_turns(made).where("conv_id = 2").orderBy("place").collect()
    assert [(r["edit"], r["turn"], r["old_role"], r["role"], r["fault"]) for r in edits] == [("Keep", 5, "user", "user", "truncated"), ("Rerole", 9, "user", "assistant", None), ("Delete", 9, "user", None, "duplicate")]
    assert repair_reports(made.limit(0)).count() == 0
