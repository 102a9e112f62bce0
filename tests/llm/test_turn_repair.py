import hashlib
import random
from itertools import product

import pytest

from mortstat.llm import turn_repair

NAMES = {"u": "user", "a": "assistant"}


def _sound(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return not roles or (rest != "" and rest == "ua" * (len(rest) // 2))


def _cheapest(turns):
    """The cheapest edits of a few (role, text), by trying all of them with up to two insertions before each turn and at the end."""
    seen, choices = set(), []
    for role, text in turns:
        ends = text.rstrip(turn_repair.WHITE_SPACE)
        own = [(3, "D", None)]
        if ends and (role, text) not in seen:
            extra = ends[-1] not in ".!?"
            own += [(extra, "K", (role, text)), *((2 + extra, "R", (NAMES[r], text)) for r in "ua")]
        seen.add((role, text))
        choices += [[(0, "", None), *((2, "I", (NAMES[r], "")) for r in "ua"), (4, "II", "ua"), (4, "II", "au")], own]
    choices.append([(0, "", None), *((2, "I", (NAMES[r], "")) for r in "ua"), (4, "II", "ua")])
    best = None
    for edits in product(*choices):
        left = [t for _, _, e in edits if e for t in ([(NAMES[r], "") for r in e] if isinstance(e, str) else [e])]
        if _sound("".join(role[0] if role else "?" for role, _ in left)):
            made = sum(e[0] for e in edits), "".join(e[1] for e in edits), left
            best = made if best is None or made[:2] < best[:2] else best
    return best


@pytest.mark.parametrize("block", [1, 2, 512])
def test_repairs_are_the_cheapest_of_all(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    # Made-up turns, damaged on purpose: blank, repeated, broken off, in a wrong or an unknown role.
    rnd = random.Random(4)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None]
    rows = [(c, t, rnd.choice(roles), rnd.choice(["Yes.", "no! ", "why?\n", "and then", "", None, " \t", "一。"])) for c in range(60) for t in range(c % 5)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, cost string")
    ids = spark.createDataFrame([(c,) for c in range(60)], "conv_id bigint")
    repairs = {r["conv_id"]: r for r in turn_repair.repair_conversations(table, ids).collect()}
    assert sorted(repairs) == list(range(60))
    for c in range(60):
        cost, audit, left = _cheapest([(r or "", t or "") for i, _, r, t in rows if i == c])
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        assert (repairs[c]["cost"], repairs[c]["audit"], repairs[c]["repaired_sha256"]) == (cost, audit, digest)


def test_faults_are_counted(spark):
    # A made-up conversation with one fault of each kind, and gaps in its numbers.
    turns = [(None, "system", "Be kind."), (2, "user", "Hi."), (3, "user", "Hi."), (3, "user", " "), (7, "assistant", "so I"), (7, "assistant", "so I")]
    table = spark.createDataFrame([(1, *t) for t in turns] + [(None, 0, "user", "Lost.")], "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.find_repairs(table).collect()}
    assert found[1] == (3, 1, 2, 1, 3, 10, "KKDDKD")
    assert found[None] == (0, 0, 0, 0, 0, 2, "KI")
    assert turn_repair.repair_conversations(table.limit(0)).count() == 0


def test_a_long_conversation_passes_in_blocks(spark):
    roles = ["user", "assistant", "tool"]
    rows = [(1, i, roles[i % 3], f"turn {i}.") for i in range(20_000)]
    repairs = turn_repair.find_repairs(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    turns = turn_repair.repaired_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), repairs).collect()
    assert [t["turn"] for t in turns] == list(range(len(turns))) and _sound("".join(t["role"][0] for t in turns))
