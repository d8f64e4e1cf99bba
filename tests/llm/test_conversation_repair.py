"""Repairs against a search through all edits (conversations made up for the test)."""

import random
from functools import lru_cache

import pytest

from sparkdw.llm import conversation_repair as repair

FITS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SCHEMA = "conv_id long, turn int, role string, text string, segment int"


def search(turns):
    """Cost, edits and remaining turns for (role, text, fault) rows, trying every edit."""

    @lru_cache(None)
    def best(i, state, inserted):
        found = [(0, "", ())] if i == len(turns) and state in (0, 3) else []

        def add(cost, edit, kept, rest):
            found.append((cost + rest[0], edit + rest[1], kept + rest[2]))

        if i < len(turns):
            role, text, fault = turns[i]
            add(2, "D", (), best(i + 1, state, 0))
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                if (state, role[:1]) in FITS:
                    add(extra, "K", ((role, text),), best(i + 1, FITS[state, role[:1]], 0))
                for new in ("user", "assistant"):
                    if (state, new[0]) in FITS:
                        add(1 + extra, "R", ((new, text),), best(i + 1, FITS[state, new[0]], 0))
        for new in ("user", "assistant"):
            if inserted < 2 and (state, new[0]) in FITS:
                add(5, "I", ((new, ""),), best(i, FITS[state, new[0]], inserted + 1))
        return min(found, default=(1000, "", ()))

    return best(0, 0, 0)


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        said = text.strip(repair.SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return tuple(out)


@pytest.mark.parametrize("segment", [2, 5, 65_536])
def test_edits_match_a_full_search(spark, segment):
    rng = random.Random(segment)
    talks = {
        i: [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]),
             rng.choice(["Yes.", "No.", "Why?", "cut", " \n", "Also!\t"]) + rng.choice(["", "", " Go."]))
            for _ in range(rng.randint(1, 9))]
        for i in range(120)
    }
    rows = [(i, t, role, text, 7) for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    df = spark.createDataFrame(rows, SCHEMA)
    edits = {}
    for r in sorted(repair.edited_turns(df, segment).collect(), key=lambda r: (r.conv_id, r.segment, r.step)):
        edits.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    report = {r.conv_id: r for r in repair.repair_report(df, df, segment).collect()}
    for i, talk in talks.items():
        cost, audit, kept = search(faults(talk))
        assert "".join(e for e, _, _ in edits[i]) == report[i].audit == audit
        assert tuple((role, text) for e, role, text in edits[i] if e != "D") == kept
        assert report[i].cost == cost
        legal = {"su", "ua", "au"}
        assert report[i].illegal == sum(a[:1] + b[:1] not in legal for (a, _), (b, _) in zip(talk, talk[1:]))


def test_long_conversation(spark):
    turns = 3000
    rows = [(1, t, "user" if t % 2 else "assistant", f"{t}.", 0) for t in range(1, turns + 1) if t != 1000]
    got = repair.repair_report(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1,)], "conv_id long"), 256).first()
    # An assistant's turn is missing; giving up a user's turn is cheaper than making one up.
    assert (got.gaps, got.illegal, got.cost, len(got.audit)) == (1, 1, 2, turns - 1)
    assert got.audit.count("D") == 1 and got.audit.index("D") == 998


def test_odd_conversations(spark):
    rows = [(None, None, None, None, 1), (None, None, "user", "Hm?", 1), (2, 5, "system", "Be brief.", 1)]
    ids = spark.createDataFrame([(None,), (2,), (3,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:8] for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert got == {None: (0, 1, 0, 0, 1, 4, "DD"), 2: (0, 0, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 0, "")}
    none = repair.repair_report(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "conv_id long"))
    assert none.count() == 0
