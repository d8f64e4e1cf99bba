"""Extra columns with the operators' own names, repeated rows and rows without an
id (texts made up for the test)."""

from sparkdw.llm import decontaminate

EXTRA = ("size", "target", "source_size", "taken", "shard", "slot", "measures", "most", "base_failed", "kept", "component_id")


def test_short_items_keep_their_error_budget():
    items = decontaminate.Items([(1, "what is a quark?"), (2, "cat")])
    assert items.matches("So, What is a qvark? Yes") == [(1, 1, 4, 20)]
    assert items.matches("so, what is a quark?s") == [(1, 0, 4, 20)]
    assert items.matches("a concat cat") == [(2, 0, 9, 12)] and items.matches("concat") == []
