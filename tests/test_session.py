"""Steps that run next to each other."""

import threading

import pytest

from sparkdw.session import side_by_side


def test_steps_run_at_once_and_get_what_they_need(spark):
    both = threading.Barrier(2, timeout=60)

    def count(n: int) -> int:
        both.wait()
        return spark.range(n).count()

    with side_by_side(spark) as start:
        two, three = start(lambda: count(2)), start(lambda: count(3))
        total = start(lambda a, b: a + b, two, three)
    assert total.result() == 5


def test_failed_step_is_raised(spark):
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as start:
        start(lambda: 1 // 0)
