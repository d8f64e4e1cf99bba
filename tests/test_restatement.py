"""Values that late rows change, against plain loops over rows made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from sparkdw.plans import restatement


def _late(rows):
    """Rows (item, batch, day, ...) with whether they came after a later day of an earlier batch."""
    last = lambda item, batch: max((r[2] for r in rows if r[0] == item and r[1] < batch), default=dt.date.min)
    return [(*r, r[1] > 1 and r[2] <= last(r[0], r[1])) for r in rows]


def _compared(measure, rows, value):
    """Old and new value of each item and day, where they differ."""
    out = set()
    for item, day in {(r[0], r[2]) for r in rows}:
        own = [r for r in rows if r[0] == item and r[2] <= day]
        new, timely = value(own, day), [r for r in own if not r[-1]]
        old = value(timely, day) if any(r[2] == day for r in timely) else None
        if old != new:
            out.add((measure, str(item), day, old, new))
    return out


def test_balances(spark):
    rng = random.Random(6)
    d = lambda: dt.date(2016, 1, 1) + dt.timedelta(days=rng.randint(0, 40))
    rows = _late([(rng.randint(1, 6), rng.choice([1, 1, 1, 2, 3]), d(), Decimal(rng.randint(-500, 500)) / 100) for _ in range(150)]
                 + [(9, 1, dt.date(2016, 2, 1), Decimal(10)), (9, 1, dt.date(2016, 2, 7), Decimal(5)), (9, 2, dt.date(2016, 2, 3), Decimal(2))])
    cash = spark.createDataFrame([(a, b, dt.datetime.combine(day, dt.time(9)), x) for a, b, day, x, _ in rows],
                                 "ct_ca_id long, batch_id int, ct_dts timestamp_ntz, ct_amt decimal(15,2)")
    got = set(map(tuple, restatement.changed_balances(cash).collect()))
    assert got == _compared("Cash", rows, lambda own, day: sum(r[3] for r in own))
    assert ("Cash", "9", dt.date(2016, 2, 3), None, Decimal(12)) in got
    assert ("Cash", "9", dt.date(2016, 2, 7), Decimal(15), Decimal(17)) in got


def test_extremes(spark):
    rng = random.Random(7)
    keys = {(s, dt.date(2015, 1, 1) + dt.timedelta(days=rng.randint(0, 800))) for s in "abc" for _ in range(60)}
    rows = _late([(s, rng.choice([1, 1, 1, 2, 3]), day, Decimal(rng.randint(500, 900)) / 10, Decimal(rng.randint(100, 500)) / 10)
                  for s, day in sorted(keys)])
    daily = spark.createDataFrame([r[:-1] for r in rows],
                                  "dm_s_symb string, batch_id int, dm_date date, dm_high decimal(8,2), dm_low decimal(8,2)")
    year = lambda own, day: [r for r in own if (day - r[2]).days <= 364]
    want = _compared("FiftyTwoWeekHigh", rows, lambda own, day: max(r[3] for r in year(own, day)))
    want |= _compared("FiftyTwoWeekLow", rows, lambda own, day: min(r[4] for r in year(own, day)))
    assert set(map(tuple, restatement.changed_extremes(daily).collect())) == want and len(want) > 20
