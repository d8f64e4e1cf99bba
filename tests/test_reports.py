"""Gains, statements and team totals against plain loops (rows made up for the test)."""

import collections
import datetime as dt
import random
from decimal import Decimal

from sparkdw.plans import reports


def test_units_match_first_in_first_out(spark):
    rng = random.Random(1)
    day = dt.datetime(2014, 1, 1)
    rows = [
        (rng.randint(1, 4), rng.choice("ab"), day + dt.timedelta(hours=rng.randint(0, 60)), i,
         rng.random() < 0.5, rng.randint(1, 30), Decimal(rng.randint(100, 999)) / 100)
        for i in range(300)
    ]
    df = spark.createDataFrame(
        rows, "account long, symbol string, at timestamp_ntz, id long, buys boolean, quantity int, price decimal(8,2)")
    got = {(r.buy.id, r.sell.id): r.quantity for r in reports.match_units(df).collect()}
    want, units = collections.Counter(), collections.defaultdict(lambda: ([], []))
    for account, symbol, at, i, buys, quantity, _ in sorted(rows, key=lambda r: (r[2], r[3])):
        units[account, symbol][not buys].extend([i] * quantity)
    for bought, sold in units.values():
        want.update(zip(bought, sold))
    assert got == dict(want) and len(got) > 100


def test_gains_of_the_feeds(spark, tiny):
    got = {(r.buy_t_id, r.sell_t_id): (r.quantity, r.gain, r.closed_on) for r in reports.realized_gains(spark, tiny).collect()}
    trades = spark.read.parquet(f"{tiny}/trades.parquet").filter("t_st_id = 'CMPT' AND t_qty > 0 AND t_trade_price IS NOT NULL")
    rows = {r.t_id: r for r in trades.collect()}
    units = collections.defaultdict(lambda: ([], []))
    for r in sorted(rows.values(), key=lambda r: (r.t_dts, r.t_id)):
        units[r.t_ca_id, r.t_s_symb][r.t_tt_id in ("TMS", "TSL", "TLS")].extend([r.t_id] * r.t_qty)
    pairs = collections.Counter(p for bought, sold in units.values() for p in zip(bought, sold))
    assert got == {
        (b, s): (n, n * (rows[s].t_trade_price - rows[b].t_trade_price), max(rows[b].t_dts, rows[s].t_dts).date())
        for (b, s), n in pairs.items()
    }


def test_statements_carry_positions_over_quiet_months(spark):
    rng = random.Random(2)
    moment = lambda: dt.datetime(2014, 1, 1) + dt.timedelta(days=rng.randint(0, 700), hours=rng.randint(0, 23))
    cash = [(rng.randint(1, 5), moment().date(), Decimal(rng.randint(-9999, 9999)) / 100) for _ in range(60)]
    done = [(rng.randint(1, 6), moment().date()) for _ in range(20)]
    changes = [(rng.randint(1, 5), rng.choice("abc"), moment(), i, rng.randint(-3, 5)) for i in range(80)]
    prices = [(s, d, Decimal(rng.randint(100, 999)) / 100)
              for s in "ab" for d in {moment().date() for _ in range(12)} if d > dt.date(2014, 5, 1)]
    got = reports.monthly_statements(
        spark.createDataFrame(cash, "account_id long, day date, amount decimal(15,2)"),
        spark.createDataFrame(done, "account_id long, day date"),
        spark.createDataFrame(changes, "account_id long, symbol string, at timestamp_ntz, id long, quantity int"),
        spark.createDataFrame(prices, "symbol string, day date, close decimal(8,2)"),
    )
    first = lambda d: d.replace(day=1)
    want = []
    for account, month in {(r[0], first(r[1])) for r in cash + done}:
        after = first(month + dt.timedelta(days=31))
        own = [(d, x) for a, d, x in cash if a == account]
        moved = [x for d, x in own if first(d) == month]
        opening = sum((x for d, x in own if d < month), Decimal(0))
        value, unpriced = Decimal(0), 0
        for symbol in "abc":
            held = [(at, i, q) for a, s, at, i, q in changes if a == account and s == symbol and at.date() < after]
            known = [(d, c) for s, d, c in prices if s == symbol and d < after]
            if held and max(held)[2]:
                value += max(held)[2] * max(known)[1] if known else 0
                unpriced += not known
        deposits, withdrawals = (sum((x for x in moved if (x > 0) == up), Decimal(0)) for up in (True, False))
        n = sum(a == account and first(d) == month for a, d in done)
        want.append((account, month, opening, deposits, withdrawals, opening + sum(moved), n, value, unpriced))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_teams(spark):
    # A chain of 40, a circle of three with people below and beside it, someone
    # who reports to themselves, and one whose manager isn't known.
    managers = {i: i - 1 or None for i in range(1, 41)}
    managers |= {50: 51, 51: 52, 52: 50, 53: 50, 54: 53, 60: 60, 61: 60, 70: 999}
    df = spark.createDataFrame([(i, m, Decimal(i)) for i, m in managers.items()], "id long, manager long, own decimal(25,2)")
    teams = {i: set() for i in managers}
    for i in managers:
        seen, at = set(), managers[i]
        while at in managers and at not in seen:
            seen.add(at)
            at = managers[at]
        for boss in seen - {i}:
            teams[boss].add(i)
    got = {r.id: (r.team_size, r.team_total) for r in reports.team_totals(df).collect()}
    assert got == {i: (len(t), i + sum(t)) for i, t in teams.items()}
    assert got[50] == (4, 50 + 51 + 52 + 53 + 54) and got[1][0] == 39
