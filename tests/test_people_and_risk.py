"""Persons, market risk and yearly taxes against plain loops (rows made up for the test)."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkdw.operators.graph import groups_by_shared_keys
from sparkdw.plans import people, reports, risk


def test_groups_through_chains(spark):
    rng = random.Random(4)
    # A chain of 200 in any order, a key of many records, records alone, and random links.
    chain = [f"x{i:03}" for i in rng.sample(range(200), 200)]
    rows = [(x, f"chain{i + d}") for i, x in enumerate(chain) for d in (0, 1)]
    rows += [(f"y{i}", "common") for i in range(300)] + [("alone", None), ("alone", "own"), ("none", None)]
    rows += [(f"z{rng.randint(0, 80)}", f"k{rng.randint(0, 70)}") for _ in range(100)]
    got = {r.id: r.group for r in groups_by_shared_keys(spark.createDataFrame(rows, "id string, key string")).collect()}
    want = {x: x for x, _ in rows}
    keys, changed = {}, True
    while changed:
        changed = False
        for x, key in rows:
            least = min(want[x], keys.get(key, want[x])) if key else want[x]
            changed |= least != want[x] or (key is not None and keys.get(key) != least)
            want[x] = least
            if key:
                keys[key] = least
    assert got == want


def test_old_addresses_and_tax_ids_tell_people(spark):
    customers = spark.createDataFrame(
        [(1, "Doe", "Ann", "1 Old Rd", "11", "T1"), (1, "Doe", "Ann", "2 New Rd", "22", None), (2, "Roe", "A", "", "3", " t1 "),
         (3, "Roe", "A", "", "3", "")],
        "CustomerID long, LastName string, FirstName string, AddressLine1 string, PostalCode string, TaxID string")
    prospects = spark.createDataFrame(
        [("A", "DOE", " ann", "1 old rd", "11"), ("B", "doe", "Ann", "2 New Rd ", "22"), ("C", "Roe", "A", None, "3")],
        "agency_id string, last_name string, first_name string, address_line1 string, postal_code string")
    got = {r.record: (r.person, r.n_records) for r in people.people(customers, prospects).collect()}
    assert got == {x: ("C1", 4) for x in ("C1", "C2", "PA", "PB")} | {"C3": ("C3", 1), "PC": ("PC", 1)}


@pytest.mark.parametrize("n_days", [1, 2, 75])
def test_value_at_risk(spark, n_days):
    rng = random.Random(n_days)
    days = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(n_days)]
    closes = {s: {d: Decimal(rng.choice([0, *range(900, 1100)])) / 100 for d in days if d == days[0] or rng.random() < 0.7} for s in "abc"}
    positions = [(a, s, rng.randint(-5, 5)) for a in range(12) for s in "abcx"]
    got = {r.account: tuple(r)[1:] for r in risk.value_at_risk(
        spark.createDataFrame(positions, "account long, symbol string, quantity int"),
        spark.createDataFrame([(s, d, c) for s in closes for d, c in closes[s].items()], "symbol string, day date, close decimal(8,2)"),
    ).collect()}
    asof = lambda s, d: float(closes[s][max(x for x in closes[s] if x <= d)])
    for account in range(12):
        held = [(s, q) for a, s, q in positions if a == account and q and s in closes]
        if not held:
            assert account not in got
            continue
        losses = sorted((-sum(q * asof(s, days[-1]) * (asof(s, d) / asof(s, p) - 1) for s, q in held if asof(s, p))
                         for p, d in zip(days, days[1:])), reverse=True)
        k = -(-len(losses) // 20)
        value, at_risk, shortfall = got[account]
        assert float(value) == pytest.approx(sum(q * asof(s, days[-1]) for s, q in held))
        if k:
            assert (at_risk, shortfall) == (pytest.approx(losses[k - 1], abs=1e-9), pytest.approx(sum(losses[:k]) / k, abs=1e-9))
        else:
            assert at_risk is None and shortfall is None


def test_value_at_risk_does_not_copy_prices_to_positions(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def on_disk():
        files = blocks.getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()))

    positions = spark.range(20_000).selectExpr("id DIV 10 AS account", "string(id % 10) AS symbol", "int(1 + id % 7) AS quantity")
    prices = spark.range(5_000).selectExpr(
        "string(id % 10) AS symbol", "date_add(date'2015-01-01', int(id DIV 10)) AS day", "CAST(10 + rand(1) AS decimal(8,2)) AS close")
    before = on_disk()
    assert risk.value_at_risk(positions, prices).filter("value_at_risk > 0").count() == 2_000
    assert on_disk() - before < 20_000_000


def test_yearly_taxes(spark, tiny):
    got = {(r.c_id, r.tax_year): tuple(r)[2:] for r in reports.yearly_tax_statements(spark, tiny).collect()}
    actions = sorted(spark.read.parquet(f"{tiny}/customer_actions.parquet").collect(), key=lambda r: (r.action_ts, r.action_seq))
    rates = {r.tx_id: r.tx_rate for r in spark.read.parquet(f"{tiny}/tax_rates.parquet").collect()}
    owner = {}
    for a in actions:
        if a.action_type in ("NEW", "ADDACCT"):
            for account in a.customer.accounts or []:
                owner.setdefault(account.ca_id, a.customer.c_id)
    want = {}
    row = lambda account, year: want.setdefault((owner[account], year), [Decimal(0)] * 3) if account in owner else [0] * 3
    for r in reports.realized_gains(spark, tiny).collect():
        row(r.t_ca_id, r.closed_on.year)[r.gain < 0] += r.gain
    for r in spark.read.parquet(f"{tiny}/trades.parquet").filter(F.col("t_st_id") == "CMPT").collect():
        row(r.t_ca_id, r.t_dts.year)[2] += r.t_tax or 0
    for (c_id, year), (gains, losses, tax) in want.items():
        ids = {}
        for a in actions:
            if a.customer.c_id == c_id and a.action_ts.year <= year and a.customer.tax_info:
                ids |= {k: v for k, v in a.customer.tax_info.asDict().items() if v}
        national, local = rates.get(ids.get("c_nat_tx_id")), rates.get(ids.get("c_lcl_tx_id"))
        due = max(gains + losses, Decimal(0)) * ((national or 0) + (local or 0))
        want[c_id, year] = (gains, losses, national, local, due.quantize(Decimal("0.01"), "ROUND_HALF_UP"), tax)
    assert got == want and len(got) > 20
