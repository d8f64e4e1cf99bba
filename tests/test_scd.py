"""Account versions over several batches (actions made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from sparkdw.plans import accounts
from sparkdw.sources.tables import read_feed


def _actions(spark, sf, rows):
    """An action log in the feed's layout: (seq, batch, type, day, account fields)."""
    schema = read_feed(spark, sf, "customer_actions").schema
    out = []
    for seq, batch, kind, day, account in rows:
        out.append({"action_seq": seq, "batch_id": batch, "action_type": kind,
                    "action_ts": dt.datetime(2016, 1, day), "customer": {"c_id": 7, "accounts": [account]}})
    return spark.createDataFrame(out, schema)


def _after(spark, sf, rows, last):
    actions = _actions(spark, sf, rows)
    customers = spark.createDataFrame(
        [(5, 7, True, dt.date(2015, 1, 1), dt.date(9999, 12, 31))],
        "SK_CustomerID long, CustomerID long, IsCurrent boolean, EffectiveDate date, EndDate date")
    brokers = spark.createDataFrame([(1, 11), (2, 12)], "SK_BrokerID long, BrokerID long")
    loaded = accounts.build_dim_account(actions, customers, brokers)
    heads = accounts.account_heads(loaded)
    for batch in range(2, last + 1):
        # What earlier batches left behind is enough: their actions aren't read again.
        new = actions.filter(F.col("batch_id") == batch)
        loaded = accounts.apply_account_batch(loaded.table, heads, new, batch, customers, brokers)
        heads = accounts.account_heads(loaded, batch, heads)
    return [tuple(r) for r in loaded.table.orderBy("EffectiveDate").select(
        "Status", "AccountDesc", "SK_BrokerID", "IsCurrent", F.dayofmonth("EffectiveDate")).collect()]


def test_a_later_patch_completes_a_rejected_account(spark, sf):
    full = {"ca_id": 1, "ca_tax_st": "1", "ca_b_id": 99, "ca_name": "first"}
    rows = [(1, 1, "ADDACCT", 2, full), (2, 2, "UPDACCT", 3, {"ca_id": 1, "ca_b_id": 12}),
            (3, 3, "UPDACCT", 4, {"ca_id": 1, "ca_name": "third"})]
    assert _after(spark, sf, rows, 3) == [("ACTIVE", "first", 2, False, 3), ("ACTIVE", "third", 2, True, 4)]


def test_a_rejected_version_ends_the_one_before(spark, sf):
    full = {"ca_id": 1, "ca_tax_st": "1", "ca_b_id": 11, "ca_name": "first"}
    rows = [(1, 1, "ADDACCT", 2, full), (2, 2, "CLOSEACCT", 3, {"ca_id": 1, "ca_tax_st": ""})]
    assert [r[3] for r in _after(spark, sf, rows, 2)] == [False]
