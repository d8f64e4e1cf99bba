"""Hand-derived cases on small rows built here (all values invented for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sparkdw.functions import scalars as S
from sparkdw.plans import accounts, customers, trades
from sparkdw.plans.code_tables import build_dim_broker

PHONE = "struct<c_ctry_code:string,c_area_code:string,c_local:string,c_ext:string>"
ACTION_SCHEMA = (
    "action_seq long, batch_id int, action_type string, action_ts timestamp_ntz, "
    "customer struct<c_id:long, c_tax_id:string, c_gndr:string, c_tier:string, c_dob:string, "
    "name:struct<c_l_name:string,c_f_name:string,c_m_name:string>, "
    "address:struct<c_adline1:string,c_adline2:string,c_zipcode:string,c_city:string,"
    "c_state_prov:string,c_ctry:string>, "
    f"contact_info:struct<c_prim_email:string,c_alt_email:string,c_phone_1:{PHONE},"
    f"c_phone_2:{PHONE},c_phone_3:{PHONE}>, "
    "tax_info:struct<c_lcl_tx_id:string,c_nat_tx_id:string>, "
    "accounts:array<struct<ca_id:long,ca_tax_st:string,ca_b_id:long,ca_name:string>>>")


def ts(s):
    return dt.datetime.fromisoformat(s)


def cust(cid, tier=None, adline2=None, city=None, accts=None, full=False):
    name = ("Doe", "Jo", None) if full else None
    addr = ("1 Road", adline2, "0150", city, "Oslo", "NO") if (full or city or adline2 is not None) \
        else None
    if addr and not full:
        addr = (None, adline2, None, city, None, None)
    return (cid, "123-45" if full else None, "f" if full else None, tier,
            "1980-05-05" if full else None, name, addr, None, None, accts)


def g1_actions(spark):
    rows = [
        (1, 1, "NEW", ts("2010-01-01 09:00:00"),
         cust(1, "1", "Apt 1", "Oslo", [(10, "1", 5, "Main")], full=True)),
        (2, 1, "ADDACCT", ts("2010-02-01 09:00:00"), cust(1, accts=[(11, "0", 5, "Side")])),
        (3, 1, "UPDCUST", ts("2010-03-01 09:00:00"), cust(1, city="Rome")),
        (4, 1, "UPDCUST", ts("2010-03-01 15:00:00"), cust(1, tier="7", adline2="")),
        (5, 1, "CLOSEACCT", ts("2010-04-01 09:00:00"), cust(1, accts=[(11, None, None, None)])),
        (6, 1, "INACT", ts("2010-06-01 09:00:00"), cust(1)),
    ]
    return spark.createDataFrame(rows, ACTION_SCHEMA)


def test_g1_customer_patches_and_tier_alert(spark):
    actions = g1_actions(spark)
    v = customers.versions_from_actions(actions).orderBy("Seq").collect()
    assert [r.Status for r in v] == ["ACTIVE", "ACTIVE", "ACTIVE", "INACTIVE"]
    assert [r.Tier for r in v] == [1, 1, 7, 7]
    assert [r.AddressLine2 for r in v] == ["Apt 1", "Apt 1", None, None]
    assert [r.City for r in v] == ["Oslo", "Rome", "Rome", "Rome"]
    assert [(r.EffectiveDate.isoformat(), r.EndDate.isoformat()) for r in v] == [
        ("2010-01-01", "2010-03-01"), ("2010-03-01", "2010-03-01"),
        ("2010-03-01", "2010-06-01"), ("2010-06-01", "9999-12-31")]
    assert [r.Gender for r in v] == ["F"] * 4
    alerts = [r.MessageData for r in customers.tier_alerts(actions).collect()]
    assert alerts == ["C_ID = 1, C_TIER = 7"]


def test_g2_account_cascade_and_customer_keys(spark):
    actions = g1_actions(spark)
    keyed = customers.with_customer_keys(customers.versions_from_actions(actions))
    hr = spark.createDataFrame(
        [(5, None, "Ann", "Lee", None, 314, "B", "O", None)],
        "employee_id long, manager_id long, first_name string, last_name string, "
        "middle_initial string, job_code int, branch string, office string, phone string")
    brokers = build_dim_broker(hr).table
    got = accounts.build_dim_account(actions, keyed, brokers).table.orderBy("SK_AccountID")
    rows = [(r.AccountID, r.Status, r.EffectiveDate.isoformat(), r.EndDate.isoformat(),
             r.SK_CustomerID) for r in got.collect()]
    assert rows == [
        (10, "ACTIVE", "2010-01-01", "2010-06-01", 2),
        (10, "INACTIVE", "2010-06-01", "9999-12-31", 3),
        (11, "ACTIVE", "2010-02-01", "2010-04-01", 2),
        (11, "INACTIVE", "2010-04-01", "2010-06-01", 2),
        (11, "INACTIVE", "2010-06-01", "9999-12-31", 3),
    ]


def test_g6_trade_milestones_and_alerts(spark):
    t = spark.createDataFrame([(1, "TMB"), (2, "TLB"), (3, "TLS"), (4, "TSL")],
                              "t_id long, t_tt_id string")
    h = [(1, "SBMT", 1), (1, "CMPT", 2), (2, "PNDG", 1), (2, "SBMT", 2), (2, "CMPT", 3),
         (2, "CMPT", 3), (3, "PNDG", 1), (3, "CNCL", 2), (4, "PNDG", 1)]
    hist = spark.createDataFrame(
        [(i, ts(f"2010-01-0{k} 10:00:00"), s) for i, s, k in h],
        "th_t_id long, th_dts timestamp_ntz, th_st_id string")
    got = {r.t_id: (r.create_ts.day, r.close_ts.day if r.close_ts else None, r.n_rows)
           for r in trades.collapse_milestones(t, hist).collect()}
    assert got == {1: (1, 2, 2), 2: (1, 3, 3), 3: (1, 2, 2), 4: (1, None, 1)}
    charges = spark.createDataFrame(
        [(1, "2.00", 10, "20.01", "20.00"), (2, "2.00", 10, "20.00", "20.01"),
         (3, None, 10, "99.00", "99.00")],
        "t_id long, p string, t_qty int, c string, f string").select(
        "t_id", "t_qty", F.col("p").cast("decimal(8,2)").alias("t_trade_price"),
        F.col("c").cast("decimal(10,2)").alias("t_comm"),
        F.col("f").cast("decimal(10,2)").alias("t_chrg"))
    comm, fee = trades.charge_alerts(charges)
    assert [r.MessageData for r in comm.collect()] == ["T_ID = 1, T_COMM = 20.01"]
    assert [r.MessageData for r in fee.collect()] == ["T_ID = 2, T_CHRG = 20.01"]


def test_g8_scalars(spark):
    df = spark.createDataFrame(
        [("1", "415", "555-0100", "12"), (None, "415", "555-0100", None),
         ("1", None, "555-0100", None), ("1", "415", None, None), ("", "", "555", "")],
        "c string, a string, l string, e string")
    got = [r[0] for r in df.select(S.format_phone(F.col("c"), F.col("a"), F.col("l"),
                                                  F.col("e"))).collect()]
    assert got == ["+1 (415) 555-010012", "(415) 555-0100", "555-0100", None, "555"]
    g = spark.createDataFrame([("f",), ("x",), (None,)], "g string")
    assert [r[0] for r in g.select(S.normalize_gender(F.col("g"))).collect()] == ["F", "U", None]
    np_rows = spark.createDataFrame(
        [(2000000, None, None, 8, 24, None, None), (None, 40000, None, None, 46, None, None),
         (None, 0, None, None, None, None, None)],
        "nw long, inc int, ch int, cc int, age int, cr int, cars int")
    tags = [r[0] for r in np_rows.select(S.marketing_nameplate(
        *[F.col(c) for c in ("nw", "inc", "ch", "cc", "age", "cr", "cars")])).collect()]
    assert tags == ["HighValue+Expenses+Spender+Inherited", "Boomer+MoneyAlert", ""]
    r = spark.createDataFrame([("BBB-",), ("BB+",), ("ZZ",), ("AA+",)], "r string")
    kept, low = S.classify_rating(F.col("r"))
    assert [(x[0], x[1]) for x in r.select(kept, low).collect()] == [
        ("BBB-", False), ("BB+", True), (None, None), ("AA+", False)]


def test_conform_customer_versions_flags_bad_rows(spark):
    rows = [(1, 1, "NEW", ts("2010-01-01 09:00:00"),
             (1, None, "M", "2", "not-a-date", ("X" * 31, "Jo", "AB"), None, None, None, None))]
    v = customers.versions_from_actions(spark.createDataFrame(rows, ACTION_SCHEMA))
    from sparkdw.operators.quality import conform
    _ok, bad = conform(v, customers.customer_rules())
    assert [r.rules for r in bad.collect()] == [["bad_dob", "required_missing", "too_wide"]]
