"""The checker finds each kind of violation (tables made up for the test)."""

import datetime as dt

from sparkdw.plans import integrity

END = dt.date(9999, 12, 31)


def versions(spark, table, rows, **references):
    key, natural = integrity.VERSIONED[table]
    kind = "string" if table == "DimSecurity" else "long"
    extra = "".join(f", {c} long" for c in references)
    values = [(*r, *references.values()) for r in rows]
    return spark.createDataFrame(
        values, f"{key} long, {natural} {kind}, EffectiveDate date, EndDate date, IsCurrent boolean{extra}")


def test_violations(spark):
    d1, d2 = dt.date(2014, 1, 1), dt.date(2014, 2, 1)
    sound = lambda k, n: [(k, n, d1, d2, False), (k + 1, n, d2, END, True)]
    keys = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name} long")
    tables = {
        "DimBroker": keys("SK_BrokerID", 1), "DimDate": keys("SK_DateID", 20140101), "DimTime": keys("SK_TimeID", 0),
        # Key 1 twice, customer 8 with two current versions.
        "DimCustomer": versions(spark, "DimCustomer", [
            *sound(0, 7), (1, 9, d1, END, True), (3, 8, d1, d2, True), (4, 8, d2, END, True)]),
        # A gap between versions, a last version that ends and no current one; no broker 5.
        "DimAccount": versions(spark, "DimAccount", [
            (0, 7, d1, d1, False), (1, 7, d2, END, True), (2, 8, d1, d2, False)], SK_BrokerID=5, SK_CustomerID=None),
        "DimCompany": versions(spark, "DimCompany", sound(0, 7)),
        "DimSecurity": versions(spark, "DimSecurity", sound(0, "S"), SK_CompanyID=1),
    }
    for name, targets in integrity.REFERENCES.items():
        if name not in tables:
            columns = [c for own in targets.values() for c in own]
            # One row refers to nothing, the other to unknown rows in every column.
            tables[name] = spark.createDataFrame(
                [(None,) * len(columns), (77,) * len(columns)], ", ".join(f"{c} long" for c in columns))
    got = {(r.table_name, r.rule): r.violations for r in integrity.violations(tables).collect()}
    assert len(got) == 12 + 9
    bad = {("DimCustomer", "unique_key"): 1, ("DimCustomer", "one_current"): 1,
           ("DimAccount", "one_current"): 1, ("DimAccount", "chain"): 2, ("DimAccount", "orphan"): 3}
    bad |= {(t, "orphan"): 1 for t in integrity.REFERENCES if not t.startswith("Dim") or t == "DimTrade"}
    assert {k: n for k, n in got.items() if n} == bad
