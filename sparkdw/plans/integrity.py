"""Checks of a finished warehouse: unique keys, unbroken version histories and
references that resolve.

Which tables keep versions and which columns refer to which table is declared
here; the checks follow from that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import END_OF_TIME, last_batch
from .warehouse import build_warehouse, read_table

#: Tables with versions: surrogate key and natural key.
VERSIONED = {
    "DimCustomer": ("SK_CustomerID", "CustomerID"),
    "DimAccount": ("SK_AccountID", "AccountID"),
    "DimCompany": ("SK_CompanyID", "CompanyID"),
    "DimSecurity": ("SK_SecurityID", "Symbol"),
}
#: The keys that others refer to.
KEYS = {table: key for table, (key, _) in VERSIONED.items()} | {
    "DimBroker": "SK_BrokerID", "DimDate": "SK_DateID", "DimTime": "SK_TimeID",
}
#: Columns that refer to each table, by table and target.
REFERENCES = {
    "DimAccount": {"DimBroker": ["SK_BrokerID"], "DimCustomer": ["SK_CustomerID"]},
    "DimSecurity": {"DimCompany": ["SK_CompanyID"]},
    "DimTrade": {
        "DimBroker": ["SK_BrokerID"], "DimCustomer": ["SK_CustomerID"], "DimAccount": ["SK_AccountID"],
        "DimSecurity": ["SK_SecurityID"], "DimCompany": ["SK_CompanyID"],
        "DimDate": ["SK_CreateDateID", "SK_CloseDateID"], "DimTime": ["SK_CreateTimeID", "SK_CloseTimeID"],
    },
    "Financial": {"DimCompany": ["SK_CompanyID"]},
    "Prospect": {"DimDate": ["SK_RecordDateID", "SK_UpdateDateID"]},
    "FactCashBalances": {"DimCustomer": ["SK_CustomerID"], "DimAccount": ["SK_AccountID"], "DimDate": ["SK_DateID"]},
    "FactHoldings": {
        "DimCustomer": ["SK_CustomerID"], "DimAccount": ["SK_AccountID"], "DimSecurity": ["SK_SecurityID"],
        "DimCompany": ["SK_CompanyID"], "DimDate": ["SK_DateID"], "DimTime": ["SK_TimeID"],
    },
    "FactMarketHistory": {
        "DimSecurity": ["SK_SecurityID"], "DimCompany": ["SK_CompanyID"],
        "DimDate": ["SK_DateID", "SK_FiftyTwoWeekHighDate", "SK_FiftyTwoWeekLowDate"],
    },
    "FactWatches": {
        "DimCustomer": ["SK_CustomerID"], "DimSecurity": ["SK_SecurityID"],
        "DimDate": ["SK_DateID_DatePlaced", "SK_DateID_DateRemoved"],
    },
}


def repeated_keys(table: DataFrame, key: str) -> DataFrame:
    """Surrogate keys that occur more than once."""
    return table.groupBy(key).count().filter("count > 1")


def not_one_current(table: DataFrame, natural: str) -> DataFrame:
    """Natural keys that don't have exactly one current version."""
    return table.groupBy(natural).agg(F.count_if("IsCurrent").alias("n")).filter("n != 1")


def broken_chains(table: DataFrame, key: str, natural: str) -> DataFrame:
    """Versions that don't end when the next one begins, or last ones that end."""
    following = F.lead("EffectiveDate").over(Window.partitionBy(natural).orderBy(key))
    wanted = F.coalesce(following, F.lit(END_OF_TIME))
    return table.select("EndDate", wanted.alias("wanted")).filter(~F.col("EndDate").eqNullSafe(F.col("wanted")))


def orphans(table: DataFrame, references: dict[str, list[str]], tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with a key that isn't in the table it refers to; a null refers to nothing.

    The distinct keys are looked up first.  Those without a match are few, if
    any, so finding their rows needs no shuffle of the table.
    """
    found: Column = F.lit(False)
    for target, own in references.items():
        # one plain number per row and column: much cheaper than pairs of target and key
        used = reduce(DataFrame.unionByName, [table.select(F.col(c).cast("long").alias("key")) for c in own]).distinct()
        there = tables[target].select(F.col(KEYS[target]).cast("long").alias("key"))
        lost = used.filter("key IS NOT NULL").join(there, "key", "left_anti")
        for column in own:
            missing = f"_no_{column}"
            table = table.join(lost.select(F.col("key").alias(missing)), F.col(column) == F.col(missing), "left")
            found = found | F.col(missing).isNotNull()
    return table.filter(found)


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for the given tables, all of the warehouse's."""
    found = []
    for name, (key, natural) in VERSIONED.items():
        found += [(name, "unique_key", repeated_keys(tables[name], key)),
                  (name, "one_current", not_one_current(tables[name], natural)),
                  (name, "chain", broken_chains(tables[name], key, natural))]
    found += [(name, "orphan", orphans(tables[name], own, tables)) for name, own in REFERENCES.items()]
    counts = [
        rows.agg(F.count("*").alias("violations")).select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), "violations")
        for name, rule, rows in found
    ]
    return reduce(DataFrame.unionByName, counts)


def check_warehouse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the warehouse with all batches and count its violations per table and rule."""
    root = build_warehouse(spark, feed_dir)
    n = last_batch(spark, feed_dir)
    return violations({name: read_table(spark, root, name, n) for name in {*KEYS, *REFERENCES}})
