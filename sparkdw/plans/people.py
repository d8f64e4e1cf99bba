"""Which customer and prospect records belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import groups_by_shared_keys
from ..sources.tables import last_batch, read_feed
from .customers import customer_dimension_after


def _shared(kind: str, *texts: str) -> Column:
    """What records share if all ``texts`` are equal; null if one is missing."""
    plain = [F.nullif(F.trim(F.upper(t)), F.lit("")) for t in texts]
    every = F.lit(True)
    for text in plain:
        every = every & text.isNotNull()
    return F.when(every, F.to_json(F.array(F.lit(kind), *plain)))


def people(customers: DataFrame, prospects: DataFrame) -> DataFrame:
    """(record, person, n_records) for customer versions and prospect rows.

    Records with the same name and address are one person, and so are customers with
    the same tax id, in any of their versions; case and outer spaces don't count.
    """
    customer = F.concat(F.lit("C"), F.col("CustomerID"))
    uses = customers.select(customer.alias("id"), F.explode(F.array(
        _shared("home", "LastName", "FirstName", "AddressLine1", "PostalCode"), _shared("tax", "TaxID"))).alias("key"))
    uses = uses.unionByName(prospects.select(
        F.concat(F.lit("P"), F.col("agency_id")).alias("id"),
        _shared("home", "last_name", "first_name", "address_line1", "postal_code").alias("key")))
    groups = groups_by_shared_keys(uses)
    sizes = groups.groupBy("group").agg(F.count("*").alias("n_records"))
    return groups.join(sizes, "group").select(F.col("id").alias("record"), F.col("group").alias("person"), "n_records")


def match_people(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per customer and prospect record with the person it belongs to, so that
    each person gets one mailing despite moves and differences in spelling case."""
    customers = customer_dimension_after(spark, feed_dir, last_batch(spark, feed_dir))
    return people(customers, read_feed(spark, feed_dir, "prospects"))
