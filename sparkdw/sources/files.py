"""Readers for the brokerage feeds as files, and the warehouse sink.

Every reader takes an explicit schema (nothing is inferred): pipe-delimited
and comma-delimited feeds with only the empty field read as NULL, audit CSV
files found by glob, fixed-width text, the XML action log and
change-data-capture files with their two leading columns.  The sink writes
a batch of a table idempotently: append-only tables overwrite their own
``BatchID`` partition, mutable ones write a whole snapshot per batch, so a
retried batch replaces its own output and never duplicates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .actions import flatten_actions

# ------------------------------------------------------------------ delimited


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = "|") -> DataFrame:
    """Headerless delimited feed; only an empty field is NULL."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", "false")
            .option("nullValue", "").option("emptyValue", "")
            .option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headerless comma-separated feed, e.g. HR and prospect files."""
    return scan_delimited(spark, path, schema, sep=",")


AUDIT_FILE_SCHEMA = T.StructType([
    T.StructField("DataSet", T.StringType()),
    T.StructField("BatchID", T.IntegerType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Attribute", T.StringType()),
    T.StructField("Value", T.LongType()),
    T.StructField("DValue", T.DecimalType(15, 5)),
])


def scan_csv_glob(spark: SparkSession, folder: str, pattern: str,
                  schema: T.StructType = AUDIT_FILE_SCHEMA) -> DataFrame:
    """All files of a folder tree matching ``pattern``, each with a header row.

    Header names may carry stray spaces; the declared schema is applied by
    position, so they do not matter.  Values are trimmed.
    """
    return (spark.read.schema(schema)
            .option("header", "true").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern)
            .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
            .option("nullValue", "").option("dateFormat", "yyyy-MM-dd")
            .csv(folder))


def _in_file_order(raw: DataFrame, out: str) -> DataFrame:
    """``raw``, just read from files, with a number that increases with the path
    of the file and then with the position in it.

    The number is the first byte of the part of the file that holds a row, plus
    the rows before it in that part.  Files may have up to 16 TB, in any number
    of parts.
    """
    raw = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_mid"))
    parts = raw.groupBy("_file", "_start").agg(F.min("_mid").alias("_first"))
    files = parts.select("_file").distinct()
    ranked = files.withColumn("_rank", F.row_number().over(Window.orderBy("_file")))
    number = (F.shiftleft(F.col("_rank").cast("long"), 44) + F.col("_start") + F.col("_mid") - F.col("_first"))
    return raw.join(parts.join(ranked, "_file"), ["_file", "_start"]).withColumn(out, number).drop(
        "_file", "_start", "_mid", "_first", "_rank")


def scan_fixed_width(spark: SparkSession, folder: str,
                     pattern: str = "FINWIRE[0-9][0-9][0-9][0-9]Q[1-4]") -> DataFrame:
    """Quarterly fixed-width files as (rec_id, src_file, line) rows.

    Audit files beside them are skipped by the glob.  ``rec_id`` increases
    with the file (year, quarter) and then with the position of the line.
    Lines end in a line feed only, so a carriage return before it stays.  Files
    may also lie in folders named ``src_file=<name>``.
    """
    raw = spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
    if "src_file" not in raw.columns:
        raw = raw.withColumn("src_file", F.col("_metadata.file_name"))
    return _in_file_order(raw, "rec_id").select("rec_id", "src_file", F.col("value").alias("line"))


# ------------------------------------------------------------------ XML

PHONE = T.StructType([
    T.StructField("C_CTRY_CODE", T.StringType()), T.StructField("C_AREA_CODE", T.StringType()),
    T.StructField("C_LOCAL", T.StringType()), T.StructField("C_EXT", T.StringType()),
])

ACTION_XML_SCHEMA = T.StructType([
    T.StructField("_ActionType", T.StringType()),
    T.StructField("_ActionTS", T.StringType()),
    T.StructField("Customer", T.StructType([
        T.StructField("_C_ID", T.StringType()), T.StructField("_C_TAX_ID", T.StringType()),
        T.StructField("_C_GNDR", T.StringType()), T.StructField("_C_TIER", T.StringType()),
        T.StructField("_C_DOB", T.StringType()),
        T.StructField("Name", T.StructType([
            T.StructField("C_L_NAME", T.StringType()), T.StructField("C_F_NAME", T.StringType()),
            T.StructField("C_M_NAME", T.StringType())])),
        T.StructField("Address", T.StructType([
            T.StructField("C_ADLINE1", T.StringType()), T.StructField("C_ADLINE2", T.StringType()),
            T.StructField("C_ZIPCODE", T.StringType()), T.StructField("C_CITY", T.StringType()),
            T.StructField("C_STATE_PROV", T.StringType()),
            T.StructField("C_CTRY", T.StringType())])),
        T.StructField("ContactInfo", T.StructType([
            T.StructField("C_PRIM_EMAIL", T.StringType()),
            T.StructField("C_ALT_EMAIL", T.StringType()),
            T.StructField("C_PHONE_1", PHONE), T.StructField("C_PHONE_2", PHONE),
            T.StructField("C_PHONE_3", PHONE)])),
        T.StructField("TaxInfo", T.StructType([
            T.StructField("C_LCL_TX_ID", T.StringType()),
            T.StructField("C_NAT_TX_ID", T.StringType())])),
        T.StructField("Account", T.ArrayType(T.StructType([
            T.StructField("_CA_ID", T.StringType()), T.StructField("_CA_TAX_ST", T.StringType()),
            T.StructField("CA_B_ID", T.StringType()), T.StructField("CA_NAME", T.StringType()),
        ]))),
    ])),
])


def scan_xml_actions(spark: SparkSession, path: str, batch_id: int,
                     row_tag: str = "TPCDI:Action") -> DataFrame:
    """The XML customer action log in the action-table layout.

    Leaves are read as text so an empty element stays ``""`` (clear) and a
    missing one stays NULL (keep).  ``action_seq`` increases with the file and the
    position in it, and with the batch.
    """
    raw = (spark.read.schema(ACTION_XML_SCHEMA).option("rowTag", row_tag)
           .option("valueTag", "_VALUE").option("nullValue", "\u0000")
           .option("ignoreSurroundingSpaces", "false").xml(path))
    raw = _in_file_order(raw, "_pos")
    c = F.col("Customer")

    def phone(n: int):
        p = c.getField("ContactInfo").getField(f"C_PHONE_{n}")
        return F.when(p.isNotNull(), F.struct(
            p.getField("C_CTRY_CODE").alias("c_ctry_code"),
            p.getField("C_AREA_CODE").alias("c_area_code"),
            p.getField("C_LOCAL").alias("c_local"), p.getField("C_EXT").alias("c_ext")))

    name, addr, tax = c.getField("Name"), c.getField("Address"), c.getField("TaxInfo")
    contact = c.getField("ContactInfo")
    customer = F.struct(
        c.getField("_C_ID").cast("long").alias("c_id"),
        c.getField("_C_TAX_ID").alias("c_tax_id"), c.getField("_C_GNDR").alias("c_gndr"),
        c.getField("_C_TIER").alias("c_tier"), c.getField("_C_DOB").alias("c_dob"),
        F.when(name.isNotNull(), F.struct(
            name.getField("C_L_NAME").alias("c_l_name"),
            name.getField("C_F_NAME").alias("c_f_name"),
            name.getField("C_M_NAME").alias("c_m_name"))).alias("name"),
        F.when(addr.isNotNull(), F.struct(
            addr.getField("C_ADLINE1").alias("c_adline1"),
            addr.getField("C_ADLINE2").alias("c_adline2"),
            addr.getField("C_ZIPCODE").alias("c_zipcode"),
            addr.getField("C_CITY").alias("c_city"),
            addr.getField("C_STATE_PROV").alias("c_state_prov"),
            addr.getField("C_CTRY").alias("c_ctry"))).alias("address"),
        F.when(contact.isNotNull(), F.struct(
            contact.getField("C_PRIM_EMAIL").alias("c_prim_email"),
            contact.getField("C_ALT_EMAIL").alias("c_alt_email"),
            phone(1).alias("c_phone_1"), phone(2).alias("c_phone_2"),
            phone(3).alias("c_phone_3"))).alias("contact_info"),
        F.when(tax.isNotNull(), F.struct(
            tax.getField("C_LCL_TX_ID").alias("c_lcl_tx_id"),
            tax.getField("C_NAT_TX_ID").alias("c_nat_tx_id"))).alias("tax_info"),
        F.transform(c.getField("Account"), lambda a: F.struct(
            a.getField("_CA_ID").cast("long").alias("ca_id"),
            a.getField("_CA_TAX_ST").alias("ca_tax_st"),
            a.getField("CA_B_ID").cast("long").alias("ca_b_id"),
            a.getField("CA_NAME").alias("ca_name"))).alias("accounts"),
    )
    return raw.select(
        (F.shiftleft(F.lit(batch_id).cast("long"), 56) + F.col("_pos")).alias("action_seq"),
        F.lit(batch_id).alias("batch_id"),
        F.col("_ActionType").alias("action_type"),
        F.to_timestamp_ntz(F.col("_ActionTS"), F.lit("yyyy-MM-dd'T'HH:mm:ss")).alias("action_ts"),
        customer.alias("customer"),
    )


def land_xml_actions(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The XML action log flattened to one row per action and account."""
    return flatten_actions(scan_xml_actions(spark, path, batch_id))


# ------------------------------------------------------------------ CDC

def cdc_schema(schema: T.StructType) -> T.StructType:
    """A change feed's layout: CDC_FLAG and CDC_DSN before the table's columns."""
    return T.StructType([T.StructField("cdc_flag", T.StringType()),
                         T.StructField("cdc_dsn", T.LongType()), *schema.fields])


def scan_cdc(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """A change-data-capture feed: each row is an insert; CDC_DSN orders them."""
    return scan_delimited(spark, path, cdc_schema(schema)).withColumn(
        "batch_id", F.lit(batch_id))


# ------------------------------------------------------------------ sink

def write_batch(df: DataFrame, root: str, table: str, batch_id: int,
                snapshot: bool = False) -> str:
    """Write one batch of a warehouse table idempotently.

    Append-only tables replace their own ``BatchID`` partition; mutable
    tables (``snapshot=True``) write the whole table as the snapshot of the
    batch.  Re-running a batch rewrites the same folder.
    """
    kind = "snapshot" if snapshot else "BatchID"
    path = f"{root.rstrip('/')}/{table}/{kind}={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_batch(spark: SparkSession, root: str, table: str, batch_id: int,
               snapshot: bool = False) -> DataFrame:
    kind = "snapshot" if snapshot else "BatchID"
    return spark.read.parquet(f"{root.rstrip('/')}/{table}/{kind}={batch_id}")


def read_appended(spark: SparkSession, root: str, table: str, upto: int | None = None) -> DataFrame:
    """All batches of an append-only table (partition-pruned on BatchID)."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{table}")
    return df if upto is None else df.filter(F.col("BatchID") <= upto)
