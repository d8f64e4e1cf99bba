"""File readers on small files written by the tests (contents invented)."""

import os
import tempfile
import threading

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdw.plans.companies import build_dim_company
from sparkdw.plans.customers import versions_from_actions
from sparkdw.sources import files
from sparkdw.sources.finwire import CMP_LAYOUT, slice_records


def _write(folder, name, text, newline="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text.replace("\n", newline))
    return path


def test_delimited_only_empty_is_null(spark):
    d = tempfile.mkdtemp(prefix="feed-")
    _write(d, "StatusType.txt", "ACTV|Active\nNA|\nCMPT|Completed\n", newline="\r\n")
    df = files.scan_delimited(spark, d, "ST_ID string, ST_NAME string")
    got = sorted((r.ST_ID, r.ST_NAME) for r in df.collect())
    assert got == [("ACTV", "Active"), ("CMPT", "Completed"), ("NA", None)]


def test_audit_glob_with_stray_header_spaces(spark):
    d = tempfile.mkdtemp(prefix="feed-")
    os.makedirs(os.path.join(d, "Batch1"))
    _write(os.path.join(d, "Batch1"), "HR_audit.csv",
           "DataSet, BatchID ,Date , Attribute , Value, DValue\n"
           "DimBroker,1,2016-12-29,HR_BROKERS,42,\n")
    _write(os.path.join(d, "Batch1"), "notes.txt", "ignored\n")
    df = files.scan_csv_glob(spark, d, "*_audit.csv")
    r = df.collect()
    assert len(r) == 1 and r[0].Attribute == "HR_BROKERS" and r[0].Value == 42


def test_fixed_width_round_trip(spark):
    d = tempfile.mkdtemp(prefix="feed-")
    line = ("20120103-185103CMP" + "Acme Holdings".ljust(60) + "0000100000" + "ACTV" + "HT"
            + "AAA+" + "19651020" + "1 Main St".ljust(80))
    _write(d, "FINWIRE2012Q1", line + "\n", newline="\r\n")
    _write(d, "FINWIRE2012Q1_audit.csv", "x\n")
    lines = files.scan_fixed_width(spark, d)
    assert lines.count() == 1
    rec = slice_records(lines, CMP_LAYOUT).first()
    assert rec.CompanyName == "Acme Holdings" and rec.CIK == 100000
    assert rec.SPrating == "AAA+" and rec.City is None and rec.AddrLine1 == "1 Main St"
    codes = spark.createDataFrame([("ACTV", "Active"), ("HT", "Health")], "code string, name string")
    dim = build_dim_company(slice_records(lines, CMP_LAYOUT), codes, codes).table.first()
    assert dim.SPrating is None and dim.isLowGrade is None and dim.Status == "Active"


def test_fixed_width_lines_keep_their_order_over_many_partitions(spark):
    d = tempfile.mkdtemp(prefix="feed-")
    names = ["FINWIRE2012Q1", "FINWIRE2012Q2"]
    for name in names:
        _write(d, name, "".join(f"{name} line {i:06d}\n" for i in range(1100)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "26")
    try:
        lines = files.scan_fixed_width(spark, d)
        assert spark.read.text(d).rdd.getNumPartitions() > 2048
        got = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r.rec_id for r in got}) == 2200
    assert [r.line for r in sorted(got)] == [f"{name} line {i:06d}" for name in names for i in range(1100)]


XML = """<?xml version="1.0"?>
<TPCDI:Actions xmlns:TPCDI="http://example.invalid/tpcdi">
<TPCDI:Action ActionType="NEW" ActionTS="2010-01-01T09:00:00">
 <Customer C_ID="1" C_TAX_ID="123" C_GNDR="f" C_TIER="1" C_DOB="1980-01-01">
  <Name><C_L_NAME>Doe</C_L_NAME><C_F_NAME>Jo</C_F_NAME></Name>
  <Address><C_ADLINE1>1 Road</C_ADLINE1><C_ADLINE2>Apt 1</C_ADLINE2><C_ZIPCODE>1</C_ZIPCODE>
   <C_CITY>Oslo</C_CITY><C_STATE_PROV>X</C_STATE_PROV><C_CTRY>NO</C_CTRY></Address>
  <Account CA_ID="10" CA_TAX_ST="1"><CA_B_ID>5</CA_B_ID><CA_NAME>Main</CA_NAME></Account>
 </Customer>
</TPCDI:Action>
<TPCDI:Action ActionType="UPDCUST" ActionTS="2010-03-01T09:00:00">
 <Customer C_ID="1" C_TIER="7">
  <Address><C_ADLINE2></C_ADLINE2><C_CITY>Rome</C_CITY></Address>
 </Customer>
</TPCDI:Action>
</TPCDI:Actions>
"""


def test_xml_actions_keep_absent_and_empty_apart(spark):
    d = tempfile.mkdtemp(prefix="feed-")
    path = _write(d, "CustomerMgmt.xml", XML)
    actions = files.scan_xml_actions(spark, path, 1)
    flat = files.land_xml_actions(spark, path, 1).orderBy("action_seq").collect()
    assert flat[0].ca_id == 10 and flat[0].c_city == "Oslo"
    assert flat[1].c_adline2 == "" and flat[1].c_city == "Rome" and flat[1].c_l_name is None
    v = versions_from_actions(actions).orderBy("Seq").collect()
    assert [x.City for x in v] == ["Oslo", "Rome"]
    assert [x.AddressLine2 for x in v] == ["Apt 1", None]
    assert [x.Tier for x in v] == [1, 7] and v[1].LastName == "Doe"


def test_cdc_and_sink_round_trip(spark):
    d = tempfile.mkdtemp(prefix="feed-")
    _write(d, "CashTransaction.txt", "I|7|11|2010-02-07 09:00:00|10.00|x\n")
    schema = T.StructType([T.StructField("ct_ca_id", T.LongType()),
                           T.StructField("ct_dts", T.TimestampNTZType()),
                           T.StructField("ct_amt", T.DecimalType(15, 2)),
                           T.StructField("ct_name", T.StringType())])
    df = files.scan_cdc(spark, d, schema, 2)
    r = df.first()
    assert r.cdc_flag == "I" and r.cdc_dsn == 7 and str(r.ct_amt) == "10.00"
    out = tempfile.mkdtemp(prefix="wh-")
    files.write_batch(df, out, "cash", 2)
    files.write_batch(df, out, "cash", 2)
    assert files.read_appended(spark, out, "cash").filter(F.col("BatchID") == 2).count() == 1
