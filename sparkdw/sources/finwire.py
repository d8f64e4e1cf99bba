"""Quarterly fixed-width FINWIRE records: company, security and financial.

Lines are tagged by record type in characters 16-18.  Each layout is a
list of (field, 1-based start, width, type); the last field of SEC and FIN
runs to the end of the line.  A trailing carriage return is not part of a
line, and characters missing at the end of a short line read as blanks.
Text fields are trimmed and blank becomes NULL; numbers and dates that do
not parse become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import all_digits, parse_compact_date, parse_compact_timestamp
from .tables import read_feed

# Field layouts (name, start, width, type) of the three record types, in
# line order.
CMP_LAYOUT = (
    ("PTS", 1, 15, "pts"),
    ("RecType", 16, 3, "string"),
    ("CompanyName", 19, 60, "string"),
    ("CIK", 79, 10, "bigint"),
    ("Status", 89, 4, "string"),
    ("IndustryID", 93, 2, "string"),
    ("SPrating", 95, 4, "string"),
    ("FoundingDate", 99, 8, "date"),
    ("AddrLine1", 107, 80, "string"),
    ("AddrLine2", 187, 80, "string"),
    ("PostalCode", 267, 12, "string"),
    ("City", 279, 25, "string"),
    ("StateProvince", 304, 20, "string"),
    ("Country", 324, 24, "string"),
    ("CEOname", 348, 46, "string"),
    ("Description", 394, 150, "string"),
)

SEC_LAYOUT = (
    ("PTS", 1, 15, "pts"),
    ("RecType", 16, 3, "string"),
    ("Symbol", 19, 15, "string"),
    ("IssueType", 34, 6, "string"),
    ("Status", 40, 4, "string"),
    ("Name", 44, 70, "string"),
    ("ExID", 114, 6, "string"),
    ("ShOut", 120, 13, "bigint"),
    ("FirstTradeDate", 133, 8, "date"),
    ("FirstTradeExchg", 141, 8, "date"),
    ("Dividend", 149, 12, "decimal(10,2)"),
    ("CoNameOrCIK", 161, 60, "string"),
)

FIN_LAYOUT = (
    ("PTS", 1, 15, "pts"),
    ("RecType", 16, 3, "string"),
    ("Year", 19, 4, "int"),
    ("Quarter", 23, 1, "int"),
    ("QtrStartDate", 24, 8, "date"),
    ("PostingDate", 32, 8, "date"),
    ("Revenue", 40, 17, "decimal(15,2)"),
    ("Earnings", 57, 17, "decimal(15,2)"),
    ("EPS", 74, 12, "decimal(10,2)"),
    ("DilutedEPS", 86, 12, "decimal(10,2)"),
    ("Margin", 98, 12, "decimal(10,2)"),
    ("Inventory", 110, 17, "decimal(15,2)"),
    ("Assets", 127, 17, "decimal(15,2)"),
    ("Liabilities", 144, 17, "decimal(15,2)"),
    ("ShOut", 161, 13, "bigint"),
    ("DilutedShOut", 174, 13, "bigint"),
    ("CoNameOrCIK", 187, 60, "string"),
)

LAYOUTS = {"CMP": CMP_LAYOUT, "SEC": SEC_LAYOUT, "FIN": FIN_LAYOUT}


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def record_type(line: Column) -> Column:
    return F.substring(line, 16, 3)


def _field(line: Column, start: int, width: int, typ: str) -> Column:
    raw = F.nullif(F.trim(F.substring(line, start, width)), F.lit(""))
    if typ == "string":
        return raw
    if typ == "pts":
        return parse_compact_timestamp(raw)
    if typ == "date":
        return parse_compact_date(raw)
    return raw.try_cast(typ)


def slice_records(lines: DataFrame, layout, keep=("rec_id", "src_file")) -> DataFrame:
    """Cut one record type's fields out of already-selected lines."""
    line = clean_line(F.col("line"))
    fields = [_field(line, s, w, t).alias(n) for n, s, w, t in layout if n != "RecType"]
    return lines.select(*keep, *fields)


def split_record_types(lines: DataFrame) -> dict[str, DataFrame]:
    """Route lines to their layouts by record type.

    The caller should persist or land ``lines`` when all three projections
    are used, so the feed is scanned once.
    """
    tagged = lines.withColumn("_rt", record_type(clean_line(F.col("line"))))
    return {rt: slice_records(tagged.filter(F.col("_rt") == rt), layout)
            for rt, layout in LAYOUTS.items()}


def finwire_records(spark: SparkSession, feed_dir: str, rec_type: str) -> DataFrame:
    """Typed records of one type from the FINWIRE feed table."""
    lines = read_feed(spark, feed_dir, "finwire")
    lines = lines.filter(record_type(clean_line(F.col("line"))) == rec_type)
    out = slice_records(lines, LAYOUTS[rec_type])
    if rec_type in ("SEC", "FIN"):
        out = out.withColumn("CompanyIsCIK", all_digits(F.col("CoNameOrCIK")))
    return out


def parse_finwire_cmp(spark: SparkSession, feed_dir: str) -> DataFrame:
    """CMP company records as typed columns."""
    return finwire_records(spark, feed_dir, "CMP")


def parse_finwire_sec(spark: SparkSession, feed_dir: str) -> DataFrame:
    """SEC security records as typed columns, with the id-or-name flag."""
    return finwire_records(spark, feed_dir, "SEC")


def parse_finwire_fin(spark: SparkSession, feed_dir: str) -> DataFrame:
    """FIN quarterly financial records as typed columns, with the id-or-name flag."""
    return finwire_records(spark, feed_dir, "FIN")


def _duck_field(start: int, width: int, typ: str) -> str:
    raw = f"NULLIF(trim(substring(regexp_replace(line, '\\r$', ''), {start}, {width})), '')"
    if typ == "string":
        return raw
    if typ == "pts":
        return f"try_strptime({raw}, '%Y%m%d-%H%M%S')"
    if typ == "date":
        return f"CAST(try_strptime({raw}, '%Y%m%d') AS DATE)"
    return f"TRY_CAST({raw} AS {typ.upper()})"


def _duck_parse(rec_type: str) -> str:
    cols = ",\n  ".join(f"{_duck_field(s, w, t)} AS {n}"
                        for n, s, w, t in LAYOUTS[rec_type] if n != "RecType")
    flag = (",\n  COALESCE(regexp_matches(trim(substring(regexp_replace(line, '\\r$', ''), "
            f"{LAYOUTS[rec_type][-1][1]}, 60)), '^[0-9]+$'), false) AS CompanyIsCIK"
            if rec_type != "CMP" else "")
    return (f"SELECT rec_id, src_file,\n  {cols}{flag}\nFROM finwire\n"
            f"WHERE substring(regexp_replace(line, '\\r$', ''), 16, 3) = '{rec_type}'")


# Reference SQL for the three parsers (DuckDB), derived from the same layouts.
PARSE_FINWIRE_CMP_SQL = _duck_parse("CMP")
PARSE_FINWIRE_SEC_SQL = _duck_parse("SEC")
PARSE_FINWIRE_FIN_SQL = _duck_parse("FIN")
