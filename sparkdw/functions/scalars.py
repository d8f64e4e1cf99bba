"""Scalar Column expressions used inside the loads.

All are built-in Spark expressions (no Python UDF), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _present(c: Column) -> Column:
    """NULL or empty text counts as missing."""
    return c.isNotNull() & (c != F.lit(""))


def format_phone(ctry: Column, area: Column, local: Column, ext: Column) -> Column:
    """'+C (A) L', else '(A) L', else 'L'; extension appended with no separator.

    NULL when the local number is missing.
    """
    e = F.when(_present(ext), ext).otherwise(F.lit(""))
    body = (
        F.when(_present(ctry) & _present(area) & _present(local),
               F.concat(F.lit("+"), ctry, F.lit(" ("), area, F.lit(") "), local))
        .when(_present(area) & _present(local), F.concat(F.lit("("), area, F.lit(") "), local))
        .when(_present(local), local)
    )
    return F.when(body.isNotNull(), F.concat(body, e))


def normalize_gender(c: Column) -> Column:
    """Upper-cased; F and M stay, any other non-empty value becomes U.

    NULL stays NULL and empty text stays empty (so a patch can clear it).
    """
    u = F.upper(c)
    return (F.when(c.isNull(), F.lit(None))
            .when(c == F.lit(""), F.lit(""))
            .when(u.isin("F", "M"), u)
            .otherwise(F.lit("U")))


# Marketing nameplate tags, in output order, with their tests.
NAMEPLATE_TAGS = (
    "HighValue",   # net_worth > 1000000 or income > 200000
    "Expenses",    # number_children > 3 or number_credit_cards > 5
    "Boomer",      # age > 45
    "MoneyAlert",  # income < 50000 or credit_rating < 600 or net_worth < 100000
    "Spender",     # number_cars > 3 or number_credit_cards > 7
    "Inherited",   # age < 25 and net_worth > 1000000
)


def marketing_nameplate(
    net_worth: Column, income: Column, children: Column, cards: Column,
    age: Column, rating: Column, cars: Column,
) -> Column:
    """The nameplate tags that hold, joined by '+', or '' when none does.

    A NULL or zero input never satisfies a comparison.
    """
    # zero behaves as missing; a test on a missing value is false
    nw, inc, ch, cc, ag, cr, ca = (F.nullif(x, F.lit(0)) for x in
                                   (net_worth, income, children, cards, age, rating, cars))

    def t(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    tests = (
        t(nw > 1000000) | t(inc > 200000),
        t(ch > 3) | t(cc > 5),
        t(ag > 45),
        t(inc < 50000) | t(cr < 600) | t(nw < 100000),
        t(ca > 3) | t(cc > 7),
        t(ag < 25) & t(nw > 1000000),
    )
    return F.concat_ws("+", *[F.when(cond, F.lit(tag)) for tag, cond in zip(NAMEPLATE_TAGS, tests)])


def match_key(*parts: Column) -> Column:
    """Case-insensitive identity key; NULL reads as empty text, no trimming."""
    return F.struct(*[F.upper(F.coalesce(p, F.lit(""))).alias(f"k{i}")
                      for i, p in enumerate(parts)])


# Valid S&P ratings: AAA, CC, C, D, or AA, A, BBB, BB, B, CCC with an
# optional + or - sign.
VALID_RATING = r"^(AAA|CC|C|D|(AA|A|BBB|BB|B|CCC)[+-]?)$"


def rating_is_valid(rating: Column) -> Column:
    return F.coalesce(rating.rlike(VALID_RATING), F.lit(False))


def classify_rating(rating: Column) -> tuple[Column, Column]:
    """(kept rating, isLowGrade): low grade unless it starts with A or BBB.

    An invalid or blank rating gives NULL for both.
    """
    ok = rating_is_valid(rating)
    kept = F.when(ok, rating)
    low = F.when(ok, ~(rating.startswith("A") | rating.startswith("BBB")))
    return kept, low


def parse_compact_date(c: Column) -> Column:
    """yyyyMMdd text to a date; blank or invalid gives NULL."""
    return F.try_to_date(F.trim(c), "yyyyMMdd")


def parse_compact_timestamp(c: Column) -> Column:
    """yyyyMMdd-HHmmss text to a zoneless timestamp; invalid gives NULL.

    Built from its parts, so no session time zone is involved.
    """
    t = F.trim(c)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    return F.when(t.rlike(r"^[0-9]{8}-[0-9]{6}$"), F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2),
        part(14, 2).cast("decimal(16,6)")))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, for range frames.

    Computed from calendar fields, so it does not depend on the session
    time zone.
    """
    seconds = (F.unix_date(F.to_date(ts)).cast("decimal(20,6)") * 86400
               + F.hour(ts) * 3600 + F.minute(ts) * 60
               + F.extract(F.lit("SECOND"), ts))
    return (seconds * 1000000).cast("long")


def split_timestamp(ts: Column) -> tuple[Column, Column]:
    """(date part, HH:mm:ss text)."""
    return F.to_date(ts), F.date_format(ts, "HH:mm:ss")


def previous_quarters(day: Column, n: int = 4) -> Column:
    """Array of the ``n`` preceding (year, quarter) pairs, nearest first."""
    q = F.year(day) * 4 + F.quarter(day) - 1
    return F.transform(
        F.sequence(F.lit(1), F.lit(n)),
        lambda k: F.struct(F.floor((q - k) / 4).cast("int").alias("year"),
                           ((q - k) % 4 + 1).cast("int").alias("quarter")),
    )


def round_half_up(c: Column, scale: int, precision: int) -> Column:
    """Round half up to ``scale`` places; NULL when it does not fit."""
    return F.round(c, scale).try_cast(f"decimal({precision},{scale})")


def valuation_ratios(close: Column, eps_sum: Column, dividend: Column) -> tuple[Column, Column]:
    """(P/E, yield %): close / trailing EPS and dividend * 100 / close.

    P/E is NULL without earnings or with a zero sum.
    """
    pe = round_half_up(F.try_divide(close, F.nullif(eps_sum, F.lit(0))), 2, 10)
    yld = F.round(F.try_divide(dividend * 100, close), 2)
    return pe, yld


def parse_flag(c: Column) -> Column:
    """'1' / 'true' to true, '0' / 'false' to false, anything else NULL."""
    return (F.when(c.isin("1", "true"), F.lit(True))
            .when(c.isin("0", "false"), F.lit(False)))


def all_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(r"^[0-9]+$"), F.lit(False))
