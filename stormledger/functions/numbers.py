"""Strict parsing of measure text into numbers.

Spark's own cast accepts forms such as ``1d``, ``2f`` or ``0x1p3``; forecast
text must only accept plain decimals with an optional exponent (and
infinities), so the syntax is checked by a regular expression first and only
the checked core is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space ignored around a number.
WHITE_SPACE = " \t\n\r\f\u000b"
# The only characters a plain decimal with exponent may contain.  Text made
# only of these either parses as such a decimal or fails the cast; forms the
# JVM would also accept ('1d', '2f', '0x1p3', 'NaN') contain other letters.
DECIMAL_CHARS = "0123456789+-.eE"
# Infinity spellings, lower-cased, with and without sign.
POSITIVE_INFINITY = ["inf", "+inf", "infinity", "+infinity"]
NEGATIVE_INFINITY = ["-inf", "-infinity"]
# An integer numeral, optionally signed.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decimal_value(text) -> Column:
    """The value of a plain decimal (optional sign and exponent), else null."""
    core = F.btrim(_col(text), F.lit(WHITE_SPACE))
    plain = (core != "") & (F.translate(core, DECIMAL_CHARS, "") == "")
    return F.when(plain, core.try_cast("double"))


def _infinity_value(text) -> Column:
    core = F.lower(F.btrim(_col(text), F.lit(WHITE_SPACE)))
    return F.when(core.isin(POSITIVE_INFINITY), F.lit(float("inf"))).when(
        core.isin(NEGATIVE_INFINITY), F.lit(float("-inf"))
    )


def is_number_text(text) -> Column:
    """True when the text is a decimal number or an infinity; null for null."""
    t = _col(text)
    return F.when(t.isNotNull(), F.coalesce(_decimal_value(t), _infinity_value(t)).isNotNull())


def parse_number(text) -> Column:
    """Text to double: decimals and infinities parse, anything else is null.

    ``NaN`` is not a number here and so becomes null like other junk.
    """
    return F.coalesce(_decimal_value(text), _infinity_value(text))


def parse_measure(text) -> Column:
    """A Silver measure: the parsed number, or 0 when missing or junk."""
    return F.coalesce(parse_number(text), F.lit(0.0))


def parse_integer(text) -> Column:
    """An integer numeral as int; null for anything else or out of range."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), F.regexp_extract(t, INTEGER_PATTERN, 1).try_cast("int"))


def finite(x) -> Column:
    """Null for NaN, the value otherwise (as double)."""
    return F.nanvl(_col(x).cast("double"), F.lit(None).cast("double"))


def ntz_as_utc_instant(ts) -> Column:
    """A wall-clock timestamp (without zone) as the instant it names in UTC.

    Exact and independent of the session time zone: built from the date and
    the clock fields rather than by a zone-dependent cast.
    """
    t = _col(ts)
    micros = (
        F.unix_date(F.to_date(t)).cast("long") * 86_400_000_000
        + F.hour(t).cast("long") * 3_600_000_000
        + F.minute(t).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    )
    return F.timestamp_micros(micros)
