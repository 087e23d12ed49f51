"""Column expressions for the text rules of indicator submissions.

Everything here builds JVM-side Catalyst expressions, so the rules stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense (tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space), plus the ASCII file, group, record and unit separators 0x1c-0x1f,
# which Python's str.strip also removes.
SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cell texts that spreadsheet tools read as "no value"; an exact match becomes NULL.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# A plain decimal number: optional sign, ASCII digits with an optional point
# (digits on at least one side), optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Date shaped YYYY-MM-DD over the whole text (no calendar check).
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    A character-set trim, not a regular expression, so it stays cheap on
    every cell.
    """
    return F.trim(col, F.lit(SPACE_CHARS))


def null_if_na_token(col: Column) -> Column:
    """Turn a cell that is exactly one of the NA tokens into NULL."""
    return F.when(~col.isin(NA_TOKENS), col)


def blank(col: Column) -> Column:
    """True when a text is NULL or empty after stripping white space.

    Only the start is stripped, which stops at the first visible character.
    """
    return F.coalesce(F.ltrim(col, F.lit(SPACE_CHARS)) == F.lit(""), F.lit(True))


def plain_number(col: Column) -> Column:
    """Parse a plain decimal number after stripping white space; anything else is NULL."""
    s = strip_space(col)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def utc_text(ts: Column, pattern: str) -> Column:
    """Render a timestamp as its UTC wall-clock time, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def iso_seconds(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' in UTC."""
    return utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss")


def iso_seconds_offset(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+00:00' in UTC."""
    return F.concat(utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def decimal_text(x: Column) -> Column:
    """Print a double as a plain decimal with all its digits, at least one of them fractional.

    Whole numbers print as ``46.0``, others with their shortest digits
    (``33.75``); never in exponent form. Infinities print as ``inf``/``-inf``
    and NaN as ``nan``.
    """
    shortest = F.abs(x).cast("string")
    parts = F.split(shortest, "E")
    digits = F.rtrim(F.replace(parts[0], F.lit("."), F.lit("")), F.lit("0"))
    point = F.get(parts, F.lit(1)).cast("int") + F.lit(1)  # digits before the decimal point
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    padded = F.rpad(digits, F.greatest(point + 1, F.length(digits)), "0")
    large = F.concat(padded.substr(F.lit(1), point), F.lit("."), padded.substr(point + 1, F.length(padded)))
    plain = F.when(point.isNull(), shortest).when(point <= 0, small).otherwise(large)
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), plain))
    )


def ratio_half_up(num: Column, den: Column, digits: int = 4) -> Column:
    """``num / den`` rounded half-up; NULL when ``den`` is NULL or zero."""
    return F.when(den.isNotNull() & (den != F.lit(0.0)), F.round(num / den, digits))


def percent_text(p: Column) -> Column:
    """Progress as a percentage with one decimal (half-up) and '%', or 'N/A'.

    Multiplied and rounded as a decimal, since 0.0045 times 100 is less than
    0.45 as a double.
    """
    exact = F.round(p.cast("string").try_cast("decimal(38,12)") * F.lit(100), 1)
    text = F.coalesce(exact.cast("string"), decimal_text(F.round(p * F.lit(100.0), 1)))
    return F.when(p.isNull(), F.lit("N/A")).otherwise(F.concat(text, F.lit("%")))
