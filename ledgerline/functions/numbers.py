"""Numeric coercion: NaN folding and strict decimal parsing of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import utrim

# Plain decimal text with an optional exponent; no grouping commas, no
# type suffixes such as 1d or 1f (which a bare cast would accept).
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Special values that float parsing accepts, in any letter case.
SPECIAL_FLOAT_TEXT = r"^(?i)[+-]?(nan|inf|infinity)$"
# Decimal text or an infinity, as parse_float_like reads them.
NUMBER_TEXT = DECIMAL_TEXT + r"|^[+]?-?(?i:inf|infinity)\z"


def nan_to_null(c: Column) -> Column:
    """The value, with NaN turned into NULL (one notion of missing)."""
    return F.when(~F.isnan(c), c)


def is_missing_number(c: Column) -> Column:
    """True for NULL and NaN."""
    return c.isNull() | F.isnan(c)


def parse_decimal(text: Column) -> Column:
    """Double from trimmed decimal text; NULL when the text is not a decimal number."""
    t = utrim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def shortest_decimal(c: Column) -> Column:
    """A finite double as text with the fewest digits that read back as the same number.

    Plain, with a digit after the point, from 0.0001 to below 1e16, and zero; otherwise with a signed exponent of two digits or more.
    Numbers below 2.3e-308, which hold fewer digits, may get some more than they need.
    """
    written = [F.format_string(f"%.{places}e", c) for places in (14, 15, 16)]
    text = F.when(written[0].cast("double") == c, written[0]).when(written[1].cast("double") == c, written[1]).otherwise(written[2])
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.regexp_replace(F.regexp_replace(text, "^-|[.]|e.*", ""), "(?<=.)0+$", "")
    power = F.regexp_extract(text, "e(.*)", 1)
    exponent = power.cast("int")
    rest = lambda start: F.substr(digits, start)
    whole = F.concat(F.rpad(F.substr(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0")), F.lit("."),
                     F.when(F.length(digits) > exponent + 1, rest(exponent + 2)).otherwise("0"))
    fraction = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    scientific = F.concat(F.substr(digits, F.lit(1), F.lit(1)), F.when(F.length(digits) > 1, F.concat(F.lit("."), rest(F.lit(2)))).otherwise(""), F.lit("e"), power)
    return F.concat(sign, F.when(exponent.between(0, 15), whole).when(exponent.between(-4, -1), fraction).otherwise(scientific))


def parse_float_like(text: Column) -> Column:
    """Like parse_decimal, but also accepts nan / inf / infinity as float parsing does."""
    t = utrim(text)
    special = F.lower(F.regexp_replace(t, r"^\+", ""))
    return (
        F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
        .when(special == "nan", F.lit(float("nan")))
        .when(special == "-nan", F.lit(float("nan")))
        .when(special.isin("inf", "infinity"), F.lit(float("inf")))
        .when(special.isin("-inf", "-infinity"), F.lit(float("-inf")))
    )


def reads_as_number(text: Column) -> Column:
    """Whether ``parse_float_like`` gives a value other than NaN, told by the look of the text alone."""
    # Most texts have no space around them; only the others are trimmed.
    return text.rlike(DECIMAL_TEXT) | utrim(text).rlike(NUMBER_TEXT)


def is_float_like(text: Column) -> Column:
    t = utrim(text)
    return t.rlike(DECIMAL_TEXT) | t.rlike(SPECIAL_FLOAT_TEXT)
