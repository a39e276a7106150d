"""Password policy verdicts, computed without exposing the password."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 8
# The twenty accepted symbols: ! @ # $ % ^ & * ( ) , . ? " : { } | < >
SYMBOLS = '!@#$%^&*(),.?":{}|<>'
_SYMBOL_CLASS = "[" + "".join("\\" + ch for ch in SYMBOLS) + "]"

VERDICTS = ("missing", "too_short", "no_lower", "no_upper", "no_digit", "no_symbol", "ok")


def password_verdict(pw: Column) -> Column:
    """First failing rule, in policy order; 'ok' when all pass. Length counts code points."""
    return (
        F.when(pw.isNull(), F.lit("missing"))
        .when(F.char_length(pw) < MIN_LENGTH, F.lit("too_short"))
        .when(~pw.rlike("[a-z]"), F.lit("no_lower"))
        .when(~pw.rlike("[A-Z]"), F.lit("no_upper"))
        .when(~pw.rlike("[0-9]"), F.lit("no_digit"))
        .when(~pw.rlike(_SYMBOL_CLASS), F.lit("no_symbol"))
        .otherwise(F.lit("ok"))
    )
