"""Declarative record contracts compiled to Spark expressions.

A contract is a list of field rules. Each rule has an ordered list of checks
(the first failing one is reported) and an optional typed output value. A
record is valid when no field fails; every failing field is reported, once.
Callers can add their own rules, which run before or after the built-in
coercion and may rewrite a value or reject it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import is_float_like, parse_decimal, parse_float_like
from ledgerline.functions.text import blank_to_null, utrim

MONTH_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


@dataclass
class Check:
    """A named failure condition: ``fails(value)`` is true when the check fails."""

    error_type: str
    fails: Callable[[Column], Column]


@dataclass
class FieldRule:
    """Rules of one field.

    before: rewrites of the raw text before the checks (caller hooks).
    checks: ordered failure conditions on the (rewritten) text.
    coerce: typed value from the text once it passes.
    after: checks on the coerced value (caller hooks), reported after ``checks``.
    """

    name: str
    checks: Sequence[Check]
    coerce: Callable[[Column], Column] = lambda c: c
    before: Sequence[Callable[[Column], Column]] = field(default_factory=list)
    after: Sequence[Check] = field(default_factory=list)


def upload_contract() -> list[FieldRule]:
    """The sales-entry contract: month yyyy-MM (01-12), region present, amount a number > 0,
    blank category becomes NULL. Text is trimmed of Unicode whitespace."""
    return [
        FieldRule("month", [
            Check("value_error", lambda c: c.isNull() | (utrim(c) == "")),
            Check("string_pattern_mismatch", lambda c: ~utrim(c).rlike(MONTH_TEXT)),
        ], coerce=utrim),
        FieldRule("region", [
            Check("string_type", lambda c: c.isNull()),
            Check("value_error", lambda c: utrim(c) == ""),
        ], coerce=utrim),
        FieldRule("amount", [
            Check("float_type", lambda c: c.isNull()),
            Check("float_parsing", lambda c: ~is_float_like(c) | (F.abs(parse_float_like(c)) == float("inf"))),
            Check("greater_than", lambda c: F.coalesce(~(parse_float_like(c) > 0) | F.isnan(parse_float_like(c)),
                                                       F.lit(True))),
        ], coerce=parse_float_like),
        FieldRule("category", [], coerce=blank_to_null),
    ]


def with_rule(rules: list[FieldRule], name: str, before=None, after=None) -> list[FieldRule]:
    """A copy of ``rules`` with extra caller hooks on field ``name``."""
    out = []
    for r in rules:
        if r.name == name:
            r = FieldRule(r.name, list(r.checks), r.coerce, list(r.before) + list(before or []),
                          list(r.after) + list(after or []))
        out.append(r)
    return out


def apply_contract(df: DataFrame, rules: Sequence[FieldRule], extra_col: str | None = "extra_fields",
                   extra_value_col: str | None = "extra_first") -> DataFrame:
    """Add ``_errors`` (array of field, error_type, raw_value structs) and typed ``_value_<field>`` columns."""
    errs = []
    values = {}
    for r in rules:
        raw = F.col(r.name)
        text = raw
        for hook in r.before:
            text = hook(text)
        first = None
        for chk in r.checks:
            cond = F.coalesce(chk.fails(text), F.lit(False))
            first = F.when(cond, F.lit(chk.error_type)) if first is None else first.when(cond, F.lit(chk.error_type))
        coerced = r.coerce(text)
        for chk in r.after:
            cond = F.coalesce(chk.fails(coerced), F.lit(False))
            first = F.when(cond, F.lit(chk.error_type)) if first is None else first.when(cond, F.lit(chk.error_type))
        if first is not None:
            errs.append(F.struct(F.lit(r.name).alias("field"), first.alias("error_type"), raw.alias("raw_value")))
        values[f"_value_{r.name}"] = coerced
    if extra_col is not None:
        errs.append(F.struct(F.lit("extra").alias("field"),
                             F.when(F.col(extra_col) > 0, F.lit("extra_forbidden")).alias("error_type"),
                             F.col(extra_value_col).alias("raw_value")))
    all_errs = F.filter(F.array(*errs), lambda e: e["error_type"].isNotNull())
    return df.withColumns({"_errors": all_errs, **values})


def valid_rows(checked: DataFrame, keys: Sequence[str], rules: Sequence[FieldRule]) -> DataFrame:
    return checked.where(F.size("_errors") == 0).select(
        *keys, *[F.col(f"_value_{r.name}").alias(r.name) for r in rules])


def reject_rows(checked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per failing field: keys, field, error_type, raw_value."""
    return checked.where(F.size("_errors") > 0).select(*keys, F.inline("_errors"))


def reject_documents(checked: DataFrame, keys: Sequence[str], raw_cols: Sequence[str]) -> DataFrame:
    """One row per rejected record with its raw row and the list of errors (for JSON quarantine)."""
    return checked.where(F.size("_errors") > 0).select(
        *keys, F.struct(*[F.col(c) for c in raw_cols]).alias("row"),
        F.transform("_errors", lambda e: F.struct(e["error_type"].alias("type"), F.array(e["field"]).alias("loc"),
                                                  e["raw_value"].alias("input"))).alias("errors"))


def resolve_aliases(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename headings to field names: each field of ``aliases`` (field: heading) is found under its
    heading or its own name. A field found under neither, or under both, is an error."""
    lost = [f for f, heading in aliases.items() if (f in df.columns) == (heading in df.columns)]
    if lost:
        raise ValueError(f"fields not found once, under their name or heading: {sorted(lost)}")
    return df.withColumnsRenamed({heading: f for f, heading in aliases.items() if heading in df.columns})


def promote_numeric(df: DataFrame, column: str, within: str) -> DataFrame:
    """Split text ``column`` into ``<column>_number`` and ``<column>_text``, all or nothing for each value
    of ``within``: numbers if every text there is a decimal number, else the texts as they are."""
    number = parse_decimal(F.col(column))
    whole = df.groupBy(within).agg(F.every(number.isNotNull()).alias("_numeric")).withColumnRenamed(within, "_within")
    return (df.join(whole, F.col(within).eqNullSafe(F.col("_within")))
            .withColumns({f"{column}_number": F.when(F.col("_numeric"), number),
                          f"{column}_text": F.when(~F.col("_numeric"), F.col(column))})
            .drop(column, "_numeric", "_within"))
