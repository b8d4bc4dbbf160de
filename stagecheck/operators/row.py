"""Row checks: each judges one row from its own columns and returns a Verdict.

They are plain Column expressions, so any number of them over the same table
can be evaluated in one projection of one scan (see ``plans.suite``). Column
arguments are names in the checked DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagecheck.functions.verdict import (
    CHECK,
    FAIL,
    Verdict,
    any_of,
    missing_list,
    norm,
    verdict,
)


def required(column: str, label: str | None = None) -> Verdict:
    """FAIL when the column is NULL. Empty text and zero count as present."""
    return verdict((F.col(column).isNull(), FAIL, f"{label or column} is missing"))


def complete(columns: Sequence[str]) -> Verdict:
    """FAIL when any column is NULL; the message names every NULL one in order."""
    nulls = any_of(F.col(c).isNull() for c in columns)
    return verdict((nulls, FAIL, F.concat(F.lit("missing: "), missing_list(columns))))


def tiered_complete(
    required_columns: Sequence[str],
    advisory_columns: Sequence[str],
    review_note: str = "refer to the source data",
) -> Verdict:
    """FAIL when a required column is NULL, else CHECK when an advisory one is.

    Both messages name every NULL column of both tiers in declared order; the
    CHECK message also asks a person to look at the source data.
    """
    listed = missing_list([*required_columns, *advisory_columns])
    return verdict(
        (any_of(F.col(c).isNull() for c in required_columns), FAIL, F.concat(F.lit("missing: "), listed)),
        (
            any_of(F.col(c).isNull() for c in advisory_columns),
            CHECK,
            F.concat(F.lit(f"{review_note}; missing: "), listed),
        ),
    )


def populated_iff(
    column: str,
    condition: Column,
    *,
    unknown: str,
    missing: str,
    unexpected: str,
) -> Verdict:
    """The column must be set exactly when the condition holds.

    An unknown (NULL) condition FAILs with its own message, then each direction
    has its own message.
    """
    value = F.col(column)
    return verdict(
        (condition.isNull(), FAIL, unknown),
        (condition & value.isNull(), FAIL, missing),
        (~condition & value.isNotNull(), FAIL, unexpected),
    )


def required_unless(column: str, exempt: Column, label: str | None = None) -> Verdict:
    """FAIL when the column is NULL and the row is not exempt.

    An exemption that evaluates to NULL is unknown, and an unknown does not fail.
    """
    return verdict((F.col(column).isNull() & ~exempt, FAIL, f"{label or column} is missing"))


def ordered(pairs: Sequence[tuple[str, str]]) -> Verdict:
    """Each ``(part, whole)`` needs ``part <= whole``, NULL counted as 0.

    Only the first violated pair, in the given order, is reported.
    """
    cases = [
        (F.coalesce(F.col(part), F.lit(0)) > F.coalesce(F.col(whole), F.lit(0)), FAIL, f"{part} exceeds {whole}")
        for part, whole in pairs
    ]
    return verdict(*cases)


def row_total(columns: Sequence[str]) -> Column:
    """Exact row-wise sum of decimal columns with NULL as 0."""
    terms = [F.coalesce(F.col(c), F.lit(0)) for c in columns]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def sum_at_most(columns: Sequence[str], limit: Decimal | int | str) -> Verdict:
    """FAIL when the exact row-wise sum, NULL as 0, exceeds the limit."""
    bound = Decimal(str(limit))
    total = row_total(columns)
    message = F.concat(F.lit("total "), total.cast("string"), F.lit(f" exceeds {bound}"))
    return verdict((total > F.lit(bound), FAIL, message))


def digits(column: str, n: int, label: str | None = None) -> Verdict:
    """FAIL unless the value, trailing spaces removed, is exactly ``n`` ASCII digits.

    NULL passes. ``\\A`` and ``\\z`` anchor the whole string, so a trailing
    newline fails where ``$`` would let it through.
    """
    pattern = rf"\A[0-9]{{{n}}}\z"
    return verdict((~F.rtrim(F.col(column)).rlike(pattern), FAIL, f"{label or column} is not {n} digits"))


def one_of(value: Column, allowed: Iterable[str], message: Column | str) -> Verdict:
    """FAIL unless the value is in the allowed set; NULL FAILs."""
    values = sorted(set(allowed))
    return verdict((~F.coalesce(value.isin(values), F.lit(False)), FAIL, message))


TUPLE_SEPARATOR = "\u001f"


def tuple_key(parts: Sequence[Column]) -> Column:
    """One string key for a tuple of codes, for set membership tests."""
    return F.concat_ws(TUPLE_SEPARATOR, *parts)


def allowed_tuple(parts: Sequence[Column], allowed: Iterable[Sequence[str]], message: Column | str) -> Verdict:
    """FAIL unless the tuple of parts is one of the allowed tuples; any NULL part FAILs.

    The allowed set is a literal parameter, so the test is a hash-set lookup in
    the projection rather than a join.
    """
    keys = sorted({TUPLE_SEPARATOR.join(t) for t in allowed})
    has_null = any_of(p.isNull() for p in parts)
    return verdict((has_null | ~tuple_key(parts).isin(keys), FAIL, message))


def forbidden(cases: Sequence[tuple[Column, Column | str]]) -> Verdict:
    """FAIL on the first predicate that holds, with that predicate's message."""
    return verdict(*[(condition, FAIL, message) for condition, message in cases])


def code(column: str) -> Column:
    """The normalized code of a column, for comparisons against code lists."""
    return norm(F.col(column))
