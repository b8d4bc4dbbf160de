"""Column-level building blocks shared by every check.

A verdict is a pair of Columns, ``status`` and ``message``, derived from one
ordered list of cases so the two can never disagree: the first case whose
condition is true decides both, and a row no case matches is ``PASS`` with the
message ``'PASS'``. A condition that evaluates to NULL does not match, so each
operator states its own NULL policy in the conditions it builds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS = "PASS"
FAIL = "FAIL"
CHECK = "CHECK"
STATUSES = (PASS, FAIL, CHECK)


@dataclass(frozen=True)
class Verdict:
    """A status Column and the message Column that goes with it."""

    status: Column
    message: Column


Case = tuple[Column, str, "Column | str"]


def verdict(*cases: Case) -> Verdict:
    """Build a verdict from ``(condition, status, message)`` cases, first match wins.

    A message expression that yields NULL falls back to the status text, so the
    message is never NULL and equals ``'PASS'`` exactly when the status does.
    """
    if not cases:
        return Verdict(F.lit(PASS), F.lit(PASS))
    status = message = None
    for condition, state, text in cases:
        if state not in (FAIL, CHECK):
            raise ValueError(f"a case must FAIL or CHECK, not {state!r}")
        text_col = text if isinstance(text, Column) else F.lit(text)
        text_col = F.coalesce(text_col, F.lit(state))
        if status is None:
            status = F.when(condition, F.lit(state))
            message = F.when(condition, text_col)
        else:
            status = status.when(condition, F.lit(state))
            message = message.when(condition, text_col)
    return Verdict(status.otherwise(F.lit(PASS)), message.otherwise(F.lit(PASS)))


def norm(column: Column | str) -> Column:
    """Code comparison key: trailing blanks removed and upper-cased."""
    col = F.col(column) if isinstance(column, str) else column
    return F.upper(F.rtrim(col))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def missing_list(columns: Sequence[str], labels: Sequence[str] | None = None) -> Column:
    """The labels of the NULL columns, in declared order, joined by ``'; '``."""
    labels = list(labels or columns)
    return F.concat_ws("; ", *[F.when(F.col(c).isNull(), F.lit(label)) for c, label in zip(columns, labels)])


def text(column: Column | str, null_text: str = "(null)") -> Column:
    """A value as message text, with a visible placeholder for NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col.cast("string"), F.lit(null_text))


def probe_key(parts: Sequence[Column], row_hash_of: Column) -> Column:
    """Join key of the side whose rows are being judged.

    A struct of a NULL flag, a spread value and the key parts. Rows whose key
    has a NULL part cannot match anything, but with a plain key they would all
    hash to one partition; here their flag is set (so they equal no lookup
    key) and their spread value is a hash of the row, which scatters them.
    Rows without NULLs carry flag false and spread 0 and match as usual.
    """
    is_null = any_of(p.isNull() for p in parts)
    spread = F.when(is_null, F.xxhash64(row_hash_of)).otherwise(F.lit(0).cast("bigint"))
    return F.struct(is_null.alias("unmatched"), spread.alias("spread"), *[p.alias(f"k{i}") for i, p in enumerate(parts)])


def lookup_key(parts: Sequence[Column]) -> Column:
    """Join key of the looked-up side, matching ``probe_key`` of rows without NULLs."""
    return F.struct(
        F.lit(False).alias("unmatched"),
        F.lit(0).cast("bigint").alias("spread"),
        *[p.alias(f"k{i}") for i, p in enumerate(parts)],
    )
