"""Small column helpers for ids, flags, codes, text and amounts.

They mirror how the warehouse loads clean feed values: ids that are NULL, ``''`` or ``0`` mean
"missing", flags must never be NULL, code columns decode to labels, and amounts become fixed
decimals.  All are Spark built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for NUMERIC amounts.
NUMERIC = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_numeric_id(c: Column | str) -> Column:
    """True when a numeric id is present: neither NULL nor 0.  Never NULL."""
    c = _col(c)
    return F.coalesce(c != 0, F.lit(False))


def valid_text_id(c: Column | str, trim: bool = False) -> Column:
    """True when the id's text form is neither NULL, ``''`` nor ``'0'``.  Never NULL."""
    text = _col(c).cast("string")
    if trim:
        text = F.trim(text)
    return ~F.coalesce(text, F.lit("")).isin("", "0")


def null_if_invalid_id(c: Column | str, value: Column | str | None = None) -> Column:
    """``value`` (the id's own text by default), NULL when the id's text is NULL, ``''`` or ``'0'``."""
    out = _col(c).cast("string") if value is None else _col(value)
    return F.when(valid_text_id(c), out)


def digits_to_long(c: Column | str) -> Column:
    """Text of digits as an integer, leading zeros ignored; NULL unless all digits or on overflow."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("long"))


def is_all_digits(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike("^[0-9]+$"), F.lit(False))


def derive_flag(cond: Column, then: Any = True, otherwise: Any = False) -> Column:
    """A flag that is never NULL: ``then`` where ``cond`` is true, ``otherwise`` else."""
    return F.when(cond, F.lit(then)).otherwise(F.lit(otherwise))


def decode_codes(c: Column | str, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Searched CASE from code to label; NULL and unknown codes take ``default``."""
    c = _col(c)
    out = None
    for code, label in mapping.items():
        out = (F.when if out is None else out.when)(c == F.lit(code), F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def normalize_text(c: Column | str) -> Column:
    """Upper case without surrounding white space (tab and no-break space included)."""
    return F.upper(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def first_non_null(*cols: Column | str) -> Column:
    return F.coalesce(*[_col(c) for c in cols])


def default_if_null(c: Column | str, value: Any) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b``, NULL when ``b`` is 0 or NULL."""
    return F.try_divide(_col(a), _col(b))


def to_numeric(c: Column | str) -> Column:
    """An amount as ``decimal(38,9)``, rounded half up to 9 places; NULL kept.

    A value NUMERIC cannot hold (NaN, infinity, beyond 29 integer digits) becomes NULL
    rather than failing the load.
    """
    return _col(c).try_cast(NUMERIC)


def round9(c: Column | str) -> Column:
    """A double amount rounded to 9 places through the NUMERIC type, kept as double."""
    return to_numeric(c).cast("double")


def natural_key(prefix: str, c: Column | str, null_gives_prefix: bool = True) -> Column:
    """``prefix`` plus the value as text.

    A NULL value gives the bare prefix when ``null_gives_prefix``; otherwise NULL.
    """
    text = _col(c).cast("string")
    if null_gives_prefix:
        text = F.coalesce(text, F.lit(""))
    return F.concat(F.lit(prefix), text)


def in_list(c: Column | str, values: Sequence[Any]) -> Column:
    return _col(c).isin(list(values))


def load_timestamp(run_ts: Any = None) -> Column:
    """The run's load time: ``run_ts`` if given, else the query's current timestamp (one value)."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")
