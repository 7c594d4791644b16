"""Small column expressions for names, emails, phones and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_word(c: Column, word: str) -> Column:
    """True when `word` appears as a whole word, in any case."""
    return F.coalesce(c.rlike(rf"(?i)\b{word}\b"), F.lit(False))


def email_key(c: Column) -> Column:
    """An email as a join key: trimmed and lower-cased."""
    return F.lower(F.trim(c))


def after_first(c: Column, sep: str) -> Column:
    """Text after the first `sep`; NULL when `sep` does not occur."""
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.expr(f"substr({_sql(c)}, instr({_sql(c)}, '{sep}') + {len(sep)})"))


def _sql(c: Column) -> str:
    return c._jc.toString()


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def is_digits(c: Column) -> Column:
    """True for a non-empty value made only of digits."""
    return F.coalesce(c.rlike(r"^[0-9]+$"), F.lit(False))


def digit_id(c: Column) -> Column:
    """A text id made only of digits, as a long; anything else NULL."""
    return F.when(is_digits(c), c.try_cast("bigint"))


def e164_us(phone: Column) -> Column:
    """`+1` and ten digits from a phone in any format; NULL otherwise.

    Non-digits are removed and a leading 1 on eleven digits is dropped.
    """
    d = digits_only(phone)
    d = F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)
    return F.when(F.length(d) == 10, F.concat(F.lit("+1"), d))
