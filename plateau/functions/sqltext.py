"""Reading SQL text with column expressions: what a query names, and what it only mentions.

Comments run from `--` to the end of the line or stand in `/* */`; strings stand in single or double quotes; names may
stand in backticks and are compared in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT = r"--[^\n]*|/\*.*?(?:\*/|\z)"
STRING = r"""'[^']*'|"[^"]*\""""
PART = r"[\p{L}\p{N}_$]+"


def without_comments(query: Column) -> Column:
    """The query with its strings but without comments."""
    return F.regexp_replace(query, f"(?s)({STRING})|{COMMENT}", "$1 ")


def table_names(query: Column) -> Column:
    """All neighbouring parts of dotted names, as distinct `schema.table` texts.

    `shop.mart.orders` gives `shop.mart` and `mart.orders`, whatever the parts stand for; NULL for a NULL query.
    """
    code = F.lower(F.translate(F.regexp_replace(query, f"(?s){STRING}|{COMMENT}", " "), "`", ""))
    dotted = F.regexp_extract_all(code, F.lit(rf"{PART}(?:\s*\.\s*{PART})+"), F.lit(0))
    parts = F.transform(dotted, lambda name: F.split(F.regexp_replace(name, r"\s", ""), r"\."))
    pairs = F.transform(parts, lambda p: F.zip_with(
        F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1), lambda schema, table: F.concat_ws(".", schema, table)))
    return F.array_distinct(F.flatten(pairs))
