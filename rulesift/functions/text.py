"""String casting and normalization helpers.

All operators compare values as strings and treat null as the empty string. The ``*_sql``
helpers return SQL fragments because building a 100-column projection with one ``selectExpr``
is about ten times faster than building it from ``Column`` objects.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters and the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(name: str) -> str:
    """Return SQL that casts the column to string and replaces null with an empty string."""
    return f"coalesce(cast({quoted(name)} AS string), '')"


def strip_sql(expression: str) -> str:
    """Return SQL that trims leading and trailing whitespace from ``expression``."""
    return f"btrim({expression}, '{WHITESPACE}')"


def tidy_sql(expression: str) -> str:
    """Return SQL that trims ``expression``, collapses its whitespace and uppercases a-z."""
    collapsed = f"trim(regexp_replace({expression}, '[{WHITESPACE}]+', ' '))"
    normalized = f"translate({collapsed}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    needs_normalization = f"{expression} != '' AND {expression} RLIKE '[^!-`]'"
    return f"if({needs_normalization}, {normalized}, {expression})"


def text(name: str) -> Column:
    """Cast the column to string and replace null with an empty string."""
    return F.expr(text_sql(name))


def strip(value: Column) -> Column:
    """Trim leading and trailing whitespace. Spark's ``trim`` would only remove plain spaces."""
    return F.btrim(value, F.lit(WHITESPACE))


def names_array(names: Iterable[str]) -> Column:
    """Build a constant string array from one JSON literal, avoiding a call per element."""
    return F.from_json(F.lit(json.dumps(list(names))), "array<string>")
