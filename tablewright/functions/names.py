"""Helpers for quoting and sanitizing column names and SQL literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

# In a flattened column name, dots become underscores and these characters are dropped.
DROPPED_CHARACTERS = "@% -"

_NAME_TRANSLATION = str.maketrans(".", "_", DROPPED_CHARACTERS)


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return col(quote_identifier(name))


def sanitize_column_name(name: str) -> str:
    """Convert a field path to a flat column name: ``course.credit-points`` becomes ``course_creditpoints``."""
    return name.translate(_NAME_TRANSLATION)


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return the first of ``name``, ``name_2``, ``name_3``, ... not in ``existing_names``, ignoring case."""
    used_names = {existing.lower() for existing in existing_names}
    candidate, suffix = name, 1
    while candidate.lower() in used_names:
        suffix += 1
        candidate = f"{name}_{suffix}"
    return candidate
