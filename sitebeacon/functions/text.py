"""Text clean-up and code lookups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(column: str, mapping: Mapping[str, str]) -> Column:
    """Map the codes in `column` to their values in `mapping`. Unmapped codes become null."""
    cases = " ".join(
        f"WHEN {sql_literal(code)} THEN {sql_literal(value)}"
        for code, value in mapping.items()
    )
    return F.expr(f"CASE `{column}` {cases} END")


def sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_site_name(name: Column | str) -> Column:
    """Strip the leading '!', '/' and spaces that users add to make a facility name sort first."""
    return F.ltrim(name, F.lit("!/ "))


def format_last_first(first_name: Column | str, last_name: Column | str) -> Column:
    """Format a name as 'Last, First', or 'Last' if the first name is null. Returns null if the last name is null."""
    return F.coalesce(F.concat(last_name, F.lit(", "), first_name), last_name)


def format_full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Format a name as 'First Last'. Returns null if either part is null."""
    return F.concat(first_name, F.lit(" "), last_name)
