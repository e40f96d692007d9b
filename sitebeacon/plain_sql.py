"""Load the reference SQL statements stored alongside the jobs.

Each `.sql` file defines one result in DuckDB's dialect, written for clarity rather than scale. The tests compare
every job against its statement. An optional first line, `-- uses: a, b`, declares the statements it depends on.
The statements are only available in a source checkout and are not installed with the package.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those only used as dependencies."""
    return sorted(_files())


def load_statement(name: str) -> str:
    """Return statement `name` as a self-contained query over the source tables, with dependencies inlined as CTEs."""
    sql = _files()[name].read_text(encoding="utf-8")
    if not sql.startswith(_USES_PREFIX):
        return sql
    header, body = sql.split("\n", 1)
    dependencies = [
        dependency.strip()
        for dependency in header.removeprefix(_USES_PREFIX).split(",")
    ]
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_statement(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
