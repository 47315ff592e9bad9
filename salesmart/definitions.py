"""Reference SQL definitions of the library's results, in DuckDB's dialect.

Each package keeps its definitions in its ``sql`` directory. They favor clarity over scalability,
and the tests compare the Spark jobs' output against them. A definition may reference the raw
tables and other definitions by name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# Macros available in the definitions, e.g. $number(price).
_MACRO_PATTERN = re.compile(r"\$(\w+)\(([\w.]+)\)")
_MACROS = {
    "number": (
        r"CASE WHEN regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
        " AND isfinite(TRY_CAST(trim(@, ' ') AS DOUBLE)) THEN TRY_CAST(trim(@, ' ') AS DOUBLE) END"
    ),
    "time": (
        r"CASE WHEN regexp_full_match(@, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})? *')"
        " AND trim(@, ' ') NOT LIKE '0000%' THEN TRY_CAST(trim(@, ' ') AS TIMESTAMP) END"
    ),
    "exact": "CAST(CAST(@ AS VARCHAR) AS DECIMAL(38, 10))",
    "total": "round(sum(CAST(CAST(@ AS VARCHAR) AS DECIMAL(38, 10))), 2)",
}


def get_definition_sql(name: str) -> str:
    """Return the named definition as a single SQL statement over the raw tables."""
    return expand_query(_SQL_FILES[name].read_text())


def expand_query(query: str) -> str:
    """Make a query self-contained by prepending its dependencies as CTEs and expanding macros."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REF_PATTERN.findall(sql):
            if name in _SQL_FILES and name not in dependencies:
                body = _SQL_FILES[name].read_text()
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(query)
    if dependencies:
        ctes = ",\n".join(
            f"{name} AS (\n{body})" for name, body in dependencies.items()
        )
        query = f"WITH {ctes}\nSELECT * FROM (\n{query})"
    return _MACRO_PATTERN.sub(
        lambda match: _MACROS[match[1]].replace("@", match[2]), query
    )
