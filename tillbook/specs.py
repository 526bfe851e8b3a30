"""Reference SQL queries for verifying job output on a single machine.

Each package keeps its queries in its `sql` directory. They use the DuckDB dialect, refer to source
tables by name, and favor clarity over speed. A `-- uses: a, b` directive includes other queries as
CTEs under those names.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_spec_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files in the library and any extra directories, keyed by query name."""
    sql_dirs = [*sorted(_PACKAGE_DIR.glob("*/sql")), *extra_dirs]
    return {
        path.stem: path
        for sql_dir in sql_dirs
        for path in sorted(sql_dir.glob("*.sql"))
    }


def load_spec_sql(name: str, *extra_dirs: Path) -> str:
    """Return the SQL for the named query, with its transitive dependencies as CTEs."""
    paths = find_spec_files(*extra_dirs)
    queries: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = paths[query_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        queries.setdefault(query_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
