"""Reference SQL statements, in DuckDB's dialect, that define the expected query results.

They are stored in each package's ``sql`` folder, and the tests validate the Spark code against them. Each file
contains one ``SELECT`` and may declare dependencies on other files in a ``-- uses:`` line.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str, extra_roots: Sequence[Path] = ()) -> str:
    """Build the named statement, prepending its transitive dependencies as common table expressions."""
    paths = {
        path.stem: path
        for root in (_PACKAGE_DIR, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
