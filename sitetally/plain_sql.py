"""Reference queries in plain DuckDB SQL, used by the tests to validate the Spark results.

Each `sql/<name>.sql` file is one query over the ledger tables. A `-- uses: a, b` line declares
other queries that it reads as tables, and `-- uses: a as b` substitutes `a` for `b` throughout.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class PlainSql:
    """Registry of SQL queries loaded from this package and any additional directories."""

    def __init__(self, *extra_dirs: Path) -> None:
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for directory in (Path(__file__).parent, *extra_dirs)
            for path in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a single statement for the named query, with its dependencies as CTEs."""
        ctes = {
            alias: self.statement(dependency)
            for dependency, alias in self._uses(name)
            if alias
        }

        def add_cte(cte_name: str) -> None:
            for dependency, alias in self._uses(cte_name):
                if alias or dependency in ctes:
                    continue
                if any(alias for _, alias in self._uses(dependency)):
                    ctes[dependency] = self.statement(dependency)
                else:
                    add_cte(dependency)
            ctes[cte_name] = self._texts[cte_name]

        add_cte(name)
        clauses = ",\n".join(
            f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
        )
        return f"WITH {clauses}\nSELECT * FROM {name}\n"

    def _uses(self, name: str) -> list[tuple[str, str]]:
        entries = [
            entry
            for line in _USES_PATTERN.findall(self._texts[name])
            for entry in line.split(", ")
        ]
        return [entry.partition(" as ")[::2] for entry in entries]
