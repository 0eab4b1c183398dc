"""Reference implementations of the queries in plain DuckDB SQL.

The files in ``sql/`` favor clarity over scalability, and the tests compare each query against the
file of the same name. A file can read other files' results as tables by listing these dependencies
on a line starting with ``-- uses:``. There, ``a as b`` substitutes ``a`` for ``b`` in later files.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Estimates and ML models are inexact, so do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _add_cte(ctes: dict[str, str], name: str, file_stem: str) -> None:
    """Add the SQL file ``file_stem`` as the CTE ``name``, after its dependencies."""
    if name in ctes:
        return
    sql = (_SQL_DIR / f"{file_stem}.sql").read_text(encoding="utf-8")
    for dependencies in _USES_PATTERN.findall(sql):
        for entry in dependencies.split(", "):
            dependency, _, alias = entry.partition(" as ")
            _add_cte(ctes, alias or dependency, dependency)
    ctes[name] = sql


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement over views named after the data directory's tables."""
    ctes: dict[str, str] = {}
    _add_cte(ctes, name, name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
