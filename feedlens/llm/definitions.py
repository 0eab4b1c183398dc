"""DuckDB SQL reference implementations of the exact corpus queries, used by the tests."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

COMMON_LINE_REMOVAL_SQL = (_SQL_DIR / "common_line_removal.sql").read_text(
    encoding="utf-8"
)
REPEATED_PASSAGE_REMOVAL_SQL = (_SQL_DIR / "repeated_passage_removal.sql").read_text(
    encoding="utf-8"
)
