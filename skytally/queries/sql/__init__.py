"""Independent DuckDB SQL reference implementations of the exact queries over the input tables.

Each statement is stored in `<query>.sql`. A `{{name}}` placeholder expands to the common table
expressions (CTEs) in `shared/<name>.sql`. The tests compare each query with its reference SQL.
"""

import re
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load the reference SQL statements with shared CTEs expanded, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): expand_shared_ctes(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(files(__name__).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }


def expand_shared_ctes(statement: str) -> str:
    """Replace each `{{name}}` placeholder in `statement` with its shared CTEs."""

    def load_shared_ctes(match: re.Match) -> str:
        return (
            (files(__name__) / "shared" / f"{match[1]}.sql")
            .read_text(encoding="utf-8")
            .strip()
        )

    return re.sub(r"\{\{(\w+)\}\}", load_shared_ctes, statement)
