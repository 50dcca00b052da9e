"""Reference DuckDB SQL for each exact query, used to verify results in tests. Not optimized for scale."""

import re
from importlib.resources import files

# CTEs in `shared/` that a statement can reference by name. Each may depend on those listed before it.
SHARED_CTES = (
    "decoded_access",
    "decoded_forum",
    "access_lines",
    "forum_events",
    "line_tokens",
    "valid_puts",
    "valid_deltas",
    "visits",
    "followed_links",
)


def build_statement(name: str) -> str:
    """Build the self-contained SQL statement for a query. Expects views named after the input tables."""
    return prepend_shared_ctes(
        (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query depends on, directly or transitively."""
    ctes: list[str] = []
    for name in reversed(SHARED_CTES):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            sql = (files(__name__) / "shared" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{name} AS (\n{sql})")
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )
