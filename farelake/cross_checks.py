"""DuckDB reference queries that the tests use to verify job output.

The queries live in `sql` folders next to the jobs and are written for clarity rather than scale. A `{name}`
placeholder is expanded to the named query as a subquery. The jobs themselves never run these queries.
"""

import re
from pathlib import Path


def build_statements() -> dict[str, str]:
    """Return the expanded SQL queries by name. They expect the ten tables to be registered under their own names."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }

    def expand_template(name: str) -> str:
        return re.sub(
            r"\{([a-z_]+)\}",
            lambda match: f"(\n{expand_template(match[1])})",
            templates[name],
        )

    return {name: expand_template(name) for name in templates}
