"""Reference DuckDB SQL defining each query's expected result, over views named after the data directory's tables.

Statements omit columns with no fixed expected value, such as generated IDs, estimates and predictions.
Timestamps are timezone-naive UTC. ``{{name}}`` is a placeholder for the subquery in ``shared/name.sql``.
"""

import re
from pathlib import Path

FOLDER = Path(__file__).parent


def load_sql(name: str, sql_dir: Path = FOLDER) -> str:
    """Load the statement in ``<name>.sql`` and expand its shared subquery placeholders."""
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(match[1], FOLDER / 'shared')})",
        template,
    )
