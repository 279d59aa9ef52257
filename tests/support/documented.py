"""Read expected query schemas from the documentation."""

import re
from pathlib import Path

QUERY_DOCS_PATH = Path(__file__).parents[2] / "docs" / "queries.md"


def get_documented_schema(query_name: str) -> str:
    """Return a query's column names and types from the last cell of its row in the docs table."""
    return re.search(
        rf"^\| `{query_name}` \|.*\| (.*) \|$",
        QUERY_DOCS_PATH.read_text(),
        re.MULTILINE,
    )[1]
