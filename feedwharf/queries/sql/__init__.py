"""What the queries return, stated plainly as DuckDB SQL over the input tables. The tests compare the two.

``<query>.sql`` may use the relations in ``shared/`` by their file names, and the readings below on a column name.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent

# How text is read as each type; # stands for the column.
CAST_MACROS = {
    "as_date": "CASE WHEN regexp_full_match(#, '[0-9]{8}') AND # >= '0001' THEN try_strptime(#, '%Y%m%d')::DATE END",
    "as_bigint": "CASE WHEN regexp_full_match(#, ' *[+-]?[0-9]+ *') THEN try_cast(# AS BIGINT) END",
    "as_decimal": (
        r"CASE WHEN regexp_full_match(#, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') "
        "THEN try_cast(try_cast(# AS DECIMAL(38, 5)) AS DECIMAL(18, 5)) END"
    ),
    "as_boolean": (
        "CASE WHEN lower(trim(#, ' ')) IN ('-1', '1', 'true', 't', 'yes', 'y') THEN true "
        "WHEN lower(trim(#, ' ')) IN ('0', 'false', 'f', 'no', 'n') THEN false END"
    ),
    "as_timestamp": (
        r"CASE WHEN regexp_full_match(#, ' *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4} \d\d?:\d\d) *') "
        "THEN try_strptime(trim(#, ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M']) END"
    ),
}


def load_statements() -> dict[str, str]:
    """One self-contained statement for each query that has SQL, by query name."""
    return {
        path.stem: expand_sql(path.read_text())
        for path in sorted(SQL_DIR.glob("*.sql"))
    }


def expand_sql(body: str) -> str:
    """A statement with the shared relations and readings that it uses spelled out."""
    shared = {path.stem: path.read_text() for path in SQL_DIR.glob("shared/*.sql")}
    relations = ",\n".join(
        f"{name} AS (\n{shared[name]})"
        for name in dict.fromkeys(_resolve_dependencies(body, shared))
    )
    statement = f"WITH {relations}\nSELECT * FROM (\n{body})" if relations else body
    call = rf"\b({'|'.join(CAST_MACROS)})\(([\w.]+)\)"
    return re.sub(
        call, lambda found: CAST_MACROS[found[1]].replace("#", found[2]), statement
    )


def _resolve_dependencies(body: str, shared: dict[str, str]) -> list[str]:
    """The shared relations that ``body`` reads, each after those that it reads itself."""
    names = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", body) if name in shared
    ]
    return [
        needed
        for name in names
        for needed in (*_resolve_dependencies(shared[name], shared), name)
    ]
