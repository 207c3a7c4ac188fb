"""DuckDB reference SQL for independently validating the results of the named queries.

Each ``sql/<query>.sql`` file contains one SELECT. It may use the tables in ``sql/_shared.sql`` and
the macros below, which are called like single-argument functions.
"""

import re
import string
from importlib.resources import files

_SQL_FOLDER = files("loanstream.plans") / "sql"
_SHARED = "_shared"
_SQL_MACROS = {
    "as_number": (
        r"CASE WHEN regexp_full_match({0}, "
        r"'[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*') "
        r"THEN TRY_CAST(regexp_replace({0}, '[\x00-\x20]', '', 'g') AS DECIMAL(18, 2)) END"
    ),
    "cleaned": (
        r"""regexp_replace(translate({0}, '"%', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"""
    ),
    "ascii_upper": f"translate({{0}}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')",
    "ascii_lower": f"translate({{0}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')",
    "repaired_text": "regexp_replace(replace({0}, ', ', '|'), '[a-z],', '', 'g')",
    "tokens_of": """string_split(regexp_replace({0}, '(,")+$', ''), ',"')""",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([^()]*)\)")


def load_sql_statements() -> dict[str, str]:
    """Return the expanded statement for each query that has reference SQL, keyed by name."""
    sql_by_name = {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in _SQL_FOLDER.iterdir()
    }
    return {
        name: expand_sql(sql)
        for name, sql in sorted(sql_by_name.items())
        if name != _SHARED
    }


def expand_sql(select_sql: str) -> str:
    """Prepend the shared table definitions to a SELECT and expand all macros."""
    shared_sql = (_SQL_FOLDER / f"{_SHARED}.sql").read_text(encoding="utf-8")
    statement = f"{shared_sql}SELECT * FROM (\n{select_sql})"
    return _MACRO_CALL.sub(
        lambda match: _SQL_MACROS[match[1]].format(match[2]), statement
    )
