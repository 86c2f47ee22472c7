"""DuckDB reference queries used to test job output.

Each query lives in the ``sql`` directory of its job's package and is written for clarity, not for scale. It
may use the typed views in ``sources/sql/typed_views.sql`` and the macros in
``sources/sql/macros``, which are invoked as ``@name(column)``.
"""

import re
from importlib.resources import files

_SHARED = files("playledger.sources") / "sql"
_MACRO_CALL = re.compile(r"@(\w+)\(([^()]+)\)")


def load_statement(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` as a complete statement over views named after the source tables."""
    views = (_SHARED / "typed_views.sql").read_text(encoding="utf-8")
    query = (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _expand_macros(f"{views}SELECT * FROM (\n{query})")


def _expand_macros(sql: str) -> str:
    def expand_call(match: re.Match) -> str:
        macro = (_SHARED / "macros" / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"({_expand_macros(macro.replace('$value', match[2]))})"

    return _MACRO_CALL.sub(expand_call, sql)
