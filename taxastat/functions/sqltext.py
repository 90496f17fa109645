"""Column expressions written as SQL text.

A long expression built call by call from the DataFrame API costs one client
round trip per call; written as SQL text it is parsed once.
"""

from __future__ import annotations


def quoted_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value) -> str:
    """A string, integer or float as a SQL literal."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value)
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
