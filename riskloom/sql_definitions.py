"""Reference DuckDB SQL that defines the expected output of each deterministic job.

The queries are in the ``sql`` directories next to the jobs and refer to input tables by name. They
favour clarity over performance, and the tests compare job output against them.
A ``${name}`` placeholder expands to the contents of ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


@cache
def sql_definition(name: str) -> str:
    """Return the SQL for the job or fragment ``name``, with placeholders expanded recursively."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {fragment: sql_definition(fragment) for fragment in template.get_identifiers()}
    )
