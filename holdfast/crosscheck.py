"""DuckDB reference queries that define each job's expected output independently of the Spark code.

Each query is named after its job and stored in the ``sql`` directory next to it. Files prefixed
with an underscore contain common table expressions, which a query includes as ``${name}``.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("holdfast.plans", "holdfast.streaming")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_crosscheck_sql() -> dict[str, str]:
    """Return the reference queries by job name, with includes expanded.

    The queries read from views named after the tables.
    """
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for package in _PACKAGES
        for file in resources.files(package).joinpath("sql").iterdir()
        if file.name.endswith(".sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: expand_includes(f"_{match[1]}"), templates[name]
        )

    return {
        name: expand_includes(name)
        for name in sorted(templates)
        if not name.startswith("_")
    }
