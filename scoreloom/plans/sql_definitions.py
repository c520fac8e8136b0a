"""Reference SQL queries that the tests run on DuckDB to verify the jobs' results.

Each `<name>.sql` is stored next to its job and contains one SELECT over the input tables. A
`-- uses: a, b` line declares other SQL files that it can select from by name. `$number(x)` and
the other `SQL_MACROS` expand to expressions that parse raw values.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_PATTERN = re.compile(r"\$(\w+)\(([^()]*)\)")

# In each macro, @ is a placeholder for the raw value.
SQL_MACROS = {
    "text": "nullif(nullif(@, ''), 'null')",
    "json_text": r"""CASE WHEN json_type(@) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN nullif(nullif(json_extract_string(@, '$'), ''), 'null') END""",
    "number": r"""CASE WHEN regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(@ AS DOUBLE)) THEN TRY_CAST(@ AS DOUBLE) END""",
    "day": r"""CASE WHEN regexp_full_match(@, '\d{7,8}') AND @ NOT LIKE '%0000'
        THEN CAST(try_strptime(lpad(@, 8, '0'), '%d%m%Y') AS DATE) END""",
    "month": r"""CASE WHEN regexp_full_match(@, '\d{4}-\d\d?') AND @ NOT LIKE '0000%'
        THEN TRY_CAST(@ || '-01' AS DATE) END""",
    "time": r"""CASE WHEN @ NOT LIKE '0000%'
        AND regexp_full_match(@, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
        THEN TRY_CAST(regexp_replace(@, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END""",
}


class SqlDefinitions:
    """SQL queries loaded from the .sql files in this package and any additional directories."""

    def __init__(self, *extra_dirs: Path):
        paths = [
            path
            for directory in (Path(__file__).parent, *extra_dirs)
            for path in directory.rglob("*.sql")
        ]
        self._texts = {
            path.stem: _MACRO_PATTERN.sub(
                _expand_macro, path.read_text(encoding="utf-8")
            )
            for path in paths
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained SQL statement with each dependency as a common table expression (CTE)."""
        dependencies, pending = {}, [name]
        while pending:
            current = pending.pop()
            dependencies[current] = [
                dep
                for line in _USES_PATTERN.findall(self._texts[current])
                for dep in line.split(", ")
            ]
            pending += [dep for dep in dependencies[current] if dep not in dependencies]
        ctes = [
            f"{dep} AS (\n{self._texts[dep]})"
            for dep in TopologicalSorter(dependencies).static_order()
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _expand_macro(use: re.Match) -> str:
    macro_name, argument = use.groups()
    return SQL_MACROS[macro_name].replace("@", f"({argument})")
