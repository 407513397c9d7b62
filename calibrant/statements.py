"""Reference SQL for validating query results with DuckDB.

Each ``NAME.sql`` file is stored next to its query's implementation. A ``-- uses: a, b`` directive
declares the other statements that it depends on.
"""

import re
from pathlib import Path

PACKAGE = Path(__file__).parent
USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _files(extra_dirs: tuple[Path, ...]) -> dict[str, Path]:
    return {
        file.stem: file
        for directory in (PACKAGE, *extra_dirs)
        for file in directory.rglob("*.sql")
    }


def list_statement_names(*extra_dirs: Path) -> set[str]:
    return set(_files(extra_dirs))


def statement(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained statement over the source tables, also searching ``extra_dirs`` for SQL files."""
    sql_files = _files(extra_dirs)
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in cte_bodies:
            body = sql_files[cte_name].read_text(encoding="utf-8")
            for directive in USES_DIRECTIVE_PATTERN.findall(body):
                for dependency in directive.split(","):
                    add_cte(dependency.strip())
            cte_bodies[cte_name] = body

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
