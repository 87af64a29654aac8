"""Reference implementations of the jobs with exact results, written in DuckDB SQL over the input tables.

The queries favour readability over performance, and the tests compare job output against them. A file may begin with
a `-- uses: NAME, NAME` directive to include other files as CTEs.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def load_query(name: str) -> str:
    """Load NAME.sql as a self-contained query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        first_line = sql.splitlines()[0]
        for dependency in (
            first_line.removeprefix(_USES_DIRECTIVE).split(",")
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        ):
            add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
