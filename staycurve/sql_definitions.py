"""Reference SQL, in DuckDB's dialect, that defines the output of the deterministic jobs.

The statements live in the ``sql`` folders next to the jobs and favour clarity over speed. The tests
compare each job with its statement. A first line ``-- uses: a, b`` declares its dependencies.
"""

from importlib import resources

_PACKAGES = ("staycurve.plans", "staycurve.streaming")
_USES_DIRECTIVE = "-- uses:"


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions, covering jobs and their shared steps."""
    return sorted(_load_statements())


def definition(name: str) -> str:
    """Build the query for ``name``, with its dependencies included as CTEs.

    The query needs only the source tables, registered as views under their own names.
    """
    statements, ctes = _load_statements(), {}

    def add_cte(cte_name: str) -> None:
        first_line = statements[cte_name].partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(
            cte_name, f"{cte_name} AS MATERIALIZED (\n{statements[cte_name]})"
        )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }
