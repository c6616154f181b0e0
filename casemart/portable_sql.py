"""DuckDB SQL equivalents of the built-in queries, for validating their results on a second engine.

Each statement lives in the `sql` directory of its query's package and reads a data directory's tables as views.
"""

from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs from `shared_steps.sql` to `query` to form a complete statement."""
    shared_ctes = files("casemart").joinpath("shared_steps.sql").read_text("utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{query}\n)"


def load_statements(package: str) -> dict[str, str]:
    """Return a package's SQL statements, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text("utf-8"))
        for file in sorted(
            files(package).joinpath("sql").iterdir(), key=lambda file: file.name
        )
    }
