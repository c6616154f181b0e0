"""The warehouse: a table store that holds the star schema."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from casemart.dimensions.star import Star
from casemart.errors import MissingInputError, NotAQueryError
from casemart.functions.keys import get_municipality_buckets
from casemart.model import FACT_TABLE, FREQUENT_KEYS_TABLE, SCHEMAS
from casemart.storage.freshness import record_rebuild, record_restatement
from casemart.storage.store import Change, TableStore, Version


class Warehouse(TableStore):
    """The star schema stored under `root`, along with its derived summary and report tables."""

    def star(self, version: Version | None = None) -> Star:
        """Return a snapshot of the star schema at `version` (default: latest), isolated from later loads."""
        version = version or self._existing()
        available_tables = {
            table
            for table in version.folders
            if table != FREQUENT_KEYS_TABLE or table in version.state
        }
        return Star(
            lambda table: (
                self.read(table, version) if table in available_tables else None
            ),
            lambda municipalities: self.read(
                FACT_TABLE, version, get_municipality_buckets(municipalities)
            ),
        )

    def derive(
        self,
        table: str,
        build: Callable[[Star], DataFrame],
        star: Star | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Materialize a derived table by applying `build` to `star` (default: latest), and record its freshness."""
        change = self.begin() if star else Change(self, self._existing())
        derived_df = change.replace(
            table, build(star or self.star(change.base)), partition_by
        )
        record_rebuild(change, table)
        change.commit(f"build {table}")
        return derived_df

    def adopt(self, paths: Mapping[str, str]) -> None:
        """Register existing Parquet data as star schema tables without copying it. `paths` is keyed by table name."""
        change = self.begin()
        for table, path in paths.items():
            change.adopt(table, path, SCHEMAS[table])
        if FACT_TABLE in paths:
            change.state.pop(FACT_TABLE, None)
            change.state.pop(FREQUENT_KEYS_TABLE, None)
        record_restatement(change)
        change.commit("adopt")

    def sql(self, statement: str, parameters: Sequence[Any] = ()) -> DataFrame:
        """Run a read-only query over the stored tables. Each `?` is a bound parameter and is never interpolated.

        The statement is wrapped in a subquery, so the parser rejects DDL and DML. Tables are exposed as CTEs scoped
        to the query, so warehouses that share a session do not conflict.
        """
        version = self._existing()
        referenced_tables = [
            table for table in version.folders if table.lower() in statement.lower()
        ]
        table_dfs = {
            f"table_{i}": self.read(table, version)
            for i, table in enumerate(referenced_tables)
        }
        ctes = ", ".join(
            f"`{table}` AS (FROM {{table_{i}}})"
            for i, table in enumerate(referenced_tables)
        )
        query = f"SELECT * FROM (\n{statement.rstrip().removesuffix(';')}\n)"
        if table_dfs:
            query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
        try:
            return self.spark.sql(query, args=list(parameters), **table_dfs)
        except ParseException as error:
            raise NotAQueryError(
                f"Only a single read-only query can be run: {error.getMessage()}"
            ) from error

    def _existing(self) -> Version:
        version = self.latest()
        if not version.folders:
            raise MissingInputError(
                f"No warehouse found at {self.root}. Load or initialize it first."
            )
        return version
