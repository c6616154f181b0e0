"""Access to a data folder containing the input Parquet tables for the predefined queries.

notifications.parquet     the raw extract
later_entries.parquet     late-arriving notifications, many of which duplicate an existing case
health_regions.parquet    municipality-to-region mapping
csv_lines.parquet         delivered text files, one row per line
csv_files.parquet         sender-provided manifest of the delivered files
stored_*.parquet          the tables of an existing warehouse
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemart.dimensions.star import Star
from casemart.model import (
    CLASSIFICATION,
    CLINICAL,
    EXAM,
    EXTRACT_SCHEMA,
    FACT_TABLE,
    LOCATION,
    PATIENT,
    REGIONS_SCHEMA,
    SCHEMAS,
)
from casemart.operators.sizing import spread
from casemart.plans.warehouse import Warehouse
from casemart.sources.deliveries import Deliveries
from casemart.storage.filesystem import StoragePath
from casemart.storage.scratch import new_scratch_path

STORED_TABLES = {
    LOCATION.table: "stored_localidade",
    PATIENT.table: "stored_paciente",
    EXAM.table: "stored_exame",
    CLASSIFICATION.table: "stored_classificacao",
    CLINICAL.table: "stored_clinico",
    FACT_TABLE: "stored_fato",
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in `folder`. Queries write only to the shared scratch folder."""

    spark: SparkSession
    folder: str

    def extract(self) -> DataFrame:
        return self._read("notifications", EXTRACT_SCHEMA)

    def later_entries(self) -> DataFrame:
        return self._read("later_entries", EXTRACT_SCHEMA)

    def regions(self) -> DataFrame:
        return self._read("health_regions", REGIONS_SCHEMA)

    def delivered_lines(self) -> DataFrame:
        return self._read("csv_lines", "file_id long, line_no long, line_bytes binary")

    def deliveries(self) -> Deliveries:
        return Deliveries(spread(self.delivered_lines(), "line_no"))

    def delivery_manifest(self) -> DataFrame:
        return self._read(
            "csv_files",
            "file_id long, file_name string, received_on date, declared_rows long",
        )

    def stored(self, table: str) -> DataFrame:
        """Read a table of the existing warehouse by its warehouse table name."""
        return self._read(STORED_TABLES[table], SCHEMAS[table])

    def star(self) -> Star:
        """Return a read-only star schema view of the existing warehouse."""
        return Star(
            lambda table: self.stored(table) if table in STORED_TABLES else None
        )

    def empty_warehouse(self) -> Warehouse:
        """Create an empty warehouse in the scratch folder."""
        return Warehouse(self.spark, new_scratch_path(self.spark))

    def warehouse(self, tables: Iterable[str] = tuple(STORED_TABLES)) -> Warehouse:
        """Create a warehouse seeded with the stored tables. Loading into it leaves the originals unchanged."""
        warehouse = self.empty_warehouse()
        warehouse.adopt({table: self._path(STORED_TABLES[table]) for table in tables})
        return warehouse

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        StoragePath(self.spark, self._path(name)).require(f"table {name}")
        return self.spark.read.schema(schema).parquet(self._path(name))
