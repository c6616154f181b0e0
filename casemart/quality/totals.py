"""Control totals for verifying that a load neither dropped nor added records."""

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from casemart.functions.cases import measure_sums
from casemart.model import MEASURES, SOURCE_ORDER
from casemart.operators.literals import create_local_dataframe
from casemart.operators.numbering import add_dense_ids, add_running_sums
from casemart.staging.conform import measure_columns
from casemart.storage.scratch import materialize

DEFAULT_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class ControlTotals:
    """The row count and the sum of each measure."""

    rows: int = 0
    confirmed: int = 0
    deaths: int = 0
    other_deaths: int = 0
    recovered: int = 0

    @classmethod
    def of_facts(cls, facts: DataFrame) -> "ControlTotals":
        return cls(
            **facts.agg(count("*").alias("rows"), *measure_sums(*MEASURES))
            .first()
            .asDict()
        )

    @classmethod
    def of_extract(cls, extract: DataFrame) -> "ControlTotals":
        return cls.of_facts(extract.select(*measure_columns()))

    def __add__(self, other: "ControlTotals") -> "ControlTotals":
        return ControlTotals(*map(sum, zip(astuple(self), astuple(other), strict=True)))

    def __sub__(self, other: "ControlTotals") -> "ControlTotals":
        return self + ControlTotals(*(-total for total in astuple(other)))


@dataclass(frozen=True)
class Reconciliation:
    """A comparison of source and fact table control totals.

    A load also reports the number of unparseable values per date column and the number of quarantined records.
    """

    source: ControlTotals
    facts: ControlTotals
    unreadable_dates: dict[str, int] = field(default_factory=dict)
    quarantined: int = 0

    @property
    def ok(self) -> bool:
        return self.source == self.facts

    def metrics(self) -> list[tuple[str, int, int]]:
        """Return a (name, source total, fact total) tuple for each metric."""
        return [
            (metric, total, getattr(self.facts, metric))
            for metric, total in asdict(self.source).items()
        ]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per metric, with per-metric and overall pass/fail flags."""
        rows = [
            (metric, source, facts, source == facts, self.ok)
            for metric, source, facts in self.metrics()
        ]
        schema = "metric string, source_total long, fact_total long, ok boolean, all_ok boolean"
        return create_local_dataframe(spark, rows, schema)

    def __str__(self) -> str:
        summary = ", ".join(
            f"{metric} {facts} of {source}" for metric, source, facts in self.metrics()
        )
        issues = [
            f"{n} unreadable in {column}"
            for column, n in self.unreadable_dates.items()
            if n
        ]
        issues += (
            [f"{self.quarantined} records quarantined"] if self.quarantined else []
        )
        return "; ".join(
            [f"{'reconciled' if self.ok else 'NOT reconciled'}: {summary}", *issues]
        )


def compute_batch_totals(
    extract: DataFrame, batch_sizes: Sequence[int] = (DEFAULT_BATCH_SIZE,)
) -> DataFrame:
    """Split the extract into batches of each size, in file order, and compute per-batch and running totals."""
    numbered = add_dense_ids(
        extract.select(SOURCE_ORDER, *measure_columns()), SOURCE_ORDER, "position"
    )
    batch_totals = materialize(
        numbered.withColumn("batch_size", explode(lit(sorted(set(batch_sizes)))))
        .groupBy(
            "batch_size", expr("(position - 1) DIV batch_size + 1").alias("batch_no")
        )
        .agg(
            F.min(SOURCE_ORDER).alias("first_src_order"),
            F.max(SOURCE_ORDER).alias("last_src_order"),
            count("*").alias("n_rows"),
            *measure_sums(*MEASURES),
        )
    )
    running_cols = {"running_rows": col("n_rows")} | {
        f"running_{m.label}": col(m.label) for m in MEASURES
    }
    return add_running_sums(
        batch_totals, "batch_no", running_cols, within=["batch_size"]
    )
