"""A common interface for running the standard reports on the raw extract or the star schema.

A view counts a notification once per matching municipality filter, so multiple filters are computed in a single
pass. The raw and star views agree on clean data; they differ in how they handle padding, case and invalid dates.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, substring, when

from casemart.dimensions.star import Star
from casemart.functions.codegen import isolate_codegen
from casemart.functions.text import upper
from casemart.model import (
    COMORBIDITIES,
    MEASURES,
    MISSING,
    NOTIFIED,
    SOURCE_ORDER,
    UNKNOWN,
    DateRole,
)
from casemart.operators.literals import create_local_dataframe
from casemart.operators.reshape import sum_by

FILTER_COLUMN = "municipality_filter"
WHOLE_STATE = ""
# Pass instead of a list of filters to report separately on every municipality in the data.
EACH_MUNICIPALITY = ()

RAW_UNKNOWN = "Não Informado"


class View(ABC):
    """Notifications selected by one or more municipality filters.

    Filters are trimmed and upper-cased; a blank filter selects the whole state. Attributes use the extract's
    column names and include the month `ano_mes`.
    """

    unknown: str
    comorbidity_labels = {
        column: column.removeprefix("comorbidade_").title() for column in COMORBIDITIES
    }
    n_columns: int | None = None

    def __init__(self, municipalities: str | Sequence[str]):
        names = [municipalities] if isinstance(municipalities, str) else municipalities
        self.filters = sorted({name.strip().upper() for name in names})

    @abstractmethod
    def rows(self, *attributes: str) -> DataFrame:
        """Return every notification with its filter, measures and `attributes`. Missing attributes are null."""

    @abstractmethod
    def totals(
        self,
        group_columns: Sequence[str],
        sums: Mapping[str, Column],
        using: Sequence[str] = (),
        keep_unmatched: bool = False,
    ) -> DataFrame:
        """Aggregate `sums` by filter and `group_columns`. `using` lists any other attributes the sums reference.

        Notifications missing any of these attributes are excluded unless `keep_unmatched` is set.
        """

    @abstractmethod
    def says(self, column: str, *values: str) -> Column:
        """Return whether `column` matches one of the upper-case `values`."""

    @abstractmethod
    def date_column(self, role: DateRole) -> str:
        """Return the column name for the given date role."""

    @abstractmethod
    def lacks_date(self, role: DateRole) -> Column:
        """Return whether the date for the given role is missing."""

    def is_known(self, column: str) -> Column:
        return col(column) != self.unknown

    def filter_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per filter, including filters with no matches."""
        return create_local_dataframe(
            spark, [(name,) for name in self.filters], f"{FILTER_COLUMN} string"
        )

    def _under_filters(self, df: DataFrame, municipality: Column) -> DataFrame:
        selected_names = [name for name in self.filters if name != WHOLE_STATE]
        if WHOLE_STATE not in self.filters:
            return (
                df.filter(municipality.isin(selected_names)) if selected_names else df
            ).withColumn(FILTER_COLUMN, municipality)
        state_filter = lit(WHOLE_STATE)
        if not selected_names:
            return df.withColumn(FILTER_COLUMN, state_filter)
        matching_filters = when(
            municipality.isin(selected_names), array(state_filter, municipality)
        ).otherwise(array(state_filter))
        return df.withColumn(FILTER_COLUMN, explode(matching_filters))


class StarView(View):
    """Facts with their cleaned attributes. Filters are applied to the location dimension before the fact join."""

    unknown = UNKNOWN
    comorbidity_labels = View.comorbidity_labels | {"comorbidade_pulmao": "Pulmão"}

    def __init__(self, star: Star, municipalities: str | Sequence[str] = WHOLE_STATE):
        super().__init__(municipalities)
        selected_names = () if WHOLE_STATE in self.filters else self.filters
        self._star = star.with_locations(
            self._under_filters(star.locations, col("municipio")), selected_names
        )

    def rows(self, *attributes: str) -> DataFrame:
        return self._star.facts_with(FILTER_COLUMN, *attributes, keep_unmatched=True)

    def totals(
        self,
        group_columns: Sequence[str],
        sums: Mapping[str, Column],
        using: Sequence[str] = (),
        keep_unmatched: bool = False,
    ) -> DataFrame:
        return self._star.totals(
            [FILTER_COLUMN, *group_columns], sums, using, keep_unmatched
        )

    def says(self, column: str, *values: str) -> Column:
        return col(column).isin(*values)

    def date_column(self, role: DateRole) -> str:
        return role.foreign_key

    def lacks_date(self, role: DateRole) -> Column:
        return col(role.foreign_key) == MISSING


class RawView(View):
    """The raw extract with nulls filled. Labels keep their case and padding; comparisons ignore case but not padding."""

    unknown = RAW_UNKNOWN

    def __init__(
        self, extract: DataFrame, municipalities: str | Sequence[str] = WHOLE_STATE
    ):
        super().__init__(municipalities)
        self.n_columns = len(set(extract.columns) - {SOURCE_ORDER})
        month = when(self.is_known(NOTIFIED.column), substring(NOTIFIED.column, 1, 7))
        measures = {
            measure.column: self.says(measure.source, measure.value).cast("int")
            for measure in MEASURES
        }
        filtered_df = self._under_filters(
            extract.fillna(RAW_UNKNOWN), upper("municipio")
        )
        self._rows = filtered_df.withColumns({"ano_mes": month, **measures})

    def rows(self, *attributes: str) -> DataFrame:
        return self._rows

    def totals(
        self,
        group_columns: Sequence[str],
        sums: Mapping[str, Column],
        using: Sequence[str] = (),
        keep_unmatched: bool = False,
    ) -> DataFrame:
        totals = sum_by(self._rows, [FILTER_COLUMN, *group_columns], sums)
        return totals if keep_unmatched else totals.dropna()

    def says(self, column: str, *values: str) -> Column:
        return isolate_codegen(upper(column).isin(*values))

    def date_column(self, role: DateRole) -> str:
        return role.column

    def lacks_date(self, role: DateRole) -> Column:
        return ~self.is_known(role.column)
