"""Detect stale derived tables using only commit metadata.

Each commit records the fact table's edition: its number of full restatements and the batches appended to it.
Each derived table records the edition that it reflects.
"""

import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from casemart.errors import StaleTableError
from casemart.storage.store import Batch, Change, TableStore, Version

_FACTS = "the facts"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Edition:
    restatements: int = 0
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, state: dict, table: str) -> "_Edition":
        return cls(**state.get(f"edition of {table}", {}))

    def record(self, change: Change, table: str) -> None:
        change.state[f"edition of {table}"] = asdict(self)


def record_restatement(change: Change) -> None:
    """Record that `change` alters how existing facts are reported, which an incremental merge cannot capture."""
    edition = _Edition.of(change.state, _FACTS)
    _Edition(edition.restatements + 1, edition.batches).record(change, _FACTS)


def record_batch(change: Change, batch: Batch, table: str = _FACTS) -> None:
    """Record that `change` adds `batch` to the fact table or to the given derived table."""
    edition = _Edition.of(change.state, table)
    _Edition(edition.restatements, edition.batches | {batch.name: batch.number}).record(
        change, table
    )


def record_rebuild(change: Change, table: str) -> None:
    """Record that `change` fully rebuilds a derived table from the facts in its base version."""
    _Edition(
        _Edition.of(change.base.state, _FACTS).restatements, change.base.batches
    ).record(change, table)


def includes_batch(version: Version, table: str, batch: Batch) -> bool:
    """Return whether `batch` has already been applied to a derived table."""
    return batch.is_among(_Edition.of(version.state, table).batches)


def is_stale(version: Version, table: str) -> bool:
    """Whether a derived table is behind the facts."""
    fact_edition = _Edition.of(version.state, _FACTS)
    is_restated = (
        fact_edition.restatements != _Edition.of(version.state, table).restatements
    )
    return is_restated or not all(
        includes_batch(version, table, Batch(*batch))
        for batch in fact_edition.batches.items()
    )


def read_derived_table(
    store: TableStore, table: str, allow_stale: bool = False
) -> DataFrame:
    """A derived table. One that is behind the facts is refused, or with `allow_stale` read under a warning."""
    version = store.latest()
    df = store.read(table, version)
    if is_stale(version, table):
        message = f"Table {table} at {store.root} is behind the facts; `refresh-derived` brings it up to date."
        if not allow_stale:
            raise StaleTableError(message)
        logger.warning(message)
    return df
