"""Streaming ingestion of delivered text files from a landing folder into staging tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from casemart.functions.text import clean_columns
from casemart.model import MEASURES, SOURCE_ORDER, TEXT_COLUMNS
from casemart.sources.deliveries import TEXT_OPTIONS, Deliveries
from casemart.sources.file_order import add_source_metadata
from casemart.storage.scratch import Scratch
from casemart.storage.store import Batch, TableStore
from casemart.streaming.runner import start_foreach_batch_query

STAGED_RECORDS_TABLE = "staged_records"
FILE_TOTALS_TABLE = "file_totals"


def start_delivery_ingestion(
    store: TableStore,
    landing_dir: str,
    file_id: Column | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stage each new file's cleaned records exactly once, and record its header validation result and control totals.

    Files must appear atomically, so senders should upload under a dot-prefixed name and then rename.
    """

    def stage_batch(lines_df: DataFrame, batch: Batch) -> None:
        change = store.begin()
        if change.base.includes(batch):
            return
        with Scratch(store.spark) as scratch:
            deliveries = Deliveries.from_scan(lines_df, scratch)
            staged_df = change.append(
                STAGED_RECORDS_TABLE,
                clean_columns(deliveries.records().drop(SOURCE_ORDER), TEXT_COLUMNS),
            )
            change.append(
                FILE_TOTALS_TABLE, _compute_file_totals(deliveries, staged_df)
            )
        change.commit("ingest", batch)

    stream_df = add_source_metadata(
        store.spark.readStream.options(**TEXT_OPTIONS).text(landing_dir), file_id
    )
    return start_foreach_batch_query(stream_df, store, "ingest", stage_batch, every)


def _compute_file_totals(deliveries: Deliveries, staged_df: DataFrame) -> DataFrame:
    measure_counts = (
        count_if(col(measure.source) == measure.value).alias(measure.label)
        for measure in MEASURES
    )
    totals_df = staged_df.groupBy("file_id").agg(
        count("*").alias("n_rows"), *measure_counts
    )
    header_checks_df = deliveries.check_headers().select(
        "file_id", "accepted", "missing_columns"
    )
    return header_checks_df.join(totals_df, "file_id", "left").fillna(0)
