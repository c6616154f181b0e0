"""Tests for the size of a load's staging files, using synthetic rapid test names."""

import pyarrow.parquet as pq
from pyspark.sql.functions import col, floor

from casemart.model import EXAM
from casemart.plans.load import refresh
from casemart.storage.scratch import Scratch
from tests.traffic import noise, generate_synthetic_extract


def test_staging_file_stores_each_natural_key_once(spark, warehouse, monkeypatch):
    original_materialize = Scratch.materialize
    column_sizes = []

    def materialize_and_record_sizes(*args, **kwargs):
        staged_df = original_materialize(*args, **kwargs)
        if EXAM.natural_key in staged_df.columns:
            footers = (
                pq.read_metadata(file.removeprefix("file://"))
                for file in staged_df.inputFiles()
            )
            column_index = staged_df.columns.index(EXAM.natural_key)
            column_sizes.extend(
                footer.row_group(0).column(column_index).total_uncompressed_size
                for footer in footers
            )
        return staged_df

    monkeypatch.setattr(Scratch, "materialize", materialize_and_record_sizes)
    monkeypatch.setattr("casemart.staging.conform.spread", lambda df, row_id: df)
    refresh(
        warehouse,
        generate_synthetic_extract(
            spark, 20_000, tipo_teste_rapido=noise(floor(col("id") / 10))
        ),
    )
    assert 2_000_000 < sum(column_sizes) < 3_000_000
