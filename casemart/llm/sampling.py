"""Deterministic row sampling for model training and evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


def in_fold(id_col: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, id_col: str, max_rows: int
) -> DataFrame:
    """Sample, by id hash, at most `max_rows` rows of `df` that are labelled 0 or 1, and add their `label`.

    Ids are sampled from the labels first, so a bounded table is broadcast and the full rows of `df` are never shuffled.
    Conflicting labels for an id resolve to 0.
    """
    label = col(label_col).try_cast("int")
    id_hash = xxhash64(id_col)
    valid_labels = (
        labels.filter(label.isin(0, 1) & col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min(label).alias("label"))
    )
    matched_labels = valid_labels.join(df.select(id_col), id_col, "left_semi")
    sampled_labels = matched_labels.orderBy(id_hash, id_col).limit(max_rows)
    return (
        df.join(broadcast(sampled_labels), id_col)
        .orderBy(id_hash, *df.columns)
        .limit(max_rows)
    )
