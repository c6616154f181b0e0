"""Track frequently referenced dimension keys, so that reports can handle join skew without scanning for hot keys.

Counts are maintained by lossy counting (Manku and Motwani, "Approximate frequency counts over data streams", 2002):
each load adds its counts, and all counts are decremented once per `FACTS_PER_DECAY` facts loaded. Rare keys are
evicted, while keys that accumulate over many small batches are retained.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from casemart.dimensions.members import MEMBER_KEY_COLUMNS, count_facts_per_key
from casemart.model import FACT_TABLE, FREQUENT_KEYS_TABLE
from casemart.storage.store import Change

# Error bound: a key is undercounted by at most one per this many facts.
FACTS_PER_DECAY = 1 << 18


def update_frequent_keys(
    change: Change, added: DataFrame, n_existing: int, n_added: int
) -> None:
    """Write the frequent keys across `n_existing` stored facts and `n_added` new ones.

    `added` holds the new per-key counts in its `facts` column. Adopted facts have no counts yet and are scanned once.
    """
    counts = added.select(*MEMBER_KEY_COLUMNS, "facts")
    n_facts = n_existing + n_added
    decay = n_facts // FACTS_PER_DECAY
    if n_existing:
        n_counted = change.base.state.get(FREQUENT_KEYS_TABLE, 0)
        existing_counts = (
            change.stored(FREQUENT_KEYS_TABLE)
            if n_counted
            else count_facts_per_key(change.stored(FACT_TABLE))
        )
        counts = (
            counts.union(existing_counts.select(counts.columns))
            .groupBy(*MEMBER_KEY_COLUMNS)
            .agg(F.sum("facts").alias("facts"))
        )
        decay -= n_counted // FACTS_PER_DECAY
    frequent_keys = counts.withColumn("facts", col("facts") - decay).filter(
        col("facts") > 0
    )
    change.replace(
        FREQUENT_KEYS_TABLE,
        frequent_keys.withColumn("share", col("facts") / max(n_facts, 1)),
    )
    change.state[FREQUENT_KEYS_TABLE] = n_facts
