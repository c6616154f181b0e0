"""Streaming detection of locations and region changes that are not yet in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, when
from pyspark.sql.streaming import StreamingQuery

from casemart.dimensions.history import PLACE
from casemart.model import LOCATION, SOURCE_ORDER, REGION
from casemart.operators.lookup import prefilter_by_batch_keys
from casemart.staging.conform import select_member_keys
from casemart.staging.rules import LoadRules
from casemart.storage.store import Batch, TableStore
from casemart.streaming.runner import start_foreach_batch_query

ANNOUNCEMENTS_TABLE = "location_announcements"


def announce_new_locations(
    store: TableStore,
    notifications_df: DataFrame,
    locations_df: DataFrame,
    regions: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Log each (place, region) pair missing from `locations_df` exactly once, as `new_place` or `new_region`.

    Pairs are deduplicated against the announcements table. A streaming `dropDuplicates` would keep every place in
    the state store and shuffle all rows for a skewed key to a single task.
    """

    def append_announcements(batch_df: DataFrame, batch: Batch) -> None:
        change = store.begin()
        if change.base.includes(batch):
            return
        candidates_df = batch_df.groupBy(PLACE, REGION).agg(
            F.min(SOURCE_ORDER).alias("seen_at")
        )
        if (announced_df := change.stored(ANNOUNCEMENTS_TABLE)) is not None:
            candidates_df = candidates_df.join(
                prefilter_by_batch_keys(batch_df, announced_df, PLACE),
                [PLACE, REGION],
                "left_anti",
            )
        known_regions_df = (
            prefilter_by_batch_keys(batch_df, locations_df, PLACE)
            .groupBy(PLACE)
            .agg(collect_set(REGION).alias("regions"))
        )
        is_new_place = col("regions").isNull()
        change.append(
            ANNOUNCEMENTS_TABLE,
            candidates_df.join(known_regions_df, PLACE, "left")
            .filter(is_new_place | ~array_contains("regions", col(REGION)))
            .select(
                PLACE,
                REGION,
                when(is_new_place, "new_place").otherwise("new_region").alias("kind"),
                "seen_at",
            ),
        )
        change.commit("announce locations", batch)

    location_keys_df = select_member_keys(
        notifications_df, regions, [LOCATION], rules=LoadRules().as_of(store.latest())
    )
    return start_foreach_batch_query(
        location_keys_df, store, "announcements", append_announcements, every
    )
