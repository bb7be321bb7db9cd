"""Report the pipeline status of each month in a lake."""

from pyspark.sql import DataFrame

from tripmill.plans.aggregate import aggregated_counts
from tripmill.plans.load import get_pending_months
from tripmill.plans.reissue import DeliveryRegistry
from tripmill.schemas import SOURCE_MONTH
from tripmill.sources.lake import Lake
from tripmill.sources.landing import SUFFIX
from tripmill.sources.workspace import create_small_df

_STATUS_SCHEMA = {
    SOURCE_MONTH: "string",
    "landed_bytes": "bigint",
    "clean_rows": "bigint",
    "aggregate_rows": "bigint",
    "warehouse_rows": "bigint",
    "next_stage": "string",
}


def month_status(lake: Lake) -> DataFrame:
    """Return each delivered month's size in every layer (null if absent) and its ``next_stage``.

    A layer is stale if it predates the month's accepted reissue. An aggregate is also stale if its
    trip total doesn't match the cleaned row count. A load is pending until the warehouse metadata
    records the month's current aggregate.
    """
    registry = DeliveryRegistry(lake)
    areas = dict.fromkeys(lake.landing.months(), lake.landing)
    areas |= dict.fromkeys(
        registry.accepted().keys() & lake.reissued.months(), lake.reissued
    )
    landed_bytes = {month: area.size(month + SUFFIX) for month, area in areas.items()}
    clean_rows = lake.cleaned.row_counts(lake.cleaned.months())
    trip_counts, agg_rows = aggregated_counts(lake, lake.aggregated.months())
    months = sorted({*landed_bytes, *clean_rows, *agg_rows})
    warehouse_rows = lake.served.latest().row_counts(months)
    stale_stages = registry.unfinished()
    pending_months = get_pending_months(lake)

    def get_next_stage(month: str) -> str | None:
        if month in stale_stages or month not in clean_rows:
            return stale_stages.get(month, "transform")
        if trip_counts.get(month) != clean_rows[month]:
            return "aggregate"
        return "load" if month in pending_months else None

    rows = []
    for month in months:
        sizes = (
            layer.get(month)
            for layer in (landed_bytes, clean_rows, agg_rows, warehouse_rows)
        )
        rows.append(
            dict(
                zip(_STATUS_SCHEMA, (month, *sizes, get_next_stage(month)), strict=True)
            )
        )
    return create_small_df(lake.spark, rows, _STATUS_SCHEMA)
