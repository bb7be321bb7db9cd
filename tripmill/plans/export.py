"""Export the warehouse as plain Parquet for tools that cannot read its versioned layout."""

import logging

from pyspark.sql import DataFrame

from tripmill.errors import ConfigurationError
from tripmill.plans.counts import MonthCounts, report_counts
from tripmill.schemas import WAREHOUSE_HOURS, WAREHOUSE_KEY
from tripmill.sources.layers import MonthLayer
from tripmill.sources.versioned import UNDATED
from tripmill.sources.warehouse import pickup_month

log = logging.getLogger(__name__)

PARTITION = "pickup_month"


def export_hours(warehouse_df: DataFrame, output_dir: str) -> MonthCounts:
    """Overwrite the export, partitioned by ``pickup_month``, and return row counts per month.

    Rows with a null timestamp go to the ``undated`` partition. A previously exported month that no
    longer has rows is left as an empty partition. Raises `ConfigurationError` if ``output_dir``
    contains anything other than an export.
    """
    export = MonthLayer(warehouse_df.sparkSession, output_dir, PARTITION)
    if any(
        not name.startswith((f"{PARTITION}=", "_", "."))
        for name in export.folder.names()
    ):
        raise ConfigurationError(f"{output_dir} holds something other than an export")
    export_df = warehouse_df.select(pickup_month().alias(PARTITION), *WAREHOUSE_HOURS)
    current_months = [
        month for (month,) in export_df.select(PARTITION).distinct().collect()
    ]
    months = sorted({*current_months, *export.months()}) or [UNDATED]
    sorted_df = export_df.hint("rebalance", PARTITION).sortWithinPartitions(
        PARTITION, *WAREHOUSE_KEY
    )
    export.replace(sorted_df, months)
    return report_counts(log, exported_rows=export.row_counts(months))
