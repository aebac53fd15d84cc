"""Quarantine table for payloads that cannot be loaded."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pacelake.partitioning import BY_DELIVERY
from pacelake.sources.deliveries import rejected
from pacelake.sources.tables import reads_documents
from pacelake.warehouse import Warehouse

QUARANTINE_TABLE = "reports.rejected_deliveries"


@reads_documents
def quarantine(
    warehouse: Warehouse, table: str = QUARANTINE_TABLE, **feeds: DataFrame
) -> None:
    """Insert each rejected payload in the parsed feeds once, with its reason and raw body. The caller must commit."""
    rejected_by_feed = [
        rejected(parsed).select(lit(feed).alias("feed"), "*")
        for feed, parsed in feeds.items()
    ]
    rejected_df = reduce(DataFrame.unionByName, rejected_by_feed).distinct()
    warehouse.create(table, rejected_df.schema, BY_DELIVERY)
    warehouse.insert_missing(table, rejected_df, ["feed", "delivery_id"])
