"""The newest record per customer number, kept current as records arrive.

Each micro-batch is merged into a ``CustomerStore``: the records that are newer than
the stored ones of the same customers are added to its log, so an older record
arriving later never replaces a newer one, and nothing stored is rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans.history import CustomerStore
from strata.schemas import BRONZE
from strata.session import DEFAULT_AS_OF
from strata.sources.sinks import Warehouse
from strata.streaming import BATCH_BYTES


class CustomerStream:
    """Sink of a customer record stream into a customer store."""

    def __init__(self, spark: SparkSession, path: str, as_of: dt.datetime = DEFAULT_AS_OF):
        self.store = CustomerStore(Warehouse(spark, path, register=False), as_of)

    def apply(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Merges one micro-batch (a ``foreachBatch`` function); replaying a
        batch leaves the store unchanged."""
        self.store.merge(raw_batch)

    def start(self, raw_stream: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        return (raw_stream.writeStream.foreachBatch(self.apply)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())

    def current(self) -> DataFrame:
        return self.store.current()


def read_customer_stream(spark: SparkSession, landing: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Raw customer records arriving as Parquet files in ``landing``, all waiting files up to a size at once."""
    return (spark.readStream.schema(BRONZE["crm_cust_info"])
            .option("maxBytesPerTrigger", bytes_per_batch).parquet(landing))
