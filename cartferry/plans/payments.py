"""Deduplication key for payment notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.functions.text import null_if_empty
from cartferry.plans.scope import is_migrated
from cartferry.sources.legacy import NOTIFIES

PAYMENT_KEY = ("trade_no", "lone_id")


def select_keyed_receipts(notifications: DataFrame) -> DataFrame:
    """Return successful notifications with the columns needed to group by :data:`PAYMENT_KEY`.

    The provider resends notifications with new ids but an identical trade number. A notification without a
    trade number cannot be deduplicated, so ``lone_id`` gives it a unique key and it counts as a separate payment.
    """
    fallback_id = F.when(null_if_empty("trade_no").isNull(), F.col("id"))
    return notifications.filter(is_migrated(NOTIFIES)).withColumn(
        "lone_id", fallback_id
    )
