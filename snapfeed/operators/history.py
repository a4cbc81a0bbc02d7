"""Every version of each row over time, from a snapshot and the changes after it.

A busy row can have a large part of all changes. So its changes are numbered
within each hour first, and the hours, of which there are few, are then put in
order. No task holds more than one row's hour of changes at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def version_history(changes: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row for each version: ``key``, ``version_no``, ``op``, ``valid_from``, ``valid_to`` and its values.

    ``changes`` has ``step`` (changes of a lower step come first, whatever
    their time), ``at`` (a timestamp), the columns of ``order`` for changes of
    one instant, and ``op``: NULL for a row known from the start. All but ``d``
    begin a version, and each change ends the version before it.
    """
    changes = changes.withColumn("hour", F.floor(F.unix_seconds("at") / HOUR)).withColumn(
        "begins", F.coalesce(F.col("op") != "d", F.lit(True)).cast("int"))
    slot = [key, "step", "hour"]
    in_hour = Window.partitionBy(*slot).orderBy("at", *order)
    hours = Window.partitionBy(key).orderBy("step", "hour")
    earlier = hours.rowsBetween(Window.unboundedPreceding, -1)
    slots = (changes.groupBy(*slot).agg(F.sum("begins").alias("n"), F.min("at").alias("first"))
             .select(*slot, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                     F.lead("first").over(hours).alias("then")))
    return (changes.withColumn("number", F.sum("begins").over(in_hour)).withColumn("next", F.lead("at").over(in_hour))
            .join(slots, slot).where("begins = 1")
            .select(key, (F.col("before") + F.col("number")).cast("int").alias("version_no"), "op",
                    F.col("at").alias("valid_from"), F.coalesce("next", "then").alias("valid_to"), *values))
