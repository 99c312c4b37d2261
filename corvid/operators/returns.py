"""How long users stay away."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def return_curve(events: DataFrame, user_col: str, time_col: str) -> DataFrame:
    """(days, at_risk, returned, away_share): the Kaplan-Meier estimate of the share of waits longer than a number of days.

    Each date on which a user is active starts a wait, which ends on the user's next active date. The last one stays open
    until the latest active date of all users. ``at_risk`` counts the waits that lasted ``days`` or longer, ``returned``
    those that ended then. Waits are counted by length before all lengths meet, so that step has a row per day at most."""
    active = events.select(F.col(user_col).alias("user"), F.col(time_col).cast("date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user").orderBy("day"))
    waits = (active.withColumn("following", following)
             .groupBy(F.datediff("following", "day").alias("ended"), F.when(F.col("following").isNull(), F.col("day")).alias("open_since"))
             .agg(F.count("*").alias("n")))
    open_for = F.datediff(F.max("open_since").over(Window.partitionBy()), "open_since")    # the latest date is some user's last
    lengths = (waits.select(F.coalesce("ended", open_for).alias("days"), "n", F.when(F.col("ended").isNotNull(), F.col("n")).otherwise(0).alias("ended"))
               .groupBy("days").agg(F.sum("n").alias("n"), F.sum("ended").alias("returned")))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (lengths.withColumn("at_risk", F.sum("n").over(longer)).where("returned > 0")
            .select("days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("away_share")))
