"""Sudden changes in the data-quality counts of loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("rows", "null_request", "excluded", "malformed", "no_legs", "legs")
#: A count is compared with those of so many days before it.
TRAILING_DAYS = 7


def quality_alerts(counts: DataFrame, chains: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per chain, date and measure from a week after ``first``: the count, what is usual, and whether the count departs from it.

    ``counts`` has one row per chain and date (see ``checks.validate_swaps``);
    dates without one count as 0. ``usual`` is the median of the seven days
    before, ``spread`` the median distance of those days from it. A count is
    unusual if it is off by more than five spreads and by more than 10 and a
    tenth of what is usual.
    """
    days = F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(dt.timedelta(days=1)))).alias("date")
    grid = chains.select("chain_id").distinct().select("chain_id", days)
    daily = grid.join(counts.withColumnRenamed("chain", "chain_id"), ["chain_id", "date"], "left").fillna(0, list(MEASURES))
    values = daily.unpivot(["chain_id", "date"], list(MEASURES), "measure", "value")
    before = Window.partitionBy("chain_id", "measure").orderBy("date").rowsBetween(-TRAILING_DAYS, -1)
    middle = TRAILING_DAYS // 2
    usual = F.sort_array("week")[middle]
    spread = F.sort_array(F.transform("week", lambda count: F.abs(count - F.col("usual"))))[middle]
    off = F.abs(F.col("value") - F.col("usual"))
    rated = (values.withColumn("week", F.collect_list("value").over(before)).where(F.size("week") == TRAILING_DAYS)
             .withColumn("usual", usual).withColumn("spread", spread))
    return rated.select("chain_id", "date", "measure", "value", "usual", "spread",
                        ((off > 5 * F.col("spread")) & (10 * off > 100 + F.col("usual"))).alias("unusual"))
