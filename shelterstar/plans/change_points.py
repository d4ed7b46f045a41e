"""Weeks in which the number of outcomes at a site shifts for good: a new wing, a closed intake, a lost partner.

Every site's weekly counts are cut into stretches of steady level.  Each further stretch must fit
the counts better by more than a penalty, so single busy weeks do not count as shifts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shelterstar.plans.arrival import outcomes_by_site_and_week_from
from shelterstar.sources.tables import read_outcome_rows

#: A stretch lasts so many weeks at least, and costs so many times the logarithm of the number of weeks.
MIN_WEEKS = 8
PENALTY = 4.0


def misfit(total: np.ndarray, weeks: np.ndarray) -> np.ndarray:
    """Twice the negative log likelihood of Poisson counts at their mean, without what no cut changes."""
    return -2 * total * np.log(np.maximum(total, 1) / weeks)


def best_cuts(counts: np.ndarray, penalty: float, min_weeks: int = MIN_WEEKS) -> list[int]:
    """The first positions of the stretches after the first, for the least misfit plus penalty a stretch."""
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)])
    best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(min_weeks, n + 1):
        starts = np.arange(end - min_weeks + 1)
        costs = best[starts] + misfit(sums[end] - sums[starts], end - starts) + penalty
        cut[end] = np.argmin(costs)
        best[end] = costs[cut[end]]
    cuts, end = [], n
    while cut[end]:
        end = int(cut[end])
        cuts.append(end)
    return cuts[::-1]


def _shifts(site: pd.DataFrame) -> pd.DataFrame:
    weeks = pd.to_datetime(site["week_start"])
    first = weeks.min()
    at = ((weeks - first).dt.days // 7).to_numpy()
    counts = np.zeros(at.max() + 1, np.int64)
    counts[at] = site["ct"]
    # counts that jump about more than Poisson counts need a clearer shift
    spread = np.mean(np.diff(counts) ** 2) / (2 * counts.mean()) if len(counts) > 1 else 1.0
    cuts = best_cuts(counts, PENALTY * np.log(len(counts)) * max(1.0, spread))
    levels = [part.mean() for part in np.split(counts, cuts)]
    starts = [(first + pd.Timedelta(weeks=c)).date() for c in cuts]
    shifts = pd.DataFrame({"week_start": pd.Series(starts, dtype=object), "weekly_before": levels[:-1], "weekly_after": levels[1:]})
    shifts.insert(0, "site", pd.Series([site["site"].iloc[0]] * len(cuts), dtype=object))
    return shifts


def outcome_change_points_from(weekly: DataFrame) -> DataFrame:
    """The shifts of each site: the first week of the new level, and the mean weekly counts before and after.

    weekly has one row per (site, week_start) with ct outcomes, so a site's group holds 52 rows a
    year.  Weeks without a row count as zero.  No rows give no rows.
    """
    schema = "site string, week_start date, weekly_before double, weekly_after double"
    return weekly.select("site", "week_start", "ct").groupBy("site").applyInPandas(_shifts, schema)


def outcome_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which the weekly number of outcomes at a site moved to another level."""
    return outcome_change_points_from(outcomes_by_site_and_week_from(read_outcome_rows(spark, root)))
