"""Changes of a PMT's response over a campaign."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.operators.events import filter_sensors, integrate_time, normalise_charge, photon_counts
from lightmaps.sources.tables import Campaign, sensor_ids

#: Campaigns whose files differ by the place of their source, not by time.
BY_POSITION = ("TPC_POINT",)
#: How much better a further stretch must fit, in units of ln(n) times the noise.
PENALTY = 3.0


def stretches(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """The starts of the stretches of even level that a sequence is best cut into.

    The squared distances from each stretch's mean, plus a price per stretch, add up to the least.
    The price follows from the noise, which is read off neighbouring values.  Of equally good cuts,
    the fewest and then the earliest count.  Starts that can't be best any more are dropped, so long
    sequences with many steps cost little more than their length.
    """
    n = len(values)
    if n == 1:
        return [0]
    v = values - values.mean()
    v = v / (np.abs(v).max() or 1.0)
    price = penalty * math.log(n) * float((np.diff(v) ** 2).mean()) / 2
    sums, squares = np.r_[0.0, np.cumsum(v)], np.r_[0.0, np.cumsum(v * v)]
    tie = 1e-12 * n
    best, cuts = np.zeros(n + 1), [()] * (n + 1)
    starts = np.array([0])
    for end in range(1, n + 1):
        apart = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = best[starts] + np.maximum(apart, 0.0)
        best[end] = costs.min() + price
        equal = starts[costs <= costs.min() + tie]
        cuts[end] = min(((*cuts[s], int(s)) for s in equal), key=lambda c: (len(c), c))
        starts = np.r_[starts[costs <= best[end] + tie], end]
    return list(cuts[n])


def response_steps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of run files over which each PMT's response stayed the same, per campaign.

    Files are taken in order of arrival.  ``change`` is a stretch's response over that of the one
    before.  A PMT's sequence has one value per run file, so it fits in a task.
    """
    camp = Campaign(spark, root, None)
    files = camp.run_files().where(~F.col("campaign").isin(*BY_POSITION)).select("campaign", "file_id", "written_at")
    charges = integrate_time(filter_sensors(camp.table("sns_response"), sensor_ids(camp.catalog("pmts")))).where("charge IS NOT NULL")
    light = normalise_charge(charges, photon_counts(camp.table("configuration"))).groupBy("file_id", "sensor_id").agg(F.avg("q").alias("v"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["written_at", "file_id"])
        v, ids = rows["v"].to_numpy(), rows["file_id"].to_numpy()
        first = np.array(stretches(v))
        stop = np.r_[first[1:], len(v)]
        mean = np.array([v[a:b].mean() for a, b in zip(first, stop)])
        before = np.r_[0.0, mean[:-1]]
        return pd.DataFrame({
            "campaign": rows["campaign"].iloc[0], "sensor_id": rows["sensor_id"].iloc[0], "stretch": np.arange(1, len(first) + 1),
            "first_file": ids[first], "last_file": ids[stop - 1], "files": stop - first, "response": mean,
            "change": [m / b if b else None for m, b in zip(mean, before)]})

    return light.join(files, "file_id").groupBy("campaign", "sensor_id").applyInPandas(
        cut, "campaign string, sensor_id long, stretch long, first_file long, last_file long, files long, response double, change double")
