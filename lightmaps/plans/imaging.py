"""Where the light of S2 events was made, seen through the SiPMs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.operators.events import EVENT, catalogue_rows, integrate_time
from lightmaps.operators.psf import spread_for_kernel
from lightmaps.plans.psf import psf_accumulators
from lightmaps.presets import NEXT100_PSF, PsfSpec
from lightmaps.sources.bundles import stored
from lightmaps.sources.tables import Campaign, read_table

#: An image is done once a step moves less than this share of the event's charge.
SETTLED = 0.001
#: Least light of a SiPM that is part of an image.
LEAST = 1.0
#: Events sharpened at once.
BLOCK = 64


def spread(x: np.ndarray, y: np.ndarray, rings: np.ndarray, spec: PsfSpec = NEXT100_PSF) -> np.ndarray:
    """Share of the light made at SiPM j (column) that SiPM i (row) sees, by their distance's ring."""
    away = np.sqrt((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2)
    ring = np.maximum(np.ceil(away / spec.ring_width).astype(int) - 1, 0)
    seen = np.where(away <= spec.max_distance, rings[np.minimum(ring, len(rings) - 1)], 0.0)
    total = seen.sum(axis=0)
    return np.divide(seen, total, out=np.zeros_like(seen), where=total > 0)


def sharpened(charges: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Light made at each SiPM, from the charges seen (a row per event), by Richardson-Lucy steps.

    A dark SiPM adds nothing to any step, and a place that no lit SiPM sees has no light after the
    first one.  So an event's steps only need the shares between its lit SiPMs and the places that
    they see.  Each event stops by itself, after the first step that moves little.
    """
    light = np.zeros(charges.shape)
    for event, seen in enumerate(charges):
        total, lit = seen.sum(), np.flatnonzero(seen)
        places = np.flatnonzero(shares[lit].any(axis=0))
        seen, part = seen[lit], shares[np.ix_(lit, places)]
        now = np.full(len(places), total / charges.shape[1])
        gone = total - now.sum()  # the light that the first step takes from all other places
        while total > 0:
            expected = part @ now
            after = now * (np.divide(seen, expected, out=np.zeros_like(seen), where=expected > 0) @ part)
            moved, now, gone = np.abs(after - now).sum() + gone, after, 0.0
            if not moved >= SETTLED * total:
                break
        light[event, places] = now
    return light


def sipm_images(spark: SparkSession, root: str, campaign: str = "TPC_S2_LT", spec: PsfSpec = NEXT100_PSF) -> DataFrame:
    """Per event the SiPMs at which its light was made: its picture with the point-spread function undone.

    The function and the SiPM catalogue go to every task, where the shares between all SiPMs are
    worked out once; their size doesn't depend on the number of events.
    """
    ring = F.round(F.col("dist_xy") / spec.ring_width).cast("int").alias("ring")
    sums = psf_accumulators(spark, root).groupBy(ring).agg(F.sum("charge").alias("charge"), F.sum("entries").alias("entries")).toPandas()
    rings = np.zeros(spec.n_rings)
    lit = sums["entries"] > 0
    rings[sums["ring"][lit].to_numpy(int)] = (sums["charge"][lit] / sums["entries"][lit]).to_numpy(float)
    catalog = read_table(spark, root, "sipms").select("sensor_id", "x", "y").orderBy("sensor_id").toPandas()
    ids, x, y = (catalog[c].to_numpy() for c in ("sensor_id", "x", "y"))

    def sharpen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shares = None
        for batch in batches:
            if shares is None and len(batch):
                shares = spread(x, y, rings, spec)
            for begin in range(0, len(batch), BLOCK):
                rows = batch.iloc[begin : begin + BLOCK]
                charges = np.zeros((len(rows), len(ids)))
                for k, (sensors, values) in enumerate(zip(rows["sensors"], rows["charges"])):
                    charges[k, np.searchsorted(ids, sensors)] = values
                light = sharpened(charges, shares)
                event, sensor = np.nonzero(light >= LEAST)
                yield rows[EVENT].iloc[event].assign(sensor_id=ids[sensor], x=x[sensor], y=y[sensor], light=light[event, sensor])

    camp = Campaign(spark, root, campaign)
    seen = integrate_time(catalogue_rows(camp.table("sns_response"), camp.catalog("sipms"))).where("charge > 0").groupBy(*EVENT).agg(
        F.collect_list("sensor_id").alias("sensors"), F.collect_list(F.col("charge").cast("double")).alias("charges"))
    # A few numbers of an event mean a lot of work, so events are dealt out by count, not by bytes.
    return spread_for_kernel(stored(seen, "sipm-charges"), len(ids)).mapInPandas(sharpen, "file_id long, event_id long, sensor_id long, x double, y double, light double")
