"""An S1 light table on boxes that follow the data: small where there are many events, large elsewhere."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.operators.events import EVENT, filter_sensors, integrate_time, photon_counts, vertices
from lightmaps.presets import S1_SPEC
from lightmaps.sources.bundles import stored
from lightmaps.sources.tables import Campaign, sensor_ids

AXES = ("x", "y", "z")
LIMITS = [f"{a}_{side}" for a in AXES for side in ("lo", "hi")]
#: Points that a box may keep.
FULL = 100
#: Points of a box that one task cuts to the end.  Larger boxes are cut by Spark, all at once per level.
IN_ONE_TASK = 1_000_000
#: Ranks, as a share of a box's points, between which the cut of a large box is sure to lie.
BRACKET = 0.001


def cut_boxes(points: pd.DataFrame) -> pd.DataFrame:
    """Cut one box of points at medians until no part holds more than ``FULL`` points, where it can be cut."""
    xyz = points[list(AXES)].to_numpy(float)
    limits = points[LIMITS].to_numpy(float)
    box, size = points["box"].to_numpy(object), np.zeros(len(points), np.int64)
    todo = [(np.arange(len(points)), int(points["axis"].iloc[0]))]
    while todo:
        at, axis = todo.pop()
        size[at] = len(at)
        for a in (axis, (axis + 1) % 3, (axis + 2) % 3) if len(at) > FULL else ():
            middle = np.partition(xyz[at, a], (len(at) + 1) // 2 - 1)[(len(at) + 1) // 2 - 1]
            upper = xyz[at, a] > middle
            if upper.any():
                for part, side, sign in ((at[~upper], 2 * a + 1, "0"), (at[upper], 2 * a, "1")):
                    limits[part, side] = middle
                    box[part] = box[part] + sign
                    todo.append((part, (a + 1) % 3))
                break
    return points.assign(box=box, points=size, **{c: limits[:, k] for k, c in enumerate(LIMITS)})


def halved(points: DataFrame) -> DataFrame:
    """Cut every box with more than ``IN_ONE_TASK`` points once.

    The cut is an exact median: approximate ranks on both sides of it leave few points in between,
    and only those are sorted.  An axis without points above the cut is skipped; a box whose three
    axes are all skipped is marked as whole by the axis -1.
    """
    value = F.element_at(F.array(*AXES), F.col("axis") + 1)
    tried = F.col("tries")
    points = points.withColumn("tries", F.lit(0))
    done = None
    for _ in range(3):
        ranks = points.groupBy("box").agg(F.count("*").alias("n"), F.percentile_approx(value, [0.5 - BRACKET, 0.5 + BRACKET], 10_000).alias("near"))
        near = points.join(F.broadcast(ranks), "box").withColumn("v", value)
        low, high = F.col("near")[0], F.col("near")[1]
        # Equal values are counted before they are listed, so that many of them take no room.
        values = near.groupBy("box", "n", F.when(F.col("v").between(low, high), F.col("v")).alias("value"), (F.col("v") < low).alias("under")).agg(
            F.count("*").alias("times"), F.max("v").alias("top"))
        listed = values.groupBy("box", "n").agg(
            F.sum(F.when(F.col("under"), F.col("times")).otherwise(0)).alias("below"), F.max("top").alias("top"),
            F.sort_array(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("value", "times")))).alias("between"))
        rank = F.ceil(F.col("n") / 2)
        reached = F.aggregate("between", F.struct(F.col("below").alias("seen"), F.lit(None).cast("double").alias("cut")), lambda s, v: F.struct(
            (s["seen"] + v["times"]).alias("seen"), F.coalesce(s["cut"], F.when(s["seen"] + v["times"] >= rank, v["value"])).alias("cut")))
        cuts = stored(listed.select("box", "top", reached["cut"].alias("cut")), "cuts")
        joined = points.join(F.broadcast(cuts), "box").withColumn("v", value)
        upper = F.col("v") > F.col("cut")
        limits = []
        for k, a in enumerate(AXES):
            here = F.col("axis") == k
            limits += [F.when(here & upper, F.col("cut")).otherwise(F.col(f"{a}_lo")).alias(f"{a}_lo"),
                       F.when(here & ~upper, F.col("cut")).otherwise(F.col(f"{a}_hi")).alias(f"{a}_hi")]
        turned = F.pmod(F.col("axis") + 1, F.lit(3)).alias("axis")
        cut = joined.where("top > cut").select(*EVENT, *AXES, F.concat("box", F.when(upper, "1").otherwise("0")).alias("box"), turned, *limits)
        done = cut if done is None else done.union(cut)
        points = stored(joined.where("top <= cut").select(*EVENT, *AXES, "box", turned, *LIMITS, (tried + 1).alias("tries")), "uncut")
        if points.isEmpty():
            return done
    return done.union(points.select(*EVENT, *AXES, "box", F.lit(-1).alias("axis"), *LIMITS))


def boxes(points: DataFrame) -> DataFrame:
    """``points`` (file_id, event_id, x, y, z) with the box that each falls in, the box's limits and number of points."""
    schema = f"file_id long, event_id long, x double, y double, z double, box string, axis int, {', '.join(f'{c} double' for c in LIMITS)}"
    none = F.lit(None).cast("double")
    points = stored(points.select(*EVENT, *AXES, F.lit("").alias("box"), F.lit(0).alias("axis"), *[none.alias(c) for c in LIMITS]), "points")
    small = None
    while True:
        large = stored(points.groupBy("box").agg(F.count("*").alias("n"), F.first("axis").alias("a")).where(
            (F.col("n") > max(IN_ONE_TASK, FULL)) & (F.col("a") >= 0)).select("box"), "large-boxes")
        rest = points.join(F.broadcast(large), "box", "left_anti").select(points.columns)
        small = rest if small is None else small.union(rest)
        if large.isEmpty():
            break
        points = stored(halved(points.join(F.broadcast(large), "box", "left_semi").select(points.columns)).select(points.columns), "points")
    whole = small.where("axis < 0")
    counted = whole.join(whole.groupBy("box").agg(F.count("*").alias("points")), "box").select(*small.columns, "points")
    return small.where("axis >= 0").groupBy("box").applyInPandas(cut_boxes, f"{schema}, points long").union(counted)


def adaptive_light_table(spark: SparkSession, root: str, campaign: str = S1_SPEC.campaign) -> DataFrame:
    """Each PMT's mean normalised charge per box; all boxes hold about equally many points.

    A point is a particle's place.  Boxes are cut at the median along x, y and z in turn, and their
    names say which side of each cut they lie on.  Limits are null where a box was never cut.
    """
    camp = Campaign(spark, root, campaign)
    photons = camp.per_file(photon_counts(camp.table("configuration")))
    places = vertices(camp.table("particles")).select(*EVENT, *[F.col(f"initial_{a}").alias(a) for a in AXES]).dropna().join(photons, "file_id")
    boxed = stored(boxes(places.select(*EVENT, *AXES)), "boxes")
    charges = integrate_time(filter_sensors(camp.table("sns_response"), sensor_ids(camp.catalog("pmts")))).where("charge IS NOT NULL")
    light = charges.join(photons, "file_id").select(*EVENT, "sensor_id", (F.col("charge").cast("double") / F.col("nphotons").cast("double")).alias("q"))
    return boxed.join(light, EVENT).groupBy("box", "sensor_id").agg(
        *[F.first(c).alias(c) for c in LIMITS], F.first("points").alias("points"), F.avg("q").alias("response"))
