"""Standard errors of group differences when whole persons are drawn anew.

A person can have many stays, so stays are not independent.  Each redraw takes
as many persons as there are, with replacement, and brings all their rows.
Spark sums each person's rows into cells first, and persons are dealt into
blocks of bounded size.  How many draws fall to a block is itself drawn, from
the sizes of all blocks, so the redraws are those of the whole table although
each task sees one block only.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators import curves, fairness

REDRAWS = 1000
PERSONS_PER_BLOCK = 20_000
#: Scores are put into this many ranges of about equally many rows; only the standard error of an area sees them.
SCORE_RANGES = 200
METRICS = ("positive_rate", "tpr", "fpr", "precision", "auc")
CELL = ("gender", "label", "prediction", "score_range")


def person_cells(scored: DataFrame, model: str = "model_name", person: str = "subject_id") -> DataFrame:
    """``rows`` per model, person, gender, label (other than 0 and 1: -1), prediction and range of scores."""
    steps = [k / SCORE_RANGES for k in range(1, SCORE_RANGES)]
    cuts = scored.groupBy(model).agg(F.array_distinct(F.percentile_approx("score", steps, 10_000)).alias("cuts"))
    score_range = F.size(F.filter("cuts", lambda cut: cut <= F.col("score")))
    label = F.when(F.col("label").isin(0, 1), F.col("label")).otherwise(-1)
    return scored.join(cuts, model).groupBy(
        model, person, "gender", label.alias("label"), "prediction", score_range.alias("score_range")
    ).agg(F.count(F.lit(1)).alias("rows"))


def block_of(persons: int, person: str = "subject_id") -> Column:
    return F.pmod(F.xxhash64(person), F.lit(math.ceil(persons / PERSONS_PER_BLOCK))).cast("int")


def redraw_cells(cells: DataFrame, model: str = "model_name", person: str = "subject_id", redraws: int = REDRAWS, seed: int = 42) -> DataFrame:
    """``rows`` per model, redraw and cell.  ``cells`` is read twice, so it should be a stored table.

    What reaches the driver is the number of persons per block.  The same rows
    and seed give the same redraws, in whatever order the rows come.
    """
    people = cells.select(model, person).distinct()
    most = people.groupBy(model).count().agg(F.max("count")).first()[0] or 1
    block = block_of(most, person)
    sizes: dict[str, dict[int, int]] = {}
    for row in people.groupBy(model, block.alias("block")).count().collect():
        sizes.setdefault(row[model], {})[row["block"]] = row["count"]

    def redraw(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, own = key
        blocks = sorted(sizes[name])
        counts = np.array([sizes[name][b] for b in blocks])
        start = [seed, zlib.crc32(name.encode())]
        draws = np.random.default_rng(start).multinomial(counts.sum(), counts / counts.sum(), size=redraws)[:, blocks.index(own)]
        rows = pd.concat(parts).sort_values([person, *CELL])
        who, people_here = pd.factorize(rows[person])
        found, distinct = pd.factorize(pd.MultiIndex.from_frame(rows[list(CELL)]))
        weights = rows["rows"].to_numpy(float)
        rng = np.random.default_rng([*start, own])
        cell_values = distinct.to_frame(index=False, name=list(CELL))
        for number, drawn in enumerate(draws):
            times = np.bincount(rng.integers(len(people_here), size=drawn), minlength=len(people_here))
            total = np.bincount(found, times[who] * weights, len(distinct)).astype("int64")
            out = cell_values.assign(rows=total)[total > 0]
            out.insert(0, "redraw", number)
            out.insert(0, model, name)
            yield out

    kinds = dict(cells.dtypes)
    schema = ", ".join([f"{model} string", "redraw int", *[f"{name} {kinds[name]}" for name in CELL], "rows bigint"])
    drawn = cells.withColumn("block", block).groupBy(model, "block").applyInPandas(redraw, schema)
    return drawn.groupBy(model, "redraw", *CELL).agg(F.sum("rows").alias("rows"))


def redraw_metrics(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """The four rates and the area per ``by`` and gender, from counted cells."""
    keys = [*by, "gender"]
    rows, label, prediction = F.col("rows"), F.col("label"), F.col("prediction")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, rows).otherwise(0))

    hit = prediction == 1
    counts = cells.groupBy(*keys).agg(
        F.sum(rows).alias("n"), F.sum(rows).alias("n_pred"), total(hit).alias("pp"),
        total((label == 1) & hit).alias("tp"), total((label == 0) & hit).alias("fp"),
        total((label == 1) & ~hit).alias("fn"), total((label == 0) & ~hit).alias("tn"),
    )
    points = cells.where("label >= 0").groupBy(*keys, "score_range").agg(total(label == 1).alias("p"), total(label == 0).alias("n"))
    group = Window.partitionBy(*keys)
    down = group.orderBy(F.desc("score_range")).rowsBetween(Window.unboundedPreceding, 0)
    curve = points.select(
        *keys, "p", "n", F.sum("p").over(down).alias("tp"), F.sum("n").over(down).alias("fp"),
        F.sum("p").over(group).alias("pos_total"), F.sum("n").over(group).alias("neg_total"),
    )
    areas = curves.curve_areas(curve, keys).select(*keys, "auc")
    return fairness.with_rates(counts).join(areas, keys, "left").select(*keys, *METRICS)


def differences(metrics: DataFrame, by: Sequence[str], pair: tuple[str, str] = ("M", "F")) -> DataFrame:
    """One row per ``by`` and metric: the first group's value less the second's, NULL where one has none."""
    def value(metric: str, member: str) -> Column:
        return F.max(F.when(F.col("gender") == member, F.col(metric)))

    wide = metrics.groupBy(*by).agg(*[(value(m, pair[0]) - value(m, pair[1])).alias(m) for m in METRICS])
    return wide.unpivot(list(by), list(METRICS), "metric", "difference")
