"""Species-area relationships for herps: how species richness grows with area.

Curves are fitted to all cells through their sufficient statistics. Cells at the same scale and latitude have the
same area, and least squares needs only their count, sum and sum of squares. Spark aggregates these to at most a few
thousand rows per group regardless of input size; each curve is then fitted in its own task.
"""

import sys
import warnings
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.functions import grid
from fieldtally.functions.curves import FAMILIES, FitResult, fit_curve, predict
from fieldtally.functions.geodesy import cell_area_km2
from fieldtally.functions.numbers import ratio
from fieldtally.functions.selections import Grades, has_grade
from fieldtally.operators.sizing import spread
from fieldtally.plans.summaries import COUNT_COLUMN, get_summary, explode_species_sets
from fieldtally.presets import AREA_SCALES, HERP_GROUPS, RESEARCH_ONLY, SITE_SIZE
from fieldtally.sources.tables import Source, open_tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUPS = ("total", *HERP_GROUPS)
MIN_CELLS = 3
REFERENCE_AREA_KM2 = 1000.0
# Cells entirely outside the valid coordinate range have zero area. This floor keeps the logarithm finite.
MIN_AREA_KM2 = 1e-300


def species_area_table(
    spark: SparkSession, source: Source, grades: Grades = RESEARCH_ONLY
) -> DataFrame:
    """Return the species-area summary for the given grades, with one row per cell and grade."""
    return get_summary(open_tables(spark, source), "species_area").where(
        has_grade(grades)
    )


def species_area_scale_check(
    spark: SparkSession, source: Source, grade: str = "research", min_weight: int = 3
) -> DataFrame:
    """Return the cell count, area range, and mean and maximum species count for each scale.

    Undersampled cells, with a weight below ``min_weight``, are excluded. A cell's weight is the sum over its
    sites of sighting count times species count.
    """
    species_sets_df = get_summary(open_tables(spark, source), "species_sets").where(
        has_grade((grade,))
    )
    cells_df = (
        explode_species_sets(species_sets_df)
        .select(grid.coarser_nodes(SITE_SIZE, AREA_SCALES), "taxon_id", COUNT_COLUMN)
        .groupBy("scale_deg", "row", "col")
        .agg(
            F.count_distinct("taxon_id").alias("species"),
            F.sum(COUNT_COLUMN).alias("weight"),
        )
        .where(F.col("weight") >= min_weight)
        .select("scale_deg", *grid.node_degrees("scale_deg"), "species")
        .withColumn("area", cell_area_km2())
    )
    return cells_df.groupBy("scale_deg").agg(
        F.count("*").alias("n_cells"),
        F.min("area").alias("min_area_km2"),
        F.max("area").alias("max_area_km2"),
        ratio(F.sum("species"), F.count("*"), places=1, digits=12).alias(
            "mean_species"
        ),
        F.max("species").alias("max_species"),
    )


def _aggregate_by_area(spark: SparkSession, source: Source, grade: str) -> DataFrame:
    """Aggregate species counts per group and ``area`` into ``cells``, ``mean`` and ``scatter``.

    ``scatter`` is the sum of squared deviations from the mean. A null placeholder row per group keeps groups
    with no data in the result.
    """
    area_stats_df = (
        species_area_table(spark, source, (grade,))
        .withColumnsRenamed({f"{name}_species": name for name in GROUPS})
        .unpivot("cell_area_km2", list(GROUPS), "group_name", "species")
        .groupBy("group_name", F.col("cell_area_km2").alias("area"))
        .agg(
            F.count("*").alias("cells"),
            F.avg("species").alias("mean"),
            F.expr("var_pop(species) * count(*) AS scatter"),
        )
    )
    placeholders_df = spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(GROUPS))).alias("group_name")
    )
    return area_stats_df.unionByName(placeholders_df, allowMissingColumns=True)


def _log_area(areas: Sequence[float]) -> np.ndarray:
    return np.log(np.maximum(areas, MIN_AREA_KM2) / REFERENCE_AREA_KM2)


def _fit_group_curve(
    group_pdf: pd.DataFrame, model: str
) -> tuple[dict, FitResult | None]:
    """Return a group's goodness-of-fit metrics and its fit, which is None with too few cells or zero variance."""
    sorted_pdf = group_pdf.dropna().sort_values("area")
    area, cells, mean, within_ss = (
        sorted_pdf[["area", "cells", "mean", "scatter"]].to_numpy(float).T
    )
    metrics = {
        "group_name": group_pdf["group_name"].iloc[0],
        "cells": int(cells.sum()),
        "rss": None,
        "r_squared": None,
    }
    if cells.sum() < MIN_CELLS:
        return metrics, None
    total_ss = within_ss.sum() + cells @ (mean - np.average(mean, weights=cells)) ** 2
    if total_ss == 0:
        return metrics, None
    fit = fit_curve(FAMILIES[model], _log_area(area), mean, cells)
    rss = within_ss.sum() + fit.misfit
    return metrics | {"rss": rss, "r_squared": 1 - rss / total_ss}, fit


def species_area_fit(
    spark: SparkSession, source: Source, grade: str = "research"
) -> DataFrame:
    """Fit the power law ``species = c * area ** z`` to each group by least squares, with area in square kilometres.

    A fit that does not converge emits a warning, and is flagged in :func:`species_area_model_average`.
    """

    def fit_power_law(group_pdf: pd.DataFrame) -> pd.DataFrame:
        metrics, fit = _fit_group_curve(group_pdf, "power")
        if fit and not fit.converged:
            warnings.warn(
                f"the power law of {metrics['group_name']} has not converged",
                RuntimeWarning,
            )
        z = fit and fit.shapes[0]
        return pd.DataFrame(
            [metrics | {"c": fit and fit.weights[0] / REFERENCE_AREA_KM2**z, "z": z}]
        )

    schema = "group_name string, cells bigint, c double, z double, rss double, r_squared double"
    return (
        _aggregate_by_area(spark, source, grade)
        .groupBy("group_name")
        .applyInPandas(fit_power_law, schema)
    )


def species_area_model_average(
    spark: SparkSession,
    source: Source,
    grade: str = "research",
    areas_km2: Sequence[float] = (100.0, 1000.0, 10_000.0),
) -> DataFrame:
    """Fit every curve family to each group, and average their predictions by Akaike weight.

    Returns one row per group, ``model`` and area. ``weight`` is the Akaike weight derived from ``aicc``, and
    sums to 1 per group and area. ``averaged_species`` is the weighted mean of the models'
    ``predicted_species``. A model with too many parameters for the cell count gets a null weight. A model that
    has not ``converged``, usually because it tends to a simpler family in the limit, contributes its best fit so far.
    """
    areas = np.array(areas_km2, dtype=float)

    def fit_family(group_pdf: pd.DataFrame) -> pd.DataFrame:
        model = group_pdf["model"].iloc[0]
        metrics, fit = _fit_group_curve(group_pdf, model)
        return pd.DataFrame({"area_km2": areas}).assign(
            **metrics,
            model=model,
            converged=fit and fit.converged,
            parameters=fit and len(fit.shapes) + len(fit.weights),
            predicted_species=fit and predict(FAMILIES[model], fit, _log_area(areas)),
        )

    inputs_df = _aggregate_by_area(spark, source, grade).withColumn(
        "model", F.explode(F.lit(list(FAMILIES)))
    )
    schema = (
        "group_name string, model string, area_km2 double, cells bigint, parameters int, "
        "rss double, r_squared double, predicted_species double, converged boolean"
    )
    fits_df = (
        spread(inputs_df, "group_name", "model")
        .groupBy("group_name", "model")
        .applyInPandas(fit_family, schema)
    )
    # The error variance is also estimated, so it counts as an additional parameter.
    aicc_expr = """if(cells > parameters + 2,
                 cells * (ln(2 * pi() * greatest(rss, 1e-12D) / cells) + 1)
                 + 2 * (parameters + 1) * cells / (cells - parameters - 2), NULL)"""
    window = Window.partitionBy("group_name", "area_km2")
    return (
        fits_df.withColumn("aicc", F.expr(aicc_expr))
        .withColumn("weight", F.exp((F.min("aicc").over(window) - F.col("aicc")) / 2))
        .withColumn("weight", F.col("weight") / F.sum("weight").over(window))
        .withColumn(
            "averaged_species", F.sum(F.expr("weight * predicted_species")).over(window)
        )
    )
