"""Compare species-area curve fits with a brute-force search over per-cell data."""

import random

import numpy as np
import pytest

from fieldtally.functions.curves import FAMILIES, FitResult, fit_curve, predict
from fieldtally.plans.species_area import (
    GROUPS,
    species_area_fit,
    species_area_model_average,
)
from fieldtally.plans.species_area_sql import SPECIES_AREA_TABLE
from tests.building import make_sighting, write_tables
from tests.comparing import run_sql

FROGS = [
    {"taxon_id": taxon_id, "ancestry": "900/20978/20979", "rank": "species"}
    for taxon_id in range(400)
]


def _write_uniform_survey(folder, seed: int, count: int = 6000):
    """Write spatially uniform sightings with a few common species and many rare ones."""
    rng = random.Random(seed)
    species = rng.choices(range(400), [1 / (rank + 1) for rank in range(400)], k=count)
    sightings = [
        make_sighting(
            i,
            rng.uniform(-2.4, 2.4),
            rng.uniform(-2.4, 2.4),
            taxon_id=taxon_id,
            quality_grade="research",
        )
        for i, taxon_id in enumerate(species)
    ]
    return write_tables(folder, sightings=sightings, taxa=FROGS)


def _least_squared_error(area: np.ndarray, species: np.ndarray) -> float:
    """Return the minimum power-law residual sum of squares from a grid search over exponents.

    Cells outside the valid coordinate range have zero area, so only positive exponents are tried if any are present.
    """
    terms = (area**z for z in np.linspace(-2, 3, 5001) if z > 0.05 or area.all())
    return min(
        species @ species - (term @ species) ** 2 / (term @ term) for term in terms
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_power_law_fit_minimises_squared_error(spark, request, tables):
    folder = request.getfixturevalue(tables)
    cells = run_sql(SPECIES_AREA_TABLE, folder).to_pandas()
    fits = species_area_fit(spark, folder).collect()
    assert sorted(fit.group_name for fit in fits) == sorted(GROUPS)
    for fit in fits:
        area = cells["cell_area_km2"].to_numpy()
        species = cells[f"{fit.group_name}_species"].to_numpy(float)
        assert fit.cells == len(cells)
        if species.var() == 0:
            assert fit[2:] == (None, None, None, None)
            continue
        assert fit.rss == pytest.approx(
            ((species - fit.c * area**fit.z) ** 2).sum(), rel=1e-9
        )
        assert fit.rss <= _least_squared_error(area, species) * (1 + 1e-9)
        assert fit.r_squared == pytest.approx(
            1 - fit.rss / (species.var() * len(cells))
        )


def test_fit_is_null_for_empty_or_constant_input(spark, empty_dir, tmp_path):
    for folder, cell_count in [
        (empty_dir, 0),
        (_write_uniform_survey(tmp_path, seed=0, count=1), 5),
    ]:
        expected = [
            (name, cell_count, None, None, None, None) for name in sorted(GROUPS)
        ]
        assert sorted(species_area_fit(spark, folder).collect()) == expected
        assert (
            species_area_model_average(spark, folder)
            .where("averaged_species IS NOT NULL")
            .isEmpty()
        )


@pytest.mark.parametrize("model", FAMILIES)
def test_each_model_family_recovers_its_synthetic_curve(model):
    family = FAMILIES[model]
    x = np.linspace(-2, 3.5, 40)
    shape_params = np.array(
        [0.83 * grid[len(grid) // 2 + 1] for grid in family.shape_grids]
    )
    means = predict(
        family,
        FitResult(
            shape_params, np.array([7.0, 2.0])[: len(family.terms(x, *shape_params))], 0
        ),
        x,
    )
    assert predict(
        family, fit_curve(family, x, means, np.ones(40)), x
    ) == pytest.approx(means, abs=1e-3 * means.max())


def test_model_average_predicts_held_out_data(spark, tmp_path):
    held_out = run_sql(
        SPECIES_AREA_TABLE, _write_uniform_survey(tmp_path / "held_out", seed=2)
    ).to_pandas()
    per_scale = held_out.groupby("scale_deg")[["cell_area_km2", "total_species"]].mean()
    areas = tuple(per_scale["cell_area_km2"])
    models = species_area_model_average(
        spark, _write_uniform_survey(tmp_path / "fitted", seed=1), areas_km2=areas
    )
    per_area = models.where("group_name = 'total'").toPandas().groupby("area_km2")
    assert list(per_area.size()) == 5 * [len(FAMILIES)]
    assert list(per_area["weight"].sum()) == pytest.approx(5 * [1])
    assert list(per_area["averaged_species"].first()) == pytest.approx(
        list(per_scale["total_species"]), rel=0.15
    )


def test_fit_reports_non_convergence_at_max_steps(monkeypatch):
    x = np.linspace(-2, 2, 9)
    points = x, 3 * np.exp(0.3123 * x), np.ones(9)
    assert fit_curve(FAMILIES["power"], *points).converged
    monkeypatch.setattr("fieldtally.functions.curves.MAX_STEPS", 1)
    assert not fit_curve(FAMILIES["power"], *points).converged
