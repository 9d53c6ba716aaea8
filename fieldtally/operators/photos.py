"""Deduplicate and count photos. The source data contains duplicate photo IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.schemas import PHOTOS

# For each photo ID, keep the first row in ascending order of these columns, nulls last.
DEDUPE_ORDER = [
    "sighting_uuid",
    "photo_uuid",
    "observer_id",
    "extension",
    "license",
    "width",
    "height",
    "position",
]


def dedupe_photos(
    photos: DataFrame, through: str = DEDUPE_ORDER[-1], per: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per photo ID, with the original row count as ``copies``.

    Later columns in ``DEDUPE_ORDER`` cannot affect the values chosen for earlier ones, so callers that only
    need columns up to ``through`` avoid scanning and shuffling the rest. Partial aggregation deduplicates
    within each task first, however skewed the IDs are.
    """
    sort_columns = DEDUPE_ORDER[: DEDUPE_ORDER.index(through) + 1]
    sort_key = ", ".join(
        f"isnull({name}), {name}" if PHOTOS[name].nullable else name
        for name in sort_columns
    )
    deduped = photos.groupBy(*per, "photo_id").agg(
        F.expr(f"min(struct({sort_key})) AS kept"), F.count("*").alias("copies")
    )
    output_columns = [
        name for name in PHOTOS.names if name in ("photo_id", *sort_columns)
    ]
    return deduped.select(
        *per,
        *(name if name == "photo_id" else f"kept.{name}" for name in output_columns),
        "copies",
    )


def photos_per_sighting(unique_photos: DataFrame) -> DataFrame:
    """Return ``photo_count`` for every sighting that has a photo."""
    return unique_photos.groupBy("sighting_uuid").agg(F.count("*").alias("photo_count"))
