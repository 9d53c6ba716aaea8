"""SQL fragments shared by the DuckDB reference queries."""

FIVE_YEARS = "BETWEEN DATE '2021-05-01' AND DATE '2026-05-01'"
TEN_YEARS = "BETWEEN DATE '2016-05-01' AND DATE '2026-05-01'"
MONTH = "date_trunc('month', observed_on)::DATE"
HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"
IN_STUDY_AREA = "latitude BETWEEN 10 AND 11 AND longitude BETWEEN -84.5 AND -83.5"
PARENT_ID = "try_cast(regexp_extract(ancestry, '(?:^|/)([0-9]+)$', 1) AS BIGINT)"

UNIQUE_PHOTOS = """(
    SELECT * FROM photos
    QUALIFY row_number() OVER (
        PARTITION BY photo_id
        ORDER BY sighting_uuid, photo_uuid, observer_id, extension, license, width, height, position) = 1
)"""

AREA_SCALES = "unnest([0.1, 0.2, 0.4, 0.8, 1.6]) AS scale_deg"


def in_clade(clade_id: int) -> str:
    return f"(taxon_id = {clade_id} OR '/' || coalesce(ancestry, '') || '/' LIKE '%/{clade_id}/%')"


def round_half_even(value: str) -> str:
    return f"CASE WHEN abs({value} - trunc({value})) = 0.5 THEN 2 * round({value} / 2) ELSE round({value}) END::BIGINT"


def grid_index(value: str, size: float | str) -> str:
    return round_half_even(f"(({value})::DOUBLE / {size}::DOUBLE)")


def grid_node_columns(size: float | str) -> str:
    return ", ".join(
        f"({grid_index(coordinate, size)} * {size})::DECIMAL(7, 1) AS node_{coordinate[:3]}"
        for coordinate in ("latitude", "longitude")
    )


def rounded_ratio(numerator: str, denominator: str, places: int, digits: int) -> str:
    """Build SQL for a ratio rounded half up, using integer arithmetic because DuckDB divides decimals as doubles."""
    unscaled_value = f"(2 * {10**places} * ({numerator})::HUGEINT + {denominator}) // nullif(2 * {denominator}, 0)"
    return f"(({unscaled_value})::DECIMAL(30, 0) * {10**-places:.{places}f})::DECIMAL({digits}, {places})"


def percent(numerator: str, denominator: str, places: int = 1, digits: int = 5) -> str:
    return rounded_ratio(f"100 * {numerator}", denominator, places, digits)


def _scaled_node(coordinate: str) -> str:
    site_coordinate = f"{grid_index(coordinate, 0.1)} * 0.1::DOUBLE"
    return f"({grid_index(site_coordinate, 'scale_deg')} * scale_deg)::DECIMAL(7, 1)"


SCALED_NODES = (
    f"{_scaled_node('latitude')} AS node_lat, {_scaled_node('longitude')} AS node_lon"
)

HERP_SIGHTINGS = f"""(
    SELECT *, {in_clade(20978)} AS amphibia, {in_clade(26036)} AS reptilia,
           {in_clade(20979)} AS anura, {in_clade(26718)} AS caudata,
           {in_clade(39532)} AS testudines, {in_clade(85553)} AS serpentes
    FROM sightings JOIN taxa USING (taxon_id)
    WHERE amphibia OR reptilia
)"""

CLADE_MEMBERS = """(
    SELECT DISTINCT clade.taxon_id AS clade_id, member.taxon_id, member.rank
    FROM (SELECT *, unnest(list_append(string_split(coalesce(ancestry, ''), '/'), taxon_id::VARCHAR)) AS element
          FROM taxa) member
    JOIN taxa clade ON clade.taxon_id::VARCHAR = member.element
)"""
