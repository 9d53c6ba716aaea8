"""The observer reports in DuckDB SQL."""

from fieldtally.plans.shared_sql import (
    FIVE_YEARS,
    MONTH,
    UNIQUE_PHOTOS,
    round_half_even,
    rounded_ratio,
)

OBSERVER_ACTIVITY = f"""
SELECT count(*) AS observers, coalesce(sum(n), 0)::BIGINT AS sightings,
       {rounded_ratio("sum(n)", "count(*)", 1, 20)} AS mean_sightings,
       {round_half_even("median(n)")} AS median_sightings,
       count(*) FILTER (n = 1) AS with_1,
       count(*) FILTER (n > 1 AND n <= 10) AS with_2_10,
       count(*) FILTER (n > 10 AND n <= 100) AS with_11_100,
       count(*) FILTER (n > 100 AND n <= 1000) AS with_101_1k,
       count(*) FILTER (n > 1000 AND n <= 10000) AS with_1k_10k,
       count(*) FILTER (n > 10000) AS with_over_10k
FROM (SELECT count(*) AS n FROM sightings JOIN observers USING (observer_id) GROUP BY observer_id)
"""

OBSERVER_GROWTH = f"""
WITH active AS (
    SELECT {MONTH} AS month, count(DISTINCT observer_id) AS active_observers
    FROM sightings WHERE observed_on {FIVE_YEARS} GROUP BY ALL
), arrivals AS (
    SELECT month, count(*) AS arrived
    FROM (SELECT min({MONTH}) AS month FROM sightings GROUP BY observer_id) GROUP BY month
)
SELECT month, active_observers, coalesce(arrived, 0) AS new_observers,
       sum(coalesce(arrived, 0)) OVER (ORDER BY month)::BIGINT AS cumulative_observers
FROM active LEFT JOIN arrivals USING (month)
"""

OBSERVER_DETAIL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, login, name)::INT AS rank_no, login, name,
       count(*) AS activity, count(DISTINCT sighting_uuid) AS sightings, count(DISTINCT taxon_id) AS species,
       count(photo_id) AS photos, min(observed_on) AS first_sighting, max(observed_on) AS latest_sighting
FROM sightings JOIN observers USING (observer_id) LEFT JOIN {UNIQUE_PHOTOS} USING (sighting_uuid)
GROUP BY login, name QUALIFY rank_no <= 50
"""

OBSERVER_DIVERSITY = """
SELECT row_number() OVER (ORDER BY count(DISTINCT taxon_id) DESC, observer_id)::INT AS rank_no, observer_id,
       coalesce(login, 'observer_' || observer_id) AS observer, count(DISTINCT taxon_id) AS species
FROM sightings JOIN observers USING (observer_id) GROUP BY observer_id, login QUALIFY rank_no <= 20
"""
