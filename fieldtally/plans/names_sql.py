"""The name searches in DuckDB SQL, counting every shared trigram without any pruning."""

from fieldtally.plans.shared_sql import CLADE_MEMBERS


def _trigrams(key: str, text: str, table: str) -> str:
    words = rf"SELECT {key}, '  ' || unnest(regexp_extract_all(lower({text}), '[\pL\pN]+')) || ' ' AS word FROM {table}"
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY {key}) AS size
    FROM (SELECT DISTINCT {key}, substring(word, start, 3) AS trigram
          FROM (SELECT *, unnest(range(1, length(word) - 1)) AS start FROM ({words})))
)"""


def _matches_cte(requests: str) -> str:
    return f"""
WITH scored AS (
    SELECT request_id, taxon_id, count(*) / (q.size + t.size - count(*)) AS similarity
    FROM {_trigrams("request_id", "query_text", requests)} q
    JOIN {_trigrams("taxon_id", "name", "taxa")} t USING (trigram)
    GROUP BY request_id, taxon_id, q.size, t.size HAVING 10 * count(*) >= 3 * (q.size + t.size - count(*))
), matches AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, name, taxon_id)::INT AS rank_no
    FROM scored JOIN taxa USING (taxon_id)
)"""


TAXA_SEARCH = f"""{_matches_cte("(SELECT 1 AS request_id, 'velmorina tesalinda' AS query_text)")}
SELECT rank_no, taxon_id, name, rank, rank_level, active, similarity FROM matches WHERE rank_no <= 20
"""

TAXA_SEARCH_BATCH = f"""{_matches_cte("name_requests")}
SELECT request_id, rank_no, taxon_id, name, rank, active, similarity
FROM matches JOIN name_requests USING (request_id) WHERE rank_no <= coalesce(lim, 20)
"""

NAME_TO_CLADE_REPORT = f"""{_matches_cte("name_requests")}, clades AS (
    SELECT clade_id, count(*) AS found, max(observed_on) AS last_observed
    FROM {CLADE_MEMBERS} JOIN sightings USING (taxon_id) WHERE quality_grade = 'research' GROUP BY clade_id
)
SELECT request_id, taxon_id, name, coalesce(found, 0) AS sightings, last_observed
FROM name_requests
LEFT JOIN (SELECT * FROM matches WHERE rank_no = 1) USING (request_id)
LEFT JOIN clades ON clade_id = taxon_id
"""
