"""DuckDB reference queries for the final state of the streaming tables, over views named after the input tables."""

from nextpick.plans import films_sql
from nextpick.plans.datasets_sql import PAGE_HITS, SEEN_ENTRIES
from nextpick.plans.examples_sql import fill_defaults_sql
from nextpick.plans.predictions_sql import scoring_ctes

VOCABULARY_REGISTER = f"""
SELECT vocabulary, entry, min(visit_start) AS first_seen, max(visit_start) AS last_seen
FROM ({SEEN_ENTRIES}) GROUP BY vocabulary, entry
"""

_VIEWS = f"""
SELECT DISTINCT visitor_id, visit_id, hit_number, visit_start + to_milliseconds(hit_time) AS viewed_at, content_id
FROM ({PAGE_HITS}) WHERE hit_time IS NOT NULL AND content_id IS NOT NULL
"""

CLOCK_ORDER_PAIRS = f"""
SELECT visitor_id, viewed_at, content_id, lead(content_id) OVER (
    PARTITION BY visitor_id ORDER BY viewed_at, visit_id, hit_number NULLS FIRST, content_id
) AS next_content_id
FROM ({_VIEWS}) WHERE visitor_id IS NOT NULL QUALIFY next_content_id IS NOT NULL
"""

HOURLY_VIEWS = f"""
SELECT date_trunc('hour', viewed_at) AS hour_start, content_id, count(*) AS view_count,
    count(DISTINCT visitor_id) AS visitors
FROM ({_VIEWS}) GROUP BY ALL
"""

_ARTICLE_HITS = f"""(
    SELECT * REPLACE (replace(title, ',', '') AS title), content_id AS viewed_id
    FROM ({PAGE_HITS}) WHERE content_id IS NOT NULL
)"""

VIEW_RECOMMENDATIONS = f"""{scoring_ctes(fill_defaults_sql(_ARTICLE_HITS))}
SELECT visit_id, exported_at, hit_number, viewed_id AS content_id, entry AS recommended_id, probability
FROM given JOIN scores USING (article_no) WHERE place = 1
"""

GENRE_PROFILES = films_sql.GENRE_PROFILES
