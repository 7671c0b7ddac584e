"""Expected contents of the merged tables after all batches, as DuckDB SQL over views named after the input tables."""

from nextpick.plans import films_sql
from nextpick.plans.datasets_sql import LATEST_EXPORTS, examples_sql

CURRENT_VISITS = f"""
SELECT visit_id, full_visitor_id AS visitor_id, visit_start, exported_at, coalesce(len(hits), 0) AS hit_count,
    coalesce(len([hit FOR hit IN hits IF hit.hit_type = 'PAGE']), 0) AS page_hits
FROM ({LATEST_EXPORTS})
"""

CURRENT_RATINGS = films_sql.CURRENT_RATINGS

CURRENT_EXAMPLES = examples_sql(f"({LATEST_EXPORTS})")
