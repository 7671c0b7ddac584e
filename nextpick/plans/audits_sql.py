"""DuckDB reference queries for the audit jobs, over views named after the input tables."""

from nextpick.plans.datasets_sql import HITS, PAGE_HITS, SEEN_ENTRIES, text_hash_sql
from nextpick.plans.examples_sql import (
    CLASSES,
    FILLED_ROWS,
    PARSED_LINES,
    vocabulary_size_sql,
)

HIT_OUTCOMES = f"""
WITH checked AS (
    SELECT visitor_id, CASE WHEN hit_type IS DISTINCT FROM 'PAGE' THEN 'not_page'
        WHEN visitor_id IS NULL THEN 'no_visitor' WHEN hit_time IS NULL THEN 'null_time'
        WHEN hit_time = 0 THEN 'zero_time' WHEN content_id IS NULL THEN 'no_content_id' END AS dropped
    FROM ({HITS})
),
judged AS (
    SELECT coalesce(dropped, if(row_number() OVER (PARTITION BY dropped, visitor_id) = 1, 'last_read', 'example'))
        AS fate
    FROM checked
)
SELECT outcome, count(fate) AS hit_count, count(fate) / (SELECT nullif(count(*), 0) FROM judged) AS share
FROM (
    SELECT unnest(['not_page', 'no_visitor', 'null_time', 'zero_time', 'no_content_id', 'last_read', 'example'])
        AS outcome
)
LEFT JOIN judged ON fate = outcome
GROUP BY outcome
"""

DIMENSION_USAGE = """
WITH pairs AS MATERIALIZED (
    SELECT hit_no, unnest(hit.custom_dimensions, recursive := true)
    FROM (SELECT hit, row_number() OVER () AS hit_no FROM (SELECT unnest(hits) AS hit FROM web_sessions))
    WHERE hit.hit_type = 'PAGE'
)
SELECT dim_index, count(*) AS entries, count(*) - count(dim_value) AS null_entries,
    count(DISTINCT hit_no) FILTER (variety > 0) AS hits_with_value,
    count(DISTINCT hit_no) FILTER (variety > 1) AS conflicting_hits, count(DISTINCT dim_value) AS distinct_values
FROM pairs JOIN (SELECT hit_no, dim_index, count(DISTINCT dim_value) AS variety FROM pairs GROUP BY ALL)
USING (hit_no, dim_index)
GROUP BY dim_index
"""

ARTICLE_DATES = f"""
SELECT article_date, count(*) AS page_hits, months_since_epoch IS NOT NULL AS well_formed, months_since_epoch
FROM ({PAGE_HITS}) WHERE article_date IS NOT NULL GROUP BY article_date, months_since_epoch
"""

VOCABULARY_DRIFT = f"""
SELECT vocabulary, entry, CASE WHEN line_no IS NULL THEN 'new' WHEN seen IS NULL THEN 'gone' ELSE 'kept' END AS status,
    line_no, coalesce(seen, 0) AS page_hits
FROM (SELECT vocabulary, entry, count(*) AS seen FROM ({SEEN_ENTRIES}) GROUP BY ALL)
FULL JOIN (SELECT replace(file_name, '.txt', '') AS vocabulary, entry, line_no FROM vocabulary_lines)
USING (vocabulary, entry)
"""

SPLIT_BALANCE = f"""
SELECT bucket, CASE bucket WHEN -1 THEN 'neither' WHEN 9 THEN 'test' ELSE 'training' END AS set_name,
    count(*) AS examples, count(*) / (SELECT count(*) FROM example_rows) AS share,
    count(DISTINCT split_key) AS split_keys, max(key_examples) AS largest_key_examples
FROM (
    SELECT split_key, coalesce({text_hash_sql("split_key")} % 10, -1) AS bucket,
        count(split_key) OVER (PARTITION BY split_key) AS key_examples
    FROM (SELECT visitor_id || content_id AS split_key FROM example_rows)
)
GROUP BY bucket
"""

FIELD_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, count(*) - count(given) AS missing, count(given) AS present,
        count(DISTINCT given) AS distinct_values,
        avg({"given::BIGINT" if name == "months_since_epoch" else "NULL::BIGINT"}) AS mean_value
    FROM (SELECT nullif({name}::VARCHAR, '') AS given FROM example_rows)
    """
    for name in (
        "visitor_id",
        "content_id",
        "category",
        "title",
        "author",
        "months_since_epoch",
        "next_content_id",
    )
)

BUCKET_COLLISIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS field_name, *, count(*) OVER (PARTITION BY bucket) - 1 AS sharing_values,
        (sum(examples) OVER (PARTITION BY bucket) - examples)::BIGINT AS sharing_examples
    FROM (
        SELECT {name} AS field_value, {text_hash_sql(name)} % ({vocabulary_size_sql(name + "s")} + 1) AS bucket, count(*) AS examples
        FROM ({FILLED_ROWS}) GROUP BY {name}
    )
    """ for name in ("content_id", "author"))

MISSING_WORDS = """
SELECT token, count(*) AS occurrences, count(DISTINCT example_id) AS examples, count(DISTINCT title) AS titles
FROM (SELECT example_id, title, unnest(string_split(title, ' ')) AS token FROM example_rows)
WHERE token <> '' AND token NOT IN (SELECT word FROM word_vectors)
GROUP BY token
"""

REJECTED_LINES = f"""
SELECT line_id, file_name, line_text, coalesce(judged.reason, 'unknown_label') AS reason
FROM ({PARSED_LINES}) judged
WHERE judged.reason IS NOT NULL
    OR coalesce(nullif(next_content_id, ''), 'Unknown') NOT IN (SELECT entry FROM ({CLASSES}))
"""

REJECTED_RATINGS = """
SELECT rating_id, viewer_id, film_id, reason, count(*) AS copies
FROM (
    SELECT *, CASE WHEN viewer_id IS NULL THEN 'no_viewer' WHEN film_id IS NULL THEN 'no_film'
        WHEN film_id NOT IN (SELECT film_id FROM films) THEN 'unknown_film' WHEN rating IS NULL THEN 'no_rating'
        WHEN rating NOT BETWEEN 0 AND 10 THEN 'out_of_range' END AS reason
    FROM film_ratings
)
WHERE reason IS NOT NULL GROUP BY ALL
"""
