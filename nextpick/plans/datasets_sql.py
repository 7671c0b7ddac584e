"""DuckDB reference queries for the dataset jobs, over views named after the input tables."""


def text_hash_sql(expr: str) -> str:
    """Return SQL that converts the first 15 hex digits of the MD5 of ``expr`` to a BIGINT."""
    return f"('0x' || substr(md5({expr}), 1, 15))::BIGINT"


def _dimension_sql(index: int) -> str:
    return f"list_max([pair.dim_value FOR pair IN hit.custom_dimensions IF pair.dim_index = {index}])"


def hits_sql(sessions: str) -> str:
    """Return SQL that flattens sessions into hits with their raw dimensions, first author and article month."""
    return f"""
    SELECT * EXCLUDE (pieces),
        nullif(split_part(author_list, ',', 1), '') AS author,
        CASE WHEN pieces[1] BETWEEN 1 AND 9999 AND pieces[2] BETWEEN 1 AND 12
            THEN 12 * (pieces[1] - 1970) + pieces[2] - 1 END AS months_since_epoch
    FROM (
        SELECT *, [
            CASE WHEN regexp_full_match(trim(piece, ' '), '[0-9]+') THEN trim(piece, ' ')::BIGINT END
            FOR piece IN string_split(substr(article_date, 1, 7), '.')
        ] AS pieces
        FROM (
            SELECT visit_id, exported_at, visit_start, full_visitor_id AS visitor_id,
                hit.hit_number AS hit_number, hit.hit_type AS hit_type, hit.hit_time AS hit_time,
                {_dimension_sql(10)} AS content_id, {_dimension_sql(7)} AS category, {_dimension_sql(6)} AS title,
                {_dimension_sql(2)} AS author_list, {_dimension_sql(4)} AS article_date
            FROM (SELECT *, unnest(hits) AS hit FROM {sessions})
            WHERE hit IS NOT NULL
        )
    )"""


def reads_sql(sessions: str) -> str:
    """Return SQL that filters hits to article reads and cleans their titles."""
    return f"""
    SELECT * REPLACE (replace(title, ',', '') AS title) FROM ({hits_sql(sessions)})
    WHERE hit_type = 'PAGE' AND visitor_id IS NOT NULL AND content_id IS NOT NULL AND hit_time <> 0"""


def examples_sql(sessions: str) -> str:
    """Return SQL that builds the training and test examples, converting empty strings to null."""
    return f"""
    SELECT nullif(visitor_id, '') AS visitor_id, nullif(content_id, '') AS content_id,
        nullif(category, '') AS category, nullif(title, '') AS title, author, months_since_epoch,
        nullif(following_id, '') AS next_content_id, if(bucket < 9, 'training', 'test') AS set_name
    FROM (
        SELECT *, {text_hash_sql("visitor_id || content_id")} % 10 AS bucket, lead(content_id) OVER (
            PARTITION BY visitor_id ORDER BY hit_time, visit_id, hit_number NULLS FIRST, content_id, exported_at
        ) AS following_id
        FROM ({reads_sql(sessions)})
    )
    WHERE following_id IS NOT NULL"""


HITS = hits_sql("web_sessions")

PAGE_HITS = f"SELECT * FROM ({HITS}) WHERE hit_type = 'PAGE'"

FLAT_HITS = f"SELECT * EXCLUDE (visit_start, author, months_since_epoch) FROM ({HITS})"

ARTICLE_READS = f"""
SELECT visitor_id, visit_id, hit_number, hit_time, content_id, category, title, author, months_since_epoch
FROM ({reads_sql("web_sessions")})
"""

TRAINING_SET = f"SELECT * EXCLUDE (set_name) FROM ({examples_sql('web_sessions')}) WHERE set_name = 'training'"

HELD_OUT_SET = f"SELECT * EXCLUDE (set_name) FROM ({examples_sql('web_sessions')}) WHERE set_name = 'test'"

SEEN_ENTRIES = f"""
SELECT * FROM (
    SELECT unnest(['content_ids', 'categories', 'authors']) AS vocabulary,
        unnest([content_id, category, author]) AS entry, visit_start
    FROM ({PAGE_HITS})
)
WHERE NOT contains(entry, chr(10)) AND NOT contains(entry, chr(13))
"""

NUMBERED_VOCABULARIES = f"""
SELECT vocabulary, entry, row_number() OVER (PARTITION BY vocabulary ORDER BY entry) - 1 AS line_no
FROM ({SEEN_ENTRIES}) GROUP BY vocabulary, entry
"""

VOCABULARY_SIZES = f"""
SELECT vocabulary, count(DISTINCT entry) AS entries
FROM (SELECT unnest(['content_ids', 'categories', 'authors']) AS vocabulary)
LEFT JOIN ({SEEN_ENTRIES}) USING (vocabulary) GROUP BY vocabulary
"""

EXTENDED_VOCABULARIES = f"""
SELECT file_name, entry,
    row_number() OVER (PARTITION BY file_name ORDER BY listed.line_no NULLS LAST, entry) - 1 AS line_no,
    listed.line_no IS NULL AS is_new
FROM vocabulary_lines listed
FULL JOIN (SELECT DISTINCT vocabulary || '.txt' AS file_name, entry FROM ({SEEN_ENTRIES})) USING (file_name, entry)
"""

DATASET_SIZES = f"""
WITH written AS (
    SELECT vocabulary AS output_name, NULL AS next_content_id FROM ({NUMBERED_VOCABULARIES})
    UNION ALL SELECT set_name || '_set', next_content_id FROM ({examples_sql("web_sessions")})
)
SELECT outputs.output_name, count(written.output_name) AS records,
    CASE WHEN outputs.output_name IN ('training_set', 'test_set') THEN count(DISTINCT next_content_id) END
        AS distinct_labels
FROM (SELECT unnest(['content_ids', 'categories', 'authors', 'training_set', 'test_set']) AS output_name) outputs
LEFT JOIN written ON written.output_name = outputs.output_name
GROUP BY outputs.output_name
"""

LATEST_EXPORTS = """
SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY exported_at DESC) = 1
"""

WITHIN_VISIT_PAIRS = f"""
SELECT visit_id, visitor_id, hit_number, content_id,
    lead(content_id) OVER (PARTITION BY visit_id ORDER BY hit_number NULLS FIRST, content_id) AS next_content_id
FROM ({hits_sql(f"({LATEST_EXPORTS})")})
WHERE hit_type = 'PAGE' AND content_id IS NOT NULL
QUALIFY next_content_id IS NOT NULL
"""


def _most_frequent_join_sql(column: str) -> str:
    return f"""
    LEFT JOIN (
        SELECT content_id, {column} FROM viewed WHERE {column} IS NOT NULL GROUP BY content_id, {column}
        QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY count(*) DESC, {column} DESC) = 1
    ) USING (content_id)"""


ARTICLE_CATALOG = f"""
WITH viewed AS (SELECT * FROM ({PAGE_HITS}) WHERE content_id IS NOT NULL)
SELECT content_id, title, category, author, months_since_epoch, page_hits, visitors, title_variants
FROM (
    SELECT content_id, count(*) AS page_hits, count(DISTINCT visitor_id) AS visitors,
        count(DISTINCT title) AS title_variants
    FROM viewed GROUP BY content_id
) {_most_frequent_join_sql("title")} {_most_frequent_join_sql("category")} {_most_frequent_join_sql("author")} {_most_frequent_join_sql("months_since_epoch")}
"""
