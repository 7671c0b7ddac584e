"""DuckDB reference queries for the model-free article recommenders, over views named after the input tables."""

from nextpick.plans.datasets_sql import ARTICLE_CATALOG, ARTICLE_READS, PAGE_HITS
from nextpick.plans.examples_sql import VALID_LINES

TOP_TRANSITIONS = f"""
SELECT content_id, row_number() OVER (PARTITION BY content_id ORDER BY count(*) DESC, next_content_id) AS place,
    next_content_id, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY content_id) AS share
FROM (
    SELECT content_id, lead(content_id) OVER (
        PARTITION BY visitor_id ORDER BY hit_time, visit_id, hit_number NULLS FIRST, content_id
    ) AS next_content_id
    FROM ({ARTICLE_READS})
)
WHERE next_content_id IS NOT NULL GROUP BY content_id, next_content_id QUALIFY place <= 10
"""

BASELINE_METRICS = f"""
WITH decoded AS ({VALID_LINES}),
training AS (SELECT * FROM decoded WHERE starts_with(file_name, 'training_set')),
popular AS (
    SELECT list(next_content_id ORDER BY times DESC, next_content_id)[1:10] AS offer
    FROM (SELECT next_content_id, count(*) AS times FROM training GROUP BY ALL)
),
follows AS (
    SELECT content_id, list(next_content_id ORDER BY times DESC, next_content_id)[1:10] AS offer
    FROM (SELECT content_id, next_content_id, count(*) AS times FROM training GROUP BY ALL) GROUP BY content_id
),
places AS (
    SELECT unnest(['popular', 'follows']) AS baseline, unnest([
        coalesce(list_position(popular.offer, next_content_id), 0),
        coalesce(list_position(coalesce(follows.offer, popular.offer), next_content_id), 0)
    ]) AS place
    FROM decoded LEFT JOIN follows USING (content_id), popular WHERE starts_with(file_name, 'test_set')
)
SELECT baseline, count(place) AS examples, avg((place = 1)::INT) AS accuracy, avg((place > 0)::INT) AS top_10_accuracy
FROM (SELECT unnest(['popular', 'follows']) AS baseline) LEFT JOIN places USING (baseline) GROUP BY baseline
"""

UNREAD_ARTICLES = f"""
WITH features AS (
    SELECT * FROM (
        SELECT content_id, unnest(['category ' || category, 'author ' || author]) AS feature FROM ({ARTICLE_CATALOG})
    ) WHERE feature IS NOT NULL
),
rated AS (
    SELECT visitor_id, content_id, count(*) AS rating FROM ({PAGE_HITS}) WHERE visitor_id IS NOT NULL GROUP BY ALL
),
profiles AS (
    SELECT visitor_id, feature, sum(rating) AS raw, sum(sum(rating)) OVER (PARTITION BY visitor_id) AS total
    FROM rated JOIN features USING (content_id) GROUP BY visitor_id, feature
),
scores AS (
    SELECT visitor_id, content_id, sum(raw) / max(total) AS score
    FROM profiles JOIN features USING (feature) GROUP BY ALL
)
SELECT visitor_id, row_number() OVER (PARTITION BY visitor_id ORDER BY score DESC, content_id) AS place,
    content_id, score
FROM scores ANTI JOIN rated USING (visitor_id, content_id) QUALIFY place <= 2
"""

SIMILAR_ARTICLES = f"""
WITH words AS (SELECT content_id, unnest(string_split(replace(title, ',', ''), ' ')) AS word FROM ({ARTICLE_CATALOG})),
sums AS (
    SELECT content_id, position, sum(component) AS component
    FROM (
        SELECT content_id, unnest(range(50)) AS position, unnest(embedding)::DOUBLE AS component
        FROM words JOIN word_vectors USING (word) WHERE word <> ''
    )
    GROUP BY content_id, position
),
vectors AS (
    SELECT content_id, list(component ORDER BY position) AS components
    FROM sums GROUP BY content_id HAVING bool_or(component <> 0)
),
compared AS (
    SELECT own.content_id, other.content_id AS similar_id,
        list_cosine_similarity(own.components, other.components) AS similarity
    FROM vectors own JOIN vectors other ON own.content_id <> other.content_id
)
SELECT content_id, row_number() OVER (PARTITION BY content_id ORDER BY round(similarity, 9) DESC, similar_id) AS place,
    similar_id, similarity
FROM compared QUALIFY place <= 5
"""
