"""DuckDB SQL equivalents of the prediction jobs, run against views named after the input tables."""

from nextpick.plans.datasets_sql import ARTICLE_CATALOG, hits_sql
from nextpick.plans.examples_sql import (
    ARTICLE,
    CLASSES,
    FILLED_ROWS,
    VALID_LINES,
    fill_defaults_sql,
    vocabulary_size_sql,
    with_features,
)


def _hidden_layer_sql(tensor: str, input_cte: str) -> str:
    return f"""
    SELECT article_no, list(greatest(list_dot_product(signal, weights::DOUBLE[]) + bias, 0) ORDER BY row_no) AS signal
    FROM {input_cte}, model_weights WHERE tensor = '{tensor}' GROUP BY article_no"""


def scoring_ctes(examples_query: str) -> str:
    """Build a WITH clause defining ``given`` (imputed examples with an ``article_no``) and per-class ``scores``."""
    return f"""
    WITH given AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY {ARTICLE}) AS article_no FROM ({examples_query})),
    articles AS (SELECT DISTINCT article_no, {ARTICLE} FROM given),
    inputs AS MATERIALIZED (SELECT article_no, features AS signal FROM ({with_features("FROM articles")})),
    hidden1 AS ({_hidden_layer_sql("hidden1", "inputs")}),
    hidden2 AS ({_hidden_layer_sql("hidden2", "hidden1")}),
    hidden3 AS ({_hidden_layer_sql("hidden3", "hidden2")}),
    logits AS (
        SELECT article_no, row_no AS class_no, list_dot_product(signal, weights::DOUBLE[]) + bias AS logit
        FROM hidden3, model_weights WHERE tensor = 'logits'
    ),
    scores AS (
        SELECT article_no, class_no, entry, logit, odds / sum(odds) OVER (PARTITION BY article_no) AS probability,
            rank() OVER (PARTITION BY article_no ORDER BY logit DESC) AS shared_place,
            row_number() OVER (PARTITION BY article_no ORDER BY logit DESC, class_no) AS place
        FROM (SELECT *, exp(logit - max(logit) OVER (PARTITION BY article_no)) AS odds FROM logits)
        JOIN ({CLASSES}) USING (class_no)
    )"""


def _lines(prefix: str) -> str:
    return f"SELECT * FROM ({VALID_LINES}) WHERE starts_with(file_name, '{prefix}')"


_LABEL_JOIN_CONDITION = (
    "scores.article_no = given.article_no AND entry = next_content_id"
)

_METRICS = """
    avg(-ln(probability)) AS loss, avg((place = 1)::INT) AS accuracy, avg((shared_place <= 10)::INT) AS top_10_accuracy
"""

TENSOR_SUMMARY = f"""
SELECT tensor, count(*) AS row_count, max(len(weights)) AS width, expected_rows, expected_width,
    sum(list_sum([abs(weight::DOUBLE) FOR weight IN weights]) + abs(bias)) AS abs_sum
FROM model_weights JOIN (
    VALUES ('content_embedding', {vocabulary_size_sql("content_ids")} + 1, 10), ('author_embedding', {vocabulary_size_sql("authors")} + 1, 3),
        ('hidden1', 200, 63 + 16 * ({vocabulary_size_sql("categories")} + 1)), ('hidden2', 100, 200), ('hidden3', 50, 100),
        ('logits', {vocabulary_size_sql("content_ids")}, 50)
) expected (tensor, expected_rows, expected_width) USING (tensor)
GROUP BY ALL
"""

PREDICTIONS = f"""{scoring_ctes(FILLED_ROWS)}
SELECT example_id, class_no, entry AS recommended_id, logit, probability
FROM given JOIN scores USING (article_no) WHERE place = 1
"""

TITLED_RECOMMENDATIONS = f"""{scoring_ctes(_lines("test_set"))}, known AS ({ARTICLE_CATALOG})
SELECT line_id, given.content_id, shown.title AS current_title, entry AS recommended_id,
    offered.title AS recommended_title
FROM given JOIN scores USING (article_no)
LEFT JOIN known shown ON shown.content_id = given.content_id
LEFT JOIN known offered ON offered.content_id = entry
WHERE place = 1
"""

SAMPLE_LOGITS = f"""{scoring_ctes(_lines("training_set") + " ORDER BY line_id LIMIT 5")}
SELECT line_id, class_no, content_id, entry AS class_name, logit, probability, place = 1 AS predicted
FROM given JOIN scores USING (article_no)
"""

_SITE_ARTICLES = f"(SELECT * REPLACE (replace(title, ',', '') AS title), content_id AS own_id FROM ({ARTICLE_CATALOG}))"

TOP_TEN_NEXT = f"""{scoring_ctes(fill_defaults_sql(_SITE_ARTICLES))}
SELECT * FROM (
    SELECT own_id AS content_id, row_number() OVER (PARTITION BY own_id ORDER BY scores.place) AS place,
        entry AS recommended_id, probability
    FROM given JOIN scores USING (article_no) WHERE entry <> own_id
)
WHERE place <= 10
"""

UNREAD_NEXT_ARTICLES = f"""{scoring_ctes(fill_defaults_sql(_SITE_ARTICLES))}, known AS ({ARTICLE_CATALOG}),
views AS (
    FROM ({hits_sql("web_sessions")}) WHERE hit_type = 'PAGE' AND visitor_id IS NOT NULL AND content_id IS NOT NULL
),
last_views AS (
    SELECT visitor_id, content_id AS own_id FROM views
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id ORDER BY visit_start DESC, visit_id DESC, hit_number DESC NULLS LAST, content_id DESC
    ) = 1
),
offers AS (
    SELECT last_views.visitor_id, row_number() OVER (PARTITION BY last_views.visitor_id ORDER BY scores.place) AS place,
        own_id AS current_id, shown.title AS current_title, entry AS recommended_id,
        offered.title AS recommended_title, probability
    FROM last_views JOIN given USING (own_id) JOIN scores USING (article_no)
    JOIN known shown ON shown.content_id = own_id
    JOIN known offered ON offered.content_id = entry
    ANTI JOIN views ON views.visitor_id = last_views.visitor_id AND views.content_id = entry
)
FROM offers WHERE place <= 2
"""

HELD_OUT_METRICS = f"""{scoring_ctes(_lines("test_set"))}
SELECT count(entry) AS examples, count(*) - count(entry) AS skipped, {_METRICS}
FROM given LEFT JOIN scores ON {_LABEL_JOIN_CONDITION}
"""

METRICS_BY_CATEGORY = f"""{scoring_ctes(FILLED_ROWS)}
SELECT category, known_article, count(*) AS examples, {_METRICS}
FROM (SELECT *, content_id IN (SELECT entry FROM ({CLASSES})) AS known_article FROM given) given
JOIN scores ON {_LABEL_JOIN_CONDITION}
GROUP BY category, known_article
"""

EXAMPLE_LOSSES = f"""{scoring_ctes(FILLED_ROWS)}
SELECT example_id, -ln(probability) AS loss, shared_place AS label_rank, shared_place <= 10 AS in_top_10,
    place = 1 AS correct
FROM given JOIN scores ON {_LABEL_JOIN_CONDITION}
"""

ARTICLE_EXPOSURE = f"""{scoring_ctes(FILLED_ROWS)}
SELECT entry AS content_id, count(*) FILTER (place = 1) AS times_first,
    count(*) FILTER (place <= 10) AS times_in_top_10,
    count(*) FILTER (entry = next_content_id) AS times_next,
    count(*) FILTER (entry = next_content_id AND place = 1) AS times_correct
FROM ({CLASSES}) LEFT JOIN (SELECT * FROM given JOIN scores USING (article_no)) USING (entry)
GROUP BY entry
"""
