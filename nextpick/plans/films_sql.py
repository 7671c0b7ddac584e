"""Expected output of the film jobs, as DuckDB SQL over views named after the input tables."""

CURRENT_RATINGS = """
SELECT viewer_id, film_id, rating::DOUBLE AS rating, rated_at, rating_id
FROM film_ratings
WHERE viewer_id IS NOT NULL AND film_id IN (SELECT film_id FROM films) AND rating BETWEEN 0 AND 10
QUALIFY row_number() OVER (PARTITION BY viewer_id, film_id ORDER BY rated_at DESC, rating_id DESC) = 1 AND rating > 0
"""

MATRIX_RATINGS = """
SELECT viewer_id, film_id, film_no, rating::DOUBLE AS rating
FROM (SELECT viewer_id, unnest(range(len(ratings))) AS film_no, unnest(ratings) AS rating FROM rating_matrix)
JOIN films USING (film_no) WHERE rating > 0 AND rating <= 10
"""

_GENRES = """
SELECT film_id, genre_no AS feature FROM films JOIN genres ON genre_no >= 0 AND genre_flags[genre_no + 1] = 1
"""

_KEYWORDS = "SELECT DISTINCT * FROM (SELECT film_id, unnest(keywords) AS feature FROM films) WHERE feature <> ''"


def _scoring_ctes(ratings_sql: str, features_sql: str = _GENRES) -> str:
    """Return a WITH clause defining ``rated``, ``features``, ``profiles``, and ``scores`` for every viewer and film."""
    return f"""
    WITH rated AS (SELECT viewer_id, film_id, rating FROM ({ratings_sql})), features AS ({features_sql}),
    profiles AS (
        SELECT viewer_id, feature, sum(rating) AS raw_weight, sum(sum(rating)) OVER (PARTITION BY viewer_id) AS total
        FROM rated JOIN features USING (film_id) GROUP BY viewer_id, feature
    ),
    sums AS (
        SELECT viewer_id, film_id, sum(raw_weight) AS raw FROM profiles JOIN features USING (feature) GROUP BY ALL
    ),
    scores AS (
        SELECT viewer_id, film_id, film_no, total, rating IS NOT NULL AS is_rated, coalesce(raw, 0) / total AS score,
            if(is_rated, 0, score) AS masked_score
        FROM (SELECT * FROM (SELECT DISTINCT viewer_id, total FROM profiles), films)
        LEFT JOIN sums USING (viewer_id, film_id) LEFT JOIN rated USING (viewer_id, film_id)
    ),
    best AS (
        SELECT viewer_id, row_number() OVER (PARTITION BY viewer_id ORDER BY masked_score DESC, film_no) AS place,
            film_id, masked_score AS score, total
        FROM scores QUALIFY place <= 2
    ),
    unrated AS (
        SELECT viewer_id, row_number() OVER (PARTITION BY viewer_id ORDER BY score DESC, film_no) AS place,
            film_id, score
        FROM scores WHERE NOT is_rated
    )"""


_SELECT_WITH_NAMES = """
SELECT viewer_id, place, viewer_name, film_id, film_title, score
FROM best JOIN films USING (film_id) LEFT JOIN viewers USING (viewer_id)
"""

TOP_FILMS = _scoring_ctes(CURRENT_RATINGS) + _SELECT_WITH_NAMES

TOP_FILMS_FROM_MATRIX = _scoring_ctes(MATRIX_RATINGS) + _SELECT_WITH_NAMES

TOP_UNRATED_FILMS = (
    f"{_scoring_ctes(CURRENT_RATINGS)} SELECT * FROM unrated WHERE place <= 10"
)

TOP_FILMS_BY_KEYWORDS = f"{_scoring_ctes(CURRENT_RATINGS, _KEYWORDS)} SELECT viewer_id, place, film_id, score FROM best"

SCORE_MATRIX = f"{_scoring_ctes(MATRIX_RATINGS)} SELECT viewer_id, film_id, score, masked_score FROM scores"

GENRE_PROFILES = f"""{_scoring_ctes(CURRENT_RATINGS)}
SELECT viewer_id, feature AS genre_no, raw_weight, raw_weight / total AS weight FROM profiles
"""

GENRE_RANKING = f"""{_scoring_ctes(CURRENT_RATINGS)}
SELECT viewer_id, row_number() OVER (PARTITION BY viewer_id ORDER BY raw_weight DESC NULLS LAST, genre_no) AS place,
    viewer_name, genre_no, genre_name, coalesce(raw_weight / total, 0) AS weight
FROM (SELECT *, genre_no AS feature FROM (SELECT DISTINCT viewer_id FROM profiles), genres)
LEFT JOIN profiles USING (viewer_id, feature) LEFT JOIN viewers USING (viewer_id)
"""

FILM_AUDIENCES = f"""{_scoring_ctes(CURRENT_RATINGS)}
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY score DESC, viewer_id) AS place, viewer_id, score
FROM scores WHERE NOT is_rated AND score > 0 QUALIFY place <= 20
"""

EXPLANATIONS = f"""{_scoring_ctes(CURRENT_RATINGS)},
parts AS (
    SELECT viewer_id, place, best.film_id, score, rated.film_id AS because_film_id,
        sum(rating) / max(total) AS contribution
    FROM best JOIN rated USING (viewer_id)
    JOIN features offered ON offered.film_id = best.film_id
    JOIN features liked ON liked.film_id = rated.film_id AND liked.feature = offered.feature
    WHERE score > 0 GROUP BY ALL
)
SELECT viewer_id, place, parts.film_id, score, because_film_id, film_title AS because_title, contribution,
    count(*) OVER (PARTITION BY viewer_id, place) AS contributing_films
FROM parts JOIN films ON films.film_id = because_film_id
QUALIFY row_number() OVER (PARTITION BY viewer_id, place ORDER BY contribution DESC, film_no) = 1
"""

_RECENCY_RANK = (
    "row_number() OVER (PARTITION BY viewer_id ORDER BY rated_at DESC, rating_id DESC)"
)

HIT_RATES = f"""{_scoring_ctes(f"SELECT * FROM ({CURRENT_RATINGS}) QUALIFY {_RECENCY_RANK} > 1")},
hidden AS (SELECT * FROM ({CURRENT_RATINGS}) QUALIFY {_RECENCY_RANK} = 1)
SELECT cutoff, count(place) AS tested, count(*) FILTER (place <= cutoff) AS hit_count,
    hit_count / nullif(tested, 0) AS hit_rate
FROM (SELECT unnest([1, 2, 10, 100])::BIGINT AS cutoff)
LEFT JOIN (SELECT place FROM unrated JOIN hidden USING (viewer_id, film_id)) ON true
GROUP BY cutoff
"""

_DAYS = "(SELECT DISTINCT received_at::DATE AS day FROM film_ratings)"

# Use (viewer, day) as a composite viewer_id so that each end-of-day snapshot is scored independently.
_RATINGS_BY_DAY = CURRENT_RATINGS.replace(
    "FROM film_ratings",
    f"""FROM (
        SELECT * REPLACE (if(viewer_id IS NULL, NULL, {{'id': viewer_id, 'day': day}}) AS viewer_id)
        FROM film_ratings JOIN {_DAYS} ON received_at::DATE <= day
    )""",
)

RECOMMENDATION_HISTORY = f"""{_scoring_ctes(_RATINGS_BY_DAY)},
picks AS (SELECT viewer_id['id'] AS viewer_id, viewer_id['day'] AS day, place, film_id, score FROM best),
changes AS (
    FROM (FROM (SELECT DISTINCT viewer_id, place FROM picks), {_DAYS}) LEFT JOIN picks USING (viewer_id, place, day)
    QUALIFY film_id IS DISTINCT FROM lag(film_id) OVER (PARTITION BY viewer_id, place ORDER BY day)
)
SELECT viewer_id, place, day AS valid_from, lead(day) OVER (PARTITION BY viewer_id, place ORDER BY day) AS valid_to,
    film_id, score
FROM changes QUALIFY film_id IS NOT NULL
"""

KEYWORD_FLAGS = f"""
SELECT film_id, feature AS keyword, dense_rank() OVER (ORDER BY feature) - 1 AS keyword_no, 1::DOUBLE AS flag
FROM ({_KEYWORDS})
"""
