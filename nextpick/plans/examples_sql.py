"""Expected output of the example jobs, as DuckDB SQL over views named after the input tables."""

from nextpick.plans.datasets_sql import text_hash_sql

ARTICLE = "content_id, category, title, author, months_since_epoch"

_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'


def vocabulary_size_sql(vocabulary: str) -> str:
    """Return a scalar subquery for the size of a stored vocabulary."""
    return (
        f"(SELECT count(*) FROM vocabulary_lines WHERE file_name = '{vocabulary}.txt')"
    )


def fill_defaults_sql(relation: str, *extra_text_columns: str) -> str:
    """Return a query over ``relation`` that fills in defaults for the article columns and ``extra_text_columns``."""
    text_columns = ("content_id", "category", "title", "author", *extra_text_columns)
    replacements = ", ".join(
        f"coalesce(nullif({name}, ''), 'Unknown') AS {name}" for name in text_columns
    )
    return f"SELECT * REPLACE ({replacements}, coalesce(months_since_epoch, 523) AS months_since_epoch) FROM {relation}"


def _with_id_vectors(query: str) -> str:
    return f"""
    SELECT hashed.*, by_content.weights::DOUBLE[] AS content_vector, by_author.weights::DOUBLE[] AS author_vector
    FROM (
        SELECT *, {text_hash_sql("content_id")} % ({vocabulary_size_sql("content_ids")} + 1) AS content_bucket,
            {text_hash_sql("author")} % ({vocabulary_size_sql("authors")} + 1) AS author_bucket
        FROM ({query})
    ) hashed
    JOIN model_weights by_content ON by_content.tensor = 'content_embedding' AND by_content.row_no = content_bucket
    JOIN model_weights by_author ON by_author.tensor = 'author_embedding' AND by_author.row_no = author_bucket"""


def _with_indicators(query: str) -> str:
    return f"""
    SELECT *, [(slot = category_no)::DOUBLE FOR slot IN range(slots)] AS category_vector,
        [(slot = cross_slot)::DOUBLE FOR slot IN range(15 * slots)] AS cross_vector
    FROM (
        SELECT *, {text_hash_sql("concat(category_no, '_', month_bucket)")} % (15 * slots) AS cross_slot
        FROM (
            SELECT given.*, {vocabulary_size_sql("categories")} + 1 AS slots,
                coalesce(listed.line_no, {vocabulary_size_sql("categories")}) AS category_no,
                len([boundary FOR boundary IN range(400, 700, 20) IF boundary <= months_since_epoch]) AS month_bucket
            FROM ({query}) given
            LEFT JOIN vocabulary_lines listed ON listed.file_name = 'categories.txt' AND listed.entry = given.category
        )
    )"""


def _with_title_vectors(query: str) -> str:
    return f"""
    WITH titled AS ({query}),
    sums AS (
        SELECT title, position, count(*) AS known, sum(component) / sqrt(count(*)) AS component
        FROM (
            SELECT title, unnest(range(50)) AS position, unnest(embedding)::DOUBLE AS component
            FROM (SELECT title, unnest(string_split(title, ' ')) AS word FROM (SELECT DISTINCT title FROM titled))
            JOIN word_vectors USING (word) WHERE word <> ''
        )
        GROUP BY title, position
    )
    SELECT titled.*, coalesce(known, 0) AS known_tokens, coalesce(components, repeat([0::DOUBLE], 50)) AS title_vector
    FROM titled
    LEFT JOIN (SELECT title, known, list(component ORDER BY position) AS components FROM sums GROUP BY ALL)
    USING (title)"""


def with_features(query: str) -> str:
    """Return SQL that adds the network's feature vector to ``query``, whose defaults must already be filled in."""
    return f"""
    SELECT *, content_vector || author_vector || category_vector || title_vector || cross_vector AS features
    FROM ({_with_id_vectors(_with_indicators(_with_title_vectors(query)))})"""


CLASSES = "SELECT line_no AS class_no, entry FROM vocabulary_lines WHERE file_name = 'content_ids.txt'"

FILLED_ROWS = fill_defaults_sql("example_rows", "visitor_id", "next_content_id")

PARSED_LINES = f"""
SELECT line_id, file_name, line_text, fields[1] AS visitor_id, fields[2] AS content_id, fields[3] AS category,
    fields[4] AS title, fields[5] AS author, try_cast(fields[6] AS BIGINT) AS months_since_epoch,
    fields[7] AS next_content_id,
    CASE WHEN line_text = '' THEN 'blank'
        WHEN NOT regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN 'bad_quotes'
        WHEN len(fields) <> 7 THEN 'field_count'
        WHEN NOT regexp_full_match(fields[6], '(-?[0-9]{{1,9}}([.]0)?)?') THEN 'bad_months' END AS reason
FROM (
    SELECT *, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)
    ] AS fields
    FROM example_lines
)
"""

VALID_LINES = fill_defaults_sql(
    f"({PARSED_LINES}) WHERE reason IS NULL", "visitor_id", "next_content_id"
)

DECODED_EXAMPLES = (
    f"SELECT file_name, visitor_id, {ARTICLE}, next_content_id FROM ({VALID_LINES})"
)

ENCODED_LABELS = f"""
SELECT example_id, visitor_id, {ARTICLE}, next_content_id AS label_text, coalesce(class_no, -1) AS label_no
FROM ({FILLED_ROWS}) LEFT JOIN ({CLASSES}) ON entry = next_content_id
"""

ID_VECTORS = f"""
SELECT example_id, content_bucket, author_bucket, content_vector, author_vector FROM ({_with_id_vectors(FILLED_ROWS)})
"""

CATEGORY_AND_MONTH_CODES = f"""
SELECT example_id, category_no, month_bucket, cross_slot, category_vector, cross_vector
FROM ({_with_indicators(FILLED_ROWS)})
"""

TITLE_VECTORS = f"SELECT example_id, known_tokens, title_vector FROM ({_with_title_vectors(FILLED_ROWS)})"

FEATURE_VECTORS = f"SELECT example_id, features FROM ({with_features(FILLED_ROWS)})"
