"""Declared schemas for the input tables. Stored tables may have additional columns."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, StructType

_VISIT_FIELDS = "visit_id bigint, full_visitor_id string, visit_start timestamp_ntz, exported_at timestamp_ntz"
_HIT_FIELDS = "hit_number bigint, hit_type string, hit_time bigint"
_DIMENSIONS_FIELD = (
    "custom_dimensions array<struct<dim_index bigint, dim_value string>>"
)

# Spark does not prune the nested fields of an exploded array, so declare only the fields the analyses use.
SESSIONS_SCHEMA = (
    f"{_VISIT_FIELDS}, hits array<struct<{_HIT_FIELDS}, {_DIMENSIONS_FIELD}>>"
)

EXAMPLES_SCHEMA = (
    "visitor_id string, content_id string, category string, title string, author string, "
    "months_since_epoch bigint, next_content_id string"
)

TABLE_SCHEMAS = {
    "web_sessions": f"{_VISIT_FIELDS}, device string, hits array<struct<{_HIT_FIELDS}, page_path string, {_DIMENSIONS_FIELD}>>",
    "example_lines": "line_id bigint, file_name string, line_text string",
    "example_rows": f"example_id bigint, {EXAMPLES_SCHEMA}",
    "vocabulary_lines": "file_name string, line_no bigint, entry string",
    "word_vectors": "word string, embedding array<float>",
    "model_weights": "tensor string, row_no bigint, weights array<float>, bias float",
    "viewers": "viewer_id bigint, viewer_name string",
    "genres": "genre_no bigint, genre_name string",
    "films": "film_id bigint, film_no bigint, film_title string, genre_flags array<float>, keywords array<string>",
    "film_ratings": (
        "rating_id bigint, viewer_id bigint, film_id bigint, rating float, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "rating_matrix": "viewer_id bigint, ratings array<float>",
}

# Stored types that Spark can read losslessly as each declared type. Timezone-aware timestamps are read in UTC.
_COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "timestamp_ntz": ("timestamp",),
}


def find_schema_mismatches(
    expected: DataType, actual: DataType, field_path: str = ""
) -> Iterator[str]:
    """Recursively yield a message for each expected field that is missing or has an incompatible type."""
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            child_path = f"{field_path}.{field.name}".lstrip(".")
            if field.name in actual.names:
                yield from find_schema_mismatches(
                    field.dataType, actual[field.name].dataType, child_path
                )
            else:
                yield f"{child_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from find_schema_mismatches(
            expected.elementType, actual.elementType, field_path
        )
    elif expected != actual and actual.simpleString() not in _COMPATIBLE_TYPES.get(
        expected.simpleString(), ()
    ):
        yield f"{field_path} is {actual.simpleString()}, not {expected.simpleString()}"
