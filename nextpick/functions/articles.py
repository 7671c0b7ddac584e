"""Column expressions that extract and clean article fields from clickstream hits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    format_string,
    get,
    isnotnull,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    sort_array,
    split,
    substring,
    substring_index,
    when,
)

# An article date begins with 'year.month' within its first seven characters: year 1..9999, month 1..12.
DATE_PREFIX_LENGTH = 7
YEAR_MONTH_PATTERN = r"\A *0*([1-9][0-9]{0,3}) *\. *0*([1-9]|1[0-2]) *(?:\.|\z)"
EPOCH_YEAR = 1970


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def sort_dimensions_desc(dimensions: Column | str) -> Column:
    """Sort a hit's ``(dim_index, dim_value)`` pairs descending, so each index's maximum value comes first."""
    return sort_array(dimensions, asc=False)


def custom_dimension(dimensions: Column, index: int, presorted: bool = False) -> Column:
    """Return a hit's maximum non-null value for dimension ``index``, or null if there is none.

    Uses a sort and a search because these support codegen, unlike higher-order array functions. To extract
    several dimensions, sort once with :func:`sort_dimensions_desc` and set ``presorted``.
    """
    pairs = dimensions if presorted else sort_dimensions_desc(dimensions)
    position = array_position(pairs["dim_index"], lit(index).cast("long"))
    return get(pairs, position.cast("int") - 1)["dim_value"]


def first_author(author_list: Column | str) -> Column:
    """Return the first author in a comma-separated list, untrimmed, or null if that entry is empty."""
    return empty_to_null(substring_index(author_list, ",", 1))


def clean_title(title: Column | str) -> Column:
    """Remove commas from the title."""
    return replace(title, lit(","), lit(""))


def year_month_parts(article_date: Column | str) -> tuple[Column, Column]:
    """Parse the year and month from an article date. Both are null if the date is malformed."""
    prefix = substring(article_date, 1, DATE_PREFIX_LENGTH)
    year, month = (
        empty_to_null(regexp_extract(prefix, YEAR_MONTH_PATTERN, group))
        for group in (1, 2)
    )
    return year.cast("long"), month.cast("long")


def months_since_epoch(article_date: Column | str, strict: bool = False) -> Column:
    """Return months since January 1970. A malformed date yields null or, if ``strict``, an error with its value."""
    year, month = year_month_parts(article_date)
    months = (year - EPOCH_YEAR) * 12 + month - 1
    if not strict:
        return months
    error = raise_error(format_string("Malformed article date: '%s'", article_date))
    return coalesce(months, when(isnotnull(article_date), error))


def tokens(text: Column | str) -> Column:
    """Split text on spaces and drop empty tokens. Tabs, line breaks and non-breaking spaces are not delimiters."""
    return array_remove(split(text, " "), "")
