"""Text embeddings from frozen word vectors, looked up with a join so that the vector table can be any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    sqrt,
    when,
)

from nextpick.functions.articles import tokens
from nextpick.functions.vectors import divide_by_scalar, vector_sum
from nextpick.operators.joins import lookup
from nextpick.runtime import checkpoint

WORD_VECTOR_WIDTH = 50


def embed_text(
    df: DataFrame, text_col: str, word_vectors: DataFrame, dim: int = WORD_VECTOR_WIDTH
) -> DataFrame:
    """Add ``known_tokens``, the in-vocabulary token count, and the embedding ``<text_col>_vector``.

    The embedding is the sum of the token vectors divided by ``sqrt(known_tokens)``, or a zero vector if there are none.
    Every row is embedded, so deduplicate the input first.
    """
    embedding = col("embedding")
    dim_error = raise_error(
        format_string(f"The vector of '%s' does not have {dim} values", "word")
    )
    valid_embedding = when(size(embedding) == dim, embedding).otherwise(dim_error)

    # Use a surrogate key to avoid copying the text to each exploded token.
    keyed_df = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
    tokens_df = keyed_df.select("_row", explode(tokens(text_col)).alias("word"))
    matched_df = lookup(
        tokens_df,
        word_vectors.select("word", valid_embedding.alias("embedding")),
        "word",
        "inner",
    )
    sums = matched_df.groupBy("_row").agg(
        count("*").alias("_known"), vector_sum("embedding", dim).alias("_sum")
    )
    scaled_sum = divide_by_scalar(col("_sum"), sqrt("_known"))
    return keyed_df.join(sums, "_row", "left").select(
        *df.columns,
        coalesce("_known", lit(0)).alias("known_tokens"),
        coalesce(scaled_sum, array_repeat(lit(0.0), dim)).alias(f"{text_col}_vector"),
    )
