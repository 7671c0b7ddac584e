"""Pipeline from raw documents to packed training sequences: quality filtering, two dedup stages, mixing and packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve their input columns, regardless of name. Texts are never truncated, null ids sort last, a null source or
language is treated as a regular value, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from nextpick.llm import jobs
from nextpick.llm.mixing import mix_documents
from nextpick.llm.near_duplicates import drop_near_duplicates
from nextpick.llm.packing import pack_documents
from nextpick.llm.site_quality import drop_low_quality
from nextpick.llm.sparse_suffixes import remove_repeated_passages
from nextpick.runtime import resolve_output_dir
from nextpick.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the site-aware quality classifier rejects, or whose text is null or has no words.

    Duplicate rows get the same decision.
    """
    return drop_low_quality(docs, jobs.read_corpus_table(spark, sf_dir, "labels"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per group of exact or near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen earlier in the corpus, update ``n_chars`` and drop documents that become empty.

    Texts that were already null or empty are kept. Rows with the same id and text get the same edits.
    """
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    is_shortened = col("removed_words") > 0
    row = col("rest").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_shortened, length("text")).otherwise(col("rest.n_chars"))
        )
    retained = deduped.filter(~is_shortened | (col("text") != "")).select(
        row.alias("row")
    )
    return retained.select(*(col("row")[name].alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source reaches its target share of the word count.

    Upsampled copies keep their id. Null and empty texts count as zero words, and duplicate rows count separately.
    """
    return mix_documents(docs, jobs.assign_round_robin_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack their chunks into sequences. Each chunk includes its token ids and their CRC-32.

    A null or empty text yields only the end-of-document token. ``row_id`` distinguishes copies of a document.
    """
    return pack_documents(docs, jobs.default_tokenizer_path()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to a subdirectory named after its stage and read back."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
