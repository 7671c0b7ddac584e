"""Jobs that run the corpus operators on a directory of tables, such as ``documents`` and ``embeddings``."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, lit, sha2

from nextpick.llm.conversation_repair import ConversationRepair
from nextpick.llm.mixing import MAX_REPEATS, plan_mix
from nextpick.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from nextpick.llm.packing import SEQUENCE_CAPACITY, assemble_sequences, pack_documents
from nextpick.llm.piece_model import PieceModel
from nextpick.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from nextpick.llm.quality_rules import FENCE_WIDTH, apply_adaptive_rules
from nextpick.llm.sentence_pieces import decode_ids, encode_texts
from nextpick.llm.sentence_spans import remove_repeated_sentences
from nextpick.llm.site_quality import score_quality, parse_site
from nextpick.llm.sparse_suffixes import MIN_WORDS, remove_repeated_passages
from nextpick.llm.spelling import (
    MIN_LENGTH,
    MIN_OCCURRENCES,
    group_spelling_variants,
    extract_letter_runs,
)
from nextpick.llm.tool_calls import link_tool_calls
from nextpick.llm.vector_duplicates import MIN_COSINE, group_similar_vectors
from nextpick.operators.joins import measure_for_broadcast
from nextpick.operators.ordering import number_rows
from nextpick.sources.tables import get_table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
MAX_SCHEMA_BYTES = 16 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table with all its columns. Each operator casts the columns it uses."""
    return spark.read.parquet(get_table_path(data_dir, name))


def default_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` to the sources round-robin, in code point order with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "number")
    weight = lit(list(SOURCE_WEIGHTS))[
        (col("number") % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def packing_manifest(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a CRC32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    max_piece: int | None = None,
) -> DataFrame:
    """Tokenize and pack the documents, returning each piece's position in the training sequences."""
    docs = read_corpus_table(spark, data_dir)
    tokenizer_path = tokenizer_file or default_tokenizer_path()
    return packing_manifest(
        pack_documents(docs, tokenizer_path, capacity, max_piece=max_piece)
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    max_piece: int | None = None,
) -> DataFrame:
    """Return each training sequence's padded token ids and the start offsets of its pieces."""
    docs = read_corpus_table(spark, data_dir)
    tokenizer_path = tokenizer_file or default_tokenizer_path()
    return assemble_sequences(
        pack_documents(docs, tokenizer_path, capacity, max_piece=max_piece), capacity
    )


def document_quality(
    spark: SparkSession,
    data_dir: str,
    host: str = "source",
    path: str = "lang",
    threshold: float = 0.5,
    url: str | None = None,
) -> DataFrame:
    """Estimate the probability that each document is high quality, from its text and other documents on its site.

    ``host`` and ``path`` name the site and section columns. If ``url`` is set, both are parsed from that column.
    """
    labels = read_corpus_table(spark, data_dir, "labels")
    site_columns = parse_site(url) if url else (host, path)
    return score_quality(
        read_corpus_table(spark, data_dir), labels, *site_columns, threshold
    )


def tool_call_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``messages`` to ordered events, validated against each ``name`` and JSON ``schema`` in ``tools``."""
    tools = read_corpus_table(spark, data_dir, "tools").select("name", "schema")
    tools, can_broadcast = measure_for_broadcast(tools, MAX_SCHEMA_BYTES)
    if not can_broadcast:
        raise ValueError(
            f"The schemas of the tools must fit into {MAX_SCHEMA_BYTES} bytes."
        )
    schemas = {name: json.loads(schema) for name, schema in tools.collect()}
    return link_tool_calls(read_corpus_table(spark, data_dir, "messages"), schemas)


def without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that already occur earlier in the corpus from each text."""
    return remove_repeated_sentences(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, percent: int = SimilarityConfig.percent
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(percent=percent)
    )


def without_repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove long passages that already occur earlier in the corpus from each text."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), min_words
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights_table: str | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 1,
) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus.

    ``weights_table`` names a table of ``source`` and ``weight``. The default assigns weights 1, 2 and 3 round-robin.
    """
    docs = read_corpus_table(spark, data_dir)
    weights = (
        read_corpus_table(spark, data_dir, weights_table)
        if weights_table
        else assign_round_robin_weights(docs)
    )
    return plan_mix(docs, weights, max_repeats=max_repeats, seed=seed)


def near_duplicate_vectors(
    spark: SparkSession, data_dir: str, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return each embedding's near-neighbour count, its group, and whether it is the one to keep."""
    return group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir)
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def quality_rule_verdicts(
    spark: SparkSession, data_dir: str, fence_width: float = FENCE_WIDTH
) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source outlier fences."""
    return apply_adaptive_rules(
        read_corpus_table(spark, data_dir), fence_width=fence_width
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, including the BOS and EOS ids."""
    model = PieceModel.read(model_file or default_tokenizer_path(PIECE_MODEL_FILE))
    return encode_texts(read_corpus_table(spark, data_dir), model).select(
        "doc_id", "n_tokens", "ids"
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and of the decoded text."""
    model = PieceModel.read(model_file or default_tokenizer_path(PIECE_MODEL_FILE))
    decoded = decode_ids(encode_texts(read_corpus_table(spark, data_dir), model), model)
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return decoded.select("doc_id", "n_tokens", *digests)


def spelling_variants(
    spark: SparkSession,
    data_dir: str,
    min_length: int = MIN_LENGTH,
    min_uses: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling at edit distance 1, if one exists."""
    return group_spelling_variants(
        extract_letter_runs(read_corpus_table(spark, data_dir)), min_length, min_uses
    )


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that repair it."""
    return ConversationRepair(
        read_corpus_table(spark, data_dir, "conversations")
    ).report()


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of each conversation after applying its minimum-cost repair."""
    return ConversationRepair(
        read_corpus_table(spark, data_dir, "conversations")
    ).turns()
