"""Score documents by masked pseudo-likelihood (Salazar et al., 2020), using a model trained on the same corpus.

Each word is masked in turn and predicted from its left and right context. For training, texts are assigned to
fixed-size *shards* by content hash. In each *wave* (training round), all shards start from the same parameters and
take a fixed number of steps, and the results are averaged. Successive waves have 1, 7, 19, ... shards, so a larger
corpus adds both rounds and parallelism. Results are independent of the input layout and the cluster size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    cbrt,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    rint,
    sequence,
    try_divide,
    xxhash64,
)

from nextpick.functions.matrices import counts_to_offsets, expand_run_lengths
from nextpick.llm.batches import (
    group_start_mask,
    rebatch_by_text_size,
    rebatch_by_group,
)
from nextpick.llm.documents import doc_id, text
from nextpick.llm.lexicon import KINDS, UNSEEN_PSEUDOCOUNT, Lexicon, build_lexicon
from nextpick.llm.window_network import (
    WindowShape,
    init_parameters,
    log_probabilities,
    loss_gradient,
)
from nextpick.llm.words import binary_column, raw_bytes
from nextpick.network.layers import adagrad_step
from nextpick.operators.blocks import MAX_TASKS
from nextpick.operators.reduction import sum_over_partitions
from nextpick.runtime import checkpoint
from nextpick.sources.folders import Folder

# Texts are sharded as passages of at most PASSAGE_WORDS words. Each step samples spans from across its shard.
PASSAGE_WORDS = 4096
STRETCH_WORDS = 124
SHARDS_PER_FILE = 8

WINDOWS_PER_CALL = 2048
INITIAL_ACCUMULATOR = 1e-6

# Fixed-point units for summing parameters and logarithms, so that results do not depend on summation order.
PARAMETER_UNIT = 2.0**-30
LOG_UNIT = 2.0**-24


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    The network's vocabulary is capped at ``max_words``; every other word is scored by its exact relative frequency
    within its word class. Each shard holds enough words for ``average_every`` steps of ``step_words`` words.
    """

    max_words: int = 1 << 19
    embedded_words: int = 4096
    radius: int = 2
    embedding: int = 16
    hidden: int = 31
    learning_rate: float = 0.1
    step_words: int = 2048
    average_every: int = 512
    epochs: int = 1
    seed: int = 1


class MaskedModel(NamedTuple):
    """A trained masked language model. The lexicon and network are broadcast; their size is bounded by the settings.

    ``tail`` holds the key (``word``) and frequency (``uses``) of every corpus word outside the lexicon. It grows with
    the corpus and is backed by a checkpoint in the session that trained the model.
    """

    lexicon: Lexicon
    shape: WindowShape
    parameters: np.ndarray
    tail: DataFrame


def train_masked_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> MaskedModel:
    """Count word frequencies in ``docs`` and train a masked language model on every word once per epoch.

    The same texts produce a bit-identical model regardless of row order or partitioning. Duplicate rows are each
    counted and are distributed across shards. If the corpus has no words, every word gets the same probability.
    """
    spark = docs.sparkSession
    texts = docs.select(text())
    lexicon, tail, num_words = build_lexicon(
        texts, settings.max_words, settings.embedded_words
    )
    num_symbols = int(lexicon.symbols.max()) + 1
    shape = WindowShape(
        num_symbols,
        lexicon.levels,
        settings.radius,
        settings.embedding,
        settings.hidden,
    )
    params = init_parameters(shape, settings.seed)
    state = np.stack([params, np.full_like(params, INITIAL_ACCUMULATOR)])
    lexicon_bc = _broadcast_lexicon(docs, lexicon)

    def train_partition(
        epoch: int, batches: Iterator[pa.RecordBatch], global_state: np.ndarray
    ) -> np.ndarray:
        local_lexicon = Lexicon(*lexicon_bc.value)
        total = np.zeros(global_state.size + 1)
        for shard_id, leaves in (
            row for batch in batches for row in zip(batch["shard"], batch["leaves"])
        ):
            local_state = global_state.copy()
            rng = np.random.default_rng([settings.seed, epoch, shard_id.as_py()])
            for minibatch in _shuffled_minibatches(
                np.frombuffer(leaves.as_buffer(), np.int32),
                local_lexicon,
                settings,
                rng,
            ):
                adagrad_step(
                    *local_state,
                    loss_gradient(
                        shape, local_lexicon.tree, local_state[0], *minibatch
                    ),
                    settings.learning_rate,
                )
            total += np.append(
                np.rint(local_state.ravel() / np.float64(PARAMETER_UNIT)), 1
            )
        return total

    shards = _shard_passages(
        texts,
        lexicon_bc,
        settings,
        max(-(-num_words // (settings.step_words * settings.average_every)), 1),
    )
    with Folder.scratch(spark) as scratch:
        shards_dir = scratch / "shards"
        waves = shards.withColumn("wave", floor(cbrt("shard")))
        waves.write.option("maxRecordsPerFile", SHARDS_PER_FILE).parquet(
            shards_dir.path, partitionBy="wave"
        )
        wave_ids = sorted(
            int(name.removeprefix("wave="))
            for name in shards_dir.names()
            if name.startswith("wave=")
        )
        for epoch, wave_id in product(range(settings.epochs), wave_ids):
            wave = spark.read.schema(shards.schema).parquet(
                f"{shards_dir.path}/wave={wave_id}"
            )
            total = sum_over_partitions(
                wave, partial(train_partition, epoch), state, state.size + 1
            )
            state = (
                (total[:-1] * PARAMETER_UNIT / total[-1])
                .astype(np.float32)
                .reshape(state.shape)
            )
    lexicon_bc.destroy()
    return MaskedModel(lexicon, shape, state[0], tail)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` for each row.

    The pseudo-log-likelihood sums the natural log probability of each word given its context, over the entire text.
    Text that is null or has no words scores 0 with a null perplexity. Identical texts get identical scores, duplicate
    rows are each scored, and null ids are preserved. Other columns are ignored, and empty input produces empty output.
    """
    shape = model.shape
    params = model.parameters
    lexicon_bc = _broadcast_lexicon(docs, model.lexicon)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*lexicon_bc.value)
        radius = shape.radius
        for batch in rebatch_by_text_size(batches):
            leaves, positions, rows, keys = lexicon.read(batch["text"], radius)
            symbols = lexicon.symbols[leaves]
            leaf_log_probs = np.zeros(len(leaves))
            for start in range(radius, len(leaves) - radius, WINDOWS_PER_CALL):
                end = min(start + WINDOWS_PER_CALL, len(leaves) - radius)
                window = symbols[start - radius : end + radius]
                leaf_log_probs[start:end] = log_probabilities(
                    shape, lexicon.tree, params, window, leaves[start:end]
                )
            word_log_probs = leaf_log_probs[positions]
            in_tail = leaves[positions] < KINDS
            word_log_probs[in_tail] += lexicon.unseen_log_shares[keys[in_tail] % KINDS]
            token_counts = np.bincount(rows, minlength=batch.num_rows)
            base_scores = np.bincount(rows, word_log_probs, batch.num_rows).astype(
                np.float64
            )
            tail = _count_words_per_text(rows[in_tail], keys[in_tail], batch.num_rows)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_counts,
                    "base": base_scores,
                    **tail,
                }
            )

    # ``base`` scores every out-of-vocabulary word as unseen. Words found in the tail then get a frequency correction.
    schema = (
        "doc_id long, n_tokens long, base double, word array<long>, times array<int>"
    )
    rows = docs.select(doc_id(), text()).mapInArrow(score_partition, schema)
    rows = checkpoint(rows.withColumn("row", monotonically_increasing_id()))
    tail_matches = rows.select("row", inline(arrays_zip("word", "times"))).join(
        model.tail, "word"
    )
    log_ratio = rint(log(col("uses") / UNSEEN_PSEUDOCOUNT) / LOG_UNIT).cast("long")
    corrections = tail_matches.groupBy("row").agg(
        F.sum(log_ratio * col("times")).alias("gain")
    )

    log_likelihood = (col("base") + coalesce("gain", lit(0)) * LOG_UNIT).alias(
        "pseudo_log_likelihood"
    )
    scored = rows.join(corrections, "row", "left").select(
        "doc_id", "n_tokens", log_likelihood
    )
    return scored.withColumn(
        "pseudo_perplexity", exp(-try_divide("pseudo_log_likelihood", "n_tokens"))
    )


def _broadcast_lexicon(docs: DataFrame, lexicon: Lexicon) -> Broadcast:
    """Broadcast the lexicon as a plain tuple so that executors can deserialise it without this package."""
    return docs.sparkSession.sparkContext.broadcast(tuple(lexicon))


def _shard_passages(
    texts: DataFrame, lexicon_bc: Broadcast, settings: ModelSettings, num_shards: int
) -> DataFrame:
    """Return one row per ``shard`` with the ``leaves`` of its passages. Context-only leaves are bitwise inverted.

    Duplicate passages are assigned to shards round-robin, so a frequent passage cannot cause skew.
    """
    radius = settings.radius
    copies = col("count")
    shard_offset = col("turn")

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            stream = Lexicon(*lexicon_bc.value).read(batch["text"], radius)
            counts = np.bincount(stream.rows)
            row, passage_idx = expand_run_lengths(-(-counts // PASSAGE_WORDS))
            starts = (
                stream.places[
                    counts_to_offsets(counts)[row] + passage_idx * PASSAGE_WORDS
                ]
                - radius
            )
            bounds = counts_to_offsets(
                np.minimum(counts[row] - passage_idx * PASSAGE_WORDS, PASSAGE_WORDS)
                + 2 * radius
            )
            leaves = stream.leaves[
                np.repeat(starts - bounds[:-1], np.diff(bounds)) + np.arange(bounds[-1])
            ]
            leaves[bounds[:-1, None] + np.arange(-radius, radius)] ^= -1
            yield pa.record_batch({"passage": binary_column(leaves, bounds)})

    def concat_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["shard"]):
            for rows in np.split(
                np.arange(batch.num_rows),
                np.flatnonzero(group_start_mask(batch, ["shard"]))[1:],
            ):
                leaves, _ = raw_bytes(
                    batch["passage"].take(
                        np.repeat(rows, np.asarray(batch["copies"])[rows])
                    )
                )
                yield pa.record_batch(
                    {
                        "shard": batch["shard"].take(rows[:1]),
                        "leaves": [leaves.tobytes()],
                    }
                )

    passage_counts = (
        texts.mapInArrow(split_into_passages, "passage binary")
        .groupBy("passage")
        .count()
    )
    offsets = explode(sequence(lit(0), least(copies, lit(num_shards)) - 1))
    salted = passage_counts.withColumn(
        "luck", xxhash64("passage", lit(settings.seed))
    ).withColumn("turn", offsets)
    shard_id = (
        ((pmod("luck", num_shards) + shard_offset) % num_shards)
        .cast("int")
        .alias("shard")
    )
    sharded = salted.select(
        shard_id,
        "luck",
        "passage",
        ceil((copies - shard_offset) / num_shards).alias("copies"),
    )
    sorted_passages = sharded.repartitionById(
        min(num_shards, MAX_TASKS), "shard"
    ).sortWithinPartitions("shard", "luck")
    return sorted_passages.mapInArrow(concat_passages, "shard int, leaves binary")


def _shuffled_minibatches(
    shard: np.ndarray,
    lexicon: Lexicon,
    settings: ModelSettings,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield shuffled (symbols, leaves, weights) minibatches that use each word in the shard as a target once."""
    radius = settings.radius
    padded = np.pad(shard, (0, STRETCH_WORDS), constant_values=-1)
    spans = sliding_window_view(padded, STRETCH_WORDS + 2 * radius)[::STRETCH_WORDS]
    for span_idx in np.array_split(
        rng.permutation(len(spans)), min(settings.average_every, len(spans))
    ):
        minibatch = spans[span_idx]
        is_target = minibatch >= 0
        leaves = np.maximum(minibatch, ~minibatch).ravel()
        is_target[:, :radius] = is_target[:, -radius:] = False
        weights = is_target.ravel()[radius:-radius] / np.float32(
            len(span_idx) * STRETCH_WORDS
        )
        yield lexicon.symbols[leaves].astype(np.int64), leaves[radius:-radius], weights


def _count_words_per_text(
    rows: np.ndarray, keys: np.ndarray, num_texts: int
) -> dict[str, pa.ListArray]:
    """Return list columns with each text's distinct ``keys`` (``word``) and their occurrence counts (``times``)."""
    keys = keys[np.lexsort((keys, rows))]
    group_starts = np.flatnonzero(
        group_start_mask(pa.record_batch({"row": rows, "word": keys}), ("row", "word"))
    )
    bounds = counts_to_offsets(np.bincount(rows[group_starts], minlength=num_texts))
    columns = {
        "word": keys[group_starts],
        "times": np.diff(group_starts, append=len(rows)).astype(np.int32),
    }
    return {
        name: pa.ListArray.from_arrays(bounds, values)
        for name, values in columns.items()
    }
