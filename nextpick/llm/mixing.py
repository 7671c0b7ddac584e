"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

A source's target determines the expected number of copies of each of its documents. Every document gets the integer
part of that rate, and the fractional part is its inclusion probability for one more copy. The *flight phase* runs a
random walk on these probabilities that preserves their expectation and the source's word and document totals, until
at most two are fractional. The *landing phase* rounds the rest.

The flight phase runs on blocks of bounded size, and their undecided rows are pooled for the next round, so no task
has to load a whole source (Chauvet, "Stratified balanced sampling", 2009).
"""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from nextpick.llm.documents import DOC_KEY, doc_id, key_columns, text, join_decisions
from nextpick.llm.words import WORD_PATTERN
from nextpick.operators.joins import lookup
from nextpick.runtime import checkpoint, checkpoint_and_measure

MAX_REPEATS = 3
BLOCK_DOCUMENTS = 2048

# Word and document totals are balanced, so the flight phase leaves at most two fractional probabilities.
NUM_CONSTRAINTS = 2
# A probability within this tolerance of 0 or 1 is treated as decided.
ROUNDING_TOLERANCE = 1e-9
_ROWS_PER_ARRAY = 4096


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 1,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` for each row.

    Sizes are word counts. The budget is ``budget_fraction`` of all words, allocated by the ``source`` and ``weight``
    columns of ``weights``. Each target is capped at ``max_repeats`` times the source size, and the excess is
    redistributed. Documents are sampled whole, at most ``max_repeats`` times, and each source ends up within half a
    document of its target.

    The result is deterministic for the given rows and ``seed``; ids and hashes break ties. Null or empty text has
    size 0. Null is treated as a regular source, and a source with no words or weight contributes nothing. Duplicate
    rows are all counted and split their copies evenly, and null ids are preserved. Other columns are ignored, and
    empty input produces empty output.
    """
    units = _sample_copy_counts(
        docs, weights, budget_fraction, max_repeats, seed, block_documents
    )
    plan = _repeat_rows(units, col("rows"), "turn")
    copies = ceil((col("copies") - col("turn")) / col("rows"))
    plan = plan.withColumns({"taken": copies * col("size"), "copies": copies})
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "stratum.source", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 1,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, emitting each row with all its columns once per sampled copy."""
    units = _sample_copy_counts(
        docs, weights, budget_fraction, max_repeats, seed, BLOCK_DOCUMENTS
    ).filter(col("copies") > 0)
    unique, duplicates = (
        units.filter(condition).select(*DOC_KEY, "copies")
        for condition in (col("rows") == 1, col("rows") > 1)
    )
    sampled = join_decisions(docs, unique, "inner", _source())
    if not duplicates.isEmpty():
        sampled = sampled.unionByName(
            join_decisions(docs, duplicates, "inner", _source()).dropDuplicates(
                list(DOC_KEY)
            )
        )
    return _repeat_rows(sampled, col("copies"), "turn").select("row.*")


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _stratum_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(_source()).alias("stratum")


def _repeat_rows(df: DataFrame, repeats: Column, index_col: str) -> DataFrame:
    """Emit each row ``repeats`` (> 0) times with a zero-based index, exploding in chunks to bound the array size."""
    chunks = df.withColumn(
        index_col, explode(sequence(lit(0), repeats - 1, lit(_ROWS_PER_ARRAY)))
    )
    last_index = least(col(index_col) + _ROWS_PER_ARRAY, repeats) - 1
    return chunks.withColumn(index_col, explode(sequence(index_col, last_index)))


def _with_targets(
    sources: DataFrame, budget_fraction: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise words per unit weight until no new source hits its cap."""
    weight = col("weight")
    cap = (col("source_size") * max_repeats).cast("double")
    sources, metrics = checkpoint_and_measure(
        sources, words=F.sum("source_size"), weight=F.sum(weight)
    )
    budget = budget_fraction * (metrics["words"] or 0)
    words_per_weight = budget / (metrics["weight"] or 1)
    prev_num_capped = 0
    while True:
        exceeds_cap = weight * words_per_weight > cap
        totals = sources.agg(
            count_if(exceeds_cap),
            F.sum(when(exceeds_cap, cap)),
            F.sum(when(~exceeds_cap, weight)),
        )
        num_capped, capped_words, uncapped_weight = totals.first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap)
            ).drop("weight")
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _sample_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_repeats: int,
    seed: int,
    block_documents: int,
) -> DataFrame:
    """Return one sampling unit per group of identical rows, with its row count (``rows``) and total ``copies``."""
    if block_documents < 4 * NUM_CONSTRAINTS:
        raise ValueError(f"A block needs at least {4 * NUM_CONSTRAINTS} documents.")
    word_count = coalesce(regexp_count(text(), lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = docs.select(
        *key_columns(_source()), doc_id(), _stratum_key(), word_count.alias("size")
    )
    units = checkpoint(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    )

    total_words = F.sum(col("size") * col("rows"))
    sources = units.groupBy("stratum").agg(
        total_words.alias("source_size"), count("*").alias("undecided")
    )
    source_weights = weights.groupBy(_stratum_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    weighted = sources.join(source_weights, "stratum", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = _with_targets(weighted, budget_fraction, max_repeats)

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    pending = lookup(units, sources, "stratum").withColumn(
        "copies", col("rows") * sampling_rate
    )
    num_blocks = ceil(col("undecided") / block_documents)
    is_decided = col("copies") % 1 == 0
    results = []
    while True:
        seeded_hash = xxhash64(*DOC_KEY, lit(seed), lit(len(results)))
        assigned = pending.withColumns(
            {
                "luck": seeded_hash,
                "block": pmod(seeded_hash, num_blocks),
                "lands": num_blocks == 1,
            }
        )
        rounded = assigned.groupBy("stratum", "block").applyInArrow(
            _round_block_copies, assigned.schema.toNullable()
        )
        rounded, metrics = checkpoint_and_measure(rounded, open=count_if(~is_decided))
        results.append(rounded.filter(is_decided))
        if not metrics["open"]:
            return reduce(DataFrame.unionByName, results).withColumn(
                "copies", col("copies").cast("long")
            )
        pending = rounded.filter(~is_decided).withColumn(
            "undecided", NUM_CONSTRAINTS * num_blocks
        )


def _round_block_copies(block: pa.Table) -> pa.Table:
    """Round a block's ``copies`` to integers. Up to two stay fractional unless ``lands`` is set."""
    block = block.sort_by([("size", "descending"), ("luck", "ascending")])
    base_copies, probs = np.divmod(np.asarray(block["copies"]), 1)
    sizes = np.asarray(block["size"])
    seed = np.asarray(block["luck"]).view(np.uint64).sum()
    probs = run_flight_phase(probs, sizes, np.random.default_rng(seed))
    if block["lands"][0].as_py():
        probs = run_landing_phase(probs, sizes)
    return block.set_column(
        block.schema.get_field_index("copies"), "copies", pa.array(base_copies + probs)
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase on one block of documents sorted by descending size.

    Each step moves the fractional probabilities forward or backward along a balanced direction until one reaches
    0 or 1. The sign is drawn so that the expected change is zero.
    """
    probs, active = probs.copy(), np.arange(len(probs))
    while (
        len(active := active[np.abs(probs[active] - 0.5) < 0.5 - ROUNDING_TOLERANCE])
        > NUM_CONSTRAINTS
    ):
        active_probs = probs[active]
        direction = _balanced_direction(active_probs, sizes[active])
        headroom = np.where(direction > 0, 1 - active_probs, active_probs)
        magnitude = np.abs(direction)
        forward_step = 1 / (magnitude / headroom).max()
        backward_step = 1 / (magnitude / (1 - headroom)).max()
        step = (
            forward_step
            if rng.random() < backward_step / (forward_step + backward_step)
            else -backward_step
        )
        probs[active] = active_probs + step * direction
    rounded = np.abs(probs.round())
    rounded[active] = probs[active]
    return rounded


def _balanced_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a vector in the null space of both constraints that moves the first probability and the rest minimally.

    This decides large documents while many others can still compensate, leaving small ones for the landing phase.
    """
    if sizes[0] != sizes[1] == sizes[-1]:
        return np.append(0.0, _balanced_direction(probs[1:], sizes[1:]))
    variance_weights = probs[1:] * (1 - probs[1:])
    variance_weights /= variance_weights.sum()
    centered_sizes = sizes - variance_weights @ sizes[1:]
    slope = (
        centered_sizes[0] / (variance_weights @ centered_sizes[1:] ** 2)
        if sizes[1] != sizes[-1]
        else 0.0
    )
    return np.append(1.0, -variance_weights * (1 + slope * centered_sizes[1:]))


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities, minimizing the error in word count, then in document count."""
    undecided = np.flatnonzero(probs % 1)

    def compute_imbalance(choice: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(choice) - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(
        product((0, 1), repeat=len(undecided)), key=compute_imbalance
    )
    return rounded
