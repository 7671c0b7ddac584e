"""Quality rules with adaptive thresholds per language and source, using only built-in Spark functions.

Each signal's distribution is stored as counts in logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019). These
sketches merge by addition, both across tasks in a partial aggregate and when rolling sources up to languages and the
corpus. Their quantiles have a bounded relative error and do not depend on merge order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    explode,
    get,
    greatest,
    length,
    lit,
    log,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from nextpick.llm.documents import doc_id, text
from nextpick.llm.words import WORD_PATTERN
from nextpick.operators.joins import lookup
from nextpick.runtime import checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"

# Base rules, applied to every group.
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# The ratio of a bucket's upper bound to its lower bound, and the offset added to each value to avoid log(0).
BUCKET_GROWTH = 1.005
ZERO_SHIFT = 0.001

# The fraction of a group in each tail. Outlier fences are measured from the two corresponding quantiles.
TAIL_QUANTILE = 0.15
FENCE_WIDTH = 3.0
MIN_GROUP_DOCUMENTS = 50


class Signal(NamedTuple):
    """A per-document ratio of the ``count`` and ``total`` columns. Each occurrence adds ``step`` to the count."""

    count: str
    total: str
    step: int = 1
    two_sided: bool = False

    def value(self) -> Column:
        """Return the signal value, or null for a text with no words."""
        return try_divide(self.count, self.total)

    def resolution(self) -> Column:
        """Return the change in a document's signal caused by a single occurrence."""
        return try_divide(lit(self.step), self.total)


SIGNALS = {
    "mean_word_length": Signal("word_chars", "n_words", two_sided=True),
    "symbols_per_word": Signal("n_symbols", "n_words"),
    "uppercase_share": Signal("n_uppercase", "word_chars"),
    "duplicate_line_share": Signal("n_dup_lines", "n_lines"),
    "repeated_word_share": Signal("n_repeat_words", "n_words", step=2 * REPEAT_WINDOW),
}


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the counts used by the rules, ``base_failed`` and the ``SIGNALS``."""
    body = coalesce(text(), lit(""))
    words, lines = col("words"), col("lines")
    tokenized = docs.select(
        doc_id(),
        col("lang").cast("string"),
        col("source").cast("string"),
        regexp_extract_all(body, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(body, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(body, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(body, lit(r"\p{Lu}")).alias("n_uppercase"),
    )
    starts = when(
        size(words) >= REPEAT_WINDOW, sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    )
    windows = transform(
        starts, lambda start: array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )
    count_exprs = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(col("windows")),
        "n_uppercase": col("n_uppercase"),
    }
    counts = tokenized.withColumn("windows", windows).select(
        "doc_id",
        "lang",
        "source",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
        size(lines).cast("long").alias("n_lines"),
    )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return counts.withColumns(
        {"base_failed": failed}
        | {name: signal.value() for name, signal in SIGNALS.items()}
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by ``windows`` that occur more than once. Texts with no duplicates skip the sort."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry.words.isin(
                get(sorted_entries, index - 1).words,
                get(sorted_entries, index + 1).words,
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    def add_coverage(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        return struct(
            (acc.words + end - greatest(start, acc.end)).alias("words"),
            end.alias("end"),
        )

    entries = transform(
        windows, lambda words, start: struct(words.alias("words"), start.alias("start"))
    )
    # Bind the sorted array to a lambda argument so it is evaluated once instead of once per entry.
    starts = transform(array(sort_array(entries)), find_duplicate_starts)[0]
    n_covered = aggregate(
        starts, struct(lit(0).alias("words"), lit(0).alias("end")), add_coverage
    ).words
    return when(
        array_size(array_distinct(windows)) < array_size(windows), n_covered
    ).otherwise(0)


def sketch_signals(
    metrics: DataFrame, signals: Mapping[str, Signal] = SIGNALS
) -> DataFrame:
    """Build quantile sketches of each signal and its resolution as ``(lang, source, signal, bucket, documents)``.

    The union of two corpora's sketches is the sketch of the combined corpus.
    """
    signal_exprs = {name: signal.value() for name, signal in signals.items()}
    signal_exprs |= {
        f"{name}_resolution": signal.resolution() for name, signal in signals.items()
    }
    values = metrics.withColumns(signal_exprs).unpivot(
        ["lang", "source"], list(signal_exprs), "signal", "value"
    )
    values = values.filter(col("value").isNotNull())
    bucket = F.round(log(col("value") + ZERO_SHIFT) / math.log(BUCKET_GROWTH)).cast(
        "int"
    )
    return values.groupBy("lang", "source", "signal", bucket.alias("bucket")).agg(
        F.count("*").alias("documents")
    )


def _grouping_keys() -> dict[str, Column]:
    """Return the grouping key for each level, most specific first. Keys are structs, so joins on them are null-safe."""
    null_string = lit(None).cast("string")
    columns_by_level = {
        "source": ("lang", "source"),
        "language": ("lang",),
        "corpus": (),
    }
    return {
        level: struct(
            lit(level).alias("level"),
            *(
                (col(name) if name in columns else null_string).alias(name)
                for name in ("lang", "source")
            ),
        )
        for level, columns in columns_by_level.items()
    }


def fit_thresholds(
    sketches: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    fence_width: float = FENCE_WIDTH,
    min_documents: int = MIN_GROUP_DOCUMENTS,
    tail: float = TAIL_QUANTILE,
) -> DataFrame:
    """Return the outlier ``fences`` and their ``threshold_level`` for each ``group`` of language and source.

    A group's spread is the distance between its two ``tail`` quantiles, and each fence is ``fence_width`` spreads
    beyond its quantile. A group without outliers therefore loses no documents, and low-quality documents cannot widen
    the fences unless they fill an entire tail. The spread is at least the group's median resolution, which matters when
    most documents share a value. A group with fewer than ``min_documents`` falls back to its language's fences, and a
    small language falls back to the corpus fences.
    """
    scopes = _grouping_keys()
    exploded = sketches.withColumn("scope", explode(array(*scopes.values())))
    merged = exploded.groupBy("scope", "signal", "bucket").agg(
        F.sum("documents").alias("documents")
    )

    # Each scope has one row per signal and non-empty bucket: a few thousand at most, regardless of document count.
    window = Window.partitionBy("scope", "signal")
    ranked = merged.repartition("scope").withColumns(
        {
            "rank": F.sum("documents").over(window.orderBy("bucket")),
            "total": F.sum("documents").over(window),
        }
    )
    value = F.pow(lit(BUCKET_GROWTH), "bucket") - ZERO_SHIFT
    probs = {"lower": tail, "median": 0.5, "upper": 1 - tail}
    agg_exprs = (
        F.min(when(col("rank") >= probs[name] * col("total"), value)).alias(name)
        for name in probs
    )
    eligible = ranked.filter(
        (col("total") >= min_documents) | (col("scope.level") == "corpus")
    )
    quantiles = eligible.groupBy("scope", "signal").agg(*agg_exprs)

    def get_quantile(signal_name: str, quantile_name: str) -> Column:
        return F.max(when(col("signal") == signal_name, col(quantile_name)))

    fences = []
    for name, signal in signals.items():
        lower = get_quantile(name, "lower")
        upper = get_quantile(name, "upper")
        margin = fence_width * greatest(
            upper - lower, get_quantile(f"{name}_resolution", "median")
        )
        lower_fence = when(lit(signal.two_sided), lower - margin)
        fences.append(
            struct(lower_fence.alias("low"), (upper + margin).alias("high")).alias(name)
        )
    scope_fences = quantiles.groupBy("scope").agg(struct(*fences).alias("fences"))

    groups = (
        sketches.select("lang", "source")
        .distinct()
        .withColumn("group", scopes["source"])
    )
    candidates = groups.select(
        "group", posexplode(array(*scopes.values())).alias("width", "scope")
    )
    most_specific = min_by(
        struct("fences", col("scope.level").alias("threshold_level")), "width"
    )
    thresholds = (
        lookup(candidates, scope_fences, "scope", "inner")
        .groupBy("group")
        .agg(most_specific.alias("chosen"))
    )
    return thresholds.select("group", "chosen.*")


def apply_adaptive_rules(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    fence_width: float = FENCE_WIDTH,
    min_documents: int = MIN_GROUP_DOCUMENTS,
    tail: float = TAIL_QUANTILE,
) -> DataFrame:
    """Return the metrics, ``outlying`` signals and ``kept`` flag for each ``(doc_id, text, lang, source)`` row.

    A document is kept if it passes the base rules and no signal is outside its group's fences by more than a single
    occurrence; values exactly at the limit pass. The sketches count every row with at least one word, including
    duplicates, and texts are never truncated. A null or empty text has zero counts and fails the base rules. A null
    language or source forms its own group, and null ids pass through. Other columns are ignored, and empty input
    produces empty output.
    """
    metrics = checkpoint(compute_text_metrics(docs))
    sketches = checkpoint(sketch_signals(metrics, signals))
    thresholds = fit_thresholds(sketches, signals, fence_width, min_documents, tail)
    joined = lookup(
        metrics.withColumn("group", _grouping_keys()["source"]), thresholds, "group"
    )

    def is_outlier(name: str) -> Column:
        value = signals[name].value()
        tolerance = signals[name].resolution()
        fence = col("fences")[name]
        return (value + tolerance < fence["low"]) | (value - tolerance > fence["high"])

    outliers = array_compact(array(*(when(is_outlier(name), name) for name in signals)))
    passes_rules = ~col("base_failed") & (size(outliers) == 0)
    return joined.select(
        *metrics.columns,
        "threshold_level",
        outliers.alias("outlying"),
        passes_rules.alias("kept"),
    )
