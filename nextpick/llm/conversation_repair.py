"""Repair conversation structure: an optional system turn followed by alternating user and assistant turns.

Edits are planned on narrow rows, which include the text only when it is needed as a tie-breaker. The rows are sorted
and split into bounded *segments*, which :mod:`~nextpick.llm.repair_grammar` solves in batches. When a conversation
spans several segments, only their transfer matrices are co-located to resolve the boundary states, so its rows stay
distributed across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    greatest,
    instr,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    repeat,
    right,
    rpad,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from nextpick.functions.matrices import counts_to_offsets
from nextpick.llm.batches import group_start_mask, rebatch_by_group
from nextpick.llm.documents import join_one_to_one
from nextpick.llm.repair_grammar import (
    END,
    ROLE_INITIALS,
    START,
    STATES,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    Grammar,
    TransferMatrices,
    build_terminal_matrices,
)
from nextpick.llm.words import pack_rows, unpack_rows
from nextpick.operators.joins import lookup
from nextpick.runtime import checkpoint

WHITE_SPACE = " \t\n\v\f\r"
TERMINAL_PUNCTUATION = (".", "!", "?")
VALID_ROLE_PAIRS = ("su", "ua", "au")

SEGMENT_ROWS = 4096
# Tied rows are range-partitioned on a text prefix of this length, which bounds the size of the partitioner's sample.
# They are still sorted by their full text.
RANGE_KEY_LENGTH = 256

# Null-safe encoding of the conversation id as two non-null numeric columns.
_CONVERSATION_KEY = ("unnamed", "conversation")
_TIE_KEY = ("slot", "digest")
_EDIT_TYPE = pa.struct(
    [("edit", pa.string()), ("role", pa.string()), ("cost", pa.int64())]
)
_EDITS_SCHEMA = "array<struct<edit: string, role: string, cost: long, row: long, turns_before: long>>"


class ConversationRepair:
    """Compute the minimum-cost repair of each conversation from ``(conv_id, turn, role, text)`` rows.

    In order of precedence, a row is *blank* if it has no words, a *duplicate* if its role and text appeared earlier in
    the conversation, or *truncated* if it lacks terminal punctuation. Blank and duplicate rows are deleted. Other rows
    may be kept, deleted or assigned the expected role, and empty turns may be inserted. Roles are matched by initial.

    Rows are ordered by turn, nulls first, then by role and full text in code point order. A null role or text is
    treated as empty, and a null id as a regular conversation. Identical rows are adjacent, so all but the first are
    deleted. Text and conversation lengths are unbounded. Other columns are ignored; empty input produces empty output.
    """

    def __init__(
        self,
        conversations: DataFrame,
        costs: EditCosts = EditCosts(),
        segment_rows: int = SEGMENT_ROWS,
    ):
        if costs.insert < 1 or min(costs) < 0:
            raise ValueError(
                "An insert must cost something, and no cost may be negative."
            )
        conv_id = col("conv_id").cast("long")
        role = _string_or_empty("role")
        text = _string_or_empty("text")
        self._rows = conversations.select(
            conv_id.isNull().cast("int").alias("unnamed"),
            coalesce(conv_id, lit(0)).alias("conversation"),
            col("turn").cast("long"),
            role.alias("role"),
            text.alias("text"),
            xxhash64(role, length(role), text).alias("digest"),
        )
        deduped = _deduplicate_rows(self._rows)
        sortable = lookup(
            _with_faults(deduped).withColumn("slot", _tie_group_hash()),
            _get_tied_texts(deduped, self._rows),
            _TIE_KEY,
        )
        segments = checkpoint(_segments(sortable, segment_rows))
        self._segments = checkpoint(
            _with_edits(
                lookup(
                    segments, _resolve_segment_boundaries(segments, costs), "segment"
                ),
                costs,
            )
        )

    def report(self) -> DataFrame:
        """Return ``gaps``, row counts by fault type, ``illegal``, ``cost`` and ``audit`` for each ``conv_id``.

        ``gaps`` counts missing turn numbers and is null if it overflows a long. ``illegal`` counts invalid role
        transitions between adjacent rows. ``audit`` has one letter per edit: Delete, Insert, Keep, Rerole.
        """
        rows = col("rows")

        def count_faults(row: Column, index: Column) -> Column:
            prev_row = when(index > 0, get(rows, index - 1)).otherwise(col("earlier"))
            fault = row["fault"]
            extra_copies = row["copies"] - 1
            role_pair = concat(prev_row["initial"], row["initial"])
            missing_turns = row["turn"].cast("decimal(20, 0)") - prev_row["turn"] - 1
            counts = {
                "gaps": greatest(missing_turns, lit(0)),
                "blank": when(fault == "blank", row["copies"]).otherwise(0),
                "duplicate": when(
                    fault != "blank", extra_copies + (fault == "duplicate").cast("int")
                ).otherwise(0),
                "truncated": (fault == "truncated").cast("int"),
                "illegal": extra_copies
                + coalesce(~role_pair.isin(*VALID_ROLE_PAIRS), lit(False)).cast("int"),
            }
            return struct(*(count.alias(name) for name, count in counts.items()))

        def sum_counts(values: Column) -> Column:
            zero = lit(0).cast("decimal(22, 0)")
            return F.sum(
                aggregate(values, zero, lambda acc, x: (acc + x).cast("decimal(22, 0)"))
            ).try_cast("long")

        def format_audit_entry(edit: Column) -> Column:
            extra_copies = coalesce(
                get(rows, edit["row"].cast("int"))["copies"] - 1, lit(0)
            )
            return concat(edit["edit"], repeat(lit("D"), extra_copies.cast("int")))

        audit = array_join(transform("edits", format_audit_entry), "").alias("audit")
        metric_names = ("gaps", "blank", "duplicate", "truncated", "illegal")
        with_counts = self._segments.withColumn("counts", transform(rows, count_faults))
        return with_counts.groupBy(_conv_id()).agg(
            *(sum_counts(col("counts")[name]).alias(name) for name in metric_names),
            F.sum("cost").alias("cost"),
            array_join(
                sort_array(collect_list(struct("segment", audit)))["audit"], ""
            ).alias("audit"),
        )

    def turns(self) -> DataFrame:
        """Return the repaired turns as ``(conv_id, turn, role, text, edit, source_turn)``, renumbered from 0."""
        edits = self._segments.select("*", explode("edits").alias("own")).filter(
            col("own.edit") != "D"
        )
        source = get("rows", col("own.row").cast("int"))
        edit_plan = edits.select(
            _conv_id(),
            (coalesce("turns_before", lit(0)) + col("own.turns_before")).alias("turn"),
            col("own.role").alias("due"),
            "own.edit",
            struct(
                *_CONVERSATION_KEY,
                source["turn"].alias("turn"),
                source["digest"].alias("digest"),
            ).alias("source"),
            (source["copies"] > 1).alias("repeated"),
        )
        texts = self._rows.select(
            struct(*_CONVERSATION_KEY, "turn", "digest").alias("source"), "role", "text"
        )
        inserted = edit_plan.filter(col("edit") == "I").withColumn("text", lit(""))
        turns = join_one_to_one(texts, edit_plan, "source").unionByName(
            inserted, allowMissingColumns=True
        )
        role = coalesce("due", "role").alias("role")
        source_turn = col("source.turn").alias("source_turn")
        return turns.select("conv_id", "turn", role, "text", "edit", source_turn)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, sha256)``, hashing each conversation's newline-joined ``role:text`` lines in turn order.

    SHA-256 has no partial aggregation, so each conversation streams through one task without being fully buffered.
    """

    def hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            pair
            for batch in batches
            for pair in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
        )
        schema = pa.schema({"conv_id": pa.int64(), "sha256": pa.string()})
        buffer = []
        for conv_id, group in groupby(lines, itemgetter(0)):
            hasher = hashlib.sha256(next(group)[1])
            for _, line in group:
                hasher.update(b"\n" + line)
            buffer.append({"conv_id": conv_id, "sha256": hasher.hexdigest()})
            if len(buffer) == SEGMENT_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer.clear()
        yield pa.RecordBatch.from_pylist(buffer, schema)

    line = (
        concat_ws(":", _string_or_empty("role"), _string_or_empty("text"))
        .cast("binary")
        .alias("line")
    )
    lines = turns.select(col("conv_id").cast("long"), "turn", line).repartition(
        "conv_id"
    )
    return lines.sortWithinPartitions("conv_id", "turn").mapInArrow(
        hash_transcripts, "conv_id long, sha256 string"
    )


def _string_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def _conv_id() -> Column:
    return when(col("unnamed") == 0, col("conversation")).alias("conv_id")


def _tie_group_hash() -> Column:
    """Hash the sort key to group rows that need a text tie-breaker. A collision only causes an unneeded text lookup."""
    return xxhash64(*_CONVERSATION_KEY, "turn", "role").alias("slot")


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate and checkpoint rows, adding a ``copies`` count and replacing the text with its ``last`` character."""
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1)).alias("last")
    return checkpoint(
        df.groupBy(*_CONVERSATION_KEY, "turn", "role", "digest", last_char).agg(
            F.count("*").alias("copies")
        )
    )


def _get_tied_texts(deduped: DataFrame, df: DataFrame) -> DataFrame:
    """Return ``(slot, digest, text)`` for distinct rows that share a conversation, turn and role with another row."""
    tied = (
        deduped.groupBy(_tie_group_hash())
        .count()
        .filter(col("count") > 1)
        .select("slot")
    )
    return lookup(
        df.select(_tie_group_hash(), "digest", "text"), tied, "slot", "semi"
    ).dropDuplicates(list(_TIE_KEY))


def _with_faults(deduped: DataFrame) -> DataFrame:
    """Add a ``fault`` column that classifies the first occurrence of each distinct row."""
    content_key = [*_CONVERSATION_KEY, "digest"]
    turn = struct("turn")
    occurrences = deduped.groupBy(content_key).agg(
        F.min(turn).alias("first"), F.count("*").alias("turns")
    )
    fault = (
        when(col("last") == "", "blank")
        .when(turn > col("first"), "duplicate")
        .when(~col("last").isin(*TERMINAL_PUNCTUATION), "truncated")
        .otherwise("none")
    )
    return lookup(
        deduped, occurrences.filter(col("turns") > 1), content_key
    ).withColumn("fault", fault)


def _segments(df: DataFrame, segment_rows: int) -> DataFrame:
    """Split sorted conversations into bounded ``rows`` arrays. ``edge`` flags segments that may be one of several."""
    sort_keys = [*_CONVERSATION_KEY, "turn", "role"]
    fault = col("fault")
    initial = rpad("role", 1, "?")
    usable_symbol = instr(lit(ROLE_INITIALS), initial) + TRUNCATED * (
        fault == "truncated"
    ).cast("int")
    symbol = when(fault.isin("blank", "duplicate"), UNUSABLE).otherwise(usable_symbol)
    row = struct(
        "turn",
        "digest",
        "copies",
        "fault",
        initial.alias("initial"),
        symbol.alias("symbol"),
    )
    partitioned = df.repartitionByRange(*sort_keys, left("text", lit(RANGE_KEY_LENGTH)))
    sorted_df = partitioned.sortWithinPartitions(*sort_keys, "text").select(
        *_CONVERSATION_KEY, row.alias("row")
    )

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[i : i + segment_rows]
            for batch in batches
            for i in range(0, len(batch), segment_rows)
        ):
            starts = np.flatnonzero(group_start_mask(chunk, _CONVERSATION_KEY))
            columns = {name: chunk[name].take(starts) for name in _CONVERSATION_KEY}
            columns["rows"] = pa.ListArray.from_arrays(
                np.append(starts, chunk.num_rows), chunk["row"]
            )
            yield pa.record_batch(columns | {"edge": np.isin(starts, starts[[0, -1]])})

    schema = f"unnamed int, conversation long, rows array<{dict(sorted_df.dtypes)['row']}>, edge boolean"
    return sorted_df.mapInArrow(split_segments, schema).withColumn(
        "segment", monotonically_increasing_id()
    )


def _flatten_sequences(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def _resolve_segment_boundaries(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the boundary context of each edge ``segment`` from the other segments in its conversation.

    Returns the states ``before`` and ``after`` it (``after`` is null for the last segment), the repaired turn offset
    ``turns_before`` and the previous row ``earlier``. Each segment is treated as a symbol in a higher-level grammar.
    """
    terminals = build_terminal_matrices(costs)[0]

    def compute_transfers(symbols: pa.Array) -> pa.Array:
        grammar = Grammar(terminals, *_flatten_sequences(symbols))
        return pack_rows(
            np.stack(grammar.transfers, axis=1)[grammar.roots].reshape(len(symbols), -1)
        )

    def resolve_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _CONVERSATION_KEY):
            count = batch.num_rows
            is_start = group_start_mask(batch, _CONVERSATION_KEY)
            unpacked = unpack_rows(batch["transfers"], np.int64).reshape(
                count, -1, len(STATES), len(STATES)
            )
            matrices = TransferMatrices(
                *np.vstack([unpacked, np.stack(terminals, axis=1)[[END]]]).swapaxes(
                    0, 1
                )
            )
            offsets = np.append(np.flatnonzero(is_start), count)
            grammar = Grammar(
                matrices,
                np.insert(np.arange(count), offsets[1:], count),
                np.diff(offsets) + 1,
            )
            transitions = np.stack(
                grammar.unfold(*np.full((2, len(offsets) - 1), START))
            )
            segment_indices, before, after = transitions[:, transitions[0] < count]
            turn_offsets = counts_to_offsets(
                matrices.turns[segment_indices, before, after]
            )
            columns = {
                "segment": batch["segment"],
                "before": before,
                "after": pa.array(after, mask=np.roll(is_start, -1)),
            }
            columns["turns_before"] = turn_offsets[:-1] - np.repeat(
                turn_offsets[offsets[:-1]], np.diff(offsets)
            )
            yield pa.record_batch(columns | {"earlier": batch["earlier"]})

    transfers = arrow_udf(compute_transfers, "binary")("rows.symbol").alias("transfers")
    edges = segments.filter("edge").select(
        *_CONVERSATION_KEY, "segment", transfers, element_at("rows", -1).alias("last")
    )
    lagged = edges.withColumn(
        "earlier",
        lag("last").over(Window.partitionBy(*_CONVERSATION_KEY).orderBy("segment")),
    )
    row_type = lagged.schema["earlier"].dataType.simpleString()
    schema = (
        f"segment long, before long, after long, turns_before long, earlier {row_type}"
    )
    return lagged.sortWithinPartitions(*_CONVERSATION_KEY, "segment").mapInArrow(
        resolve_states, schema
    )


def _with_edits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's ``cost`` and ``edits``. An edit's ``row`` indexes into the segment and is null for inserts."""
    terminals, scripts = build_terminal_matrices(costs)
    scripts = pa.array(
        [[tuple(edit) for edit in script] for script in scripts], pa.list_(_EDIT_TYPE)
    )

    def plan_edits(sequences: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        (symbols, lengths), is_last = _flatten_sequences(sequences), np.asarray(
            after.is_null()
        )
        grammar = Grammar(
            terminals,
            np.insert(symbols, np.cumsum(lengths)[is_last], END),
            lengths + is_last,
        )
        transitions = grammar.unfold(
            *(np.array(states.fill_null(START)) for states in (before, after))
        )
        selected_scripts = scripts.take(
            np.ravel_multi_index(transitions, terminals.cost.shape)
        )
        edits = selected_scripts.flatten()
        symbol_offsets = counts_to_offsets(lengths + is_last)
        offsets = np.asarray(selected_scripts.offsets)[symbol_offsets]
        row = np.asarray(pc.list_parent_indices(selected_scripts)) - np.repeat(
            symbol_offsets[:-1], np.diff(offsets)
        )
        turn_offsets = counts_to_offsets(
            np.asarray(pc.not_equal(edits.field("edit"), "D"))
        )
        new_fields = {
            "row": pa.array(row, mask=np.asarray(pc.equal(edits.field("edit"), "I"))),
            "turns_before": turn_offsets[:-1]
            - np.repeat(turn_offsets[offsets[:-1]], np.diff(offsets)),
        }
        structs = pa.StructArray.from_arrays(
            [*edits.flatten(), *new_fields.values()], [*_EDIT_TYPE.names, *new_fields]
        )
        return pa.ListArray.from_arrays(offsets, structs)

    edits = arrow_udf(plan_edits, _EDITS_SCHEMA).asNondeterministic()(
        "rows.symbol", "before", "after"
    )
    extra_copies = aggregate(
        "rows.copies", lit(0).cast("long"), lambda acc, copies: acc + copies - 1
    )
    cost = aggregate(
        "edits.cost",
        extra_copies * costs.delete,
        lambda acc, edit_cost: acc + edit_cost,
    )
    return segments.withColumn("edits", edits).withColumn("cost", cost)
