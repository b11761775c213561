"""Reassemble multiline CSV records from files read line by line in parallel.

A task that starts in the middle of a CSV file cannot tell whether it is inside a quoted field, so Spark reads
such a file in a single task. This module instead parses each split speculatively from both quote states,
producing one summary per split. A sequential pass over the summaries then resolves the actual start states.
Quotes inside an unquoted field violate RFC 4180 and are treated as literals. Only lines that belong to
multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from daytally.functions import csv_text
from daytally.operators.keyed import distinct_days
from daytally.operators.reshape import union_by_name
from daytally.session import materialize, ship_package_with_tasks

# A multiline record larger than this is assumed to have an unclosed quote.
MAX_RECORD_BYTES = 2**28

# Parser state after a line: whether it ends inside quotes, and the number of records and line runs started so far.
_PROGRESS = ("in_quotes", "records", "runs")
_ASSUMPTIONS = ("from_outside", "from_inside")


class SplitLines:
    """Reassemble CSV records from the lines of one entity's files.

    Each input row has a `line`, a `batch_date` and a `row_id` struct of part, split and counter.
    Lines must be split on line feeds only, so that carriage returns inside fields are preserved.

    Attributes:
        unclosed_days: Dates whose file has an unclosed quote. Their records are excluded.
    """

    def __init__(self, lines_df: DataFrame) -> None:
        ship_package_with_tasks(__name__)
        split_id = F.xxhash64("batch_date", "row_id.part", "row_id.split").alias(
            "split"
        )
        transitions = (
            _compute_line_transition(F.col("line"), state).alias(name)
            for state, name in enumerate(_ASSUMPTIONS)
        )
        transitions_df = lines_df.select(
            "batch_date", "row_id", "line", split_id, *transitions
        )
        progress_df = materialize(
            transitions_df.mapInArrow(_accumulate_split_progress, transitions_df.schema)
        )

        start_states_df, unclosed_at_eof = _compute_split_start_states(progress_df)
        progress = F.when(
            F.col("start.in_quotes") == 1, F.col("from_inside")
        ).otherwise(F.col("from_outside"))
        self._lines = progress_df.join(F.broadcast(start_states_df), "split").select(
            "batch_date",
            "row_id",
            "line",
            ((progress["in_quotes"] == 1) | (progress["continues"] == 1)).alias(
                "is_piece"
            ),
            *(
                (F.col("start")[name] + progress[name]).alias(name)
                for name in ("records", "runs")
            ),
        )
        sizes_df = self._long_records().agg(
            F.sum(F.octet_length("line")).alias("bytes")
        )
        self.unclosed_days = {
            *unclosed_at_eof,
            *distinct_days(sizes_df.filter(F.col("bytes") > MAX_RECORD_BYTES)),
        }
        self._lines = self._lines.filter(~F.col("batch_date").isin(self.unclosed_days))

    def data_records(self) -> DataFrame:
        """Return every `record` except each part's header. `row_id.counter` is consecutive within a split."""
        sorted_lines = F.sort_array(F.collect_list(F.struct("row_id", "line")))["line"]
        multiline_df = self._long_records().agg(
            F.min("row_id").alias("row_id"),
            F.max("records").alias("records"),
            F.array_join(sorted_lines, "\n").alias("line"),
        )
        # An unquoted carriage return also ends a record, so number a line's records backwards from the running total.
        reversed_records = F.posexplode(
            F.reverse(csv_text.records(F.col("line")))
        ).alias("later", "record")
        records_df = union_by_name(
            [self._lines.filter("NOT is_piece"), multiline_df]
        ).select("*", reversed_records)
        record_no = F.col("records") - F.col("later")
        row_id = F.col("row_id").withField("counter", record_no).alias("row_id")
        return records_df.filter(record_no > 1).select("batch_date", row_id, "record")

    def _long_records(self) -> GroupedData:
        return self._lines.filter("is_piece").groupBy(
            "batch_date", "row_id.part", "runs"
        )


def _compute_line_transition(line: Column, starts_in_quotes: int) -> Column:
    """Compute one line's contribution to `_PROGRESS` and whether it `continues` the previous record."""
    text = (
        F.concat(F.lit('"'), line)
        if starts_in_quotes
        else csv_text.strip_byte_order_mark(line)
    )
    is_complete = csv_text.is_whole_record(text)
    closed_text = F.when(is_complete, text).otherwise(F.concat(text, F.lit('"')))
    record_count = F.when(
        text.contains("\r"), F.size(csv_text.records(closed_text))
    ).otherwise((text != "").cast("int"))
    transition = F.struct(
        (~is_complete).cast("int"),
        record_count - starts_in_quotes,
        F.lit(1 - starts_in_quotes),
        F.lit(starts_in_quotes),
    )
    return transition.cast(
        "struct<in_quotes: bigint, records: bigint, runs: bigint, continues: bigint>"
    )


def _accumulate_split_progress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate line transitions into the running parser state within each split, for both start states."""
    current_split = None
    for batch in batches:
        transitions = np.array(
            [
                [field.to_numpy() for field in batch[name].flatten()]
                for name in _ASSUMPTIONS
            ]
        )
        split_ids = batch["split"].to_numpy()
        progress = np.empty_like(transitions)
        for start, stop in pairwise(
            [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(split_ids)]
        ):
            if split_ids[start] != current_split:
                current_split, states = split_ids[start], [(0, 0, 0, 0), (1, 0, 0, 0)]
            progress[..., start:stop] = [
                _apply_transitions(transitions[..., start:stop], *state[:3])
                for state in states
            ]
            states = progress[..., stop - 1]
        for name, fields in zip(_ASSUMPTIONS, progress, strict=True):
            column = pa.StructArray.from_arrays(
                list(fields), fields=list(batch[name].type)
            )
            batch = batch.set_column(batch.schema.get_field_index(name), name, column)
        yield batch


def _apply_transitions(
    transitions: np.ndarray, in_quotes: int, records: int, runs: int
) -> list[np.ndarray]:
    """Return the parser state after each line, given an initial state.

    Each line preserves, toggles or resets the quote state, so the state is determined by the last reset and
    the parity of the toggles since.
    """
    from_outside = np.append(in_quotes, transitions[0, 0])
    from_inside = np.append(in_quotes, transitions[1, 0])
    indices = np.arange(len(from_outside))
    last_reset = np.maximum.accumulate(indices * (from_outside == from_inside))
    toggles = from_outside.cumsum()
    states = (from_outside[last_reset] + toggles - toggles[last_reset]) % 2
    selected = transitions[states[:-1], :, indices[:-1]]
    return [
        states[1:],
        records + selected[:, 1].cumsum(),
        runs + selected[:, 2].cumsum(),
        states[:-1],
    ]


def _compute_split_start_states(progress_df: DataFrame) -> tuple[DataFrame, set[date]]:
    """Return the `start` state of each `split`, and the dates with a part file that ends inside quotes.

    Collects and broadcasts one row per split, which is no more than Spark already holds to plan the scan.
    """
    last_states = F.max_by(F.array(*_ASSUMPTIONS), "row_id.counter")
    summary_df = progress_df.groupBy(
        "batch_date", "row_id.part", F.col("row_id.split").alias("offset"), "split"
    ).agg(last_states)
    start_states, unclosed_at_eof = [], set()
    for (day, _), splits in groupby(
        sorted(summary_df.collect()), lambda summary: summary[:2]
    ):
        in_quotes = records = runs = 0
        for *_, split_id, end_states in splits:
            start_states.append((split_id, (in_quotes, records, runs)))
            end_state = end_states[in_quotes]
            in_quotes = end_state.in_quotes
            records = records + end_state.records
            runs = runs + end_state.runs
        if in_quotes:
            unclosed_at_eof.add(day)
    schema = f"split bigint, start struct<{', '.join(f'{name}: bigint' for name in _PROGRESS)}>"
    return (
        progress_df.sparkSession.createDataFrame(start_states, schema),
        unclosed_at_eof,
    )
