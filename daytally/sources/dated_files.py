"""Read the three daily CSV files, `<entity>_<ddMMyyyy>.csv`, from a directory or bucket."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daytally.feed import (
    ENTITIES,
    EXTRA,
    EXTRA_TYPE,
    FIELDS,
    REQUIRED_FIELDS,
    Feed,
    FileProblem,
    FeedReadResult,
)
from daytally.functions.csv_text import (
    parse_header,
    is_whole_record,
    raw_fields,
    unquote,
    strip_byte_order_mark,
)
from daytally.functions.dates import batch_file_name, parse_file_date, file_name
from daytally.functions.text import null_to_empty
from daytally.operators.reshape import create_empty_df, union_by_name
from daytally.operators.sequence import add_row_numbers_across_runs
from daytally.session import materialize, run_concurrently
from daytally.sources.long_records import SplitLines
from daytally.storage.folder import Folder

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV reader fails on a record that has this many more fields than its header.
_MAX_EXTRA_FIELDS = 20_480
_POSITION_TYPE = (
    "struct<part: struct<length: int, name: string>, split: bigint, counter: bigint>"
)


class UnreadableInputError(Exception):
    """Raised when input files are missing or invalid. The message lists every affected file."""

    def __init__(self, problems: Sequence[FileProblem]) -> None:
        super().__init__("; ".join(map(str, problems)))
        self.problems = list(problems)


@dataclass(frozen=True)
class _InputFile:
    entity: str
    day: date
    exists: bool
    first_part: str | None
    header: tuple[str, ...] = ()
    undecodable: bool = False
    long_records: bool = False
    unclosed_quote: bool = False

    @property
    def name(self) -> str:
        return file_name(self.entity, self.day)

    @property
    def problem(self) -> FileProblem | None:
        if not self.exists:
            return FileProblem(self.name, "missing")
        if self.undecodable:
            return FileProblem(self.name, "undecodable")
        if self.unclosed_quote:
            return FileProblem(self.name, "unclosed_quote")
        if not self.header:
            return FileProblem(self.name, "empty")
        missing_columns = tuple(
            column
            for column in REQUIRED_FIELDS[self.entity]
            if column not in self.header
        )
        return (
            FileProblem(self.name, "missing_columns", missing_columns)
            if missing_columns
            else None
        )


class DatedFiles:
    """A source of daily batches at a local path or a URI such as `s3a://bucket/prefix`.

    Columns are resolved by header name, so files may differ in column order and have extra columns. A file may
    also be a directory of part files with the same header, ordered by name length and then by name.
    """

    def __init__(
        self, spark: SparkSession, root: str, *, keep_extra: bool = False
    ) -> None:
        """If `keep_extra` is set, columns not in the entity's `FIELDS` are collected in an `extra` map column."""
        self.spark = spark
        self._folder = Folder(spark, root)
        self._keep_extra = keep_extra

    def days(self) -> list[date]:
        """Return the sorted dates that have at least one file."""
        return sorted({parse_file_date(name) for name in self._folder.names()} - {None})

    def intake(self, days: Sequence[date]) -> FeedReadResult:
        """Validate the files for `days` and read the days on which all three files are valid.

        All fields are read as strings, with empty fields as ''. An initial line scan checks whether each file
        is valid UTF-8 and whether it contains multiline records.
        """
        days = sorted(set(days))
        files = self._examined(
            [self._looked_up(entity, day) for day in days for entity in ENTITIES]
        )
        multiline_groups = _group_files(
            (file for file in files if file.long_records), "entity"
        )
        split_lines = {
            group[0].entity: SplitLines(self._lines(group))
            for group in multiline_groups
        }
        unclosed = {
            (entity, day)
            for entity, lines in split_lines.items()
            for day in lines.unclosed_days
        }
        files = [
            self._with_header(
                replace(file, unclosed_quote=(file.entity, file.day) in unclosed)
            )
            for file in files
        ]

        problems = defaultdict(list)
        for file in files:
            if file.problem:
                problems[file.day].append(file.problem)
        scans = defaultdict(list)
        for group in _group_files(
            (file for file in files if file.day not in problems),
            "entity",
            "header",
            "long_records",
        ):
            entity, single_line = group[0].entity, not group[0].long_records
            scans[entity].append(
                self._scan(group)
                if single_line
                else self._cut_into_fields(group, split_lines[entity])
            )
        entity_dfs = {
            entity: union_by_name(scans[entity] or [self._no_rows(entity)])
            for entity in ENTITIES
        }
        return FeedReadResult(
            Feed.of(entity_dfs),
            [day for day in days if day not in problems],
            dict(problems),
        )

    def read(self, days: Sequence[date] | None = None) -> Feed:
        """Read the batches for `days` (default: today). Raise `UnreadableInputError` on any missing or invalid file."""
        result = self.intake([date.today()] if days is None else days)
        if result.problems:
            raise UnreadableInputError(
                [
                    problem
                    for problems in result.problems.values()
                    for problem in problems
                ]
            )
        return result.feed

    def records(self, days: Sequence[date] | None = None) -> DataFrame:
        """Union all records from `read`, adding `entity`, `file_name` and a 1-based `record_no` per file."""
        feed = self.read(days)
        return union_by_name(
            run_concurrently(
                self.spark,
                *(partial(number_records, feed, entity) for entity in ENTITIES),
            )
        )

    def _looked_up(self, entity: str, day: date) -> _InputFile:
        exists = self._folder.exists(file_name(entity, day))
        return _InputFile(
            entity,
            day,
            exists,
            self._folder.any_part(file_name(entity, day)) if exists else None,
        )

    def _with_header(self, file: _InputFile) -> _InputFile:
        """Parse the header, reading progressively larger prefixes of the file until the first record is complete."""
        if not file.first_part or file.undecodable or file.unclosed_quote:
            return file
        for size in (2**exponent for exponent in count(10, 2)):
            prefix = self._folder.read(file.first_part, size)
            reached_eof = len(prefix) < size
            header = parse_header(
                prefix.decode("utf-8", "replace") + "\n" * reached_eof
            )
            if header or reached_eof:
                return replace(file, header=tuple(header or ()))

    def _examined(self, files: Sequence[_InputFile]) -> list[_InputFile]:
        """Flag files with invalid UTF-8 or multiline records in one job that collects one row per flagged file."""
        by_entity = _group_files((file for file in files if file.first_part), "entity")
        if not by_entity:
            return list(files)
        lines_df = union_by_name(
            self._lines(group).withColumn("entity", F.lit(group[0].entity))
            for group in by_entity
        )
        line = F.col("line")
        undecodable = ~F.is_valid_utf8(line)
        # Spark's CSV reader would also treat a carriage return inside a field as a line terminator.
        has_quoted_cr = (
            line.contains('"') & line.contains("\r") & line.rlike(r'\r[^"]*+"')
        )
        multiline = ~is_whole_record(strip_byte_order_mark(line)) | has_quoted_cr
        flagged_df = (
            lines_df.filter(undecodable | multiline)
            .groupBy("entity", "batch_date")
            .agg(F.bool_or(undecodable))
        )
        flags = {
            (entity, day): {"undecodable": bad_utf8, "long_records": not bad_utf8}
            for entity, day, bad_utf8 in flagged_df.collect()
        }
        return [
            replace(file, **flags.get((file.entity, file.day), {})) for file in files
        ]

    def _scan(self, files: Sequence[_InputFile]) -> DataFrame:
        """Read files with Spark's CSV reader. It binds columns by position, so all headers must match."""
        entity, header = files[0].entity, files[0].header
        # Using the header names in the schema lets Spark validate each part's header, but requires unique names.
        can_validate_header = len(
            {name.lower() for name in header} - {"", "_metadata"}
        ) == len(header)
        column_names = (
            header
            if can_validate_header
            else [f"field_{index}" for index in range(len(header))]
        )
        reader = self.spark.read.options(
            **CSV_DIALECT,
            enforceSchema=not can_validate_header,
            maxColumns=len(header) + _MAX_EXTRA_FIELDS,
        )
        df = reader.csv(
            self._paths(files),
            StructType([StructField(name, StringType()) for name in column_names]),
        )
        fields = self._fields(
            files[0], lambda index: F.col(f"`{column_names[index].replace('`', '``')}`")
        )
        return df.select(self._batch_date(entity), _position(), *fields)

    def _cut_into_fields(
        self, files: Sequence[_InputFile], lines: SplitLines
    ) -> DataFrame:
        records_df = lines.data_records().filter(
            F.col("batch_date").isin([file.day for file in files])
        )
        fields = self._fields(files[0], lambda index: unquote(F.get("fields", index)))
        return records_df.withColumn("fields", raw_fields(F.col("record"))).select(
            "batch_date", "row_id", *fields
        )

    def _fields(
        self, file: _InputFile, value_at: Callable[[int], Column]
    ) -> list[Column]:
        """Build the entity's output columns, using the last occurrence of any duplicate header name."""
        indices = {name: index for index, name in enumerate(file.header)}
        known = FIELDS[file.entity]
        fields = [
            (
                null_to_empty(value_at(indices[name])) if name in indices else F.lit("")
            ).alias(name)
            for name in known
        ]
        if not self._keep_extra:
            return fields
        extras = [name for name in indices if name not in known]
        keys = F.array(*map(F.lit, extras))
        values = F.array(*(null_to_empty(value_at(indices[name])) for name in extras))
        return [*fields, F.map_from_arrays(keys, values).cast(EXTRA_TYPE).alias(EXTRA)]

    def _no_rows(self, entity: str) -> DataFrame:
        fields = [f"{name} string" for name in FIELDS[entity]] + [
            f"{EXTRA} {EXTRA_TYPE}"
        ] * self._keep_extra
        return create_empty_df(
            self.spark, f"batch_date date, row_id {_POSITION_TYPE}, {', '.join(fields)}"
        )

    def _lines(self, files: Sequence[_InputFile]) -> DataFrame:
        text_df = self.spark.read.text(self._paths(files), lineSep="\n")
        return text_df.select(
            self._batch_date(files[0].entity), _position(), F.col("value").alias("line")
        )

    def _paths(self, files: Sequence[_InputFile]) -> list[str]:
        return [self._folder.address(file.name) for file in files]

    def _batch_date(self, entity: str) -> Column:
        """Parse `batch_date` from a fixed offset in the file path, which avoids a per-row search."""
        start = self._folder.file_path_prefix_bytes() + len(f"{entity}_") + 1
        digits = (
            F.substring(F.col("_metadata.file_path").cast("binary"), start, 8)
            .cast("string")
            .cast("int")
        )
        day = (digits / 1_000_000).cast("int")
        month = (digits / 10_000).cast("int") % 100
        year = digits % 10_000
        return F.make_date(year, month, day).alias("batch_date")


def number_records(feed: Feed, entity: str) -> DataFrame:
    """Number one entity's records per file for `DatedFiles.records`. `feed` must come from `DatedFiles`."""
    fields = feed.entity(entity).drop("batch_date", "row_id").columns
    # Materialize the scan, since its splits depend on the number of executors when an action starts.
    scanned_df = materialize(
        feed.entity(entity).select("batch_date", "row_id.*", *fields)
    )
    numbered_df = add_row_numbers_across_runs(
        scanned_df, ["batch_date"], ["part", "split"], "counter", "record_no"
    )
    name = batch_file_name(F.lit(entity), F.col("batch_date"))
    return numbered_df.select(
        F.lit(entity).alias("entity"),
        "batch_date",
        "record_no",
        name.alias("file_name"),
        *fields,
    )


def _group_files(
    files: Iterable[_InputFile], *attributes: str
) -> list[list[_InputFile]]:
    groups = defaultdict(list)
    for file in files:
        groups[tuple(getattr(file, name) for name in attributes)].append(file)
    return list(groups.values())


def _position() -> Column:
    """Build `row_id` from the part file, the split offset and a per-task counter."""
    name = F.col("_metadata.file_name")
    part = F.struct(F.octet_length(name), name)
    position = F.struct(
        part, "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    return position.cast(_POSITION_TYPE).alias("row_id")
