"""Declarative record formats for validating and parsing delimited files.

Spark's CSV reader is not used because it cannot reliably detect malformed lines: it converts empty fields to
nulls, repairs broken quotes and, after column pruning, accepts lines with missing fields.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from tallymill.functions.fields import (
    INTEGER_PATTERN,
    field_pattern,
    iso_date,
    separator_pattern,
    split_fields,
    split_quoted_fields,
    unquote,
)
from tallymill.functions.movies import RATING_PATTERN

REJECT = "reject"
# Prefix of the error raised for an invalid line in strict mode.
BAD_LINE_ERROR_PREFIX = "Bad line among the"


class ExtraFieldPolicy(Enum):
    """How to handle extra fields after the last declared field."""

    IGNORED = "ignored"
    REJECTED = "rejected"
    PART_OF_LAST_FIELD = "part of the last field"


@dataclass(frozen=True)
class Field:
    """Validation and conversion rules for one field of a record.

    ``required`` rejects empty strings, ``pattern`` is a regex that the whole value must match, and ``check`` is an
    additional predicate. ``convert`` casts the raw string to its target type.
    """

    name: str
    required: bool = False
    pattern: str | None = None
    check: Callable[[Column], Column] | None = None
    convert: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class RecordFormat:
    """A delimited format with one record per line. Its methods take DataFrames that have a ``line`` column.

    ``header`` is the first field of header lines, which may occur anywhere in a file. If it is set, header and
    blank lines are skipped; otherwise every line must be a record. ``quoted`` enables RFC 4180 quoting; an
    unclosed quote invalidates only its own line.
    """

    name: str
    fields: tuple[Field, ...]
    sep: str = ","
    header: str | None = None
    quoted: bool = False
    extra: ExtraFieldPolicy = ExtraFieldPolicy.REJECTED

    @property
    def columns(self) -> list[str]:
        """The field names, in the order they appear in a line."""
        return [field.name for field in self.fields]

    def status(self) -> Column:
        """Classify each line as the first that applies of 'blank', 'header', 'bad_shape', 'bad_value' and 'ok'."""
        is_header = (
            col("line").startswith(self.header + self.sep)
            if self.header
            else lit(False)
        )
        return (
            when(is_header, "header").when(self._is_valid, "ok").otherwise(self._fault)
        )

    def records(self, lines_df: DataFrame, strict: bool = False) -> DataFrame:
        """Return the valid records, with ``line`` replaced by the typed fields. Other columns are preserved.

        With ``strict``, an invalid line fails the action that reads it instead of being filtered out.
        """
        is_valid = self._holds_data & self._is_valid
        if strict:
            is_valid = (
                when(is_valid, True)
                .when(self._holds_data, self._refusal(lines_df))
                .otherwise(False)
            )
        return self._with_fields(lines_df.filter(is_valid))

    def rejects(self, lines_df: DataFrame) -> DataFrame:
        """Return the invalid lines, with the rejection reason in ``status``."""
        return lines_df.filter(self._holds_data & ~self._is_valid).withColumn(
            "status", self._fault
        )

    def parse(self, lines_df: DataFrame, strict: bool = False) -> DataFrame:
        """Return valid records and rejects in one DataFrame, so that the input is scanned only once.

        An invalid line has null fields and carries its ``rejects`` row in the ``reject`` struct, which is null for
        valid records. Each struct is unique, so grouping by keys that include ``reject`` preserves every reject.
        With ``strict``, the first invalid line fails the scan instead.
        """
        reject_id = monotonically_increasing_id().alias("serial")
        reject = struct(
            *lines_df.drop("position").columns, self._fault.alias("status"), reject_id
        )
        if strict:
            reject = coalesce(self._refusal(lines_df), reject)
        validated_df = lines_df.filter(self._holds_data).withColumn(
            REJECT, when(~self._is_valid, reject)
        )
        return self._with_fields(
            validated_df.withColumn("line", when(isnull(REJECT), col("line")))
        )

    def _refusal(self, lines_df: DataFrame) -> Column:
        source = [lit(" in "), "file_name"] if "file_name" in lines_df.columns else []
        return raise_error(
            concat(
                lit(f"{BAD_LINE_ERROR_PREFIX} {self.name}: '"),
                "line",
                lit("'"),
                *source,
            )
        )

    def _with_fields(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select("*", *self._typed_fields).drop("line")

    @cached_property
    def _typed_fields(self) -> list[Column]:
        return [
            (field.convert(text) if field.convert else text).alias(field.name)
            for field, text in zip(self.fields, self._texts)
        ]

    @cached_property
    def _holds_data(self) -> Column:
        if not self.header:
            return lit(True)
        line = col("line")
        is_data_line = line != ""
        for marker in (
            [self.header, f'"{self.header}"'] if self.quoted else [self.header]
        ):
            is_data_line &= (line != marker) & ~line.startswith(marker + self.sep)
        return is_data_line

    @cached_property
    def _fault(self) -> Column:
        line = col("line")
        is_well_formed = line.rlike(self._line_pattern(check_values=False))
        return (
            when(line == "", "blank")
            .when(is_well_formed, "bad_value")
            .otherwise("bad_shape")
        )

    @cached_property
    def _is_valid(self) -> Column:
        is_valid = col("line").rlike(self._line_pattern(check_values=True))
        for index, field in enumerate(self.fields):
            if field.check:
                is_valid &= field.check(self._texts[index])
        return is_valid

    def _line_pattern(self, check_values: bool) -> str:
        patterns = [
            field_pattern(self.sep, self.quoted, check_values and field.required)
            for field in self.fields
        ]
        if self.extra is ExtraFieldPolicy.PART_OF_LAST_FIELD:
            patterns[-1] += "(?s:.*)"
        if check_values:
            patterns = [
                field.pattern or default
                for field, default in zip(self.fields, patterns)
            ]
        sep = separator_pattern(self.sep)
        return (
            r"\A(?!\z)"
            + sep.join(patterns)
            + (rf"(?:{sep}|\z)" if self.extra is ExtraFieldPolicy.IGNORED else r"\z")
        )

    @cached_property
    def _texts(self) -> list[Column]:
        indices = range(len(self.fields))
        if self.quoted:
            raw_fields = split_quoted_fields("line", self.sep)
            return [unquote(get(raw_fields, index)) for index in indices]
        limit = len(self.fields) + (
            0 if self.extra is ExtraFieldPolicy.PART_OF_LAST_FIELD else 1
        )
        raw_fields = split_fields("line", self.sep, limit)
        return [get(raw_fields, index) for index in indices]


def unpack_rejects(df: DataFrame) -> DataFrame:
    """Flatten the ``reject`` struct from ``RecordFormat.parse`` into the columns of ``RecordFormat.rejects``."""
    return df.select(f"{REJECT}.*").drop("serial")


def _try_parse_long(text: Column) -> Column:
    """Cast an integer string to a long, returning null on 64-bit overflow."""
    return text.try_cast("long")


WORD_COUNTS = RecordFormat(
    "counts",
    (
        Field("word"),
        Field(
            "cnt",
            pattern=INTEGER_PATTERN,
            check=lambda text: _try_parse_long(text).isNotNull(),
            convert=_try_parse_long,
        ),
    ),
    sep="\t",
    extra=ExtraFieldPolicy.PART_OF_LAST_FIELD,
)

EMPLOYEES = RecordFormat(
    "employees",
    (
        Field("emp_no"),
        Field("birth_date", convert=iso_date),
        Field("first_name"),
        Field("last_name"),
        Field("gender"),
        Field("hire_date", convert=iso_date),
        Field("dept_no"),
    ),
    extra=ExtraFieldPolicy.IGNORED,
)

DEPARTMENTS = RecordFormat(
    "departments",
    (Field("dept_no"), Field("dept_name")),
    extra=ExtraFieldPolicy.IGNORED,
)

MOVIES = RecordFormat(
    "movies",
    (Field("movie_id", required=True), Field("title"), Field("genres")),
    header="movieId",
    quoted=True,
)

_RATING_FIELD = Field(
    "rating", pattern=RATING_PATTERN, convert=lambda text: text.try_cast("double")
)

RATINGS = RecordFormat(
    "ratings",
    (
        Field("user_id", required=True),
        Field("movie_id", required=True),
        _RATING_FIELD,
        Field("rated_at", pattern="[0-9]{1,10}", convert=_try_parse_long),
    ),
    header="userId",
)

# Lenient ratings format for the averaging jobs: the user ID and timestamp are not validated.
VOTES = replace(
    RATINGS,
    fields=(Field("user_id"), Field("movie_id"), _RATING_FIELD),
    extra=ExtraFieldPolicy.IGNORED,
)
