"""Parse CSV files of ratings and item pairs: a header, then two ids and an optional rating per line.

Every line is validated before parsing, because Spark's CSV reader would silently drop blank lines
and accept signs, padding or exponents. Values are not trimmed or unquoted, and extra fields are
ignored. Headers are detected anywhere in a file, since concatenated files can repeat them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_csv,
    isnull,
    size,
    split,
    struct,
    substring_index,
    when,
)

from nearkin.operators.joins import skew_aware_join
from nearkin.sources.lines import REJECTED_LINE_COLUMNS, ParsedLines
from nearkin.workspace import materialize

# An id of 1 to 18 ASCII digits, and a plain decimal from 1 to 5.
ID_PATTERN = r"[0-9]{1,18}"
RATING_PATTERN = r"([1-4](\.[0-9]+)?|5(\.0+)?)"


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    pattern: str
    complaint: str


@dataclass(frozen=True)
class CsvLayout:
    """A fixed schema for the leading fields of each CSV line."""

    fields: tuple[Field, ...]

    def accepts(self, text: Column, n_fields: int | None = None) -> Column:
        """Check whether all fields of a line, or its first ``n_fields``, are well formed."""
        return text.rlike(
            "^"
            + ",".join(field.pattern for field in self.fields[:n_fields])
            + r"(,|\z)"
        )

    def values(self, text: Column) -> Column:
        """Parse a line into a struct of typed fields, or null if the line is invalid."""
        leading_fields = when(
            self.accepts(text), substring_index(text, ",", len(self.fields))
        )
        if all(field.type != "string" for field in self.fields):
            return from_csv(
                leading_fields,
                ", ".join(f"{field.name} {field.type}" for field in self.fields),
            )
        # Split manually because the CSV parser would interpret quotes in string fields.
        typed_fields = [
            split(leading_fields, ",")[index].cast(field.type).alias(field.name)
            for index, field in enumerate(self.fields)
        ]
        return when(self.accepts(text), struct(*typed_fields))

    def fault(self, text: Column) -> Column:
        """Return the rejection reason for an invalid line."""
        reason = when(text.rlike(r"^ *\z"), "blank")
        reason = reason.when(
            size(split(text, ",", len(self.fields))) < len(self.fields),
            "too_few_fields",
        )
        for n_fields, field in enumerate(self.fields, 1):
            reason = reason.when(~self.accepts(text, n_fields), field.complaint)
        return reason

    def parse(self, lines: DataFrame) -> ParsedLines:
        """Split lines into typed rows and rejected lines in one pass. Valid rows keep all columns except ``line_text``."""
        text = col("line_text")
        parsed = lines.withColumn("fields", self.values(text)).withColumn(
            "line_text", when(isnull("fields"), text)
        )
        parsed = materialize(parsed)
        valid_rows = parsed.filter(col("fields").isNotNull()).select(
            *lines.drop("line_text").columns, "fields.*"
        )

        rejected = parsed.filter(isnull("fields"))
        first_lines = parsed.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
        headers = rejected.join(first_lines, ["file_name", "line_id"])
        headers = headers.groupBy("file_name").agg(F.min(text).alias("header"))
        reason = when(text == col("header"), "header").otherwise(self.fault(text))
        rejected = skew_aware_join(rejected, headers, "file_name", "left").withColumn(
            "reason", reason
        )
        return ParsedLines(valid_rows, rejected.select(*REJECTED_LINE_COLUMNS))


_USER_FIELD = Field("user_id", "bigint", ID_PATTERN, "bad_user")
_ITEM_FIELD = Field("item_id", "bigint", ID_PATTERN, "bad_item")

RATINGS = CsvLayout(
    (_USER_FIELD, _ITEM_FIELD, Field("rating", "double", RATING_PATTERN, "bad_rating"))
)
INTERACTIONS = CsvLayout((_USER_FIELD, _ITEM_FIELD))
NAMED_INTERACTIONS = CsvLayout(
    (Field("user_id", "string", "[^,]+", "bad_user"), _ITEM_FIELD)
)
ITEM_PAIRS = CsvLayout(
    tuple(
        Field(name, "bigint", ID_PATTERN, "bad_item") for name in ("item_a", "item_b")
    )
)
