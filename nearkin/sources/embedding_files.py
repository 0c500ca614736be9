"""Parse word embedding text files: no header, with one word and its space-separated vector values per line.

The delimiter is a single space (U+0020); trailing spaces are ignored. Words are preserved exactly as written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    rtrim,
    size,
    split,
    struct,
    when,
)

from nearkin.functions.vectors import is_valid_vector
from nearkin.sources.lines import LINE_COLUMNS, REJECTED_LINE_COLUMNS, ParsedLines
from nearkin.workspace import materialize

# A decimal number with an optional exponent.
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"


def judge_embeddings(lines: DataFrame, dimension: int | None = None) -> DataFrame:
    """Validate each line, adding ``word``, ``vec``, ``n_values``, the expected ``vector_length`` and a ``verdict``.

    If ``dimension`` is omitted, it is inferred as the most common length among well-formed lines, preferring the
    larger on a tie. ``verdict`` is one of 'blank', 'no_word', 'no_values', 'bad_number', 'wrong_length' or 'ok'.
    """
    text = rtrim("line_text")
    format_error = (
        when(text == "", "blank")
        .when(text.startswith(" "), "no_word")
        .when(size("fields") == 1, "no_values")
        .when(text.rlike(rf" (?!{NUMBER_PATTERN}( |\z))"), "bad_number")
    )
    checked = lines.withColumn("fields", split(text, " ")).withColumns(
        {"fault": format_error, "n_values": size("fields") - 1}
    )
    vector = when(
        isnull("fault"), F.slice("fields", 2, col("n_values")).cast("array<double>")
    )
    overflow_error = when(~is_valid_vector(col("vec"), col("n_values")), "bad_number")
    parsed = materialize(
        checked.withColumn("vec", vector).select(
            *LINE_COLUMNS,
            col("fields")[0].alias("word"),
            "vec",
            "n_values",
            coalesce("fault", overflow_error).alias("fault"),
        )
    )
    if dimension is None:
        length_counts = parsed.filter("fault IS NULL").groupBy("n_values").count()
        dimension = length_counts.agg(
            F.max(struct("count", "n_values"))["n_values"]
        ).first()[0]
    expected_length = lit(dimension).cast("int")
    status = coalesce(
        "fault",
        when(col("n_values") == expected_length, "ok").otherwise("wrong_length"),
    )
    return parsed.withColumns(
        {"vector_length": expected_length, "verdict": status}
    ).drop("fault")


def split_valid_and_rejected(validated_lines: DataFrame) -> ParsedLines:
    """Split lines into valid rows (``line_id``, ``word``, ``vec``) and rejected lines, with ``verdict`` as the ``reason``."""
    rejected = validated_lines.filter("verdict != 'ok'").withColumnRenamed(
        "verdict", "reason"
    )
    return ParsedLines(
        validated_lines.filter("verdict = 'ok'").select("line_id", "word", "vec"),
        rejected.select(*REJECTED_LINE_COLUMNS),
    )


def parse_embeddings(lines: DataFrame, dimension: int | None = None) -> ParsedLines:
    """Parse lines with a word and ``dimension`` finite values (default: the most common length), rejecting the rest."""
    return split_valid_and_rejected(judge_embeddings(lines, dimension))
