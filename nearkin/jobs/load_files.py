"""Jobs that parse text files into typed tables and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from nearkin.jobs.output import JobOutput, job_output
from nearkin.operators.ranking import add_row_index
from nearkin.operators.ratings import RATING_COLUMNS
from nearkin.sources.embedding_files import (
    judge_embeddings,
    parse_embeddings,
    split_valid_and_rejected,
)
from nearkin.sources.lines import ParsedLines, read_lines
from nearkin.sources.rating_files import ITEM_PAIRS, RATINGS
from nearkin.sources.versions import write_table


def rating_lines(
    spark: SparkSession,
    full_path: str,
    heldout_path: str | None,
    line_numbering: str | None = None,
) -> DataFrame:
    """Read lines from the full and optional held-out files, tagged with ``file_kind`` 'full' or 'heldout'."""

    def read_tagged_lines(path: str, file_kind: str) -> DataFrame:
        return read_lines(spark, path, file_kind, line_numbering).withColumn(
            "file_kind", lit(file_kind)
        )

    full_df = read_tagged_lines(full_path, "full")
    return (
        full_df.union(read_tagged_lines(heldout_path, "heldout"))
        if heldout_path
        else full_df
    )


def parse_rating_files(
    spark: SparkSession, full_path: str, heldout_path: str
) -> ParsedLines:
    """Parse the full and held-out rating files, keeping each row's ``file_kind``."""
    return RATINGS.parse(rating_lines(spark, full_path, heldout_path))


def parse_ground_truth_files(spark: SparkSession, path: str) -> ParsedLines:
    """Parse and deduplicate ground-truth pairs, counting occurrences in ``n_lines``.

    Item order is preserved, so only pairs flagged ``is_ordered`` can match a predicted pair.
    """
    parsed = ITEM_PAIRS.parse(read_lines(spark, path, "truth"))
    pairs_df = parsed.rows.groupBy("item_a", "item_b").agg(count("*").alias("n_lines"))
    return ParsedLines(
        pairs_df.withColumn("is_ordered", col("item_a") < col("item_b")),
        parsed.rejected,
    )


def load_ratings(
    spark: SparkSession, full_path: str, heldout_path: str, output_folder: str
) -> JobOutput:
    """Load rating files into the ``ratings/`` table, partitioned by ``file_kind`` (full or held-out)."""
    parsed = parse_rating_files(spark, full_path, heldout_path)
    with job_output(spark, output_folder) as output:
        output.quarantine(parsed.rejected)
        ratings_df = parsed.rows.select("line_id", "file_kind", *RATING_COLUMNS)
        output.result = write_table(ratings_df, f"{output.path}/ratings", ["file_kind"])
    return output


def validate_ratings(
    spark: SparkSession, full_path: str, heldout_path: str, output_folder: str
) -> JobOutput:
    """Quarantine invalid rating lines and write counts per file and rejection reason to ``counts/``.

    For text files, this job sets ``line_id`` to the line number within the file.
    """
    with job_output(spark, output_folder) as output:
        output.quarantine(
            RATINGS.parse(
                rating_lines(spark, full_path, heldout_path, "per_file")
            ).rejected
        )
        counts_df = output.rejected.groupBy("file_name", "reason").agg(
            count("*").alias("n_lines")
        )
        output.result = write_table(counts_df, f"{output.path}/counts")
    return output


def load_truth_pairs(
    spark: SparkSession, truth_path: str, output_folder: str
) -> JobOutput:
    """Load deduplicated ground-truth similar pairs into the ``pairs/`` table."""
    parsed = parse_ground_truth_files(spark, truth_path)
    with job_output(spark, output_folder) as output:
        output.quarantine(parsed.rejected)
        output.result = write_table(parsed.rows, f"{output.path}/pairs")
    return output


def load_embeddings(
    spark: SparkSession,
    embeddings_path: str,
    output_folder: str,
    dimension: int | None = None,
) -> JobOutput:
    """Load word embeddings into the ``vectors/`` table, with a contiguous index in file order."""
    parsed = parse_embeddings(
        read_lines(spark, embeddings_path, numbered="overall"), dimension
    )
    with job_output(spark, output_folder) as output:
        output.quarantine(parsed.rejected)
        indexed_df = add_row_index(parsed.rows, ["line_id"], "word_index").select(
            "line_id", "word_index", "word", "vec"
        )
        output.result = write_table(indexed_df, f"{output.path}/vectors")
    return output


def validate_embeddings(
    spark: SparkSession, embeddings_path: str, output_folder: str
) -> JobOutput:
    """Infer the embedding dimension, load valid lines into ``vectors/`` and quarantine the rest."""
    validated_df = judge_embeddings(
        read_lines(spark, embeddings_path, numbered="overall")
    )
    parsed = split_valid_and_rejected(validated_df)
    with job_output(spark, output_folder) as output:
        output.quarantine(parsed.rejected)
        write_table(parsed.rows, f"{output.path}/vectors")
        results_df = validated_df.select(
            "line_id", "word", "n_values", "vector_length", "verdict"
        )
        output.result = write_table(results_df, f"{output.path}/verdicts")
        output.report["vector_length"] = output.result.agg(
            F.max("vector_length")
        ).first()[0]
    return output
