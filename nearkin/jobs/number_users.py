"""Convert free-text user ids in rating files to numeric ids, which all other jobs can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, expr, lit, regexp_extract

from nearkin.jobs.load_files import rating_lines
from nearkin.jobs.output import JobOutput, job_output
from nearkin.operators.joins import skew_aware_join, deterministic_salt
from nearkin.operators.ranking import build_dense_id_lookup
from nearkin.sources.rating_files import NAMED_INTERACTIONS
from nearkin.sources.versions import write_table
from nearkin.workspace import materialize, get_shuffle_partition_count

HEADER = "user,item,rating"


def number_users(
    spark: SparkSession,
    full_path: str,
    output_folder: str,
    heldout_path: str | None = None,
) -> JobOutput:
    """Replace the user names in rating files with consecutive integer ids.

    Names are not normalised, and ids are assigned in sorted name order. Writes the lookup table ``users/``
    and the otherwise unchanged lines as CSV files to ``full/`` and, if given, ``heldout/``.
    """
    lines = rating_lines(spark, full_path, heldout_path)
    parsed = NAMED_INTERACTIONS.parse(
        lines.withColumn("rest", regexp_extract("line_text", "(?s),.*", 0))
    )
    interactions = parsed.rows.withColumnRenamed("user_id", "user_name")
    with job_output(spark, output_folder) as output:
        output.quarantine(parsed.rejected)
        user_lookup = write_table(
            build_dense_id_lookup(interactions, "user_name", "user_id"),
            f"{output.path}/users",
        )
        with_ids = skew_aware_join(interactions, user_lookup, "user_name").withColumn(
            "numbered_line", expr("string(user_id) || rest")
        )
        output.result = materialize(
            with_ids.select(
                "line_id",
                "file_kind",
                "user_name",
                "user_id",
                "item_id",
                "numbered_line",
            )
        )
        for kind in ("full", "heldout") if heldout_path else ("full",):
            _write_with_headers(
                output.result.filter(col("file_kind") == kind), f"{output.path}/{kind}"
            )
        output.report["n_users"] = user_lookup.count()
    return output


def _write_with_headers(lines: DataFrame, path: str) -> None:
    """Write the lines verbatim as text, with a header in each file. Spark's CSV writer would quote them."""
    n_files = get_shuffle_partition_count(lines)
    headers = lines.sparkSession.range(n_files).select(
        "id", lit(None).cast("bigint"), lit(HEADER)
    )
    rows = headers.union(
        lines.select(deterministic_salt(n_files, "line_id"), "line_id", "numbered_line")
    ).toDF("file", "line_id", "text")
    partitioned = rows.repartitionById(n_files, col("file").cast("int"))
    partitioned.sortWithinPartitions(asc_nulls_first("line_id")).select(
        "text"
    ).write.text(path)
