"""Output of a file-based job: its result, rejected lines and report, committed together."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from nearkin.sources.versions import new_version, write_report, write_table


@dataclass
class JobOutput:
    """A job run's output ``path``, the ``result`` and ``rejected`` lines stored there, and its ``report``."""

    path: str
    result: DataFrame | None = None
    rejected: DataFrame | None = None
    report: dict = field(default_factory=dict)

    def quarantine(self, rejected: DataFrame) -> None:
        """Write rejected lines to ``rejected`` and add their counts by reason to the report."""
        self.rejected = write_table(rejected, f"{self.path}/rejected")
        self.report["rejected_lines"] = dict(
            sorted(self.rejected.groupBy("reason").count().collect())
        )


@contextmanager
def job_output(spark: SparkSession, folder: str) -> Iterator[JobOutput]:
    """Yield a new output that replaces the current version in ``folder`` if the block exits without an error."""
    with new_version(spark, folder) as path:
        output = JobOutput(path)
        yield output
        write_report(spark, path, output.report)
