"""Helpers for writing a report as JSON to a run's output directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.storage import files


def require_no_report(spark: SparkSession, output: str) -> None:
    """Fail fast if ``output`` already contains results from another run."""
    if files.exists(spark, f"{output}/{{report,quarantine}}"):
        raise FileExistsError(
            f"{output} already holds results; choose a new output folder"
        )


def write_report(report: DataFrame, output: str) -> DataFrame:
    """Write the report to ``<output>/report`` and return the reloaded DataFrame."""
    path = f"{output}/report"
    report.write.json(path, ignoreNullFields=False)
    return report.sparkSession.read.schema(report.schema).json(path)
