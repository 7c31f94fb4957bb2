"""Published reports: one folder per registered report name under a root."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import REPORTS, ReportSpec
from tallyhouse.sources.csv_io import scan_csv_folder, write_single_csv
from tallyhouse.sources.workspace import is_missing_path


class ReportNotFound(LookupError):
    """The name is not a registered report, or the report is not published."""


class ReportUnreadable(RuntimeError):
    """The report folder exists but does not parse with the report's schema."""


def report_spec(name: str) -> ReportSpec:
    """The registered report ``name``; only registered names are accepted."""
    if not isinstance(name, str) or name not in REPORTS:
        raise ReportNotFound(f"report not found: {name!r}")
    return REPORTS[name]


def report_folder(root: str, name: str) -> str:
    """Folder of the registered report ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{report_spec(name).name}"


def publish_report(df: DataFrame, root: str, name: str) -> None:
    """Writes ``df`` as report ``name``: one headed CSV part ordered by the report key."""
    spec = report_spec(name)
    order = [F.col(c).asc_nulls_first() for c in spec.key]
    write_single_csv(df.select(*spec.schema.fieldNames()), report_folder(root, name), order)


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    """True when the report folder holds a committed write (its ``_SUCCESS`` marker)."""
    try:
        spark.read.text(f"{report_folder(root, name)}/_SUCCESS").inputFiles()
        return True
    except AnalysisException as e:
        if is_missing_path(e):
            return False
        raise


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Loads a published report by its registered name with the report's schema.

    Raises :class:`ReportNotFound` for an unknown name (including any name
    with a path separator or ``..``) or a report that is not published, and
    :class:`ReportUnreadable` when the folder is incomplete or its files do not parse.  The
    check parses every value once, which is cheap for a report.
    """
    spec = report_spec(name)
    if not is_published(spark, root, name):
        try:
            spark.read.text(report_folder(root, name))
        except AnalysisException as e:
            if is_missing_path(e):
                raise ReportNotFound(f"report not published: {name!r}") from e
            raise
        raise ReportUnreadable(f"report {name!r} was not written completely")
    df = scan_csv_folder(spark, report_folder(root, name), spec.schema)
    try:
        df.select(*[F.count(F.col(c)) for c in df.columns]).collect()
    except Exception as e:
        raise ReportUnreadable(f"report {name!r} cannot be read: {e}") from e
    return df
