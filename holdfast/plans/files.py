"""Jobs that validate the files in the raw zone without modifying them.

Each job reads ``folder`` from the filesystem if given, such as the output of an ingestion run,
and otherwise reads the ``raw_files`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import file_checks
from holdfast.sources.archives import (
    check_integrity,
    find_unsafe_members,
    inspect_archives,
)
from holdfast.sources.files import checksum, csv_files, filter_files, filter_zip_files
from holdfast.sources.store import Workspace
from holdfast.sources.tables import read_listing, read_table, spread


def validate_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Check that each dataset exists, meets the minimum size and contains its required files.

    Writes the validation results and their reasons to ``dataset_verdicts``.
    """
    results = file_checks.dataset_verdicts(
        *_read_sources_and_listing(spark, data_dir, folder)
    )
    return Workspace(spark, out_dir).publish("dataset_verdicts", results).drop("reason")


def required_files_check(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check that each dataset's required files exist and meet the minimum size."""
    return file_checks.check_required_files(
        *_read_sources_and_listing(spark, data_dir, folder)
    )


def discover_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the CSV files under each dataset's folder in path order, and the datasets with none."""
    return file_checks.find_csv_files(
        *_read_sources_and_listing(spark, data_dir, folder)
    )


def verify_checksums(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Verify each downloaded archive against its published SHA-256 checksum."""
    return file_checks.verify_archives(
        *_read_sources_and_listing(spark, data_dir, folder)
    )


def file_checksums(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the size and the SHA-256, SHA-1 and MD5 checksums of every file."""
    checksums = (
        checksum(algorithm).alias(algorithm) for algorithm in ("sha256", "sha1", "md5")
    )
    files = filter_files(read_listing(spark, data_dir, folder))
    return files.select("file_path", "size_bytes", *checksums)


def zip_members(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the files in every valid archive with size and checksum, without extracting them."""
    members = inspect_archives(
        spread(filter_zip_files(read_listing(spark, data_dir, folder)))
    )
    files = members.filter("NOT is_folder")
    return files.select(
        "file_path", "member_path", "size_bytes", "sha256", "is_first_csv"
    )


def zip_integrity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check the integrity of every ZIP file and report its first corrupt member."""
    return check_integrity(
        spread(filter_zip_files(read_listing(spark, data_dir, folder)))
    )


def unsafe_members(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Find archive members whose paths would escape the extraction directory (Zip Slip)."""
    return find_unsafe_members(filter_zip_files(read_listing(spark, data_dir, folder)))


def csv_check(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check that every CSV file parses, has data rows and contains the customer columns."""
    return file_checks.check_csv_content(
        spread(csv_files(read_listing(spark, data_dir, folder)))
    )


def shape_check(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate every readable CSV file against the strict schema: exactly the customer columns."""
    return file_checks.check_csv_shape(
        spread(csv_files(read_listing(spark, data_dir, folder)))
    )


def _read_sources_and_listing(
    spark: SparkSession, data_dir: str, folder: str | None
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "dataset_sources"), read_listing(
        spark, data_dir, folder
    )
