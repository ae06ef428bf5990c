"""Jobs that ingest datasets and validate the ingested files and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.operators.cleaning import parse_raw_records
from holdfast.operators.fetching import Fetcher
from holdfast.operators.file_checks import audit_files, files_at, look_up
from holdfast.operators.ingestion import CONTESTED_FOLDER, fetch_archives, ingest
from holdfast.operators.quality import QualityLimits, quality_report
from holdfast.operators.skew import salted_join
from holdfast.plans.ingestion import open_raw_zone
from holdfast.runtime import materialize
from holdfast.schema import FIELD_NAMES
from holdfast.sources.csv_files import load_every_csv, records_of
from holdfast.sources.downloads import WITHOUT_PAUSES
from holdfast.sources.files import write_missing_entries
from holdfast.sources.store import Workspace
from holdfast.sources.tables import read_listing, read_table, spread


def audit_folder(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check the size, expected checksum, ZIP integrity and CSV readability of a folder's files.

    Without ``folder``, audits the ``raw_files`` table. ``is_new`` flags files not in that table.
    """
    listing = read_listing(spark, data_dir, folder)
    listing = listing.filter(~F.col("file_path").startswith(f"{CONTESTED_FOLDER}/"))
    audit = materialize(
        audit_files(read_table(spark, data_dir, "dataset_sources"), listing)
    )
    flagged_df = look_up(
        audit, "file_path", read_listing(spark, data_dir), is_old=F.lit(True)
    )
    return flagged_df.select(
        "file_path", F.isnull("is_old").alias("is_new"), *audit.columns[1:]
    )


def ingest_and_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw zone to the filesystem, ingest all datasets into it, and audit its files.

    Writes the ``raw`` folder, ``ingestion_status``, and ``file_audit`` with failure reasons.
    """
    workspace = Workspace(spark, out_dir)
    zone = workspace.zone("raw")
    sources = read_table(spark, data_dir, "dataset_sources")
    write_missing_entries(spread(read_listing(spark, data_dir)), zone)
    fetcher = Fetcher(zone, WITHOUT_PAUSES, read_table(spark, data_dir, "remote_files"))
    workspace.publish("ingestion_status", ingest(sources, zone.listing(spark), fetcher))
    audit = audit_folder(spark, data_dir, workspace.path("raw"))
    return workspace.publish("file_audit", audit).drop("reasons")


def admit_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Run schema and data quality checks on each dataset's CSV files, and load those that pass.

    All CSV files in an archive form one delivery, which is validated once even if several datasets
    share it. Writes ``admissions``, ``quality_report`` and the typed ``admitted_records``.
    """
    workspace = Workspace(spark, out_dir)
    listing, zone = open_raw_zone(data_dir, workspace)
    fetcher = Fetcher(zone, WITHOUT_PAUSES, read_table(spark, data_dir, "remote_files"))
    sources = read_table(spark, data_dir, "dataset_sources")
    fetch_results, files = fetch_archives(sources, listing, fetcher)
    datasets = fetch_results.selectExpr(
        "dataset_id",
        "if(status IN ('skipped', 'downloaded'), target, NULL) AS file_path",
        "if(status = 'failed', 'download_failed', status) AS fetch",
    )
    csv_df = materialize(load_every_csv(spread(files_at(files, datasets, "file_path"))))
    report = quality_report(records_of(csv_df), ["file_path"], limits)
    archive_status = _summarize_archive_status(
        csv_df, workspace.publish("quality_report", report)
    )
    joined_df = salted_join(datasets, archive_status, ["file_path"], "left")
    admissions = workspace.publish(
        "admissions",
        joined_df.withColumn("status", F.coalesce("status", "fetch")).drop("fetch"),
    )
    admitted_df = admissions.filter("status = 'admitted'").select(
        "dataset_id", "file_path"
    )
    records = parse_raw_records(
        salted_join(records_of(csv_df), admitted_df, ["file_path"])
    )
    workspace.publish(
        "admitted_records", records.select("dataset_id", "member_path", *FIELD_NAMES)
    )
    return admissions.drop("file_path")


def _summarize_archive_status(csv_df: DataFrame, report: DataFrame) -> DataFrame:
    rejection_reason = sql.case_when(
        [
            ("count(member_path) = 0", "max(status)"),
            ("any(status = 'unreadable')", "'unreadable'"),
            ("any(status != 'loaded')", "'bad_schema'"),
            ("max(row_no) = 0", "'no_rows'"),
        ]
    )
    archives = csv_df.groupBy("file_path").agg(
        F.expr(rejection_reason).alias("refusal"),
        F.expr("int(count_if(row_no = 0)) AS csv_files"),
        F.expr("count_if(row_no > 0) AS records"),
    )
    failed_checks = F.sort_array(
        F.collect_list(F.when(~F.col("passed"), F.col("check_name")))
    )
    quality_summary = report.groupBy("file_path", "delivery_passed").agg(
        F.nullif(F.array_join(failed_checks, ","), F.lit("")).alias("failed_checks")
    )
    detail_cols = ("csv_files", "records", "failed_checks")
    return archives.join(quality_summary, "file_path", "left").selectExpr(
        "file_path",
        "coalesce(refusal, if(delivery_passed, 'admitted', 'halted')) AS status",
        *(f"if(refusal IS NULL, {name}, NULL) AS {name}" for name in detail_cols),
    )
