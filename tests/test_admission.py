"""Tests for the post-ingestion audit of files on disk and the dataset admission quality gate."""

import hashlib
from pathlib import Path

from holdfast.plans import admission, files
from tests.support.compare import collect_by_key
from tests.support.inputs import (
    HEADERS,
    corrupt_zip_bytes,
    csv_bytes,
    customer,
    raw_files,
    source,
    zip_bytes,
)

VALID_CUSTOMERS = [customer(f"c{n}", churn="Yes" if n == 0 else "No") for n in range(4)]
URL = "https://raw.datahost.example/owner/exports/main/d1.zip"


def test_file_checks_run_on_ingested_files(spark, inputs, out):
    archive = zip_bytes(("a.csv", csv_bytes(VALID_CUSTOMERS)), (".empty.csv", b""))
    digest = hashlib.sha256(archive).hexdigest()
    data_dir = inputs.add(
        dataset_sources=[
            source(1, expected_sha256=digest),
            source(2, expected_sha256=digest),
        ],
        remote_files=[{"url": URL, "statuses": [200], "file_bytes": archive}],
        raw_files=raw_files(
            {"site/d2.zip": corrupt_zip_bytes(), "_note": b"x", "idle/": None}
        ),
    )
    columns = ("is_new", "checksum_ok", "zip_ok", "csv_verdict", "passed")
    for _ in range(2):
        audit_df = admission.ingest_and_audit(spark, data_dir, out.root)
        assert collect_by_key(audit_df, "file_path", *columns) == {
            "site/d1.zip": (True, True, True, None, True),
            "site/d1/a.csv": (True, None, None, "passed", True),
            "site/d1/.empty.csv": (True, None, None, "unreadable", False),
            "site/d2.zip": (False, False, False, None, False),
            "_note": (False, None, None, None, True),
        }
    reasons = collect_by_key(out.read("file_audit"), "file_path", "reasons")
    assert reasons["site/d2.zip"] == "checksum,damaged_zip"

    raw_dir = out.path("raw")
    assert Path(raw_dir, "idle").is_dir()
    bad_members = collect_by_key(
        files.zip_integrity(spark, data_dir, raw_dir), "file_path", "first_bad_member"
    )
    assert bad_members == {"site/d1.zip": None, "site/d2.zip": "b.csv"}
    checksum_statuses = collect_by_key(
        files.verify_checksums(spark, data_dir, raw_dir), "dataset_id", "status"
    )
    assert checksum_statuses == {1: "match", 2: "mismatch"}
    row_counts = collect_by_key(
        files.csv_check(spark, data_dir, raw_dir), "file_path", "data_rows"
    )
    assert row_counts["site/d1/a.csv"] == 4


def test_only_datasets_that_pass_every_stage_are_loaded(spark, inputs, out):
    def build_archive(*contents):
        return zip_bytes(*((f"{n}.csv", content) for n, content in enumerate(contents)))

    valid_archive = build_archive(
        csv_bytes(VALID_CUSTOMERS[:3]),
        csv_bytes([VALID_CUSTOMERS[3] | {"totalcharges": 1.0}]),
    )
    cases = {
        3: (corrupt_zip_bytes(), "corrupt"),
        4: (zip_bytes(("a.CSV", b"")), "no_csv"),
        5: (build_archive(b"a\n1", b'a\n"open'), "unreadable"),
        6: (
            build_archive(
                csv_bytes(VALID_CUSTOMERS),
                csv_bytes(VALID_CUSTOMERS, [*HEADERS, "gender"]),
            ),
            "bad_schema",
        ),
        7: (build_archive(csv_bytes([])), "no_rows"),
        8: (
            build_archive(csv_bytes(VALID_CUSTOMERS), csv_bytes(VALID_CUSTOMERS)),
            "halted",
        ),
    }
    extra_sources = [
        source(9, repo_branch=None, zip_file="d8.zip"),
        source(10, zip_file="d1.zip"),
    ]
    data_dir = inputs.add(
        dataset_sources=[*map(source, range(1, 9)), *extra_sources],
        remote_files=[
            {"url": URL, "statuses": [503, 200], "file_bytes": valid_archive}
        ],
        raw_files=raw_files(
            {f"site/d{n}.zip": content for n, (content, _) in cases.items()}
        ),
    )
    rejected = {
        2: "download_failed",
        9: "config_error",
        **{n: s for n, (_, s) in cases.items()},
    }
    result = admission.admit_datasets(spark, data_dir, out.root)
    assert collect_by_key(result, "dataset_id", *result.columns[1:]) == {
        **{
            dataset_id: (status, None, None, None)
            for dataset_id, status in rejected.items()
        },
        **dict.fromkeys((1, 10), ("admitted", 2, 4, "consistency")),
        8: ("halted", 2, 8, "duplicate_rows,unique_id"),
    }
    loaded_rows = (
        out.read("admitted_records")
        .select("dataset_id", "customerid", "tenure")
        .collect()
    )
    assert sorted(map(tuple, loaded_rows)) == [
        (n, r["customerid"], 10) for n in (1, 10) for r in VALID_CUSTOMERS
    ]
