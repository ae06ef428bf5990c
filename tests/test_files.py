"""Tests for reading and validating archives and CSV files. The corrupt files are synthetic."""

import csv
import hashlib
import io
import zipfile

import pytest

from holdfast.functions.text import MISSING_TOKENS
from holdfast.plans import files
from holdfast.sources.files import checksum
from holdfast.sources.tables import read_listing
from tests.support import plain_files
from tests.support.compare import collect_by_key, collect_rows
from tests.support.inputs import (
    HEADERS,
    corrupt_zip_bytes,
    csv_bytes,
    customer,
    raw_files,
    read_table_rows,
    zip_bytes,
)

HEADER = csv_bytes([])
CSV_FILES = {
    "good.csv": csv_bytes([customer("a"), customer("a")]),
    ".bom.csv": b"\xef\xbb\xbf\n%b\n\n"
    % csv_bytes([customer('x,"y"\r\n\r\nz')], HEADERS[::-1]),
    "extra.csv": csv_bytes(
        [customer(" NA", gender="NA")], [*HEADERS, "note", "", "gender"]
    ),
    "short.csv": HEADER + b'only-id\n""',
    "header.csv": HEADER,
    "renamed.csv": csv_bytes([customer("a")], ["customerid", *HEADERS[1:-1], "Churn "]),
    "empty.csv": None,
    "latin.csv": HEADER + b"caf\xe9\n",
    "open.csv": HEADER + b'a,"never closed\n',
    "long.csv": HEADER + b"," * 21,
    "upper.CSV": HEADER,
    "folder.csv/": None,
}
ARCHIVES = {
    "sound.ZIP": zip_bytes(
        ("d/", b""), ("a/../b.csv", b""), ("notes..txt", b""), ("..\\x", b"")
    ),
    "bare.zip": zip_bytes(),
    "unsafe.zip": zip_bytes(
        *((name, b"") for name in ["/x", "/x", "../a/b", "a/../../b", "ok"])
    ),
    "corrupt.zip": corrupt_zip_bytes(),
    "cut.zip": zip_bytes(("a", b"abc"))[:-9],
    "empty.zip": None,
    "folder.zip/": None,
    "other.tar": zip_bytes(("/x", b"")),
}


def test_csv_check_reports_validation_status(spark, inputs):
    result = files.csv_check(spark, inputs.add(raw_files=raw_files(CSV_FILES)))
    unreadable = ["empty.csv", "latin.csv", "open.csv", "long.csv"]
    assert collect_by_key(
        result, "file_path", "verdict", "data_rows", "missing_count"
    ) == {
        "good.csv": ("passed", 2, 0),
        ".bom.csv": ("passed", 1, 0),
        "extra.csv": ("passed", 1, 0),
        "short.csv": ("passed", 2, 0),
        "header.csv": ("no_rows", 0, 0),
        "renamed.csv": ("missing_columns", 1, 2),
        **dict.fromkeys(unreadable, ("unreadable", None, None)),
    }


def test_shape_check_reports_schema_mismatches(spark, inputs):
    result = files.shape_check(spark, inputs.add(raw_files=raw_files(CSV_FILES)))
    assert collect_by_key(result, *result.columns) == {
        **dict.fromkeys(
            ["good.csv", "short.csv", "header.csv"], (21, None, None, True, True)
        ),
        ".bom.csv": (21, None, None, True, False),
        "extra.csv": (24, None, "note||gender", False, False),
        "renamed.csv": (21, "customerID|Churn", "customerid|Churn ", False, False),
    }


def test_zip_integrity(spark, inputs):
    result = files.zip_integrity(spark, inputs.add(raw_files=raw_files(ARCHIVES)))
    assert collect_by_key(result, *result.columns) == {
        "sound.ZIP": (True, 4, None, True),
        "bare.zip": (True, 0, None, True),
        "unsafe.zip": (True, 5, None, True),
        "corrupt.zip": (True, 2, "b.csv", False),
        "cut.zip": (False, None, None, False),
        "empty.zip": (False, None, None, False),
    }


def test_zip_members_match_reference_implementation(spark, inputs, larger_sample_dir):
    inputs.add(raw_files=raw_files(ARCHIVES))
    data_dir = inputs.add(raw_files=read_table_rows(larger_sample_dir, "raw_files"))
    expected = set()
    for path, content in plain_files.read_raw_zone(data_dir).items():
        if not isinstance(members := plain_files.unzip(path, content), str):
            first_csv = plain_files.find_first_csv(members)
            expected |= {
                (
                    path,
                    name,
                    len(data),
                    hashlib.sha256(data).hexdigest(),
                    name == first_csv,
                )
                for name, data in members.items()
                if data is not None
            }
    assert sorted(files.zip_members(spark, data_dir).collect()) == sorted(expected)


def test_unsafe_members(spark, inputs):
    result = files.unsafe_members(spark, inputs.add(raw_files=raw_files(ARCHIVES)))
    assert collect_by_key(result, "member_name", "file_path", "reason", "entries") == {
        "/x": ("unsafe.zip", "absolute", 5),
        "../a/b": ("unsafe.zip", "climbs", 5),
        "a/../../b": ("unsafe.zip", "climbs", 5),
    }


@pytest.mark.parametrize("algorithm", ["sha512", "blake2b"])
def test_checksum_supports_other_hash_algorithms(spark, inputs, algorithm):
    data_dir = inputs.add(raw_files=raw_files({"a": b"a", "": None, "d/": None}))
    digests_df = read_listing(spark, data_dir).select("file_path", checksum(algorithm))
    expected = {
        name: hashlib.new(algorithm, name.encode()).hexdigest() for name in ("a", "")
    }
    assert dict(digests_df.collect()) == {"d": None, **expected}
