"""Plain Python reference implementations of the file jobs, sharing no code with the library."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from hashlib import sha256
from pathlib import PurePosixPath

from tests.support.inputs import HEADERS, read_table_rows

_CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!")([^,\r\n]*))(,|\r?\n|\Z)')


def read_raw_zone(data_dir: str) -> dict[str, bytes | None]:
    """Map each raw zone path to its content, or to None for a directory."""
    rows = read_table_rows(data_dir, "raw_files")
    return {
        row["file_path"]: None if row["is_dir"] else row["file_bytes"] or b""
        for row in rows
    }


def unzip(path: str, content: bytes | None) -> str | dict[str, bytes | None]:
    """Return the archive's contents by member path (None for directories), or an error status."""
    if not path.lower().endswith(".zip"):
        return "unsupported"
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "not_zip"
    archive = zipfile.ZipFile(io.BytesIO(content))
    if any(
        re.match(r"/|\.\.(/|$)", posixpath.normpath(name))
        for name in archive.namelist()
    ):
        return "unsafe"
    try:
        entries = [(entry, archive.read(entry)) for entry in archive.infolist()]
    except (zipfile.BadZipFile, zlib.error):
        return "corrupt"
    return {
        posixpath.normpath(e.filename): None if e.is_dir() else data
        for e, data in entries
    }


def find_first_csv(members: dict[str, bytes | None]) -> str | None:
    paths = [
        name
        for name, data in members.items()
        if data is not None and name.endswith(".csv")
    ]
    return min(paths, key=lambda name: PurePosixPath(name).parts, default=None)


def parse_csv(content: bytes) -> list[list[str]] | None:
    """Return the header followed by the records, or None if the file is unreadable."""
    try:
        text = content.decode().removeprefix("\ufeff") + "\n"
    except UnicodeDecodeError:
        return None
    records, record, position = [], [], 0
    while position < len(text):
        if not (match := _CSV_FIELD_PATTERN.match(text, position)):
            return None
        position = match.end()
        if record or match[0].strip("\r\n"):
            record.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        if match[3] != "," and record:
            records, record = [*records, record], []
    return records if records and max(map(len, records)) == len(records[0]) else None


def customer_records(content: bytes) -> str | list[dict]:
    """Parse a customer CSV into dicts keyed by column name, or return an error status."""
    if (parsed := parse_csv(content)) is None:
        return "unreadable"
    header, *records = parsed
    if set(HEADERS) - set(header):
        return "missing_columns"
    padded = (record + [None] * len(header) for record in records)
    return [
        {name.lower(): record[header.index(name)] for name in HEADERS}
        for record in padded
    ]


def expected_archive_loads(
    data_dir: str,
) -> dict[str, tuple[str, str | None, list[dict]]]:
    """Return the load status, first CSV member and parsed records for each ZIP file."""
    loads = {}
    for path, content in read_raw_zone(data_dir).items():
        if content is None or not path.lower().endswith(".zip"):
            continue
        members = unzip(path, content)
        if isinstance(members, str):
            loads[path] = members, None, []
        elif (name := find_first_csv(members)) is None:
            loads[path] = "no_csv", None, []
        elif isinstance(records := customer_records(members[name]), str):
            loads[path] = records, name, []
        else:
            loads[path] = "loaded", name, records
    return loads


def expected_ingestion_statuses(data_dir: str) -> dict[int, tuple[str, int, int]]:
    """Return the status, download attempt count and extracted file count for each dataset."""
    raw_zone = read_raw_zone(data_dir)
    remote_files = {
        row["url"]: row for row in read_table_rows(data_dir, "remote_files")
    }
    sources = read_table_rows(data_dir, "dataset_sources")
    return {
        row["dataset_id"]: _simulate_ingestion(row, dict(raw_zone), remote_files)
        for row in sources
    }


def _simulate_ingestion(
    row: dict, raw_zone: dict, remote_files: dict
) -> tuple[str, int, int]:
    url_parts = [
        row[name] for name in ("repo_owner", "repo_name", "repo_branch", "zip_file")
    ]
    if None in url_parts:
        return "config_error", 0, 0
    archive_path, target_dir = (
        f"{row['destination']}/{row[n]}" for n in ("zip_file", "dataset_name")
    )
    attempts = file_count = 0
    if archive_path not in raw_zone:
        remote_file = remote_files.get(
            "/".join(["https://raw.datahost.example", *url_parts]), {"statuses": []}
        )
        if 200 not in remote_file["statuses"][:3]:
            return "download_failed", 3, 0
        attempts, raw_zone[archive_path] = (
            remote_file["statuses"].index(200) + 1,
            remote_file["file_bytes"],
        )
    if row["do_extract"]:
        if isinstance(members := unzip(archive_path, raw_zone[archive_path]), str):
            return members, attempts, 0
        if raw_zone.setdefault(target_dir, None) is not None:
            return "blocked", attempts, 0
        file_count = sum(data is not None for data in members.values())
        for name in map(PurePosixPath, members):
            raw_zone |= {f"{target_dir}/{path}": None for path in (name, *name.parents)}
    if not row["do_validate"]:
        return "ok", attempts, file_count
    if target_dir not in raw_zone:
        return "not_found", attempts, file_count
    required_paths = [
        f"{target_dir}/{name}"
        for name in row["required_files"] or ()
        if name is not None
    ]
    is_valid = (
        set(required_paths) <= raw_zone.keys()
        if raw_zone[target_dir] is None
        else raw_zone[target_dir]
    )
    return "ok" if is_valid else "validation_failed", attempts, file_count


def _read_stored_archive(row: dict, raw_zone: dict) -> str | dict[str, bytes | None]:
    path = f"{row['destination']}/{row['zip_file']}"
    return "not_found" if raw_zone.get(path) is None else unzip(path, raw_zone[path])


def expected_extraction(data_dir: str) -> tuple[list[dict], dict[str, bytes]]:
    """Return the report rows and the files written by extracting all stored archives."""
    raw_zone = read_raw_zone(data_dir)
    report_rows = []
    written_files = {}
    for row in read_table_rows(data_dir, "dataset_sources"):
        members = _read_stored_archive(row, raw_zone)
        target_dir = f"{row['destination']}/{row['dataset_name']}"
        if isinstance(members, str) or raw_zone.get(target_dir) is not None:
            status = members if isinstance(members, str) else "blocked"
            report_rows.append((row["dataset_id"], "", status, None, None))
            continue
        for name, data in members.items():
            if data is not None:
                keep_existing = (
                    f"{target_dir}/{name}" in raw_zone and not row["do_overwrite"]
                )
                written_files |= {} if keep_existing else {f"{target_dir}/{name}": data}
                status = "kept" if keep_existing else "extracted"
                report_rows.append(
                    (
                        row["dataset_id"],
                        name,
                        status,
                        len(data),
                        sha256(data).hexdigest(),
                    )
                )
    columns = ("dataset_id", "member_path", "status", "size_bytes", "sha256")
    return [dict(zip(columns, row)) for row in report_rows], written_files


def expected_landings(data_dir: str) -> dict[int, tuple]:
    """Return the landing status, member, target path and digest of each dataset's first CSV."""
    raw_zone, results = read_raw_zone(data_dir), {}
    for row in read_table_rows(data_dir, "dataset_sources"):
        if isinstance(members := _read_stored_archive(row, raw_zone), str):
            results[row["dataset_id"]] = members, None, None, None
        elif (name := find_first_csv(members)) is None:
            results[row["dataset_id"]] = "no_csv", None, None, None
        else:
            target_path = (
                f"{row['destination']}/{row['csv_name'] or posixpath.basename(name)}"
            )
            keep_existing = target_path in raw_zone and not row["do_overwrite"]
            digest = sha256(
                raw_zone[target_path] if keep_existing else members[name]
            ).hexdigest()
            results[row["dataset_id"]] = (
                "kept" if keep_existing else "landed",
                name,
                target_path,
                digest,
            )
    return results
