"""Round-trip tests for WARC archives and their capture index, using synthetic pages."""

import base64
import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast import runtime
from holdfast.llm import warc
from holdfast.llm.capture_index import CaptureIndex
from holdfast.llm.urls import surt_key
from holdfast.runtime import create_small_df
from tests.llm.corpus import generate_text
from tests.support.compare import collect_by_key, collect_rows

PAGES = [
    (1, "http://a.example.org/1", "same"),
    (2, "https://www.a.example.org/1#top", "same"),
    (2, "https://www.a.example.org/1#top", "same"),
    (None, "http://b.example.org/", "same"),
    (3, None, None),
    (4, "no scheme", ""),
    (5, "http://é.example.org/a b\r\nWARC-Type: x", "é\r\n\r\nWARC/1.1\r\n\r\n"),
    (0, f"http://example.org/{'x' * 5_000}", generate_text(1, 300_000)),
    *((page_id, "http://hot.example.com/", "hot") for page_id in range(100, 500)),
    *(
        (page_id, f"http://site{page_id}.example.net/", f"page {page_id}")
        for page_id in range(500, 700)
    ),
]


def make_pages_df(spark, rows):
    return create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


@pytest.mark.parametrize(("min_bytes", "broadcast_rows"), [(0, 100), (4, 0)])
def test_pages_round_trip_through_index(
    spark, out, monkeypatch, min_bytes, broadcast_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    pages_df = make_pages_df(spark, PAGES).withColumns(
        dict.fromkeys(("payload", "url_key"), F.lit(1))
    )
    captures_df = warc.write_archives(
        pages_df, out.zone("warc"), min_bytes, archive_bytes=20_000
    )
    matched_df = CaptureIndex(out).build(captures_df, block_captures=7).lookup(pages_df)

    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        canonical_id = max(
            {other_id for other_id, _, other in PAGES if (other or "") == (html or "")}
            - {None}
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id in (None, canonical_id) or len(payload) < min_bytes:
            return page_id, "response", payload, len(payload), digest, None
        return page_id, "revisit", None, len(payload), digest, canonical_id

    records = collect_rows(warc.read_records(matched_df, out.zone("warc")).drop("url"))
    expected = Counter(
        build_expected_record(page_id, html) for page_id, _, html in PAGES
    )
    assert Counter(tuple(row.values()) for row in records) == expected


def test_archives_are_well_formed_and_lookups_prune_blocks(spark, out):
    zone = out.zone("warc")
    index = CaptureIndex(out).build(
        warc.write_archives(make_pages_df(spark, PAGES), zone), 7
    )
    headers = []
    for file in Path(zone.root).glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            )
            size = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            remaining = remaining[size + 4 :]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    referenced_ids = {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    }
    assert (
        len(headers) == len(PAGES)
        and len(referenced_ids) == 3
        and referenced_ids <= response_ids
    )

    lookup_urls = [
        "HTTP://Site600.example.net:80",
        "http://site600.example.net/absent",
        "http://zz/",
    ]
    urls_df = create_small_df(spark, [(url,) for url in lookup_urls], "url string")
    assert (
        index.candidate_blocks(urls_df).select("file", "offset").distinct().count() == 1
    )
    assert [row["page_id"] for row in collect_rows(index.lookup(urls_df))] == [600]


def test_surt_key_reverses_host(spark):
    cases = {
        "https://me@WWW.b.Example.org:443/A?q=1#f": "org,example,b)/A?q=1",
        None: ")/",
    }
    urls_df = create_small_df(spark, [(url,) for url in cases], "url string")
    assert (
        collect_by_key(urls_df.withColumn("key", surt_key(F.col("url"))), "url", "key")
        == cases
    )


def test_empty_table(spark, out):
    index = CaptureIndex(out).build(
        warc.write_archives(make_pages_df(spark, []), out.zone("warc"))
    )
    assert (
        collect_rows(
            warc.read_records(
                index.lookup(make_pages_df(spark, PAGES)), out.zone("warc")
            )
        )
        == []
    )


def test_domain_range_scan_matches_only_domain_and_subdomains(spark, out):
    domain_hosts = [
        "example.org",
        "WWW.Example.org",
        "a.example.org",
        "z.y.example.org:443",
    ]
    other_hosts = [
        "example-two.org",
        "examples.org",
        "example.org.example.net",
        "org",
        "example+.org",
    ]
    hosts = [*domain_hosts, *other_hosts] * 20
    rows = [(n, f"https://{host}/{n % 7}", f"page {n}") for n, host in enumerate(hosts)]
    pages_df = create_small_df(
        spark, [*rows, (-1, None, None)], "page_id long, url string, html string"
    )
    archive_zone = out.zone("archives")
    index = CaptureIndex(out).build(
        warc.write_archives(pages_df, archive_zone), block_captures=4
    )
    records_df = warc.read_records(index.within_domain("Example.ORG"), archive_zone)
    actual = collect_by_key(records_df, "page_id", "payload")
    assert actual == {
        n: html.encode() for n, _, html in rows if hosts[n] in domain_hosts
    }
    assert index.within_domain("y.example.org").count() == 20
    assert index.within_domain("example.zz").count() == 0
