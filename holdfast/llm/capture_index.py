"""A two-level index from URLs to the byte ranges of their WARC records.

Captures are sorted by SURT (reversed-host) URL key and stored as compressed JSON Lines blocks. A
sparse block index holds the first and last key of each block. Both are range-partitioned into the
same shards, so neither has to fit on one machine. A lookup binary-searches the block index and
reads only the blocks that may contain its key. A domain's keys form one contiguous range, which is
located the same way.
"""

from __future__ import annotations

import gzip
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import arrow_schema
from holdfast.llm.urls import domain_prefixes, surt_key
from holdfast.llm.warc import CAPTURE_SCHEMA, compress, read_gzip_members
from holdfast.runtime import get_shuffle_partitions, create_small_df
from holdfast.sources.store import Workspace
from holdfast.sources.zone import FileZone

CAPTURES_PER_BLOCK = 1_000
# Capped because every lookup task receives the first and last key of each shard.
MAX_SHARDS = 4_096

_SHARDS, _BLOCKS = "index_shards", "index_blocks"
_MAX_UNICODE_CHAR = "\U0010ffff"
_SHARD_SCHEMA = "first_key string, last_key string, file string"
_BLOCK_SCHEMA = "file string, offset long, length long"
_PROBE_SCHEMA = f"url_key string, {_BLOCK_SCHEMA}"


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a workspace."""

    out: Workspace

    def build(
        self, captures: DataFrame, block_captures: int = CAPTURES_PER_BLOCK
    ) -> CaptureIndex:
        """Index captures, replacing any existing index. A hot key can span blocks and shards."""
        zone = self.out.zone(_BLOCKS)

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            file = f"{uuid.uuid4().hex}.jsonl.gz"
            block_index = []

            def compress_blocks(block: list[dict]) -> Iterator[bytes]:
                offset = 0
                while block:
                    yield (member := compress(_to_jsonl(block)))
                    key_range = block[0]["url_key"], block[-1]["url_key"]
                    block_index.append((*key_range, offset, len(member)))
                    offset = offset + len(member)
                    block = list(islice(rows, block_captures))

            if first_block := list(islice(rows, block_captures)):
                zone.write(file, compress_blocks(first_block))
                zone.write(_block_index_path(file), [compress(_to_jsonl(block_index))])
                shard_range = {
                    "first_key": [block_index[0][0]],
                    "last_key": [block_index[-1][1]],
                }
                yield pa.record_batch({**shard_range, "file": [file]})

        sort_cols = ["url_key", "file", "offset"]
        n_shards = min(get_shuffle_partitions(self.out.spark), MAX_SHARDS)
        sorted_captures = captures.repartitionByRange(
            n_shards, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        shards = sorted_captures.mapInArrow(write_shard, _SHARD_SCHEMA)
        self.out.publish(_SHARDS, shards)
        return self

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Return each capture whose key matches a ``url``, exactly once. Unknown URLs are ignored."""
        zone = self.out.zone(_BLOCKS)
        schema = arrow_schema(CAPTURE_SCHEMA)

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            probes = (row for batch in batches for row in batch.to_pylist())
            for byte_range, block_probes in groupby(
                probes, itemgetter("file", "offset", "length")
            ):
                (block,) = read_gzip_members(zone, [byte_range])
                groups = groupby(_from_jsonl(block), itemgetter("url_key"))
                by_key = {key: list(captures) for key, captures in groups}
                matches = [
                    capture
                    for probe in block_probes
                    for capture in by_key.get(probe["url_key"], ())
                ]
                yield pa.RecordBatch.from_pylist(matches, schema)

        probes = self.candidate_blocks(urls).repartition("file", "offset")
        return probes.sortWithinPartitions("file", "offset").mapInArrow(
            read_blocks, CAPTURE_SCHEMA
        )

    def candidate_blocks(self, urls: DataFrame) -> DataFrame:
        """Return, for each distinct URL key, the byte range of every block that may contain it."""
        zone = self.out.zone(_BLOCKS)
        schema = arrow_schema(_PROBE_SCHEMA)
        shards = self._shards()

        def locate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get_block_index = lru_cache(1)(partial(_read_block_index, zone))
            for batch in batches:
                probes = [
                    {"url_key": key, "file": file, "offset": offset, "length": length}
                    for key in batch["url_key"].to_pylist()
                    for *_, file in _find_overlapping_entries(shards, key, key)
                    for *_, offset, length in _find_overlapping_entries(
                        get_block_index(file), key, key
                    )
                ]
                yield pa.RecordBatch.from_pylist(probes, schema)

        keys = urls.select(surt_key(F.col("url")).alias("url_key")).distinct()
        sorted_keys = keys.repartitionByRange("url_key").sortWithinPartitions("url_key")
        return sorted_keys.mapInArrow(locate_blocks, _PROBE_SCHEMA)

    def within_domain(self, domain: str) -> DataFrame:
        """Return all captures of a domain and its subdomains. Large domains are read in parallel.

        As in URL keys, a port other than 80 or 443 is treated as part of the domain name.
        """
        spark = self.out.spark
        zone = self.out.zone(_BLOCKS)
        schema = arrow_schema(CAPTURE_SCHEMA)
        host_prefix, subdomain_prefix = domain_prefixes(domain)
        key_range = (host_prefix, subdomain_prefix + _MAX_UNICODE_CHAR)
        block_schema = arrow_schema(_BLOCK_SCHEMA)

        def locate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file in (
                file for batch in batches for file in batch["file"].to_pylist()
            ):
                entries = _find_overlapping_entries(
                    _read_block_index(zone, file), *key_range
                )
                blocks = [
                    {"file": file, "offset": offset, "length": length}
                    for *_, offset, length in entries
                ]
                yield pa.RecordBatch.from_pylist(blocks, block_schema)

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            byte_ranges = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for block in read_gzip_members(zone, byte_ranges):
                yield pa.RecordBatch.from_pylist(_from_jsonl(block), schema)

        n_partitions = get_shuffle_partitions(spark)
        key = F.col("url_key")
        shards = create_small_df(
            spark, _find_overlapping_entries(self._shards(), *key_range), _SHARD_SCHEMA
        )
        blocks = shards.mapInArrow(locate_blocks, _BLOCK_SCHEMA).repartition(
            n_partitions, "file", "offset"
        )
        captures = blocks.mapInArrow(read_blocks, CAPTURE_SCHEMA)
        return captures.filter(
            key.startswith(host_prefix) | key.startswith(subdomain_prefix)
        )

    def _shards(self) -> list[tuple[str, str, str]]:
        return sorted(map(tuple, self.out.read(_SHARDS).collect()))


def _find_overlapping_entries(
    entries: Sequence[Sequence], min_key: str, max_key: str
) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` entries for those overlapping a key range."""
    start = bisect_left(entries, min_key, key=itemgetter(1))
    return entries[start : bisect_right(entries, max_key, start, key=itemgetter(0))]


def _read_block_index(zone: FileZone, file: str) -> list:
    with zone.open(_block_index_path(file)) as stream:
        return _from_jsonl(gzip.decompress(stream.read()))


def _block_index_path(file: str) -> str:
    return f"directory/{file}"


def _to_jsonl(values: Sequence) -> bytes:
    return "".join(json.dumps(value) + "\n" for value in values).encode()


def _from_jsonl(data: bytes) -> list:
    return [json.loads(line) for line in data.splitlines()]
