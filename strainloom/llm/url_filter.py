"""URL allowlists and blocklists, stored as a sorted array of 64-bit digests in memory-mapped files.

Spark sorts the list and writes it as shards range-partitioned by digest. Tasks memory-map the shards and probe them
with a vectorised binary search, so the pages are never shuffled and the list uses no heap regardless of its size. The
full key is stored with each digest and checked on every hit to rule out hash collisions.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainloom.functions.text import ascii_lower
from strainloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    run_starts,
)
from strainloom.llm.corpus import iter_blocks, sanitize_text
from strainloom.sources.storage import Storage
from strainloom.sources.workspace import scratch_path

ALLOW, BLOCK = "allow", "block"
# Captures the host and path after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# Separates host and path in a rule key. Host entries are keyed by the host alone.
SEPARATOR = "#"
# The seed used by Spark's xxhash64.
SEED = 42


class UrlIndex(NamedTuple):
    """Shard files in digest order, the first digest of each, and the parameters for building and hashing keys."""

    shards: tuple[str, ...]
    fences: tuple[int, ...]
    max_labels: int
    digest_bits: int


def build_url_index(
    rules: DataFrame,
    output_dir: str | None = None,
    shard_keys: int = 1 << 20,
    digest_bits: int = 64,
) -> UrlIndex:
    """Index rules (`host`, `path`, `verdict`) in a directory shared by all executors, by default a scratch directory.

    Each host also gets an entry listing its rules' path lengths, which tells a lookup which prefixes to try.
    A null path is treated as empty, and block takes precedence when a rule has both verdicts. Rules with any other
    verdict, or a null, empty or invalid host, are dropped. Lowering `digest_bits` only causes more collisions.
    """
    spark = rules.sparkSession
    storage = Storage(rules.sparkSession)
    output_dir = storage.uri(output_dir or scratch_path(spark, "urls"))
    storage.make_folder(output_dir)
    rules = rules.select(
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    rules = rules.filter(
        F.col("host").rlike(r"\A[^/?#]+\z") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    host_entries = rules.groupBy(F.col("host").alias("key")).agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    rule_entries = rules.groupBy(
        F.concat_ws(SEPARATOR, "host", "path").alias("key")
    ).agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        shard = pa.concat_batches(batches)
        uri = f"{output_dir}/{uuid.uuid4().hex}.arrow"
        filesystem, path = fs.FileSystem.from_uri(uri)
        with filesystem.open_output_stream(path) as stream, pa.ipc.new_file(
            stream, shard.schema
        ) as writer:
            writer.write_batch(shard)
        max_dots = pc.max(
            pc.count_substring(shard["key"].filter(shard["lengths"].is_valid()), ".")
        ).as_py()
        yield pa.record_batch(
            {
                "fence": shard["digest"][:1],
                "uri": [uri],
                "labels": [1 + (max_dots or 0)],
            }
        )

    shards = sorted(
        host_entries.unionByName(rule_entries, allowMissingColumns=True)
        .withColumn("digest", F.shiftright(F.xxhash64("key"), 64 - digest_bits))
        .repartitionByRange(1 + 2 * rules.count() // shard_keys, "digest")
        .sortWithinPartitions("digest")
        .mapInArrow(write_shard, "fence long, uri string, labels long")
        .collect()
    )
    lower_bounds, uris, label_counts = zip(*shards) if shards else ((), (), (0,))
    return UrlIndex(uris, lower_bounds, max(label_counts), digest_bits)


class _MappedIndex:
    """A task-local, memory-mapped view of a `UrlIndex`."""

    def __init__(self, index: UrlIndex, use_spark_files: bool):
        self.index = index
        paths = [unquote(urlsplit(uri).path) for uri in index.shards]
        paths = [
            SparkFiles.get(posixpath.basename(path)) if use_spark_files else path
            for path in paths
        ]
        self.shards = [
            pa.ipc.open_file(pa.memory_map(path)).get_batch(0) for path in paths
        ]

    def find(self, keys: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the positions of the keys found in the index, and their entries. Each distinct key is hashed once."""
        encoded = keys.cast(pa.binary()).dictionary_encode()
        digests = np.fromiter(
            (
                xxhash.xxh64_intdigest(key, SEED)
                for key in encoded.dictionary.to_pylist()
            ),
            np.uint64,
        )
        digests = digests.view(np.int64)[encoded.indices.to_numpy()] >> (
            64 - self.index.digest_bits
        )
        shard_ids = np.searchsorted(self.index.fences[1:], digests, "right")
        positions = [np.zeros(0, np.int64)]
        entries = [self.shards[0][:0]]
        for shard_id in np.unique(shard_ids):
            shard, key_indices = self.shards[shard_id], np.flatnonzero(
                shard_ids == shard_id
            )
            shard_digests = shard["digest"].to_numpy()
            start, end = (
                np.searchsorted(shard_digests, digests[key_indices], side)
                for side in ("left", "right")
            )
            key_indices, hits = np.repeat(key_indices, end - start), shard.take(
                concat_ranges(start, end - start)
            )
            is_match = pc.equal(hits["key"], keys.take(key_indices)).to_numpy(
                zero_copy_only=False
            )
            positions.append(key_indices[is_match])
            entries.append(hits.filter(is_match))
        return np.concatenate(positions), pa.concat_batches(entries)

    def _probes(self, hosts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the indexed (domain, path length) pairs to probe for distinct hosts, and the per-host offsets."""
        max_labels = self.index.max_labels
        host_labels = (
            host.rsplit(".", max_labels)[-max_labels:] for host in hosts.to_pylist()
        )
        suffixes = [
            [".".join(labels[start:]) for start in range(len(labels))]
            for labels in host_labels
        ]
        domains = pa.array(suffixes, pa.list_(pa.string()))
        matches, entries = self.find(domains.values)
        matches = matches[pc.list_parent_indices(entries["lengths"]).to_numpy()]
        order = np.argsort(matches)
        matches = matches[order]
        lengths = entries["lengths"].flatten().to_numpy()[order]
        return (
            domains.values.take(matches),
            lengths,
            np.searchsorted(matches, domains.offsets.to_numpy()),
        )

    def longest_rules(self, hosts: pa.Array, paths: pa.Array) -> pa.RecordBatch:
        """Return each URL's longest matching rule entry, or nulls if none. Each distinct host is looked up once."""
        encoded = hosts.dictionary_encode()
        codes, (domains, lengths, offsets) = encoded.indices.to_numpy(), self._probes(
            encoded.dictionary
        )
        counts = np.diff(offsets)[codes]
        rows = segment_ids(lengths_to_offsets(counts))
        probes = concat_ranges(offsets[codes], counts)

        length_order = np.argsort(lengths[probes])
        keys = [pa.array([], pa.string())]
        rows = rows[length_order]
        probes = probes[length_order]
        for start, end in pairwise(run_offsets(run_starts(lengths[probes]))):
            prefixes = pc.utf8_slice_codeunits(
                paths.take(rows[start:end]), 0, lengths[probes[start]]
            )
            keys.append(
                pc.binary_join_element_wise(
                    domains.take(probes[start:end]), prefixes, SEPARATOR
                )
            )
        matches, rules = self.find(pa.concat_arrays(keys))

        matched_rows = rows[matches]
        matched_probes = probes[matches]
        order = np.lexsort(
            (matched_probes, -pc.utf8_length(rules["key"]).to_numpy(), matched_rows)
        )
        best_matches = order[run_starts(matched_rows[order])]
        rule_indices = np.full(len(hosts), -1)
        rule_indices[matched_rows[best_matches]] = best_matches
        return rules.take(pa.array(rule_indices, mask=rule_indices < 0))


def evaluate_urls(
    pages: DataFrame, index: UrlIndex, default: str = ALLOW, copy: bool = False
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for each input row of `page_id` and `url`.

    A rule matches a URL on its host or any subdomain if its path is a prefix of the URL's path. The longest rule
    applies, with ties broken by the longer host. If no rule matches, `rule` is null and the verdict is `default`.
    A null URL or one without "://" has an empty host and path. Hosts are ASCII case-insensitive and paths are
    case-sensitive. Rows with a null or duplicate `page_id` are processed normally. Other columns are ignored, and
    empty input produces empty output.

    Shards on a mounted file system are memory-mapped in place unless `copy` is set. Otherwise Spark copies them to
    each executor once, so the source files must remain available for the lifetime of the session.
    """
    copy = copy or any(urlsplit(uri).scheme != "file" for uri in index.shards)
    for uri in index.shards if copy else ():
        pages.sparkSession.sparkContext.addFile(uri)

    def match_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped_index = _MappedIndex(index, copy)
        for block in iter_blocks(batches, "host"):
            rules = mapped_index.longest_rules(block["host"], block["path"])
            yield block.append_column("key", rules["key"]).append_column(
                "blocks", rules["blocks"]
            )

    host, path = (
        F.regexp_extract(sanitize_text("url"), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", ascii_lower(host).alias("host"), path.alias("path"))
    unmatched = urls.withColumns(
        {"key": F.lit(None).cast("string"), "blocks": F.lit(None).cast("boolean")}
    )
    matched = (
        urls.mapInArrow(match_rules, unmatched.schema) if index.shards else unmatched
    )
    verdict = (
        F.when(F.col("blocks"), BLOCK).when(~F.col("blocks"), ALLOW).otherwise(default)
    )
    rule = F.replace("key", F.lit(SEPARATOR), F.lit(""))
    return matched.select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict")
    )
