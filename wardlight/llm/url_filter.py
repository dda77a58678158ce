"""Allow or block URLs by host and path, with rule lists of hundreds of millions of entries.

Rules are stored as files of sorted 64-bit xxHash digests alongside their full keys. Each executor
fetches the files once, and its workers memory-map them, sharing one copy and loading only the memory
pages they access. Each batch of URLs is looked up by vectorised binary search, and every hit is verified
against the stored key, so hash collisions cannot cause false matches. The input rows are not shuffled.
"""

import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    xxhash64,
)

from wardlight.functions.arrow import register_modules_by_value
from wardlight.llm.arrays import from_binary_array, offsets
from wardlight.llm.binary_files import FileLayout, read_binary_files, write_binary_files
from wardlight.session import materialise

register_modules_by_value(__name__)

VERDICTS = ("allow", "block")
# A rule's key is its host followed by its path. Key n is stored at `keys[borders[n]:borders[n + 1]]`.
RULE_FILE_LAYOUT = FileLayout(
    b"WLRULES1",
    {
        "longest_key": "<i8",
        "path_lengths": "<i8",
        "digests": "<i8",
        "borders": "<i8",
        "blocks": "u1",
        "keys": "u1",
    },
)
# Must match the seed of Spark's xxhash64, which hashes the rule keys.
_SEED = 42


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (after the first ``://``, up to ``/``, ``?`` or ``#``), or an empty string."""
    return _lower_ascii(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``), or an empty string."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def write_rule_index(
    rules: DataFrame, path: str, rules_per_file: int = 1_000_000
) -> None:
    """Write an index of the rules (``host``, ``path``, ``verdict``) to a new directory.

    A null or empty path matches the whole host. Rules without a host or verdict are ignored, and "block"
    takes precedence when duplicates conflict. A malformed host, path or verdict raises ``ValueError``.
    """
    normalised = rules.filter("host != '' AND verdict IS NOT NULL").select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    is_valid = (
        ~col("host").contains("/")
        & col("path").rlike(r"^(/|\z)")
        & col("verdict").isin(*VERDICTS)
    )
    if malformed := normalised.filter(~is_valid).first():
        raise ValueError(
            f"expected a host, a path that starts with '/' and one of {VERDICTS}, not {tuple(malformed)}"
        )

    grouped = normalised.groupBy(
        concat("host", "path").cast("binary").alias("key"),
        F.length("path").alias("path_length"),
    )
    deduplicated = materialise(
        grouped.agg(bool_or(col("verdict") == "block").alias("blocks"))
    )
    hashed = deduplicated.withColumn("digest", xxhash64("key"))
    partitioned = hashed.repartitionByRange(
        deduplicated.count() // rules_per_file + 1, "digest"
    )
    write_binary_files(
        partitioned.sortWithinPartitions("digest").mapInArrow(
            _serialize_rules, "content binary"
        ),
        path,
    )


def _serialize_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        rules = pa.Table.from_batches(buffered)
        key_lengths = pc.binary_length(rules["key"]).to_numpy()
        content = RULE_FILE_LAYOUT.pack(
            longest_key=[key_lengths.max()],
            path_lengths=pc.unique(rules["path_length"]),
            digests=rules["digest"],
            borders=offsets(key_lengths),
            blocks=rules["blocks"],
            keys=from_binary_array(rules["key"], np.uint8),
        )
        yield pa.record_batch({"content": [content]})


class MemoryMappedRuleIndex:
    """Rule index backed by memory-mapped files."""

    def __init__(self, paths: list[Path]) -> None:
        self._files = [
            RULE_FILE_LAYOUT.unpack(np.memmap(path, np.uint8, "r"))
            for path in paths
            if path.stat().st_size
        ]
        self._longest_key = max(
            (int(file["longest_key"][0]) for file in self._files), default=0
        )
        self._path_lengths = sorted(
            {int(length) for file in self._files for length in file["path_lengths"]}
        )

    def keys_for(self, host: str, path: str) -> list[str]:
        """Return the candidate rule keys for a URL, longest first, with ties going to the longer host."""
        labels = f".{host}"[-self._longest_key - 1 :].split(".")[1:]
        prefixes = [
            path[:length] for length in self._path_lengths if length <= len(path)
        ]
        keys = [
            ".".join(labels[start:]) + prefix
            for start in range(len(labels))
            for prefix in prefixes
        ]
        return sorted(keys, key=len, reverse=True)

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Return each key's verdict as an index into ``VERDICTS``, or -1 if no rule has that key."""
        digests = np.array(
            [xxhash.xxh64_intdigest(key, _SEED) for key in keys], np.uint64
        ).view(np.int64)
        verdicts = np.full(len(keys), -1)
        for file in self._files:
            rule_digests, key_offsets = file["digests"], file["borders"]
            probes = np.flatnonzero(
                (digests >= rule_digests[0]) & (digests <= rule_digests[-1])
            )
            starts, ends = (
                np.searchsorted(rule_digests, digests[probes], side)
                for side in ("left", "right")
            )
            for probe, start, end in np.column_stack([probes, starts, ends])[
                starts < ends
            ].tolist():
                for rule_index in range(start, end):
                    if (
                        file["keys"][
                            key_offsets[rule_index] : key_offsets[rule_index + 1]
                        ].tobytes()
                        == keys[probe]
                    ):
                        verdicts[probe] = file["blocks"][rule_index]
        return verdicts

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """Return the best-matching rule and its verdict for each URL, or None if no rule matches."""
        candidates = [
            (url_index, key)
            for url_index, url in enumerate(zip(hosts, paths))
            for key in self.keys_for(*url)
        ]
        verdicts = self.find([key.encode() for _, key in candidates])
        decisions: list[tuple[str, str] | None] = [None] * len(hosts)
        for hit in np.flatnonzero(verdicts >= 0):
            url_index, key = candidates[hit]
            decisions[url_index] = decisions[url_index] or (
                key,
                VERDICTS[verdicts[hit]],
            )
        return decisions


def apply_url_rules(
    pages: DataFrame, index_path: str, default: str = "allow"
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns based on ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    rule takes precedence, with ties going to the longer host. If no rule matches, as for a null
    URL or one without ``://``, the rule is null and the verdict is ``default``.
    """
    spark = pages.sparkSession
    file_names = []
    for file_uri in read_binary_files(spark, index_path).inputFiles():
        spark.sparkContext.addFile(file_uri)
        file_names.append(file_uri.rpartition("/")[2])

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        rules = MemoryMappedRuleIndex(
            [Path(SparkFiles.get(name)) for name in file_names]
        )
        decisions = rules.judge(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            decisions, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host = url_host(col("url"))
    path = url_path(col("url"))
    decision = match_rules(host, path)
    verdict = coalesce(decision["verdict"], lit(default))
    return pages.withColumns(
        {"host": host, "path": path, "rule": decision["rule"], "verdict": verdict}
    )
