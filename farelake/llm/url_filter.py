"""URL classification against allowlists and blocklists with a Bloom filter cascade, using only Spark SQL functions.

Each URL is reduced to the few lookup keys that a list entry could match. The first filter holds the listed keys
present in the crawl, the second holds the first's false positives among the crawl's other keys, the third holds
the second's false positives among the listed keys, and so on until a filter has none. For every key in the crawl,
the number of filters it passes determines exactly whether it is listed. Pages are classified in one scan, with no join.

A cascade is serialized with the tasks, so its size is bounded. A crawl that matches more listed keys than one
cascade can hold is partitioned, and each partition gets its own cascade.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.errors import ConfigurationError
from farelake.llm.bloom import MAX_WORDS, BloomFilter
from farelake.llm.documents import worked_out
from farelake.operators.joins import union_by_name
from farelake.scratch import materialize_with_metric, scratch_path

# A key concatenates one of these entry types, a domain and a path prefix.
ALLOW_RULE = "a"
BLOCK_RULE = "b"
BLOCKED_DOMAIN = "d"
LEVEL_ERROR_RATE = 1 / 64
# Gives the largest filter 32 bits per key, for a false positive rate of about one in five million.
MAX_CASCADE_KEYS = 2 * MAX_WORDS


class TooManyKeysError(ConfigurationError):
    """Raised when the matching listed keys exceed one cascade's capacity. `cascades` is how many they would fill."""

    def __init__(self, cascades: float) -> None:
        super().__init__(
            f"the listed keys that occur would fill {cascades:.2f} cascades"
        )
        self.cascades = cascades


@dataclass(frozen=True)
class BloomFilterCascade:
    """A membership test that is exact only for keys in the universe it was built from."""

    levels: Sequence[BloomFilter]

    @classmethod
    def build(
        cls,
        listed_keys: DataFrame,
        universe: DataFrame,
        error_rate: float = LEVEL_ERROR_RATE,
        max_keys: int = MAX_CASCADE_KEYS,
    ) -> BloomFilterCascade:
        """Build a cascade from two DataFrames with a `key` column, which may contain duplicates.

        Raises `TooManyKeysError` if they have more than `max_keys` keys in common.
        """
        tagged_keys = listed_keys.select("key", F.lit(True).alias("listed")).union(
            universe.select("key", F.lit(False))
        )
        keys = tagged_keys.groupBy("key").agg(
            F.max("listed").alias("listed"), (~F.min("listed")).alias("occurs")
        )
        counts_metric = F.array(F.count_if("listed"), F.count_if(~F.col("listed")))
        remaining_keys, counts = materialize_with_metric(
            keys.filter("occurs"), counts_metric
        )
        if counts[0] > max_keys:
            raise TooManyKeysError(counts[0] / max_keys)
        levels = []
        while level_key_count := counts[len(levels) % 2]:
            is_level_key = F.col("listed") == (len(levels) % 2 == 0)
            # Scale the rate so a level has fewer false positives than keys, however large the universe.
            false_positive_rate = (
                error_rate
                * level_key_count
                / max(level_key_count, sum(counts) - level_key_count)
            )
            levels.append(
                BloomFilter.build(
                    remaining_keys.filter(is_level_key).select("key"),
                    level_key_count,
                    false_positive_rate,
                    salt=len(levels),
                )
            )
            remaining_keys, counts = materialize_with_metric(
                remaining_keys.filter(levels[-1].might_contain(F.col("key"))),
                counts_metric,
            )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `host` (with A-Z lowercased) and `path`.

    The host and path are empty if `url` is null or does not contain `://`.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))


def find_hosts_by_keyword(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Build a blocklist from the crawl: each distinct `host` with a dot- or hyphen-delimited token in `keywords`."""
    hosts = parse_urls(pages).select("host")
    return hosts.filter(
        F.arrays_overlap(F.split("host", "[.-]"), F.lit(list(keywords)))
    ).distinct()


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    max_keys: int = MAX_CASCADE_KEYS,
) -> DataFrame:
    """Return the output of `parse_urls` with each page's matching `rule` and its `verdict`, allow or block.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path is a prefix of
    the URL's; a null path matches any path. The longest rule takes precedence, then block over allow, then the
    lexicographically greater rule. If none matches, `rule` is null, and the page is blocked only if its host is a
    `host` in `blocked_domains` or a subdomain of one.

    Entries without a host or a known verdict are ignored, and duplicate entries count once. There is one row per
    page, including duplicates and pages with a null ID. Pages without a host are allowed. Other columns are ignored.
    `max_keys` limits the listed keys per cascade and does not affect the verdicts.
    """
    entry_type = F.when(F.col("verdict") == "allow", ALLOW_RULE).when(
        F.col("verdict") == "block", BLOCK_RULE
    )
    entries = rules.select(
        entry_type, _ascii_lower(F.col("host")), F.coalesce("path", F.lit(""))
    )
    if blocked_domains is not None:
        entries = entries.union(
            blocked_domains.select(
                F.lit(BLOCKED_DOMAIN), _ascii_lower(F.col("host")), F.lit("")
            )
        )
    entries = entries.toDF("mark", "host", "path").filter(
        F.col("mark").isNotNull() & (F.col("host") != "")
    )
    # Even long lists have few distinct shapes (entry type, label count, path length), and a URL needs one key per shape.
    shape = F.struct(
        "mark",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("characters"),
    )
    entries, shapes_json = materialize_with_metric(
        entries, F.to_json(F.collect_set(shape))
    )
    shapes = F.from_json(
        F.lit(shapes_json), "array<struct<mark: string, labels: int, characters: int>>"
    )

    def build_lookup_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return F.concat(shape["mark"], domain, F.left("path", shape["characters"]))

    def parse_rule(key: Column) -> Column:
        verdict = F.when(key.startswith(BLOCK_RULE), "block").otherwise("allow")
        rule = F.struct(
            F.length(key).alias("length"),
            verdict.alias("verdict"),
            F.substr(key, F.lit(2)).alias("text"),
        )
        return F.when(~key.startswith(BLOCKED_DOMAIN), rule)

    lookup_keys = F.transform(shapes, build_lookup_key)
    listed_keys = entries.select(F.concat("mark", "host", "path").alias("key"))
    # A single URL's keys cannot be split across partitions, so one cascade must be able to hold them all.
    capacity = max(max_keys, len(json.loads(shapes_json)))

    def classify(urls: DataFrame) -> DataFrame:
        cascade = BloomFilterCascade.build(
            listed_keys,
            urls.select(F.explode(lookup_keys).alias("key")),
            max_keys=capacity,
        )
        urls_with_matches = urls.withColumn(
            "listed", F.filter(lookup_keys, lambda key: cascade.contains(key))
        )
        domain_verdict = F.when(F.size("listed") > 0, "block").otherwise("allow")
        return urls_with_matches.withColumn(
            "best", F.array_max(F.transform("listed", parse_rule))
        ).select(
            *urls.columns,
            F.col("best.text").alias("rule"),
            F.coalesce("best.verdict", domain_verdict).alias("verdict"),
        )

    return _classify_in_partitions(parse_urls(pages), classify)


def _classify_in_partitions(
    urls: DataFrame, judge: Callable[[DataFrame], DataFrame], depth: int = 0
) -> DataFrame:
    """Classify `urls` with `judge`, partitioning them recursively if they exceed one cascade's capacity.

    Each partition is materialized, so no query plan holds more than one cascade. URLs are first partitioned by host,
    since a host's pages share keys. A partition that is still too large is split by both host and path.
    """
    try:
        return judge(urls)
    except TooManyKeysError as exc:
        num_partitions = math.ceil(exc.cascades) + 1
    partition_cols = ["host", "path"] if depth else ["host"]
    partitioned_urls = urls.withColumn(
        "part", F.pmod(F.xxhash64(F.lit(depth), *partition_cols), F.lit(num_partitions))
    )
    staging_path = scratch_path(urls.sparkSession, "urls")
    partitioned_urls.write.partitionBy("part").parquet(staging_path)
    staged_urls = urls.sparkSession.read.schema(partitioned_urls.schema).parquet(
        staging_path
    )
    partitions = (
        staged_urls.filter(F.col("part") == partition_id).drop("part")
        for partition_id in range(num_partitions)
    )
    return union_by_name(
        worked_out(_classify_in_partitions, partition, judge, depth + 1)
        for partition in partitions
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
