"""Detect benchmark contamination in training text with spaced seeds, using only Spark SQL functions.

A seed hashes the words at a mask's 1 positions, so it tolerates substitutions at the 0 positions. Seeds are computed
at every word of the benchmark and the corpus and used as join keys. Each hit is verified by comparing its context.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.bloom import COMPILED_PROBES, BloomFilter
from farelake.llm.documents import (
    IDENTITY_COLUMNS,
    select_texts_with_identity,
    text_or_empty,
    anti_join_by_identity,
)
from farelake.operators.joins import lookup_join
from farelake.scratch import materialize_with_metric

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
UNSPACED_SCRIPTS = """
    Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Balinese Javanese
""".split()
# The kana long-vowel and voicing marks are not assigned to a specific script, so list them explicitly.
UNSPACED_CHAR_CLASS = (
    "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS)
    + r"\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}"
)
# These characters are all above U+0DFF. Checking the range first skips the slow script lookup for most text.
UNSPACED_CHAR_PATTERN = rf"[[^\x00-\x{{0DFF}}]&&[{UNSPACED_CHAR_CLASS}]]\p{{M}}*"
FILTER_ERROR_RATE = 1e-4


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed settings. An overlap is `window` aligned words with at most `substitutions` mismatches.

    Items too short to reach that threshold must match exactly and in full. Items with fewer than `shortest_item`
    words are ignored because they often match by chance. Masks are rejected unless they detect every possible overlap.
    """

    masks: tuple[str, ...] = ("110111", "1101011", "1100000111")
    window: int = 13
    substitutions: int = 3
    shortest_item: int = 8

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask hits a window in which the words {mismatches} differ"
                )
        if min(map(len, self.masks)) > self.shortest_item or self.window > 32:
            raise ValueError(
                "a mask must fit the shortest item, and a window may have 32 words at most"
            )

    @property
    def lead(self) -> int:
        """Maximum number of words by which a window can start before its hit."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return verified hits: `doc_id`, `digest`, word `position` in the document, `item_id` and match count `agree`.

    `benchmark` must have `item_id` and `text`. Words are runs of letters and digits, compared in lowercase. In scripts
    without spaces, each character and its combining marks count as a word. Items that share the same context around
    a seed each get a row. Corpus seeds are prefiltered with a Bloom filter of the benchmark seeds, so the join does
    not shuffle the full corpus.
    """
    hits, item_sets = _find_verified_hits(docs, benchmark, config)
    return _explode_hits_by_item(hits, item_sets).select(
        *IDENTITY_COLUMNS, "position", "item_id", "agree"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and the sorted `item_ids` matched by `find_overlaps`.

    Each input row produces one output row based on its own text, including duplicates and rows with a null or shared
    ID. Null and empty texts are never flagged, and an empty benchmark flags nothing. An item with a null ID sets the
    flag but is omitted from `item_ids`. Duplicate items count once.
    """
    hits, item_sets = _find_verified_hits(docs, benchmark, config)
    matches = _explode_hits_by_item(
        hits.select(*IDENTITY_COLUMNS, "item_set").distinct(), item_sets
    )
    matches = matches.groupBy(*IDENTITY_COLUMNS).agg(
        F.collect_set("item_id").alias("items")
    )
    return lookup_join(
        select_texts_with_identity(docs).select(*IDENTITY_COLUMNS),
        matches,
        *IDENTITY_COLUMNS,
    ).select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.sort_array(F.coalesce("items", F.array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    hits, _ = _find_verified_hits(docs, benchmark, config)
    return anti_join_by_identity(docs, hits)


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the verified hits with their `item_set` keys, and a lookup table from `item_set` to `items`.

    Items with the same context around a seed are grouped into one row, so shared templates do not fan out the join.
    """
    items = benchmark.select("item_id", _tokenize_and_pad(config, "<").alias("words"))
    item_word_count = F.size("words") - config.lead - config.window
    min_matches = F.least(item_word_count, F.lit(config.window - config.substitutions))
    item_seeds = (
        _compute_seed_hashes(items, config)
        .filter(item_word_count >= config.shortest_item)
        .groupBy(
            "seed",
            _context_words(config).alias("expected"),
            min_matches.alias("needed"),
        )
        # Wrap the ID in a struct so that collect_set keeps nulls.
        .agg(F.sort_array(F.collect_set(F.struct("item_id"))).alias("items"))
        .withColumn("item_set", F.unhex(F.sha2(F.to_json("items"), 256)))
    )
    item_seeds, seed_count = materialize_with_metric(item_seeds, F.count("*"))
    bloom_filter = BloomFilter.build(
        item_seeds.select("seed"), seed_count, FILTER_ERROR_RATE, probes=COMPILED_PROBES
    )

    texts = select_texts_with_identity(docs).select(
        *IDENTITY_COLUMNS, _tokenize_and_pad(config, ">").alias("words")
    )
    candidates = _compute_seed_hashes(texts, config).filter(
        bloom_filter.might_contain(F.col("seed"))
    )
    candidates = candidates.select(
        *IDENTITY_COLUMNS, "position", "seed", _context_words(config).alias("found")
    )
    # Hint a sort-merge join: Spark's size estimate ignores the explodes and could wrongly trigger a broadcast.
    hits = lookup_join(
        candidates.hint("merge"), item_seeds.drop("items"), "seed", how="inner"
    )
    hits = hits.withColumns(
        {name: F.split(name, " ") for name in ("found", "expected")}
    )
    match_bits = [
        f"IF(found[{i}] = expected[{i}], {1 << i}L, 0L)"
        for i in range(config.lead + config.window)
    ]
    match_counts = [
        f"bit_count(same & {(1 << config.window) - 1 << start}L)"
        for start in range(config.lead + 1)
    ]
    # Use explode so the comparison is evaluated once instead of being inlined into the filter for each window.
    hits = (
        hits.withColumn("same", F.explode(F.array(F.expr(" | ".join(match_bits)))))
        .withColumn("agree", F.greatest(F.lit(0), *map(F.expr, match_counts)))
        .filter(F.col("agree") >= F.col("needed"))
        .select(*IDENTITY_COLUMNS, "position", "item_set", "agree")
    )
    return hits, item_seeds.select("item_set", "items").dropDuplicates(["item_set"])


def _explode_hits_by_item(hits: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Explode each hit into one row per `item_id` in its `item_set`."""
    return lookup_join(hits.hint("merge"), item_sets, "item_set", how="inner").select(
        *hits.columns, F.inline("items")
    )


def _tokenize_and_pad(config: SeedConfig, pad_token: str) -> Column:
    """Tokenise `text` and pad both ends. Each join side uses its own `pad_token` so that padding never matches."""
    spaced = F.regexp_replace(F.lower(text_or_empty()), UNSPACED_CHAR_PATTERN, " $0 ")
    words = F.array_remove(F.split(spaced, WORD_SEPARATOR_PATTERN), "")
    return F.concat(
        F.array_repeat(F.lit(pad_token), config.lead),
        words,
        F.array_repeat(F.lit(pad_token), config.window),
    )


def _compute_seed_hashes(texts: DataFrame, config: SeedConfig) -> DataFrame:
    """Hash each word once, then build each seed by XORing the hashes its mask selects, shifted by their offsets."""

    def build_seed(mask: str) -> Column:
        shifted = (
            f"shiftrightunsigned(hashes[position + {config.lead + offset}], {offset})"
            for offset in _mask_offsets(mask)
        )
        return F.expr(" ^ ".join(shifted))

    last_position = F.greatest(
        F.size("words") - config.lead - config.window - 1, F.lit(0)
    )
    return (
        texts.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("position", F.explode(F.sequence(F.lit(0), last_position)))
        .withColumn("seed", F.explode(F.array(*map(build_seed, config.masks))))
    )


def _context_words(config: SeedConfig) -> Column:
    """Return the space-joined words spanning every window that could contain a hit at `position`."""
    return F.array_join(
        F.slice("words", F.col("position") + 1, config.lead + config.window), " "
    )
