"""Run the corpus operators with production settings on a directory of `documents`, `pages` and `benchmark` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import packing, quality_rules, sanitisation, url_filter
from farelake.llm.byte_pairs import get_tokenizer_path
from farelake.llm.class_model import score_documents
from farelake.llm.decontamination import flag_contaminated
from farelake.llm.repeated_passages import remove_repeats
from farelake.llm.secret_examples import generate_synthetic_findings
from farelake.llm.secret_scan import scan_secrets, train_forest
from farelake.llm.simhash import cluster_near_duplicates
from farelake.llm.token_counts import count_tokens

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
FOLDS, HELD_OUT_FOLD = 7, 2
PASSAGE_BYTES = 200

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Hosts whose names contain any of these keywords are added to the blocklist.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest ID in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_table(spark, location, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the training sequence and offset of each chunk of `docs`, with a checksum instead of its token IDs."""
    chunks = packing.chunk_documents(
        docs,
        get_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_ID,
        with_ids=False,
    )
    return packing.pack_chunks(chunks, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Run `build_packing_plan` on the `documents` table."""
    return build_packing_plan(read_table(spark, location, "documents"))


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, falling back to the host blocklist."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    )
    pages = read_table(spark, location, "pages")
    blocked_hosts = url_filter.find_hosts_by_keyword(pages, UNWANTED_HOST_WORDS)
    return url_filter.classify_urls(
        pages, rules.toDF("host", "path", "verdict"), blocked_hosts
    )


def class_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document with a class bigram model trained on six of seven folds."""
    held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )
    return score_documents(read_table(spark, location, "documents"), held_out)


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Summarise PII sanitisation per document: identifier counts by kind, a hash of their spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitisation.sanitise(read_table(spark, location, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in sanitisation.IDENTIFIER_PATTERNS
        ),
        F.sha2(
            format_spans(filter_spans(*sanitisation.IDENTIFIER_PATTERNS)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_table(spark, location, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def benchmark_overlaps(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's contamination flag and the number of benchmark items it overlaps."""
    flagged = flag_contaminated(
        read_table(spark, location, "documents"),
        read_table(spark, location, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", F.size("item_ids").cast("long").alias("n_items")
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Report how much of each document is duplicated anywhere in the corpus, with a hash of the remaining text."""
    return remove_repeats(
        read_table(spark, location, "documents"), PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality_rules.evaluate_quality(
        read_table(spark, location, "documents"), measures=measures
    )
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > quality_rules.MAX_REPEAT_PERCENT * F.col("n_words")
    base_failed = (F.col("n_words") < quality_rules.MIN_WORDS) | is_repetitive
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def secret_scan(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's candidate and secret counts, and its text with secrets redacted."""
    return scan_secrets(
        read_table(spark, location, "documents"),
        train_forest(generate_synthetic_findings(spark)),
    )
