"""Detect credentials in text: a broad regex extracts candidates, and a random forest filters out false positives.

The forest is trained with Spark ML and then compiled to one SQL expression. Scanning is therefore a single
projection of built-in functions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.documents import unique_column_name

# Any assigned value of 8 characters or more, quoted or not, and any token of 16 or more. \x22 and \x27 are quotes.
CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?:(?<=[=:] ?[\x22\x27])[^\s\x22\x27]{8,}+"
    r"|(?:(?<=[=:] ?)(?!//)[\w+/!#$%^*.~-]{8,}+|[\w+/-]{16,}+)(?:={1,2}+(?![\w\x22\x27]))?)"
)
# A candidate cannot start in a run of short words that neither contains nor follows an assignment.
SHORT_WORDS_PATTERN = r"(?<![=:] ?[\x22\x27]?)(?:[\w+/-]{0,15}+[^\w+/=:-])++"
# Skipping these runs in one step is several times faster than trying CANDIDATE_PATTERN at every character.
GAP_AND_CANDIDATE_PATTERN = (
    rf"(?s)((?:{SHORT_WORDS_PATTERN}|(?!{CANDIDATE_PATTERN}).)*+)({CANDIDATE_PATTERN})?"
)
CONTEXT_CHARS = 32
MAX_TRAINING_ROWS = 200_000
REDACTION = "[secret]"

# Words commonly found in identifiers, paths and placeholders.
DICTIONARY = """
    access account action address admin after all and api application auth base before build cache change check class
    client code common component config connect content context control count create current data default define
    delete dev dummy element enable env error event example exception factory fake field file filter for format from
    get group handle header here home host image index info input insert instance inter item key lib line list load
    local log main manage max message method model module name network new node not number object only option output
    package page param password path placeholder port process project property provider public read replace request
    resource response result sample secret server service session set share source src static status store string
    system table test text the this time tion token type update user util value version view with word your
""".split()
# Key prefixes used by well-known services: cloud access key ids and mixed-case tokens.
ACCESS_KEY_PREFIXES = ["AKIA", "ASIA"]
TOKEN_PREFIXES = ["ghp_", "sk_live_", "xoxb-", "AIza", "sk-", "glpat-", "eyJ"]
# Keywords in a candidate's context or path that make a real credential more or less likely.
SECRET_WORDS_PATTERN = "secret|token|passw|pwd|key|credential|auth|bearer|private"
NON_SECRET_WORDS_PATTERN = r"\bsha\d|md5|hash|checksum|digest|commit|revision|uuid|etag|[\W_]id\b|;base64|public|example|sample|dummy"
SETTINGS_PATH_PATTERN = r"\.env|config|secret|credential|settings|deploy"
SAMPLE_PATH_PATTERN = r"test|fixture|example|docs?/|vendor|\.lock|\.sum"


def _match_ratio_sql(pattern: str) -> str:
    return f"regexp_count(c.value, r'{pattern}') / length(c.value)"


# SQL feature expressions over a candidate struct `c`.
FEATURES = {
    "length": "length(c.value)",
    "small_steps": _match_ratio_sql("[a-z](?=[a-z]|$)|^[A-Z](?=[a-z])"),
    "capital_steps": _match_ratio_sql("[A-Z](?=[A-Z]|$)"),
    "case_changes": _match_ratio_sql("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
    "digit_changes": _match_ratio_sql("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
    "sign_changes": _match_ratio_sql("[A-Za-z0-9](?=[^A-Za-z0-9])"),
    "vowel_changes": _match_ratio_sql(
        "(?i)[b-df-hj-np-tv-z](?=[aeiou])|[aeiou](?=[b-df-hj-np-tv-z])"
    ),
    "hex_steps": _match_ratio_sql(r"\p{XDigit}(?=\p{XDigit}|$)"),
    "repeats": _match_ratio_sql(r"(.)(?=\1)"),
    "dictionary_coverage": "1 - length(regexp_replace(lower(c.value), '{}', '')) / length(c.value)".format(
        "|".join(sorted(DICTIONARY, key=len, reverse=True))
    ),
    "known_prefix": f"c.value RLIKE '^({'|'.join(ACCESS_KEY_PREFIXES + TOKEN_PREFIXES)}).{{16}}'",
    "settings_path": f"lower(c.path) RLIKE r'{SETTINGS_PATH_PATTERN}'",
    "sample_path": f"lower(c.path) RLIKE r'{SAMPLE_PATH_PATTERN}'",
    "assigned": r"c.before RLIKE r'[=:] ?[\x22\x27]?$'",
    "quoted_password": r"lower(c.before) RLIKE r'(passw|pwd)\w*\W*[\x22\x27]$'",
    "login_in_address": r"c.before RLIKE r'://[^\s/]*:$' AND startswith(c.after, '@')",
    "secret_word_before": rf"lower(c.before) RLIKE r'({SECRET_WORDS_PATTERN})\w*\W*$'",
    "harmless_word_before": f"lower(c.before) RLIKE r'{NON_SECRET_WORDS_PATTERN}'",
    "harmless_word_after": f"lower(c.after) RLIKE r'{NON_SECRET_WORDS_PATTERN}'",
}
FEATURE_STRUCT = "named_struct({})".format(
    ", ".join(f"'{name}', double({sql})" for name, sql in FEATURES.items())
)


@dataclass(frozen=True)
class RandomForest:
    """A random forest compiled to SQL, which can be stored as text.

    `votes` computes the fraction of trees that classify the feature struct `f` as a secret.
    """

    votes: str
    threshold: float = 0.5


def train_forest(
    labelled: DataFrame,
    num_trees: int = 25,
    max_depth: int = 9,
    max_rows: int = MAX_TRAINING_ROWS,
) -> RandomForest:
    """Train a random forest on reviewed findings with `value`, `before`, `after`, `path` and a boolean `is_secret`.

    At most `max_rows` are sampled by hash. Rows without a value or label are dropped, other nulls become empty strings,
    and rows are deduplicated. With no training data, the forest classifies every candidate as a secret.
    """
    text_columns = [
        F.coalesce(name, F.lit("")).alias(name)
        for name in ("value", "before", "after", "path")
    ]
    valid_rows = labelled.filter(
        (F.col("value") != "") & F.col("is_secret").isNotNull()
    )
    valid_rows = valid_rows.select(
        F.struct(*text_columns).alias("c"),
        F.col("is_secret").cast("double").alias("label"),
    ).distinct()
    # Coalesce the bounded sample to one partition so that training is reproducible on any cluster.
    sample = valid_rows.orderBy(F.xxhash64("c", "label")).limit(max_rows).coalesce(1)
    features = sample.selectExpr(f"{FEATURE_STRUCT} AS f", "label").select(
        "f.*", "label"
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        features
    )
    try:
        if not vectors.cache().count():
            return RandomForest("1D")
        model = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=0
        ).fit(vectors)
    finally:
        vectors.unpersist()
    nodes = re.finditer(
        r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)", model.toDebugString
    )
    return RandomForest(
        f"({' + '.join(_tree_sql(nodes) for _ in range(num_trees))}) / {num_trees}D"
    )


def find_secret_candidates(
    docs: DataFrame, forest: RandomForest, path_column: str = "source"
) -> DataFrame:
    """Return each candidate's `doc_id`, zero-based `number`, `value`, `before`, `after`, `path`, `score` and `is_secret`.

    After manual review of `is_secret`, these rows can be used for retraining. A secret must score strictly above the
    threshold. A null or missing path is treated as empty. Null and empty texts have no candidates; duplicate rows
    produce duplicate findings.
    """
    split_docs = docs.selectExpr(
        "doc_id", f"{_split_text_sql(docs, path_column)} AS parts"
    )
    candidates = split_docs.selectExpr("doc_id", f"{_candidates_sql('parts')} AS c")
    scored = candidates.selectExpr(
        "doc_id", "c", f"{_scores_sql('c', forest)} AS score"
    )
    exploded = scored.selectExpr(
        "doc_id", "posexplode(arrays_zip(c, score)) AS (number, found)"
    )
    return exploded.select("doc_id", "number", "found.c.*", "found.score").withColumn(
        "is_secret", F.col("score") > forest.threshold
    )


def scan_secrets(
    docs: DataFrame, forest: RandomForest, path_column: str = "source"
) -> DataFrame:
    """Return each row's `doc_id`, `n_candidates`, `n_secrets` and redacted `text`.

    Redacts every secret flagged by `find_secret_candidates`. Each input row yields one row, including duplicates
    and rows with a null `doc_id`. Null text stays null.
    """
    scanned = _with_scan_result(docs, forest, path_column)
    return scanned.select("doc_id", f"{scanned.columns[-1]}.*")


def redact_secrets(
    docs: DataFrame, forest: RandomForest, path_column: str = "source"
) -> DataFrame:
    """Redact `text` as in `scan_secrets`, keeping all rows and columns. Update `n_chars`, if present, on changed rows."""
    scanned = _with_scan_result(docs, forest, path_column)
    scan_result = F.col(scanned.columns[-1])
    updates = {"text": scan_result["text"]}
    if "n_chars" in docs.columns:
        length = F.length(scan_result["text"]).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(scan_result["n_secrets"] > 0, length).otherwise(
            F.col("n_chars")
        )
    return scanned.withColumns(updates).drop(scanned.columns[-1])


def _tree_sql(nodes: Iterator[re.Match]) -> str:
    feature_idx, threshold, prediction = next(nodes).groups()
    return (
        prediction
        or f"IF(f.{list(FEATURES)[int(feature_idx)]} <= {threshold}D, {_tree_sql(nodes)}, {_tree_sql(nodes)})"
    )


def _split_text_sql(docs: DataFrame, path_column: str) -> str:
    """Build SQL that splits a text into candidate `values` and surrounding `gaps`, where `gaps[i]` precedes `values[i]`."""
    text = "coalesce(string(text), '')"
    path = (
        f"coalesce(string(`{path_column}`), '')"
        if path_column in docs.columns
        else "''"
    )
    gaps, values = (
        f"regexp_extract_all({text}, r'{GAP_AND_CANDIDATE_PATTERN}', {group})"
        for group in (1, 2)
    )
    return f"named_struct('values', array_remove({values}, ''), 'gaps', {gaps}, 'path', {path})"


def _candidates_sql(parts_column: str) -> str:
    """Build SQL for an array of candidates with their context.

    The name before a value is often a candidate itself, so the context extends into the previous candidate.
    """
    return f"""transform({parts_column}.values, (candidate, place) -> named_struct(
        'value', candidate,
        'before', right(concat_ws('', get({parts_column}.values, place - 1), {parts_column}.gaps[place]), {CONTEXT_CHARS}),
        'after', left({parts_column}.gaps[place + 1], {CONTEXT_CHARS}),
        'path', {parts_column}.path))"""


def _scores_sql(candidates: str, forest: RandomForest) -> str:
    return f"transform(transform({candidates}, c -> {FEATURE_STRUCT}), f -> {forest.votes})"


def _with_scan_result(
    docs: DataFrame, forest: RandomForest, path_column: str
) -> DataFrame:
    """Append a struct of `n_candidates`, `n_secrets` and `text` as the last column of `docs`."""
    parts_column, is_secret_column, result_column = (
        unique_column_name(docs, name) for name in ("parts", "secret", "scan")
    )
    predictions_sql = f"transform({_scores_sql(_candidates_sql(parts_column), forest)}, score -> score > {forest.threshold})"
    redacted_value_sql = f"IF(get({is_secret_column}, place), '{REDACTION}', get({parts_column}.values, place))"
    result_sql = f"""named_struct(
        'n_candidates', size({is_secret_column}),
        'n_secrets', size(array_remove({is_secret_column}, false)),
        'text', IF(
            array_contains({is_secret_column}, true),
            array_join(transform({parts_column}.gaps, (gap, place) -> concat_ws('', gap, {redacted_value_sql})), ''),
            text))"""
    return (
        docs.withColumn(parts_column, F.expr(_split_text_sql(docs, path_column)))
        .withColumn(is_secret_column, F.expr(predictions_sql))
        .withColumn(result_column, F.expr(result_sql))
        .drop(parts_column, is_secret_column)
    )
