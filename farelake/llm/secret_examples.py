"""Synthetic training data to bootstrap the secret scanner until reviewed findings are available.

Every value is generated from the hash of a row number. None is, or ever was, a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.llm.secret_scan import ACCESS_KEY_PREFIXES, DICTIONARY, TOKEN_PREFIXES

SECRET_NAMES = "token api_key secret password passwd access_token client_secret private_key auth apiKey".split()
NON_SECRET_NAMES = "sha256 md5 checksum commit revision digest etag request_id uuid content_hash public_key".split()
ASSIGNMENTS = [' = "', "=", ": ", '": "', " = ", '="']
QUOTED_PASSWORD_PREFIXES = [
    'password = "',
    'passwd="',
    '"password": "',
    'DB_PASSWORD="',
    'pwd: "',
]
CREDENTIAL_URL_PREFIXES = [
    "postgres://admin:",
    "mysql://root:",
    "redis://:",
    "amqp://worker:",
    "https://deploy:",
]
PLAIN_PATHS = ["", "web", "src/main.py", "news", "lib/client.js", "forum"]
SETTINGS_PATHS = [".env", "config/production.yml", "deploy/settings.py"]
SAMPLE_PATHS = ["tests/fixtures.py", "docs/setup.md", "vendor/go.sum"]


def generate_synthetic_findings(spark: SparkSession, num_rows: int = 8000) -> DataFrame:
    """Generate labelled credentials and common false positives in the schema `secret_scan.train_forest` expects."""
    syllables = "a e i o u an en er in on re ou ie ch th sch st nd nt ll tz tion ung ing ble que ment lich".split()
    components = spark.range(num_rows).selectExpr(
        "id",
        f"left(sha2(concat('hex', id), 256), {_random_choice_sql('hex', ['32', '40', '64'])}) AS hex",
        f"left(base64(unhex(sha2(concat('key', id), 384))), 20 + {_random_int_sql('key', 45)}) AS random",
        f"{_random_array_sql('terms', DICTIONARY, 2, 5)} AS terms",
        f"array_join({_random_array_sql('word', syllables, 7, 11)}, '') AS word",
        f"concat(array_join({_random_array_sql('prose', syllables * 4 + DICTIONARY, 0, 5)}, ' '), ' ') AS prose",
        f"concat({_random_literal_sql('name', SECRET_NAMES)}, {_random_literal_sql('sign', ASSIGNMENTS)}) AS secret_name",
        f"concat({_random_literal_sql('name', NON_SECRET_NAMES)}, {_random_literal_sql('sign', [*ASSIGNMENTS, ' ', ' '])}) AS harmless_name",
        f"concat({_random_literal_sql('name', DICTIONARY)}, {_random_literal_sql('sign', ASSIGNMENTS)}) AS any_name",
        f"concat(left(word, 1 + {_random_int_sql('name', 7)}), {_random_literal_sql('sign', ASSIGNMENTS)}) AS plain_name",
    )
    alphanumeric = "translate(random, '+/', 'Zq')"
    uuid = "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')"
    letters = "translate(random, '0123456789+/', 'aeiouaeiouae')"
    digits = "translate(hex, 'abcdef', '012345')"
    short_code = f"left({alphanumeric}, 8 + {_random_int_sql('size', 6)})"
    access_key = (
        f"upper(left({_random_choice_sql('form', [alphanumeric, letters])}, 16))"
    )
    # Date, version, price and product code formats.
    number_formats = ["20$1-$2-$3T$4", "$1.$2.$3-rc$4", "$1$2.$3EUR", "XT$1$2Pro"]
    formatted_number = f"regexp_replace(left({digits}, 8), '(..)(..)(..)(..)', {_random_literal_sql('layout', number_formats)})"
    any_context = _random_choice_sql("place", ["''", "''", "any_name", "secret_name"])
    # Each template is (label, value, preceding context).
    templates = [
        (True, _random_choice_sql("case", ["hex", "hex", "upper(hex)"]), "secret_name"),
        (True, _random_choice_sql("form", ["hex", "hex", uuid]), "secret_name"),
        (
            True,
            _random_choice_sql(
                "form", [f"left(hex, 10 + {_random_int_sql('size', 22)})", short_code]
            ),
            "secret_name",
        ),
        (
            True,
            "random",
            _random_choice_sql("place", ["secret_name", "'Bearer '", "''"]),
        ),
        (True, alphanumeric, any_context),
        (
            True,
            f"concat({_random_literal_sql('prefix', TOKEN_PREFIXES)}, {alphanumeric})",
            any_context,
        ),
        (
            True,
            f"concat({_random_literal_sql('prefix', ACCESS_KEY_PREFIXES)}, {access_key})",
            any_context,
        ),
        (
            True,
            _random_choice_sql("form", ["word", short_code]),
            _random_literal_sql("login", CREDENTIAL_URL_PREFIXES),
        ),
        (
            True,
            _random_choice_sql("form", ["word", f"lower(left({letters}, 18))"]),
            _random_literal_sql("name", QUOTED_PASSWORD_PREFIXES),
        ),
        (
            True,
            f"left(translate(random, '+/a', '!#$'), 8 + {_random_int_sql('size', 10)})",
            "secret_name",
        ),
        (
            True,
            f"concat(initcap(left(word, 7)), {_random_int_sql('number', 9999)}, {_random_literal_sql('end', ['', '!'])})",
            "secret_name",
        ),
        (
            False,
            _random_choice_sql("form", ["hex", "hex", uuid]),
            _random_choice_sql("place", ["harmless_name", "''"]),
        ),
        (False, "random", "harmless_name"),
        (
            False,
            "random",
            f"concat('data:image/', {_random_literal_sql('format', ['png', 'jpeg'])}, ';base64,')",
        ),
        (
            False,
            _random_case_sql("word"),
            _random_choice_sql(
                "place",
                ["''", "any_name", _random_literal_sql("name", ["key: ", "secret "])],
            ),
        ),
        # Treat a single-case run of letters in prose as a natural-language word, even if it looks random.
        (
            False,
            _random_case_sql(f"left({letters}, 16 + {_random_int_sql('size', 12)})"),
            "''",
        ),
        (False, f"left({digits}, 12 + {_random_int_sql('size', 10)})", "''"),
        (False, formatted_number, "plain_name"),
        (False, short_code, "plain_name"),
        (
            False,
            f"array_join(terms, {_random_literal_sql('joint', ['_', '-', '/', '.', ''])})",
            any_context,
        ),
        (
            False,
            f"concat(array_join(terms, {_random_literal_sql('joint', ['_', '-', '/'])}), '-', {_random_int_sql('number', 3000)})",
            "''",
        ),
        (False, "replace(initcap(array_join(terms, ' ')), ' ', '')", any_context),
        (False, "upper(array_join(terms, '_'))", any_context),
        (
            False,
            f"repeat({_random_literal_sql('filler', ['x', 'X', '0', '*', '-'])}, 8 + {_random_int_sql('size', 32)})",
            any_context,
        ),
    ]
    labels, values, contexts = (
        [str(part) for part in parts] for parts in zip(*templates, strict=True)
    )
    paths = [
        _random_literal_sql(
            "path", PLAIN_PATHS * 2 + SETTINGS_PATHS * n + SAMPLE_PATHS * (3 - n)
        )
        for n in (2, 1)
    ]
    separator = f"IF(contains({_random_choice_sql('kind', contexts)}, '://'), '@', ' ')"
    return components.selectExpr(
        f"{_random_choice_sql('kind', values)} AS value",
        f"concat(prose, {_random_choice_sql('kind', contexts)}) AS before",
        f"concat({separator}, array_join({_random_array_sql('after', syllables * 4 + DICTIONARY, 0, 5)}, ' ')) AS after",
        f"IF({_random_choice_sql('kind', labels)}, {paths[0]}, {paths[1]}) AS path",
        f"{_random_choice_sql('kind', labels)} AS is_secret",
    )


def _random_int_sql(salt: str, choices: int, index: str = "0") -> str:
    """Build SQL for a pseudorandom integer in [0, `choices`), determined only by the row id, `salt` and `index`."""
    return f"int(pmod(xxhash64(id, '{salt}', {index}), {choices}))"


def _random_choice_sql(salt: str, expressions: Sequence[str], index: str = "0") -> str:
    return f"array({', '.join(expressions)})[{_random_int_sql(salt, len(expressions), index)}]"


def _random_literal_sql(salt: str, literals: Sequence[str], index: str = "0") -> str:
    return _random_choice_sql(salt, [f"'{literal}'" for literal in literals], index)


def _random_case_sql(word_sql: str) -> str:
    return _random_choice_sql(
        "case",
        [
            f"{case_func}({word_sql})"
            for case_func in ("lower", "lower", "initcap", "upper")
        ],
    )


def _random_array_sql(
    salt: str, literals: Sequence[str], min_size: int, max_size: int
) -> str:
    samples_sql = f"transform(sequence(1, {max_size}), place -> {_random_literal_sql(salt, literals, 'place')})"
    return f"slice({samples_sql}, 1, {min_size} + {_random_int_sql(salt, max_size - min_size + 1)})"
