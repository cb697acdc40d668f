"""Test PII detection against reference regexes, and disclosure scores against known values. All PII is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.sanitisation import (
    DisclosurePolicy,
    find_identifiers,
    revealing_terms,
    sanitise,
)
from tests.llm.corpus import ODD_ROWS, documents, sort_rows, with_clashing_columns
from tests.rows import values

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@..-+ (10😀٣",
    "255",
    "256",
    "1.2.",
    "b.c",
    "+1 (555) 010",
    "4111 1111 1111 1111",
    "000000",
]


def reference_identifiers(text):
    def is_valid(kind, value):
        digits = re.findall("[0-9]", value)[::-1]
        luhn = sum(
            int(d) if i % 2 == 0 else int("0246813579"[int(d)])
            for i, d in enumerate(digits)
        )
        return {
            "email": lambda: True,
            "ip": lambda: max(map(int, value.split("."))) <= 255,
            "card": lambda: 12 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": lambda: 9 <= len(digits) <= 15,
        }[kind]()

    spans = [
        (k, *m.span())
        for k, p in REFERENCE_PATTERNS.items()
        for m in re.finditer(p, text)
        if is_valid(k, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert find_identifiers(text) == reference_identifiers(text)


def test_long_partial_matches_avoid_excessive_backtracking():
    text = f"{'a' * 500_000}@ {'7' * 200_000}.1.1.1 a@b.c_d@e.f"
    assert [text[start:end] for _, start, end in find_identifiers(text)] == [
        "a@b.c",
        "_d@e.f",
    ]


def test_sample_identifier_spans_match_reference_and_clean_documents_have_no_spans(
    spark, sample_dir, sample_texts
):
    rows = values(queries.personal_data(spark, sample_dir))

    assert [row[0] for row in rows] == sorted(sample_texts) and any(
        "removed" in row[-1] for row in rows
    )
    for doc_id, *counts, digest, spans in rows:
        identifiers = reference_identifiers(sample_texts[doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in identifiers]
        assert counts == [
            sum(span[0] == kind for span in identifiers) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span
            for span in spans.split(",")
            if span.startswith(tuple(REFERENCE_PATTERNS))
        ] == expected_spans
        assert bool(spans) == bool(identifiers)


def test_redacts_terms_by_disclosure_score(spark):
    texts = [
        "Zorvath of Quill mails zq@example.org, as Zorvath does",
        "ask zorvath of Quill: ZQ@example.org",
        "the town of Quill",
        "only once near 10.0.0.1",
        *["as mails of the town ask"] * 96,
    ]
    docs_df = documents(spark, enumerate(texts))

    disclosures = dict(
        values(
            revealing_terms(docs_df, DisclosurePolicy(generalise_at=-9)),
            "term",
            "disclosure",
        )
    )
    assert disclosures == pytest.approx(
        {
            "zorvath": 1,
            "quill": math.log(100 / 3) / math.log(50),
            "of": math.log(100 / 99) / math.log(50),
        }
        | dict.fromkeys(["does", "only", "once", "near"], 1)
        | dict.fromkeys(["as", "mails", "ask"], math.log(50 / 97) / math.log(50))
    )
    assert values(sanitise(docs_df), "doc_id", "text") == [
        (0, " of [name] mails [email], as  "),
        (1, "ask  of [name]: [email]"),
        (2, texts[2]),
        (3, "   [ip]"),
        *enumerate(texts[4:], 4),
    ]


def test_redacts_name_near_identifier_that_occurs_once(spark):
    # The name and email address are synthetic test data.
    texts = ["Zorvath mails zq@example.org", *["nobody mails"] * 20]
    assert values(sanitise(documents(spark, enumerate(texts))), "doc_id", "text") == [
        (0, " mails [email]"),
        *enumerate(texts[1:], 1),
    ]


def test_flags_name_regardless_of_distance_from_identifier(spark):
    # The messages are synthetic test data. In the last one with PII, the name directly precedes a card number.
    body = "and so on " * 20
    texts = [
        "Zorvath zq@example.org",
        *[f"Zorvath {body}zq@example.org"] * 4,
        "Quill4111111111111111",
        *[body] * 94,
    ]

    terms_df = revealing_terms(documents(spark, enumerate(texts)))

    assert values(terms_df, "doc_id", "term", "disclosure") == [
        *((n, "zorvath", 1) for n in range(5)),
        (5, "quill", 1),
    ]


def test_disclosure_scores_match_brute_force_cooccurrence_counts(spark):
    # The email addresses are synthetic test data, generated in pairs that always co-occur.
    rng, rows = random.Random(1), []
    for _ in range(150):
        person_ids = rng.sample(range(60), rng.choice([0, 0, 1, 3]))
        words = {f"name{n}" for n in person_ids if rng.random() < 0.8} | {
            f"name{rng.randrange(200)}"
        }
        words |= {f"w{rng.randrange(900)}" for _ in range(20)}
        rows.append(
            (
                [
                    f"{mailbox}{n}@example.org"
                    for n in person_ids
                    for mailbox in ("home", "work")
                ],
                sorted(words),
            )
        )
    rows = [*enumerate(rows), *enumerate(rows[:10])]
    counts = Counter(
        key
        for _, (emails, words) in rows
        for key in [*emails, *words, *product(emails, words)]
    )
    expected = {}
    for doc_id, (emails, words) in rows:
        for email, word in product(emails, words):
            prior = counts[email] / len(rows)
            if (
                disclosure := math.log(counts[email, word] / counts[word] / prior)
                / -math.log(prior)
            ) >= 0.85:
                expected[doc_id, word] = max(
                    disclosure, expected.get((doc_id, word), 0)
                )

    actual = revealing_terms(
        documents(
            spark,
            [(doc_id, " ".join(words + emails)) for doc_id, (emails, words) in rows],
        )
    )

    actual = {
        (doc_id, term): disclosure
        for doc_id, term, disclosure in values(actual, "doc_id", "term", "disclosure")
    }
    assert len(expected) > 50 and actual == pytest.approx(expected)


def test_identifier_in_every_document_is_masked_without_redacting_other_terms(spark):
    docs_df = documents(spark, [(None, "call +1 555 010 0199 1.2.3.4@example.org")] * 3)
    assert values(sanitise(docs_df), "doc_id", "text") == [(None, "call [phone]")] * 3


def test_handles_edge_case_rows_and_empty_input(spark, no_docs):
    docs_df = with_clashing_columns(
        documents(spark, [*ODD_ROWS, *[(None, "Xylo 1.2.3.4")] * 2])
    )
    expected = [(doc_id, text or "") for doc_id, text in ODD_ROWS] + [
        (None, " [ip]")
    ] * 2

    assert values(sanitise(docs_df), "doc_id", "text") == sort_rows(expected)
    assert sanitise(no_docs).isEmpty()
