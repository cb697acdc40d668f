"""Redact personally identifiable information (PII) and the terms that would allow re-identification.

The protected entities are the email addresses, IP addresses, card numbers and phone numbers in the corpus.
An entity c has information content IC(c) = -log p(c), and its pointwise mutual information with a term t is
PMI(c; t) = log(p(c | t) / p(c)) (Sanchez and Batet, 2016). PMI / IC is the term's disclosure risk: 1 if it occurs
only in that entity's documents, and 0 if the two are independent. All probabilities, joint and marginal, are
relative document frequencies over the whole corpus.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from farelake.llm.batches import (
    Batches,
    from_byte_buffer,
    to_byte_buffer,
    find_run_bounds,
    split_text_batches,
)
from farelake.llm.documents import (
    IDENTITY_COLUMNS,
    select_texts_with_identity,
    select_texts,
    with_note,
    worked_out,
)
from farelake.operators.joins import lookup_join
from farelake.scratch import materialize

# A match counts only if its capture group matched. The first two patterns also consume runs that are not
# identifiers, which avoids rescanning them and keeps the search linear.
IDENTIFIER_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
}
IDENTIFIER_PREFILTER_PATTERN = r"@|[0-9][ ().-]*[0-9]"

# A term is a run of ASCII letters, digits and non-ASCII characters outside any identifier, with A-Z lowercased.
TERM_PATTERN = re.compile("[A-Za-z0-9\x80-\U0010ffff]+")
TERM_BYTE_TABLE = np.frombuffer(
    bytes(
        byte if TERM_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
    ).lower(),
    np.uint8,
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class DisclosurePolicy:
    """Inclusive disclosure risk thresholds for generalising and removing a term."""

    generalise_at: float = 0.85
    remove_at: float = 0.95


def find_identifiers(text: str) -> list[Span]:
    """Return the PII spans in a text, sorted by start, then in `IDENTIFIER_PATTERNS` order. Kinds may overlap."""
    matches = (
        (kind, match)
        for kind, pattern in IDENTIFIER_PATTERNS.items()
        for match in pattern.finditer(text)
        if match[1]
    )
    spans = [
        Span(kind, *match.span())
        for kind, match in matches
        if _is_valid_identifier(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each `term` whose `disclosure` of an entity in its text reaches `generalise_at`, per `doc_id` and `digest`.

    Duplicate rows count as separate documents. An entity present in every document has no disclosure risk.
    """
    schema = "doc_id long, digest long, entities array<binary>, terms array<string>"
    pii_docs = materialize(
        select_texts_with_identity(docs).mapInArrow(_extract_entities_and_terms, schema)
    )
    term_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(_count_terms, "term string, documents long")
    )
    term_counts = term_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))
    information_content = F.log(docs.count() / F.col("with_entity"))

    def compute_disclosure(joint_count: Column) -> Column:
        return 1 + F.try_divide(
            F.log(joint_count / F.col("with_term")), information_content
        )

    terms = lookup_join(
        pii_docs.select(*IDENTITY_COLUMNS, F.explode("terms").alias("term")).hint(
            "merge"
        ),
        term_counts,
        "term",
    )
    pairs = lookup_join(terms, _collect_entities_per_text(pii_docs), *IDENTITY_COLUMNS)
    pairs = pairs.select(*IDENTITY_COLUMNS, "term", "with_term", F.inline("entities"))
    # The joint count cannot exceed either marginal count, so prune pairs whose upper bound is below the threshold.
    pairs = materialize(
        pairs.filter(
            compute_disclosure(F.least("with_entity", "with_term"))
            >= policy.generalise_at
        )
    )
    scored = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.count("*").alias("with_both")
    )
    scored = scored.select(
        "entity", "term", compute_disclosure(F.col("with_both")).alias("disclosure")
    )
    high_risk_pairs = lookup_join(
        pairs,
        scored.filter(F.col("disclosure") >= policy.generalise_at),
        "entity",
        "term",
        how="inner",
    )
    return high_risk_pairs.groupBy(*IDENTITY_COLUMNS, "term").agg(
        F.max("disclosure").alias("disclosure")
    )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each row's `doc_id`, sanitised `text` and the redacted `spans` of the original text, sorted by start.

    Spans from `find_identifiers` are replaced by their kind in brackets. Every occurrence of a document's
    `revealing_terms` is generalised to [number], [name] or [word], or removed if it reaches `remove_at`; the span's
    kind records the action. Documents without identifiers are unchanged. Null text is treated as empty. Each input
    row yields one row, including duplicates and rows with a null or non-unique id. Thresholds are inclusive.
    """

    def redact_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = batch["text"].to_pylist()
            spans = [[]] * len(batch)
            for row_idx in pc.indices_nonzero(
                pc.match_substring_regex(batch["text"], IDENTIFIER_PREFILTER_PATTERN)
            ).to_pylist():
                spans[row_idx] = _build_redaction_spans(
                    texts[row_idx],
                    json.loads(batch["actions"][row_idx].as_py() or "{}"),
                )
                texts[row_idx] = _mask_spans(texts[row_idx], spans[row_idx])
            text_column = pa.array(texts, batch["text"].type)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": text_column,
                    "spans": pa.array(spans, SPANS_TYPE),
                }
            )

    action = F.when(F.col("disclosure") >= policy.remove_at, "removed").otherwise(
        "generalised"
    )
    actions_json = F.to_json(
        F.map_from_entries(F.collect_list(F.struct("term", action)))
    ).alias("note")
    docs_with_actions = with_note(
        select_texts(docs),
        worked_out(revealing_terms, docs, policy)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(actions_json),
    )
    schema = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"
    return docs_with_actions.toDF("doc_id", "text", "actions").mapInArrow(
        redact_batches, schema
    )


def _is_valid_identifier(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
            for octet in value.split(".")
        )
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _find_terms_outside_spans(lower_text: str, spans: list[Span]) -> Iterator[re.Match]:
    position = 0
    for span in spans:
        yield from TERM_PATTERN.finditer(lower_text, position, span.start)
        position = max(position, span.end)
    yield from TERM_PATTERN.finditer(lower_text, position)


def _find_identifiers_by_row(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, lowercased text and identifier spans for each text that contains an identifier."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, IDENTIFIER_PREFILTER_PATTERN)
    ).to_pylist():
        if spans := find_identifiers(text := texts[row_idx].as_py()):
            yield row_idx, text.translate(ASCII_LOWER), spans


def _entity(lower_text: str, span: Span) -> bytes:
    """Hash the normalised entity so that raw identifiers are never written to intermediate files."""
    kind = span.kind
    value = lower_text[span.start : span.end]
    return xxh3_128_digest(
        f"{kind} {re.sub('[^0-9]', '', value) if kind in ('card', 'phone') else value}".encode()
    )


def _distinct_terms(lower_text: str, spans: list[Span]) -> list[str]:
    return list(
        dict.fromkeys(term[0] for term in _find_terms_outside_spans(lower_text, spans))
    )


def _extract_entities_and_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the distinct `entities` and `terms` for each row that contains an identifier."""
    for batch in split_text_batches(batches, 1 << 20):
        if extracted := [
            (
                row_idx,
                sorted({_entity(lower_text, span) for span in spans}),
                _distinct_terms(lower_text, spans),
            )
            for row_idx, lower_text, spans in _find_identifiers_by_row(batch["text"])
        ]:
            row_indices, entities, terms = zip(*extracted, strict=True)
            pii_batch = (
                batch.select(IDENTITY_COLUMNS)
                .take(pa.array(row_indices))
                .append_column("entities", pa.array(entities))
            )
            yield pii_batch.append_column(
                "terms", pa.array(terms, pa.list_(pa.string()))
            )


def _collect_entities_per_text(pii_docs: DataFrame) -> DataFrame:
    """Collect `entities` per document identity: each `entity` with its document frequency, `with_entity`.

    Entities that occur in exactly the same texts have the same disclosure risk for every term, so only the smallest
    hash is kept. A long list of addresses is therefore joined to its terms once rather than once per address.
    """
    mentions = pii_docs.select(*IDENTITY_COLUMNS, F.explode("entities").alias("entity"))
    text_set_fingerprint = F.sum(F.col("digest").cast("decimal(20, 0)")).alias("texts")
    entity_counts = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"), text_set_fingerprint
    )
    return (
        lookup_join(mentions.hint("merge"), entity_counts, "entity")
        .groupBy(*IDENTITY_COLUMNS, "with_entity", "texts")
        .agg(F.min("entity").alias("entity"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.collect_list(F.struct("entity", "with_entity")).alias("entities"))
    )


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each term, per batch."""
    for batch in split_text_batches(batches):
        is_pii_free = np.ones(len(batch), bool)
        stripped_texts = []
        for row_idx, lower_text, spans in _find_identifiers_by_row(batch["text"]):
            is_pii_free[row_idx] = False
            stripped_texts.append(" ".join(_distinct_terms(lower_text, spans)))
        data, bounds = to_byte_buffer(
            pa.concat_arrays(
                [
                    batch["text"].filter(is_pii_free),
                    pa.array(stripped_texts, batch["text"].type),
                ]
            )
        )
        tokens = pc.ascii_split_whitespace(
            from_byte_buffer(TERM_BYTE_TABLE[data], bounds, pa.string())
        )
        terms = tokens.values.dictionary_encode()
        doc_term_pairs = np.sort(
            tokens.value_parent_indices().to_numpy() << 32 | terms.indices.to_numpy()
        )
        doc_frequencies = np.bincount(
            doc_term_pairs[find_run_bounds(doc_term_pairs)[:-1]] & 0xFFFFFFFF
        )
        yield pa.record_batch({"term": terms.dictionary, "documents": doc_frequencies})


def _build_redaction_spans(text: str, actions: dict[str, str]) -> list[Span]:
    identifier_spans = find_identifiers(text)
    terms = (
        _find_terms_outside_spans(text.translate(ASCII_LOWER), identifier_spans)
        if actions
        else ()
    )
    term_spans = [
        Span(actions[term[0]], *term.span()) for term in terms if term[0] in actions
    ]
    return sorted(identifier_spans + term_spans, key=lambda span: span.start)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in spans:
        if kind == "generalised":
            kind = (
                "number"
                if text[start].isdigit()
                else "name" if text[start].isupper() else "word"
            )
        if start >= position:
            parts += [text[position:start], "" if kind == "removed" else f"[{kind}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
