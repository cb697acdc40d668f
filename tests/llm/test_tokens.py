"""Test the BPE encoder and token counts against the `tokenizers` library."""

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from farelake.llm import queries
from farelake.llm.batches import split_text_batches
from farelake.llm.byte_pairs import BpeEncoder, get_tokenizer_path
from farelake.llm.token_counts import count_tokens
from tests.compare import physical_plan
from tests.llm.corpus import ODD_ROWS, sort_rows
from tests.rows import values

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *"aB1.'  \n\t\r\x0b\x1c\x00\x85\u00a0\u2003\u3000\u0301éΣİß終😀",
    *[
        "'s",
        "'LL",
        "the",
        " of",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "ab" * 30,
    ],
]


@cache
def both(name):
    return BpeEncoder(get_tokenizer_path(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def reference_token_ids(name, texts):
    return [
        enc.ids
        for enc in both(name)[1].encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_matches_reference_tokenizer(name, texts):
    encoder = both(name)[0]
    expected = reference_token_ids(name, texts)
    column = pa.array(["skipped", *texts])[1:]
    assert encoder.encode(column).to_pylist() == expected
    assert encoder.count(column)[0].tolist() == [len(ids) for ids in expected]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
            "".join
        )
    )
)
def test_encoder_matches_reference_on_mixed_whitespace_scripts_and_special_tokens(
    name, texts
):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encoder_matches_reference_on_all_fast_path_characters(name):
    assert_matches_reference_tokenizer(
        name,
        [f"a{char}1{char}{char}.{char}  {char} a" for char in map(chr, range(0x540))],
    )


def test_vocabulary_entry_unreachable_by_merges_is_not_counted_as_one_token(tmp_path):
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    tokenizer = Tokenizer(
        models.BPE(
            {t: n for n, t in enumerate(tokens)}, [("b", "c"), ("a", "b"), ("ab", "c")]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "small.json"))

    token_counts, whole_token_counts = BpeEncoder(str(tmp_path / "small.json")).count(
        pa.array(["abc", "ab"])
    )

    assert (token_counts.tolist(), whole_token_counts.tolist()) == ([2, 1], [0, 1])


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps({"model": {"type": "Unigram"}, "added_tokens": []})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        BpeEncoder(str(tmp_path / "other.json"))


def test_batch_splitting_keeps_texts_intact_and_in_order():
    texts = ["", "a" * 50, "", "bb", "c" * 9, "d" * 9, ""]
    batches = [
        batch["text"].to_pylist()
        for batch in split_text_batches([pa.record_batch({"text": texts})], limit=10)
    ]
    assert len(batches) > 2 and sum(batches, []) == texts


def test_sample_token_counts_match_reference_without_shuffle(
    spark, sample_dir, sample_texts
):
    counts_df = queries.token_counts(spark, sample_dir)

    expected = zip(
        sample_texts.items(),
        reference_token_ids("word_bpe_49k.json", sample_texts.values()),
        strict=True,
    )
    assert values(counts_df.drop("n_whole_tokens")) == sorted(
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for (doc_id, text), ids in expected
    )
    assert "Exchange" not in physical_plan(counts_df)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    path = get_tokenizer_path("word_bpe_49k.json")
    expected = zip(
        ODD_ROWS,
        reference_token_ids("word_bpe_49k.json", [text for _, text in ODD_ROWS]),
        strict=True,
    )

    assert values(count_tokens(odd_docs, path), "doc_id", "n_tokens") == sort_rows(
        (doc_id, len(ids)) for (doc_id, _), ids in expected
    )
    assert count_tokens(no_docs, path).isEmpty()
