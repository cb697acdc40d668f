"""Vectorized byte-pair encoding (BPE) that produces the same token IDs as the `tokenizers` library.

Each distinct word in a batch of texts is encoded once. Pre-tokens verified to encode as a single token are
resolved by lookup, and only the rest go through BPE merging.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from farelake.llm.batches import from_byte_buffer, to_byte_buffer, sum_segments

# The built-in split pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Regex engines agree on Latin, Greek and Cyrillic. For higher code points, matches depend on their Unicode version.
BEYOND_CYRILLIC = r"[^\x{0}-\x{52F}]"
# UTF-8 lead bytes of whitespace and control characters.
WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Longer pre-tokens are too rare to benefit from vectorized merging, so the library tokenizes them individually.
MAX_ROW_WIDTH = 48


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BpeEncoder:
    """A byte-level BPE vocabulary, with or without word-end marks. Special strings in a text are one token each."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self._definition)
        self._pattern = _get_pretokenizer_pattern(spec)
        self._normalizer = Tokenizer.from_str(self._definition).normalizer
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        vocabulary = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        self._letters = _build_byte_alphabet()
        self._inner_ids = np.array(
            [vocabulary[char] for char in self._letters], np.int32
        )
        self._final_ids = np.array(
            [vocabulary[char + word_suffix] for char in self._letters], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        left, right, self._merged = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        ).T
        self._pairs = pd.Index(left << 32 | right)
        self.whole_strings, self._whole_ids = self._prove_whole_tokens(
            vocabulary, word_suffix
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        words, text_offsets = _words(texts)
        pre_tokens, word_offsets = self._pre_tokens(words.dictionary)
        token_ids, _ = self._piece_ids(pre_tokens.dictionary)
        word_token_ids = _concat_lists(token_ids.take(pre_tokens.indices), word_offsets)
        return _concat_lists(word_token_ids.take(words.indices), text_offsets)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and how many of its tokens were resolved by lookup, without merging."""
        words, text_offsets = _words(texts)
        pre_tokens, word_offsets = self._pre_tokens(words.dictionary)
        token_ids, is_whole_token = self._piece_ids(pre_tokens.dictionary)

        def sum_per_text(counts: np.ndarray) -> np.ndarray:
            counts_per_word = sum_segments(
                counts[pre_tokens.indices.to_numpy()], word_offsets
            )
            return sum_segments(counts_per_word[words.indices.to_numpy()], text_offsets)

        return sum_per_text(token_ids.value_lengths().to_numpy()), sum_per_text(
            is_whole_token
        )

    def _prove_whole_tokens(
        self, vocabulary: dict[str, int], word_suffix: str
    ) -> tuple[pa.Array, pa.ListArray]:
        """Return the strings that encode to a single token, including special tokens, and their IDs.

        Vocabulary membership is not sufficient: applying the merges in rank order must produce the token.
        """
        char_to_byte = {char: byte for byte, char in enumerate(self._letters)}
        tokens = (
            token.removesuffix(word_suffix)
            for token in vocabulary
            if token.endswith(word_suffix)
        )
        candidates = pa.array(
            [bytes(map(char_to_byte.get, token)) for token in tokens if token],
            pa.binary(),
        )
        ids = self._merge(candidates)
        is_whole_token = pc.equal(ids.value_lengths(), 1)
        special_ids = pa.array(
            [[token_id] for token_id in self._specials.values()], ids.type
        )
        return (
            pa.concat_arrays(
                [
                    pa.array(list(self._specials), pa.binary()),
                    candidates.filter(is_whole_token),
                ]
            ),
            pa.concat_arrays([special_ids, ids.filter(is_whole_token)]),
        )

    def _pre_tokens(self, words: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all words and the offsets that delimit each word."""
        normalize = self._normalizer.normalize_str if self._normalizer else str
        fast_split = regex.compile(self._pattern).findall
        library_split = Split(
            Regex(self._pattern), "removed", invert=True
        ).pre_tokenize_str
        special_patterns = [
            regex.escape(token)
            for token in sorted(self._specials, key=len, reverse=True)
        ]
        split_on_special_tokens = regex.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split

        def fallback_split(word: str) -> list[str]:
            result = []
            for part in split_on_special_tokens(word):
                result += (
                    [part]
                    if part in self._specials
                    else [piece for piece, _ in library_split(normalize(part))]
                )
            return result

        pre_tokens, offsets = [], [0]
        fallback_mask = pc.match_substring_regex(
            words, "|".join([BEYOND_CYRILLIC, *special_patterns])
        )
        for word, needs_fallback in zip(
            words.to_numpy(False), fallback_mask.to_numpy(False).tolist(), strict=True
        ):
            pre_tokens += (
                fallback_split(word) if needs_fallback else fast_split(normalize(word))
            )
            offsets.append(len(pre_tokens))
        return pa.array(pre_tokens, pa.binary()).dictionary_encode(), np.array(offsets)

    def _piece_ids(self, pre_tokens: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token IDs of each pre-token and a mask of those resolved by the whole-token lookup."""
        indices = (
            pc.index_in(pre_tokens, self.whole_strings).fill_null(-1).to_numpy().copy()
        )
        is_whole_token = indices >= 0
        merged_ids = self._merge(pre_tokens.filter(~is_whole_token))
        indices[~is_whole_token] = len(self._whole_ids) + np.arange(len(merged_ids))
        return (
            pa.concat_arrays([self._whole_ids, merged_ids]).take(indices),
            is_whole_token,
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token IDs of each pre-token.

        Pre-tokens of equal width are processed as one matrix, widest first. Each row merges its lowest-rank pair
        and is carried into the next narrower matrix, until no merge applies.
        """
        data, offsets = to_byte_buffer(pre_tokens)
        symbols = self._inner_ids[data]
        widths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        ids = np.full(len(data), -1, np.int32)
        for start, width in zip(
            offsets[:-1][widths > MAX_ROW_WIDTH],
            widths[widths > MAX_ROW_WIDTH],
            strict=True,
        ):
            tokens = self._model.tokenize(
                "".join(self._letters[byte] for byte in data[start : start + width])
            )
            ids[start : start + len(tokens)] = [token.id for token in tokens]

        starts = offsets[:0]
        rows, ranks = np.empty((0, MAX_ROW_WIDTH + 2), np.int32), np.empty(
            (0, MAX_ROW_WIDTH + 1), np.uint32
        )
        for width in range(MAX_ROW_WIDTH, 0, -1):
            columns = np.arange(width + 1)
            new_starts = offsets[:-1][widths == width]
            new_rows = np.pad(
                symbols[new_starts[:, None] + columns[:-1]],
                [(0, 0), (1, 1)],
                constant_values=-1,
            )
            starts, rows = np.concatenate([starts, new_starts]), np.concatenate(
                [rows, new_rows]
            )
            ranks = np.concatenate(
                [ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])]
            )
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(pos)), pos]
            can_merge = min_rank < len(self._merged)
            ids[starts[~can_merge, None] + columns[:-1]] = rows[~can_merge, 1:-1]

            starts, rows, ranks, pos = (
                array.compress(can_merge, axis=0)
                for array in (starts, rows, ranks, pos)
            )
            row = np.arange(len(pos))
            merged_ids = self._merged[min_rank[can_merge]]
            left_mask = columns < pos[:, None]
            rows = np.where(left_mask, rows[:, :-1], rows[:, 1:])
            ranks = np.where(left_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows[row, pos] = merged_ids
            ranks[row, pos - 1] = self._rank(rows[row, pos - 1], merged_ids)
            ranks[row, pos] = self._rank(merged_ids, rows[row, pos + 1])
        token_positions = np.flatnonzero(ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, offsets).astype(np.int32),
            ids[token_positions],
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum uint32 value for pairs with no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self._definition).model


def _get_pretokenizer_pattern(spec: dict) -> str:
    """Return the regex that matches pre-tokens. Raise ValueError for unsupported tokenizer configurations."""
    model = spec["model"]
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        options += [
            " " in token["content"],
            *(token[key] for key in ("single_word", "lstrip", "rstrip", "normalized")),
        ]
    if model["type"] == "BPE" and not any(options):
        match spec["pre_tokenizer"]:
            case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
                return BYTE_LEVEL_PATTERN
            case {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            } if " " not in "".join(regex.findall(pattern, "a a 1 1 . . ")):
                return pattern
    raise ValueError(
        "only byte-level BPE tokenizers that split at spaces are supported"
    )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode table: printable non-space bytes map to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words before each space followed by a visible character. No pre-token spans such a boundary."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_positions] = ~WHITESPACE_LEAD_BYTE_MASK[data[space_positions + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(
        data, boundaries, pa.string()
    ).dictionary_encode(), np.searchsorted(boundaries, offsets)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
