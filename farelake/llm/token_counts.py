"""Exact BPE token counts with a fast path for whole-token matches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farelake.llm.batches import Batches, split_text_batches
from farelake.llm.byte_pairs import BpeEncoder
from farelake.llm.documents import select_texts


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 size `n_bytes` and `n_tokens`, in one pass with no shuffle.

    Every vocabulary string is encoded on its own up front to determine which ones produce a single token.
    Pre-tokens that match one of these count as 1 (`n_whole_tokens`), and only the rest go through BPE merges.

    No BOS or EOS token is added, and nothing is truncated. Null and empty texts have 0 tokens. There is one
    output row per input row, including duplicates and rows with a null `doc_id`.
    """
    encoder = BpeEncoder(tokenizer_path)

    def count_batch_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            byte_counts = pc.binary_length(batch["text"]).cast(pa.int64())
            token_counts, whole_token_counts = encoder.count(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": byte_counts,
                    "n_tokens": token_counts,
                    "n_whole_tokens": whole_token_counts,
                }
            )

    return select_texts(docs).mapInArrow(
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long, n_whole_tokens long",
    )
