"""Test overlap detection on a synthetic benchmark against a brute-force comparison of all alignments."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from farelake.llm import queries
from farelake.llm.decontamination import (
    SeedConfig,
    drop_contaminated,
    flag_contaminated,
    find_overlaps,
)
from tests.compare import physical_plan
from tests.llm.corpus import ODD_ROWS, documents, sort_rows, prose
from tests.rows import values


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_flags_any_three_word_substitutions_but_not_four(spark):
    item = [f"word{i}" for i in range(13)]
    changes = [*combinations(range(13), 3), *combinations(range(13), 4)]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in changes
    ]

    flags_df = flag_contaminated(
        documents(spark, enumerate(texts)), benchmark(spark, [(7, " ".join(item))])
    )

    assert values(flags_df) == [
        (i, *((True, [7]) if len(c) == 3 else (False, [])))
        for i, c in enumerate(changes)
    ]


def test_flags_match_brute_force_with_many_spurious_seed_hits(spark):
    rng = random.Random(2)
    items, texts = (
        [rng.choices("abc", k=rng.randint(5, 30)) for _ in range(count)]
        for count in (6, 150)
    )

    def has_overlap(text, item):
        for shift in range(-len(item), len(text)):
            matches = [
                0 <= shift + i < len(text) and text[shift + i] == word
                for i, word in enumerate(item)
            ]
            if len(item) >= 8 and any(
                sum(matches[i : i + 13]) >= min(10, len(item)) for i in range(len(item))
            ):
                return True
        return False

    doc_rows, item_rows = (
        enumerate(map(" ".join, word_lists)) for word_lists in (texts, items)
    )
    flags = values(
        flag_contaminated(documents(spark, doc_rows), benchmark(spark, item_rows)),
        "doc_id",
        "contaminated",
    )

    assert flags == [
        (doc_id, any(has_overlap(text, item) for item in items))
        for doc_id, text in enumerate(texts)
    ]
    assert 20 < sum(flag for _, flag in flags) < 130


def test_flags_sample_documents_quoting_benchmark_without_python_udfs(
    spark, sample_dir, sample_texts
):
    def normalise(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalise(text)
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    texts = {doc_id: normalise(text) for doc_id, text in sample_texts.items()}
    flags_df = queries.benchmark_overlaps(spark, sample_dir)

    flagged_ids = {
        doc_id for doc_id, contaminated, _ in values(flags_df) if contaminated
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(flags_df)
    )


def test_edge_case_rows_are_flagged_by_text_not_doc_id(spark, odd_docs):
    noisy_text = prose(6).upper().replace(" ", "!! ")
    items_df = benchmark(
        spark,
        [
            (1, noisy_text),
            (1, noisy_text),
            (None, prose(7)),
            (2, None),
            (3, ""),
            (4, "One"),
        ],
    )
    contaminated = {(5, prose(6)): [1], (None, prose(7)): []}

    assert values(flag_contaminated(odd_docs, items_df)) == sort_rows(
        (row[0], row in contaminated, contaminated.get(row, [])) for row in ODD_ROWS
    )
    clean_df = drop_contaminated(odd_docs, items_df)
    assert clean_df.columns == odd_docs.columns
    assert values(clean_df, "doc_id", "text") == sort_rows(
        row for row in ODD_ROWS if row not in contaminated
    )


def test_lists_all_items_with_shared_text_or_passage(spark):
    passage = prose(2).split()
    passage_items = [
        (item_id, " ".join([prose(item_id), *passage, prose(item_id + 10)]))
        for item_id in (4, 5)
    ]
    items_df = benchmark(
        spark,
        [*((item_id, prose(1)) for item_id in (1, 2, 2, 3, None)), *passage_items],
    )
    docs_df = documents(spark, [(1, prose(1)), (2, " ".join(passage[30:50]))])

    assert values(flag_contaminated(docs_df, items_df)) == [
        (1, True, [1, 2, 3]),
        (2, True, [4, 5]),
    ]
    assert set(
        values(find_overlaps(docs_df, items_df).where("doc_id = 1"), "item_id")
    ) == {(1,), (2,), (3,), (None,)}


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    # The questions and the modified quotation are synthetic test data.
    items = [
        "小明每天早上坐公共汽车去学校需要多少分钟",
        "バスターミナルまでなんぷんかかりますか",
        "รถโดยสารออกจากสถานีเวลากี่โมง",
    ]
    texts = [
        f"请问{items[0]}呢",
        f"あの{items[1]}ね",
        f"ถามว่า{items[2]}ครับ",
        items[0].replace("汽", "电"),
        "我去学校",
    ]

    flags_df = flag_contaminated(
        documents(spark, enumerate(texts)),
        benchmark(spark, enumerate([*items, "学校"])),
    )

    assert values(flags_df) == [
        (0, True, [0]),
        (1, True, [1]),
        (2, True, [2]),
        (3, True, [0]),
        (4, False, []),
    ]


def test_drops_contaminated_documents_with_broadcast_disabled(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("farelake.llm.documents.BROADCAST_BYTES", 0)

    clean_df = drop_contaminated(
        documents(session, [(1, prose(1)), (2, prose(2))]),
        benchmark(session, [(1, prose(1))]),
    )

    assert values(clean_df, "doc_id") == [(2,)] and "Broadcast" not in physical_plan(
        clean_df
    )


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask hits"):
        SeedConfig(masks=("11111",))


def test_handles_empty_benchmark_and_empty_input(spark, no_docs):
    assert values(
        flag_contaminated(documents(spark, [(1, prose(1))]), benchmark(spark, []))
    ) == [(1, False, [])]
    assert drop_contaminated(no_docs, benchmark(spark, [(1, prose(1))])).isEmpty()
