import random
from collections import Counter

from daybreak.llm import exact_dedup
from daybreak.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.sessions import LARGE_DATA_SETTINGS, configured


def test_multi_pass_grouping_matches_reference(spark):
    rng = random.Random(1)
    suffixes = ["".join(rng.choices("aAéÉ\0", k=rng.randint(0, 4))) for _ in range(600)]
    texts = [
        rng.choice(["", "é" * 16, "X" * 33, "x" * 1056]) + suffix for suffix in suffixes
    ]
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(text.encode().lower(), []).append(doc_id)
    results = find_exact_duplicates(
        make_documents_df(spark, enumerate(texts)), first_digit_bytes=1
    ).collect()
    assert {
        row.doc_id: (row.text, row.keep_id, row.group_size, row.kept) for row in results
    } == {
        doc_id: (texts[doc_id], ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    }


def test_long_texts_are_compared_in_full(spark):
    prefix = "word " * 200_000
    docs_df = make_documents_df(
        spark, enumerate([prefix + "a", prefix + "b", prefix.upper() + "A"])
    )
    rows_by_id = collect_by_id(find_exact_duplicates(docs_df, keep_text=False))
    assert [rows_by_id[doc_id].keep_id for doc_id in range(3)] == [2, 1, 2]


def test_keeps_one_row_per_group_with_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (5, "same"),
        (5, "same"),
        (None, "SAME"),
        (None, "x"),
        (None, "x"),
        (5, "other"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "kept")
    results = find_exact_duplicates(docs_df).collect()
    assert Counter(
        (row.doc_id, row.keep_id, row.group_size, row.kept) for row in results
    ) == Counter(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (5, 5, 3, True),
            (5, 5, 3, False),
            (None, 5, 3, False),
            (None, None, 2, True),
            (None, None, 2, False),
            (5, 5, 1, True),
        ]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.text, row.kept) for row in deduped_df.collect()) == [
        (text, "kept") for text in ("", "other", "same", "x")
    ]
    assert preserves_clashing_columns(results)


def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    text_expr = "IF(id % 3 = 0, 'crowd', string(id)) AS text"
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "struct(id) AS others", "id", text_expr, "0L AS node", "0L AS tie_break"
    )
    with configured(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "40"}
    ):
        columns = (
            exact_dedup._split_groups(skewed_df, 0, 256)
            .selectExpr("*", "spark_partition_id() AS task")
            .toArrow()
            .to_pydict()
        )
    rows_per_partition = Counter(
        partition
        for partition, size in zip(columns["task"], columns["group_size"])
        if size == 30_000
    )
    assert (
        rows_per_partition.total() == 30_000
        and max(rows_per_partition.values()) < 8_000
    )
