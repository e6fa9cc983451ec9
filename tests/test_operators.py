import pytest
from pyspark.sql.functions import col, desc, isnull, length, lit

from portledger.functions.text import INTEGER_PATTERN
from portledger.operators import cleaning, dedup, joins, merge, orphans, rules
from portledger.operators.classify import Fault, classify_faults, matched_codes
from portledger.operators.rules import Check, Repair
from tests.support import assert_rows_equal, jan_timestamp, frame, january


def values(spark, *texts):
    return frame(spark, "v", [(text,) for text in texts])


@pytest.mark.parametrize(
    ("operator", "arguments", "expected"),
    [
        (cleaning.blank_to_null, [["v"]], ["a-Sh", "0", "?", None, " ", None]),
        (cleaning.sentinel_to_null, [["v"], ["0"]], ["a-Sh", None, "?", "", " ", None]),
        (
            cleaning.canonicalize,
            [["v"], ["A-SH", "?"], "B"],
            ["B", "0", "B", "", " ", None],
        ),
        (
            cleaning.null_invalid,
            [["v"], INTEGER_PATTERN],
            [None, "0", None, None, None, None],
        ),
        (cleaning.remove_text, [["v"], "-"], ["aSh", "0", "?", "", " ", None]),
        (cleaning.fill_defaults, [{"v": "none"}], ["a-Sh", "0", "?", "", " ", "none"]),
        (cleaning.keep_allowed, ["v", ["A-sh"]], ["a-Sh", None]),
        (cleaning.drop_like, ["v", "%-SH%"], ["0", "?", "", " ", None]),
        (cleaning.drop_placeholders, [["v"], ["", "?"]], ["a-Sh", "0", " ", None]),
    ],
)
def test_cleaning_ignores_case_and_preserves_whitespace_and_null_rows(
    spark, operator, arguments, expected
):
    cleaned_df = operator(values(spark, "a-Sh", "0", "?", "", " ", None), *arguments)
    assert [row.v for row in cleaned_df.collect()] == expected


def test_select_and_rename_can_swap_column_names(spark):
    projected_df = cleaning.select_and_rename(
        frame(spark, "a, b, c", [("1", "2", "3")]), {"b": "a", "a": "b"}
    )
    assert projected_df.first().asDict() == {"a": "2", "b": "1"}


def test_update_where_evaluates_against_original_values(spark):
    df = frame(spark, "a, b", [("x", "y"), ("z", "y"), (None, "y")])
    swapped_df = cleaning.update_where(
        df, col("a") == "x", {"a": col("b"), "b": col("a")}
    )
    assert_rows_equal(swapped_df, [("y", "x"), ("z", "y"), (None, "y")])


def test_retention_keeps_rows_at_cutoff_and_null_timestamps(spark):
    df = frame(
        spark,
        "t timestamp_ntz",
        [(jan_timestamp(23, 23, 59, 59),), (jan_timestamp(24),), (None,)],
    )
    assert_rows_equal(
        cleaning.apply_retention(df, "t", 7, lit(january(31))),
        [(jan_timestamp(24),), (None,)],
    )


def test_rules_apply_in_order_and_skip_rejected_rows(spark):
    steps = [
        Check(isnull("v"), "sent as null"),
        Repair(cleaning.blank_to_null, ["v"]),
        Check(isnull("v"), "missing"),
        Check(col("v").startswith("x"), "starts with x", reason="x"),
        Check(length("v") > 1, "long", reason="long"),
        Check(col("v") == "q", reason="silent"),
        Check(col("v") == "q", "never"),
    ]
    df = values(spark, None, "", "xx", "yy", "q", "a")
    valid_df, counts_df = rules.reject_and_count(df, steps)
    violations = [
        ("sent as null", 1),
        ("missing", 2),
        ("starts with x", 1),
        ("long", 1),
    ]

    assert_rows_equal(valid_df, [(None,), (None,), ("a",)])
    assert_rows_equal(counts_df, [(*entry, 6) for entry in [*violations, ("never", 0)]])
    assert_rows_equal(
        rules.build_audit_log_entries(counts_df, "feed"),
        [("feed", *entry) for entry in violations],
    )
    assert_rows_equal(
        rules.apply_rules(df, steps).dropna(),
        [("xx", "x"), ("yy", "long"), ("q", "silent")],
    )


def test_last_matching_fault_takes_precedence(spark):
    faults = [
        Fault("1", "has a", col("v").contains("a")),
        Fault("2", "has b", col("v").contains("b")),
    ]
    assert_rows_equal(
        classify_faults(values(spark, "a", "ab", None), faults, "F-").withColumn(
            "all", matched_codes(faults)
        ),
        [
            ("a", "1", "F-1", "has a", "1"),
            ("ab", "1", "F-2", "has b", "1,2"),
            (None, "0", "", "", ""),
        ],
    )


@pytest.fixture
def children(spark):
    return frame(
        spark,
        "k, n",
        [
            ("a", "2"),
            ("A", "10"),
            ("a", "2"),
            ("b", None),
            (None, "3"),
            (None, "4"),
            ("", ""),
        ],
    )


def test_deduplication_and_aggregation_by_key(children):
    assert_rows_equal(
        dedup.one_per_key(children, ["k"], ["n"]),
        [("A", "10"), ("b", None), (None, "3"), ("", "")],
    )
    assert_rows_equal(dedup.find_duplicate_keys(children, ["k"]), [("a", 3), (None, 2)])
    assert_rows_equal(
        joins.drop_ambiguous_keys(children, ["k"]),
        [("b", None), (None, "3"), (None, "4"), ("", "")],
    )
    expected = [("a", 3, "10,2"), ("b", 1, None), (None, 2, "3,4"), ("", 1, "")]
    assert_rows_equal(dedup.concat_distinct(children, ["k"], ["n"]), expected)


def test_joins_ignore_case_and_never_match_null(spark, children):
    df = values(spark, "A", "á", None)
    join_keys = {"v": "k"}
    matched = [("A", "2"), ("A", "10"), ("A", "2")]
    unmatched = [("á", None), (None, None)]
    assert_rows_equal(joins.join_required(df, children, join_keys), matched)
    assert_rows_equal(
        joins.join_dimension(df, children, join_keys), matched + unmatched
    )
    assert_rows_equal(
        joins.join_aggregated(df, children, join_keys, ["n"]),
        [("A", "10,2"), *unmatched],
    )
    assert_rows_equal(
        joins.join_first_match(df, children, join_keys, ["n"]),
        [("A", "10"), *unmatched],
    )
    assert_rows_equal(joins.keep_referenced(df, children, join_keys), [("A",)])
    assert_rows_equal(joins.drop_referenced(df, children, join_keys), [("á",), (None,)])
    assert_rows_equal(
        joins.mark_referenced(df, children, join_keys, "found"),
        [("A", True), ("á", False), (None, False)],
    )


@pytest.mark.parametrize(
    ("parents", "flags", "totals"),
    [
        (["a", "A"], [False, True, True, None], (4, 1, 2, 1, 1)),
        (["a", None], [False, None, None, None], (4, 1, 2, 1, 0)),
        ([], [True, True, True, True], (4, 1, 3, 2, 2)),
    ],
)
def test_orphan_detection_follows_not_in_null_semantics(spark, parents, flags, totals):
    keys = ["A", "b", "B", None]
    join_args = (values(spark, *keys), values(spark, *parents), "v", "v")
    assert_rows_equal(orphans.flag_orphans(*join_args, "orphan"), zip(keys, flags))
    assert_rows_equal(
        orphans.find_orphans(*join_args),
        [(key,) for key, flag in zip(keys, flags) if flag],
    )
    assert_rows_equal(orphans.count_orphan_keys(*join_args), [totals])


@pytest.fixture
def master_and_batch(spark):
    master_df = frame(
        spark, "k, v", [("Aa", "old"), ("b", "same"), ("c", "kept"), (None, "nameless")]
    )
    batch_rows = [
        ("aA", "first"),
        ("AA", None),
        ("b", "same"),
        ("Dd", "x"),
        ("dd", "y"),
        (None, "nameless"),
    ]
    return master_df, frame(
        spark, "k, v, seq int", [(*row, seq) for seq, row in enumerate(batch_rows)]
    )


@pytest.mark.parametrize(
    ("keep", "like", "keys"),
    [(False, [], "AA dd"), (True, [], "Aa dd"), (True, ["seq"], "Aa Dd")],
)
def test_upsert_overwrites_with_nulls_and_inserts_all_null_key_rows(
    master_and_batch, keep, like, keys
):
    merged_df = merge.upsert(
        *master_and_batch, "k", [desc("seq")], keep_key_spelling=keep, spell_like=like
    )
    unchanged = [("b", "same"), ("c", "kept"), (None, "nameless"), (None, "nameless")]
    assert_rows_equal(merged_df, [*zip(keys.split(), [None, "y"]), *unchanged])


def test_upsert_is_idempotent_for_non_null_keys(master_and_batch):
    master_df = master_and_batch[0]
    batch_df = master_and_batch[1].dropna(subset=["k"])
    merged_df = merge.upsert(master_df, batch_df, "k", ["seq"])
    assert_rows_equal(
        merge.upsert(merged_df, batch_df.repartition(5), "k", ["seq"]), merged_df
    )


def test_upsert_change_tracking(master_and_batch):
    changed_df = merge.upsert(*master_and_batch, "k", ["seq"], watch=["v"]).filter(
        "previous IS NOT NULL"
    )
    assert_rows_equal(
        changed_df.select("k", "previous.v"), [("aA", "old"), ("Dd", None)]
    )
    assert_rows_equal(
        merge.compute_change_set(*master_and_batch, "k", ["seq"]),
        [
            ("Aa", "updated", "v"),
            ("b", "unchanged", ""),
            ("c", "not_sent", ""),
            ("Dd", "inserted", ""),
        ],
    )
