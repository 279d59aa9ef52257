from feedwharf.plans.extract_checks import (
    ForeignKey,
    find_duplicate_keys,
    find_orphan_keys,
    infer_types,
)
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows


def test_type_inference_tolerates_a_few_invalid_values(spark):
    rows = 18 * [("1", "1", "Y", " ")] + [("1", "?", "-1", ""), ("?", "?", None, None)]
    df = create_df(
        spark, rows, "mostly string, too_few string, flag string, blank string"
    )
    assert_same_rows(
        infer_types(df),
        [
            ("mostly", 20, 19, 19, 19, 0, "bigint"),
            ("too_few", 20, 18, 18, 18, 0, "string"),
            ("flag", 19, 1, 1, 19, 0, "boolean"),
            ("blank", 0, 0, 0, 0, 0, "string"),
        ],
    )


def test_type_inference_defaults_to_string_for_empty_table(spark):
    assert_same_rows(
        infer_types(create_df(spark, [], "a string")), [("a", 0, 0, 0, 0, 0, "string")]
    )


def test_classifies_duplicate_keys_as_repeats_versions_or_conflicts(spark):
    duplicate_rows = [("1", None, None), (" 1", None, None)]
    versioned_rows = [("2", "a", "01"), ("2", "a", None)]
    conflicting_rows = [("3", "a", "01"), ("3", "b", "01")]
    unique_or_null_key_rows = [("4", "a", "01"), (None, "a", "01"), (None, "a", "01")]
    rows = [
        (*row, "20240701T.csv")
        for row in duplicate_rows
        + versioned_rows
        + conflicting_rows
        + unique_or_null_key_rows
    ]
    df = create_df(spark, rows, "k string, v string, ts string, input_file_name string")
    assert_same_rows(
        find_duplicate_keys(df).select("k", "kind"),
        [(1, "repeat"), (2, "versions"), (3, "conflict")],
    )


def test_orphan_check_compares_keys_numerically_and_ignores_nulls(spark):
    child_df = create_df(
        spark, [("01",), ("2",), (" 2",), ("x",), (None,)], "parent string"
    )
    parent_df = create_df(spark, [("1",), ("1",), ("3",), (None,)], "key string")
    assert_same_rows(
        find_orphan_keys({"parent": ForeignKey(child_df, "parent", parent_df, "key")}),
        [("parent", 2, 2)],
    )
