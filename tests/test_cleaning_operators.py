"""The cleaning, sibling and duplicate operators on tables that they know nothing about."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tallyhouse.functions.matching import collated, folded
from tallyhouse.operators import cleaning, constraints, duplicates, siblings
from tallyhouse.operators.changes import apply_differences, table_differences
from tests.compare import rows

SIBLINGS = [
    (1, "a", None),
    (2, "A", "second"),
    (3, "a", "third"),
    (4, "a", None),
    (5, "b", None),
    (6, None, "keyless"),
    (7, None, None),
]


def test_blanks_in_oddly_named_columns(table):
    schema = "`a.b` string, `c d` int, `e``f` double, kept string, flag boolean"
    df = table(schema, [("", 0, -0.0, "", False), (" ", 1, 0.5, "0", True)])
    blanked = cleaning.blank_to_null(df, exclude=["kept"], zero_as_null=True)
    assert blanked.dtypes == df.dtypes
    assert rows(blanked) == [(None, None, None, "", False), (" ", 1, 0.5, "0", True)]
    assert rows(cleaning.blank_to_null(blanked, ["kept"], zero_as_null=True)) == rows(
        blanked
    )
    assert rows(cleaning.blank_to_null(df))[0] == (None, 0, 0.0, None, False)


def test_strict_coercion_accepts_blanks_and_fails_on_other_text(table):
    schema = StructType.fromDDL("n int")
    sound = table("n string", [("",), (None,), ("4",)])
    assert rows(cleaning.coerce_types(sound, schema, strict=True)) == [
        (None,),
        (None,),
        (4,),
    ]
    with pytest.raises(SparkRuntimeException, match="120,000"):
        cleaning.coerce_types(
            table("n string", [("120,000",)]), schema, strict=True
        ).collect()


def test_update_reads_the_old_row_and_skips_null_conditions(table):
    df = table("a int, b int", [(1, 2), (4, 3), (None, 5)])
    swap = {"a": col("b"), "b": col("a")}
    assert rows(cleaning.update_columns(df, swap, expr("a < b"))) == [
        (None, 5),
        (2, 1),
        (4, 3),
    ]


def test_split_can_trim(table):
    df = table("t string", [("a , b, c ",)])
    assert rows(cleaning.split_first_last(df, "t", ",", "x", "y").drop("t")) == [
        ("a ", " c ")
    ]
    assert rows(cleaning.split_first_last(df, "t", ",", "x", "y", True).drop("t")) == [
        ("a", "c")
    ]


def test_a_rejected_row_does_not_claim_its_key(table):
    df = table(
        "seq int, id int, code string, note string",
        [(1, 1, None, ""), (2, 1, "x", "long"), (3, 1, "x", None), (4, 1, "y", "")]
        + [(5, None, "", "")],
    )
    kept = constraints.enforce_constraints(df, ["id"], ["seq"], ["code"], {"note": 3})
    assert rows(kept) == [(3, 1, "x", None)]


@pytest.mark.parametrize(
    "match", [folded, collated("de_CI_AI")], ids=["folded", "collated"]
)
def test_fill_takes_the_lowest_donor_and_never_matches_null_keys(table, match):
    df = table("id int, `the.key` string, `the value` string", SIBLINGS)
    names = ("the.key", "id", "the value")
    filled = siblings.fill_from_siblings(df, *names, match, donor_col="donor")
    expected = [
        (*row[:2], "second", 2) if row[0] in (1, 4) else (*row, None)
        for row in SIBLINGS
    ]
    assert rows(filled) == expected
    assert rows(siblings.fill_from_siblings(filled, *names, match)) == expected


def test_a_row_is_not_its_own_sibling(table):
    df = table("id int, key string, value string", SIBLINGS)
    assert rows(siblings.sibling_candidates(df, "key", "id", "value")) == [
        (1, "a", 3, "third", 1),
        (1, "a", 4, None, 1),
        (4, "a", 1, None, 1),
        (4, "a", 3, "third", 1),
    ]
    assert rows(siblings.sibling_pairs(df, "key", "id", "value")) == [
        ("a", None, None),
        ("a", None, "third"),
        ("a", "third", None),
    ]


def test_pairs_as_if_filled_equal_the_pairs_after_the_fill(table):
    families = {
        "a": [None, "x", "y"],
        "b": [None, None],
        "c": ["x"],
        "d": ["é", "E", None, "z"],
    }
    held = [(key, value) for key, values in families.items() for value in values] + [
        ("A", None)
    ]
    df = table(
        "id int, key string, value string", [(n, *row) for n, row in enumerate(held)]
    )
    by = ("key", "id", "value", folded)
    expected = rows(siblings.sibling_pairs(siblings.fill_from_siblings(df, *by), *by))
    assert rows(siblings.sibling_pairs(df, *by, filled=True)) == expected
    assert {("A", "x", "x"), ("b", None, None)} <= set(expected)
    assert ("A", "y", "y") not in expected


def test_kept_and_duplicate_rows_make_up_the_input(table):
    df = table("id int, key string, value string", SIBLINGS).repartition(3)
    kept = duplicates.dedupe_keep_first(df, ["key"], ["id"], folded)
    removed = duplicates.find_duplicates(df, ["key"], ["id"], folded)
    assert rows(kept.select("id")) == [(1,), (5,), (6,)]
    assert rows(removed.select("id", "kept.id", "row_num", "group_size")) == [
        (2, 1, 2, 4),
        (3, 1, 3, 4),
        (4, 1, 4, 4),
        (7, 6, 2, 2),
    ]


def test_differences_turn_the_old_table_into_the_new(table):
    old = table("id int, v string", [(1, None), (2, "a"), (3, "b"), (4, None)])
    new = table("id int, v string", [(1, None), (2, "A"), (4, ""), (5, None)])
    found = table_differences(old, new, "id")
    assert rows(found) == [
        ("delete", 3, "b"),
        ("insert", 5, None),
        ("update", 2, "A"),
        ("update", 4, ""),
    ]
    assert rows(apply_differences(old, found, "id")) == rows(new)
