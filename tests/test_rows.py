"""Tests for row-level splitting, filtering, type conversion and formatting."""

from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, unhex

from tallyhouse.functions.category_ids import section_of, self_and_ancestors
from tallyhouse.functions.delimited import count_fields
from tallyhouse.functions.values import to_amount, to_count, to_time
from tallyhouse.operators.rows import (
    format_row,
    parse_count,
    project_fields,
    split_fields,
    tag_by_path,
    union_inputs,
)
from tallyhouse.sources.records import (
    INVOICE_LAYOUT,
    RecordLayout,
    parse_books,
    parse_invoices,
)
from tests.helpers import book, make_df, make_lines_df_from_text, collect_rows


def apply_to_texts(spark, column_fn, texts):
    return dict(
        collect_rows(make_df(spark, text=texts).select("text", column_fn(col("text"))))
    )


@pytest.mark.parametrize("separator", [" ", "\t", "|", ".", "\\", "d"])
def test_split_drops_only_trailing_empty_fields(spark, separator):
    def reference_split(text):
        fields = text.split(separator)
        while fields and not fields[-1]:
            fields.pop()
        return fields

    texts = {
        "".join(chars)
        for n in range(6)
        for chars in product("é \t" + separator, repeat=n)
    }
    actual = dict(
        collect_rows(split_fields(make_df(spark, line=[*texts, None]), separator))
    )
    assert actual == {None: [], **{text: reference_split(text) for text in texts}}


@pytest.mark.parametrize("separator", [" ", "\t", "\\", "§", "、"])
def test_count_fields_ignores_trailing_empty_fields(spark, separator):
    def reference_count(text):
        trimmed = text.rstrip(separator)
        return len(trimmed.split(separator)) if trimmed else 0

    texts = {
        "".join(chars)
        for n in range(6)
        for chars in product("é \t" + separator, repeat=n)
    }
    actual = apply_to_texts(
        spark, lambda line: count_fields(line, separator), [*texts, None]
    )
    assert actual == {None: 0, **{text: reference_count(text) for text in texts}}


@pytest.mark.parametrize("exact_width", [False, True])
def test_every_line_is_either_accepted_or_rejected(spark, exact_width):
    # Generate synthetic lines, some containing invalid UTF-8.
    alphabet = [b"a", b" ", b"\xe4", b"\xff"]
    raw_lines = [
        b"".join(chars) for n in range(6) for chars in product(alphabet, repeat=n)
    ]
    hex_df = make_df(spark, digits=[line.hex() for line in raw_lines])
    lines_df = hex_df.withColumn("line", unhex("digits").cast("string"))
    layout = RecordLayout(" ", 2, {}, exact_width)
    filtered_dfs = (
        filter_fn(lines_df).select("digits")
        for filter_fn in (layout.accepted, layout.rejected)
    )
    assert sorted(collect_rows(union_inputs(*filtered_dfs))) == sorted(
        collect_rows(hex_df)
    )


def test_separator_must_be_one_character(spark):
    with pytest.raises(ValueError, match="one character"):
        split_fields(make_df(spark, line=["a"]), "::")


def test_invoice_lines_are_classified_by_field_count(spark):
    statuses = {
        "i S a b c d": "accepted",
        "i S a b c d  ": "accepted",
        "i  a b c d": "accepted",
        " S a b c d": "accepted",
        "i S a b c ": "short",
        "i\tS\ta\tb\tc\td": "short",
        "i S a b c d e": "long",
        "i  S a b c d": "long",
        "   ": "blank",
        None: "blank",
    }
    status_df = INVOICE_LAYOUT.split(make_df(spark, line=statuses)).select(
        "line", INVOICE_LAYOUT.status()
    )
    assert dict(collect_rows(status_df)) == statuses


def test_empty_category_is_accepted_only_if_followed_by_another_field(spark):
    books_df = parse_books(
        make_lines_df_from_text(
            spark, [book(""), book("") + "\tblurb", book("c") + "\t\t"]
        )
    )
    assert collect_rows(books_df.select("line_no", "category_id")) == [
        (2, ""),
        (3, "c"),
    ]


def test_parse_invoices_accepts_custom_layout(spark):
    layout = RecordLayout(";", 3, {"seller_code": 2, "issued_at": 0, "amount": 1})
    invoices_df = parse_invoices(
        make_lines_df_from_text(spark, ["x;2.5;S 1;more", "x;1"]), layout
    )
    assert collect_rows(invoices_df.select("seller_code", "amount")) == [
        ("S 1", Decimal("2.50"))
    ]


def test_to_count_accepts_only_ascii_integers_in_int64_range(spark):
    valid = {
        text: int(text)
        for text in ["7", "+7", "007", "-7", str(2**63 - 1), str(-(2**63))]
    }
    invalid = [" 7", "7 ", "7.0", "7e2", "", "+", "\uff17", "7\u2028", str(2**63)]
    assert apply_to_texts(spark, to_count, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_to_amount_parses_without_rounding(spark):
    valid = {text: Decimal(text) for text in ["5", "-5.1", "0.01", "9" * 16 + ".99"]}
    invalid = ["5.001", "5.", ".5", "+5", "5,00", "1e2", "NaN", "9" * 17]
    assert apply_to_texts(
        spark, to_amount, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_to_time_requires_valid_timestamp_in_exact_format(spark):
    texts = ["2024-02-29T23:59:59", "2024-03-10T02:30:00"]
    valid = {text: datetime.fromisoformat(text) for text in texts}
    invalid = [
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01",
        "2024-01-01T10:00:0Z",
    ]
    assert apply_to_texts(spark, to_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_extracts_section_and_ancestors_from_category_id(spark):
    assert apply_to_texts(spark, section_of, ["41.01.00.00.00.00", "41.01"]) == {
        "41.01.00.00.00.00": "41",
        "41.01": None,
    }
    assert apply_to_texts(spark, self_and_ancestors, ["41.00.07.00.00.00"]) == {
        "41.00.07.00.00.00": ["41.00.00.00.00.00", "41.00.07.00.00.00"]
    }


def test_invalid_count_raises_even_if_column_is_not_selected(spark):
    raw_df = make_df(spark, key="ab", cnt=["1", "abc"])
    with pytest.raises(PySparkException, match="not a count: 'abc'"):
        parse_count(raw_df, "cnt").select("key").collect()
    assert collect_rows(parse_count(raw_df, "cnt", on_bad="drop")) == [("a", 1)]
    with pytest.raises(ValueError, match="on_bad"):
        parse_count(raw_df, "cnt", on_bad="ignore")


def test_project_fields_selects_by_index(spark):
    fields_df = split_fields(make_df(spark, line=["a b"]), " ")
    projected_df = project_fields(fields_df, {"second": 1, "first": 0, "absent": 5})
    assert collect_rows(projected_df) == [("b", "a", None)]


def test_format_row_does_not_quote_or_trim(spark):
    df = make_df(spark, key=[' "a" ', ""], cnt=[1, None], name=[None, "n"])
    lines_df = format_row(df, df.columns).select("line")
    assert collect_rows(lines_df) == [(' "a" \t1\tnull',), ("\tnull\tn",)]


def test_tag_by_path_uses_case_sensitive_substring_match(spark):
    paths_df = make_df(
        spark, file_path=["x/part-r-0", "counterpart-renames", "PART-R", "part-m-0"]
    )
    tagged_df = tag_by_path(paths_df, "part-r", "yes", "no")
    assert [tag for _, tag in collect_rows(tagged_df)] == ["yes", "yes", "no", "no"]


def test_union_keeps_duplicates_and_matches_columns_by_name(spark):
    first_df = make_df(spark, a=[1], b=[2])
    second_df = make_df(spark, b=[2], a=[1])
    assert collect_rows(union_inputs(first_df, second_df, first_df)) == [(1, 2)] * 3
