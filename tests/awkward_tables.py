"""A small edge-case dataset. All lines are synthetic, and many are intentionally malformed."""

from tests.helpers import book, make_file_rows, invoice

# U+FF21 sorts before U+1F600 in UTF-8 but after it in UTF-16.
EDGE_CASE_CODES = [
    "",
    "null",
    "\\N",
    "S\tx",
    "S\t",
    "s9",
    '"S9"',
    "a#b",
    "\uff21",
    "\U0001f600",
]
EDGE_CASE_CODES += ["S\u00a0", "S\u3000x", "\ufeffS", "S\u2028", "007", "7", "x" * 3000]

EDGE_CASE_TIMESTAMPS = [
    "2024-02-29T23:59:59",
    "2023-02-29T00:00:00",
    "2024-01-01T24:00:00",
    "2024-01-01T10:00:60",
    "2024-03-10T02:30:00",
    "2024-01-01T10:00:00Z",
    "2024-01-01T10:00:0Z",
    "2024-01-01T10:00:00\u2028",
    "2024-01-01T10:00:00.5",
    "2024-1-1T10:00:00",
    "2024-01-01",
    "\uff12024-01-01T10:00:00",
    "0000-01-01T00:00:00",
    "0002-01-01T00:00:00",
    "1582-10-10T00:00:00",
    "1969-12-31T23:59:59",
    "2023-12-31T23:59:59",
    "9998-12-31T23:59:59",
    "",
]
EDGE_CASE_AMOUNTS = [
    "-0",
    "5.0",
    "5.00",
    "5.",
    ".5",
    "+5",
    "5.001",
    "1e2",
    "NaN",
    "5\u0085",
    "",
]
EDGE_CASE_AMOUNTS += [
    "9999999999999999.99",
    "9999999999999999.99",
    "10000000000000000",
    "-0.01",
]

_JANUARY_INVOICES = [
    *(invoice(code, number) for code in EDGE_CASE_CODES for number in ("1", "")),
    *(invoice(f"S{n}", str(number)) for n in range(14) for number in range(1 + n % 3)),
    *(invoice("money", "9", amount=amount) for amount in EDGE_CASE_AMOUNTS),
    invoice("S9") + "   ",
    invoice("S9") + " extra",
    " " + invoice("S9"),
    "1 S9 a b c ",
    "1 S9    \u3000",
    invoice("S9").replace(" ", "\t"),
    "",
    "    ",
    None,
]

INVOICE_LINES = [
    *make_file_rows("in/jan", "2024-01-02 03:00", _JANUARY_INVOICES),
    *make_file_rows(
        "in/jan again",
        "2024-01-31 23:59:59",
        [line or "" for line in reversed(_JANUARY_INVOICES)],
    ),
    *make_file_rows("in/Jan", "2024-01-02 03:00", _JANUARY_INVOICES),
    *make_file_rows("in/cut short", "2024-02-01 00:00", _JANUARY_INVOICES[:30]),
    *make_file_rows(
        "in/aab", "2024-02-01 01:00", [invoice("A"), invoice("A"), invoice("B")]
    ),
    *make_file_rows(
        "in/abb", "2024-02-01 02:00", [invoice("A"), invoice("B"), invoice("B")]
    ),
    *make_file_rows(
        "in/times",
        "2024-03-10 02:30",
        [invoice("S1", "5", timestamp) for timestamp in EDGE_CASE_TIMESTAMPS],
    ),
    *make_file_rows(
        "in/limits",
        "2024-03-12 02:00",
        [
            invoice("S2", "1", "2024-03-09T01:59:59"),
            invoice("S2", "2", "2024-03-09T02:00:00"),
            invoice("S2", "3", "2024-03-12T02:00:00"),
            invoice("S2", "4", "2024-03-12T02:00:01"),
            invoice("ring2", "", "2024-01-01T00:00:00"),
            *(
                invoice(code, "6", "2024-03-11T12:00:00")
                for code in ("tail", "self", "deep0")
            ),
            *(
                invoice("weekly", str(n), f"2024-02-{1 + n:02}T12:00:00")
                for n in range(25)
            ),
        ],
    ),
]

_CATEGORY_IDS = [f"41.{n:02}.00.00.00.00" for n in range(13)]
_CATEGORY_IDS += ["41.01.00.07.00.00", "00.00.00.00.00.00", "12.34.56.78.90.12"]
_EDGE_CASE_CATEGORY_IDS = [
    "null",
    " 41.01.00.00.00.00",
    "41.01.00.00.00.00#2",
    "41.01.00.00.00.00\u0085",
    "41.01",
]

BOOK_LINES = [
    *make_file_rows(
        "books/a",
        "2024-01-31 23:00",
        [
            *(
                book(category_id, str(n), f"word{n % 3}")
                for n, category_id in enumerate(
                    _CATEGORY_IDS * 2 + _EDGE_CASE_CATEGORY_IDS * 3
                )
            ),
            *[book("", "") + "\tblurb"] * 3,
            book("", "90"),
            book(_CATEGORY_IDS[1], "91", '"quoted \\ \U0001f600\u2028') + "\t\t\t",
            book(_CATEGORY_IDS[1], "92", "a\ttab") + "\t\ttags",
            book("vacated", "93"),
            "\t" * 12,
            "short\tline",
            "",
            None,
        ],
    ),
    *make_file_rows(
        "books/B", "2024-01-31 23:00", [book(_CATEGORY_IDS[5], "1", "lower path")]
    ),
    *make_file_rows(
        "books/c",
        "2024-02-01 00:00",
        [book(_CATEGORY_IDS[2], "93"), book(_CATEGORY_IDS[3], "93", "")],
    ),
    *make_file_rows(
        "books/0",
        "2024-03-10 02:30",
        [book("", "2") + "\tblurb", book(_CATEGORY_IDS[0], "94")],
    ),
]

CATEGORY_LINES = make_file_rows(
    "categories/list",
    "2023-12-01",
    [
        *(
            f"{category_id}\tName {n}"
            for n, category_id in enumerate(_CATEGORY_IDS[:11])
        ),
        f"{_CATEGORY_IDS[1]}\tName 1",
        f"{_CATEGORY_IDS[9]}\t\uff21",
        f"{_CATEGORY_IDS[9]}\t\U0001f600\textra",
        f"{_CATEGORY_IDS[12]}\t\textra",
        f"{_CATEGORY_IDS[11]}\tnull",
        "\tNo id",
        "null\t padded ",
        "99.00.00.00.00.00\tUnused",
    ],
)

CATEGORY_EDIT_LINES = [
    *make_file_rows(
        "edits/b",
        "2024-01-05",
        [
            f"{_CATEGORY_IDS[1]}\tZ",
            f"{_CATEGORY_IDS[1]}\tA",
            f"{_CATEGORY_IDS[2]}\tName 2",
        ],
    ),
    *make_file_rows(
        "edits/a",
        "2024-01-05",
        [f"{_CATEGORY_IDS[1]}\tEarlier path", "new\tFirst", "odd\t\tx"],
    ),
    *make_file_rows(
        "edits/a-counterpart-r", "2024-02-01", ["new\tAgain", "short", "id\t", "", None]
    ),
]

_EDGE_CASE_COUNTS = [
    "+7",
    "007",
    "-7",
    "0",
    " 7",
    "7 ",
    "7.0",
    "7e2",
    "\uff17",
    "7\u2028",
    "+",
    "n/a",
]
_EDGE_CASE_COUNTS += [
    "2147483648",
    "9223372036854775808",
    "0" * 30 + "1",
    "\textra",
    "3\textra",
]

COUNT_LINES = [
    *make_file_rows(
        "r/odd/part-r-0", "2023-02-01", [f"S9\t{count}" for count in _EDGE_CASE_COUNTS]
    ),
    *make_file_rows(
        "r/codes/part-m-0", "2023-03-01", [f"{code}\t2" for code in EDGE_CASE_CODES]
    ),
    *make_file_rows(
        "r/falling", "2023-04-01", ["a\t10", "broken", "b\t9", "c\t9", "gone\t-1"]
    ),
    *make_file_rows("r/rising é=%", "2023-05-01", ["c\t9", "b\t10", "b\t10", None]),
    *make_file_rows("r/" + "long" * 100, "2023-05-01", ["zero\t0"]),
    *make_file_rows("r/broken", "2023-06-01", ["", None, "S1", "S1\t"]),
    *make_file_rows(
        "", "2023-07-01", ["huge\t9223372036854775807", "huge\t5", "huge\t-9"]
    ),
]

SELLER_UNITS = [
    *((f"S{n}", f"Seller {n}", "North", "S0" if n else None) for n in range(13)),
    *[("S1", "Another name", "South", "S2")] * 2,
    ("S2", None, None, None),
    ("", "", "", "unlisted"),
    ("A", "\uff21", None, ""),
    ("A", "\U0001f600", None, None),
    ("null", None, None, None),
    ("idle", "Idle", "West", None),
    (None, "No code", "West", "S1"),
    ("self", None, "East", "self"),
    *((f"ring{n}", None, "East", f"ring{(n + 1) % 3}") for n in range(3)),
    ("tail", None, None, "a tail"),
    ("a tail", None, None, "ring1"),
    *((f"deep{n}", None, None, f"deep{n + 1}") for n in range(9)),
]

EDGE_CASE_TABLES = {
    "invoice_lines": INVOICE_LINES,
    "book_lines": BOOK_LINES,
    "category_lines": CATEGORY_LINES,
    "category_edit_lines": CATEGORY_EDIT_LINES,
    "count_lines": COUNT_LINES,
    "seller_units": SELLER_UNITS,
    "lineitem": [(1, key, key) for key in [*range(-1, 12), 9, 10, None, None]],
    "part": [(9, "nine"), (10, None), (2, "two"), (2, "deux"), (99, "unused")],
}
