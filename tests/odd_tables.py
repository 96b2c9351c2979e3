"""Small raw tables covering edge cases. All people, messages and corrupt files are synthetic test data."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path

from lakeloom.customers.inputs import CUSTOMER_CHANGE_LOG, CUSTOMER_SNAPSHOTS
from lakeloom.demand.sales import SALES_REPORTS
from lakeloom.search.inputs import DOCUMENT_FILES, SEARCH_QUERIES
from lakeloom.taxi.inputs import LANDING_FILES, METER_SCHEMA, TAXI_TRIPS, TAXI_ZONES
from lakeloom.text.inputs import (
    PRODUCT_CATALOG,
    PRODUCT_REVIEWS,
    SUPPORT_MESSAGES,
    WORD_LISTS,
)
from tests.rows import (
    at,
    change,
    customer,
    day,
    period,
    sale,
    trip,
    upload,
    weather_report,
)
from tests.support import append_raw_file

LATE_FILE = "trips_2025-09_00.parquet"

TRIPS = [
    trip(),
    trip(),
    trip(tip_amount=None),
    trip(tip_amount=0.5, total_amount=11.0, adm_filename=LATE_FILE),
    trip(fare_amount=-1.0, adm_filename="a first file.PARQUET"),
    *(trip("2025-04-05 07:30", **{name: None}) for name in METER_SCHEMA.names),
    trip("2025-04-05 07:30", vendorid=None, adm_filename=LATE_FILE),
    trip(None, None, trip_distance=-0.1, total_amount=None),
    trip(seconds=0),
    trip(seconds=-5, vendorid=55),
    trip(
        "2025-05-01 10:00:59", 2, fare_amount=0.0, total_amount=0.0, trip_distance=0.0
    ),
    trip("2025-05-04 03:00:01", 58, pulocationid=3, dolocationid=3),
    trip("2025-03-09 02:30", 3600, store_and_fwd_flag="YES"),
    trip("2025-11-02 01:30", 3600, store_and_fwd_flag="🙂"),
    trip("2025-12-31 23:59:59.999999", 1, pulocationid=4, adm_filename=LATE_FILE),
    trip("2025-01-01 00:00", ratecodeid=99, payment_type=5),
    trip("2024-12-31 23:59:59.999999"),
    trip("1969-12-31 23:58:59.5", 61),
    trip("1900-01-01 20:59"),
    trip(
        "2026-01-01 17:00",
        vendorid=9,
        ratecodeid=7,
        payment_type=6,
        pulocationid=7,
        adm_filename=LATE_FILE,
    ),
    trip(
        "2025-06-01 16:00",
        vendorid=-1,
        ratecodeid=-1,
        payment_type=-1,
        pulocationid=-1,
        dolocationid=-1,
    ),
    trip("2025-06-02 21:00", vendorid=2**40, payment_type=0, pulocationid=999),
]

ZONES = [
    (1, "North", "Mill", "Core"),
    (2, "north ", "Mill", None),
    (3, None, None, "N/A"),
    (4, "Unknown", 'The "Wedge", east', "Core"),
    (-1, "Nowhere", "Listed as minus one", "Outer"),
]

ZONE_CSV = "\r\n".join(
    [
        "9,header,that looks,like data",
        '1,"North","Mill, upper",Core',
        "2,first,line,loses",
        '2,"",,"N/A"\n7, padded ,"say ""hi""",back\\slash',
        f"3,kept,{'z' * 101},out",
        f"8,{'🙂' * 100},fits,exactly",
        ",no,id,here",
        "tbd,not,a,number",
        "1.5,not,an,integer",
        "",
        "10,too,few",
        "11,one,too,many,",
        "",
    ]
)

LANDED_FILES = [
    ("taxi_zone_lookup.csv", at("2025-01-01"), ZONE_CSV),
    ("old/taxi_zone_lookup.csv", at("2025-01-01"), "h\n50,a,b,c"),
    weather_report(
        "b.json",
        period("2025-03-04T23:30:00-05:00"),
        period("2025-03-04T01:00", None, "33.8", "n/a"),
    ),
    weather_report(
        "a.json",
        period("2025-03-04", 99),
        period("2025-04-05", -40, True, "44F"),
        landed="2025-07-01",
    ),
    weather_report(
        "sub folder/é.json",
        period("2025-02-30T00:00"),
        period("pending"),
        period(None),
        {"temp": None},
        5,
    ),
    weather_report("c.json", period("2025-02-03T05:00", "NaN", [1], 1e2), None),
    weather_report("no periods.json"),
    weather_report("upper.JSON", period("2025-01-01")),
    weather_report("draft.json.tmp", period("2025-01-01")),
    *(
        (f"weather_reports/{name}.json", at("2025-08-01"), text)
        for name, text in {
            "empty": "",
            "cut": '{"response": [{"periods": [',
            "trailing": '{"response": []} and more',
            "scalar": "7",
            "null": "null",
            "other case": json.dumps(
                {"Response": [{"periods": [period("2025-01-02")]}]}
            ),
            "object": json.dumps({"response": {"periods": [period("2025-01-02")]}}),
            "second": json.dumps(
                {"response": [{"periods": []}, {"periods": [period("2025-01-03")]}]}
            ),
        }.items()
    ),
]

EXPORTS = {
    "2026-01-31": [
        customer(5),
        customer(5),
        customer(2, None),
        customer(3),
        customer(4, active=None),
        customer(20),
    ],
    "2026-02-14": [customer(30), customer(3, "Midway")],
    "2026-02-28": [
        customer(-1),
        customer(1, " Padded  ", "ADA@EXAMPLE.TEST", None),
        customer(2, ""),
        customer(4, "ELMBY", active=False),
        customer(5),
        customer(6, "\xa0" + "x" * 100, "ada@example.test"),
        customer(6, "\xa0" + "x" * 100, "ada@example.test"),
    ],
}

CHANGES = [
    *(
        change(commit, "DELETE", True, 5, f"Stop {commit - 1}")
        for commit in range(1, 40)
    ),
    *(change(commit, "INSERT", True, 5, f"Stop {commit}") for commit in range(1, 40)),
    change(7, "INSERT", True, 5, "Stop 7"),
    change(2, "INSERT", False, 7),
    change(24, "DELETE", False, 7),
    change(3, "DELETE", False, 2, ""),
    change(25, "INSERT", False, 2, None),
    change(4, "INSERT", False, 1, "Same commit"),
    change(4, "DELETE", False, 1),
    change(5, "DELETE", True, 6),
    change(5, "INSERT", True, 6),
    change(6, "INSERT", False, 3, "Ignored"),
    change(8, "DELETE", False, 4),
    change(9, "DELETE", False, 4),
    change(9, "DELETE", False, 99),
    change(10, "insert", False, 8),
    change(50, "TRUNCATE", False, 5, "y" * 101),
]

_FIRST_DAY = day("2025-11-20")
SALES = [
    *(
        sale(_FIRST_DAY + timedelta(n), None if n % 11 == 0 else n * 7 % 23 - 2)
        for n in range(70)
        if n % 9 != 4
    ),
    sale(_FIRST_DAY + timedelta(1), None, price=None, promo=None, delay=30),
    sale(_FIRST_DAY + timedelta(2), 500, price=3.0, promo=1, delay=2),
    sale(_FIRST_DAY + timedelta(2), 500, price=3.0, promo=1, delay=2),
    *(
        sale(_FIRST_DAY + timedelta(n), None if 5 < n < 15 else 10**6, "P1", "s1")
        for n in range(35)
    ),
    sale(day("2026-04-07"), 3, "P2", price=None),
    sale(day("2026-04-08"), 4, "P3"),
]

LISTS = {
    "sentiment": {"good": 2, "bad": -2, "meh": 0, "never": -1, "süß": 1},
    "negation": {"not": 1, "never": 1},
    "first_name": {"ada": 1, "zoë": 1, "lane": 1},
    "last_name": {"quill": 1, "7": 1},
    "city": {"elmby": 1},
    "street": {"mill": 1, "lane": 1},
    "Billing": {"invoice": 2, "card": 1},
    "Technical Support": {"error": 2, "card": 1},
    "Account Management": {"password": 2},
    "General Inquiry": {"hours": 1},
}

TEXTS = [
    None,
    "",
    " ?! ",
    "GOOD, good... not\nbad",
    "Not good; never bad. meh",
    "not not good_bad Süß",
    "good🙂bad",
    "Ada Quill lives at 12 Mill Lane Elmby, not at 12  Mill or 12b Mill.",
    "ZOË\xa0Quill, Zoe Quill-Quill and ada.quill@example.test: 555-0100 Lane",
    "Ada 7 Mill Ada 7 Elmby 5",
    "error ERROR error invoice",
    "card password error hours",
    "hours " * 3000 + "Ada",
]

UPLOADS = [
    upload("guide.md", "# Old\nreplaced words", "2024-01-01"),
    *[
        upload(
            "guide.md",
            "\ufeff\ufeffIntro\r\n#  Title  \r\nAUTHOR:  Ada Quill \r\n### Deep\r\n\ttext\r \n",
        )
    ]
    * 2,
    upload(
        "levels.md",
        "## Two\na\n### Three\nb\n#### Four\n#no\n## Next\n\n# \nc\n```\n# code\n```",
    ),
    upload("no author.txt", "The author: not at the start\nAuthor:\nAuthor: Second"),
    upload(
        "sizes.txt",
        "\n".join(
            f"# {size}\n{('wörd🙂 ' * 700)[: size - 1]}x"
            for size in (2000, 2001, 3700, 3701)
        ),
    ),
    upload("with space/copy_one.md", "The same İstanbul text, the end."),
    upload(
        "with space/copy+two.md", "The same İstanbul text, the end.".replace("İ", "I")
    ),
    upload("empty.md", ""),
    upload("only header.md", "# Alone"),
    upload("broken.md", b"# Title\n\xff\xfe"),
    upload("surrogate.txt", b"\xed\xa0\x80"),
    upload("overlong.txt", b"\xc0\xaf"),
    upload("gone.md", "vanished"),
    upload("gone.md", None, "2025-02-01"),
    upload("back.md", None),
    upload("back.md", "returned the text", "2025-02-01"),
    upload("upper.MD", "ignored"),
]

SEARCHES = [
    (1, "the THE text", None),
    (2, "WÖRD unheard", "English"),
    (3, "text", "english"),
    (4, None, None),
    (5, "?!", None),
    (6, "md", "English"),
    (7, "vanished replaced", None),
]


def write_edge_case_tables(folder: Path) -> str:
    texts = list(enumerate(TEXTS))
    reviews = [
        (
            n,
            "P1",
            "S1",
            1,
            at("2025-11-17 23:59") + timedelta(n * 7),
            n % 6 or None,
            text,
        )
        for n, text in texts
    ]
    reviews += [
        reviews[3],
        (50, None, "S1", 1, at("2026-01-01"), 1, "bad"),
        (51, "P1", None, 1, None, 5, "good"),
    ]
    products = [
        (f"P{n}", None, None, text, None, None)
        for n, text in enumerate([*TEXTS, "", 'a "b" \\ {0} $1\t'])
    ]
    tables = {
        TAXI_TRIPS: TRIPS,
        TAXI_ZONES: ZONES,
        LANDING_FILES: LANDED_FILES,
        CUSTOMER_SNAPSHOTS: [
            (*row, day(snapshot_date))
            for snapshot_date, rows in EXPORTS.items()
            for row in rows
        ],
        CUSTOMER_CHANGE_LOG: CHANGES,
        SALES_REPORTS: SALES,
        WORD_LISTS: [
            (name, term, weight)
            for name, terms in LISTS.items()
            for term, weight in terms.items()
        ],
        PRODUCT_REVIEWS: reviews,
        PRODUCT_CATALOG: products,
        SUPPORT_MESSAGES: [
            (n, None, at("2025-01-01"), text, None) for n, text in texts
        ],
        DOCUMENT_FILES: UPLOADS,
        SEARCH_QUERIES: SEARCHES,
    }
    for table, rows in tables.items():
        append_raw_file(folder, table, *rows[::2])
        append_raw_file(folder, table, *rows[1::2])
    return str(folder)
