"""Synthetic edge-case rows to append to the shop tables."""

from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.sources.tables import SCHEMAS

MAY_3_MS = 1_430_611_200_000
MAY_19_MS = MAY_3_MS + 16 * 86_400_000
HOUR_MS = 3_600_000
MAX_LONG_ID = 2**63 - 1

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "%NULL",
    "100%25 %0A",
    '""',
    '"',
    'a,"b",c',
    "back\\slash\\",
    "\\N",
    "#note",
    " padded\t",
    "two\nlines",
    "two\r\nlines\r",
    "nul\0byte",
    "\ufeffmarked",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f381",
    "long " * 5000,
]
_EVENT_DATE = date(2015, 5, 20)
_BOOKING_TIMESTAMP = datetime(2015, 3, 29, 2, 30, 0, 123456)
_BOUNDARY_TIMESTAMPS_MS = [
    boundary + offset + delta
    for boundary in (MAY_3_MS, MAY_19_MS)
    for offset in (0, 3 * HOUR_MS)
    for delta in (-1, 0)
]


def _build_grocery_rows(customer_id: int, product_id: int) -> list[tuple]:
    values = [nan, inf, -inf, None, 0.0, -1.0, 1.0, 0.5, 0.5]
    id_pairs = [
        (customer_id, product_id),
        (None, product_id),
        (customer_id, None),
        (None, None),
        (MAX_LONG_ID, -7),
    ]
    zero_sum_rows = [(-3, product_id, 0.25), (-3, product_id, -0.25)]
    hot_key_rows = [(customer_id, product_id, 0.5)] * 1200
    return (
        [(*pair, value) for pair in id_pairs for value in values]
        + zero_sum_rows
        + hot_key_rows
    )


def _build_edge_case_rows(tables: dict[str, pa.Table]) -> dict[str, list[tuple]]:
    customer_ids = tables["customer_factors"]["id_cliente"].to_pylist()
    product_ids = tables["product_factors"]["cod_interno"].to_pylist()
    item_id = tables["item_categories"]["itemid"][0].as_py()
    stock_codes = [
        "0123",
        "123",
        "123 ",
        " 123",
        "123\n",
        "\t123",
        "\u0661\u0662",
        "9" * 19,
        "",
        None,
    ]
    return {
        "visitor_events": [
            *(
                (ms, 1, "view", item_id, None, _EVENT_DATE)
                for ms in [*_BOUNDARY_TIMESTAMPS_MS, None, 0, 10**13 - 1]
            ),
            *(
                (MAY_3_MS, MAX_LONG_ID, name, -1, None, _EVENT_DATE)
                for name in [*EDGE_CASE_STRINGS, "addtocart"]
            ),
            (None, None, None, None, None, _EVENT_DATE),
            *[(MAY_3_MS + HOUR_MS, 2, "transaction", item_id, 9, _EVENT_DATE)] * 2500,
        ],
        "invoice_lines": [
            *(
                (text, "ODD", text, 1, _BOOKING_TIMESTAMP, 0.1 + 0.2, 1, text)
                for text in EDGE_CASE_STRINGS
            ),
            *(("1", code, None, 2, None, nan, 2, "") for code in stock_codes),
            *(
                ("C1", "BACK", "x", n, _BOOKING_TIMESTAMP, -inf, c, None)
                for c, n in [(3, 4), (3, -4), (4, -1)]
            ),
            ("2", "UNCOUNTED", None, None, None, 1e-300, MAX_LONG_ID, None),
            (None,) * 8,
            *[("3", "123", "hot", 1, _BOOKING_TIMESTAMP, 1.0, 5, "x")] * 600,
        ],
        "customer_preferences": [
            *_build_grocery_rows(customer_ids[0], product_ids[0]),
            *((customer_ids[1], product_id, 1.0) for product_id in product_ids),
            *(
                (customer_ids[2], product_id, 0.015625)
                for product_id in product_ids[3:]
            ),
        ],
        "customer_ratings": _build_grocery_rows(customer_ids[0], product_ids[0]),
        "customer_factors": [
            (-3, [0.0] * 16, 2.0, [0.0] * 8),
            (-4, [0.5] * 16, -2.0, [1.0] * 8),
        ],
        "product_factors": [(-n, [n / 128] * 16, 0.0, [0.0] * 8) for n in range(8)],
        "serving_requests": [
            *(
                (-n, _BOOKING_TIMESTAMP, c, None)
                for n, c in enumerate([None, -3, -99, *customer_ids[:3]], 1)
            ),
            *[(-9, _BOOKING_TIMESTAMP, customer_ids[0], product_ids[0])] * 15,
        ],
        "category_tree": [
            (-1, -2),
            (-2, -1),
            (-3, -1),
            (-4, -99),
            (-5, -4),
            (-6, -6),
            (-7, None),
        ],
        "event_files": [
            ("blank first line.csv", "\n1430611200000,1,view,2,\n   \n\n1,2,3\r\n"),
            (
                "_no header, 100%+.csv",
                "1430611200000,1,view,2,\n1430611200000,01, view ,2,3",
            ),
            (
                ".lone/return.csv",
                'h\r\n1,2,a\rb,3,\r\r\n1,2,"x",3,\n+1,2,,3,\n1,2,,3,\n',
            ),
            ("only header.csv", "timestamp,visitorid,event,itemid,transactionid"),
            ("empty.csv", ""),
        ],
        "invoice_workbooks": [
            ("empty.xlsx", b""),
            ("not a zip.xlsx", b"PK\x03\x04 cut off"),
        ],
    }


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    tables = {name: pq.read_table(source_dir / f"{name}.parquet") for name in SCHEMAS}
    edge_case_rows = _build_edge_case_rows(tables)
    for name, table in tables.items():
        rows = [
            dict(zip(table.column_names, row)) for row in edge_case_rows.get(name, [])
        ]
        extended_table = pa.concat_tables(
            [table, pa.Table.from_pylist(rows, table.schema)]
        )
        pq.write_table(extended_table, target_dir / f"{name}.parquet")
