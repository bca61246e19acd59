"""Small synthetic test tables covering edge cases and common data quality problems.

A third of the rows belong to one customer, ids are duplicated across orders, amounts fall on rounding ties,
one year is missing, and text is padded, blank, inconsistently cased or outside the Basic Multilingual Plane.
"""

import random
from pathlib import Path

from tests.support import (
    csv_file,
    csv_record,
    customer,
    append_parquet_file,
    fact,
    product,
    raw_line,
)

_CUSTOMER_IDS = ["C1"] * 8 + [
    "c1",
    "Ç1",
    "C2",
    "C3",
    "C4",
    "C5",
    "C6",
    "C7",
    "C8",
    "C9",
    "CＡ",
    "C\U0001f600",
]
_PRODUCT_IDS = ["P1"] * 6 + [f"P{number}" for number in range(2, 15)]
_REGIONS = ["West", "East", "east", "nan", "all"]
_MODES = [
    "Standard Class",
    "Standard Class",
    "Same Day",
    "Standard Class Signed Parcel",
]
_AMOUNTS = [
    "0",
    "0.5",
    "1.005",
    "2.5",
    "-2.5",
    "199.9999",
    "200",
    "1000",
    "99999999.9999",
    "-41.125",
]
_INVALID_DATES = "31/02/2017 29/2/2018 2017-03-08 8/3/17 12/25/2017 pending 1/1/0000 1/1/20170 \u0661/1/2017".split()
_PRODUCT_NAMES = [
    "Tape",
    'Tape, 1" x 2", clear',
    "Left\\Right\\",
    "two\nlines",
    '"',
    "x" * 2500,
]


def _generate_raw_lines(rng: random.Random) -> list[dict]:
    def random_date_pair() -> tuple[str, str]:
        year = rng.choice([2015, 2017, 2018])
        month = rng.randint(1, 12)
        order_day = rng.randint(2, 20)
        return (
            f"{order_day:02}/{month:02}/{year}",
            f"{order_day + rng.choice([-1, 0, 3, 5, 6, 8])}/{month}/{year}",
        )

    def maybe_corrupt(column: str, value):
        random_value = rng.random()
        if random_value < 0.015:
            return None
        if not isinstance(value, str) or random_value > 0.09:
            return value
        if column.endswith("_date") and random_value > 0.05:
            return rng.choice(_INVALID_DATES)
        return rng.choice(
            [
                "",
                " \t",
                f" {value}",
                f"{value}\r\n",
                f"\v{value}\f",
                f"\t{value} ",
                f"{value}\N{NBSP}",
            ]
        )

    lines = []
    for _ in range(600):
        order_date, ship_date = random_date_pair()
        line = raw_line(
            rng.choice(
                [
                    rng.randint(-5, 500),
                    rng.randint(150, 700),
                    2**40 + rng.randint(0, 50),
                ]
            ),
            rng.choice(_AMOUNTS),
            order_id=f"O{rng.randint(1, 150)}",
            order_date=order_date,
            ship_date=ship_date,
            ship_mode=rng.choice(_MODES),
            customer_id=rng.choice(_CUSTOMER_IDS),
            customer_name=rng.choice(
                ["Ada Example", "Ada Example", "ada example", "Øle Prøve"]
            ),
            segment=rng.choice(["Consumer", "hOME oFFICE", "small-firm  o'trade"]),
            region=rng.choice(_REGIONS),
            product_id=rng.choice(_PRODUCT_IDS),
            category=rng.choice(["Office", "Tech"]),
            sub_category=rng.choice(["Adhesives", "Pens", "Ａ", "\U0001f600"]),
            product_name=rng.choice(_PRODUCT_NAMES),
        )
        lines.append(
            {column: maybe_corrupt(column, value) for column, value in line.items()}
        )
    corrections = [
        line | {rng.choice(["sales", "ship_date", "city"]): None} for line in lines[:40]
    ]
    return lines + corrections + lines[30:60] + [raw_line(1)] * 300


def _generate_facts(rng: random.Random) -> list[dict]:
    return [fact(1)] + [
        fact(
            row_id,
            f"{rng.choice([2015, 2017, 2018])}-{rng.randint(1, 12):02}-{rng.randint(2, 20):02}",
            rng.choice(_AMOUNTS),
            rng.choice([-1, 0, 5, 6]),
            order_id=f"O{rng.randint(1, 60)}",
            ship_mode=rng.choice(_MODES),
            customer_id=rng.choice([*_CUSTOMER_IDS, " C1", ""]),
            product_id=rng.choice(_PRODUCT_IDS),
        )
        for row_id in [*range(2, 240), 2**40]
    ]


def _generate_csv_lines() -> list[dict]:
    well_formed = [
        csv_record(row_id=1),
        csv_record(row_id=1, sales=99, customer_id="C2"),
        csv_record(
            row_id='"2"',
            sales='"-0.5"',
            product_name='"Tape, 1"" x 2"", clear"',
            postal_code='""',
        ),
        csv_record(
            row_id="9" * 18,
            sales="99999999.9999",
            product_name='"' + 'a"",' * 3000 + '"',
            product_id="P2",
        ),
        csv_record(
            row_id="007", product_name="Left\\", city=" Sampleton\t", customer_id="c1"
        ),
        csv_record(row_id=8, product_name='""""', city="\uffff"),
        csv_record(row_id="", sales=""),
        csv_record(row_id=9, order_date="31/02/2017"),
    ]
    malformed = [
        "",
        "1,2\uffff,3",
        csv_record() + ",",
        csv_record(product_name='"unclosed'),
        csv_record(product_name='27" wide'),
        csv_record(product_name='"closed" early'),
        *(csv_record(row_id=text) for text in ("R1", "-1", " 1", "1" * 19)),
        *(
            csv_record(sales=text)
            for text in ("$5", '"1,204.50"', "123456789", "1.", ".5", "1.00001", "1e3")
        ),
    ]
    return [
        *csv_file("b.csv", well_formed),
        *csv_file("a.csv", [*malformed, csv_record(row_id=2, sales=7)], "2018-01-02"),
        *csv_file("header_only.csv", [], "2018-01-03"),
        *csv_file(
            "other.csv",
            ["1,2.5,,x", "-2,3,,4", "too,few"],
            header='\N{BYTE ORDER MARK}"Row ID", Net (€),Empty,Sub-Category',
        ),
        *csv_file("broken_header.csv", ["1,2"], header='a,"b'),
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all five input tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    customers = [
        customer(
            customer_id,
            region=rng.choice(_REGIONS),
            segment=rng.choice(["Consumer", ""]),
            postal_code=None,
        )
        for customer_id in sorted(set(_CUSTOMER_IDS) - {"C2", "C3", "c1"}) + ["unused"]
    ]
    products = [
        product(
            f"P{number}",
            category=rng.choice(["Office", "Tech", ""]),
            sub_category=rng.choice(["Pens", "Tape"]),
        )
        for number in range(1, 13)
    ]
    append_parquet_file(output_dir, "raw_order_lines", _generate_raw_lines(rng))
    append_parquet_file(output_dir, "order_csv_lines", _generate_csv_lines())
    append_parquet_file(output_dir, "fact_orders", _generate_facts(rng))
    append_parquet_file(output_dir, "dim_customers", customers)
    return append_parquet_file(output_dir, "dim_products", products)
