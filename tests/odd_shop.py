"""Generate a small shop dataset of edge cases. All names, addresses and malformed lines are synthetic.

It includes nulls in every nullable column, exact duplicates, extreme values, orphaned foreign keys, a
hot customer key with a third of the orders and updates, and orders with hundreds of products.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from tillwise.schemas import TABLES

HOT_CUSTOMER = 1
N_CUSTOMERS, N_PRODUCTS, N_ORDERS = 150, 330, 1200
START = datetime(2016, 12, 20, tzinfo=timezone.utc)

EDGE_CASE_TEXTS = [
    "",
    "  ",
    'say "hi", twice',
    "back\\slash\\",
    "two\r\nlines\n",
    "Ünï 🚲",
    "\\N",
    "NULL",
    "x" * 3000,
]
INDUSTRIES = (
    ["IT"] * 4
    + ["Financial Services"] * 2
    + ["Health", "Health", "it", " IT", "Energy"]
)
TITLES = [
    "Senior Analyst",
    "Lead Engineer",
    "Team Lead",
    "Leadership Coach",
    "senior clerk",
    "Senior",
]
BIRTHDAYS = [date(1900, 1, 1)] * 4 + [
    date(1980, 1, 1),
    date(1980, 1, 2),
    date(2000, 2, 29),
    date(2088, 1, 20),
]
NAMES = [
    "Ana Torv",
    " ana torv ",
    "Anna Torv",
    "Ana Tórv",
    "Юра Вал",
    "ЮРА ВАЛЬ",
    "Bo 🚲",
    "Bo 🚴",
    "B",
    "Anna Thorva",
]
STATUSES = ["Approved"] * 8 + [
    "Cancelled",
    "Cancelled",
    "Pending",
    "approved",
    "Approved ",
]
OPERATIONS = ["upsert"] * 5 + ["delete", "delete", "DELETE", ""]
BAD_VALUES = [
    '""',
    "1.234",
    "+1",
    " 1",
    "1e3",
    "2017-02-30",
    "2017-2-3",
    "TRUE",
    "9" * 20,
]
MALFORMED_FIELDS = ['"open', 'a"b', '"a"b', *BAD_VALUES, "a,b"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the generated rows, keyed by table name."""
    rng = Random(seed)

    def inject_noise(*values: object) -> tuple:
        def maybe_corrupt(value: object) -> object:
            draw = rng.random()
            if draw < 0.04:
                return None
            return (
                rng.choice(EDGE_CASE_TEXTS)
                if draw < 0.08 and isinstance(value, str)
                else value
            )

        return tuple(map(maybe_corrupt, values))

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + rows[-1:] * (len(rows) // 8)
        )
        return rng.sample(rows, len(rows))

    def sample_timestamp() -> datetime:
        return START + timedelta(
            days=rng.randrange(58) * 7, minutes=rng.randrange(24) * 10
        )

    def sample_customer_id() -> int:
        return (
            HOT_CUSTOMER if rng.random() < 1 / 3 else rng.randrange(-5, N_CUSTOMERS + 5)
        )

    def make_customer_values() -> tuple:
        return inject_noise(
            rng.choice(INDUSTRIES),
            rng.choice(TITLES),
            rng.choice(BIRTHDAYS),
            rng.choice(["Mass Customer", "Comfort", "Private", "mass customer"]),
            rng.random() < 0.7,
            rng.choice(["North", "North", "North", "South", "north", "Île"]),
            Decimal(rng.choice([-1, 0, 5, 5, 7, 9, 12])) / 4,
            rng.choice(NAMES) + rng.choice(["", "", *"abcdefgh"]) * rng.randrange(1, 4),
            rng.choice(
                ["1 Mill Way", "1 MILL WAY ", f"{rng.randrange(30)} Quay, Unit 2"]
            ),
        )

    def make_product_values() -> tuple:
        return inject_noise(
            rng.choice(
                ["Arvo", "Arvo", "Belt", "arvo", "Éclat", f"Small {rng.randrange(40)}"]
            ),
            rng.choice(["Road", "Road", "City", "road"]),
            rng.choice(["entry", "elite"]),
            "M",
            Decimal(rng.choice(["0", "999.90", "2500", "2500", "2500.01"])),
            Decimal(rng.choice(["1500", "1500.01", "1800"])),
        )

    def make_order_values(recorded_at: datetime) -> tuple:
        order_date = recorded_at.date() - timedelta(
            days=rng.choice([0, 0, 0, 1, 2, 30])
        )
        return inject_noise(
            sample_customer_id(), order_date, rng.choice(STATUSES), rng.random() < 0.5
        )

    customers = [(HOT_CUSTOMER, "IT", *make_customer_values()[1:])]
    customers.append((2, "Financial Services", *make_customer_values()[1:]))
    customers += [
        (key, *make_customer_values())
        for key in range(-3, N_CUSTOMERS)
        if key not in (HOT_CUSTOMER, 2)
    ]
    products = [
        (key, *make_product_values())
        for key in [*range(-2, N_PRODUCTS), *range(0, N_PRODUCTS, 3), *[0] * 20]
    ]
    products += [
        (key, "Arvo", "Road", "elite", "L", Decimal(9000), Decimal(7000))
        for key in range(1, 7)
    ]
    products.append((-(2**63), "Rare", "City", "elite", "L", None, None))
    products.append(
        (
            2**63 - 1,
            "Belt",
            "City",
            "elite",
            "L",
            Decimal("9999999999.99"),
            Decimal("-0.01"),
        )
    )

    orders, items = [], []
    for order_id in range(N_ORDERS):
        recorded_at = sample_timestamp()
        if order_id < 4:
            orders.append(
                (
                    order_id,
                    order_id + 2,
                    recorded_at.date(),
                    "Approved",
                    True,
                    recorded_at,
                )
            )
            basket = rng.sample(range(N_PRODUCTS), 285 + 6 * order_id) + [2**63 - 1]
        else:
            orders.append((order_id, *make_order_values(recorded_at), recorded_at))
            basket = [
                rng.randrange(-3, rng.choice([9, 9, N_PRODUCTS + 5]))
                for _ in range(rng.randrange(5))
            ]
        for item_no, product_id in enumerate(basket):
            item_recorded_at = recorded_at + timedelta(
                seconds=rng.choice([0, 0, 0, -600, -600.000001, 3600, 3600.000001])
            )
            item_order_id = order_id if rng.random() < 0.98 else N_ORDERS + order_id
            items.append(
                (
                    item_order_id,
                    item_no,
                    *inject_noise(product_id, rng.choice([1, 2, 9, 40, 0, -2])),
                    item_recorded_at,
                )
            )
    items += [(0, item_no, 1, 2**31 - 1, START) for item_no in (1000, 1001)] + [
        (0, -1, -(2**63), None, START)
    ]

    tables = {
        "raw_customer": add_duplicates(customers),
        "raw_product": add_duplicates(products),
        "raw_orders": add_duplicates(orders),
        "raw_order_items": items + rng.choices(items, k=200),
        "order_updates": add_duplicates(
            [
                (
                    key,
                    rng.randrange(N_ORDERS - 150, N_ORDERS + 20),
                    rng.choice(OPERATIONS),
                    updated_at,
                    *make_order_values(updated_at),
                )
                for key, updated_at in enumerate(
                    rng.choices([sample_timestamp() for _ in range(9)], k=300)
                )
            ]
        ),
        "customer_updates": add_duplicates(
            [
                (
                    key,
                    sample_customer_id(),
                    rng.choice(OPERATIONS),
                    sample_timestamp(),
                    *make_customer_values(),
                )
                for key in range(600)
            ]
        ),
    }
    return {**tables, "csv_lines": _generate_csv_lines(tables, rng)}


def _generate_csv_lines(tables: dict[str, list[tuple]], rng: Random) -> list[tuple]:
    def format_field(value: object) -> str:
        if value is None:
            return ""
        text = (
            str(value).lower()
            if isinstance(value, bool)
            else str(value).replace("\n", " ")
        )
        needs_quotes = text == "" or "," in text or '"' in text or rng.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [("notes.csv", "notes", 2, 'ignored"')]
    for table in TABLES:
        column_names = table.csv_schema.names
        for file_index, line_ending in enumerate(["\r", "", "\r"]):
            file_lines = [",".join(f'"{name}"' for name in column_names)]
            for row in rng.choices(tables[table.raw_name], k=200):
                fields = [format_field(value) for value in row[: len(column_names)]]
                if rng.random() < 0.2:
                    fields[rng.randrange(len(fields))] = rng.choice(
                        [*MALFORMED_FIELDS, "", "", "3"]
                    )
                file_lines.append("" if rng.random() < 0.02 else ",".join(fields))
            file_name = f"{table.csv_kind}_{file_index}.csv"
            lines += [
                (file_name, table.csv_kind, line_no, text + line_ending)
                for line_no, text in enumerate(file_lines, 1)
            ]
    return [(line_id, *line) for line_id, line in enumerate(lines, 1)]
