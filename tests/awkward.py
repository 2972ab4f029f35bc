"""Generate random raw tables with many nulls, duplicates, ties, hot keys and malformed values.

All names, addresses and corrupted strings are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from revtide.sources import schemas

PLANS = [
    "Team",
    "team",
    " TEAM ",
    "Starter",
    "scale UP",
    "élite",
    "Team\t",
    'A, "b"',
    "A",
    "A,team",
    " ",
    "",
    None,
]
COUNTRIES = [
    "USA",
    "US",
    "DE",
    "Germany",
    "germany",
    "USA ",
    "NA",
    "Unknown",
    "Korea, Republic of",
    "",
    None,
]
NAMES = [
    "Ana",
    " Zoë ",
    'Jo "J" Li',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#1",
    "back\\",
    "😀",
    "NA",
    "",
    None,
]
BAD_DATES = [
    None,
    "",
    "tbd",
    "31/01/2024",
    "2024-13-05",
    "2023-02-29",
    "0000-00-00",
    "2024-1-5",
    " 2024-01-05",
]
TIMES = [
    " 18:23:09",
    "T18:23:09Z",
    "T18:23:09.250Z",
    "T18:23:09-08:00",
    "T03:00:00+09:00",
    "T00:10+05:30",
]
BAD_JSON = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "timeout",
    '{"exchange_rate": 1.',
    '{"exchange_rate": 1} x',
    '[{"a": 1}]',
]
RATES = [
    1,
    1,
    1,
    1,
    1,
    1.1,
    "0.85",
    1.0000005,
    160.25,
    2e-3,
    0,
    -1,
    None,
    "pending",
    1e9,
    True,
]
TAXES = [0, 0, 0, 0.2, 0.2, "0.19", None, 19, -1, -3, "exempt"]
AMOUNTS = [
    "120",
    "120",
    "240",
    "240",
    "600",
    "1.50",
    "121.50",
    "7200.06",
    "0",
    "-120",
    "-240",
    "999999999.99",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for each raw table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    changes = [
        generator.change(change_id)
        for change_id in generator.sample(range(10_000), 250)
    ]
    return {
        "users": [generator.user(i) for i in range(5, 130)],
        "subscriptions": generator.with_copies(
            [term for _ in range(150) for term in generator.run_of_terms()]
        ),
        "billing_orders": generator.with_copies(
            [(*generator.order(), generator.instant()) for _ in range(700)]
        ),
        "subscription_changes": generator.with_copies(changes),
        "order_files": [
            (f"file {i}.csv", generator.instant(), generator.csv_text())
            for i in range(40)
        ],
    }


class _RandomDataGenerator(random.Random):
    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows

    def identifier(self, prefix, cardinality):
        return self.choices(
            [f"{prefix}{self.randrange(cardinality)}", f"{prefix}0", None, ""],
            [80, 12, 6, 2],
        )[0]

    def day(self):
        return date(
            self.randint(2022, 2026), self.randint(1, 12), self.choice([1, 1, 1, 28])
        )

    def instant(self):
        return datetime(2022, 10, 31, 23, 30) + timedelta(
            days=61 * self.randrange(25), hours=self.randrange(2)
        )

    def date_text(self, day):
        variants = [
            day.isoformat(),
            day.isoformat() + self.choice(TIMES),
            self.choice(BAD_DATES),
        ]
        return self.choices(variants, [82, 13, 5])[0]

    def user(self, index):
        names = self.choice(NAMES), self.choice(NAMES)
        return (
            f"c{index}",
            *names,
            f"u{index}@example.com",
            self.choice(COUNTRIES),
            self.date_text(self.day()),
        )

    def run_of_terms(self):
        customer_id = self.identifier("c", 110)
        start = self.day()
        for _ in range(self.choice([1, 1, 2, 3, 6])):
            year, month = divmod(
                start.year * 12
                + start.month
                - 1
                + self.choice([12, 12, 12, 1, 3, 24, 0, -2]),
                12,
            )
            end = date(year, month + 1, start.day)
            raw_end_date = "2099-12-31" if self.random() < 0.02 else self.date_text(end)
            subscription_id = self.choices(
                [f"s{self.randrange(500)}", "s0", None, ""], [94, 1, 4, 1]
            )[0]
            licenses = self.choice([1, 1, 2, 3, 50, 0, -1, None])
            yield subscription_id, customer_id, self.choice(
                PLANS
            ), licenses, self.date_text(start), raw_end_date
            start = end

    def order(self):
        fields = {
            "currency": self.choice(["EUR", "eur", "USD", "", None]),
            "exchange_rate": self.choice(RATES),
            "tax_percentage": self.choice(TAXES),
            "payout": {"currency": "GBP", "exchange_rate": 3},
        }
        sampled_fields = {
            key: fields[key]
            for key in self.sample(sorted(fields), 4)
            if self.random() < 0.95
        }
        metadata = (
            self.choice(BAD_JSON)
            if self.random() < 0.05
            else json.dumps(sampled_fields, indent=self.choice([None, 1]))
        )
        amount = self.choice(AMOUNTS)
        ids = self.identifier("o", 600), self.identifier("s", 520)
        return *ids, self.date_text(self.day()), amount and Decimal(amount), metadata

    def change(self, change_id):
        changed_at = datetime(2026, 8, self.randint(1, 6))
        change_type = self.choice(
            ["insert", "update", "update", "update", "delete", "DELETE"]
        )
        unchanged_values = ("c1", "Team", None, "2024-01-01", "2025-01-01")
        values = self.choice(
            [next(self.run_of_terms())[1:]] * 3 + [unchanged_values] * 2 + [(None,) * 5]
        )
        subscription_id = self.identifier("s", self.choice([20, 520])) or "s1"
        return change_id, changed_at, change_type, subscription_id, *values

    def csv_text(self):
        header = self.sample(
            [*schemas.ORDERS.names, "channel"], self.choice([6, 6, 6, 6, 6, 5])
        )
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(header)
        for _ in range(self.choice([0, 3, 12])):
            values = dict(
                zip(schemas.ORDERS.names, self.order(), strict=True), channel="web"
            )
            if self.random() < 0.1:
                values["gross_amount"] = self.choice(
                    ["12,50", "€12.50", " 5", "1.234", "5.", "1" * 17]
                )
            fields = [values[name] for name in header]
            writer.writerow(
                self.choices([fields, fields[:-1], [*fields, ""], []], [85, 5, 5, 5])[0]
            )
        content = self.choice(["", "", "\ufeff"]) + buffer.getvalue()
        return (
            content[: self.randrange(len(content))] if self.random() < 0.2 else content
        )
