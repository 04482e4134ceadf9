"""Randomly generated test exports with deliberately corrupted values.

Values are drawn from small pools to produce duplicate keys, tied amounts and exact threshold values.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from tests.builders import (
    make_change,
    make_delivery,
    make_filing,
    make_invoice,
    make_vendor,
    make_vendor_update,
    write_exports,
)

NULL_VALUES = [None, "", "NA", "#N/A N/A", "null", "-nan", "1.#IND", "<NA>"]
EDGE_CASE_DATES = [
    "2024-02-30",
    "01/02/2024",
    " 2024-02-29 ",
    "2024-1-5",
    "2024",
    "2024-05-01\n",
    "0000-01-01",
    "1999-12-31",
]
EDGE_CASE_DATES += [
    "2024-05-01 10:00",
    "\t2024-05-01",
    "2025-03-31",
    "2025-04-01",
    "2023-03-31",
    "2031-01-01",
    "TBD",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "1e3",
    "1.5E-2",
    " 12 ",
    "+7",
    ".5",
    "5.",
    "0.005",
    "-0.005",
    "1.994999",
    "-1000",
]
EDGE_CASE_NUMBERS += [
    "1,000",
    "₹5",
    "(5)",
    "inf",
    "Infinity",
    "1d",
    "0x10",
    "१२",
    "1e",
    "1 2",
    "12\n",
    "1_0",
]
EDGE_CASE_NUMBERS += ["1e15", "99999999999.99", "1e999"]
EDGE_CASE_TEXTS = [
    " ",
    "na",
    "Ünï 名",
    "😀",
    "～",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "#note",
    " padded ",
]
GSTINS = [
    f"{state}ABCDE{number}F1Z{check_char}"
    for state in (41, 42)
    for number in range(1230, 1242)
    for check_char in "5A"
]


def write_edge_case_exports(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def corrupt_row(row: dict, rate: float = 0.06) -> dict:
        for column in row:
            if rng.random() < rate:
                is_number = isinstance(row[column], (int, float, Decimal))
                edge_cases = (
                    EDGE_CASE_DATES
                    if column.endswith("_date")
                    else EDGE_CASE_NUMBERS if is_number else EDGE_CASE_TEXTS
                )
                row[column] = choice(
                    choice(
                        [
                            NULL_VALUES,
                            edge_cases,
                            edge_cases,
                            [f"{row[column]} ", str(row[column]).lower()],
                        ]
                    )
                )
        return row

    def generate_vendor_id() -> str:
        return choice(["V1", f"V{rng.randint(2, 6)}", f"V{rng.randint(1, 45)}"])

    def generate_date() -> date:
        return date(2025, 4, 20) - timedelta(
            choice([rng.randrange(800), 11 * rng.randrange(25)])
        )

    def generate_vendor(vendor_id: str) -> dict:
        gstin = GSTINS[int(vendor_id[1:])]
        row = make_vendor(
            vendor_id,
            category=choice(["Packaging", "Packaging", "Freight", "freight", "Zinc"]),
            state=choice(["North", "South"]),
            gstin=choice(
                [gstin] * 6 + [f"\t{gstin.lower()}\N{NBSP}", gstin[1:], f"{gstin}\n"]
            ),
            payment_terms_days=choice([15, 30, 45, 30.0, 30.5, 3e9, -5]),
            contact_email=choice(
                [
                    f"desk{rng.randrange(60)}@firm.example",
                    " DESK1@firm.example",
                    "not given",
                ]
            ),
        )
        return corrupt_row(row)

    def generate_invoice(number: int) -> dict:
        invoice_date = generate_date()
        gst_rate = choice([0, 5, 18, 18])
        amount = choice([1000, 1000, 1010, 990, 1250, 20000, 5_000_000, -500])
        gst = Decimal(amount * gst_rate) / 100 + choice(
            [0] * 6 + [1, Decimal("1.01"), Decimal("0.5")]
        )
        payment_date = choice(
            [
                None,
                *(
                    invoice_date + timedelta(days)
                    for days in (-3, 0, 20, 30, 31, choice([46, 180, 181]))
                ),
            ]
        )
        return make_invoice(
            f"B/{number:04d}",
            generate_vendor_id(),
            invoice_date=invoice_date,
            due_date=invoice_date + timedelta(choice([-2, 0, 30, 45])),
            taxable_amount=amount,
            gst_rate=gst_rate,
            gst_amount=gst,
            total_amount=amount + gst,
            payment_date=payment_date,
            status=choice(["Paid", "Paid", "Late"]) if payment_date else "Pending",
            po_number=f"PO{rng.randrange(5)}",
        )

    def generate_filing(invoice: dict) -> dict:
        gst = invoice["gst_amount"]
        invoice_id = invoice["invoice_id"]
        gst_deltas = [0] * 9 + [
            gst / 100,
            gst / 20,
            gst / 20 + Decimal("0.01"),
            1,
            -1,
            5000,
            Decimal("5000.01"),
        ]
        row = make_filing(
            choice(
                [invoice_id] * 8
                + [invoice_id.replace("/0", "-").lower(), f"OWN{rng.randrange(999)}"]
            ),
            supplier_gstin=GSTINS[int(invoice["vendor_id"][1:])],
            invoice_date=invoice["invoice_date"]
            + timedelta(choice([0, 0, 0, 1, -1, 7, 8])),
            gst_amount=gst + choice(gst_deltas),
            filing_date=invoice["invoice_date"] + timedelta(rng.randint(-5, 90)),
        )
        return corrupt_row(row)

    def generate_delivery() -> dict:
        promised_date = generate_date()
        row = make_delivery(
            generate_vendor_id(),
            delivery_id=f"D{rng.randrange(400)}",
            po_number=f"PO{rng.randrange(6)}",
            promised_date=promised_date,
            actual_date=choice(
                [
                    None,
                    promised_date,
                    promised_date,
                    promised_date - timedelta(1),
                    promised_date + timedelta(1),
                ]
            ),
            quantity_ordered=choice([32, 32, 32, 100, 0]),
            quantity_delivered=choice([1, 32, 32, 33, 100]),
            quality_score=choice([0, 4.5, 4.9, 5, 9.8]),
            defect_rate_pct=choice([0, 0.5, 2, 20]),
        )
        return corrupt_row(row)

    def assign_random_line_numbers(rows: list[dict]) -> list[dict]:
        return [
            row | {"line_no": line_no}
            for row, line_no in zip(rows, rng.sample(range(10**7), len(rows)))
        ]

    def generate_changes(rows: list[dict]) -> list[dict]:
        changes = [
            make_change(change_no, rng.randint(1, 4), row, rng.random() < 0.25)
            for change_no, row in enumerate(rows)
        ]
        return rng.sample(changes + changes[:15], len(changes) + 15)

    invoices = [generate_invoice(rng.randrange(1500)) for _ in range(700)]
    changed_invoices = [generate_invoice(rng.randrange(120)) for _ in range(160)]
    vendor_updates = [
        make_vendor_update(
            change_no,
            str(date(2024, 1, 1) + timedelta(55 * rng.randrange(9))),
            generate_vendor(generate_vendor_id()),
        )
        for change_no in range(60)
    ]
    return write_exports(
        folder,
        vendors=assign_random_line_numbers(
            [
                generate_vendor(f"V{number}")
                for number in [*range(1, 41), *range(20, 30), 46, 47]
            ]
        ),
        invoices=assign_random_line_numbers(
            [corrupt_row(dict(invoice)) for invoice in invoices] + invoices[:10]
        ),
        gstr2a=assign_random_line_numbers(
            [generate_filing(invoice) for invoice in invoices[:560]]
        ),
        deliveries=[generate_delivery() for _ in range(250)] * 2,
        invoice_updates=generate_changes(
            [corrupt_row(dict(invoice)) for invoice in changed_invoices]
        ),
        gstr2a_updates=generate_changes(
            [
                generate_filing(invoice)
                for invoice in changed_invoices[:60] + invoices[520:600] * 2
            ]
        ),
        vendor_updates=vendor_updates + vendor_updates[:5],
    )
