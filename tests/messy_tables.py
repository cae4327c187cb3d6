"""Generate a small dataset of edge-case rows. All names, addresses and numbers are fictitious.

Values are sampled from short lists, so ties, boundary values, nulls and dangling foreign keys are
common. Keys are skewed: id 1 gets a third of all references to a user, auction, lot or invoice.
"""

import random
from datetime import datetime, timedelta

from gavelpost.domain import KINDS
from tests.support import NOW

EMAILS = [
    None,
    "",
    "0",
    " ",
    "none",
    "a@b",
    "x@example.com\n",
    "Å@example.com",
    "å@example.com",
]
SHARED_EMAILS = ["desk@example.com", " Desk@Example.com ", "DESK@example.com"]
PHONES = [
    None,
    "",
    "n/a",
    "000-0000",
    "555 01",
    "(555) 010-0001",
    "5550100001",
    "555.010.0002",
]
TEXTS = [
    None,
    "",
    "0",
    "007",
    " x ",
    "\\N",
    "a\tb",
    'say "hi"',
    "l1\r\nl2\n",
    "\\",
    "\\\\n",
    "配送",
]
AMOUNTS = [
    0,
    0.005,
    1.005,
    10,
    10,
    33.3333,
    100,
    100,
    100,
    250.125,
    9000,
    -10.005,
    None,
]
TIME_ZONES = [
    "America/New_York",
    "Europe/Berlin",
    "Asia/Kolkata",
    "europe/berlin",
    "+02:00",
    None,
]
TEMPLATE_KEYS = [f"{kind}_reminder" for kind in KINDS] + [
    "Late_Notice",
    "Payment_Reminder",
    None,
]
TEMPLATE_TOKENS = [
    *"{username} {balance} {lots} {deadline} {Email} { } %s$1".split(),
    "{ lots }",
]
DST_TRANSITIONS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30, 0, 900_000),
]


def generate_messy_rows(seed):
    """Return random rows for every declared table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_flag():
        return choice([True] * 6 + [False, None])

    def random_foreign_key(max_id):
        return 1 if rng.random() < 1 / 3 else rng.randint(-1, max_id + 1)

    def random_time(first_day, last_day):
        aligned_time = NOW + timedelta(
            hours=12 * rng.randint(2 * first_day, 2 * last_day)
        )
        return aligned_time + timedelta(
            seconds=choice([0, 0, 0, 0, 0.5, -0.000001, 1800, 3600.5])
        )

    def random_nullable_time(first_day, last_day):
        return choice(
            [None, choice(DST_TRANSITIONS)] + [random_time(first_day, last_day)] * 14
        )

    def make_invoice():
        return {
            "invoice_no": choice(TEXTS),
            "account_id": random_foreign_key(12),
            "bidder_id": random_foreign_key(30),
            "invoice_status_id": choice([1, 1, 1, 2, 2, 2, 3, None]),
            "bid_total": choice(AMOUNTS),
            "buyers_premium": choice([0, 0, 15, 0.005, 2.625] * 3 + [None]),
            "tax": choice([0, 0, 8.05] * 4 + [None]),
            "shipping_fees": choice([None, None, 12.505]),
            "extra_charges": choice([None, None, -0.005]),
            "total_payment": choice(AMOUNTS + [None] * 6),
            "cash_discount": choice([True, False, None]),
            "auction_id": choice([random_foreign_key(40)] * 5 + [None]),
            "invoice_date": random_nullable_time(-95, 2),
            "paid_on": random_nullable_time(-60, 2),
            "replaces_id": choice([None, rng.randint(1, 320), rng.randint(1, 6)]),
            "note": choice(TEXTS),
        }

    def make_account():
        entries = [
            {"template_key": choice(TEMPLATE_KEYS), "disabled": random_flag()}
            for _ in range(2)
        ]
        templates = choice([None, [], entries, [*entries, None]])
        return {
            "active": random_flag(),
            "time_zone": choice(TIME_ZONES),
            "email_templates": templates,
        }

    def make_auction_parameters(account_id):
        return {
            "account_id": account_id,
            "cash_discount": choice([None, 0, 2.5, 3.3333]),
            "reg_reminder_email": choice([None, -12, 0, 12, 24, 24, 72, 96, 96]),
            "payment_frequency_hours": choice([None, -1, 0, 1, 12, 24, 72]),
            "pickup_frequency_hours": choice([None, -1, 0, 12, 24, 72]),
        }

    def make_user(index):
        return {
            "username": choice(TEXTS),
            "email": choice(
                [choice(EMAILS), choice(SHARED_EMAILS), f"u{index // 2}@example.com"]
            ),
            "user_status_id": choice([1] * 8 + [2, None]),
            "flag": choice([0] * 6 + [1, 2, 3, None]),
            "phone": choice([choice(PHONES), f"555 02{(index + 1) // 2:02d}"]),
        }

    def make_reminder_state():
        interval = choice([None, 0, -24, 12, 24, 24, 72, 72])
        return {
            "last_run": choice([None, random_nullable_time(-4, 1)] * 2),
            "script_interval_hours": interval,
        }

    def make_reminder_run(index):
        run_at = random_time(-20, 0)
        last_run = choice(
            [None, run_at - timedelta(hours=choice([-12, 0, 12, 24, 24, 96]))]
        )
        run_id = f"{index // 2:03d}" if index % 2 else str(index // 2)
        timestamps = {"run_at": run_at, "last_run": last_run}
        return (
            make_reminder_state()
            | timestamps
            | {"run_id": run_id, "kind": choice(KINDS)}
        )

    def make_auction():
        return {
            "account_id": random_foreign_key(12),
            "auction_status_id": choice([1, 1, 1, 2, 2, 3, None]),
            "auction_type": choice(
                ["live", "hybrid", "timed"] * 4 + ["Live", "timed ", None]
            ),
            "start_date_gmt": random_nullable_time(-5, 6),
            "sale_no": choice(TEXTS),
            "has_cache": random_flag(),
            "category": choice(["art", "wine", None]),
        }

    def make_auction_lot_item():
        return {
            "auction_id": random_foreign_key(40),
            "lot_item_id": random_foreign_key(80),
            "lot_status_id": choice([1, 2, 2, 3, 3, 4, None]),
            "end_date_gmt": choice([None, random_time(-1, 6), random_time(-1, 6)]),
        }

    def make_invoice_item():
        foreign_keys = {
            "invoice_id": random_foreign_key(300),
            "lot_item_id": random_foreign_key(80),
        }
        return foreign_keys | {"active": random_flag(), "hammer_price": choice(AMOUNTS)}

    def make_registration():
        foreign_keys = {
            "auction_id": random_foreign_key(40),
            "user_id": random_foreign_key(30),
        }
        return foreign_keys | {
            "registered_on": random_nullable_time(choice([-40, -6]), 0)
        }

    def make_invoice_change(change_id):
        operation = choice(["insert", "update", "update", "delete", "DELETE"])
        cdc_metadata = {
            "change_id": change_id,
            "op": operation,
            "changed_on": random_time(-1, 31),
        }
        return cdc_metadata | {"invoice_id": random_foreign_key(330)} | make_invoice()

    def make_templates(owner_column, num_owners):
        def random_template_text():
            return choice(
                [None, "".join(rng.choices(TEMPLATE_TOKENS, k=rng.randint(0, 5)))]
            )

        return [
            {
                owner_column: owner_id,
                "template_key": key,
                "subject": random_template_text(),
                "body": random_template_text(),
            }
            for owner_id in range(1, num_owners + 1)
            for key in rng.sample(TEMPLATE_KEYS[:-1], 3)
        ]

    def add_duplicates_and_shuffle(rows):
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    overlapping_registrations = [
        make_registration() | {"auction_id": auction_id, "user_id": user_id}
        for auction_id in (5, 6, 7)
        for user_id in rng.sample(range(1, 16), 12)
    ]
    return {
        "accounts": [{}] + [make_account() for _ in range(11)],
        "auction_parameters": [{}]
        + [make_auction_parameters(account_id) for account_id in (*range(2, 11), 13)],
        "reminder_state": [
            make_reminder_state() | {"account_id": account_id, "kind": kind}
            for account_id in range(2, 14)
            for kind in rng.sample([*KINDS, "newsletter"], 3)
        ],
        "reminder_run": [make_reminder_run(index) for index in range(120)],
        "users": [{}] + [make_user(index) for index in range(29)],
        "auction": [{}] + [make_auction() for _ in range(39)],
        "auction_bidder": add_duplicates_and_shuffle(
            [make_registration() for _ in range(500)] + overlapping_registrations
        ),
        "lot_item": [
            {"account_id": random_foreign_key(12), "active": random_flag()}
            for _ in range(80)
        ],
        "auction_lot_item": [make_auction_lot_item() for _ in range(150)],
        "invoice": [make_invoice() for _ in range(300)],
        "invoice_item": [make_invoice_item() for _ in range(400)],
        "invoice_change": add_duplicates_and_shuffle(
            [make_invoice_change(change_id) for change_id in range(500)]
        ),
        "account_wording": make_templates("account_id", 13),
        "auction_wording": make_templates("auction_id", 20),
    }
