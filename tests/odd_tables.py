"""Generate small tables of edge-case rows. All values, including malformed ones, are synthetic.

Each value is sampled from a small pool of edge cases, so that ties, nulls, boundary values and
duplicates occur together.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from crmloom.queries.defaults import HOUSE_ACCOUNT_ID
from tests.support import make_page

ACCOUNTS = [
    "A1",
    "A1",
    "A1",
    "A2",
    "a1",
    "A3",
    "A4",
    "A5",
    "A6",
    "gone",
    "",
    HOUSE_ACCOUNT_ID,
    None,
]
OWNERS = [
    "S1",
    "S2",
    "V1",
    "V2",
    "M1",
    "R1",
    "N1",
    "s1",
    "queue",
    "",
    "～",
    "\U0001f600",
    None,
]
LEADS = (
    ["hot"] * 20
    + [f"L{number}" for number in range(36)]
    + ["l1", "", "\U0001f600", None]
)
REGIONS = ["Europe", "Asia", None]
FIELDS = ["Owner"] * 5 + ["Status"] + ["ownerAssignment"] * 3 + ["owner", None]
TEXTS = ['say "hi", \\', " padded ", "two\r\nlines", "", "é\U0001f600", "null", None]
AMOUNTS = [
    "0.00",
    "-5.25",
    "10.10",
    "99.99",
    "1200.00",
    "7000.50",
    "9999999999999999.99",
    None,
]
CURRENCIES = ["USD", "USD", "USD", "EUR", "usd", None]
STAGES = ["Closed Won"] * 5 + [
    "Closed Lost",
    "Closed Lost",
    "Quoted",
    "closed won",
    None,
]
DAYS = [
    date(2023, 5, 5),
    date(2024, 3, 10),
    date(2024, 3, 31),
    date(2024, 4, 1),
    date(2024, 5, 1),
    date(2024, 6, 30),
    date(2024, 11, 3),
    date(2025, 1, 1),
    date(2025, 3, 9),
    date(2025, 3, 31),
    date(2025, 4, 1),
]
# Cover both sides of midnight, gaps of exactly 30 minutes, and the hour skipped by daylight saving.
TIME_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 0, 90, 120, 150, 180)] + [
    timedelta(microseconds=-1),
    timedelta(minutes=210, microseconds=1),
]
BAD_TIMESTAMPS = [
    "2024-04-01T10:00:00.123+0000",
    "2024-04-01T10:00:00.000Z",
    "2024-4-1T10:00:00.000+0000",
    "2024-02-30T10:00:00.000+0000",
    "2024-04-01T24:00:00.000+0000",
    "2024-04-01T10:00:00.000+0000\n",
    "",
    None,
]
BAD_DATES = [
    "2024-4-1",
    " 2024-04-01",
    "2025-02-29",
    "2024-04-01T00:00:00",
    "٢٠٢٤-04-01",
    "",
    None,
]
BAD_BODIES = [
    None,
    "",
    "<html>down</html>",
    "null",
    '[{"records": []}]',
    '{"records": null}',
    '{"Records": []}',
    '{"records": {"Id": "X"}}',
    '{"records": [{"Id": "X"}]',
    '{"records": [{"Id": "X"}]} trailing',
    '{"records": []}, {"records": []}',
    "{'records': []}",
]
ROSTER = [
    ("S1", "Ash", "Admin"),
    ("S1", "Ash Again", "SDR Owner"),
    ("S2", None, "SDR Owner"),
    ("V1", 'Cy, "the closer"', "Sales Owner"),
    ("V2", "", "Sales Owner"),
    ("M1", " Em\n", "Admin"),
    ("R1", "Ro", "Renewals"),
    ("N1", "Nu", "Admin"),
    ("N1", "Nu", None),
    ("s1", "Lower", "sdr owner"),
    (" queue", "Padded", "Admin"),
    (None, "Blank", "Admin"),
]
PARENT_ACCOUNT_IDS = {
    "A1": "A2",
    "A2": "A3",
    "A3": "gone",
    "a1": None,
    "A4": "A5",
    "A5": "A4",
    "A6": "A5",
    "": "",
    HOUSE_ACCOUNT_ID: "a1",
}
METADATA = {"type": "Thing", "url": "/things/1"}


def make_edge_case_tables(seed):
    """Return a mapping from each table name to its generated rows, as a list of dicts."""
    generator = _RandomDataGenerator(seed)
    choice = generator.choice
    record_type_names = [
        "Main Opportunity",
        "Main Opportunity",
        "main opportunity",
        None,
    ]
    return {
        "opportunity": [generator.deal(f"D{i}") for i in range(200)],
        "forecast": [
            {**row, "forecast_id": f"F{i}"}
            for i, row in enumerate(generator.forecasts(250))
        ],
        "lead_history": generator.with_repeats(
            [generator.log_row(i) for i in range(500)]
        ),
        "opportunity_feed": generator.with_repeats(
            [generator.delivery(i) for i in range(150)]
        ),
        "response_pages": [generator.saved_page(i) for i in range(120)],
        "crm_account": [
            {
                "account_id": account_id,
                "account_name": choice(TEXTS),
                "region": choice(REGIONS),
                "parent_account_id": parent_id,
            }
            for account_id, parent_id in PARENT_ACCOUNT_IDS.items()
        ],
        "crm_lead": [
            {"lead_id": lead_id}
            | {
                owner_col: choice(OWNERS)
                for owner_col in ("sdr_owner_id", "sales_owner_id", "owner_id")
            }
            for lead_id in dict.fromkeys(LEADS[:45])
        ],
        "crm_user": [
            {
                "user_id": user_id,
                "user_name": choice(TEXTS),
                "user_region": choice(REGIONS),
            }
            for user_id in OWNERS[:7]
        ],
        "record_type": [
            {"record_type_id": f"T{i}", "record_type_name": name}
            for i, name in enumerate(record_type_names)
        ],
        "sales_members": [
            {"row_no": i, "member_id": member_id, "member_name": name, "team": team}
            for i, (member_id, name, team) in reversed(list(enumerate(ROSTER)))
        ],
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def moment(self):
        return datetime.combine(self.choice(DAYS), time()) + self.choice(TIME_OFFSETS)

    def amount(self):
        text = self.choice(AMOUNTS)
        return text and Decimal(text)

    def timestamp_text(self):
        if self.random() < 0.25:
            return self.choice(BAD_TIMESTAMPS)
        return f"{self.moment():%Y-%m-%dT%H:%M:%S}.000+0000"

    def date_text(self):
        return (
            self.choice(BAD_DATES)
            if self.random() < 0.2
            else self.choice(DAYS).isoformat()
        )

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows

    def deal(self, opportunity_id):
        return {
            "opportunity_id": opportunity_id,
            "account_id": self.choice([*ACCOUNTS, "quiet", "young"]),
            "opportunity_name": self.choice(TEXTS),
            "stage_name": self.choice(STAGES),
            "created_date": self.maybe(self.moment()),
            "close_date": self.maybe(self.choice(DAYS)),
            "amount": self.amount(),
            "owner_id": self.choice(OWNERS),
            "record_type_id": self.choice(
                ["T0"] * 8 + ["T1", "T2", "T3", "gone", None]
            ),
            "currency_iso_code": self.choice(CURRENCIES),
            "opportunity_type": self.choice(["New", "Renewal", None]),
            "ramp_up_years": self.choice([0.0, 1.5, float("nan"), float("inf"), None]),
            "business_line": self.choice(["Drives", "Drives ", None]),
        }

    def forecasts(self, count):
        rows = [
            {
                "account_id": self.choice(ACCOUNTS),
                "created_date": self.maybe(self.moment()),
                "forecast_date": self.maybe(self.choice(DAYS)),
                "amount": self.amount(),
                "created_by_id": self.choice(OWNERS),
                "currency_iso_code": self.choice(CURRENCIES),
                "business_line": self.choice(["Drives", None]),
                "product_family": self.choice(["Probes", "probes", "a.b`c", None]),
            }
            for _ in range(count)
        ]
        recent_forecast = {"account_id": "young", "created_date": datetime(2025, 3, 31)}
        return self.with_repeats([*rows, recent_forecast])

    def log_row(self, index):
        return {
            "history_id": f"{self.choice('Hh')}{index}",
            "lead_id": self.choice(LEADS),
            "field_name": self.choice(FIELDS),
            "old_value": self.choice(OWNERS),
            "new_value": self.choice(OWNERS + ["S1", "V1", None] * 2),
            "data_type": self.choice(["EntityId"] * 10 + ["Text", None]),
            "created_by_id": self.choice(OWNERS),
            "created_date": self.maybe(self.moment()),
            "landed_at": self.moment(),
        }

    def delivery(self, delivery_id):
        def make_parent_ref(**fields):
            return self.maybe({"attributes": self.maybe(METADATA), **fields})

        opportunity_id = self.choice(
            ["D0", f"D{self.randrange(175, 215)}", f"D{self.randrange(40)}"]
        )
        return self.deal(self.maybe(opportunity_id)) | {
            "delivery_id": delivery_id,
            "received_at": self.moment(),
            "modified_at": self.maybe(self.moment()),
            "is_deleted": self.choice([False, False, False, None, True]),
            "created_date": self.timestamp_text(),
            "close_date": self.date_text(),
            "attributes": self.maybe(METADATA),
            "account_ref": make_parent_ref(
                name=self.choice(TEXTS), parent=make_parent_ref(name=self.choice(TEXTS))
            ),
            "owner_ref": make_parent_ref(name=self.choice(TEXTS)),
            "tag_list": self.choice([None, [], ["b", None, "a", "b"]]),
        }

    def saved_page(self, page_id):
        run_id = self.randrange(16)
        object_name = ["Opportunity", "Forecast__c", "LeadHistory", "Contact"][
            run_id % 4
        ]
        page_names = ["first", "first", "p1", "p2", "P2", "p3"]
        response = {
            "totalSize": self.choice([0, 4, 9, None]),
            "done": self.choice([True, False, "true", 1, None]),
            "nextRecordsUrl": self.choice(
                [*(f"/q/{name}" for name in page_names), "p1", "/q/", None]
            ),
            "records": [self.record(object_name) for _ in range(self.randrange(10))],
        }
        body = json.dumps(
            response, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        if page_id % 5 == 0:
            body = BAD_BODIES[page_id // 5 % len(BAD_BODIES)]
        return make_page(
            page_id,
            self.choice(page_names),
            body,
            object_name=object_name,
            run_id=run_id,
        )

    def record(self, object_name):
        def make_parent_ref(**fields):
            return self.maybe({"attributes": METADATA, **fields})

        choice = self.choice
        amount = choice([0, -5.25, 1.5e3, 12, None])
        fields = {
            "Opportunity": {
                "AccountId": choice(ACCOUNTS),
                "Account": make_parent_ref(Name=choice(TEXTS)),
                "Name": choice(TEXTS),
                "StageName": choice(STAGES),
                "CloseDate": self.date_text(),
                "Amount": amount,
                "OwnerId": choice(OWNERS),
                "Owner": choice(
                    [
                        make_parent_ref(Name=choice(TEXTS), UserRegion__c="East"),
                        "not an object",
                    ]
                ),
                "RecordType": make_parent_ref(
                    Name=choice(["Main Opportunity"] * 5 + ["Sub"])
                ),
                "CurrencyIsoCode": choice(CURRENCIES),
                "Ramp_up_time_years__c": choice([1, 0.5, None]),
            },
            "Forecast__c": {
                "Account__c": choice(ACCOUNTS),
                "Account__r": make_parent_ref(Name=choice(TEXTS), Region__c="North"),
                "Date__c": self.date_text(),
                "Amount__c": amount,
                "CurrencyIsoCode": choice(CURRENCIES),
            },
            "LeadHistory": {
                "LeadId": choice(LEADS),
                "Field": choice(["Owner", "Owner", "ownerAssignment", "Status"]),
                "OldValue": choice(OWNERS),
                "NewValue": choice(OWNERS),
                "DataType": "EntityId",
                "Lead": make_parent_ref(
                    OwnerId=choice(OWNERS), Owner=make_parent_ref(Name=choice(TEXTS))
                ),
            },
        }.get(object_name, {})
        extra_fields = [
            {},
            {"Tags": [{"attributes": 1}]},
            {"a.b": 1, "a": {"b": None, "B": {}, "": 2}},
        ]
        record = {
            "attributes": METADATA,
            "Id": self.maybe(f"R{self.randrange(120)}"),
            "CreatedDate": self.timestamp_text(),
            **fields,
            **choice(extra_fields),
        }
        return {key: value for key, value in record.items() if self.random() > 0.03}
