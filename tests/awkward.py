"""Generate a small, random dataset with far more data quality issues than production data.

All values are synthetic, including the names, access codes and corrupted text.
"""

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests import rows

REPS = [f"{number:06d}" for number in range(1, 9)] + [""]
CUSTOMERS = [
    (f"{code:08d}", f"{store:04d}") for code in range(1, 36) for store in (1, 2, 12)
]
CUSTOMER_KEYS = ["_".join(customer) for customer in CUSTOMERS]
PRODUCTS = [f"P{number}" for number in range(24)] + ["p1", "É", ""]
SECTORS = ["SAO JOAO", "NORTE", "S.J.SUL", "OESTE", "000007"]
SECTOR_SPELLINGS = [
    "São João",
    "Sa\N{COMBINING TILDE}o Joao",
    "\tNORTE ",
    "s.j.sul",
    "OESTE",
    "VAZIO",
    "",
]
ACCESS_CODES = ["abre-te", "sésamo", "chefe", "zona", "outro"]
NAMES = [
    'BAR "DO ZÉ"',
    "\N{NO-BREAK SPACE}PADARIA\t",
    "A\\B\nC\r\nD",
    "]; window.X = [{'a': 1}];",
    "LINHA\N{LINE SEPARATOR}NOVA",
    "\N{GRINNING FACE}" * 30,
    "X" * 26,
    "",
    None,
]
BAD_COORDINATES = [
    None,
    "",
    " 0 ",
    "0.0",
    "n/d",
    "NaN",
    "1e999",
    "-2150000",
    "21°S",
    "\t-21,5",
]
EDGE_DATES = [
    "20250719",
    "20250720",
    "20260321",
    "20260322",
    "20260720",
    "20260721",
    " 20260601 ",
]
BAD_DATES = ["20260231", "2026-3-5", "        ", "2026071", "202607011", None]
STOP_NUMBERS = [-3, 0, 1, 2, 5, 9, 70_000, 70_001, 2**31 - 1]
OPS = (
    ["toggle"] * 8
    + ["move", "remove", "save"] * 3
    + ["leave", "discard", "replace"] * 2
)


class DirtyDataGenerator(Random):
    """Random generator that occasionally injects invalid or edge-case values."""

    def mostly(self, value: object, *alternatives: object) -> object:
        return self.choice(alternatives) if self.random() < 0.06 else value

    def padded(self, code: str) -> str | None:
        return self.mostly(code, None, f" {code}", f"{code}   ", f"{code}\t")

    def flags(self, branch: str) -> dict:
        return {
            "branch": self.mostly(branch, "02", None, f" {branch} "),
            "deleted": self.mostly(" ", "*", None, ""),
        }

    def repeated(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.sample(records, len(records) // 10)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = DirtyDataGenerator(seed)
    return (
        _orders(rng)
        | _generate_master_data(rng)
        | _generate_lookups(rng)
        | _generate_visits(rng)
        | _generate_routes(rng)
    )


def digest(code: str) -> str:
    return hashlib.sha256(code.encode()).hexdigest()


def _orders(rng: DirtyDataGenerator) -> dict:
    headers, items = [], []
    for number in range(620):
        order_id = rng.mostly(f"{number:09d}", f"W{number}", f"{number // 2:09d}", "")
        code, store = CUSTOMERS[0] if number % 3 == 0 else rng.choice(CUSTOMERS)
        order_date = (
            f"{rows.TODAY - timedelta(days=int(500 * rng.random() ** 2)):%Y%m%d}"
        )
        for _ in range(rng.mostly(1, 0, 2, 3)):
            fields = {
                "customer_id": rng.padded(code),
                "store_id": rng.padded(store),
                "rep_id": rng.padded(rng.choice([REPS[0], rng.choice(REPS)])),
                "order_date": rng.mostly(
                    rng.mostly(order_date, *EDGE_DATES), *BAD_DATES
                ),
            }
            headers.append(
                rows.header(rng.padded(order_id), **fields, **rng.flags("01"))
            )
        for _ in range(rng.randrange(7)):
            fields = {
                "product_id": rng.padded(rng.choice(PRODUCTS)),
                "quantity": rng.mostly(Decimal(rng.randrange(-50, 900)) / 100, None),
                "invoice_no": rng.mostly("77", None, "", "   ", "\t"),
            }
            amount = rng.mostly(
                Decimal(rng.randrange(-4000, 20000) * 6) / 100, None, 0, 30, -30
            )
            items.append(
                rows.item(rng.padded(order_id), amount, **fields, **rng.flags("01"))
            )
    return {"order_headers": headers, "order_items": items}


def _generate_master_data(rng: DirtyDataGenerator) -> dict:
    def generate_coordinate(centre: float) -> str | None:
        text = f"{centre + rng.mostly(rng.gauss(0, 0.01), 0, 0, 1.5, 43):.6f}"
        return rng.mostly(rng.choice([text, text.replace(".", ",")]), *BAD_COORDINATES)

    customers = [
        rows.customer(
            rng.padded(code),
            store_id=rng.padded(store),
            customer_name=rng.choice(NAMES),
            city=rng.choice(
                ["Franca", "FRANCA ", "São Tomé", "Ipuã\t", "", None, f"Vila {code}"]
            ),
            latitude=generate_coordinate(-21.5),
            longitude=generate_coordinate(-47.5),
            sales_class=rng.choice(["A", "A", "B", "C ", "a", " ", None]),
            customer_type=rng.choice(["F", "R", "S", None]),
            tax_id=rng.padded(f"TX{code}"),
            listed_rep_id=rng.padded(rng.choice(REPS)),
            blocked=rng.mostly("2", "1", " 1", None, ""),
            **rng.flags(""),
        )
        for code, store in rng.repeated(CUSTOMERS)
    ]
    reps = [
        rows.rep(
            rng.padded(code), rep_name=rng.choice(NAMES), sector=sector, **rng.flags("")
        )
        for code, sector in [
            *zip(REPS, reversed(SECTOR_SPELLINGS)),
            *zip(REPS, SECTOR_SPELLINGS * 2),
        ]
    ]
    reps += [
        rows.rep(REPS[0], sector=SECTOR_SPELLINGS[1]),
        rows.rep(REPS[7], sector=None),
    ]
    products = [
        rows.product(rng.padded(code), description=rng.choice(NAMES), **rng.flags(""))
        for code in rng.repeated(PRODUCTS[2:])
    ]
    return {"customers": customers, "reps": reps, "products": products}


def _generate_lookups(rng: DirtyDataGenerator) -> dict:
    digests = [digest(code) for code in ACCESS_CODES]
    sectors = [
        {
            "sector": name,
            "rep_ids": rng.mostly(rng.choices([*REPS[:6], None], k=3), None, []),
            "region": rng.choice(["LESTE", "LESTE", "CENTRO", "", None]),
            "display_name": rng.choice(["Ana", None]),
            "home_lat": rng.choice([-21.4, -21.4, -21.63, -21.52, 91.0, None]),
            "home_lon": rng.choice([-47.41, -47.55]),
            "digest": rng.choice([digests[0], None]),
            "alias_digests": rng.choice([None, [], [None], [None, digests[1]]]),
        }
        for name in SECTORS
    ]
    exclusions = [
        {
            "kind": "customer",
            "customer_id": CUSTOMERS[4][0],
            "store_id": f"{CUSTOMERS[4][1]} ",
        },
        {"kind": "customer", "customer_id": CUSTOMERS[9][0]},
        {"kind": "sector", "sector": "OESTE"},
        {"kind": "sector"},
        {"kind": "other", "sector": "VAZIO", "holiday": date(2026, 7, 2)},
        {"kind": "holiday", "holiday": date(2026, 7, 21)},
        {"kind": "holiday", "holiday": date(2026, 7, 25)},
        {"kind": "holiday"},
    ]
    viewers = [
        {
            "viewer_id": viewer_id,
            "role": rng.choice(
                ["management", "regional", "regional", "rep", "Rep", None]
            ),
            "region": rng.choice(["LESTE", "leste", "", None]),
            "rep_id": rng.choice([*REPS, None]),
            "digest": rng.choice([*digests[:4], digest(""), None]),
        }
        for viewer_id in range(24)
    ]
    requests = [
        rows.make_request(
            rng.choice(
                ["sector_login"] * 4 + ["manager_login", "link", "link", "other", None]
            ),
            requested_at=datetime(2026, 7, 1, 9) + timedelta(minutes=rng.randrange(25)),
            rep_id=rng.padded(rng.choice([REPS[0], rng.choice(REPS)])),
            sector=rng.choice([*SECTORS, *SECTOR_SPELLINGS, "000008", None]),
            access_code=rng.choice(
                [*ACCESS_CODES, " ABRE-TE\t", "SÉSAMO", "sesamo", "x", " ", "", None]
            ),
        )
        for _ in range(400)
    ]
    return {
        "sectors": sectors,
        "exclusions": exclusions * 2,
        "viewers": viewers,
        "access_requests": rng.repeated(requests),
    }


def _generate_visits(rng: DirtyDataGenerator) -> dict:
    def format_dirty_timestamp(ts: datetime) -> str | None:
        variants = [
            f"{(ts - datetime(1899, 12, 30)) / timedelta(days=1):.10f}",
            f"{ts:%d/%m/%Y %H:%M}",
            f" {ts.day}/{ts.month}/{ts.year}T{ts.hour}:{ts:%M:%S}\t",
            ts.isoformat(rng.choice(" T")),
        ]
        invalid_values = [
            "31/02/2026 09:00",
            "1/7/2026 24:00",
            "2026-7-1",
            "100000",
            "-1",
            "ontem",
            "",
            None,
        ]
        return rng.mostly(rng.choice(variants), f"{ts:%d/%m/%Y}", *invalid_values)

    visits = []
    for _ in range(450):
        code, store = rng.choice(
            [CUSTOMERS[0], rng.choice(CUSTOMERS), rng.choice(CUSTOMERS)]
        )
        days_back = rng.mostly(rng.randrange(-1, 22), 365, 366)
        start = datetime(2026, 7, 20) + timedelta(
            -days_back, minutes=rng.randrange(0, 1440, 15)
        )
        minutes = rng.choice([-10, 4.99, 5, 30, 45, 52, 53, 60.5, 90, 180, 180.5])
        timestamps = format_dirty_timestamp(start), format_dirty_timestamp(
            start + timedelta(seconds=int(minutes * 60))
        )
        fields = {
            "sheet": rng.choice(["A", "A", "a", "B"]),
            "activity": rng.mostly(
                rng.choice(["VISITA", "visita extra"]), " VISITA", "", None
            ),
            "code": rng.mostly(
                rng.padded(code), str(int(code)), f"{int(code)}.0", "99", " "
            ),
            "store": rng.mostly(
                f"{int(store)}{rng.choice(['', '.0'])}", "1.5", "2.5", "S.N", ""
            ),
        }
        visits += [
            rows.make_visit(*timestamps, **fields) for _ in range(rng.mostly(1, 2, 3))
        ]
    for record in rng.sample(visits, 40):
        note = rng.choice([*NAMES, '"', '","', "\\", '\\"', "#"])
        record["cells"][rng.choice([0, 8, 9])] = note
    for record, cells in zip(visits, [None, [], [None, ""], [" "], [""] * 17 + ["x"]]):
        record["cells"] = cells
    return {"visit_rows": [*visits, rows.make_visit() | {"row_no": 0}]}


def _generate_routes(rng: DirtyDataGenerator) -> dict:
    route_dates = [date(2026, 6, 30), date(2026, 7, 1), date(2026, 8, 1)]
    route_dates += [date(2026, 7, day) for day in (19, 20, 21, 31)]
    stops = [
        rows.stop(
            rng.choice([*CUSTOMER_KEYS[:14], "no such"]),
            rep_id=rep_id,
            route_date=route_date,
            stop_no=stop_no,
            customer_name=rng.choice(NAMES[:-1]),
            city=rng.choice(["Franca", "Ipuã"]),
            lat=rng.mostly(
                round(rng.gauss(-21.5, 0.02), 6), -21.5, -21.5, 90.0, -2150000.0
            ),
            lon=rng.mostly(round(rng.gauss(-47.5, 0.02), 6), -47.5, -47.5, 181.0),
            monthly_revenue=rng.choice([0, 999, 1000, 1049, 1250, -1500, 1234567]),
            sales_class=rng.choice(["A", "", " ", None]),
            mix=rng.choice([2.5, None]),
        )
        for rep_id in [*REPS[:5], "000007", "000001 "]
        for route_date in rng.sample(route_dates, 5)
        for stop_no in rng.sample(STOP_NUMBERS, rng.randrange(8))
    ]
    edits = [
        rows.make_edit(
            rng.mostly(rng.choice(OPS), "clear", "clear", "zoom", "Save", None),
            rng.mostly(rng.choice(CUSTOMER_KEYS[:14]), None),
            edited_at=datetime(2026, 7, 1) + timedelta(minutes=10 * rng.randrange(400)),
            rep_id=rng.mostly(rng.choice(REPS[:6]), None),
            route_date=rng.mostly(rng.choice(route_dates), None),
            from_index=rng.mostly(rng.randrange(-1, 5), None),
            to_index=rng.mostly(rng.randrange(-1, 5), None),
            customer_keys=rng.mostly(
                rng.choices([*CUSTOMER_KEYS[:30], None], k=9), None, []
            ),
        )
        for _ in range(700)
    ]
    for record in rng.sample(edits, 5):
        record["op"] = "clear_month"
    return {"route_stops": stops, "route_edits": rng.repeated(edits)}
