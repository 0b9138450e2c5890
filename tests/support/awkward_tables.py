"""Small random input tables with many nulls, ties, duplicates and extreme values.

Columns have low cardinality so that rows share join and grouping keys. To simulate skew, one crawl and one
advert each account for a third of their tables. All data, including names and phone numbers, is synthetic.
"""

from datetime import date, datetime, timezone
from decimal import Decimal
from random import Random

from tablon.sources.listing_fields import FIELDS
from tests.support.awkward_json import TEXTS, EdgeCaseJsonGenerator
from tests.support.rows import Rows, after_start

LARGEST_INT = 2**31 - 1
HOT_ADVERT = 7
REGIONS = (
    "Centro Ñu",
    "Peña  Alta",
    "",
    " ",
    "Río\u00a0Güell\x1c",
    "ｚona",
    "😀",
    "a/b=c%",
)
HOT_CRAWL = (1, "Centro Ñu")
STATUSES = (200, 200, 200, 200, 200, 200, 204, 302, 399, 400, 404, 429, 503, None)
CITIES = (
    "Lora",
    "Lora",
    "Lora",
    " lora",
    "LORA ",
    "Ñora",
    "Alba",
    "",
    " ",
    "None",
    None,
)
PRICES = (
    None,
    "0",
    "-5",
    "0.01",
    "1",
    "100",
    "100",
    "110",
    "90",
    "120.50",
    "131",
    "500",
    "9999999999.99",
)
CELLS = (
    None,
    "",
    "None",
    "1",
    "1",
    "2",
    "2.0",
    "2.5",
    "0",
    "-1",
    "0.9",
    "1,5",
    " 1",
    "1\n",
    "1e2",
    "٣",
    "9" * 12,
)
SECTORS = (
    "insurer",
    "insurer",
    "transport",
    "transport",
    "bank",
    "telecom",
    "energy",
    "security",
    "Bank",
    None,
)
ASSETS = (None, None, "", " ", "ab1", " AB1 ", "cd2", "CD2", "ef3", "ñ4", "Ñ4")
POSITIONS = (
    (40.0, -3.0),
    (40.0, -3.0),
    (0.0, 0.0),
    (89.9999, 10.0),
    (-10.0, 179.9999),
    (-10.0, -179.9999),
)
WORDS = (
    "limpio",
    "SUCIO",
    "sucio",
    "ruido",
    "caro",
    "no",
    "niño",
    "nin\u0303os",
    "bien😀bien",
    "año2024",
    "ａｂｃｄ",
)
HTML_PARTS = (
    "<title>Uno &amp;amp; dos</title>",
    "<TITLE lang='a>b'> tres </TITLE>",
    "<title></title>",
    "<h1>out</h1>",
    "<article><p>a</p><H1>in &amp</H1></article>",
    "<article></article>",
    "<article><h1><b>x</b></h1></article>",
    '<div class="big ad">A&eacute;&#233;\n</div>',
    "<div class=ad>bare</div>",
    "<div class='ads'>no</div>",
    '<div data-class="ad" class="AD">no</div>',
    "<!-- <title>c</title> -->",
    "<p>1 < 2</p>",
    '<script>"<div class=ad>s</div>"</script>',
    "<style>/* <article><h1>s</h1> */</style>",
)


class EdgeCaseTableGenerator:
    """Generate edge-case rows, with one method per input table."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.json = EdgeCaseJsonGenerator(self.random)

    def places(self) -> Rows:
        lines = [*REGIONS, "Á\u3000é\x85í", "Pena  Alta", "u\u0301\u200b"]
        return [
            {"line_no": i * 3, "line": self.pick(lines) + self.pick(["", "\r\n", "\n"])}
            for i in range(40)
        ]

    def crawl_runs(self) -> Rows:
        start_times = {
            -1: after_start(),
            0: after_start(microseconds=7),
            1: after_start(hours=9, seconds=1),
            9: after_start(days=-400),
        }
        return [
            {"run_id": run_id, "portal": self.pick("ab"), "started_at": started_at}
            for run_id, started_at in start_times.items()
        ]

    def request_log(self) -> Rows:
        totals = (None, -5, 0, 1, 50, 51, 100, 620)
        return self._with_repeats(
            [
                {**self._request(request_id), "total_items": self.pick(totals)}
                for request_id in range(900)
            ]
        )

    def search_responses(self) -> Rows:
        return self._with_repeats(
            [
                {**self._request(request_id), "body": self.json.response_body()}
                for request_id in range(600, 1000)
            ]
        )

    def renamed_responses(self) -> Rows:
        generator = EdgeCaseTableGenerator(seed=2)
        generator.json = EdgeCaseJsonGenerator(generator.random, renames=True)
        return generator.search_responses()

    def pages(self) -> Rows:
        html_documents = [
            None,
            "",
            *("".join(self.random.choices(HTML_PARTS, k=6)) for _ in range(80)),
        ]
        return [
            {"page_id": page_id, "html": html}
            for page_id, html in enumerate(html_documents)
        ]

    def listing_exports(self) -> Rows:
        choices = {
            field.name: (None, *TEXTS) if field.data_type == "string" else CELLS
            for field in FIELDS
        }
        choices.update(
            id=(None, "", "None", " 1", *map(str, range(500))),
            city=CITIES,
            rate_type=("nightly",) * 6 + ("Nightly", None),
            room_type_category=(
                "entire_home",
                "entire_home",
                "private_room",
                "None",
                " ",
            ),
            price=(*CELLS, *map(str, range(40, 90))),
            preview_amenities=(
                None,
                "None",
                "Wifi · Cocina",
                "['Wifi', 'TV']",
                " WIFI,wifi ,, ·",
                "none",
                "[]",
            ),
            owner_id=(None, "None", "7", "7", "7", *map(str, range(200))),
            lat=(
                "0,29",
                "0.29",
                "0,295",
                "0,31",
                "-0,001",
                "0",
                "0",
                "90",
                "90,0001",
                "x",
            ),
            lng=("0,57", "0,565", "-0,005", "0", "180", "-180", "-180,1", None),
        )
        rows = [
            {
                "line_id": line_id,
                "run_id": self.pick([1, 2, 3]),
                "written_at": self._day(),
            }
            | {name: self.pick(values) for name, values in choices.items()}
            for line_id in range(1200)
        ]
        return self._with_repeats(rows)

    def advert_outbox(self) -> Rows:
        run_ids = [-1] * 200 + [0] * 101 + [1] * 250 + [2] * 99 + [3]
        rows = []
        for run_id, seq in zip(
            run_ids, self.random.sample(range(-100, 5000), len(run_ids))
        ):
            document = self.json.advert_document(damage=run_id == 1)
            payload_variants = [
                (document, None),
                (document, b"\xff"),
                (None, document.encode()),
            ]
            if run_id == 1:
                payload_variants = payload_variants * 5 + [
                    (None, None),
                    (None, document.encode() + b"\xc3"),
                    ("", None),
                ]
            advert_json, advert_bytes = self.pick(payload_variants)
            row = {"seq": seq, "run_id": run_id, "queued_at": self._day()}
            rows.append(
                {**row, "advert_json": advert_json, "advert_bytes": advert_bytes}
            )
        return rows

    def delivery_receipts(self) -> Rows:
        return self._with_repeats(
            [
                {
                    "receipt_id": receipt_id,
                    "run_id": self.pick([-1, 0, 1, 3, 4]),
                    "batch_no": self.pick([-1, 0, 0, 1, 1, 2, LARGEST_INT]),
                    "sent_at": after_start(minutes=self.pick([1, 2])),
                    "status": self.pick([200, 200, 201, 500, None]),
                    "rejected_ids": self.pick(
                        [None, [], [None], ["A1", "A1", None, "3"], ["a1", "A2", "3"]]
                    ),
                }
                for receipt_id in range(60)
            ]
        )

    def property_adverts(self) -> Rows:
        addresses = (
            None,
            "",
            " \u00a0",
            "C/ Mayor",
            "c/Mayor",
            "\tAVDA.\u00a0Sur",
            "Vía 2",
            "via",
            "Callejón\x1cX",
        )
        rows = []
        for observation in self._sightings():
            lat, lng = self.pick(POSITIONS)
            jitter_step = self.pick([0.0, 0.0001, 0.0001, 0.003])
            lat, lng = (
                degrees + jitter_step * self.random.randint(-4, 4)
                for degrees in (lat, lng)
            )
            attributes = {
                "advertiser_type": self.pick(
                    [None, "private", "private", "professional", "Professional"]
                ),
                "operation": self.pick(
                    ["BUY", "RENT"] * 4 + [" rent", "SWAP", "", None]
                ),
                "unit_type": self.pick(
                    ["FLAT"] * 6
                    + ["HOUSE", "HOUSE", "LAND", "flat ", "\tFLAT", " ", None]
                ),
                "area_m2": self.pick(
                    [None, 0, -1, 50, 50, 51, 53, 54, 57, 80, 120, LARGEST_INT]
                ),
                "rooms": self.pick([None, 0, 1, 1, 2, 2, -1]),
                "bathrooms": self.pick([None, 1, -LARGEST_INT]),
                "built_year": self._year(),
                "features": self.pick(
                    [None, [], [None, "Piscina"], ["ascensor", "ascensor"]]
                ),
                "address": self.pick(addresses),
                "neighborhood": self.pick([None, "Sol", "Mar"]),
                "lat": self.pick([lat] * 20 + [None, float("nan"), float("inf")]),
                "lng": lng,
                "photos": self.pick(
                    [None, [], [None], ["stock.jpg", f"{observation['advert_id']}.jpg"]]
                ),
                "description": self.pick([None, *TEXTS, "line\u2028break\x00"]),
            }
            rows.append(observation | attributes)
        return self._with_repeats(rows)

    def used_adverts(self) -> Rows:
        return self._with_repeats(
            [
                {
                    **observation,
                    "vertical": self.pick(
                        ["vehicle", "vehicle", "goods", "goods", "Vehicle", ""]
                    ),
                    "category": self.pick([None, "car", "Car", "FLAT"]),
                    "brand": self.pick(
                        ["Orbe"] * 9 + [" ORBE ", "Lume", "Lume", "Raro", " ", None]
                    ),
                    "model": self.pick(
                        ["uno"] * 9 + ["Uno ", "dos", "dos", "tres", "", None]
                    ),
                    "made_year": self._year(),
                    "mileage_km": self.pick([None, -1, 0, 90_000, LARGEST_INT]),
                    "wear": self.pick([None, "nuevo", "usado"]),
                    "view_count": self.pick([None, -1, 0, 5, 5, 9, 40, LARGEST_INT]),
                }
                for observation in self._sightings()
            ]
        )

    def crm_customers(self) -> Rows:
        return [
            {
                "customer_id": customer_id,
                "sector": self.pick(SECTORS),
                "full_name": "Nombre Inventado",
                "phone": self._phone(),
                "city": self.pick(CITIES),
                "known_assets": self.pick(
                    [None, self.random.sample(ASSETS, self.random.randrange(4))]
                ),
            }
            for customer_id in range(40)
        ]

    def tax_declarations(self) -> Rows:
        return [
            {
                "declaration_id": declaration_id,
                "taxpayer_id": self.random.randrange(80),
                "tax_year": self.pick([2023, 2024]),
                "income_kind": self.pick(["RENT", "SALE", "SALE", "rent"]),
                "filed_at": after_start(days=self.pick([1, 2])),
                "phone": self._phone(),
                "amount": self._price(),
            }
            for declaration_id in range(500)
        ]

    def reviews(self) -> Rows:
        return self._with_repeats(
            [
                {
                    "review_id": review_id,
                    "establishment_id": self.pick([1] * 10 + list(range(60))),
                    "kind": self.pick([None, "hotel", "hotel", "Hotel"]),
                    "city": self.pick([None, "Lora"]),
                    "posted_at": self._day(),
                    "score": self.pick([None, 0, 1, 2, 3, 4, 5, 5, 6, LARGEST_INT]),
                    "text": self.pick(
                        [
                            None,
                            *[
                                self.pick(" \u00a0,").join(self._words())
                                for _ in range(6)
                            ],
                        ]
                    ),
                }
                for review_id in range(-20, 300)
            ]
        )

    def _request(self, request_id: int) -> dict:
        run_id, region = (
            HOT_CRAWL
            if request_id % 3 == 0
            else (self.pick([-1, 0, 1, 2]), self.pick(REGIONS))
        )
        offset_minutes = self.pick(
            [-1, 0, 0, 14.999, 15, 16.5, 16.501, 480, 700, 100_000]
        )
        delay_minutes = self.pick([0, 1, 1440, 1440.001, 5000])
        return {
            "request_id": request_id,
            "run_id": run_id,
            "region": region,
            "page_no": self.pick([0, 1, 1, 1, 2, 2, 3, 4, 9, LARGEST_INT]),
            "item_offset": self.pick([-50, 0, 0, 25, 50, 100, 150]),
            "status": self.pick(STATUSES + (403,) * 12 if run_id == 1 else STATUSES),
            "fetched_at": after_start(minutes=offset_minutes),
            "landed_at": after_start(minutes=offset_minutes + delay_minutes),
        }

    def _sightings(self) -> Rows:
        keys = {(self.random.randrange(-10, 450), self._day()) for _ in range(1000)}
        keys |= {(HOT_ADVERT, after_start(hours=-7 * step)) for step in range(500)}
        publication_dates = (
            None,
            date(2023, 11, 30),
            date(2024, 1, 1),
            date(2024, 1, 31),
            date(2024, 2, 29),
            date(2024, 6, 1),
        )
        return [
            {
                "advert_id": advert_id,
                "seen_at": seen_at,
                "portal": self.pick(["uno", "uno", "Uno", "dos", "ｚ", "😀"]),
                "advertiser_id": self.pick(
                    [None, 2**63 - 1, *[3] * 30, *range(-5, 300)]
                ),
                "phone": self._phone(),
                "price": self._price(),
                "city": self.pick(CITIES),
                "asset_ref": self.pick(
                    [*ASSETS, *[f"ref{self.random.randrange(900)}"] * 20]
                ),
                "published_on": self.pick(publication_dates),
            }
            for advert_id, seen_at in sorted(keys)
        ]

    def _phone(self) -> str | None:
        digits = f"{self.pick([0, self.random.randrange(40), self.random.randrange(2000)]):09d}"
        return self.pick(
            [
                digits,
                f"+34 {digits[:3]}-{digits[3:]}",
                f"0034{digits}\n",
                digits[1:],
                "６" * 9,
                None,
            ]
        )

    def _price(self) -> Decimal | None:
        price = self.pick(PRICES)
        return price and Decimal(price)

    def _year(self) -> int | None:
        return self.pick(
            [
                None,
                -LARGEST_INT - 1,
                1983,
                1984,
                2020,
                2020,
                2020,
                2022,
                2024,
                2025,
                LARGEST_INT,
            ]
        )

    def _day(self) -> datetime:
        """Return a timestamp at the start or end of a UTC day to expose time zone errors."""
        day = self.pick(
            [
                (2023, 12, 31),
                (2024, 1, 1),
                (2024, 1, 2),
                (2024, 3, 31),
                (2024, 4, 1),
                (2024, 5, 1),
            ]
        )
        return datetime(
            *day, *self.pick([(0, 0, 0, 0), (23, 59, 59, 999_999)]), tzinfo=timezone.utc
        )

    def _words(self) -> list[str]:
        return self.random.choices(WORDS, k=self.random.randrange(9))

    def _with_repeats(self, rows: Rows) -> Rows:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates
