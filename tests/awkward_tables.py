"""Small input tables that are as awkward as their schemas allow. All of their content is made up for the tests.

Values are drawn from short lists of nulls, extremes and near misses, so that ties, repeats and dangling ids are
common. The configuration is awkward too: odd keys, shuffled orders, holes in the mappings and cycles of steps.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.sources.tables import CONFIGURATION_TABLES, SCHEMAS

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

MARKETS = [
    "low_orbit",
    "01",
    "1",
    "halo",
    "Halo",
    "",
    "__HIVE_DEFAULT_PARTITION__",
    "a/b=c%",
    "環状😀",
    "x" * 300,
]
MARKETS += ["*[{", "it's\n", "~set_aside"]
UNDECLARED_MARKETS = [
    None,
    "HALO",
    " halo ",
    "null",
    "__",
    "sandbox",
    "a_b_c",
    "y" * 400,
]
DAYS = [
    "2024-01-01",
    "2024-01-31",
    "2024-02-24",
    "2024-04-01",
    "2024-02-29",
    "soon",
    "2024-03-05",
    "2024-03-01",
]
DAYS += ["2024-03-31", "2024-02-01"]
REGIONS = ["region_us.csv", "region_eu.csv", "region_.csv"]
FLIGHT_DAYS = ["d2", "d1", "d1.csv", "a/b", "d3"]

KEYS = {
    "companies": ["1.csv", "2.csv", "3.csv", "none.csv"],
    "preprocessed_companies": ["10.csv", "20.csv"],
    "companies_by_region": [*REGIONS, "region_asia.csv"],
    "processed_companies": [*REGIONS, "region_EU.csv"],
    "reviews_by_market": [*MARKETS, "cold_dock"],
    "checked_reviews": ["sandbox", "cold_dock", *MARKETS[:8]],
    "shuttles_by_market": [*MARKETS[1:], "HALO"],
    "market_fleet": MARKETS[:9],
    "reviews_by_code": ["m1", "m2", "M1", "m3", "m4", "m5"],
    "reviews_by_zone": ["inner", "outer", ""],
    "zone_summary": ["inner", "outer", ""],
    "reviews_by_desk": ["safety", "care", "audit"],
    "reviews_by_day": DAYS,
    "reviews_by_week": ["W1", "W2", "W3"],
    "reviews_by_month": ["2024-03", "2024-02", "2024-01", "2024-06"],
    "reviews_by_quarter": ["Q1", "Q2"],
    "week_summary": ["W1", "W2"],
    "daily_flights": FLIGHT_DAYS,
    "clean_flights": FLIGHT_DAYS[1:],
    "weekly_flights": ["w1", "w2"],
    "charter_flights": ["01", "1", ""],
    "unstored_flights": ["d1"],
}
MAPPED_PAIRS = [
    ("companies", "preprocessed_companies"),
    ("reviews_by_market", "reviews_by_code"),
    ("reviews_by_market", "reviews_by_zone"),
    ("reviews_by_market", "reviews_by_desk"),
    ("reviews_by_market", "nowhere"),
    ("reviews_by_day", "reviews_by_week"),
    ("reviews_by_day", "reviews_by_month"),
    ("reviews_by_month", "reviews_by_quarter"),
    ("reviews_by_quarter", "reviews_by_day"),
    ("clean_flights", "weekly_flights"),
]
CATALOG = [
    ("reviews", "file", "raw/reviews", None, ""),
    ("daily_flights", "partitioned", "raw/daily", ".csv", None),
    ("charter_flights", "partitioned", "raw/c.*", None, "flights"),
    ("unstored_flights", "partitioned", None, ".csv", None),
    *(
        (name, "partitioned", f"derived/{name}", "", None)
        for name in KEYS
        if name.startswith(("reviews", "zone"))
    ),
    *(
        (name, "nothing", None, None, None)
        for name in ("zones_ready", "weeks_ready", "report_sent")
    ),
    ("zone_report", "file", "derived/zone_report", None, "reporting"),
    ("notes", "memory", None, None, None),
]
STEPS = [
    ("scatter_markets", "market_routing", [], ["reviews"], ["reviews_by_market"]),
    (
        "merge_zones",
        "market_routing",
        [None],
        ["reviews_by_market", None],
        ["reviews_by_zone"],
    ),
    (
        "summarise_zone",
        "zone_reporting",
        [],
        ["reviews_by_zone"],
        ["zone_summary", "zones_ready"],
    ),
    (
        "report_zones",
        "zone_reporting",
        [],
        ["zone_summary", "zones_ready"],
        ["zone_report"],
    ),
    (
        "send_report",
        "zone_reporting",
        [],
        ["zone_report", "parameters"],
        ["report_sent"],
    ),
    (
        "a.b.roll",
        "rollup",
        [],
        ["reviews_by_day"] * 2,
        ["reviews_by_week", "reviews_by_month", None, "weeks_ready"],
    ),
    (
        "Z..weeks",
        "rollup",
        [],
        ["reviews_by_week", "params:x"],
        ["week_summary", "week_summary", "weeks_ready"],
    ),
    (
        "quarters",
        "rollup",
        [],
        ["reviews_by_month"],
        ["reviews_by_quarter", "notes", "params:y"],
    ),
    ("loop_back", "rollup", [], ["reviews_by_quarter"], ["reviews_by_day"]),
    ("mirror", "rollup", [], ["week_summary"], ["week_summary", "reviews_by_week"]),
    ("idle", "rollup", [], [], []),
]
RUN_CONFIGS = [
    None,
    "{}",
    "",
    "[]",
    "null",
    "{} {}",
    "{'a': 1}",
    '{"Model_Options": 3}',
    '{"a": {"b": 1, "b": 2}}',
]
RUN_CONFIGS += [
    f'{{"model_options": {options}}}'
    for options in [
        *(
            "null",
            "[]",
            '""',
            "{}",
            '{"test_size": 0.2',
            '{"test_size": 2e-1, "random_state": 42, "more": []}',
        ),
        *(
            f'{{"test_size": {size}}}'
            for size in ("0.25", "1", "0.250", "null", '"0.3"', "true", "-0.5")
        ),
        *(
            f'{{"random_state": {state}}}'
            for state in (7, -7, "7.0", "7e0", '"7"', LONG_MAX, LONG_MAX + 1)
        ),
    ]
]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    '"',
    'a,"b"\\',
    "\r",
    "one\r\ntwo\n",
    "\ttab ",
    "#",
    "😀\x00,",
    "long " * 2000,
]
HEADERS = ["flight_code,flown_on,passengers,minutes"] * 4 + [
    "minutes,passengers,flown_on,flight_code",
    "",
    "flown_on",
]
HEADERS += [
    "flight_code,flown_on,passengers,minutes,passengers",
    "Flight_Code,flown_on,passengers",
]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def id_among(self, count: int) -> int | None:
        return self.pick(
            [
                None,
                0,
                -3,
                LONG_MAX,
                -LONG_MAX - 1,
                *[1] * (count // 2),
                *range(2, count),
            ]
        )

    def mostly(self, typical_value: object, *edge_cases: object) -> object:
        return typical_value if self.random.random() < 0.92 else self.pick(edge_cases)

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def market(self) -> str | None:
        return self.pick(self.pick([MARKETS[:2], MARKETS, MARKETS, UNDECLARED_MARKETS]))

    def flag(self) -> str | None:
        return self.mostly(
            self.pick(["t", "f", " T", "F "]), None, "", "yes", "t\n", "\tf"
        )

    def time(self) -> datetime:
        days = [day for day in DAYS if day != "soon"] + [
            "2024-03-15",
            "2024-04-02",
            "2024-04-05",
            "1969-12-31",
        ]
        offsets = [
            timedelta(),
            timedelta(microseconds=-1),
            timedelta(hours=2, minutes=30),
            timedelta(seconds=1.000001),
        ]
        return datetime.combine(
            date.fromisoformat(self.pick(days)), datetime.min.time()
        ) + self.pick(offsets)

    def companies(self) -> list[tuple]:
        def make_row(index: int) -> tuple:
            rating = self.mostly(
                f" {self.random.randint(0, 100)}%",
                None,
                "",
                "101%",
                "87.5%",
                "٩%",
                "9%\n",
                "007%",
            )
            source_file = self.pick(["1.csv", "2.csv", "3.csv", "1.CSV", ""])
            region = self.pick(["us", "eu", "asia", "EU", "", None])
            fleet_size = self.pick([None, 1, INT_MAX, -5])
            return (
                self.id_among(20),
                index * 7 - 50,
                source_file,
                self.pick(TEXTS),
                region,
                rating,
                fleet_size,
                self.flag(),
            )

        return self.with_repeats([make_row(index) for index in range(60)])

    def shuttles(self) -> list[tuple]:
        def make_row(index: int) -> tuple:
            edge_case_prices = (
                None,
                "",
                "7e3",
                "-$5",
                "$6.200,50",
                "1234567890",
                "5.",
                "999,999,999.9",
                "1 2$",
                "5\n",
            )
            price = self.mostly(
                f"${self.random.uniform(10, 9000):,.2f}", *edge_case_prices
            )
            size_fields = (
                self.mostly(self.random.randint(1, 9), None, 0, -4) for _ in range(3)
            )
            base_fields = (
                self.id_among(90),
                index,
                self.id_among(22),
                self.market(),
                self.pick([None, "ferry", "Ferry "]),
            )
            return *base_fields, *size_fields, self.flag(), price

        return self.with_repeats([make_row(index) for index in range(240)])

    def reviews(self) -> list[tuple]:
        def make_row(review_id: int, revision: int) -> tuple:
            reviewed_at = self.mostly(
                self.time(), None, datetime(2099, 1, 1), datetime(2024, 3, 10, 2, 30)
            )
            one_week_later = (reviewed_at or self.time()) + timedelta(
                hours=168, microseconds=self.pick([0, 1])
            )
            rating = self.mostly(
                self.pick([0, 59, 60, 80, 100]), None, -1, 101, INT_MAX
            )
            scores = self.pick([None, (None, 2, None), (7, 8, 9)])
            fare = self.pick(
                [
                    None,
                    0,
                    -INT_MAX - 1,
                    INT_MAX,
                    500,
                    500,
                    self.random.randint(-99_999, 999_999),
                ]
            )
            base_fields = (
                review_id,
                revision,
                self.id_among(95),
                self.id_among(40),
                self.market(),
            )
            return (
                *base_fields,
                reviewed_at,
                self.pick([one_week_later, self.time()]),
                rating,
                scores,
                fare,
                self.pick(TEXTS),
            )

        ids = [-LONG_MAX - 1, LONG_MAX, *range(-10, 400)]
        revisions_per_id = (
            self.random.sample([-1, 0, 1, 2, INT_MAX], self.pick([1, 1, 3]))
            for _ in ids
        )
        return self.with_repeats(
            [
                make_row(i, revision)
                for i, revisions in zip(ids, revisions_per_id, strict=True)
                for revision in revisions
            ]
        )

    def body(self, key: str) -> str:
        def make_line(header: str) -> str:
            number = self.mostly(
                str(self.random.randint(0, 99)),
                "",
                "-1",
                " 5",
                "1234567890",
                "999999999",
                "7\r",
            )
            cells = [
                self.mostly(key, "", "d1") if name == "flown_on" else number
                for name in header.split(",")
            ]
            return self.mostly(",".join(cells), "", ",", "a,b,c,d,e,f", " ")

        header = self.pick(HEADERS)
        newline = self.pick(["\n", "\r\n"])
        lines = [header, *(make_line(header) for _ in range(self.pick([0, 1, 2, 5])))]
        return (
            self.mostly("", "\ufeff", "\ufeff\ufeff")
            + newline.join(lines)
            + self.pick([newline, newline, "", "\r"])
        )

    def landed_files(self) -> list[tuple]:
        def make_row(file_id: int) -> tuple:
            dataset = self.pick(
                ["daily_flights"] * 6
                + ["charter_flights"] * 2
                + ["unstored_flights", "cargo"]
            )
            key = self.pick(KEYS.get(dataset, ["d1"]))
            folder = self.mostly(
                "raw/daily/" if dataset == "daily_flights" else "raw/c.*/",
                "",
                "raw/daily_old/",
            )
            suffix = self.mostly(
                self.pick([".csv", ""]), ".CSV", "_csv", ".csv.csv", "/"
            )
            return (
                file_id,
                self.id_among(8) or 99,
                dataset,
                folder + key + suffix,
                self.time(),
                self.body(key),
            )

        return [
            make_row(file_id) for file_id in self.random.sample(range(-50, 500), 130)
        ]

    def job_runs(self) -> list[tuple]:
        def make_row(run_id: int) -> tuple:
            default_parent_id = (
                run_id - 1
                if run_id > 100
                else self.pick([None, None, 1, 999, self.random.randint(1, 100)])
            )
            parent_run_id = {5: 5, 6: 7, 7: 6, 100: None}.get(run_id, default_parent_id)
            scheduled_for = self.pick(
                [None, *(datetime(2024, 3, day, 23, 59) for day in range(5, 15))]
            )
            job_fields = (
                self.pick([1, 1, 2]),
                self.pick(["dev", "prod"]),
                self.pick(["fleet", "Fleet"]),
                "manual",
            )
            return (
                run_id,
                *job_fields,
                parent_run_id,
                scheduled_for,
                self.time(),
                self.pick(RUN_CONFIGS),
            )

        return [make_row(run_id) for run_id in range(1, 125)]

    def run_events(self) -> list[tuple]:
        outputs = {
            name: KEYS[name]
            for name in KEYS
            if name.startswith("week") or name.endswith(("week", "quarter"))
        }
        outputs |= {
            "reviews_by_month": KEYS["reviews_by_month"],
            "reviews_by_day": DAYS[:4],
            "zone_report": [],
        }
        outputs |= {
            "zones_ready": KEYS["zone_summary"],
            "weeks_ready": ["W1", "2024-01"],
            None: ["W1"],
            "gone": [],
        }
        event_types = [
            "run_start",
            "run_success",
            "run_failure",
            *["step_start", "step_success", "step_failure"] * 4,
        ]

        def make_row(event_id: int) -> tuple:
            ts = datetime(2024, 3, 10, 1, 30) + timedelta(
                hours=self.pick([0, 1, 2, 3, 30]), microseconds=event_id % 2
            )
            dataset = self.pick([*outputs, *["zones_ready"] * 5])
            step_name = self.mostly(
                self.pick(STEPS[2:4])[0], None, "retired", *(step[0] for step in STEPS)
            )
            run_id = self.pick(
                [1, self.random.randint(1, 20), self.random.randint(1, 140)]
            )
            event_fields = (
                event_id,
                run_id,
                self.pick([1, 1, 2, 3, 4, 5]),
                self.pick(event_types + ["materialized"] * 12),
                ts,
                ts,
            )
            task_fields = (
                step_name,
                self.pick([None, "", "inner"]),
                self.pick([None, 1, 1, 2]),
            )
            output_fields = (
                dataset,
                self.pick([*outputs[dataset] * 3, None, "stray"]),
                self.pick([None, 0, 2**40]),
            )
            return (
                *event_fields,
                *task_fields,
                *output_fields,
                self.pick(
                    [None, (None, None), ("OSError", self.pick(TEXTS)), ("", "x")]
                ),
            )

        return self.with_repeats(
            [make_row(event_id) for event_id in [-LONG_MAX - 1, LONG_MAX, *range(1200)]]
        )

    def declared_keys(self) -> list[tuple]:
        pairs = [(dataset, key) for dataset, keys in KEYS.items() for key in keys]
        return self.random.sample(
            [(index * 5 - 20, *pair) for index, pair in enumerate(pairs)], len(pairs)
        )

    def key_mappings(self) -> list[tuple]:
        def sample_target_keys(downstream: str) -> list[str | None]:
            return self.random.choices(
                [*KEYS.get(downstream, []) * 3, None, "stray"],
                k=self.pick([0, 1, 2, 2, 3, 4]),
            )

        upstream_keys = {
            upstream: [*KEYS[upstream][:-1], "sandbox", "d2"]
            for upstream, _ in MAPPED_PAIRS
        }
        mappings = {
            (up, down, key): sample_target_keys(down)
            for up, down in MAPPED_PAIRS
            for key in upstream_keys[up]
        }
        for day in ("2024-01-31", "2024-02-29"):
            mappings["reviews_by_day", "reviews_by_month", day] += [
                "2024-02",
                "2024-02",
            ]
        return [
            (*mapping_key, target_keys) for mapping_key, target_keys in mappings.items()
        ]

    def catalog_entries(self) -> list[tuple]:
        return CATALOG

    def flow_steps(self) -> list[tuple]:
        return STEPS


def write_table(folder: Path, name: str, rows: list[tuple] | list[dict]) -> None:
    """Write an input table. Each row is either a tuple of all column values or a dict of the non-null ones."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def write_tables(folder: Path, seed: int = 0, *, empty: bool = False) -> str:
    """Write all input tables. If ``empty`` is set, only the configuration tables are populated."""
    generator = _TableGenerator(seed)
    for name in SCHEMAS:
        write_table(
            folder,
            name,
            (
                getattr(generator, name)()
                if name in CONFIGURATION_TABLES or not empty
                else []
            ),
        )
    return str(folder)
