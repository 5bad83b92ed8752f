"""Small input tables sampled from pools of edge-case values. All data is synthetic."""

import json
import math
from functools import cache
from pathlib import Path
from random import Random

from pyspark.sql.types import StructType

from cohortlake.sources.schemas import SCHEMAS
from tests.support import timestamp_at, write_input_tables

SUBJECTS = [f"ST-1-{number:02d}" for number in range(40)]
VALID_DATES = [
    f"2024-{month:02d}-{day:02d}" for month in (1, 2, 3, 7) for day in (1, 15, 28)
]
EDGE_CASE_DATES = [
    "2024-3-5",
    "2024-03",
    "2024-02-30",
    "05/03/2024",
    "2024-02-29T08:30",
    "2023-1-1T08",
]
EDGE_CASE_STRINGS = [
    'say "no"',
    "a,b",
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "\\N",
    "back\\",
    "#",
    "Ünï 検査 😀",
]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0, 1400.0]
VISITS = ["SCREENING", "BASELINE", "BASELINE", "WEEK 4", "END OF TREATMENT"]
TIMESTAMPS = [
    timestamp_at(days=day, minutes=minute, microseconds=micros)
    for day in (0, 6, 7, 21, 30, 31, 38)
    for minute, micros in ((-480, 0), (-480, -1), (60, 59_999_999), (61, 0), (241, 123))
]

# (typical values, edge cases), keyed by column name or by its suffix after the domain prefix.
VALUE_POOLS = {
    "studyid": (["ST-1", "ST-2"], ["", "a/b"]),
    "usubjid": (SUBJECTS + SUBJECTS[:1] * 12, ["", "st-1-01", " ST-1-02", "UNKNOWN"]),
    "subjid": (["0001", "0002"], [""]),
    "siteid": (["S1", "S2", "S3"], ["", "s1", "S9"]),
    "age": (list(range(20, 80, 7)), [-1, 0, 120, 121, 2**40]),
    "ageu": (["YEARS"], ["years", ""]),
    "sex": (["M", "F"], ["f", "U", "UNDIFFERENTIATED", "X", "", " M"]),
    "race": (
        ["WHITE", "ASIAN", "BLACK OR AFRICAN AMERICAN"],
        ["white", " Asian ", *EDGE_CASE_STRINGS],
    ),
    "ethnic": (["HISPANIC OR LATINO", "UNKNOWN"], [""]),
    "country": (["USA", "DEU"], [""]),
    "arm": (
        ["PLACEBO", "TREATMENT_LOW", "TREATMENT_HIGH"],
        ["SCREEN FAILURE", "placebo", "ALL"],
    ),
    "seq": (list(range(1, 30)), [0, -1, 2**31, 2**31 + 1, -(2**40)]),
    "term": (["Headache", "Nausea"], ["", *EDGE_CASE_STRINGS]),
    "decod": (["Headache", "Nausea", "Rash"], ["", "rash"]),
    "bodsys": (["Nervous system", "Skin"], [""]),
    "sev": (["MILD", "MODERATE", "SEVERE"], ["severe", "EXTREME", ""]),
    "ser": (["N", "N", "Y"], ["y", "YES", ""]),
    "rel": (["NOT RELATED", "POSSIBLY RELATED"], ["not related ", "MAYBE"]),
    "out": (["RECOVERED", "FATAL"], ["fatal"]),
    "vstestcd": (
        ["SYSBP", "SYSBP", "DIABP", "HR", "TEMP", "WEIGHT", "HEIGHT"],
        ["hr", "", "ALT"],
    ),
    "lbtestcd": (["ALT", "CREAT", "HGB", "CHOL"], ["alt", "", "BILI", "TEMP"]),
    "orres": (
        ["120", "98.69", "36.65", "72.5", "0.125", "67.50", "154.3"],
        [
            " 80 ",
            "-0.04",
            "36,6",
            "1e2",
            "+5",
            "5.",
            "1234567890",
            "7\n",
            "",
            *EDGE_CASE_STRINGS,
        ],
    ),
    "orresu": (["F", "LB", "in", "mmHg"], ["f", ""]),
    "vsstresn": (
        [20.0, 36.1, 37.2, 50.0, 72.0, 100.0, 120.0, 133.0, 141.5, 250.0],
        EDGE_CASE_NUMBERS,
    ),
    "lbstresn": (
        [0.7, 1.05, 1.3, 9.9, 10.0, 56.0, 168.0, 168.5, 200.0],
        EDGE_CASE_NUMBERS,
    ),
    "stresu": (["mmHg", "U/L"], [""]),
    "nrind": (["LOW", "NORMAL", "HIGH"], ["high", "ABNORMAL", "H", ""]),
    "ornrlo": ([0.7, 7.0], [56.0, *EDGE_CASE_NUMBERS]),
    "ornrhi": ([17.5, 56.0], [7.0, *EDGE_CASE_NUMBERS]),
    "visitnum": ([1, 2, 4, 10], [99, -3, 2**31 - 1]),
    "visit": (VISITS, ["baseline", "", "UNSCHEDULED"]),
    "dose": ([5.0], EDGE_CASE_NUMBERS),
    "subject_no": ([7, 42], [-7, 0, 12345, -12345]),
    "gender": (["Male", "Female"], ["male", "M", ""]),
    "birth_date": (
        ["1960-02-29", "1975-03-01", "2000-01-15"],
        ["2030-01-01", *EDGE_CASE_DATES],
    ),
    "consent_date": (["2023-02-28", "2023-03-01", *VALID_DATES], EDGE_CASE_DATES),
    "region": (["EU", "US"], [""]),
    "enrollment_target": ([8, 40], [0, -1]),
    "size_bytes": ([1, 2048], [0, -1, 5 * 1024**3, 5 * 1024**3 + 1]),
    "head_status": ([200], [403, 500]),
    "contract_id": (list(range(12)), [99]),
    "duration_seconds": ([0.25, 12.0], EDGE_CASE_NUMBERS),
    "records_rejected": ([0, 3], [-1]),
}
OBJECT_KEYS = [
    "landing/edc/dm/a.parquet",
    "landing/edc/dm/deep/er/b.PARQUET",
    "landing/labor+s%C3%BCd/lb/100%+done.csv",
    "landing/labor s%c3%bcd/lb/100%25 done.csv",
    "landing//vs/empty%2Bsource.json",
    "landing/a%2Fb/escaped-slash.xml",
    "landing/../%3D%3A/dots.csv",
    f"landing/{'long' * 100}/ae/c.csv",
    "landing/edc/ae/",
    "landing/edc/ae/line-break.csv%0A",
    "Landing/edc/dm/d.csv",
    "landing/short.csv",
    "folder.csv/no-extension",
    "tool.exe",
    "",
]
EDGE_CASE_LOCATIONS = [
    "s3://one/landing/edc/dm/a.parquet",
    "s3://two/landing/labor süd/lb/100% done.csv",
    "t/",
    "",
    "t/0",
]
EVENT_TIMES = [
    "2024-01-01T23:30:00Z",
    "2024-01-02T01:30:00+02:00",
    "2024-01-01T09:00:00.25-05:00",
]
SOURCE_DTYPES = [
    "object",
    "string",
    "int32",
    "uint8",
    "float64",
    "bool",
    "Int64",
    "datetime64[ns]",
]
CONTRACT_COLUMNS = [
    "usubjid",
    "domain",
    "age",
    "sex",
    "aeseq",
    "vsstresn",
    "lbnrind",
    "extra",
]


class EdgeCaseRowGenerator:
    """Generates random rows in which about one value in six is null or an edge case."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(self, typical_values: list, edge_cases: list | None = None) -> object:
        draw = self.random.random()
        if draw < 0.05:
            return None
        return self.random.choice(
            edge_cases if edge_cases and draw < 0.17 else typical_values
        )

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def row(self, table: str, **overrides: object) -> dict:
        def sample_value(name: str) -> object:
            if name.endswith("dtc"):
                return self.pick(VALID_DATES, EDGE_CASE_DATES)
            return self.pick(
                *VALUE_POOLS.get(
                    name, VALUE_POOLS.get(name[2:], (["x", "y"], EDGE_CASE_STRINGS))
                )
            )

        names = _column_names(table)
        return {
            name: overrides[name] if name in overrides else sample_value(name)
            for name in names
        }

    def instant(self) -> object:
        return self.random.choice(TIMESTAMPS)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 4)
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def domain(self, table: str, num_rows: int) -> list[dict]:
        domain_code = table[-2:].upper()
        ingestion_metadata = dict.fromkeys(("row_id", "file_id", "ingested_at"))
        source_rows = [
            self.row(
                table, **ingestion_metadata, domain=self.pick([domain_code], ["XX"])
            )
            for _ in range(num_rows)
        ]
        return [
            {
                **row,
                "row_id": n - 5,
                "file_id": self.random.randrange(90),
                "ingested_at": ingested_at,
            }
            for n, row in enumerate(self.with_copies(source_rows))
            for ingested_at in [self.instant()]
        ]

    def notice(self, file_id: int) -> dict:
        names = self.random.sample(
            CONTRACT_COLUMNS * 2, self.random.choice([0, 9, 16, 16, 16])
        )
        columns = [
            {"name": self.pick([n], [n.upper()]), "dtype": self.dtype()} for n in names
        ]
        return self.row(
            "landing_files",
            file_id=file_id,
            request_id=file_id // 3,
            event_time=self.instant(),
            bucket=self.random.choice(["one", "two"]),
            object_key=self.random.choice(OBJECT_KEYS),
            file_schema=self.pick([columns], [[*columns, None]]),
            body=None,
        )

    def dtype(self) -> object:
        return self.random.choice(SOURCE_DTYPES) if self.random.random() < 0.1 else None

    def contract(self, contract_id: int) -> dict:
        def make_column_spec() -> dict:
            return {
                "name": self.pick(CONTRACT_COLUMNS),
                "dtype": self.pick(["string", "int64", "float64"]),
                "nullable": self.pick([True, False]),
                "is_unique": self.pick([False], [True]),
                "allowed_values": self.pick(
                    [[], ["M", "F"], ["F", "M", "M"]], [["DM", None]]
                ),
                "min_value": self.pick([None, 1.0], [0.0, math.nan]),
                "max_value": self.pick([None, 120.0], [math.inf, math.nan]),
                "pattern": self.pick([None, "^a"], ["", "("]),
            }

        return {
            "contract_id": contract_id,
            "contract_name": self.random.choice(["first", "second"]),
            "version": f"{contract_id}.0",
            "domain": "DM",
            "compatibility_mode": self.random.choice(
                ["backward", "forward", "full", "none"]
            ),
            "column_specs": self.some(lambda: self.pick([make_column_spec()]), 10),
            "created_at": self.random.choice(TIMESTAMPS[:4]),
        }

    def lineage_event(self, event_index: int) -> dict:
        def make_assets(base_index: int) -> object:
            def make_asset() -> dict:
                return {
                    "location": self.pick(
                        [f"t/{base_index}", f"t/{base_index + 1}"], EDGE_CASE_LOCATIONS
                    ),
                    "layer": self.pick(
                        ["landing", "bronze", "silver", "gold", "export"]
                    ),
                    "record_count": self.pick([0, 10, 2**40]),
                }

            return self.pick([[make_asset(), *self.some(make_asset, 2)]], [[], [None]])

        return self.row(
            "lineage_events",
            event_id=f"event-{event_index}",
            event_type=self.random.choice(["ingestion", "export", "", "a/b=c", "007"]),
            event_time=self.instant(),
            triggered_by="job",
            input_assets=make_assets(event_index // 2),
            output_assets=make_assets(event_index // 2 + 1),
        )

    def run_message(self, message_id: int) -> dict:
        def make_dataset() -> dict:
            quality = {
                "rowCount": self.pick([0, 10, 25]),
                "validationPassRate": self.pick([0.9, 0.98, 1]),
                "nullCount": self.pick([{"a": 1, "b": 2}], [{}, {"a": None}]),
            }
            facets = self.pick(
                [{"dataQuality": self.pick([quality], [{}, "fine"])}], [{}]
            )
            name = self.pick(["silver/st-1/dm", "gold/ST-2/ae"])
            return {"namespace": self.pick(["lake"]), "name": name, "facets": facets}

        facets = {
            "progress": self.pick([{"percentComplete": self.pick([50, 33.3])}]),
            "processingStats": self.pick(
                [{"rowsRead": self.pick([5, 9]), "rowsWritten": 4}]
            ),
            "errorMessage": self.pick([{"message": self.pick(EDGE_CASE_STRINGS)}]),
        }
        event = {
            "inputs": self.pick(
                [self.some(make_dataset, 2)], ["none", {"name": "no list"}]
            ),
            "eventType": self.pick(
                ["START", "RUNNING", "COMPLETE", "COMPLETE", "FAIL"], ["start"]
            ),
            "eventTime": self.pick(
                EVENT_TIMES, ["2024-01-01T10:00:00", "2024-02-30T00:00:00Z", 1]
            ),
            "job": self.pick(
                [
                    {
                        "namespace": self.pick(["n"]),
                        "name": self.pick(["j"], [7, *EDGE_CASE_STRINGS]),
                    }
                ]
            ),
            "run": {
                "runId": self.pick([*"abcdefghijkl"], [7, ""]),
                "facets": self.pick([facets]),
            },
            "outputs": self.pick(
                [self.some(make_dataset, 3)],
                [[None, make_dataset()], [3, make_dataset()]],
            ),
        }
        text = json.dumps(event, indent=self.random.choice([None, 1]))
        payload = self.pick(
            [text], [text[:-1], text[:40], f"{text} tail", f"[{text}]", "", "null"]
        )
        return {
            "message_id": message_id,
            "received_at": self.instant(),
            "payload": payload,
        }


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all input tables and return their directory."""
    generator = EdgeCaseRowGenerator(seed)
    row_counts = {
        "raw_dm": 90,
        "raw_ae": 200,
        "raw_vs": 900,
        "raw_lb": 400,
        "raw_cm": 80,
    }
    requests = [
        generator.row("erasure_requests", erasure_id=n, requested_at=timestamp_at())
        for n in range(8)
    ]
    return write_input_tables(
        folder,
        **{
            table: generator.domain(table, num_rows)
            for table, num_rows in row_counts.items()
        },
        edc_enrollments=[
            generator.row("edc_enrollments", form_id=n, entered_at=timestamp_at())
            for n in range(150)
        ],
        study_sites=[
            generator.row("study_sites", siteid=f"S{n}", studyid="ST-1")
            for n in (1, 2, 4, 9)
        ],
        erasure_requests=generator.with_copies(requests),
        landing_files=generator.with_copies(
            [generator.notice(n) for n in range(5, 100)]
        ),
        contract_versions=[generator.contract(n) for n in range(12)],
        lineage_events=generator.with_copies(
            [generator.lineage_event(n) for n in range(50)]
        ),
        run_events=generator.with_copies(
            [generator.run_message(n) for n in range(200)]
        ),
    )


@cache
def _column_names(table: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[table]).names
