"""A small dataset with many edge-case values and key collisions.

Everything here, including the malformed lines, is synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimdock.entities import AMOUNT, CLAIM, DATE, ENTITIES, MEMBER, Entity
from claimdock.sources.dataset import SCHEMAS
from claimdock.sources.frames import as_schema
from tests.brute_force import (
    SOURCE,
    compute_row_hash,
    compute_alternate_key,
    cast_record,
)

DATE_TEXTS = [
    *(
        "2024-01-05",
        " 2024-1-5 ",
        "20240105",
        "1/5/2024",
        "2024/01/5",
        "2024-01-05T7:8:9",
    ),
    *(
        "2023-12-31 23:59:59",
        "2024-02-29",
        "2024-08-03",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
    ),
    *(
        "2023-02-29",
        "0000-01-01",
        "2024-01-05 24:00:00",
        "2024-01-05 junk",
        "2024-01",
        "13/1/2024",
    ),
    *(
        "2024-01-05T",
        "\t2024-01-05",
        "２０２４-01-05",
        "+2024-01-05",
        "2024015",
        "",
        " ",
        None,
    ),
]
AMOUNT_TEXTS = [
    *(
        "100",
        "100.00",
        " +100. ",
        ".5",
        "-12.345",
        "12.344999",
        "-0.001",
        "0",
        "50",
        "007",
    ),
    *(
        "9999999999999999.99",
        "9999999999999999.995",
        "1e3",
        "1,200.00",
        "$5",
        ".",
        "-",
        "",
        None,
    ),
]
EDGE_CASE_CLAIM_IDS = [
    *(
        "cl007",
        "CL7",
        " CL07 ",
        "CL0",
        "cl00",
        "é1",
        "É1",
        "😀1",
        "A0B00",
        "",
        " ",
        None,
    ),
]
EDGE_CASE_MEMBER_IDS = ["m1", "UNKNOWN", "", " ", None, None]
TEXTS = {
    "member_id": [*(f"M{n}" for n in range(30)), *["M1"] * 15, *EDGE_CASE_MEMBER_IDS],
    "provider_id": ["P1", "P1", "P1", "P2", "P3", "p1", "😀", "￮", "", " ", None],
    "claim_status": [
        "PAID",
        "PAID",
        "DENIED",
        " denied ",
        "révisé",
        'A,"B"',
        "PAID~2",
        "",
        None,
    ],
    "source_system": ["NORTH", "north", "", None],
}
MALFORMED_LINES = [
    *(
        '"open,1',
        'a"b,1',
        '"a"b,1',
        ' "a",1',
        "a\nb",
        "a,b\r",
        "\r",
        "\n",
        "\t",
        "#x",
        "",
        "  ",
    ),
    *("x," * 3000, '"' + 'x""' * 3000 + '"'),
]
DELIVERY_DAYS = [
    date(2025, 1, 6) + timedelta(weeks=week) for week in (0, 1, 3, 4, 5, 7)
]
GROUP_NAMES = ["CLAIMS", "ROSTERS", "CORRECTIONS", "ARCHIVE", "EXTERNAL"]
# Shortly before the spring-forward DST transition in New York and other time zones.
EPOCH = datetime(2024, 3, 10, 1, 30)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset as Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(as_schema(schema))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class EdgeCaseData:
    """Generates random tables. With ``loadable``, the pending batch and main files pass all checks."""

    def __init__(self, seed: int, loadable: bool) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.loadable = loadable
        self.claim_ids = [f"C{i}" for i in range(300)] + EDGE_CASE_CLAIM_IDS

    def tables(self) -> dict[str, list[dict]]:
        return {
            "claim_feed": self._claim_feed(),
            "member_feed": self._member_feed(),
            **self._layers(),
            **self._files(),
            **self._configuration(),
            **self._runs(),
        }

    def _record(self, entity: Entity, **overrides: object) -> dict:
        values_by_type = {DATE: DATE_TEXTS + DATE_TEXTS[:9], AMOUNT: AMOUNT_TEXTS}
        return {
            f.name: self.pick(
                values_by_type.get(f.type)
                or TEXTS.get(f.name)
                or ["a", "b,c", "é", None]
            )
            for f in entity.landed_fields
        } | overrides

    def _landing_time(self, day: date) -> datetime:
        seconds = self.pick([0, 7799, 7800, 7800, 8400, 86399.5])
        return datetime(day.year, day.month, day.day) + timedelta(seconds=seconds)

    def _claim_feed(self) -> list[dict]:
        feed, latest_by_id = [], {}
        for day in DELIVERY_DAYS:
            for claim_id in self.random.sample(self.claim_ids[200:], 60):
                if claim_id not in latest_by_id or self.random.random() < 0.7:
                    latest_by_id[claim_id] = self._record(CLAIM, claim_id=claim_id)
                for _ in range(self.pick([1, 1, 3])):
                    feed.append(
                        latest_by_id[claim_id] | {"load_date": self._landing_time(day)}
                    )
        overflow_day, conflict_day, load_failure_day = DELIVERY_DAYS[1:4]
        edge_cases = [(overflow_day, "L" * 70 + suffix) for suffix in "ab"] + [
            (conflict_day, "C250")
        ] * 3
        edge_cases += [
            (load_failure_day, "FOREIGN"),
            (load_failure_day, "UNHASHED"),
            (date(2025, 3, 1), None),
        ]
        edge_cases += [] if self.loadable else [(date(2025, 3, 2), "C251")] * 2
        for day, claim_id in edge_cases:
            ids = {"claim_id": claim_id, "member_id": "M1", "provider_id": "P1"}
            feed.append(self._record(CLAIM, load_date=self._landing_time(day), **ids))
        return self.random.sample(feed, len(feed))

    def _member_feed(self) -> list[dict]:
        ids = [f"M{i}" for i in range(25)] + ["m1", "", None]
        arrivals = [
            (day, member_id)
            for day in DELIVERY_DAYS[:4]
            for member_id in self.random.sample(ids, 15)
        ]
        arrivals += [(DELIVERY_DAYS[1], "M" * 21), *[(DELIVERY_DAYS[2], "M99")] * 3]
        return [
            self._record(MEMBER, member_id=member_id, load_date=self._landing_time(day))
            for day, member_id in arrivals
        ]

    def _keyed(self, claim_id: str, source_system: str | None = SOURCE) -> dict:
        row = cast_record(CLAIM, self._record(CLAIM, claim_id=claim_id)) | {
            "source_system": source_system
        }
        if self.random.random() < 0.5:
            row["service_from_date"] = date(2023, 12, 28) + timedelta(
                self.random.randrange(8)
            )
        return row | {"alternate_key": compute_alternate_key(CLAIM, row)}

    def _layers(self) -> dict[str, list[dict]]:
        ids = [claim_id for claim_id in self.claim_ids if claim_id is not None]
        dw_rows = [self._keyed(claim_id) for claim_id in self.random.sample(ids, 260)]
        dw_rows += [
            self._keyed("FOREIGN", source_system) for source_system in ("TAPE", None)
        ]
        dw_rows += [
            self._keyed("EDITED") | {"claim_id": "edited"},
            self._keyed("UNHASHED"),
        ]
        for i, row in enumerate(dw_rows):
            row |= {
                name: row[name] if row[name] is not None else "M1"
                for name in CLAIM.required
            }
            row |= {
                "claim_sk": 3_000_000_000 + 7 * i,
                "is_current": i % 9 > 0,
                "effective_start_date": EPOCH,
                "effective_end_date": self.pick([None, EPOCH]),
                "last_updated_date": EPOCH + timedelta(hours=self.pick([-1, 0, 1])),
                "run_id": self.pick([None, -3, 5, 10, 11]),
                "row_hash": (
                    None
                    if row["claim_id"] == "UNHASHED"
                    else compute_row_hash(CLAIM, row)
                ),
            }
        dw_rows[0] |= {"paid_amount": None, "billed_amount": 50}
        swapped_amounts_row = dw_rows[0] | {"paid_amount": 50, "billed_amount": None}
        dw_rows[0]["row_hash"] = compute_row_hash(
            CLAIM, dw_rows[0] | {"billed_amount": "50.00"}
        )

        raw_rows = [self._keyed(claim_id) for claim_id in self.random.sample(ids, 120)]
        raw_rows += [
            swapped_amounts_row,
            *map(dict, dw_rows[1:30]),
            self._keyed("NO SOURCE", None),
        ]
        raw_rows += (
            []
            if self.loadable
            else [dw_rows[-3] | {"alternate_key": k} for k in (b"", b"x")]
        )
        dw_rows[1]["claim_status"] = "BY HAND"
        hold_rows = [self._keyed(claim_id) for claim_id in self.random.sample(ids, 100)]
        for row in hold_rows[:70]:
            row[self.pick(["member_id", "provider_id", "provider_id"])] = None
        raw_by_key = {row["alternate_key"]: row for row in raw_rows}
        reasons = ["MemberID; ", "", None]
        return {
            "dw_claim": dw_rows,
            "raw_claim": [row | {"load_date": EPOCH} for row in raw_by_key.values()],
            "hold_claim": [
                row | {"insert_date": EPOCH, "hold_reason": self.pick(reasons)}
                for row in [*hold_rows, self._keyed("OLD", "TAPE")]
            ],
        }

    def _line(self, header: list[str], entity: Entity, record: dict) -> str:
        values = {field.header: record[field.name] for field in entity.landed_fields}
        cells = [values.pop(name, "ignored at any width" * 3) or "" for name in header]
        return ",".join(
            (
                '"' + cell.replace('"', '""') + '"'
                if set(cell) & set(',"') or self.random.random() < 0.1
                else cell
            )
            for cell in cells
        )

    def _files(self) -> dict[str, list[dict]]:
        defect = None if self.loadable else self.pick(["broken", "conflict"])
        file_specs = [
            ("inbox/claim/", "claims_current.csv", "Claim", defect),
            ("inbox/diagnosis/", "diagnoses.csv", "ClaimDiagnosis", defect),
            ("inbox/fixes/", "conflict.csv", "ClaimAdjustment", "conflict"),
            ("inbox/fixes/", "empty.csv", "Provider", "empty"),
            ("inbox/senders/", "_a+b %41 [1]:*.csv", "Claim", "broken"),
            ("inbox/senders/", "../süd.txt", "Claim", "broken"),
            ("inbox/senders/", "empty.csv", "Claim", "empty"),
            ("inbox/senders/old/", "old.csv", None, "broken"),
        ]
        files, lines = [], []
        for file_id, (folder, file_name, entity_name, defect) in enumerate(file_specs):
            entity = ENTITIES.get(entity_name, CLAIM)
            header = [field.header for field in entity.landed_fields]
            header = [*header[:-1], header[-1].lower(), "Remark", header[1]]
            self.random.shuffle(header)
            ids = [] if defect == "empty" else self.random.sample(self.claim_ids, 80)
            ids += {"conflict": ["C1"] * 3, "broken": ["W" * 21]}.get(defect, [])
            records = [
                self._record(entity, **{entity.natural_key[0]: key}) for key in ids
            ]
            csv_lines = [
                self._line(header, entity, record) for record in records + records[:5]
            ]
            csv_lines += (
                [] if defect == "empty" else [",".join(header), "," * (len(header) - 1)]
            )
            csv_lines += ["", "  "] + (
                MALFORMED_LINES + [csv_lines[0] + "\r"] if defect == "broken" else []
            )
            lines += [{"file_id": file_id, "line_text": text} for text in csv_lines]
            files.append(
                {
                    "file_id": file_id,
                    "folder_path": folder,
                    "file_name": file_name,
                    "entity_name": entity_name,
                    "header_text": ",".join(header),
                    "arrived_at": EPOCH,
                }
            )
        lines.append({"file_id": 99, "line_text": '"of no file'})
        numbered_lines = [
            line | {"line_id": line_id} for line_id, line in enumerate(lines)
        ]
        return {"landing_files": files, "landing_lines": numbered_lines}

    def _configuration(self) -> dict[str, list[dict]]:
        entries = [
            (0, 2, "ClaimDiagnosis", "inbox/diagnosis/", "diagnoses.csv", True),
            (0, 2, "Claim", "inbox/claim/", "claims_current.csv", True),
            (0, 3, "Claim", "inbox/claim/", "claims_current.csv", True),
            (0, -1, "claim", "inbox/claim/", "claims_current.csv", True),
            (0, 1, "ClaimAdjustment", "inbox/fixes/", "conflict.csv", True),
            (1, 1, "Provider", "inbox/fixes/", "empty.csv", True),
            (2, 1, "Provider", "inbox/fixes", "empty.csv", True),
            (3, 1, "Provider", "inbox/fixes/", "empty.csv", False),
            (4, 1, "Claim", "inbox/senders/", "../süd.txt", True),
            (77, 1, "Member", "inbox/", "of no group.csv", True),
        ]
        columns = ("group_id", "load_order", "source_table_name", "source_folder_path")
        return {
            "table_group": [
                {
                    "group_id": group_id,
                    "group_name": name,
                    "is_active": False,
                    "created_date": EPOCH,
                }
                for group_id, name in enumerate(GROUP_NAMES)
            ],
            "source_table_load": [
                dict(zip((*columns, "source_file_name", "is_active"), entry))
                | {"source_table_load_id": load_id, "created_date": EPOCH}
                | {"target_schema_name": "..", "target_table_name": f"[{entry[2]}]"}
                for load_id, entry in enumerate(entries)
            ],
        }

    def _runs(self) -> dict[str, list[dict]]:
        groups = ["CLAIMS", "CLAIMS", "CLAIMS", "claims", "", None]
        durations = [-90.5, 0, 60, 60, 60, 120, 600, 600.9, 601, 3600, 86400]
        messages = ["row 12 of 3\nmore", "row 7 of ٣\r\n", "\nx", "", None]

        def make_outcome() -> dict:
            return {
                "group_name": self.pick(groups),
                "error_activity": self.pick(["load", "", None]),
                "error_message": self.pick(messages),
                "rows_processed": self.pick([None, 0, 4_000_000_000]),
            }

        run_log, calls = [], []
        for run_id in self.random.sample(range(1, 700), 400):
            start = EPOCH + timedelta(
                minutes=self.pick([1, 60, 6000]) * self.random.randrange(14)
            )
            end = self.pick(
                [None, *(start + timedelta(seconds=duration) for duration in durations)]
            )
            status = self.pick(
                ["Succeeded"] * 3 + ["Failed"] * 3 + ["Running", "failed"]
            )
            run = {
                "run_id": run_id,
                "job_name": "job",
                "start_time": start,
                "end_time": end,
            }
            run_log.append(run | {"status": status} | make_outcome())
        for call_id in self.random.sample(range(1000), 300):
            call = {
                "call_id": call_id,
                "called_at": EPOCH + timedelta(minutes=20 * self.random.randrange(4)),
                "call_kind": self.pick(["start", "end", "end", "END"]),
                "run_id": self.pick([None, 701, *range(40)]),
                "job_name": self.pick(["job", "", None]),
                "status": self.pick(["Failed", "Running", "", None]),
            }
            calls.append(call | make_outcome())
        return {"run_log": run_log, "run_calls": calls}
