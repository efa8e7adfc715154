"""Pure-Python reference implementations of the load and clustering, used to verify Spark results."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from operator import itemgetter

from claimdock.entities import AMOUNT, DATE, Entity

SOURCE = "CSV-IMPORT"
COUNTS = ("landed", "extracted", "staged", "held", "inserted", "updated")

_DATE_PATTERNS = [
    r"(?P<y>\d{4})-(?P<m>\d\d?)-(?P<d>\d\d?)([ T](?P<H>\d\d?):(?P<M>\d\d?):(?P<S>\d\d?))?",
    r"(?P<y>\d{4})(?P<m>\d\d)(?P<d>\d\d)",
    r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})",
    r"(?P<y>\d{4})/(?P<m>\d\d?)/(?P<d>\d\d?)",
]


def read_date(text: str | None) -> date | None:
    for pattern in _DATE_PATTERNS:
        if match := re.fullmatch(pattern, (text or "").strip(" "), re.ASCII):
            parts = defaultdict(
                int, {name: int(v or 0) for name, v in match.groupdict().items()}
            )
            if parts["H"] > 23 or parts["M"] > 59 or parts["S"] > 59:
                return None
            try:
                return date(parts["y"], parts["m"], parts["d"])
            except ValueError:
                return None
    return None


def read_amount(text: str | None) -> Decimal | None:
    text = (text or "").strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text, re.ASCII):
        return None
    amount = Decimal(text).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=len(text) + 5)
    )
    return amount + 0 if abs(amount) < 10**16 else None


def cast_record(entity: Entity, record: dict) -> dict:
    parsers = {DATE: read_date, AMOUNT: read_amount}
    return {
        f.name: parsers.get(f.type, lambda text: text)(record[f.name])
        for f in entity.fields
    }


def _concat_non_null(values: Iterable) -> str:
    return "~".join(str(value) for value in values if value is not None)


def compute_alternate_key(entity: Entity, row: dict) -> bytes:
    text = _concat_non_null(
        row[name] for name in ("source_system", *entity.natural_key)
    )
    return hashlib.sha256(text[:75].encode("utf-16-le")).digest()


def compute_row_hash(entity: Entity, row: dict) -> bytes:
    text = _concat_non_null(row[name] for name in (*entity.columns, "source_system"))
    return hashlib.md5(text.encode()).digest()


def split_line(line: str) -> list[str | None] | None:
    """Parse a CSV line into values, or return None if it is malformed."""
    if "\r" in line or "\n" in line:
        return None
    values, value, state = [], "", "start"
    for character in line + ",":
        if state == "quoted":
            state, value = (
                ("closed", value) if character == '"' else (state, value + character)
            )
        elif character == ",":
            values.append(value or None)
            state, value = "start", ""
        elif character == '"' and state != "plain":
            state, value = "quoted", value + ('"' if state == "closed" else "")
        elif character == '"' or state == "closed":
            return None
        else:
            state, value = "plain", value + character
    return None if state == "quoted" else values


def read_file(entity: Entity, header: str, lines: Iterable[str]) -> list[dict] | None:
    """Parse a file's lines into records, or return None if any line is malformed."""
    columns, records = header.split(","), []
    for values in (split_line(line) for line in lines if line.strip(" ")):
        if values is None or len(values) != len(columns):
            return None
        by_header = dict(zip(reversed(columns), reversed(values)))
        records.append(
            {field.name: by_header.get(field.header) for field in entity.landed_fields}
        )
    return records


class Target:
    """In-memory quarantine and warehouse tables, stored as dicts indexed by alternate key."""

    def __init__(
        self, entity: Entity, hold: Iterable[dict] = (), dw: Iterable[dict] = ()
    ) -> None:
        self.entity = entity
        self.hold = {row["alternate_key"]: row for row in hold}
        self.dw = {row["alternate_key"]: row for row in dw}

    def run(self, records: list[dict] | None) -> dict:
        """Load landed records and report the row counts. None represents an unreadable file."""
        entity = self.entity
        report = dict.fromkeys(("failed_phase", *COUNTS))
        if records is None or any(
            len(record[f.name] or "") > f.width
            for record in records
            for f in entity.landed_fields
        ):
            return report | {"failed_phase": "landing"}
        report["landed"] = len(records)
        batch = {}
        for record in records:
            if all(record[name] is not None for name in entity.natural_key):
                row = cast_record(entity, record) | {"source_system": SOURCE}
                if batch.setdefault(compute_alternate_key(entity, row), row) != row:
                    return report | {"failed_phase": "extract"}
        outcome = {"extracted": len(batch), **self.stage_and_load(batch)}
        return {name: outcome.get(name, value) for name, value in report.items()}

    def stage_and_load(self, batch: dict[bytes, dict]) -> dict:
        entity, rows = self.entity, self.hold | batch
        valid_rows = {
            k: r for k, r in rows.items() if None not in [r[n] for n in entity.required]
        }
        self.hold = {key: row for key, row in rows.items() if key not in valid_rows}
        report = {
            "retried": len(rows) - len(batch),
            "staged": len(valid_rows),
            "held": len(self.hold),
        }

        valid_rows = {
            key: row | {"row_hash": compute_row_hash(entity, row)}
            for key, row in valid_rows.items()
        }
        stored_hashes = {
            key: self.dw.get(key, {}).get("row_hash") for key in valid_rows
        }
        insert_keys = [key for key in valid_rows if stored_hashes[key] is None]
        update_keys = [
            key
            for key in valid_rows
            if stored_hashes[key] not in (None, valid_rows[key]["row_hash"])
        ]
        if any(key in self.dw for key in insert_keys) or self._clash(
            valid_rows, insert_keys, update_keys
        ):
            unknown_counts = dict.fromkeys(("inserted", "updated", "unchanged"))
            return report | unknown_counts | {"failed_phase": "load"}
        self.dw |= {key: valid_rows[key] for key in insert_keys + update_keys}
        num_unchanged = len(valid_rows) - len(insert_keys) - len(update_keys)
        return report | {
            "inserted": len(insert_keys),
            "updated": len(update_keys),
            "unchanged": num_unchanged,
        }

    def _clash(
        self,
        valid_rows: dict[bytes, dict],
        insert_keys: list[bytes],
        update_keys: list[bytes],
    ) -> bool:
        if not self.entity.unique_across_sources:
            return False
        get_natural_key = itemgetter(*self.entity.natural_key)
        upserts = {key: valid_rows[key] for key in insert_keys + update_keys}
        existing_keys = set(map(get_natural_key, self.dw.values()))
        merged_key_counts = Counter(map(get_natural_key, (self.dw | upserts).values()))
        has_duplicates = any(
            merged_key_counts[get_natural_key(row)] > 1 for row in upserts.values()
        )
        return has_duplicates or any(
            get_natural_key(valid_rows[key]) in existing_keys for key in insert_keys
        )


def find_clusters(memberships: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    """Return connected components of two or more nodes, given (node, shared link) pairs."""
    nodes_by_link = defaultdict(set)
    links_by_node = defaultdict(set)
    for node, link in memberships:
        nodes_by_link[link].add(node)
        links_by_node[node].add(link)
    clusters = []
    while links_by_node:
        cluster, stack = set(), [next(iter(links_by_node))]
        while stack:
            cluster.add(node := stack.pop())
            for link in links_by_node.pop(node, ()):
                stack.extend(nodes_by_link.pop(link, ()))
        clusters.append(cluster)
    return [cluster for cluster in clusters if len(cluster) > 1]
