"""Parse entity definitions from TOML.

::

    [Invoice]
    fields = [
        { header = "InvoiceNo", name = "invoice_no", width = 40 },
        { header = "Total", name = "total", type = "amount" },
    ]
    natural_key = ["invoice_no"]
    required = ["total"]
    surrogate_key = "invoice_sk"

    [Claim]
    required = ["member_id", "provider_id", "claim_status"]

Each TOML table sets attributes of :class:`claimdock.entities.Entity`. A table named after a
built-in entity overrides only the attributes it specifies.
"""

import tomllib
from dataclasses import replace

from claimdock.entities import AMOUNT, DATE, ENTITIES, TEXT, Entity, Field

_TYPES = {"text": TEXT, "date": DATE, "amount": AMOUNT}


def parse_layouts(toml: str) -> dict[str, Entity]:
    """Return built-in and configured entities by name. Raise ``ValueError`` for invalid layouts."""
    return ENTITIES | {
        name: _parse_entity(name, table) for name, table in tomllib.loads(toml).items()
    }


def _parse_entity(name: str, table: dict) -> Entity:
    try:
        attrs = {
            key: tuple(v) if isinstance(v, list) else v for key, v in table.items()
        }
        for key in attrs.keys() & {"fields", "landed_only"}:
            attrs[key] = tuple(map(_parse_field, attrs[key]))
        return (
            replace(ENTITIES[name], **attrs)
            if name in ENTITIES
            else Entity(name, **attrs)
        )
    except (TypeError, AttributeError) as error:
        raise ValueError(f"the layout of {name} is faulty: {error}") from error


def _parse_field(table: dict) -> Field:
    type_name = table.get("type", "text")
    return Field(**table | {"type": _TYPES.get(type_name, type_name)})
