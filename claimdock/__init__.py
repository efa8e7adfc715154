"""Load delimited files into a validated, audited warehouse with Spark."""

from claimdock.entities import AMOUNT, CLAIM, DATE, ENTITIES, TEXT, Entity, Field
from claimdock.errors import (
    ConstraintError,
    LandingError,
    LoadError,
    UniqueKeyError,
    WriteConflictError,
)
from claimdock.functions.delimited import Dialect
from claimdock.layouts import parse_layouts
from claimdock.plans.layers import Layers
from claimdock.plans.phases import load_file
from claimdock.plans.warehouse import Warehouse
from claimdock.runs import Run
from claimdock.sources.inbox import Inbox
from claimdock.sources.location import Location

__all__ = [
    "AMOUNT",
    "CLAIM",
    "DATE",
    "ENTITIES",
    "TEXT",
    "ConstraintError",
    "Dialect",
    "Entity",
    "Field",
    "Inbox",
    "LandingError",
    "Layers",
    "LoadError",
    "Location",
    "Run",
    "UniqueKeyError",
    "Warehouse",
    "WriteConflictError",
    "load_file",
    "parse_layouts",
]
