"""Hash expressions for the join key between layers and for change detection.

These hashes must stay byte-for-byte compatible with existing warehouses. Any change would cause
every row to be treated as new or updated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    encode,
    lower,
    md5,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from claimdock.entities import Entity

SEPARATOR = "~"


def key_text(entity: Entity, source_system: Column) -> Column:
    """Concatenate the source system and natural key into a record key, without normalization."""
    concatenated = concat_ws(SEPARATOR, source_system, *entity.natural_key)
    return (
        substring(concatenated, 1, entity.key_width)
        if entity.key_width
        else concatenated
    )


def alternate_key(entity: Entity, source_system: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-16LE encoded key text."""
    return unhex(sha2(encode(key_text(entity, source_system), "UTF-16LE"), 256))


def row_hash(entity: Entity) -> Column:
    """Return the 16-byte MD5 digest of the typed fields and the source system."""
    hash_columns = [*entity.columns, "source_system"]
    if entity.exact_hash:
        return unhex(md5(to_json(struct(*hash_columns), {"ignoreNullFields": "true"})))
    string_columns = [col(name).cast("string") for name in hash_columns]
    return unhex(md5(concat_ws(SEPARATOR, *string_columns)))


def as_hex(digest: Column | str) -> Column:
    """Format a binary digest as lowercase hex for display."""
    return lower(F.hex(digest))
