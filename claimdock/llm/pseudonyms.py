"""Replacing personal data by pseudonyms of the same format.

A value that passes its format's validation is numbered among all valid values of its shape, and a
keyed Feistel permutation picks another of them. Equal values thus get equal pseudonyms in every
document, with no table of values and no shuffle, different values never collide, and the holder
of the key can restore them.
"""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from datetime import date, timedelta
from itertools import pairwise
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimdock.llm.batches import map_rows
from claimdock.llm.feistel import Permutation

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)
# Permuting takes time quadratic in the length, so a longer secret is permuted in blocks.
SECRET_BLOCK_LENGTH = 256

# Given one value from each of some alphabets, gives another such choice.
Shuffle = Callable[[Sequence, Sequence[Sequence]], list]

_CHARACTER_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_ALPHABET_BY_CHAR = {
    character: alphabet for alphabet in _CHARACTER_CLASSES for character in alphabet
}
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _extract_alphanumerics(value: str) -> str:
    return "".join(character for character in value if character in _ALPHABET_BY_CHAR)


def _replace_alphanumerics(value: str, characters: Sequence[str]) -> str:
    """The value with its ASCII letters and digits replaced in turn, and its separators kept."""
    new = iter(characters)
    return "".join(
        next(new) if character in _ALPHABET_BY_CHAR else character
        for character in value
    )


def _pseudonymize_alphanumerics(value: str, shuffle: Shuffle) -> str:
    plain = _extract_alphanumerics(value)
    return _replace_alphanumerics(
        value, shuffle(plain, [_ALPHABET_BY_CHAR[character] for character in plain])
    )


def _luhn_digit(digits: str) -> str:
    doubled = (
        int(digit) * (2 - place % 2) for place, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(number, 10)) for number in doubled) % 10)


def _pseudonymize_card(value: str, shuffle: Shuffle) -> str | None:
    """Keeps the first digit, which names the network, and a right check digit."""
    digits = _extract_alphanumerics(value)
    if _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + _pseudonymize_alphanumerics(digits[1:-1], shuffle)
    return _replace_alphanumerics(value, body + _luhn_digit(body))


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _pseudonymize_iban(value: str, shuffle: Shuffle) -> str | None:
    """Keeps the country and right check digits."""
    plain = _extract_alphanumerics(value)
    country = plain[:2]
    check = plain[2:4]
    account = plain[4:]
    if _iban_check_digits(country, account) != check:
        return None
    account = _pseudonymize_alphanumerics(account, shuffle)
    return _replace_alphanumerics(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(value: str, shuffle: Shuffle) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if not all(field in allowed for field, allowed in zip(fields, _SSN_FIELDS)):
        return None
    return "{:03}-{:02}-{:04}".format(*shuffle(fields, _SSN_FIELDS))


def _pseudonymize_ip_address(value: str, shuffle: Shuffle) -> str | None:
    """Keeps the number of digits of each octet."""
    octets = [int(octet) for octet in value.split(".")]
    ranges = [_OCTETS_BY_WIDTH[len(octet)] for octet in value.split(".")]
    if not all(octet in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, shuffle(octets, ranges)))


def _pseudonymize_phone(value: str, shuffle: Shuffle) -> str | None:
    """Changes the last ten digits, so a number is the same with and without its country code."""
    digits = _extract_alphanumerics(value)
    if not 8 <= len(digits) <= 15:
        return None
    return _replace_alphanumerics(
        value, digits[:-10] + _pseudonymize_alphanumerics(digits[-10:], shuffle)
    )


def _pseudonymize_date(value: str, shuffle: Shuffle) -> str | None:
    """One day gets one pseudonym, whether written 2024-03-09, 09.03.2024 or 03/09/2024."""
    separator = value.lstrip(string.digits)[0]
    order = {"-": "Ymd", ".": "dmY", "/": "mdY"}[separator]
    fields = dict(zip(order, map(int, value.split(separator))))
    try:
        day = date(fields["Y"], fields["m"], fields["d"])
    except ValueError:
        return None
    if not FIRST_DATE <= day <= LAST_DATE:
        return None
    (days,) = shuffle(
        [(day - FIRST_DATE).days], [range((LAST_DATE - FIRST_DATE).days + 1)]
    )
    return (FIRST_DATE + timedelta(days)).strftime(
        separator.join(f"%{field}" for field in order)
    )


def _pseudonymize_email(value: str, shuffle: Shuffle) -> str:
    """Keeps the top-level domain and the capitals, which do not make it another address."""
    address, dot, top_level = value.rpartition(".")
    changed = zip(
        address, _pseudonymize_alphanumerics(address.encode().lower().decode(), shuffle)
    )
    recased = "".join(new.upper() if "A" <= old <= "Z" else new for old, new in changed)
    return recased + dot + top_level


def _pseudonymize_access_key(value: str, shuffle: Shuffle) -> str:
    return value[:4] + _pseudonymize_alphanumerics(value[4:], shuffle)


def _pseudonymize_secret(value: str, shuffle: Shuffle) -> str:
    """Keeps the name that the secret is assigned to. Blocks are even, so that none is short."""
    name_length = re.search("[=:]", value).end()
    plain = _extract_alphanumerics(value[name_length:])
    blocks = max(-(-len(plain) // SECRET_BLOCK_LENGTH), 1)
    cuts = (len(plain) * block // blocks for block in range(blocks + 1))
    changed = "".join(
        _pseudonymize_alphanumerics(plain[start:end], shuffle)
        for start, end in pairwise(cuts)
    )
    return value[:name_length] + _replace_alphanumerics(value[name_length:], changed)


def _with_number_boundaries(pattern: str) -> str:
    """The pattern, but not as part of a longer word or a longer dotted or dashed number."""
    return rf"(?<![0-9][.-])(?:{pattern})(?!\w|[.-][0-9])"


# Each kind's pattern, and its rewriting, which gives None for a value that fails validation.
FORMATS: dict[str, tuple[str, Callable[[str, Shuffle], str | None]]] = {
    "email": (
        r"(?u:[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8})[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "secret": (
        r"(?i:(?:\w{1,30}_)?(?:api_?key|passw(?:or)?d|secret|token))[\"']? ?"
        r"(?:= ?[\"']?|: ?[\"'])[\w+/=-]{8,}[\"']?",
        _pseudonymize_secret,
    ),
    "access_key": (r"A[KS]IA[A-Z0-9]{16}\b", _pseudonymize_access_key),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)\b",
        _pseudonymize_iban,
    ),
    "card": (
        _with_number_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    "ssn": (_with_number_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "ip_address": (
        _with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    "date": (
        r"(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)",
        _pseudonymize_date,
    ),
    "phone": (
        _with_number_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
            r"|\+\d{8,15}|\+\d{1,3}(?:[ -]\d{1,8}){1,5}"
        ),
        _pseudonymize_phone,
    ),
}

_CANDIDATE = re.compile(
    r"(?<!\w)(?:"
    + "|".join(f"(?P<{kind}>{form[0]})" for kind, form in FORMATS.items())
    + ")",
    re.ASCII,
)
_CANDIDATE_PREFILTER = re.compile("[0-9@=:]|IA")


def pseudonymize_text(
    text: str, key: bytes, steps: int = 1
) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and kind, start and end of each. ``steps=-1`` restores it."""
    spans = []

    def replace(match: re.Match) -> str:
        def shuffle(values: Sequence, alphabets: Sequence[Sequence]) -> list:
            return _permute_mixed_radix(values, alphabets, key, match.lastgroup, steps)

        pseudonym = FORMATS[match.lastgroup][1](match[0], shuffle)
        if pseudonym is None:
            return match[0]
        spans.append((match.lastgroup, *match.span()))
        return pseudonym

    return (
        _CANDIDATE.sub(replace, text) if _CANDIDATE_PREFILTER.search(text) else text
    ), spans


def _permute_mixed_radix(
    values: Sequence, alphabets: Sequence[Sequence], key: bytes, kind: str, steps: int
) -> list:
    """Read the values as the digits of one mixed-radix number, permute it, and spell it again."""
    number = 0
    for value, alphabet in zip(values, alphabets):
        number = number * len(alphabet) + alphabet.index(value)
    number = Permutation(key, prod(map(len, alphabets)), kind).step(number, steps)
    chosen = []
    for alphabet in reversed(alphabets):
        number, digit = divmod(number, len(alphabet))
        chosen.append(alphabet[digit])
    return chosen[::-1]


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the validated numbers, dates, addresses and secrets of ``FORMATS`` in every text.

    A pseudonym has the length, separators and validity of its original. What only looks like such
    a value, as a card number with a wrong check digit or the 30th of February does, stays. Each row
    is handled on its own, so ids may be null or repeated. A null text stays null, texts of any
    length are read whole, other columns are ignored, and no rows give no rows.

    Returns:
        ``doc_id``, the new ``text``, and the ``pseudonyms`` in it as ``kind``, ``start`` and
        ``end``, counted in code points from 0.
    """
    return _rewrite_documents(docs, key, steps=1)


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Undo :func:`pseudonymize`, given the same key."""
    return _rewrite_documents(docs, key, steps=-1)


def _rewrite_documents(docs: DataFrame, key: bytes, steps: int) -> DataFrame:
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")

    def apply(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, *(pseudonymize_text(text, key, steps) if text else (text, []))

    return map_rows(
        docs.select(col("doc_id").cast("bigint"), col("text").cast("string")),
        apply,
        "doc_id bigint, text string, pseudonyms array<struct<kind string, start int, end int>>",
        rows_per_batch=512,
    )
