"""Replace personal identifiers by keyed pseudonyms of the same format.

A value is read as a number within the set of all values of its format and
moved to another member by a keyed Feistel permutation. Equal values get equal
pseudonyms in every document, different ones never share one, and whoever
holds the key can go back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

ROUNDS = 10


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Where a keyed permutation of 0 to ``size`` - 1 sends ``value``."""
    if size < 2:
        return value
    width = isqrt(size - 1) + 1
    while True:  # the square holds a few more numbers than the format; walk on until inside it
        left, right = divmod(value, width)
        for turn in range(ROUNDS):
            left, right = right, (left + _digest(f"{kind}:{size}:{turn}:{right}".encode(), key, width)) % width
        value = left * width + right
        if value < size:
            return value


def _digest(message: bytes, key: bytes, width: int) -> int:
    """A keyed number with as many bits as ``width`` and 64 more."""
    blocks = (width.bit_length() + 64) // 512 + 1
    return int.from_bytes(b"".join(blake2b(b"%d:" % i + message, key=key).digest() for i in range(blocks)))


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` followed by it a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _spread(text: str, key: bytes, kind: str) -> str:
    """Permute ASCII letters and digits, each within its own class; other characters stay."""
    classes = [("0", 10) if c.isdigit() else ("a", 26) if c.islower() else ("A", 26) if c.isupper() else None
               for c in (x if x.isascii() else "-" for x in text)]
    value, size = 0, 1
    for c, own in zip(text, classes, strict=True):
        if own:
            value, size = value * own[1] + ord(c) - ord(own[0]), size * own[1]
    value, out = permute(value, size, key, kind), []
    for c, own in zip(reversed(text), reversed(classes), strict=True):
        if own:
            value, place = divmod(value, own[1])
            c = chr(ord(own[0]) + place)
        out.append(c)
    return "".join(reversed(out))


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in turn."""
    following = iter(digits)
    return "".join(next(following) if c.isdigit() else c for c in shape)


def _number(text: str, key: bytes) -> str | None:
    """Card and account numbers of 13 to 19 digits with a valid check digit, which the new one has too."""
    digits = re.sub(r"\D", "", text)
    if len(set(digits)) == 1 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = _spread(digits[:-1], key, "number")
    return _refill(text, body + luhn_digit(body))


# Country codes of one and of two digits; all others have three.
SHORT_CODES = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")


def _phone(text: str, key: bytes) -> str:
    """Telephone numbers keep their country code and layout; the layout does not change the new number."""
    digits = re.sub(r"\D", "", text)
    short = SHORT_CODES.match(digits)
    code = 0 if text[0] != "+" else short.end() if short else 3
    return _refill(text, digits[:code] + _spread(digits[code:], key, "phone"))


def _social_security(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    place = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
    place, serial = divmod(permute(place, len(areas) * 99 * 9999, key, "social-security"), 9999)
    area, group = divmod(place, 99)
    return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"


def _address(text: str, key: bytes) -> str | None:
    parts = list(map(int, text.split(".")))
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ip").to_bytes(4)))


def _remainder(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account)) % 97


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _remainder(plain[4:] + plain[:4]) != 1:
        return None
    body = _spread(plain[4:], key, "iban")
    fresh = iter(f"{plain[:2]}{98 - _remainder(body + plain[:2] + '00'):02}{body}")
    return "".join(c if c == " " else next(fresh) for c in text)


FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def _date(text: str, key: bytes) -> str | None:
    """Days of 1900 to 2099 as year-month-day or day-month-year (month-day-year if only that is a date)."""
    a, mark, b, _, c = re.split(r"([-/.])", text)
    orders = ["ymd"] if len(a) == 4 else ["dmy", "mdy"]
    for order in orders:
        part = dict(zip(order, map(int, (a, b, c)), strict=True))
        try:
            day = date(part["y"], part["m"], part["d"]).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
            values = {"y": f"{new.year:04}", "m": f"{new.month:02}", "d": f"{new.day:02}"}
            return mark.join(values[p] for p in order)
    return None


def _secret(text: str, key: bytes) -> str:
    """Hexadecimal keys and hashes stay hexadecimal, in the case they have."""
    value = permute(int(text, 16), 16 ** len(text), key, "secret")
    out = f"{value:0{len(text)}x}"
    return out.upper() if text.upper() == text else out


# Formats in the order in which they are tried at each place.
FORMATS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
              lambda text, key: _spread(text[:text.rindex(".")], key, "email") + text[text.rindex("."):]),
    "iban": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
    "secret": (r"\b(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,128}\b|\b(?=[A-F]*\d)(?=\d*[A-F])[0-9A-F]{32,128}\b", _secret),
    "date": (r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4}|"
             r"\d{2}-\d{2}-\d{4})(?![\d/-]|\.\d)", _date),
    "ip": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", _address),
    "social_security": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social_security),
    "phone": (r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|"
              r"(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])", _phone),
    "number": (r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)", _number),
}
STARTS = re.compile(r"[0-9@]")
ANY = re.compile("|".join(f"(?P<{name}>{pattern})" for name, (pattern, _) in FORMATS.items() if name != "email"),
                 re.ASCII)
EMAIL = re.compile(FORMATS["email"][0])


def pseudonymised(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with every valid identifier replaced, and how many there were."""
    if not text or not STARTS.search(text):
        return text, 0
    count = 0

    def swap(match: re.Match) -> str:
        nonlocal count
        name = match.lastgroup or "email"
        new = FORMATS[name][1](match[0], key)
        count += new is not None
        return match[0] if new is None else new

    pieces, kept = [], 0
    if "@" in text:
        for match in EMAIL.finditer(text):
            pieces += [ANY.sub(swap, text[kept:match.start()]), swap(match)]
            kept = match.end()
    return "".join([*pieces, ANY.sub(swap, text[kept:])]), count


def pseudonymise(docs: DataFrame, key: bytes, text_column: str = "text",
                 count_column: str | None = None) -> DataFrame:
    """``docs`` with the identifiers in ``text_column`` replaced by pseudonyms under ``key`` (up to 64 bytes).

    Covers mail and IP addresses, telephone, card, IBAN and social security
    numbers, calendar dates and long hexadecimal secrets. Strings
    that fail their format's checks, null and empty texts, and all other
    columns stay as they are. ``count_column`` names an added column with the
    number of replacements; it takes the place of one of that name.
    """
    docs = docs.drop(count_column) if count_column else docs
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            done = [pseudonymised(text, key) for text in batch.column(at).to_pylist()]
            out = batch.set_column(at, batch.schema.field(at), pa.array([t for t, _ in done], batch.schema.field(at).type))
            yield out.append_column(count_column, pa.array([n for _, n in done], pa.int64())) if count_column else out

    added = [StructField(count_column, LongType())] if count_column else []
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))
