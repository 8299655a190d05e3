"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is read as an integer below the number of values its format allows,
and a keyed Feistel network permutes those integers. The result has the same
format and check digits, equal values get equal pseudonyms in every document,
and only the key's holder can reverse it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.textscan import in_parts

_ROUNDS = 8


def permute(value: int, size: int, key: bytes, kind: str, reverse: bool = False) -> int:
    """A keyed bijection on range(size): a Feistel network on the next even
    number of bits, applied again until the result is in range."""
    if size < 2:
        return value
    half = (max(2, (size - 1).bit_length()) + 1) // 2
    mask = (1 << half) - 1
    n = half // 8 + 1
    f = lambda r, x: int.from_bytes(hashlib.blake2b(b"%d|%d|" % (r, size) + kind.encode() + b"|" + x.to_bytes(n, "big"), key=key, digest_size=min(64, n)).digest(), "big") & mask
    while True:
        left, right = value >> half, value & mask
        for r in reversed(range(_ROUNDS)) if reverse else range(_ROUNDS):
            left, right = (right ^ f(r, left), left) if reverse else (right, left ^ f(r, right))
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def _characters(text: str, key: bytes, kind: str, reverse: bool) -> str:
    """Permute letters among letters and digits among digits; the rest stays."""
    sizes = [(10, "0") if c.isdigit() else (26, "a") if c.islower() else (26, "A") if c.isupper() else None for c in text]
    value, size = 0, 1
    for c, s in zip(text, sizes):
        if s:
            value, size = value * s[0] + ord(c) - ord(s[1]), size * s[0]
    value = permute(value, size, key, kind + ":" + re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text))), reverse)
    out = list(text)
    for i in reversed(range(len(text))):
        if sizes[i]:
            value, c = divmod(value, sizes[i][0])
            out[i] = chr(ord(sizes[i][1]) + c)
    return "".join(out)


def _digits(text: str, keep: int, key: bytes, kind: str, reverse: bool) -> str:
    """Permute all digits after the first `keep`; other characters stay."""
    own = [i for i, c in enumerate(text) if c.isdigit()][keep:]
    value = permute(int("".join(text[i] for i in own) or 0), 10 ** len(own), key, f"{kind}{keep}", reverse)
    out = list(text)
    for i, c in zip(own, f"{value:0{len(own)}d}" if own else ""):
        out[i] = c
    return "".join(out)


#: First digits of card numbers, by issuer.
_ISSUERS = re.compile(
    r"4|5[1-5]|222[1-9]|22[3-9]|2[3-6]|27[01]|2720|3[4-9]|30[0-5]|6011|64[4-9]|65|62|50[0-9]|5[6-8]|63|67")


def _is_card(plain: str) -> bool:
    return bool(_ISSUERS.match(plain)) and luhn_digit(plain[:-1]) == plain[-1]


def _card(text: str, key: bytes, reverse: bool) -> str | None:
    plain = re.sub("[ -]", "", text)
    if not _is_card(plain):
        return None
    body = plain[:-1]
    while body == plain[:-1] or not _ISSUERS.match(body):
        body = f"{permute(int(body), 10 ** len(body), key, 'card', reverse):0{len(body)}d}"
        if body == plain[:-1]:
            break
    digits = iter(body + luhn_digit(body))
    return "".join(next(digits) if c.isdigit() else c for c in text)


def _ip(text: str, key: bytes, reverse: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip", reverse)
    return ".".join(map(str, value.to_bytes(4, "big")))


_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def _other_day(day: date, key: bytes, reverse: bool, fits: Callable[[date], bool]) -> date | None:
    """The pseudonym among the days that the format of `day` can state."""
    value = day.toordinal() - _FIRST_DAY
    if not 0 <= value <= _LAST_DAY - _FIRST_DAY or not fits(day):
        return None
    while True:
        value = permute(value, _LAST_DAY - _FIRST_DAY + 1, key, "date", reverse)
        if fits(made := date.fromordinal(_FIRST_DAY + value)):
            return made


def _date(text: str, key: bytes, reverse: bool) -> str | None:
    """Dates in digits. With slashes the month comes first, otherwise the day,
    unless only the other order gives a date."""
    mark = re.search("[./-]", text)[0]
    parts = text.split(mark)
    orders = ["ymd"] if len(parts[0]) == 4 else ["mdy", "dmy"] if mark == "/" else ["dmy", "mdy"]
    for order in orders:
        part = dict(zip(order, parts))
        short = len(part["y"]) == 2
        year = int(part["y"]) + (0 if not short else 1900 if part["y"] >= "50" else 2000)
        try:
            day = date(year, int(part["m"]), int(part["d"]))
        except ValueError:
            continue
        made = _other_day(day, key, reverse, lambda d: (
            (len(part["d"]) == 2 or d.day < 10) and (len(part["m"]) == 2 or d.month < 10)
            and (order == orders[0] or d.day > 12) and (not short or 1950 <= d.year < 2050)))
        values = made and {"y": made.year % 100 if short else made.year, "m": made.month, "d": made.day}
        return made and mark.join(f"{values[c]:0{len(part[c])}d}" for c in order)
    return None


#: Names of the months, by language and length.
_MONTHS = [names.split(",") for names in (
    "january,february,march,april,may,june,july,august,september,october,november,december",
    "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec", ",,,,,,,,sept,,,",
    "januar,februar,märz,april,mai,juni,juli,august,september,oktober,november,dezember",
    "janvier,février,mars,avril,mai,juin,juillet,août,septembre,octobre,novembre,décembre",
    "enero,febrero,marzo,abril,mayo,junio,julio,agosto,septiembre,octubre,noviembre,diciembre")]
#: List and number of a name; one in several lists counts for the first.
_MONTH = {name: (i, n) for i, names in reversed(list(enumerate(_MONTHS))) for n, name in enumerate(names, 1) if name}
_NAME = "(?i:" + "|".join(sorted(_MONTH, key=len, reverse=True)) + ")"
_ORDINALS = {"st": lambda d: d % 10 == 1 and d != 11, "nd": lambda d: d % 10 == 2 and d != 12, "rd": lambda d: d % 10 == 3 and d != 13,
             "th": lambda d: d in (11, 12, 13) or not 1 <= d % 10 <= 3, "er": lambda d: d == 1}


def _written_date(text: str, key: bytes, reverse: bool) -> str | None:
    """Dates with the month's name, in the same language."""
    name, number = re.search(rf"(?<![^\W\d_]){_NAME}(?![^\W\d_])", text), re.search(r"(?<!\d)(\d\d?)(?!\d)(st|nd|rd|th|er)?", text)
    language, month = _MONTH[name[0].lower()]
    try:
        day = date(int(text[-4:]), month, int(number[1]))
    except ValueError:
        return None
    made = _other_day(day, key, reverse, lambda d: (
        _MONTH.get(_MONTHS[language][d.month - 1]) == (language, d.month) and (len(number[1]) == 2 or d.day < 10)
        and (not number[2] or _ORDINALS[number[2]](d.day))))
    if made is None:
        return None
    new = _MONTHS[language][made.month - 1]
    new = new.upper() if name[0].isupper() else new.capitalize() if name[0][0].isupper() else new
    changes = sorted([(*name.span(), new), (*number.span(1), f"{made.day:0{len(number[1])}d}")])
    (a, b, one), (c, d, two) = changes
    return f"{text[:a]}{one}{text[b:c]}{two}{text[d:-4]}{made.year}"


def _email(text: str, key: bytes, reverse: bool) -> str:
    local, _, domain = text.partition("@")
    return f"{_characters(local, key, 'email@' + domain.lower(), reverse)}@{domain}"


#: Calling codes of two digits; 1 and 7 have one digit, all others three.
_TWO_DIGITS = re.compile(r"2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")


def _phone(text: str, key: bytes, reverse: bool) -> str:
    code = re.match(r"\+(\d*)", text)[1]
    keep = len(code) + 1 if "(0)" in text else min(len(code), 1 if code[0] in "17" else 2 if _TWO_DIGITS.match(code) else 3)
    return _digits(text, keep, key, "phone", reverse)


#: Digits per group of printed card numbers.
_CARD_GROUPS = {(4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4)}


def card_runs(text: str) -> list[tuple[int, int]]:
    """(start, end) of the card numbers in digits with single separators: numbers
    without any, or in the usual groups. Other numbers may stand directly before
    and after; but rows of over five groups of four digits are tables of numbers,
    unless they are cards throughout."""
    groups = [m.span() for m in re.finditer(r"\d+", text)]
    sizes = [b - a for a, b in groups]
    plain = lambda i, n: "".join(text[a:b] for a, b in groups[i:i + n])
    found, i = [], 0
    while i < len(groups):
        fours = next((n for n in range(len(groups) - i) if sizes[i + n] != 4), len(groups) - i)
        if fours > 5 and not (fours % 4 == 0 and all(_is_card(plain(i + n, 4)) for n in range(0, fours, 4))):
            i += fours
            continue
        lengths = [n for n in (5, 4, 3) if i + n <= len(sizes) and tuple(sizes[i:i + n]) in _CARD_GROUPS] + [1] * (13 <= sizes[i] <= 19)
        n = next((n for n in lengths if _is_card(plain(i, n))), None)
        if n:
            found.append((groups[i][0], groups[i + n - 1][1]))
        i += n or 1
    return found


#: Kind, pattern and pseudonym; a pseudonym of None means the value is not valid.
_KINDS = [
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    # A group of four digits ends a phone number, and what starts a date or an address is no group of it.
    ("phone", r"\+\d{1,3}[ .-](?:\d(?:[ .-]\d\d){4}|\d[ .-]\d{4}[ .-]\d{4}|\(0\)[ .-]?\d{2,4}[ .-]?\d{3,4}[ .-]?\d{3,4})(?!\d)|\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{2,4}(?:[ .-]?\d{4}(?!\d)|[ .-]?\d{2,4}(?:[.-]?\d{2,4}| \d{2,4}(?![./-]\d))?(?!\d))", _phone),
    ("date", r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])|(?<![\w./-])(?:\d{4}(?P<a>[./])\d\d?(?P=a)\d\d?|\d\d?(?P<b>[./-])\d\d?(?P=b)\d{4}|\d\d(?P<c>[./])\d\d(?P=c)\d\d)(?![\w/-]|\.\d)", _date),
    ("written_date", rf"(?<![\w.])(?:\d\d?(?:st|nd|rd|th|er|\.)? (?:of |de )?{_NAME}\.?,? (?:de |del )?|{_NAME}\.? \d\d?(?:st|nd|rd|th)?,? )\d{{4}}(?!\w)", _written_date),
    ("national_id", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", lambda t, k, r: _digits(t, 0, k, "national", r)),
    ("ip", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", _ip),
]
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern, _ in _KINDS))
#: Phone numbers without a calling code: area codes in brackets or three, three
#: and four digits, then those that start with a zero. Digits without any
#: separator can't be told from other numbers.
_NATIONAL = re.compile(
    r"(?<![\w.+/-])(?:(?:1[ .-])?(?:\([2-9]\d\d\)[ .-]?\d{3}[ .-]?\d{4}|[2-9]\d\d(?P<a>[ .-])\d{3}(?P=a)\d{4})"
    r"|0\d(?P<b>[ .-])\d\d(?:(?P=b)\d\d){3}|(?:\(0\d{1,4}\) ?|0\d{1,4}[ /-])(?:\d{3,4}[ -]\d{3,4}|\d{5,8}))(?!\w|[.-]\d)")


def _national_phone(text: str, key: bytes, reverse: bool) -> str:
    zero_or_one = lambda t: re.search(r"\d", t)[0] in "01"
    keep = int(zero_or_one(text))
    while True:
        text = _digits(text, keep, key, "phone", reverse)
        if _NATIONAL.fullmatch(text) and zero_or_one(text) == keep:
            return text


def _in_a_row(text: str, start: int, end: int) -> bool:
    """Whether text[start:end] is part of a row of numbers that all have the same length."""
    sizes = {len(n) for n in re.findall(r"\d+", text[start:end])}
    before, after = re.search(r"(?<!\d)(\d+)[ .-]$", text[max(0, start - 9):start]), re.match(r"[ .-](\d+)", text[end:end + 9])
    return len(sizes) == 1 and any(m and len(m[1]) in sizes for m in (before, after))


_MAKE = {kind: make for kind, _, make in _KINDS} | {"card": _card, "national_phone": _national_phone}
#: Where cards are looked for, once the other values are known.
_CARDS = re.compile(r"(?<![\w.+-])\d(?:[ -]?\d){12,}(?![\w-])")


def _blanked(text: str, found: list[tuple[int, int, str, str]]) -> str:
    """The text with line ends in place of the values found."""
    out, at = [], 0
    for a, b, *_ in found:
        out += text[at:a], "\n" * (b - a)
        at = b
    return "".join(out) + text[at:]


def _values(text: str, key: bytes, reverse: bool) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, pseudonym) of every value, in order. No value goes over a
    line end, and each holds a digit or an @, so other lines are passed over."""
    found, at = [], 0
    for line in text.split("\n"):
        if _TELLING.search(line):
            found += [(at + a, at + b, kind, new) for a, b, kind, new in _line_values(line, key, reverse)]
        at += len(line) + 1
    return found


_TELLING = re.compile(r"[@\d]")


def _line_values(text: str, key: bytes, reverse: bool) -> list[tuple[int, int, str, str]]:
    found = [(*m.span(), m.lastgroup, new) for m in _ANY.finditer(text) if (new := _MAKE[m.lastgroup](m[0], key, reverse)) is not None]
    rest = _blanked(text, found)
    cards = [(m.start() + a, m.start() + b, "card", _card(m[0][a:b], key, reverse)) for m in _CARDS.finditer(rest) for a, b in card_runs(m[0])]
    rest = _blanked(rest, cards)
    phones = [(*m.span(), "national_phone", _national_phone(m[0], key, reverse)) for m in _NATIONAL.finditer(rest) if not _in_a_row(rest, *m.span())]
    found += cards + phones
    return sorted(found)


def pseudonymise(text: str, key: bytes, reverse: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and (kind, start, end) of each value replaced, in the new text."""
    out, spans, at, size = [], [], 0, 0
    for start, end, kind, new in _values(text, key, reverse):
        out += text[at:start], new
        size += start - at
        spans.append((kind, size, size + len(new)))
        size, at = size + len(new), end
    return "".join(out) + text[at:], spans


def restore(text: str, spans: list[tuple[str, int, int]], key: bytes) -> str:
    """The original of a text with pseudonyms. The spans tell a card number from
    its neighbours where digits alone would allow several readings."""
    out, at = [], 0
    for kind, start, end in spans:
        out += text[at:start], _MAKE[kind](text[start:end], key, True)
        at = end
    return "".join(out) + text[at:]


def pseudonymise_documents(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, text with pseudonyms, n_replaced and spans.

    Handles e-mail names, international and national phone numbers, dates in
    digits and in words, national ids, IPv4 addresses and card numbers; impossible dates, octets and check digits are left alone.
    A null text stays null and an empty one empty. Repeated rows stay repeated.
    """
    def run(batches):
        for batch in batches:
            for part in in_parts(batch):
                made = [(None, []) if t is None else pseudonymise(t, key) for t in part.column(1).to_pylist()]
                spans = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for _, s in made]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([t for t, _ in made], pa.string()), pa.array(list(map(len, spans)), pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))],
                    ["doc_id", "text", "n_replaced", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, text string, n_replaced long, spans array<struct<kind: string, start: long, end: long>>")
