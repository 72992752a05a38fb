"""Format-preserving pseudonyms for personal data in texts.

Numbers that pass the checks of their kind (payment cards, IBANs, phone and
social security numbers, IPv4 addresses), dates, e-mail names and long
hexadecimal keys are replaced by others of the same format.  The replacement
is a keyed permutation of all values of the format, made by a Feistel
network: equal values get equal pseudonyms in all documents, different values
different ones, and whoever has the key can undo it.

A text is read once from left to right.  Where a number ends is told by the
digit groups of its kind, so that numbers side by side stay apart: a phone
number has no more digits than its country's plan allows, an IBAN has its
country's length, a card has its usual groups.  Dates that can be read either
way are taken as month first.

Null texts stay null.  Everything that isn't recognised stays as it is.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

#: Most digits after the country code of a phone number, where it is less than the general limit.
PHONE_DIGITS = {"1": 10, "7": 10, "20": 10, "27": 9, "30": 10, "31": 9, "32": 9, "33": 9, "34": 9, "36": 9, "39": 11,
                "40": 9, "41": 9, "44": 10, "45": 8, "46": 9, "47": 8, "48": 9, "49": 11, "51": 9, "52": 10, "54": 11,
                "55": 11, "56": 9, "57": 10, "61": 9, "63": 10, "64": 10, "65": 8, "66": 9, "81": 10, "82": 10,
                "84": 10, "86": 11, "90": 10, "91": 10, "92": 10, "351": 9, "353": 9, "380": 9, "420": 9, "421": 9}
COUNTRY_CODE = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
IBAN_LENGTHS = {c[:2]: int(c[2:]) for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 "
    "FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 "
    "LU20 LV21 LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 "
    "SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20").split()}
#: A card number in its usual groups, or in one.
CARD = r"(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)"
#: Numbers of other kinds that can follow a phone number's digits.
OTHERS = r"(?:\d{3}-\d\d-\d{4}|\d{4}-\d\d?-\d\d?|\d\d?-\d\d?-\d{4}|\d{13,}|\d{4}(?:[ -]\d{4}){3})(?!\d)"
#: The next digits of a phone number; those of an address, a date, a time or a fraction aren't.
PHONE_GROUP = re.compile(rf"(?: (?!{OTHERS})|-)?(?:\(\d{{1,4}}\)|\d+(?!\w|[.,/:]\d))")
#: Where personal data may begin.
START = re.compile(r"(?<![\w.%+-])[\w.%+-]++@|(?<!\w)(?:[0-9a-f]{32}|[0-9A-F]{32})|(?<![\w+])\+\d|"
                   r"(?<![\w.+-])(?:\(?\d|[A-Z]{2}\d\d[ A-Z0-9])")
#: The text to put in place, and where the replaced one ends.
Found = tuple[str, int] | None


class Permutation:
    """A keyed permutation of 0 .. size-1 for any size."""

    def __init__(self, key: bytes):
        self.key = key

    def _noise(self, kind: str, size: int, turn: int, half: int) -> int:
        data = f"{kind}|{size}|{turn}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=24).digest())

    def apply(self, kind: str, value: int, size: int, back: bool = False) -> int:
        """Permute ``value``, or undo it with ``back``."""
        if size < 2:
            return value
        side = math.isqrt(size - 1) + 1
        turns = range(ROUNDS)
        while True:  # the square may be larger than size: walk on until inside
            left, right = divmod(value, side)
            for turn in reversed(turns) if back else turns:
                if back:
                    left, right = (right - self._noise(kind, size, turn, left)) % side, left
                else:
                    left, right = right, (left + self._noise(kind, size, turn, right)) % side
            value = left * side + right
            if value < size:
                return value


def luhn_digit(payload: str) -> str:
    """Check digit of a card number without its last digit."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def iban_check(country: str, rest: str) -> str:
    """The two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in rest + country) + '00') % 97:02d}"


def refilled(text: str, digits: str) -> str:
    """The text with other digits at the same places."""
    fresh = iter(digits)
    return re.sub(r"\d", lambda _: next(fresh), text)


class Pseudonyms:
    """Replaces personal data in texts under one key."""

    def __init__(self, key: str, back: bool = False):
        self.permutation = Permutation(hashlib.sha256(key.encode()).digest())
        self.back = back
        self.patterns = self.rules()

    def _swap(self, kind: str, value: int, size: int) -> int:
        return self.permutation.apply(kind, value, size, self.back)

    def _same_shape(self, kind: str, text: str, alphabets: tuple[str, ...]) -> str:
        """Permute a text among those with the same alphabet at every place."""
        own = [next((a for a in alphabets if c in a), "") for c in text]
        size = math.prod(len(a) or 1 for a in own)
        value = 0
        for c, a in zip(text, own):
            value = value * len(a) + a.index(c) if a else value
        value = self._swap(f"{kind}{len(text)}", value, size)
        out = []
        for c, a in zip(reversed(text), reversed(own)):
            if a:
                value, at = divmod(value, len(a))
                c = a[at]
            out.append(c)
        return "".join(reversed(out))

    def _alike(self, kind: str, text: str, trait: Callable[[str], object]) -> str:
        """Permute digits among those that share a trait, by which they are recognised."""
        new = self._same_shape(kind, text, ("0123456789",))
        while trait(new) != trait(text):
            new = self._same_shape(kind, new, ("0123456789",))
        return new

    def card(self, m: re.Match) -> Found:
        digits = re.sub(r"\D", "", m[0])
        if luhn_digit(digits[:-1]) != digits[-1]:
            return None
        # Of more than 16 digits, the first 16 may be a card number too.
        new = digits[0] + self._alike("card", digits[1:-1], lambda d: len(d) > 14
                                      and luhn_digit(digits[0] + d[:14]) == d[14])
        return refilled(m[0], new + luhn_digit(new)), m.end()

    def iban(self, m: re.Match) -> Found:
        country, check = m[1], m[2]
        size = IBAN_LENGTHS.get(country, len(m[0].replace(" ", "")))
        end = m.start() + size + (" " in m[0]) * ((size - 1) // 4)
        rest = m.string[m.start() + 4:end].replace(" ", "")
        if len(rest) != size - 4 or end > m.end() or re.match(r"\w", m.string[end:end + 1]) \
                or iban_check(country, rest) != check:
            return None
        new = self._same_shape("iban" + country, rest, ("0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        new = country + iban_check(country, new) + new
        return (" ".join(new[i:i + 4] for i in range(0, size, 4)) if " " in m[0] else new), end

    def _phone(self, m: re.Match, code: str, least: int, most: int) -> Found:
        """The digits after ``m``, as many groups as ``most`` allows."""
        at, digits, end = m.end(), 0, 0
        while group := PHONE_GROUP.match(m.string, at):
            at = group.end()
            digits += sum(c.isdigit() for c in group[0])
            if digits > most and end or digits > 14:
                break
            if digits >= least:
                end = at
        return (m[0] + self._subscriber(code, m.string[m.end():end]), end) if end else None

    def _subscriber(self, code: str, text: str) -> str:
        """A number within its country; a first digit of 0 or 1 stays."""
        return refilled(text, self._alike("phone" + code, re.sub(r"\D", "", text), lambda d: min(d[0], "2")))

    def phone(self, m: re.Match) -> Found:
        return self._phone(m, m[1], 7, PHONE_DIGITS.get(m[1], 15 - len(m[1])))

    def phone_with_zero(self, m: re.Match) -> Found:
        return self._phone(m, "0", 8, 10)

    def phone_with_area(self, m: re.Match) -> Found:
        return self._subscriber("1", m[0]), m.end()

    def security(self, m: re.Match) -> Found:
        """Areas 001 to 899 without 666, groups from 01, serials from 0001."""
        area, group, serial = int(m[1]), int(m[2]), int(m[3])
        if area in (0, 666) or area >= 900 or not group or not serial:
            return None
        value = self._swap("ssn", ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999)
        rest, serial = divmod(value, 9999)
        area, group = divmod(rest, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}", m.end()

    def address(self, m: re.Match) -> Found:
        parts = [int(x) for x in m[0].split(".")]
        if max(parts) > 255:
            return None
        new = self._swap("ip", int.from_bytes(parts), 1 << 32)
        return ".".join(map(str, new.to_bytes(4))), m.end()

    def email(self, m: re.Match) -> Found:
        return self._same_shape("mail", m[1], ("0123456789", "abcdefghijklmnopqrstuvwxyz",
                                               "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) + m[2], m.end()

    def hexadecimal(self, m: re.Match) -> Found:
        alphabet = "0123456789ABCDEF" if m[0].upper() == m[0] else "0123456789abcdef"
        return self._same_shape("hex", m[0], (alphabet,)), m.end()

    def date(self, order: str) -> Callable[[re.Match], Found]:
        """Dates whose parts stand in ``order`` (letters of y, m, d)."""
        def swap(m: re.Match) -> Found:
            part = dict(zip(order, m.group(1, 3, 4)))
            try:
                old = dt.date(int(part["y"]), int(part["m"]), int(part["d"]))
            except ValueError:
                return None
            day, days = old.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1
            if not 0 <= day < days:
                return None
            while True:  # a day that can't be a month stays one, or the order could be read otherwise
                day = self._swap("date", day, days)
                new = dt.date.fromordinal(FIRST_DAY + day)
                if (new.day > 12) == (old.day > 12):
                    break
            values = {"y": f"{new.year}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}
            return m[2].join(values[c] for c in order), m.end()
        return swap

    def rules(self) -> list[tuple[re.Pattern, Callable[[re.Match], Found]]]:
        """Kinds in the order in which they are tried where a number begins."""
        edge, end = r"(?<![\w.+-])", r"(?![\w-])"
        day_end = r"(?:(?![\w-])|(?=T\d\d))"  # a time may follow
        return [(re.compile(p), f) for p, f in (
            (r"(?<![\w.%+-])([\w.%+-]+)(@[\w-]+(?:\.[\w-]+)+)", self.email),
            (r"(?<!\w)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?!\w)", self.hexadecimal),
            (edge + r"([A-Z]{2})(\d\d)[A-Z0-9]{11,30}" + end, self.iban),
            (edge + r"([A-Z]{2})(\d\d)(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3}(?!\w))?", self.iban),
            (rf"(?<![\w+])\+({COUNTRY_CODE})", self.phone),
            (edge + r"\d{1,3}(?:\.\d{1,3}){3}(?![\w-]|\.\d)", self.address),
            (edge + r"(\d{3})-(\d\d)-(\d{4})" + end, self.security),
            (edge + r"(\d{4})([-/.])(\d{1,2})\2(\d{1,2})" + day_end, self.date("ymd")),
            (edge + r"(\d{4})()(\d\d)(\d\d)(?=T\d{4})", self.date("ymd")),
            (edge + r"(\d{1,2})([.])(\d{1,2})\2(\d{4})" + day_end, self.date("dmy")),
            (edge + r"(\d{1,2})([/-])(\d{1,2})\2(\d{4})" + day_end, self.date("mdy")),
            (edge + r"(\d{1,2})([/-])(\d{1,2})\2(\d{4})" + day_end, self.date("dmy")),
            (edge + CARD, self.card),
            (edge + rf"\d(?:(?:[ -](?!{CARD}))?\d){{12,18}}(?![\w-]|[./:]\d)", self.card),
            (edge + r"(?:\([2-9]\d\d\) ?\d{3}[ .-]|[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3}-))\d{4}" + end,
             self.phone_with_area),
            (edge + rf"(?!{OTHERS})\(?0(?=[1-9]\d{{0,4}}\)?[ -])", self.phone_with_zero))]

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        out, done, at, count = [], 0, 0, 0
        while start := START.search(text, at):
            at = start.start()
            for pattern, swap in self.patterns:
                if (m := pattern.match(text, at)) and (found := swap(m)):
                    new, end = found
                    out += text[done:at], new
                    count += new != text[at:end]
                    done = at = end
                    break
            else:
                at += 1
        return "".join([*out, text[done:]]), count


def pseudonymise(text: Column, key: str, back: bool = False) -> Column:
    """The text with personal data replaced, and the number of replacements.

    A struct of text and replaced.  ``back`` undoes what the same key did.
    """
    @F.arrow_udf("struct<text: string, replaced: int>")
    def swap(texts: pa.Array) -> pa.Array:
        names = Pseudonyms(key, back)
        candidates = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]|[A-Fa-f]{32}"), False)
        out = [names.replace(t) if c else (t, 0) for t, c in zip(texts.to_pylist(), candidates.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in out], pa.string()),
                                           pa.array([n for _, n in out], pa.int32())], ["text", "replaced"])

    return swap(text)
