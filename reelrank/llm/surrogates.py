"""Personal data replaced by surrogates of the same type and form.

Detected entities (mail addresses, phone, card and account numbers, IP addresses,
keys, and names that the text gives after a title) are replaced by a keyed permutation of all
strings of the same form: letters stay vowels or consonants of their script
and case, digits stay digits, separators stay in place, known given names stay
given names of the same gender.  A permutation never maps two entities to one
surrogate nor an entity to itself, and the same entity gets the same surrogate
in every text, whatever its spelling; so distinctness and coreference hold
over a corpus of any size without a shared table.  Surrogates that would leave
the entity's type (a card number with a wrong check digit, a name that is a
known given name) are checked and permuted again, which keeps this property.
"""

from __future__ import annotations

import functools
import hashlib
import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import free_name

# Letters that may stand for each other: vowels and consonants by script and accent, and digits.
ALPHABETS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àèìòù", "âêîôû", "äëïöü", "0123456789",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
HEX = "0123456789abcdef"
SIGNS = "._+-"
# Common given names by gender and script.
GIVEN_NAMES = (
    ("anna", "maria", "laura", "julia", "sarah", "emma", "marie", "sophie", "carmen", "lucia", "claire", "ines"),
    ("john", "peter", "paul", "thomas", "michael", "david", "hans", "pierre", "carlos", "miguel", "louis", "james"),
    ("анна", "мария", "елена", "ольга", "наталья", "ирина"),
    ("иван", "пётр", "сергей", "алексей", "дмитрий", "николай"),
)
TITLES = "Mr|Mrs|Ms|Dr|Herr|Frau|Herrn|Señor|Señora|Sr|Sra|Monsieur|Madame|Mme|Don|Doña|господин|госпожа"
NAME = re.compile(rf"\b(?:{TITLES})\b\.? (?P<name>[^\W\d_a-zß-ÿа-яα-ω][^\W\d_]+(?: [^\W\d_a-zß-ÿа-яα-ω][^\W\d_]+)?)")
MAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
NUMBERS = re.compile(
    r"(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<ipv6>(?<![\w:.])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\w:])"
    r"|(?<![\w:.])(?=[0-9a-fA-F:]*\d)(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6}(?![\w:]))"
    r"|(?P<key>(?<![\w])(?=[a-fA-F]*\d)(?=\d*[a-fA-F])[0-9a-fA-F]{32,128}(?![\w]))"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\w]|\.\d))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<![\w+])\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
    r"|(?<![\w+.,-])\d{3}(?P<between>[-.])\d{3}(?P=between)\d{4}(?![\w-])|(?<![\w+.,/-])0\d{2,4}[ /-]\d{5,8}(?![\w-]))"
    r"|(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))")
ROUNDS = 6


def _number(key: bytes, kind: str, value: int, size: int) -> int:
    """A keyed permutation of 0..size-1 without fixed points: scramble, shift by a keyed step, unscramble."""
    if size < 2:
        return value
    left = 1 << (size.bit_length() // 2)
    right = -(-size // left)

    def mix(n: int, x: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{kind}|{size}|{n}|{x}".encode(), key=key, digest_size=32).digest(), "big")

    def scramble(v: int, sign: int) -> int:
        while True:  # the grid is a little larger than the range: go on until inside it again
            x, y = v % left, v // left
            for n in range(ROUNDS) if sign > 0 else reversed(range(ROUNDS)):
                if n % 2:
                    y = (y + sign * mix(n, x)) % right
                else:
                    x = (x + sign * mix(n, y)) % left
            v = x + y * left
            if v < size:
                return v

    return scramble((scramble(value, 1) + 1 + mix(-1, 0) % (size - 1)) % size, -1)


@functools.cache
def _alphabet(letter: str) -> str | None:
    """The letters of the same kind that stand near a letter of a script not listed above."""
    if not letter.isalpha():
        return None
    kind, first = unicodedata.category(letter), ord(letter) & ~255
    near = "".join(c for c in map(chr, range(first, first + 256)) if unicodedata.category(c) == kind and c.lower() == c)
    return near if letter in near and len(near) > 1 else None


def _permuted(key: bytes, kind: str, text: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """Another string of the same form; case and characters outside the alphabets stay."""
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    of = [next((a for a in alphabets if c in a), None) or _alphabet(c) for c in low]
    if not any(of):  # nothing but signs: they stand for each other
        of = [SIGNS if c in SIGNS else None for c in low]
    value, size, form = 0, 1, []
    for c, a in zip(low, of):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
        form.append(str(alphabets.index(a)) if a in alphabets else a[0] if a else c if kind != "phone" and kind != "card" else "")
    value = _number(key, kind + "".join(form), value, size)
    for i in reversed(range(len(low))):
        if of[i]:
            value, k = divmod(value, len(of[i]))
            low[i] = of[i][k].upper() if text[i] != text[i].lower() else of[i][k]
    return "".join(low)


def _luhn(digits: str) -> bool:
    odd = sum(int(d) for d in digits[-1::-2])
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _iban(key: bytes, text: str) -> str:
    """An account number of the same country and form, its check digits as right or wrong as they were."""

    def rest(plain: str) -> int:
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97

    plain = text.replace(" ", "")
    account = _permuted(key, "iban" + plain[:2], plain[4:])
    right = f"{98 - rest(plain[:2] + '00' + account):02}"
    check = right if rest(plain) == 1 else _permuted(key, "check" + account, plain[2:4])
    new = iter(plain[:2] + check + account)
    return "".join(c if c == " " else next(new) for c in text)


def surrogate(key: bytes, kind: str, text: str) -> str:
    """The replacement of one detected entity."""
    if kind == "mail":
        local, _, domain = text.partition("@")
        return _permuted(key, "mail@" + domain.lower(), local) + "@" + domain
    if kind == "ip":
        value = 0
        for octet in text.split("."):
            value = value * 256 + int(octet)
        value = _number(key, "ip", value, 1 << 32)
        return ".".join(str(value >> s & 255) for s in (24, 16, 8, 0))
    if kind == "iban":
        return _iban(key, text)
    if kind in ("key", "ipv6"):
        done = _permuted(key, kind, text.lower(), (HEX,))
        return done.upper() if text.isupper() else done
    if kind == "phone":
        start = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|", text)[0]  # the country's code stays
        return start + _permuted(key, "phone", text[len(start):])
    if kind == "card":
        valid = _luhn(re.sub(r"\D", "", text))
        while True:  # again until the check digit is as right or wrong as it was
            text = _permuted(key, "card", text)
            if _luhn(re.sub(r"\D", "", text)) == valid:
                return text
    if kind == "name":
        return " ".join(_name(key, part) for part in text.split(" "))
    return _permuted(key, kind, text)


def _name(key: bytes, part: str) -> str:
    low = part.lower()
    for i, names in enumerate(GIVEN_NAMES):
        if low in names:
            return names[_number(key, f"given{i}", names.index(low), len(names))].capitalize()
    while True:
        part = _permuted(key, "name", part)
        if not any(part.lower() in names for names in GIVEN_NAMES):
            return part


def _names(texts: list[str]) -> re.Pattern:
    """Finds names after a title and every other mention of their parts, also in capitals or with an s."""
    parts = {p for t in texts for m in NAME.finditer(t) for p in m["name"].split(" ")}
    if not parts:
        return NAME
    known = "|".join(sorted(map(re.escape, parts | {p.upper() for p in parts}), key=lambda p: (-len(p), p)))
    return re.compile(rf"{NAME.pattern}|\b(?P<again>(?:{known})(?: (?:{known}))*)(?=[sS]?\b)")


def replace(text: str, key: bytes) -> tuple[str, int]:
    """The text with every detected entity replaced, and how many there were."""
    count = 0

    def put(kind: str, found: re.Match) -> str:
        nonlocal count
        count += 1
        kind = kind or found.lastgroup
        if kind == "name" and found["name"]:
            whole, (a, b) = found[0], found.span("name")
            return whole[:a - found.start()] + surrogate(key, kind, found["name"]) + whole[b - found.start():]
        return surrogate(key, kind, found[0])

    out, at = [], 0
    if "@" in text:  # other patterns must not look inside addresses
        for m in MAIL.finditer(text):
            out += [text[at:m.start()], put("mail", m)]
            at = m.end()
    out.append(text[at:])
    names = _names(out[::2])
    for i in range(0, len(out), 2):
        if DIGIT.search(out[i]):
            out[i] = NUMBERS.sub(lambda m: put("", m), out[i])
        out[i] = names.sub(lambda m: put("name", m), out[i])
    return "".join(out), count


DIGIT = re.compile("[0-9]")


def with_surrogates(docs: DataFrame, key: bytes, column: str = "text", into: str = "n_replaced") -> DataFrame:
    """``docs`` with entities in ``column`` replaced and their number in column ``into``.

    Null texts stay null and texts without entities stay as they are.  Keep
    ``key`` secret (up to 64 bytes): who has it can tell which surrogate stands for what.
    """
    @F.pandas_udf("text string, n long")
    def run(texts: pd.Series) -> pd.DataFrame:
        done = [(None, 0) if t is None else replace(t, key) for t in texts]
        return pd.DataFrame(done, columns=["text", "n"])

    both = free_name(docs, "replaced")
    done = docs.withColumn(both, run(F.col(column)))
    return done.withColumns({column: F.col(both)["text"], into: F.col(both)["n"]}).drop(both)
