"""Detection of personal data in text, and keyed look-alike replacements.

Each kind of entity has a canonical form that all its spellings share, so that
"+1 (269) 555-0100" and "269-555-0100" stay one phone.  The replacement is a keyed
permutation of the canonical forms of the same format: digits stay digits, vowels
vowels, each letter in its own script, so two entities never get one replacement
of the same format.  Known given names are exchanged within their gender and script;
other names keep their last letter, which carries the gender in many languages.

A format can be too small to hold a free replacement: a closed list of names, a short
surname, a secret of asterisks.  After ``LOOK_ALIKES`` attempts a longer value is drawn
instead, from a space that no corpus fills.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

from cardmart.llm.given_names import GIVEN_NAMES

# Forms of address that a name follows.
TITLES = ("Mr Mrs Ms Miss Dr Prof Sir Madam Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Don Doña "
          "господин госпожа")
ALPHABETS = ["01", "23456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àèìòù", "äöü", "аеиоуыэюя",
             "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
HEX = ["0123456789", "abcdef"]
EXCHANGEABLE = frozenset("".join(ALPHABETS))
# Attempts that keep an entity's format, and the fewest exchangeable characters a secret needs to keep it.
LOOK_ALIKES = 3
LEAST_EXCHANGED = 6
NAME_LISTS = {group: names.lower().split() for group, names in GIVEN_NAMES.items()}
NAMES = {name: (group, i) for group, names in NAME_LISTS.items() for i, name in enumerate(names)}
TITLE_WORDS = frozenset(TITLES.lower().split())
CAPITAL = "[A-ZÀ-ÖØ-ÞΑ-ΩА-ЯЁ]"
LETTERS = "[^\\W\\d_]"
NAME_RUN = re.compile(rf"(?<!\w){CAPITAL}{LETTERS}+(?:\.? {CAPITAL}(?:{LETTERS}|['’-](?={LETTERS}))+)+")
NUMBERS = re.compile(r"""
    (?<![\w.]) (?: (?P<card>\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{4})
    | (?P<other_card>[2-6]\d{12,18} | [2-6]\d{3}(?P<space>[ -])(?:\d{6}(?P=space)\d{4,5} | (?:\d{4}(?P=space)){3}\d{1,3}))
    | (?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))
    | (?P<ssn>\d{3}-\d{2}-\d{4})
    | (?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)\ ?|\d{3}[ .-])\d{3}[ .-]\d{4} | [2-9]\d{2}[2-9]\d{6})
    | (?P<abroad>(?:\+|00)[1-9](?:[ ./-]?\(?\d\)?){8,13})
    | (?P<national>(?!\d\d[./-]\d\d[./-](?:19|20)\d\d)0\d{1,4}(?P<gap_0>[ ./-])\d{2,8}(?:[ -]\d{2,4}|(?P=gap_0)\d{2,4}){0,4} | 0[1-9]\d{8,9}
      | [6-9]\d{2}(?P<gap_9>[ .-])(?:\d{3}(?P=gap_9)\d{3} | \d{2}(?P=gap_9)\d{2}(?P=gap_9)\d{2})) ) (?![\w]|\.\d)""",
                     re.VERBOSE)
# International calling codes; all others have three digits.
CALLING_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
IPV6 = re.compile(r"(?<![\w:.])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}(?![\w:]|\.\d)")
DIGITS = re.compile(r"\d\d")
EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
CREDENTIAL = re.compile(r"""\bAKIA(?P<key>[0-9A-Z]{16})\b
    | \b(?:password|passwd|secret|token|api_?key)\b["']?\s{0,3}[=:]\s{0,3}["']?(?P<secret>[^\s"',;]{6,})""",
                        re.VERBOSE | re.IGNORECASE)


class Entity(NamedTuple):
    start: int
    end: int
    kind: str
    canonical: str


def detect(text: str | None) -> list[Entity]:
    """The entities of a text in order, none overlapping another; of two that overlap the first stays."""
    kept = _apart(_candidates(text)) if text else []
    names = {entity.canonical for entity in kept if entity.kind == "name"}
    taken = {(entity.start, entity.end) for entity in kept}
    later = [entity for entity in _later_mentions(text, names) if (entity.start, entity.end) not in taken] if names else []
    return _apart([*kept, *later]) if later else kept


def _apart(entities: Iterable[Entity]) -> list[Entity]:
    kept: list[Entity] = []
    for entity in sorted(entities):
        if not kept or entity.start >= kept[-1].end:
            kept.append(entity)
    return kept


def _later_mentions(text: str, names: set[str]) -> Iterator[Entity]:
    """All mentions of names found in the text, also where they stand alone ("Keller said").

    Names that the text also writes as ordinary words ("mark", "will") are left out.
    """
    for name in names:
        forms = {name[:1].upper() + name[1:], name.upper()}
        if sum(map(text.count, forms)) < 2 or re.search(rf"(?<!\w){re.escape(name)}(?!\w)", text):
            continue
        for form in forms:
            for m in re.finditer(rf"(?<!\w){re.escape(form)}(?!\w)", text):
                yield Entity(m.start(), m.end(), "name", name)


def _candidates(text: str) -> Iterator[Entity]:
    if "@" in text:
        for m in EMAIL.finditer(text):
            yield Entity(m.start(), m.end(), "email", m[0].lower())
    for m in CREDENTIAL.finditer(text) if "AKIA" in text or "=" in text or ":" in text else ():
        part = m.lastgroup
        yield Entity(m.start(part), m.end(part), "credential", m[part])
    if DIGITS.search(text):
        for m in NUMBERS.finditer(text):
            yield from _numbers(m)
        for m in IBAN.finditer(text):
            yield from _account(m)
    for m in IPV6.finditer(text) if ":" in text else ():
        try:
            address = IPv6Address(m[0])
        except AddressValueError:
            continue
        if int(address) > 1:
            yield Entity(m.start(), m.end(), "ipv6", str(address))
    for m in NAME_RUN.finditer(text):
        yield from _names(m)


def _numbers(m: re.Match) -> Iterator[Entity]:
    kind = next(k for k in ("card", "other_card", "ip", "ssn", "phone", "abroad", "national") if m[k])
    digits = m[0] if kind == "ip" else re.sub(r"\D", "", m[0])
    if kind == "other_card":
        if luhn_remainder(digits):
            return
        kind = "card"
    elif kind == "phone":
        digits = digits[-10:]
    elif kind == "abroad":
        digits = digits.removeprefix("00")
        kind, digits = "phone", digits[CALLING_CODE.match(digits).end():].removeprefix("0")
    elif kind == "national":
        if not 9 <= len(digits) <= 12:
            return
        kind, digits = "phone", digits.removeprefix("0")
    yield Entity(m.start(), m.end(), kind, digits)


def iban_remainder(account: str) -> int:
    """1 for an account number with right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _account(m: re.Match) -> Iterator[Entity]:
    """The account number, without capitalized words that follow it."""
    found = m[0]
    while len(account := found.replace(" ", "")) >= 15:
        if iban_remainder(account) == 1:
            yield Entity(m.start(), m.start() + len(found), "iban", account)
            return
        found = found.rpartition(" ")[0]


def _names(run: re.Match) -> Iterator[Entity]:
    """The name words of a run of capitalized words: those after a title, or from a known given name on."""
    words = list(re.finditer(r"[^\s.]+", run[0]))
    named = False
    for i, word in enumerate(words):
        lowered = word[0].lower()
        if lowered in TITLE_WORDS:
            named = True
        elif named or lowered in NAMES and i + 1 < len(words):
            named = True
            yield Entity(run.start() + word.start(), run.start() + word.end(), "name", lowered)


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of range(size): a Feistel network, walked until it lands inside the range."""
    if size < 2:
        return value
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in range(8):
            digest = blake2b(right.to_bytes(width, "big"), digest_size=min(64, width + 8), key=key,
                             salt=turn.to_bytes(2, "big")).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, alphabets: list[str]) -> str:
    """Exchange each character for one of its own alphabet, by one permutation of all texts of that shape.

    Characters of no alphabet stay, as does the letter case.
    """
    lowered = [c.lower() if len(c.lower()) == 1 else c for c in text]
    sets = [next((a for a in alphabets if c in a), c) for c in lowered]
    size, value = 1, 0
    for char, alphabet in zip(lowered, sets):
        size, value = size * len(alphabet), value * len(alphabet) + alphabet.index(char)
    shape = "|".join(alphabet[0] for alphabet in sets).encode()
    value = permute(value, size, blake2b(shape, key=key, digest_size=32).digest())
    out = []
    for char, alphabet in zip(reversed(text), reversed(sets)):
        value, index = divmod(value, len(alphabet))
        out.append(alphabet[index].upper() if char != char.lower() else alphabet[index])
    return "".join(reversed(out))


def luhn_remainder(digits: str) -> int:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10


def _card(digits: str, key: bytes) -> str:
    """Keeps the first digit (the card scheme) and whether the check digit is right."""
    body = digits[0] + permute_text(digits[1:-1], key, ["0123456789"])
    return body + str((luhn_remainder(digits) - luhn_remainder(body + "0")) % 10)


def _address(ip: str, key: bytes) -> str:
    """Keeps reserved first numbers (0, and 224 and above) apart from the others."""
    first, *rest = map(int, ip.split("."))
    low, span = (1, 223) if 1 <= first <= 223 else (224, 33)
    value = (first or 256) - low
    for part in rest:
        value = value << 8 | part
    value = permute(value, span << 24, key)
    return ".".join(str(n) for n in (((value >> 24) + low) % 256, value >> 16 & 255, value >> 8 & 255, value & 255))


def _ipv6(address: str, key: bytes) -> str:
    """Keeps the first 16 bits, which tell what kind of address it is."""
    value = int(IPv6Address(address))
    return str(IPv6Address(value >> 112 << 112 | permute(value & (1 << 112) - 1, 1 << 112, key)))


def _iban(account: str, key: bytes) -> str:
    """Keeps the country and has right check digits."""
    body = permute_text(account[4:], key, ["0123456789", "abcdefghijklmnopqrstuvwxyz"])
    return f"{account[:2]}{98 - iban_remainder(f'{account[:2]}00{body}'):02d}{body}"


def _name(name: str, key: bytes) -> str:
    if name in NAMES:
        group, index = NAMES[name]
        names = NAME_LISTS[group]
        return names[permute(index, len(names), key)]
    return permute_text(name[:-1], key, ALPHABETS) + name[-1]


def _number(text: str, key: bytes) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), key=key, digest_size=12).digest(), "big")


def _token(text: str, key: bytes) -> str:
    return f"{_number(text, key):024x}"


def _has_fixed_letters(text: str) -> bool:
    """Has the text letters or digits of no alphabet, which an exchange would leave readable?"""
    return any(c.isalnum() and c.lower() not in EXCHANGEABLE for c in text)


def _credential(value: str, key: bytes) -> str:
    if re.fullmatch("[0-9a-f]+", value):
        return permute_text(value, key, HEX)
    if _has_fixed_letters(value) or sum(map(str.isalnum, value)) < LEAST_EXCHANGED:
        return _token(value, key)
    return permute_text(value, key, ALPHABETS)


def _email(address: str, key: bytes) -> str:
    local, _, domain = address.rpartition("@")
    host, _, suffix = domain.rpartition(".")
    local, host = [_token(part, key) if _has_fixed_letters(part) else permute_text(part, key, ALPHABETS)
                   for part in (local, host)]
    return f"{local}@{host}.{suffix}"


def _long_name(name: str, key: bytes) -> str:
    """An invented name of ten letters in the name's script, with its last letter."""
    vowels, consonants = next(((v, c) for v, c in (("аеиоу", "бвгдзклмнпрст"), ("αεηιο", "βγδζκλμνπρστ"))
                               if any(char in v + c for char in name)), ("aeiou", "bdfgklmnprstv"))
    number, letters = _number(name, key), []
    for _ in range(4):
        number, consonant = divmod(number, len(consonants))
        number, vowel = divmod(number, len(vowels))
        letters += [consonants[consonant], vowels[vowel]]
    return "".join(letters) + consonants[number % len(consonants)] + name[-1]


REPLACEMENTS: dict[str, Callable[[str, bytes], str]] = {
    "card": _card, "ip": _address, "ipv6": _ipv6, "iban": _iban, "name": _name, "credential": _credential, "email": _email,
    "phone": lambda digits, key: permute_text(digits, key, ALPHABETS),
    "ssn": lambda digits, key: permute_text(digits, key, ALPHABETS),
}

# Replacements for crowded formats; kinds that are not here have formats large enough for any corpus.
LONGER: dict[str, Callable[[str, bytes], str]] = {
    "name": _long_name, "credential": _token,
    "email": lambda address, key: f"{_token(address, key)}@{_email(address, key).rpartition('@')[2]}",
    "phone": lambda digits, key: f"{_number(digits, key) % 10**15:015d}",
    "ssn": lambda digits, key: f"{_number(digits, key) % 10**15:015d}",
}


def surrogate(kind: str, canonical: str, secret: bytes, attempt: int = 0) -> str:
    """The canonical form of an entity's replacement; each attempt is another permutation, the late ones are longer."""
    replace = REPLACEMENTS[kind] if attempt < LOOK_ALIKES else LONGER.get(kind, REPLACEMENTS[kind])
    return replace(canonical, blake2b(f"{kind} {attempt}".encode(), key=secret, digest_size=32).digest())


def render(original: str, kind: str, replacement: str) -> str:
    """Write a replacement the way the original was written: letter case, separators, country code."""
    if kind in ("ssn", "phone") and len(replacement) > sum(map(str.isdigit, original)):
        return replacement
    if kind in ("card", "ssn", "phone"):
        digits = iter(reversed(replacement))
        return "".join(reversed([next(digits, c) if c.isdigit() else c for c in reversed(original)]))
    if kind == "name" and len(original) != len(replacement):
        return replacement.upper() if original.isupper() else replacement[:1].upper() + replacement[1:]
    if kind == "iban":
        chars = iter(replacement)
        return "".join(c if c == " " else next(chars) for c in original)
    if kind in ("name", "email") and len(original) == len(replacement):
        return "".join(n.upper() if o != o.lower() else n for o, n in zip(original, replacement))
    return replacement
