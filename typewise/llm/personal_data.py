"""Replace personal data in texts by keyed surrogates of the same type and format.

A surrogate is the successor of the original value on one keyed cycle through
all values of its format: equal values get equal surrogates in every document,
different values get different ones, and none stays as it is.  A candidate
that the type rules out (a failed check digit, a listed name for an unlisted
one) is passed over on the same cycle, which keeps all of this true.  No table
of replacements is needed, so documents can be rewritten independently.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from typewise.llm.text_columns import with_text_columns

#: Given names by script and gender; a surrogate comes from the same list.
GIVEN_NAMES = {
    ("latin", "f"): ("Alice", "Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Lucia", "Maria", "Sophie"),
    ("latin", "m"): ("Adam", "Carlos", "Daniel", "David", "Hugo", "Jonas", "Lucas", "Martin", "Paul", "Thomas"),
    ("cyrillic", "f"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"),
    ("cyrillic", "m"): ("Антон", "Борис", "Иван", "Максим", "Олег", "Павел", "Пётр", "Сергей"),
}
_POOL = {name: names for names in GIVEN_NAMES.values() for name in names}

#: Letters that replace each other: vowels and consonants of a script apart, so that names stay readable.
_ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
              "äöü", "ÄÖÜ", "áéíóúàèìòùâêîôû", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛ",
              "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
              "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")
_PLACE = {c: (alphabet, i) for alphabet in _ALPHABETS for i, c in enumerate(alphabet)}
_HEX = "0123456789abcdef"

_FREE = r"(?:^|\W)$"
_CAPITAL = "[" + "".join(c for c in map(chr, range(0x530)) if c.isupper()) + "]"
#: Titles that may end in a dot, and titles that are whole words: a dot after those ends the sentence.
_TITLES = [rf"{t}\.?" for t in ("Mrs", "Mr", "Ms", "Mx", "Dr", "Prof", "Rev", "Hr", "Mme", "Mlle", "Srta", "Sra", "Sr", "Dra")] + [
    r"M\.", r"Capt\.", r"Sgt\.", r"Lt\.", r"Col\.", "Miss", "Madam", "Sir", "Lady", "Lord", "Doctor", "Professor", "Herrn", "Herr", "Frau", "Fräulein",
    "Doktor", "Professorin", "Monsieur", "Madame", "Mademoiselle", "Docteur", "Professeur", "Señorita", "Señora", "Señor", "Doña", "Don",
    "Doctora", "Profesora", "Profesor", "Господин", "Госпожа", "Доктор", "Профессор", "г-н", "г-жа"]
_TITLE = "(?:" + "|".join(_TITLES) + ")"
#: With these words people give their own name; the first letter is left out, as it may start a sentence.
_INTRODUCTIONS = ("y name is", "y name's", "y name’s", "ein Name ist", "ch heiße", "e llamo", "i nombre es", "e m'appelle", "e m’appelle",
                  "on nom est", "еня зовут")
#: Words that start a sentence after an initial ("Mr K. The ...") and are no names; the pronouns are surnames right after a title.
_OPENERS = ("The This That These Those They We It His Her Their But And When Then There If Der Die Das Ein Eine Er Sie Es Wir Und Aber Dann "
            "El Los Las Una Ella Pero Il Elle Les Mais Он Она Они Это Но").split()
_PRONOUNS = ["He", "She", "You"]
_PARTICLES = r"(?:(?:van|von|vom|zu|zur|de|del|della|der|den|di|da|dos|du|la|le|ten|ter|bin|ibn|al|el|y)[ \xa0]){0,3}"
_NAME = (rf"(?:{_CAPITAL}\.|{_CAPITAL}(?=[ \xa0]{_CAPITAL})"
         rf"|(?:{_CAPITAL}['’])?{_CAPITAL}[^\W\d_]+(?:['’-]{_CAPITAL}[^\W\d_]+)*)")
_PERSON = (rf"{_PARTICLES}(?!(?:{'|'.join(_OPENERS)})\b){_NAME}"
           rf"(?:(?:[ \xa0]|(?<=\.)-?){_PARTICLES}(?!(?:{'|'.join(_OPENERS + _PRONOUNS)})\b){_NAME})*")
_LETTERS = re.compile(r"[^\W\d_]+")
_WORD = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")
#: Per type, what stands before a value, and the value (or its group).  Each value starts with one of a
#: few characters, which lets the search skip ordinary prose quickly.
DETECTORS = {
    "email": (r"(?:^|[^\w.%+-])$", r"[\w%+-](?<![\w.%+-].)[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}(?!\w)"),
    "secret": (r"(?i:(?:^|[^a-z])(?:api[_-]?key|secret|token|password|passwd)[\"']?\s{0,3})$",
               r"[:=]\s{0,3}[\"']?(?P<value>[\w+/=-]{12,})"),
    "ip": (r"(?:^|[^\w.])$", r"\d(?<!\d.)\d{0,2}(?:\.\d{1,3}){3}(?!\w|\.\d)"),
    # Not every number in an address-like form is one: a full address has eight groups, a shortened one starts in an assigned range.
    "ipv6": (r"(?:^|[^\w:.])$", r"[\da-fA-F](?<![\w:.].)(?:[\da-fA-F]{0,3}(?::[\da-fA-F]{1,4}){7}"
             r"|(?:(?<=[23])[\da-fA-F]{3}|(?<=[fF])[c-fC-F][\da-fA-F]{2})(?::[\da-fA-F]{1,4}){0,6}::(?:[\da-fA-F]{1,4}(?::[\da-fA-F]{1,4}){0,5})?)(?![\w:]|\.\d)"),
    # With a country code; with an area code in brackets; ten digits as 3-3-4; after a trunk 0, 00 or 8; nine digits as 3-2-2-2.
    "phone": (r"(?:^|[^\w+])$", r"[+(\d](?:(?<=\+)\d{1,3}(?:[ .-]?\(?\d{2,5}\)?){2,5}|(?<=\()\d{3}\) ?\d{3}[ .-]\d{4}"
              r"|(?<=\()0\d{1,4}\)(?=(?:[ /-]?\d){5,9}(?!\d))(?:[ /-]?\d{2,8}){1,4}"
              r"|(?<=\d)\d{2}[.-]\d{3}[.-]\d{4}|(?<=[2-9])\d\d [2-9]\d\d[ -]\d{4}|(?<=1)[ -][2-9]\d\d[ -][2-9]\d\d[ -]\d{4}"
              r"|(?<=0)(?!\d[ /-]\d\d?[ /-](?:19|20)\d\d(?!\d))(?=(?:[ /-]?\d){8,13}(?![ /-]?\d))\d{1,4}(?:[ /-]\d{2,8}){1,5}|(?<=0)\d(?:\.\d\d){4}"
              r"|(?<=8)[ -]?\(?\d{3}\)?[ -]\d{3}[ -]\d\d[ -]?\d\d|(?<=[6-9])\d\d(?: \d\d){3})(?!\w)"),
    "iban": (_FREE, r"[A-Z][A-Z]\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,4})?(?!\w)"),
    "national_id": (r"(?:^|[^\w-])$", r"\d\d{2}-\d{2}-\d{4}(?![\w-])"),
    "number": (r"(?:^|[^\w.])$", r"\d(?<!\d.)(?:\d{9,18}|\d{3}(?:[ -]\d{4}){2,3}(?:[ -]\d{1,3})?|\d{3}[ -]\d{6}[ -]\d{4,5})(?!\w)"),
    # "eine Frau" is a woman, not a title
    "name": (r"(?:^|\W)(?<!\beine )(?<!\bkeine )(?<!\bjede )$", rf"{_TITLE}(?:[ \xa0]{_TITLE})*[ \xa0](?P<value>{_PERSON})"),
}
_INTRODUCED = re.compile(rf"(?<=[MmIiJjМм])(?:{'|'.join(_INTRODUCTIONS)})[ \xa0](?:{_TITLE}[ \xa0])*(?P<value>{_PERSON})")
_VALUES = {kind: re.compile(value) for kind, (_, value) in DETECTORS.items()}
_MAYBE_IPV6 = re.compile(r":(?:[\da-fA-F]{0,4}:)")
_SEARCHES = [(kind, re.compile(before), re.compile(value)) for kind, (before, value) in DETECTORS.items()]


class KeyedCycle:
    """One cycle through all values of a format, in an order that only the key tells.

    A value is a list of (digit, base).  Its two halves are shifted by keyed
    functions of each other, which can be undone; going back, adding one and
    going forth again is then a single cycle.
    """

    ROUNDS = 6

    def __init__(self, key: bytes, purpose: str, bases: tuple[int, ...]):
        self.half = (bases[::2], bases[1::2])
        self.sizes = [1, 1]
        for side, half in enumerate(self.half):
            for base in half:
                self.sizes[side] *= base
        self.width = max(s.bit_length() for s in self.sizes) // 8 + 9
        self.seed = hashlib.blake2b(f"{purpose}|{bases}".encode(), key=hashlib.sha256(key).digest())

    def _shift(self, turn: int, other: int, size: int) -> int:
        drawn, block = b"", 0
        while len(drawn) < self.width:
            h = self.seed.copy()
            h.update(b"%d|%d|%d" % (turn, block, other))
            drawn, block = drawn + h.digest(), block + 1
        return int.from_bytes(drawn[:self.width], "big") % size

    def _walk(self, value: list[int], turns: range, sign: int) -> list[int]:
        for turn in turns:
            side = turn % 2
            value[side] = (value[side] + sign * self._shift(turn, value[1 - side], self.sizes[side])) % self.sizes[side]
        return value

    def next(self, digits: list[int]) -> list[int]:
        value = []
        for half, own in zip(self.half, (digits[::2], digits[1::2])):
            number = 0
            for digit, base in zip(own, half):
                number = number * base + digit
            value.append(number)
        value = self._walk(value, range(self.ROUNDS)[::-1], -1)
        value[0] += 1
        if value[0] == self.sizes[0]:
            value = [0, (value[1] + 1) % self.sizes[1]]
        value = self._walk(value, range(self.ROUNDS), 1)
        out = [0] * len(digits)
        for side, half in enumerate(self.half):
            number = value[side]
            for i in range(len(half) - 1, -1, -1):
                number, out[2 * i + side] = divmod(number, half[i])
        return out


def _check_digit_holds(text: str) -> bool:
    digits = [int(c) for c in text if c in _HEX[:10]][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


class Surrogates:
    """Surrogate of each detected value under one key."""

    def __init__(self, key: str):
        self.key = key.encode()
        self.cycles: dict[tuple, KeyedCycle] = {}

    def _cycle(self, purpose: str, bases: tuple[int, ...]) -> KeyedCycle:
        if len(self.cycles) > 10_000:
            self.cycles.clear()
        return self.cycles.setdefault((purpose, bases), KeyedCycle(self.key, purpose, bases))

    def _characters(self, kind: str, text: str, fits: Callable[[str], bool] = lambda _: True, fixed: int = 0,
                    alphabet: str | None = None) -> str:
        """``text`` with letters and digits replaced by others of their class from position ``fixed`` on."""
        place = {c: (alphabet, i) for i, c in enumerate(alphabet)} if alphabet else _PLACE
        at = [i for i, c in enumerate(text) if i >= fixed and c in place]
        if not at:
            return text
        digits = [place[text[i]][1] for i in at]
        shape = "".join("x" if i in set(at) else c for i, c in enumerate(text)) if kind == "name" else kind
        cycle = self._cycle(shape, tuple(len(place[text[i]][0]) for i in at))
        while True:
            digits = cycle.next(digits)
            made = list(text)
            for i, digit in zip(at, digits):
                made[i] = place[text[i]][0][digit]
            if fits("".join(made)):
                return "".join(made)

    def _name(self, text: str) -> str:
        if text[0].islower():  # "van", "de"
            return text
        if len(text) == 1:
            return self._characters("initial", text)
        if text.isupper():
            return self._name(text.capitalize()).upper()
        names = _POOL.get(text)
        if names:
            return names[self._cycle("given name", (len(names),)).next([names.index(text)])[0]]
        ending = text[-1]  # often tells the gender, so it stays
        return self._characters("name", text[:-1], lambda made: made + ending not in _POOL) + ending

    def __call__(self, kind: str, text: str) -> str:
        if kind == "name":
            return _LETTERS.sub(lambda m: self._name(m[0]), text)
        if kind == "ip":
            # A number of one, two or three digits stays one: 0-9, 10-99 or 100-255.
            parts = [int(p) for p in text.split(".")]
            least = [(0, 10, 100)[len(str(p)) - 1] for p in parts]
            bases = tuple({0: 10, 10: 90, 100: 156}[low] for low in least)
            return ".".join(str(low + d) for low, d in zip(least, self._cycle(kind, bases).next([p - low for p, low in zip(parts, least)])))
        if kind == "email":
            local, domain = text.rsplit("@", 1)
            owner, _, top = domain.rpartition(".")
            kept = re.search(r"(?:^|\.)example$", owner)  # reserved for examples: nobody's domain
            owner, top = (owner[:kept.start()], f"{owner[kept.start():]}.{top}") if kept else (owner, f".{top}")
            return self._characters(kind, f"{local}@{owner}") + top
        if kind == "secret" and set(text) <= set(_HEX):
            return self._characters("hex", text, alphabet=_HEX)
        if kind == "ipv6":
            made = self._characters(kind, text.lower(), _VALUES[kind].fullmatch, alphabet=_HEX)
            return made if text == text.lower() else made.upper()
        if kind == "phone":
            return self._characters(kind, text, _VALUES[kind].fullmatch, fixed=re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|", text).end())
        if kind == "iban":
            return self._characters(kind, text, fixed=2)
        if kind == "number" and _check_digit_holds(text):
            return self._characters("checked number", text, _check_digit_holds)
        if kind == "number":
            return self._characters(kind, text, lambda made: not _check_digit_holds(made))
        return self._characters(kind, text)


def find_personal_data(text: str) -> list[tuple[int, int, str]]:
    """(start, end, type) of every detected value, in order; of values that overlap, the first is taken.

    A person named after a title or introduced by name is also found wherever a word of the name stands alone.
    """
    found = []
    for order, (kind, before, value) in enumerate(_SEARCHES):
        if kind == "email" and "@" not in text or kind == "ipv6" and not _MAYBE_IPV6.search(text):
            continue
        for m in value.finditer(text):
            if before.search(text[max(0, m.start() - 24):m.start()]) and _is_valid(kind, m[0]):
                found.append((*m.span("value" if m.re.groups else 0), order, kind))
    for words in _INTRODUCTIONS:  # plain searches, since few texts hold any of them
        at = text.find(words)
        while at >= 0:
            m = _INTRODUCED.match(text, at)
            if m:
                found.append((*m.span("value"), len(_SEARCHES), "name"))
            at = text.find(words, at + 1)
    chosen = _first_of_overlapping(found)
    names = _name_words(text[start:end] for start, end, kind in chosen if kind == "name")
    if names:
        mentions = [(*m.span(), len(_SEARCHES), "name") for m in _WORD.finditer(text) if m[0] in names]
        chosen = _first_of_overlapping(found + mentions)
    return chosen


def _first_of_overlapping(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    chosen: list[tuple[int, int, str]] = []
    for start, end, _, kind in sorted(found, key=lambda f: (f[0], f[2])):
        if not chosen or start >= chosen[-1][1]:
            chosen.append((start, end, kind))
    return chosen


def _name_words(persons: Iterable[str]) -> set[str]:
    """The words that tell of these persons, also in capitals: no initials, no particles."""
    words = {w for person in persons for w in _LETTERS.findall(person) if len(w) > 1 and not w[0].islower()}
    words -= {*_OPENERS, *_PRONOUNS}
    return words | {w.upper() for w in words} | {w.capitalize() for w in words if w.isupper()}


def _is_valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(int(part) < 256 and str(int(part)) == part for part in text.split("."))
    return kind != "ipv6" or text.count(":") <= 7


def surrogate_key(spark: SparkSession) -> str:
    """The secret key in the session's setting ``spark.typewise.surrogateKey``.

    Without one, a new random key that nobody learns: surrogates then agree within
    one result, but not between results.
    """
    return spark.conf.get("spark.typewise.surrogateKey", None) or secrets.token_hex(32)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in its texts replaced, and entities: what was replaced where.

    Found are e-mail and IP addresses, phone, card, account and identity numbers,
    bank accounts, secrets assigned to a name, and persons named after a title or by
    themselves ("my name is"), with every other mention of a word of their name in
    the same text.
    ``entities`` holds (start, end, type) in characters of the new text.  Texts
    without personal data, empty and null ones come back unchanged, with no
    entities.  Who knows ``key`` can undo the replacement, so keep it secret; the
    same key gives the same surrogates in every run.
    """
    def start():
        surrogate = Surrogates(key)

        def compute(texts: pa.Array):
            rewritten, entities = [], []
            for text in texts.to_pylist():
                parts, found, at, length = [], [], 0, 0
                for begin, end, kind in find_personal_data(text or ""):
                    made = surrogate(kind, text[begin:end])
                    length += begin - at
                    found.append({"start": length, "end": length + len(made), "type": kind})
                    parts += [text[at:begin], made]
                    at, length = end, length + len(made)
                rewritten.append("".join([*parts, text[at:]]) if found else text)
                entities.append(found)
            return rewritten, entities
        return compute

    made = with_text_columns(docs, text_col, f"`{text_col}` string, entities array<struct<start:int,end:int,type:string>>", start)
    return made.select(*(c for c in docs.columns if c != "entities"), "entities")
