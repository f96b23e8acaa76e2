"""Replace personal data by keyed surrogates of the same type and format.

E-mail addresses, phone numbers, payment cards and IBANs (by their check digits), US social security
numbers, IP addresses and names are found in each text.  A name is known by its title or by a common
given name before it, and its later mentions are found too.  A surrogate is drawn from a secret key and the entity itself, so one
entity has one surrogate in the whole corpus, however it is written and wherever it occurs,
and nobody without the key can redraw it.  It keeps the layout, script, case, country code, card
type and, for names, the gender that the title shows.  A collision check over all entities makes
sure that two entities never share a surrogate and that none equals a real entity of the corpus.
That check works on keyed digests: no entity is written to disk in readable form.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from bisect import bisect_right
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.sizing import fits_broadcast, materialize

TITLES = {
    "m": ["Mr", "Mister", "Herr", "Señor", "Sr", "Monsieur", "господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "госпожа"],
    "n": ["Dr", "Doctor", "Prof", "Professor"],
}
# Common given names that are no ordinary words.
GIVEN_NAMES = {
    ("m", "latin"): ["Adam", "Alexander", "Andrew", "Anthony", "Benjamin", "Carlos", "Charles", "Daniel", "David", "Edward", "Felix", "Hans",
                     "Hugo", "James", "Jean", "John", "José", "Joseph", "Juan", "Kevin", "Leo", "Lucas", "Luis", "Martin", "Michael", "Oscar",
                     "Paul", "Peter", "Richard", "Robert", "Simon", "Stefan", "Steven", "Thomas", "William"],
    ("f", "latin"): ["Alice", "Ann", "Anna", "Barbara", "Carmen", "Clara", "Elizabeth", "Emily", "Emma", "Eva", "Hannah", "Helen", "Jane", "Jennifer",
                     "Jessica", "Julia", "Karen", "Laura", "Lea", "Linda", "Lisa", "Lucia", "Margaret", "Maria", "Marie", "Mary", "Monika",
                     "Nancy", "Nora", "Olivia", "Patricia", "Sara", "Sarah", "Sofia", "Susan", "Ursula"],
    ("m", "cyrillic"): ["Андрей", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
    ("f", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
}
ENDINGS = {("m", "latin"): "on", ("f", "latin"): "a", ("m", "cyrillic"): "ий", ("f", "cyrillic"): "а"}
SYLLABLES = {
    "latin": ["ba", "del", "fen", "gor", "ha", "kel", "lin", "mar", "nes", "pol", "ras", "sen", "tor", "ul", "van", "wes"],
    "cyrillic": ["ба", "вер", "гор", "да", "жен", "ков", "лин", "мар", "нов", "пет", "рас", "сер", "тор", "фед", "хар", "чер"],
}
ALPHABETS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω"}
LETTER_MARKS = {"latin": "?", "cyrillic": "!", "greek": "*"}
# What each mark in the outline of an entity may become.
MARKS = {"#": "0123456789", "~": "123456789abcdef"} | {LETTER_MARKS[script]: letters for script, letters in ALPHABETS.items()}

EMAIL = re.compile(r"[\w.+%-]+@[\w-]+(?:\.[\w-]+)+")
PART_OF_IP6 = re.compile(r":[0-9a-fA-F]{0,4}:")
IP6 = re.compile(r"(?<![\w:.])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}(?![\w:])")
IBAN = re.compile(r"[A-Z]{2}(?<!\w..)\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
SOCIAL_SECURITY = re.compile(r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])")
NUMBERS = re.compile(r"[+(]?\d[\d ().-]{5,}\d")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)")
# Cards as they are printed or typed: fours, Amex and Diners layouts, or no gaps at all.
CARD = re.compile(r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|62\d\d([ -])(?:\d{4}\2){3}\d{3}|3\d{3}([ -])\d{6}\3\d{4,5}|\d{13,19}")
ANY_CARD = re.compile(r"\d(?:[ -]?\d){12,18}")
PHONE = re.compile(r"(?<!\d)(?:\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
                   r"|0\d{2,4}[ -]\d{3,4}[ -]?\d{3,4}|0\d(?:[ .-]\d\d){4})(?!\d)")
TITLE = "|".join(t for ts in TITLES.values() for t in ts)
NAME_PART = rf"(?!(?:{TITLE})\b)([^\W\d_a-zа-я][^\W\d_]+(?:-[^\W\d_]+)*)"
NAME = re.compile(rf"\b({TITLE})\b\.? +{NAME_PART}(?: +{NAME_PART})?")
KNOWN_NAME = re.compile(rf"({'|'.join(n for names in GIVEN_NAMES.values() for n in names)})(?= +(?:[A-Z]\. +)?{NAME_PART})")
MOST_DIGITS = 23  # of a phone number as PHONE reads it
TITLE_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
NAME_GENDER = {name.lower(): gender for (gender, _), names in GIVEN_NAMES.items() for name in names}

Entity = tuple[str, str]


def passes_luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def numbers_in(text: str, start: int, end: int) -> list[tuple[int, int, Entity]]:
    """The IP addresses, cards, phone and social security numbers between ``start`` and ``end``, a run of digit groups.

    Neighbours may be written without a clear border, so every row of whole groups that reads as
    a number is considered, and the choice that explains most digits is taken.  Digits of a number in a
    usual layout and length count before those of an unusual one.
    """
    groups = [m.span() for m in DIGITS.finditer(text, start, end)]
    addresses = {m.span() for m in IP.finditer(text, start, end)}
    best: list[tuple] = [(0, 0, None)] * (len(groups) + 1)  # usual digits, unusual digits, (number, the next ones)
    for i in range(len(groups) - 1, -1, -1):
        first, size, best[i] = groups[i][0], 0, best[i + 1]
        for j in range(i, len(groups)):
            last = groups[j][1]
            size += last - groups[j][0]
            if size > MOST_DIGITS:
                break
            for at, kind, usual in readings(text, first, last, size, (first, last) in addresses):
                value = text[at:last] if kind == "ip" else digits_of(text[at:last])
                score = best[j + 1][0] + size * usual, best[j + 1][1] + size * (not usual)
                if score > best[i][:2]:
                    best[i] = (*score, ((at, last, (kind, value)), best[j + 1][2]))
    out, rest = [], best[0][2]
    while rest:
        number, rest = rest
        out.append(number)
    return out


def readings(text: str, first: int, last: int, size: int, address: bool) -> Iterator[tuple[int, str, bool]]:
    """Start, kind and whether the layout is usual, for each way to read these ``size`` digits as one number."""
    before = text[first - 1] if first else ""
    if address:
        yield first, "ip", True
    if before == "+" and PHONE.fullmatch(text, first - 1, last):
        yield first - 1, "phone", size <= (11 if text[first] == "1" else 15)  # the longest numbers in use
    elif size == 9 and SOCIAL_SECURITY.fullmatch(text, first, last):
        yield first, "social", True
    elif size == 10 or size == 11 and text[first] == "0":
        for at in (first - 1, first) if before == "(" else (first,):
            if PHONE.fullmatch(text, at, last):
                yield at, "phone", True
    if 13 <= size <= 19 and before != "+" and ANY_CARD.fullmatch(text, first, last) and passes_luhn(digits_of(text[first:last])):
        yield first, "card", CARD.fullmatch(text, first, last) is not None


def marked_in(text: str) -> Iterator[tuple[int, int, Entity]]:
    """Entities whose form or check digits leave no doubt: nothing else reaches into them."""
    if "@" in text:
        for m in EMAIL.finditer(text):
            yield *m.span(), ("email", m[0].lower())
    if PART_OF_IP6.search(text):
        for m in IP6.finditer(text):
            if re.search(r"\d", m[0]) and re.search(r"[^:]{3}", m[0]):  # not a time of day or a slice such as 1::2
                try:
                    yield *m.span(), ("ip6", str(ipaddress.IPv6Address(m[0])))
                except ValueError:
                    continue
    for m in IBAN.finditer(text):
        account = m[0]
        while " " in account and not passes_iban(account):  # a word in capitals may follow
            account = account.rpartition(" ")[0]
        if passes_iban(account):
            yield m.start(), m.start() + len(account), ("iban", account.replace(" ", ""))


def passes_iban(account: str) -> bool:
    account = account.replace(" ", "")
    return len(account) >= 15 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def names_in(text: str) -> list[tuple[int, int, Entity]]:
    """The parts of names that follow a title or start with a common given name."""
    found: dict[int, tuple[int, Entity]] = {}
    for m in KNOWN_NAME.finditer(text):
        if m.start() and text[m.start() - 1].isalnum():  # tested here, since a pattern that starts with a letter is found faster
            continue
        found[m.start(1)] = m.end(1), (f"given {NAME_GENDER[m[1].lower()]}", m[1].lower())
        found[m.start(2)] = m.end(2), ("family", m[2].lower())
    for m in NAME.finditer(text):  # a title says more than the name
        gender = TITLE_GENDER[m[1]]
        if gender == "n":
            gender = NAME_GENDER.get(m[2].lower(), "n")
        next_person = m.start(3) in found and found[m.start(3)][1][0] != "family"
        for part, kind in ((2, f"given {gender}"), (3, "family")) if m[3] and not next_person else ((2, "family"),):
            found[m.start(part)] = m.end(part), (kind, m[part].lower())
    return [(start, *rest) for start, rest in sorted(found.items())]


def find_entities(text: str) -> list[tuple[int, int, Entity]]:
    """Start, end and (kind, value) of each entity, in order and without overlaps.  The value is the
    same for all ways of writing an entity."""
    found, parts, last = sorted(marked_in(text)), [], 0
    for start, end, _ in found:
        parts += [text[last:start], "@" * (end - max(start, last))]
        last = max(last, end)
    text = "".join(parts) + text[last:]
    for region in NUMBERS.finditer(text):
        found += numbers_in(text, *region.span())
    known_at: dict[str, list[tuple[int, str]]] = {}  # where each name stands in full, and what it is there
    for start, end, (kind, name) in names_in(text):
        known_at.setdefault(name, []).append((start, kind))
        found.append((start, end, (kind, name)))
    if known_at:  # other mentions mean the person named last, or else the first one to come
        again = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(known_at, key=len, reverse=True))) + r")\b", re.IGNORECASE)
        for m in again.finditer(text):
            if m[0][0].isupper() and (known := known_at.get(m[0].lower())):
                found.append((*m.span(), (known[max(0, bisect_right(known, m.start(), key=itemgetter(0)) - 1)][1], m[0].lower())))
    out: list[tuple[int, int, Entity]] = []
    for start, end, entity in sorted(found, key=lambda f: (f[0], -f[1])):
        if not out or start >= out[-1][1]:
            out.append((start, end, entity))
    return out


def script_of(text: str) -> str:
    letter = next((c for c in text if c.isalpha()), "a")
    return "cyrillic" if "Ѐ" <= letter <= "ӿ" else "greek" if "Ͱ" <= letter <= "Ͽ" else "latin"


def outline(entity: Entity) -> str:
    """What a surrogate keeps of an entity, with marks in place of the letters and digits to be drawn."""
    kind, value = entity

    def masked(text: str) -> str:
        return "".join("#" if c.isdigit() else LETTER_MARKS[script_of(c)] if c.isalpha() else c for c in text)

    if kind == "email":
        name, _, host = value.partition("@")
        name = masked(name)
        return f"{name}{'##' * (name.count('#') < 2)}@{masked(host.split('.')[0])}"
    if kind == "ip6":
        return "2001:db8" + ":~~~~" * 6  # the range set apart for examples
    if kind == "phone":
        kept = 1 if value[0] == "0" else min(max(0, len(value) - 10), 1 if value[0] in "17" else 3)  # no more than the country code
        return value[:kept] + masked(value[kept:])
    if kind == "card":
        return value[0] + masked(value[1:-1])
    if kind == "iban":
        return value[:2] + masked(value[4:])
    if kind == "social":
        return masked(value)
    return "" if kind == "ip" else script_of(value) if script_of(value) in SYLLABLES else "latin"


def digest(entity: Entity, key: bytes) -> str:
    """Stands for an entity wherever it is stored; nobody without the key can test a guess against it."""
    return hashlib.blake2b("|".join(entity).encode(), key=key, digest_size=16).hexdigest()


def surrogate(kind: str, form: str, token: str, attempt: int, key: bytes) -> str:
    """The value that stands for the entity with this outline and digest; other attempts give other values."""
    left = int.from_bytes(b"".join(hashlib.blake2b(f"{part}|{attempt}|{token}".encode(), key=key).digest()
                                   for part in range(1 + len(form) // 64)), "big")

    def draw(choices: str | list[str]) -> str:
        nonlocal left
        left, drawn = divmod(left, len(choices))
        return choices[drawn]

    if kind == "ip":
        return ".".join(draw([str(n) for n in range(1, 255)]) for _ in range(4))
    if kind == "family":
        return "".join(draw(SYLLABLES[form]) for _ in range(3 + attempt // 2))
    if kind.startswith("given"):
        gender = draw("mf") if kind[-1] == "n" else kind[-1]
        if attempt < 2:
            return draw(GIVEN_NAMES[gender, form]).lower()
        return "".join(draw(SYLLABLES[form]) for _ in range(1 + attempt // 2)) + ENDINGS[gender, form]
    drawn = "".join(draw(MARKS[c]) if c in MARKS else c for c in form)
    if kind == "email":
        return f"{drawn}.example.com"
    if kind == "card":
        return next(drawn + c for c in "0123456789" if passes_luhn(drawn + c))
    if kind == "iban":
        drawn = drawn[:2] + drawn[2:].upper()
        return next(whole for n in range(2, 99) if passes_iban(whole := f"{drawn[:2]}{n:02}{drawn[2:]}"))
    return drawn


def dressed(value: str, entity: Entity, original: str) -> str:
    """A surrogate written the way the original is: digits in its layout, names in its case."""
    if entity[0] in ("phone", "card", "iban", "social"):
        signs = iter(value)
        return "".join(next(signs) if c.isascii() and c.isalnum() else c for c in original)
    if entity[0].startswith(("family", "given")):
        return value.upper() if original.isupper() else value.title()
    return value


def settle(entities: DataFrame, key: bytes) -> DataFrame:
    """``token`` and ``attempt`` for all entities (``kind``, ``form``, ``token``), such that no two share a
    surrogate and no surrogate is an entity.

    All entities draw at once; of those that draw the same one keeps it, and the others draw again
    until none is left.  Each round is a join on the surrogates' digests and is written to the shared folder.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [digest((r["kind"], surrogate(**r, key=key)), key) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(drawn, pa.string())], [*batch.schema.names, "drawn"])

    entities = materialize(entities.select("kind", "form", "token").distinct())
    real = entities.select(F.col("token").alias("drawn"), F.lit(True).alias("taken"))
    pending, settled = entities.withColumn("attempt", F.lit(0)), None
    while True:
        drawn = pending.mapInArrow(draw, "kind string, form string, token string, attempt int, drawn string")
        first = drawn.groupBy("drawn").agg(F.min("token").alias("first"))
        drawn = materialize(drawn.join(first, "drawn").join(real, "drawn", "left")
                            .withColumn("free", F.col("taken").isNull() & (F.col("token") == F.col("first"))).drop("taken", "first"))
        done = drawn.filter("free").select("token", "attempt")
        settled = done if settled is None else settled.unionByName(done)
        pending = drawn.filter("not free").select("kind", "form", "token", (F.col("attempt") + 1).alias("attempt"))
        if pending.isEmpty():
            return settled
        real = materialize(real.unionByName(drawn.filter("free").select("drawn", F.lit(True).alias("taken"))))


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and the number of replacements in ``count_col``.

    Texts without entities stay exactly as they are; null stays null with a count of 0.  Ids are not
    used, so repeated rows and null ids do no harm.  An empty table gives an empty result.
    """
    if not key:
        raise ValueError("the key must not be empty")
    if {count_col, "_text_key", "_moved"} & set(docs.columns):
        raise ValueError(f"docs already has a column {count_col}, _text_key or _moved")

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, e[0], outline(e), digest(e, key)) for k, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for e in {e for _, _, e in find_entities(t.as_py())}]
            keys, *entities = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *(pa.array(c, pa.string()) for c in entities)],
                                             ["_text_key", "kind", "form", "token"])

    names = docs.columns
    keyed = docs.withColumn("_text_key", F.xxhash64(text_col))
    found = materialize(keyed.select("_text_key", text_col).filter(F.col(text_col).isNotNull())
                        .mapInArrow(mentions, "_text_key long, kind string, form string, token string"))
    again = materialize(found.select("_text_key", "token").distinct().join(settle(found, key).filter("attempt > 0"), "token"))
    moved = again.groupBy("_text_key").agg(F.collect_list(F.struct("token", "attempt")).alias("_moved"))
    if fits_broadcast(again):  # counted before grouping, so long lists count in full
        moved = F.broadcast(moved)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, moves in zip(batch.column(text_col), batch.column("_moved").to_pylist(), strict=True):
                text, attempts = text.as_py(), {m["token"]: m["attempt"] for m in moves or []}
                parts, last, entities = [], 0, find_entities(text or "")
                for start, end, entity in entities:
                    token = digest(entity, key)
                    drawn = surrogate(entity[0], outline(entity), token, attempts.get(token, 0), key)
                    parts += [text[last:start], dressed(drawn, entity, text[start:end])]
                    last = end
                texts.append(text if text is None else "".join(parts) + text[last:])
                counts.append(len(entities))
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n in names}
            columns |= {text_col: pa.array(texts, pa.string()), count_col: pa.array(counts, pa.int32())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return (keyed.join(moved, "_text_key", "left").select(*docs.columns, "_moved")
            .mapInArrow(replace, docs.withColumn(count_col, F.lit(None).cast("int")).schema))
