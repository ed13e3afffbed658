"""Personal data replaced by keyed surrogates of the same type and form.

E-mail and IPv4 addresses, phone, card and social security numbers, and names
behind a title, a greeting, a closing, an introduction or a name field are found
in every text.  Numbers and the words of names go through keyed permutations:
the same entity gets the same surrogate in every document and different entities
get different ones, however large the corpus, without any shared table.  E-mail
addresses carry a digest long enough for that.  Digits stay digits and separators
stay where they are; card numbers keep a valid check digit; names keep script and
the gender that a title tells.

Null texts stay null; texts without entities stay as they are.  Repeated rows
get the same surrogates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from math import isqrt
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import schema_with, text_slices
from tessera.sources.tables import read_table

EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]{1,64}@(?:[\w-]{1,63}\.)+[^\W\d_]{2,24}(?!\w)")
NUMBERS = re.compile(
    r"(?<![\w.+-])(?:(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<card>\d{4}(?P<sep>[ -]?)\d{4}(?P=sep)\d{4}(?P=sep)\d{1,7}(?!\w))"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{4}(?!\w)))")

#: Titles that announce a name, with the gender they tell (f, m, or n for none).
TITLES = {"Mr": "m", "Mister": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Mx": "n", "Sir": "m", "Lady": "f", "Dr": "n", "Doctor": "n",
          "Prof": "n", "Professor": "n", "Rev": "n", "Reverend": "n", "Judge": "n", "Captain": "n", "Herr": "m", "Herrn": "m",
          "Frau": "f", "Doktor": "n", "Monsieur": "m", "Madame": "f", "Mme": "f", "Mlle": "f", "Docteur": "n", "Professeur": "n",
          "Señor": "m", "Señora": "f", "Señorita": "f", "Doctora": "f", "Profesor": "m", "Profesora": "f",
          "Господин": "m", "Госпожа": "f", "Доктор": "n", "Профессор": "n"}

#: Words with a capital that follow a cue or a name without being one.
NO_NAMES = ("All And At But Colleague Colleagues Customer Das Der Die Editor El Er Et Everyone Friend Friends He However Il In Is It La Le "
            "Les Los Madam On Reader Readers She Sie Team The There They Und Was We World You").split()
PARTICLES = "van von der den de del la le du da dos di zu zur bin al".split()

UPPER = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
TITLE = "|".join(TITLES)
WORD = rf"(?!(?:{TITLE}|{'|'.join(NO_NAMES)})\b)[{UPPER}](?:\w|-(?=\w)|['’](?=\w)(?!s\b))+"
BETWEEN = rf"(?:[{UPPER}]\. ?|(?:{'|'.join(PARTICLES)}) )*"
NAME = rf"{BETWEEN}{WORD}(?: {BETWEEN}{WORD}){{0,2}}"
TITLED = re.compile(rf"\b((?:(?:{TITLE})(?:\.?\s[^\S\n]*|\.))+)(?:(?:med|phil|jur|rer|nat|habil)\. ?)*({NAME})")

#: Greetings, closings, introductions and name fields; "file name:" and the like are none.
CUES = re.compile(
    r"\b(?:(?:Dear|Hello|Hi|Hey|Hallo|Lieber?|Chère?|Cher|Bonjour|Hola|Querid[oa]|Estimad[oa]|Уважаем(?:ый|ая)|Дорог(?:ой|ая)) "
    rf"({NAME})(?=\s*(?:[,!:\n]|$))"
    r"|(?:[Rr]egards|[Ss]incerely(?: yours)?|Cheers|[Ww]ishes|Grüßen?|Cordialement|Saludos|Atentamente|уважением)[,.!]?\s{1,4}"
    rf"({NAME})(?=[^\S\n]*(?:[\n,.]|$))"
    r"|(?:[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут) "
    rf"({NAME})"
    r"|(?<![^\W_] )(?:(?:[Ff]ull|[Ff]irst|[Ll]ast|[Ff]amily|[Gg]iven|[Pp]atient|[Cc]ustomer|[Cc]ontact)[ _-]?)?"
    r"(?:[Nn]ame|NAME|[Ss]urname|Vorname|Nachname|Nom|Prénom|Nombre|Apellidos?|Имя|Фамилия)[\"']?\s?[:=]\s?[\"']?"
    rf"({NAME}))")

#: Letters that a word may be spelt with, the narrowest set first; the last resort is any character.
ALPHABETS = [ascii_lowercase, "абвгдежзийклмнопрстуфхцчшщъыьэюяё",
             *("0123456789_" + "".join(c for c in map(chr, range(a, b)) if c.islower()) for a, b in ((0x61, 0x250), (0x400, 0x530)))]
PLACES = [{c: k for k, c in enumerate(letters, 1)} for letters in ALPHABETS]

#: A hundred syllables of each script, and the ends of names: one for each width of alphabet, so that no two words meet.
SYLLABLES = {"latin": [a + b for a in "bcdfghjklmnprstvwxyz" for b in "aeiou"], "cyrillic": [a + b for a in "бвгджзйклмнпрстфхцчш" for b in "аеиоу"]}
ENDS = {("latin", "f"): ("na", "ra", "la"), ("latin", "m"): ("n", "r", "l"), ("latin", "n"): ("s", "t", "m"), ("latin", "last"): ("ck", "rd", "lt"),
        ("cyrillic", "f"): ("на", "ра", "ла"), ("cyrillic", "m"): ("н", "р", "л"), ("cyrillic", "n"): ("с", "т", "м"),
        ("cyrillic", "last"): ("нов", "рев", "лин")}


def permuted(key: bytes, kind: str, number: int, size: int) -> int:
    """Where a keyed permutation of range(size) takes ``number``: a Feistel network over a square, walked until inside."""
    side = isqrt(size - 1) + 1
    while True:
        left, right = divmod(number, side)
        for turn in range(8):
            mixed = blake2b(f"{kind}\0{size}\0{turn}\0{right}".encode(), key=key).digest()
            left, right = right, (left + int.from_bytes(mixed)) % side
        number = left * side + right
        if number < size:
            return number


def renumbered(key: bytes, kind: str, digits: str) -> str:
    return str(permuted(key, kind, int(digits), 10 ** len(digits))).zfill(len(digits)) if digits else ""


def with_digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    stream = iter(digits)
    return re.sub(r"\d", lambda _: next(stream), text)


def luhn(digits: str) -> int:
    """0 for card numbers with a valid check digit."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10


def name_word(key: bytes, role: str, word: str) -> str:
    """The surrogate of a word in a name; ``role`` is last, or the gender of a given name."""
    low = word.lower()
    script = "cyrillic" if re.search(r"[\u0400-\u052f]", low) else "latin"
    if len(low) == 1:
        letters = ALPHABETS[script == "cyrillic"]
        return letters[(letters.find(low) + 1 + permuted(key, "initial", 0, len(letters) - 1)) % len(letters)].upper()
    if len(low) > 40:
        low = blake2b(low.encode(), digest_size=16).hexdigest()
    width = next((k for k, places in enumerate(PLACES) if all(c in places for c in low)), 4)
    number = 0
    for c in low:
        number = number * (len(PLACES[width]) if width < 4 else 0x110000) + (PLACES[width][c] if width < 4 else ord(c) + 1)
    count = 1
    while number >= 100 ** count:
        number -= 100 ** count
        count += 1
    number = permuted(key, f"name{width}", number, 100 ** count)
    new = "".join(SYLLABLES[script][number // 100 ** k % 100] for k in range(count)) + ENDS[script, role][width // 2]
    if script == "cyrillic" and role == "last" and low[-1] in "ая":
        new += "а"
    return new.upper() if word.isupper() else new.capitalize()


def surrogate(key: bytes, kind: str, found: str, given: set[str] = frozenset()) -> str:
    """The replacement of one entity; ``given`` holds words known as given names."""
    if kind.startswith("name"):
        words = found.split(" ")
        roles = [kind[-1] if k < len(words) - 1 or len(words) == 1 and w in given else "last" for k, w in enumerate(words)]
        return " ".join(w if w in PARTICLES else re.sub(r"[^\W]+", lambda m, r=r: name_word(key, r, m[0]), w) for w, r in zip(words, roles))
    if kind == "email":
        digest = blake2b(f"email\0{found.lower()}".encode(), key=key).digest()
        stream = iter(digest[16:] * 2)
        local = re.sub(r"[^\W_]", lambda m: (("0123456789" if m[0].isdigit() else ascii_lowercase)[(b := next(stream)) % (10 if m[0].isdigit() else 26)]),
                       found.partition("@")[0].lower())
        return f"{local}@mail{digest[:10].hex()}.example.org"
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        number = permuted(key, kind, int.from_bytes(bytes(map(int, found.split(".")))), 1 << 32)
        return ".".join(map(str, number.to_bytes(4)))
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=[ .(-])", found)
        head = country[0] if country else ""
        return head + with_digits(found[len(head):], renumbered(key, kind, digits[len(head) - 1 if head else 0:]))
    if kind == "card":
        # The last digit leaves the same remainder as before, so valid numbers stay valid.
        body = digits[0] + renumbered(key, kind, digits[1:-1])
        return with_digits(found, next(b for d in "0123456789" if luhn(b := body + d) == luhn(digits)))
    return with_digits(found, renumbered(key, kind, digits))


def people_in(text: str) -> dict[str, str]:
    """Names that a cue announces, and each of their words, with the kind of entity they are."""
    people: dict[str, str] = {}
    titled = [(m[2], next((g for t in re.findall(r"\w+", m[1]) if (g := TITLES[t]) != "n"), "n")) for m in TITLED.finditer(text)]
    cued = [(m[m.lastindex], "n") for m in CUES.finditer(text)]
    for name, gender in sorted(titled + cued, key=lambda p: p[1] == "n"):
        kind = next((people[w] for w in (name, name.split(" ")[0]) if w in people), f"name_{gender}") if gender == "n" else f"name_{gender}"
        for part in (name, *name.split(" ")):
            if len(part) > 1 and part not in PARTICLES and not part.endswith("."):
                people.setdefault(part, kind)
    return people


def entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in ``text``, without overlaps, in order."""
    found = [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)] if "@" in text else []
    found += [(m.start(), m.end(), m.lastgroup if m.lastgroup != "sep" else "card") for m in NUMBERS.finditer(text)]
    if people := people_in(text):
        every = re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(people, key=len, reverse=True))) + r")(?!\w)")
        found += [(m.start(), m.end(), people[m[0]]) for m in every.finditer(text)]
    result, end = [], 0
    for start, stop, kind in sorted(found, key=lambda f: (f[0], -f[1])):
        if start >= end:
            result.append((start, stop, kind))
            end = stop
    return result


def replaced(text: str | None, key: bytes) -> tuple[str | None, list[tuple[int, int, str]]]:
    """``text`` with surrogates, and the places and kinds of what they replace."""
    spots = entities(text) if text else []
    if not spots:
        return text, []
    given = {w for a, b, kind in spots if kind.startswith("name") for w in text[a:b].split(" ")[:-1]}
    out, at = [], 0
    for a, b, kind in spots:
        out += [text[at:a], surrogate(key, kind, text[a:b], given)]
        at = b
    return "".join(out) + text[at:], spots


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` and a column ``entities`` (kind:start:end of each original, comma-joined)."""
    docs = docs.drop("entities") if text != "entities" else docs
    secret = blake2b(key.encode()).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            column = part.column(text)
            done = [replaced(t, secret) for t in column.to_pylist()]
            places = [",".join(f"{kind}:{a}:{b}" for a, b, kind in spots) for _, spots in done]
            yield part.set_column(part.schema.get_field_index(text), text, pa.array([t for t, _ in done], column.type)) \
                      .append_column("entities", pa.array(places, pa.string()))

    return docs.mapInArrow(run, schema_with(docs, "entities string"))


def private_documents(spark: SparkSession, data_dir: str, key: str = "corpus release") -> DataFrame:
    """Every document's text with surrogates for personal data; use a key of your own for a release."""
    done = replace_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
    return done.select("doc_id", "text", F.when(F.col("entities") == "", 0).otherwise(F.size(F.split("entities", ","))).cast("long").alias("n_entities"), "entities")
