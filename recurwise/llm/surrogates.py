"""Personal data replaced by keyed surrogates.

E-mail addresses, phone and card numbers, IP addresses and titled names are
found in whole texts. Each gets a surrogate of its own kind: numbers keep
their layout, names their gender and script, addresses get reserved domains
and ranges. In a text, all mentions of a person belong together: after "Mr John
Smith", a plain "Smith", "Mr Smith" and "Dr Smith" get the same new surname.
The same person, number or address has the same surrogate in every document
(coreference), and different ones never share one: a surrogate that another
entity has, or that is itself someone's real data, is drawn again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.llm.rewriting import rewrite_texts
from recurwise.llm.tables import cut_lineage, row_key

#: Titles and the gender they give: male, female or none.
TITLES = {"Dr": "n", "Doctor": "n", "Prof": "n", "Professor": "n", "Docteur": "n", "Doctora": "n", "Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "господин": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Señora": "f", "госпожа": "f"}
#: Surrogate names by script and gender; surnames have forms for both.
FIRST_NAMES = {
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Noah Oscar Paul".split(),
    ("latin", "f"): "Anna Berta Clara Diana Emma Flora Greta Helen Irene Julia Karin Laura Maria Nora Olivia Paula".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл".split(),
    ("cyrillic", "f"): "Анна Вера Галина Дарья Елена Зоя Ирина Ксения".split(),
}
SURNAMES = {
    "latin": "Abel Becker Conrad Dorn Ebert Falk Gruber Holm Jansen Keller Lang Moser Nolan Ortega Parker Quinn".split(),
    "cyrillic": "Бондаренко Гончаренко Коваленко Лысенко Мельниченко Петренко Савченко Ткаченко".split(),
}

#: Shorter numbers, as in tables of scores, are no phone numbers.
PHONE_DIGITS = 7
#: Surrogates have the size of the original for so many attempts; then they grow, so that there are always some left.
SAME_SIZE_ATTEMPTS = 4

# Every repeat is bounded or follows a fixed sign, so that the search stays linear in texts without spaces.
_NAME = r"[A-ZÀ-ÖØ-ÞА-Я][\w'’-]+"
_FOUND = re.compile(
    r"(?P<email>[\w.+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?<![\w.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?<![\w])(?P<card>\d(?:[ -]?\d){12,18})(?!\w)"
    r"|(?<![\w])(?P<phone>\+\d[\d ().-]{6,18}\d|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\w)"
    rf"|\b(?P<title>{'|'.join(sorted(TITLES, reverse=True))})\.? (?P<person>{_NAME}(?: {_NAME})?)"
)
#: Texts without any of these have no personal data of the kinds above.
_SIGNS = re.compile(rf"[@0-9]|\b(?:{'|'.join(TITLES)})\b")

Entity = tuple[int, int, str, str]


def _matches(text: str) -> Iterator[re.Match]:
    """The places that look like personal data; what follows the sign of a number that is too short is searched again."""
    at = 0
    while m := _FOUND.search(text, at):
        if m.lastgroup == "phone" and sum(c.isdigit() for c in m["phone"]) < PHONE_DIGITS:
            at = m.start() + 1
        else:
            yield m
            at = m.end()


def _persons(text: str, titled: list[tuple[int, int, str, str]]) -> list[Entity]:
    """All mentions of the persons that are named with a title somewhere in the text, given those: (start, end, gender, name).

    A surname belongs to the person of that name with a compatible title;
    without a title, to the one named last. Words that the text also has in
    small letters are no names where they stand alone.
    """
    known: dict[str, list[list[str]]] = {}  # surname: [gender, full name] of each person
    for _, _, gender, name in sorted(titled, key=lambda t: " " not in t[3]):  # full names first
        surname = name.split(" ")[-1]
        person = next((p for p in known.get(surname, []) if (" " not in name or p[1] == name) and (gender == "n" or p[0] in (gender, "n"))), None)
        if person is None:
            known.setdefault(surname, []).append([gender, name])
        elif person[0] == "n":
            person[0] = gender
    found, last = [], {}
    names = {start: (end, gender, name) for start, end, gender, name in titled}
    common = set(re.findall(r"(?<!\w)[^\W\dA-ZÀ-ÖØ-ÞА-Я][\w'’-]+", text))
    parts = {part for people in known.values() for _, name in people for part in name.split(" ")}
    done = 0
    for m in re.finditer(rf"(?<![\w@.]){_NAME}", text):
        start, end = m.span()
        if start < done:
            continue
        if start in names:
            end, gender, name = names[start]
            person = next(p for p in known[name.split(" ")[-1]] if (" " not in name or p[1] == name) and (gender == "n" or p[0] in (gender, "n")))
            last |= dict.fromkeys(person[1].split(" "), person)
        elif m[0] in parts and m[0].lower() not in common:
            person = last.get(m[0]) or next(p for people in known.values() for p in people if m[0] in p[1].split(" "))
            if text.startswith(person[1], start) and not re.match(r"\w", text[start + len(person[1]) :]):
                end = start + len(person[1])
        else:
            continue
        found.append((start, end, "person", ":".join(person)))
        done = end
    return found


def find_entities(text: str) -> list[Entity]:
    """(start, end, kind, entity) of the personal data in a text; different spellings of one number, address or person are one entity."""
    found, titled = [], []
    for m in _matches(text) if _SIGNS.search(text) else ():
        kind = m.lastgroup
        value = m[kind]
        if kind == "ip" and any(int(part) > 255 for part in value.split(".")):
            continue
        if kind == "person":
            titled.append((*m.span(kind), TITLES[m["title"]], value))
        else:
            found.append((*m.span(kind), kind, value.lower() if kind in ("email", "ip") else re.sub(r"[^\d+]", "", value)))
    if titled:
        taken = {at for start, end, *_ in found for at in range(start, end)}
        found += [p for p in _persons(text, titled) if p[0] not in taken]
    return sorted(found)


class _Draws:
    """Repeatable random choices for one entity."""

    def __init__(self, *of: object) -> None:
        self.number = int.from_bytes(hashlib.blake2b(repr(of[1:]).encode(), key=str(of[0]).encode()[:64]).digest())

    def below(self, n: int) -> int:
        self.number, drawn = divmod(self.number, n)
        return drawn


def surrogate(secret_key: str, kind: str, entity: str, attempt: int) -> str:
    """The surrogate of an entity; each further attempt gives another one."""
    draw = _Draws(secret_key, kind, entity, attempt)
    if kind == "person":
        gender, name = entity.split(":", 1)
        script = "cyrillic" if re.search("[А-я]", name) else "latin"
        parts = SURNAMES[script]
        # Later attempts have more surnames, so there are always names left.
        last = "-".join(parts[draw.below(len(parts))] for _ in range(1 + attempt))
        first = [name for (of, g), names in FIRST_NAMES.items() if of == script and gender in (g, "n") for name in names]
        return f"{first[draw.below(len(first))]} {last}" if " " in name or attempt else last
    grown = max(0, attempt + 1 - SAME_SIZE_ATTEMPTS)
    if kind == "ip" and grown:
        return "2001:db8:" + ":".join(f"{draw.below(1 << 16):x}" for _ in range(6))  # reserved for examples
    if kind == "ip":
        return ".".join(str(n) for n in (240 + draw.below(15), *(draw.below(256) for _ in range(3))))  # never given to anyone
    if kind == "email":
        user = entity.split("@")[0]
        letters = lambda n: "".join(chr(97 + draw.below(26)) for _ in range(n))
        fresh = "".join(str(draw.below(10)) if c.isdigit() else letters(1) if c.isalpha() else c for c in user[:40])
        return f"{fresh}{letters(attempt + 2)}@{letters(5)}.example.org"
    keep = 2 if entity.startswith("+") else 1  # the country code or the card's issuer
    fresh = entity[:keep] + "".join(str(draw.below(10)) for _ in range(len(entity) - keep + grown))
    return fresh[:-1] + check_digit(fresh[:-1]) if kind == "card" else fresh


def check_digit(number: str) -> str:
    """The last digit that makes a card number pass its checksum: from the right, every other digit counts double."""
    doubled = sum(sum(divmod(2 * int(c), 10)) for c in number[::-2])
    return str(-(doubled + sum(int(c) for c in number[-2::-2])) % 10)


def written_like(original: str, kind: str, fresh: str, entity: str = "") -> str:
    """A surrogate in the layout and letter case of the text that it replaces; part of a name gets the same part."""
    name = entity.split(":")[-1]
    if kind == "person" and " " in name and original != name:
        fresh = fresh.split(" ")[original == name.split(" ")[-1]]
    if kind in ("phone", "card"):
        digits = iter(fresh.lstrip("+"))
        return "".join(next(digits) if c.isdigit() else c for c in original) + "".join(digits)
    return fresh.upper() if original.isupper() else fresh


def _entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(key, kind, entity) for key, text in zip(batch.column("k").to_pylist(), batch.column("t"), strict=True) for kind, entity in sorted({e[2:] for e in find_entities(text.as_py() or "")})]
        keys, kinds, entities = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(kinds, pa.string()), pa.array(entities, pa.string())], ["key", "kind", "entity"])


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """(kind, entity, fresh) with a different surrogate for every entity, none of them an entity itself."""

    @F.pandas_udf("string")
    def draw(kind: pd.Series, entity: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(secret_key, k, e, a) for k, e, a in zip(kind, entity, attempt, strict=True)], dtype=object)

    real = entities.select("kind", F.when(F.col("kind") == "person", F.substring_index("entity", ":", -1)).otherwise(F.col("entity")).alias("fresh")).distinct()
    done, open_, attempt = None, entities, 0
    while True:
        drawn = cut_lineage(open_.withColumn("fresh", draw("kind", "entity", F.lit(attempt))))
        free = drawn.join(real, ["kind", "fresh"], "left_anti")
        free = free if done is None else free.join(done, ["kind", "fresh"], "left_anti")
        won = free.groupBy("kind", "fresh").agg(F.min("entity").alias("entity")).select("kind", "entity", "fresh")
        done = cut_lineage(won if done is None else done.union(won))
        open_ = cut_lineage(open_.join(done, ["kind", "entity"], "left_anti"))
        if open_.isEmpty():
            return done
        attempt += 1


def _swap(text: str, swaps: list[dict]) -> tuple[str, int]:
    """The text with its entities swapped, and their number."""
    fresh = {(s["kind"], s["entity"]): s["fresh"] for s in swaps}
    parts, done, entities = [], 0, find_entities(text)
    for start, end, kind, entity in entities:
        parts += text[done:start], written_like(text[start:end], kind, fresh[kind, entity], entity)
        done = end
    return "".join(parts) + text[done:], len(entities)


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """``docs`` with its own columns, personal data in ``text`` replaced, and ``n_replaced`` added.

    The same key gives the same surrogates for the same table. Null and empty
    texts stay as they are; repeated rows are changed alike and each returned;
    other columns are passed on, whatever their names, except that a column
    ``n_replaced`` is overwritten. An empty table gives an empty result.
    """
    found = cut_lineage(docs.select(row_key().alias("k"), F.col("text").alias("t")).mapInArrow(_entities, "key long, kind string, entity string").distinct())
    fresh = assign_surrogates(found.select("kind", "entity").distinct(), secret_key)
    swaps = found.join(fresh, ["kind", "entity"]).groupBy("key").agg(F.collect_list(F.struct("kind", "entity", "fresh")).alias("edits"))
    return rewrite_texts(docs, cut_lineage(swaps), _swap, "n_replaced")


def surrogate_texts(spark: SparkSession, tables_dir: str, secret_key: str = "example-key") -> DataFrame:
    """Every document of the ``documents`` table with surrogates for its personal data."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return replace_personal_data(docs.select("doc_id", "text"), secret_key)
