"""Personal data replaced by made-up values of the same kind.

The same value gets the same surrogate wherever it occurs, different values get
different ones, and no surrogate is a value that the texts hold. Which one it is
depends on a secret key.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar.llm.column_names import free_names
from collistar.sources.tables import materialize

#: Given names by gender and script; surrogates stay in their list.
GIVEN = {
    "female latin": "Anna Clara Elena Emma Greta Hannah Ines Julia Laura Lucia Maria Marie Nora Olivia Paula Sarah Sofia Sophie".split(),
    "male latin": "Anton Daniel David Emil Felix Hugo James John Jonas Karl Leon Lucas Luis Marco Martin Michael Oscar Paul Peter Thomas".split(),
    "female cyrillic": "Анна Вера Елена Ирина Мария Нина Ольга Татьяна".split(),
    "male cyrillic": "Алексей Борис Иван Михаил Николай Олег Павел Сергей".split(),
}
TITLES = {"female": "Mrs Ms Miss Frau Madame Mme Señora Sra".split(), "male": "Mr Herr Monsieur Señor Sr".split(), "any": "Dr Prof".split()}
#: Syllables of made-up surnames.
SYLLABLES = {"latin": "bar den fal gor hal kel lan mer nor pel ros sten tal vor wen zim".split(), "cyrillic": "бар вол гор дан зим кор лан мир нор пол род сам".split()}

#: Words that a person's name follows, and small words inside names.
CUES = ["name is", "Name is", "name:", "Name:", "Dear", "Signed", "signed"]
PARTICLES = "von van der den de del della da di du la le".split()

GIVEN_KINDS = {name: kind for kind, names in GIVEN.items() for name in names}

_group = lambda names: "|".join(map(re.escape, names))
ALL_TITLES = _group(sum(TITLES.values(), []) + [x.upper() for x in sum(TITLES.values(), [])])
ALL_GIVEN = _group([*GIVEN_KINDS, *map(str.upper, GIVEN_KINDS)])
NAME_WORD = r"[^\W\d_a-zа-я][^\W\d_]*(?:['’-][^\W\d_]+)*"
ENTITIES = re.compile(
    rf"""
    (?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
    |(?i:password)["']?\ *[=:]{{1,2}}\ *["']?(?P<password>[^\s"']*[^\W_][^\s"']*)
    |(?i:token)["']?\ *[=:]{{1,2}}\ *"(?P<token>[^"]*[^\W_][^"]*)
    |(?P<secret>\bAKIA[0-9A-Z]{{16}}\b|\b[0-9a-fA-F]{{32,}}\b)
    |(?P<ip>(?<![\d.])(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?![\d.]*\d))
    |(?P<ipv6>(?<![\w:])(?:(?:[0-9a-fA-F]{{1,4}}:){{7}}[0-9a-fA-F]{{1,4}}|(?:[0-9a-fA-F]{{1,4}}:){{1,6}}(?::[0-9a-fA-F]{{1,4}}){{1,6}})(?![\w:]))
    |(?P<account>\b[A-Z]{{2}}\d{{2}}(?:\ ?[0-9A-Z]{{4}}){{3,7}}(?:\ ?[0-9A-Z]{{1,3}})?\b)
    |(?P<number>(?<![\w+])(?<!\d[.,])\d(?:[ -]?\d){{12,18}}(?!\w|[.,]\d))
    |(?P<phone>(?<![\w.-])\d{{3}}-\d{{4}}(?![\w-]|\.\d)|(?<![\w.])(?!\d{{4}}\ \d{{4}}\ \d{{4}}(?!\d))(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ .-]?|\d{{2,4}}[ .-])\d{{3,4}}[ .-]?\d{{3,4}}(?!\w|\.\d)|(?<![\w.])\+\d{{8,15}}\b|(?<![\w.-])\d{{3}}-\d{{2}}-\d{{4}}(?![\w-]))
    |\b(?:(?P<led>(?:{ALL_TITLES})\.?\ +|(?:{_group(CUES)})\ +(?:(?:{ALL_TITLES})\.?\ +)?)|(?=(?:{ALL_GIVEN})\ ))
        (?P<name>(?:(?:{_group(PARTICLES)})\ +)*{NAME_WORD}(?:\ +(?:(?:{_group(PARTICLES)})\ +)*{NAME_WORD}){{0,2}})
    """,
    re.X,
)

#: What every entity has within its first run of characters without white space.
ANCHOR = re.compile(rf"[0-9]+|@|(?i:password|token)|AKIA|(?:{ALL_TITLES}|{ALL_GIVEN})(?=[. ])|(?:{_group(CUES)})(?= )")
RUN_START = re.compile(r"\s")
CAPITAL_WORD = re.compile(r"[^\W\d_a-zа-я][^\W\d_]+")


def _entity_matches(text: str) -> Iterator[re.Match]:
    at = run = seen = 0
    for anchor in ANCHOR.finditer(text):
        if anchor.start() < at:
            continue
        for blank in RUN_START.finditer(text, seen, anchor.start()):
            run = blank.end()
        seen = anchor.start()
        word = anchor[0][0].isalpha()
        starts = [anchor.start()] if word else range(max(at, run), anchor.end())
        found = next(filter(None, (ENTITIES.match(text, i) for i in starts)), None)
        if found:
            at = found.end()
            yield found
        elif not word:
            at = anchor.end()


def _name_parts(m: re.Match) -> list[tuple[int, int, str, str]]:
    """The capitalised words of a name; nothing if it is a given name alone."""
    words = [w for w in CAPITAL_WORD.finditer(m.string, *m.span("name")) if w[0][0].isupper()]
    if not m["led"] and len(words) < 2:
        return []
    parts = []
    for i, w in enumerate(words):
        value = w[0].title() if w[0].isupper() else w[0]
        script = "cyrillic" if re.match("[а-яА-ЯёЁ]", value) else "latin"
        given = GIVEN_KINDS.get(value) if i < len(words) - 1 else None
        parts.append((*w.span(), given or f"surname {script}", value))
    return parts


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of the personal data in a text, in order; of a name, its parts.

    Names in capital letters have the value of the same name in small ones. What
    is a surname in one place is one wherever the text has that word.
    """
    found = []
    for m in _entity_matches(text):
        if m["name"] is not None:
            found += _name_parts(m)
        else:
            kind = "secret" if m.lastgroup in ("password", "token") else m.lastgroup
            found.append((*m.span(m.lastgroup), kind, m[m.lastgroup]))
    surnames = {form: (kind, value) for *_, kind, value in found if kind.startswith("surname") for form in (value, value.upper())}
    if not surnames:
        return found
    again = [(*w.span(), *surnames[w[0]]) for w in CAPITAL_WORD.finditer(text) if w[0] in surnames]
    return _apart(sorted({*found, *again}, key=lambda x: (x[0], -x[1])))


def _apart(spans: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """Spans in order without those that begin inside the one before."""
    kept: list[tuple[int, int, str, str]] = []
    for span in spans:
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
    return kept


def surrogate(kind: str, value: str, key: str, attempt: int) -> str:
    """The replacement of a value; another one for each attempt."""
    seed = f"{attempt} {kind} {value}".encode()
    draw = int.from_bytes(b"".join(hashlib.blake2b(seed, key=key.encode()[:64], salt=bytes([i])).digest() for i in range(4)), "big")

    def pick(options):
        nonlocal draw
        draw, i = divmod(draw, len(options))
        return options[i]

    if kind in GIVEN:
        return "-".join(pick(GIVEN[kind]) for _ in range(1 + attempt))
    if kind.startswith("surname"):
        script = kind.split()[1]
        name = "".join(pick(SYLLABLES[script]) for _ in range(3 + attempt)).capitalize()
        return name + next((x for x in ("ова", "ов", "ина", "ин") if script == "cyrillic" and value.endswith(x)), "")
    if kind == "ip":
        return ".".join(str(pick(range(1, 255))) for _ in range(4))
    if kind == "ipv6":
        return re.sub("[0-9a-fA-F]+", lambda m: f"{pick(range(1, 1 << 16)):x}", value)
    if kind == "secret":  # a short one has few others of its length
        value += "0" * (attempt // 8)
    prefix = "AKIA|" if kind == "secret" else r"\+\d{1,3}(?=\D)|[A-Z]{2}(?=\d)|"
    keep = value.rfind(".") if kind == "email" else len(re.match(prefix, value)[0])
    fixed = range(keep, len(value)) if kind == "email" else range(keep)
    hexadecimal = re.fullmatch("[0-9a-fA-F]+", value) and kind == "secret"
    out = []
    for i, x in enumerate(value):
        if i % 100 == 99:
            draw = int.from_bytes(hashlib.blake2b(seed + str(i).encode(), key=key.encode()[:64]).digest(), "big") + (draw << 512)
        if i in fixed or not x.isalnum():
            out.append(x)
        elif hexadecimal:
            out.append(pick("0123456789ABCDEF" if x.isupper() or value.isupper() else "0123456789abcdef"))
        elif x.isdigit():
            out.append(pick("123456789" if x != "0" else "0123456789"))
        else:
            out.append(pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ" if x.isupper() else "abcdefghijklmnopqrstuvwxyz"))
    return "".join(out)


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` for each ``kind`` and ``value``, unlike all other surrogates and values of its kind.

    Of values that draw the same surrogate the smallest keeps it; the others, and
    those that draw an existing value, draw again until none is left.
    """

    @F.pandas_udf("string")
    def draw(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, key, a) for k, v, a in zip(kinds, values, attempts)], dtype=object)

    values = entities.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    while True:
        table = materialize(values.withColumn("surrogate", draw("kind", "value", "attempt")), "surrogates")
        keeper = table.groupBy("kind", "surrogate").agg(F.min("value").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
        taken = table.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("taken"))
        judged = table.join(keeper, ["kind", "surrogate"], "left").join(taken, ["kind", "surrogate"], "left")
        again = F.coalesce("taken", F.lit(False)) | F.coalesce(F.col("keeper") != F.col("value"), F.lit(False))
        values = judged.select("kind", "value", (F.col("attempt") + again.cast("int")).alias("attempt"), again.alias("again"))
        if values.where("again").isEmpty():
            return table.drop("attempt")
        values = values.drop("again")


def replace_personal_data(docs: DataFrame, key: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the e-mail addresses, phone, card, account and IP numbers, passwords, keys and names in ``text`` replaced.

    Passwords are what follows ``password`` and ``=`` or ``:``; keys are quoted
    values of a ``token``, access key ids and long hexadecimal numbers. Names are up
    to three capitalised words after a title in ``TITLES`` or one of ``CUES``, or
    that begin with a given name in ``GIVEN``, and their surnames in the rest of
    the text; other names stay.

    Surrogates keep the format: digits stay digits, letters letters of their case,
    given names their gender and script, and separators their place. Null texts
    stay null; rows that repeat an id are treated alike if their texts are.
    """

    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [{"kind": k, "value": v} for k, v in {(k, v) for _, _, k, v in find_entities(x or "")}])

    @F.pandas_udf("string")
    def replace(texts: pd.Series, known: pd.Series) -> pd.Series:
        def one(x, pairs):
            new, out, at = {(p["kind"], p["value"]): p["surrogate"] for p in pairs}, [], 0
            for start, end, kind, value in find_entities(x):
                made = new[kind, value]
                in_capitals = (kind in GIVEN or kind.startswith("surname")) and x[start:end].isupper()
                out += [x[at:start], made.upper() if in_capitals else made]
                at = end
            return "".join([*out, x[at:]])

        return pd.Series([x if k is None else one(x, k) for x, k in zip(texts, known)], dtype=object)

    found = docs.select(F.col(id).alias("doc"), F.xxhash64(text).alias("version"), F.explode(find(text)).alias("x")).distinct()
    found = materialize(found.select("doc", "version", "x.*"), "entities")
    pairs = found.join(surrogate_table(found, key), ["kind", "value"])
    doc, version, known = free_names(docs, "doc", "version", "known")
    held = pairs.groupBy("doc", "version").agg(F.collect_list(F.struct("kind", "value", "surrogate"))).toDF(doc, version, known)
    joined = docs.join(held, F.col(id).eqNullSafe(F.col(doc)) & (F.xxhash64(text) == F.col(version)), "left")
    return joined.select(*[replace(text, known).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
