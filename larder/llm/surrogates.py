"""Keyed surrogates for personal data in texts.

Every detected entity is replaced by a made-up one of the same type and format,
drawn from a keyed hash, so the same entity gets the same surrogate in every
text and run while the original cannot be told without the key.  An entity is
the same however it is written: numbers with or without separators, addresses in
either case, persons under any form of address.  Given names and surnames have
surrogates of their own, so relatives keep a common surname.  All entities of the
corpus are checked against each other: two never share a surrogate, and no
surrogate is an entity that really occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа"
MALE = "Mr|Herr|Monsieur|Señor|Sr|г-н"

#: Secrets that a fixed beginning gives away.
SECRET = "|".join(
    (
        r"A[KS]IA[0-9A-Z]{16}",
        r"(?:gh[pousr]_|github_pat_|glpat-|[prs]k_(?:live|test)_|sk-|AIza)[\w-]{16,}+",
        r"xox[a-z]-[\w-]{10,}+",
        r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    )
)
HEX = r"(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![\p{L}\p{N}])"
#: A name under which secrets are assigned, up to the value.
ASSIGNED = r"""(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)["']?\s?[=:]\s?["']?"""
PRIVATE_KEY = r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
IPV6_PART = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6}"

#: Entities that start with no letter or digit before them.
SEPARATE = "|".join(
    (
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\p{L}\p{N}])",  # card number
        HEX,  # key or token in hexadecimal digits
        r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\p{L}\p{N}])",  # North American telephone number
        # Telephone number with a trunk prefix, but no date and no decimal fraction
        r"(?<!\d[.,])(?!0\.|\d\d[./-]\d\d[./-]\d{4}(?!\d))\(?0(?:[ ()/.-]{0,2}\d){8,11}(?![\p{L}\p{N}])",
        r"[A-Z]{2}\d{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: (?=[A-Z]*\d)[0-9A-Z]{1,3})?)(?![\p{L}\p{N}])",  # IBAN
        rf"(?<!:)(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{{1,4}}:){{7}}[0-9A-Fa-f]{{1,4}}|(?:{IPV6_PART})?::(?:{IPV6_PART})?)"
        r"(?:(?:\.\d{1,3}){3})?(?![\p{L}\p{N}:])",  # IPv6 address
        SECRET,
        rf"""{ASSIGNED}(?!{SECRET}|{HEX})(?=[^\s"'\d]*\d)[^\s"']{{8,}}+""",
        rf"{PRIVATE_KEY}(?:[\s\S]{{1,20000}}?(?=-----END)|[^-]++)",
    )
)

#: What counts as an entity.  Each pattern can start only where its run of characters starts, so a search is linear.
ENTITY = "|".join(
    (
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",  # e-mail address
        r"\+\d(?:[ ./-]?\(?\d\)?){7,14}(?!\d)",  # telephone number with its country
        r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",  # IPv4 address
        rf"(?<!\p{{L}})(?:{FEMALE}|{MALE})\.? \p{{Lu}}\p{{L}}++(?: \p{{Lu}}\p{{L}}++)?",  # person with a form of address
        rf"(?<![\p{{L}}\p{{N}}])(?:{SEPARATE})",
    )
)
#: The beginning of an entity that its surrogate keeps.
KEPT = rf"^({PRIVATE_KEY}|{ASSIGNED}|A[KS]IA|gh[pousr]_|github_pat_|glpat-|[prs]k_(?:live|test)_|sk-|AIza|xox[a-z]-|eyJ|[A-Z]{{2}}(?=\d\d))"

PERSON = rf"^(?:{FEMALE}|{MALE})\.? \p{{Lu}}"
IPV4 = r"^\d{1,3}(?:\.\d{1,3}){3}$"
NAME = r"(?<![\p{L}\p{N}])\p{Lu}\p{L}++(?!\p{N})"
#: Numbers of telephones, cards and accounts, which are written with or without separators.
NUMBER, SEPARATOR = r"^(?:[+(]?\d[\d ()/.-]+|[A-Z]{2}\d\d[0-9A-Z ]+)$", "[ ()/.-]"
#: Country calling codes; most have three digits.
CALLING_CODE = r"^(\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))"

#: Given names by script and gender, and syllables of surnames by script; one for each hexadecimal digit.
NAMES = {
    "latin": {
        "female": "Ada Clara Edith Flora Greta Helen Irma Julia Karin Laura Maria Nora Olga Paula Rosa Vera".split(),
        "male": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Marco Oscar Paul Simon".split(),
        "surname": "ba de fi go ka le mi no pa re si to va we zi lu".split(),
    },
    "cyrillic": {
        "female": "Анна Вера Галина Дарья Елена Жанна Зоя Инна Клара Лариса Мария Нина Ольга Полина Раиса Софья".split(),
        "male": "Антон Борис Вадим Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий".split(),
        "surname": "ба ве го да жи зо ка ле ми но па ре со ту фе ла".split(),
    },
}


def holds_entity(text: Column) -> Column:
    """Whether ``text`` holds an entity; False for NULL.

    Every entity has an at sign, a digit or a form of address, which is much
    cheaper to look for, so most texts never meet the full pattern.
    """
    hint = text.contains("@") | text.rlike("[0-9]")
    for address in f"{FEMALE}|{MALE}".split("|"):
        hint = hint | text.contains(address)
    return F.coalesce(hint & text.rlike(ENTITY), F.lit(False))


def _digest(key: str, entity: Column, attempt: int) -> Column:
    """Keyed hash as 64 hexadecimal digits; the nested form resists extension."""
    inner = F.sha2(F.concat(F.lit(f"{key}|{attempt}|"), entity), 256)
    return F.sha2(F.concat(F.lit(f"{key}|"), inner), 256)


def _like(entity: Column, digest: Column) -> Column:
    """``entity`` with every digit and letter replaced by another of its kind."""
    digits, letters = F.translate(digest, "abcdef", "394718"), F.translate(digest, "0123456789abcdef", "ghjkmnpqrstvwxyz")

    def replaced(c: Column, i: Column) -> Column:
        at = (i % 64 + 1).cast("int")
        letter = F.substr(letters, at, F.lit(1))
        return (
            F.when(c.rlike(r"^\p{N}$"), F.substr(digits, at, F.lit(1)))
            .when(c.rlike(r"^\p{Lu}$"), F.upper(letter))
            .when(c.rlike(r"^\p{L}$"), letter)
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(entity, ""), replaced), "")


def _picked(choices: list[str], digest: Column, at: int) -> Column:
    """One of sixteen choices, by the hexadecimal digit ``at`` of the digest."""
    return F.get(F.array(*map(F.lit, choices)), F.conv(F.substring(digest, at, 1), 16, 10).cast("int"))


def _plain(value: Column, digest: Column, attempt: int) -> Column:
    """Surrogate of anything but a name."""
    octets = [F.conv(F.substring(digest, at, 2), 16, 10) for at in (1, 3, 5, 7)]
    if attempt < 4:
        octets[0] = F.lit("10")
    domain = F.regexp_extract(value, r"(\.[^.]+)$", 1)
    token = F.substr(F.repeat(digest, 1 + F.floor(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))
    groups = [F.substring(digest, at, 4) for at in range(1, 29, 4)]
    # Short addresses have few others like them, so later draws are longer.
    more = F.translate(F.substring(digest, 33, min(attempt, 31)), "0123456789", "qrstuvwxyz")

    def after(beginning: str) -> Column:
        return F.concat(F.regexp_extract(value, beginning, 1), _like(F.regexp_replace(value, beginning, ""), digest))

    drawn = (
        F.when(value.rlike(KEPT), after(KEPT))
        .when(value.contains("@"), F.concat(more, _like(F.regexp_replace(value, r"\.[^.]+$", ""), digest), domain))
        .when(value.startswith("+"), after(CALLING_CODE))
        .when(value.rlike(IPV4), F.concat_ws(".", *octets))
        .when(value.rlike(r"^\d+$"), _like(value, digest))
        .when(value.rlike(r"^[0-9a-f:.]*:[0-9a-f:.]*$"), F.concat_ws(":", F.lit("fd00"), *groups))
        .when(value.rlike(r"^[0-9a-f]+$"), token)
        .when(value.rlike(r"^[0-9A-F]+$"), F.upper(token))
        .otherwise(_like(value, digest))
    )
    return F.concat(drawn, F.translate(F.substring(digest, 1, max(attempt - 8, 0)), "abcdef", "394718"))


def drawn(parts: DataFrame, key: str, attempt: int = 0) -> DataFrame:
    """``parts`` with the ``attempt``-th ``surrogate`` of each, from more choices at every attempt."""
    # A column of its own, or it would be hashed again for every letter.
    digest = _digest(key, F.concat_ws("|", "kind", "value"), attempt)
    return parts.withColumn("digest", digest).withColumn("surrogate", _surrogate(attempt)).drop("digest")


def _surrogate(attempt: int) -> Column:
    """The surrogate that ``digest`` picks for an entity in its normal form, ``value``.

    ``kind`` is ``plain`` or a kind of name, such as ``latin surname`` or
    ``cyrillic female``.  Addresses keep their top-level domain, telephone and
    account numbers their country, secrets the beginning that tells their kind,
    and network addresses are taken from the private range while it lasts.
    """
    kind, value, digest = F.col("kind"), F.col("value"), F.col("digest")
    drawn = F.when(kind == "plain", _plain(value, digest, attempt))
    for script, names in NAMES.items():
        for part, choices in names.items():
            if part == "surname":
                name = F.initcap(F.concat(*[_picked(choices, digest, at) for at in range(1, 6 + attempt)]))
            else:
                name = F.concat_ws("-", *[_picked(choices, digest, at) for at in range(1, 2 + attempt)])
            drawn = drawn.when(kind == f"{script} {part}", name)
    return drawn


def _drawn_apart(parts: DataFrame, key: str) -> DataFrame:
    """A surrogate for every ``kind`` and ``value`` that no other of the kind has.

    Where surrogates collide, the smallest value keeps its own and the others draw
    again.  So does any value whose surrogate really occurs; a given name may be
    that of somebody else, as there the surname tells persons apart.
    """
    known = stored(parts.distinct(), "entities")
    low, value = F.lower("surrogate"), F.lower("value")
    real = known.filter("kind = 'plain' OR kind LIKE '%surname'").select("kind", value.alias("drawn"), F.lit(True).alias("real")).distinct()
    table = stored(drawn(known, key), "surrogates")
    attempt = 0
    while True:
        owners = table.groupBy("kind", low.alias("drawn")).agg(
            F.min("value").alias("owner"), F.count("*").alias("n"), F.max(value == low).alias("own")
        )
        clashes = owners.join(real, ["kind", "drawn"], "left").filter("n > 1 OR real OR own")
        owner = F.when(F.col("real").isNull() & ~F.col("own"), F.col("owner"))
        clashes = stored(clashes.select("kind", "drawn", owner.alias("owner"), F.lit(True).alias("clash")), "clashes")
        if clashes.isEmpty():
            return table
        attempt += 1
        again = F.col("clash") & ~F.col("value").eqNullSafe(F.col("owner"))
        marked = table.withColumn("drawn", low).join(clashes, ["kind", "drawn"], "left").withColumn("again", F.coalesce(again, F.lit(False)))
        kept = marked.filter("NOT again").select(*table.columns)
        table = stored(kept.unionByName(drawn(marked.filter("again").select("kind", "value"), key, attempt)), "surrogates")


def _normal(entity: Column) -> Column:
    """The form that all ways to write an entity share."""
    return (
        F.when(entity.rlike(KEPT) & ~entity.rlike(NUMBER), entity)
        .when(entity.contains("@") | entity.contains(":"), F.lower(entity))
        .when(entity.rlike(NUMBER) & ~entity.rlike(IPV4), F.regexp_replace(entity, SEPARATOR, ""))
        .otherwise(entity)
    )


def _as_written(entity: Column, new: Column) -> Column:
    """``new`` with the separators of the number ``entity``."""
    size = F.length(F.regexp_replace(entity, SEPARATOR, ""))

    def at(c: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substr(entity, F.lit(1), i + 1), SEPARATOR, ""))
        return F.when(c.rlike(SEPARATOR), c).otherwise(F.substr(new, place, F.lit(1)))

    spaced = F.concat(F.array_join(F.transform(F.split(entity, ""), at), ""), F.substr(new, size + 1))
    return F.when(entity.rlike(NUMBER) & ~entity.rlike(IPV4) & entity.rlike(SEPARATOR), spaced).otherwise(new)


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every ``entity``, in its format: ``entity, surrogate``."""
    known = stored(entities.select("entity").distinct(), "entities")
    entity, words = F.col("entity"), F.split("entity", " ")
    script = F.when(entity.rlike(r" \p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gender = F.when(F.get(words, F.lit(0)).rlike(rf"^(?:{FEMALE})\.?$"), "female").otherwise("male")
    plain = known.filter(~entity.rlike(PERSON)).select("entity", F.lit("plain").alias("kind"), _normal(entity).alias("value"))
    people = known.filter(entity.rlike(PERSON)).select(
        "entity",
        F.concat_ws(" ", script, F.lit("surname")).alias("kind"),
        F.lower(F.element_at(words, -1)).alias("value"),
        F.concat_ws(" ", script, gender).alias("given_kind"),
        F.when(F.size(words) > 2, F.lower(F.get(words, F.lit(1)))).alias("given"),
    )
    given = people.filter("given IS NOT NULL").select(F.col("given_kind").alias("kind"), F.col("given").alias("value"))
    parts = plain.select("kind", "value").unionByName(people.select("kind", "value")).unionByName(given)
    table = _drawn_apart(parts, key)
    names = table.filter("kind <> 'plain'")
    first = names.select(F.col("kind").alias("given_kind"), F.col("value").alias("given"), F.col("surrogate").alias("first"))
    full = F.concat_ws(" ", F.get(words, F.lit(0)), "first", "surrogate")
    return (
        plain.join(table, ["kind", "value"])
        .select("entity", _as_written(entity, F.col("surrogate")).alias("surrogate"))
        .unionByName(
            people.join(names, ["kind", "value"]).join(first, ["given_kind", "given"], "left").select("entity", full.alias("surrogate"))
        )
    )


def _names(pairs: Column) -> Column:
    """The distinct names of all persons in ``pairs``, word by word, as structs of ``old`` and ``new``."""
    people = F.filter(pairs, lambda p: p["entity"].rlike(PERSON))
    words = [F.flatten(F.transform(people, lambda p: F.slice(F.split(p[field], " "), 2, 2))) for field in ("entity", "surrogate")]
    # Joined to one string each, since only equal strings are found by hash.
    pairs = F.array_distinct(F.zip_with(*words, lambda old, new: F.concat_ws("|", old, new)))
    return F.transform(pairs, lambda p: F.struct(F.split_part(p, F.lit("|"), F.lit(1)).alias("old"), F.split_part(p, F.lit("|"), F.lit(2)).alias("new")))


def with_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with all entities replaced: ``row, text, n_replaced``.

    ``row`` is a struct of all input columns, original text included.  The names
    of a person with a form of address are replaced wherever the text has them;
    persons who never have one are not detected.  NULL stays NULL, and texts without entities are
    returned as they are and take no part in any shuffle.  Repeated rows get the
    same replacement.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    private = rows.filter(holds_entity(F.col("text"))).withColumn("digest", F.md5(F.col("text").cast("binary")))
    found = stored(
        private.groupBy("digest").agg(F.first(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("found")), "found"
    )
    table = surrogate_table(found.select(F.explode("found").alias("entity")), key)
    replaced = (
        found.select("digest", F.posexplode("found").alias("at", "entity"))
        .join(table, "entity")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(F.struct("at", "entity", "surrogate"))).alias("new"))
        .select("digest", "new", _names(F.col("new")).alias("names"))
    )

    def filled(parts: Column, new: Column) -> Column:
        return F.array_join(F.zip_with(parts, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    def mentions(part: Column) -> Column:
        return F.filter(F.regexp_extract_all(part, F.lit(NAME), F.lit(0)), lambda m: F.array_contains("names.old", m))

    def other(m: Column) -> Column:
        return F.coalesce(F.get("names.new", F.array_position("names.old", m).cast("int") - 1), m)

    def renamed(part: Column) -> Column:
        new = F.transform(F.regexp_extract_all(part, F.lit(NAME), F.lit(0)), other)
        return F.when(F.size("names") > 0, filled(F.split(part, NAME, -1), new)).otherwise(part)

    between = F.split("text", ENTITY, -1)
    n_replaced = F.size("new") + F.when(F.size("names") > 0, F.size(F.flatten(F.transform(between, mentions)))).otherwise(0)
    joined = filled(F.transform(between, renamed), F.col("new.surrogate"))
    clean = rows.filter(~holds_entity(F.col("text")))
    return private.join(replaced, "digest").select(
        "row", joined.alias("text"), n_replaced.cast("long").alias("n_replaced")
    ).unionByName(clean.select("row", "text", F.lit(0).cast("long").alias("n_replaced")))
