"""Replace personal data by keyed surrogates of the same type.

Entities are e-mail addresses, phone and card numbers, IP addresses, secrets and
names. An entity always gets the same surrogate, everywhere in the corpus, and two
entities never share one: surrogates that meet each other, or an entity that occurs
in the corpus, are drawn again. A surrogate keeps gender and script of a name, and
length, punctuation and check digit of a number.

Everything is built from Spark's own functions. Texts without entities pass through
one scan; only the others are joined to the surrogates.
"""

from __future__ import annotations

import hmac
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.session import shared_dir
from paysentry.sources.tables import path_exists

#: Given names by gender and script. They are recognised, and they replace each other.
GIVEN_NAMES = {
    "male_latin": (
        "James", "John", "Robert", "Michael", "William", "David", "Richard", "Joseph", "Thomas", "Daniel", "Peter", "Paul",
        "Hans", "Klaus", "Stefan", "Jürgen", "Pierre", "Jean", "Louis", "François", "Carlos", "Pablo", "José", "Juan", "Miguel",
    ),
    "female_latin": (
        "Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Susan", "Jessica", "Sarah", "Karen", "Anna", "Maria", "Julia", "Laura",
        "Ursula", "Sabine", "Claire", "Sophie", "Camille", "Chloé", "Carmen", "Lucia", "Isabel", "Pilar", "Elena", "Sofia",
    ),
    "male_cyrillic": ("Иван", "Сергей", "Дмитрий", "Алексей", "Николай", "Павел", "Андрей", "Михаил", "Владимир"),
    "female_cyrillic": ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Татьяна", "Ирина", "Светлана", "Екатерина"),
}

_TITLES = "Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа"
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

#: Java patterns by kind, tried in this order at each place. Repeats are bounded, so a
#: scan takes time in proportion to the text; each pattern first tests one character,
#: because most places fail.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "ip": rf"(?=\d)(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)",
    "ipv6": r"(?=[0-9A-Fa-f]{1,4}:)(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[^\s:]*\d)(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])",
    "card": r"(?=\d)(?<![\w-])\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?![\w-])",
    "phone": r"(?=[\d+(])(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}|\+[1-9]\d{7,14})(?![\w-])",
    "key": r"AKIA(?<!\wAKIA)[A-Z0-9]{16}(?!\w)",
    "secret": r"(?<=[=:\"']|[=:] )(?<=(?i:password|token|secret|api_key)[\"']? ?[=:] ?[\"']?)[A-Za-z0-9_-]{8,256}(?![\w-])",
    "surname": rf"(?=[A-ZÀ-ÞА-Я])(?<= )(?<=(?<!\p{{L}})(?:{_TITLES})\.? |(?<!\p{{L}})(?:{_TITLES})\.? \p{{Lu}}\p{{Ll}}{{1,40}} |(?<!\p{{L}})(?:{_GIVEN}) )(?!(?:{_GIVEN})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}{{1,40}}(?!\p{{L}})",
    "given": rf"(?=[A-ZА-Я])(?<!\p{{L}})(?:{_GIVEN})(?!\p{{L}})(?= \p{{Lu}}\p{{Ll}})",
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Parts of invented surnames, by script.
_SYLLABLES = {
    "latin": ("ba", "den", "fel", "gor", "hal", "jen", "kor", "lin", "mar", "nov", "per", "ros", "sel", "tor", "vin", "wes"),
    "cyrillic": ("ба", "вен", "гор", "дан", "жел", "зор", "кор", "лин", "мар", "нов", "пет", "рос", "сел", "тор", "фил", "чер"),
}


def has_entity(text: Column) -> Column:
    """Whether a text holds an entity; false for null.

    A plain search rules out most texts before any of the patterns runs.
    """
    holds = lambda *kinds: text.rlike("|".join(f"(?:{PATTERNS[k]})" for k in kinds))
    word = reduce(Column.__or__, (F.lower(text).contains(w) for w in ("password", "token", "secret", "api_key")))
    found = (
        (text.rlike(r"\d[\d .()-]{5}") & holds("ip", "card", "phone"))
        | (text.rlike(r"[0-9A-Fa-f]:[0-9A-Fa-f]{0,4}:") & holds("ipv6"))
        | (text.contains("@") & holds("email"))
        | (text.contains("AKIA") & holds("key"))
        | (word & holds("secret"))
        | (text.rlike(r"[A-ZÀ-ÞА-Я]\p{L}{1,40}\.? [A-ZÀ-ÞА-Я]") & holds("surname", "given"))
    )
    return F.coalesce(found, F.lit(False))


def _kind(value: Column) -> Column:
    """The kind of a matched string, in the patterns' order."""
    given = F.coalesce(
        *(F.when(value.isin(*names), F.lit(f"given_{group}")) for group, names in GIVEN_NAMES.items()), F.lit(None)
    )
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"), "ip")
        .when(value.rlike(r"^[0-9A-Fa-f:]+:[0-9A-Fa-f:]+$"), "ipv6")
        .when(value.rlike(r"^\d{4}([ -]?)(\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})$"), "card")
        .when(value.rlike(r"^[+(\d][\d +().-]+$") & value.rlike(r"[ ().+-]"), "phone")
        .when(value.rlike("^AKIA[A-Z0-9]{16}$"), "key")
        .when(given.isNotNull(), given)
        .when(value.rlike(r"^\p{Lu}\p{Ll}+$") & value.rlike(r"\p{IsCyrillic}"), "surname_cyrillic")
        .when(value.rlike(r"^\p{Lu}\p{Ll}+$"), "surname_latin")
        .otherwise("secret")
    )


def _canonical(kind: Column, value: Column) -> Column:
    """What makes two spellings the same entity: the digits of a number, an address in lower case."""
    return F.when(kind.isin("phone", "card"), F.regexp_replace(value, r"\D", "")).when(kind.isin("email", "ipv6"), F.lower(value)).otherwise(value)


def _keyed(key: str, *parts: Column) -> Column:
    """Keyed hash of the parts, as hexadecimal text (two nested digests, as in HMAC)."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(f"{key}:inner"), *(p.cast("string") for p in parts)), 256)
    return F.sha2(F.concat(F.lit(f"{key}:outer"), inner), 256)


def _surrogate(key: str, kind: Column, canonical: Column, attempt: Column) -> Column:
    """A surrogate for each canonical entity, another one for each attempt."""
    seed = _keyed(key, kind, canonical, attempt)
    draw = lambda i, n: F.pmod(F.xxhash64(seed, i), F.lit(n)).cast("int")
    pick = lambda text, i: F.substring(F.lit(text), draw(i, len(text)) + 1, F.lit(1))
    chars = F.split(canonical, "")

    def same_class(c: Column, i: Column) -> Column:
        digit = F.when(c == "0", pick("0123456789", i)).otherwise(pick("123456789", i))
        return (
            F.when(c.between("0", "9"), digit)
            .when(c.between("a", "f"), pick("abcdef", i))
            .when(c.between("g", "z"), pick("ghijklmnopqrstuvwxyz", i))
            .when(c.between("A", "Z"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
            .otherwise(c)
        )

    redrawn = F.transform(chars, same_class)
    # A short entity may have no free surrogate of its length: later attempts are longer.
    more = F.when(attempt < 8, "").otherwise(F.substring(seed, F.lit(1), F.least(attempt - 7, F.lit(32)).cast("int")))
    keep_end = lambda n: F.transform(chars, lambda c, i: F.when(i >= F.size(chars) - n, c).otherwise(same_class(c, i)))
    top = F.length(F.substring_index(canonical, ".", -1)) + 1
    email = F.concat(more, F.array_join(keep_end(top), ""))
    ip = F.array_join(F.transform(F.split(canonical, r"\."), lambda _, i: (draw(i, 254) + 1).cast("string")), ".")
    country = F.greatest(F.length(canonical) - 10, F.lit(0))
    phone = F.array_join(F.transform(chars, lambda c, i: F.when(i < country, c).otherwise(same_class(c, i))), "")
    body = F.slice(redrawn, F.lit(1), F.size(chars) - 1)
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    weighted = F.transform(body, lambda c, i: F.when((F.size(chars) - i) % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int")))
    check = F.pmod(-F.aggregate(weighted, F.lit(0), lambda a, x: a + x), F.lit(10)).cast("string")
    out = (
        F.when(kind == "email", email)
        .when(kind == "ip", ip)
        .when(kind == "ipv6", F.array_join(redrawn, ""))
        .when(kind == "card", F.concat(F.array_join(body, ""), check))
        .when(kind == "phone", phone)
        .when(kind == "key", F.concat(F.lit("AKIA"), F.array_join(F.slice(redrawn, 5, 16), "")))
        .when(kind == "secret", F.concat(F.array_join(redrawn, ""), more))
    )
    for group, names in GIVEN_NAMES.items():
        # In keyed order each name stands for the one before: all differ, and none stays itself.
        order = sorted(names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        following = F.create_map(*[F.lit(n) for pair in zip(order, order[1:] + order[:1], strict=True) for n in pair])
        out = out.when(kind == f"given_{group}", following[canonical])
    for script, parts in _SYLLABLES.items():
        syllables = F.array(*map(F.lit, parts))
        name = F.concat(*(F.element_at(syllables, draw(F.lit(i), len(parts)) + 1) for i in range(4)))
        longer = F.array_join(F.transform(F.sequence(F.lit(1), attempt + 1), lambda i: F.element_at(syllables, draw(i + 9, len(parts)) + 1)), "")
        ending = F.when(canonical.rlike("[ая]$"), "ова").otherwise("ов") if script == "cyrillic" else F.lit("")  # by gender
        out = out.when(kind == f"surname_{script}", F.initcap(F.concat(name, F.when(attempt > 0, longer).otherwise(""), ending)))
    return out


def assign_surrogates(entities: DataFrame, key: str, max_attempts: int = 60) -> DataFrame:
    """Distinct surrogates for distinct ``kind`` and ``canonical``.

    Returns ``kind``, ``canonical`` and ``surrogate``. A surrogate that another entity of
    the kind has too, or that is itself an entity of the corpus, is drawn again; of two
    that meet, the entity first by name keeps it. Given names change places within their list.
    """
    shared_dir(entities.sparkSession)
    drawn = entities.select("kind", "canonical").distinct().withColumn("attempt", F.lit(0))
    for _ in range(max_attempts):
        drawn = drawn.withColumn("surrogate", _surrogate(key, F.col("kind"), F.col("canonical"), F.col("attempt"))).checkpoint()
        checked = drawn.filter(~F.col("kind").startswith("given"))
        claims = checked.select("kind", F.col("surrogate").alias("claim"), "canonical", F.lit(1).alias("drawn"))
        claims = claims.union(checked.select("kind", "canonical", "canonical", F.lit(0)))
        first = Window.partitionBy("kind", "claim").orderBy("drawn", "canonical")
        losers = (
            claims.withColumn("rank", F.row_number().over(first))
            .filter((F.col("drawn") == 1) & (F.col("rank") > 1))
            .select("kind", "canonical", F.lit(True).alias("again"))
            .checkpoint()
        )
        if losers.isEmpty():
            return drawn.drop("attempt")
        drawn = drawn.join(losers, ["kind", "canonical"], "left").select(
            "kind", "canonical", (F.col("attempt") + F.coalesce(F.col("again").cast("int"), F.lit(0))).alias("attempt")
        )
    raise RuntimeError(f"entities still share surrogates after {max_attempts} draws")


def _in_format_of(value: Column, digits: Column) -> Column:
    """``digits`` with the punctuation of ``value``."""
    chars = F.split(value, "")
    number = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(chars, lambda c, i: F.when(c.between("0", "9"), F.substring(digits, number(i), F.lit(1))).otherwise(c)), "")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and their number in ``n_replaced``.

    ``key`` is a secret: the same key gives the same surrogates, another one gives others.
    All other columns stay as they are; an ``n_replaced`` of the input is replaced. Null
    and empty texts stay, with 0. Repeated rows and null ids are allowed.
    """
    shared_dir(docs.sparkSession)
    columns = [c for c in docs.columns if c != "n_replaced"]
    rest = F.struct(*(F.col(c) for c in columns)).alias("row")
    personal = has_entity(F.col("text"))
    clean = docs.filter(~personal).select(*columns, F.lit(0).cast("long").alias("n_replaced"))
    touched = (
        docs.filter(personal)
        .select(rest, F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("values"))
        .withColumn("row_key", F.monotonically_increasing_id())
        .checkpoint()  # fixes the row keys
    )
    value = F.col("value")
    places = (
        touched.select("row_key", F.explode(F.array_distinct("values")).alias("value"))
        .withColumn("kind", _kind(value))
        .withColumn("canonical", _canonical(F.col("kind"), value))
    )
    replaced = F.when(F.col("kind").isin("phone", "card"), _in_format_of(value, F.col("surrogate"))).otherwise(F.col("surrogate"))
    surrogates = (
        places.join(assign_surrogates(places, key), ["kind", "canonical"])
        .groupBy("row_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("value", replaced.alias("surrogate")))).alias("surrogates"))
    )
    between = F.split(F.col("row.text"), ENTITY, -1)
    new = F.concat(F.transform("values", lambda v: F.element_at("surrogates", v)), F.array(F.lit("")))
    text = F.array_join(F.flatten(F.transform(F.arrays_zip(between.alias("a"), new.alias("b")), lambda x: F.array(x["a"], x["b"]))), "")
    done = touched.join(surrogates, "row_key").select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns),
        F.size("values").cast("long").alias("n_replaced"),
    )
    return clean.union(done)


def surrogate_key(spark: SparkSession) -> str:
    """The secret key of this cluster's surrogates.

    It is the setting ``spark.paysentry.surrogateKey`` or, without one, a random key that the first
    run keeps in the shared folder, so that later runs give the same surrogates.
    """
    if key := spark.conf.get("spark.paysentry.surrogateKey", None):
        return key
    path = f"{shared_dir(spark)}/paysentry/surrogate_key"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(secrets.token_hex(32),)], "key string").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()["key"]


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), surrogate_key(spark))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with surrogates in place of personal data; columns stay as they are."""
    return replace_personal_data(docs, surrogate_key(spark)).select(*docs.columns)
