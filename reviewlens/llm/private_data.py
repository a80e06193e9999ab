"""Replaces personal data and secrets in text by surrogates.

Email and network addresses, telephone and card numbers, access keys and titled
names get a replacement of the same kind and form. A name found behind a title is
replaced wherever else it stands in the text, word by word, so a surname or given name
alone gets what it gets in the full name. A replacement depends on a
secret key and the thing that is named, so all mentions of one person, number or
address stay alike throughout the corpus, however they are written. Replacements
are checked against each other and against all real values, so different things
stay different and nobody else's data appears by accident.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import saved

MALE = "Mr|Herr|Señor|Monsieur|Г-н|господин"
FEMALE = "Mrs|Ms|Miss|Frau|Señora|Madame|Г-жа|госпожа"
#: Letters that belong together, as in O'Neill; an 's, 'd, 'll or 've behind a name is none of it.
LETTERS = r"[\p{L}\p{M}]++(?:['’](?!(?i:s|d|ll|ve)(?!\p{L}))[\p{L}\p{M}]++)*+"
#: What may stand before a word of a name: up to eight initials and particles as in van der Berg.
BEFORE = r"(?:\p{Lu}(?:\. ?| )|(?:v[ao]n(?: de[nmr]?)?|de(?: l[ao]s?)?|de[ls]|d[aiu]|dos|bin|ibn|al|el|te[nr]) |[dl]['’]){0,8}"
NAME = rf"{BEFORE}(?=\p{{Lu}}[\p{{L}}\p{{M}}'’-])(?![JS]r(?!\p{{L}})){LETTERS}(?:-{LETTERS})*+"
#: The words of a name that are replaced: not its initials and particles.
NAME_WORD = (
    r"(?:(?<=-)|(?<![\p{L}\p{M}])(?=\p{Lu}))(?!(?i:v[ao]n|de[lmnrs]?|d[aiu]|dos|l[ae]s?|los|[ae]l|bin|ibn|te[nr])[ -])"
    rf"(?=[\p{{L}}\p{{M}}'’]{{2}}){LETTERS}"
)
EDGE = r"(?<![\p{L}\p{N}])"
#: One alternative for each kind. All start at the edge of a word, which is looked for once, and those
#: for long runs don't go back, so that text without mentions costs little.
NUMBERS_AND_ADDRESSES = (
    r"[\p{L}\p{N}_.+%-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    r"|(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
    r"|(?=[A-Za-z]*+\d)(?=\d*+[A-Za-z])[A-Za-z0-9]{20,}+"
    r"|\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)"
    r"|\d{3}-\d{2}-\d{4}(?![\d-])"
)
#: A titled name has six words at most, so that a heading or list in capitals isn't taken for one.
MENTION = rf"{EDGE}(?:{NUMBERS_AND_ADDRESSES}|(?:{MALE}|{FEMALE})\.? {NAME}(?: {NAME}){{0,5}}+)"
#: An initial: behind a title, with a full stop, or a letter that is no word.
INITIAL = rf"(?:(?<=(?:{MALE}|{FEMALE})\.? )\p{{Lu}}|\p{{Lu}}(?=\.)|[B-HJ-Z])(?=[. ] ?{BEFORE}"
#: Capital letters by alphabet; an initial is replaced by another one of its own.
CAPITALS = [[c for c in map(chr, range(*ends)) if c.isupper()] for ends in ((65, 91), (0xC0, 0x180), (0x370, 0x400), (0x400, 0x530))]
#: Stands in for a secret key of one's own, without which surrogates can be recomputed by anyone.
DEFAULT_KEY = "change this key in production"
#: Tries to find a free replacement. They run out only where a form has hardly any free values left.
MOST_TRIES = 50


def name_words(mention: Column) -> Column:
    """The words of a titled name, in lower case."""
    return F.transform(F.regexp_extract_all(F.regexp_replace(mention, r"^\S+ ", ""), F.lit(NAME_WORD), F.lit(0)), F.lower)


def mention_pattern(names: Column) -> Column:
    """Finds all that is replaced in a text with those ``names`` (words in lower case)."""
    some = F.concat(F.lit("(?iu:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    named = F.concat(F.lit(f"|{INITIAL}"), some, F.lit(r")|(?:(?=\p{Lu})|(?<=-))"), some)
    return F.concat(F.lit(f"{EDGE}(?:{NUMBERS_AND_ADDRESSES}"), F.when(F.array_size(names) > 0, named).otherwise(""), F.lit(")"))


def other_initial(letter: Column, key: str) -> Column:
    """Another capital letter for each, different ones for different letters."""
    by = int(hashlib.sha256(key.encode()).hexdigest(), 16)
    turned = [c[(i + 1 + by % (len(c) - 1)) % len(c)] for c in CAPITALS for i in range(len(c))]
    return F.translate(letter, "".join(x for c in CAPITALS for x in c), "".join(turned))


def kind_of(mention: Column) -> Column:
    """email, ip, initial, name (a word of one), key, card (13 digits or more) or phone (other numbers)."""
    return (
        F.when(mention.contains("@"), "email")
        .when(mention.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "ip")
        .when(mention.rlike(r"^\p{Lu}$"), "initial")
        .when(~mention.rlike(r"\d"), "name")
        .when(mention.rlike("[A-Za-z]"), "key")
        .when(F.length(F.regexp_replace(mention, r"\D", "")) >= 13, "card")
        .otherwise("phone")
    )


def value_of(kind: Column, mention: Column) -> Column:
    """What is named, without the way it is written: digits of a number, a name in lower case."""
    return (
        F.when(kind.isin("email", "name"), F.lower(mention))
        .when(kind.isin("card", "phone"), F.regexp_replace(mention, r"\D", ""))
        .otherwise(mention)
    )


def surrogate(kind: Column, value: Column, tries: Column, key: str) -> Column:
    """The replacement of ``value`` at the given try, in the form of ``value``.

    Numbers keep their length and first digit, card numbers also whether their check
    digit is right. Names are invented in the alphabet of the original, and women's given
    names (kind ``woman``) end in a.
    """
    noise = F.sha2(F.concat_ws("|", F.lit(key), kind, value, tries.cast("string")), 512)
    digits = F.translate(noise, "abcdef", "172839")
    letters = F.when(value.rlike("^[0-9A-Fa-f]+$"), F.translate(noise, "0123456789", "fedcbafedc")).otherwise(
        F.translate(noise, "0123456789abcdef", "bcdfghjklmnpqrst")
    )

    def valid(number: Column) -> Column:
        return F.call_function("luhn_check", number)

    def pick(source: Column, i: Column) -> Column:
        return F.substr(source, i % 128 + 1, F.lit(1))

    def shaped(text: Column) -> Column:
        def swap(c: Column, i: Column) -> Column:
            return (
                F.when(c.rlike(r"\p{Nd}"), pick(digits, i))
                .when(c.rlike(r"\p{Lu}"), F.upper(pick(letters, i)))
                .when(c.rlike(r"\p{L}"), pick(letters, i))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(text, ""), swap), "")

    def number(i: int, most: int) -> Column:
        return F.conv(F.substr(noise, F.lit(i), F.lit(4)), 16, 10).cast("long") % most

    def name(syllables: int, end: Column) -> Column:
        cyrillic = value.rlike(r"\p{IsCyrillic}")
        consonants = F.when(cyrillic, "бвгдзклмнпрстф").otherwise("bvgdzklmnprstf")
        vowels = F.when(cyrillic, "аеиоу").otherwise("aeiou")
        parts = []
        for i in range(syllables):
            at = 1 + 8 * i
            parts += [F.substr(consonants, number(at, 14) + 1, F.lit(1))]
            parts += [F.substr(vowels, number(at + 4, 5) + 1, F.lit(1))]
        ending = F.when(cyrillic, F.translate(end, "an", "ан")).otherwise(end)
        return F.concat(*parts, ending)

    long_number = F.concat(F.left(value, F.lit(1)), F.substr(digits, F.lit(2), F.length(value) - 2))
    fitting = F.filter(
        F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: valid(F.concat(long_number, d)) == valid(value)
    )
    last = F.get(fitting, number(100, 1000) % F.greatest(F.array_size(fitting), F.lit(1)))
    host = F.concat(F.left(letters, F.lit(8)), F.lit(".example."), F.regexp_extract(value, r"(com|net|org)$", 1))
    return (
        F.when(kind == "email", F.concat(shaped(F.substring_index(value, "@", 1)), F.lit("@"), F.rtrim(host, F.lit("."))))
        .when(kind == "ip", F.concat_ws(".", number(1, 223) + 1, number(5, 256), number(9, 256), number(13, 256)))
        .when(kind.isin("name", "woman"), name(4, F.when(kind == "woman", "a").otherwise("n")))
        .when(kind == "key", shaped(value))
        .when(kind == "card", F.concat(long_number, last))
        .otherwise(F.concat(F.left(value, F.lit(1)), F.substr(digits, F.lit(2), F.length(value) - 1)))
    )


def written(kind: Column, mention: Column, replacement: Column) -> Column:
    """``replacement`` written the way ``mention`` is: with its capitals, or spaces and signs between digits."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    filled = F.aggregate(
        F.split(mention, ""),
        start,
        lambda done, c: F.when(
            c.rlike(r"\d"),
            F.struct(F.concat(done["text"], F.substr(replacement, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))),
        lambda done: done["text"],
    )
    return (
        F.when(kind.isin("card", "phone"), filled)
        .when(kind.isin("email", "name", "woman") & (mention == F.upper(mention)), F.upper(replacement))
        .when(kind.isin("name", "woman") & (mention != F.lower(mention)), F.initcap(replacement))
        .otherwise(replacement)
    )


def assign(values: DataFrame, key: str) -> DataFrame:
    """A replacement for each distinct ``kind`` and ``value`` that no other one and no real value has.

    Of those that clash, the first to have had the replacement keeps it and the
    others try again.
    """
    real = values.select("kind", "value", F.col("value").alias("replacement"), F.lit(-1).alias("tries"))
    tried = values.withColumn("tries", F.lit(0))
    among = F.when(F.col("kind") == "woman", "name").otherwise(F.col("kind"))  # a given name can be another's surname
    order = Window.partitionBy(among, "replacement").orderBy("tries", "value")
    for _ in range(MOST_TRIES):
        named = tried.withColumn("replacement", surrogate(F.col("kind"), F.col("value"), F.col("tries"), key))
        placed = named.unionByName(real).withColumn("place", F.row_number().over(order)).filter("tries >= 0")
        named = saved(placed)
        if named.filter("place > 1").isEmpty():
            break
        tried = named.select("kind", "value", (F.col("tries") + (F.col("place") > 1).cast("int")).alias("tries"))
    return named.select("kind", "value", "replacement")


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every mention in ``text`` replaced; ``n_chars``, if there is one, is brought up to date.

    Rows keep their other columns, and rows without a mention (null and empty text
    too) stay as they are. Only texts with mentions are moved, to meet their list of
    replacements; equal lists are made once.
    """
    titled = F.filter("found", lambda m: m.rlike(rf"^(?:{MALE}|{FEMALE})\.? "))
    found = docs.select(F.struct(*docs.columns).alias("doc"), F.regexp_extract_all("text", F.lit(MENTION), F.lit(0)).alias("found"))
    marked = found.filter(F.array_size("found") > 0).withColumn("titled", titled)
    marked = marked.withColumn("pattern", mention_pattern(F.array_distinct(F.flatten(F.transform("titled", name_words)))))
    again = F.when(F.array_size("titled") > 0, F.regexp_extract_all("doc.text", F.col("pattern"), F.lit(0))).otherwise(F.col("found"))
    marked = saved(marked.withColumn("found", again))
    people = marked.select(F.explode("titled").alias("name")).distinct()
    given = people.select(F.col("name").rlike(rf"^(?:{FEMALE})\.? ").alias("her"), name_words(F.col("name")).alias("words"))
    given = given.filter(F.array_size("words") > 1).select("her", F.explode(F.slice("words", 1, F.array_size("words") - 1)).alias("value"))
    women = given.groupBy("value").agg(F.min("her").alias("her")).filter("her").select("value", F.lit("name").alias("kind"), "her")
    lists = marked.select("found").distinct()
    each = lists.select("found", F.posexplode("found").alias("at", "mention"))
    mentions = each.select("mention").distinct().withColumn("kind", kind_of(F.col("mention")))
    mentions = mentions.withColumn("value", value_of(F.col("kind"), F.col("mention"))).join(women, ["kind", "value"], "left")
    mentions = saved(mentions.withColumn("kind", F.when(F.col("her"), "woman").otherwise(F.col("kind"))).drop("her"))
    values = mentions.filter("kind != 'initial'").select("kind", "value").distinct()
    new = F.when(F.col("kind") == "initial", other_initial(F.col("mention"), key)).otherwise(
        written(F.col("kind"), F.col("mention"), F.col("replacement"))
    )
    replaced = mentions.join(assign(values, key), ["kind", "value"], "left").select("mention", new.alias("replacement"))
    answers = saved(
        each.join(replaced, "mention")
        .groupBy("found")
        .agg(F.sort_array(F.collect_list(F.struct("at", "replacement")))["replacement"].alias("replacements"))
    )
    between = F.split("doc.text", F.col("pattern"), -1)
    text = F.array_join(
        F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get("replacements", i), F.lit("")))), ""
    )
    marked = marked.join(answers, "found", "left").select("doc", text.alias("new"))
    new = {"text": F.col("new")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("new").cast(docs.schema["n_chars"].dataType)
    marked = marked.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
    return found.filter(F.coalesce(F.array_size("found"), F.lit(0)) == 0).select("doc.*").unionByName(marked)


def private_data_replaced(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """All documents with personal data and secrets replaced."""
    return replace_private(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
