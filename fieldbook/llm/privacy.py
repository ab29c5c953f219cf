"""Replace personal data by surrogates that keep type, format, script and gender.

Found are e-mail addresses, phone numbers (international, and national ones with
separators), IPv4 addresses, payment cards (right issuer digits, length and
checksum), bank accounts (IBAN with its checksum), US social security numbers,
long hexadecimal secrets and names behind a title. Once a text has named a
person behind a title, further mentions by first name, surname or both are
replaced too.

A surrogate is derived from a secret key and the entity, so the same entity gets
the same surrogate in every document and nobody without the key can go back.
Digits stay digits, letters stay letters of their script and case, and cards and
bank accounts keep valid checksums. Names are replaced word by word: a surname
has one surrogate whoever bears it, and a first name one of its title's gender,
so a person named in full and by surname stays one person.

Distinct entities never share a surrogate, and no surrogate equals an entity of
the corpus: all distinct entities are checked against each other and against the
surrogates; those that collide try again. After a few attempts the candidates
grow longer, so a free one is always found.

Everything is built-in DataFrame functions. Only texts that hold an entity are
joined with their surrogates; frequent entities and copied texts are ordinary
join keys on which Spark can split a skewed partition.

Defined results: null and empty texts, and texts without an entity, stay as they
are. Texts of any length are searched whole. Repeated rows and equal texts change
alike. Other columns stay, whatever their names. An empty table gives no rows.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.files import stored

#: Titles that come before a name, by gender and script.
TITLES = {
    ("m", "latin"): "Mr Mister Sir Herr Herrn Monsieur Señor Don",
    ("f", "latin"): "Mrs Ms Miss Madam Frau Madame Mme Mademoiselle Señora Señorita Doña",
    ("m", "cyrillic"): "Господин г-н",
    ("f", "cyrillic"): "Госпожа г-жа",
    ("n", "latin"): "Dr Doctor Prof Professor",
}

#: First names for surrogates, by gender and script.
FIRST_NAMES = {
    ("m", "latin"): "Adam Alan Bruno Carl Daniel Eric Felix Hugo Ivan Jonas Leon Marco Oscar Paul Robin Simon",
    ("f", "latin"): "Alice Bella Clara Diana Elena Flora Greta Helen Irene Julia Laura Maria Nora Paula Rosa Sofia",
    ("m", "cyrillic"): "Антон Борис Виктор Денис Егор Игорь Максим Павел",
    ("f", "cyrillic"): "Алина Вера Дарья Елена Инна Марина Ольга Софья",
}

#: Parts that surnames of surrogates are made of, by script.
SURNAME_PARTS = {
    "latin": "bar bel cor dan del far gan hol kal kem lan lor mar mel nor pel ran rol sal sen tal tor val wen",
    "cyrillic": "бар вел гор дан кал лан мар нор пел рам сел тал",
}

#: A name such as Smith, O'Neil, McKay or Day-Lewis; a genitive s does not belong to it.
_NAME = r"\p{Lu}(?:(?:['’](?!s(?!\p{L}))|-)?\p{L})++"
_TITLE = "|".join(" ".join(TITLES.values()).split())

#: Phone numbers: with a country code and pairs of digits or longer groups; North American; with a leading zero.
_PHONES = (
    r"\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d(?:[ .-]\d{2}){4}(?!\d)",
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)",
    r"(?:1[ .-])?(?:\([2-9]\d{2}\)[ .-]?[2-9]\d{2}[ .-]|[2-9]\d{2}[ .-][2-9]\d{2}[.-])\d{4}(?![.-]?\d)",
    r"(?<!\d[ .-])(?:0[1-9](?:[ .-]\d{2}){4}|(?:\(0\d{2,4}\)|0\d{2,4})[ /-]\d{3,4}[ -]?\d{3,4})(?![ .-]?\d)",
)

#: Payment cards: 19 digits in a row, 16 in fours, 15 and 14 as 4-6-5 and 4-6-4, and 13.
_CARDS = (
    r"(?:4\d|5[06-8]|6\d)\d{17}",
    r"(?:4\d{3}|5[0-8]\d{2}|2[2-7]\d{2}|6\d{3}|35[2-8]\d|3(?:0[0-5]|[689]\d)\d)(?:[ -]?\d{4}){3}",
    r"3[47]\d{2}[ -]?\d{6}[ -]?\d{5}",
    r"3(?:0[0-5]|[689]\d)\d[ -]?\d{6}[ -]?\d{4}",
    r"4\d{12}",
)

#: What is looked for, by kind, as Java patterns.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+\-\p{L}\p{N}])[A-Za-z0-9._%+\-\p{L}\p{N}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "phone": rf"(?<![\d+])(?:{'|'.join(_PHONES)})",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Fa-f]*\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "card": rf"(?<!\d)(?:{'|'.join(_CARDS)})(?!\d)",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "person": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "name": rf"(?<!\p{{L}})(?:{_TITLE})\.? {_NAME}(?: {_NAME})?",
}
_INITIALS = "".join(sorted({title[0] for title in _TITLE.split("|")}))

#: All patterns in one. Most characters stand inside a word, where one look back rules out half of the kinds.
ANY = (
    rf"(?<![a-z])(?<!\p{{L}})(?:{PATTERNS['email']}|{PATTERNS['secret']}|{PATTERNS['account']}|(?=[{_INITIALS}]){PATTERNS['name']})"
    rf"|(?=[+(\d])(?:{PATTERNS['person']}|{PATTERNS['phone']}|{PATTERNS['card']}|{PATTERNS['address']})"
)

#: Every match of ``ANY`` holds a match of this, which is much faster to look for.
HINT = rf"[@\d]|[{_INITIALS}][\p{{L}}-]*+\.? \p{{Lu}}"


def entities(text: Column) -> Column:
    """All that looks like personal data, in order."""
    return F.regexp_extract_all(text, F.lit(ANY), F.lit(0))


def account_rest(value: Column) -> Column:
    """What the digits of a bank account number leave modulo 97; 1 if its checksum is right."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    digits = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(total: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (total * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.split(digits, ""), F.lit(0), add)


def kind_of(value: Column) -> Column:
    """The entity's kind; null for digits that only look like a card or an account."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        matches = F.regexp_like(value, F.lit(f"^(?:{pattern})$"))
        if name == "card":
            matches &= F.call_function("luhn_check", F.regexp_replace(value, r"\D", ""))
        if name == "account":
            matches = F.when(matches, account_rest(value) == 1)
        kind = F.when(matches, F.lit(name)).otherwise(kind)
    return kind


def name_words(name: Column) -> Column:
    """The words of a name behind its title, each as its role (m, f, n or last), a blank and the word."""
    parts = F.split(name, " ")
    gender = F.lit("n")
    for (own, _), titles in TITLES.items():
        gender = F.when(F.regexp_replace(parts[0], r"\.$", "").isin(titles.split()), F.lit(own)).otherwise(gender)
    last = F.concat(F.lit("last "), F.element_at(parts, -1))
    return F.when(F.size(parts) == 3, F.array(F.concat_ws(" ", gender, parts[1]), last)).otherwise(F.array(last))


def with_surrogate(entities: DataFrame, key: str) -> DataFrame:
    """Add a candidate for each entity (kind, value, attempt); another attempt gives another candidate."""
    kind, value, attempt, digest = (F.col(x) for x in ("kind", "value", "attempt", "_digest"))
    entities = entities.withColumn("_digest", F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 256))
    extra = F.greatest(attempt - 5, F.lit(0))  # characters that the candidate is longer than the entity

    def draw(at: Column | int, below: int) -> Column:
        start = (F.lit(at) if isinstance(at, int) else at) * 3 % 58 + 1
        return (F.conv(F.substr(digest, start, F.lit(6)), 16, 10).cast("long") % below).cast("int")

    def letters(first: str, last: str, at: Column) -> Column:
        return F.substr(F.lit("".join(map(chr, range(ord(first), ord(last) + 1)))), draw(at, ord(last) - ord(first) + 1) + 1, F.lit(1))

    def more(alphabet: str) -> Column:
        return F.substr(F.translate(F.reverse(digest), "0123456789abcdef", alphabet), F.lit(1), extra)

    def scrambled(text: Column) -> Column:
        """Every letter and digit replaced by another of its sort."""

        def other(char: Column, at: Column) -> Column:
            new = char
            for first, last in ("09", "az", "AZ", "ая", "АЯ", "αω"):
                new = F.when(char.between(first, last), letters(first, last, at)).otherwise(new)
            return new

        return F.array_join(F.transform(F.split(text, ""), other), "")

    def picked(words: str, at: int) -> Column:
        options = words.split()
        return F.get(F.array(*map(F.lit, options)), draw(at, len(options)))

    body = scrambled(F.regexp_replace(value, r"\d$", ""))
    card = F.concat(F.substr(value, F.lit(1), F.lit(1)), F.substr(body, F.lit(2)))
    card = F.array_max(
        F.transform(
            F.array(*(F.lit(str(d)) for d in range(10))),
            lambda d: F.when(F.call_function("luhn_check", F.regexp_replace(F.concat(card, d), r"\D", "")), F.concat(card, d)),
        )
    )
    country, account = F.substr(value, F.lit(1), F.lit(2)), scrambled(F.substr(value, F.lit(5)))
    check = F.lpad((98 - account_rest(F.concat(country, F.lit("00"), account))).cast("string"), 2, "0")
    octets = F.transform(
        F.split(value, r"\."),
        lambda x, i: F.when(attempt > 7, draw(i, 254) + 1)
        .when(F.length(x) == 1, draw(i, 9) + 1)
        .when(F.length(x) == 2, draw(i, 90) + 10)
        .otherwise(draw(i, 155) + 100)
        .cast("string"),
    )
    name = F.lit(None).cast("string")
    for script, endings, vowels in (("latin", ("o", "a"), "aeiouaeioulnrsmt"), ("cyrillic", ("", "а"), "аеиоуаеиоулнрсмт")):
        made = F.concat(*(picked(SURNAME_PARTS[script], at) for at in range(1, 5)), more(vowels))
        short = F.concat(*(picked(SURNAME_PARTS[script], at) for at in range(1, 3)), more(vowels))
        word = F.when(kind == "last", F.initcap(made))
        for gender, ending in zip("mf", endings):
            own = kind == gender if gender == "f" else kind.isin("m", "n")
            word = word.when(own & (attempt == 0), picked(FIRST_NAMES[gender, script], 0)).when(own, F.initcap(F.concat(short, F.lit(ending))))
        is_cyrillic = F.regexp_like(value, F.lit(r"^\p{IsCyrillic}"))
        name = F.when(is_cyrillic if script == "cyrillic" else ~is_cyrillic, word).otherwise(name)
    secret = F.substr(F.concat(digest, F.sha2(digest, 256)), F.lit(1), F.length(value))
    email = F.concat(more("abcdefghijklmnop"), scrambled(F.regexp_extract(value, r"^(.*)\.", 1)), F.regexp_extract(value, r"\.[^.]*$", 0))
    phone = F.concat(F.regexp_extract(value, r"^(?:\+\d)?", 0), scrambled(F.regexp_replace(value, r"^\+\d", "")), more("0123456789012345"))
    person = F.concat(draw(0, 565) + 101, F.lit("-"), draw(1, 89) + 10, F.lit("-"), draw(2, 8999) + 1000, more("0123456789012345"))
    new = (
        F.when(kind == "email", email)
        .when(kind == "phone", phone)
        .when(kind == "secret", F.when(value == F.upper(value), F.upper(secret)).otherwise(secret))
        .when(kind == "card", card)
        .when(kind == "account", F.concat(country, check, account))
        .when(kind == "person", person)
        .when(kind == "address", F.array_join(octets, "."))
        .otherwise(name)
    )
    return entities.withColumn("surrogate", new).drop("_digest")


def assign_surrogates(spark: SparkSession, entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate): one distinct surrogate per distinct entity (entity, kind, value), none of them an entity's value."""
    entities = stored(spark, entities, "entities")
    waiting, rounds = entities.withColumn("attempt", F.lit(0)), []
    real = entities.select(F.col("value").alias("surrogate"))
    while True:
        tried = with_surrogate(waiting, key)
        free = reduce(lambda t, taken: t.join(taken.select("surrogate"), "surrogate", "left_anti"), [real, *rounds], tried)
        won = free.groupBy("surrogate").agg(F.min("entity").alias("entity"))
        tried = stored(spark, waiting.join(won, "entity", "left"), "surrogates")
        rounds.append(tried.where("surrogate is not null"))
        waiting = tried.where("surrogate is null").select("entity", "kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, rounds).select("entity", "surrogate")


def replace_entities(spark: SparkSession, documents: DataFrame, key: str) -> DataFrame:
    """All rows and columns, with personal data in ``text`` replaced.

    Looking for entities is most of the work, so the rows that hold some are written once with what was found.
    """
    holds = F.coalesce(F.regexp_like("text", F.lit(HINT)) & F.regexp_like("text", F.lit(ANY)), F.lit(False))
    touched = documents.where(holds).select(
        F.struct("*").alias("row"), F.xxhash64("text").alias("key"), entities(F.col("text")).alias("found")
    )
    touched = stored(spark, touched, "found-entities")
    found = touched.select("key", F.explode("found").alias("value")).distinct()
    kinds = found.select("value").distinct().withColumn("kind", kind_of(F.col("value"))).where("kind is not null")
    own = F.array(F.col("value"))
    kinds = kinds.withColumn("entity", F.explode(F.when(F.col("kind") == "name", name_words(F.col("value"))).otherwise(own)))
    is_name, word = F.col("kind") == "name", F.split("entity", " ")
    distinct = kinds.select(
        "entity", F.when(is_name, word[0]).otherwise(F.col("kind")).alias("kind"), F.when(is_name, word[1]).otherwise(F.col("entity")).alias("value")
    ).distinct()
    pairs = found.join(kinds.select("value", "entity", is_name.alias("named")), "value").join(assign_surrogates(spark, distinct, key), "entity")
    by_text = pairs.select("key", "entity", "surrogate", "named").distinct().groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("new"),
        F.sort_array(F.collect_set(F.when(F.col("named"), F.struct(F.split("entity", " ")[1].alias("word"), "surrogate")))).alias("names"),
    )
    pieces = F.arrays_zip(F.split("row.text", ANY, -1).alias("before"), F.col("found").alias("old"))

    def renewed(old: Column) -> Column:
        """The found text with its surrogate; a name keeps its title."""
        words = F.transform(name_words(old), lambda x: F.try_element_at("new", x))
        named = F.concat_ws(" ", F.split(old, " ")[0], F.array_join(words, " "))
        return F.coalesce(F.try_element_at("new", old), F.when(F.try_element_at("new", name_words(old)[0]).isNotNull(), named), old, F.lit(""))

    def mentions_renewed(text: Column) -> Column:
        """Text between the entities, with the words of names that the same document holds replaced."""
        def one(text: Column, name: Column) -> Column:
            return F.regexp_replace(text, F.concat(F.lit(r"(?<!\p{L})"), name["word"], F.lit(r"(?!\p{L})")), name["surrogate"])

        return F.when(F.size("names") > 0, F.aggregate("names", text, one)).otherwise(text)

    text = F.array_join(F.transform(pieces, lambda piece: F.concat(mentions_renewed(piece["before"]), renewed(piece["old"]))), "")
    changed = touched.join(by_text, "key", "left").select(F.col("row").withField("text", text).alias("row"))
    return changed.select("row.*").unionByName(documents.where(~holds))


def surrogate_key(spark: SparkSession) -> str:
    """The secret key in the setting ``spark.fieldbook.surrogateKey``; without one, a new key that nobody knows.

    Set it to give the same entities the same surrogates in several runs.
    """
    return spark.conf.get("spark.fieldbook.surrogateKey", None) or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_entities(spark, spark.read.parquet(f"{base_dir}/documents.parquet"), surrogate_key(spark))
