"""Pseudonyms for personal data that keep its format and stay the same across documents.

Card numbers, phone numbers, national ids, network addresses, dates, mail addresses and access tokens are found and validated.
Each is replaced by another valid value of its kind with a Feistel network: the value is cut in two parts, and in
turn each part is shifted by a keyed digest of the other. That is a permutation, so different values
get different pseudonyms, and whoever holds the key can link equal values but nobody can
read them. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.sources.tables import table_path

ROUNDS = 10

# A name is only looked for from the start of a run of its characters, so that long runs take no longer than others.
EMAIL = r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
TOKEN = r"(?<=(?i:token|key|secret|password) {0,2}[=:] {0,2}[\"']{0,1})[0-9A-Za-z]{20,64}"
# International numbers after a plus sign or 00, and national ones with an area code: in brackets, of three digits before three and
# four, or after a 0. Without a plus sign, only separators tell a phone number from other numbers.
PHONE = (
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}[ .-]?\d{3,4}"
    r"|(?:\+|00)[1-9]\d{0,2}[ .-]?(?:\(0\))?(?:(?<=[ .)-])\(?\d{1,4}\)?[ ./-]?\d{3,4}[ .-]?\d{3,5}|\d(?:[ .-]\d\d){4})"
    r"|(?<!\d[.-])(?:(?:1[ .-])?(?:\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}|\d{3}(?<dash>[.-])\d{3}\k<dash>\d{4}|[2-9]\d\d [2-9]\d\d[ -]\d{4})"
    r"|\(0\d{1,4}\) ?\d{3,4}[ -]?\d{2,5}|0[1-9]\d{0,3}(?:[ /]\d{6,8}|-\d{6,8}|[ /-]\d{3,4}[ -]\d{3,4})|0[1-9](?:[ .]\d\d){4})(?![.-]\d)"
)
DATE = r"\d{4}-\d\d-\d\d|\d\d(?<dot>[./])\d\d\k<dot>\d{4}"
ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
NATIONAL_ID = r"\d{3}-\d\d-\d{4}"
CARD = r"\d(?:[ -]?\d){12,18}"
# Card numbers as they are usually grouped, also where other numbers stand beside them, and any other grouping that stands alone.
CARDS = (
    r"\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19}",
    r"\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>(?:\d{4}\k<gap>)?\d{1,3}",
    rf"(?<!\d[ -]){CARD}(?![ -]?\d)",
)
BEFORE, AFTER = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
OTHERS = rf"{TOKEN}|{PHONE}|{DATE}|{ADDRESS}|{NATIONAL_ID}|{EMAIL}"

# Dates from 1900 to 2099 are 17 * 4297 days.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)


def _digest(key: Column, kind: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), value.cast("string")), 256)


def permute(number: Column, high: Column, low: Column, key: Column, kind: str) -> Column:
    """Permute the numbers from 0 to ``high * low`` - 1."""

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        other = F.when(even, state["b"]).otherwise(state["a"])
        shift = F.conv(F.substring(_digest(key, kind, i, other), 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(even, (state["a"] + shift) % high).otherwise(state["a"]).alias("a"),
            F.when(even, state["b"]).otherwise((state["b"] + shift) % low).alias("b"),
        )

    start = F.struct(F.call_function("div", number, low).alias("a"), (number % low).alias("b"))
    turns = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(turns, start, turn, lambda state: state["a"] * low + state["b"])


def permute_digits(digits: Column, key: Column, kind: str) -> Column:
    """Permute strings of 2 to 18 digits of one length."""
    power = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    half = F.call_function("div", F.length(digits), F.lit(2)).cast("int")
    number = permute(digits.cast("long"), power(F.length(digits) - half), power(half), key, kind)
    return F.lpad(number.cast("string"), F.length(digits), F.lit("0"))


def permute_characters(text: Column, key: Column, kind: str, letters: int = 26) -> Column:
    """Permute strings that have the same kinds of characters in the same places.

    Digits stay digits and a letter stays a letter of its case, among the first ``letters`` of the
    alphabet. Other characters do not change.
    """

    def moved(part: Column, digest: Column) -> Column:
        def move(char: Column, i: Column) -> Column:
            shift = F.conv(F.substring(digest, (i * 4) % 60 + 1, F.lit(4)), 16, 10).cast("int")
            within = lambda first, size: F.char((F.ascii(char) - ord(first) + shift) % size + ord(first))
            return (
                F.when(char.between("0", "9"), within("0", 10))
                .when(char.between("a", "z"), within("a", letters))
                .when(char.between("A", "Z"), within("A", letters))
                .otherwise(char)
            )

        return F.array_join(F.transform(F.split(part, ""), move), "")

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        part, other = F.when(even, state["a"]).otherwise(state["b"]), F.when(even, state["b"]).otherwise(state["a"])
        new = moved(part, _digest(key, kind, i, other))
        return F.struct(F.when(even, new).otherwise(state["a"]).alias("a"), F.when(even, state["b"]).otherwise(new).alias("b"))

    half = F.call_function("div", F.length(text), F.lit(2)).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda state: F.concat(state["a"], state["b"]))


def check_digit(digits: Column) -> Column:
    """The digit that completes a card number, by Luhn's rule."""
    chars = F.split(F.reverse(digits), "")
    doubled = F.transform(chars, lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda sum_, n: sum_ + F.when(n > 9, n - 9).otherwise(n))
    return ((10 - total % 10) % 10).cast("string")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(value: Column, digits: Column) -> Column:
    """Put ``digits`` in the place of the digits of ``value``, from the right."""
    start = F.struct(F.lit("").alias("out"), F.length(digits).alias("left"))

    def put(state: Column, char: Column) -> Column:
        new = F.when((char.between("0", "9")) & (state["left"] > 0), F.substring(digits, state["left"], F.lit(1)))
        return F.struct(F.concat(F.coalesce(new, char), state["out"]).alias("out"), (state["left"] - new.isNotNull().cast("int")).alias("left"))

    return F.aggregate(F.split(F.reverse(value), ""), start, put, lambda state: state["out"])


def _card_body(value: Column) -> Column:
    return F.substring(_digits(value), F.lit(1), F.length(_digits(value)) - 1)


def card_numbers(text: Column) -> Column:
    """The valid card numbers in a text, as they are written there."""
    # A lookahead takes no text, so a number is tried from each of its groups.
    found = [F.regexp_extract_all(text, F.lit(rf"{BEFORE}(?=({card}){AFTER})"), F.lit(1)) for card in CARDS]
    valid = F.filter(F.array_distinct(F.concat(*found)), lambda card: check_digit(_card_body(card)) == F.right(card, F.lit(1)))
    return F.when(text.rlike(CARD), valid).otherwise(F.array().cast("array<string>"))


def personal(cards: Column) -> Column:
    """The pattern of personal data in a text that holds these card numbers."""
    known = F.concat(F.lit(f"{BEFORE}(?:"), F.array_join(cards, "|"), F.lit(f"|{OTHERS}){AFTER}"))
    return F.when(F.size(cards) > 0, known).otherwise(F.lit(f"{BEFORE}(?:{OTHERS}){AFTER}"))


def _card(value: Column, key: Column) -> Column:
    new = permute_digits(_card_body(value), key, "card")
    return _refill(value, F.concat(new, check_digit(new)))


def _phone(value: Column, key: Column) -> Column:
    # The country code stays: it is all before the first separator, or the first digit. So does the 0 or 1 before an area code.
    country = F.regexp_extract(value, r"^(?:(?:\+|00)(?:\d{1,3}(?=[ .(-])|\d)|\(?0|1(?=[ .-]))", 0)
    local = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _refill(local, permute_digits(_digits(local), key, "phone")))


def _address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, part: n * 256 + part)
    half = F.lit(1 << 16).cast("long")
    new = permute(number, half, half, key, "address")
    octets = F.transform(F.array(*map(F.lit, (24, 16, 8, 0))), lambda bits: F.call_function("shiftright", new, bits) % 256)
    return F.when(F.array_max(parts) < 256, F.array_join(octets.cast("array<string>"), "."))


def _date(value: Column, key: Column) -> Column:
    """Year first, day first, or month first where the day can only be second."""
    as_date = lambda form: F.try_to_timestamp(value, F.lit(form)).cast("date")
    forms = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")
    high, low = (F.lit(n).cast("long") for n in DAY_PARTS)

    def moved(form: str) -> Column:
        day = F.datediff(as_date(form), F.lit(FIRST_DAY).cast("date")).cast("long")
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(day, high, low, key, "date").cast("int"))
        return F.when(day.between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1), F.date_format(new, form))

    return F.coalesce(*map(moved, forms))


def _mail_name(name: Column, key: Column) -> Column:
    """A name of the same length. Letters beyond a-z can't be permuted in place, so such names are drawn anew."""
    blocks = F.sequence(F.lit(0), F.call_function("div", F.length(name), F.lit(64)).cast("int"))
    digests = F.array_join(F.transform(blocks, lambda i: _digest(key, "name", i, name)), "")
    drawn = F.translate(F.substring(digests, F.lit(1), F.length(name)), "0123456789", "ghijklmnop")
    permuted = permute_characters(name, key, "mail")
    # A permutation may leave a short name as it is.
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    moved = F.translate(name, letters + letters.upper() + digits, letters[1:] + "a" + letters[1:].upper() + "A" + digits[1:] + "0")
    return F.when(name.rlike(r"[^\x00-\x7F]"), drawn).when(permuted == name, moved).otherwise(permuted)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of a value that :func:`personal` matches, or null if it is not valid."""
    kind = lambda pattern: value.rlike(f"^(?:{pattern})$")
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (
        F.when(F.contains(value, F.lit("@")), F.concat(_mail_name(name, key), F.lit("@"), domain))
        .when(kind(PHONE), _phone(value, key))
        .when(kind(DATE), _date(value, key))
        .when(kind(ADDRESS), _address(value, key))
        .when(kind(NATIONAL_ID), _refill(value, permute_digits(_digits(value), key, "id")))
        .when(kind(CARD), _card(value, key))
        .when(kind("[0-9a-fA-F]+"), permute_characters(value, key, "token", letters=6))
        .when(kind("[0-9A-Za-z]+"), permute_characters(value, key, "token"))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms that depend on the secret ``key``.

    Returns the columns of ``docs`` with the new ``text``, and ``n_replaced``, which replaces a column of that
    name. A number that fails its check, such as a card number with a wrong last digit or a date
    that does not exist, is no personal data and stays, as does a date outside 1900 to 2099.
    A null text stays null, with 0 replaced.
    """
    columns = [name for name in docs.columns if name != "n_replaced"]
    # Most texts hold nothing of the kind and are only searched once.
    # As a column, the key appears neither in the plan nor in Spark's event log.
    secret = F.broadcast(docs.sparkSession.createDataFrame([(key,)], "_key string"))
    rows = docs.select(*columns, personal(card_numbers(F.col("text"))).alias("_personal")).crossJoin(secret)
    rows = rows.withColumn("_found", F.regexp_extract_all("text", F.col("_personal"), F.lit(0)))
    rows = rows.withColumn("_new", F.transform("_found", lambda value: pseudonym(value, F.col("_key"))))
    between = F.split("text", F.col("_personal"), -1)
    values = F.zip_with("_found", "_new", lambda old, new: F.coalesce(new, old))
    text = F.array_join(F.flatten(F.zip_with(between, values, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    replaced = F.size(F.filter("_new", lambda new: new.isNotNull()))
    return rows.select(
        *(F.when(F.size("_found") > 0, text).otherwise(F.col("text")).alias("text") if name == "text" else name for name in columns),
        F.when(F.col("text").isNull(), 0).otherwise(replaced).cast("long").alias("n_replaced"),
    )


def document_pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms for personal data.

    Without a ``key``, a new random one is used, and values can be linked within this result only.
    """
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return pseudonymise(docs, key or secrets.token_hex(32))
