"""Format-preserving pseudonyms for personal data in texts.

Validated numbers and dates are permuted inside their own format by a keyed Feistel
network: a card number stays a card number with a right check digit, an address stays
an address, a date stays a date. The same value gets the same pseudonym everywhere,
so documents stay linked, and different values never fall together. Mail names and
secrets are no numbers; theirs are letters and digits drawn from a keyed digest.

What is recognised: mail addresses, whose domain stays; card numbers of 13 to 19
digits with a right Luhn digit; IPv4 addresses; telephone numbers with a country code
or a bracketed area code; social security numbers written 3-2-4; ISO and day-first
dates that exist, from 1900 to mid-2079; and secrets of 32 or more hexadecimal digits.
Everything else, including a number that fails its test, is left as it is.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Without repeated groups, which would exhaust the stack on a very long address.
_MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
_PART = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ADDRESS = rf"(?:{_PART}\.){{3}}{_PART}"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d){7,12}"
_SECRET = r"[0-9a-f]{32,}|[0-9A-F]{32,}"
_ISO_DATE, _DAY_FIRST = r"\d{4}-\d{2}-\d{2}", r"\d{2}/\d{2}/\d{4}"
_SSN = r"\d{3}-\d{2}-\d{4}"
_CARD = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
#: A value begins and ends outside longer words and numbers.
_ANY = (rf"{_MAIL}|(?<![\w.]){_ADDRESS}(?!\w|\.\d)"
        rf"|(?<!\w)(?:{_PHONE}|{_SECRET}|{_ISO_DATE}|{_DAY_FIRST}|{_SSN}|{_CARD})(?!\w)")


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def feistel(value: Column, low: Column, high: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers below ``low * high``. The two halves are changed
    in turn, each by a draw from the other, so every round can be undone."""
    quotient = F.call_function("div", value, low)

    def step(halves: Column, turn: Column) -> Column:
        a, b = halves["a"], halves["b"]
        even = turn % 2 == 0
        other = F.when(even, b).otherwise(a)
        draw = F.conv(F.substring(_digest(key, F.lit(kind), high, turn, other), 1, 15), 16, 10).cast("bigint")
        return F.struct(F.when(even, (a + draw % high) % high).otherwise(a).alias("a"),
                        F.when(even, b).otherwise((b + draw % low) % low).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(quotient.alias("a"), (value % low).alias("b")),
                       step, lambda h: h["a"] * low + h["b"])


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of 2 to 18 digits permuted among those of its length."""
    size = F.length(digits)
    half = F.floor(size / 2)
    power = lambda n: F.pow(F.lit(10), n).cast("bigint")
    return F.lpad(feistel(digits.cast("bigint"), power(half), power(size - half), key, kind).cast("string"), size, F.lit("0"))


def _refill(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("made"), F.lit(1).alias("next"))
    return F.aggregate(
        F.split(pattern, ""), start,
        lambda s, c: F.when(c.rlike("[0-9]"), F.struct(F.concat(s["made"], F.substr(digits, s["next"], F.lit(1))).alias("made"),
                                                       (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["made"], c).alias("made"), s["next"].alias("next"))),
        lambda s: s["made"])


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    last = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))
    return F.when(F.call_function("luhn_check", digits), _refill(value, F.concat(body, last[0].cast("string"))))


def _address(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"), lambda n, part: n * 256 + part.cast("bigint"))
    made = feistel(number, F.lit(65536).cast("bigint"), F.lit(65536).cast("bigint"), key, "address")
    return F.array_join(F.transform(F.array(*[F.lit(n) for n in (24, 16, 8, 0)]),
                                    lambda n: F.call_function("shiftright", made, n).bitwiseAND(F.lit(255)).cast("string")), ".")


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substr(value, F.length(country) + 1)
    return F.concat(country, _refill(rest, permuted_digits(F.regexp_replace(rest, "[^0-9]", ""), key, "phone")))


def _date(value: Column, key: str, form: str) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit("1900-01-01").cast("date")).cast("bigint")
    half = F.lit(256).cast("bigint")
    made = F.date_add(F.lit("1900-01-01").cast("date"), feistel(day, half, half, key, "date").cast("int"))
    return F.when(day.between(0, 65535), F.date_format(made, form))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one recognised value; the value itself if it fails its test."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    drawn = _digest(key, F.lit("text"), value)
    secret = F.substr(F.repeat(drawn, F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))
    mail = F.concat(F.translate(F.substring(drawn, 1, 16), "0123456789", "ghijklmnop"), F.lit("@"), F.substring_index(value, "@", -1))
    return F.coalesce(
        F.when(value.contains("@"), mail)
        .when(whole(_ADDRESS), _address(value, key))
        .when(whole(_ISO_DATE), _date(value, key, "yyyy-MM-dd"))
        .when(whole(_DAY_FIRST), _date(value, key, "dd/MM/yyyy"))
        .when(whole(_SSN), _refill(value, permuted_digits(F.regexp_replace(value, "-", ""), key, "ssn")))
        .when(whole(_CARD), _card(value, key))
        .when(whole(_PHONE), _phone(value, key))
        .when(whole(_SECRET), F.when(F.upper(value) == value, F.upper(secret)).otherwise(secret)), value)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the values in ``text`` replaced, and ``n_replaced``, how many were.
    Null and empty texts stay as they are, and so do all columns but a former ``n_replaced``."""
    suspect = F.col("text").rlike(r"@|\d{2}|\d\.\d|[0-9a-fA-F]{32}")
    found = F.when(suspect, F.regexp_extract_all(F.col("text"), F.lit(_ANY), F.lit(0)))
    own = docs.select(F.struct("*").alias("row"), "text", found.alias("found"))
    own = own.withColumn("made", F.transform("found", lambda v: pseudonym(v, key)))
    between = F.split(F.col("text"), _ANY, -1)
    text = F.array_join(F.zip_with(between, F.col("made"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("found", "made", lambda a, b: a != b), lambda x: x))
    some = F.size("made") > 0
    return own.select(*[F.when(some, text).otherwise(F.col("text")).alias(c) if c == "text" else F.col("row")[c].alias(c)
                        for c in docs.columns if c != "n_replaced"],
                      F.when(some, changed).otherwise(0).cast("bigint").alias("n_replaced"))
