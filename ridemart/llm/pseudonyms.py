"""Pseudonyms for personal data that keep its format and its links.

Personal numbers, addresses and dates in running text are replaced by others of the same format: a card
number by a valid card number, a date by a date.  The replacement is a keyed permutation (a Feistel network:
one half of the value is shifted by a keyed hash of the other half, in turns), so

* equal values get equal pseudonyms in every document, and different values different ones;
* whoever holds the key can turn them back (``reveal=True``), nobody else;
* text that only looks like personal data, such as a long number without a valid check digit, stays.

Everything is a Spark SQL expression over one row, without a join, a shuffle or Python code.

What is found, and what is kept of it:

* payment cards: 13 to 19 digits with an issuer's prefix and a valid check digit, also between other groups of
  digits; the first four digits stay and the check digit is made valid again.  If a pseudonym happens to make
  another valid number with the groups beside it, it may not come back;
* phone numbers in international or bracketed form, or as 3-3-4 digits: the country code stays;
* social security numbers (3-2-4 digits) of a valid area;
* IPv4 addresses;
* e-mail addresses: the part after the @ stays;
* dates from 1900 to 2099 as 2001-12-31, 31.12.2001 or 31/12/2001 (12/31/2001 if only that is a date; these
  few can come back day first), also before a time as in 2001-12-31T10:00:00Z, which stays.  Days and months may
  have one digit (some of these come back with a leading zero);
* credentials: values of 16 or more letters and digits given to a key, token, secret or password.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
SOCIAL_TURNS = 15

EMAIL = r"[\p{L}\p{N}._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})++"
CREDENTIAL = r"""(?i:key|token|secret|password)["']?\s{0,3}[:=]\s{0,3}["']?[A-Za-z0-9_+/-]{16,}"""
CREDENTIAL_VALUE = "[A-Za-z0-9_+/-]+$"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}(?!\d)"
LOCAL_PHONE = r"(?<!\w)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)"
DATE = r"(?<![\w/.-])(?:(?:19|20)\d\d-[01]?\d-[0-3]?\d|[0-3]?\d([./])[0-3]?\d\1(?:19|20)\d\d)(?!(?![Tt]\d)\w|[/-]|\.\d)"
DIGIT_GROUPS = r"\d[\d -]{11,}+"
# The most common length first: it wins where two valid numbers start at the same digit.
CARD_SIZES = (16, 15, 14, 13, 19, 18, 17)
ISSUER = r"^(?:4|5[1-5]|2[2-7]|3[04-9]|6(?:011|2|4[4-9]|5))"
ANY = "|".join([EMAIL, CREDENTIAL, PHONE, LOCAL_PHONE, SOCIAL, DATE, ADDRESS])

# Character ranges that are permuted within themselves, all of them letters or digits: Chinese, Korean, Japanese, Thai,
# Hindi, Arabic, Hebrew, Cyrillic, Greek, Latin.  The last ones are looked at first.
RANGES = [
    ("一", 20_992), ("가", 11_172), ("ァ", 90), ("ぁ", 86), ("ก", 48), ("ऄ", 54), ("ؠ", 43), ("א", 27), ("Ѐ", 48), ("а", 48),
    ("Α", 17), ("Σ", 9), ("ά", 35), ("ƀ", 208), ("Ā", 128), ("ø", 8), ("à", 23), ("Ø", 7), ("À", 23), ("0", 10), ("A", 26), ("a", 26),
]
# Days from FIRST_DAY on, as many as 1900 to 2099 have: DAY_A * DAY_B = 73,049.
FIRST_DAY = "1900-01-01"
DAY_A, DAY_B = 17, 4297


def _rounds(reveal: bool) -> Column:
    return F.lit(list(range(ROUNDS))[:: -1 if reveal else 1])


def _keyed(key: str, turn: Column, value: Column) -> Column:
    """128 hexadecimal digits that depend on the key, the round and the value."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), value.cast("string")), 512)


def _number(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("bigint")


def _shifted(text: Column, stream: Column, sign: int) -> Column:
    """Every character moved within its range by the next two digits of ``stream``; others stay."""

    def move(char: Column, i: Column) -> Column:
        code = F.ascii(char)
        by = sign * _number(F.substring(stream, (i % 64) * 2 + 1, F.lit(2)))
        out = char
        for first, size in RANGES:
            low = ord(first)
            new = low + F.pmod(code - low + by, F.lit(size))
            new = F.chr(new) if low < 256 else F.decode(F.unhex(F.lpad(F.hex(new), 4, "0")), "UTF-16BE")
            out = F.when(code.between(low, low + size - 1), new).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), move), "")


def permute_text(text: Column, key: str, reveal: bool = False) -> Column:
    """A keyed permutation of all strings with the same kinds of characters in the same places."""
    half = (F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def forth(s: Column, turn: Column) -> Column:
        return F.struct(s["b"].alias("a"), _shifted(s["a"], _keyed(key, turn, s["b"]), 1).alias("b"))

    def back(s: Column, turn: Column) -> Column:
        return F.struct(_shifted(s["b"], _keyed(key, turn, s["a"]), -1).alias("a"), s["a"].alias("b"))

    return F.aggregate(_rounds(reveal), start, back if reveal else forth, lambda s: F.concat(s["a"], s["b"]))


def permute_number(number: Column, a: int, b: int, key: str, reveal: bool = False) -> Column:
    """A keyed permutation of the whole numbers from 0 to ``a * b - 1``."""
    start = F.struct((number % a).cast("bigint").alias("x"), F.floor(number / a).cast("bigint").alias("y"))
    sign = -1 if reveal else 1

    def turn_one(s: Column, turn: Column) -> Column:
        by = lambda side: sign * _number(F.substring(_keyed(key, turn, side), 1, 12))
        even = turn % 2 == 0
        return F.struct(
            F.when(even, F.pmod(s["x"] + by(s["y"]), F.lit(a))).otherwise(s["x"]).cast("bigint").alias("x"),
            F.when(even, s["y"]).otherwise(F.pmod(s["y"] + by(s["x"]), F.lit(b))).cast("bigint").alias("y"),
        )

    return F.aggregate(_rounds(reveal), start, turn_one, lambda s: s["y"] * a + s["x"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of a number whose last digit is its check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.coalesce(c.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda s, d: s + F.floor(d / 10).cast("int") + d % 10)


def _in_place(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in order; separators stay where they are."""
    def put(char: Column, i: Column) -> Column:
        at = F.length(_digits(F.substring(value, F.lit(1), i + 1)))
        return F.when(char.rlike("[0-9]"), F.substring(digits, at, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), put), "")


def _is_card(digits: Column) -> Column:
    return digits.rlike(ISSUER) & (_check_sum(digits) % 10 == 0)


def _cards(text: Column) -> Column:
    """The valid card numbers in a text as they are written: whole groups of digits, from any group to any other."""
    sized = lambda run, n: F.regexp_extract_all(run, F.lit(rf"(?<!\d)(?=(\d(?:[ -]?\d){{{n - 1}}})(?!\d))"), F.lit(1))
    runs = F.regexp_extract_all(text, F.lit(DIGIT_GROUPS), F.lit(0))
    return F.array_distinct(F.flatten(F.transform(runs, lambda run: F.filter(F.concat(*[sized(run, n) for n in CARD_SIZES]), lambda c: _is_card(_digits(c))))))


def _card(value: Column, key: str, reveal: bool) -> Column:
    digits = _digits(value)
    n = F.length(digits)
    body = F.concat(F.substring(digits, 1, 4), permute_text(F.substring(digits, F.lit(5), n - 5), key, reveal))
    check = F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    return F.when(_is_card(digits), _in_place(value, F.concat(body, check))).otherwise(value)


def _after(value: Column, kept: str, key: str, reveal: bool) -> Column:
    """``value`` with all but the part that matches ``kept`` permuted; that part leads or ends it."""
    part = F.regexp_extract(value, kept, 0)
    size = F.length(part)
    if kept.startswith("^"):
        return F.concat(part, permute_text(F.substring(value, size + 1, F.length(value)), key, reveal))
    return F.concat(permute_text(F.substring(value, F.lit(1), F.length(value) - size), key, reveal), part)


def _address(value: Column, key: str, reveal: bool) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("bigint"))
    new = permute_number(F.aggregate(parts, F.lit(0).cast("bigint"), lambda s, p: s * 256 + p), 1 << 16, 1 << 16, key, reveal)
    return F.concat_ws(".", *[F.pmod(F.floor(new / (1 << s)), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])


def _date(value: Column, key: str, reveal: bool) -> Column:
    out = value
    for form in ("M/d/yyyy", "d/M/yyyy", "d.M.yyyy", "yyyy-M-d"):
        shape = "^" + re.sub("[Md]", "[0-9]{1,2}", form.replace("yyyy", "[0-9]{4}").replace(".", "[.]")) + "$"
        day = F.try_to_timestamp(F.when(value.rlike(shape), value), F.lit(form)).cast("date")
        new = permute_number(F.datediff(day, F.lit(FIRST_DAY).cast("date")), DAY_A, DAY_B, key, reveal)
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int"))
        padded = F.date_format(new, form.replace("M", "MM").replace("d", "dd"))
        out = F.when(day.isNotNull(), F.when(F.length(value) == 10, padded).otherwise(F.date_format(new, form))).otherwise(out)
    return out


def _social(value: Column, key: str, reveal: bool) -> Column:
    """Permuted until the number is valid again, which turns back the same way; each turn succeeds for nine in ten."""
    again = lambda s, _: F.when(s.rlike(SOCIAL), s).otherwise(permute_text(s, key, reveal))
    return F.aggregate(F.sequence(F.lit(1), F.lit(SOCIAL_TURNS)), permute_text(value, key, reveal), again)


def pseudonym(value: Column, key: str, reveal: bool = False) -> Column:
    """The pseudonym of one found value; a value that fails its check stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(whole(EMAIL), _after(value, "@.*$", key, reveal))
        .when(whole(CREDENTIAL), _after(value, f"^.*?[:=]\\s*[\"']?(?={CREDENTIAL_VALUE})", key, reveal))
        .when(whole(PHONE), _after(value, r"^\+\d{1,3}(?=[ .(-])|^\+\d", key, reveal))
        .when(whole(LOCAL_PHONE), permute_text(value, key, reveal))
        .when(whole(SOCIAL), _social(value, key, reveal))
        .when(whole(DATE), _date(value, key, reveal))
        .when(whole(ADDRESS), _address(value, key, reveal))
        .otherwise(_card(value, key, reveal))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", reveal: bool = False, count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all other columns stay.

    ``key`` is the secret behind the pseudonyms and part of the query's plan, so plans and event logs are as secret as
    the key itself.  Texts treated with the same key stay linked, and
    ``reveal=True`` turns them back.  ``count_col`` adds the number of values replaced.  Null texts stay
    null and empty texts empty.  A column ``n_chars`` is kept equal to the length of the text.
    """
    text = F.col(text_col)
    rows = docs.withColumn("__cards", F.when(text.rlike(DIGIT_GROUPS), _cards(text)))
    cards = F.concat(F.lit(rf"{ANY}|(?<!\w)(?:"), F.array_join("__cards", "|"), F.lit(r")(?!\w)"))
    rows = rows.withColumn("__any", F.when(F.size("__cards") > 0, cards).otherwise(ANY)).drop("__cards")
    found = F.regexp_extract_all(text, F.col("__any"), F.lit(0))
    changed = F.transform(found, lambda v: pseudonym(v, key, reveal))
    rows = rows.withColumn("__new", F.when(text.rlike("[0-9@]") | text.rlike(CREDENTIAL), changed))
    whole = F.array_join(F.flatten(F.zip_with(F.split(text, F.col("__any"), -1), F.col("__new"), lambda gap, new: F.array(gap, F.coalesce(new, F.lit(""))))), "")
    if count_col:
        rows = rows.withColumn(count_col, F.coalesce(F.size(F.filter(F.zip_with("__new", found, lambda a, b: a != b), lambda x: x)), F.lit(0)))
    rows = rows.withColumn(text_col, F.when(F.size("__new") > 0, whole).otherwise(text)).drop("__new", "__any")
    if "n_chars" in docs.columns and text_col != "n_chars":
        rows = rows.withColumn("n_chars", F.coalesce(F.length(text_col), "n_chars"))
    return rows
