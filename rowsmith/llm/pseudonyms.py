"""Replace personal numbers, dates, addresses and secrets by pseudonyms of the same format.

The same value becomes the same pseudonym wherever it occurs, so documents stay linked, and
distinct numbers and dates stay distinct.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, functions as F

from rowsmith.llm.feistel import permute
from rowsmith.sources.tables import read_table

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
SECRET = r"(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_/+-]{8,}+"
ACCESS_KEY = r"\bAKIA[0-9A-Z]{16}\b"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)"
PHONE = (r"(?<![\d-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])"
         r"|(?<!\d)\+[2-9]\d{0,2}(?:[ .-]\d{1,3}(?:[ .-]\d{2}){4}|(?:[ .-]?\(\d{1,4}\)|[ .-]\d{1,5})(?:[ .-]\d{3,8}){1,2})(?!\d)")
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ISO_DATE = r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])"
DATE = r"(?<![\d./])[0-3]\d([./])[0-3]\d\1(?:19|20)\d\d(?![\d]|[./]\d)"
#: 16 digits, 15 or 14, in the number ranges that card issuers have.
CARD = (r"(?<!\d)(?:(?:4\d{3}|5[1-5]\d\d|2[2-7]\d\d|6\d{3}|35\d\d)(?:[ -]?\d{4}){3}"
        r"|3[47]\d\d[ -]?\d{6}[ -]?\d{5}|3[068]\d\d[ -]?\d{6}[ -]?\d{4})(?!\d)")
#: The order settles which kind a match is of; DATE's group is the first one.
ANY = "|".join((DATE, EMAIL, SECRET, ACCESS_KEY, ADDRESS, ISO_DATE, SOCIAL, PHONE, CARD))

#: Dates from 1900-01-01 on that are permuted among each other: 250 x 292 days, to 2099-11-13.
DAYS = (250, 292)


def permuted_digits(digits: Column, *key: Column) -> Column:
    """Another string of as many digits; at most 36."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    right = n - left
    tens = lambda k: F.pow(F.lit(10.0), k).cast("long")
    number = lambda s: F.concat(F.lit("0"), s).cast("long")
    high, low = permute(number(F.substring(digits, F.lit(1), left)), number(F.substring(digits, left + 1, right)),
                        tens(left), tens(right), *key, n)
    shown = lambda x, k: F.lpad(x.cast("string"), k, F.lit("0"))
    return F.concat(F.when(left > 0, shown(high, left)).otherwise(""), shown(low, right))


def digit_sum(digits: Column) -> Column:
    """What the card checksum makes of the digits before the check digit."""
    each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), lambda d, i: F.when(
        i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def fill_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by ``digits``."""
    pieces = F.split(shape, r"\d", -1)
    return F.array_join(F.transform(pieces, lambda piece, i: F.concat(piece, F.substring(digits, i + 1, F.lit(1)))), "")


def card(value: Column, *key: Column) -> Column:
    """The first two digits stay, the others are permuted and get their check digit; null if the value's own is wrong."""
    digits = F.regexp_replace(value, r"\D", "")
    n, issuer = F.length(digits), F.substring(digits, 1, 2)
    body = F.concat(issuer, permuted_digits(F.substring(digits, F.lit(3), n - 3), *key, issuer))
    check = lambda x: F.pmod(-digit_sum(x), F.lit(10)).cast("string")
    right = check(F.substring(digits, F.lit(1), n - 1)) == F.substring(digits, -1, 1)
    return F.when(right, fill_digits(value, F.concat(body, check(body))))


def social(value: Column, *key: Column) -> Column:
    """Another number that can be given out; null if the value can't."""
    given = lambda x: ~x.rlike("^(?:000|666|9)|^...00|0000$")
    digits = F.regexp_replace(value, "-", "")
    once = lambda x: permuted_digits(x, *key)
    other = F.aggregate(F.sequence(F.lit(1), F.lit(40)), once(digits), lambda x, _: F.when(given(x), x).otherwise(once(x)))  # one in nine can't
    return F.when(given(digits), fill_digits(value, other))


def phone(value: Column, *key: Column) -> Column:
    """A country code after a plus sign stays."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])[ .-]?", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, fill_digits(rest, permuted_digits(F.regexp_replace(rest, r"\D", ""), *key)))


def address(value: Column, *key: Column) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    high, low = permute(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536), *key)
    byte = lambda x, k: F.pmod(F.shiftright(x, k), F.lit(256)).cast("string")
    return F.concat_ws(".", byte(high, 8), byte(high, 0), byte(low, 8), byte(low, 0))


def date(value: Column, pattern: str, *key: Column) -> Column:
    """Another date in the same pattern; null if the value is no date in the permuted range."""
    day = F.datediff(F.try_to_date(value, pattern), F.lit("1900-01-01").cast("date"))
    high, low = permute(F.floor(day / DAYS[1]), day % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]), *key)
    other = F.date_add(F.lit("1900-01-01").cast("date"), (high * DAYS[1] + low).cast("int"))
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(other, pattern))


def secret(value: Column, *key: Column) -> Column:
    """Letters and digits drawn from a keyed hash, as many as the value has."""
    long = F.concat(*[F.sha2(F.concat_ws("|", *[k.cast("string") for k in key], F.lit(i), value), 256) for i in range(4)])
    return F.substring(F.repeat(long, F.ceil(F.length(value) / 256).cast("int")), F.lit(1), F.length(value))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one match; a number or date that fails its check in every format stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    at = F.instr(value, "@")
    name = F.regexp_extract(value, r"^.*?[=:]\s*[\"']?", 0)
    return F.coalesce(
        F.when(at > 0, F.concat(secret(F.substring(value, F.lit(1), at - 1), key), F.substring(value, at, F.length(value)))),
        F.when(whole(SECRET), F.concat(name, secret(F.substring(value, F.length(name) + 1, F.length(value)), key))),
        F.when(whole(ACCESS_KEY), F.concat(F.lit("AKIA"), F.upper(secret(F.substring(value, 5, 16), key)))),
        F.when(whole(ADDRESS), address(value, key)),
        F.when(whole(ISO_DATE), date(value, "yyyy-MM-dd", key)),
        F.when(whole(r"\d\d/\d\d/\d{4}"), F.coalesce(date(value, "MM/dd/yyyy", key), date(value, "dd/MM/yyyy", key))),
        F.when(whole(r"\d\d\.\d\d\.\d{4}"), date(value, "dd.MM.yyyy", key)),
        F.when(whole(SOCIAL), social(value, key)),
        F.when(whole(PHONE), phone(value, key)),
        F.when(whole(CARD), card(value, key)),
        value)


def private_values(text: Column) -> Column:
    """Everything in ``text`` that looks personal; null if nothing can be."""
    return F.when(text.rlike(r"[0-9@]|(?i:password|passwd|secret|token|key)"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))


def pseudonymous(text: Column, key: str) -> Column:
    """``text`` with its personal values replaced under ``key``."""
    new = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, F.lit(key)))
    joined = F.array_join(F.zip_with(F.split(text, ANY, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(F.size(private_values(text)) > 0, joined).otherwise(text)


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """All rows of ``docs`` with personal values in ``text`` replaced, and ``n_private``, how many were found (invalid ones included).

    Card, phone and social security numbers, IPv4 addresses and dates are permuted within their format under ``key``;
    numbers that fail their check, such as order numbers, and impossible dates stay.  Mail names, passwords, tokens and
    access keys get hashed letters of the same length.  Whoever has the key can undo the permutations, so by default
    each call draws one and forgets it; pass a secret key to keep values linked from one call to the next.

    Null and empty texts stay, long ones are read whole, and repeated rows stay equal.  An input column n_private is
    replaced.
    """
    rows = docs.withColumn("n_private", F.greatest(F.coalesce(F.size(private_values(F.col("text"))), F.lit(0)), F.lit(0)))
    return rows.withColumn("text", pseudonymous(F.col("text"), key or secrets.token_hex(16)))


def pseudonymised_documents(spark, folder: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymise(read_table(spark, folder, "documents"))
