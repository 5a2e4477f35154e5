"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

Payment cards, phone numbers, US social security numbers, IPv4 addresses, dates
and the names in e-mail addresses are found in text, validated, and permuted by
a keyed Feistel network within the values that their format allows. The same
value always gets the same pseudonym under one key, in whatever format it is
written, so documents stay linked, and different values never share one. Dates
before 1901 and after 2096 are taken for history or numbers and stay.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.columns import free_name

ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
ISO_DATE = r"\d{4}-\d{2}-\d{2}"
SLASHED = r"\d{1,2}/\d{1,2}/\d{4}"
DOTTED = r"\d{1,2}\.\d{1,2}\.\d{4}(?!\.\d)"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
CARD = r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
ABROAD = r"\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}"
NUMBER = rf"(?<![\w+]|\d[./-])(?:{ISO_DATE}(?=T\d\d:)|(?:{IP}|{ISO_DATE}|{SLASHED}|{DOTTED}|{SOCIAL}|{CARD}|{PHONE}|{ABROAD})(?![\w]|[/-]\d))"
PRIVATE = f"{EMAIL}|{NUMBER}"

#: Dates of these years are replaced. Every four of them have the same number of days.
FIRST_YEAR, YEARS = 1901, 196
#: Days after the 12th in the months before each month of four years, and in all of them.
LATE_DAYS = [0, *accumulate(monthrange(FIRST_YEAR + m // 12, m % 12 + 1)[1] - 12 for m in range(48))]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _drawn(key: str, kind: Column | str, turn: Column, half: Column) -> Column:
    """A number that depends on all arguments, from 0 to 2 ** 60 - 1."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind) if isinstance(kind, str) else kind, turn.cast("string"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(a: Column, b: Column, a_values: Column | int, b_values: Column | int, key: str, kind: Column | str) -> Column:
    """A keyed permutation of the pairs of `a` below `a_values` and `b` below `b_values`, as a struct."""
    a_values, b_values = (F.lit(n).cast("long") if isinstance(n, int) else n for n in (a_values, b_values))

    def turn(now: Column, i: Column) -> Column:
        a, b = now["a"], now["b"]
        new_a = F.pmod(a + F.pmod(_drawn(key, kind, i, b), a_values), a_values)
        new_b = F.pmod(b + F.pmod(_drawn(key, kind, i, a), b_values), b_values)
        return F.when(i % 2 == 0, F.struct(new_a.alias("a"), b.alias("b"))).otherwise(F.struct(a.alias("a"), new_b.alias("b")))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _part(text: Column, start: Column | int, length: Column | int | None = None) -> Column:
    """`length` characters from `start` on, or all the rest."""
    as_column = [F.lit(n) if isinstance(n, int) else n for n in (start, length) if n is not None]
    return F.substr(text, *as_column)


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _refilled(form: Column, digits: Column) -> Column:
    """`form` with its digits replaced by `digits`, one by one."""
    return F.aggregate(
        F.split(form, ""),
        F.struct(F.lit("").alias("out"), digits.alias("rest")),
        lambda now, c: F.when(
            c.rlike(r"^\d$"), F.struct(F.concat(now["out"], _part(now["rest"], 1, 1)).alias("out"), _part(now["rest"], 2).alias("rest"))
        ).otherwise(F.struct(F.concat(now["out"], c).alias("out"), now["rest"].alias("rest"))),
        lambda now: now["out"],
    )


def _check_digit(payload: Column) -> Column:
    """The digit that makes a card number pass the Luhn test."""

    def add(total: Column, i: Column) -> Column:
        digit = _part(payload, -i, 1).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add)
    return F.pmod(-total, F.lit(10)).cast("string")


def _card(found: Column, key: str) -> Column:
    def replaced(digits: Column) -> Column:
        size = F.length(digits) - 1
        half = F.floor(size / 2).cast("int")
        payload = _part(digits, 1, size)
        power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
        new = permuted(_part(payload, 1, half), _part(payload, half + 1), power(half), power(size - half), key, F.concat(F.lit("card"), size))
        joined = _let(new, lambda n: F.concat(_padded(n["a"], half), _padded(n["b"], size - half)))
        filled = _let(joined, lambda p: _refilled(found, F.concat(p, _check_digit(p))))
        return F.when(_check_digit(payload) == _part(digits, -1, 1), filled).otherwise(found)

    return _let(_digits(found), replaced)


def _phone(found: Column, key: str) -> Column:
    def american(digits: Column) -> Column:
        new = permuted(_part(digits, -10, 3), _part(digits, -7, 7), 1000, 10_000_000, key, "phone")
        full = _let(new, lambda n: F.concat(_padded(n["a"], 3), _padded(n["b"], 7)))
        return _refilled(found, F.concat(_part(digits, 1, F.length(digits) - 10), full))

    def abroad(digits: Column) -> Column:
        stays = _part(digits, 1, F.length(digits) - 6)
        new = permuted(_part(digits, -6, 3), _part(digits, -3, 3), 1000, 1000, key, F.concat(F.lit("phone"), stays))
        filled = _let(new, lambda n: _refilled(found, F.concat(stays, _padded(n["a"], 3), _padded(n["b"], 3))))
        return F.when(F.length(digits).between(8, 15), filled).otherwise(found)

    is_american = found.rlike(rf"^(?:{PHONE})$") | _digits(found).rlike(r"^1\d{10}$")
    return F.when(is_american, _let(_digits(found), american)).otherwise(_let(_digits(found), abroad))


def _social(found: Column, key: str) -> Column:
    area, group, serial = (F.get(F.split(found, "-"), F.lit(i)).cast("long") for i in range(3))
    new = permuted(
        area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, 898, 99 * 9999, key, "social"
    )

    def written(n: Column) -> Column:
        number = n["a"] + 1 + (n["a"] >= 665).cast("int")
        return F.concat_ws("-", _padded(number, 3), _padded(F.floor(n["b"] / 9999) + 1, 2), _padded(n["b"] % 9999 + 1, 4))

    valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    return F.when(valid, _let(new, written)).otherwise(found)


def _address(found: Column, key: str) -> Column:
    parts = [F.get(F.split(found, r"\."), F.lit(i)).cast("long") for i in range(4)]
    new = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 1 << 16, 1 << 16, key, "address")
    written = _let(
        new, lambda n: F.concat_ws(".", *[x.cast("string") for half in (n["a"], n["b"]) for x in (F.floor(half / 256), half % 256)])
    )
    return F.when(F.greatest(*parts) < 256, written).otherwise(found)


def _moved_date(date: Column, key: str) -> Column:
    """The pseudonym of a date; null if the date is null or out of range.

    Days up to the 12th and later days are permuted among themselves. A text such as
    12/25/2020, which only makes sense with the month first, so never becomes one that
    reads as another date with the day first.
    """
    year, month, day = F.year(date) - FIRST_YEAR, F.month(date) - 1, F.dayofmonth(date)
    late_days = F.array(*[F.lit(n) for n in LATE_DAYS[:-1]])
    early = permuted(year, month * 12 + day - 1, YEARS, 144, key, "early date")
    within = F.get(late_days, (year % 4 * 12 + month).cast("int")) + day - 13
    late = permuted(F.floor(year / 4), within, YEARS // 4, LATE_DAYS[-1], key, "late date")

    def early_date(n: Column) -> Column:
        return F.make_date((n["a"] + FIRST_YEAR).cast("int"), (F.floor(n["b"] / 12) + 1).cast("int"), (n["b"] % 12 + 1).cast("int"))

    def late_date(n: Column) -> Column:
        month = F.size(F.filter(late_days, lambda before: before <= n["b"])) - 1
        years = n["a"] * 4 + F.floor(month / 12) + FIRST_YEAR
        return F.make_date(years.cast("int"), month % 12 + 1, (n["b"] - F.get(late_days, month) + 13).cast("int"))

    return F.when(year.between(0, YEARS - 1), F.when(day <= 12, _let(early, early_date)).otherwise(_let(late, late_date)))


def _date(found: Column, key: str) -> Column:
    """A date in its own format: year first, or day first if that is a date, else month first."""
    slashed, padded = F.translate(found, ".", "/"), F.length(found) == 10
    read = lambda pattern: F.try_to_timestamp(slashed, F.lit(pattern)).cast("date")
    written = lambda date, long, short: F.when(padded, F.date_format(date, long)).otherwise(F.date_format(date, short))
    day_first = _let(_moved_date(read("d/M/yyyy"), key), lambda d: written(d, "dd/MM/yyyy", "d/M/yyyy"))
    month_first = _let(_moved_date(read("M/d/yyyy"), key), lambda d: written(d, "MM/dd/yyyy", "M/d/yyyy"))
    new = (
        F.when(found.contains("-"), F.date_format(_moved_date(read("yyyy-MM-dd"), key), "yyyy-MM-dd"))
        .when(found.contains("."), F.translate(day_first, "/", "."))
        .when(read("d/M/yyyy").isNotNull(), day_first)
        .otherwise(month_first)
    )
    return F.coalesce(new, found)


def _email(found: Column, key: str) -> Column:
    """Letters and digits before the @ are permuted as letters and digits; the rest stays."""

    def moved(text: Column, digest: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            step = F.conv(_part(digest, (i % 30) * 2 + 1, 2), 16, 10).cast("int")
            code = F.ascii(c)
            within = lambda first, n: F.char(F.pmod(code - first + step, F.lit(n)) + first)
            return (
                F.when(c.rlike("^[a-z]$"), within(97, 26)).when(c.rlike("^[A-Z]$"), within(65, 26)).when(c.rlike("^[0-9]$"), within(48, 10)).otherwise(c)
            )

        return F.array_join(F.transform(F.split(text, ""), one), "")

    def turn(now: Column, i: Column) -> Column:
        a, b = now["a"], now["b"]
        digest = lambda half: F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), i.cast("string"), half), 256)
        new_a = _let(digest(b), lambda d: moved(a, d))
        new_b = _let(digest(a), lambda d: moved(b, d))
        return F.when(i % 2 == 0, F.struct(new_a.alias("a"), b.alias("b"))).otherwise(F.struct(a.alias("a"), new_b.alias("b")))

    name = F.substring_index(found, "@", 1)
    half = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(_part(name, 1, half).alias("a"), _part(name, half + 1).alias("b"))
    new = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda now: F.concat(now["a"], now["b"]))
    return F.concat(new, _part(found, F.length(name) + 1))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of `PRIVATE`; what fails its format's test stays."""
    return (
        F.when(found.contains("@"), _email(found, key))
        .when(found.rlike(f"^(?:{IP})$"), _address(found, key))
        .when(found.rlike(f"^(?:{ISO_DATE}|{SLASHED}|{DOTTED})$"), _date(found, key))
        .when(found.rlike(f"^{SOCIAL}$"), _social(found, key))
        .when(found.rlike(rf"^(?:{PHONE}|{ABROAD})$"), _phone(found, key))
        .otherwise(_card(found, key))
    )


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """`docs` with the personal data in `text` replaced by pseudonyms.

    Adds `n_replaced`, the number of values replaced, in place of a column of that
    name. Null texts stay null and empty ones empty, with nothing replaced. All
    rows and other columns stay. Keep `key` secret: with it, pseudonyms can be
    turned back.
    """
    text = F.col(text_column)
    found, new = free_name(docs, "found"), free_name(docs, "new")
    between = F.split(text, PRIVATE, -1)
    marked = docs.withColumn(found, F.regexp_extract_all(text, F.lit(f"({PRIVATE})"), F.lit(1)))
    renamed = marked.withColumn(new, F.transform(found, lambda m: pseudonym(m, key)))
    joined = F.array_join(F.zip_with(between, F.col(new), lambda gap, put: F.concat(gap, F.coalesce(put, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x))
    return (
        renamed.withColumns(
            {
                text_column: F.when(F.size(found) > 0, joined).otherwise(text),
                "n_replaced": F.when(F.size(found) > 0, changed).otherwise(0).cast("long"),
            }
        )
        .drop(found, new)
    )
