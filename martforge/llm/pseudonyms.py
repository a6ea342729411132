"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

Each value is permuted by a keyed Feistel network within its own format: digits stay digits, letters stay
letters, signs stay in place, a card number keeps a right check digit, a social security number stays one
that can be issued, an IP address stays an address and a date stays a day of the calendar. The same value has
the same pseudonym in every document, also where its digits are grouped by other signs, so records remain
linked, and different values of a format never fall together. SQL functions do all the work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import free_name

ROUNDS = 6
#: Dates are permuted within 200 times 365 days from here on, up to 2099-11-13.
FIRST_DAY, YEARS, DAYS = "1900-01-01", 200, 365

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])"
IP_ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
PHONE = r"(?:\+[0-9]{1,3}[ .-]?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}|\+[0-9]{1,3}(?:[ .-][0-9]{2,4}){2,4}|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|(?<![0-9-])[0-9]{3}-[0-9]{3}-[0-9]{4})(?![0-9])"
SOCIAL_NUMBER = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
#: Tried from left to right at each place. The card's group is counted over the whole pattern, so it has a name.
PERSONAL = "|".join((EMAIL, IP_ADDRESS, DATE, PHONE, SOCIAL_NUMBER, CARD.replace("([ -])", "(?<sep>[ -])").replace(r"\1", r"\k<sep>")))


def _number(key: str, round_: int, half: Column) -> Column:
    """A keyed 60-bit number that the other half and the round fix."""
    return F.conv(F.substring(F.sha2(F.concat(F.lit(f"{key}:{round_}:"), half.cast("string")), 256), 1, 15), 16, 10).cast("long")


def permuted_number(value: Column, low: int, high: int, key: str) -> Column:
    """A permutation of the numbers from 0 to ``low * high - 1``."""
    state = F.struct((value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))
    for i in range(ROUNDS):
        # Each round shifts one half by a number that depends on the other, so it can be undone.
        state = _then(state, lambda s, i=i: F.struct(
            ((s["a"] + _number(key, i, s["b"])) % high).alias("a") if i % 2 == 0 else s["a"].alias("a"),
            s["b"].alias("b") if i % 2 == 0 else ((s["b"] + _number(key, i, s["a"])) % low).alias("b")))
    return _then(state, lambda s: s["a"] * low + s["b"])


def _then(value: Column, function) -> Column:
    """``function(value)`` with the value computed once, however often the function names it."""
    return F.element_at(F.transform(F.array(value), lambda x: function(x)), 1)


def permuted_text(value: Column, key: str) -> Column:
    """A permutation of the texts of the value's format: same length, and the same kind of sign at each place."""
    def shifted(half: Column, other: Column, round_: int) -> Column:
        digest = F.sha2(F.concat(F.lit(f"{key}:{round_}:"), other), 256)
        signs = F.filter(F.split(half, ""), lambda c: c != "")

        def shift(sign: Column, i: Column) -> Column:
            by = F.conv(F.substr(digest, (i % 16) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            code = F.ascii(sign)
            inside = lambda first, count: F.char(F.lit(first) + (code - first + by) % count)
            return (F.when(sign.rlike("^[0-9]$"), inside(48, 10)).when(sign.rlike("^[a-z]$"), inside(97, 26))
                    .when(sign.rlike("^[A-Z]$"), inside(65, 26)).otherwise(sign))

        return F.array_join(F.transform(signs, shift), "")

    middle = F.floor(F.char_length(value) / 2).cast("int")
    state = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1, F.char_length(value)).alias("b"))
    for i in range(ROUNDS):
        state = _then(state, lambda s, i=i: F.struct(
            shifted(s["a"], s["b"], i).alias("a") if i % 2 == 0 else s["a"].alias("a"),
            s["b"].alias("b") if i % 2 == 0 else shifted(s["b"], s["a"], i).alias("b")))
    return _then(state, lambda s: F.concat(s["a"], s["b"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _regrouped(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, and the signs between them where they were."""
    signs = F.filter(F.split(value, ""), lambda c: c != "")
    return F.array_join(F.transform(signs, lambda c, i: F.when(
        c.rlike("[0-9]"), F.substr(digits, F.char_length(_digits(F.substr(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def _social_number(digits: Column, key: str) -> Column:
    """Permutation of the numbers that can be issued: areas 001 to 899 but 666, groups from 01, serials from 0001 on."""
    area, group, serial = (F.substr(digits, F.lit(at), F.lit(n)).cast("long") for at, n in ((1, 3), (4, 2), (6, 4)))
    place = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def number(n: Column) -> Column:
        front = F.floor(n / 9999)
        area = F.floor(front / 99) + 1
        return F.format_string("%03d%02d%04d", F.when(area >= 666, area + 1).otherwise(area), front % 99 + 1, n % 9999 + 1)

    return _then(permuted_number(place, 9999, 898 * 99, f"{key}:social"), number)


def _check_digit(digits: Column) -> Column:
    """Digit that completes a card number, given the digits before it."""
    signs = F.reverse(F.filter(F.split(digits, ""), lambda c: c != ""))
    doubled = F.transform(signs, lambda c, i: F.when(i % 2 == 1, c.cast("int")).when(
        c.cast("int") > 4, 2 * c.cast("int") - 9).otherwise(2 * c.cast("int")))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda s, x: s + x) % 10) % 10).cast("string")


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one personal value; a value that isn't valid in its format is returned as it is."""
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    bytes_ = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    address = permuted_number(reduce(lambda s, i: s * 256 + bytes_[i], range(1, 4), bytes_[0]), 1 << 16, 1 << 16, f"{key}:ip")
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    moved_day = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(day, DAYS, YEARS, f"{key}:date").cast("int")), "yyyy-MM-dd")
    digits = _digits(value)
    front = F.substr(digits, F.lit(1), F.char_length(digits) - 1)
    valid_card = _check_digit(front) == F.right(digits, F.lit(1))
    card = _then(permuted_text(front, f"{key}:card"), lambda x: F.concat(x, _check_digit(x)))
    # The country code stays, so that a number without one has the same pseudonym.
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}", 0)
    local_number = F.substr(value, F.char_length(country) + 1, F.char_length(value))
    phone = F.concat(country, _then(permuted_text(_digits(local_number), f"{key}:number"), lambda x: _regrouped(local_number, x)))
    return (F.when(value.contains("@"), F.concat(permuted_text(local, f"{key}:mail"), F.lit("@"), domain))
            .when(value.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), _then(address, lambda n: F.concat_ws(
                ".", *((F.shiftright(n, bits) % 256).cast("string") for bits in (24, 16, 8, 0)))))
            .when(value.rlike(f"^{DATE}$"), F.when(day.between(0, YEARS * DAYS - 1), moved_day).otherwise(value))
            .when(value.rlike(f"^{CARD}$"), F.when(valid_card, _then(card, lambda x: _regrouped(value, x))).otherwise(value))
            .when(value.rlike(f"^{SOCIAL_NUMBER}$"), _then(_social_number(digits, key), lambda x: _regrouped(value, x)))
            .otherwise(phone))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """The documents with personal values in ``text`` replaced, and ``n_replaced``, the number of changed values.

    All rows and columns are kept, but a column ``n_replaced`` is replaced; null and empty texts stay as they are. Found are e-mail addresses (the
    part before the @ is permuted), IP addresses, ISO dates, phone and social security numbers, and card
    numbers with a right check digit. Keep ``key`` secret: whoever has it can undo the permutation.
    """
    text, found_here = F.col("text"), free_name(docs, "pairs")
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    pairs = F.transform(found, lambda value: F.struct(value.alias("old"), pseudonym(value, key).alias("new")))
    # A text is the parts between the values with the new values in between.
    replaced = F.array_join(F.flatten(F.zip_with(F.split(text, PERSONAL, -1), found_here, lambda between, pair: F.array(
        between, F.coalesce(pair["new"], F.lit(""))))), "")
    changed = F.size(F.filter(found_here, lambda pair: pair["old"] != pair["new"]))
    any_found = F.col(found_here).isNotNull()
    return (docs.withColumn(found_here, F.when(text.rlike(PERSONAL), pairs))
            .withColumn("n_replaced", F.when(any_found, changed).otherwise(0))
            .withColumn("text", F.when(any_found, replaced).otherwise(text)).drop(found_here))
