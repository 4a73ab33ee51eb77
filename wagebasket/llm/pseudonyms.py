"""Format-preserving pseudonymisation of PII such as identifiers, dates and addresses.

Candidates are found by regex and validated according to their type, by check digit, numeric range
or calendar date. A keyed Feistel permutation maps each valid value to another valid value with the
same length and punctuation. The mapping is deterministic and one-to-one across documents, with no
lookup table to store or shuffle. Everything runs as column expressions.

The key is a literal in the query plan, so anyone with access to plans or event logs can reverse
the mapping.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    floor,
    format_string,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from wagebasket.llm.expressions import let
from wagebasket.llm.feistel import FeistelCipher

_DIGIT, _LETTER_OR_DIGIT = "[0-9]", "[0-9A-Za-z]"

# Encode the 73,049 days from 1900 through 2099 as a two-digit mixed-radix number.
_FIRST_DAY = "1900-01-01"
_DAY_RADIXES = (17, 4297)
# Valid SSNs have area 1-899 (excluding 666), group 1-99 and serial 1-9999.
_UNUSED_AREA, _SSN_RADIXES = 666, (898, 99, 9999)
# Minimum value and number of values for IPv4 octets with one, two and three digits.
_OCTET_FLOORS = (0, 10, 100)
_OCTET_RADIXES = (10, 90, 156)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` and add `pseudonyms`, listing each replacement's `kind` and `value`.

    `FORMATS` defines the supported kinds. Candidates that fail validation are left unchanged. As
    with any permutation, a value may happen to map to itself.

    Null text stays null, and null or empty text has no pseudonyms. Rows are processed
    independently, so IDs and duplicates have no effect. Other columns are passed through, except
    that an existing `pseudonyms` column is overwritten.
    """
    return _replace_pii(docs, FeistelCipher(key))


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymise`. Only the letter case of email local parts is lost."""
    return _replace_pii(docs, FeistelCipher(key, inverse=True)).drop("pseudonyms")


def _extract_symbols(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_numbers(value: Column) -> Column:
    return _extract_symbols(value, "[0-9]+").cast("array<int>")


def _replace_symbols(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of `pattern` in `value` with `replacements`, in order."""
    parts = zip_with(
        split(value, pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    return array_join(parts, "")


def _permute_symbols(symbols: Column, cipher: FeistelCipher, tweak: Column) -> Column:
    """Apply the cipher to a character array, mapping digits to digits and letters to uppercase."""

    def base36_offset(symbol: Column) -> Column:
        return when(symbol <= "9", 0).otherwise(10)

    digits = transform(
        symbols, lambda symbol: conv(symbol, 36, 10).cast("int") - base36_offset(symbol)
    )
    radixes = transform(symbols, lambda symbol: when(symbol <= "9", 10).otherwise(26))
    return zip_with(
        symbols,
        cipher.permute(digits, radixes, tweak),
        lambda symbol, digit: conv(
            (digit + base36_offset(symbol)).cast("string"), 10, 36
        ),
    )


def _luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to `digits`."""
    reversed_digits = reverse(digits).cast("array<int>")
    weighted = transform(reversed_digits, lambda digit, index: digit * (2 - index % 2))
    total = aggregate(
        weighted, lit(0), lambda acc, n: acc + n % 10 + (n > 9).cast("int")
    )
    return pmod(-total, lit(10)).cast("string")


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a card number, keeping the industry digit and recomputing the check digit."""
    digits = _extract_symbols(value, _DIGIT)
    is_valid = _luhn_check_digit(F.slice(digits, 1, size(digits) - 1)) == element_at(
        digits, -1
    )
    middle_digits = _permute_symbols(
        F.slice(digits, 2, size(digits) - 2), cipher, lit("card")
    )
    new_digits = let(
        array_prepend(middle_digits, digits[0]),
        lambda payload: array_append(payload, _luhn_check_digit(payload)),
    )
    return when(is_valid, _replace_symbols(value, _DIGIT, new_digits))


def _iban_check_digits(country_code: Column, account: Column) -> Column:
    def accumulate_mod97(remainder: Column, symbol: Column) -> Column:
        number = conv(symbol, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    remainder = (
        aggregate(concat(account, country_code), lit(0), accumulate_mod97) * 100 % 97
    )
    return _extract_symbols(format_string("%02d", 98 - remainder), _DIGIT)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, keeping the country code and recomputing the check digits."""
    symbols = _extract_symbols(value, _LETTER_OR_DIGIT)
    country_code = F.slice(symbols, 1, 2)
    account = F.slice(symbols, 5, size(symbols))
    new_symbols = let(
        _permute_symbols(account, cipher, lit("iban")),
        lambda bban: concat(country_code, _iban_check_digits(country_code, bban), bban),
    )
    is_valid = _iban_check_digits(country_code, account) == F.slice(symbols, 3, 2)
    return when(is_valid, _replace_symbols(value, _LETTER_OR_DIGIT, new_symbols))


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number.

    A delimited country code is preserved, so a number maps consistently with or without it.
    """
    country_code = regexp_extract(value, r"^\+([0-9]{1,3}(?![0-9])|[0-9])", 0)
    national = substr(value, length(country_code) + 1)
    digits = _permute_symbols(_extract_symbols(national, _DIGIT), cipher, lit("phone"))
    is_valid = size(_extract_symbols(value, _DIGIT)).between(8, 15)
    return when(
        is_valid, concat(country_code, _replace_symbols(national, _DIGIT, digits))
    )


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an email address, keeping the domain and the local part's punctuation."""
    local_part, domain = (substring_index(value, "@", side) for side in (1, -1))
    symbols = _permute_symbols(
        _extract_symbols(local_part, _LETTER_OR_DIGIT), cipher, lower(domain)
    )
    return concat_ws(
        "@", lower(_replace_symbols(local_part, _LETTER_OR_DIGIT, symbols)), domain
    )


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (_extract_numbers(value)[index] for index in range(3))
    is_valid = (
        area.between(1, 899) & (area != _UNUSED_AREA) & (group > 0) & (serial > 0)
    )
    digits = array(area - 1 - (area > _UNUSED_AREA).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        area = parts[0] + 1 + (parts[0] + 1 >= _UNUSED_AREA).cast("int")
        return format_string("%03d-%02d-%04d", area, parts[1] + 1, parts[2] + 1)

    permuted = cipher.permute(digits, lit(list(_SSN_RADIXES)), lit("ssn"))
    return when(is_valid, let(permuted, format_ssn))


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, keeping the number of digits in each octet."""
    octets = _extract_numbers(value)

    def lookup_by_length(table: tuple[int, ...]) -> Column:
        lookup = lit(list(table))
        return transform(octets, lambda n: element_at(lookup, length(n.cast("string"))))

    def format_ip(numbers: Column) -> Column:
        return array_join(numbers.cast("array<string>"), ".")

    offsets = lookup_by_length(_OCTET_FLOORS)
    digits = zip_with(octets, offsets, lambda octet, offset: octet - offset)
    permuted = cipher.permute(digits, lookup_by_length(_OCTET_RADIXES), lit("ip"))
    is_valid = (array_max(octets) <= 255) & (format_ip(octets) == value)
    return when(
        is_valid, format_ip(zip_with(permuted, offsets, lambda n, offset: n + offset))
    )


def _pseudonymise_date(layout: str, value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a date. The same date maps to the same day in every format."""
    epoch, (high_radix, low_radix) = lit(_FIRST_DAY).cast("date"), _DAY_RADIXES
    fields = [
        substring(value, layout.index(f) + 1, len(f)) for f in ("yyyy", "MM", "dd")
    ]
    day_offset = datediff(concat_ws("-", *fields).try_cast("date"), epoch)
    digits = array(floor(day_offset / low_radix).cast("int"), day_offset % low_radix)
    permuted = cipher.permute(digits, lit([high_radix, low_radix]), lit("date"))
    new_date = date_add(
        epoch, let(permuted, lambda parts: parts[0] * low_radix + parts[1])
    )
    return when(
        day_offset.between(0, high_radix * low_radix - 1), date_format(new_date, layout)
    )


class PiiFormat(NamedTuple):
    """A PII format. `pseudonym` maps a `pattern` match to its replacement, or null if invalid."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


# If several patterns match at the same position, the first one takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z\d][\w.%+-]{0,63}+@[A-Za-z\d.-]{1,253}\.[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}",
        _pseudonymise_phone,
    ),
    PiiFormat("phone", r"\+[1-9](?:[ .()-]{0,2}\d){7,14}", _pseudonymise_phone),
    PiiFormat(
        "ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymise_ip_address
    ),
    PiiFormat("date", r"\d{4}-\d\d-\d\d", partial(_pseudonymise_date, "yyyy-MM-dd")),
    PiiFormat("date", r"\d\d\.\d\d\.\d{4}", partial(_pseudonymise_date, "dd.MM.yyyy")),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", partial(_pseudonymise_date, "MM/dd/yyyy")),
)

# A candidate must not be part of a longer word, but may be followed by an ISO 8601 time.
_CANDIDATE_PATTERN = (
    f"(?<!{_LETTER_OR_DIGIT})(?:{'|'.join(pii_format.pattern for pii_format in FORMATS)})"
    rf"(?:(?!{_LETTER_OR_DIGIT})|(?=T\d\d:))"
)


def _build_replacement(cipher: FeistelCipher, candidate: Column) -> Column:
    """Build a struct of the candidate's `kind` and replacement `value` (null if invalid)."""

    def add_case(cases, pii_format: PiiFormat) -> Column:
        value = pii_format.pseudonym(candidate, cipher).alias("value")
        matches_format = candidate.rlike(f"^(?:{pii_format.pattern})$")
        return cases.when(
            matches_format, struct(lit(pii_format.kind).alias("kind"), value)
        )

    return reduce(add_case, FORMATS, F)


def _replace_pii(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("The key must not be empty")
    text = col("row.text")
    candidates_df = docs.select(struct("*").alias("row")).withColumn(
        "old", _extract_symbols(text, _CANDIDATE_PATTERN)
    )
    mapped_df = candidates_df.withColumn(
        "new", transform("old", lambda old: _build_replacement(cipher, old))
    )

    replacements = zip_with("old", "new", lambda old, new: coalesce(new.value, old))
    new_text = when(
        size("old") > 0, _replace_symbols(text, _CANDIDATE_PATTERN, replacements)
    ).otherwise(text)
    pseudonyms = coalesce(F.filter("new", lambda new: new.value.isNotNull()), array())
    row = col("row").withField("text", new_text).withField("pseudonyms", pseudonyms)
    return mapped_df.select(row.alias("row")).select("row.*")
