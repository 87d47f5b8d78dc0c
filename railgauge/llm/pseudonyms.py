"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, encoded as mixed-radix digits, and permuted by a keyed Feistel network
with a SHA-256 round function. Card numbers and dates therefore stay valid, distinct values stay
distinct, and a given key maps equal values to the same pseudonym across all documents.
The implementation uses only column expressions: no Python UDFs, shuffles or lookup tables.

Anyone with the key can reverse the permutation. The key appears as a literal in the query plan, so
event logs are as sensitive as the key itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.llm.columns import let

_FEISTEL_ROUNDS = 10

# Characters are substituted within their own alphabet. Each alphabet is a range of evenly spaced
# code points, specified by its first two characters and its last.
_DIGITS = "01…9"
_LETTERS = "ab…z AB…Z"
_HEX_LETTERS = "ab…f AB…F"
_SCRIPT_ALPHABETS = {
    "Western Latin": "àá…ö ÀÁ…Ö øù…þ ØÙ…Þ ßÿ",
    "Extended Latin": "āă…ķ ĀĂ…Ķ ĺļ…ň ĹĻ…Ň ŋō…ŷ ŊŌ…Ŷ źżž ŹŻŽ",
    "Greek": "αβ…ρ ΑΒ…Ρ στ…ω ΣΤ…Ω άέ…ί ϊϋ…ώ",
    "Cyrillic": "аб…я АБ…Я ѐё…џ ЀЁ…Џ",
    "Hebrew": "\u05d0\u05d1…\u05ea",
    "Arabic": "\u0621\u0622…\u063a \u0641\u0642…\u064a",
    "Kana": "ぁあ…ゖ ァア…ヺ",
    "Han": "一丁…龥",
    "Hangul": "가각…힣",
}
_ALPHANUMERIC_REGEX = r"[\p{L}\d]"

# Dates are permuted within the range 1900 to 2099, which spans 17 x 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_YEAR_REGEX = r"(?:19|20)\d\d"
_MONTH_REGEX = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Maps each date regex to the formats to try, in order. Ambiguous dates are parsed as day-first.
_DATE_FORMATS = {
    rf"{_YEAR_REGEX}-\d\d-\d\d": ["yyyy-MM-dd"],
    rf"{_YEAR_REGEX}/\d\d/\d\d": ["yyyy/MM/dd"],
    rf"\d\d/\d\d/{_YEAR_REGEX}": ["dd/MM/yyyy", "MM/dd/yyyy"],
    rf"\d\d?/\d\d?/{_YEAR_REGEX}": ["d/M/yyyy", "M/d/yyyy"],
    rf"\d\d\.\d\d\.{_YEAR_REGEX}": ["dd.MM.yyyy"],
    rf"\d\d?\.\d\d?\.{_YEAR_REGEX}": ["d.M.yyyy"],
    rf"\d\d? {_MONTH_REGEX} {_YEAR_REGEX}": ["d MMMM yyyy"],
    rf"{_MONTH_REGEX} \d\d?, {_YEAR_REGEX}": ["MMMM d, yyyy"],
}


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in the ``text`` column with pseudonyms, leaving everything else unchanged.

    Covers email addresses, IBANs and card numbers with valid check digits, hexadecimal secrets,
    IPv4 addresses, dates, US social security numbers and phone numbers. Matches that fail
    validation, such as 30 February or a number that fails the Luhn check, are not replaced.

    Null and empty texts are preserved, and texts are scanned in full. Rows are processed
    independently, regardless of their id or other columns. Empty input produces empty output.
    """
    return documents.withColumn("text", pseudonymize_text("text", key)["text"])


def build_pseudonym_report(documents: DataFrame, key: str) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and the PII ``kinds`` replaced, in order."""
    result = documents.select("doc_id", pseudonymize_text("text", key).alias("result"))
    return result.select("doc_id", "result.text", "result.kinds")


def pseudonymize_text(text: Column | str, key: str) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``kinds`` of PII replaced."""
    if not key:
        raise ValueError("pseudonyms need a key")
    text = F.col(text) if isinstance(text, str) else text

    def evaluate_candidate(value: Column) -> Column:
        branches = []
        for name, pii_type in _PII_TYPES.items():
            secret = F.lit(hashlib.sha256(f"{name}:{key}".encode()).hexdigest())
            pseudonym = pii_type.pseudonym(value, secret)
            outcome = F.struct(F.lit(name).alias("kind"), pseudonym.alias("new"))
            branches.append(F.when(value.rlike(f"^(?:{pii_type.pattern})$"), outcome))
        return F.struct(value.alias("old"), F.coalesce(*branches).alias("outcome"))

    def apply_replacements(matches: Column) -> Column:
        valid_matches = F.filter(
            matches, lambda value: value["outcome"]["new"].isNotNull()
        )
        replacements = F.transform(
            matches, lambda value: F.coalesce(value["outcome"]["new"], value["old"])
        )
        result = F.when(
            F.size(valid_matches) > 0,
            _replace_matches(text, _PII_CANDIDATE_REGEX, replacements),
        ).otherwise(text)
        return F.struct(
            result.alias("text"), valid_matches["outcome"]["kind"].alias("kinds")
        )

    # Most texts contain no digit or @, and checking for those is much cheaper than the full regex.
    candidates = F.when(
        text.rlike("[0-9@]"), _extract_matches(text, _PII_CANDIDATE_REGEX)
    ).otherwise(F.array())
    return let(F.transform(candidates, evaluate_candidate), apply_replacements)


def feistel_permute(digits: Column, radices: Column, secret: Column) -> Column:
    """Apply a keyed permutation to a mixed-radix array, where ``digits[i] < radices[i]``.

    The Feistel halves are the digits at even and odd indices. Each round adds a keyed hash of one
    half to the other, so it can be inverted by subtraction.
    """

    def run_rounds(bases: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
                shift = F.conv(
                    F.sha2(F.concat_ws(":", seed, index), 256).substr(1, 15), 16, 10
                )
                shifted = ((digit + shift.cast("long")) % bases[index]).cast("int")
                return F.when(index % 2 == round_index % 2, shifted).otherwise(digit)

            other_half = F.filter(state, lambda _, index: index % 2 != round_index % 2)
            message = F.concat_ws(
                ":",
                secret,
                round_index,
                _join_numbers(bases),
                _join_numbers(other_half),
            )
            return let(
                F.sha2(message, 256),
                lambda seed: F.transform(
                    state, lambda digit, index: shift_digit(seed, digit, index)
                ),
            )

        rounds = F.sequence(F.lit(0), F.lit(_FEISTEL_ROUNDS - 1))
        return F.aggregate(rounds, digits.cast("array<int>"), apply_round)

    return let(radices, run_rounds)


def _join_numbers(numbers: Column, separator: str = ",") -> Column:
    return F.array_join(numbers.cast("array<string>"), separator)


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of the pattern with the n-th replacement."""
    segments = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(segments, "")


def _permute_characters(value: Column, secret: Column, *alphabets: str) -> Column:
    """Permute letters and digits within their alphabets, leaving other characters unchanged."""
    specs = " ".join(alphabets).split()
    code_ranges = F.lit(
        [[ord(spec[0]), ord(spec[1]) - ord(spec[0]), ord(spec[-1])] for spec in specs]
    )

    def encode_char(code_point: Column) -> Column:
        def contains_code_point(code_range: Column) -> Column:
            first, step, last = (code_range[n] for n in range(3))
            return code_point.between(first, last) & ((code_point - first) % step == 0)

        def encode_in_range(code_range: Column) -> Column:
            first, step, last = (code_range[n] for n in range(3))
            digit = (code_point - first) / step
            radix = (last - first) / step + 1
            fields = {"first": first, "step": step, "digit": digit, "radix": radix}
            return F.struct(
                *[field.cast("int").alias(name) for name, field in fields.items()]
            )

        singleton_range = F.array(code_point, F.lit(1), code_point)
        return let(
            F.coalesce(
                F.get(F.filter(code_ranges, contains_code_point), 0), singleton_range
            ),
            encode_in_range,
        )

    def decode_char(encoding: Column, digit: Column) -> Column:
        code_point = encoding["first"] + digit * encoding["step"]
        return F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")

    def permute_and_decode(encodings: Column) -> Column:
        return F.zip_with(
            encodings,
            feistel_permute(encodings["digit"], encodings["radix"], secret),
            decode_char,
        )

    encodings = F.transform(
        _extract_matches(value, _ALPHANUMERIC_REGEX),
        lambda char: let(F.ascii(char), encode_char),
    )
    return _replace_matches(
        value, _ALPHANUMERIC_REGEX, let(encodings, permute_and_decode)
    )


def _pseudonymize_email(value: Column, secret: Column) -> Column:
    """Pseudonymize an email address, preserving the TLD and letters in unsupported scripts."""
    prefix, tld = (
        F.regexp_extract(value, r"^(.*)(\.[^.]+)$", group) for group in (1, 2)
    )
    new_prefix = _permute_characters(
        prefix, secret, _DIGITS, _LETTERS, *_SCRIPT_ALPHABETS.values()
    )
    return F.concat(new_prefix, tld)


def _pseudonymize_hex_secret(value: Column, secret: Column) -> Column:
    has_digit_and_letter = value.rlike("[0-9]") & value.rlike("[a-fA-F]")
    return F.when(
        has_digit_and_letter, _permute_characters(value, secret, _DIGITS, _HEX_LETTERS)
    )


def _pseudonymize_iban(value: Column, secret: Column) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing both check digits."""

    def compute_mod97(*parts: Column) -> Column:
        def update_remainder(acc: Column, char: Column) -> Column:
            return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

        return F.aggregate(
            _extract_matches(F.concat(*parts), "[A-Z0-9]"), F.lit(0), update_remainder
        )

    def build_iban(new_account: Column) -> Column:
        check_digits = 98 - compute_mod97(new_account, country_code, F.lit("00"))
        return F.format_string("%s%02d%s", country_code, check_digits, new_account)

    country_code = value.substr(1, 2)
    account = value.substr(5, 64)
    pseudonym = let(_permute_characters(account, secret, _DIGITS, _LETTERS), build_iban)
    return F.when(compute_mod97(account, value.substr(1, 4)) == 1, pseudonym)


def _pseudonymize_card(value: Column, secret: Column) -> Column:
    """Pseudonymize a card number, keeping the network digit and recomputing the Luhn digit."""

    def append_check_digit(payload: Column) -> Column:
        def compute_luhn_term(digit: Column, index: Column) -> Column:
            return F.when(
                index % 2 == 0, digit * 2 + (digit > 4).cast("int")
            ).otherwise(digit)

        terms = F.transform(F.reverse(payload.cast("array<int>")), compute_luhn_term)
        check_digit = F.pmod(
            -F.aggregate(terms, F.lit(0), lambda total, n: total + n), F.lit(10)
        )
        return F.array_append(payload, check_digit.cast("string"))

    def replace_digits(digits: Column) -> Column:
        middle_digits = F.array_join(F.slice(digits, 2, F.size(digits) - 2), "")
        payload = _extract_matches(
            F.concat(digits[0], _permute_characters(middle_digits, secret, _DIGITS)),
            r"\d",
        )
        is_valid = append_check_digit(F.slice(digits, 1, F.size(digits) - 1)) == digits
        return F.when(
            is_valid, _replace_matches(value, r"\d", let(payload, append_check_digit))
        )

    return let(_extract_matches(value, r"\d"), replace_digits)


def _pseudonymize_ip_address(value: Column, secret: Column) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def select_by_length(octet: Column, choices: list[int]) -> Column:
        return F.lit(choices)[F.length(octet.cast("string")) - 1]

    octets = F.split(value, r"\.").cast("array<int>")
    lower_bounds = F.transform(
        octets, lambda octet: select_by_length(octet, [0, 10, 100])
    )
    radices = F.transform(octets, lambda octet: select_by_length(octet, [10, 90, 156]))
    permuted = feistel_permute(
        F.zip_with(octets, lower_bounds, lambda octet, low: octet - low),
        radices,
        secret,
    )
    address = _join_numbers(
        F.zip_with(permuted, lower_bounds, lambda digit, low: digit + low), "."
    )
    return F.when(F.array_max(octets) <= 255, address)


def _pseudonymize_date(value: Column, secret: Column) -> Column:
    """Pseudonymize a date. Equal dates map to the same new date regardless of format."""

    def try_parse(pattern: str, fmt: str) -> Column:
        date = F.when(value.rlike(f"^{pattern}$"), F.try_to_date(value, fmt))
        return F.when(
            date.isNotNull(), F.struct(date.alias("day"), F.lit(fmt).alias("layout"))
        )

    def permute_date(parsed: Column) -> Column:
        start_date = F.lit(_FIRST_DAY).cast("date")
        radix = _DAY_RADICES[1]
        day_offset = F.datediff(parsed["day"], start_date)
        digits = F.array(F.floor(day_offset / radix), day_offset % radix)
        permuted = feistel_permute(digits, F.lit(list(_DAY_RADICES)), secret)
        new_date = F.date_add(
            start_date, let(permuted, lambda pair: pair[0] * radix + pair[1])
        )
        return F.when(
            parsed.isNotNull(),
            F.call_function("date_format", new_date, parsed["layout"]),
        )

    parse_attempts = [
        try_parse(p, fmt) for p, formats in _DATE_FORMATS.items() for fmt in formats
    ]
    return let(F.coalesce(*parse_attempts), permute_date)


def _pseudonymize_ssn(value: Column, secret: Column) -> Column:
    """Pseudonymize an SSN, keeping every part non-zero and the area below 900 and not 666."""
    area, group, serial = (F.split(value, "-")[n].cast("int") for n in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(
        is_valid,
        let(feistel_permute(digits, F.lit([898, 99, 9999]), secret), format_ssn),
    )


def _pseudonymize_phone(value: Column, secret: Column) -> Column:
    """Pseudonymize a phone number, keeping the country prefix (1, 7 or the first two digits)."""
    pattern = r"^(\+[17]|\+\d\d|1(?=(?:\D*\d){10}$)|)(.*)$"
    country_prefix, number = (
        F.regexp_extract(value, pattern, group) for group in (1, 2)
    )
    is_valid = F.regexp_count(value, F.lit(r"\d")).between(8, 15)
    return F.when(
        is_valid, F.concat(country_prefix, _permute_characters(number, secret, _DIGITS))
    )


class _PiiType(NamedTuple):
    """A PII type's regex and keyed pseudonym function, which returns null for invalid values."""

    pattern: str
    pseudonym: Callable[[Column, Column], Column]


# Boundaries that prevent matching a number inside a longer word or a decimal fraction.
_START = r"(?<!\d\.)"
_END = r"(?![A-Za-z0-9]|\.\d)"

# Supported PII types. If several patterns match, the first takes precedence.
_PII_TYPES = {
    "email": _PiiType(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "secret": _PiiType(rf"[0-9a-fA-F]{{32,128}}+{_END}", _pseudonymize_hex_secret),
    "iban": _PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?![A-Z]{4})[A-Z\d]{4}){1,6}(?: \d{1,3})?)"
        + _END,
        _pseudonymize_iban,
    ),
    "ip_address": _PiiType(
        rf"{_START}\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_END}", _pseudonymize_ip_address
    ),
    "date": _PiiType(
        rf"{_START}(?:{'|'.join(_DATE_FORMATS)})(?:{_END}|(?=T\d\d:))",
        _pseudonymize_date,
    ),
    "social_security": _PiiType(
        rf"(?<!\d-)\d{{3}}-\d\d-\d{{4}}(?!-\d){_END}", _pseudonymize_ssn
    ),
    "card": _PiiType(
        _START
        + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
        + _END,
        _pseudonymize_card,
    ),
    "phone": _PiiType(
        r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ ()-]{0,2}\d){7,14})" + _END,
        _pseudonymize_phone,
    ),
}
_PII_CANDIDATE_REGEX = (
    rf"(?<![A-Za-z0-9])(?:{'|'.join(kind.pattern for kind in _PII_TYPES.values())})"
)
