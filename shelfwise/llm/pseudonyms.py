"""Format-preserving pseudonymization of PII and credentials, using only built-in Spark functions.

Each detected and validated value is encoded as a sequence of mixed-radix digits. A keyed Feistel network
permutes the digits, which are written back in the original format with recomputed check digits. A card
number therefore stays a valid card number and a date stays a date, equal values get equal pseudonyms in
all documents, and different values never collide. No shuffle or mapping table is needed.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    instr,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfwise.llm.columns import (
    unique_column_name,
    let,
    extract_matches,
    total,
    with_column_once,
)

FEISTEL_ROUNDS = 10

DIGITS = (string.digits,)
ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
ACCENTED = ("àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ")
HEX_AWARE_ALPHABETS = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
LETTERS = "A-Za-z" + "".join(ACCENTED)

# The 73,049 days from 1900 through 2099 are encoded as two digits with these radices.
MIN_DATE = "1900-01-01"
DAY_RADICES = (17, 4297)

# A match must not start or end inside a longer word or dotted number.
LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
RIGHT_BOUNDARY = r"(?![0-9A-Za-z]|\.[0-9])"
SECRET_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)

# Only texts that match this prefilter can contain a supported value.
PREFILTER_PATTERN = r"[0-9@=:]|AKIA|ASIA|gh[pousr]_"

PermuteFn = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """A format for one ``kind`` of PII. ``rewrite`` returns a match with its digits permuted, or null if invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, PermuteFn], Column]


def _feistel_permute(
    digits: Column, radices: Column, key: str, backwards: bool
) -> Column:
    """Permute mixed-radix digits. Rounds alternately add a keyed hash of the even digits to the odd, and vice versa."""
    rounds = list(range(FEISTEL_ROUNDS))
    sign = -1 if backwards else 1

    def apply_rounds(moduli: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            fixed_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 0)
            digest = sha2(
                concat_ws(
                    "|",
                    lit(key),
                    round_index,
                    moduli.cast("string"),
                    fixed_half.cast("string"),
                ),
                384,
            )

            def shift_digit(digit: Column, i: Column, seed: Column) -> Column:
                shifted = pmod(
                    digit + sign * pmod(xxhash64(seed, i), moduli[i]), moduli[i]
                )
                return when((i + round_index) % 2 == 0, digit).otherwise(shifted)

            return let(
                digest,
                lambda seed: transform(
                    state, lambda digit, i: shift_digit(digit, i, seed)
                ),
            )

        return aggregate(lit(rounds[::sign]), digits.cast("array<bigint>"), apply_round)

    return let(radices, apply_rounds)


def _permute_characters(
    text: Column, alphabets: Sequence[str], permute: PermuteFn
) -> Column:
    """Substitute each character within its own alphabet. Other characters are kept and do not affect the mapping."""
    char_class = f"[{''.join(alphabets)}]"

    def find_alphabet(character: Column) -> Column:
        return F.filter(
            lit(list(alphabets)), lambda alphabet: alphabet.contains(character)
        )[0]

    def substitute(characters: Column, char_alphabets: Column) -> Column:
        digits = permute(
            zip_with(char_alphabets, characters, lambda a, c: instr(a, c) - 1),
            transform(char_alphabets, length),
        )
        return zip_with(
            char_alphabets,
            digits,
            lambda alphabet, digit: substr(alphabet, digit + 1, lit(1)),
        )

    def permute_matches(characters: Column) -> Column:
        return let(
            transform(characters, find_alphabet),
            lambda char_alphabets: substitute(characters, char_alphabets),
        )

    return _interleave(
        split(text, char_class), let(extract_matches(text, char_class), permute_matches)
    )


def _interleave(gaps: Column, values: Column) -> Column:
    return concat_ws(
        "", zip_with(gaps, values, lambda gap, value: concat_ws("", gap, value))
    )


def _make_infix_rewriter(
    prefix_pattern: str, alphabets: Sequence[str], suffix_pattern: str = ""
) -> Callable[[Column, PermuteFn], Column]:
    """Build a rewriter that preserves the matched prefix and suffix and permutes the characters between them."""

    def rewrite(value: Column, permute: PermuteFn) -> Column:
        prefix, body, suffix = (
            regexp_extract(
                value, rf"^({prefix_pattern})(.*?)({suffix_pattern})\z", group
            )
            for group in (1, 2, 3)
        )
        return concat(
            prefix,
            let(body, lambda infix: _permute_characters(infix, alphabets, permute)),
            suffix,
        )

    return rewrite


def _rewrite_card_number(value: Column, permute: PermuteFn) -> Column:
    """Rewrite a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        digits = reverse(extract_matches(payload, "[0-9]").cast("array<int>"))
        summands = transform(
            digits,
            lambda d, i: when(i % 2 == 1, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
        )
        return concat(payload, pmod(-total(summands), 10))

    payload = left(value, length(value) - 1)
    return when(
        append_check_digit(payload) == value,
        let(
            _make_infix_rewriter("[0-9]", DIGITS)(payload, permute), append_check_digit
        ),
    )


def _rewrite_iban(value: Column, permute: PermuteFn) -> Column:
    """Rewrite an IBAN, preserving the country code and recomputing the two mod-97 check digits."""
    country = left(value, lit(2))

    def build_iban(account: Column) -> Column:
        characters = extract_matches(concat(account, country, lit("00")), "[0-9A-Z]")
        numbers = transform(
            characters, lambda character: conv(character, 36, 10).cast("int")
        )
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    account = substr(value, lit(5))
    return when(
        build_iban(account) == value,
        let(_permute_characters(account, ALPHANUMERIC, permute), build_iban),
    )


def _rewrite_ip_address(value: Column, permute: PermuteFn) -> Column:
    """Rewrite an IPv4 address. Each octet stays within 0-9, 10-99 or 100-255 to preserve its length."""

    def rewrite_octets(parts: Column) -> Column:
        octets = parts.cast("array<int>")
        lower_bounds = transform(
            octets,
            lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        radices = transform(
            octets,
            lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        new_octets = zip_with(
            permute(zip_with(octets, lower_bounds, lambda o, lo: o - lo), radices),
            lower_bounds,
            lambda d, lo: d + lo,
        )
        padded = zip_with(
            new_octets,
            parts,
            lambda octet, part: lpad(octet.cast("string"), length(part), lit("0")),
        )
        return when(array_max(octets) <= 255, concat_ws(".", padded))

    return let(split(value, r"\."), rewrite_octets)


def _rewrite_ssn(value: Column, permute: PermuteFn) -> Column:
    """Rewrite an SSN within the valid ranges: area 1-899 excluding 666, group 1-99 and serial number 1-9999."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))

    def format_ssn(digits: Column) -> Column:
        new_area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, digits[1] + 1, digits[2] + 1)

    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(permute(digits, lit([898, 99, 9999])), format_ssn))


def _make_date_rewriter(date_format: str) -> Callable[[Column, PermuteFn], Column]:
    """Build a rewriter for one date format. A given date maps to the same pseudonymous date in every format."""
    high_radix, low_radix = DAY_RADICES
    min_date = lit(MIN_DATE).cast("date")

    def rewrite(value: Column, permute: PermuteFn) -> Column:
        year, month, day = (
            substring(value, date_format.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        )

        def format_date(digits: Column) -> Column:
            new_date = date_add(
                min_date, (digits[0] * low_radix + digits[1]).cast("int")
            )
            return F.date_format(new_date.cast("timestamp_ntz"), date_format)

        def rewrite_day_offset(offset: Column) -> Column:
            digits = array(floor(offset / low_radix), offset % low_radix)
            return when(
                offset.between(0, high_radix * low_radix - 1),
                let(permute(digits, lit([high_radix, low_radix])), format_date),
            )

        return let(
            datediff(concat_ws("-", year, month, day).try_cast("date"), min_date),
            rewrite_day_offset,
        )

    return rewrite


def _rewrite_phone_number(value: Column, permute: PermuteFn) -> Column:
    """Rewrite a phone number, preserving a delimited country code so the number maps the same with or without it."""
    return _make_infix_rewriter(r"\+[0-9]{1,3}[ .-]|\+[0-9]|", DIGITS)(value, permute)


def _build_formats(day_first: bool) -> list[PiiFormat]:
    """Return the supported formats in priority order. If several match at one position, the first is used."""
    slash_date_format = "dd/MM/yyyy" if day_first else "MM/dd/yyyy"
    email_local_part = rf"(?<![{LETTERS}._%+-])[0-9{LETTERS}._%+-]++"
    labelled_secret = (
        rf"{SECRET_LABEL_PATTERN}(?=[A-Za-z_/+-]*+[0-9])[0-9A-Za-z_/+-]{{8,}}+"
    )
    north_american_phone = (
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
    )
    # Enforce 8 to 15 digits in the regex so a match does not consume the next value and invalidate both.
    international_phone = r"\+[0-9](?:(?:[ -]?\(|\)?[ -]?)[0-9]){7,14}"
    grouped_card = r"[0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}"
    return [
        PiiFormat(
            "email",
            rf"{email_local_part}@(?:[0-9{LETTERS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
            _make_infix_rewriter("", ALPHANUMERIC + ACCENTED, r"\.[A-Za-z]+"),
        ),
        PiiFormat(
            "secret",
            rf"A[KS]IA[0-9A-Z]{{16}}|gh[pousr]_[0-9A-Za-z]{{36}}|{labelled_secret}",
            _make_infix_rewriter(
                f"A[KS]IA|gh[pousr]_|{SECRET_LABEL_PATTERN}", HEX_AWARE_ALPHABETS
            ),
        ),
        PiiFormat(
            "iban",
            r"[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){3,7}(?: [0-9]{1,3})?)",
            _rewrite_iban,
        ),
        PiiFormat(
            "card", rf"[0-9](?:[0-9]{{12,18}}|{grouped_card})", _rewrite_card_number
        ),
        PiiFormat("ip_address", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _rewrite_ip_address),
        PiiFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _rewrite_ssn),
        PiiFormat(
            "date", r"[0-9]{4}-[0-9]{2}-[0-9]{2}", _make_date_rewriter("yyyy-MM-dd")
        ),
        PiiFormat(
            "date", r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", _make_date_rewriter("dd.MM.yyyy")
        ),
        PiiFormat(
            "date",
            r"[0-9]{2}/[0-9]{2}/[0-9]{4}",
            _make_date_rewriter(slash_date_format),
        ),
        PiiFormat(
            "phone",
            f"{north_american_phone}|{international_phone}",
            _rewrite_phone_number,
        ),
    ]


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] | None = None,
    day_first: bool = False,
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``findings``: the ``kind`` and new ``value`` of each match, in order.

    ``kinds`` selects a subset of email, secret, iban, card, ip_address, ssn, date and phone.
    ``day_first`` parses dates with slashes as day/month/year. Numbers that fail validation are left
    unchanged, and every text keeps its length. As with any permutation, on average one of N possible values
    maps to itself. A hash of ``key`` appears in the query plan, so treat event logs as being as sensitive as the key.

    A null text stays null and has no findings. Texts are never truncated. Rows are processed independently,
    so duplicate rows are preserved and empty input gives an empty result. Other columns pass through,
    including nulls, except that an existing ``findings`` column is overwritten.
    """
    return _rewrite_documents(docs, key, kinds, day_first, backwards=False)


def depseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] | None = None,
    day_first: bool = False,
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same arguments."""
    return _rewrite_documents(docs, key, kinds, day_first, backwards=True)


def _rewrite_documents(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] | None,
    day_first: bool,
    backwards: bool,
) -> DataFrame:
    formats = [
        fmt for fmt in _build_formats(day_first) if kinds is None or fmt.kind in kinds
    ]
    if not key or not formats or set(kinds or ()) - {fmt.kind for fmt in formats}:
        raise ValueError(f"a key and known kinds are needed; the kinds were {kinds}")
    combined_pattern = (
        f"{LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){RIGHT_BOUNDARY}"
    )
    text = col("text")

    def make_permute_fn(kind: str) -> PermuteFn:
        derived_key = hashlib.sha256(f"{kind}|{key}".encode()).hexdigest()
        return lambda digits, radices: _feistel_permute(
            digits, radices, derived_key, backwards
        )

    def build_finding(value: Column) -> Column:
        def add_case(case_expr: Column, fmt: PiiFormat) -> Column:
            finding = struct(
                lit(fmt.kind).alias("kind"),
                fmt.rewrite(value, make_permute_fn(fmt.kind)).alias("value"),
            )
            return case_expr.when(value.rlike(rf"^(?:{fmt.pattern})\z"), finding)

        return reduce(add_case, formats, when(lit(False), None))

    def build_result(values: Column, findings: Column) -> Column:
        replacements = zip_with(
            findings, values, lambda finding, value: coalesce(finding["value"], value)
        )
        return struct(
            when(
                size(values) > 0,
                _interleave(split(text, combined_pattern), replacements),
            )
            .otherwise(text)
            .alias("text"),
            F.filter(findings, lambda finding: finding["value"].isNotNull()).alias(
                "findings"
            ),
        )

    matches = when(
        text.rlike(PREFILTER_PATTERN), extract_matches(text, combined_pattern)
    ).otherwise(array())
    result_col = unique_column_name(docs, "outcome")
    result_expr = let(
        matches,
        lambda values: let(
            transform(values, build_finding),
            lambda findings: build_result(values, findings),
        ),
    )
    result_df = with_column_once(docs, result_col, result_expr)
    return result_df.withColumns(
        {"text": col(result_col)["text"], "findings": col(result_col)["findings"]}
    ).drop(result_col)
