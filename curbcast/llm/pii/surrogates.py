"""Generate keyed, format-preserving surrogates and format them to match each mention."""

from __future__ import annotations

import hmac
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    decode,
    expr,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    split,
    str_to_map,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from curbcast.llm.pii.entities import (
    GIVEN_NAMES,
    KINDS_WITH_SEPARATORS,
    ALPHANUMERIC_PATTERN,
)

# After this many collisions, assume the format's value space is exhausted and lengthen the surrogate.
ATTEMPTS_PER_LENGTH = 6

# Latin, Cyrillic and Greek vowels and consonants, as (letters to match, replacement letters) pairs.
_LETTER_CLASSES = (
    ("aeiouyàáâãäåæèéêëìíîïòóôõöøùúûü", "aeiou"),
    ("bcdfghjklmnpqrstvwxzçñ", "bcdfghklmnprstvz"),
    ("аеёиоуыэюя", "аеиоу"),
    ("бвгджзйклмнпрстфхцчшщъь", "бвгдзклмнпрстфхш"),
    ("αάεέηήιίοόυύωώ", "αεηιο"),
    ("βγδζθκλμνξπρσςτφχψ", "βγδζθκλμνπρτφχ"),
)
# Inclusive code point ranges for Hebrew, Arabic (two ranges), Devanagari, Thai, Hiragana, Katakana, Han and Hangul.
_SCRIPT_RANGES = (
    (0x05D0, 0x05EA),
    (0x0621, 0x063A),
    (0x0641, 0x064A),
    (0x0905, 0x0939),
    (0x0E01, 0x0E2E),
    (0x3041, 0x3096),
    (0x30A1, 0x30FA),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
# Surname suffixes that indicate gender in Slavic languages and Greek.
_GENDERED_ENDING = "(?<=...)(?:[оеё]ва?|ина?|ский|ская|ος|ου|ης|ας|[sc]k[ia]|ov[aá]?)$"


def generate_surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """Generate an entity's candidate surrogate for ``attempt``. It cannot be computed without ``key``.

    Digits are replaced by digits, and letters by letters of the same script, case and class (vowel
    or consonant). Given names keep their script and gender, surnames keep their gendered suffix, and
    email addresses with the same domain get the same surrogate domain. Card numbers and IBANs keep
    their network or country and get valid check digits.
    """
    inner_key, outer_key = (
        hmac.new(key.encode(), label, "sha256").hexdigest()
        for label in (b"inner", b"outer")
    )
    pad_count = attempt // ATTEMPTS_PER_LENGTH

    def derive_seed(part: Column, nonce: int = attempt) -> Column:
        message = concat_ws("|", lit(inner_key), kind, part, lit(str(nonce)))
        return sha2(concat(lit(outer_key), sha2(message, 256)), 256)

    def mask(part: Column, padding: str, hexadecimal: bool = False) -> Column:
        return _mask_characters(
            concat(part, lit(padding * pad_count)), derive_seed(part), hexadecimal
        )

    local_part, domain, tld = (
        regexp_extract(value, r"^(.*)(@.*)(\.[^.]*)$", group) for group in (1, 2, 3)
    )
    stem = regexp_replace(value, _GENDERED_ENDING, "")
    suffix = regexp_extract(value, _GENDERED_ENDING, 0)
    card_payload = concat(left(value, lit(1)), substr(mask(value, "0"), lit(3)))
    return (
        when(kind == "given_name", _build_given_name_map(key)[value])
        .when(kind == "surname", concat(mask(stem, "an"), suffix))
        .when(
            kind == "email",
            concat(
                mask(local_part, "0"),
                _mask_characters(domain, derive_seed(domain, 0)),
                tld,
            ),
        )
        .when(
            kind == "ipv4",
            _mask_ipv4_address(value, derive_seed(value), same_widths=not pad_count),
        )
        .when(kind == "card", _let(card_payload, _append_luhn_digit))
        .when(
            kind == "iban",
            _let(
                substr(mask(value, "0"), lit(5)),
                lambda account: _build_iban(value, account),
            ),
        )
        .when(
            value.rlike("^(?=.*[a-f:])[0-9a-f:]+$"), mask(value, "0", hexadecimal=True)
        )
        .otherwise(mask(value, "0"))
    )


def apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the separators or capitalisation of the original mention to a surrogate."""
    with_separators = zip_with(
        split(mention, ALPHANUMERIC_PATTERN),
        _characters(surrogate),
        lambda sep, char: concat_ws("", sep, char),
    )
    with_case = zip_with(
        _characters(mention),
        _characters(surrogate),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return array_join(
        when(kind.isin(*KINDS_WITH_SEPARATORS), with_separators).otherwise(with_case),
        "",
    )


def _let(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def _characters(text: Column) -> Column:
    return split(text, "")


def _build_given_name_map(key: str) -> Column:
    """Map each given name to another of the same script and gender.

    The mapping is a keyed cyclic permutation, so it is one-to-one and no name maps to itself.
    """
    entries = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        entries += [f"{cycle[index - 1]}:{name}" for index, name in enumerate(cycle)]
    return str_to_map(lit(",".join(entries)))


def _mask_characters(text: Column, seed: Column, hexadecimal: bool = False) -> Column:
    letter_classes = [
        *_LETTER_CLASSES,
        *((source.upper(), target.upper()) for source, target in _LETTER_CLASSES),
    ]
    char_classes = (
        [(digits + "abcdef",) * 2]
        if hexadecimal
        else [(digits, digits), *letter_classes]
    )
    alphabets = expr(f"array({', '.join(f'array{pair!r}' for pair in char_classes)})")
    script_ranges = expr(
        f"array({', '.join(f'array{pair!r}' for pair in _SCRIPT_RANGES)})"
    )

    def replace_char(char: Column, number: Column) -> Column:
        def pick_from_alphabet(alphabet: Column) -> Column:
            return substr(
                alphabet, pmod(number, length(alphabet)).cast("int") + 1, lit(1)
            )

        def pick_from_range(bounds: Column) -> Column:
            code_point = bounds[0] + pmod(number, bounds[1] - bounds[0] + 1)
            return decode(unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

        return coalesce(
            _let(
                get(F.filter(alphabets, lambda pair: contains(pair[0], char)), 0)[1],
                pick_from_alphabet,
            ),
            _let(
                get(
                    F.filter(
                        script_ranges,
                        lambda bounds: F.ascii(char).between(bounds[0], bounds[1]),
                    ),
                    0,
                ),
                pick_from_range,
            ),
            when(
                char.rlike(r"[\p{L}\p{N}]"),
                pick_from_alphabet(lit(_LETTER_CLASSES[1][1])),
            ).otherwise(char),
        )

    def replace_all(bound_seed: Column) -> Column:
        return transform(
            _characters(text),
            lambda char, index: replace_char(char, xxhash64(bound_seed, index)),
        )

    return array_join(_let(seed, replace_all), "")


def _mask_ipv4_address(value: Column, seed: Column, same_widths: bool) -> Column:
    def mask_octet(octet: Column, index: Column) -> Column:
        bounds = array(*map(lit, (0, 10, 100, 256)))
        low, high = (
            (bounds[length(octet) - 1], bounds[length(octet)])
            if same_widths
            else (bounds[0], bounds[3])
        )
        return (low + pmod(xxhash64(seed, index), high - low)).cast("string")

    return array_join(transform(split(value, r"\."), mask_octet), ".")


def _append_luhn_digit(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(_characters(reverse(number)), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(number, pmod(-total, 10).cast("string"))


def _build_iban(original: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    country = left(original, lit(2))
    remainder = aggregate(
        _characters(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
