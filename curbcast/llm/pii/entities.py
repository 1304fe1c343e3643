"""Detect PII mentions and normalise them so that mentions of the same entity match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substr,
    when,
)

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        alice amanda angela anna barbara camille carmen charlotte claire claudia elizabeth emily emma fatima
        hannah helen ingrid isabel jane jennifer jessica julia karen laura linda lisa lucía margaret maria marie
        mary maría michelle monika nancy nathalie olivia patricia priya rachel sabine sandra sarah sofia sophie susan
    """.split(),
    (
        "latin",
        "male",
    ): """
        ahmed alejandro andrew anthony antonio bob brian carlos charles christopher daniel david diego françois
        george hans jacques james javier john joseph josé juan jürgen kevin klaus luis lukas matthew michael
        miguel mohammed nicolas pablo paul peter philippe pierre richard robert stefan steven thomas william
    """.split(),
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    ("greek", "female"): "βασιλική γεωργία ελένη κατερίνα μαρία σοφία".split(),
    ("greek", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
}
# Honorifics that precede a person's name.
TITLES = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sr Sra Srta г-жа г-н κυρία κύριος".split()

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = "[0-9A-Fa-f]{1,4}"
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|[sp]k[-_](?:live_|test_)?|xox[abp]-)"
_SECRET_ASSIGNMENT_LOOKBEHIND = r"""(?<=[=:"'] ?)(?<=(?i:token|secret|password|passwd|api_?key|access_key)["']? ?[=:] ?["']?)"""

# Regexes for structured PII, in order of precedence.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?=\w{{4}}:)(?:(?:{_IPV6_GROUP}:){{7}}{_IPV6_GROUP}|(?:{_IPV6_GROUP}:){{1,6}}(?::{_IPV6_GROUP}){{1,6}})",
    "card": r"(?=\d)(?<!\d\.)(?:\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?=[\d+(])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11})(?![.-]\d)",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "secret": rf"{_KEY_PREFIX}[\w-]{{16,256}}|{_SECRET_ASSIGNMENT_LOOKBEHIND}(?=[\w+/-]{{0,64}}\d)[\w+/-]{{8,}}+",
}
# Non-identifying prefixes that are preserved: phone country codes and access key type prefixes.
_PREFIX_PATTERNS = {
    "phone": r"^(?:\+\d{1,3}(?=[ .(-])|\+[17]|\+\d\d|1(?=[ .(-]))",
    "secret": f"^{_KEY_PREFIX}(?=.{{16}})",
}
KINDS_WITH_SEPARATORS = ("card", "national_id", "phone", "iban")
ALPHANUMERIC_PATTERN = "[0-9A-Z]"

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_ALL_GIVEN_NAMES = sorted(name for names in GIVEN_NAMES.values() for name in names)
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(name.capitalize() for name in _ALL_GIVEN_NAMES)})"
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
_NAME_PATTERN = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_PERSON_PATTERN = (
    rf"(?=[\p{{Lu}}гκ]){_WORD_START}(?:(?:{_TITLE_PATTERN}){{1,3}}+|(?={_GIVEN_NAME_PATTERN} {_NAME_PATTERN}))"
    rf"((?:{_GIVEN_NAME_PATTERN} ){{1,3}}{_NAME_PATTERN}|{_NAME_PATTERN}(?: {_NAME_PATTERN})?){_WORD_END}"
)


def extract_person_names(text: Column) -> Column:
    """Return the distinct words of all person names that follow a title or start with a known given name."""
    joined_names = array_join(regexp_extract_all(text, lit(_PERSON_PATTERN), 1), " ")
    return array_distinct(array_remove(split(joined_names, " "), ""))


def build_mention_pattern(names: Column) -> Column:
    """Build a regex that matches structured PII and every occurrence of ``names``, with or without a title."""
    longer_first = sort_array(names, asc=False)
    alternatives = concat_ws(
        "|",
        lit("|".join(f"(?:{pattern})" for pattern in PATTERNS.values())),
        longer_first,
    )
    return concat(lit(f"{_WORD_START}(?:"), alternatives, lit(f"){_WORD_END}"))


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per PII mention in ``texts`` (``key``, ``text``), indexed by ``position``.

    Each mention is split into a preserved prefix, ``lead``, and the remainder, ``written``. ``value``
    is ``written`` normalised for case and separators, so (``kind``, ``value``) identifies an entity.
    """
    mention = col("mention")
    kind = col("kind")
    written = col("written")
    matches = regexp_extract_all("text", build_mention_pattern(col("names")), 0)
    detected_kind = coalesce(
        when(lower(mention).isin(_ALL_GIVEN_NAMES), "given_name").when(
            array_contains("names", mention), "surname"
        ),
        *(
            when(mention.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in PATTERNS.items()
        ),
        lit("secret"),
    )
    prefixes = (
        when(kind == name, regexp_extract(mention, pattern, 0))
        for name, pattern in _PREFIX_PATTERNS.items()
    )
    normalised_value = (
        when(
            kind.isin(*KINDS_WITH_SEPARATORS),
            regexp_replace(written, f"(?!{ALPHANUMERIC_PATTERN}).", ""),
        )
        .when(kind == "secret", written)
        .otherwise(lower(written))
    )
    return (
        texts.withColumn("names", extract_person_names(col("text")))
        .select("key", "names", posexplode(matches).alias("position", "mention"))
        .withColumn("kind", detected_kind)
        .withColumn("lead", coalesce(*prefixes, lit("")))
        .withColumn("written", substr(mention, length("lead") + 1))
        .select(
            "key",
            "position",
            "kind",
            "lead",
            "written",
            normalised_value.alias("value"),
        )
    )
