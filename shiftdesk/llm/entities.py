"""PII entity types, with rules for detecting and normalizing mentions and for generating surrogate values."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# (character class, replacement alphabet) pairs. The first matching class is used.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-åè-ïò-öù-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجدرسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדזחטלסקרשת"),
    (r"\p{IsHan}", "安白方高何江李林马山田王文云周"),
    (r"\p{IsHiragana}", "あかきさしたちなはまみやら"),
    (r"\p{IsKatakana}", "アカキサシタチナハマミヤラ"),
    (r"\p{IsHangul}", "강나도민서수영우은재준지하현"),
    (r"\p{IsThai}", "กคงจชดตนบมรลวส"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)
HEX_DIGITS = "0123456789abcdef"
# Documented access token prefixes of common services, as regular expressions.
TOKEN_PREFIXES = "AIza AKIA ASIA gh[oprsu]_ github_pat_ glpat- hf_ [rs]k_live_ [rs]k_test_ sk- xox[abprs]-".split()
# English street address suffixes.
STREET_TYPES = "Avenue Boulevard Drive Lane Road Street".split()

# Thai, kana, Han and Hangul, where a mention may be adjacent to a word with no space in between.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{AC00}-\x{D7AF}"
)
# For word boundary checks: a letter or digit that would make an adjacent mention part of a longer word.
WORD_CHARACTER = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"


@dataclass(frozen=True)
class EntityType:
    """A PII entity type, defined by Java regular expressions.

    A mention matches `pattern`, preceded by `context` if set. The characters matching `slot`, lowercased, form its
    normalized value; the rest are formatting. `frame` splits the normalized value into three groups: a prefix and a
    suffix that are preserved, and a middle that is replaced. `finish` then makes the surrogate valid for its type.
    """

    name: str
    pattern: str
    slot: str = "."
    frame: str = "()(.*)()"
    context: str = ""
    finish: Callable[[Column], Column] = lambda value: value


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def is_plain_number(mention: Column) -> Column:
    """Return whether a mention is a run of 13 to 19 digits that fails the Luhn check, such as an order number."""
    return F.when(
        mention.rlike(r"\A\d{13,19}\z"), _fix_luhn_check_digit(mention) != mention
    ).otherwise(False)


def _fix_luhn_check_digit(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    payload = F.left(number, F.length(number) - 1)
    total = F.aggregate(
        F.transform(_split_characters(F.reverse(payload)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _fix_iban_check_digits(account: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    country = F.left(account, F.lit(2))
    bban = F.substr(account, F.lit(5))
    remainder = F.aggregate(
        _split_characters(F.concat(bban, country, F.lit("00"))), F.lit(0), update_mod97
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, bban)


def _fix_ip_octets(address: Column) -> Column:
    def fix_octet(octet: Column) -> Column:
        number = octet.cast("long")
        num_digits = F.length(octet)
        return (
            F.when(num_digits == 3, 100 + number % 156)
            .when(num_digits == 2, 10 + number % 90)
            .otherwise(number)
        )

    return F.array_join(
        F.transform(F.split(address, r"\."), fix_octet).cast("array<string>"), "."
    )


def _map_to_hex_digits(address: Column) -> Column:
    return F.translate(address, "ghiklmnoprstuvz", "abcdefabcdefabc")


def _fix_house_number(address: Column) -> Column:
    return F.regexp_replace(address, r"\A0", "1")


_IPV6_GROUP = r"(?::\p{XDigit}{1,4}+)"
_TOKEN_PREFIX_PATTERN = "|".join(TOKEN_PREFIXES)
_IPV4_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
CAPITALISED_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}\p{L}*+(?:-\p{Lu}\p{Ll}++)?"
# Match a long dotted word only from its start, to avoid rescanning it from every segment.
_NOT_MID_WORD = rf"(?<!{WORD_CHARACTER}[._%+-]{{1,3}})"
# Tokens may be of any length, have multiple dot-separated segments, and be Base64-encoded.
_TOKEN_SUFFIX_PATTERN = r"(?:\.[\w+/-]{8,}+)*+=*+"

EMAIL = EntityType(
    "email",
    rf"(?:{_NOT_MID_WORD}{WORD_CHARACTER}[{WORD_CHARACTER}._%+-]*+|[{_UNSPACED_SCRIPT_RANGES}])[{_UNSPACED_SCRIPT_RANGES}]{{0,63}}+"
    rf"@[\p{{L}}\p{{N}}][\p{{L}}\p{{N}}.-]*\.(?:[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]{{2,}}+|[{_UNSPACED_SCRIPT_RANGES}]{{2,3}})",
    frame=r"()(.*)(\.[^.]*)",
)
IP_ADDRESS = EntityType(
    "ip_address",
    rf"(?<!\d\.){_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}(?!\.\d)",
    finish=_fix_ip_octets,
)
# Global and local addresses only. Their first group distinguishes them from times and qualified names in code.
IPV6_ADDRESS = EntityType(
    "ipv6_address",
    rf"(?i:[23][\da-f]{{3}}|f[cd][\da-f]{{2}}|fe80)(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})",
    frame="(.{5})(.*)()",
    finish=_map_to_hex_digits,
)
MAC_ADDRESS = EntityType(
    "mac_address",
    r"(?![\d-]{17})\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}|(?:-\p{XDigit}{2}){5})",
    slot=r"\p{XDigit}",
    finish=_map_to_hex_digits,
)
STREET_ADDRESS = EntityType(
    "street_address",
    rf"\d{{1,5}} (?:\p{{Lu}}\p{{Ll}}{{1,40}}+ ){{1,3}}(?:{'|'.join(STREET_TYPES)})",
    frame=r"()(.*)( \S+)",
    finish=_fix_house_number,
)
CARD = EntityType(
    "card",
    r"[2-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    slot=r"\d",
    frame="(.)(.*)()",
    finish=_fix_luhn_check_digit,
)
NATIONAL_ID = EntityType("national_id", r"\d{3}-\d{2}-\d{4}", r"\d")
# Phone numbers are normalized to their last ten digits, so they match with or without a country code.
PHONE = EntityType(
    "phone",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3}[ .-]\d{2}[ .-]?\d{2}|\+\d(?:[ .-]?\d){7,14}"
    r"|(?<!\d )(?:0\d{1,4} \d{3,4}|\d{3} \d{3}) \d{4}(?! \d)",
    r"\d(?!(?:\D*\d){10})",
)
IBAN = EntityType(
    "iban",
    r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d[A-Z\d]{0,2})?",
    r"\w",
    "(..)(.*)()",
    finish=_fix_iban_check_digits,
)
ACCESS_TOKEN = EntityType(
    "access_token",
    rf"(?<!\w-)(?:(?:{_TOKEN_PREFIX_PATTERN})(?=[a-zA-Z_-]*+\d|[A-Z]{{16}}\b|\w{{30}})|eyJ(?=[\w-]++\.))[\w-]{{16,}}+{_TOKEN_SUFFIX_PATTERN}",
    frame=f"({_TOKEN_PREFIX_PATTERN.lower()}|eyj)(.*)()",
)
SECRET = EntityType(
    "secret",
    rf"\w[\w+/-]*+{_TOKEN_SUFFIX_PATTERN}",
    context=r"""(?=[\w+/-]{20}|[\w-]{8,}+\.[\w-]{12})(?<=(?i:token|secret|key|password)["']? ?[=:] ?["']?)""",
)
# Gender and case endings of Russian surnames are treated as formatting, so all forms map to the same surrogate.
NAME = EntityType(
    "name",
    r"\p{Lu}[\p{L}'’-]*",
    slot=r"(?iu)(?!(?<=..(?:ов|ев|ин))(?:[ауе]|ым|ой)$|(?<=..(?:ов|ев|ин)[ыо])[мй]$).",
    frame=r"()(..*?)((?<=..)(?:ов|ев|ин|ая|ий|ος|ης|ου)|)",
)
GIVEN_NAME = EntityType("given_name", r"\p{Lu}\p{L}*")

# Entity types that can be detected by pattern alone, in order of matching precedence.
STRUCTURED_ENTITY_TYPES = (
    EMAIL,
    IP_ADDRESS,
    IPV6_ADDRESS,
    MAC_ADDRESS,
    STREET_ADDRESS,
    CARD,
    NATIONAL_ID,
    PHONE,
    IBAN,
    ACCESS_TOKEN,
    SECRET,
)


def scramble_text(text: Column, seed: Column) -> Column:
    """Replace each letter and digit with one of the same class and script, chosen deterministically from `seed`."""

    def replace_character(context: Column, character: Column, index: Column) -> Column:
        alphabet_cases = (
            F.when(character.rlike(char_class), alphabet)
            for char_class, alphabet in ALPHABETS
        )
        alphabet = F.coalesce(
            F.when(context["is_hex"], HEX_DIGITS), *alphabet_cases, character
        )
        return F.substr(
            alphabet,
            F.pmod(F.xxhash64(context["seed"], index), F.length(alphabet)).cast("int")
            + 1,
            F.lit(1),
        )

    is_hex = text.rlike(r"\A(?=.*[a-f])[0-9a-f]{20,}\z")
    return F.array_join(
        _transform_with_context(
            _split_characters(text), replace_character, is_hex=is_hex, seed=seed
        ),
        "",
    )


def normalize_mention(mention: Column, slot: Column) -> Column:
    """Return the normalized value shared by all mentions of an entity: the lowercased characters matching `slot`."""
    return F.lower(F.array_join(F.regexp_extract_all(mention, slot, 0), ""))


def apply_mention_format(mention: Column, slot: Column, value: Column) -> Column:
    """Format `value` with the mention's separators and casing. Any remaining characters go into the last slot."""

    def fill_slot(context: Column, original: Column, index: Column) -> Column:
        replacement = F.when(
            index + 1 < context["slots"], F.get(context["characters"], index)
        ).otherwise(F.substr(value, index + 1))
        return F.when(
            (original != F.lower(original)) | context["in_capitals"],
            F.upper(replacement),
        ).otherwise(replacement)

    is_uppercase = (mention == F.upper(mention)) & (mention != F.lower(mention))
    context = {
        "slots": F.regexp_count(mention, slot),
        "characters": _split_characters(value),
        "in_capitals": is_uppercase,
    }
    replacements = _transform_with_context(
        F.regexp_extract_all(mention, slot, 0), fill_slot, **context
    )
    return interleave_text(F.split(mention, slot), replacements)


def _transform_with_context(
    items: Column, func: Callable[[Column, Column, Column], Column], **context: Column
) -> Column:
    """Apply `func(context, item, index)` to each array element.

    The context is wrapped in a single-element array so that it is evaluated once rather than per element.
    """
    context_array = F.array(
        F.struct(*(value.alias(name) for name, value in context.items()))
    )
    return F.transform(
        context_array,
        lambda values: F.transform(
            items, lambda item, index: func(values, item, index)
        ),
    )[0]


def interleave_text(segments: Column, replacements: Column) -> Column:
    """Concatenate text segments, inserting the corresponding replacement after each one."""
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )
