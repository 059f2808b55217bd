"""PII type definitions and their rules for the regex, gazetteer and context labelers.

Candidate patterns use possessive quantifiers and lookbehinds. They match the same text as their
backtracking equivalents, but in linear time and without recursion, even on long alphanumeric runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    translate,
    when,
)


@dataclass(frozen=True)
class PiiKind:
    """Detection and labeling rules for one PII type. All strings except ``name`` are Java regexes.

    ``trigger`` is a prefilter: texts that do not match it cannot match ``pattern`` and are skipped.
    The regex labeler votes with ``is_well_formed`` and abstains when it is null. The gazetteer
    labeler votes negative if the value matches ``impersonal``, otherwise positive if it matches
    ``listed``. The context labeler does the same with ``NEGATIVE_CUES`` and ``cues`` on the text
    just before the value. If ``form_suffices`` is set, a well-formed candidate is treated as PII
    regardless of the classifier's prediction.
    """

    name: str
    trigger: str
    pattern: str
    is_well_formed: Callable[[Column], Column]
    listed: str
    impersonal: str
    cues: str
    form_suffices: bool = False


def _build_keyword_pattern(keywords: str) -> str:
    return rf"\b(?:{'|'.join(keywords.split())})\b"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    rev_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    return (
        aggregate(transform(rev_digits, weight_digit), lit(0), lambda acc, x: acc + x)
        % 10
        == 0
    )


NEGATIVE_CUES = _build_keyword_pattern(
    "version release build isbn issn doi order invoice serial tracking section chapter page figure"
)

# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = """
    Alejandro Alexander Alice Andrea Andrew Anna Antonio Barbara Camille Carlos Carmen Catherine
    Charles Christopher Claire Daniel David Elena Elizabeth Emily Emma Francisco Hannah Isabel
    Jacques James Javier Jean Jennifer Jessica John Joseph Juan Julia Karen Klaus Laura Linda Louis
    Lukas Manuel Maria Marie Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia
    Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
    Wolfgang
"""

# Words that mark a capitalised phrase as an organisation, place or other non-person entity.
_NON_PERSON_WORDS = """
    Agency Airport Avenue Award Bank Center Church City College Commons Company Corporation County
    Foundation Group Hospital Inc Institute Library Licence License Ltd Museum Park Road School
    Square Street University
"""

_STREET_SUFFIXES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)

_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_PHONE_CUES = _build_keyword_pattern("call cell fax mobile phone tel telefon telephone")
_KEY_PREFIXES = "AKIA|ASIA|AIza|ghp_|sk_live_|xox[bp]-"

PII_KINDS = (
    PiiKind(
        "email",
        trigger="@",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_well_formed=lambda value: lit(True),
        listed=r"(?i)@(?:aol|gmail|gmx|hotmail|icloud|mail[0-9]*|outlook|proton|web|yahoo)\.",
        impersonal=r"(?i)^(?:admin|contact|info|no-?reply|sales|support|webmaster)@",
        cues=_build_keyword_pattern("contact email from mail reach write"),
        form_suffices=True,
    ),
    PiiKind(
        "ip",
        trigger=_DIGIT,
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        is_well_formed=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        listed=r"^(?:10|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\.",
        impersonal=r"^(?:0|127|255)\.",
        cues=_build_keyword_pattern("address client from host ip login"),
        form_suffices=True,
    ),
    PiiKind(
        "card",
        trigger=_DIGIT,
        pattern=r"[0-9](?:[ -]?[0-9])++",
        is_well_formed=lambda value: length(_extract_digits(value)).between(13, 19)
        & _passes_luhn(value),
        listed=r"^(?:(?:4[0-9]|5[1-5]|6[05])(?:[ -]?[0-9]){14}|3[47](?:[ -]?[0-9]){13})$",
        impersonal=r"^(?:.{0,12}$|97[89]|0)",
        cues=_build_keyword_pattern("amex card credit debit mastercard visa"),
        form_suffices=True,
    ),
    PiiKind(
        "phone",
        trigger=_DIGIT,
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_well_formed=lambda value: length(_extract_digits(value)).between(9, 15),
        listed=r"^\+(?:1|7|3[1-49]|4[13-9]|5[25]|61|8[126]|91)[ (.-]",
        impersonal=r"^\+(?:0|.{0,6}$|[0-9]+\.[0-9]+$)",
        cues=_PHONE_CUES,
        form_suffices=True,
    ),
    PiiKind(
        "local_phone",
        trigger=_DIGIT,
        pattern=r"[(\d](?<![\w+.()-].|[\d)] .)\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}(?![ .-]?\d)",
        is_well_formed=lambda value: value.rlike(
            r"^\(?(?:0|[2-9]\d\d\)?.[2-9]\d\d.\d{4})"
        ),
        listed=r"^\(?(?:020|030|040|089|202|206|212|213|305|312|415|617)\b",
        impersonal=r"^\(?0?8(?:00|33|44|55|66|77|88)\b|000$",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "ssn",
        trigger=_DIGIT,
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_well_formed=lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|0000$"),
        listed=r"^(?:[0-6][0-9]{2}|7[0-6][0-9]|77[0-2])",
        impersonal=r"^(?:000-|123-45-6789)",
        cues=_build_keyword_pattern("social security ssn taxpayer"),
    ),
    PiiKind(
        "address",
        trigger=_DIGIT,
        pattern=rf"\d(?<![\w.,].)\d{{0,4}}(?: {_CAPITALISED_WORD}){{1,3}} {_build_keyword_pattern(_STREET_SUFFIXES)}",
        is_well_formed=lambda value: ~value.rlike(r"^(?:0|(?:19|20)[0-9]{2} )"),
        listed=_build_keyword_pattern("Avenue Ave Boulevard Blvd Lane Road Rd Street")
        + "$",
        impersonal=_build_keyword_pattern("District High Supreme Wall"),
        cues=_build_keyword_pattern("address at lives living resides ship"),
    ),
    PiiKind(
        "secret",
        trigger="[=:_-]|A[KSI]",
        pattern=rf"(?:(?<=[=:] ?[\"']?)(?!/)|\b(?={_KEY_PREFIXES}))[\w+/-]{{8,}}+",
        is_well_formed=lambda value: when(value.rlike(r"^[A-Z]?[a-z_/-]++$"), False),
        listed=rf"^(?:{_KEY_PREFIXES}).{{16}}",
        impersonal=r"(?i)example|placeholder|redacted|xxxx|your",
        cues=r"(?:key|passwd|password|pwd|secret|token)[\"']? ?[=:]",
    ),
    PiiKind(
        "name",
        trigger=r" \p{Lu}",
        pattern=rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?: {_CAPITALISED_WORD}){{1,3}}+",
        is_well_formed=lambda value: when(value.rlike(r"\b(\p{L}++) \1\b"), False),
        listed=_build_keyword_pattern(_GIVEN_NAMES) + " ",
        impersonal=_build_keyword_pattern(_NON_PERSON_WORDS),
        cues=r"\b(?:dear|dr|herr|frau|mme|mr|mrs|ms|name is|regards|signed|sra)\b[.,:]?\s*\z",
    ),
)
