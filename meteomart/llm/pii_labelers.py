"""PII type definitions and the weak labelers that vote on whether a candidate span is PII.

A labeler returns 1 for PII, -1 for non-PII, or 0 to abstain. Patterns use possessive quantifiers and are anchored
to the start of a run. This does not change their matches, but prevents quadratic backtracking and stack overflows
on long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# Common English, French, German, Spanish and Vietnamese given names.
GIVEN_NAMES = (
    "james john robert michael william david richard joseph thomas charles daniel peter alice mary patricia jennifer "
    "linda elizabeth barbara susan jessica sarah karen emily emma jane olivia "
    "jean pierre michel philippe nicolas françois marie nathalie isabelle sophie camille "
    "hans klaus jürgen stefan wolfgang andreas ursula monika petra sabine anna "
    "antonio josé manuel francisco juan carlos javier maría maria carmen isabel laura lucía "
    "minh linh hương dũng tuấn"
).split()
# Titles and other words that directly precede a name but are not part of it.
TITLES = "mr mrs ms dr prof dear signed named mme monsieur madame herr frau señor señora".split()
# Words that indicate a non-person entity, and role-based mailboxes that do not identify an individual.
IMPERSONAL_WORDS = (
    "license licence public general university institute company corporation foundation department ministry street "
    "avenue road river city county united national international software version"
).split()
ROLE_MAILBOXES = "info support sales admin contact noreply no-reply webmaster postmaster abuse".split()
# Major email providers, payment card prefixes, country calling codes, and well-known API key prefixes.
MAIL_PROVIDERS = "gmail yahoo hotmail outlook icloud protonmail gmx orange".split()
CARD_ISSUERS = "34 37 4 51 52 53 54 55 6011 65".split()
CALLING_CODES = "1 33 34 39 44 49 52 55 61 81 84 86 91".split()
KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)
STREET_TYPES = "Street Avenue Road Boulevard Lane Drive Court Square".split()
# Context words indicating that the following number or code is not PII.
TECHNICAL_CUES = "version release build revision commit checksum sha sha1 sha256 md5 isbn order invoice section".split()

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _reject_only_validator(pattern: str) -> Callable[[Column], Column]:
    """Build a validator that returns false on a mismatch and null (abstain) on a match."""
    return lambda value: when(~value.rlike(pattern), False)


def _is_card_number(value: Column) -> Column:
    def luhn_term(character: Column, index_from_right: Column) -> Column:
        digit = character.cast("int")
        return (
            when(index_from_right % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    has_valid_checksum = (
        aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    )
    return when(
        length(_extract_digits(value)).between(13, 19), has_valid_checksum
    ).otherwise(False)


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    ``pattern`` generates candidates and runs only on texts that match ``trigger``, a cheaper prefilter.
    ``is_valid`` checks a candidate's format, and ``cues`` are context words that precede one. ``listed`` and
    ``impersonal`` are the positive and negative gazetteer patterns. A ``base`` type is detected by format alone.
    """

    name: str
    pattern: str
    trigger: str
    is_valid: Callable[[Column], Column]
    cues: str
    listed: str | None = None
    impersonal: str | None = None
    base: bool = False


PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        is_valid=lambda value: lit(True),
        cues="email e-mail mail mailto contact write courriel correo",
        listed=rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}\.",
        impersonal=rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}@",
        base=True,
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        trigger="[0-9]",
        is_valid=_regex_validator(rf"^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"),
        cues="ip host client login from",
        impersonal=r"^(?:127\.|0\.0\.0\.0$|255\.)",
        base=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        trigger="[0-9]",
        is_valid=_is_card_number,
        cues="card visa mastercard amex carte karte kreditkarte tarjeta",
        listed=rf"^(?=.{{13,23}}$){_regex_alternation(CARD_ISSUERS)}",
        base=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        trigger="[0-9]",
        is_valid=lambda value: length(_extract_digits(value)).between(9, 15),
        cues="phone tel telephone mobile call fax téléphone telefon teléfono",
        listed=rf"^\+{_regex_alternation(CALLING_CODES)}.{{9}}",
        base=True,
    ),
    PiiType(
        "local_phone",
        r"[(0-9](?<![\w.+-].)(?<!\+[0-9]{1,3}[ .-].)"
        r"(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        trigger="[0-9]",
        is_valid=lambda value: when(value.rlike(r"^\(?[01]"), False).when(
            value.rlike(r"[()-]"), True
        ),
        cues="phone tel telephone mobile call fax téléphone telefon teléfono",
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiType(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger="[0-9]",
        is_valid=_regex_validator(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
        cues="ssn security taxpayer",
    ),
    PiiType(
        "birth_date",
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![\w/-])",
        trigger="[0-9]",
        is_valid=_reject_only_validator(
            r"^(?:19|20)..-(?:0[1-9]|1[0-2])-[0-3]|^[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)"
        ),
        cues="born birth birthday dob née naissance geboren nacido nacida nacimiento",
    ),
    PiiType(
        "address",
        rf"[0-9](?<![\w.-].)[0-9]{{0,4}}+(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {_regex_alternation(STREET_TYPES)}\b",
        trigger="[0-9]",
        is_valid=_regex_validator("^[1-9]"),
        cues="address lives resides ship deliver adresse dirección",
    ),
    PiiType(
        "secret",
        r"(?<![\w/+-])[\w/+-]{20,}+",
        trigger="[0-9]",
        is_valid=_reject_only_validator(r"^(?=.{20,200}$)(?=.*[0-9]).*[A-Za-z]"),
        cues="token secret password passwd key apikey bearer authorization credential",
        listed=rf"^{_regex_alternation(KEY_PREFIXES)}",
    ),
    PiiType(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?= \p{Lu})"
        rf"(?<!\b(?iu:{_regex_alternation(TITLES)}))"
        r"(?: \p{Lu}\p{Ll}++){1,3}+",
        trigger=r"\p{Lu}",
        is_valid=_reject_only_validator(r"^.{5,60}$"),
        cues=" ".join(TITLES),
        listed=rf"(?iu)(?:^| ){_regex_alternation(GIVEN_NAMES)} ",
        impersonal=rf"(?i)\b{_regex_alternation(IMPERSONAL_WORDS)}\b",
    ),
)


def _dispatch_by_type(
    span: Column, build_expr: Callable[[PiiType], Column | None]
) -> Column:
    """Select the expression for the span's ``kind``, an index into ``PII_TYPES``, or null if that type has none."""
    cases = [(i, build_expr(pii_type)) for i, pii_type in enumerate(PII_TYPES)]
    return coalesce(
        *(when(span["kind"] == i, case) for i, case in cases if case is not None)
    )


def _vote(condition: Column, vote: int) -> Column:
    return when(condition, vote).otherwise(0)


def _preceded_by_cue(span: Column, cues: list[str], words_between: int) -> Column:
    """Check whether a cue precedes the span on the same line, as a word or an identifier suffix."""
    gap = r"[^\p{L}\p{N}\n]"
    return span["before"].rlike(
        rf"(?iu)(?<!\p{{L}}){_regex_alternation(cues)}(?:{gap}++\p{{L}}++){{0,{words_between}}}{gap}*+\z"
    )


def format_labeler(span: Column) -> Column:
    """Regex: vote on whether the span passes its type's strict format or checksum validation."""
    return coalesce(
        _dispatch_by_type(span, lambda pii_type: pii_type.is_valid(span["value"])).cast(
            "int"
        )
        * 2
        - 1,
        lit(0),
    )


def placeholder_labeler(span: Column) -> Column:
    """Regex: vote non-PII for placeholders with a repeated word, a repeated character or sequential digits."""
    return _vote(
        span["value"].rlike(r"(?i)^(\p{L}++) \1\b|(\w)(?:[ .-]?\2){7}|123-?45-?6789"),
        -1,
    )


def gazetteer_labeler(span: Column) -> Column:
    """Gazetteer: vote PII for a known given name, email provider, card issuer, calling code or key prefix."""
    return _vote(
        _dispatch_by_type(
            span,
            lambda pii_type: (
                span["value"].rlike(pii_type.listed) if pii_type.listed else None
            ),
        ),
        1,
    )


def impersonal_labeler(span: Column) -> Column:
    """Gazetteer: vote non-PII for an institution, role-based mailbox, reserved IP address or toll-free number."""
    return _vote(
        _dispatch_by_type(
            span,
            lambda pii_type: (
                span["value"].rlike(pii_type.impersonal)
                if pii_type.impersonal
                else None
            ),
        ),
        -1,
    )


def cue_labeler(span: Column) -> Column:
    """Context: vote PII if a cue for the span's type precedes it with at most two words between (none for names)."""

    def has_cue(pii_type: PiiType) -> Column:
        return _preceded_by_cue(
            span,
            pii_type.cues.split(),
            words_between=0 if pii_type.name == "name" else 2,
        )

    return _vote(_dispatch_by_type(span, has_cue), 1)


def technical_labeler(span: Column) -> Column:
    """Context: vote non-PII if the preceding word indicates a version, checksum or similar identifier."""
    return _vote(_preceded_by_cue(span, TECHNICAL_CUES, 0), -1)


LABELERS = {
    "format": format_labeler,
    "filler": placeholder_labeler,
    "listed": gazetteer_labeler,
    "impersonal": impersonal_labeler,
    "cue": cue_labeler,
    "technical": technical_labeler,
}

# Classifier features in addition to the PII type and votes. The labelers do not use these.
SPAN_FEATURES = {
    "assigned": lambda span: span["before"].rlike(r"""[=:] ?["']?\z"""),
    "quoted": lambda span: span["before"].rlike(r"""["']\z""")
    & span["after"].rlike(r"""^["']"""),
    "inside_word": lambda span: span["before"].rlike(r"\p{L}\z")
    | span["after"].rlike(r"^\p{L}"),
    "short": lambda span: length(span["value"]) < 8,
    "letters_and_digits": lambda span: span["value"].rlike(r"\p{L}[0-9]|[0-9]\p{L}"),
}
