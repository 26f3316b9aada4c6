"""PII entity rules: patterns that generate candidates, and weak labeling functions that vote on them.

All conditions are SQL expressions over a candidate's `value`, its `digits`, and the text `before` and `after` it.
"""

from dataclasses import dataclass

from firstday.functions.expressions import text as literal

# Gazetteers.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrew Anna Anne Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emily Emma Fatima Hans Ivan James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Laura Linda Lisa
    Luis Lukas Maria María Marie Mark Mary Matthew Michael Mohammed Olga Patricia Paul Peter Pierre Priya Richard
    Robert Sarah Sophie Susan Thomas Wei William
"""
SURNAMES = """
    Anderson Bernard Brown Chen Davis Doe Dubois Fernández Fischer Garcia García González Johnson Jones Khan Kim
    Lee Lopez López Martin Martínez Miller Müller Nguyen Patel Rodríguez Rossi Schmidt Schneider Silva Singh Smith
    Taylor Wang Weber Williams Wilson
"""
NAME_STOPWORDS = """
    Agency Association Avenue Bank City College Commons Company County Foundation Group Hospital Inc Institute
    Island Lake License Ltd New North Park Public River Road School South States Street The United University
"""
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Dr Drive Lane Ln Place Rd Road Square St Street Terrace Way"
TOP_LEVEL_DOMAINS = (
    "au br ca ch cn co com de edu es eu fr gov in info io it jp net nl org ru uk us"
)
FILE_EXTENSIONS = "css gif html jpeg jpg js png svg webp"
TOLL_FREE_CODES = "800 833 844 855 866 877 888"
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"

# Issuer prefixes and lengths of Visa, Mastercard, American Express, Diners Club and Discover card numbers.
CARD_ISSUER_PATTERN = r"^(4\d{12}(\d{3}){0,2}|(5[1-5]|2[2-7])\d{14}|3[47]\d{13}|3[068]\d{12}|6(011|5\d\d)\d{12})$"

# Context words indicating that the following number is not PII.
NON_PII_NUMBER_CUES = "build|doi|invoice|isbn|item|model|order|part|ref|release|serial|sku|ticket|tracking|version"

LABELING_FUNCTIONS = ("format", "boundary", "gazetteer", "cue", "counter_cue")


def _rlike(column: str, pattern: str) -> str:
    return f"{column} RLIKE {literal(pattern)}"


def _in_gazetteer(expr: str, gazetteer: str) -> str:
    return f"{expr} IN ({', '.join(map(literal, gazetteer.split()))})"


def _preceded_by_cue(cues: str) -> str:
    """Build a SQL condition that checks whether any of the four words before the candidate starts with a cue."""
    return _rlike("before", rf"(?iU)\b(?:{cues})\w*+(?:\W++\w++){{0,3}}\W*+$")


@dataclass(frozen=True)
class EntityRule:
    """A PII detection rule. `pattern` extracts candidates from texts that pass the cheap `guard` prefilter.

    Candidates that fail `possible` are dropped, those that satisfy `certain` are always accepted, and the rest are
    classified by vote. `format` and `gazetteer` hold the (positive, negative) conditions of those labeling functions.
    """

    name: str
    pattern: str
    cues: str
    guard: str = "has_digit"
    possible: str = "true"
    certain: str = "false"
    format: tuple[str, str] = ("false", "false")
    gazetteer: tuple[str, str] = ("false", "false")
    counter_cues: str = NON_PII_NUMBER_CUES

    @property
    def votes(self) -> str:
        """SQL array of votes in LABELING_FUNCTIONS order: 1 for positive, -1 for negative and 0 for abstain."""
        lacks_boundary = (
            _rlike("before", r"[\w/#-]\z")
            + " OR "
            + _rlike("after", r"^(?:\w|[/.-]\d)")
        )
        conditions = (
            self.format,
            ("false", lacks_boundary),
            self.gazetteer,
            (_preceded_by_cue(self.cues), "false"),
            ("false", _preceded_by_cue(rf"(?:{self.counter_cues})\b")),
        )
        return f"array({', '.join(f'CASE WHEN {neg} THEN -1 WHEN {pos} THEN 1 ELSE 0 END' for pos, neg in conditions)})"


_PASSES_LUHN = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> CAST(digit AS INT) * (1 + place % 2)),
    0, (total, term) -> total + IF(term > 9, term - 9, term)) % 10 = 0"""
_PASSES_MOD_97 = """aggregate(
    transform(split(replace(substr(value, 5) || left(value, 4), ' ', ''), ''), sign -> CAST(conv(sign, 36, 10) AS INT)),
    0, (rest, term) -> (rest * IF(term > 9, 100, 10) + term) % 97) = 1"""
_FIRST_WORD = "substring_index(value, ' ', 1)"
_LAST_WORD = "substring_index(value, ' ', -1)"
_SUFFIX_EXPR = "lower(substring_index(value, '.', -1))"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

# Quantifiers are possessive, and a match can start only at the end of a character run or of the previous match. This
# finds the same matches as the naive patterns, but in linear time and without recursion on very long runs.
ENTITY_RULES = (
    EntityRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact|e-?mail|mail|reach|write",
        guard="contains(text, '@')",
        certain="true",
        format=(
            _rlike("value", r"\.[A-Za-z]{2,}+$"),
            _rlike("value", r"\.\.|\.[0-9]++$"),
        ),
        gazetteer=(
            _in_gazetteer(_SUFFIX_EXPR, TOP_LEVEL_DOMAINS),
            _in_gazetteer(_SUFFIX_EXPR, FILE_EXTENSIONS),
        ),
        counter_cues="clone|install|npm|src",
    ),
    EntityRule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues="addr|client|host|ip|login|server",
        possible=r"forall(split(value, '\\.'), part -> CAST(part AS DOUBLE) <= 255)",
        certain="true",
        format=("length(digits) > 6", "length(digits) = 4"),
        gazetteer=("false", _rlike("value", r"^(0|10|127|192\.168|255)\.")),
    ),
    EntityRule(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        cues="amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa",
        possible=f"IF(length(digits) <= 19, {_PASSES_LUHN}, false)",
        certain="length(digits) >= 16",
        format=(
            _rlike("value", r"^\d{4}[ -]\d{4,6}[ -]\d{4}"),
            _rlike("digits", r"^(\d)\1{12}"),
        ),
        gazetteer=("true", f"NOT {_rlike('digits', CARD_ISSUER_PATTERN)}"),
    ),
    EntityRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="call|fax|mobil|phone|tel|tél",
        possible="length(digits) BETWEEN 8 AND 15",
        certain="true",
        format=(
            _rlike("value", r"^\+[1-9]\d{0,2}[ (-]"),
            _rlike("value", r"^\+(0|\d+\.\d+$)"),
        ),
    ),
    EntityRule(
        "phone",
        r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        cues="call|fax|mobil|phone|tel|tél",
        format=(
            _rlike("value", r"^(\(\d{3}\) ?|\d{3}-)\d{3}-"),
            _rlike("digits", "^[01]"),
        ),
        gazetteer=("false", _in_gazetteer("left(digits, 3)", TOLL_FREE_CODES)),
    ),
    EntityRule(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        cues="social security|ssn|taxpayer",
        format=("true", _rlike("value", "^(000|666|9)|-00-|-0000")),
    ),
    EntityRule(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="account|bank|compte|cuenta|iban|konto",
        possible=_PASSES_MOD_97,
        gazetteer=("true", f"NOT {_in_gazetteer('left(value, 2)', IBAN_COUNTRIES)}"),
    ),
    EntityRule(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}",
        cues="address|deliver|live|resid|ship",
        gazetteer=("true", f"NOT {_in_gazetteer(_LAST_WORD, STREET_TYPES)}"),
    ),
    EntityRule(
        "birthdate",
        r"(?<![0-9.])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        cues=r"birth|born\b|dob\b|geboren|nacid|naissance",
        counter_cues="posted|published|released|updated",
    ),
    EntityRule(
        "name",
        rf"{_CAPITALIZED_WORD_PATTERN}(?: \p{{Lu}}\.)? {_CAPITALIZED_WORD_PATTERN}(?! \p{{Lu}}[\p{{Ll}}.])",
        cues=r"(?:dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|patient|prof|regards|señora?|signed)\b",
        guard="true",
        gazetteer=(
            f"{_in_gazetteer(_FIRST_WORD, GIVEN_NAMES)} OR {_in_gazetteer(_LAST_WORD, SURNAMES)}",
            f"{_in_gazetteer(_FIRST_WORD, NAME_STOPWORDS)} OR {_in_gazetteer(_LAST_WORD, NAME_STOPWORDS)}",
        ),
        counter_cues="brand|city|company|near|titled",
    ),
)
