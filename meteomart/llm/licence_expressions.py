"""Parsing and evaluating licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

import re
from dataclasses import dataclass
from enum import IntEnum


class Terms(IntEnum):
    """Categories of licence terms, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    UNKNOWN = 4
    RESTRICTED = 5


OTHER = "other"
# Terms for each licence family, keyed by SPDX identifier prefix.
FAMILY_TERMS = {
    "cc0": Terms.PUBLIC_DOMAIN,
    "unlicense": Terms.PUBLIC_DOMAIN,
    "0bsd": Terms.PUBLIC_DOMAIN,
    "mit": Terms.PERMISSIVE,
    "apache": Terms.PERMISSIVE,
    "bsd": Terms.PERMISSIVE,
    "bsl": Terms.PERMISSIVE,
    "isc": Terms.PERMISSIVE,
    "zlib": Terms.PERMISSIVE,
    "cc-by": Terms.PERMISSIVE,
    "lgpl": Terms.WEAK_COPYLEFT,
    "mpl": Terms.WEAK_COPYLEFT,
    "epl": Terms.WEAK_COPYLEFT,
    "gpl": Terms.COPYLEFT,
    "agpl": Terms.COPYLEFT,
    "gfdl": Terms.COPYLEFT,
    "cc-by-sa": Terms.COPYLEFT,
    "cc-by-nc": Terms.RESTRICTED,
    "cc-by-nd": Terms.RESTRICTED,
    "proprietary": Terms.RESTRICTED,
    OTHER: Terms.UNKNOWN,
}
# SPDX exceptions that let other code link to a work without inheriting its copyleft.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[()]|[^\s()]+")


@dataclass(frozen=True)
class LicenceEvaluation:
    """The licence families in an expression and the least restrictive terms that satisfy it."""

    families: frozenset[str]
    terms: Terms


def get_licence_family(identifier: str) -> str:
    """Return the longest family prefix of a lower-case identifier that is not followed by a letter, or ``OTHER``."""
    matching_families = (
        name for name in FAMILY_TERMS if re.match(f"{name}(?![a-z])", identifier)
    )
    return max(matching_families, key=len, default=OTHER)


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to lower-cased postfix tokens using the shunting-yard algorithm.

    WITH binds tighter than AND, and AND tighter than OR. WITH takes exactly one licence and one exception.
    Raises ``ValueError`` if the expression is malformed.
    """
    tokens = _TOKEN_PATTERN.findall(expression.lower())
    output, operators, expects_operand = [], [], True
    for i, token in enumerate(tokens):
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise ValueError(f"Unexpected {token!r}")
        if token == "with" and (
            tokens[i - 1] == ")"
            or "(" in tokens[i + 1 : i + 2]
            or "with" in operators[-1:]
        ):
            raise ValueError("WITH takes one licence and one exception")
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators and operators[-1] != "(":
                output.append(operators.pop())
            if not operators:
                raise ValueError("A bracket is closed but was not opened")
            operators.pop()
        elif token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
        else:
            output.append(token)
        expects_operand = token in _PRECEDENCE or token == "("
    if expects_operand or "(" in operators:
        raise ValueError("The expression is incomplete")
    return output + operators[::-1]


def evaluate(expression: str) -> LicenceEvaluation:
    """Resolve a licence expression to its families and effective terms.

    OR takes the less restrictive terms and AND the more restrictive. A linking exception downgrades copyleft to
    weak copyleft.
    """
    postfix = to_postfix(expression)
    families, stack = set(), []
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if next_token == "with":
            if stack[-1] == Terms.COPYLEFT and token.startswith(LINKING_EXCEPTIONS):
                stack[-1] = Terms.WEAK_COPYLEFT
        elif token in ("or", "and"):
            stack.append((min if token == "or" else max)(stack.pop(), stack.pop()))
        elif token != "with":
            families.add(get_licence_family(token))
            stack.append(FAMILY_TERMS[get_licence_family(token)])
    return LicenceEvaluation(frozenset(families), stack.pop())
