"""License families, their restriction scores, and license expression evaluation."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

UNKNOWN = "unknown"

# Restriction score per license family, from 0 (unrestricted) to 1 (no permission given). Keys are identifier prefixes.
RESTRICTIONS = {
    "0bsd": 0.0,
    "cc0": 0.0,
    "public-domain": 0.0,
    "unlicense": 0.0,
    "bsd": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "zlib": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "epl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "lgpl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    UNKNOWN: 0.9,
    "reserved": 1.0,
}

_EXCEPTION_FACTOR = 0.75
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_ATOM_PRECEDENCE = 4
# These patterns distinguish unrecognized license identifiers and exception identifiers from ordinary prose.
_IDENTIFIER_PATTERN = re.compile(r"(?:Document|License)Ref-.+|[A-Za-z].*?-\d.*")
_EXCEPTION_PATTERN = re.compile(
    r"AdditionRef-.+|.+-(?:exception|note)(?:-.+)?", re.IGNORECASE
)


class LicenseTerms(NamedTuple):
    """An evaluated license expression. `binding` is the precedence of its outermost operator."""

    expression: str
    families: frozenset[str]
    restriction: float
    binding: int = _ATOM_PRECEDENCE


def resolve_license(identifier: str) -> LicenseTerms:
    """Resolve an identifier such as `GPL-2.0-only` to its terms, using the longest matching family prefix."""
    parts = identifier.lower().rstrip("+").split("-")
    prefixes = ("-".join(parts[:count]) for count in (3, 2, 1))
    family = next((prefix for prefix in prefixes if prefix in RESTRICTIONS), UNKNOWN)
    return LicenseTerms(identifier, frozenset([family]), RESTRICTIONS[family])


def evaluate(tokens: Sequence[str | LicenseTerms]) -> LicenseTerms | None:
    """Evaluate identifiers, parentheses and case-insensitive AND, OR and WITH using the shunting-yard algorithm.

    WITH has the highest precedence and OR the lowest. To allow trailing prose, parsing continues past a complete
    expression only for AND or OR followed by an identifier, or for WITH between a single license and an exception.
    Returns None if the expression is malformed.
    """
    operands: list[LicenseTerms] = []
    operators: list[str] = []
    depth, expects_operand = 0, True

    def reduce_operators(min_precedence: int) -> None:
        while operators and _PRECEDENCE.get(operators[-1], 0) >= min_precedence:
            right, left = operands.pop(), operands.pop()
            operands.append(_apply_operator(operators.pop(), left, right))

    for index, token in enumerate(tokens):
        symbol = token.upper() if isinstance(token, str) else None
        if expects_operand:
            if symbol in _PRECEDENCE or symbol == ")":
                return None
            if symbol == "(":
                operators.append(symbol)
                depth += 1
            else:
                operands.append(token if symbol is None else resolve_license(token))
                expects_operand = False
        elif symbol in _PRECEDENCE and not _is_prose(tokens, index):
            reduce_operators(_PRECEDENCE[symbol])
            operators.append(symbol)
            expects_operand = True
        elif symbol == ")" and depth:
            reduce_operators(1)
            operators.pop()
            depth -= 1
        else:
            break
    if expects_operand or depth:
        return None
    reduce_operators(1)
    return operands[0]


def _is_prose(tokens: Sequence[str | LicenseTerms], index: int) -> bool:
    """Return whether the "and", "or" or "with" at `index` is prose. A dangling operator does not count as prose."""
    operand = next(
        (tokens[i] for i in range(index + 1, len(tokens)) if tokens[i] != "("), None
    )
    if not isinstance(operand, str) or operand.upper() in _PRECEDENCE:
        return False
    if tokens[index].upper() == "WITH":
        follows_single_license = tokens[
            index - 1
        ] != ")" and not _EXCEPTION_PATTERN.fullmatch(tokens[index - 1])
        return not (
            follows_single_license and _EXCEPTION_PATTERN.fullmatch(tokens[index + 1])
        )
    return UNKNOWN in resolve_license(
        operand
    ).families and not _IDENTIFIER_PATTERN.fullmatch(operand)


def _apply_operator(
    operator: str, left: LicenseTerms, right: LicenseTerms
) -> LicenseTerms:
    """Combine two operands. OR takes the lower restriction, AND the higher, and WITH reduces the left operand's."""
    precedence = _PRECEDENCE[operator]
    operands = (
        terms.expression if terms.binding >= precedence else f"({terms.expression})"
        for terms in (left, right)
    )
    expression = f" {operator} ".join(operands)
    if operator == "WITH":
        return LicenseTerms(
            expression, left.families, left.restriction * _EXCEPTION_FACTOR, precedence
        )
    agg_fn = min if operator == "OR" else max
    return LicenseTerms(
        expression,
        left.families | right.families,
        agg_fn(left.restriction, right.restriction),
        precedence,
    )
