"""Parse SPDX license expressions like `(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND Zlib`."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
    "reserved",
)
# Category of each family of SPDX identifiers. The first matching pattern applies.
_FAMILIES = (
    (re.compile(r"cc0|unlicense|0bsd|public-domain|wtfpl"), "public-domain"),
    (re.compile(r"cc-by-n[cd]|busl|sspl"), "restricted"),
    (re.compile(r"cc-by-sa|a?gpl|gfdl|eupl|odbl"), "copyleft"),
    (re.compile(r"lgpl|mpl|epl|cddl"), "weak-copyleft"),
    (re.compile(r"cc-by|mit|apache|bsd|isc|zlib|bsl|artistic|psf"), "permissive"),
    (re.compile(r"reserved"), "reserved"),
)
_VERSION_OR_END = re.compile(r"$|[-+]|v?\d")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?)")


class EvaluatedLicense(NamedTuple):
    """An expression in canonical form, and the least restrictive category that satisfies it."""

    expression: str
    terms: str
    operator: str | None = None


def classify_license(identifier: str) -> str:
    for pattern, category in _FAMILIES:
        match = pattern.match(identifier)
        if match and _VERSION_OR_END.match(identifier, match.end()):
            return category
    return "unknown"


def tokenize_expression(text: bytes, position: int) -> Iterator[str]:
    """Yield lowercased words and parentheses from `position` until a newline or invalid character."""
    while match := _TOKEN.match(text, position):
        position = match.end()
        yield match[1].decode().lower()


def to_postfix(tokens: Iterable[str], known_only: bool = False) -> list[str]:
    """Convert the longest valid prefix of `tokens` to postfix with the shunting-yard algorithm.

    WITH binds tighter than AND, and AND tighter than OR. Trailing free text is ignored. With
    `known_only`, parsing also stops at the first license identifier outside the known families.
    """
    output = []
    operator_stack = []
    depth = 0
    previous = "("
    last_valid_state = 0, []
    for token in tokens:
        expects_operand = previous == "(" or previous in _PRECEDENCE
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            break
        if (
            previous == "with"
            and "exception" not in token
            and not token.endswith("-note")
        ):
            break
        if token == "(":
            operator_stack.append(token)
            depth += 1
        elif token == ")":
            if not depth:
                break
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif token in _PRECEDENCE:
            if token == "with" and (previous == ")" or operator_stack[-1:] == ["with"]):
                break
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif known_only and previous != "with" and classify_license(token) == "unknown":
            break
        else:
            output.append(token)
        if not depth and token not in _PRECEDENCE:
            last_valid_state = len(output), operator_stack[::-1]
        previous = token
    return output[: last_valid_state[0]] + last_valid_state[1]


def extract_license_ids(postfix: list[str]) -> list[str]:
    """Return the license identifiers in a postfix expression, excluding WITH exceptions."""
    pairs = zip(postfix, [*postfix[1:], None])
    return [
        token
        for token, lookahead in pairs
        if token not in _PRECEDENCE and lookahead != "with"
    ]


def evaluate(postfix: list[str]) -> EvaluatedLicense:
    """Evaluate a postfix expression. OR takes the less restrictive category, AND takes the more
    restrictive one, and a WITH exception reduces copyleft to weak copyleft."""
    stack = []
    for token in postfix:
        if token in _PRECEDENCE:
            stack[-2:] = [combine(token, stack[-2:])]
        else:
            stack.append(EvaluatedLicense(token, classify_license(token)))
    return stack[0]


def combine(operator: str, operands: list[EvaluatedLicense]) -> EvaluatedLicense:
    """Apply `operator` to `operands`, adding parentheses only where precedence requires them."""
    if len(operands) == 1:
        return operands[0]
    categories = [operand.terms for operand in operands]
    if operator == "with":
        category = "weak-copyleft" if categories[0] == "copyleft" else categories[0]
    else:
        category = (min if operator == "or" else max)(
            categories, key=LICENSE_CATEGORIES.index
        )
    parts = [
        (
            f"({text})"
            if inner_op and _PRECEDENCE[inner_op] < _PRECEDENCE[operator]
            else text
        )
        for text, _, inner_op in operands
    ]
    return EvaluatedLicense(f" {operator.upper()} ".join(parts), category, operator)
