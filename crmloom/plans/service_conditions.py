"""Translate conditions whose semantics differ between the query service and SQL.

The service uses two-valued logic: a negation, such as ``!=`` or ``NOT IN``, keeps exactly the rows
that its condition filters out. ``null`` is a comparable value, including in lists, and a date can
be compared with an entire period. Conditions, service dates and service functions are matched in
Spark's parsed plan, so parentheses, comments and operand order make no difference.
"""

from collections.abc import Iterable

from crmloom.functions.fiscal import FiscalYear
from crmloom.functions.query_text import Node
from crmloom.plans.query_paths import Edit
from crmloom.plans.service_terms import (
    UNQUOTED_DATE_PATTERN,
    PERIODS,
    translate_function_call,
    get_period_bounds,
)

_OPERATORS = {
    "EqualTo": "=",
    "LessThan": "<",
    "LessThanOrEqual": "<=",
    "GreaterThan": ">",
    "GreaterThanOrEqual": ">=",
}
# Spark parses an unquoted date as a subtraction.
_TERM_NODE_TYPES = ("Subtract", "UnresolvedFunction")
_FLIP_OPERATOR = str.maketrans("<>", "><")
_NULL_PREDICATES = {"=": "IS NULL", "!=": "IS NOT NULL"}
_PERIOD_PREDICATES = {
    "=": "BETWEEN {first} AND {last})",
    "!=": "BETWEEN {first} AND {last}) IS NOT TRUE",
    "<": "< {first})",
    "<=": "<= {last})",
    ">": "> {last})",
    ">=": ">= {first})",
}

# The prefix and suffix edits around a span of the query text.
_EditPair = tuple[Edit, Edit]


def translate_service_conditions(
    text: str, expressions: Iterable[Node], year: FiscalYear | None
) -> list[Edit]:
    """Return the edits that translate service conditions to Spark SQL.

    ``expressions`` must be in pre-order, with each expression before its operands.
    """
    conditions: dict[tuple[int, int], Node] = {}
    for expr in expressions:
        if expr.kind in ("Not", "In", *_OPERATORS, *_TERM_NODE_TYPES):
            # ``!=`` and ``NOT IN`` each parse to two nodes with the same span; keep the outer one.
            conditions.setdefault((expr.span.start, expr.span.stop), expr)
    edit_pairs = [
        pair
        for expr in conditions.values()
        for pair in _rewrite_condition(text, expr, year)
    ]
    return [prefix for prefix, _ in edit_pairs] + [
        suffix for _, suffix in reversed(edit_pairs)
    ]


def _rewrite_condition(
    text: str, condition: Node, year: FiscalYear | None
) -> list[_EditPair]:
    if condition.kind in _TERM_NODE_TYPES:
        return _rewrite_term(text, condition, year)
    is_negated = condition.kind == "Not"
    is_negated_operator = is_negated and condition.children[0].span == condition.span
    predicate = condition.children[0] if is_negated_operator else condition
    if predicate.kind in _OPERATORS:
        operator = "!=" if is_negated else _OPERATORS[predicate.kind]
        if edit_pair := _rewrite_comparison(text, predicate, operator, year):
            return [edit_pair]
    if predicate.kind == "In" and any(
        _get_upper_text(text, child) == "NULL" for child in predicate.children
    ):
        # Wrap the operands in arrays, where nulls compare as equal.
        return [_wrap_span(child.span, "array(", ")") for child in predicate.children]
    return _rewrite_negation(text, condition) if is_negated else []


def _rewrite_comparison(
    text: str, comparison: Node, operator: str, year: FiscalYear | None
) -> _EditPair | None:
    """Rewrite a comparison around its field operand, or return ``None`` if no special case applies."""
    field, value = comparison.children
    if _get_upper_text(text, field) in ("NULL", *PERIODS):
        field, value, operator = value, field, operator.translate(_FLIP_OPERATOR)
    value_text = _get_upper_text(text, value)
    if value_text in PERIODS:
        first_day, last_day = (
            f"DATE '{day}'" for day in get_period_bounds(value_text, year)
        )
        range_predicate = _PERIOD_PREDICATES[operator].format(
            first=first_day, last=last_day
        )
        prefix = "((CAST("
        suffix = f"AS DATE) {range_predicate})"
    elif value_text == "NULL" and operator in _NULL_PREDICATES:
        prefix = "(("
        suffix = f") {_NULL_PREDICATES[operator]})"
    elif (
        operator == "!="
        and field.name_parts
        and value.kind in ("Literal", "NamedParameter")
    ):
        # Unlike the generic negation rewrite, this form allows predicate pushdown to the scan.
        prefix = "("
        suffix = f"IS DISTINCT FROM {text[value.span]})"
    else:
        return None
    return (
        (slice(comparison.span.start, field.span.start), prefix),
        (slice(field.span.stop, comparison.span.stop), suffix),
    )


def _rewrite_negation(text: str, negation: Node) -> list[_EditPair]:
    """Rewrite a negation so that it is true when its condition evaluates to null."""
    start = min(node.span.start for node in negation.walk() if node.span.stop)
    keyword_start = negation.span.start
    stop = negation.span.stop
    if negation.children[0].kind != "InSubquery":
        return [_wrap_span(slice(start, stop), "((", ") IS NOT FALSE)")]
    # For ``NOT IN``, Spark would broadcast the subquery regardless of size. ``IN`` is an equi-join.
    keyword_span = slice(
        keyword_start, keyword_start + len("!" if text[keyword_start] == "!" else "NOT")
    )
    inversion_edits = (keyword_span, ""), (slice(stop, stop), ") IS NOT TRUE")
    return [_wrap_span(slice(start, stop), "((", ")"), inversion_edits]


def _rewrite_term(text: str, term: Node, year: FiscalYear | None) -> list[_EditPair]:
    """Rewrite an unquoted date or a service function call, leaving the call's argument unchanged."""
    start, stop = term.span.start, term.span.stop
    if UNQUOTED_DATE_PATTERN.fullmatch(text[term.span]):
        return [_replace_span(term.span, f"DATE '{text[term.span]}'")]
    if term.function == "COUNT" and not term.children:
        return [_replace_span(term.span, "count(*)")]
    if len(term.children) == 1 and (
        translation := translate_function_call(term.function, year)
    ):
        arg_span, (prefix, suffix) = term.children[0].span, translation
        return [
            (
                (slice(start, arg_span.start), prefix),
                (slice(arg_span.stop, stop), suffix),
            )
        ]
    return []


def _replace_span(span: slice, replacement: str) -> _EditPair:
    return (span, replacement), (slice(span.stop, span.stop), "")


def _wrap_span(span: slice, prefix: str, suffix: str) -> _EditPair:
    return (slice(span.start, span.start), prefix), (
        slice(span.stop, span.stop),
        suffix,
    )


def _get_upper_text(text: str, node: Node) -> str:
    return text[node.span].upper()
