"""Rewrite parent paths as separate columns before Spark resolves a query's names.

Spark would name the field ``Account.Name`` just ``Name``, then confuse it with the deal's own name
in an ORDER BY or an outer query. To avoid this, each path in Spark's parsed plan is backtick-quoted
and the object reference it belongs to gets a column with the dotted name. ``*`` is rewritten to
exclude these hidden columns.
"""

import re
from collections import ChainMap, defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field
from operator import itemgetter
from typing import NamedTuple

from crmloom.functions.columns import quoted
from crmloom.functions.query_text import Node, nodes, values
from crmloom.plans.query_names import NameResolver, ParentPath, QueryError

# A span of the query text and its replacement.
Edit = tuple[slice, str]

_STAR_NODE_TYPES = ("UnresolvedStar", "UnresolvedStarExceptOrReplace")
_SET_OPERATIONS = ("Union", "Intersect", "Except", "Intersect All", "Except All")
_STAR_PATTERN = re.compile(r"([^*(]*\.\s*)?\*")
_CLOSING_PARENS_PATTERN = re.compile(r"(\s*\))*")


@dataclass
class Relation:
    """The path resolution state of an object or a query."""

    # The stored table, if this is an object.
    table: str | None = None
    # The paths a query selects, each mapped to its source.
    selected: dict[ParentPath, "_Source"] = field(default_factory=dict)
    # The sources selected with ``*``, whose parents are therefore reachable through this relation.
    starred: list["_Source"] = field(default_factory=list)
    # Lowercase column aliases, which shadow parents of the same name in later clauses.
    aliases: set[str] = field(default_factory=set)
    # Whether columns can be added to the projection without changing the result rows.
    takes_columns: bool = False
    # The paths to provide as hidden columns, each mapped to the SQL that selects it.
    hidden: dict[ParentPath, str] = field(default_factory=dict)

    def supply(self, resolver: NameResolver, parts: Sequence[str]) -> ParentPath | None:
        """Resolve a path and ensure this relation has a column for it; ``None`` if it cannot."""
        if self.table:
            if path := resolver.path(self.table, parts):
                self.hidden[path] = quoted(path.name)
            return path
        sources = list(self.starred)
        for path, source in self.selected.items():
            if _lowercase_parts(path.parts) == _lowercase_parts(parts):
                return path
            if self.takes_columns and path.parts[0].lower() == parts[0].lower():
                sources.append(source)
        path, source = _resolve_unique_source(resolver, sources, parts)
        if path:
            self.hidden[path] = source.reference(path)
        return path


class _Source(NamedTuple):
    """An entry in a FROM clause."""

    alias: str | None
    rows: Relation

    def reference(self, path: ParentPath) -> str:
        return ".".join(map(quoted, filter(None, (self.alias, path.name))))

    def is_called(self, name: str) -> bool:
        return self.alias is not None and self.alias.lower() == name.lower()


class _Scope(NamedTuple):
    """An operator's output relation, and the sources still in scope for the clauses above it."""

    rows: Relation
    sources: list[_Source]


# The sources a name can resolve against, ordered from the innermost query outwards.
_VisibleSources = Sequence[Sequence[_Source]]


class QueryPaths:
    """Resolves the parent paths in a parsed query.

    ``answer`` is the output relation. ``objects`` holds the input objects, keyed by their names in
    the rewritten text. An object referenced more than once has an entry for each distinct set of
    required paths.
    """

    def __init__(self, text: str, plan: Node, resolver: NameResolver) -> None:
        self.expressions: list[Node] = []
        self._text, self._names = text, resolver
        # Edits are lazy because the columns a ``*`` must exclude are only known after all paths
        # have been visited.
        self._edits: list[tuple[slice, Callable[[], str]]] = []
        self._natural_joins: list[list[_Source]] = []
        self._uses: list[tuple[slice, Relation]] = []
        self.answer = self._visit(plan, [], ChainMap()).rows

    @property
    def objects(self) -> dict[str, Relation]:
        """Each input object by name, with the paths it must provide."""
        return {name: relation for _, name, relation in self._named_uses()}

    def edits(self) -> list[Edit]:
        """Return the edits to apply to the query text."""
        for sources in self._natural_joins:
            hidden_cols = [
                path.name for source in sources for path in source.rows.hidden
            ]
            selected_cols = [
                path.name for source in sources for path in source.rows.selected
            ]
            if any(
                (hidden_cols + selected_cols).count(name) > 1 for name in hidden_cols
            ):
                raise QueryError(
                    "Both sides of a NATURAL JOIN have the same path; join with USING"
                )
        edits = [(span, render()) for span, render in self._edits]
        for span, name, relation in self._named_uses():
            if name != self._names.of_table(relation.table):
                edits.append((span, f"({quoted(name)} AS {self._text[span]})"))
        # Deduplicate, since the same span can appear twice in a plan.
        return list(
            {
                (span.start, span.stop, new_text): (span, new_text)
                for span, new_text in edits
            }.values()
        )

    def _named_uses(self) -> Iterator[tuple[slice, str, Relation]]:
        """Yield the span, assigned name and relation of each object reference.

        References with the same paths share a name. Those with the fewest keep the original name.
        """
        variants: dict[str, dict[frozenset[ParentPath], int]] = defaultdict(dict)
        for span, relation in sorted(self._uses, key=lambda ref: len(ref[1].hidden)):
            name = self._names.of_table(relation.table)
            table_variants = variants[relation.table]
            index = table_variants.setdefault(
                frozenset(relation.hidden), len(table_variants)
            )
            yield span, f"{name}_with_parents_{index}" if index else name, relation

    def _visit(
        self, plan: Node, outer_sources: _VisibleSources, ctes: ChainMap[str, Relation]
    ) -> _Scope:
        if plan.kind == "UnresolvedRelation":
            name = ".".join(values(plan.tree.multipartIdentifier()))
            return _single_source_scope(
                ctes.get(name.lower()) or self._object(name, plan.span), name
            )
        subqueries = nodes(plan.tree.innerChildren())
        if plan.kind == "UnresolvedWith":
            ctes = ctes.new_child()
            for cte in subqueries:
                ctes[cte.tree.alias().lower()] = self._visit(
                    cte, outer_sources, ctes
                ).rows
            return self._visit(plan.children[0], outer_sources, ctes)

        child_scopes = [
            self._visit(child, outer_sources, ctes) for child in plan.children
        ]
        sources = [source for scope in child_scopes for source in scope.sources]
        visible_sources = [sources, *outer_sources]
        subquery_scopes = [
            self._visit(subquery, visible_sources, ctes) for subquery in subqueries
        ]
        # Pipe operators such as EXTEND pass all columns through using an implicit star.
        expressions = _get_expressions(plan)
        explicit_exprs = [expr for expr in expressions if self._is_written(expr)]
        if plan.kind in ("Project", "Aggregate") and explicit_exprs == expressions:
            return _Scope(self._select(plan, visible_sources), sources)
        if plan.kind == "LateralJoin":
            sources += subquery_scopes[0].sources
        relation = child_scopes[0].rows if child_scopes else Relation()
        for expression in explicit_exprs:
            self._rewrite(expression, visible_sources, relation.aliases)

        if plan.kind == "SubqueryAlias":
            return _single_source_scope(relation, plan.tree.alias())
        if plan.kind == "UnresolvedSubqueryColumnAliases":
            return _single_source_scope(Relation())
        if plan.kind in _SET_OPERATIONS:
            return _single_source_scope(Relation(selected=relation.selected))
        if plan.kind == "Distinct":
            relation.takes_columns = False
        if plan.kind == "Join" and plan.tree.joinType().sql().startswith("NATURAL"):
            self._natural_joins.append(sources)
        return _Scope(relation if len(child_scopes) == 1 else Relation(), sources)

    def _object(self, name: str, span: slice) -> Relation:
        relation = Relation(self._names.table(name))
        if relation.table:
            self._uses.append((span, relation))
        return relation

    def _select(self, plan: Node, visible_sources: _VisibleSources) -> Relation:
        is_grouped = plan.kind == "Aggregate"
        items = nodes(
            plan.tree.aggregateExpressions() if is_grouped else plan.tree.projectList()
        )
        relation = Relation(takes_columns=not is_grouped)
        for item in items:
            relation.selected |= (paths := self._rewrite(item, visible_sources))
            if item.kind == "UnresolvedStar":
                relation.starred += _get_star_sources(item, visible_sources[0])
            elif not paths and len(item.name_parts) > 1:
                self._name_nested_field(item, visible_sources)
        relation.aliases = {
            item.tree.name().lower() for item in items if item.kind == "Alias"
        }
        for key in nodes(plan.tree.groupingExpressions()) if is_grouped else ():
            self._rewrite(key, visible_sources, relation.aliases)
        # Append hidden columns last so that ordinal column references stay valid.
        insert_span = self._behind(items[-1])
        self._edits.append(
            (insert_span, lambda: ", ".join(["", *relation.hidden.values()]))
        )
        return relation

    def _name_nested_field(self, item: Node, visible_sources: _VisibleSources) -> None:
        """The field of a struct column, such as a parent under an alias, keeps its path too."""
        first, *rest = item.name_parts
        is_qualified = any(
            source.is_called(first) for sources in visible_sources for source in sources
        )
        if len(parts := rest if is_qualified else item.name_parts) > 1:
            self._edits.append(
                (self._behind(item), lambda: f"AS {quoted('.'.join(parts))}")
            )

    def _behind(self, item: Node) -> slice:
        end = _CLOSING_PARENS_PATTERN.match(self._text, item.span.stop).end()
        return slice(end, end)

    def _is_written(self, expression: Node) -> bool:
        return expression.kind not in _STAR_NODE_TYPES or bool(
            _STAR_PATTERN.match(self._text[expression.span])
        )

    def _rewrite(
        self,
        expression: Node,
        visible_sources: _VisibleSources,
        aliases: Collection[str] = (),
    ) -> dict[ParentPath, _Source]:
        """Quote the paths in an expression and return those it selects directly, not via operands."""
        self.expressions.append(expression)
        if expression.kind in _STAR_NODE_TYPES:
            return self._rewrite_star(expression, visible_sources)
        if (
            expression.name_parts
            and ".".join(expression.name_parts).lower() not in aliases
        ):
            return self._rewrite_paths(
                expression.span, [expression.name_parts], visible_sources
            )
        operands = expression.children
        if expression.kind == "LambdaFunction":
            lambda_args = [
                _Source(arg.name_parts[0], Relation()) for arg in operands[1:]
            ]
            operands, visible_sources = operands[:1], [lambda_args, *visible_sources]
        for operand in operands:
            self._rewrite(operand, visible_sources, aliases)
        return {}

    def _rewrite_star(
        self, star: Node, visible_sources: _VisibleSources
    ) -> dict[ParentPath, _Source]:
        sources = _get_star_sources(star, visible_sources[0])
        target = _get_star_target(star)
        star_text = self._text[star.span]
        if target and not sources and star.kind == "UnresolvedStar":
            parent, *_ = self._find(target, visible_sources)
            if parent and parent.is_parent:
                fields = self._names.own_fields(parent.tables[-1]).values()
                return self._rewrite_paths(
                    star.span, [(*target, name) for name in fields], visible_sources
                )

        def exclude_hidden_columns() -> str:
            hidden_cols = [
                source.reference(path)
                for source in sources
                for path in source.rows.hidden
            ]
            prefix = (
                f"{star_text} EXCEPT ("
                if star_text.endswith("*")
                else f"{star_text[:-1]}, "
            )
            return f"{prefix}{', '.join(hidden_cols)})" if hidden_cols else star_text

        self._edits.append((star.span, exclude_hidden_columns))
        return {path: source for source in sources for path in source.rows.selected}

    def _rewrite_paths(
        self,
        span: slice,
        references: Sequence[Sequence[str]],
        visible_sources: _VisibleSources,
    ) -> dict[ParentPath, _Source]:
        resolved = [self._find(parts, visible_sources) for parts in references]
        if not all(path for path, _, _ in resolved):
            return {}
        self._edits.append((span, lambda: ", ".join(text for _, _, text in resolved)))
        return {path: source for path, source, _ in resolved}

    def _find(
        self, parts: Sequence[str], visible_sources: _VisibleSources
    ) -> tuple[ParentPath, _Source, str] | tuple[None, None, None]:
        """Resolve a name to its path, source and replacement text. Table aliases take precedence."""
        for sources in visible_sources:
            alias_matches = [
                src for src in sources if len(parts) > 1 and src.is_called(parts[0])
            ]
            if alias_matches:
                path, source = _resolve_unique_source(
                    self._names, alias_matches, parts[1:]
                )
                return path, source, path and source.reference(path)
            path, source = _resolve_unique_source(self._names, sources, parts)
            if path:
                return path, source, quoted(path.name)
        return None, None, None


def apply_edits(text: str, edits: Sequence[Edit]) -> str:
    """Apply all edits to ``text``. Edits must not overlap; insertions keep their order."""
    changes = [
        (span.start, span.stop, new_text)
        for span, new_text in edits
        if text[span] != new_text
    ]
    for start, stop, new_text in reversed(sorted(changes, key=itemgetter(0, 1))):
        text = f"{text[:start]} {new_text} {text[stop:]}"
    return text


def _resolve_unique_source(
    resolver: NameResolver, sources: Sequence[_Source], parts: Sequence[str]
) -> tuple[ParentPath, _Source] | tuple[None, None]:
    distinct_sources = {id(source): source for source in sources}.values()
    matches = [
        (path, source)
        for source in distinct_sources
        if (path := source.rows.supply(resolver, parts))
    ]
    if len(matches) > 1:
        raise QueryError(
            f"{'.'.join(parts)} is ambiguous; put the name of its table before it"
        )
    return matches[0] if matches else (None, None)


def _get_expressions(plan: Node) -> list[Node]:
    """Return the operator's expressions that can reference columns."""
    match plan.kind:
        case "UnresolvedHint":
            return []
        case "Generate":
            return [Node(plan.tree.generator())]
        case "WithWindowDefinition":
            return nodes(plan.tree.windowDefinitions().values())
    return nodes(plan.tree.expressions())


def _single_source_scope(relation: Relation, alias: str | None = None) -> _Scope:
    return _Scope(relation, [_Source(alias, relation)])


def _get_star_target(star: Node) -> tuple[str, ...]:
    return tuple(
        part for target in values(star.tree.target()) for part in values(target)
    )


def _get_star_sources(star: Node, sources: Sequence[_Source]) -> list[_Source]:
    target = ".".join(_get_star_target(star))
    return [source for source in sources if not target or source.is_called(target)]


def _lowercase_parts(parts: Sequence[str]) -> tuple[str, ...]:
    return tuple(part.lower() for part in parts)
