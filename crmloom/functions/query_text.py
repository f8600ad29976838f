"""Wrappers around Spark's SQL parser that expose the parse tree and each node's source position."""

from collections.abc import Iterator
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Node:
    """An unresolved logical plan operator or expression. ``kind`` is its Spark class name."""

    def __init__(self, tree: JavaObject) -> None:
        self.tree = tree
        self.kind = tree.nodeName()

    @cached_property
    def children(self) -> list["Node"]:
        """The child nodes: an operator's inputs or an expression's operands."""
        return nodes(self.tree.children())

    @cached_property
    def name_parts(self) -> tuple[str, ...]:
        """The parts of a column reference such as ``o.account.region``; none for anything else."""
        is_reference = self.kind in (
            "UnresolvedAttribute",
            "UnresolvedNamedLambdaVariable",
        )
        return values(self.tree.nameParts()) if is_reference else ()

    @cached_property
    def function(self) -> str:
        """The uppercase function name if this node is a function call; empty otherwise."""
        is_call = self.kind == "UnresolvedFunction"
        return ".".join(values(self.tree.nameParts())).upper() if is_call else ""

    @cached_property
    def span(self) -> slice:
        """The character range of this node in the SQL text."""
        if self.kind == "UnresolvedAlias":
            return self.children[0].span
        origin = self.tree.origin()
        if origin.startIndex().isEmpty():
            return slice(0, 0)
        return slice(origin.startIndex().get(), origin.stopIndex().get() + 1)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


def parse_query(spark: SparkSession, sql: str) -> Node:
    """Parse a query into an unresolved logical plan. Other statements raise ``ParseException``."""
    return Node(_get_sql_parser(spark).parseQuery(sql))


def extract_dotted_paths(spark: SparkSession, expression: str) -> list[str]:
    """The names in an expression that have several parts, such as ``account.region``."""
    expression_nodes = Node(_get_sql_parser(spark).parseExpression(expression)).walk()
    return [
        ".".join(node.name_parts).lower()
        for node in expression_nodes
        if len(node.name_parts) > 1
    ]


def values(collection: JavaObject) -> tuple:
    """Convert a Scala collection or ``Option`` to a tuple."""
    elements = collection.toList()
    return tuple(elements.apply(index) for index in range(elements.size()))


def nodes(collection: JavaObject) -> list[Node]:
    """Wrap each operator or expression of a Scala collection in a ``Node``."""
    return list(map(Node, values(collection)))


def _get_sql_parser(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().sqlParser()
