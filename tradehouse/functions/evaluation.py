"""Value-preserving expression wrappers that prevent slow or repeated evaluation in Spark."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

_EXPRESSIONS_PER_METHOD = 6


def split_codegen(expressions: Mapping[str, str]) -> dict[str, str]:
    """Split the generated code for a projection of many long expressions into separate methods.

    Spark generates one method per projection, and the JVM does not JIT-compile methods over
    8000 bytes, so they take three times as long. Duplicating an expression triggers subexpression
    elimination, which evaluates it once in its own method.
    """
    if len(expressions) <= _EXPRESSIONS_PER_METHOD:
        return dict(expressions)
    return {name: f"coalesce({sql}, {sql})" for name, sql in expressions.items()}


def with_pushdown_barrier(expression: str) -> str:
    """Block predicate pushdown so that a later filter does not recompute an expensive expression.

    Spark pushes a filter below a projection by inlining the projection's expressions into it. It
    cannot do that with the output of a generator, even one that yields a single row.
    """
    return f"explode(array({expression}))"


def columns_with_pushdown_barrier(columns: Iterable[str]) -> str:
    """Like :func:`with_pushdown_barrier`, for multiple column names or aliased SQL expressions."""
    return f"inline(array(struct({', '.join(columns)})))"
