"""Identity expressions that control optimization and code generation without changing results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_CODEGEN_FIELDS = 10


def prevent_inlining(expr: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into each downstream filter."""
    return F.explode(F.array(expr))


def limit_codegen_method_size(fields: Sequence[Column]) -> list[Column]:
    """Return a projection's fields, disabling whole-stage codegen if there are too many.

    Whole-stage codegen puts a projection into one method, and the JVM does not JIT-compile
    methods above 8 kB, which makes a row of dozens of computed fields several times slower. A
    lambda function anywhere in the projection makes Spark compile each expression separately.
    """
    if len(fields) <= _MAX_CODEGEN_FIELDS:
        return list(fields)
    return [F.transform(F.array(fields[0]), lambda x: x)[0], *fields[1:]]
