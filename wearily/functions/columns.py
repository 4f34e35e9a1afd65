"""Helpers for building column expressions."""

from collections.abc import Callable, Mapping
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

_Arguments = ParamSpec("_Arguments")
_Built = TypeVar("_Built")


def built_once(build: Callable[_Arguments, _Built]) -> Callable[_Arguments, _Built]:
    """Cache the expressions returned by ``build``, keyed by SparkContext and arguments.

    Building a large expression takes hundreds of JVM calls, and streams need it every micro-batch.
    """

    @lru_cache(maxsize=32)
    def build_for_context(_context: SparkContext, *args, **kwargs) -> _Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Built:
        return build_for_context(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def named_struct(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return F.struct(*alias_columns(fields))


def lookup(key: Column, mapping: Mapping[str | int, object]) -> Column:
    """Map ``key`` to its literal or column in ``mapping``, or to null if there is no match."""
    case_expr = F.when(F.lit(False), None)
    for match_key, value in mapping.items():
        case_expr = case_expr.when(key == match_key, value)
    return case_expr
