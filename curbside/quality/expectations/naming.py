"""Naming a check after the function that declares it."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column

from curbside.quality.check import Check, GroupCheck, Quantile, RowCheck


def expectation(declare: Callable[..., Check]) -> Callable[..., Check]:
    """Decorate a function that returns a check, so that the check carries the function's name."""

    @wraps(declare)
    def declared(*args, **kwargs) -> Check:
        return declare(*args, **kwargs).named(declare.__name__)

    return declared


def build_row_check(column: str | None, holds: Column) -> RowCheck:
    """A condition on each row, still to be named."""
    return RowCheck(name="", column=column, holds=holds)


def build_group_check(
    column: str | None, observed: Column | Quantile, accepts: Callable[[Column], Column]
) -> GroupCheck:
    """A condition on a figure, still to be named."""
    return GroupCheck(name="", column=column, observed=observed, accepts=accepts)
