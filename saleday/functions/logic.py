"""Boolean and labelling expressions with explicit null handling."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none.

    The expression tree is balanced, so a long list does not overflow the optimizer's stack.
    """
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def optional_in(column: str, values: Collection | None) -> Column:
    """Build an optional IN filter: None matches every row, an empty list matches none."""
    return lit(True) if values is None else col(column).isin(list(values))


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | Column | None = None
) -> Column:
    """Return the label of the first matching rule, or `otherwise` if none match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all matching rules, in rule order."""
    return array_compact(array(*[when(cond, label) for label, cond in rules.items()]))
