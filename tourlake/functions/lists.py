"""SQL expressions for small array columns, such as a player's rounds or an event's winners."""


def null_if_empty(items: str) -> str:
    """Return the array, or null if it is empty."""
    return f"IF(array_size({items}) > 0, {items}, NULL)"


def nulls_last_sort_key(*sort_exprs: str, **payload: str) -> str:
    """Build a struct that sorts by ``sort_exprs`` with nulls last. A plain struct sorts nulls first.

    The ``payload`` fields follow the sort fields and can be read back by name after sorting.
    """
    fields = [
        f"'n{i}', ({expr}) IS NULL, 'v{i}', {expr}" for i, expr in enumerate(sort_exprs)
    ]
    fields += [f"'{name}', {expr}" for name, expr in payload.items()]
    return f"named_struct({', '.join(fields)})"


def array_sum(numbers: str) -> str:
    """Sum the non-null elements of an array. Return null if there are none."""
    return f"aggregate({numbers}, CAST(NULL AS bigint), (sum, number) -> coalesce(sum + number, sum, number))"


def count_non_null(items: str) -> str:
    """Count the non-null elements of an array."""
    return f"array_size(array_compact({items}))"
