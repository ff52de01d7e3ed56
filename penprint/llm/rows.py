"""Helpers for building row-level expressions and appending their results as columns."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    expr,
    inline,
    lit,
    named_struct,
    struct,
    translate,
)


def append_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Append the fields of `struct_col` as `names`, replacing any columns with those names.

    The fields come from a generator, so `struct_col` is evaluated once per row, regardless of
    how many downstream filters and projections use them.
    """
    return df.select(
        *columns_except(df, names), inline(array(struct_col)).alias(*names)
    )


def columns_except(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the columns of `df` not in `names`, quoted so that any name can be selected."""
    excluded = {name.lower() for name in names}
    return [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in excluded
    ]


def nest_rows(
    df: DataFrame, *input_cols: Column | str, rewritten: Sequence[str] = ()
) -> DataFrame:
    """Nest all columns in a `row` struct alongside `input_cols`, to avoid name collisions.

    The `rewritten` columns are also selected, but nulled in `row`: `unnest_rows` must fill them.
    """
    row = struct("*")
    for name in rewritten:
        row = row.withField(name, lit(None))
    return df.select(row.alias("row"), *input_cols, *rewritten)


def unnest_rows(nested_df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `row` struct created by `nest_rows`, adding or replacing `result_cols`."""
    row = col("row")
    for name in result_cols:
        row = row.withField(name, col(name))
    return nested_df.select(row.alias("row")).select("row.*")


def bind(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def bind_columns(body: str, **bindings: Column | str) -> Column:
    """Build a Column from the SQL expression `body`, binding each keyword to its given column."""
    for name in bindings:
        body = bind(name, f"arguments.{name}", body)
    fields = [part for name, column in bindings.items() for part in (lit(name), column)]
    bindings_array = array(named_struct(*fields))
    return call_function("transform", bindings_array, expr(f"arguments -> {body}"))[0]


def sql_string_literal(text: str) -> str:
    """Build a SQL string literal, hex-encoded so that no character needs escaping."""
    return f"string(X'{text.encode().hex()}')"


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
