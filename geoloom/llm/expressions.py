"""Spark SQL helpers shared by the corpus operators. None of them runs Python on executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, make_valid_utf8

from geoloom.functions.expressions import literal

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")


def sanitise_utf8(column_name: str) -> Column:
    """Replace invalid UTF-8 bytes, which Spark allows in string columns, with U+FFFD."""
    return make_valid_utf8(column_name).alias(column_name)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and append its fields, replacing columns with the same names."""
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_cols = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    )
    return df.select(*(f"`{name}`" for name in passthrough_cols), fields)
