"""User-function extension points, each beside the built-in expression that does the same
work; the built-in form is what the jobs use, the Python form shows the extension point."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf


def prefix_native(text: Column, prefix: str) -> Column:
    """``prefix`` + text (NULL stays NULL)."""
    return F.concat(F.lit(prefix), text)


@pandas_udf(T.StringType())
def prefix_udf(text: pd.Series, prefix: pd.Series) -> pd.Series:
    """Vectorised prefix; NULL text stays NULL."""
    out = prefix.astype("string") + text.astype("string")
    return out.where(text.notna(), None)


def length_native(value: Column) -> Column:
    """Length in characters of the value as text; NULL gives NULL."""
    return F.length(value.cast("string"))


@pandas_udf(T.IntegerType())
def length_udf(value: pd.Series) -> pd.Series:
    out = value.astype("string").str.len()
    return out.astype("Int32")


def row_native(text: Column, prefix: str = "prefix-") -> Column:
    """A row-valued mapping: (x, prefix + x)."""
    return F.struct(text.alias("value"), F.concat(F.lit(prefix), text).alias("labelled"))


_LABELLED = T.StructType([T.StructField("value", T.StringType()), T.StructField("labelled", T.StringType())])
_WORD = T.StructType([T.StructField("word", T.StringType()), T.StructField("length", T.IntegerType())])


@pandas_udf(_LABELLED)
def row_udf(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"value": text, "labelled": "prefix-" + text.astype("string")})


@pandas_udf(T.DoubleType())
def average_udaf(values: pd.Series) -> float:
    """Grouped-aggregate mean over non-null values (NULL for an empty group).  Built-in
    ``avg`` is mergeable map-side; this form has no partial phase, so prefer ``avg``."""
    v = values.dropna()
    return float(v.mean()) if len(v) else None


@udtf(returnType=_WORD)
class SplitWords:
    """One row per token of a line split by a regular expression, with the token's length
    (empty tokens kept, as a plain split gives them)."""

    def eval(self, line: str, pattern: str):
        import re

        if line is None:
            return
        for w in re.split(pattern, line):
            yield w, len(w)


def split_words_native(line: Column, pattern: str) -> Column:
    """Built-in form of ``SplitWords``: explode the split tokens with their lengths."""
    return F.explode(F.transform(F.split(line, pattern), lambda w: F.struct(w.alias("word"), F.length(w).alias("length"))))


def register(spark: SparkSession) -> None:
    """Register the Python forms for SQL: prefix, str_length, labelled_row, avg_udaf,
    split_words."""
    spark.udf.register("prefix", prefix_udf)
    spark.udf.register("str_length", length_udf)
    spark.udf.register("labelled_row", row_udf)
    spark.udf.register("avg_udaf", average_udaf)
    spark.udtf.register("split_words", SplitWords)
