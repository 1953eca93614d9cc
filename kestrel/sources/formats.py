"""File formats: write a DataFrame to JSON lines, CSV, ORC, Avro, XML or Parquet and read
it back with a declared schema, keeping nulls, white space and non-ASCII text unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro ships with Spark but its short name is only registered when the module is deployed;
# the file format class is always on the class path.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# CSV that keeps text exactly: no trimming, quotes doubled, values with line breaks quoted,
# the empty string as "" and NULL as a mark that no text holds.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\x01NULL\x01",
    "encoding": "UTF-8",
}

XML_OPTIONS = {"ignoreSurroundingSpaces": "false"}
# Characters that a format cannot hold or, like carriage returns in XML, does not give back.
UNFIT = {"xml": r"[\x{0}-\x{8}\x{B}-\x{1F}\x{FFFE}\x{FFFF}]", "csv": r"\x{0}"}


def upper_camel(name: str) -> str:
    """order_id -> OrderId."""
    return "".join(p[:1].upper() + p[1:] for p in name.split("_"))


def escaped(text: Column, unfit: str) -> Column:
    """Text without the characters that the pattern ``unfit`` finds: each becomes ``_x``, four
    hex digits and ``_``, the form that spreadsheets use.  Text that looks like such a form
    already gets its first underline escaped."""
    marked = F.regexp_replace(text, "_(?=x[0-9A-F]{4}_)", "_x005F_")
    one = lambda c: F.when(c.rlike(unfit), F.format_string("_x%04X_", F.ascii(c))).otherwise(c)
    return F.when(marked.rlike(unfit), F.array_join(F.transform(F.split(marked, ""), one), "")).otherwise(marked)


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    parts = F.regexp_extract_all(text, F.lit("(?s)_x[0-9A-F]{4}_|."), 0)
    one = lambda part: F.when(F.length(part) == 7, F.decode(F.unhex(F.substring(part, 3, 4)), "UTF-16BE")).otherwise(part)
    return F.when(text.rlike("_x[0-9A-F]{4}_"), F.array_join(F.transform(parts, one), "")).otherwise(text)


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with every text column changed."""
    return df.withColumns({f.name: change(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def write_copy(df: DataFrame, fmt: str, path: str, row_tag: str = "Row") -> None:
    """Write ``df`` to ``path`` in format ``fmt`` (json, csv, orc, avro, xml or parquet)."""
    if fmt in UNFIT:
        df = _texts(df, lambda text: escaped(text, UNFIT[fmt]))
    w = df.write.mode("errorifexists")
    if fmt == "json":
        w.json(path)
    elif fmt == "csv":
        w.options(**CSV_OPTIONS).csv(path)
    elif fmt == "orc":
        w.orc(path)
    elif fmt == "avro":
        w.format(AVRO).save(path)
    elif fmt == "parquet":
        w.parquet(path)
    elif fmt == "xml":
        renamed = df.select(*[F.col(c).alias(upper_camel(c)) for c in df.columns])
        renamed.write.mode("errorifexists").format("xml").option("rowTag", row_tag).option(
            "rootTag", row_tag + "s"
        ).save(path)
    else:
        raise ValueError(f"unknown format {fmt}")


def read_copy(spark: SparkSession, fmt: str, path: str, schema: T.StructType, row_tag: str = "Row") -> DataFrame:
    """Read a copy written by ``write_copy`` with the declared ``schema``."""
    r = spark.read.schema(schema)
    if fmt == "json":
        return r.json(path)
    if fmt == "csv":
        return _texts(r.options(**CSV_OPTIONS).csv(path), unescaped)
    if fmt == "orc":
        return r.orc(path)
    if fmt == "avro":
        return r.format(AVRO).load(path)
    if fmt == "parquet":
        return r.parquet(path)
    if fmt == "xml":
        xml_schema = T.StructType([T.StructField(upper_camel(f.name), f.dataType, True) for f in schema.fields])
        df = spark.read.schema(xml_schema).format("xml").options(**XML_OPTIONS).option("rowTag", row_tag).load(path)
        return _texts(df.select(*[F.col(upper_camel(f.name)).alias(f.name) for f in schema.fields]), unescaped)
    raise ValueError(f"unknown format {fmt}")
