"""Reading the shop export into lazily evaluated DataFrames.

Every table is read with its declared schema, binding columns by name, so a
reordered or widened export still loads and a column that went missing fails
loudly with the table and column named.  Parquet scans keep predicate
pushdown and column pruning because the binding is a plain projection.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cartwise.sources import schemas


class MissingColumnError(ValueError):
    """A declared column is absent from a table file."""


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_format(spark: SparkSession, base_dir: str, name: str) -> str:
    """``csv`` if the folder holds the table as CSV and not as Parquet."""
    has_csv = not path_exists(spark, table_path(base_dir, name)) and path_exists(spark, table_path(base_dir, name, "csv"))
    return "csv" if has_csv else "parquet"


def streamed_files(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern for streaming a Parquet table, be it one file or a folder of files."""
    path = table_path(base_dir, name)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, "*") if fs.getFileStatus(hpath).isDirectory() else (base_dir, os.path.basename(path))


# Stands for an empty field while a file is parsed.  Spark would otherwise take empty texts for null too.
_NO_VALUE = "\x00no value\x00"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file, or folder of them, with every value as text, exactly as written.

    Quotes inside a quoted field are doubled; a backslash is a character like any
    other.  An empty field is null and a quoted empty one an empty text.  Fields
    may hold line breaks if they are quoted, so a file that has quotes is read by
    one task; files without any, such as those of number tables, are split.  Lines
    end in a line feed or in carriage return and line feed; in the latter case a
    carriage return at the end of the last column's text is lost.
    """
    lines = spark.read.text(path, lineSep="\n")
    quoted = not lines.where(F.col("value").contains('"')).isEmpty()
    # The line end is given, since Spark changes line breaks inside fields if it has to find it out.
    rows = (spark.read.option("header", True).option("enforceSchema", False).option("multiLine", quoted)
            .option("lineSep", "\n").option("escape", '"').option("nullValue", _NO_VALUE).option("encoding", "UTF-8")
            .option("mode", "FAILFAST").csv(path))
    header = lines.first()
    if header is None or not header["value"].endswith("\r"):
        return rows
    *others, last = (F.col(f"`{c}`") for c in rows.columns)
    return rows.select(*others, F.when(last != "\r", F.regexp_replace(last, "\r$", ""))
                       .alias(rows.columns[-1].removesuffix("\r")))


def bind_by_name(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name, casting to the declared types."""
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"table {table}: missing required column(s) {', '.join(missing)}")
    return df.select([
        F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str | None = None,
               schema: StructType | None = None) -> DataFrame:
    """Read one export table with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``; by default it is whichever the folder holds.
    CSV columns are read as text and cast after binding, so header order does not
    matter.
    """
    schema = schema or schemas.TABLES[name]
    fmt = fmt or table_format(spark, base_dir, name)
    path = table_path(base_dir, name, fmt)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = read_csv(spark, path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return bind_by_name(raw, schema, name)


@dataclass(frozen=True)
class BasketTables:
    """The raw export as lazy DataFrames; nothing is cleaned or deduplicated."""

    orders: DataFrame
    prior: DataFrame
    train: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "basket_orders": self.orders,
            "order_products_prior": self.prior,
            "order_products_train": self.train,
            "products": self.products,
            "aisles": self.aisles,
            "departments": self.departments,
        }


def load_basket_tables(spark: SparkSession, base_dir: str, fmt: str | None = None) -> BasketTables:
    return BasketTables(
        orders=read_table(spark, base_dir, "basket_orders", fmt),
        prior=read_table(spark, base_dir, "order_products_prior", fmt),
        train=read_table(spark, base_dir, "order_products_train", fmt),
        products=read_table(spark, base_dir, "products", fmt),
        aisles=read_table(spark, base_dir, "aisles", fmt),
        departments=read_table(spark, base_dir, "departments", fmt),
    )


def load_requests(spark: SparkSession, base_dir: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, base_dir, "rec_requests", fmt)


def basket_scan(tables: BasketTables) -> DataFrame:
    """Row count per raw table, plus both line tables together as ``order_products``.

    All counts come from one scan per table; the combined line count is the sum
    of the two line tables, repeats kept.
    """
    counts = None
    for name, df in tables.by_name().items():
        one = df.groupBy().count().select(F.lit(name).alias("table_name"),
                                          F.col("count").alias("row_count"))
        counts = one if counts is None else counts.unionByName(one)
    lines = (counts.where(F.col("table_name").isin("order_products_prior", "order_products_train"))
             .groupBy().agg(F.sum("row_count").alias("row_count"))
             .select(F.lit("order_products").alias("table_name"),
                     F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")))
    return counts.unionByName(lines)


def column_figures(tables: BasketTables) -> DataFrame:
    """Per table and column: rows, nulls, distinct values and the total, to compare copies of an export.

    ``total`` sums numbers and, for text, lengths in characters.  Each table is
    turned into one row per value first; values are then counted per distinct one,
    which combines before the shuffle, so no column needs a pass of its own.
    """
    out = None
    for name, df in tables.by_name().items():
        values = F.explode(F.array(*[F.struct(
            F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"),
            (F.length(f.name) if f.dataType == StringType() else F.col(f.name)).cast("double").alias("size"))
            for f in df.schema.fields]))
        one = (df.select(values.alias("v")).groupBy("v.column_name", "v.value")
               .agg(F.count(F.lit(1)).alias("n"), F.first("v.size").alias("size"))
               .groupBy("column_name").agg(
                   F.sum("n").alias("row_count"),
                   F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                   F.count("value").alias("distinct_values"), F.sum(F.col("n") * F.col("size")).alias("total")))
        empty = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "column_name string")
        one = empty.join(one, "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "nulls", "distinct_values")], "total")
        out = one if out is None else out.unionByName(one)
    return out


def table_profile(tables: BasketTables) -> DataFrame:
    """Per table and column: declared SQL type, row count, nulls and null share.

    One aggregate pass per table counts rows and the nulls of every column at
    once; ``stack`` then turns the single wide row into one row per column.
    """
    out = None
    for name, df in tables.by_name().items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.sum(F.when(F.col(f.name).isNull(), 1).otherwise(0)).alias(f"_n{i}")
            for i, f in enumerate(fields)
        ]
        wide = df.agg(*aggs)
        stack_args = ", ".join(
            f"'{f.name}', '{f.dataType.simpleString()}', _n{i}" for i, f in enumerate(fields))
        long = wide.selectExpr(
            "_rows", f"stack({len(fields)}, {stack_args}) as (column_name, data_type, nulls)")
        long = long.select(
            F.lit(name).alias("table_name"), "column_name", "data_type",
            F.col("_rows").cast("bigint").alias("rows"),
            F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
            F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double"))
            .alias("null_share"),
        )
        out = long if out is None else out.unionByName(long)
    return out
