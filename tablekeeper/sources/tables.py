"""Reading the lending, shop and circulation tables with their declared Spark types.

Each table is one Parquet dataset named after the table, below a root folder given by the caller.
``load`` reads a table with its declared schema, so opening a table runs no job to infer one from file
footers; Parquet columns are matched by name and predicate pushdown and column pruning reach the scan. Tables
whose stored types may differ from the declared ones (raw loads) go through ``load_inferred``, which projects
the stored columns onto the declared types with casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # lending: a library's borrowings and fees
    "lend_categories": _schema(("category_id", T.LongType()), ("category_name", T.StringType())),
    "lend_authors": _schema(
        ("author_id", T.LongType()), ("full_name", T.StringType()), ("country", T.StringType())
    ),
    "lend_books": _schema(
        ("book_id", T.LongType()),
        ("title", T.StringType()),
        ("author_id", T.LongType()),
        ("category_id", T.LongType()),
        ("published_year", T.IntegerType()),
    ),
    "lend_readers": _schema(
        ("reader_id", T.LongType()), ("full_name", T.StringType()), ("email", T.StringType())
    ),
    "borrowings": _schema(
        ("borrow_id", T.LongType()),
        ("book_id", T.LongType()),
        ("reader_id", T.LongType()),
        ("borrow_date", T.DateType()),
        ("penalty_fee", MONEY),
    ),
    # shop: orders, items and stock
    "shop_customers": _schema(
        ("customer_id", T.LongType()),
        ("full_name", T.StringType()),
        ("email", T.StringType()),
        ("balance", MONEY),
    ),
    "shop_products": _schema(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("price", MONEY),
        ("stock_quantity", T.IntegerType()),
    ),
    "shop_orders": _schema(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_date", T.TimestampNTZType()),
        ("total_amount", MONEY),
    ),
    "order_items": _schema(
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("price", MONEY),
    ),
    "order_log": _schema(
        ("log_id", T.LongType()),
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("action", T.StringType()),
        ("log_date", T.TimestampNTZType()),
    ),
    # circulation: a library's loans with UUID keys
    "circ_readers": _schema(
        ("id", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
    ),
    "circ_books": _schema(
        ("id", T.StringType()),
        ("title", T.StringType()),
        ("isbn", T.StringType()),
        ("published_year", T.IntegerType()),
        ("total_copies", T.IntegerType()),
    ),
    "loans": _schema(
        ("id", T.StringType()),
        ("book_id", T.StringType()),
        ("reader_id", T.StringType()),
        ("loan_date", T.DateType()),
        ("return_date", T.DateType()),
        ("is_returned", T.BooleanType()),
    ),
    "library_cards": _schema(
        ("id", T.StringType()),
        ("reader_id", T.StringType()),
        ("card_number", T.StringType()),
        ("issue_date", T.DateType()),
    ),
    "circ_authors": _schema(
        ("id", T.StringType()), ("first_name", T.StringType()), ("last_name", T.StringType())
    ),
    "book_authors": _schema(("book_id", T.StringType()), ("author_id", T.StringType())),
}

LENDING = ("lend_categories", "lend_authors", "lend_books", "lend_readers", "borrowings")
SHOP = ("shop_customers", "shop_products", "shop_orders", "order_items")
CIRCULATION = ("circ_readers", "circ_books", "loans")


#: A sale day's items are laid out like all order items.
SCHEMAS["rush_order_items"] = SCHEMAS["order_items"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types (a no-op cast when already equal)."""
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema when it has one."""
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(root, name))
    return spark.read.schema(schema).parquet(table_path(root, name))


def load_inferred(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` with the schema stored in its files, cast onto the declared types."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    return conform_types(df, schema) if schema is not None else df


def load_many(spark: SparkSession, root: str, names: tuple[str, ...] | list[str]) -> dict[str, DataFrame]:
    return {name: load(spark, root, name) for name in names}


def lending(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five lending tables."""
    return load_many(spark, root, LENDING)


def shop(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four shop tables."""
    return load_many(spark, root, SHOP)


def circulation(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three circulation tables."""
    return load_many(spark, root, CIRCULATION)


def empty(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the declared schema of ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])
