"""Declared schemas of the input tables and of the published reports.

Reading with a declared schema skips the inference pass over the data and
fixes the types a report depends on (money as ``DECIMAL(18,2)``, so sums are
exact and independent of addition order).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_MONEY = DecimalType(18, 2)
_TOTAL = DecimalType(28, 2)

VEHICLE_SALES = _schema(
    ("transaction_id", LongType()), ("customer_id", LongType()),
    ("product_category", StringType()), ("quantity", IntegerType()), ("price", _MONEY),
    ("sale_date", StringType()), ("product_name", StringType()),
    ("received_at", TimestampType()),
)

INVENTORY_COUNTS = _schema(
    ("product_category", StringType()), ("product_name", StringType()),
    ("quantity", IntegerType()), ("stock_level", StringType()),
)

EXPENSE_RECORDS = _schema(
    ("expense_id", LongType()), ("category", StringType()), ("amount", _MONEY),
    ("expense_date", DateType()), ("description", StringType()),
)

PRODUCT_CATALOG = _schema(
    ("product_category", StringType()), ("products", ArrayType(StringType(), True)),
)

TABLES: dict[str, StructType] = {
    "vehicle_sales": VEHICLE_SALES,
    "inventory_counts": INVENTORY_COUNTS,
    "expense_records": EXPENSE_RECORDS,
    "product_catalog": PRODUCT_CATALOG,
}

# Raw CSV datasets written by the generator (column names as in the files).
SALES_DATASET = _schema(
    ("Transaction_ID", LongType()), ("Customer_ID", LongType()),
    ("Product_Category", StringType()), ("Quantity", IntegerType()), ("Price", _MONEY),
    ("Date", DateType()), ("Product_Name", StringType()),
)
INVENTORY_DATASET = _schema(
    ("Product_Category", StringType()), ("Product_Name", StringType()),
    ("Quantity", IntegerType()), ("Stock_Level", StringType()),
)
EXPENSE_DATASET = _schema(
    ("Expense_ID", LongType()), ("Category", StringType()), ("Amount", _MONEY),
    ("Date", DateType()), ("Description", StringType()),
)


@dataclass(frozen=True)
class ReportSpec:
    """A published report: folder name, schema and ordering key."""

    name: str
    schema: StructType
    key: tuple[str, ...]


REPORTS: dict[str, ReportSpec] = {
    spec.name: spec
    for spec in (
        ReportSpec(
            "monthly_sales_data",
            _schema(("Month", IntegerType()), ("Total_Sales", _TOTAL)),
            ("Month",),
        ),
        ReportSpec(
            "sales_by_product",
            _schema(("Product_Name", StringType()), ("Total_Price", _TOTAL)),
            ("Product_Name",),
        ),
        ReportSpec(
            "inventory_levels",
            _schema(("Product_Category", StringType()), ("Total_Quantity", LongType()),
                    ("Stock_Level", StringType())),
            ("Product_Category",),
        ),
        ReportSpec(
            "product_inventory_levels",
            INVENTORY_COUNTS,
            ("product_category", "product_name", "quantity", "stock_level"),
        ),
        ReportSpec(
            "expense_data",
            _schema(("Category", StringType()), ("Total_Expenses", _TOTAL)),
            ("Category",),
        ),
        ReportSpec(
            "monthly_expenses_data",
            _schema(("Month", IntegerType()), ("Total_Expenses", _TOTAL)),
            ("Month",),
        ),
    )
}
