"""The declared schema of every source table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_STRING = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_PRICE = DecimalType(12, 2)
_PERCENT = DecimalType(5, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "customers": _build_schema(
        customer_id=_ID, sex=_STRING, birth_date=_DATE, address=_STRING
    ),
    "products": _build_schema(product_id=_ID, designation=_STRING),
    "prices": _build_schema(
        price_id=_ID,
        unit_price=_PRICE,
        discount_pct=_PERCENT,
        product_id=_ID,
        valid_from=_DATE,
    ),
    "invoices": _build_schema(
        invoice_id=_ID, customer_id=_ID, invoice_date=_DATE, loaded_at=_TIMESTAMP
    ),
    "invoice_lines": _build_schema(
        invoice_id=_ID,
        product_id=_ID,
        quantity=_INT,
        price_id=_ID,
        loaded_at=_TIMESTAMP,
    ),
    "staged_lines": _build_schema(
        record_id=_ID,
        invoice_id=_ID,
        customer_id=_ID,
        invoice_date=_STRING,
        product_id=_ID,
        quantity=_STRING,
        price_id=_ID,
        received_at=_TIMESTAMP,
    ),
    "product_changes": _build_schema(
        change_id=_ID,
        product_id=_ID,
        operation=_STRING,
        designation=_STRING,
        changed_at=_TIMESTAMP,
    ),
    "mart_sales": _build_schema(
        customer_id=_ID, product_id=_ID, time_id=_ID, quantity=_INT, unit_price=_PRICE
    ),
    "mart_customers": _build_schema(customer_id=_ID, region=_STRING),
    "mart_products": _build_schema(product_id=_ID, name=_STRING, category=_STRING),
    "mart_time": _build_schema(time_id=_ID, year=_INT),
}
# Date columns that may also arrive as timestamps. The time of day then affects age calculations.
DATE_OR_TIMESTAMP_COLUMNS = {"customers": "birth_date", "invoices": "invoice_date"}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def resolve_source_schema(table_name: str, df: DataFrame) -> StructType:
    """Return the declared schema, widening an eligible date column to timestamp to match ``df``."""
    declared_types = {field.name: field.dataType for field in SCHEMAS[table_name]}
    for field in df.schema:
        if (
            field.name.lower() == DATE_OR_TIMESTAMP_COLUMNS.get(table_name)
            and field.dataType == _TIMESTAMP
        ):
            declared_types[DATE_OR_TIMESTAMP_COLUMNS[table_name]] = _TIMESTAMP
    return _build_schema(**declared_types)


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate ``df`` against ``schema`` and select only the declared columns, in schema order."""
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    mismatches = [
        f"{field.name} should be {expected} but is {actual}"
        for field in schema
        if (expected := field.dataType.simpleString())
        != (actual := actual_types.get(field.name.lower(), "missing"))
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
    return df if df.columns == schema.names else df.select(*schema.names)
