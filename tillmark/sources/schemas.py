"""Declared schemas and schema validation for all input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_INSTANT = TimestampType()

_BRAND_COHORT_SCHEMA = _build_schema(
    row_id=_LONG,
    category=_TEXT,
    brand=_TEXT,
    department=_TEXT,
    numstores=_LONG,
    is_private_label=_INT,
    preperiod_sps=_DOUBLE,
    preperiod_sales=_DOUBLE,
    item_count=_LONG,
    age_quarters=_LONG,
    price_index=_DOUBLE,
    promo_share=_DOUBLE,
    online_share=_DOUBLE,
    prior_growth=_DOUBLE,
    target_sales=_DOUBLE,
    target_cagr_sales=_DOUBLE,
)

TABLE_SCHEMAS = {
    "purchase_lines": _build_schema(
        hshd_id=_LONG,
        transaction_fid=_LONG,
        store_id=_LONG,
        fis_week_id=_LONG,
        fis_quarter_id=_TEXT,
        category=_TEXT,
        brand=_TEXT,
        converted_hshd_id=_LONG,
        net_spend_amt=DecimalType(18, 4),
        item_qty=_LONG,
        transaction_ts=_INSTANT,
        loaded_ts=_INSTANT,
    ),
    "fiscal_weeks": _build_schema(
        fis_week_id=_LONG,
        fis_quarter_id=_TEXT,
        fis_year=_INT,
        week_of_year=_INT,
        week_start=DateType(),
    ),
    "category_universe": _build_schema(category=_TEXT, fis_quarter_id=_TEXT),
    "brand_universe": _build_schema(brand=_TEXT, category=_TEXT, fis_quarter_id=_TEXT),
    "brand_features": _BRAND_COHORT_SCHEMA,
    "brand_history": _BRAND_COHORT_SCHEMA,
    "market_sales": _build_schema(brand=_TEXT, channel=_TEXT, total_us_sales=_DOUBLE),
    "market_feed": _build_schema(
        line_id=_LONG, file_name=_TEXT, line_no=_LONG, raw_line=_TEXT
    ),
    "brand_predictions": _build_schema(row_id=_LONG, prediction=_DOUBLE),
    "prediction_runs": _build_schema(
        row_id=_LONG,
        model_name=_TEXT,
        prediction=_DOUBLE,
        scored_ts=_INSTANT,
        loaded_ts=_INSTANT,
    ),
    "model_terms": _build_schema(
        term_id=_LONG,
        model_name=_TEXT,
        feature=_TEXT,
        lower_bound=_DOUBLE,
        upper_bound=_DOUBLE,
        base=_DOUBLE,
        slope=_DOUBLE,
    ),
}

# Types that can be losslessly widened to the declared type.
_NARROWER_TYPES = {
    _INT: (ByteType(), ShortType()),
    _LONG: (ByteType(), ShortType(), _INT),
    _DOUBLE: (FloatType(),),
}
# IDs that the metrics only compare and count, so they can be strings or numbers.
_OPAQUE_ID_COLUMNS = (
    "hshd_id",
    "transaction_fid",
    "store_id",
    "fis_week_id",
    "converted_hshd_id",
)


def get_declared_schema(table: str, columns: Iterable[str] | None = None) -> StructType:
    """Return a table's declared schema, optionally limited to the given columns."""
    schema = TABLE_SCHEMAS[table]
    return schema if columns is None else StructType([schema[name] for name in columns])


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise a ``SchemaError`` listing any required columns missing from the DataFrame."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise SchemaError(f"{table} lacks required column(s): {', '.join(missing)}")


def adapt(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Like ``conform``, but also accept the types that other warehouses use.

    Opaque IDs may be strings, which are not cast. A quarter ID may be an integer. Integers and
    doubles may be decimals. Monetary amounts may be any numeric type; they are rounded to four
    decimal places, and NaN becomes null.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    fields = []
    for field in schema:
        actual_type = actual_types.get(field.name)
        if actual_type == _TEXT and field.name in _OPAQUE_ID_COLUMNS:
            field = StructField(field.name, _TEXT)
        elif actual_type != field.dataType and _is_castable(actual_type, field):
            df = df.withColumn(field.name, col(field.name).cast(field.dataType))
        fields.append(field)
    return conform(df, StructType(fields), table)


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select and cast the schema's columns. Names are case-insensitive; casts must be lossless."""
    require_columns(df, schema.names, table)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if mismatches:
        raise SchemaError(f"{table} has mistyped column(s): {'; '.join(mismatches)}")
    return df.to(schema)


def _is_castable(actual: DataType | None, declared: StructField) -> bool:
    is_integral = (
        isinstance(actual, IntegralType) or getattr(actual, "scale", None) == 0
    )
    if isinstance(declared.dataType, FractionalType):
        return isinstance(actual, NumericType)
    return is_integral and (
        declared.dataType in (_INT, _LONG) or declared.name == "fis_quarter_id"
    )


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= declared.precision - declared.scale
        )
        return integer_digits_fit and actual.scale <= declared.scale
    return actual == declared or actual in _NARROWER_TYPES.get(declared, ())
