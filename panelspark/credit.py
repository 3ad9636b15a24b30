"""Credit preset: table schemas, column names and settings for a bank's monthly client panel."""

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from panelspark.functions.periods import is_valid_period
from panelspark.spec import PanelSpec

CLIENT = "client_nr"
MONTH = "yearmonth"
APPLIED = "credit_application"
APPLICATION_COUNT = "nr_credit_applications"
GRADE = "crg"

CREDIT_SPEC = PanelSpec(entity=CLIENT, time=MONTH, label=APPLIED)
KEYS = CREDIT_SPEC.keys

APPLICATION_COLUMNS = [APPLIED, APPLICATION_COUNT]
TRANSACTION_COLUMNS = [
    "total_nr_trx",
    "nr_debit_trx",
    "volume_debit_trx",
    "nr_credit_trx",
    "volume_credit_trx",
]
BALANCE_COLUMNS = ["min_balance", "max_balance"]
MEASURE_COLUMNS = [*TRANSACTION_COLUMNS, *BALANCE_COLUMNS, GRADE]
DECLARED_COLUMNS = [*KEYS, *APPLICATION_COLUMNS, *MEASURE_COLUMNS]

# The total is the sum of the debit and credit counts, so several models exclude it as redundant.
TOTAL_COUNT = "total_nr_trx"
ACTIVITY_COLUMNS = [
    name for name in [*TRANSACTION_COLUMNS, *BALANCE_COLUMNS] if name != TOTAL_COUNT
]

SEED = 42
TEST_FRACTION = 0.2
FULL_HISTORY_MONTHS = 32
FIRST_MONTH = 201307
VALIDATION_START = 201509
TEST_START = 201603
TARGET_MONTH = 201608


def _build_schema(*base_schemas: StructType, **types: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


_KEY_SCHEMA = _build_schema(client_nr=LongType(), yearmonth=IntegerType())
_APPLICATION_SCHEMA = _build_schema(
    credit_application=IntegerType(), nr_credit_applications=LongType()
)
_MEASURE_SCHEMA = _build_schema(
    **dict.fromkeys([*TRANSACTION_COLUMNS, *BALANCE_COLUMNS], LongType()),
    crg=DoubleType()
)
_ROW_INDEX_SCHEMA = _build_schema(row_nr=LongType())

DECLARED_SCHEMA = _build_schema(_KEY_SCHEMA, _APPLICATION_SCHEMA, _MEASURE_SCHEMA)

TABLE_SCHEMAS = {
    "client_months": _build_schema(
        DECLARED_SCHEMA, load_seq=LongType(), loaded_at=TimestampNTZType()
    ),
    "application_export": _build_schema(
        _ROW_INDEX_SCHEMA, _KEY_SCHEMA, _APPLICATION_SCHEMA
    ),
    "activity_export": _build_schema(_ROW_INDEX_SCHEMA, _KEY_SCHEMA, _MEASURE_SCHEMA),
    "upload_files": _build_schema(
        upload_id=LongType(),
        sent_at=TimestampNTZType(),
        file_name=StringType(),
        body=StringType(),
    ),
    "score_log": _build_schema(
        score_id=LongType(),
        model_nr=IntegerType(),
        dataset=StringType(),
        client_nr=LongType(),
        yearmonth=IntegerType(),
        credit_application=IntegerType(),
        score=DoubleType(),
        scored_at=TimestampNTZType(),
    ),
    "run_metrics": _build_schema(
        entry_id=LongType(),
        run_id=LongType(),
        logged_at=TimestampNTZType(),
        stage=StringType(),
        model_name=StringType(),
        dataset=StringType(),
        threshold=DoubleType(),
        metric=StringType(),
        metric_value=DoubleType(),
        remark=StringType(),
    ),
    "model_weights": _build_schema(
        model_name=StringType(),
        feature=StringType(),
        fill_value=DoubleType(),
        weight=DoubleType(),
    ),
    "events": _build_schema(
        event_id=LongType(),
        ts=TimestampNTZType(),
        user_id=LongType(),
        event_type=StringType(),
        value=DoubleType(),
        props=StringType(),
    ),
}

# Evenly distributed numeric columns used to partition the JDBC read of each table.
SCAN_COLUMNS = {
    "client_months": "load_seq",
    "application_export": "row_nr",
    "activity_export": "row_nr",
    "upload_files": "upload_id",
    "score_log": "score_id",
    "run_metrics": "entry_id",
    "model_weights": "weight",
    "events": "event_id",
}


def has_valid_key() -> Column:
    """Return true for rows with a non-null client and a valid month."""
    return col(CLIENT).isNotNull() & is_valid_period(MONTH)


def key_rules() -> dict[str, Column]:
    """Return the validation rules for panel rows, keyed by rejection reason."""
    return {
        "no_client": col(CLIENT).isNotNull(),
        "no_real_month": is_valid_period(MONTH),
    }


def training_rules() -> dict[str, Column]:
    """Return the validation rules for training rows, keyed by rejection reason."""
    return {**key_rules(), "no_binary_label": col(APPLIED).isin(0, 1)}
