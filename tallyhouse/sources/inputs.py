"""Input table specs and readers. Each input is a Parquet file or directory, ``<name>.parquet``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import files
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.sources.spec import TEXT, TIME, TableSpec
from tallyhouse.tuning import MAX_FILE_AGE_DAYS

# Length limits, in characters. Accounts may have longer logins than the rest of the warehouse.
COUNTRY_LENGTH = 128
ACCOUNT_LOGIN_LENGTH = 64
LOGIN_LENGTH = 36
OPERATION_TYPE_LENGTH = 36
ACCOUNT_TYPE_LENGTH = 8

REAL = "real"
DEMO = "demo"

USERS = TableSpec(
    "raw_data",
    "tb_users",
    {"uid": TEXT, "registration_date": TIME, "country": TEXT},
    key=("uid",),
    required=("uid",),
    max_length={"country": COUNTRY_LENGTH},
)
LOGINS = TableSpec(
    "raw_data",
    "tb_logins",
    {"login": TEXT, "user_uid": TEXT, "account_type": TEXT},
    key=("login",),
    required=("login",),
    max_length={"login": ACCOUNT_LOGIN_LENGTH, "account_type": ACCOUNT_TYPE_LENGTH},
)
OPERATIONS = TableSpec(
    "raw_data",
    "tb_operations",
    {
        "login": TEXT,
        "operation_type": TEXT,
        "operation_date": TIME,
        "amount": AMOUNT_TYPE,
    },
    key=("login", "operation_type", "operation_date"),
    required=("login", "operation_type", "operation_date"),
    max_length={"login": LOGIN_LENGTH, "operation_type": OPERATION_TYPE_LENGTH},
    allows_copies=True,
)
ORDERS = TableSpec(
    "raw_data",
    "tb_orders",
    {"login": TEXT, "order_close_date": TIME},
    key=("login", "order_close_date"),
    required=("login", "order_close_date"),
    max_length={"login": LOGIN_LENGTH},
    allows_copies=True,
)

LEDGER_COLUMNS = {
    "id": TEXT,
    "operation_type": TEXT,
    "operation_date": TIME,
    "user_id": TEXT,
    "amount": AMOUNT_TYPE,
    "load_dttm": TIME,
}
# The ledger's business columns, excluding the primary key and load timestamp.
LEDGER_VALUE_COLUMNS = ("operation_type", "operation_date", "user_id", "amount")

SOURCE = TableSpec(
    "raw", "tb_operations_source", LEDGER_COLUMNS, key=("id",), required=("id",)
)
TARGET = replace(SOURCE, name="tb_operations_target")
STORE = replace(SOURCE, layer="ods", name="ods_operations")


def _make_landing_spec(name: str, target: TableSpec, *extra_required: str) -> TableSpec:
    """Build a landing spec that inherits the target's constraints, which are not yet enforced."""
    columns = {**target.columns, "load_dttm": TIME}
    required = (*target.required, *extra_required)
    return TableSpec("landing", name, columns, target.key, required, target.max_length)


LANDING_USERS = _make_landing_spec("landing_users", USERS, "registration_date")
LANDING_LOGINS = _make_landing_spec("landing_logins", LOGINS)
LANDING_OPERATIONS = _make_landing_spec("landing_operations", OPERATIONS)
LANDING_ORDERS = _make_landing_spec("landing_orders", ORDERS)
LANDING_LEDGER = _make_landing_spec("landing_ledger", STORE)
LANDING = (
    LANDING_USERS,
    LANDING_LOGINS,
    LANDING_OPERATIONS,
    LANDING_ORDERS,
    LANDING_LEDGER,
)

INPUTS = (USERS, LOGINS, OPERATIONS, ORDERS, SOURCE, TARGET, STORE, *LANDING)


def input_path(input_dir: str, spec: TableSpec) -> str:
    return f"{input_dir}/{spec.name}.parquet"


def has_input(spark: SparkSession, input_dir: str, spec: TableSpec) -> bool:
    return bool(files.list_names(spark, input_path(input_dir, spec)))


def list_input_files(
    spark: SparkSession, input_dir: str, spec: TableSpec
) -> dict[str, str]:
    """Map each file of an input table to a fingerprint that changes if the file is replaced."""
    if not has_input(spark, input_dir, spec):
        return {}
    files_df = spark.read.format("binaryFile").load(input_path(input_dir, spec))
    fingerprint_expr = "concat(length, '@', unix_millis(modificationTime))"
    return dict(files_df.selectExpr("path", fingerprint_expr).collect())


def read_input(spark: SparkSession, input_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(input_path(input_dir, spec))


def stream_input(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream."""
    if not has_input(spark, input_dir, spec):
        raise FileNotFoundError(
            f"there is no input table {input_path(input_dir, spec)}"
        )
    # The file stream source requires a directory or a glob; the braces make the path a glob.
    return stream_files(
        spark, f"{input_dir}/{{{spec.name}.parquet}}", spec.schema, files_per_batch
    )


def stream_files(
    spark: SparkSession, path_glob: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the Parquet files matching a glob, oldest first."""
    # With the default maxFileAge, a file moved in a week after it was written would be ignored.
    reader = spark.readStream.schema(schema).option(
        "maxFileAge", f"{MAX_FILE_AGE_DAYS.of(spark)}d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path_glob)
