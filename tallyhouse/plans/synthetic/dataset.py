"""Write a synthetic dataset to an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.frames import empty_df
from tallyhouse.operators.materialize import write_with_metrics
from tallyhouse.plans.reconcile.drill import inject_faults
from tallyhouse.plans.synthetic.rows import SyntheticDataGenerator
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources import inputs
from tallyhouse.sources.spec import TableSpec


def generate_inputs(
    spark: SparkSession,
    input_dir: str,
    user_count: int,
    ledger_row_count: int,
    settings: Settings = DEFAULTS,
) -> dict[str, int]:
    """Write account tables, a source ledger and a target with injected faults; return row counts.

    The ledger averages two rows per user, so a large one also references unknown users. The store
    and landing tables start empty. Existing tables raise an error and are never overwritten.
    """
    generator = SyntheticDataGenerator(spark, settings.run_time, settings.seed)
    row_counts = {}

    def write_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        result = write_with_metrics(
            spec.conform(df), inputs.input_path(input_dir, spec)
        )
        row_counts[spec.name] = result.row_count
        return result.rows

    users = write_table(inputs.USERS, generator.users(user_count))
    logins = write_table(inputs.LOGINS, generator.logins(users))
    operations = write_table(inputs.OPERATIONS, generator.operations(users, logins))
    write_table(inputs.ORDERS, generator.orders(logins, operations))
    source = write_table(
        inputs.SOURCE, generator.ledger(ledger_row_count, max(1, ledger_row_count // 2))
    )
    write_table(
        inputs.TARGET, inject_faults(source, timestamp_literal(settings.run_time))
    )
    for spec in (inputs.STORE, *inputs.LANDING):
        write_table(spec, empty_df(spark, spec.schema))
    return row_counts
