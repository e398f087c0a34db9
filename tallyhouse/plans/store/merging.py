"""The step that merges delivered ledger rows into the operational store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import with_reject_reason
from tallyhouse.operators.materialize import WriteResult
from tallyhouse.plans.store import deliveries
from tallyhouse.run import Run
from tallyhouse.sources.inputs import LANDING_LEDGER, STORE
from tallyhouse.sources.quarantine import load_accepted


def merge_deliveries(run: Run) -> WriteResult:
    """Upsert each id's latest valid row if new or newer than stored; quarantine malformed ids."""
    store = run.ledger(STORE)
    delivered = run.read(LANDING_LEDGER)
    existing_rows = store.writable().read(
        at_least=delivered.select(F.lower("id").alias("id"))
    )

    def upsert(valid_rows: DataFrame) -> WriteResult:
        return store.correct(deliveries.compute_upserts(existing_rows, valid_rows))

    validated = with_reject_reason(delivered, deliveries.id_validation_rules())
    return load_accepted(validated, upsert, run.quarantine(LANDING_LEDGER, STORE))
