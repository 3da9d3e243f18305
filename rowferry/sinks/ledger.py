"""Tables that track the result of every record sent and the cause of every failed call.

The ledger has one row per record and the faults table has one row per failed call. A fault message
can be as long as the request it quotes, so it is stored once and referenced by ``fault_id``.
Neither table contains cell values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry import storage
from rowferry.operators.joins import Lookup, star_join
from rowferry.operators.merge import latest_per_key

# Records are keyed by ``load`` and ``row_no``. ``attempts`` counts the calls that included the
# record in that run, and ``call_rows`` is the size of the last one. A record is not ``settled`` if
# its call stopped the run; the next run then appends another row for it. ``fault_id`` is set if its
# last call failed. Faults share this schema, stored as the error of the call's first record.
LEDGER_SCHEMA = (
    "run_no int, row_no bigint, batch_id bigint, batch_pos bigint, status string, error string, "
    "fault_id string, attempts int, call_rows bigint, sent_at timestamp, settled boolean, "
    "entity string, load string"
)

# Table names in publish order. Faults go first so that the ledger never has a dangling reference.
FAULTS, LEDGER = "faults", "ledger"


def create_tables(spark: SparkSession, out_dir: str) -> None:
    """Create the two tables shared by all loads in an output folder, if they do not exist."""
    for table in (FAULTS, LEDGER):
        storage.make_folder(spark, f"{out_dir}/{table}")


def append_results(results: DataFrame, out_dir: str) -> None:
    """Append each row to the table named in its ``table`` column, partitioned by entity and load.

    Evaluating ``results`` calls the endpoint, so a single job writes both tables to a staging
    folder and the files are then moved into place.
    """
    spark = results.sparkSession
    with storage.temporary_folder(spark, out_dir) as staging_dir:
        results.write.partitionBy("table", "entity", "load").parquet(
            f"{staging_dir}/results"
        )
        for table in (FAULTS, LEDGER):
            storage.move_files(
                spark, f"{staging_dir}/results/table={table}", f"{out_dir}/{table}"
            )


def read_stored_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the ledger without joining faults, so ``error`` holds only record-level errors."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{out_dir}/{LEDGER}")


def read_faults(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the full, masked ``fault`` of every failed call, even if a retry succeeded."""
    faults_df = spark.read.schema(LEDGER_SCHEMA).parquet(f"{out_dir}/{FAULTS}")
    renames = {"row_no": "first_row", "attempts": "attempt", "error": "fault"}
    return faults_df.drop("batch_pos", "status", "settled").withColumnsRenamed(renames)


def join_faults(results: DataFrame, faults: DataFrame) -> DataFrame:
    """Set ``error`` to the fault for records of failed calls. Apply last, as it inflates rows."""
    if not faults.inputFiles():
        return results
    fault_lookup = Lookup(
        faults.select("fault_id", "fault"), ["fault_id"], packs_tightly=True
    )
    joined_df = star_join(results, [fault_lookup], ["row_no"])
    return joined_df.withColumn("error", F.coalesce("fault", "error")).drop("fault")


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the results of all runs, with each record's own error or its call's fault."""
    return join_faults(read_stored_results(spark, out_dir), read_faults(spark, out_dir))


def get_latest_results(ledger: DataFrame) -> DataFrame:
    """Return the latest settled result for each record."""
    return latest_per_key(
        ledger.filter(F.col("settled")), ["load", "row_no"], ["run_no"]
    )
