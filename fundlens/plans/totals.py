"""Payment totals kept per fund snapshot and run, added to as payments arrive.

The payment table grows with every run, while a report needs what the
snapshots of one run were paid.  This job reads each payment file once, keeps
what it adds to each snapshot's totals under the snapshot's run, and remembers
in its checkpoint which files it has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.funds import added_totals, metrics_of_totals, payment_totals
from fundlens.sources.tables import fii
from fundlens.streaming.jobs import read_stream, run_to_end

TOTALS_DDL = "fii bigint, n bigint, n_paid bigint, total double, highest double, lowest double, mdtpgto date, batch bigint, run string"
#: Run of payments whose snapshot was not stored when they arrived.
UNKNOWN_RUN = "unknown"


def update_payment_totals(spark: SparkSession, source_dir: str, totals_dir: str) -> DataFrame:
    """Adds the payments that came since the last call to the totals in ``totals_dir`` and returns all parts.

    A part is written under its micro-batch's number, so a batch that is
    repeated after a failure replaces its own part.
    """
    runs = fii(spark, source_dir).select(F.col("id").alias("fii"), F.col("codigoexec").alias("run"))

    def add(batch: DataFrame, batch_id: int) -> None:
        part = payment_totals(batch).join(runs, "fii", "left").fillna(UNKNOWN_RUN, ["run"])
        part.write.mode("overwrite").partitionBy("run").parquet(f"{totals_dir}/parts/batch={batch_id}")

    payments = read_stream(spark, source_dir, "rendimento")
    run_to_end(
        payments.writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{totals_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.schema(TOTALS_DDL).parquet(f"{totals_dir}/parts")


def run_metrics(assets: DataFrame, totals: DataFrame, run: str) -> DataFrame:
    """Payment metrics of one run's snapshots; only that run's parts are read."""
    parts = totals.where(F.col("run").isin(run, UNKNOWN_RUN))
    return metrics_of_totals(assets.where(F.col("codigoexec") == F.lit(run)), added_totals(parts))
