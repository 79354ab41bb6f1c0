"""Alerts that switch each zone's "full" sign on and off."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.levels import has_availability, is_full
from kerbflow.functions.times import MINUTE, floor_timestamp
from kerbflow.operators.ranking import get_latest_per_key
from kerbflow.operators.readings import valid_readings
from kerbflow.schemas import ARRIVAL_ORDER
from kerbflow.streaming.batchwise import ForeachBatchJob
from kerbflow.streaming.deployment import TRIAL_DEPLOYMENT, Deployment, StreamRun
from kerbflow.workspace import cached

_SIGN_SWITCH_SCHEMA = "zone_id int, minute_start timestamp, sign_on boolean, reporting bigint, taken bigint"


class FullSignAlerts(ForeachBatchJob):
    """Turns a zone's sign on when 90% of its reporting slots are occupied, and off at 70%.

    Occupancy uses each sensor's latest reading per minute. The latest minute may be incomplete,
    so its switches are provisional: its readings are kept in state, and the next batch
    recomputes it.
    """

    def __init__(self, run: StreamRun, members: DataFrame) -> None:
        super().__init__(run)
        self.members = members
        self.switches = self.findings("switches", _SIGN_SWITCH_SCHEMA)
        self.signs = self.snapshots("signs", f"{_SIGN_SWITCH_SCHEMA}, is_final boolean")
        self.open_minute = self.snapshots(
            "open_minute",
            "node_id string, minute_start timestamp, occupied int, broker_time timestamp, "
            "partition_no int, record_offset bigint",
        )

    def decode(self, records: DataFrame) -> DataFrame:
        minute_start = floor_timestamp("broker_time", MINUTE).alias("minute_start")
        return valid_readings(records).select(
            "node_id", minute_start, "occupied", *ARRIVAL_ORDER
        )

    def summarise(self, batch: DataFrame, batch_id: int) -> DataFrame:
        readings = batch.unionByName(self.open_minute.newest(before=batch_id))
        return get_latest_per_key(readings, ["minute_start", "node_id"], ARRIVAL_ORDER)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        minute_micros = F.unix_micros("minute_start")
        is_final = minute_micros < F.lit(batch.agg(F.max(minute_micros)).first()[0])
        previous_signs = self.signs.newest(before=batch_id).filter("is_final")
        new_signs = self._verdicts(batch).withColumns(
            {"is_final": is_final, "is_new": F.lit(True)}
        )

        zone_window = Window.partitionBy("zone_id").orderBy("minute_start")
        switches = (
            new_signs.unionByName(previous_signs.withColumn("is_new", F.lit(False)))
            .withColumn("was_on", F.lag("sign_on", default=False).over(zone_window))
            .filter(F.col("sign_on") != F.col("was_on"))
            .withColumn(
                "is_superseded", F.lead("is_final", default=False).over(zone_window)
            )
        )
        with cached(switches):
            self.switches.write(
                switches.filter(F.col("is_new") & F.col("is_final")), batch_id
            )
            self.signs.write(switches.filter(~F.col("is_superseded")), batch_id)
        self.open_minute.write(batch.filter(~is_final), batch_id)

    def result(self) -> DataFrame:
        """Return all final switches, plus the provisional ones for the latest minute."""
        provisional = self.signs.newest().filter(~F.col("is_final")).drop("is_final")
        return self.switches.read().unionByName(provisional)

    def _verdicts(self, readings: DataFrame) -> DataFrame:
        """Return sign states for zone-minutes past either threshold. Others leave the sign as is."""
        return (
            readings.join(self.members, "node_id")
            .groupBy("zone_id", "minute_start")
            .agg(F.count("*").alias("reporting"), F.sum("occupied").alias("taken"))
            .withColumn("sign_on", is_full("taken", "reporting"))
            .filter(F.col("sign_on") | has_availability("taken", "reporting"))
        )


def zone_full_alerts_stream(
    spark: SparkSession, data_dir: str, deployment: Deployment = TRIAL_DEPLOYMENT
) -> DataFrame:
    """Run the "full" sign job on lane 1 and return each zone's on/off switches."""
    run = StreamRun(spark, data_dir, "zone_full_alerts_stream", deployment)
    job = FullSignAlerts(run, run.zone_members())
    return job.consume(run.records("lane1_records"))
