"""Detect broker offsets that are missing from the stored records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import floor_div
from kerbflow.operators.sequences import KeyedSequences, slice_sequences
from kerbflow.schemas import BROKER_RECORD_SCHEMA, TABLE_SCHEMAS
from kerbflow.sources.tables import read_table

_OFFSETS_PER_SLICE = 1_000_000


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets in each ``source_table`` and broker partition.

    A topic has only a few partitions, so each is split into offset slices for parallelism.
    """
    keys = ("source_table", "partition_no")
    null_record = F.lit(None).cast(
        "struct<record_offset: bigint, broker_time: timestamp>"
    )
    offsets = records.select(
        *keys, "record_offset", "broker_time", null_record.alias("after")
    )
    slice_index = floor_div(F.col("record_offset"), _OFFSETS_PER_SLICE)
    missing_count = F.col("after.record_offset") - F.col("record_offset") - 1

    def keep_boundaries_and_gaps(sequences: KeyedSequences) -> DataFrame:
        with_neighbours = sequences.with_neighbours("record_offset", "broker_time").rows
        return with_neighbours.withColumn("after", F.coalesce("after", "next")).filter(
            F.col("previous").isNull() | F.col("next").isNull() | (missing_count > 0)
        )

    return (
        slice_sequences(offsets, keys, ["record_offset"], slice_index)
        .condense(keep_boundaries_and_gaps)
        .rows.filter(missing_count > 0)
        .select(
            *keys,
            (F.col("record_offset") + 1).alias("first_missing"),
            (F.col("after.record_offset") - 1).alias("last_missing"),
            missing_count.alias("missing_count"),
            F.col("broker_time").alias("time_before"),
            F.col("after.broker_time").alias("time_after"),
        )
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps in all four broker record tables, as an upper bound on data loss."""
    broker_tables = [
        read_table(spark, data_dir, table_name).withColumn(
            "source_table", F.lit(table_name)
        )
        for table_name, schema in TABLE_SCHEMAS.items()
        if schema == BROKER_RECORD_SCHEMA
    ]
    return find_offset_gaps(reduce(DataFrame.unionByName, broker_tables))
