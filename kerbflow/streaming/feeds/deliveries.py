"""Helpers for writing stored records, unchanged, to a folder source in stages."""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow import files


class DeliveryStages(NamedTuple):
    """Records split into consecutive ``parts``, with each part's inclusive end time in ``ends``."""

    parts: list[DataFrame]
    ends: list[Column]


def split_by_arrival(records: DataFrame, num_parts: int) -> DeliveryStages:
    """Split records into equal arrival-time intervals. Boundary records go to the earliest part."""
    arrival_micros = F.unix_micros("broker_time")
    min_micros, max_micros = (
        micros or 0
        for micros in records.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    )
    end_micros = [
        min_micros + (max_micros - min_micros) * i // num_parts
        for i in range(1, num_parts + 1)
    ]
    bounds = [
        F.timestamp_micros(F.lit(micros)) for micros in (min_micros - 1, *end_micros)
    ]
    broker_time = F.col("broker_time")
    return DeliveryStages(
        [
            records.filter((broker_time > start) & (broker_time <= end))
            for start, end in pairwise(bounds)
        ],
        bounds[1:],
    )


def deliver(records: DataFrame, folder: str, records_per_file: int = 0) -> None:
    """Append records to a folder as Parquet, at most ``records_per_file`` per file (0: no limit)."""
    records.write.mode("append").option("maxRecordsPerFile", records_per_file).parquet(
        folder
    )


def deliver_capped(records: DataFrame, folder: str, records_per_batch: int) -> int:
    """Append records to a folder and return a files-per-batch limit that respects the record cap."""
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    files_per_batch = min(records_per_batch, 2 * parallelism)
    deliver(records, folder, records_per_batch // files_per_batch)
    return files_per_batch


def deliver_atomically(records: DataFrame, folder: str, subfolder: str) -> None:
    """Write records to ``subfolder`` atomically, so a running stream never sees a partial write."""
    staging_path = f"{folder}-staged/{subfolder}"
    records.write.parquet(staging_path)
    files.create_directory(records.sparkSession, folder)
    files.rename(records.sparkSession, staging_path, f"{folder}/{subfolder}")
