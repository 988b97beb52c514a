"""Backfill a streaming job from stored tables, one delivery at a time."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom import storage
from transitloom.session import UNSORTED_WRITE_SETTINGS, passing_settings
from transitloom.sources.tables import read_table
from transitloom.streaming.job import StreamJob
from transitloom.workspace import run_concurrently


def replay(
    job: StreamJob, tables: str, arrival_order: Mapping[str, Column], deliveries: int
) -> DataFrame:
    """Replay the named tables through a job, each ordered by a numeric column, and return the job's result.

    Each table is split into deliveries of similar size, with its rows unchanged. The job processes each
    delivery and then stops, so every subsequent delivery resumes it from its checkpoint. An interrupted
    replay continues where it left off when rerun with the same output folder.
    """
    spark = job.spark
    pending_path = job.output.path("deliveries")
    landing_path = job.output.path("landing")
    split_steps = (
        partial(_split_into_deliveries, job, tables, name, order, deliveries)
        for name, order in arrival_order.items()
    )
    with passing_settings(spark, UNSORTED_WRITE_SETTINGS):
        run_concurrently(spark, *split_steps)
    for delivery_id in range(deliveries):
        for name in arrival_order:
            delivery_path = f"{pending_path}/{name}/delivery={delivery_id}"
            storage.make_folder(spark, f"{landing_path}/{name}")
            if storage.exists(spark, delivery_path):
                storage.publish(
                    spark,
                    delivery_path,
                    f"{landing_path}/{name}/delivery-{delivery_id}",
                )
        job.catch_up(landing_path)
    return job.result()


def _split_into_deliveries(
    job: StreamJob, tables: str, name: str, order: Column, deliveries: int
) -> None:
    folder = job.output.claim(f"deliveries/{name}")
    if storage.exists(job.spark, f"{folder}/_cut"):
        return
    df = read_table(job.spark, tables, name)
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    bounds = df.agg(F.percentile_approx(order, quantiles, 100)).first()[0] or []
    delivery_id = sum(
        ((order > bound).cast("int") for bound in bounds[:-1]), F.lit(0)
    ).alias("delivery")
    storage.writer(df.select(*job.inputs[name], delivery_id)).save(
        folder, mode="overwrite", partitionBy="delivery"
    )
    storage.make_folder(job.spark, f"{folder}/_cut")
