"""The stored weather table: one reading per station and timestamp, merged across incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitloom.operators.weather import READING_KEY, deduplicate_readings
from transitloom.sources.stored_tables import BatchTable
from transitloom.workspace import stage_with_metric

READING_SCHEMA = """
    location_key STRING, valid_time_gmt BIGINT, fetch_id BIGINT, fetched_at TIMESTAMP_NTZ, pos INT,
    tempf DOUBLE, dewPt DOUBLE, rh DOUBLE, wdir_cardinal STRING, wspd DOUBLE, gust DOUBLE,
    pressure DOUBLE, precip DOUBLE, wx_phrase STRING
"""


class WeatherStore:
    """Stores weather readings. Each load writes only inserted or updated readings, so loads are idempotent."""

    def __init__(self, spark: SparkSession, root: str):
        self._loads = BatchTable(spark, root, READING_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current readings. Filters on station or timestamp are pushed down to the file scan."""
        return deduplicate_readings(self._loads.read()).drop("batch_id")

    def overwrite(
        self, observations: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Upsert readings and return the inserted and updated rows. An older fetch never replaces a newer one."""
        incoming = deduplicate_readings(observations)
        if not self._loads.next_batch:
            return self._loads.append(incoming, batch_id)
        incoming, stored = self._beside_stored(incoming)
        key_conditions = [incoming[name] == stored[name] for name in READING_KEY]
        is_not_newer = F.struct(incoming.fetched_at, incoming.fetch_id) <= F.struct(
            stored.fetched_at, stored.fetch_id
        )
        return self._loads.append(
            incoming.join(stored, [*key_conditions, is_not_newer], "anti"), batch_id
        )

    def insert_new(self, observations: DataFrame) -> DataFrame:
        """Insert only readings with new keys. Return one row of ``offered``, ``inserted`` and ``skipped`` counts."""
        incoming, stored = self._beside_stored(observations)
        inserted = self._loads.append(
            deduplicate_readings(incoming, overwrite=False).join(
                stored, READING_KEY, "anti"
            )
        )
        insert_flags = incoming.select(F.lit(False).alias("inserted")).union(
            inserted.select(F.lit(True))
        )
        counts = insert_flags.agg(
            F.count_if(~F.col("inserted")).alias("offered"),
            F.count_if("inserted").alias("inserted"),
        )
        return counts.withColumn("skipped", F.col("offered") - F.col("inserted"))

    def _beside_stored(self, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize the incoming rows and return them with the stored rows in the same time range."""
        epoch = F.col("valid_time_gmt")
        staged, (min_epoch, max_epoch) = stage_with_metric(
            incoming, F.struct(F.min(epoch), F.max(epoch))
        )
        return staged, self._loads.read().filter(
            epoch.between(F.lit(min_epoch), F.lit(max_epoch))
        )
