"""A bucketed index of the fact table's business keys, so that a load shuffles only its own batch.

The business key contains no date, and a resent line item may be of any age, so lookups cannot prune
fact partitions. The keys are therefore stored in a separate, narrow, hash-bucketed table. The index
is derived from the fact table, so a failure can leave it stale but never incorrect.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import literal
from tillstar.operators.relational import aggregate
from tillstar.schema import SALES
from tillstar.session import temporary_settings
from tillstar.sources import catalog, files

_KEY = list(SALES.business_key)


def _list_folder_numbers(spark: SparkSession, directory: str, prefix: str) -> list[int]:
    matches = (
        re.fullmatch(rf"{prefix}(-?\d+)", name)
        for name in files.list_directory(spark, directory)
    )
    return [int(match[1]) for match in matches if match]


class LineIndex:
    """A business key index stored in one directory.

    The index keeps the number of ``buckets`` it was built with, which defaults to the session's
    shuffle partition count. Passing a larger number builds a new index alongside the old one.
    """

    def __init__(self, spark: SparkSession, directory: str, buckets: int | None = None):
        self.spark = spark
        default_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = buckets or max(
            _list_folder_numbers(spark, directory, "buckets-"), default=default_buckets
        )
        self._folder = f"{directory}/buckets-{self.buckets}"

        # Spark reads bucketing metadata only from a catalog, so each session registers the table.
        database = (
            f"tillstar_index_{hashlib.sha256(self._folder.encode()).hexdigest()[:24]}"
        )
        self._table = f"{database}.line_keys"
        files.make_directory(spark, f"{self._folder}/keys")
        catalog.create_database(spark, database, self._folder)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} "
            "(transaction_id string, product_key bigint, stored_key bigint) USING parquet "
            f"CLUSTERED BY ({', '.join(_KEY)}) INTO {self.buckets} BUCKETS "
            f"LOCATION {literal(f'{self._folder}/keys')}"
        )

    def catch_up(self, facts_df: DataFrame, last_sale_key: int) -> None:
        """Index the facts appended since the last call, using ``sale_key`` as a high-water mark."""
        marker_dir = f"{self._folder}/marks"
        high_water_mark = max(
            _list_folder_numbers(self.spark, marker_dir, "through-"), default=None
        )
        if high_water_mark is not None and high_water_mark >= last_sale_key:
            return
        key_predicate = (
            "IS NOT NULL" if high_water_mark is None else f"> {high_water_mark}"
        )
        new_facts_df = self._by_bucket(facts_df.filter(f"sale_key {key_predicate}"))
        # An interrupted earlier call may have already committed some of these keys.
        indexed_df = self._keys().filter(f"stored_key {key_predicate}").hint("merge")
        new_keys_df = aggregate(new_facts_df, _KEY, "min(sale_key) AS stored_key")
        missing_df = new_keys_df.join(indexed_df, _KEY, "left_anti").select(
            *indexed_df.columns
        )
        with temporary_settings(self.spark, files.unique_attempt_options()):
            missing_df.write.insertInto(self._table)
        files.add_file(self.spark, marker_dir, f"through-{last_sale_key}", b"")

    def look_up(self, lines_df: DataFrame) -> DataFrame:
        """Left join line items to the index to add ``stored_key``, which is null if unmatched.

        Each task builds a hash table from its partition of the batch and probes it with one bucket,
        so the index is neither shuffled nor sorted. That partition must fit in a task's memory.
        """
        return (
            self._by_bucket(lines_df)
            .hint("shuffle_hash")
            .join(self._keys(), _KEY, "left")
        )

    def _keys(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, *_KEY)
