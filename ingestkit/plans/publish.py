"""Writing an output table together with the log of its name resolutions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ingestkit.operators import resolve as R

LOG_COLUMNS = ["table_name", "raw_name", "canonical_name", "similarity_score", "matched_seed"]


def saved(table: DataFrame, path: str) -> DataFrame:
    """``table`` written to ``path``, replacing an earlier attempt, and read back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.parquet(path)


def publish(table: DataFrame, columns: list[str], out_dir: str | None, name: str,
            names: tuple[str, str] | None = None) -> DataFrame:
    """The ``columns`` of ``table``, written under ``out_dir/name`` if a folder is given.

    ``names`` are the columns of raw and canonical names, whose resolutions then go to the mapping log beside it.
    """
    if out_dir is None:
        return table.select(*columns)
    if names:
        table = saved(table, f"{out_dir}/_resolved/{name}")
        saved(R.log_rows(table, name, *names).drop("table_name"), f"{out_dir}/entity_mapping_log/table_name={name}")
    return saved(table.select(*columns), f"{out_dir}/{name}")


def read_mapping_log(spark, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/entity_mapping_log").select(*LOG_COLUMNS)
