"""Read and write diff samples as JSON Lines, one folder per dataset. Null fields are omitted from the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinsift.functions.names import working_name
from twinsift.sources.files import Files, join_path, without_wildcards
from twinsift.sources.scratch import scratch_folder

SAMPLE_FILE = "sample.json"

# Spark's default formats truncate to milliseconds, which would hide microsecond differences in sampled rows.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_SAMPLE_NO = working_name("sample_no")


def write_sample(sample_df: DataFrame, parent: str, dataset_name: str) -> str | None:
    """Write a sample to ``parent/dataset_name`` and return that path. Skip an empty sample and return ``None``.

    Raises:
        FileExistsError: The sample is not empty and the folder already exists.
    """
    staged_files = stage_samples(sample_df.withColumn(_SAMPLE_NO, F.lit(0)), _SAMPLE_NO)
    if not staged_files:
        return None
    folder = join_path(parent, dataset_name)
    place_sample(Files(sample_df.sparkSession), staged_files[0], folder)
    return folder


def stage_samples(samples_df: DataFrame, id_column: str) -> dict[int, str]:
    """Write several small samples to scratch space in one job and return the file path for each ``id_column`` value."""
    spark = samples_df.sparkSession
    staging_path = join_path(scratch_folder(spark, "samples"), "json")
    writer = samples_df.coalesce(1).write.partitionBy(id_column)
    writer.options(maxRecordsPerFile=0, compression="none", **_JSON_OPTIONS).json(
        staging_path
    )
    fs = Files(spark)
    return {
        int(folder.name.removeprefix(f"{id_column}=")): join_path(
            staging_path, folder.name, file.name
        )
        for folder in fs.entries(staging_path)
        if folder.name.startswith(f"{id_column}=")
        for file in fs.entries(join_path(staging_path, folder.name))
        if file.name.endswith(".json")
    }


def place_sample(
    fs: Files, staged_file: str, folder: str, *, replace: bool = False
) -> None:
    """Copy a staged sample to its folder. The fixed file name lets ``replace`` overwrite a partially written sample."""
    if not replace and fs.exists(folder):
        raise FileExistsError(f"The sample folder {folder} exists already")
    fs.copy(staged_file, join_path(folder, SAMPLE_FILE))


def read_sample(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a saved sample. The diff schema is required because the JSON omits null fields."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(without_wildcards(folder))
    )
