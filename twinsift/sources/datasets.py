"""Discover and read the Parquet datasets under two parent folders."""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.names import literal, working_name
from twinsift.sources.files import Files, join_path, without_wildcards
from twinsift.sources.partition_folders import with_partition_values

DATASET_NO = working_name("dataset_no")

_PARQUET_SUFFIX = ".parquet"


@dataclass(frozen=True)
class DatasetPaths:
    """The left and right paths of a dataset. A path is ``None`` if the dataset is absent from that parent folder."""

    name: str
    left: str | None
    right: str | None


@dataclass(frozen=True)
class Dataset:
    """The left and right DataFrames of a dataset. A missing side is ``None``; an empty side is not missing.

    ``flat_folders`` is set if the sides were read from folders without subfolders, which allows batched reads with
    other datasets. ``size`` is then their total file size in bytes. If the sides share at least one data folder,
    ``lone_folders`` holds the folders found on only one side, such as late-arriving data or an extra month.
    """

    name: str
    left: DataFrame | None
    right: DataFrame | None
    flat_folders: DatasetPaths | None = None
    size: int = 0
    lone_folders: frozenset[str] = frozenset()


def find_datasets(
    spark: SparkSession,
    left_folder: str,
    right_folder: str,
    *,
    include_files: bool = False,
) -> list[DatasetPaths]:
    """Match the immediate subfolders of two folders by name, including those found on only one side.

    With ``include_files``, a single file ``NAME.parquet`` is also treated as the dataset ``NAME``.
    """
    fs = Files(spark)
    left = _dataset_paths(fs, left_folder, include_files)
    right = _dataset_paths(fs, right_folder, include_files)
    return [
        DatasetPaths(name, left.get(name), right.get(name))
        for name in sorted(left | right)
    ]


def _dataset_paths(fs: Files, parent: str, include_files: bool) -> dict[str, str]:
    if not fs.exists(parent):
        raise FileNotFoundError(f"There is no folder {parent}")
    paths = {}
    for entry in fs.entries(parent):
        if entry.is_folder:
            paths[entry.name] = join_path(parent, entry.name)
        elif include_files and entry.name.endswith(_PARQUET_SUFFIX):
            paths.setdefault(
                entry.name.removesuffix(_PARQUET_SUFFIX), join_path(parent, entry.name)
            )
    return paths


def open_dataset(spark: SparkSession, paths: DatasetPaths) -> Dataset:
    """Read both sides of a dataset with recursive file lookup and schema merging, so no data is missed.

    Files and folders whose names start with ``_`` or ``.`` are ignored. A side with no other files is missing.
    Columns absent from a file are filled with nulls, and partition values are appended as string columns.
    Conflicting column types across files raise an error.
    """
    (left, left_folders), (right, right_folders) = (
        _open_side(spark, path) for path in (paths.left, paths.right)
    )
    if any(folder != "/" for folder in left_folders | right_folders):
        unmatched_folders = (
            left_folders ^ right_folders if left_folders & right_folders else ()
        )
        return Dataset(
            paths.name,
            left,
            right,
            lone_folders=frozenset(map(unquote, unmatched_folders)),
        )
    size_bytes = sum(
        map(Files(spark).total_size, filter(None, (paths.left, paths.right)))
    )
    return Dataset(paths.name, left, right, paths, size_bytes)


def _open_side(
    spark: SparkSession, path: str | None
) -> tuple[DataFrame | None, set[str]]:
    """Return the DataFrame at ``path`` and the relative folders of its data files, where ``/`` is ``path`` itself."""
    if path is None:
        return None, set()
    try:
        df = spark.read.parquet(
            without_wildcards(path), mergeSchema=True, recursiveFileLookup=True
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None, set()
        raise
    root = Files(spark).path_in_urls(path)
    folders = sorted(
        {
            posixpath.dirname(urlsplit(file).path.removeprefix(root))
            for file in df.inputFiles()
        }
    )
    return (df if folders == ["/"] else with_partition_values(df, root, folders)), set(
        folders
    )


def batch_by_schema(
    datasets: Iterable[Dataset], count: int, size: int
) -> Iterator[list[Dataset]]:
    """Yield batches of datasets that can be read together: flat folders with identical schemas.

    A batch holds at most ``count`` datasets and ``size`` bytes. A single dataset may exceed the size limit.
    """
    datasets_by_schema = defaultdict(list)
    for dataset in sorted(datasets, key=lambda dataset: dataset.name):
        schemas = tuple(
            None if df is None else df.schema.json()
            for df in (dataset.left, dataset.right)
        )
        datasets_by_schema[schemas if dataset.flat_folders else dataset.name].append(
            dataset
        )
    for first, *rest in datasets_by_schema.values():
        batch = [first]
        for dataset in rest:
            if (
                len(batch) == count
                or sum(member.size for member in batch) + dataset.size > size
            ):
                yield batch
                batch = []
            batch.append(dataset)
        yield batch


def read_batch(
    batch: Sequence[Dataset], side: Literal["left", "right"]
) -> DataFrame | None:
    """Read one side of a batch in a single scan, tagging each row with its dataset's index in ``DATASET_NO``."""
    first_df = getattr(batch[0], side)
    if first_df is None:
        return None
    if len(batch) == 1:
        return first_df.selectExpr(f"0 AS {DATASET_NO}", "*")
    spark = first_df.sparkSession
    fs = Files(spark)
    folders = [getattr(dataset.flat_folders, side) for dataset in batch]
    df = spark.read.schema(first_df.schema).parquet(*map(without_wildcards, folders))
    folder = F.substring_index(
        F.substring_index(df.metadataColumn("_metadata")["file_path"], "/", -2), "/", 1
    )
    folder_names = (posixpath.basename(fs.path_in_urls(path)) for path in folders)
    map_args = ", ".join(f"{literal(name)}, {i}" for i, name in enumerate(folder_names))
    index = F.coalesce(
        F.expr(f"map({map_args})")[folder],
        F.raise_error("A file lies outside the listed datasets"),
    )
    return df.select(index.alias(DATASET_NO), "*")
