"""Shared classifier utilities: fold assignment, bounded document sampling, model persistence and the optimiser."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.llm.arrays import Ragged
from twinsift.operators.joins import null_safe_lookup
from twinsift.sources.files import Files
from twinsift.sources.frames import metadata_frame
from twinsift.sources.scratch import written


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count, maximum total bytes and random seed for a training sample of untruncated texts."""

    documents: int = 8_000
    bytes: int = 24 << 20
    seed: int = 0


def fold_id(num_folds: int) -> Column:
    """Assign each row to a fold using the CRC-32 of its ``doc_id`` string modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping labels other than 0 and 1 and averaging conflicting ones."""
    cast_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("double").alias("label")
    )
    return (
        cast_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )


def sample_texts(
    documents: DataFrame, labels: DataFrame | None, limits: SampleLimits
) -> tuple[Ragged, np.ndarray]:
    """Sample texts and labels from the labelled documents, or from all documents if ``labels`` is None.

    The sample depends on ids, texts and the seed, not on partitioning. Rows are deduplicated, rows with a null id
    are excluded, and texts that exceed the remaining byte budget are skipped.
    """
    candidates = documents.select("doc_id", F.lit(0.0).alias("label")).dropna()
    if labels is not None:
        candidates = null_safe_lookup(
            candidates.drop("label"), labels, ["doc_id"], "inner"
        )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(
        "doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("ticket")
    )
    sampled_df = written(
        texts.join(F.broadcast(_sample_ids(candidates, limits)), "doc_id")
        .drop("doc_id")
        .distinct()
    )

    selected_hashes = []
    remaining_bytes = limits.bytes
    for row_hash, size in (
        sampled_df.select("ticket", F.octet_length("text"))
        .orderBy("ticket")
        .take(limits.documents)
    ):
        if size <= remaining_bytes:
            selected_hashes.append((row_hash,))
            remaining_bytes -= size
    selected_df = F.broadcast(
        metadata_frame(documents.sparkSession, selected_hashes, "ticket long")
    )
    sample = sampled_df.join(selected_df, "ticket").orderBy("ticket").toArrow()
    return Ragged.of_texts(sample["text"].combine_chunks()), np.array(sample["label"])


def _sample_ids(candidates: DataFrame, limits: SampleLimits) -> DataFrame:
    """Return the distinct rows with the lowest id hashes, prefiltering in the scan so few rows reach a single task."""
    [approx_count] = candidates.agg(F.approx_count_distinct("doc_id")).first()
    id_hash = F.xxhash64(F.lit(limits.seed), "doc_id")
    prefiltered = candidates.where(
        id_hash / 2.0**64 + 0.5 <= (2 * limits.documents + 100) / max(approx_count, 1)
    )
    return prefiltered.distinct().orderBy(id_hash).limit(limits.documents)


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a classifier's arrays to a small JSON file, overwriting any existing file."""
    arrays = {
        name: {"dtype": str(array.dtype), "object": array.tolist()}
        for name, array in vars(model).items()
    }
    Files(spark).write_text(path, json.dumps(arrays))


def load_classifier[Model](
    spark: SparkSession, model_cls: type[Model], path: str
) -> Model:
    """Load a classifier of type ``model_cls`` from a file written by ``save_model``."""
    return model_cls(
        **{
            name: np.array(**array)
            for name, array in json.loads(Files(spark).read_text(path)).items()
        }
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero. Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._step = 0
        self._moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]

    def descend(self, gradients: list[np.ndarray]) -> None:
        """Perform a single optimisation step."""
        learning_rate = self._rate * (1 - self._step / self._steps)
        self._step += 1
        for parameter, (exp_avg, exp_avg_sq), gradient in zip(
            self._parameters, self._moments, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.999**self._step)) + 1e-8
            parameter -= learning_rate * exp_avg / (1 - 0.9**self._step) / denominator
