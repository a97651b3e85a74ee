"""Running numpy code on Spark's Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from twinsift.llm.arrays import Ragged

# Work arrays take some tens of bytes per byte of text. At this size they stay in the processor's cache.
TEXT_BATCH_BYTES = 1 << 18


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes sum to about the limit. Rows stay whole, and no rows give one empty run."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // limit)) + 1
    bounds = [0, *starts.tolist(), len(sizes)]
    return map(slice, bounds, bounds[1:])


def iter_text_batches(
    texts: pa.Array, limit: int = TEXT_BATCH_BYTES
) -> Iterator[Ragged]:
    """The bytes of the texts, about ``limit`` at a time; null is empty."""
    return (
        Ragged.of_texts(texts[rows])
        for rows in iter_batch_slices(Ragged.of_texts(texts).lengths, limit)
    )


def map_text_batches(
    compute: Callable[[Ragged], pa.Array],
    text: Column | str,
    result_type: str,
    portion_bytes: int = TEXT_BATCH_BYTES,
) -> Column:
    """A column computed from the bytes of many whole texts at a time; null is empty."""

    def by_portion(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(portion) for portion in iter_text_batches(texts, portion_bytes)]
        )

    by_portion.__name__ = compute.__name__
    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(by_portion, result_type)(text.cast("string"))
