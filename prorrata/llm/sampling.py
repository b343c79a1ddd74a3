"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    greatest,
    least,
    lit,
    octet_length,
)

from prorrata.llm.corpus import text_or_empty, uniform_hash

MAX_LABELS = 512


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of `rows` and total `bytes` of text in a training sample."""

    rows: int
    bytes: int = 32_000_000


def stratified_sample(
    docs: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample distinct, untruncated texts with their `label` and inverse-probability `weight`.

    Each label gets an equal share of the limits, so rare labels are represented. Texts longer than
    the average per-row byte budget are downsampled proportionally, which meets the byte limit in a
    single scan of the texts. Rows with a null label are dropped. Sampling is deterministic, based
    on a hash of the text, and `draw` gives the sample a pseudorandom order. Raises ValueError if
    there are more than `MAX_LABELS` distinct labels.
    """
    rows = docs.select(text_or_empty(), col(label_col).alias("label")).dropna(
        subset="label"
    )
    counts = dict(rows.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    rate, n_bytes = lit(1.0), octet_length("text")
    if counts:
        label_pos = array_position(lit([*counts]), col("label")).cast("int")
        rate = get(
            lit([limits.rows / len(counts) / n for n in counts.values()]), label_pos - 1
        )
    length_penalty = greatest(n_bytes * (limits.rows / limits.bytes), lit(1.0))
    probability = least(rate / length_penalty, lit(1.0))
    candidates = rows.where(n_bytes <= limits.bytes).withColumns(
        {"weight": 1 / probability, "draw": uniform_hash(col("text")) / probability}
    )
    sample = (
        candidates.where("draw < 1")
        .distinct()
        .orderBy("draw", "label")
        .limit(limits.rows)
    )
    running_bytes = F.sum(octet_length("text")).over(Window.orderBy("draw", "label"))
    return (
        sample.withColumn("filled", running_bytes)
        .where(col("filled") <= limits.bytes)
        .drop("filled")
    )
