"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a table; it is written as
Parquet and read again as the next stage's ``docs``.  All but the last stage
return the columns of ``documents``, so stages can be left out or rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotline.llm import stages
from plotline.session import stage
from plotline.sources.tables import read_table

STAGES = [
    ("quality classifier", stages.keep_good_texts),
    ("line dedup", stages.remove_repeated_lines),
    ("near duplicates", stages.keep_one_of_each_group),
    ("personal data", stages.mask_personal_data),
    ("sequence packing", stages.pack_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
