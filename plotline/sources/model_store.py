"""Saving and loading fitted topic models with their vocabulary and document ids.

A saved model is a folder holding:

* ``model``: the fitted model, that is the final topic counts of its terms and
  documents, as ``plotline.operators.topics`` writes and reads them;
* ``vocabulary``: ``term_id``, ``term``, ``n`` of the terms the model was fitted on;
* ``documents``: ``hit_id``, ``lda_id``, ``doc_index``, linking the model's
  document ids to the catalogue;
* ``manifest``: one row written last (topics, terms, documents), so a folder
  without it is an unfinished save and is never read.

Each fit saves to a new folder under a home folder; readers take the newest
finished one.  Nothing is ever overwritten.
"""

from __future__ import annotations

import hashlib
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.operators.topics import TopicModel, load_model
from plotline.session import work_path


@dataclass
class SavedTopics:
    path: str
    model: TopicModel
    vocabulary: DataFrame
    documents: DataFrame

    @property
    def model_path(self) -> str:
        return f"{self.path}/model"


def model_home(spark: SparkSession, tables_folder: str, name: str = "topics") -> str:
    """The home folder of the models fitted over one folder of tables."""
    key = hashlib.sha1(tables_folder.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return work_path(spark, "models", f"{name}-{key}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def save_topics(
    model: TopicModel,
    vocabulary: DataFrame,
    documents: DataFrame,
    home: str,
) -> str:
    """Save model, vocabulary and document id table to a new folder under ``home``."""
    spark = vocabulary.sparkSession
    path = f"{home.rstrip('/')}/{time.strftime('%Y%m%dT%H%M%S')}-{int(time.time() * 1e6) % 1_000_000:06d}"
    model.save(f"{path}/model")
    vocabulary.select("term_id", "term", "n").write.parquet(f"{path}/vocabulary")
    documents.select("hit_id", "lda_id", "doc_index").write.parquet(f"{path}/documents")
    n_docs = spark.read.parquet(f"{path}/documents").count()
    n_terms = spark.read.parquet(f"{path}/vocabulary").count()
    spark.createDataFrame(
        [(int(model.getK()), int(n_terms), int(n_docs))], "k int, n_terms long, n_documents long"
    ).coalesce(1).write.parquet(f"{path}/manifest")
    return path


def load_topics(spark: SparkSession, path: str) -> SavedTopics:
    """Load a saved model folder."""
    path = path.rstrip("/")
    return SavedTopics(
        path=path,
        model=load_model(spark, f"{path}/model"),
        vocabulary=spark.read.parquet(f"{path}/vocabulary"),
        documents=spark.read.parquet(f"{path}/documents"),
    )


def latest_saved(spark: SparkSession, home: str) -> str | None:
    """The newest finished save under ``home``, or None."""
    fs, home_path = _fs(spark, home)
    if not fs.exists(home_path):
        return None
    finished = []
    for status in fs.listStatus(home_path):
        if status.isDirectory():
            candidate = status.getPath()
            manifest = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(candidate, "manifest/_SUCCESS")
            if fs.exists(manifest):
                finished.append(candidate.toString())
    return sorted(finished)[-1] if finished else None


def manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/manifest").select(F.col("k"), "n_terms", "n_documents")
