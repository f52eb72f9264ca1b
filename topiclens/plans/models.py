"""Trained feature pipelines and topic models, saved once and loaded by later steps.

A model folder holds the whole fitted chain (vocabulary counter, IDF,
normaliser, LDA) as one Spark ML ``PipelineModel`` plus the vocabulary
table, so loading needs nothing but the folder.  Models trained from a
corpus folder are stored below the session's shared scratch folder under a
key of the input tables and the settings; later steps over the same
corpus load the saved model instead of training again, as a train job
followed by an inference job would.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.operators import features as fe
from topiclens.operators import topics as tp
from topiclens.session import scratch_root
from topiclens.sources.stages import rewrite_stage

# min_df = 200 is sized for corpora of millions of articles; on a corpus of
# a few thousand articles no frequency-band term reaches it and the
# vocabulary is empty.  Queries over a corpus folder use 5, the smallest
# value that keeps a useful vocabulary at every size tried
# (vocabulary_size_by_min_df shows the sizes per threshold).
CORPUS_MIN_DF = 5

#: Name of the empty file that a saved model gets last.
COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class TopicSettings:
    k: int = tp.DEFAULT_K
    max_iter: int = tp.DEFAULT_ITERATIONS
    seed: int = 0
    weighting: str = "tfidf"
    min_df: int = CORPUS_MIN_DF
    sample_fraction: float | None = 0.5
    sample_seed: int = 0
    topic_concentration: float = tp.TOPIC_CONCENTRATION
    doc_concentration: tuple[float, ...] | None = None
    extra: dict = field(default_factory=dict, hash=False, compare=False)


@dataclass
class TrainedModel:
    pipeline: PipelineModel
    vocabulary: DataFrame
    path: str

    @property
    def lda(self):
        return self.pipeline.stages[-1]

    @property
    def features(self) -> PipelineModel:
        return PipelineModel(stages=self.pipeline.stages[:-1])


def train(bags: DataFrame, settings: TopicSettings, path: str) -> TrainedModel:
    """Fit vocabulary, weighting and LDA on ``bags`` and save them to ``path``."""
    spark = bags.sparkSession
    # Vocabulary, weighting and training set each read the bags, which are a long way from the token scan.
    bags = rewrite_stage(bags, f"{path}/bags")
    vocabulary = fe.require_terms(fe.fit_vocabulary(bags, settings.min_df))
    vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    features = fe.feature_pipeline(bags, fe.vocabulary_terms(vocabulary), settings.weighting)
    vectors = fe.vector_features(features, bags)
    if settings.sample_fraction is not None:
        vectors = vectors.where(fe.sample_condition("text_id", settings.sample_fraction, settings.sample_seed))
    # The iterations re-read the training set many times; a stored table cuts
    # its lineage, so a lost executor recomputes from this table, not from
    # the token scan and the bag shuffle.
    vectors.write.mode("overwrite").parquet(f"{path}/training")
    vectors = spark.read.parquet(f"{path}/training")
    lda = tp.fit_topics(
        tp.training_set(vectors), settings.k, settings.max_iter, settings.seed,
        topic_concentration=settings.topic_concentration,
        doc_concentration=list(settings.doc_concentration) if settings.doc_concentration else None)
    pipeline = PipelineModel(stages=[*features.stages, lda])
    save_model(pipeline, f"{path}/pipeline")
    return TrainedModel(pipeline, vocabulary, path)


def load(spark: SparkSession, path: str) -> TrainedModel:
    return TrainedModel(PipelineModel.load(f"{path}/pipeline"), spark.read.parquet(f"{path}/vocabulary"), path)


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that a path belongs to, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def save_model(pipeline: PipelineModel, path: str) -> None:
    """Save a fitted chain, and mark it as complete once all its parts are written.

    The mark lies inside the folder, so saving anew removes it first.
    """
    pipeline.write().overwrite().save(path)
    fs, mark = file_system(SparkSession.active(), f"{path}/{COMPLETE}")
    fs.create(mark, True).close()


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether a whole model lies at ``path``; an interrupted save doesn't count."""
    return path_exists(spark, f"{path}/{COMPLETE}")


def _input_signature(spark: SparkSession, root: str, names: list[str]) -> list:
    """Number, size and a digest of the names, sizes and times of each table's files, on any file system."""
    signature = []
    for name in names:
        path = f"{root.rstrip('/')}/{name}.parquet"
        if not path_exists(spark, path):
            signature.append([name, None])
            continue
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        found = files.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        signature.append([name, *found.first()])
    return signature


def model_key(spark: SparkSession, root: str, settings: TopicSettings) -> str:
    """A name for the model of these input files and settings; it changes whenever a file does."""
    payload = {"root": os.path.abspath(root) if "://" not in root else root,
               "inputs": _input_signature(spark, root, ["wlp_tokens", "stop_lemmas"]),
               "settings": {k: v for k, v in asdict(settings).items() if k != "extra"}}
    return hashlib.sha1(json.dumps(payload, sort_keys=True, default=str).encode()).hexdigest()[:16]


def corpus_model(spark: SparkSession, root: str, bags: DataFrame, settings: TopicSettings) -> TrainedModel:
    """The model for a corpus folder and settings: loaded if saved before, else trained and saved."""
    path = f"{scratch_root(spark)}/models/{model_key(spark, root, settings)}"
    if is_saved(spark, f"{path}/pipeline"):
        return load(spark, path)
    return train(bags, settings, path)
