"""Saved models are reused only while they are whole and their inputs unchanged."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from topiclens.plans import models


def test_changed_input_behind_a_scheme_gets_a_new_key(spark, tmp_path):
    root, settings = f"file://{tmp_path}", models.TopicSettings()
    spark.range(5).write.parquet(f"{root}/wlp_tokens.parquet")
    before = models.model_key(spark, root, settings)
    assert models.model_key(spark, root, settings) == before
    spark.range(3).write.mode("append").parquet(f"{root}/wlp_tokens.parquet")
    assert models.model_key(spark, root, settings) != before


def test_an_interrupted_save_does_not_count(spark, tmp_path):
    path = f"{tmp_path}/model"
    chain = PipelineModel(stages=[SQLTransformer(statement="SELECT * FROM __THIS__")])
    chain.write().save(path)
    assert not models.is_saved(spark, path)
    models.save_model(chain, path)
    assert models.is_saved(spark, path)
    assert PipelineModel.load(path).transform(spark.range(2)).count() == 2
    chain.write().overwrite().save(path)  # a later save that ends before its mark
    assert not models.is_saved(spark, path)
