"""The command line runs the job chain from corpus tables to profiles."""

import os
import tempfile

from tests.compare import rows_of
from topiclens.operators import profiles
from topiclens.plans import queries
from topiclens.plans.cli import main


def test_chain_from_the_command_line(spark, data_root):
    corpus = str(data_root / "sf0.001")
    out = tempfile.mkdtemp(prefix="cli-", dir=os.environ.get("TMPDIR", "/tmp"))
    common = ["--out", out, "--corpus", corpus]
    main(["clean", *common])
    assert rows_of(spark.read.parquet(f"{out}/bags").collect()) == \
        rows_of(queries.lemma_bags(spark, corpus).collect())
    main(["features", *common, "--min-df", "2"])
    main(["train", *common, "--k", "3", "--iterations", "20"])
    main(["infer", *common, "--k", "3"])
    main(["profiles", *common, "--k", "3"])
    profile = spark.read.parquet(f"{out}/country_profile")
    assert profile.columns == ["country", "topic0", "topic1", "topic2"]
    main(["select", *common, "--country", "US", "--topic", "1", "--n", "5"])
    attached = profiles.attach_metadata(spark.read.parquet(f"{out}/mixtures"), queries.article_metadata(spark, corpus))
    chosen = {r.text_id for r in profiles.top_documents(attached, "US", 1, 5).collect()}
    returned = {r.text_id for r in spark.read.parquet(f"{out}/top_articles").collect()}
    assert returned <= chosen
