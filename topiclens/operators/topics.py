"""Latent Dirichlet allocation: fitting, description, inference and reports.

The model is Spark ML's online variational Bayes LDA.  Only model-sized
state reaches the driver: the k-by-vocabulary topic matrix, broadcast by
Spark to every iteration's tasks.  The training set is repartitioned by
text_id into a fixed number of partitions and sorted, so a fixed seed
repeats the same fit; Spark ML caches it across iterations.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.formatting import four_decimals
from topiclens.functions.stand_in import stand_in_topic

DEFAULT_K = 10
DEFAULT_ITERATIONS = 1000
TOPIC_CONCENTRATION = 0.1
SUBSAMPLING_RATE = 0.05
LEARNING_OFFSET = 1024.0
LEARNING_DECAY = 0.51
# Every iteration runs one task per training partition, and each task hands on a
# whole topic matrix however few documents it has.  So small corpora train on few
# partitions, and from some ten thousand documents on their number stays the same
# until they are full.
DOCS_PER_TRAINING_PARTITION = 1000
TRAINING_PARTITIONS = 12
FULL_TRAINING_PARTITION = 100000


def decreasing_prior(k: int) -> list[float]:
    """Starting document-topic prior 1/(i+1) for topic i; re-estimated during training."""
    return [1.0 / (i + 1) for i in range(k)]


def topic_model(k: int = DEFAULT_K, max_iter: int = DEFAULT_ITERATIONS, seed: int = 0,
                doc_concentration: list[float] | None = None,
                topic_concentration: float = TOPIC_CONCENTRATION,
                subsampling_rate: float = SUBSAMPLING_RATE,
                learning_offset: float = LEARNING_OFFSET,
                learning_decay: float = LEARNING_DECAY) -> LDA:
    return LDA(
        k=k, maxIter=max_iter, seed=seed, optimizer="online",
        docConcentration=doc_concentration or decreasing_prior(k),
        topicConcentration=topic_concentration, optimizeDocConcentration=True,
        subsamplingRate=subsampling_rate, learningOffset=learning_offset,
        learningDecay=learning_decay, featuresCol="features",
        topicDistributionCol="topicDistribution")


def training_partitions(documents: int) -> int:
    """How many partitions to train on; what the iterations send around hardly grows with the corpus."""
    few = -(-documents // DOCS_PER_TRAINING_PARTITION)
    full = -(-documents // FULL_TRAINING_PARTITION)
    return max(1, min(few, TRAINING_PARTITIONS), full)


def training_set(features: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fixed partitioning and order for a repeatable fit.

    Without an explicit count, partitions follow the number of documents
    (``training_partitions``), so the same input always gets the same
    partitioning.  The result is deliberately not cached:
    Spark ML then caches the decoded (id, vector) pairs itself for the
    iterations, which is faster than re-reading cached rows every time.
    """
    if partitions is None:
        partitions = training_partitions(features.count())
    return features.repartition(partitions, "text_id").sortWithinPartitions("text_id")


def fit_topics(train: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_ITERATIONS,
               seed: int = 0, **settings) -> LDAModel:
    return topic_model(k=k, max_iter=max_iter, seed=seed, **settings).fit(train)


def describe_topics(model: LDAModel, n: int = 10) -> DataFrame:
    """(topic, term_ids, term_weights): the n heaviest terms per topic, heaviest first."""
    return model.describeTopics(n).select(
        F.col("topic").cast("int"), F.col("termIndices").alias("term_ids"),
        F.col("termWeights").alias("term_weights"))


def topic_term_weights(model: LDAModel, vocabulary: DataFrame) -> DataFrame:
    """(topic, term_id, term, weight): every topic's normalised term distribution."""
    described = describe_topics(model, model.vocabSize())
    exploded = described.select(
        "topic", F.inline(F.arrays_zip(F.col("term_ids").alias("term_id"),
                                       F.col("term_weights").alias("weight"))))
    terms = F.broadcast(vocabulary.select("term_id", "term"))
    return exploded.join(terms, "term_id").select("topic", "term_id", "term", "weight")


def leading_terms(model: LDAModel, vocabulary: DataFrame, n: int = 10) -> DataFrame:
    """(topic, rank, term, weight): the n heaviest terms of each topic resolved to words."""
    described = describe_topics(model, n)
    exploded = described.select(
        "topic", F.posexplode(F.arrays_zip(F.col("term_ids").alias("term_id"),
                                           F.col("term_weights").alias("weight"))))
    terms = F.broadcast(vocabulary.select("term_id", "term"))
    return (exploded.select("topic", (F.col("pos") + 1).cast("int").alias("rank"),
                            "col.term_id", "col.weight")
            .join(terms, "term_id").select("topic", "rank", "term", "weight"))


def topics_array(vector_column: str = "topicDistribution"):
    """An ML vector as array<double>, indexable by topic; runs in the JVM."""
    return vector_to_array(vector_column)


def infer_topics(model, features: DataFrame) -> DataFrame:
    """(text_id, topics): the topic mixture of every article; all-zero vectors give zeros."""
    return model.transform(features).select("text_id", topics_array().alias("topics"))


def stand_in_topic_terms(band: DataFrame, n: int = 10, k: int = DEFAULT_K) -> DataFrame:
    """Deterministic stand-in topics over the band lemmas: (topic, rank, term, weight).

    A lemma's weight is its count over its stand-in topic's total.  Totals
    are one row per topic (k rows, broadcast); the per-topic top n is a
    ranking filter, which Spark limits within each task before the shuffle.
    """
    lemmas = band.select(stand_in_topic("lemma", k).alias("topic"), F.col("lemma").alias("term"), "count")
    totals = lemmas.groupBy("topic").agg(F.sum("count").alias("total"))
    weighted = lemmas.join(F.broadcast(totals), "topic").select(
        "topic", "term", (F.col("count") / F.col("total")).alias("weight"))
    order = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("term"))
    return (weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select(F.col("topic").cast("int"), F.col("rank").cast("int"), "term", "weight"))


def topic_report_lines(terms: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """(line_no, line): 'Topic t:' then 'w*term + w*term ...' for each topic with terms.

    ``labels`` are names by topic position; a topic that has one is headed by it.
    """
    per_topic = terms.groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct(
            "rank", F.concat(four_decimals(F.col("weight")), F.lit("*"), F.col("term")).alias("text"))))
        .alias("entries"))
    numbered = per_topic.withColumn("n", F.row_number().over(Window.orderBy("topic")))
    heading = numbered.select(((F.col("n") - 1) * 2 + 1).cast("int").alias("line_no"),
                              F.concat(topic_name(labels), F.lit(":")).alias("line"))
    body = numbered.select(((F.col("n") - 1) * 2 + 2).cast("int").alias("line_no"),
                           F.array_join(F.transform("entries", lambda e: e["text"]), " + ").alias("line"))
    return heading.unionByName(body)


def topic_name(labels: list[str] | None) -> Column:
    """The label of the column ``topic``, or 'Topic t' without one."""
    named = F.get(F.array(*map(F.lit, labels)), F.col("topic")) if labels else F.lit(None)
    return F.coalesce(named, F.concat(F.lit("Topic "), F.col("topic").cast("string")))


def write_topic_report(lines: DataFrame, path: str) -> None:
    """Write the report as one text file, lines in order."""
    lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(path)


def topic_coherence(terms: DataFrame, bags: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., topic, terms, coherence): how often each topic's leading terms share an article.

    ``terms`` lists (keys..., topic, rank, term), a few terms for each topic
    of each model.  Coherence is the mean over all pairs of a topic's terms of
    their normalised mutual information: -1 for a pair that no bag holds, 1
    for one that every bag holds, 0 for terms that meet by chance.  It is NULL
    for fewer than two terms.

    The term lists are model-sized and reach the bags as one value.  A bag
    is cut down to the listed terms first, and only counts are shuffled.
    """
    listed = terms.groupBy(*keys, "topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda t: t["term"]).alias("terms"))
    listed = listed.withColumn("id", F.row_number().over(Window.orderBy(*keys, "topic")))
    lists = listed.select(F.collect_list(F.struct("id", "terms"))).scalar()
    every_term = listed.select(F.array_distinct(F.flatten(F.collect_list("terms")))).scalar()
    found = bags.select(F.array_intersect(every_term, "lemmas").alias("found")).where(F.size("found") > 0) \
        .select(F.explode(lists).alias("list"), "found") \
        .select("list.id", F.array_sort(F.array_intersect("list.terms", "found")).alias("terms"))
    # Each term with itself and with those after it, so terms and pairs are counted together.
    pairs = found.select("id", "terms", F.posexplode("terms").alias("at", "a")) \
        .select("id", "a", F.explode(F.slice("terms", F.col("at") + 1, F.size("terms"))).alias("b"))
    counts = pairs.groupBy("id", "a", "b").agg(F.count("*").alias("n"))
    total = bags.select(F.count("*")).scalar()
    wanted = listed.select("id", F.explode("terms").alias("a"), "terms") \
        .select("id", "a", F.explode("terms").alias("b")).where("a < b")
    alone = counts.where("a = b").select("id", "a", F.col("n").alias("n_a"))
    information = (wanted.join(counts, ["id", "a", "b"], "left").join(alone, ["id", "a"], "left")
                   .join(alone.toDF("id", "b", "n_b"), ["id", "b"], "left")
                   .withColumns({"p": F.col("n") / total, "p_a": F.col("n_a") / total, "p_b": F.col("n_b") / total}))
    score = F.when(F.col("n").isNull(), -1.0).when(F.col("n") == total, 1.0).otherwise(
        F.log(F.col("p") / (F.col("p_a") * F.col("p_b"))) / -F.log("p"))
    mean = information.groupBy("id").agg(F.avg(score).alias("coherence"))
    return listed.join(mean, "id", "left").select(*keys, "topic", "terms", "coherence")


def best_pairing(shared: list[list[int]]) -> list[int]:
    """For each row the column paired with it, one to one, with the largest sum of entries.

    Rows are paired in order; for each set of columns used so far only the
    best way to get there is kept.  That takes 2 to the power of the topics
    steps, so it suits models of up to some 16 topics.
    """
    best = {0: (0, [])}
    for row in shared:
        reached: dict[int, tuple[int, list[int]]] = {}
        for used, (total, columns) in best.items():
            for column, value in enumerate(row):
                if not used >> column & 1:
                    key = used | 1 << column
                    if key not in reached or reached[key][0] < total + value:
                        reached[key] = (total + value, [*columns, column])
        best = reached
    return max(best.values(), key=lambda found: found[0])[1]


def topic_matches(base: DataFrame, other: DataFrame) -> DataFrame:
    """(topic, terms, match, match_terms, shared): the topics of two fits paired by their leading terms.

    Both tables hold (topic, rank, term), a few terms for each topic.
    """
    def lists(terms: DataFrame) -> list[list[str]]:
        found: dict[int, list[str]] = {}
        for r in sorted(terms.select("topic", "rank", "term").collect()):  # model-sized
            found.setdefault(r.topic, []).append(r.term)
        return [found[topic] for topic in sorted(found)]

    ours, theirs = lists(base), lists(other)
    shared = [[len(set(a) & set(b)) for b in theirs] for a in ours]
    rows = [(topic, ours[topic], match, theirs[match], shared[topic][match])
            for topic, match in enumerate(best_pairing(shared))]
    return base.sparkSession.createDataFrame(
        rows, "topic int, terms array<string>, match int, match_terms array<string>, shared int")
