"""Themes of a collection of texts, as groups of words that occur together."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir, materialize

# Texts that one training step looks at; larger collections take as many steps, not longer ones.
STEP_TEXTS = 10_000
ROWS_PER_PART = 50_000
# A small offset lets early steps move far from the random start.
LEARNING_OFFSET = 8.0


def find_themes(
    texts: DataFrame, key: str, tokens: str, themes: int = 8, vocabulary: int = 20_000, min_texts: int = 5, steps: int = 40, top_words: int = 10, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """(theme, words) with each theme's main words, and (key, theme, share) with what each text is about.

    Latent Dirichlet allocation over counts of the most frequent words, among
    those in min_texts texts or more. A text's shares add up to 1; texts without
    such words have none. Texts are placed and ordered by key, so the themes do
    not depend on how the table was laid out.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    words = texts.select(key, tokens).filter(F.size(tokens) > 0)
    count = words.count()
    empty = texts.sparkSession.createDataFrame([], "theme int, words array<string>"), texts.select(key, F.lit(0).alias("theme"), F.lit(0.0).alias("share")).limit(0)
    if words.select(F.explode(F.array_distinct(tokens)).alias("w")).groupBy("w").count().filter(F.col("count") >= min_texts).isEmpty():
        return empty
    placed = words.repartition(max(1, -(-count // ROWS_PER_PART)), key).sortWithinPartitions(key)
    vectors = CountVectorizer(inputCol=tokens, outputCol="counts", vocabSize=vocabulary, minDF=min_texts).fit(placed)
    counted = materialize(vectors.transform(placed).select(key, "counts"))
    model = LDA(featuresCol="counts", k=themes, maxIter=steps, seed=seed, subsamplingRate=min(1.0, STEP_TEXTS / count), optimizer="online", learningOffset=LEARNING_OFFSET).fit(counted)
    lookup = vectors.vocabulary
    main = [(r["topic"], [lookup[i] for i in r["termIndices"]]) for r in model.describeTopics(top_words).collect()]
    # A text of unknown words only has shares of 0.
    shares = model.transform(counted).select(key, F.posexplode(vector_to_array("topicDistribution")).alias("theme", "share")).filter("share > 0")
    return texts.sparkSession.createDataFrame(main, "theme int, words array<string>"), shares
