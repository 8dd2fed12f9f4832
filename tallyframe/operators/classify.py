"""Sentiment labels learned from post text with Spark ML.

Words come from the ``message`` tokenizer (a JVM-side expression); the
model is hashed term frequencies, inverse document frequencies and a
multinomial logistic regression, all trained and applied by distributed
Spark ML stages. The fitted pipeline is saved so later runs score new
posts without retraining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import message_words

LABELS = ("negative", "neutral", "positive")


def with_words(posts: DataFrame, text: str = "text") -> DataFrame:
    """Add ``words``; a null text gets an empty list (and still a prediction)."""
    return posts.withColumn("words", F.coalesce(message_words(F.col(text)), F.array().cast("array<string>")))


def fit_sentiment_model(train: DataFrame, label: str = "airline_sentiment", text: str = "text",
                        labels: Sequence[str] = LABELS, num_features: int = 1 << 16,
                        reg_param: float = 0.02, max_iter: int = 30) -> PipelineModel:
    """Fit the text-to-label pipeline on posts whose label is one of ``labels``."""
    kept = with_words(train.filter(F.col(label).isin(list(labels))), text)
    indexer = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc")
    stages = [
        HashingTF(inputCol="words", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        indexer,
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                           rawPredictionCol="_raw", probabilityCol="_probability",
                           family="multinomial", regParam=reg_param, maxIter=max_iter),
    ]
    fitted = Pipeline(stages=stages).fit(kept)
    to_label = IndexToString(inputCol="_prediction", outputCol="predicted",
                             labels=fitted.stages[2].labels)
    return PipelineModel(stages=fitted.stages + [to_label])


def score_posts(model: PipelineModel, posts: DataFrame, key: str = "tweet_id", text: str = "text") -> DataFrame:
    """``key, predicted`` for every post."""
    scored = model.transform(with_words(posts.select(key, text), text))
    return scored.select(key, "predicted")


def load_sentiment_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
