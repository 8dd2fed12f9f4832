"""The sentiment model must beat always guessing the most common label by
ten points on held-out posts, and the saved model must score again."""

from pyspark.sql import functions as F

from tallyframe.operators.classify import load_sentiment_model, score_posts
from tallyframe.plans import airline
from tallyframe.session import job_folder


def test_held_out_accuracy_and_saved_model(spark, small):
    pred = airline.sentiment_classifier(spark, small, run_id="accuracy-test")
    posts = spark.read.parquet(f"{small}/airline_posts.parquet").dropDuplicates(["tweet_id"])
    held = posts.filter("tweet_id % 5 = 0")
    assert pred.count() == held.count()
    judged = pred.join(held, "tweet_id").filter(F.col("airline_sentiment").isin("negative", "neutral", "positive"))
    n = judged.count()
    accuracy = judged.filter("predicted = airline_sentiment").count() / n
    majority = judged.groupBy("airline_sentiment").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority + 0.10
    model = load_sentiment_model(f"{job_folder(spark, 'sentiment_classifier', 'accuracy-test')}/model")
    again = score_posts(model, held.select("tweet_id", "text"))
    assert sorted(again.collect()) == sorted(pred.collect())
