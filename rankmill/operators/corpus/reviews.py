"""Review verdicts on whether articles belong to link farms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``(article_id, is_spam)`` from each article's latest review with a non-null verdict."""
    labelled_reviews = reviews.dropna(subset=["article_id", "is_spam"])
    return labelled_reviews.groupBy("article_id").agg(
        max_by("is_spam", "review_id").alias("is_spam")
    )
