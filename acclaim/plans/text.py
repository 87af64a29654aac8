"""Review text jobs: tokenisation, cleaning, sentiment and TF-IDF."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from acclaim.functions.text import tokens
from acclaim.operators import sketches, tfidf
from acclaim.operators.cleaning import (
    ALL_TEXT_COLUMNS,
    REVIEW_TEXT_COLUMNS,
    drop_stop_words,
)
from acclaim.operators.coverage import filter_listed_reviews
from acclaim.operators.documents import build_product_documents
from acclaim.operators.features import with_label
from acclaim.operators.sentiment import SCORE_COLUMNS, SCORE_NAMES
from acclaim.operators.totals import PRODUCT_KEY
from acclaim.plans.dataset import TRAIN_SPLIT, Dataset, Source, filter_splits
from acclaim.runtime import checkpoint, stage


def review_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Split every review into lower-case word and punctuation tokens."""
    tokenised_df = Dataset.of(spark, source).reviews.select(
        "review_id", tokens("review_text").alias("tokens")
    )
    return tokenised_df.withColumn("token_count", size("tokens"))


def content_words(spark: SparkSession, source: Source) -> DataFrame:
    """List each review's alphabetic tokens, excluding stop words, numbered in text order."""
    data = Dataset.of(spark, source)
    return drop_stop_words(data.reviews, "review_text", data.table("stop_words"))


def word_lemmas(spark: SparkSession, source: Source) -> DataFrame:
    """Return the noun lemma and frequency of every content word in reviews and summaries."""
    data = Dataset.of(spark, source)
    lemmas_df = data.cleaner.lemmas(
        data.reviews.select(*ALL_TEXT_COLUMNS.values()), ALL_TEXT_COLUMNS
    )
    return lemmas_df.groupBy("word", "lemma").agg(expr("count(*) AS occurrences"))


def clean_text(spark: SparkSession, source: Source) -> DataFrame:
    """Remove stop words from every review and summary, then lemmatise and count the remaining words."""
    data = Dataset.of(spark, source)
    cleaned_df = data.cleaner.clean(
        data.reviews.select("review_id", *ALL_TEXT_COLUMNS.values()), ALL_TEXT_COLUMNS
    )
    return cleaned_df.select(
        "review_id", "review_clean", "summary_clean", "review_words", "summary_words"
    )


def review_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Score the sentiment of every cleaned review and summary."""
    data = Dataset.of(spark, source)
    scored_df = data.scorer.score(
        data.reviews.select("review_id", *ALL_TEXT_COLUMNS.values()), ALL_TEXT_COLUMNS
    )
    return scored_df.select("review_id", *SCORE_COLUMNS)


def sentiment_with_stop_words(spark: SparkSession, source: Source) -> DataFrame:
    """Score reviews with stop words retained, so 'not good' is negative, and mark those whose sentiment flag changes."""
    data = Dataset.of(spark, source)
    reviews_df = data.reviews.selectExpr(
        "review_id", "review_text", "review_text AS usual_text"
    )
    baseline_df = data.scorer.score(reviews_df, {"usual": "usual_text"}).select(
        "review_id", "review_text", "usual_flag"
    )
    scorer_with_stop_words = replace(
        data.scorer, cleaner=data.cleaner.keeping_stop_words()
    )
    return scorer_with_stop_words.score(baseline_df, REVIEW_TEXT_COLUMNS).selectExpr(
        "review_id",
        *[f"review_{score} AS {score}" for score in SCORE_NAMES],
        "review_flag != usual_flag AS flag_changed",
    )


def product_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each product's cleaned reviews into one document, and its cleaned summaries into another."""
    data = Dataset.of(spark, source)
    reviews_df = data.reviews.where("asin IS NOT NULL").select(
        "review_id", *PRODUCT_KEY, *ALL_TEXT_COLUMNS.values()
    )
    return build_product_documents(
        data.products, stage(data.cleaner.clean(reviews_df, ALL_TEXT_COLUMNS))
    )


def tfidf_vocabulary(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the vocabulary on the training products' reviews, with each term's document frequency and IDF."""
    data = Dataset.of(spark, source)
    vocabulary_df = _fit_training_vocabulary(data, data.term_counts([TRAIN_SPLIT]))
    return tfidf.with_term_index(vocabulary_df).select(
        "term", "term_index", "document_count", "idf"
    )


def vocabulary_by_split(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a separate vocabulary on each split's reviews to show vocabulary drift in new products."""
    data = Dataset.of(spark, source)
    return tfidf.fit_vocabularies(data.term_counts(), data.products, "split").drop(
        "text"
    )


def tfidf_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Compute TF-IDF weights for products in all splits using the training vocabulary."""
    data = Dataset.of(spark, source)
    return _compute_tfidf_weights(data, data.term_counts()).select(
        "asin", "term", "split", "term_count", "weight"
    )


def class_term_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each term's document frequency and mean TF-IDF weight per class to identify discriminative terms."""
    data = Dataset.of(spark, source)
    weights_df = _compute_tfidf_weights(data, data.term_counts([TRAIN_SPLIT]))
    return tfidf.compute_class_term_stats(
        weights_df, with_label(filter_splits(data.products, [TRAIN_SPLIT]))
    )


def approx_document_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each training term's document frequency and IDF without shuffling every (term, product) pair."""
    data = Dataset.of(spark, source)
    products_df = filter_splits(data.products, [TRAIN_SPLIT])
    reviews_df = filter_listed_reviews(
        filter_splits(data.reviews, [TRAIN_SPLIT]), products_df
    )
    occurrences_df = tfidf.extract_term_occurrences(
        reviews_df, data.cleaner, REVIEW_TEXT_COLUMNS
    )
    return sketches.estimate_document_frequency(occurrences_df, products_df.count())


def _fit_training_vocabulary(data: Dataset, term_counts_df: DataFrame) -> DataFrame:
    return tfidf.fit_vocabulary(
        term_counts_df, filter_splits(data.products, [TRAIN_SPLIT]).select("asin")
    )


def _compute_tfidf_weights(data: Dataset, term_counts_df: DataFrame) -> DataFrame:
    vocabulary_df = checkpoint(
        _fit_training_vocabulary(data, term_counts_df).select("text", "term", "idf")
    )
    return tfidf.compute_tfidf(term_counts_df, vocabulary_df)
