"""TF-IDF on long-format tables. A document is all the text of one product, but is never collected into a single row.

`text` distinguishes reviews from summaries; each has its own vocabulary. Term counts are skewed towards both popular
products and common terms, so every join on them uses a skew-resistant `lookup`.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, split

from acclaim.operators.cleaning import TextCleaner
from acclaim.operators.coverage import filter_listed_reviews
from acclaim.operators.numbering import number_rows
from acclaim.operators.skew import lookup, salted_join, tiered_lookup
from acclaim.operators.term_lists import UNESCAPE_TERM_SQL, collect_term_lists
from acclaim.operators.totals import PRODUCT_KEY
from acclaim.runtime import checkpoint, can_broadcast, stage
from acclaim.scratch import delete_staged_tables
from acclaim.sizes import size_of

# Target number of reviews per task, small enough to count their terms in memory.
REVIEWS_PER_TASK = 2**16
# Products with more reviews than this are never repartitioned into a single task.
POPULAR_REVIEWS = 2**12


def extract_term_occurrences(
    reviews: DataFrame, cleaner: TextCleaner, texts: Mapping[str, str]
) -> DataFrame:
    """Return (split, asin, text, term) for every term occurrence. A term is a lemma of two or more letters."""
    lemmas_df = cleaner.lemmas(
        reviews.where("asin IS NOT NULL").select(*PRODUCT_KEY, *texts.values()), texts
    )
    return lemmas_df.where("length(lemma) > 1").selectExpr(
        *PRODUCT_KEY, "text", "lemma AS term"
    )


def term_counts(
    reviews: DataFrame,
    products: DataFrame,
    cleaner: TextCleaner,
    texts: Mapping[str, str],
) -> DataFrame:
    """Return (split, asin, text, term, term_count) for the products in `products`.

    Most terms occur once per product, so shuffling reviews moves fewer bytes than shuffling partial counts. Reviews
    are repartitioned by product, which keeps each product's counts contiguous. Only popular products are
    pre-aggregated in their existing partitions.
    """
    listed_reviews_df = filter_listed_reviews(reviews, products).select(
        *PRODUCT_KEY, *texts.values()
    )
    review_counts_df = checkpoint(listed_reviews_df.groupBy("asin").count())
    popular_products_df = checkpoint(
        review_counts_df.where(f"count > {POPULAR_REVIEWS}").select("asin")
    )
    num_regular_reviews = (
        review_counts_df.where(f"count <= {POPULAR_REVIEWS}")
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )
    delete_staged_tables(review_counts_df)
    num_partitions = max(
        reviews.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_regular_reviews / REVIEWS_PER_TASK),
    )

    def repartition_and_count(df: DataFrame) -> DataFrame:
        return _count_occurrences(
            extract_term_occurrences(
                df.repartition(num_partitions, "asin").sortWithinPartitions("asin"),
                cleaner,
                texts,
            )
        )

    if not size_of(popular_products_df).rows:
        return repartition_and_count(listed_reviews_df)
    popular_counts_df = _count_occurrences(
        extract_term_occurrences(
            lookup(listed_reviews_df, popular_products_df, ["asin"], "semi"),
            cleaner,
            texts,
        )
    )
    return repartition_and_count(
        lookup(listed_reviews_df, popular_products_df, ["asin"], "anti")
    ).unionByName(popular_counts_df)


def count_cleaned_terms(
    documents_df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Return (asin, text, term, term_count) from one row per product, whose `columns` hold already cleaned text."""
    stack_args = ", ".join(f"'{text}', `{column}`" for text, column in columns.items())
    unpivoted_df = documents_df.selectExpr(
        "asin", f"stack({len(columns)}, {stack_args}) AS (text, words)"
    )
    return _count_occurrences(
        unpivoted_df.selectExpr(
            "asin", "text", "explode(split(words, ' ')) AS term"
        ).where("length(term) > 1")
    )


def _count_occurrences(occurrences_df: DataFrame) -> DataFrame:
    return occurrences_df.groupBy(occurrences_df.columns).agg(
        expr("count(*) AS term_count")
    )


def smoothed_idf(num_documents: str | int, document_frequency: str) -> Column:
    """Compute IDF as if one extra document contained every term. A term that occurs in every document gets 1."""
    return expr(f"ln((1 + {num_documents}) / (1 + {document_frequency})) + 1")


def fit_vocabulary(
    counts_df: DataFrame,
    documents_df: DataFrame,
    subsets: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return (text, term, document_count, idf) for every term of the products in `documents_df`, which may have none.

    `subsets` fits several vocabularies in one pass. It maps suffixes for the last two columns to filter conditions on
    the documents. The IDF is null for a subset that does not contain the term.

    If `documents_df` is too large to broadcast, the counts are packed into term lists for the shuffle join.
    """
    if subsets:
        subset_sizes = documents_df.selectExpr(
            *[f"count_if({condition})" for condition in subsets.values()]
        ).first()
    else:
        subsets, subset_sizes = {"": "true"}, [size_of(documents_df).rows]
    frequency_aggs = [
        expr(f"count_if({condition}) AS document_count{suffix}")
        for suffix, condition in subsets.items()
    ]
    idf_cols = {
        f"idf{suffix}": smoothed_idf(size, f"nullif(document_count{suffix}, 0)")
        for suffix, size in zip(subsets, subset_sizes)
    }
    if can_broadcast(documents_df):
        return (
            lookup(counts_df, documents_df, ["asin"])
            .groupBy("text", "term")
            .agg(*frequency_aggs)
            .withColumns(idf_cols)
        )
    term_lists_df = salted_join(
        collect_term_lists(counts_df), documents_df, ["asin"], counted=counts_df
    )
    terms_df = (
        term_lists_df.withColumn("term", explode(split("terms", " ")))
        .groupBy("text", "term")
        .agg(*frequency_aggs)
    )
    return terms_df.withColumns({"term": expr(UNESCAPE_TERM_SQL)} | idf_cols)


def with_term_index(vocabulary: DataFrame) -> DataFrame:
    """Add a zero-based `term_index` across all texts, sorted by text and then term in code point order."""
    return number_rows(vocabulary, "term_index", ["text", "term"])


def fit_vocabularies(
    counts_df: DataFrame, documents_df: DataFrame, group_col: str
) -> DataFrame:
    """Fit an independent vocabulary per group, returning (group_col, text, term, term_index, document_count, idf).

    `documents_df` has one row per document and `counts_df` has their term counts; both need a non-null `group_col`.
    A single global sort indexes the terms of all groups, so a dominant group is spread across as many tasks as needed.
    """
    terms_df = counts_df.groupBy(group_col, "text", "term").agg(
        expr("count(*) AS document_count")
    )
    numbered_df = number_rows(terms_df, "_place", [group_col, "text", "term"])
    group_sizes_df = documents_df.groupBy(group_col).agg(expr("count(*) AS _documents"))
    group_stats_df = checkpoint(
        numbered_df.groupBy(group_col)
        .agg(expr("min(_place) AS _first"))
        .join(group_sizes_df, group_col)
    )
    term_index = expr("_place - _first AS term_index")
    idf = smoothed_idf("_documents", "document_count").alias("idf")
    return lookup(numbered_df, group_stats_df, [group_col]).select(
        group_col, "text", "term", term_index, "document_count", idf
    )


def compute_tfidf(
    counts_df: DataFrame, vocabulary: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Filter materialized counts to in-vocabulary terms and add `weight`: count times IDF, L2-normalized per document.

    Norms are aggregated and joined back, because a window would put a product's entire vocabulary in one task. The
    in-vocabulary terms are therefore read twice; only the rare ones, whose lookup needs a shuffle, are staged.

    If `products` is given, only their counts are kept. The join on the norms applies this filter, so it adds no shuffle.
    """
    term_key = ["text", "term"]
    document_key = ["asin", "text"]
    if can_broadcast(vocabulary):
        in_vocabulary_df = lookup(counts_df, vocabulary, term_key)
    else:
        in_vocabulary_df = tiered_lookup(counts_df, vocabulary, term_key, store=stage)
    norms_df = in_vocabulary_df.groupBy(document_key).agg(
        expr("sqrt(sum(pow(term_count * idf, 2))) AS length")
    )
    if products is not None:
        norms_df = norms_df.join(products.select("asin").distinct(), "asin")
    with_norms_df = tiered_lookup(in_vocabulary_df, checkpoint(norms_df), document_key)
    return with_norms_df.selectExpr(
        "* EXCEPT (length)", "term_count * idf / length AS weight"
    )


def compute_class_term_stats(weights: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute each term's per-class document frequency and its mean weight over all products in the class.

    `labels_df` holds (asin, label) for every product, with a null label for unlabelled products.
    """
    class_sizes = dict(
        labels_df.where("label IN (0, 1)").groupBy("label").count().collect()
    )
    frequency_aggs = [
        expr(f"count_if(label = {label}) AS documents_{label}") for label in (0, 1)
    ]
    mean_weight_aggs = [
        expr(
            f"try_divide(sum(if(label = {label}, weight, 0)), {class_sizes.get(label, 0)}) AS mean_weight_{label}"
        )
        for label in (0, 1)
    ]
    return (
        lookup(weights, labels_df.select("asin", "label"), ["asin"])
        .groupBy("term")
        .agg(*frequency_aggs, *mean_weight_aggs)
    )
