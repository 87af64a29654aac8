"""Input tables and their declared schemas. Each table is a Parquet file or folder named NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "reviews": """review_id bigint, split string, asin string, reviewer_id string, unix_review_time bigint,
                  vote string, verified boolean, review_text string, summary string, image array<string>""",
    "products": "asin string, split string, awesomeness int",
    "released_labels": "asin string, split string, awesomeness int",
    "source_files": "file_path string, layout string, body string",
    "stop_words": "word string",
    "noun_lemmas": "lemma string",
    "noun_exceptions": "form string, lemma string",
    "sentiment_lexicon": "word string, valence double",
    "sentiment_modifiers": "word string, kind string",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in `folder`."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
