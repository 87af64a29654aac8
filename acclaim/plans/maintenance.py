"""Compaction jobs that keep reads fast as batches accumulate in a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from acclaim.operators.cleaning import ALL_TEXT_COLUMNS
from acclaim.plans.dataset import WORD_LISTS, Dataset, Source
from acclaim.runtime import create_local_df, stage
from acclaim.scratch import scratch_scope
from acclaim.sources.growing_tables import AppendTable, open_table

_START_OF_2100 = 4_102_444_800
# The UTC year of a review, or 0 if its timestamp is null or out of range.
_BATCH_ID_SQL = f"""if(unix_review_time >= 0 AND unix_review_time < {_START_OF_2100},
                year(date_from_unix_date(int(unix_review_time DIV 86400))), 0)"""


def review_table_compaction(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append scored reviews to a table in yearly batches, compact it, replay the load and return the table.

    The replay simulates a loader restart. Every year is already committed by then, so it is a no-op.
    """
    data = Dataset.of(spark, source)
    table = AppendTable(
        spark,
        data.workspace(
            output, f"review_table/{data.fingerprint('reviews', *WORD_LISTS)}"
        ),
    )
    append_by_year(data, table)
    table.compact()
    append_by_year(data, table)
    return table.read()


def compact_table(spark: SparkSession, table: str) -> DataFrame:
    """Compact the table of a streaming or incremental job, and list the superseded directories that can be expired.

    Reviews are not cleaned or scored again. Do not run this alongside other writers; concurrent readers are safe.
    """
    target_table = open_table(spark, table)
    target_table.compact()
    return create_local_df(
        spark, [(path,) for path in target_table.superseded()], "superseded string"
    )


@scratch_scope()
def append_by_year(data: Dataset, table: AppendTable) -> None:
    """Append one `batch` per year missing from the table, oldest first. Pending reviews are scored in one pass."""
    years = sorted(
        year
        for (year,) in data.table("reviews")
        .selectExpr(_BATCH_ID_SQL)
        .distinct()
        .collect()
    ) or [0]
    committed_batches = table.batches()
    if pending := [year for year in years if str(year) not in committed_batches]:
        scored = data.scorer.clean_and_score(
            data.reviews.where(expr(_BATCH_ID_SQL).isin(pending)), ALL_TEXT_COLUMNS
        )
        by_year = stage(
            scored.drop("review_words", "summary_words").withColumn(
                "batch", expr(_BATCH_ID_SQL)
            ),
            "batch",
        )
        for year in pending:
            table.append(by_year.where(col("batch") == year), str(year))
