import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from acclaim.plans import stored
from acclaim.plans.dataset import Dataset
from acclaim.session import build_session
from tests import made_up

JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn768m -XX:MetaspaceSize=512m -XX:+UseTransparentHugePages"
)

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session("local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """The directory containing the medium-sized sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample(
    spark: SparkSession, sample_tables: str, tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    """The sample dataset with its features written once and reloaded, as in the experiments."""
    output_dir = str(tmp_path_factory.mktemp("sample"))
    stored.extended_features(spark, sample_tables, output_dir)
    return Dataset(
        spark, sample_tables, stored_features=f"{output_dir}/{stored.NUMERIC_FEATURES}"
    )


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """A small synthetic dataset of edge cases: nulls, duplicates, unusual text and skew towards one product."""
    return Dataset(
        spark,
        made_up.write_tables(
            tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
        ),
    )
