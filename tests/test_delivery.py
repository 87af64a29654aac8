import json

import numpy as np
import pytest

from acclaim import cli
from acclaim.operators.features import ENSEMBLE_FEATURES
from acclaim.plans.dataset import Dataset
from acclaim.plans.sql import load_query
from acclaim.sources.json_records import FIELDS
from acclaim.sources.versions import read_published
from tests.comparing import assert_same_rows


def test_cli_builds_same_features_from_raw_json_folders(spark, odd, tmp_path):
    for kind, fields in FIELDS.items():
        for row in odd.table(f"{kind}s").collect():
            (tmp_path / "Music" / row.split).mkdir(parents=True, exist_ok=True)
            with open(
                tmp_path / "Music" / row.split / f"{kind}_all.json", "a"
            ) as json_file:
                print(
                    json.dumps(
                        {name: row[column] for name, (column, _) in fields.items()}
                    ),
                    file=json_file,
                )
    cli_args = f"product_features --tables {odd.tables} --json-category {tmp_path}/Music --result {tmp_path}/result"
    cli.run(spark, cli.build_parser().parse_args(cli_args.split()))
    expected_df = (
        Dataset(spark, odd.tables)
        .feature_table(ENSEMBLE_FEATURES)
        .where("awesomeness IS DISTINCT FROM 2")
    )
    assert_same_rows(
        read_published(spark, f"{tmp_path}/result").toArrow(), expected_df.toArrow()
    )
