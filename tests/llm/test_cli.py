"""Tests for the corpus operators' command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from tallywatch.llm.cli import main
from tests.llm.corpora import documents_from_texts, generate_text
from tests.support import rows


def test_command_writes_all_rows_and_refuses_to_overwrite(spark, tmp_path):
    docs = documents_from_texts(
        spark, [generate_text(doc_id % 19, 30) for doc_id in range(20)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    command = [
        "fingerprints",
        "--data",
        str(tmp_path),
        "--output",
        f"{tmp_path}/result",
    ]
    main(command)
    with pytest.raises(AnalysisException):
        main(command)
    actual = dict(
        rows(spark.read.parquet(f"{tmp_path}/result"), "doc_id", "fingerprint")
    )
    assert actual[0] == actual[19] and len(set(actual.values())) == 19
