"""Tests for running a single operator from the command line."""

import pytest
from pyspark.errors import AnalysisException

from farelake.llm import __main__ as command_line
from tests.llm.support import write_corpus_dataset
from tests.support import to_multiset


def test_writes_output_and_fails_if_it_already_exists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    data_dir = write_corpus_dataset(tmp_path, documents=[(1, "four"), (2, None)])
    output_dir = str(tmp_path / "out")
    command_line.main(["document_shards", data_dir, output_dir])
    with pytest.raises(AnalysisException, match="already exists"):
        command_line.main(["page_texts", data_dir, output_dir])
    assert to_multiset(spark.read.parquet(output_dir), "doc_id", "n_bytes") == {
        (1, 4): 1,
        (2, 0): 1,
    }
