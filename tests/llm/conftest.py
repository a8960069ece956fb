import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def assert_native(monkeypatch, capsys):
    """Assert that the result and all Parquet writes use no Python UDFs or Cartesian products."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    def check_plans(result):
        for df in [*written_dfs, result]:
            df.explain()
        plans = capsys.readouterr().out
        assert not any(
            operator in plans
            for operator in ("Python", "InArrow", "InPandas", "Cartesian")
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return check_plans
