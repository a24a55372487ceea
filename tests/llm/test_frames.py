from pathlib import Path
from urllib.parse import urlparse

from fleetwright.llm.frames import keeps_only_its_result, stage


def test_removes_only_intermediate_tables(spark):
    input_df = stage(spark.range(3))
    intermediate_files = []

    @keeps_only_its_result
    def double_ids(df):
        intermediate_df = stage(df.selectExpr("2 * id AS id"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert sorted(row.id for row in double_ids(input_df).collect()) == [0, 2, 4]
    assert input_df.count() == 3
    assert intermediate_files and not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_files
    )
