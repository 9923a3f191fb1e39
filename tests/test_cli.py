"""The command line runs each job end to end on a small raw table."""

import os
import shutil

from heritage_lake.cli import main
from tests.rows import raw_row, raw_table


def test_cli_jobs(spark, scratch):
    raw = f"{scratch}/raw.parquet"
    raw_table(spark, [raw_row(i, "x" if i % 4 else " ") for i in range(20)]).write.parquet(raw)
    assert main(["manifest", "--input", raw, "--output", f"{scratch}/raw_layer"]) == 0
    assert os.path.exists(f"{scratch}/raw_layer/_SUCCESS")
    assert main(["etl", "--input", raw, "--output", f"{scratch}/curated", "--limit", "7"]) == 0
    assert spark.read.parquet(f"{scratch}/curated/curated.parquet").count() == 7
    assert main(["etl", "--input", raw, "--output", f"{scratch}/curated", "--limit", "0"]) == 0
    assert spark.read.parquet(f"{scratch}/curated/curated.parquet").count() == 15
    assert main(["reports", "--input", f"{scratch}/curated", "--outdir", f"{scratch}/reports"]) == 0
    assert main(["benchmark", "--input", f"{scratch}/curated", "--outdir", f"{scratch}/reports",
                 "--limits", "0,5,100"]) == 0
    assert sorted(os.listdir(f"{scratch}/reports")) == [
        "_rankings", "benchmark.csv", "objects_by_period.csv", "summary.csv", "top_museums.csv", "top_typologies.csv"]
    assert main(["refresh", "--input", raw, "--output", f"{scratch}/all"]) == 0
    assert sorted(os.listdir(f"{scratch}/all")) == ["curated", "raw", "reports"]
    os.makedirs(f"{scratch}/inbox")
    for part in os.listdir(raw):
        if part.endswith(".parquet"):
            shutil.copy(f"{raw}/{part}", f"{scratch}/inbox/{part}")
    assert main(["stream", "--input_dir", f"{scratch}/inbox", "--output_dir", f"{scratch}/stream",
                 "--available_now"]) == 0
    assert spark.read.parquet(f"{scratch}/stream").count() == 20
