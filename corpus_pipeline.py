"""From raw documents to training shards: clean, deduplicate, decontaminate, mix and shard."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowferry.llm import stages
from rowferry.session import build_session

STAGES: list[tuple[str, stages.Stage]] = [
    ("quality_rules", stages.clean),
    ("simhash_near_dedup", stages.deduplicate),
    ("benchmark_decontamination", stages.decontaminate),
    ("source_mixing", stages.mix),
    ("sharding", stages.shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir` and return the sharded corpus."""
    return stages.run_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one folder for each stage")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages already finished"
    )
    args = parser.parse_args(argv)
    try:
        for path, docs in stages.write_stages(build_session(), STAGES, **vars(args)):
            print(f"{docs.count():>15,} rows in {path}", flush=True)
    except FileExistsError as error:
        parser.error(
            f"{error} is from an earlier run; resume that run, or name a new folder"
        )


if __name__ == "__main__":
    main()
