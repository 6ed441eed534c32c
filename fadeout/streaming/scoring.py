"""Streaming churn scoring for feature exports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fadeout.ml.models import ChurnModel
from fadeout.sources.feature_csv import parse_valid_csv_rows
from fadeout.streaming.runner import start

SCORE_SCHEMA = (
    "file_name string, line_no bigint, uid bigint, score double, prediction boolean"
)


def start_scoring(
    lines_df: DataFrame,
    model_dir: str,
    output: str,
    indexed: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Append a score for each valid CSV line to ``output/scores``, exactly once.

    ``lines_df`` must have ``file_name``, ``line_no`` and ``line`` columns. Uses a pretrained
    model; nothing is fitted on the stream.
    """
    model = ChurnModel.load(lines_df.sparkSession, model_dir)
    scores_df = model.score(
        parse_valid_csv_rows(lines_df, indexed), "file_name", "line_no", "uid"
    )
    writer = scores_df.writeStream.format("parquet").option("path", f"{output}/scores")
    return start(writer, output, every)
