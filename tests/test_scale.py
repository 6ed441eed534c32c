"""Scalability tests covering physical plans, data skew and shared storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from fadeout import storage
from fadeout.ml.preparation import with_folds
from fadeout.ml.training import TrainingSet
from fadeout.operators import archives, segments
from fadeout.operators.ordering import with_position
from fadeout.operators.tallies import aggregate_by_item, assign_event_windows
from fadeout.periods import DEFAULT_CALENDAR
from fadeout.plans import collect_logs, feature_job, ingest
from fadeout.plans.feature_job import build_window_features_from_archives
from fadeout.queries import engagement, features, logs, models, preparation
from fadeout.schema import DOWN, PLAY
from fadeout.session import run_concurrently, create_local_df
from fadeout.sources.stores import FolderStore, TableStore, open_store
from fadeout.sources.tables import read_table, stream_table
from fadeout.sources.tarballs import unpack_archives
from fadeout.streaming.ingest import start_archive_ingest
from tests import plain_archives
from tests.helpers import assert_same_rows, events, collect_stage_metrics
from tests.odd_tables import archive_of


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_largest_partition_fraction(df: DataFrame) -> float:
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


def get_shuffled_columns(plan) -> set[str]:
    """Return the names of all columns that a physical plan shuffles or broadcasts."""
    plan = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    cols = (
        re.findall(r"(\w+)#", plan.output().toString())
        if "Exchange" in plan.nodeName()
        else ()
    )
    children = plan.children()
    return set(cols).union(
        *(get_shuffled_columns(children.apply(i)) for i in range(children.size()))
    )


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list:
    """Capture the physical plan of every DataFrame that is checkpointed or written to Parquet."""
    plans = []
    for cls, method_name in (
        (type(spark.range(0)), "checkpoint"),
        (DataFrameWriter, "parquet"),
    ):

        def capture_plan(self, *args, original=getattr(cls, method_name), **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            plans.append(df.select("*")._jdf.queryExecution().executedPlan())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, capture_plan)
    return plans


@pytest.fixture
def one_huge_account(spark) -> DataFrame:
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "DATE'2017-04-01' AS log_date",
        "if(id % 10 = 0, id, -1) AS uid",
        *("'ar' AS device", "id AS song_id", "0 AS song_type", "string(id) AS singer"),
        *("1 AS play_time", "1 AS song_length", "0 AS paid_flag"),
    )


@pytest.mark.parametrize(
    "query",
    [
        logs.play_log_parse,
        features.churn_feature_table,
        features.play_window_features,
        engagement.heavy_user_report,
        engagement.churn_by_singer,
        engagement.churn_by_recency,
        engagement.silence_return_rates,
        preparation.feature_profile,
        preparation.outlier_trim,
        models.auc_from_scores,
        models.threshold_sweep,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_python_udfs_cross_joins_and_unbounded_aggregates(
    spark, tiny_data, query
):
    forbidden = (
        "Python|InArrow|Cartesian|NestedLoop|collect_list|percentile|collect_set.s"
    )
    assert not re.search(forbidden, get_physical_plan(query(spark, tiny_data)))


def test_churn_feature_table_scans_each_log_once_and_joins_without_extra_shuffle(
    spark, tiny_data, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 999})
    plan = get_physical_plan(features.churn_feature_table(spark, tiny_data))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        2,
        4,
        1,
    )
    assert "song_name" not in plan and "GreaterThanOrEqual(log_date,2017-03-29)" in plan


@pytest.mark.parametrize(
    "query",
    [
        engagement.heavy_user_report,
        engagement.churn_by_device,
        engagement.churn_by_singer,
        engagement.silence_return_rates,
        engagement.churn_survival_curve,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_scan_play_events_once(spark, tiny_data, stored_plans, query):
    plans = get_physical_plan(query(spark, tiny_data)) + "".join(
        plan.toString() for plan in stored_plans
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*play_time", plans)) == 1


@pytest.mark.parametrize(
    "job", ["lines", "features", "plays", "downloads", "ingest", "stream"]
)
def test_archives_are_scanned_once_without_shuffling_content(
    spark, tiny_data, tmp_path, configure, stored_plans, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    table_path = f"{tiny_data}/log_archives.parquet"
    output = f"{tmp_path}/out"
    path_args = (
        spark,
        plain_archives.write_manifest(tiny_data, tmp_path / "urls.txt"),
        table_path,
        output,
    )
    df_args = (
        read_table(spark, tiny_data, "log_manifest"),
        open_store(spark, table_path),
        output,
    )

    def run_stream() -> None:
        query = start_archive_ingest(
            stream_table(spark, tiny_data, "log_archives"), output
        )
        query.awaitTermination()
        stored_plans.append(query._jsq.streamingQuery().lastExecution().executedPlan())

    {
        "lines": lambda: collect_logs.unpack_logs(*df_args),
        "features": lambda: feature_job.run_feature_job(*path_args),
        "plays": lambda: build_window_features_from_archives(*path_args, PLAY),
        "downloads": lambda: build_window_features_from_archives(*path_args, DOWN),
        "ingest": lambda: ingest.ingest_logs(*df_args),
        "stream": run_stream,
    }[job]()
    plan_text = "".join(plan.toString() for plan in stored_plans)
    assert len(re.findall(r"FileScan parquet \[[^]]*content", plan_text)) == 1
    assert not any(
        get_shuffled_columns(plan) & {"content", "lines", "line"}
        for plan in stored_plans
    )


def test_log_parser_splits_each_line_once(spark, tiny_data):
    assert get_physical_plan(logs.play_log_parse(spark, tiny_data)).count("split(") == 1


def test_item_aggregation_distributes_hot_key_across_partitions(
    one_huge_account, many_partitions
):
    agg_df = aggregate_by_item(
        assign_event_windows(one_huge_account, PLAY, DEFAULT_CALENDAR), PLAY
    )
    assert get_largest_partition_fraction(agg_df) < 0.15


def test_label_join_splits_skewed_partitions(spark, one_huge_account, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    segments_df = segments.by_singer(one_huge_account, events(spark, [])[1])
    assert len(segments_df.collect()) == 60_000 and "skew=true" in get_physical_plan(
        segments_df
    )


def test_duplicate_manifest_urls_are_distributed_across_partitions(
    spark, many_partitions
):
    manifest = spark.range(20_000).selectExpr("id AS line_no", "'20170401_play' AS url")
    store = TableStore(
        create_local_df(spark, [("20170401_play", b"x")], "url string, content binary")
    )
    fetched_df = archives.fetch_listings(manifest, store)
    assert (
        fetched_df.count() == 20_000
        and get_largest_partition_fraction(fetched_df) < 0.2
    )


def test_training_distributes_duplicate_uids_across_partitions(spark, many_partitions):
    df = spark.range(40_000).selectExpr(
        "if(id % 4 = 0, id, -1) AS uid", "id % 8 = 0 AS label", "array(1D) AS inputs"
    )
    sample_df = TrainingSet.of(df).placed(max_rows=30_000, partitions=4, seed=1)
    assert (
        sample_df.count() == 30_000 and get_largest_partition_fraction(sample_df) < 0.3
    )
    assert get_largest_partition_fraction(with_folds(df)) < 0.3


def test_training_sample_sorts_few_extra_rows(spark, monkeypatch):
    sorted_row_counts = []

    def with_position_spy(df, *sort_cols, **kwargs):
        sorted_row_counts.append(df.count())
        return with_position(df, *sort_cols, **kwargs)

    monkeypatch.setattr("fadeout.ml.training.with_position", with_position_spy)
    df = spark.range(100_000).selectExpr(
        "id AS uid", "id % 2 = 0 AS label", "array(1D) inputs"
    )
    assert (
        TrainingSet.of(df).placed(max_rows=2000, partitions=2, seed=1).count() == 2000
    )
    assert sum(sorted_row_counts) < 2500


@pytest.mark.parametrize("uid", ["id", "id % 3", "if(id % 4 = 0, id, NULL)"])
def test_training_sample_selects_rows_with_lowest_hashes(spark, uid):
    df = spark.range(20_000).selectExpr(
        f"{uid} uid", "id % 2 = 0 label", "array(1D * id) inputs"
    )
    expected = df.orderBy(F.xxhash64(F.lit("fit"), F.lit(1), "uid"), *df.columns).limit(
        500
    )
    assert_same_rows(
        TrainingSet.of(df).placed(max_rows=500, partitions=2, seed=1), expected
    )


def test_training_sample_collects_little_data_to_driver(spark, configure):
    configure({"spark.sql.shuffle.partitions": 200})
    inputs = "transform(sequence(1, 23), n -> sqrt(id * n)) AS inputs"
    df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "id uid", "id % 2 = 0 label", inputs
    )
    stages = collect_stage_metrics(
        spark, lambda: TrainingSet.of(df).placed(20_000, 2, seed=1)
    )
    assert 0 < sum(stage.resultSize() for stage in stages) < 1_000_000


def test_archive_fetches_are_partitioned_by_date(spark, small_data, tmp_path):
    manifest = read_table(spark, small_data, "log_manifest")
    fetched_df = archives.fetch_archives(manifest, FolderStore(str(tmp_path)))
    date_partition_count = (
        fetched_df.select("log_date", F.spark_partition_id()).distinct().count()
    )
    assert (
        get_largest_partition_fraction(fetched_df) < 0.3
        and date_partition_count <= 45 + fetched_df.rdd.getNumPartitions()
    )


@pytest.mark.parametrize("location", ["mirror", "archives.parquet"])
def test_large_archive_can_be_parsed_in_parallel(spark, tmp_path, location):
    num_lines = 300_000
    text = "".join(
        f"{n % 9}\tar\t{n}\t0\t{n**3:x}\tA\t1\t2\t0\n" for n in range(num_lines)
    )
    url = "https://logs.example/20170401_play"
    content = archive_of(text.encode())
    (tmp_path / "urls.txt").write_text(url)
    (tmp_path / "mirror/logs.example").mkdir(parents=True)
    (tmp_path / "mirror/logs.example/20170401_play").write_bytes(content)
    archives_df = create_local_df(spark, [(url, content)], "url string, content binary")
    archives_df.write.parquet(f"{tmp_path}/archives.parquet")

    assert (
        get_largest_partition_fraction(
            archives.repartition_blocks(unpack_archives(archives_df))
        )
        < 0.5
    )
    features_df = build_window_features_from_archives(
        spark,
        f"{tmp_path}/urls.txt",
        f"{tmp_path}/{location}",
        str(tmp_path),
        PLAY,
        spread=True,
    )
    assert features_df.agg(F.sum("play_freq"), F.sum("play_songs")).first() == (
        num_lines,
        num_lines,
    )


def test_write_table_refuses_to_overwrite_non_spark_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            storage.write_table(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def create_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=context, conf={storage.CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        storage.get_checkpoint_dir(create_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_checkpoint_dir(create_stub_session("yarn", None))


def test_failure_cancels_concurrent_jobs(spark):
    finished = []

    def run_job(name: str) -> None:
        for step in range(2000):
            spark.range(100_000).selectExpr("sum(hash(id))").collect()
            if name == "failing" and step == 2:
                raise ArithmeticError
        finished.append(name)

    with pytest.raises(ArithmeticError):
        run_concurrently(spark, run_job, ["long", "failing"])
    assert not finished
