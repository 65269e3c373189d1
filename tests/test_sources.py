import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from linesift import session
from linesift.session import create_small_df
from linesift.sources import text_files
from linesift.sources.database import (
    DatabaseSettings,
    JdbcDatabase,
    ParquetDatabase,
    TableNotFound,
    get_embedded_location,
    open_database,
    read_alerts,
)
from linesift.sources.folders import new_scratch_path
from linesift.sources.model_store import ModelNotFound, ModelStore, save_version
from linesift.sources.stored_table import DELETED, StoredTable
from tests.helpers import create_lines_df, settings, tuples

REPO_ROOT = Path(__file__).parents[1]
FAILING_COLUMN_EXPR = "cast(raise_error('made to fail') as string)"


def list_data_files(directory: Path | str) -> list[Path]:
    return sorted(path for path in Path(directory).rglob("part-*"))


def test_text_lines_round_trip_and_reject_overwrite(spark, tmp_path):
    values = ["a", "", " padded\t", "a", "\N{LINE SEPARATOR}🔥"]
    text_files.write_lines(create_lines_df(spark, values), f"{tmp_path}/out")
    with pytest.raises(AnalysisException, match="already exists"):
        text_files.write_lines(create_lines_df(spark, ["other"]), f"{tmp_path}/out")
    assert tuples(text_files.read_lines(spark, f"{tmp_path}/out")) == sorted(
        zip(values)
    )
    assert tuples(text_files.read_stop_words(spark, f"{tmp_path}/out")) == sorted(
        zip(set(values))
    )


def test_literal_bom_is_preserved_at_start_of_file(spark, tmp_path):
    values = [f"\N{ZERO WIDTH NO-BREAK SPACE}{number}" for number in range(9)]
    text_files.write_lines(
        create_lines_df(spark, values).repartition(3), f"{tmp_path}/out"
    )
    assert tuples(text_files.read_lines(spark, f"{tmp_path}/out")) == list(zip(values))


def test_skewed_job_is_written_by_multiple_tasks(spark, tmp_path):
    job_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("job_id")
    lines_df = spark.range(30_000, numPartitions=8).select(
        job_id, F.md5(F.hex("id")).alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "150k"}):
        text_files.write_job_folders(lines_df, f"{tmp_path}/jobs")
    assert len(list_data_files(tmp_path / "jobs" / "job_id=0")) > 1
    assert tuples(text_files.read_job_folders(spark, f"{tmp_path}/jobs")) == tuples(
        lines_df
    )


@pytest.fixture(params=["jdbc", "parquet"])
def database(request, spark, tmp_path):
    is_jdbc = request.param == "jdbc"
    db = open_database(
        spark, get_embedded_location(spark, tmp_path) if is_jdbc else str(tmp_path)
    )
    assert isinstance(db, JdbcDatabase if is_jdbc else ParquetDatabase)
    return db


def test_database_supports_append_and_partitioned_read(odd, database):
    alerts_df = odd.read("alerts")
    assert not database.has_table("alerts")
    database.append("alerts", alerts_df)
    database.append("alerts", alerts_df)
    assert database.has_table("alerts")
    assert tuples(database.read("alerts", split_by="job_id")) == tuples(
        alerts_df.union(alerts_df)
    )


def test_append_to_missing_table_raises_when_table_creation_is_disabled(odd, database):
    with pytest.raises(TableNotFound, match="no table alerts"):
        insert_only_db = replace(
            database, settings=DatabaseSettings(create_tables=False)
        )
        insert_only_db.append("alerts", odd.read("alerts"))
    assert not database.has_table("alerts")


def test_append_by_position_ignores_column_names(spark, database):
    database.append("pairs", create_small_df(spark, [(1, 2)], "b int, a int"))
    database.append(
        "pairs", create_small_df(spark, [(3, 4)], "a int, b int"), by_position=True
    )
    assert tuples(database.read("pairs"), "b", "a") == [(1, 2), (3, 4)]


def test_insert_only_user_can_append(spark, tmp_path):
    url = get_embedded_location(spark, tmp_path)
    owner_db = JdbcDatabase(spark, url)
    owner_db._execute(
        "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.database.sqlAuthorization', 'true')"
    )
    with pytest.raises(Py4JJavaError, match="shutdown"):
        JdbcDatabase(spark, url.replace("create", "shutdown")).has_table("notes")
    owner_db._execute("CREATE TABLE notes (line_id BIGINT, value VARCHAR(9))")
    owner_db._execute("GRANT INSERT ON notes TO clerk")
    # Dummy login used only in this test.
    user_settings = DatabaseSettings({"notes": "app.notes"}, options={"user": "clerk"})
    insert_only_db = JdbcDatabase(spark, url, user_settings)
    insert_only_db.append("notes", create_lines_df(spark, ["first"]))
    assert tuples(owner_db.read("notes")) == [(0, "first")]
    with pytest.raises(Py4JJavaError, match="does not have SELECT permission"):
        insert_only_db.read("notes")
    with pytest.raises(Py4JJavaError, match="can not perform the operation in schema"):
        replace(insert_only_db, settings=replace(user_settings, staged=True)).append(
            "notes", create_lines_df(spark, ["x"])
        )


def test_jdbc_read_uses_max_connections_with_balanced_partitions(spark, tmp_path):
    location = get_embedded_location(spark, tmp_path)
    db_settings = DatabaseSettings(max_connections=3)
    database = open_database(spark, location, db_settings)
    database.append(
        "numbers", spark.range(600).selectExpr("nullif(id * id * id, 8) - 99 AS n")
    )
    partition_sizes_df = (
        database.read("numbers", split_by="n").groupBy(F.spark_partition_id()).count()
    )
    counts = [count for _, count in partition_sizes_df.collect()]
    assert counts == pytest.approx([200] * 3, abs=5) and sum(counts) == 600


@pytest.mark.parametrize("job_id", ["7", "if(id < 400, 450, nullif(id, 599))"])
def test_read_alerts_splits_skewed_job_across_connections(spark, tmp_path, job_id):
    database = JdbcDatabase(spark, get_embedded_location(spark, tmp_path))
    text_expr = "nullif(repeat('x', id), 'x') AS job_log_line"
    alerts_df = spark.range(600).selectExpr("id", f"{job_id} AS job_id", text_expr)
    database.append("alerts", alerts_df)
    assert tuples(read_alerts(database)) == tuples(alerts_df)
    partition_sizes = (
        read_alerts(database).groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        len(partition_sizes) == 8 and max(count for _, count in partition_sizes) < 100
    )


def test_failed_append_raises_and_writes_no_rows(spark, database):
    database.append("notes", create_lines_df(spark, ["first"]))
    failing_df = spark.range(99).selectExpr(
        "id line_id", f"if(id = 98, {FAILING_COLUMN_EXPR}, 'ok') value"
    )
    with pytest.raises(PySparkException, match="made to fail"):
        database.append("notes", failing_df)
    assert tuples(database.read("notes")) == [(0, "first")]


def test_staged_append_deduplicates_rows_from_retried_tasks(spark, tmp_path):
    class DuplicateInsertDatabase(JdbcDatabase):
        def _insert(self, table, df):
            super()._insert(table, df)
            super()._insert(table, df)

    url = get_embedded_location(spark, tmp_path)
    source_df = spark.range(40).selectExpr("id % 3 as number")
    staged_settings = DatabaseSettings(
        table_names={"alerts": "our_alerts"}, staged=True
    )
    DuplicateInsertDatabase(spark, url, staged_settings).append("alerts", source_df)
    database = JdbcDatabase(spark, url)
    assert tuples(database.read("our_alerts")) == tuples(source_df)
    user_tables_df = database.read("sys.systables").filter("tabletype = 'T'")
    assert tuples(user_tables_df, "tablename") == [("OUR_ALERTS",)]


@pytest.mark.parametrize(
    ("definition", "stored"),
    [
        ("(text VARCHAR(9), note INT DEFAULT 5, job_id INT)", ("[a]", 5, 7)),
        ("(job_id INT, line VARCHAR(9))", (7, "[a]")),
    ],
)
def test_append_to_existing_table_matches_columns_by_name_or_position(
    spark, tmp_path, definition, stored
):
    database = JdbcDatabase(spark, get_embedded_location(spark, tmp_path))
    assert not database.has_table("alerts")
    database._execute(f"CREATE TABLE alerts {definition}")
    database.append(
        "alerts", create_small_df(spark, [(7, "[a]")], "job_id bigint, text string")
    )
    assert tuples(database.read("alerts", split_by="job_id")) == [stored]


def test_has_table_raises_when_database_is_unreachable(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="not found"):
        JdbcDatabase(spark, f"jdbc:derby:{tmp_path}/missing").has_table("alerts")


def test_upserts_deletes_and_compaction_match_reference_dict(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "key int, value string", ["key"], max_changes=2
    )
    batches = [
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {1: "gone"},
        {},
        {1: "d", 3: "gone"},
        {2: "e"},
    ]
    expected = {}
    for batch in batches:
        rows = [(key, value, value == "gone") for key, value in batch.items()]
        table.merge(
            create_small_df(spark, rows, f"key int, value string, {DELETED} boolean")
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value != "gone"
        }
        assert tuples(table.read()) == sorted(expected.items())
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 3


def test_appended_batches_are_compacted_without_data_loss_or_duplicates(
    spark, tmp_path
):
    def open_table():
        return StoredTable(spark, str(tmp_path), "value int", max_changes=2)

    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6]:
        open_table().merge(
            create_small_df(spark, [(batch_id,), (-1,)], "value int"), batch_id
        )
    assert tuples(open_table().read()) == [(-1,)] * 7 + [
        (batch_id,) for batch_id in range(7)
    ]
    assert len({Path(name).parent for name in open_table().read().inputFiles()}) == 3
    open_table().replace(create_small_df(spark, [(9,)], "value int"))
    assert tuples(open_table().read()) == [(9,)]


def test_merge_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "line_id bigint, value string")
    for batch_id, value in [(0, "first"), (1, "second"), (1, "second again")]:
        table.merge(create_lines_df(spark, [value]), batch_id)
    assert tuples(table.read(), "value") == [("first",), ("second",)]


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "line_id bigint, value string")
    table.replace(create_lines_df(spark, ["old"]))
    with pytest.raises(PySparkException, match="made to fail"):
        table.replace(
            table.read().selectExpr("line_id", f"{FAILING_COLUMN_EXPR} as value")
        )
    snapshot_df = table.read()
    table.replace(create_lines_df(spark, ["new"]))
    assert (tuples(snapshot_df), tuples(table.read())) == ([(0, "old")], [(0, "new")])


def test_overwrite_keeps_only_new_model(spark, odd, tmp_path):
    small_model, *_, large_model = odd.models()
    store = ModelStore(spark, str(tmp_path))
    store.overwrite(large_model)
    store.overwrite(small_model)
    loaded_model = ModelStore(spark, str(tmp_path)).load()
    assert len(list(tmp_path.glob("*/vectors"))) == 1
    assert tuples(loaded_model.vectors) == tuples(small_model.vectors)
    assert loaded_model.network.weights.tolist() == small_model.network.weights.tolist()
    for field in ("labels", "model_id", "job_id", "saved_at", "version_tag"):
        assert getattr(loaded_model, field) == getattr(small_model, field)


def test_overwrite_preserves_models_saved_by_other_runs(spark, odd, tmp_path):
    old_model, *_, new_model = odd.models()
    ModelStore(spark, str(tmp_path)).save(old_model)
    loaded_model = ModelStore(spark, str(tmp_path)).load()
    ModelStore(spark, str(tmp_path)).overwrite(new_model)
    assert ModelStore(spark, str(tmp_path)).load().model_id == new_model.model_id
    assert tuples(loaded_model.vectors) == tuples(old_model.vectors)


def test_load_ignores_partially_written_model(spark, odd, tmp_path):
    store, (old_model, *_, new_model) = ModelStore(spark, str(tmp_path)), odd.models()
    with pytest.raises(ModelNotFound, match="no saved model"):
        store.load()
    store.save(old_model)
    failing_model = replace(
        new_model,
        vectors=new_model.vectors.selectExpr(
            f"{FAILING_COLUMN_EXPR} as word", "vector"
        ),
    )
    with pytest.raises(PySparkException, match="made to fail"):
        store.save(failing_model)
    assert store.load().model_id == old_model.model_id


@pytest.mark.parametrize("part", ["vectors", "network"])
def test_load_raises_when_model_files_are_missing(spark, odd, tmp_path, part):
    store = save_version(spark, odd.newest_model(), str(tmp_path))
    for path in list_data_files(f"{store.current_version().path}/{part}"):
        path.unlink()
    with pytest.raises(ModelNotFound, match="incomplete"):
        store.load()


def test_scratch_path_is_under_session_shared_dir(spark):
    assert new_scratch_path(spark, "test").startswith(session.get_shared_dir(spark))


def test_checkpoints_are_cleaned_up_on_application_exit(tmp_path):
    script = f"""
from pyspark.sql import SparkSession
from linesift.session import checkpoint
settings = {{"spark.ui.enabled": "false", "spark.checkpoint.dir": "{tmp_path}"}}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
assert checkpoint(spark.range(5)).count() == 5
spark.range(5).checkpoint()
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=REPO_ROOT, check=True, capture_output=True
    )
    assert (
        len(list_data_files(tmp_path)) == 1
    ), "only the caller's own checkpoint may stay"


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_DIR", "spark.linesift.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_shared_dir(spark)


def test_embedded_database_falls_back_to_parquet_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    assert isinstance(
        open_database(spark, get_embedded_location(spark, tmp_path)), ParquetDatabase
    )
