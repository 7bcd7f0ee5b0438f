import json
from dataclasses import replace
from unittest.mock import Mock

import pytest

from hazeworks.schemas import LOCATIONS_RAW, SENSOR_PAGES, Table
from hazeworks.session import is_single_process, using_settings
from hazeworks.sources import archives, scratch, tables
from hazeworks.sources.files import SharedPath
from hazeworks.sources.warehouse import Warehouse
from tests.support import get_file_mtimes, frame, sorted_tuples, stopped_at, tuples

NUMBERS = Table(
    "numbers",
    {"n": "int", "word": "string"},
    key=("n",),
    dated_by="make_date(2024, 1 + int(n / 10), 1 + n % 10)",
)
NOTES = Table("notes", {"word": "string"})

# Synthetic strings that a misconfigured CSV writer or reader would corrupt.
TRICKY_TEXTS = [
    " padded ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "back\\slash\\",
    '\\"',
    "#µg/m³",
]


def make_numbers_df(spark, word, *values):
    return frame(spark, NUMBERS, [{"n": value, "word": word} for value in values])


def test_read_extract_resolves_columns_by_name_and_numbers_rows_in_file_order(
    spark, tmp_path
):
    csv_dir = tmp_path / "stations.csv"
    csv_dir.mkdir()
    header = "is_mobile,other,location_id,state\n"
    (csv_dir / "b.csv").write_text(header + "False,x,3,Goa\n" + ",,4,\n" * 9)
    (csv_dir / "a.csv").write_text(header + "True,x,17.0,NA\n")
    extract_df = tables.read_extract(spark, str(csv_dir), LOCATIONS_RAW)
    assert extract_df.columns == ["location_id", "is_mobile", "state", "line_no"]
    assert tuples(extract_df.orderBy("line_no"))[:2] == [
        (17, True, None, 1),
        (3, False, "Goa", 2),
    ]


def test_missing_input_or_required_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="locations_raw"):
        tables.read_table(spark, str(tmp_path), LOCATIONS_RAW)
    (tmp_path / "a.csv").write_text("state\nGoa\n")
    with pytest.raises(ValueError, match="location_id"):
        tables.read_extract(
            spark, str(tmp_path / "a.csv"), LOCATIONS_RAW, ["location_id"]
        )


def test_read_page_files_reads_one_response_per_file(spark, tmp_path):
    page_dir = tmp_path / "fetch_id=4" / "location_id=9" / "page=1"
    page_dir.mkdir(parents=True)
    (page_dir / "reply.json").write_text('{\n"results": []}')
    pages_df = tables.read_page_files(
        spark, str(tmp_path), SENSOR_PAGES, page_limit=100
    )
    assert tuples(pages_df.drop("fetched_at")) == [
        (1, 4, 9, 1, 100, 200, '{\n"results": []}')
    ]


def test_read_archive_supports_json_arrays(spark, tmp_path):
    (tmp_path / "old.json").write_text(
        json.dumps([{"a": {"b": 1}}, {"a": None}], indent=2)
    )
    restored_df = archives.read_archive(
        spark, str(tmp_path), "a struct<b:int>", as_arrays=True
    )
    assert tuples(restored_df) == [({"b": 1},), (None,)]


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    assert scratch.new_scratch_path(spark, "x").startswith(
        scratch.get_checkpoint_folder(spark)
    )
    cluster_session = Mock(
        **{"conf.get.return_value": "hdfs:///shared", "sparkContext.master": "yarn"}
    )
    assert scratch.get_checkpoint_folder(cluster_session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    unset_conf = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    cluster_session = Mock(**unset_conf, **{"sparkContext.master": master})
    assert not is_single_process(cluster_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(cluster_session)


def test_scratch_cleanup_deletes_only_files_staged_inside_context(spark):
    retained_df = scratch.stage_to_parquet(spark.range(3), "kept")
    with scratch.released(spark):
        (temp_file,) = scratch.stage_to_parquet(
            spark.range(1, numPartitions=1), "passing"
        ).inputFiles()
    assert not SharedPath(spark, temp_file).exists() and retained_df.count() == 3


def test_using_settings_restores_previous_config(spark):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "2", "made.up": "1"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("made.up", None) is None


def test_create_table_is_idempotent(spark, warehouse):
    with warehouse.change() as txn:
        txn.create(NUMBERS)
        assert tuples(txn.read(NUMBERS)) == []
        txn.append(NUMBERS, make_numbers_df(spark, "a", 1))
    mtimes_before = get_file_mtimes(warehouse.root)
    with warehouse.change() as txn:
        txn.create(NUMBERS)
    assert tuples(warehouse.read(NUMBERS)) == [(1, "a")]
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(NUMBERS, make_numbers_df(spark, "old", 1, 11, 12))
    before = warehouse.snapshot()
    with warehouse.change() as txn:
        txn.upsert(NUMBERS, make_numbers_df(spark, "new", 12, 25))

    after = warehouse.snapshot()
    assert dict(tuples(after.read(NUMBERS))) == {
        1: "old",
        11: "old",
        12: "new",
        25: "new",
    }
    assert [folder[-10:] for folder in before.folders() & after.folders()] == [
        "2024-01-01"
    ]
    assert dict(tuples(before.read(NUMBERS))) == {1: "old", 11: "old", 12: "old"}


@pytest.mark.parametrize(
    ("period", "partitions"), [("day", 3), ("week", 2), ("month", 1)]
)
def test_first_commit_persists_partition_granularity(
    spark, tmp_path, period, partitions
):
    with Warehouse(spark, str(tmp_path), period).change() as txn:
        txn.create(NUMBERS)
    with Warehouse(spark, str(tmp_path)).change() as txn:
        txn.append(NUMBERS, make_numbers_df(spark, "old", 0, 1, 9))
        txn.upsert(NUMBERS, make_numbers_df(spark, "new", 1))
    assert len({folder.rpartition("=")[2] for folder in txn.folders()}) == partitions
    assert dict(tuples(txn.read(NUMBERS))) == {0: "old", 1: "new", 9: "old"}


def test_replace_partitions_with_empty_input_clears_partition(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(NUMBERS, make_numbers_df(spark, "a", 1, 11))
        txn.replace_partitions(NUMBERS, NUMBERS.empty(spark), ["2024-02-01"])
    assert tuples(warehouse.read(NUMBERS)) == [(1, "a")]


def test_failure_before_commit_leaves_tables_unchanged(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(NUMBERS, make_numbers_df(spark, "old", 1))
    with stopped_at(SharedPath, "rename"), warehouse.change() as txn:
        txn.overwrite(NUMBERS, make_numbers_df(spark, "new", 2))
        txn.append(NOTES, make_numbers_df(spark, "new", 2))
        txn.notes["done"] = True

    snapshot = warehouse.snapshot()
    assert tuples(snapshot.read(NUMBERS)) == [(1, "old")]
    assert not snapshot.has(NOTES) and snapshot.notes == {}


def test_stale_transaction_fails_after_concurrent_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as slow_txn:
        slow_txn.append(NOTES, make_numbers_df(spark, "slow", 1))
        with warehouse.change() as fast_txn:
            fast_txn.append(NOTES, make_numbers_df(spark, "fast", 1))
    assert tuples(warehouse.read(NOTES)) == [("fast",)]


def test_added_column_is_null_for_existing_rows(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(
            replace(NUMBERS, columns={"n": "int"}), make_numbers_df(spark, "dropped", 1)
        )
        txn.add_column(NUMBERS, "word")
        txn.add_column(NUMBERS, "word")
        txn.append(NUMBERS, make_numbers_df(spark, "kept", 2).select("word", "n"))
    assert sorted_tuples(warehouse.read(NUMBERS)) == [(1, None), (2, "kept")]
