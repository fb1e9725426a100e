from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from smeltery.errors import SmelteryError, WriteRejectedError
from smeltery.journal import Journal
from smeltery.storage import materialize, get_shared_folder, tidying
from tests.support import assert_rows_equal


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file_path] = materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_cleanup_removes_only_files_created_in_its_scope_and_thread(spark):
    existing_df = materialize(spark.range(1), "earlier")
    files_before = set(get_shared_folder(spark).names())
    with pytest.raises(KeyError), tidying(), ThreadPoolExecutor(1) as pool:
        outer_df = materialize(existing_df, "outer")
        other_thread_df = pool.submit(materialize, existing_df, "beside").result()
        with tidying():
            materialize(outer_df, "inner")
        assert_rows_equal(outer_df, (0,))
        raise KeyError
    [remaining_name] = set(get_shared_folder(spark).names()) - files_before
    assert remaining_name.startswith("beside")
    assert_rows_equal(existing_df.union(other_thread_df), (0,), (0,))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SmelteryError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_journal_entries_are_write_once(home):
    journal = Journal(home.location / "journal", "text string")
    assert_rows_equal(journal.read())
    assert journal.add("a", [{"text": "é\n\u2028"}]) and not journal.add(
        "a", [{"text": "other"}]
    )
    assert journal.get("a") == [{"text": "é\n\u2028"}] and journal.get("b") == []
    assert_rows_equal(journal.read(), ("é\n\u2028",))


def test_concurrent_writers_get_unique_sequence_numbers(home):
    journal = Journal(home.location / "journal", "number int")
    with ThreadPoolExecutor(8) as pool:
        sequence_numbers = pool.map(
            journal.add_next, [lambda number: [{"number": number}]] * 24
        )
    assert (
        sorted(sequence_numbers) == list(range(1, 25)) and journal.last_number() == 24
    )
    assert_rows_equal(journal.read(), *[(number,) for number in range(1, 25)])


def test_registers_partitioned_files_as_table(home, tmp_path):
    path = str(tmp_path / "it's a folder")
    df = home.spark.range(2).selectExpr("id", "int(id) AS part")
    df.write.parquet(path, partitionBy="part")
    assert_rows_equal(home.spark.table(home.register_files("t", path)), (0, 0), (1, 1))


def test_temp_files_from_failed_write_do_not_block_later_writes(home):
    (home.location / "t/_temporary/0/attempt").write_text(
        "half a file, made up for the test"
    )
    for mode, expected_count in [
        ("errorifexists", 1),
        ("append", 2),
        ("overwrite", 1),
        ("overwrite", 1),
    ]:
        assert (
            home.save(home.spark.range(1), "T", mode)
            and home.read("t").count() == expected_count
        )


def test_rejects_overwriting_data_not_registered_in_catalog(home):
    home.spark.range(3).write.parquet(str(home.location / "t"))
    with pytest.raises(WriteRejectedError):
        home.save(home.spark.range(1), "t", "overwrite")
    assert home.spark.read.parquet(str(home.location / "t")).count() == 3
