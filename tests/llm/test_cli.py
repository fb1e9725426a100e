import numpy as np
from tokenizers import Tokenizer

from smeltery.llm.cli import main
from smeltery.storage import get_shared_folder
from tests.llm.support import get_new_result_labels, generate_text
from tests.support import assert_rows_equal, create_df


def test_chained_commands_convert_pages_to_packed_sequences(
    spark, tmp_path, tokenizer_path
):
    story = generate_text("story", 30)
    question = generate_text("question", 30)
    rows = [
        (n, f"//{n}.example", f"<p>{text}") for n, text in enumerate([story, question])
    ]
    folder = str(tmp_path / "pages")
    benchmark_path = str(tmp_path / "benchmark")
    create_df(spark, "page_id bigint, url string, html string", *rows).write.parquet(
        folder
    )
    create_df(spark, "item_id bigint, text string", (1, question)).write.parquet(
        benchmark_path
    )
    existing_names = get_shared_folder(spark).names()
    for command, *options in [
        ["extract"],
        ["decontaminate", "--benchmark", benchmark_path],
        ["pack", "--tokenizer", tokenizer_path, "--end-id", "7"],
    ]:
        source, folder = folder, str(tmp_path / command)
        assert main([command, source, folder, *options]) == 0
    [sequence] = spark.read.parquet(folder).collect()
    token_ids = np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens].tolist()
    assert token_ids == [*Tokenizer.from_file(tokenizer_path).encode(story).ids, 7]
    assert get_new_result_labels(spark, existing_names) == []


def test_invalid_requests_report_errors_without_side_effects(spark, tmp_path, capsys):
    existing_path = str(tmp_path / "numbers")
    missing_path = str(tmp_path / "new")
    spark.range(1).write.parquet(existing_path)
    for source, target, expected_error in [
        (existing_path, existing_path, "already exists"),
        (missing_path, missing_path, "no parquet file"),
        (existing_path, missing_path, "doc_id"),
    ]:
        assert main(["passages", source, target]) == 1
        assert expected_error in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]
    assert_rows_equal(spark.read.parquet(existing_path), (0,))
