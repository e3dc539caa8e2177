"""Tests for JSON files read or written by multiple tasks. All documents, including the corrupt ones, are synthetic."""

import gzip
import json
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count_distinct

from tallybridge.plans.budget import scans
from tallybridge.plans.feeds import cache, year_cache
from tallybridge.sources import large_json
from tallybridge.sources.json_files import explode_record_texts
from tallybridge.sources.landing import land_files
from tallybridge.sources.large_json import list_files, split_files
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import Folder
from tests.brute_force.common import INVALID_JSON, get_nested, group_rows, parse
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.plans import LARGE_TABLE_CONF, session_settings
from tests.support.random_json import generate_json_texts
from tests.support.rows import make_indicator
from tests.support.tables import read_sorted_rows


def write_files(folder, contents):
    folder.mkdir()
    for index, content in enumerate(contents):
        path = folder / f"{index}.json"
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(path, (index + 1, index + 1))
    return str(folder)


def compute_expected_split(text, operation):
    document = parse(text)
    paths = [("data", operation), (operation,)] if operation else [()]
    record_lists = [
        records
        for path in paths
        if (records := get_nested(document, *path, kind=list)) is not None
    ]
    return (
        record_lists[0]
        if record_lists
        else ("not_json" if document is INVALID_JSON else "no_record_list", text)
    )


def collect_splits_by_file(spark, path, operation=None, **options):
    """Map each file index to its parsed records, or to (reason, content) if the file is unreadable."""
    folder = Folder(spark, path)
    chunks_df, unreadable_df = split_files(
        folder, list_files(folder), operation, **options
    )
    splits = {}
    for origin, rows in group_rows(
        explode_record_texts(chunks_df).sort("record_no").collect(),
        lambda row: row.origin,
    ).items():
        assert [(row.record_no, row.n_records) for row in rows] == [
            (n + 1, len(rows)) for n in range(len(rows))
        ]
        splits[int(Path(origin).stem)] = [json.loads(row.record_text) for row in rows]
    for origin, rows in group_rows(
        unreadable_df.sort("part_no").collect(), lambda row: row.origin
    ).items():
        splits[int(Path(origin).stem)] = rows[0].reason, "".join(
            row.content or "" for row in rows
        )
    return splits


@pytest.mark.parametrize(
    ("operation", "n_fragments"), [(None, 1), ("op", 1), ("op", 4), ("op", 10_000)]
)
def test_split_matches_python_parser_regardless_of_block_boundaries(
    spark, tmp_path, operation, n_fragments
):
    texts = [text for text in generate_json_texts(200, seed=n_fragments) if text]
    texts += [
        f'{{"data":{{"a":{first},"op":[{second},{first}]}},"op":[{second}]}}'
        for first, second in pairwise(texts[:80])
    ]
    texts += [
        "[1],",
        ",",
        "[]",
        '{"op":[1],"op":2}',
        '{"data":{"op":[1]},"data":0,"op":[2,3]}',
        "[" * 3000,
    ]
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": n_fragments,
        "spark.sql.files.openCostInBytes": "4k",
    }
    with session_settings(spark, settings):
        splits = collect_splits_by_file(
            spark, write_files(tmp_path / "files", texts), operation, block_bytes=1
        )
    assert [splits.get(n, []) for n in range(len(texts))] == [
        compute_expected_split(text, operation) for text in texts
    ]
    assert sum(isinstance(records, list) for records in splits.values()) > 10


def test_single_block_and_multi_block_splits_match(spark, tmp_path):
    bom = b"\xef\xbb\xbf"
    contents = [
        *generate_json_texts(40, seed=3),
        "",
        ",",
        "[1],",
        "[]",
        "[null,1,1]",
        '[\r\n"é",\r2]\n',
        b'["\xff",1]',
    ]
    contents += [bom, bom + b",", bom + b"[1,2]", bom + b"[1],", bom + bom + b"[1]"]
    path = write_files(tmp_path / "files", contents)
    single_block, mixed, multi_block = (
        collect_splits_by_file(spark, path, block_bytes=size)
        for size in (large_json.BLOCK_BYTES, 8, 1)
    )
    assert single_block == mixed == multi_block and single_block[len(contents) - 3] == [
        1,
        2,
    ]


def test_only_large_or_compressed_files_are_split_on_commas(spark, tmp_path):
    folder = Folder(
        spark,
        write_files(tmp_path / "files", [json.dumps([0] * 30), json.dumps([0] * 50)]),
    )
    (tmp_path / "files" / "2.json.gz").write_bytes(
        gzip.compress(json.dumps([0] * 500).encode())
    )
    fragments_df = large_json._read_fragments(
        folder, list_files(folder), block_bytes=100
    )
    assert collect_sorted_rows(fragments_df.groupBy("file_key").count(), "count") == [
        1,
        50,
        500,
    ]


def test_single_file_is_split_across_many_tasks(spark, tmp_path, monkeypatch):
    records = [
        {"n": n, "text": 'a,"b\\",[{' * (n % 50), "list": [n, {}]} for n in range(3000)
    ] + ["x," * 100_000]
    text = json.dumps(
        {"before": records[:900], "data": {"op": records}, "after": records[:900]},
        indent=2,
    )
    contents = [
        b"\xef\xbb\xbf" + text.encode(),
        text[:-1],
        text.encode().replace(b'"after"', b'"\xff"'),
    ]
    staged_dfs, original_stage = [], large_json.stage
    monkeypatch.setattr(
        large_json,
        "stage",
        lambda *args: staged_dfs.append(original_stage(*args)) or staged_dfs[-1],
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "128k",
        "spark.sql.files.openCostInBytes": "16k",
    }
    with session_settings(spark, small_partition_conf):
        splits = collect_splits_by_file(
            spark, write_files(tmp_path / "files", contents), "op"
        )
    assert (splits[0], splits[1], splits[2][0]) == (
        records,
        ("not_json", text[:-1]),
        "not_json",
    )
    [blocks_df] = [df for df in staged_dfs if "data" in df.columns]
    n_tasks, max_block_bytes = (
        blocks_df.groupBy("file_key")
        .agg(count_distinct("range_start"), F.max("block_bytes"))
        .first()[1:]
    )
    assert n_tasks > 12 and max_block_bytes < 140_000


def test_arrow_udf_receives_one_block_per_batch_when_task_reads_many(
    spark, tmp_path, monkeypatch
):
    records = [{"n": n, "text": "word " * 20} for n in range(80_000)]
    log_path = tmp_path / "batch_sizes"
    original_arrow_udf = arrow_udf

    def spy_arrow_udf(func, return_type):
        def log_batch_size(*columns: pa.Array) -> pa.Array:
            with log_path.open("a") as log_file:
                log_file.write(f"{columns[0].nbytes}\n")
            return func(*columns)

        return original_arrow_udf(log_batch_size, return_type)

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "64m"}):
        settings = spark.conf.getAll
        assert collect_splits_by_file(
            spark, write_files(tmp_path / "files", [json.dumps(records)])
        ) == {0: records}
        assert spark.conf.getAll == settings
    batch_sizes = [int(size) for size in log_path.read_text().split()]
    assert (
        max(batch_sizes) < 2 * large_json.BLOCK_BYTES
        and sum(batch_sizes) > 16 * large_json.BLOCK_BYTES
    )


def test_chunked_and_single_row_snapshots_give_same_scan_results(spark, tmp_path):
    records = [{"Vote_Code": f"V,{n}", "Q1Release": n / 2} for n in range(500)] + [
        None,
        7,
    ]
    contents = [
        {"data": {"centralOutturns": records}},
        {"centralOutturns": records[:3]},
        {"errors": ["no such year"]},
    ]
    input_dir = write_files(
        tmp_path / "files",
        [*map(json.dumps, contents), json.dumps(contents[0])[:-9], "{}"],
    )
    results = []
    for max_row_bytes in (10, 10**6):
        tables_dir, out_dir = (
            str(tmp_path / f"{name}{max_row_bytes}") for name in ("tables", "out")
        )
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
            land_files(
                spark,
                input_dir,
                tables_dir,
                kind="snapshot",
                operation="centralOutturns",
                max_row_bytes=max_row_bytes,
            )
        scanned = collect_sorted_rows(
            scans.outturn_snapshot_scan(spark, tables_dir, out_dir)
        )
        quarantined = read_sorted_rows(f"{out_dir}/quarantine", "file_id", "reason")
        results.append(
            (
                scanned,
                quarantined,
                collect_sorted_rows(cache.index_snapshots(spark, tables_dir)),
            )
        )
    assert (
        results[0] == results[1]
        and len(results[0][0]) == 505
        and len(results[0][1]) == 3
    )
    parts = read_sorted_rows(
        tmp_path / "tables10" / "landed_unreadable", "origin", "part_no", "content"
    )
    assert (
        "".join(content for *_, content in parts)
        == json.dumps(contents[2]) + json.dumps(contents[0])[:-9]
    )


def test_caches_each_year_once_as_indented_file_and_quarantines_corrupt_files(
    spark, data, out, table
):
    years = ["2024-2025"] * 1200 + ["2024/2025", "", None]
    rows = [
        make_indicator(fiscal_year=year, q1_reason=f' "é],\\\n{n}', q2_reason="")
        for n, year in enumerate(years)
    ]
    data_dir = data(indicator_projections=rows[::-1])
    with crashing(Folder, "rename", on_call=2):
        year_cache.year_snapshot_cache(spark, data_dir, out)
    [first_file] = Path(out, "cache").glob("*.json")
    original_mtime = first_file.stat().st_mtime_ns
    assert year_cache.year_snapshot_cache(spark, data_dir, out).count() == len(years)
    assert first_file.stat().st_mtime_ns == original_mtime

    *small_files, large_file = sorted(
        Path(out, "cache").glob("*.json"), key=lambda path: path.stat().st_size
    )
    document = json.loads(large_file.read_text())
    assert (
        large_file.read_text()
        == json.dumps(document, indent=2, ensure_ascii=False) + "\n"
    )
    assert [record["Row_ID"] for record in document["indicatorProjections"]] == list(
        range(4, 1204)
    )

    large_file.write_text(json.dumps({"data": document}))
    small_files[0].write_text(truncated := small_files[0].read_text()[:-3])
    small_files[1].write_text("")
    year_cache.year_snapshot_cache(spark, data_dir, out)
    assert (
        collect_sorted_rows(table("indicator_records"), "n_records")
        == [1] + [1200] * 1200
    )
    assert read_sorted_rows(f"{out}/quarantine", "content", "reason") == [
        ("", "not_json"),
        (truncated, "not_json"),
    ]


def test_year_is_cached_as_single_file_when_spark_splits_its_partition(
    spark, data, out
):
    rows = [
        make_indicator(fiscal_year="2024-2025", q1_reason=str(n**5))
        for n in range(5000)
    ]
    projections_df = read_table(
        spark, data(indicator_projections=rows), "indicator_projections"
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        year_cache.cache_years(projections_df, Folder(spark, out))
    [cache_file] = Path(out).glob("*.json")
    records = json.loads(cache_file.read_text())["indicatorProjections"]
    assert [record["Row_ID"] for record in records] == list(range(1, 5001))
