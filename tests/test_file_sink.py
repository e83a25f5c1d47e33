import hashlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from mediatally.sources import blobs
from mediatally.sources.blobs import load_files, save_files
from mediatally.sources.file_store import FileStore, UnsupportedStoreError
from tests.support import assert_same_rows, with_failing_task, collect_rows


def make_payloads(spark, contents):
    return spark.createDataFrame(
        list(contents.items()), "saved_path string, content binary"
    )


def read_stored_files(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_save_files_is_idempotent(spark, tmp_path):
    folder = tmp_path / "with space é [1]"
    contents = {"a/b.gz": b"raw", "empty": b""}
    payloads_df = make_payloads(spark, contents | {"skipped": None}).selectExpr(
        "array(struct(1 AS x)) AS `a.b`", "*"
    )
    expected_metadata = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    ]
    for _ in range(2):
        saved_df = save_files(payloads_df, str(folder))
        assert_same_rows(
            saved_df,
            [
                ([{"x": 1}], *row)
                for row in [*expected_metadata, ("skipped", None, None)]
            ],
        )
    assert read_stored_files(folder) == contents
    assert save_files(payloads_df.limit(0), str(folder)).isEmpty()


def test_failed_job_publishes_nothing_and_preserves_existing_files(spark, tmp_path):
    save_files(make_payloads(spark, {"7": b"old"}), str(tmp_path))
    with pytest.raises(Exception, match="stopped midway"):
        payloads_df = spark.range(200, numPartitions=20).selectExpr(
            "string(id) AS saved_path", "binary('new') AS content"
        )
        save_files(with_failing_task(payloads_df), str(tmp_path))
    assert {
        path: content
        for path, content in read_stored_files(tmp_path).items()
        if path[0] != "_"
    } == {"7": b"old"}


def test_only_committed_task_attempt_is_published_and_abort_removes_staged_files(
    tmp_path,
):
    def generate_batches(content, should_fail=False):
        yield pa.record_batch({"c0": ["a"], "content": [content]})
        if should_fail:
            raise InterruptedError

    writer = blobs._DraftWriter(FileStore(tmp_path.as_uri()), "job")
    with pytest.raises(InterruptedError):
        writer.write(generate_batches(b"half", should_fail=True))
    assert not read_stored_files(tmp_path)
    writer.write(generate_batches(b"of a lost executor"))
    writer.commit(
        [writer.write(generate_batches(b"of its retry")), writer.write(iter([]))]
    )
    ((_, staged_path),) = collect_rows(
        pa.parquet.read_table(tmp_path / "_drafts/job/accepted")
    )
    for _ in range(2):
        writer.store.publish(staged_path, "a")
    writer.abort([])
    assert read_stored_files(tmp_path) == {"a": b"of its retry"}


@pytest.mark.parametrize("path", ["../x", "a/../../x", "/x", "a\\b", "", "a/", None])
def test_rejects_path_traversal_and_invalid_paths(spark, tmp_path, path):
    with pytest.raises(ValueError, match="inside the output folder"):
        FileStore((tmp_path / "files").as_uri()).write(path, b"")
    with pytest.raises(Exception, match="inside the output folder"):
        save_files(
            make_payloads(spark, {"fine": b"", path: b""}).coalesce(1),
            f"{tmp_path}/files",
        )
    assert not read_stored_files(tmp_path)


def test_interrupted_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(InterruptedError), FileStore(tmp_path.as_uri()).create(
        "a"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not read_stored_files(tmp_path)


def test_saves_and_loads_files_through_mount(spark, tmp_path, mounted):
    saved_df = save_files(make_payloads(spark, {"a/b": b"1"}), f"{mounted}/out")
    assert read_stored_files(tmp_path) == {"out/a/b": b"1"}
    assert load_files(saved_df, f"{mounted}/out").first().content == b"1"


def test_save_files_works_from_another_session_and_thread(spark, tmp_path):
    payloads_df = make_payloads(spark.newSession(), {"a": b"1"})
    with ThreadPoolExecutor() as pool:
        assert (
            pool.submit(save_files, payloads_df, str(tmp_path))
            .result()
            .first()
            .byte_count
            == 1
        )


def test_unsupported_uri_scheme_is_rejected_before_tasks_run(spark):
    with pytest.raises(
        UnsupportedStoreError,
        match="ftp://host/files; the schemes that can are file, hdfs",
    ):
        save_files(
            with_failing_task(make_payloads(spark, {"a": b""})), "ftp://host/files"
        )


def test_store_options_are_read_from_session_config(spark):
    session = spark.newSession()
    # Dummy endpoint, used only in this test.
    session.conf.set(
        "spark.mediatally.store.s3.endpoint_override", "store.example.com:9000"
    )
    session.conf.set("spark.mediatally.store.s3.region", "eu-west-1")
    store = FileStore.at(session, "s3a://bucket/files")
    assert (
        store.uri
        == "s3://bucket/files?endpoint_override=store.example.com%3A9000&region=eu-west-1"
    )
    assert FileStore.at(spark, "s3a://bucket/files").uri == "s3://bucket/files"
