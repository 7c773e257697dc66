"""Tests for the HTTP and Kafka sources. HTTP responses are faked; no connection is opened."""

import io
import time
from http.client import HTTPConnection

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import at, write_tables
from wordtide.operators.pages import get_current_pages
from wordtide.plans.web import live_page_fetch
from wordtide.sinks.batch_log import BatchLog
from wordtide.sources.http import Connector, LiveWebClient
from wordtide.sources.kafka import as_url_messages
from wordtide.sources.tables import read_table


def make_fake_connector(responses, request_log=None):
    """Return a connector class that serves raw `responses` by path and appends requested paths to `request_log`, if set."""

    class SlowStream(io.BytesIO):
        def read1(self, size):
            time.sleep(0.05)
            return super().read1(size) or b"."

    class FakeSocket:
        def sendall(self, request):
            path = request.split()[1].decode()
            self.answer = responses[path]
            if request_log:
                with request_log.open("a") as file:
                    file.write(f"{path}\n")

        def makefile(self, mode):
            if isinstance(self.answer, Exception):
                raise self.answer
            return (SlowStream if b"Trickle" in self.answer else io.BytesIO)(
                b"HTTP/1.1 " + self.answer
            )

        def settimeout(self, seconds):
            pass

        def close(self):
            pass

    class FakeConnector(Connector):
        def connect(self, scheme, host, port):
            connection = HTTPConnection(host, port)
            connection.sock = FakeSocket()
            return connection

    return FakeConnector


def test_fetch_stores_responses_and_errors_for_downstream_stages(
    spark, tmp_path, folder
):
    gbk_page = "<meta charset=gbk><p>数据"
    responses = {
        "/a%20b?q=%E6%95%B0": b"200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<p>caf\xe9",
        "/gbk": b"200 OK\r\nContent-Type: text/html\r\n\r\n" + gbk_page.encode("gbk"),
        "/file": b"200 OK\r\nContent-Type: application/pdf\r\n\r\n%PDF",
        "/moved": b"301 Moved\r\nLocation: /new\r\n\r\n",
        "/new": b"302 Found\r\nLocation: ftp://site.example/\r\n\r\n",
        "/loop": b"302 Found\r\nLocation: loop\r\n\r\n",
        "/missing": b"404 Not Found\r\nContent-Type: text/html; charset=no-such\r\n\r\n<p>gone",
        "/slow": b"200 OK\r\nServer: Trickle\r\n\r\n",
        "/stalled": b"200 OK\r\nServer: Trickle",
        "/huge": b"200 OK\r\n\r\n" + b"x" * 101,
        "/silent": TimeoutError(),
        "/reset": ConnectionResetError("by peer"),
    }
    paths = [
        "/a b?q=数",
        "/gbk",
        "/gbk",
        "/file",
        "/moved",
        "/loop",
        "/missing",
        "/slow",
        "/silent",
        "/reset",
        ":port/",
    ]
    paths += ["/stalled", "/huge", "/new"]
    payloads = [
        *(f"http://site.example{path}".encode() for path in paths),
        b"file:///etc/hostname",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "url_messages": [
                (offset, 0, None, payload) for offset, payload in enumerate(payloads)
            ]
        },
    )

    def fetch():
        fetch_options = {
            "timeout_s": 1,
            "max_page_bytes": 100,
            "connector_class": make_fake_connector(responses),
        }
        return live_page_fetch(spark, data_dir, folder.path, **fetch_options)

    stored_rows = collect_sorted_rows(
        fetch().select("url", "http_status", "redirect_to", "html", "error")
    )
    assert [
        (url.removeprefix("http://site.example"), *rest) for url, *rest in stored_rows
    ] == [
        ("/a b?q=数", 200, None, "<p>café", None),
        ("/file", 200, None, None, None),
        ("/gbk", 200, None, gbk_page, None),
        ("/huge", 200, None, None, "too_large"),
        ("/loop", 302, "http://site.example/loop", None, None),
        ("/missing", 404, None, "<p>gone", None),
        ("/moved", 301, "http://site.example/new", None, None),
        ("/new", 302, "ftp://site.example/", None, None),
        ("/reset", None, None, None, "ConnectionResetError: by peer"),
        ("/silent", None, None, None, "timeout"),
        ("/slow", 200, None, None, "timeout"),
        ("/stalled", None, None, None, "timeout"),
        (
            ":port/",
            None,
            None,
            None,
            "ValueError: Port could not be cast to integer value as 'port'",
        ),
    ]
    first_run_ids = {
        fetch_id
        for (fetch_id,) in collect_sorted_rows(
            read_table(spark, folder.path, "page_fetches").select("fetch_id")
        )
    }
    assert fetch().select("fetch_id").distinct().count() == 2 * len(stored_rows)
    current_pages = collect_sorted_rows(
        get_current_pages(read_table(spark, folder.path, "page_fetches")).select(
            "fetch_id"
        )
    )
    assert len(current_pages) == 2 and current_pages[0][0] > max(first_run_ids)


def messages(paths):
    return [
        (offset, 0, None, f"http://site.example{path}".encode())
        for offset, path in enumerate(paths)
    ]


def test_interrupted_crawl_resumes_from_last_commit(
    spark, tmp_path, folder, monkeypatch
):
    def append_and_fail(*args, original_append=BatchLog.append):
        original_append(*args)
        raise OSError("made-up failure")

    responses = {f"/{i}": b"200 OK\r\n\r\n" for i in range(6)}
    request_log = tmp_path / "requests"
    data_dir = write_tables(tmp_path, {"url_messages": messages(responses)})
    fetch_options = {
        "urls_per_commit": 3,
        "connector_class": make_fake_connector(responses, request_log),
    }
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(BatchLog, "append", append_and_fail)
        live_page_fetch(spark, data_dir, folder.path, **fetch_options)
    assert 0 < len(request_log.read_text().split()) < 6
    assert live_page_fetch(spark, data_dir, folder.path, **fetch_options).count() == 6
    assert sorted(request_log.read_text().split()) == list(responses)


def test_enforces_per_host_connection_limit(spark):
    responses = {f"/{i}": b"200 OK\r\nServer: Trickle" for i in range(8)}
    client = LiveWebClient(
        timeout_s=0.2,
        connections_per_host=2,
        connector_class=make_fake_connector(responses),
    )
    urls_df = spark.createDataFrame(
        [(f"http://site.example{path}",) for path in responses], "url STRING"
    )
    start_times = [
        fetched_at
        for (fetched_at,) in collect_sorted_rows(
            client.request(urls_df).select("fetched_at")
        )
    ]
    assert all(
        (third - first).total_seconds() >= 0.19
        for first, third in zip(start_times, start_times[2:])
    )


def test_kafka_records_are_converted_to_url_messages_schema(spark, odd_data):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    messages_df = as_url_messages(
        spark.createDataFrame(
            [(None, b"http://a.example/", "urls", 3, 17, at(5))], schema
        )
    )
    assert messages_df.dtypes == read_table(spark, odd_data, "url_messages").dtypes
    assert collect_sorted_rows(messages_df) == [(17, 3, at(5), b"http://a.example/")]
