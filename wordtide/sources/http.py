"""HTTP client for downloading pages in bulk."""

import io
import re
import socket
import ssl
import time
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from urllib.parse import quote, urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtide.functions.numbers import hash_bucket
from wordtide.functions.urls import FETCH_TIMEOUT_MS, extract_host
from wordtide.session import repartition_for_work
from wordtide.sources.crawl import NOT_FOUND, RESPONSE_SCHEMA, WebClient

_HEADERS = {
    "User-Agent": "wordtide",
    "Accept": "text/html, application/xhtml+xml, text/*;q=0.5",
}
_PAGE_CONTENT_TYPES = re.compile(r"text/.*|application/(.*\+)?xml")
_DECLARED_CHARSET = re.compile(rb"<meta[^>]+charset=[\"']?([\w-]+)", re.IGNORECASE)
_URL_SAFE_CHARS = "%/:?@!$&'()*+,;=[]"
_PAGES_PER_BATCH = 64


class Connector:
    """Connection factory for one task. Subclass it for proxies, allow-lists or rate limits."""

    def __init__(self, timeout_s: float):
        self.timeout_s = timeout_s
        self._tls = ssl.create_default_context()

    def connect(self, scheme: str, host: str, port: int | None) -> HTTPConnection:
        if scheme == "https":
            return HTTPSConnection(
                host, port, timeout=self.timeout_s, context=self._tls
            )
        return HTTPConnection(host, port, timeout=self.timeout_s)


@dataclass(frozen=True)
class LiveWebClient(WebClient):
    """Sends real HTTP requests, each with a total timeout of `timeout_s`. Failures are reported in `error`.

    Each host's URLs are hashed into `connections_per_host` buckets (the `lane` column), and each bucket is
    fetched sequentially, which limits per-host concurrency across the cluster. To bound task memory, a body
    over `max_page_bytes` produces the error 'too_large'. Materialize the responses before using them,
    because recomputing the DataFrame repeats the downloads.
    """

    timeout_s: float = FETCH_TIMEOUT_MS / 1000
    connections_per_host: int = 8
    threads: int = 16
    max_page_bytes: int = 16 << 20
    connector_class: type[Connector] = Connector

    def request(self, urls: DataFrame) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(RESPONSE_SCHEMA))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            connector = self.connector_class(self.timeout_s)
            with ThreadPoolExecutor(self.threads) as pool:
                for batch in batches:
                    for start in range(0, len(batch), _PAGES_PER_BATCH):
                        groups = defaultdict(list)
                        for row in batch.slice(start, _PAGES_PER_BATCH).to_pylist():
                            groups[row["lane"]].append(row["url"])
                        results = pool.map(
                            lambda grp: [self._fetch(url, connector) for url in grp],
                            groups.values(),
                        )
                        yield pa.RecordBatch.from_pylist(
                            [response for grp in results for response in grp], schema
                        )

        bucket = F.xxhash64(
            extract_host(F.col("url")),
            hash_bucket(self.connections_per_host, F.lit("lane"), "url"),
        )
        # Sort by URL hash so that each batch of pages spans many buckets and keeps the threads busy.
        df = repartition_for_work(
            urls.select("url", bucket.alias("lane")), "lane"
        ).sortWithinPartitions(F.hash("url"))
        return df.mapInArrow(fetch_partition, RESPONSE_SCHEMA)

    def _fetch(self, url: str, connector: Connector) -> dict:
        record = {"url": url, "fetched_at": datetime.now(timezone.utc)}
        start_time = time.monotonic()
        try:
            parts = urlsplit(url)
            target = quote(
                (parts.path or "/") + (f"?{parts.query}" if parts.query else ""),
                _URL_SAFE_CHARS,
            )
            connection = connector.connect(
                parts.scheme, parts.hostname or "", parts.port
            )
            connection.response_class = partial(
                _get_response_with_deadline, start_time + self.timeout_s
            )
            try:
                connection.request("GET", target, headers=_HEADERS)
                with connection.getresponse() as response:
                    record["http_status"] = response.status
                    if 300 <= response.status < 400 and response.headers["Location"]:
                        record["redirect_to"] = urljoin(
                            url, response.headers["Location"]
                        )
                    elif _PAGE_CONTENT_TYPES.fullmatch(
                        response.headers.get_content_type()
                    ):
                        body = response.read(self.max_page_bytes + 1)
                        is_size_ok = len(body) <= self.max_page_bytes
                        record.update(
                            {"html": _decode_body(body, response)}
                            if is_size_ok
                            else {"error": "too_large"}
                        )
            finally:
                connection.close()
        except TimeoutError:
            record["error"] = "timeout"
        except socket.gaierror:
            record["error"] = NOT_FOUND
        except (OSError, HTTPException, ValueError) as exc:
            record["error"] = f"{type(exc).__name__}: {exc}"
        return {**record, "elapsed_ms": int((time.monotonic() - start_time) * 1000) + 1}


class _DeadlineReader(io.RawIOBase):
    """Enforces one deadline across all reads, so a server cannot keep a request open by sending bytes slowly."""

    def __init__(
        self, source: io.BufferedIOBase, connected: socket.socket, deadline: float
    ):
        self._source = source
        self._socket = connected
        self._deadline = deadline

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if (remaining_s := self._deadline - time.monotonic()) <= 0:
            raise TimeoutError
        self._socket.settimeout(remaining_s)
        chunk = self._source.read1(len(buffer))
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def close(self) -> None:
        self._source.close()
        super().close()


def _get_response_with_deadline(
    deadline: float, connected: socket.socket, **request
) -> HTTPResponse:
    response = HTTPResponse(connected, **request)
    response.fp = io.BufferedReader(_DeadlineReader(response.fp, connected, deadline))
    return response


def _decode_body(body: bytes, response: HTTPResponse) -> str:
    charset_match = _DECLARED_CHARSET.search(body)
    charset = response.headers.get_content_charset() or (
        charset_match[1].decode() if charset_match else "utf-8"
    )
    try:
        return body.decode(charset, "replace")
    except LookupError:
        return body.decode("utf-8", "replace")
