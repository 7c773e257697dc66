"""Synthetic input tables for tests. All names, addresses and corrupted texts are fictitious.

Each stream is skewed: one hot key, and one group of duplicates, holds about a third of its rows.
"""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 14, 21, 57, tzinfo=timezone.utc)
HAN = "数据流处理研究生命的𠛡"
EDGE_CASE_TEXTS = [
    "",
    "null",
    " aa",
    "aa ",
    "AA",
    "a,b",
    "a:1",
    '"q"',
    "back\\",
    "\\N",
    "two\nlines",
    "cr\rlf\r\n",
    "é",
    "e\u0301",
    "～",
    "🌿",
    "𠛡" * 255,
    "x" * 256,
]

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_TABLE_SCHEMAS = {
    "url_messages": {
        "msg_offset": _LONG,
        "topic_partition": _LONG,
        "ts": _TIME,
        "payload": pa.binary(),
    },
    "page_fetches": {
        "fetch_id": _LONG,
        "url": _TEXT,
        "fetched_at": _TIME,
        "http_status": _INT,
        "elapsed_ms": _INT,
        "redirect_to": _TEXT,
        "html": _TEXT,
    },
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
    "documents": {"doc_id": _LONG, "text": _TEXT, "lang": _TEXT},
    "lexicon": {"word": _TEXT, "frequency": _LONG, "edition": _TEXT},
    "stop_words": {"word": _TEXT},
    "labeled_sentences": {
        "sentence_id": _LONG,
        "sentence": _TEXT,
        "gold_words": pa.list_(_TEXT),
        "held_out": pa.bool_(),
    },
    "word_events": {"seq": _LONG, "ts": _TIME, "feed": _TEXT, "word": _TEXT},
    "word_cells": {
        "write_id": _LONG,
        "row_key": _TEXT,
        "col_family": _TEXT,
        "qualifier": _TEXT,
        "cell_value": _TEXT,
    },
    "sentence_events": {"seq": _LONG, "ts": _TIME, "feed": _TEXT, "sentence": _TEXT},
    "tick_settings": {"feed": _TEXT, "period_s": _INT},
    "person_records": {
        "seq": _LONG,
        "ts": _TIME,
        "id": _LONG,
        "name": _TEXT,
        "sex": _TEXT,
        "age": _TEXT,
    },
    "call_requests": {
        "request_id": _LONG,
        "ts": _TIME,
        "function_name": _TEXT,
        "arg": _TEXT,
        "reply_to": pa.struct({"host": _TEXT, "port": _INT}),
    },
    "call_results": {
        "result_id": _LONG,
        "request_id": _LONG,
        "ts": _TIME,
        "reply_ref": _TEXT,
    },
}


def at(seconds):
    """Convert seconds since the Unix epoch to a UTC datetime."""
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(seconds=seconds)


def create_arrow_table(table_name, rows):
    columns = _TABLE_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def create_df(spark, table_name, rows):
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(output_dir, tables):
    output_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables():
    rng = _RandomDataGenerator(7)
    words = ["aa", "bb", "cc", "dd", "数据"] * 6 + EDGE_CASE_TEXTS + [None]
    feeds = ["north", "south", "east", "North", "", None]
    ages = [
        "18",
        " 18 ",
        "+18",
        "018",
        "19",
        "-1",
        "128",
        "18.5",
        "",
        "２０",
        "18\n",
        "99999999999",
        None,
    ]
    counts = ["1", "2", "007", "9" * 18, "9" * 19, "1.5", " 3", "-4", "", None]
    ids = [None, *range(1 << 33, (1 << 33) + 20)]
    invalid_lexicon_words = [None, "", " 数据", "data", "数a"]
    requests = rng.requests(words)
    urls = [
        f"{rng.choice(['http', 'HTTPS'])}://{rng.choice(['a', 'B', 'b'])}.example:80/{n}"
        for n in range(25)
    ]
    urls += ["no scheme", "ftp://a.example/file", "http://c.example/\ufffd"]
    return {
        "word_events": rng.stream(
            1800, ("north", "aa"), lambda: (rng.choice(feeds), rng.choice(words))
        ),
        "sentence_events": rng.stream(
            300, ("north", "研究生命的 Data"), lambda: (rng.choice(feeds), rng.text())
        ),
        "person_records": rng.stream(
            200,
            (7, "aa", "man", "18"),
            lambda: (rng.choice(ids), *rng.choices(words, k=2), rng.choice(ages)),
        ),
        "tick_settings": [
            ("north", 10),
            ("south", 0),
            ("east", 7),
            ("North", None),
            ("", -5),
            ("unused", 10),
        ],
        "lexicon": [
            (
                word,
                rng.choice([None, -3, 0, 5, 40, 900]),
                rng.choice(["base", "base", "user"]),
            )
            for word in [rng.han(rng.choice([1, 2, 2, 2, 3, 3, 4])) for _ in range(90)]
            + invalid_lexicon_words
        ],
        "stop_words": [("的",), ("THE",), ("的",), ("",), (None,)],
        "labeled_sentences": [
            (sentence_id, *rng.labelled(), sentence_id % 4 == 0)
            for sentence_id in range(80)
        ],
        "word_cells": [
            (
                write_id,
                rng.choice([*words[20:-1], "unlogged"]),
                rng.choice(["cf", "cf", "meta"]),
                rng.choice(["word", "count", "note"]),
                rng.choice(counts),
            )
            for write_id in rng.sample(range(1000), 150)
        ],
        "page_fetches": rng.fetches(urls),
        "url_messages": rng.messages(urls),
        "pages": [
            (page_id, "http://a.example/", rng.choice([None, rng.html(), rng.html()]))
            for page_id in range(20)
        ],
        "documents": [
            (doc_id, rng.text(), rng.choice(["en", "de", None])) for doc_id in range(30)
        ],
        "call_requests": rng.with_copies(requests),
        "call_results": rng.with_copies(rng.results(requests)),
    }


class _RandomDataGenerator(random.Random):
    def time(self, progress):
        """Return an event time that advances with `progress`, with an outage, late events, window boundaries and nulls."""
        seconds = progress * 400 + (200 if progress > 0.5 else 0)
        seconds -= self.choices([0, 3, 40, 100, 300], [80, 10, 5, 2, 3])[0]
        seconds = self.choices([seconds, seconds // 1, seconds // 10 * 10], [4, 4, 1])[
            0
        ]
        return None if self.random() < 0.03 else START + timedelta(seconds=seconds)

    def stream(self, n_rows, hot_values, generate_values):
        rows = []
        for i in range(n_rows):
            progress = i / n_rows
            if 0.2 < progress < 0.7 and self.random() < 0.67:
                rows.append(
                    ((1 << 33) + 3 * i, START + timedelta(seconds=150), *hot_values)
                )
            else:
                rows.append(
                    ((1 << 33) + 3 * i, self.time(progress), *generate_values())
                )
        return rows

    def with_copies(self, rows):
        rows = list(rows)
        for duplicate in self.choices(rows, k=20) + [rows[3]] * (len(rows) // 2):
            rows.insert(self.randrange(len(rows)), duplicate)
        return rows

    def han(self, length):
        return "".join(self.choices(HAN, k=length))

    def text(self):
        fragments = ["，", " ", "The", "Ünï", "42", "ＡＢ", "\n", "🌿", "data"]
        body = "".join(
            self.han(self.randrange(9)) + self.choice(fragments)
            for _ in range(self.randrange(1, 6))
        )
        return self.choices([body, None, "", "...", self.han(150)], [30, 1, 1, 1, 1])[0]

    def labelled(self):
        words = [self.han(self.randint(1, 3)) for _ in range(self.randrange(6))]
        gold_words = self.choices(
            [words, None, words[:-1], [*words, ""], [*words, None]], [8, 1, 1, 1, 1]
        )[0]
        return "".join(words) + "。", gold_words

    def html(self):
        markup = [
            "<p>",
            "<p>",
            '<P title="a>b">',
            "</p>",
            "<b>",
            "</B>",
            "<br/>",
            "<div>",
            "<picture>",
            "&amp;lt;",
            "&nbsp;",
            "&#x6570;",
            "&lt;p&gt;",
            "<script>'<p>no</p>'</script>",
            "<!-- <p>no -->",
        ]
        return "<p>" + "".join(
            (self.text() or "") + self.choice(markup) for _ in range(self.randrange(8))
        )

    def fetches(self, urls):
        def make_redirect_row(fetch_id, target_id):
            return (
                fetch_id,
                f"http://r.example/{fetch_id}",
                START,
                302,
                5,
                f"http://r.example/{target_id}",
                None,
            )

        statuses = [200] * 6 + [204, 301, 404, None]
        rows = [
            (
                fetch_id,
                self.choice(urls),
                self.time(self.random()) or START,
                self.choice(statuses),
                self.choice([5, 5, 5, 10_000, 10_001, None]),
                self.choice([None, "http://gone.example/", *urls[:4]]),
                self.choices([self.html(), None, ""], [10, 1, 1])[0],
            )
            for fetch_id in self.sample(range(500), 70)
        ]
        redirect_chain = [
            make_redirect_row(fetch_id, fetch_id + 1) for fetch_id in range(600, 622)
        ]
        redirect_loop = [make_redirect_row(700, 701), make_redirect_row(701, 700)]
        return [
            *rows,
            *redirect_chain,
            *redirect_loop,
            (800, urls[0], START, 200, 5, None, "<p>数据 hot page"),
        ]

    def messages(self, urls):
        payloads = [url.encode() for url in urls]
        payloads += [
            None,
            b"",
            b" \x00" + payloads[1] + b"\n",
            b"http://c.example/\xe6\x96",
            b"a\xffb",
        ]
        payloads += [b"http:///", b"http://x"]
        payloads += [payloads[0]] * (len(payloads) // 2)
        offsets = [offset for offset in range(-70, 630) if self.random() < 0.95]
        rows = [
            (offset, partition, self.time((offset + 70) / 700), self.choice(payloads))
            for offset in offsets
            for partition in (0, 1)
        ]
        return self.with_copies(rows)

    def requests(self, words):
        function_names = ["test", "word_count", "window_count", "search"] * 4 + [
            "Test",
            " test",
            None,
        ]
        addresses = [
            {"host": "caller.example", "port": 1},
            {"host": None, "port": 2},
            None,
        ]
        rows = []
        for i in range(240):
            function_name = self.choice(function_names)
            arg = (
                self.choice([self.han(3), "DATA 数据", "the", None])
                if function_name == "search"
                else self.choice(words)
            )
            rows.append(
                (
                    (1 << 33) + i,
                    self.time(i / 240),
                    function_name,
                    arg,
                    self.choice(addresses),
                )
            )
        return rows

    def results(self, requests):
        rows = []
        for request_id, requested_at, *_ in requests + [requests[5]] * 100:
            for _ in range(self.choice([0, 1, 1, 1, 2])):
                sent_at = (requested_at or START) + timedelta(
                    seconds=self.choice([-1, 0, 0.25, 2, 30, 30.000001, 200])
                )
                correlation_id = self.choices([request_id, None, 5], [20, 1, 1])[0]
                rows.append(
                    (
                        len(rows),
                        correlation_id,
                        self.choices([sent_at, None], [20, 1])[0],
                        self.choice(["r/1", None]),
                    )
                )
        return rows
