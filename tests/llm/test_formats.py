"""Chat records and web archives survive a round trip (rows made up for the test)."""

import io

import pytest
from pyspark.sql import functions as F

from sparkdw.llm import chat, warc


def test_layouts_become_turns(spark):
    odd = "</s><s>user\n[INST] <\\s> <\\\\/s> \\n [/INST]<|end|>"
    schema = ("conv_id long, prompt string, completion string, instruction string, output string, system string, "
              "messages array<struct<role:string,content:string>>, conversations array<struct<`from`:string,value:string>>")
    rows = [
        (1, "p", odd, None, None, None, None, None),
        (2, None, None, "i", "o", "s", None, None),
        (3, None, None, None, None, None, [("user", odd), ("a\\n\nb", None)], None),
        (4, None, None, None, None, None, None, [("human", "h"), ("gpt", "")]),
        (5, None, None, None, None, None, None, None),
        (6, "p", None, None, "o", None, None, None),
    ]
    out = chat.formatted(chat.canonical_turns(spark.createDataFrame(rows, schema), but=("conv_id",)))
    text = chat.formatted_text(F.col("segments"))
    got = {r.conv_id: r for r in out.select("conv_id", "turns", chat.read_turns(text).alias("back"),
                                            chat.learned_text(F.col("segments")).alias("learned")).collect()}
    turns = {k: [tuple(t) for t in r.turns] if r.turns is not None else None for k, r in got.items()}
    assert turns == {1: [("user", "p"), ("assistant", odd)], 2: [("system", "s"), ("user", "i"), ("assistant", "o")],
                     3: [("user", odd), ("a\\n\nb", "")], 4: [("user", "h"), ("assistant", "")], 5: [], 6: None}
    assert all(got[k].back == got[k].turns for k in got)
    assert got[1].learned == odd and got[3].learned == ""


def test_archives(spark, tmp_path):
    long = "<p>é" * 400
    pages = [(1, "http://a/ b\r\nX: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(warc.with_revisits(table), f"file://{tmp_path}")
    rows = {r.page_id: r for r in warc.read_archives(files).collect()}
    assert {k: (r.payload_bytes, r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: (2000, "revisit", 2), 2: (2000, "response", None), 3: (5, "response", None),
        4: (5, "response", None), 5: (0, "response", None), 6: (0, "response", None)}
    assert rows[1].payload_digest == rows[2].payload_digest


def test_damaged_archives():
    record = warc.record_bytes(1, "http://a/", b"x" * 100_000, None, "2000-01-01T00:00:00Z")
    two = list(warc.read_records(io.BytesIO(record * 2), with_payload=True))
    assert [r["payload"] for r in two] == [b"x" * 100_000] * 2
    assert list(warc.read_records(io.BytesIO(b""))) == []
    with pytest.raises(warc.WarcError):
        list(warc.read_records(io.BytesIO(record[:-20])))
