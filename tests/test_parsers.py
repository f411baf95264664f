"""Parsers at the edges of their formats; the texts are made up for these tests."""

from __future__ import annotations

import subprocess
import sys


from eventflow.functions.json_points import payload_elements
from eventflow.functions.strings import is_long_text, java_split
from eventflow.plans.clicks import register_url_split


def test_line_breaks_are_part_of_a_field(spark):
    df = spark.createDataFrame([("123\r",), ("123\n",), ("-12",), ("1 ",)], "s string")
    assert [r[0] for r in df.select(is_long_text("s")).collect()] == [False, False, True, False]
    words = spark.createDataFrame([("a b \r",), ("a  b  ",)], "s string").select(java_split("s", "[ ]"))
    assert [r[0] for r in words.collect()] == [["a", "b", "\r"], ["a", "", "b"]]
    name = register_url_split(spark)
    assert [r.word for r in spark.sql(f"SELECT * FROM {name}('a?b?\\r')").collect()] == ["a", "b", "\r"]


def test_payload_is_one_json_array(spark):
    good = ['[]', '[{"p": "p1"}]', ' [1, "x"] ']
    bad = [None, "", '"[1]"', "[{'p': 'p1'}]", "[1][2]", "[1],[2]", '{"p": 1}', "[1", "1",
           '[{"p": "p1"}]]', '[{"p": "p1"}]] junk', '[{"p": "p1"},NaN]', "[Infinity]", "[1]]x[[2]", "[1]]", '[1],"z":1}', '[1],"z":1,"b":[2]', "[1]}"]
    df = spark.createDataFrame([(k, p) for k, p in enumerate(good + bad)], "k int, p string")
    kept = {r.k for r in df.where(payload_elements("p").isNotNull()).select("k").collect()}
    assert kept == set(range(len(good)))


def test_word_count_prints_every_word(tmp_path):
    words = [f"w{k}" for k in range(120)]
    (tmp_path / "lines.txt").write_text(" ".join(words) + "\nw0 w1\n")
    done = subprocess.run([sys.executable, "-m", "eventflow", "wordcount", str(tmp_path / "lines.txt")], capture_output=True, text=True, check=True, timeout=300)
    counts = dict(line.split("\t") for line in done.stdout.splitlines() if "\t" in line)
    assert counts == {w: "2" if w in ("w0", "w1") else "1" for w in words}
