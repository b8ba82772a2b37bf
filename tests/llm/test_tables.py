"""Search, archives, url rules, chat formatting and fingerprints on small rows built here."""

import hashlib
import zlib

import numpy as np
from pyspark.sql import functions as F

from tillhouse.llm.chat import digest_conversations, fold_messages, format_conversations, read_turns
from tillhouse.llm.fingerprints import containment, fingerprint, likeness, merged, sketch
from tillhouse.llm.nearest import top_k, usable
from tillhouse.llm.url_rules import judge_urls, rules_table
from tillhouse.llm.warc import MAGIC, _member, _record, read_archives, write_archives


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    data = [(int(i), [float(x) for x in rng.integers(-3, 4, 6)]) for i in rng.integers(0, 250, 300)] + [(7, None), (8, [None]), (9, [float("nan")])]
    table = spark.createDataFrame(data, "vec_id long, vector array<double>").where(usable(F.col("vector")))
    got = sorted(map(tuple, top_k(table, F.col("vec_id") % 10 == 0, 4, shards=3).collect()))
    expected = []
    for i, (key, own) in enumerate(data[:300]):
        if key % 10 == 0:
            scores = sorted((-int(np.dot(own, v)), k) for j, (k, v) in enumerate(data[:300]) if j != i)
            expected += [(key, rank + 1, k, -s) for rank, (s, k) in enumerate(scores[:4])]
    assert got == sorted(expected)
    assert top_k(table.limit(0), F.lit(True), 4).collect() == []


def test_archives_round_trip(spark, tmp_path):
    copy = "same " * 400
    pages = [(1, "http://a/\r\n é", copy), (2, None, copy), (3, "u", copy), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (None, "u", "x" * 2000)]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path)
    got = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert len(got) == 7
    for key, _, html in pages:
        r, payload = got[f"<urn:page:{key}>"], (html or "").encode()
        assert (r.payload_length, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:3>") if key in (1, 2) else ("response", None))
        assert r.payload == (None if key in (1, 2) else payload)


def test_archives_in_tiny_splits_with_false_magic(spark, tmp_path, monkeypatch):
    # Stored, not compressed, so that the gzip magic really occurs inside the members.
    monkeypatch.setattr("tillhouse.llm.warc.LEVEL", 0)
    trap = MAGIC.decode("latin-1")
    records = [_record(i, "u", "0", None, None) .replace(b"Content-Length: 0\r\n\r\n", b"Content-Length: %d\r\n\r\n" % len(body) + body)
               for i in range(60) for body in [(f"{i}" * 50 + trap).encode("latin-1") * (i % 7)]]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warcs").write_bytes(b"".join(map(_member, records)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = {r.record_id: r.payload_length for r in read_archives(spark, str(tmp_path / "in"), payloads=False).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {f"<urn:page:{i}>": (len(f"{i}") * 50 + 3) * (i % 7) for i in range(60)}


def test_magic_in_the_headers_of_members(spark, tmp_path):
    # Made-up archives by other writers: the time stamp and the file name in a member's header hold the gzip magic.
    def member(i, time, name):
        record = _record(i, "u", "0", None, "x" * i)
        packer = zlib.compressobj(6, zlib.DEFLATED, -15)
        head = MAGIC + (b"\x08" if name else b"\x00") + time + b"\x00\x03" + (name + b"\x00" if name else b"")
        return head + packer.compress(record) + packer.flush() + zlib.crc32(record).to_bytes(4, "little") + len(record).to_bytes(4, "little")

    kinds = [(MAGIC + b"\x01", b""), (b"\x01" + MAGIC, MAGIC + b"a" + MAGIC * 2), (bytes(4), b"name" + MAGIC), (bytes(4), b"")]
    (tmp_path / "a.warcs").write_bytes(b"".join(member(i, *kinds[i % 4]) for i in range(80)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in (before, "300"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            got = {r.record_id: r.payload_length for r in read_archives(spark, str(tmp_path)).collect()}
            assert got == {f"<urn:page:{i}>": i for i in range(80)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_innermost_rule_wins(spark):
    rules = rules_table(spark, [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("org", "/x/", "block")])
    urls = {
        "http://b.org/": ("org/", "allow"), "http://A.org/x?q": ("a.org/x", "block"), "http://w.a.org/x/y/z#f": ("a.org/x/y", "allow"),
        "http://b.org/x/": ("org/x/", "block"), "http://aa.org/x": ("org/", "allow"), "http://org.com/": (None, "allow"),
        "http://a.org": (None, "allow"), "a.org/x": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    got = [(r.page_id, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()]
    assert sorted(got, key=str) == sorted([(i, *v) for i, v in enumerate(urls.values())] * 2, key=str)
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_deltas_edits_and_regenerations(spark):
    # Made-up chat events; the last texts imitate the template's own control strings.
    trick = r"\### user: </turn> \\ ok"
    events = [
        (1, 0, 1, "message", "user", "Hi"), (1, 1, 2, "delta", "assistant", "Hel"), (1, 1, 3, "delta", "assistant", "lo"),
        (1, 1, 4, "regenerate", "assistant", "Good"), (1, 1, 5, "delta", "assistant", " day"), (1, 2, 6, "message", "user", "old"),
        (1, 0, 7, "edit", "user", "Hey"), (1, 1, 8, "delta", "assistant", "Yes"), (1, 1, 9, "delta", "assistant", None),
        (2, 0, 1, None, "user", trick), (2, 1, 2, None, "assistant", trick),
    ]
    log = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    turns = {k: [] for k in (1, 2)}
    for r in sorted(fold_messages(log).collect()):
        turns[r.conv_id].append((r.role, r.text))
    assert turns == {1: [("user", "Hey"), ("assistant", "Yes")], 2: [("user", trick), ("assistant", trick)]}
    formatted = format_conversations(log)
    back = {r.conv_id: [tuple(t) for t in r.t] for r in formatted.select("conv_id", read_turns(F.col("formatted")).alias("t")).collect()}
    assert back == turns
    digest = {r.conv_id: r for r in digest_conversations(formatted).collect()}
    assert digest[2].loss_sha256 == hashlib.sha256(trick.encode()).hexdigest() and digest[2].loss_chars == len(trick)
    assert format_conversations(log.limit(0)).collect() == []


def test_sketches_estimate_shared_shingles(spark):
    words = [f"w{i}" for i in range(6000)]
    rows = [(" ".join(words), " ".join(words[:3000])), ("A b", " a  B\n"), ("", None), ("a", ""), ("x y z", "x y q")]
    table = spark.createDataFrame(rows, "a string, b string").select(sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b"))
    got = table.select(likeness(F.col("a"), F.col("b")), containment(F.col("b"), F.col("a")), fingerprint(F.col("a")) == fingerprint(F.col("b"))).collect()
    assert abs(got[0][0] - 0.5) < 0.06 and got[0][1] == 1.0 and not got[0][2]
    assert [(r[0], r[2]) for r in got[1:]] == [(1.0, True), (1.0, True), (0.0, False), (0.0, False)]


def test_merged_sketches_equal_the_sketch_of_all_shingles(spark):
    rows = []
    for n, m in ((10, 20), (200, 200), (250, 4), (2000, 30), (3, 900), (1500, 1500)):
        a, b = [f"a{i % 700}" for i in range(n)], [f"{'a' if i % 3 else 'b'}{i}" for i in range(m)]
        # Together with the shingles across the seam, both texts have those of the whole.
        rows.append((*map(" ".join, (a, b, a[-4:] + b[:4], a + b)), n >= 5 and m >= 5))
    names = ["a", "b", "seam", "whole"]
    table = spark.createDataFrame([r[:4] for r in rows if r[4]], names).select(*[sketch(F.col(c)).alias(c) for c in names])
    got = table.select(merged(merged(F.col("a"), F.col("b")), F.col("seam")).alias("merged"), "whole").collect()
    assert len(got) == 4 and all(r.merged == r.whole for r in got) and {r.whole.scale for r in got} == {1, 8}
