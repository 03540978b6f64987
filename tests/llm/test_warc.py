from __future__ import annotations

import hashlib
import io
import zipfile

from trafficpulse.llm import warc


def test_pages_survive_the_archives(spark, scratch):
    long = "é" * 700
    pages = [(1, "http://a", long, 0), (2, "http://b c", long, 0), (3, None, "short", 0), (4, "u", "short", 0), (5, "u", None, 0), (None, "u", long, 0), (2, "http://b c", long, 0)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, payload int")
    packages = warc.write_packages(table, f"{scratch}/archives").cache()
    rows = warc.read_packages(spark, packages).collect()
    digest = {i: hashlib.sha1((t or "").encode()).hexdigest() for i, _, t, _ in pages}
    assert sorted(((str(r.page_id), r.record_type, r.refers_to) for r in rows), key=str) == sorted(
        [("1", "revisit", 2), ("2", "response", None), ("2", "response", None), ("3", "response", None), ("4", "response", None), ("5", "response", None), ("None", "revisit", 2)], key=str
    )
    assert all(r.payload_digest == digest[r.page_id] for r in rows)
    texts = {r.page_id: r.payload.decode() for r in rows if r.record_type == "response"}
    assert texts == {2: long, 3: "short", 4: "short", 5: ""}
    assert warc.read_packages(spark, warc.write_packages(table.limit(0), f"{scratch}/none")).count() == 0


def test_members_of_a_package_with_wide_fields():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        with package.open("stored", "w", force_zip64=True) as member:
            member.write(b"payload")
        package.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        for i in range(66_000):  # more members than the short directory can count
            package.writestr(f"m{i}", b"")
    raw = data.getvalue()
    members = warc.zip_members(lambda at, n: raw[at : at + n], len(raw))
    at, n = members["stored"]
    assert raw[at : at + n] == b"payload" and "packed" not in members and len(members) == 66_001
