"""Verdicts on pages, and damage found in archive replicas."""

import os
import shutil

from pyspark.sql import functions as F

from stratus.llm import archive, urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}


def test_rules_hosts_and_reputation(spark):
    cases = {
        "https://WWW.Example.org/en/17?q#x": ("www.example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/es": ("example.org", "/es", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://a.com?u=b://c/d": ("a.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    spam = [(100 + i, "http://spam.test/x") for i in range(60)]
    fine = [(200 + i, f"http://good{i % 9}.test/x") for i in range(60)]
    pages = spark.createDataFrame([*enumerate(cases), *spam, *fine], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i < 150) for i, _ in [*spam[:50], *fine]], "page_id long, bad boolean")
    found = {r.page_id: tuple(r[1:]) for r in urls.judged_pages(spark, pages, outcomes, RULES).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
    assert {found[i][3] for i, _ in spam} == {"block"} and {found[i][3] for i, _ in fine} == {"allow"}
    unlabelled = urls.judged_pages(spark, pages, outcomes.limit(0), RULES)
    assert unlabelled.count() == len(found) and urls.judged_pages(spark, pages.limit(0), outcomes, RULES).count() == 0


def test_audit_names_the_damaged_records(spark):
    rows = [(i, f"http://x.test/{i}", f"<p>{i}</p>" * (i % 7)) for i in range(300)] + [(300, None, None)]
    folder, records = archive.write_archive(spark, spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2))
    copy = f"{folder}-copy"
    local = [f.removeprefix("file:") for f in (folder, copy)]
    shutil.copytree(*local)
    assert archive.damaged_records(spark, records, folder, copy).count() == 0
    hurt = records.where("page_id in (7, 250)").collect()
    alike = records.where("page_id = 100").first()
    for record, side in [*zip(hurt, local, strict=True), *((alike, side) for side in local)]:
        with open(f"{side}/{record.file}", "r+b") as file:
            file.seek(record.offset + 5)
            byte = file.read(1)
            file.seek(record.offset + 5)
            file.write(bytes([byte[0] ^ 1]))
    found = {(r.page_id, r.damaged) for r in archive.damaged_records(spark, records, folder, copy).collect()}
    assert found == {(hurt[0].page_id, "first"), (hurt[1].page_id, "second"), (100, "both")}
    for side in local:
        os.rename(f"{side}/{alike.file}", f"{side}/{alike.file}.lost")
    lost = {r.page_id for r in archive.damaged_records(spark, records, folder, copy).collect() if r.damaged == "both"}
    assert lost == {r.page_id for r in records.where(F.col("file") == alike.file).collect()}
    assert archive.damaged_records(spark, records.limit(0), folder, copy).isEmpty()
