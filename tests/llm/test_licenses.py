import re

from hourcast.llm.licenses import scan_licenses, text_licenses


def test_inheritance(spark):
    # Made-up files.
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    rows = [("a/LICENSE", mit), ("a/b/c/one.py", "code\nmore code"), ("a/b/two.py", f"some code\n# {apache}\nmore"), ("a/b/c/LICENSE", apache),
            ("a/b/three.py", "the license of this house is under discussion"), ("x/y.py", "under the version of the work"), (None, mit), ("a/null.py", None),
            ("a/b/long.py", "word " * 30_000), ("ab/near.py", ""), ("a/b/three.py", "the license of this house is under discussion")]
    rows += [(f"x/{i}.py", f"text number {i}") for i in range(30)]
    files = spark.createDataFrame([(*r, "old") for r in rows], "path string, text string, license string")
    got = [(r.path, r.license, r.license_from) for r in scan_licenses(files).collect()]
    assert len(got) == len(rows) and sum(r[0] == "a/b/three.py" for r in got) == 2
    found = {p: (lic, place) for p, lic, place in got}
    assert found["a/LICENSE"] == ("MIT", "file") and found["a/b/two.py"] == ("Apache-2.0", "file") and found[None] == ("MIT", "file")
    assert found["a/b/c/one.py"] == ("Apache-2.0", "a/b/c") and found["a/b/three.py"] == found["a/null.py"] == found["a/b/long.py"] == ("MIT", "a")
    assert found["x/y.py"] == found["ab/near.py"] == (None, None)
    assert scan_licenses(files.limit(0)).count() == 0


def test_license_files_headers_and_tags(spark):
    # Made-up files around the standard wordings.
    mit = """Copyright (c) 2020 Some One

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
code"""
    files = {"m/LICENSE": (mit, "MIT"), "m/src/one.py": ("code", "MIT"), "g/one.py": (gpl, "GPL-3.0"), "g/two.py": ("code", None),
             "t/LICENSE": ("MIT License\n\nsome text", "MIT"), "v/COPYING": ("  GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nsome text", "GPL-2.0"),
             "a/LICENSE": ("   Apache License\n   Version 2.0, January 2004", "Apache-2.0"), "s/one.c": ("// SPDX-License-Identifier: MIT\ncode", "MIT"),
             "s/two.c": ("code", None), "s/three.c": ("/* SPDX-License-Identifier: GPL-2.0-only OR ISC */", "GPL-2.0 OR ISC"),
             "w/readme": ("All of our little tools here are released under the MIT License, so take what you like", "MIT")}
    rows = [(path, text) for path, (text, _) in files.items()] + [(f"x/{i}.py", f"text number {i}") for i in range(30)]
    found = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {p: found[p] for p in files} == {p: name for p, (_, name) in files.items()}


def test_notice_at_the_end_of_a_very_long_text(spark):
    long = "word " * 2_200_000 + "\nReleased under the MIT License"
    rows = [("a/long.txt", long), *((f"x/{i}.py", f"text number {i}") for i in range(30))]
    found = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["a/long.txt"] == "MIT" and found["x/1.py"] is None


def test_common_words_of_a_notice_are_no_match(spark):
    """Made-up German lines: one of their words is also the name of a license."""
    rows = [(f"{i}.txt", f"Haus {i} steht mit Garten\nund mit Hof") for i in range(300)]
    assert scan_licenses(spark.createDataFrame(rows, "path string, text string")).where("license is not null").count() == 0


def test_texts_with_notices(spark, data_root):
    names = {"Apache-2.0": "Apache License, Version 2.0", "MIT": "the MIT License", "GPL-3.0": "GNU General Public License, version 3", "CC-BY-NC-4.0": "CC BY-NC 4.0"}
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").selectExpr("'pages' kind", "page_id id", "html text")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").selectExpr("'documents' kind", "doc_id id", "text")
    expected = {(r.kind, r.id): {n for n, notice in names.items() if re.search(re.escape(notice), r.text or "")} for r in pages.union(docs).collect()}
    rows = text_licenses(spark, f"{data_root}/sf0.1").collect()
    own = {(r.kind, r.id): r.license for r in rows if r.license_from == "file"}
    assert len(rows) == len(expected) and own.keys() == {i for i, found in expected.items() if found} and all(own[i] in expected[i] for i in own)
