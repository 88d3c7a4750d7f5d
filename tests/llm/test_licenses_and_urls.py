from glucoflow.llm import licenses, urls


def test_licences(spark):
    texts = {
        1: (None, 0, [], []),
        2: ("CC-BY; cc by cc\nBY x", 7, [0, 2, 4], ["cc-by"]),
        3: ("Écc by. All\u00a0rights reserved, ALL rights--reserved", 7, [4], None),
        4: ("This is licensed under the GNU General Public License, version 3.", 11, [6], ["gpl", "gpl-3"]),
        5: ("Licensed under CC BY-NC 4.0.", 7, [2], ["cc-by", "cc-by-nc"]),
        6: ("Permission is hereby granted, free of charge, to any person obtaining a copy", 13, [], ["mit"]),
        7: ("SPDX-License-Identifier: Apache-2.0", 6, [], ["apache-2"]),
        8: ("accept the generals who reserved", 5, [], []),
        9: ("Released\nunder GPL v3", 4, [], ["gpl-3"]),
        10: ("available under CC0", 3, [], ["cc0"]),
        11: ("Published under Creative Commons Attribution", 5, [], ["cc-by"]),
        12: ("It is in the public-\ndomain", 6, [], ["public-domain"]),
        13: ("WITHOUT WARRANTY OF ANY KIND", 5, [], ["no-warranty"]),
        14: ("No part may be reproduced without permission.", 7, [], ["proprietary"]),
        15: ("Licensed under Creative Commons Attribution-NonCommercial-No Derivatives", 8, [], ["cc-by-nc-nd"]),
        16: ("CC Zero license", 3, [], ["cc0"]),
        17: ("Expat licence; PSF licence", 4, [], ["mit", "python"]),
        19: ("Copyright (c) 2020 Acme Corp", 5, [], ["copyright"]),
        20: ("copyright 2019, 2020", 3, [], ["copyright"]),
        21: ("copyright law of 1909", 4, [], []),
        18: ("Licensed under the Common Development and Distribution License", 8, [], ["cddl"]),
    }
    docs = spark.createDataFrame([(k, t[0], "x") for k, t in texts.items()], "doc_id long, text string, labels string")
    for r in licenses.scan_licenses(docs).collect():
        _, words, starts, labels = texts[r.doc_id]
        assert (r.n_words, sorted(p.start for p in r.phrases)) == (words, starts), r
        assert labels is None or r.labels == labels, r
        assert (r.score > 0) == bool(r.labels)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
    assert len(licenses.signature_rules()) > 200


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("a.b", "/x", "block"), ("a.b", "/x", "allow")]
    cases = {
        "http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://m.example.com/de/?#": ("m.example.com", "/de/", "example.com/de/", "block"),
        "x://c.a.b/xyz/://": ("c.a.b", "/xyz/://", "a.b/x", "allow"),
        "no scheme": ("", "", None, "allow"),
        "h://" + "a." * 5000 + "net/" + "b/" * 5000: ("a." * 5000 + "net", "/" + "b/" * 5000, "net/", "block"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in cases for _ in range(2)], "url string, rule string")
    got = urls.judge_urls(pages, spark.createDataFrame(rules, urls.SCHEMA)).collect()
    assert len(got) == 2 * len(cases)
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)
    assert {r.verdict for r in urls.judge_urls(pages, spark.createDataFrame([], urls.SCHEMA)).collect()} == {"allow"}
