"""Licence scans by ordered signature rules, with DataFrame operations only.

A text is reduced to lower-case words with single spaces. Each rule is a regular expression over them
with a keyword that must occur, so that most rules never run; texts without any hint of a licence are
not reduced at all. A detection is dropped if one of the same or a higher priority contains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
#: A word in a text whose A-Z are still in upper case.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, with their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Label, keyword and name of each licence, as it reads without punctuation; the name always contains the keyword.
NAMES = (
    ("gpl-2", "2", r"(?:gnu )?(?:gpl|general public licen[cs]e)(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-3", "3", r"(?:gnu )?(?:gpl|general public licen[cs]e)(?: version| v)? ?v?3(?: 0)?"),
    ("gpl", "g", r"(?:gnu )?(?:gpl|general public licen[cs]e)"),
    ("lgpl", "l", r"(?:gnu )?(?:lgpl|(?:lesser|library) general public licen[cs]e)(?: version| v)? ?v?[23]?(?: [01])?"),
    ("agpl", "a", r"(?:gnu )?(?:agpl|affero general public licen[cs]e)(?: version| v)? ?v?3?(?: 0)?"),
    ("gfdl", "f", r"(?:gnu )?(?:gfdl|free documentation licen[cs]e)"),
    ("mit", "mit", r"(?:mit|mit x11)"),
    ("mit", "expat", r"expat"),
    ("apache-2", "apache", r"apache(?: software)?(?: licen[cs]e)?(?: version| v)? ?v?2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)?"),
    ("bsd-2", "bsd", r"(?:bsd 2 clause|simplified bsd|2 clause bsd)"),
    ("bsd-3", "bsd", r"(?:bsd 3 clause|new bsd|modified bsd|3 clause bsd)"),
    ("bsd", "bsd", r"bsd"),
    ("isc", "isc", r"isc"),
    ("mpl", "m", r"(?:mpl|mozilla public licen[cs]e)(?: version| v)? ?[12]?(?: [01])?"),
    ("epl", "e", r"(?:epl|eclipse public licen[cs]e)(?: version| v)? ?[12]?(?: 0)?"),
    ("eupl", "eu", r"(?:eupl|european union public licen[cs]e)"),
    ("cddl", "cddl", r"cddl"),
    ("cddl", "common", r"common development and distribution licen[cs]e"),
    ("artistic", "artistic", r"(?:the )?artistic"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("boost", "boost", r"boost(?: software)?"),
    ("python", "python", r"(?:python software foundation|python)"),
    ("python", "psf", r"psf"),
    ("openssl", "openssl", r"openssl"),
    ("postgresql", "postgresql", r"postgresql"),
    ("ofl", "o", r"(?:ofl|(?:sil )?open font licen[cs]e)"),
    ("odbl", "o", r"(?:odbl|open database licen[cs]e)"),
    ("odc-by", "o", r"(?:odc by|open data commons attribution)"),
    ("cc0", "cc", r"(?:creative commons )?(?:cc0|cc zero)(?: 1 0)?"),
    ("cc-by-nc-nd", "nd", r"(?:cc|creative commons) by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "sa", r"(?:cc|creative commons) by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "nc", r"(?:cc|creative commons) by nc(?: [1-4] [05])?"),
    ("cc-by-sa", "sa", r"(?:cc|creative commons) by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "nd", r"(?:cc|creative commons) by nd(?: [1-4] [05])?"),
    ("cc-by", "by", r"(?:cc|creative commons) by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "deriv", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "alike", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "commercial", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "alike", r"creative commons attribution share ?alike"),
    ("cc-by-nd", "deriv", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by", "attribution", r"creative commons attribution"),
)

#: Verbs that name a licence without calling it one.
GIVEN = r"(?:released|distributed|published|available|provided|covered|reusable) under"

#: How texts speak of a licence, and each way's priority; ``{}`` is the name. Each has "licence" or ``GIVEN``.
WAYS = (
    (3, r"spdx licen[cs]e identifier {}"),
    (3, r"licen[cs]ed (?:to you )?under (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?"),
    (3, GIVEN + r" (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{}(?: licen[cs]e)?"),
    (2, r"(?:subject to|governed by|see|read|under) (?:the )?(?:terms of )?(?:the )?{} licen[cs]e"),
    (2, r"licen[cs]e {}"),
    (1, r"{} licen[cs]e"),
    (1, r"{} licen[cs]ed"),
)

#: Notices that name no licence: priority, label, keyword, expression.
NOTICES = (
    (1, "reserved", "reserved", r"(?:all|some) rights(?: are)? reserved"),
    (1, "copyright", "copyright", r"copyright(?: c)?(?: [12][0-9]{3})+(?: by)?"),
    (2, "public-domain", "domain", r"(?:dedicated to|released into|in|placed in) the public domain"),
    (2, "no-warranty", "warrant", r"without (?:any )?warrant(?:y|ies)(?: or conditions)? of any kind"),
    (2, "proprietary", "permission", r"(?:may not be (?:copied|reproduced|distributed)|no part may be reproduced) without (?:prior )?(?:written )?permission"),
    (2, "mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    (2, "bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    (2, "isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
)

#: What a text must contain, as written, for any phrase or rule to match.
HINT = "(?i)" + "|".join(dict.fromkeys(["licen[cs]e", *[x.replace(" ", WORD.replace("^", "")) for x in (GIVEN, *[p for p, _ in PHRASES])], *[key for _, _, key, _ in NOTICES]]))


def signature_rules() -> list[tuple[int, str, str, str]]:
    """All rules as ``(priority, label, keyword, expression)``: each name in each way, and the notices."""
    return [(p, label, key, way.format(name)) for label, key, name in NAMES for p, way in WAYS] + list(NOTICES)


def _places(words: Column, expression: Column) -> Column:
    """Matches of an expression in `` word word … `` as ``(start, end)`` in words: marks around each
    match end up on its first and last word."""
    marked = F.regexp_replace(words, F.concat(F.lit(" ("), expression, F.lit(")(?= )")), F.lit(" \u0001$1\u0002"))
    split = F.split(F.substring(marked, F.lit(2), F.length(marked)), " ")
    numbered = F.filter(F.transform(split, lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: x.w.contains("\u0001") | x.w.contains("\u0002"))
    at = lambda mark: F.transform(F.filter(numbered, lambda x: x.w.contains(mark)), lambda x: x.i)
    return F.when(marked.contains("\u0001"), F.zip_with(at("\u0001"), at("\u0002"), lambda s, e: F.struct(s.alias("start"), (e + 1).alias("end"))))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, phrases, labels, score)`` for every row.

    ``phrases`` lists the places of the fixed phrases as ``(start, end, label)`` in words from 0, and
    ``labels`` the distinct labels of phrases and surviving detections, sorted. ``score`` is the highest
    priority among detections over the highest there is, and 0 without any. A null text is empty.
    """
    rules = F.array(*[F.struct(F.lit(p).alias("priority"), F.lit(a).alias("label"), F.lit(k).alias("key"), F.lit(e).alias("rule")) for p, a, k, e in signature_rules()])
    text = F.coalesce(text_col, F.lit(""))
    lower = F.translate(F.regexp_replace("text", f"[{SEPARATORS.replace('x60', 'x40')}\\x5B-\\x60]+", " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.select("id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"), F.when(F.col("text").rlike(HINT), F.concat(F.lit(" "), F.trim(lower), F.lit(" "))).alias("words"))
    named = lambda places, *more: F.transform(F.coalesce(places, F.array().cast("array<struct<start:int,end:int>>")), lambda x: F.struct(x.start.alias("start"), x.end.alias("end"), *more))
    phrases = F.flatten(F.array(*[named(F.when(F.col("words").contains(f" {p} "), _places(F.col("words"), F.lit(p))), F.lit(a).alias("label")) for p, a in PHRASES]))
    fitting = F.filter(rules, lambda r: F.col("words").contains(r.key))
    found = F.flatten(F.transform(fitting, lambda r: named(_places(F.col("words"), r.rule), r.priority.alias("priority"), r.label.alias("label"))))
    rows = rows.select("id", "n_words", F.when(F.col("words").isNotNull(), phrases).alias("phrases"), F.when(F.col("words").isNotNull(), found).alias("found"))
    # Containing detections come first, so one is dropped if an earlier one of its priority or more reaches its end.
    ordered = F.array_sort(F.transform("found", lambda x: F.struct(x.start, -x.end, -x.priority, x.label.alias("label"))))
    start = F.struct(F.array(F.lit(0), F.lit(0), F.lit(0)).alias("ends"), F.array().cast("array<string>").alias("labels"), F.lit(0).alias("top"))

    def fold(done: Column, x: Column) -> Column:
        end, priority = -x.col2, -x.col3
        ends = F.transform(done.ends, lambda e, i: F.when(i < priority, F.greatest(e, end)).otherwise(e))
        return F.when(F.get(done.ends, priority - 1) >= end, done).otherwise(F.struct(ends.alias("ends"), F.array_union(done.labels, F.array(x.label)).alias("labels"), F.greatest(done.top, priority).alias("top")))

    kept = F.when(F.size("found") > 0, F.aggregate(ordered, start, fold))
    none = F.array().cast("array<string>")
    rows = rows.select("id", "n_words", F.coalesce("phrases", F.array().cast("array<struct<start:int,end:int,label:string>>")).alias("phrases"), kept.alias("kept"))
    return rows.select(
        F.col("id").alias(id_col),
        "n_words",
        "phrases",
        F.array_sort(F.array_union(F.transform("phrases", lambda x: x.label), F.coalesce("kept.labels", none))).alias("labels"),
        (F.coalesce("kept.top", F.when(F.size("phrases") > 0, 1).otherwise(0)) / 3.0).alias("score"),
    )
