"""All secrets here are made up for the test."""

import itertools
import random
import string

from glucoflow.llm import secretscan

RANDOM = "q7Zp-Xk2vL9sWb4TnR8yHd3M"
TEXTS = {
    1: None,
    2: "",
    3: 'x Api_Key = "abc123" token: ab secret=',
    4: "AKIA" + "Q" * 15 + " AKIA" + "Q7" * 8,
    5: "é id " + "0a" * 12 + " and " + "0a" * 9,
    6: f"see {RANDOM} here",
    7: "123e4567-e89b-12d3-a456-426614174000 " + "AB12" * 10 + " internationalisation_of_everything_2_3",
    8: "ſecret=abcdefg toKen=abcdefg",
    9: "plain words " * 20000,
    10: f"{'0a' * 12}-{RANDOM}/{'0b' * 12} {'0a' * 12}-short",
}


def test_spans(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secretscan.secret_spans(docs).collect()}
    assert got == {
        1: [], 2: [], 3: [("assign", 2, 19)], 4: [("access", 20, 40)], 5: [("hex", 5, 29)],
        6: [("random", 4, 4 + len(RANDOM))], 7: [], 8: [("assign", 15, 28)], 9: [],
        10: [("hex", 0, 24), ("random", 25, 25 + len(RANDOM)), ("hex", 26 + len(RANDOM), 50 + len(RANDOM)), ("hex", 51 + len(RANDOM), 75 + len(RANDOM))],
    }
    assert secretscan.secret_spans(docs.limit(0)).count() == 0


def test_redaction_keeps_names_and_other_texts(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in TEXTS.items()], "doc_id long, text string, spans string")
    got = {r.doc_id: (r.text, r.spans) for r in secretscan.redact(docs).collect()}
    assert got[3] == ('x Api_Key = "[secret]" token: ab secret=', "x") and got[6][0] == "see [secret] here"
    assert all(got[k] == (TEXTS[k], "x") for k in (1, 2, 7, 9))
    assert got[10][0] == "[secret]-[secret]/[secret] [secret]-short"


def test_random_strings_with_few_digits_and_plain_names(spark):
    """Random strings need no digit; names in capitals or of many short parts aren't random."""
    random = ["qZpwXkHvLgsWbYTnRcyJdMfE", "xqzjvkwpfhgtbnmrdlcysqzk", "HqZpwX7vLgsWbYTnRcyJdMfE"]
    plain = ["MAX_CONNECTION_POOL_SIZE_LIMIT", "GL_TEXTURE_CUBE_MAP_POSITIVE_X", "getElementsByTagNameAndClass", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "a/b/c/d/e/f/g/h/i/j/k/l"]
    docs = spark.createDataFrame(list(enumerate(random + plain)), "doc_id long, text string")
    got = {r.doc_id: [s.kind for s in r.spans] for r in secretscan.secret_spans(docs).collect()}
    assert got == {k: ["random"] if k < len(random) else [] for k in got}


def test_names_of_code_and_paths_are_not_random():
    """Several hundred made-up names in the usual styles; nearly all random strings are still found."""
    tokens = secretscan._token_counter(secretscan.read_ranks())
    words = ["http", "server", "config", "utf8", "parser", "texture", "buffer", "x86", "queue", "index", "font", "scale", "json", "2d"]
    names = ["cpython/pull/112717/files/readme", "src/main/java/com/example/MyService", "_B32_DECODE_DOCSTRING", "12137_94301_58659_5867e+4", "0123456789abcdefABCDEF"]
    for some in itertools.islice(itertools.permutations(words, 5), 0, None, 2000):
        names += ["_".join(some).upper(), "-".join(some), "/".join(some), "".join(w.capitalize() for w in some), "/".join(map(str.capitalize, some))]
    assert len(names) > 500
    assert [n for n in names if secretscan.find_spans(n, tokens)] == []
    rng = random.Random(1)
    for letters in (string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "+/"):
        strings = ["".join(rng.choices(letters, k=24)) for _ in range(500)]
        assert sum(bool(secretscan.find_spans(s, tokens)) for s in strings) >= 495
