import hashlib
import re

import pytest
from costline.llm.corpus import read_table, select_texts
from costline.llm.trigram_index import MATCH_ALL, candidates, build_trigram_query
from tests.llm.corpora import table

# All credentials below are fake test data.
FAKE_SECRET_TEXTS = [
    "😀é PassWord = 'hunter22' and API_KEY:\"abc.def-123\" apikey=short",
    "token: token: abcdefgh, secret=12345 secret=123456",
    "token=" + "0a" * 12 + " secret=AKIA" + "X1" * 8,
    "AKIA" + "A" * 15 + " xAKIAAKIA" + "B" * 12 + " akia" + "C" * 16,
    "f" * 23 + " " + "e" * 24 + "G" + "1" * 60,
    "paſſword=notasecret toKen=notasecret İtoken=realvalue",
    "ghp_" + "Z" * 36 + " https://user:pw@example.com -----BEGIN RSA PRIVATE KEY-----",
    "xoxb-1234567890-test AIza" + "_" * 35 + " eyJmadeupXX.eyJmadeupXX.madeupXX",
    "passwd=abcdefg " * 5000,
]


def brute_force_scan(text, rules):
    spans = [
        (match.start(span_group), rule_index, rule.kind, match.end(span_group))
        for rule_index, rule in enumerate(rules)
        for span_group in [0 if rule.kind == "assign" else rule.group]
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_extracts_trigrams_from_regex():
    assert build_trigram_query(r"AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert build_trigram_query(r"ab_?c").trigrams() == {"abc", "ab_", "b_c"}
    for pattern in (r"[0-9a-f]+", r"abc|d", r"(abc)*", r"\p{L}abc"):
        assert build_trigram_query(pattern) == MATCH_ALL


def test_candidates_must_contain_all_trigrams_of_an_alternative(spark):
    documents = table(
        spark, [(1, "my TOKEN"), (2, "tok ken"), (3, "ken oke tok"), (4, "sec ret")]
    )
    actual = candidates(
        select_texts(documents), {"word": build_trigram_query("token|secret")}
    ).collect()
    assert sorted(row.row_key.doc_id for row in actual) == [1, 3]
