"""Secret scans.  All credentials are made up for the tests."""

import hashlib
import random
import re

from orderpulse.llm import secrets

RANDOM = random.Random(3)


def made_up(n, letters="ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789"):
    return "".join(RANDOM.choices(letters, k=n))


def base_spans(text):
    """The fixed kinds, character by character as their rules say."""
    out = []
    for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text or "", re.A):
        out += [("assign", m.start(), m.end())] if len(m[1]) >= 6 else []
    for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)):
        out += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text or "") if len(m[0]) >= least]
    return sorted(out, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


TEXTS = [None, "", "nothing here", 'ünï token = "' + made_up(9) + '" end', "password: abc", "Secret=token:abcdefgh",
         "API_KEY='" + "0123456789abcdef" * 2 + "' x", "AKIA" + made_up(16, "ABC123") + " AKIA123", "to\u212Aen=abcdefg passwd==a=b=c=",
         "ab" * 11 + "g" + "ab" * 12, "x " * 100_000 + "token=" + made_up(8), "paſſword=abcdefgh"]


def test_fixed_kinds(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], 0), (3, TEXTS[3], 0)]
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert len(got) == len(rows)
    for row in got:
        text = TEXTS[3 if row.doc_id is None else row.doc_id]
        assert [tuple(s) for s in row.spans if s.kind != "novel"] == base_spans(text)
    assert sum(len(base_spans(t)) for t in TEXTS) == 7
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_random_values_are_found_and_names_are_not(spark):
    keys = [made_up(32) for _ in range(60)]
    code = ["def load(config):\n    client = connect_to_storage_v2(config)\n    Authorization: Bearer {}\n    return client",
            "private_value -> {}\nconnection_timeout_seconds_30 = 5"]
    rows = [(i, code[i % 2].format(key)) for i, key in enumerate(keys)]
    rows += [(100 + i, code[i % 2].format(f"connection_timeout_seconds_{i}")) for i in range(60)]
    rows += [(200 + i, f"the auth of storage_client_config{i} is kept") for i in range(60)]
    got = {r.doc_id: r.spans for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[:60]:
        assert [text[s.start:s.end] for s in got[i]] == [keys[i]]
    assert not any(got[i] for i in got if i >= 100)


def test_a_secret_in_many_copies_stays_new(spark):
    key = made_up(40)
    docs = spark.createDataFrame([(i, f"signature {key} of {i}") for i in range(300)], "doc_id long, text string")
    assert all(len(r.spans) == 1 for r in secrets.find_secrets(docs).collect())


def test_listed_findings(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in secrets.documents_secrets(spark, str(tmp_path)).collect():
        want = base_spans(TEXTS[row.doc_id])
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[0] == k for s in want) for k in secrets.KINDS[:3])
        listed = ",".join("%s:%d:%d" % s for s in want)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans == listed
