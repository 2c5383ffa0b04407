"""Shared passages between otherwise different texts.  All texts are made up for the test."""

from collections import defaultdict

from orderpulse.llm.line_dedup import repeated_chunks


def test_shared_passages_go_and_single_lines_stay(spark):
    own = lambda doc, n: [f"own {doc} {i}" for i in range(n)]
    rows, passages = [], {}
    for n in (12, 40):
        for k in range(150):
            shared = [f"shared {n} {k} {i}" for i in range(n)]
            for copy in (0, 1):
                doc = 1000 * n + 2 * k + copy
                passages[doc] = shared
                rows.append((doc, "\n".join(own(doc, 5 + k % 7) + shared + own(-doc, 4 + (k + copy) % 5))))
    got = {r.doc_id: r for r in repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    stayed = defaultdict(int)
    for doc, text in rows:
        lines, left = text.split("\n"), got[doc].text.split("\n")
        assert [x for x in left if x.startswith("own")] == [x for x in lines if x.startswith("own")]
        assert got[doc].n_removed == len(lines) - len(left)
        if doc % 2:
            stayed[doc // 1000] += sum(x in passages[doc] for x in left)
        else:  # the first copy loses nothing
            assert left == lines
    assert stayed[12] <= 0.1 * 12 * 150 and stayed[40] <= 0.03 * 40 * 150
