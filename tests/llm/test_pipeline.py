"""The corpus pipeline from made-up documents to a stream, and its stages on odd ids and scripts."""

import corpus_pipeline
from plantao.llm.decontaminate import drop_contaminated
from plantao.llm.quality import keep_good
from plantao.llm.simhash import drop_near_duplicates
from tests.llm.samples import PASSAGE, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _key int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, f"s{n % 3}", len(t or ""), n) for n, (i, t) in enumerate(rows)], SCHEMA)


def texts(df):
    return sorted((r.doc_id or 0, r.text) for r in df.collect())


def test_stages_keep_documents_without_ids(spark):
    good, other = prose(1, 90), prose(2, 90)
    leak, junk = f"{prose(3, 60)} {PASSAGE}", "same " * 120
    docs = frame(spark, [(None, good), (None, junk), (None, leak), (None, other), (4, other), (4, junk), (5, prose(5, 90)),
                         (None, good)])
    assert texts(keep_good(docs)) == sorted([(0, good), (0, leak), (0, other), (4, other), (5, prose(5, 90)), (0, good)])
    assert texts(drop_near_duplicates(docs)) == sorted(
        [(0, good), (0, leak), (4, other), (4, junk), (5, prose(5, 90))])
    bench = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    assert texts(drop_contaminated(docs, bench)) == sorted(
        (r.doc_id or 0, r.text) for r in docs.collect() if r.text != leak)


def test_quality_reads_scripts_without_spaces(spark):
    sentence = "我们今天去公园散步，天气很好，大家都很高兴。"
    chinese = "".join(sentence[i % 7:] + sentence[:i % 11] for i in range(60))
    docs = frame(spark, [(1, chinese), (2, "短文。"), *((i, prose(i, 80)) for i in range(3, 20))])
    assert {r.doc_id for r in keep_good(docs).collect()} == {1, *range(3, 20)}


def test_whole_pipeline(spark, tmp_path):
    """Of a near copy, a leak, junk and personal data only the last stays, masked.  The address is made up."""
    rows = [(i, prose(i, 100)) for i in range(20)]
    rows += [(30, rows[3][1]), (31, f"{prose(31, 80)} {PASSAGE}"), (32, "same " * 120), (None, prose(33, 100)),
             (34, f"{prose(34, 80)} write to made.up@example.org now")]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stream = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in stream} <= {*range(20), 34, None} and len({r.doc_id for r in stream}) > 15
    by_id = {i: t for i, t in rows}
    for r in stream:
        assert r.text == by_id[r.doc_id].replace("made.up@example.org", "[EMAIL]")
