import pytest
import tiktoken
from corpus_rows import invented
from pyspark.sql import functions as F

import corpus_pipeline
from mortstat.llm import byte_bpe

#: Names that the stages' own results have.
CLASHING = ["lang_pred", "found_id", "content", "copy", "row", "kept", "key", "component_id", "size", "contaminated", "ids", "a.b"]


def _texts():
    """Made-up documents and the ids that each stage keeps of those that it is given."""
    item, long = invented(30, 1), invented(200, 2)
    near = [*long[:100], "changed", *long[101:]]
    return {
        1: " ".join(invented(50, 3)), 2: "12 + 3", 3: None, 4: " ".join(long), 5: "  ".join(long), 6: " ".join(near),
        7: " ".join(invented(20, 4) + item), 8: " ".join(invented(50, 5)), 9: "",
    }, " ".join(item)


def _folder(spark, scratch, rows):
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    table.select("*", *[F.lit("x").alias(c) for c in CLASHING]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("b1", _texts()[1])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return spark.read.parquet(f"{scratch}/documents.parquet")


def _rows(texts, lang="xx"):
    rows = [(i, t, None if i == 8 else lang, "s", len(t or "")) for i, t in texts.items()]
    return rows + [rows[0], (None, "no id", lang, "s", 5), (None, "no id", lang, "s", 5)]


@pytest.mark.parametrize("lang", ["xx", None])
def test_every_stage_keeps_the_right_documents_of_an_odd_table(spark, scratch, lang):
    docs = _folder(spark, scratch, _rows(_texts()[0], lang))
    expected = [{1, 4, 5, 6, 7, 8}, {1, 5, 6, 7, 8}, {1, 5, 7, 8}, {1, 5, 8}]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected):
        kept = stage(spark, docs, scratch).checkpoint()
        assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == ids
        docs = kept
    assert docs.count() == 3 and {r["lang"] for r in docs.collect()} == {lang}


def test_the_whole_pipeline_gives_token_ids(spark, scratch):
    texts = _texts()[0]
    _folder(spark, scratch, _rows(texts))
    known = {t: i for i, t in enumerate(byte_bpe.parse_ranks(byte_bpe.rank_file()))}
    reference = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    found = {r["doc_id"]: bytes(r["ids"]) for r in corpus_pipeline.run(spark, scratch).collect()}
    assert found == {i: b"".join(t.to_bytes(4, "little") for t in reference.encode_ordinary(texts[i])) for i in (1, 5, 8)}


def test_an_empty_table_passes_the_pipeline(spark, scratch):
    _folder(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_unlabelled_documents_stay_in_the_corpus(spark, scratch):
    texts = ["red house", None, "12 + 3", "", "дом", "家"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, scratch).collect()
    assert sorted(map(tuple, kept)) == [(0, "red house", None), (4, "дом", None), (5, "家", None)]


def test_repeated_rows_leave_one_copy(spark, scratch):
    rows = [(1, "a b"), (1, "a b"), (1, "a  b"), (2, "ab"), (2, "c"), (3, None), (3, None), (4, "é\n")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, kept string").repartition(3)
    kept = corpus_pipeline.drop_exact_copies(spark, docs, scratch).collect()
    assert sorted(map(tuple, kept)) == [(1, "a  b", "x"), (2, "c", "x"), (3, None, "x"), (4, "é\n", "x")]
