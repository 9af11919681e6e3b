from collections import Counter

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, junk, prose


def test_applies_every_stage_to_corpus_with_edge_cases(spark, odd_documents, tmp_path):
    clean_rows = [
        (100 + n, prose(100 + n, lang=lang), lang, "abc"[n % 3], 500)
        for n, lang in enumerate(["north", "south"] * 60)
    ]
    junk_rows = [(300 + n, junk(n), "north", "a", 500) for n in range(30)]
    unknown_lang_row = (400, prose(0, lang="east"), None, "a", 500)
    near_duplicate_row = (401, clean_rows[0][1] + " kari", "north", "a", 500)
    extra_df = spark.createDataFrame(
        [*clean_rows, *junk_rows, unknown_lang_row, near_duplicate_row], DOCUMENT_SCHEMA
    ).coalesce(1)
    docs = odd_documents.unionByName(extra_df, allowMissingColumns=True)
    label_rows = [(row[0], int(row[0] < 300)) for row in (clean_rows + junk_rows)[::2]]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    id_counts_by_stage, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    quality_filtered, language_filtered, deduplicated, mixed, encoded = (
        id_counts_by_stage
    )
    assert not quality_filtered.keys() & {0, 1, 2, *(row[0] for row in junk_rows)}
    assert 400 in quality_filtered and 400 not in language_filtered
    assert language_filtered - deduplicated == Counter([21, 401])
    assert {None, *(row[0] for row in clean_rows)} <= deduplicated.keys()
    assert mixed.keys() <= deduplicated.keys() and max(mixed.values()) == 2
    assert encoded == mixed


def test_empty_corpus_returns_no_tokens(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
