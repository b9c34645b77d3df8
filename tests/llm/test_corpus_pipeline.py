"""All stages in a row, on made-up documents."""

import os

import corpus_pipeline
from meterlens import session

ENGLISH = "the river runs past the old mill and {} people walk there every morning before work begins in town number {}"
FRENCH = "la rivière passe devant le vieux moulin et {} personnes y marchent chaque matin avant le travail dans la ville {}"


def test_documents_pass_all_stages(spark, tmp_path):
    # Made-up documents: copies, a benchmark passage, a made-up key, odd and NULL texts.
    docs = [(i, (ENGLISH if i % 2 else FRENCH).format(i * 7919, i), "fr" if i % 2 == 0 else "en", "web", 100) for i in range(60)]
    docs += [(100 + i, docs[i][1], docs[i][2], "web", 100) for i in range(5)]
    docs += [(200, ENGLISH.format(1, 1) + " what is the tallest mountain on the small island of the sleeping giants", "en", None, 1)]
    docs += [(201, ENGLISH.format(2, 2) + ' api_key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"', "en", "web", 1), (202, None, None, None, None), (203, "", "en", "web", 0)]
    items = [(1, "What is the tallest mountain on the small island of the sleeping giants?"), (2, None)]
    tables = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    tables.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    folder = os.path.join(session.shared_root(spark).removeprefix("file:"), "meterlens")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before} == {"encoding"}
    assert len(found & set(range(60))) > 50 and 201 in found and not found & {100, 101, 102, 103, 104, 200, 202, 203}
    kept = corpus_pipeline.mask_secrets(spark, tables, str(tmp_path))
    assert kept.columns == tables.columns and kept.count() == len(docs)
    assert kept.where("doc_id = 201").first().text.endswith('api_key = "[SECRET]"')
    empty = tables.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, empty, str(tmp_path))
        assert result.count() == 0 and (name == "encoding" or result.columns == tables.columns)
