"""A document corpus made ready for training, in five stages.

Language identification drops texts without a clear language, near-duplicate groups keep
one document, documents with benchmark passages go, secrets are masked, and what is left
is encoded. Each stage takes ``(spark, docs, tables_dir)`` and returns its result unwritten;
written to the shared folder, it is the next stage's ``docs``. All but the last return the
columns of ``documents``.

A stage writes only what it decided: ids to drop, or secrets to mask. These small tables go
to ``decisions`` and must stay until the stage's result is written; ``run`` removes them.
Document ids must be unique.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from meterlens.llm import byte_bpe, common, decontamination, language, secret_scan, simhash
from meterlens.session import Scratch, materialize


def keep_clear_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, decisions: Scratch | None = None) -> DataFrame:
    """Drop documents whose language can't be told."""
    samples = language.language_samples(docs)
    found = language.identify_language(docs, samples, limits=language.learn_limits(docs, samples))
    return found.where("NOT lang_rejected").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str, decisions: Scratch | None = None) -> DataFrame:
    """Of each near-duplicate group, keep the document with the smallest id."""
    with Scratch(spark) as scratch:
        groups = simhash.near_duplicate_groups(docs, scratch)
        others = groups.where("doc_id <> component_id").select("doc_id")
        others = (decisions or Scratch(spark)).materialize(others, "near_duplicate_ids")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str, decisions: Scratch | None = None) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    with Scratch(spark) as scratch:
        found = decontamination.find_contamination(docs, common.load(spark, tables_dir, "benchmark"), scratch)
        hit = (decisions or Scratch(spark)).materialize(found.where("n_hit > 0").select("doc_id"), "contaminated_ids")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str, decisions: Scratch | None = None) -> DataFrame:
    """Replace secrets by a mark; no document goes."""
    with Scratch(spark) as scratch:
        found = (decisions or Scratch(spark)).materialize(secret_scan.scan(docs, scratch).where("is_secret"), "secrets")
    return secret_scan.redact(docs, found)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str, decisions: Scratch | None = None) -> DataFrame:
    """Token ids of each document, with the first character of each token."""
    return byte_bpe.encode_texts(docs, common.tokenizer_file(byte_bpe.RANKS), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. At most two stages' tables exist at once."""
    docs, before = common.load(spark, tables_dir, "documents"), None
    with ExitStack() as tables:
        for name, stage in STAGES[:-1]:
            now = tables.enter_context(Scratch(spark))
            with Scratch(spark) as decisions:
                docs = now.materialize(stage(spark, docs, tables_dir, decisions), name)
            if before:
                before.remove()
            before = now
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, tables_dir), name)
