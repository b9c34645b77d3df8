"""Find secrets in texts and drop false alarms with a random forest.

Everything runs as Spark expressions and Spark's own forest. A regular expression finds
candidates: runs of at least 16 key characters, together with up to three words before
them, and whatever value is assigned to a credential name. Length, character transitions, dictionary coverage, the path
of the document and the neighbouring words describe a candidate to the forest, which
learns from labelled findings.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import common
from meterlens.session import Scratch, materialize

KEY = r"[A-Za-z0-9+/_\-]"
#: Where a run of at least 16 key characters ends, and such a run at the end of a piece. Lines
#: and other runs of one repeated character are no keys.
RUN_END = rf"(?!{KEY})(?<={KEY}{{16}})"
CANDIDATE = rf"(?<!{KEY})(?=[+/_\-]*+[A-Za-z0-9])(?!(.)\1*+\z){KEY}{{16,}}+\z"
LAST_WORDS = r"(?:\S+\s+){0,3}\S*\z"
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential|signature)"
#: A credential name with the sign that assigns a value to it, on one line, and the value: in
#: quotes up to the closing one, else up to a blank, a quote or the next name.
ASSIGNMENT = (
    r"(?i)(?:token|secret|passw(?:or)?d|passphrase|pwd|api.?key|access.?key|private.?key|auth(?:orization)?|bearer|credential|signature)"
    r"(?:s|[0-9]+|[_-][\w-]{0,40}|(?-i:[A-Z]\w{0,40}))?\\?[\"']?[ \t]{0,20}[=:]{1,2}>?[ \t]{0,20}(?:(?:bearer|basic)[ \t]+)?"
)
OPENING = r"(?:\\?[\"'])?"
VALUE = (
    r"(?:\\\"[^\"\r\n]+(?=\\\")|\"[^\"\r\n]*+(?:(?<=\\)\"[^\"\r\n]*+)*+(?=\")|'[^'\r\n]++(?=')"
    r"|[^\s\"'<>,;&=]++(?:[,;&=](?!\w{1,40}[=:])[^\s\"'<>,;&=]*+)*+)"
)
#: The password in an address such as ``scheme://name:password@host``.
LOGIN = r"://[^\s:/@\"'<>]*+:"
LOGIN_VALUE = r"[^\s/@\"'<>]++(?=@)"
VALUE_END = r"[.,;:=)\]}>\\|*]+\z"
ASSIGNED = r"(?i)[=:]>?\s*(?:(?:bearer|basic)\s+)?\\?[\"']?$"
HARMLESS_WORDS = r"(?i)(hash|commit|sha\d*|md5|checksum|digest|uuid|guid|revision|version|card|iban|phone|isbn|order|invoice)"
#: Words that mark placeholders, and parts of addresses and identifiers.
DICTIONARY = (
    "example sample dummy test demo fake your placeholder changeme redacted default insert here none null true false "
    "http https www com org net html index page image file user name mail version release build data table column"
).split()
SAMPLE_PATHS = r"(?i)(test|example|sample|fixture|docs?/|readme|mock)"
#: Letter pairs that are common in English, French, German and Spanish words: about four in
#: five pairs of a word, one in five of random letters.
WORD_PAIRS = (
    "ac ad ai al am an ar as at au be bi bl ca ce ch ci ck cl co ct da de di do ea ec ed ef ei el em en ep er es et eu ex fi "
    "fo ft ga ge gs ha he hi ho hr ht ia ic ie il im in io is it iv ke la le li ll lo lt lu ly ma me mo mp na nc nd ne ng no "
    "ns nt ob oc od oi om on op or os ot ou pa pe pl po pr pt qu ra re rg ri rn ro rr rs rt sc se si sp ss st su ta te th ti "
    "to tr ts tu ty tz ue ui ul um un ur us ut va ve wh wi xt za"
).split()
FEATURES = 13


def _text_key(doc_id: str, text: str) -> Column:
    """Joins findings to their text, also where ids are missing or repeated."""
    return F.xxhash64(doc_id, text)


def candidates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", path: str = "source") -> DataFrame:
    """One row per distinct candidate and context of a document: ``doc_id, text_key, path,
    candidate, before``.

    Texts are cut after each long run of key characters, so every such candidate ends a
    piece of its own, however close to the next. Values assigned to a credential name can
    have any length and characters; those that are a long run are not listed again. NULL
    texts have none. Identical rows count once.
    """
    runs = F.transform(F.split(text, RUN_END), lambda p: F.struct(p.alias("piece"), F.lit(False).alias("assigned")))
    values = F.regexp_extract_all(text, F.lit(ASSIGNMENT + VALUE), F.lit(0))
    values = F.concat(values, F.regexp_extract_all(text, F.lit(LOGIN + LOGIN_VALUE), F.lit(0)))
    values = F.transform(values, lambda p: F.struct(p.alias("piece"), F.lit(True).alias("assigned")))
    pieces = docs.select(
        F.col(doc_id).alias("doc_id"), _text_key(doc_id, text).alias("text_key"),
        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.inline(F.concat(runs, values)),
    )
    near = F.substring("piece", -(F.length("candidate") + 80), F.lit(80))
    found = pieces.where(F.col("assigned") | F.col("piece").rlike(CANDIDATE))
    head = F.regexp_extract("piece", f"^(?:{LOGIN}|{ASSIGNMENT}{OPENING})", 0)
    value = F.regexp_replace(F.substring("piece", F.length(head) + 1, F.length("piece")), VALUE_END, "")
    found = found.withColumn("candidate", F.when(F.col("assigned"), value).otherwise(F.regexp_extract("piece", CANDIDATE, 0)))
    found = found.where(~F.col("assigned") | (F.col("candidate") != "") & ~F.col("candidate").rlike(rf"^{KEY}{{16,}}+\z"))
    before = F.when(F.col("assigned"), head).otherwise(F.regexp_extract(near, LAST_WORDS, 0))
    return found.select("doc_id", "text_key", "path", "candidate", before.alias("before")).distinct()


def _word_share() -> Column:
    """The share of a candidate's letter pairs that are common in words."""
    common_pairs = F.regexp_count("candidate", F.lit(f"(?i)(?={'|'.join(WORD_PAIRS)})"))
    return common_pairs / F.greatest(F.lit(1), F.regexp_count("candidate", F.lit("(?=[A-Za-z]{2})")))


def describe() -> Column:
    """The forest's features of a candidate row, as an array of doubles."""
    size = F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / size

    rest = F.regexp_replace(F.lower("candidate"), "|".join(DICTIONARY), "")
    kinds = F.size(F.array_distinct(F.split("candidate", "")))
    return F.array(
        F.log(size.cast("double")), F.ln(kinds + F.lit(1.0)),
        share(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])"), share(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        share(r"(.)(?=\1)"), share(r"[0-9]"), share(r"[+/_=\-]"), share(r"[aeiouAEIOU]"),
        F.lit(1.0) - F.length(rest) / size, F.col("path").rlike(SAMPLE_PATHS).cast("double"),
        F.col("before").rlike(CREDENTIAL_WORDS).cast("double") - F.col("before").rlike(HARMLESS_WORDS).cast("double"),
        F.col("before").rlike(ASSIGNED).cast("double"), _word_share(),
    )


def certain_label() -> Column:
    """1 for a certain secret, 0 for a certain false alarm, else NULL.

    Secrets: passwords in addresses, and mixed letters and digits, or letters that form no
    words, assigned to a credential name. False alarms: numbers and text made of words, unless quoted as the
    value of a credential name, placeholders, and values named as hashes or ids.
    All else stays out, for the forest to judge. A run of letters alone is no sign of
    words, as every other random key holds one.
    """
    size = F.length("candidate")
    named, harmless = F.col("before").rlike(CREDENTIAL_WORDS), F.col("before").rlike(HARMLESS_WORDS)
    assigned, quoted = F.col("before").rlike(ASSIGNED), F.col("before").rlike(r"[\"']$")
    changes = F.regexp_count("candidate", F.lit("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])"))
    mixed = (size >= 6) & (8 * changes >= F.least(size, F.lit(32)))
    placeholder = F.lower("candidate").rlike("|".join(DICTIONARY[:10]))
    words = (_word_share() >= 0.65) & (F.regexp_count("candidate", F.lit("[A-Za-z]")) >= 0.7 * size) & ~mixed
    odd = (size >= 16) & (_word_share() < 0.5) & F.col("candidate").rlike(r"^[A-Za-z0-9+/_=\-]*[A-Za-z][A-Za-z0-9+/_=\-]*$")
    plain = F.col("candidate").rlike(r"^[0-9+/_=\-]+$") | words
    secret = named & assigned & (mixed | odd)
    return F.when(placeholder, 0.0).when(secret | F.col("before").startswith("://"), 1.0).when(plain & ~(named & assigned & quoted) | harmless & ~named, 0.0)


def first_labels(found: DataFrame) -> DataFrame:
    """Labelled findings to begin with, where no reviewed ones exist: column ``secret``."""
    return found.withColumn("secret", certain_label()).where("secret IS NOT NULL")


def score_secrets(found: DataFrame, labelled: DataFrame, most_labels: int = 50_000, trees: int = 30, seed: int = 11) -> DataFrame:
    """Add ``score`` (0 to 1) and ``is_secret`` (at least 0.5) to candidate rows.

    The forest learns from at most ``most_labels`` labelled findings, those with the
    smallest hash. If these are all of one kind, every candidate gets that label; without
    any, candidates score 1, so that nothing passes unseen.
    """
    chosen = labelled.withColumn("h", F.xxhash64("doc_id", "candidate")).orderBy("h", "candidate", "before").limit(most_labels)
    sample = chosen.select(array_to_vector(describe()).alias("features"), F.col("secret").cast("double").alias("label"))
    kinds = [r[0] for r in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        scored = found.withColumn("score", F.lit(kinds[0] if kinds else 1.0))
    else:
        forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed).fit(sample)
        scored = forest.transform(found.withColumn("features", array_to_vector(describe())))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select(*found.columns, "score", (F.col("score") >= 0.5).alias("is_secret"))


def scan(docs: DataFrame, scratch: Scratch, labelled: DataFrame | None = None, text: str = "text", doc_id: str = "doc_id", path: str = "source") -> DataFrame:
    """Candidates of all documents with their ``contexts``, ``score`` and ``is_secret``.

    Each context is judged by itself. A candidate has the score of its most suspicious
    context, so one assignment gives a key away wherever else it stands.

    ``labelled`` holds reviewed findings in the form of ``candidates`` with a column
    ``secret`` (0 or 1); by default ``first_labels`` marks the certain ones, and certain
    secrets score 1 whatever the forest says.
    """
    found = scratch.materialize(candidates(docs, text, doc_id, path), "secret_candidates")
    scored = score_secrets(found, first_labels(found) if labelled is None else labelled)
    if labelled is None:
        certain = F.coalesce(certain_label() == 1, F.lit(False))
        scored = scored.withColumns({"score": F.when(certain, 1.0).otherwise(F.col("score")), "is_secret": certain | F.col("is_secret")})
    return scored.groupBy("doc_id", "text_key", "path", "candidate").agg(
        F.sort_array(F.collect_set("before")).alias("contexts"), F.max("score").alias("score"), F.max("is_secret").alias("is_secret")
    )


def redact(docs: DataFrame, found: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every confirmed secret in ``text`` replaced by ``mark``, and
    ``n_chars`` set to the new length. Columns and all other documents stay as they are.

    Secrets go wherever they stand in the text, but not inside a longer word. A short value that could be a common word
    or number goes only where it is assigned.
    """

    def exactly(value: Column) -> Column:
        return F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))

    common_value = (F.length("candidate") < 16) & (F.col("candidate").rlike("^([A-Za-z]+|[0-9]+)$") | (F.length("candidate") < 6))
    contexts = F.array_join(F.transform("contexts", exactly), "|")
    there = F.concat(F.lit("(?<="), contexts, F.lit(")"), exactly(F.col("candidate")), F.lit(r"(?!\w)"))
    start = F.when(F.col("candidate").rlike("^[A-Za-z0-9]"), r"(?<![A-Za-z0-9])").otherwise("")
    end = F.when(F.col("candidate").rlike("[A-Za-z0-9]$"), r"(?![A-Za-z0-9])").otherwise("")
    pattern = F.when(common_value, there).otherwise(F.concat(start, exactly(F.col("candidate")), end))
    secret = F.struct((-F.length("candidate")).alias("order"), pattern.alias("pattern"))
    secrets = found.where("is_secret").groupBy(F.col("text_key").alias("_key")).agg(F.sort_array(F.collect_set(secret)).alias("_secrets"))
    put = re.sub(r"([\\$])", r"\\\1", mark)
    clean = F.aggregate("_secrets", F.col("text"), lambda t, s: F.regexp_replace(t, s["pattern"], F.lit(put)))
    joined = docs.join(secrets, _text_key("doc_id", "text") == F.col("_key"), "left")
    text = F.when(F.col("_secrets").isNotNull(), clean).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.when(F.col("_secrets").isNotNull(), F.char_length(clean).cast("long")).otherwise(F.col("n_chars"))}
    return joined.select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret candidate in the documents with its score. The candidate itself is
    given as a digest and its length, so the result can be shared."""
    with Scratch(spark) as scratch:
        found = scan(common.load(spark, tables_dir, "documents"), scratch)
        digest = F.sha2("candidate", 256).alias("candidate_sha256")
        return materialize(found.select("doc_id", digest, F.length("candidate").alias("n_chars"), "score", "is_secret"), "document_secrets")
