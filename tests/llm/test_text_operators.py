"""Text operators against whole-text libraries and brute force, on made-up rows."""

import collections
import hashlib
import os
import random
import re
import string
import struct

import numpy as np
import pytest
import xxhash

from meterlens.llm import (
    byte_bpe, common, decontamination, edit_signatures, language, page_text, quality, repeated_passages, secret_scan, simhash, token_counts,
)


def by_text(docs, result, *names):
    """Result rows beside their texts, joined by id; repeated ids must agree."""
    text = {r.doc_id: r.text for r in docs.collect()}
    rows = result.collect()
    assert len(rows) == docs.count()
    return [(text[r.doc_id] or "", *(r[n] for n in names)) for r in rows]


def test_token_counts_equal_the_library(texts, vocabularies):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, token_counts.VOCABULARY)
    whole = Tokenizer.from_file(path)
    for text, size, n in by_text(texts, token_counts.count_tokens(texts, path), "n_bytes", "n_tokens"):
        assert (size, n) == (len(text.encode()), len(whole.encode(text, add_special_tokens=False).ids))
    assert token_counts.count_tokens(texts.limit(0), path).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(texts, vocabularies):
    import tiktoken

    path = os.path.join(vocabularies, byte_bpe.RANKS)
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    short = texts.where("text IS NULL OR length(text) < 1000")
    encoded = byte_bpe.encode_texts(short, path)
    for text, ids, offsets in by_text(short, encoded, "token_ids", "token_offsets"):
        assert ids == whole.encode_ordinary(text)
        assert offsets == (whole.decode_with_offsets(ids)[1] if ids else [])
    for text, decoded in by_text(short, byte_bpe.decode_tokens(encoded, path), "decoded"):
        assert decoded == text.encode()
    for text, sha in by_text(texts, byte_bpe.round_trip(texts, path), "decoded_sha256"):
        assert sha == hashlib.sha256(text.encode()).hexdigest()


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    right, n = found.selectExpr("avg(int(lang = lang_pred))", "count(*)").first()
    assert n > 100 and right > 0.97


def test_language_of_odd_texts(texts):
    samples = {"en": b"the quick brown fox and the lazy dog " * 9, "fr": "le renard brun et le chien très paresseux ".encode() * 9}
    rows = by_text(texts, language.identify_language(texts, samples), "lang_pred", "lang_rejected")
    assert all((p == "und") == (not re.search(r"[^\W\d_]", t)) for t, p, _ in rows)
    assert {p for _, p, _ in by_text(texts, language.identify_language(texts, {}), "lang_pred", "score")} == {"und"}


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert found.selectExpr("avg(int(predicted = quality))").first()[0] > 0.9


def test_quality_without_labels_or_words(texts):
    stats = quality.text_statistics(texts)
    assert quality.fit_quality(stats.selectExpr("stats", "1 AS label").limit(0)) is None
    assert {r.score for r in quality.score_quality(stats, None, ["doc_id"]).collect()} == {0.5}


def test_near_fingerprints_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.integers(-(2**63), 2**63 - 1, 40)
    flips = [int(b) ^ sum({1 << int(p) for p in draw.integers(0, 63, n)}) for b in base for n in range(7)]
    values = sorted({*flips, 0, 15, -1})
    for most in (1, 3, 4, 5):
        want = {(a, b) for a in values for b in values if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= most}
        got = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), most).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_token_offsets_take_four_bytes_each(vocabularies):
    ranks = byte_bpe.read_ranks(f"{vocabularies}/{byte_bpe.RANKS}")
    codec = byte_bpe.Codec(byte_bpe.tokenizer_json(ranks), ranks)
    ids = codec.encode("Hé there")
    offsets = codec.offsets(ids, "Hé there".encode())
    assert offsets.dtype == np.int32 and offsets[0] == 0 and offsets[-1] == 2


def test_only_repeated_pieces_stay_in_memory(vocabularies):
    ranks = byte_bpe.read_ranks(f"{vocabularies}/{byte_bpe.RANKS}")
    definition = byte_bpe.tokenizer_json(ranks)
    codec = byte_bpe.Codec(definition, ranks, cache_entries=2, recent_entries=3)
    text = "so the cat and the dog and the cat saw the one odd zebra, the cat and the zebra"
    ids = codec.encode(text)
    assert codec.decode(ids) == text.encode() and (codec.encode(text) == ids).all()
    assert set(codec.pieces) == {" the", " and"} and len(codec.recent) <= 3
    assert (byte_bpe.Codec(definition, ranks).encode(text) == ids).all()


def test_a_text_that_is_kept_goes_to_the_worker_once(texts):
    def start():
        return lambda values: [[len(v or "") for v in values]]

    sized = common.add_columns(texts, "text", "n long", start)
    assert sized.columns == [*texts.columns, "n"] and "_input_text" not in sized._jdf.queryExecution().analyzed().toString()
    assert all(r.n == len(r.text or "") for r in sized.collect())
    assert common.add_columns(texts, "text", "text long", start).where("text = 40000").count() == 1


def test_texts_go_to_workers_in_small_batches(spark):
    session = spark.newSession()
    docs = session.range(0, 5000, 1, 1).selectExpr("id", "'a' AS text")
    sizes = common.map_batches(docs, "n long", lambda: lambda batch: [[batch.num_rows]])
    assert [r.n for r in sizes.collect()] == [1000] * 5
    session.conf.set(common.BATCH_ROWS, 2500)
    assert [r.n for r in common.map_batches(docs, "n long", lambda: lambda batch: [[batch.num_rows]]).collect()] == [2500] * 2


def test_near_fingerprints_never_broadcasts_its_lookup_values(spark):
    pairs = simhash.near_fingerprints(spark.range(1000).toDF("fingerprint"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_groups(texts, scratch):
    groups = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(texts, scratch).collect()}
    assert groups[2] == groups[3] == groups[4] == (0, 2) and groups[6][1] == 1 and groups[8][1] == 8
    assert simhash.near_duplicate_groups(texts.limit(0), scratch).count() == 0


def brute_hits(text, items, window=10):
    def words(t):
        lower = (t or "").translate({c: c + 32 for c in range(65, 91)})
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    found, hit, ids = words(text), set(), set()
    for item, value in items:
        parts = words(value)
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1 if parts else 0):
            for at in range(len(found) - size + 1):
                if found[at : at + size] == parts[i : i + size]:
                    hit |= set(range(at, at + size))
                    ids.add(str(item))
    return len(found), len(hit), sorted(ids)


def test_contamination_equals_brute_force(spark, texts, scratch):
    items = [(1, "FIVE six, seven eight nine ten eleven twelve thirteen fourteen fifteen"), (2, "no id"), (3, None), (4, "end"), (4, "end")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    short = texts.where("text IS NULL OR length(text) < 1000")
    for text, *got in by_text(short, decontamination.find_contamination(short, benchmark, scratch), "n_words", "n_hit", "items"):
        assert tuple(got) == brute_hits(text, items)
    assert decontamination.find_contamination(texts, benchmark.limit(0), scratch).where("n_hit > 0").count() == 0


def test_repeated_passages_equal_brute_force(texts, scratch):
    size, first, words = repeated_passages.WINDOW, {}, {}
    for doc, text in sorted({(r.doc_id or -1, r.text or "") for r in texts.collect()}):
        words[doc] = text.encode().split()
        for i in range(len(words[doc]) - size + 1):
            first.setdefault(tuple(words[doc][i : i + size]), (doc, i))
    for r in repeated_passages.drop_repeats(texts, scratch).collect():
        doc, found = r.doc_id or -1, words[r.doc_id or -1]
        gone = {i + k for i in range(len(found) - size + 1) if first[tuple(found[i : i + size])] != (doc, i) for k in range(size)}
        assert r.n_removed == len(gone)
        assert r.kept_text.encode() == b" ".join(w for i, w in enumerate(found) if i not in gone)


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("a &lt;b&gt; 3 < 4", "a <b> 3 < 4"),
    ("<nav>Menu</nav><article><h1>T&amp;t</h1><p>One&nbsp; two<br>three<p>Four</article><footer>F</footer>", "T&t\n\nOne two three\n\nFour"),
    ("<body><div class='cookie-notice'>C</div><div><p>Text</p><script>var t='</p>'</script></div><div id=comments><p>Hi</div>", "Text"),
    ("<div class='content has-sidebar'><div><article><p>Text</article></div><div>Side</div></div>", "Text"),
    ("<article class=category-social><p>Text<div class=comments><article>Hi</article></div></article><aside><article>Ad</article></aside>", "Text"),
    ("<article><p>Text <button>Share</button>goes on</p><button><div>Like</div></button><p>End</article>", "Text goes on\n\nEnd"),
    ("<div><p>The page's own long text, all of it</p></div><article>Read more</article>", "The page's own long text, all of it"),
    ("<article><section class=search><p>How search works</section><section class=comments>Hi</section></article>", "How search works"),
    ("<div>" * 50_000 + "Deep" + "</section>" * 50_000, "Deep"),
])
def test_main_text(page, text):
    assert page_text.main_text(page or "") == text


def test_constant_slots_are_template(spark, scratch):
    # Made-up pages of one host: a greeting that never changes, links, and own text.
    pages = [(i, "http://h.example/%d" % i, f"<body><div class=a>Welcome</div><div class=b><p>Own text number {i} is here</div></body>") for i in range(6)]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    assert {r.text for r in found.collect()} == {f"Own text number {i} is here" for i in range(6)}


def test_template_text_inside_articles(spark, scratch):
    # Made-up pages: a notice in every article, with and without a container of its own. One
    # host has six copies of an article, one has too few pages to show a pattern.
    notice = "<body><article><div class=z>Notice: we moved</div><div><p>{0}</p></div><div><p>Call us now</p></div></article></body>"
    own = ["Report number %d about the weather and the harvest of the year" % i for i in range(6)]
    pages = [(f"https://many.example/{i}", notice.format(t), "x") for i, t in enumerate(own)]
    pages += [(f"https://copies.example/{i}", f"<article><h1>Title</h1><p>{own[0]}</p></article>", "x") for i in range(6)]
    pages += [("https://few.example/1", notice.format(own[0]), "x"), ("no address", None, None), (None, "<p>Text", None)]
    found = page_text.extract_text(spark.createDataFrame(pages, "url string, html string, template string"), scratch)
    text = {r.url: r.text for r in found.collect()}
    assert [text[f"https://many.example/{i}"] for i in range(6)] == own
    assert all(text[f"https://copies.example/{i}"] == f"Title\n\n{own[0]}" for i in range(6))
    assert text["https://few.example/1"] == f"Notice: we moved\n\n{own[0]}\n\nCall us now"
    assert text["no address"] == "" and text[None] == "Text"


def test_signatures_follow_edits(texts):
    rows = {r.doc_id: r for r in edit_signatures.compare_with_edits(texts).collect()}
    assert rows[2].fingerprint == rows[3].fingerprint and rows[3].n_chars == 0
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows.values())
    order = [(r.doc_id, r.text or "") for r in texts.where("doc_id IS NOT NULL").distinct().orderBy("doc_id", ascending=False).collect()]
    for (doc, text), (_, after) in zip(order, order[1:]):
        third = len(text) // 3
        if doc != 5:
            assert rows[doc].edited_sha256 == hashlib.sha256((text[: len(text) - third] + after[:third]).encode()).hexdigest()
    assert edit_signatures.compare_with_edits(texts.limit(0)).count() == 0


def chained_hash(*values):
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest(v, seed=seed)
    return seed


def plain_signature(text):
    """The order min-hash of a text, one number at a time."""
    def mix(*values):
        return chained_hash(*values) >> 28 << 28

    words = re.split(r"[ \t\n\x0b\f\r]+|(?<=[^ \t\n\x0b\f\r]{24})(?=[^ \t\n\x0b\f\r])", text)
    seen, slots = collections.Counter(), collections.defaultdict(list)
    for place, pair in enumerate(zip(words, words[1:] + [None])):
        pair = mix(*(w.encode() for w in pair if w is not None))
        value = mix(struct.pack("<Q", pair), struct.pack("<i", seen[pair]))
        seen[pair] += 1
        slots[value >> 58].append((value, place))
    entries = set()
    for slot, values in slots.items():
        in_order = sorted(sorted(values)[:2], key=lambda v: v[1])
        entries.add(slot << 25 | chained_hash(*(struct.pack("<Q", v) for v, _ in in_order)) & (1 << 25) - 1)
    return entries


def test_signatures_equal_a_plain_version(spark):
    # Made-up texts: words, repeats, a text without white space, one long run, and odd ones.
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["ab", "cd", "ef", "gh", "ij" * 20], k=n)) for n in (1, 2, 30, 300)]
    texts += ["".join(chr(0x4E00 + draw.randrange(800)) for _ in range(600)), "x" * 3000, "", " a\t\nb "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in edit_signatures.compare_with_edits(docs).collect()}
    for i, text in enumerate(texts):
        third, after = len(text) // 3, texts[i - 1]
        edited = text[: len(text) - third] + after[:third]
        own, changed, following = map(plain_signature, (text, edited, after))
        found = rows[i].fingerprint
        assert {int(found[k : k + 8], 16) for k in range(0, len(found), 8)} == own
        assert rows[i].near_edited == pytest.approx(len(own & changed) / max(len(own), len(changed)))
        assert rows[i].near_next == pytest.approx(len(own & following) / max(len(own), len(following)))
    assert 0.2 < rows[4].near_edited < 1 and rows[4].near_next < 0.1


def test_secrets_are_masked_and_numbers_stay(spark, scratch):
    # Made-up values, none of them a real credential.
    rows = [(i, f'set token = "{hashlib.sha1(b"%d" % i).hexdigest()}" now', "src", 9) for i in range(20)]
    rows += [(100 + i, f"card {4000123412340000 + i} paid", "src", 9) for i in range(20)] + [(300, None, None, None), (301, "", "src", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    found = secret_scan.scan(docs, scratch)
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, found).collect()}
    assert all(clean[i] == 'set token = "[SECRET]" now' for i in range(20)) and len(clean) == 42
    assert all(clean[100 + i] == rows[20 + i][1] for i in range(20)) and clean[300] is None
    assert secret_scan.scan(docs.limit(0), scratch).count() == 0


def test_every_candidate_of_a_text_is_found(spark, scratch):
    # Made-up keys: without spaces, two in one word, deep inside a long word, and without an id.
    keys = [hashlib.sha1(b"key %d" % i).hexdigest() for i in range(5)]
    rows = [(1, f"api_key={keys[0]}&token={keys[1]}"), (2, "[" * 5000 + f'"secret":"{keys[2]}"'), (None, f"token: {keys[3]}"), (None, f"token={keys[4]}==")]
    rows += [(9, "x" * 40_000), (10, "short1 word"), (11, "card 4000123412341234 paid")]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    found = {r.candidate: r.before for r in secret_scan.candidates(docs).collect()}
    assert set(found) == {*keys, "4000123412341234"}
    assert found[keys[0]] == "api_key=" and found[keys[1]] == "&token=" and found[keys[3]] == "token: "
    texts = {r.text for r in secret_scan.redact(docs, secret_scan.scan(docs, scratch)).collect()}
    assert {"api_key=[SECRET]&token=[SECRET]", "token: [SECRET]", "token=[SECRET]==", "card 4000123412341234 paid", "x" * 40_000} <= texts


def test_keys_with_long_runs_of_letters_are_no_words(spark):
    # Made-up random keys, none of them a real credential, and slugs made of words.
    draw = random.Random(5)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=36)) for _ in range(300)]
    rows = [(i, f'token = "{k}"') for i, k in enumerate(keys)] + [(400 + i, f"and use {k} now") for i, k in enumerate(keys)]
    rows += [(1000, "see international-cooperation-report-2021 here")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, source string")
    labels = {r.doc_id: r.secret for r in secret_scan.first_labels(secret_scan.candidates(docs)).collect()}
    assert sum(labels.get(i) == 1 for i in range(300)) > 290 and labels.pop(1000) == 0
    assert 0 not in labels.values()


def test_assigned_values_of_any_form_are_masked(spark, scratch):
    # Made-up passwords and keys, none of them a real credential.
    values = ['password = "Tr0ub4dor&3"', "access_key_id=QZXKWVJHGBPLFDMQ&x=1", "pwd: k7#x!2pQ", '{"secret": "a1 b2 \\" c3"}']
    masked = ['password = "[SECRET]"', "access_key_id=[SECRET]&x=1", "pwd: [SECRET]", '{"secret": "[SECRET]"}']
    others = ["an internationalization of things", "card 4000123412341234 paid", "-" * 50, "the authors: two of them", "token: required"]
    docs = spark.createDataFrame([(i, t, "src", 9) for i, t in enumerate(values + others)], "doc_id long, text string, source string, n_chars long")
    texts = {r.doc_id: r.text for r in secret_scan.redact(docs, secret_scan.scan(docs, scratch)).collect()}
    assert [texts[i] for i in range(9)] == masked + others


def test_long_values_go_whole_and_words_stay(spark, scratch):
    # Made-up passwords, none of them a real credential.
    quotes, commas = 'k7\\" x2' * 400, ",".join(f"a{i}b" for i in range(3000))
    rows = [f'secret = "{quotes}"', f"token={commas} end", 'password = "a1b2c3" and xa1b2c3yy', "see postgres://bob:S3cr3tPw@db/x here"]
    docs = spark.createDataFrame([(i, t, "src", 9) for i, t in enumerate(rows)], "doc_id long, text string, source string, n_chars long")
    texts = {r.doc_id: r.text for r in secret_scan.redact(docs, secret_scan.scan(docs, scratch)).collect()}
    assert [texts[i] for i in range(4)] == [
        'secret = "[SECRET]"', "token=[SECRET] end", 'password = "[SECRET]" and xa1b2c3yy', "see postgres://bob:[SECRET]@db/x here"
    ]


def test_one_assignment_gives_a_key_away(spark, scratch):
    # Made-up keys, none of them a real credential: each stands in prose and in an assignment.
    keys = [hashlib.sha1(b"twice %d" % i).hexdigest() for i in range(9)]
    rows = [(i, f'and use {k} or commit {k} with token = "{k}"') for i, k in enumerate(keys)] + [(20 + i, f"commit {k[::-1]} is in") for i, k in enumerate(keys)]
    docs = spark.createDataFrame([(i, t, "src", 9) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    found = secret_scan.scan(docs, scratch)
    texts = {r.doc_id: r.text for r in secret_scan.redact(docs, found).collect()}
    assert found.count() == 18 and all(texts[i] == 'and use [SECRET] or commit [SECRET] with token = "[SECRET]"' for i in range(9))
    assert all(texts[20 + i] == rows[9 + i][1] for i in range(9))


def test_texts_in_no_learned_language_are_rejected(spark, sf001):
    # Made-up texts: random letters, and one Italian, Dutch and Polish sentence each.
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("cast(doc_id AS string) AS doc_id", "text", "lang")
    draw = random.Random(3)
    others = ["".join(draw.choices(string.ascii_lowercase + "    ", k=400)) for _ in range(50)] + [
        "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza e devono agire gli uni verso gli altri",
        "Alle mensen worden vrij en gelijk in waardigheid en rechten geboren. Zij zijn begiftigd met verstand en geweten, en behoren zich jegens elkander zo te gedragen",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem i powinni postępować w duchu braterstwa",
    ]
    samples = language.language_samples(docs, docs_per_language=40)
    limits = language.learn_limits(docs, samples, skip=40)
    both = docs.unionByName(spark.createDataFrame([(f"other {i}", t, None) for i, t in enumerate(others)], docs.schema))
    found = language.identify_language(both, samples, keep=["doc_id"], limits=limits)
    rejected = {r.doc_id: r.lang_rejected for r in found.collect()}
    assert sum(rejected.pop(f"other {i}") for i in range(len(others))) >= len(others) - 1
    assert sum(rejected.values()) <= 0.03 * len(rejected)


def test_short_clean_texts_keep_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL")
    samples = language.language_samples(docs, docs_per_language=40)
    limits = language.learn_limits(docs, samples, skip=40)
    short = docs.selectExpr("doc_id", "lang", "substring(text, 50, 70) AS text").where("length(text) = 70")
    found = language.identify_language(short, samples, keep=["lang"], limits=limits).collect()
    assert len(found) > 100 and sum(r.lang_rejected for r in found) < 0.05 * len(found)
