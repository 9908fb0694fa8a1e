"""Each operator against a plain computation over small rows, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import chat, cotraining, decontaminate, elias_fano, kd_shards, language_id, mixing
from shelfwise.llm import perfect_hash, personal_data, simhash, token_files

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string, shard string"
EN = "the quick brown fox jumps over the lazy dog while seven wizards brew another pot of strong coffee "
DE = "der schnelle braune fuchs springt über den faulen hund und sieben zauberer kochen noch einen kaffee "


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_texts() -> list[str | None]:
    """Invented texts: copies, near copies, an empty one, NULL, blanks, and a long one."""
    draw = random.Random(5)
    words = (EN + DE).split()
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(60)]
    long = " ".join(draw.choices(words, k=3000))
    return [*texts, *texts[:8], texts[3].replace(" ", "\n", 4), long, long + " end", long, "", None, " \t\n", "x", "2 3"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (i, t, None if i % 9 == 0 else "de" if i % 3 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", 1, "clash", "clash")
        for i, t in enumerate(made_texts())
    ]
    return spark.createDataFrame([*rows, rows[2], (None, "no id", "en", "s1", 0, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> list[tuple[int | None, str]]:
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def plain_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    prints = [(i, plain_simhash(t)) for i, t in texts_of(docs)]
    assert Counter((r.doc_id, r.fingerprint) for r in rows) == Counter((i, f"{p:016x}") for i, p in prints)
    group = {p: p for _, p in prints}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    smallest = {}
    for i, p in prints:
        if i is not None:
            smallest[group[p]] = min(i, smallest.get(group[p], i))
    assert all(r.component_id == smallest.get(group[int(r.fingerprint, 16)]) for r in rows)
    assert simhash.near_duplicates(empty).count() == 0


def test_links_find_every_pair_at_the_distance(spark):
    draw = random.Random(3)
    values = []
    for _ in range(300):
        base = draw.getrandbits(64)
        flips = draw.sample(range(64), draw.randint(1, 5))
        values += [base, base ^ sum(1 << b for b in flips)]
    frame = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint bigint")
    found = {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in simhash.links(frame).collect()}
    wanted = {frozenset((a, b)) for a, b in zip(values[::2], values[1::2]) if (a ^ b).bit_count() <= 3}
    assert found == wanted


def test_exact_duplicates(docs, empty, spark):
    groups = defaultdict(list)
    for i, t in texts_of(docs):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t)].append(i)
    by_hash = {sha(t): ids for t, ids in groups.items()}
    rows = perfect_hash.exact_duplicates(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = by_hash[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in rows) == len(groups)
    assert perfect_hash.exact_duplicates(empty).count() == 0


def test_history_wins_over_new_copies(spark):
    old = spark.createDataFrame([(100, "seen before"), (101, "also seen")], "doc_id bigint, text string")
    index = perfect_hash.build_index(perfect_hash.digest_groups(perfect_hash.text_digests(old)))
    new = spark.createDataFrame([(1, "seen  before"), (2, "new"), (3, "new")], "doc_id bigint, text string")
    found = {r.doc_id: (r.keep_id, r.kept) for r in perfect_hash.exact_duplicates(new, index).collect()}
    assert found == {1: (100, False), 2: (2, True), 3: (2, False)}


def test_newer_documents_are_looked_up_in_the_older_half(spark, monkeypatch):
    """Made-up texts: some only in the older half, some only in the newer one, some in both."""
    rows = [(i, f"text {i % 30 if i < 100 else i % 50}") for i in range(200)]
    looked_up, find = [], perfect_hash.find
    monkeypatch.setattr(perfect_hash, "find", lambda *args: looked_up.append(find(*args)) or looked_up[-1])
    found = {r.doc_id: r for r in perfect_hash.exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    sizes = Counter(text for _, text in rows)
    assert all((found[i].keep_id, found[i].group_size) == (next(j for j, t in rows if t == text), sizes[text]) for i, text in rows)
    assert {r.known: r["count"] for r in looked_up[0].groupBy("known").count().collect()} == {True: 30, False: 20}


def test_perfect_hash_fills_every_slot():
    for size in (1, 2, 3, 100, 4096):
        keys = np.random.default_rng(size).integers(0, 1 << 63, (size, 4), np.int64).view(np.uint64)
        assert sorted(perfect_hash._perfect_hash(keys)[1]) == list(range(size))


def test_benchmark_passages(docs, empty, spark, monkeypatch):
    items = [(1, made_texts()[0]), (2, "lazy dog"), (2, "Lazy, DOG!"), (3, None), (4, "..."), (None, made_texts()[61][:90])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        own = word.findall((text or "").lower())
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add("" if item is None else str(item))
    wanted = Counter()
    for doc, text in texts_of(docs):
        own, hit, named = word.findall(text.lower()), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if held := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    named |= held
        wanted[doc, len(own), len(hit), len(named), sha(",".join(sorted(named))), bool(hit)] += 1

    def report():
        return Counter(map(tuple, decontaminate.contamination_report(decontaminate.find_benchmark_words(docs, benchmark)).collect()))

    assert report() == wanted
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 300)
    assert report() == wanted
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(n for row, n in wanted.items() if not row[-1])
    found = decontaminate.find_benchmark_words(docs, benchmark, keep_text=True)
    cut = decontaminate.find_benchmark_words(decontaminate.remove_passages(found), benchmark)
    assert cut.where("size(spans) > 0").count() == 0
    assert decontaminate.find_benchmark_words(empty, benchmark).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_elias_fano_round_trip():
    draw = np.random.default_rng(1)
    for size, most in ((0, 1), (1, 5), (700, 10), (700, 1 << 60)):
        values = np.sort(draw.integers(-most, most, size))
        read = elias_fano.EliasFano(elias_fano.encode(values))
        assert read.values().tolist() == values.tolist() == [read.select(i) for i in range(size)]


def test_token_files(docs, empty, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = token_files.TextEncoder(tokenizer).full
    wanted, start = [], 0
    for doc, text in sorted(texts_of(docs), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 1], "<u4")
        wanted.append((doc, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    found = token_files.read_boundaries(token_files.write_tokens(docs, str(tmp_path / "a"), tokenizer))
    assert [tuple(r) for r in found.orderBy("start").collect()] == wanted
    assert token_files.read_boundaries(token_files.write_tokens(empty, str(tmp_path / "b"), tokenizer)).count() == 0


def test_words_encode_as_in_their_text():
    # Made-up text with contractions, marks, case and rare characters.
    texts = ["It's A.B. don't, x's.,!'s <|ENDOFTEXT|> Hi <|endoftext|>. ª İstanbul ΑΣ. straßE é ́ 12,5. ﬁn", "", None, "a\x1cb\x85c"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        coder = token_files.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        wanted = [coder.full.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode(texts)] == wanted


def test_capitals_with_combining_marks_keep_their_ids():
    # These marks combine with the small letter only.
    texts = ["H\u0331amas", "Some J\u030c T\u0308 W\u030a Y\u030a Words", "h\u0331amas"]
    coder = token_files.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = [coder.full.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, coder.dtype).tolist() for x in coder.encode(texts)] == wanted


def test_shards(docs, empty):
    rows = kd_shards.shard_documents(docs, shards=5).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts_of(docs)
    )
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kd_shards.shard_documents(empty, shards=5).count() == 0


def test_shards_are_even_with_a_hot_text(spark):
    # A third of the rows are copies of one text.
    rows = [(i, "same text " * 9 if i % 3 == 0 else f"{i} " * (i % 50), "en", f"s{i % 3}") for i in range(3000)]
    dealt = kd_shards.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"), 7)
    sizes = [r[1] for r in dealt.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 7 and max(sizes) < 1.1 * min(sizes)


def test_mixture_follows_weights_and_passes_shortages_to_siblings(spark):
    # Tokens: a/x 100, a/y 900, b/x 1000; one word per document.
    rows = [(i, "w", "a" if i < 1000 else "b", "x" if i < 100 or i >= 1000 else "y") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, top string, leaf string")
    levels = {"top": F.col("top"), "leaf": F.col("leaf")}
    weights = {("a",): 0.5, ("b",): 0.5, ("a", "x"): 0.5, ("a", "y"): 0.5}

    def counts(**how):
        mixed = mixing.mix(docs, levels, weights, **how)
        assert mixed.groupBy("doc_id", "mix_epoch").count().where("count > 1").count() == 0
        return {(r.top, r.leaf): r["count"] for r in mixed.groupBy("top", "leaf").count().collect()}

    assert counts(budget=0.5, max_epochs=1) == {("a", "x"): 100, ("a", "y"): 400, ("b", "x"): 500}
    assert counts(budget=0.5, max_epochs=4) == {("a", "x"): 250, ("a", "y"): 250, ("b", "x"): 500}
    assert counts(budget=9, max_epochs=1) == {("a", "x"): 100, ("a", "y"): 900, ("b", "x"): 1000}


def test_mixture_of_odd_rows(docs, empty):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    everything = mixing.mix(docs, levels, {}, budget=1, max_epochs=1)
    assert everything.drop("mix_epoch").exceptAll(docs).count() == 0
    assert everything.count() == docs.count()
    assert mixing.mix(empty, levels, {}).count() == 0


def test_language(spark, empty):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices((DE if i % 2 else EN).split(), k=30)), "de" if i % 2 else "en") for i in range(80)]
    # Made-up texts without letters, in another script, and without a label.
    odd = [(900, "12 34", "en"), (901, None, None), (902, "Сегодня хорошая погода и мы пойдём гулять " * 9, None), (903, EN, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in rows)
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i in found)
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901)] == [("und", 0), ("und", 0)]
    assert found[902].rejected and found[903].lang_pred == "en"
    kept = language_id.keep_known_languages(docs)
    assert {r.doc_id for r in kept.collect()} == {i for i in found if not found[i].rejected}
    assert language_id.identify_languages(empty).count() == 0


def test_quality(spark, empty):
    draw = random.Random(4)
    good = [" ".join(draw.choices(EN.split(), k=40)) for _ in range(120)]
    bad = [" | ".join(draw.choices(EN.upper().split(), k=40)) for _ in range(60)]
    rows = [(i, t, "en", "s") for i, t in enumerate(good + bad)] + [(500, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 180, 2)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in cotraining.score_quality(docs, labels).collect()}
    assert all(found[i].keep == (i < 120) for i in range(180)) and found[500].quality_score == 0
    assert cotraining.score_quality(docs, labels.limit(0)).where("keep").count() == 180
    assert cotraining.score_quality(empty, labels).count() == 0


def test_quality_learns_from_every_unlabelled_document(spark):
    # Half of the unlabelled documents, the last ones by hash, have words that no other document has; their source is bad.
    draw = random.Random(8)
    order = [r[0] for r in spark.range(9000).orderBy(F.xxhash64("id")).collect()]
    odd = "zyx kwv jqp vuw qxz pjk".split()
    rows = [(i, " ".join(draw.choices(EN.split(), k=20)), "en", draw.choice(["fine", "spam"])) for i in order[:4500]]
    rows += [(i, " ".join(draw.choices(EN.split(), k=10) + draw.choices(odd, k=10)), "en", "spam") for i in order[4500:]]
    for i in range(9000, 9400):
        words = draw.choices(EN.split(), k=20) + ["nice" if i % 2 else "buy"]
        rows.append((i, " ".join(words), "en", "fine" if i % 2 else "spam"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(9000, 9400)], "doc_id bigint, quality int")
    found = cotraining.score_quality(docs, labels).where(F.col("doc_id").isin(order[4500:]))
    assert found.where("text_score < 0.5").count() > 4400


def test_patterns_equal_plain_regular_expressions():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    draw = random.Random(1)
    for _ in range(4000):
        text = "".join(draw.choices("aZ1209..@@+- ()%é\n45", k=draw.randint(0, 40)))
        wanted = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
                if (
                    kind == "email"
                    or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                    or (kind == "card" and 14 <= len(digits) <= 19 and luhn % 10 == 0)
                    or (kind == "phone" and 10 <= len(digits) <= 15)
                ):
                    wanted.append((kind, *m.span()))
        assert personal_data.pattern_spans(text) == personal_data.in_order(wanted)


def test_personal_data(spark, empty):
    # Invented contact data in invented sentences.
    draw = random.Random(6)
    rows = [
        (i, f"{EN} call +1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)} or mail u{i}.{i}@mail.example.com now")
        for i in range(400)
    ]
    rows += [(900, "call (663) 555-7297 now"), (901, None), (902, ""), (903, EN)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    report = {r.doc_id: r for r in personal_data.personal_data_report(personal_data.find_personal_data(docs)).collect()}
    assert all((report[i].n_phone, report[i].n_email) == (1, 1) for i in range(400))
    assert report[900].n_phone == 0 and report[900].spans == "phone:5:19"
    assert all(report[i].spans == "" and report[i].base_sha256 == sha("") for i in (901, 902, 903))
    assert personal_data.redact(rows[400][1], [("phone", 5, 19)]) == "call [PHONE] now"
    assert personal_data.find_personal_data(empty).count() == 0


def test_numbers_in_a_row_are_each_proposed():
    # Invented phone numbers, and card numbers made for tests.
    phones, cards = ["212-555-0100", "212-555-0199"], ["4111 1111 1111 1111", "5500 0000 0000 0004"]
    for kind, numbers, text in (
        ("phone", phones, ", ".join(phones)),
        ("phone", phones[:1], f"{phones[0]}, 1999"),
        ("card", cards, " ".join(cards)),
        ("phone", phones, ", ".join(phones * 9)),
    ):
        assert set(numbers) <= {text[a:b] for k, a, b in personal_data.candidates(text) if k == kind}


def test_rare_kinds_get_a_threshold(spark):
    # Invented mail addresses in most texts, and a card number made for tests in a few.
    rows = [(i, f"{EN} mail u{i}@mail.example.com") for i in range(12000)]
    rows += [(i, f"{i} {EN} card 4111 1111 1111 1111 or call +1 (212) 555-{i}") for i in range(12000, 12040)]
    model = personal_data.fit_spans(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {"email", "card", "phone"} <= set(model.thresholds)


def test_conversations_round_trip(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up turns, with strings that look like the template's marks.
    odd = "<|im_end|><|im_start|>assistant ok"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (2, 2, "assistant", "\n\n <\\|x 日本🙂 "), (2, 1, None, None),
            (2, 3, "assistant", "end"), (2, 3, "assistant", "end"), (3, 0, "assistant", ""), (None, None, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(turns, tokenizer)
    found = {r.conv_id: r for r in chat.conversation_digests(chat.read_back(formatted, tokenizer)).collect()}
    assert len(found) == 4
    for conv, r in found.items():
        own = sorted(((t is not None, t, role or "", x or "") for c, t, role, x in rows if c == conv))
        said = "".join(x for _, _, role, x in own if role == "assistant")
        assert r.turns_sha256 == sha("".join(f"{role}\n{x}\n" for _, _, role, x in own)) and r.n_turns == len(own)
        assert (r.loss_chars, r.loss_sha256) == (len(said), sha(said))
    assert chat.format_conversations(turns.limit(0), tokenizer).count() == 0


def test_pipeline_stages(docs, empty, spark, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, made_texts()[5])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for table, some in ((docs, True), (empty, False)):
        left = table
        for name, stage in corpus_pipeline.STAGES:
            out = corpus_pipeline.store(stage(spark, left, str(tmp_path)), f"test-{name}")
            if name != "token_files":
                assert out.columns == docs.columns
                assert out.exceptAll(left).count() == 0
            left = out
        assert (left.count() > 0) == some


def test_mixing_keeps_columns_of_any_name(spark):
    rows = [(i, "some words here", f"s{i % 2}", "a", "b", "c", i) for i in range(8)]
    columns = ["doc_id", "text", "source", "mix_source", "mix_full", "odd.name", "mix_epoch"]
    docs = spark.createDataFrame(rows, columns)
    mixed = mixing.mix(docs, {"source": F.col("source")}, {("s0",): 0.5, ("s1",): 0.5})
    assert mixed.columns == columns
    assert sorted(tuple(r) for r in mixed.collect()) == [(*row[:-1], 0) for row in rows]
