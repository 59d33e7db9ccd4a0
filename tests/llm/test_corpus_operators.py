"""The corpus operators against brute-force versions and held-out labels, on small texts made up here."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import pytest
from gridledger.llm import benchmark_overlap, fingerprints, languages, mixing, page_text, quality, repeats, sharding, shingle_join, token_counts

SCHEMA = "doc_id long, text string, source string, size string"  # `size` also names a column that operators make
WORDS = [a + b for a in ("ba", "ko", "li", "mu", "re", "sta") for b in ("n", "dor", "vel", "s", "tik", "ma")]
ODD = [None, "", " \n\t", "a", "A!", "ü" * 150, "one two three", "\x00 \U0001f600", "lang " * 3000]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def table(spark, texts, first_id=0):
    """Documents with a null, a lone and a common source."""
    sources = [None, "rare"] + ["common"] * len(texts)
    return spark.createDataFrame([(first_id + i, t, s, "x") for i, (t, s) in enumerate(zip(texts, sources, strict=False))], SCHEMA)


def by_id(rows):
    return {r.doc_id: r for r in rows.collect()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + [sentence(rng, rng.randrange(1, 200)) for _ in range(150)]


def test_shards_are_contiguous_with_nearly_equal_bytes(spark, texts):
    plan = sorted(sharding.shard_plan(table(spark, texts), 7).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in plan] == [len((t or "").encode()) + 16 for t in texts]
    assert [r.shard for r in plan] == sorted(r.shard for r in plan)
    filled = Counter()
    for r in plan:
        filled[r.shard] += r.size
    share, largest = sum(filled.values()) / 7, max(r.size for r in plan)
    assert all(abs(size - share) <= largest for size in filled.values())
    for shard in filled:
        assert [r.slot for r in plan if r.shard == shard] == list(range(sum(r.shard == shard for r in plan)))
    shards = by_id(sharding.assign_shards(table(spark, texts).withColumnRenamed("size", "shard"), 7))
    assert all(shards[r.doc_id].shard == r.shard for r in plan)


def water_levels(sizes, weights, epochs):
    """Shares by weight, with what capped sources cannot take given to the others again and again."""
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in capped]
        level = (total - sum(capped.values())) / (sum(weights[s] for s in free) or 1)
        over = [s for s in free if level * weights[s] > epochs * sizes[s]]
        if not over:
            return {s: capped.get(s, level * weights[s]) for s in sizes}
        capped |= {s: epochs * sizes[s] for s in over}


def test_mix_meets_the_capped_targets(spark, texts):
    docs = table(spark, texts + texts)
    rows = mixing.sized(docs)
    mixed = mixing.with_copies(rows, mixing.plan_mix(rows)).collect()
    sizes, taken = Counter(), Counter()
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    names = sorted(sizes, key=lambda s: (s is None, s))
    targets = water_levels(sizes, dict(zip(names, (5, 2, 1), strict=True)), 3)
    largest = max(r.size for r in mixed)
    assert len(mixed) == docs.count() and max(r.copies for r in mixed) <= 3
    for r in mixed:
        assert r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= largest for s in sizes)
    copies = Counter(r.doc_id for r in mixing.mix_sources(docs).collect())
    assert copies == Counter({r.key: r.copies for r in mixed if r.copies})


def test_fingerprints_give_the_share_of_common_lines(spark):
    rng = random.Random(2)
    rows = []
    for i in range(40):
        lines = [f"line {i} {n}" for n in range(rng.randrange(60))]
        other = [line for line in lines if rng.random() < 0.7] + [f"new {n}" for n in range(rng.randrange(9))]
        rows.append(("\n".join(lines), "\n".join(other), "\n".join(reversed(lines))))
    found = fingerprints.compare_versions(spark.createDataFrame(rows, "text string, edited_text string, next_text string")).collect()
    for r in found:
        one, other = ({line for line in t.split("\n") if line} for t in (r.text, r.edited_text))
        assert r.near_edited == pytest.approx(len(one & other) / len(one | other) if one | other else 1)
        assert r.near_next == 1
        assert (r.fingerprint == r.edited_fingerprint) == (one == other)


def test_next_text_is_that_of_the_next_smaller_key(spark, texts):
    found = {r.key: r.next_text for r in fingerprints.next_texts(table(spark, texts)).collect()}
    assert found == {i: texts[i - 1] or "" for i in range(len(texts))}


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(3)

    def made(good):
        if good:
            return " ".join(sentence(rng, rng.randrange(6, 14)).capitalize() + "." for _ in range(8))
        return " ".join(rng.choice(["$$$", "CLICK", "!!!", "win", "win"]) for _ in range(rng.randrange(20, 90)))

    rows = [(i, made(i % 2), i % 2) for i in range(400)]
    model = quality.fit_quality(spark.createDataFrame(rows[:300], "doc_id long, text string, quality int"))
    scored = by_id(quality.score_quality(table(spark, [t for _, t, _ in rows[300:]] + ODD), model))
    assert sum((scored[i].score >= 0.5) == rows[300 + i][2] for i in range(100)) >= 95
    assert all(0 <= r.score <= 1 for r in scored.values()) and len(scored) == 100 + len(ODD)


def test_token_counts_equal_those_of_whole_texts(spark, texts, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("b", "a"), ("ba", "n"), ("Ġ", "ban"), ("k", "o"), ("Ġ", "Ġ")]
    vocabulary = {piece: i for i, piece in enumerate(letters + [a + b for a, b in merges])}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<end>"])
    tokenizer.save(str(tmp_path / "small.json"))
    texts = [*texts, "ban<end> ban", "it's   ban \n ban's", "<end>"]
    counted = by_id(token_counts.count_tokens(table(spark, texts), str(tmp_path / "small.json")))
    for i, text in enumerate(texts):
        assert counted[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False).ids), text
        assert counted[i].n_bytes == len((text or "").encode()) and counted[i].size == "x"


def test_repeated_passages_are_removed_byte_for_byte(spark, texts):
    rng = random.Random(4)
    passage = sentence(rng, 80)
    made = [*texts[:40], passage[:200], passage[:199] + "#", "é" + passage[3:260], passage * 2, texts[30], "ab" * 300]
    windows = Counter(data[i : i + 200] for data in ((t or "").encode() for t in made) for i in range(len(data) - 199))
    found = by_id(repeats.remove_repeats(table(spark, made)))
    for i, text in enumerate(made):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 199):
            if windows[data[at : at + 200]] > 1:
                gone[at : at + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (found[i].n_removed, found[i].n_spans) == (sum(gone), len(re.findall(b"\1+", gone)))
        assert found[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_passages_in_very_many_texts_are_removed_byte_for_byte(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "ANCHOR_STRETCHES", 1)  # every anchor counts as frequent
    test_repeated_passages_are_removed_byte_for_byte(spark, texts)


def test_rows_that_repeat_a_key_are_judged_by_their_own_text(spark):
    long, other = sentence(random.Random(5), 90), sentence(random.Random(6), 90)
    docs = spark.createDataFrame([(1, long), (1, other), (2, long), (None, other), (3, None), (4, "short")], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert removed == sorted([(1, len(long), len(long)), (1, len(other), len(other)), (2, len(long), len(long)), (0, len(other), len(other)), (3, 0, 0), (4, 5, 0)])
    joined = sorted((r.doc_id or 0, r.component_id) for r in shingle_join.join_shingles(docs).collect())
    assert joined == [(0, 1), (1, 1), (1, 1), (2, 1), (3, 3), (4, 4)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_texts_that_only_share_a_passage_are_not_compared(spark):
    rng = random.Random(10)
    passage = [f"p{i}" for i in range(60)]
    sets = [[hash(s) for s in shingles(" ".join([*passage, *(f"w{rng.random()}" for _ in range(40))]))] for _ in range(50)]
    rows = spark.createDataFrame([(1, i, s) for i, s in enumerate(sets)], "root long, node long, tokens array<long>")
    rarest = [token for r in shingle_join.rarest_shingles(rows).collect() for token in r.rarest]
    assert len(rarest) == len(set(rarest))


@pytest.mark.parametrize("block_sets", [400, 3])
def test_shingle_join_finds_every_link(spark, texts, monkeypatch, block_sets):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block_sets)  # 3: most groups take several blocks
    rng = random.Random(7)
    made = list(texts[:60])
    for text in texts[20:60]:  # copies with some words changed, near the limit on both sides
        words = text.split()
        for _ in range(rng.randrange(1, 3 + len(words) // 25)):
            words[rng.randrange(len(words))] = "changed"
        made += [" ".join(words), text.upper()]
    sets = [shingles(t) for t in made]
    root = list(range(len(made)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = by_id(shingle_join.join_shingles(table(spark, made)))
    assert [found[i].n_shingles for i in range(len(made))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(made))] == root


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    endings = {"aa": ("ing", "the", "ough"), "bb": ("cion", "el", "ando"), "cc": ("ung", "der", "schen"), "dd": ("ская", "ов", "что")}
    rows = [(i, " ".join(rng.choice("bcdfglmprst") + rng.choice(endings[lang]) for _ in range(40)), lang) for i, lang in enumerate(list(endings) * 60)]
    model = languages.fit_languages(spark.createDataFrame(rows[:160], "doc_id long, text string, lang string"))
    found = by_id(languages.identify(table(spark, [t for _, t, _ in rows[160:]] + [None, "", "12 !?"]), model))
    assert sum(found[i].lang_pred == rows[160 + i][2] for i in range(80)) >= 78
    assert [found[i].lang_pred for i in (80, 81, 82)] == ["und"] * 3


def test_every_language_is_learned_however_many_there_are(spark):
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = {f"l{n:03}": ["".join(rng.choices(letters, k=6)) for _ in range(6)] for n in range(230)}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in enumerate(list(words) * 4)]
    model = languages.fit_languages(spark.createDataFrame(rows[:690], "doc_id long, text string, lang string"))
    assert model.names == sorted(words)
    found = by_id(languages.identify(spark.createDataFrame(rows[690:], "doc_id long, text string, lang string"), model))
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[690:]) >= 220


def test_main_text_of_a_page(spark):
    body = "A paragraph with enough words, commas, and length to count as the text of an article &amp; more."
    html = (f"<html><head><title>T</title><style>p {{}}</style></head><body><nav><a href='/'>Home</a></nav><div class='content'><h1>Head</h1>"
            f"<p>{body}</p><script>let p = '<p>no</p>';</script><p>{body}\n  <b>Bold</b></p></div><div class='sidebar'><p>{body}</p></div><footer>F</footer></body></html>")
    pages = spark.createDataFrame([(0, html), (1, None), (2, ""), (3, "<nav>x</nav>")], "page_id long, html string")
    found = {r.page_id: r.text for r in page_text.extract_texts(pages).collect()}
    plain = body.replace("&amp;", "&")
    assert found == {0: f"Head\n\n{plain}\n\n{plain} Bold", 1: "", 2: "", 3: ""}


def test_wrappers_named_after_a_sidebar_keep_their_article():
    body = "A paragraph with enough words, commas, and length to count as the text of an article."
    for wrapper in ("div class='content-sidebar-wrap'", "div class='has-sidebar'", "div class='sidebar'", "form id='page'"):
        for tag in ("article", "main"):
            page = f"<body><{wrapper}><{tag}><p>{body}</p></{tag}></{wrapper.split()[0]}><div class='sidebar'><p>{body} Aside</p></div></body>"
            assert page_text.main_text(page) == body, (wrapper, tag)
    assert page_text.main_text(f"<div class='has-sidebar'><p>{body}</p></div><div class='site_footer'><p>{body}</p></div>") == body


def test_short_closing_sections_stay_where_no_article_is_marked():
    body = "A paragraph with enough words, commas, and length to count, as the text of an article. " * 3
    long = "".join(f"<p>{body}</p>" for _ in range(6))
    page = f"<body><div><section><h2>One</h2>{long}</section><section><h2>End</h2><p>{body[:200]}</p></section><p>Short, but a part of the text.</p></div><ul><li><a href='/'>A link to some other page of the site</a></li></ul></body>"
    assert page_text.main_text(page).split("\n\n") == ["One", *[body.strip()] * 6, "End", body[:200].strip(), "Short, but a part of the text."]


def test_benchmark_words_in_documents(spark, texts):
    items = [("b", texts[20]), ("a", "one two THREE"), ("c", None), ("d", "..."), ("e", texts[25]), ("e", "lone"), (None, "lang")]
    docs = [*texts[:60], f"Intro, {texts[20]} more", "one, two; three four", "LONE"]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    found = by_id(benchmark_overlap.find_benchmark(table(spark, docs), spark.createDataFrame(items, "item_id string, text string")))
    for i, text in enumerate(docs):
        own, hit, ids = words(text), set(), set()
        for item, passage in items:
            test = words(passage)
            size = min(13, len(test))
            windows = {tuple(test[k : k + size]) for k in range(len(test) - size + 1)} if size and item else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    ids.add(item)
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), sorted(ids))
        assert found[i].contaminated == (bool(hit) and 20 * len(hit) >= len(own))


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, []).withColumnRenamed("size", "lang")
    assert sharding.assign_shards(docs, 4).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert fingerprints.next_texts(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert shingle_join.join_shingles(docs).count() == 0
    assert languages.identify(docs, languages.fit_languages(docs)).count() == 0
    assert quality.score_quality(docs, quality.fit_quality(docs, label="doc_id")).count() == 0
    assert benchmark_overlap.find_benchmark(docs, docs, item="doc_id").count() == 0


BODY = "A paragraph with enough words, commas, and length to count as the text of an article."


@pytest.mark.parametrize("page", [
    f"<body><form action='/'><div class='nav'>Home</div><div><p>{BODY}</p><p>{BODY}</p></div><input name='q'></form></body>",
    f"<body><div><p title=don't>{BODY}</p><p title=it's>{BODY}</p></div></body>",
    f"<body><p data-x='<p>'>{BODY}</p><p title='class=ad'>{BODY}</p><form><p>Name</p></form></body>"])
def test_text_in_forms_and_odd_attributes_stays(page):
    assert page_text.main_text(page) == f"{BODY}\n\n{BODY}"


def test_title_and_lead_before_the_article_stay():
    page = f"<body><main><h1>Title</h1><p>Lead.</p><p><a href='/'>All news</a></p><article><p>{BODY}</p></article><p><a href='/'>More</a></p></main></body>"
    assert page_text.main_text(page) == f"Title\n\nLead.\n\n{BODY}"


@pytest.mark.parametrize("piece", ["<div ", "<div>", "<div><p>word", "<!", "<a href=\"", "<script "])
def test_broken_markup_takes_time_in_proportion(piece):
    began = time.process_time()
    page_text.main_text(f"<p>{BODY}</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 10  # a second or so; hours if it grew with the square


def test_groups_that_cannot_be_peeled_are_built_larger(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "GROUP_DIGESTS", 80)  # far too many for 48 cells
    test_fingerprints_give_the_share_of_common_lines(spark)
