"""Training-data operators against plain Python on small rows made for each test."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import (
    bpe, components, html_text, mixing, near_duplicates, private_data, quality, repeated_passages, sharding, urls, vector_search,
)

ODD = [None, "", "   \n", "a", "one two three", "é　漢字 😀 x", "word " * 3000, "x" * 50_000]


def sentences(n: int, seed: int) -> str:
    """Invented prose."""
    rng = random.Random(seed)
    made = []
    for _ in range(n):
        each = ["".join(rng.choice("bdglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(8)]
        made.append(" ".join(each).capitalize() + ".")
    return " ".join(made)


def docs_of(spark, texts: list[str | None]):
    """Documents with those texts, ids from 0, and columns that clash with the operators' own."""
    rows = [(i, t, "en", "s" + str(i % 3), len(t or ""), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n long, word string")


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    pieces = [*"abTRE' \t\n\r.,!-_#€éß漢😀\x00\x85　٣0", "<|endoftext|>", "'re", "  ", " the"]
    texts = ODD + ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    tokenizer, known = bpe.read_tokenizer(path), Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(docs_of(spark, texts), tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == (r.text or "")


def test_vector_search_skips_far_clusters(spark, monkeypatch):
    """Forty clusters that lie apart: small blocks, so that regions have several levels."""
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    monkeypatch.setattr(vector_search, "GROUP", 5)
    searched, pairs = vector_search.searched, []

    def counted(some, *others):
        some = vector_search.saved(some)
        pairs.append((some.count(), others[0].count() * others[1].count()))
        return searched(some, *others)

    monkeypatch.setattr(vector_search, "searched", counted)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    x = 5 * centres[np.arange(4000) % 40] / np.linalg.norm(centres, axis=1)[np.arange(4000) % 40, None] + rng.normal(size=(4000, 16)) / 50
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_products(vectors.where("vec_id % 20 = 3"), vectors, 5).collect()}
    whole = np.floor(1024 * x).astype(np.int64)
    for q in range(3, 4000, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(4000), -scores)) if i != q][:5]
        assert [found[q, i + 1] for i in range(5)] == [(i, scores[i]) for i in best]
    assert sum(n for n, _ in pairs) < pairs[0][1] / 4, pairs


def test_quality_counts_and_verdicts(spark):
    good = [sentences(20, i) for i in range(60)]
    bad = [re.sub(r"(\S+)", r"\1###", t) for t in good[:8]] + ["Same words here. " * 60] * 3
    shouted = [sentences(20, 90).upper()]  # one rule speaks against it, the others for it
    texts = ODD + good + bad + shouted + ["#1 line\n\nsame | line\n \nsame | line\nsame | line " + sentences(9, 91)]
    good.append(texts[-1])
    counted = quality.signals(docs_of(spark, texts))
    found = {r.doc_id: r for r in quality.judge(counted, quality.estimate(counted)).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {j + k for j, g in enumerate(zip(w, w[1:], w[2:])) if windows[g] > 1 for k in range(3)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (found[i].n_symbols, found[i].n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert found[i].base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
        if i >= len(ODD):
            assert found[i].kept == (text in good or text in shouted)
    assert quality.keep_good(docs_of(spark, texts).limit(0)).count() == 0


def test_accuracies_are_recovered_from_votes(spark):
    """Votes drawn with known rates: the fit sees neither these nor the classes."""
    rng = random.Random(5)
    rates = {r: (0.97 - 0.02 * i, 0.15 + 0.08 * i) for i, r in enumerate(quality.RULES)}
    classes = [rng.random() < 0.7 for _ in range(20_000)]
    votes = [[0 if rng.random() < 0.2 else 1 if rng.random() < rates[r][0 if good else 1] else -1 for r in rates] for good in classes]
    found = quality.fit(spark.createDataFrame(votes, ", ".join(f"{r} int" for r in rates)))
    assert abs(found.share_good - 0.7) < 0.02
    for r, (if_good, if_bad) in rates.items():
        assert abs(found.good_vote_if_good[r] - if_good) < 0.03 and abs(found.good_vote_if_bad[r] - if_bad) < 0.05


def test_quality_rules_recover_labels(spark, sf001):
    """Held-out labels: the rules never see them."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = quality.quality_report(spark, sf001).filter("not base_failed").join(labels, "doc_id").cache()
    assert judged.filter("kept = (label = 1)").count() >= 0.95 * judged.count() > 0


def test_near_duplicates_equal_brute_force(spark):
    texts = list(ODD) + ["one two three"] + [sentences(15, i) for i in range(6)]
    for i in range(6):  # near copies with a few to many changed words
        w = sentences(15, i).split()
        texts += [" ".join(["changed" if j < k else x for j, x in enumerate(w)]) for k in (0, 1, 5, 12, 20, 30)]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    found = near_duplicates.near_duplicate_components(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), least[i]) for i in range(len(texts))}
    assert near_duplicates.near_duplicate_components(docs_of(spark, texts).limit(0)).count() == 0


def test_near_copies_are_linked_beside_a_text_with_the_same_passages(spark):
    """Of three texts that share passages, the later two are near copies and the first is less similar to both."""
    texts, linked = [], set()
    for group in range(300):
        rng = random.Random(group)
        w = sentences(7, group).split()[:54]

        def changed(places: list[int]) -> str:
            return " ".join(f"{x}{rng.random()}" if i in places else x for i, x in enumerate(w))

        texts += [changed([0, 1, 25, 53]), changed([]), changed([40])]
        linked.add((3 * group + 1, 3 * group + 2))
    found = near_duplicates.near_duplicate_components(docs_of(spark, texts)).collect()
    component = {r.doc_id: r.component_id for r in found}
    assert [pair for pair in sorted(linked) if component[pair[0]] != component[pair[1]]] == []


def test_links_at_the_limit_beside_shared_passages_equal_brute_force(spark):
    """Edited, cut and extended copies at similarities around the limit; all texts of a kind share a passage."""
    rng, texts = random.Random(5), []
    for group in range(40):
        w = sentences(6, group).split()
        for _ in range(6):
            own = [f"{x}{rng.random()}" if rng.random() < 0.025 else x for x in w[rng.randrange(6) :]]
            extra = sentences(1, rng.randrange(10_000)).split()[: rng.randrange(9)]
            texts.append(" ".join(own + extra + sentences(2, 7_000 + group % 3).split()))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    least = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    for _ in range(20):
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    found = near_duplicates.near_duplicate_components(docs_of(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(least))
    assert 40 < len(set(least)) < len(texts)


def test_a_pair_is_named_alike_for_all_shared_elements(spark):
    rows = []
    for element in range(8):  # beside texts 1 and 2, each element is in another text that is linked with one of them
        other = (3, 1) if element % 2 else (4, 2)
        rows += [(element, rep, component, 50, element + 3) for rep, component in ((1, 1), (2, 2), other)]
    pairs = near_duplicates.unconnected(spark.createDataFrame(rows, "element long, rep long, component long, n int, at int"), "element")
    pairs = pairs.withColumnsRenamed({"a_rep": "a", "b_rep": "b"})
    assert (1, 2) in {(r.a, r.b) for r in near_duplicates.enough_shared(pairs).collect()}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components.components(links).collect()}
    assert found == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


def test_private_data_is_replaced_alike_and_in_form(spark):
    # Made-up people, numbers and keys.
    text = (
        "Mr. John Miller (Mr. Miller) and Frau Anna Weber: +1 (551) 555-0826, 4111 1111 1111 1111, 4111111111111111,"
        " a.b@x.com A.B@X.COM 10.20.30.40. token = \"9c8b45435718dcc700c184a7e303cdc64c6a8f7f\""
    )
    rows = private_data.replace_private(docs_of(spark, [*ODD, text, text]), "key").orderBy("doc_id").collect()
    assert [r.text for r in rows[:-2]] == ODD
    new = rows[-1].text
    assert rows[-2].text == new and rows[-1].n_chars == len(new)
    for private in ("Miller", "Weber", "555-0826", "1111", "a.b@x", "10.20.30.40", "9c8b4543"):
        assert private not in new
    him, her = re.match(r"Mr\. \w+n (\w+) \(Mr\. \1\) and Frau (\w+a) \w+: \+\d \(\d{3}\) \d{3}-\d{4}, ", new).groups()
    assert him != her
    spaced, plain = re.search(r"(\d{4} \d{4} \d{4} \d{4}), (\d{16}),", new).groups()
    assert spaced.replace(" ", "") == plain
    lower, upper = re.search(r"(\S+@\S+) (\S+@\S+)", new).groups()
    assert lower.upper() == upper


def test_names_are_replaced_wherever_they_stand(spark):
    # Made-up people.
    texts = [
        "Mr John Miller came. John Miller's car; MILLER, J. Miller and John. A miller.",
        "Mr Jean-Luc Picard, Mr McDonald, Mr O'Neill's dog, Mr J. R. Abel, Mrs Eva van der Berg. Picard and O'Neill met Berg. I saw Mr McDonald I think.",
        "John Miller has no title here.",
    ]
    rows = [r.text for r in private_data.replace_private(docs_of(spark, texts), "key").orderBy("doc_id").collect()]
    john, miller = re.match(r"Mr (\w+) (\w+) came", rows[0]).groups()
    initial = re.search(r"(\w)\. " + miller, rows[0])[1]
    assert initial != "J"
    assert rows[0] == f"Mr {john} {miller} came. {john} {miller}'s car; {miller.upper()}, {initial}. {miller} and {john}. A miller."
    form = (
        r"Mr \w+-\w+ (\w+), Mr (\w+), Mr (\w+)'s dog, Mr [^J]\. [^R]\. \w+, Mrs \w+a van der (\w+)\."
        r" \1 and \3 met \4\. I saw Mr \2 I think\."
    )
    assert re.fullmatch(form, rows[1])
    assert not re.search("Jean|Luc|Picard|Donald|Neill|Abel|Eva|Berg", rows[1])
    assert rows[2] == texts[2]


def test_surnames_that_clash_stay_alike_with_and_without_a_given_name(spark):
    # Made-up people, so many that the first choice of surrogate is the same for some.
    names = ["".join("bdfgklmnprstvz"[i // 14**k % 14] + "aeiou"[(i + k) % 5] for k in range(4)).capitalize() for i in range(20_000)]
    texts = [f"Mr {n} is Mr John {n}" for n in names]
    new = [r.text.split() for r in private_data.replace_private(docs_of(spark, texts), "key").collect()]
    assert [t for t in new if t[1] != t[-1]] == []
    assert len({t[1] for t in new}) == len(set(names)) == len(names)


def test_surrogates_are_distinct_even_in_small_ranges(spark):
    numbers = spark.createDataFrame([("phone", f"1{i:02d}") for i in range(40)], "kind string, value string")
    found = private_data.assign(numbers, "key").collect()
    new = {r.replacement for r in found}
    assert len(new) == 40 and not new & {r.value for r in found}


def test_mixing_keeps_all_and_evens_out(spark):
    rows = [(i, sentences(3, i), "large" if i < 300 else "small" if i < 340 else None) for i in range(350)] + [(999, "", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    times = Counter(r.doc_id for r in mixing.mixed(docs, entropy=None, most_repeats=2.5).collect())
    assert set(times) == {r[0] for r in rows} and times[999] == 1
    assert all(times[i] == 1 for i in range(300))
    # The smallest source sets the exponent by its limit; the other is repeated by the same power of its size.
    assert sum(times[i] for i in range(340, 350)) / 10 == pytest.approx(2.5, abs=0.11)
    assert sum(times[i] for i in range(300, 340)) / 40 == pytest.approx(7.5 ** (math.log(2.5) / math.log(30)), abs=0.06)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_each_epoch_has_its_own_order_and_the_last_ends_at_the_budget(spark):
    rows = [(i, "large", "w " * 10) for i in range(3000)] + [(10_000 + i, "small", "w " * 10) for i in range(1000)] + [(-1, "small", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mixed(docs, entropy=None, most_repeats=2.5, blocks=16).collect()
    copies = Counter(r.doc_id for r in found)
    small = {i: n for i, n in copies.items() if i >= 10_000}
    assert [copies[i] for i in range(3000)] == [1] * 3000 and copies[-1] == 1
    assert len(small) == 1000 and set(small.values()) == {2, 3} and abs(sum(small.values()) - 2500) <= 1
    orders = [[r.doc_id for r in sorted(found, key=lambda r: (r.block, r.doc_id)) if r.epoch == e and r.doc_id >= 10_000] for e in (1, 2)]
    assert orders[0] != orders[1] and sorted(orders[0]) == sorted(orders[1])


@pytest.mark.parametrize("limit", [1, 2_000, 10**9])
def test_shards_fit_and_only_full_ones_are_split(spark, limit):
    docs = docs_of(spark, [sentences(2, i) for i in range(200)] + [None, ""])
    rows = sharding.with_shards(docs, limit).collect()
    assert len(rows) == 202
    size, n = Counter(), Counter(r.shard for r in rows)
    for r in rows:
        for bits in range(len(r.shard) + 1):
            size[r.shard[:bits]] += r.bytes
    for shard in n:
        assert size[shard] <= limit or n[shard] == 1
        assert shard == "" or size[shard[:-1]] > limit


def test_repeated_passages_go_from_later_documents(spark):
    passage = sentences(8, 500)
    texts = [*ODD, sentences(5, 1) + " " + passage, sentences(5, 2) + "\n" + passage + " " + sentences(5, 3), sentences(9, 4), passage]
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated(docs_of(spark, texts)).collect()}
    n = len(ODD)
    assert [rows[i].text for i in range(6)] == ODD[:6]
    assert rows[n].text == texts[n] and rows[n + 2].text == texts[n + 2] and rows[n + 3].text == ""
    assert rows[n + 1].text == sentences(5, 2) + "\n" + sentences(5, 3)
    (span,) = rows[n + 1].removed
    assert texts[n + 1][span.start : span.end].strip() == passage


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=(700, 8)), np.repeat(rng.normal(size=(1, 8)), 400, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5100, [1.0, None]), (5200, [math.nan] * 8), (5300, [math.inf] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.top_products(vectors.filter("vec_id % 100 = 0"), vectors, 10)
    v, want = np.floor(1024 * x.astype(float)).astype(int), []
    for q in range(0, len(x), 100):
        score = v @ v[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:10]
        want += [(q, rank + 1, int(i), int(score[i])) for rank, i in enumerate(best)]
    assert sorted(tuple(r) for r in found.collect()) == want
    assert vector_search.top_products(vectors.limit(0), vectors, 10).count() == 0


def test_page_text_leaves_side_matter_out(spark):
    page = """<html><head><title>t</title></head><body><header>top</header><div class="with-sidebar"><div id="sidebar">side</div>
    <article><h1>A &amp; B</h1><p><b>One  two<br>three.<p>Next<ul><li>x<li>y</ul><div class="ad-7">buy</div>
    <section class="comments">no</section></article></div><form>q</form><footer>end</footer><script>var a="</p>"</script></body></html>"""
    pages = spark.createDataFrame([(1, "http://h/1", page), (2, None, None), (3, "x", "")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.main_text(pages).collect()}
    text = "A & B\nOne two three.\nNext\nx\ny"
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_the_host_says_where_its_pages_have_their_text(spark):
    """A page with more teasers than text is read where the other pages of its host have their text."""
    page = '<body><div class="story-{0}"><p>{1}</p></div><div class="more"><p>{2}</p></div></body>'
    rows = [(i, f"http://h.com/{i}", page.format(i, "long text " * 30, "short")) for i in range(5)]
    rows += [(9, "http://h.com/9", page.format(9, "brief", "teaser " * 90)), (10, "http://other.com/", page.format(1, "brief", "teaser " * 90))]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == ("long text " * 30).strip()
    assert found[9] == "brief"
    assert found[10] == ("teaser " * 90).strip()


def test_deeply_nested_pages_need_memory_in_proportion():
    page = html_text.Page("<div class=a>" * 20_000 + "text" + "</section>" * 20_000 + "</div>" * 20_000)
    assert page.main_text(None) == "text"
    assert max(map(len, page.paths)) <= 16


def test_addresses_are_judged_by_rules_then_words(spark):
    splitter = urls.Splitter({"best": 50, "casino": 20, "bonus": 20, "garden": 40, "as": 90, "in": 90})
    assert splitter.split("bestcasinobonus") == ["best", "casino", "bonus"]
    rows = [
        (1, "http://WWW.Example.com/en/a?b", "www.example.com/en/", "allow"),
        (2, "http://m.example.com/en/", "example.com/en/", "block"),
        (3, "http://x.com", None, "allow"),
        (4, "http://a.net/es/1#x", "net/es/", "block"),
        (5, None, None, "allow"),
        (6, "no address", None, "allow"),
        (7, "http://casino.garden.org/", None, "block"),
    ]
    pages = spark.createDataFrame([(i, u, "<p>garden home</p>") for i, u, _, _ in rows], "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_pages(pages).collect()}
    assert found == {i: (rule, verdict) for i, _, rule, verdict in rows}


def test_rare_words_in_addresses_stay_whole(spark):
    common = ["".join("bcdfghjklm"[i // 10**k % 10] + "aeiou"[(i + k) % 5] for k in range(5)) for i in range(50_000)]
    text = " ".join(common + ["middle", "sex"]) * 2 + " middlesex"
    pages = spark.createDataFrame([(1, "http://middlesex.org/", text), (2, None, None)], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in urls.judge_pages(pages).collect()} == {1: "allow", 2: "allow"}


def test_words_of_addresses_are_told_apart(spark):
    """Two harmless words whose 16-bit hashes are that of an unsafe term."""
    urls_of = ["http://porn.org/"] * 30 + ["http://garden.org/"] * 30 + ["http://usa.org/", "http://hinting.org/"]
    rows = [(i, u, "porn garden usa hinting org " * 9) for i, u in enumerate(urls_of)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in urls.judge_pages(pages).collect()}
    assert [found[i] for i in range(62)] == ["block"] * 30 + ["allow"] * 32


def test_long_runs_of_names_and_initials(spark):
    """Headings and lists in title case behind a title; made up."""
    names = " ".join("Ab" + "cdefghijklm"[i % 11] + "nopqrstuvw"[i // 11 % 10] for i in range(20_000))
    texts = [f"Mr Smith {names}", "Mr " + "J. " * 5_000 + "Miller", "Mrs " + "van " * 5_000 + "Berg"]
    rows = [r.text for r in private_data.replace_private(docs_of(spark, texts), "key").orderBy("doc_id").collect()]
    assert len(rows) == 3 and rows[0].startswith("Mr ") and "Smith" not in rows[0]


def test_results_leave_in_portions(spark, monkeypatch):
    monkeypatch.setattr(bpe, "PORTION", 1)
    texts, tokenizer = [*ODD, "a b", "c"], bpe.default_tokenizer()
    rows = bpe.decode(bpe.encode(docs_of(spark, texts), tokenizer), tokenizer).collect()
    assert [r.decoded for r in rows] == [t or "" for t in texts]
