"""URL rules, page texts, chat repair and source mixing on small invented tables."""

import itertools
import os
import random
import time

import duckdb
import pytest

from reckon.llm import chat_repair, exact_dedup, html_text, mixing, url_filter


@pytest.mark.parametrize("job, statement", [
    (url_filter.page_verdicts, url_filter.PAGE_VERDICTS_SQL), (exact_dedup.document_copies, exact_dedup.DOCUMENT_COPIES_SQL)])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_equal_their_statements(spark, data_dir, job, statement, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {scale}")
    con = duckdb.connect()
    for table in ("pages", "documents"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    found = job(spark, folder)
    expected = con.execute(f"SELECT {', '.join(found.columns)} FROM ({statement})").fetchall()
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame([("a.org", "/", "block"), ("a.org", "/news", "allow"), ("x.a.org", "/", "allow")],
                                  "host string, path string, verdict string")
    cases = {"http://A.org/x": "block", "https://b.a.org/newsroom?q": "allow", "http://x.a.org/": "allow",
             "http://xa.org/": "default", "http://a.org": "default", "a.org/": "default", None: "default", "": "default",
             "ftp://a.org/n#/news": "block"}
    urls = spark.createDataFrame([(url, "clash") for url in cases] * 2, "url string, verdict string")
    for empty in (False, True):
        found = url_filter.judge_urls(urls, rules.limit(0) if empty else rules, default="default").collect()
        assert len(found) == 2 * len(cases)
        assert all(row.verdict == ("default" if empty else cases[row.url]) for row in found)


def test_random_rules_and_long_hosts(spark):
    draw = random.Random(5)

    def host():
        return ".".join(draw.choices(["a", "b", "c"], k=draw.randrange(1, 5)))

    rules = {(host(), "/" + "x" * draw.randrange(3)): draw.choice(["allow", "block"]) for _ in range(60)}
    urls = [f"http://{host()}/{'x' * draw.randrange(4)}" for _ in range(300)] + ["http://" + "c." * 100_000 + "a/x"]
    table = spark.createDataFrame([(*key, verdict) for key, verdict in rules.items()], "host string, path string, verdict string")
    found = url_filter.judge_urls(spark.createDataFrame([(url,) for url in urls], "url string"), table, default="none").collect()
    assert len(found) == len(urls)
    for row in found:
        fitting = [(len(site + path), len(path), site + path, verdict) for (site, path), verdict in rules.items()
                   if ("." + row.host).endswith("." + site) and row.path.startswith(path)]
        best = max(fitting, default=(0, 0, None, "none"))
        assert (row.rule, row.verdict) == best[2:]


def test_main_text_without_templates(spark):
    # Invented pages: the second box stands on every page of the site, the first only once.
    page = "<html><head><title>t</title></head><body><div>Own {0} &amp; <b>bo</b>ld</div><div>Every page</div>{1}</body>"
    html = [page.format(i, "") for i in range(6)] + [
        None, "", "plain", "<nav>menu</nav><article><header><h1>T</h1></header><p>a<br>b<p>c &lt;d<script>if (a<b) {}</script>"
        "<div class='reader-comments'>no</div></article><footer>f</footer>", "<p>cut <a hr"]
    pages = spark.createDataFrame([(i, f"http://h.org/{i}", x) for i, x in enumerate(html)], "page_id long, url string, html string")
    found = {row.page_id: row.text for row in html_text.main_texts(pages).collect()}
    assert found == {**{i: f"Own {i} & bold" for i in range(6)}, 6: "", 7: "", 8: "plain", 9: "T\n\na b\n\nc <d", 10: "cut"}


def texts_of(spark, html):
    """Main texts of pages of one host, in order."""
    pages = spark.createDataFrame([(i, f"http://h.org/{i}", x) for i, x in enumerate(html)], "page_id long, url string, html string")
    return [row.text for row in html_text.main_texts(pages).orderBy("page_id").collect()]


def test_copies_of_an_article_keep_text_in_boxes_and_lists(spark):
    # Invented pages: copies of one article, with and without an article element, on a site with a menu box.
    body = "<h1>T</h1><div class=body><p>Some long text of the article</p><ul><li>one</li></ul></div>"
    copies = [f"<article>{body}</article>"] * 6 + [f"<div>{body}</div><div>Menu</div><p>Seen {i}</p>" for i in range(6)]
    others = [f"<h1>Other {i}</h1><p>Quite another text, number {i}</p><div>Menu</div>" for i in range(6)]
    text = "T\n\nSome long text of the article\n\none"
    assert texts_of(spark, copies + others) == (
        [text] * 6 + [f"{text}\n\nSeen {i}" for i in range(6)] + [f"Other {i}\n\nQuite another text, number {i}" for i in range(6)])


def test_templates_longer_than_the_texts_are_deleted(spark):
    html = [f"<p>Own {i}</p><div>A long notice that stands on every page</div>" for i in range(6)]
    assert texts_of(spark, html) == [f"Own {i}" for i in range(6)]


def test_templates_are_known_by_their_shape(spark):
    # Invented pages whose menus, adverts and footers differ in every word and have no telling names.
    menu = "<div class=q1><ul>{}</ul></div>"
    page = "{}<div class=q2>Buy number {} now</div><div class=q3><h2>Title {}</h2><p>{}</p><ul><li>own {}</li></ul></div><div class=q4><b>Seen {} times</b></div>"
    html = [page.format(menu.format("".join(f"<li><a href=/{i}>entry {i} {k}</a>" for k in range(3 + i % 3))), i, i, f"text {i} " * 9, i, i)
            for i in range(8)]
    assert texts_of(spark, html) == [f"Title {i}\n\n{('text %d ' % i * 9).strip()}\n\nown {i}" for i in range(8)]


def test_deeply_nested_pages_take_no_longer_than_others():
    started = time.process_time()
    page = html_text.parse_page("<div>" * 10_000 + "deep" + "</div>" * 5_000 + "<p>after")
    assert len(html_text.surroundings(page)) == 10_000 and [block.text for block in page] == ["deep", "after"]
    assert time.process_time() - started < 5


@pytest.mark.parametrize("html, text", [
    ('<div class="content-sidebar-wrap"><main><p>a</p></main><div class="sidebar">no</div></div>', "a"),
    ('<div class="content-sidebar-wrap"><article><h2>T</h2><p>a</p></article></div>', "T\n\na"),
    ('<article><header class="entry-header"><h1>T</h1><p class="share">no</p></header><p>a</p></article>', "T\n\na"),
    ('<main><article class="post category-social"><h1>T</h1><p>a</p></article></main>', "T\n\na"),
    ('<form id="page"><article><h1>T</h1><form>no</form><p>a</p></article></form>', "T\n\na"),
    ('<div class="related"><article>no</article></div><article><h1>T</h1><p>a</p><div id="comments"><article>no</article>'
     '</div></article><aside><article>no</article></aside>', "T\n\na")])
def test_names_of_elements_around_the_article_or_its_title_drop_nothing(html, text):
    assert "\n\n".join(block.text for block in html_text.parse_page(html) if not block.named) == text


@pytest.mark.parametrize("html, text", [
    ("<html><head><meta charset=utf-8><title>no</title><script>'<p>'</script><body><p>a</p>", "a"),
    ("<head><title>no</title><p>a</p><p>b</p>", "a\n\nb"),
    ("<head><title>no</head><body><p>a</p><svg><title>no</title></svg>", "a"),
    ("<head><style>no</head><body><p>a</p>", "a"),
    ('<p>a <svg class="icon"/>b</p><p>c</p><svg><text>no</text></svg><p>d</p>', "a b\n\nc\n\nd"),
    ("<p>a</p><select><p>b</p>", "a\n\nb")])
def test_elements_without_end_tags_do_not_swallow_the_page(html, text):
    assert "\n\n".join(block.text for block in html_text.parse_page(html) if not block.named) == text


def path_cost(given, path):
    total, state = 0, 0
    for role, then in zip(given, path):
        total += {(a, b): cost for a, b, cost in chat_repair.STEPS[role]}.get((state, then), float("inf"))
        state = then
    return total


def test_repairs_are_cheapest_also_across_stretches():
    draw = random.Random(1)
    for _ in range(200):
        given = [draw.randrange(4) for _ in range(draw.randrange(1, 8))]
        cuts = sorted({0, len(given), *draw.choices(range(len(given)), k=2)})
        stretches = [given[a:b] for a, b in zip(cuts, cuts[1:])]
        borders = chat_repair.border_states([chat_repair.stretch_costs(x) for x in stretches])
        joined = [x for own, (a, b) in zip(stretches, borders) for x in chat_repair.best_path(own, a, b)]
        best = min(path_cost(given, path) for path in itertools.product((1, 2, 3), repeat=len(given)))
        assert path_cost(given, joined) == path_cost(given, chat_repair.best_path(given)) == best


def test_rendered_conversations_are_legal(spark):
    draw = random.Random(2)
    # Made-up turns with unknown roles, gaps, repeated rows and a long conversation.
    turns = [(1, i, draw.choice(["user", "assistant", None, "tool"]), f"t{i}") for i in range(2_000)]
    turns += [(2, 0, "assistant", "only"), (3, 0, "user", "a"), (3, 0, "user", "a"), (3, None, "user", None), (None, 1, "system", "s")]
    found = chat_repair.repair_roles(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    texts = {}
    for row in found.orderBy("place").collect():
        texts[row.conv_id] = texts.get(row.conv_id, "") + row.rendered
    for text in texts.values():
        roles = [part.split("\n")[0] for part in text.split(chat_repair.START)[1:]]
        roles = roles[roles[0] == "system":]
        assert roles == [("user", "assistant")[i % 2] for i in range(len(roles))]
        assert text.count(chat_repair.END) == text.count(chat_repair.START)
    assert texts[3] == "<|im_start|>user\na\n\n<|im_end|>\n" and "only" in texts[2]


def test_mix_meets_targets_with_whole_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 20)
    draw = random.Random(3)
    rows = [(i, " ".join("x" * draw.randrange(30)), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    rows += [(400, None, "b"), (401, "", "only empty"), (7, "x x x", "a"), (7, "x x x", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").dropDuplicates(["doc_id"]).collect()
    total = sum(len((text or "").split()) for _, text, _ in rows)
    targets = {row.source: row.target for row in plan}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6
    for source, target in targets.items():
        taken = sum(row.taken for row in plan if row.source == source)
        # Half of the largest document; three rows of one source share an id.
        assert abs(taken - target) <= (20 if source == "a" else 15)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)
    mixed = mixing.mixed_documents(docs).collect()
    assert {tuple(row) for row in mixed} <= set(rows)
    assert abs(sum(len(row.text.split()) for row in mixed) - 1.5 * total) <= 15 * len(targets) + 5
    assert mixing.mix_plan(docs.limit(0)).count() == 0
