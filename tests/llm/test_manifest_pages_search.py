"""The Merkle manifest, page text extraction and many-query search, on small rows against plain versions."""

import hashlib
import html
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchline.llm import lexical_search, merkle, page_text

DOCUMENT = "doc_id long, source string, lang string, n_chars int, text string, position string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def path(levels, place):
    steps = []
    for level in levels[:-1]:
        first = place // 3 * 3
        steps.append(("".join(level[first:place]), "".join(level[place + 1:first + 3])))
        place //= 3
    return steps


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: one source with most rows, a null source, repeated rows, null ids and fields."""
    rows = [(i, "big", "en", i, f"text {i}\nä", "x", "y") for i in range(500)]
    rows += [(i, f"s{i % 7}", None, None, None if i % 2 else "", "x", "y") for i in range(500, 530)]
    rows += [(None, "big", "en", 1, "no id", "x", "y"), (7, None, "de", 3, "a\nb", "x", "y"), (9, "s1", "de", 3, "same", "x", "y"),
             (9, "s1", "de", 3, "same", "x", "y")]
    return spark.createDataFrame(rows, DOCUMENT).repartition(5)


def test_every_proof_leads_to_the_root(documents):
    def leaf(row):
        values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = {}
    for row in documents.collect():
        sources.setdefault(row.source, []).append((row.doc_id is not None, row.doc_id or 0, leaf(row), row.doc_id))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([r[2] for r in sorted(sources[s], key=lambda r: r[:3])]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    expected = []
    for k, name in enumerate(names):
        for i, row in enumerate(sorted(sources[name], key=lambda r: r[:3])):
            expected.append((row[3], row[2], trees[name][-1][0], top[-1][0], path(trees[name], i) + path(top, k)))
    proofs = merkle.document_proofs(documents, {"text": F.when(F.col("doc_id") % 2 == 0, F.lit("forged")).otherwise(F.col("text"))})
    proofs = proofs.withColumn("folded", merkle.fold(F.col("received_leaf"), F.col("path"))).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in proofs]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    for row in proofs:
        assert (row.folded == row.root) == (row.doc_id is None or row.doc_id % 2 == 1)


def test_manifest_of_one_row_and_of_none(documents):
    one = merkle.document_proofs(documents.where("source is null")).first()
    assert one.leaf == one.subroot == one.root and one.path == []
    assert merkle.document_proofs(documents.where("false")).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))


def test_search_equals_scoring_each_query_alone(spark):
    pick = random.Random(3)
    words = "the of and Über été x9 rare-word A_b c d ÄÖ".split(" ") + [f"w{i}" for i in range(20)]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " .;", texts[0], texts[0], "the " * 30_000]
    queries = [" ".join(["the of and"] + [pick.choice(words) for _ in range(9)]) for _ in range(12)] + [None, "", "unknown", "the the w1"]
    documents = [(None if i == 5 else i, t) for i, t in enumerate(texts)]
    counted = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    total, length = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    expected = []
    for item, query in enumerate(queries):
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(query) if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        expected += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:10], 1)]
    table = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, rank int").repartition(4)
    items = spark.createDataFrame(list(enumerate(queries)), "item_id int, text string")
    assert sorted(lexical_search.rank_documents(table, items).collect(), key=repr) == sorted(expected, key=repr)
    assert lexical_search.rank_documents(table.where("false"), items).count() == 0
    assert lexical_search.rank_documents(table, items.where("false")).count() == 0


def test_queries_share_sums():
    queries = [[0, 1, 2, 3], [0, 1, 2, 4], [0, 1, 5], [6, 6, 6]]
    graph = lexical_search.share_terms(queries, 7)

    def leaves(node):
        return [node] if node < 7 else [t for part in graph.sums[node - 7] for t in leaves(part)]

    assert [sorted(t for node in q for t in leaves(node)) for q in graph.queries] == [sorted(q) for q in queries]
    assert len(graph.sums) == 2 and sum(map(len, graph.queries)) < sum(map(len, queries))


def page(number, menu, article, end="</body></html>"):
    return (f"<!DOCTYPE html><html><head><title>T {number}</title><style>p{{}}</style><script>var t='</p>{number}';</script></head><body>"
            f"<div><a href='/?from={number}'>{menu}</a></div><div class=\"ad\">Buy {number}</div>{article}<p>Call us</p>{end}")


def test_site_template_goes_and_articles_stay(spark):
    """Made-up pages of one large and one small site."""
    rows = []
    for i in range(8):
        article = f"<article><h1>Title {i}</h1><p><b>One  {i}<br>two\n&amp; three<p>Free <i>li</i>cence</p></article>"
        rows.append((i, "http://Site.example/a?x#y", page(i, "Home News", article, "" if i % 2 else "</body>"), "old"))
    rows += [(20 + i, "https://small.example", page(0, "Home", "<div id=main>Copied text</div>"), "old") for i in range(9)]
    rows += [(40, None, "no tags &lt;b&gt;", None), (41, "x", None, None), (42, "http://site.example", "", None), (43, "", "<p>" * 3000 + "deep", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string").repartition(3)
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    expected = {i: f"Title {i} One {i} two & three Free licence" for i in range(8)}
    expected |= {20 + i: "Home Copied text Call us" for i in range(9)} | {40: "no tags <b>", 41: "", 42: "", 43: "deep"}
    assert got == expected
    assert page_text.extract_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("source, text", [
    ("<body class='has-sidebar'><header>Site</header><main><header><h1>Title</h1></header><p>Text</main><aside>More</aside>", "Title Text"),
    ("<div class='page share'><article>Text</article></div><section id=comments><article class=comment>Hi</article></section>", "Text"),
    ("<ul><li>a<li>b</ul><table><tr><td>1<td>2</table>x<!-- > -->y", "a b 1 2 xy"),
    ("</div>a < b<form>Name</form><nav>open <p>never closed", "a < b"),
    ("<div title='a > b'>" * 2000 + "deep", "deep"),
])
def test_marked_elements_go(source, text):
    assert page_text.main_text(source) == text


def test_plain_articles_equal_their_decoded_text():
    body = "Tom &amp; Anna&nbsp;&eacute; &#8212; \t end"
    assert page_text.main_text(f"<article><p>{body}</p></article>") == " ".join(html.unescape(body).split())
