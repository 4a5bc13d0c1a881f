"""Page digests on small hand-made pages (all markup below is made up for the tests)."""

from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa

from scoreline.operators import html_digest as H

RESULT_PAGE = """<html><head><script>if(a<b){x="</p>"}</script></head><body>
<h3 class="quiz__title"> March 4, 2026 </h3>
<table class="quiz__rounds"><tr><th>Round</th><th>Category</th></tr><tr><td>1</td><td>Music</td></tr></table>
<table><thead><tr><th>Place Ranking</th><th>Team Name</th><th>Score</th></tr></thead>
<tbody><tr><td>1</td><td>Fox &amp; Hound</td><td>91.5</td></tr>
<tr><td>2<td> Sm&ouml;rg&aring;sbord  of Facts </td><td>n/a</td></tr>
<tr><td>3</td><td></td><td></td></tr></tbody></table>
<h3 class="quiz__title">Mar 11, 2026</h3>
<h3 class="quiz__title">3/18/2026</h3>
<table><tr><th>Score</th><th>Team Name</th><th>Place Ranking</th></tr><tr><td>80</td><td>NA</td><td>1</td></tr></table>
<nav class="quiz__pag"><a href="?pag=1">1</a><span>…</span><a href="?pag=7">7</a><a href="?pag=2">Next »</a></nav>
</body></html>"""


def test_result_tables_pair_cells_by_header_and_skip_other_tables():
    d = H.result_page(RESULT_PAGE)
    assert d["dates"] == ["March 4, 2026", "Mar 11, 2026", "3/18/2026"]
    assert [t["table_no"] for t in d["tables"]] == [1, 2]
    assert d["tables"][0]["rows"] == [["1", "Fox & Hound", "91.5"],
                                      ["2", "Smörgåsbord  of Facts", "n/a"],
                                      ["3", "", ""]]
    # header order differs: cells are read by header position
    assert d["tables"][1]["rows"] == [["1", "NA", "80"]]
    assert d["pagination"] == ["1", "…", "7", "Next »"]


def test_page_without_dates_or_tables():
    d = H.result_page("<html><body><p>Something went wrong<p>try later</body></html>")
    assert d["dates"] == [] and d["tables"] == [] and d["pagination"] is None


def test_pagination_last_link_text():
    page = '<nav class="quiz__pag"><a>1</a><a>2</a><a>last</a><a>Next</a></nav>'
    assert H.result_page(page)["pagination"] == ["1", "2", "last", "Next"]


LISTING_PAGE = """<html><head><script>var cfg = 1; // </div></script></head><body>
<div class="popup"><p>Sign up<button>close</button></div>
<div class="find__col find__col--map"><a class="quizBlock-returned" data-podio="1">Featured</a></div>
<div class="find__col find__col--list">
<a class="quizBlock-returned" data-podio="41213955" href="https://x.example/venues/41213955/" data-lat="46.5"
   data-lon="" data-title="Fox &amp; Hound  " data-address="1 Main St,&#10;Town, AZ 12345"><h4>Fox</h4><p>1 Main<p>Quiz</a>
<a class="otherBlock" data-podio="2">other</a>
<a class="quizBlock-returned big" data-podio="x9" data-lat="n/a" data-lon="-1.5" data-title="B" data-address="b">B</a>
</div></body></html>"""


def test_listing_links_only_in_list_column():
    links = H.listing_links(LISTING_PAGE)
    assert [link["podio"] for link in links] == ["41213955", "x9"]
    first = links[0]
    assert first["position"] == 1
    assert first["title"] == "Fox & Hound  "
    assert first["address"] == "1 Main St,\nTown, AZ 12345"
    assert first["lon"] == ""
    assert links[1]["position"] == 2


VENUE_PAGE = """<html><body><section><h1 class="t">Fox&nbsp;&amp;
  Hound</h1><div class="venueHero__address"><a href="https://maps.example/?q=1" class="m">1  Main St<br>Town, AZ 12345-6789 Map It</a><a href="https://fox.example/"><i></i></a><a href="https://social.example/1"></a></div></section></body></html>"""


def test_venue_page_lines_links_and_title():
    d = H.venue_page(VENUE_PAGE)
    assert d["has_block"] is True
    assert d["lines"] == ["1 Main St", "Town, AZ 12345-6789 Map It"]
    assert d["hrefs"] == ["https://maps.example/?q=1", "https://fox.example/", "https://social.example/1"]
    assert d["title"] == "Fox & Hound"


def test_venue_page_without_block():
    d = H.venue_page("<html><body><h1>Closed</h1><div class='venueHero__closed'>gone</div></body></html>")
    assert d["has_block"] is False and d["lines"] is None and d["title"] == "Closed"


def test_digests_of_many_pages_are_handed_on_in_parts():
    sizes = [len(part) for part in H.result_page_digest.func(iter([pd.Series(["<p>"] * 250), pd.Series([], dtype=str)]))]
    assert sum(sizes) == 250 and max(sizes) <= H.PAGES_AT_ONCE


def test_plain_and_damaged_markup_give_the_tree_of_the_standard_parser():
    class Standard(H._TreeBuilder):
        feed = HTMLParser.feed

    def tree(builder, page):
        builder.feed(page)
        builder.close()

        def laid_out(node):
            return node if isinstance(node, str) else (node.tag, node.attrs, [laid_out(c) for c in node.children])

        return laid_out(builder.root)

    # made-up damage: each piece is put into the pages at several places
    damage = ["", "<", "&", "</", "<!--", '"', "<script>", "</ script>", "<title>", "<br/>", "<td", "<STYLE>", "<![CDATA[", "<a b=c>", "\x00"]
    for page in (RESULT_PAGE, LISTING_PAGE):
        for piece in damage:
            for at in range(0, len(page), 97):
                broken = page[:at] + piece + page[at:]
                assert tree(H._TreeBuilder(), broken) == tree(Standard(), broken)


def test_plain_markup_does_not_wait_for_the_standard_parser(monkeypatch):
    left = []
    monkeypatch.setattr(HTMLParser, "feed", lambda self, rest: left.append(rest))
    assert H.result_page(RESULT_PAGE)["dates"][0] == "March 4, 2026"
    assert left == [""]


def test_plain_rows_are_read_without_an_element_for_each_cell():
    rows = "".join(f"<tr><td>{n}</td><td> Fox &amp; Hound<td>{90 - n}</td>\n</tr>\n" for n in range(50))
    page = f"<table><tr><th>Place Ranking</th><th>Team Name</th><th>Score</th></tr>{rows}</table>"
    root = H.parse_html(page)
    assert [node.tag for node in root.iter()] == ["table"] + ["tr"] * 51
    assert H.result_page(page)["tables"][0]["rows"] == [[str(n), "Fox & Hound", str(90 - n)] for n in range(50)]
    assert root.text() == "Place RankingTeam NameScore" + "".join(f"{n} Fox & Hound{90 - n}\n\n" for n in range(50))


def test_a_batch_of_pages_is_read_a_few_at_a_time():
    taken = []

    class Batch(list):
        def __getitem__(self, part):
            taken.append(len(found := list.__getitem__(self, part)))
            return pa.array(found)

    parts = list(H.result_page_digest.func(iter([Batch([RESULT_PAGE, None] * 150)])))
    assert max(taken) <= H.PAGES_AT_ONCE and sum(taken) == 300
    assert parts[0][0].as_py()["dates"] == ["March 4, 2026", "Mar 11, 2026", "3/18/2026"] and parts[-1][-1].as_py()["tables"] == []
