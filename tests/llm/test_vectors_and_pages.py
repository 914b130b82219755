"""Vector searches against brute force, and page texts on made-up pages."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from clearstock.llm import html_text, nearest, vector_links

SCHEMA = "vec_id long, embedding array<double>, label int, score string, units_note string"


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 24))
    near = np.repeat(base[:6], 15, axis=0) + rng.normal(scale=0.05, size=(90, 24))
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate([*base, *near])]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, rows[0][1], None), (203, None, 0), (204, [0.0] * 24, 0)]
    rows += [(205, [float("nan")] * 24, 0), (206, [None] * 24, 0), (207, [1e200] * 24, 0)]
    rows += [(300 + 10 * n + i, [1.0 + i / 100] + [2.0] * (n - 1), 0) for n in (1, 2, 3, 4, 5) for i in range(3)]
    return [(*r, "x", "x") for r in rows]


@pytest.mark.parametrize("tile_rows", [2048, 7])
def test_vector_links_match_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vector_links, "TILE_ROWS", tile_rows)  # tiny tiles force the splitting of hot cells
    rows = made_up_vectors()
    unit = {}
    for i, v, label, *_ in rows:
        v = np.array([np.nan if x is None else x for x in v or [np.nan]], float)
        if label is not None and np.isfinite(v).all() and v.any():
            v = v / np.abs(v).max()
            unit[i] = (label, v / np.linalg.norm(v))
    alike = {i: [j for j in unit if j != i and unit[i][0] == unit[j][0] and len(unit[i][1]) == len(unit[j][1])] for i in unit}
    links = {i: [j for j in alike[i] if unit[i][1] @ unit[j][1] >= 0.98] for i in unit}
    component = {r[0]: r[0] for r in rows}
    for _ in rows:
        for i in links:
            component[i] = min(component[j] for j in [i, *links[i]])
    table = spark.createDataFrame(rows, SCHEMA)
    for r in vector_links.near_vectors(table).collect():
        assert (r["n_links"], r["component_id"]) == (len(links.get(r["vec_id"], ())), component[r["vec_id"]]), r
        assert r["kept"] == (r["vec_id"] == r["component_id"])
    assert sum(map(len, links.values())) > 500
    assert vector_links.near_vectors(table.limit(0)).count() == 0


def test_nearest_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 40)
    table = spark.createDataFrame([r for r in made_up_vectors() if r[0] != 207], SCHEMA)
    table = table.withColumn("units", nearest.whole_units(F.col("embedding"), 256))
    units = {r["vec_id"]: np.array(r["units"]) for r in table.collect() if r["units"] is not None}
    found: dict[int, list] = {}
    for r in nearest.nearest(table, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in [i for i in units if i % 10 == 0]:
        best = sorted(((int(-(units[q] @ v)), i) for i, v in units.items() if i != q and len(v) == len(units[q])))[:5]
        assert found[q] == [(i, -s) for s, i in best]
    assert nearest.nearest(table.limit(0), F.lit(True)).count() == 0


def test_each_length_of_vectors_is_searched(spark):
    rows = [(0, [1, 0]), (1, [1, 1]), (2, [3, 1]), (10, [1, 0, 0]), (11, [2, 0, 0])]
    table = spark.createDataFrame(rows, "vec_id long, units array<long>")
    found = nearest.nearest(table, F.col("vec_id") % 10 == 0, 5).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == [(0, 1, 2), (0, 2, 1), (10, 1, 11)]


def test_repeated_query_finds_each_partner_once(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (0, [0, 1]), *((i, [i, 1]) for i in range(1, 8))]
    table = spark.createDataFrame(rows, "vec_id long, units array<long>")
    found = nearest.nearest(table, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(k + 1, 7 - k, 7 - k) for k in range(5)]


MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"
STORY = "<h1>A &amp; B</h1><p>First <b>bo</b>ld line,\n long enough to read.<br>More of it here.</p><p>Second paragraph of the story."


def test_main_text_of_made_up_pages(spark):
    page = f"<html><body>{MENU}<article>{STORY}</article><footer><p>&copy; someone</p></footer>"
    rows = [(i, "u", page.replace("someone", f"someone {i}"), "x") for i in range(30)]
    odd = [None, "", "<", "<p", "plain", "<script>var a='<p>no</p>'", "<div>" * 3000]
    rows += [(100 + i, None, h, "x") for i, h in enumerate(odd)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    trees = html_text.learn_extraction(pages, trees=5)
    found = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages, trees).collect()}
    story = "A & B First bold line, long enough to read. More of it here. Second paragraph of the story."
    assert all(found[i] == story for i in range(30))
    assert found[100] == found[101] == found[105] == found[106] == ""
    assert html_text.extract_main_text(pages.limit(0), html_text.BoostedTrees(())).count() == 0


@pytest.mark.parametrize("marked", [0, 1])
def test_pages_have_text_where_articles_are_rarely_marked(spark, marked):
    story = [f"Paragraph {k} of a made-up story, long enough to be told from menus and notes." for k in range(4)]
    body = "".join(f"<p>{p}</p>" for p in story)
    page = f"<html><body>{MENU}<div class='content'>{body}</div><footer><p>&copy; someone</p></footer>"
    shell = "<html><head><title>App</title></head><body><main id='app'></main><script>run()</script>"
    rows = [(i, "u", page.replace("someone", f"someone {i}")) for i in range(150)]
    rows += [(1000 + i, "u", shell.replace("run()", f"run({i})")) for i in range(150)]
    rows += [(2000 + i, "u", f"<body>{MENU}<article>{body}</article><footer>end</footer>") for i in range(marked)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    trees = html_text.learn_extraction(pages, max_pages=20, trees=5)
    for r in html_text.extract_main_text(pages, trees).collect():
        assert r["text"] == ("" if 1000 <= r["page_id"] < 2000 else " ".join(story)), r


def test_decoding_never_contradicts_itself():
    page = html_text.parse_page("<div><p>a</p><div><p>b</p><p>c</p></div></div><p>d</p>")
    rng = np.random.default_rng(0)
    for _ in range(200):
        chosen = html_text.decode(page, rng.normal(size=len(page.tags)))
        for i, parent in enumerate(page.parents):
            if chosen[i]:  # between an article element and the top of the article there is no gap
                above, left = parent, False
                while above >= 0:
                    left |= not chosen[above]
                    assert not (left and chosen[above])
                    above = page.parents[above]


@pytest.mark.parametrize("cut", ["<div class='x", '<a title="x>', "<di", "</p", "<!-- note", "<!doct", "<b 'q>"])
def test_unfinished_tags_leave_no_text(cut):
    page = html_text.parse_page(f"<p>kept text</p>{cut}")
    assert "".join(text for *_, text in page.texts) == "kept text"


@pytest.mark.parametrize("piece", ["<b>x</i>", "<b><h1></h1>", "</i>", "<li><b>", "<p><div><b></p>"])
def test_broken_pages_are_read_in_linear_time(piece):
    start = time.process_time()
    page = html_text.parse_page("<p><div>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20 and len(page.parents) == len(page.tags)
