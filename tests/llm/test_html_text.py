import random

from amity.llm.html_text import extract_text, marked_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p><article>";</script></head>
<body><header class="site">Logo</header><nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- ad <p>no</p> -->
<div class="ad">Buy<div>now</div></div><div id="cookie-notice">Cookies</div>
<article class="post"><header><h1>A &amp; B&nbsp;title</h1></header><p><b>One
 two<br><p>Three <i>fo</i>ur &lt;b&gt;</p><aside>Side</aside><div class="ad-box"><p>Ad</p></div><form><p>Mail</p></form>
<ul><li>x > y</li><li a="1>2">z</li></ul><section class="comments"><article><p>Reader</p></article></section>
<p>end</article><div>After</div><footer>&copy; me</footer></body></html>"""


def test_article_without_its_surroundings():
    assert marked_text(PAGE) == "A & B title\nOne two\nThree four <b>\nx > y\nz\nend"
    assert marked_text("<div class='sidebar'>never closed<article>text</article>") == "text"
    assert marked_text("<main><p>a</p><nav>b</nav></main><p>c</p>") == "a"
    assert marked_text("") == ""
    assert marked_text("<p>plain</p>") is None
    assert marked_text("<article><p>unclosed \" quote <a href=\"x>y</a></article>").startswith("unclosed")


def test_names_that_only_contain_a_part_keep_their_text():
    assert marked_text("<article class='hentry category-social'><p>a</p></article><p>b</p>") == "a"
    assert marked_text("<main class='has-sidebar'><header><h1>t</h1></header><p>a</p></main>") == "t\na"
    assert marked_text("<article><h2 id='related-work'>a</h2><p class='share-price'>b</p><h3 class=related>c</h3>"
                       "<div class='no-ads'>d</div><div class='text socialAds'>e</div><div data-id='ad'>f</div></article>") == "a\nb\nc\nd\nf"
    readers = "<ol class='comment-list'><li><article class='comment-body'>Reader</article></li></ol>"
    assert marked_text(f"<article>a</article>{readers}") == "a"


def test_unusual_markup_keeps_the_text():
    assert marked_text("<article><p>one</p><svg-icon></svg-icon><p>two <svg/>and <button>x</button>three</p><button-group>b</button-group></article>") == \
        "one\ntwo and three\nb"
    assert marked_text("<article><p>one</p><svg><text>no</text></svg><p>two</p><select><option>no<p>three</article>") == "one\ntwo\nno\nthree"
    # An unclosed part doesn't take the rest of the page with it.
    assert marked_text("<article><p>one</p><aside>note<p>two</p></article><article><p>three</p><aside>no</aside></article>") == "one\nnote\ntwo\nthree"


def test_main_outweighs_a_teaser_in_it():
    long = "a long text about something else entirely"
    assert marked_text(f"<main><h1>Title</h1><p>{long}</p><article>teaser</article></main>") == f"Title\n{long}\nteaser"
    assert marked_text(f"<main><p>note</p><article>{long}</article></main>") == long


def test_a_form_around_the_page_keeps_its_text(spark):
    page = "<body><form id='aspnetForm'><nav>menu</nav><div>text of the page</div><p>more of it</p></form><div>skip</div></body>"
    search = "<body><p>a text that is longer than the form</p><form>search <input></form></body>"
    rows = [(1, "https://a.example/", page), (2, "https://a.example/2", search)]
    got = dict(extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert got == {1: "text of the page\nmore of it\nskip", 2: "a text that is longer than the form"}
    assert marked_text("<form><nav>menu</nav><article>text</article></form>") == "text"


def unmarked(spark, pages):
    """The texts of pages of one host, each a list of blocks."""
    rows = [(i, f"https://site.example/{i}", "".join(f"<div>{x}</div>" for x in page)) for i, page in enumerate(pages)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [x.text.split("\n") for x in sorted(got)]


def test_repeated_runs(spark):
    shared = "home about us contact imprint and legal"
    pages = [[shared, f"page {i} says own words number {i}"] for i in range(4)] + [["home about", "alone here"]]
    assert unmarked(spark, pages) == [page[1:] for page in pages[:4]] + pages[4:]


def test_copies_of_a_page_and_common_phrases_stay(spark):
    r = random.Random(6)
    words = lambda n: " ".join(str(r.randrange(10**6)) for _ in range(n))
    menu, notice, article, phrase = words(7), words(25), [words(40), words(30)], words(8)
    copies = [[menu, *article]] * 4 + [article, [menu, *article, "printed on monday"], [menu, *article, "printed on friday"]]
    others = [[menu, f"{words(12)} {phrase} {words(12)}", f"{words(9)} {notice}"] for _ in range(5)]
    got = unmarked(spark, copies + others)
    assert got[:7] == [[x for x in page if x != menu] for page in copies]
    assert got[7:] == [[page[1], page[2].removesuffix(" " + notice)] for page in others]


def test_a_rare_notice_goes_on_a_large_host(spark):
    notice = "this notice is on very few pages of the site"
    pages = [[f"own words {i} of page {i} and {i}", *[notice] * (i % 1200 == 7)] for i in range(6000)]
    assert unmarked(spark, pages) == [page[:1] for page in pages]


def test_notices_inside_main_go_but_articles_stay_whole(spark):
    notice = "<p>our offices are closed on monday next week</p>"
    page = lambda tag, i: f"<{tag}><p>own text of page {i} is here</p>{notice}</{tag}>"
    rows = [(i, "https://site.example/", page("article" if i == 5 else "main", i)) for i in range(6)]
    got = dict(extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert got == {i: f"own text of page {i} is here" + "\nour offices are closed on monday next week" * (i == 5) for i in range(6)}


def test_pages_without_an_article_lose_what_their_host_repeats(spark):
    r = random.Random(4)
    words = lambda: " ".join(str(r.randrange(10**6)) for _ in range(20))
    own = {i: (words(), words()) for i in range(30)}
    menu, foot = "start news sport weather travel money", "all rights reserved by the owner of this site"
    page = lambda i: f"<div>{menu}</div><div><p>{own[i][0]}</p>{own[i][1]}</div><div>{foot}</div>"
    rows = [(i, "https://Site.example/%d" % i, page(i), "h") for i in range(30)]
    rows += [(50, None, None, "h"), (51, "https://site.example/51", "", "h"), (52, "https://site.example/52", PAGE, "h"),
             (53, None, "<article>" + "very long text " * 50_000 + "</article>", "h"), rows[3], (54, "odd", "<p>free</p>", "h")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    assert len(got) == len(rows)
    text = {x.page_id: x.text for x in got}
    assert all(text[i] == "\n".join(own[i]) for i in range(30))
    assert text[50] == text[51] == "" and text[52] == marked_text(PAGE) and len(text[53]) == 749_999 and text[54] == "free"
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
